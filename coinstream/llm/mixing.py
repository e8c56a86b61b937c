"""Mix sources to target weights with hierarchical budgets.

A token budget flows down a tree such as domain - language - source. Each node
shares its budget among its children by weight; what a child cannot fill goes to
its siblings, and only what all siblings together cannot fill reaches the
branches beside their parent. A leaf's budget then buys a prefix of its documents
in a seeded order, once per epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstream.session import materialize

_PARTS = 1 << 12


def share_budget(budget: float, capacity: Mapping, weight: Mapping) -> dict:
    """Split ``budget`` by weight so that no key exceeds its capacity and nothing is left while one has room."""
    given, left = dict.fromkeys(capacity, 0.0), min(budget, sum(capacity.values()))
    open_keys = [k for k in capacity if capacity[k] > 0 and weight[k] > 0]
    while open_keys and left > 1e-6:
        unit = left / sum(weight[k] for k in open_keys)
        full = [k for k in open_keys if capacity[k] <= unit * weight[k]]
        for k in full or open_keys:
            given[k] = capacity[k] if full else unit * weight[k]
            left -= given[k]
        if not full:
            break
        open_keys = [k for k in open_keys if k not in full]
    return given


def leaf_budgets(budget: float, tokens: Mapping[tuple, int], weights: Sequence[Mapping], epochs: int) -> dict[tuple, float]:
    """Budget of every leaf; a leaf is the tuple of its names from the root down."""
    def descend(budget, leaves, level):
        if level == len(weights):
            return {leaf: budget for leaf in leaves}
        children: dict = {}
        for leaf in leaves:
            children.setdefault(leaf[level], []).append(leaf)
        room = {k: epochs * sum(tokens[leaf] for leaf in v if _reachable(leaf, level + 1)) for k, v in children.items()}
        given = share_budget(budget, room, {k: weights[level].get(k, weights[level].get("*", 1.0)) for k in children})
        return {k: v for child, own in children.items() for k, v in descend(given[child], own, level + 1).items()}

    def _reachable(leaf, level):
        return all(weights[i].get(leaf[i], weights[i].get("*", 1.0)) > 0 for i in range(level, len(weights)))

    return descend(budget, list(tokens), 0)


def word_count(text: Column) -> Column:
    """Number of white-space separated words; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, levels: Mapping[str, Column], weights: Sequence[Mapping[str, float]],
                share: float, epochs: int = 1, seed: int = 0) -> DataFrame:
    """``documents`` chosen to meet target weights, with the column ``copies`` added.

    ``levels`` names the tree's levels from the root and how to read each from a
    row; ``weights`` has one mapping per level from name to relative weight
    (``"*"`` for all others, 1 if absent; 0 leaves a branch out). The budget is
    ``share`` of all words. ``copies`` counts how many of up to ``epochs`` passes
    take the document. A NULL name is a branch of its own, called ``""``. Texts
    without words cost nothing and are taken with any budget. Each leaf ends less
    than one document below its budget. ``documents`` needs ``doc_id`` and ``text``.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    keys = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    place = F.xxhash64("doc_id", F.lit(seed))
    rows = materialize(documents.select(*keys, place.alias("place"), word_count(F.col("text")).alias("tokens")), "mix-sizes")
    sizes = {tuple(r[:-1]): r[-1] for r in rows.groupBy(*names).agg(F.sum("tokens")).collect()}
    budgets = leaf_budgets(share * sum(sizes.values()), sizes, weights, epochs)

    spark = documents.sparkSession
    plan = [(*leaf, *map(float, divmod(budget, sizes[leaf]) if sizes[leaf] else (share > 0, 0))) for leaf, budget in budgets.items()]
    leaves = spark.createDataFrame(plan, ", ".join(f"{n} string" for n in names) + ", full double, rest double")

    # the last, partial pass of a leaf takes the documents whose place lies below a threshold
    part = F.shiftright("place", 52)
    upto = Window.partitionBy(*names).orderBy("part")
    parts = rows.groupBy(*names, part.alias("part")).agg(F.sum("tokens").alias("n")).withColumn(
        "upto", F.sum("n").over(upto)).join(F.broadcast(leaves), names)
    last = parts.where("upto > rest").groupBy(*names).agg(
        F.min(F.struct("part", (F.col("upto") - F.col("n")).alias("before"), "rest")).alias("at")).select(
        *names, F.col("at.part").alias("part"), "at.before", "at.rest")
    inside = rows.withColumn("part", part).join(F.broadcast(last), [*names, "part"]).withColumn(
        "sum", F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place")))
    stop = inside.groupBy(*names).agg(F.min(F.when(F.col("sum") > F.col("rest"), F.col("place"))).alias("stop"))

    chosen = leaves.join(stop, names, "left")
    own = documents.select("*", *keys, place.alias("_place"))
    taken = own.join(F.broadcast(chosen), names).withColumn(
        "_copies", F.col("full") + F.coalesce(F.col("_place") < F.col("stop"), F.lit(False)).cast("int")).withColumn(
        "_copies", F.col("_copies").cast("int"))
    return taken.where("_copies > 0").select(*[F.col(f"`{c}`") for c in documents.columns if c != "copies"],
                                             F.col("_copies").alias("copies"))
