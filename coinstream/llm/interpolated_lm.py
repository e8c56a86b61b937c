"""Language-model scores by deleted interpolation.

The probability of a word is a mixture of three estimates: how often it follows
the word before it, how often it occurs at all, and a uniform floor. How far each
is trusted depends on how frequent the context is: contexts fall into buckets by
their count, and every bucket has its own mixture weights, learned by expectation
maximisation on counts that the estimates have not seen.

All words and pairs of the training texts are counted. Words that make up at least
``COMMON`` of all tokens (so at most ``1 / COMMON`` of them) are sent to every task,
as are pairs above ``COMMON_PAIR``; all others meet their counts in a join.
Contexts that are not common share one bucket. A text's first word follows the end of a text.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.llm.words import U64, Words, hash_words, mix, slices
from coinstream.session import materialize

COMMON = 4e-6
COMMON_PAIR = 4e-6  # not below COMMON, so that common pairs are made of common words
BUCKETS = 24
_UNSEEN, _RARE = 127, 126  # frequency levels of words without uses in the estimates, and of words that are not common
END = mix(np.array([0xE0D], U64))[0]  # stands for the end of a text


@dataclass
class MixtureModel:
    """Counts of common words and pairs, and mixture weights per context bucket."""

    words: np.ndarray  # hashes of common words, ascending
    counts: np.ndarray
    tokens: int
    distinct: int
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # hashes of common pairs, ascending
    pair_share: np.ndarray = field(default_factory=lambda: np.zeros(0))  # share of a pair among all uses of its context
    all_pairs: DataFrame | None = None  # ``pair, uses, context_uses`` of every pair, common or not
    weights: np.ndarray = field(default_factory=lambda: np.tile([0.0, 0.9, 0.1], (BUCKETS, 1)))  # pair, word, uniform

    def bucket(self, context: np.ndarray) -> np.ndarray:
        """Bucket of each context, given as an index into ``words`` (-1: not common)."""
        share = np.append(self.counts, 0)[context] / max(self.tokens, 1)
        level = np.log2(np.maximum(share, COMMON / 2) / COMMON).astype(np.int64) + 1
        return np.where(context < 0, 0, np.clip(level, 1, BUCKETS - 1))


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with one end token after each text, and the bounds per text."""
    texts = len(words.bounds) - 1
    bounds = words.bounds + np.arange(texts + 1)
    out = np.full(bounds[-1], END)
    keep = np.ones(len(out), bool)
    keep[bounds[1:] - 1] = False
    out[keep] = words.hashes
    return out, bounds


def _count_words(batches):
    """Uses of each word in the part the estimates see and in the part held back, summed per slice."""
    for batch in batches:
        for part in slices(batch, limit=8 << 20):
            total = None
            for piece in slices(part):
                tokens, bounds = tokens_of(hash_words(piece.column("text")))
                back = np.repeat(piece.column("held_back").to_numpy(zero_copy_only=False), np.diff(bounds))
                found = pd.DataFrame({"word": tokens.view(np.int64), "n": 1 - back, "back": back.astype(np.int64)}).groupby(
                    "word", sort=False).sum()
                total = found if total is None else pd.concat([total, found])
            if total is not None:
                yield pa.RecordBatch.from_pandas(total.groupby("word", sort=False).sum().reset_index(), preserve_index=False)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it."""
    return mix(np.append(END, tokens[:-1]) * U64(0x9E3779B97F4A7C15) + tokens).view(np.int64)


def _count_pairs(batches, common):
    """Uses of each pair, summed per slice, with the uses of its context if that is common, else with the context."""
    words, n, uses, level = common.value
    index = pd.Index(words)
    sums = {"context": "first", "context_n": "first", "context_uses": "first", "level": "first", "n": "sum", "back": "sum"}
    for batch in batches:
        for part in slices(batch, limit=8 << 20):
            found = []
            for piece in slices(part):
                tokens, bounds = tokens_of(hash_words(piece.column("text")))
                known = index.get_indexer(tokens.view(np.int64))
                before = np.append(index.get_indexer([END.view(np.int64)]), known[:-1])
                back = np.repeat(piece.column("held_back").to_numpy(zero_copy_only=False), np.diff(bounds)).astype(np.int64)
                rows = pd.DataFrame({"pair": _pairs(tokens), "context": np.where(before < 0, np.append(END, tokens[:-1]).view(np.int64), 0),
                                     "context_n": n[before], "context_uses": uses[before], "level": level[known], "n": 1 - back, "back": back})
                found.append(rows.groupby("pair", sort=False).agg(sums))
            if found:
                yield pa.RecordBatch.from_pandas(pd.concat(found).groupby("pair", sort=False).agg(sums).reset_index(), preserve_index=False)


def learn_weights(p: np.ndarray, n: np.ndarray, bucket: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Mixture weights per bucket that maximise the likelihood of events seen ``n`` times.

    ``p`` has a column per estimate. Empty buckets keep a mixture of the last two.
    """
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    for _ in range(rounds):
        part = weights[bucket] * p
        part *= (n / np.maximum(part.sum(1), 1e-300))[:, None]
        total = np.stack([np.bincount(bucket, weights=part[:, k], minlength=BUCKETS) for k in range(3)], 1)
        total = total + np.array([1e-6, 1.0, 0.1])  # a floor keeps every word possible
        weights = total / total.sum(1, keepdims=True)
    return weights


def train_mixture(documents: DataFrame) -> tuple[MixtureModel, DataFrame]:
    """The model, and the table ``word, n`` of all words of ``documents (doc_id, text)``.

    Every seventh text (by a hash of ``doc_id``) is held back: the estimates are
    made without it while the weights are learned, and with it afterwards.
    """
    rows = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                            (F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(7)) == 0).alias("held_back"))
    counted = materialize(rows.mapInArrow(_count_words, "word long, n long, back long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("back").alias("back")), "word-counts")
    size = counted.agg(F.sum(F.col("n") + F.col("back")), F.count(F.lit(1)), F.sum("n"), F.sum("back")).first()
    tokens, distinct, kept = size[0] or 0, size[1], size[2] or 0
    common = counted.where((F.col("n") + F.col("back")) >= COMMON * tokens).toPandas().sort_values("word")
    model = MixtureModel(common["word"].to_numpy(), (common["n"] + common["back"]).to_numpy(), tokens, distinct)

    # frequency level k: a word that makes up about 2 ** (-k / 2) of the tokens the estimates see
    seen = common["n"].to_numpy()
    levels = np.where(seen > 0, np.round(-2 * np.log2(np.maximum(seen, 1) / max(kept, 1))), _UNSEEN).astype(np.int64)
    share = documents.sparkSession.sparkContext.broadcast(
        (model.words, np.append(seen, 0), np.append(model.counts, 0), np.append(levels, _RARE)))
    kinds = ["context", "context_n", "context_uses", "level"]
    by_pair = materialize(rows.mapInArrow(
        partial(_count_pairs, common=share), "pair long, context long, context_n long, context_uses long, level long, n long, back long").groupBy(
        "pair").agg(*[F.max(c).alias(c) for c in kinds], F.sum("n").alias("n"), F.sum("back").alias("back")), "pair-counts")
    contexts = counted.where((F.col("n") + F.col("back")) < COMMON * tokens).select(
        F.col("word").alias("context"), F.col("n").alias("context_n"), (F.col("n") + F.col("back")).alias("context_uses"))
    columns = ["pair", "context_n", "context_uses", "level", "n", "back"]
    after_common = by_pair.where("context_uses > 0").select(*columns)
    pairs = after_common.unionByName(
        by_pair.where("context_uses = 0").drop("context_n", "context_uses").join(contexts, "context").select(*columns))

    # held-back uses by context bucket, level of the word and level of the pair's share (eight to a factor of two)
    held = pairs.where("back > 0").groupBy(
        F.when(F.col("context_uses") < COMMON * tokens, 0).otherwise(F.least(F.lit(BUCKETS - 1), F.greatest(F.lit(1), F.floor(
            F.log2(F.col("context_uses") / (COMMON * max(tokens, 1)))) + 1))).cast("long").alias("bucket"), "level",
        F.when(F.col("n") > 0, F.round(-8 * F.log2(F.col("n") / F.col("context_n")))).otherwise(-1.0).alias("pair_level")).agg(
        F.sum("back").alias("back")).toPandas()
    bucket, level, pair_level, back = (held[c].to_numpy() for c in ("bucket", "level", "pair_level", "back"))

    rare = counted.where((F.col("n") + F.col("back")) < COMMON * tokens).agg(
        F.sum("back"), F.sum(F.when(F.col("n") == 0, F.col("back"))),
        F.sum(F.when(F.col("n") > 0, F.col("back") * F.log(F.col("n"))))).first()
    rare_uses, never, logs = (x or 0 for x in rare)
    typical = np.exp(logs / (rare_uses - never)) / max(kept, 1) if rare_uses > never else 0.0
    p = np.zeros((len(held), 3))
    p[:, 0] = np.where(pair_level < 0, 0.0, 2.0 ** (-pair_level / 8))
    p[:, 1] = np.where(level == _UNSEEN, 0.0, np.where(level == _RARE, typical, 2.0 ** (-level / 2)))
    p[:, 2] = 1 / (distinct + 1)
    doubtful = (level == _RARE) & (pair_level < 0)  # rare words in new pairs are partly seen, partly new to the estimates
    part = min(never / max(back[doubtful].sum(), 1), 1.0)
    model.weights = learn_weights(np.concatenate([p, p[doubtful] * [1, 0, 1]]),
                                  np.concatenate([back * np.where(doubtful, 1 - part, 1.0), back[doubtful] * part]),
                                  np.concatenate([bucket, bucket[doubtful]]))
    uses = (F.col("n") + F.col("back")).alias("uses")
    model.all_pairs = pairs.select("pair", uses, "context_uses")
    top = after_common.select("pair", uses, "context_uses").where(F.col("uses") >= COMMON_PAIR * tokens).toPandas().sort_values("pair")
    model.pairs, model.pair_share = top["pair"].to_numpy(), (top["uses"] / top["context_uses"]).to_numpy()
    return model, counted.select("word", (F.col("n") + F.col("back")).alias("n"))


def _score(batches, model):
    """Per text: its sums over common words and pairs, and the tokens left to look up.

    ``late`` holds the pairs of those tokens, ``buckets`` their context buckets, ``uses`` the
    uses of their words if common, ``rare`` the words if not.
    """
    own = model.value
    index, pair_index = pd.Index(own.words), pd.Index(own.pairs)
    uniform = 1 / (own.distinct + 1)
    counts = np.append(own.counts, 0)
    for batch in batches:
        for part in slices(batch):
            tokens, bounds = tokens_of(hash_words(part.column("text")))
            known = index.get_indexer(tokens.view(np.int64))
            bucket = own.bucket(np.append(index.get_indexer([END.view(np.int64)]), known[:-1]))
            pair = _pairs(tokens)
            at = pair_index.get_indexer(pair)
            weight = own.weights[bucket]
            p = weight[:, 0] * np.append(own.pair_share, 0)[at] + weight[:, 1] * counts[known] / max(own.tokens, 1) + weight[:, 2] * uniform
            base = np.log10((counts[known] + 1) / (own.tokens + own.distinct + 1))
            sums = [np.diff(np.append(0, np.cumsum(np.where(found, x, 0)))[bounds])
                    for found, x in ((known >= 0, base), (at >= 0, np.log10(p)), (known >= 0, np.ones(len(p))))]
            late = np.flatnonzero(at < 0)
            ends = pa.array(np.append(0, np.cumsum(at < 0))[bounds], pa.int32())
            lists = [pa.array(pair[late]), pa.array(bucket[late].astype(np.int8)), pa.array(counts[known[late]]),
                     pa.array(tokens[late].view(np.int64), mask=known[late] >= 0)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums[2].astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]),
                 *(pa.ListArray.from_arrays(ends, x) for x in lists)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "late", "buckets", "uses", "rare"])


def score_documents(documents: DataFrame, model: MixtureModel, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``documents (doc_id, text, ...)``.

    Tokens are the words (A-Z in lower case) and one end per text, so a NULL or
    empty text has one token. ``base_score`` is the log10 probability under
    add-one word counts, ``score`` under the mixture. Other columns are ignored;
    rows repeating a ``doc_id`` are scored one by one.
    """
    share = documents.sparkSession.sparkContext.broadcast(replace(model, all_pairs=None))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lists = ["late", "buckets", "uses", "rare"]
    first = materialize(rows.mapInArrow(
        partial(_score, model=share), "doc_id long, n_tokens long, n_known long, base_score double, score double, late array<long>, "
                                      "buckets array<byte>, uses array<long>, rare array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "scored-texts")
    late = first.select("row", F.explode(F.arrays_zip(*lists)).alias("r")).select(
        "row", F.col("r.late").alias("pair"), F.col("r.buckets").cast("int").alias("bucket"), F.col("r.uses").alias("n"), F.col("r.rare").alias("word"))
    rare_counts = counts.where(F.col("n") < COMMON * model.tokens)
    rare = late.where("word is not null").drop("n").join(rare_counts, "word", "left").select(
        "row", "pair", "bucket", F.coalesce("n", F.lit(0)).alias("n"), F.lit(True).alias("rare"))
    words = late.where("word is null").select("row", "pair", "bucket", "n", F.lit(False).alias("rare")).unionByName(rare)
    weights = [F.element_at(F.lit(model.weights[:, k].tolist()), F.col("bucket") + 1) for k in range(3)]
    n = F.col("n")
    follows = F.coalesce(F.col("uses") / F.col("context_uses"), F.lit(0.0))
    late = words.join(model.all_pairs, "pair", "left").groupBy("row").agg(
        F.sum(F.when(F.col("rare"), F.log10((n + 1) / (model.tokens + model.distinct + 1)))).alias("more_base"),
        F.sum(F.log10(weights[0] * follows + weights[1] * n / max(model.tokens, 1) + weights[2] / (model.distinct + 1))).alias("more_score"),
        F.sum((F.col("rare") & (n > 0)).cast("long")).alias("more_known"))
    more = {c: F.coalesce(f"more_{c}", F.lit(0)) for c in ("base", "score", "known")}
    return first.drop(*lists).join(late, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more["known"]).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more["base"]).alias("base_score"), (F.col("score") + more["score"]).alias("score"))
