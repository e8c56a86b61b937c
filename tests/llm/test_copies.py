"""Exact copies, near copies, shards and mixtures against brute force on small made-up rows."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from coinstream.llm.bloom import bits_for, drop_rows, keep_rows
from coinstream.llm.exact_dedup import drop_copies, resolve_copies
from coinstream.llm.mixing import leaf_budgets, mix_sources, share_budget
from coinstream.llm.ngram_join import link_near_duplicates
from coinstream.llm.sharding import assign_shards, even_cuts, smallest_capacity
from coinstream.session import materialize
from tests.llm.rows import empty_documents, made_up_documents, repeated_rows


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    docs, rows = made_up_documents(spark)
    sets = {d: shingles(t, size) for d, t in rows}
    component = {d: d for d in sets}
    for a, b in sorted(combinations(sorted(sets), 2)):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs, size, percent).collect()}
    assert got == {d: (len(sets[d]), component[d]) for d in sets}


def test_near_duplicates_of_odd_tables(spark):
    assert link_near_duplicates(empty_documents(spark)).count() == 0
    got = Counter((r.doc_id, r.component_id) for r in link_near_duplicates(repeated_rows(spark)).collect())
    assert got == {(1, 1): 3, (None, None): 2}


def test_copies_match_a_dictionary(spark):
    docs, rows = made_up_documents(spark)
    groups = defaultdict(list)
    for d, t in rows:
        groups["".join((t or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"}))].append((-len(t or ""), d))
    want = {}
    for key, members in groups.items():
        keep = min(members)[1]
        for _, d in members:
            want[d] = (keep, len(members), d == keep, hashlib.sha256(key.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in resolve_copies(docs).collect()} == want
    assert {r.doc_id: tuple(r)[1:] for r in resolve_copies(docs, bits=64).collect()} == want  # a full filter costs time only
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, w in want.items() if w[2]}


def test_filter_grows_with_the_rows():
    assert [bits_for(n) for n in (0, 1000, 1 << 20, 5_000_000, 10**9)] == [1 << 23, 1 << 23, 1 << 24, 1 << 27, 1 << 27]


def test_copies_of_odd_tables(spark):
    assert resolve_copies(empty_documents(spark)).count() == 0
    got = Counter((r.doc_id, r.keep_id, r.group_size) for r in resolve_copies(repeated_rows(spark)).collect())
    assert got == {(1, 1, 5): 3, (None, 1, 5): 2}


def test_shards_keep_groups_and_reach_the_smallest_capacity(spark):
    docs, rows = made_up_documents(spark)
    text = dict(rows)
    got = assign_shards(docs, 5).collect()
    assert len(got) == len(rows)
    size, where, slots = Counter(), {}, defaultdict(list)
    for r in got:
        t = text[r.doc_id] or ""
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes", None)
        assert where.setdefault(t, r.shard) == r.shard
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    order = docs.groupBy(F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("s")).collect()
    line = [r.s for r in sorted(order, key=lambda r: r.h & (1 << 64) - 1)]
    assert max(size.values()) == smallest_capacity(line, 5)
    assert assign_shards(empty_documents(spark)).count() == 0
    assert assign_shards(repeated_rows(spark)).select("shard", "slot").distinct().count() == 5


def test_smallest_capacity_of_known_lines():
    assert smallest_capacity([7, 2, 5, 10, 8], 2) == 18
    assert smallest_capacity([1, 4, 4], 3) == 4
    assert smallest_capacity([], 4) == 0


def test_shortages_go_to_siblings_first():
    assert share_budget(90, {"a": 10, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 2}) == pytest.approx(
        {"a": 10, "b": 80 / 3, "c": 160 / 3})
    tokens = {("x", "en"): 10, ("x", "de"): 1000, ("y", "en"): 1000}
    got = leaf_budgets(200, tokens, ({}, {}), 1)
    assert got == pytest.approx({("x", "en"): 10, ("x", "de"): 90, ("y", "en"): 100})
    assert leaf_budgets(4000, tokens, ({}, {"de": 0}), 2) == pytest.approx(
        {("x", "en"): 20, ("x", "de"): 0, ("y", "en"): 2000})


def test_mixture_meets_budgets_from_below(spark):
    docs, rows = made_up_documents(spark)
    levels, weights = {"lang": F.col("lang"), "source": F.col("source")}, ({"en": 3.0}, {"web": 2.0})
    words = {d: len((t or "").split()) for d, t in rows}
    meta = {r.doc_id: (r.lang or "", r.source or "") for r in docs.collect()}
    tokens = Counter()
    for d, n in words.items():
        tokens[meta[d]] += n
    budgets = leaf_budgets(0.5 * sum(tokens.values()), tokens, weights, 2)
    mixed = mix_sources(docs, levels, weights, 0.5, epochs=2)
    assert mixed.columns == [*docs.columns, "copies"]
    used = Counter()
    for r in mixed.collect():
        used[meta[r.doc_id]] += r.copies * words[r.doc_id]
    for leaf, budget in budgets.items():
        longest = max(words[d] for d in words if meta[d] == leaf)
        assert budget - longest - 1 < used[leaf] <= budget + 1e-6
    assert mix_sources(empty_documents(spark), levels, weights, 0.5).count() == 0
    assert mix_sources(repeated_rows(spark), levels, weights, 1.0).count() == 5


def test_copies_are_judged_by_row(spark):
    kind = "doc_id long, text string, bitmap string, _0 int"
    rows = [(1, "a copy", "x", 1), (1, "a text of its own", "x", 2), (2, "a  copy", "y", 3), (None, "no id", "y", 4), (None, "no id", "z", 5),
            (3, "twice", "z", 6), (3, "tw ice", "z", 7), (4, None, None, None), (5, "", None, None)]
    kept = drop_copies(spark.createDataFrame(rows, kind))
    assert kept.columns == ["doc_id", "text", "bitmap", "_0"]
    got = kept.collect()
    assert sorted("".join((r.text or "").split()) for r in got) == ["", "acopy", "atextofitsown", "noid", "twice"]
    assert {(r.doc_id, r.text) for r in got} >= {(1, "a text of its own"), (2, "a  copy"), (3, "tw ice"), (4, None)}


def test_only_rows_that_the_filter_lets_through_are_shuffled(spark):
    rows = materialize(spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")), "rows")
    few = rows.where("doc_id % 400 = 0").select("doc_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for change, left in ((drop_rows, 997), (keep_rows, 3)):
            changed = change(rows, few, "doc_id")
            plan = changed._jdf.queryExecution().optimizedPlan().toString()
            assert plan.index("_key") < plan.rindex("get(_bitmap")  # the filter lies below the join
            assert changed.count() == left
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_very_large_group_leaves_the_other_shards_even(spark):
    rows = [(i, f"text {i} " + "word " * (i % 40)) for i in range(3000)]
    total = sum(len(t) + 1 for _, t in rows)
    rows += [(5000 + i, "x" * 999) for i in range(total // 2000)]
    placed = assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    small, large = sorted(r.n for r in placed)[:-1], max(r.n for r in placed)
    assert len(placed) == 16 and large == total // 2000 * 1000
    assert max(small) < 1.05 * min(small)


def test_even_cuts_stay_within_the_capacity():
    assert even_cuts([0, 4, 8, 12, 16], 8, 2) == [2]
    assert even_cuts([0, 9, 10, 11, 12, 13, 14], 9, 3) == [1, 4]
    assert even_cuts([0, 3, 6, 9, 12, 15], 6, 3) == [2, 4]
    assert even_cuts([0, 5, 6, 7, 12], 7, 2) in ([2], [3])
