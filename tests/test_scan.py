"""Ordered scans against plain loops, with one series cut into many chunks."""

import random

from pyspark.sql import functions as F

from coinstream.operators.scan import in_chunks, last_marked, neighbours
from coinstream.plans.lake import relay_cursor_run


def test_neighbours_and_marks_cross_chunks(spark):
    rng = random.Random(2)
    rows = [("hot" if i % 3 else f"s{i % 7}", i, rng.random() < 0.02) for i in rng.sample(range(5000), 900)]
    ranged = in_chunks(spark.createDataFrame(rows, "k string, t int, m boolean"), ["k"], ["t"], 40)
    assert ranged.where("k = 'hot'").select("_chunk").distinct().count() > 5
    linked = neighbours(ranged, ["k"], ["t"], F.struct("t"))
    got = {(r.k, r.t): (r.previous and r.previous.t, r.next and r.next.t, r.seen)
           for r in last_marked(linked, ["k"], ["t"], F.when(F.col("m"), F.col("t")), "seen").collect()}
    assert len(got) == len(rows)
    for key in {k for k, _, _ in rows}:
        own, seen = sorted((t, m) for k, t, m in rows if k == key), None
        for i, (t, marked) in enumerate(own):
            seen = t if marked else seen
            assert got[key, t] == (own[i - 1][0] if i else None, own[i + 1][0] if i + 1 < len(own) else None, seen)


def test_a_relay_without_late_documents_sends_all_at_once(spark, sf0001):
    runs = relay_cursor_run(spark, sf0001, late=0).groupBy("run").count().collect()
    assert [r.run for r in runs] == [1]
