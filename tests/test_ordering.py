import random

from pyspark.sql import functions as F

from coinstream.operators.asof import asof_latest
from coinstream.operators.ordering import number_rows


def _rows(n=3000, seed=5):
    rnd = random.Random(seed)
    # a third of the rows share one key, as a hot asset would
    return [(i, "hot" if i % 3 == 0 else f"k{rnd.randrange(50)}", rnd.randrange(1000)) for i in range(n)]


def test_distributed_numbering_matches_sorted_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, key string, v int").repartition(7)
    got = {r["id"]: r["n"] for r in number_rows(df, [F.asc("key"), F.desc("v"), F.asc("id")], "n", 5).collect()}
    want = sorted(rows, key=lambda r: (r[1], -r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_asof_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(11)
    refs = [(k, t, i, float(rnd.randrange(100))) for i, (k, t) in enumerate(
        [("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(5)}", rnd.randrange(10_000)) for _ in range(2000)])]
    probes = [(j, "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(6)}", rnd.randrange(-50, 10_050))
              for j in range(800)]
    rdf = spark.createDataFrame(refs, "key string, t long, o int, v double").withColumn(
        "t", F.timestamp_seconds("t"))
    pdf = spark.createDataFrame(probes, "pid int, key string, t long").withColumn("t", F.timestamp_seconds("t"))
    got = {r["pid"]: r["found"] for r in asof_latest(pdf, rdf, ["key"], "t", "t", "o", "v", "found", chunks=6).collect()}
    want = {}
    for pid, key, t in probes:
        cands = [(rt, ro, v) for k, rt, ro, v in refs if k == key and rt <= t]
        want[pid] = max(cands)[2] if cands else None
    assert got == want
