import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F

from coinstream.operators import alerts as A
from coinstream.operators import parsing as P
from coinstream.plans import alerts as AL
from coinstream.plans import lake as LK
from coinstream.plans import streams
from coinstream.plans import tables as TB
from coinstream.sinks.versioned import current_rows
from coinstream.streaming import state
from tests.compare import assert_same_rows, duck


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_dedupe_matches_brute_force(spark, data_root):
    base = f"{data_root}/sf0.1"
    msgs = spark.read.parquet(f"{base}/topic_messages.parquet").collect()
    groups, want = {}, set()
    for m in msgs:
        try:
            env_id = json.loads(m["value"].decode())["_id"] if m["value"] is not None else None
        except ValueError:
            env_id = None
        if env_id is None:
            want.add((m["partition"], m["offset"]))
        else:
            groups.setdefault(env_id, []).append(m)
    for copies in groups.values():
        copies.sort(key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
        first = copies[0]["timestamp"]
        want.add((copies[0]["partition"], copies[0]["offset"]))
        for m in copies[1:]:
            if m["timestamp"] > first + dt.timedelta(hours=1):
                want.add((m["partition"], m["offset"]))
    got = {(r["partition"], r["offset"]) for r in streams.stream_dedupe_messages(spark, base).collect()}
    assert got == want


def test_latest_prices_match_batch(spark, data_root):
    base = f"{data_root}/sf0.01"
    el = P.envelope_elements(P.parse_messages(spark.read.parquet(f"{base}/topic_messages.parquet"))).where(
        F.col("reason").isNull() & F.col("asset_id").isNotNull()).collect()
    best = {}
    for r in el:
        k = (r["fetched_at"], r["partition"], r["offset"], r["pos"])
        if r["asset_id"] not in best or k > best[r["asset_id"]][0]:
            best[r["asset_id"]] = (k, r["price_usd"], r["source"])
    got = {r["asset_id"]: (r["fetched_at"], r["price_usd"], r["source"])
           for r in streams.stream_latest_prices(spark, base).collect()}
    assert got == {a: (v[0][0], v[1], v[2]) for a, v in best.items()}


def test_load_rate_matches_batch(spark, data_root):
    base = f"{data_root}/sf0.01"
    want = {r[0]: r[1] for r in spark.read.parquet(f"{base}/price_rows.parquet").where(
        "ingestion_timestamp IS NOT NULL").groupBy(F.date_trunc("minute", "ingestion_timestamp")).count().collect()}
    got = {r["window_start"]: r["rows"] for r in streams.stream_load_rate(spark, base).collect()}
    assert got == want


def test_service_down_stream_over_shuffled_batches_equals_batch(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    samples = spark.read.parquet(f"{base}/health_samples.parquet")
    src = os.path.join(scratch, "samples")
    # arrive in several files, each out of time order, with a restart in the middle
    chunks = samples.withColumn("_c", F.floor(F.rand(7) * 5)).orderBy(F.rand(3))
    for c in range(5):
        chunks.where(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(f"{src}/part{c}")
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    for _ in range(2):
        state.start_service_down(spark, f"{src}/*", store, ck, available_now=True,
                                 max_files_per_trigger=1).awaitTermination()
    got = current_rows(spark, f"{store}/states", ["eval_ts", "job", "instance"], state.SERVICE_DOWN_DDL)
    want = A.service_down(samples)
    cols = want.columns
    assert got.select(cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(cols)).count() == 0


def test_deduped_stream_load_skips_repeats(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    from coinstream.streaming import loads
    q = loads.start_stream_load(spark, f"{base}/topic_messages.parquet", f"{scratch}/p", f"{scratch}/q",
                                f"{scratch}/ck", available_now=True, dedupe=True)
    q.awaitTermination()
    kept = {(r["partition"], r["offset"]) for r in streams.stream_dedupe_messages(spark, base).collect()}
    loaded = {(r["partition"], r["offset"]) for r in spark.read.parquet(f"{scratch}/p").collect()}
    assert loaded <= kept
    full = P.stream_price_rows(P.parse_messages(spark.read.parquet(f"{base}/topic_messages.parquet")))
    keys = spark.createDataFrame(sorted(kept), "partition int, offset bigint")
    assert spark.read.parquet(f"{scratch}/p").count() == full.join(keys, ["partition", "offset"]).count()

SQL_CASES = [
    (streams.stream_load_rate, streams.STREAM_LOAD_RATE_SQL),
    (streams.stream_dedupe_messages, streams.STREAM_DEDUPE_MESSAGES_SQL),
    (streams.stream_service_down_states, AL.SERVICE_DOWN_ALERT_SQL),
    (TB.write_prices_partitioned, TB.WRITE_PRICES_PARTITIONED_SQL),
    (LK.rank_churn, LK.RANK_CHURN_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_final_tables_match_sql(spark, data_root, job, sql):
    base = f"{data_root}/sf0.01"
    assert_same_rows(job(spark, base), duck(base), sql)
