"""Alerts on silence: equal to the backtest in any order of arrival, and raised while nothing arrives."""

import datetime as dt
import time

from pyspark.sql import functions as F

from coinstream.operators import alerts as A
from coinstream.plans.streams import stream_silence_alerts
from coinstream.sinks.files import read_batches
from coinstream.sources import read_prices, read_table
from coinstream.streaming import silence


def bag(rows):
    return sorted((r.alertname, r.eval_ts, r.from_state, r.to_state) for r in rows.collect())


def test_changes_equal_the_backtest_and_survive_a_restart(spark, sf0001, scratch):
    prices, health = read_prices(spark, sf0001), read_table(spark, sf0001, "health_samples")
    newest = max(prices.agg(F.max(A.TS)).first()[0], health.agg(F.max("ts")).first()[0])
    until = (newest + dt.timedelta(minutes=30)).replace(second=0, microsecond=0)
    want = A.transitions(A.ingestion_stalled(prices, end=until), [], 60, until).withColumn("alertname", F.lit("IngestionStalled")).unionByName(
        A.transitions(A.series_absent(health, end=until), [], 15, until).withColumn("alertname", F.lit("AirflowAbsent")))
    want = bag(want)
    assert {max(w for w in want if w[0] == name)[3] for name in ("IngestionStalled", "AirflowAbsent")} == {"firing"}
    assert bag(stream_silence_alerts(spark, sf0001)) == want
    for part in range(3):  # rows arrive out of order, with a restart after each part
        prices.where(F.col("id") % 3 == part).write.mode("append").parquet(f"{scratch}/prices")
        health.where(F.xxhash64("ts") % 3 == part - 1).write.mode("append").parquet(f"{scratch}/health")
        for query in silence.watch_sources(spark, f"{scratch}/prices", f"{scratch}/health", f"{scratch}/seen", f"{scratch}/ck"):
            query.awaitTermination()
    rest = health.where(~(F.xxhash64("ts") % 3).isin(-1, 0, 1))
    rest.write.mode("append").parquet(f"{scratch}/health")
    for query in silence.watch_sources(spark, f"{scratch}/prices", f"{scratch}/health", f"{scratch}/seen", f"{scratch}/ck"):
        query.awaitTermination()
    assert bag(silence.silence_changes(spark, f"{scratch}/seen")) == want


def test_the_clock_raises_an_alert_without_any_row(spark, scratch):
    start = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(start,)], f"{A.TS} timestamp").write.parquet(f"{scratch}/prices")
    spark.createDataFrame([(start, "airflow")], "ts timestamp, job string").write.parquet(f"{scratch}/health")
    for query in silence.watch_sources(spark, f"{scratch}/prices", f"{scratch}/health", f"{scratch}/seen", f"{scratch}/ck"):
        query.awaitTermination()
    clock = silence.start_clock(spark, f"{scratch}/seen", f"{scratch}/alerts", f"{scratch}/ck", "1 second",
                                now=lambda: F.lit(start + dt.timedelta(hours=1)))
    for _ in range(120):
        got = read_batches(spark, f"{scratch}/alerts", silence.CHANGES_DDL) if clock.lastProgress else None
        if got is not None and got.where("to_state = 'firing'").count() == 2:
            break
        time.sleep(1)
    clock.stop()
    assert {(r.alertname, r.eval_ts) for r in got.where("to_state = 'firing'").collect()} == {
        ("IngestionStalled", start + dt.timedelta(minutes=15)), ("AirflowAbsent", start + dt.timedelta(minutes=10))}
