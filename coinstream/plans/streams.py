"""Streaming jobs run to completion over a stored copy of their source.

Each job starts its streaming query with a fresh checkpoint under the
session's checkpoint root, drains what is available, and returns the final
table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.session import run_folder
from coinstream.sinks.files import read_batches
from coinstream.sinks.versioned import current_rows
from coinstream.sources.tables import table_path
from coinstream.streaming import loads, silence, state


def stream_messages_to_prices(spark: SparkSession, base: str) -> DataFrame:
    """Final price rows of the NULL-keeping stream load over the whole topic."""
    run = run_folder(spark, "stream_messages_to_prices")
    q = loads.start_stream_load(spark, table_path(base, "topic_messages"), f"{run}/prices", f"{run}/quarantine",
                                f"{run}/checkpoint", available_now=True)
    q.awaitTermination()
    return read_batches(spark, f"{run}/prices", loads.LOADED_DDL).drop("batch_id")


def drain_messages_to_prices(spark: SparkSession, base: str) -> DataFrame:
    """Final price rows of the zero-filling catch-up load over the whole topic."""
    run = run_folder(spark, "drain_messages_to_prices")
    q = loads.start_drain_load(spark, table_path(base, "topic_messages"), f"{run}/prices", f"{run}/rejects",
                               f"{run}/stats", f"{run}/checkpoint")
    q.awaitTermination()
    return read_batches(spark, f"{run}/prices", loads.LOADED_DDL).drop("batch_id")


def drain_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows loaded and skipped per message and in total, for two catch-up runs that share one committed position."""
    folder = run_folder(spark, "drain_run_report")
    reports = []
    for run in (1, 2):
        stats = f"{folder}/stats-{run}"
        loads.start_drain_load(spark, table_path(base, "topic_messages"), f"{folder}/prices", f"{folder}/rejects",
                               stats, f"{folder}/checkpoint").awaitTermination()
        messages = read_batches(spark, stats, loads.STATS_DDL).drop("batch_id")
        counts = messages.columns[2:]
        total = messages.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]).select(
            F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), *counts)
        reports.append(messages.unionByName(total).select(F.lit(run).alias("run"), "*"))
    return reports[0].unionByName(reports[1])


def stream_dedupe_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages kept after dropping envelopes re-published within an hour of their first copy."""
    run = run_folder(spark, "stream_dedupe_messages")
    state.start_dedupe(spark, table_path(base, "topic_messages"), f"{run}/kept", f"{run}/checkpoint",
                       available_now=True).awaitTermination()
    return read_batches(spark, f"{run}/kept", state.DEDUPE_DDL).drop("batch_id")


def stream_latest_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each asset's latest known price by market time, maintained from the message stream."""
    run = run_folder(spark, "stream_latest_prices")
    state.start_latest_prices(spark, table_path(base, "topic_messages"), f"{run}/latest", f"{run}/checkpoint",
                              available_now=True).awaitTermination()
    return current_rows(spark, f"{run}/latest", ["asset_id"], state.LATEST_PRICE_DDL)


def stream_load_rate(spark: SparkSession, base: str) -> DataFrame:
    """Rows loaded per minute of load time, maintained from the price table read as a stream."""
    run = run_folder(spark, "stream_load_rate")
    state.start_load_rate(spark, table_path(base, "price_rows"), f"{run}/rate", f"{run}/checkpoint",
                          available_now=True).awaitTermination()
    return current_rows(spark, f"{run}/rate", ["window_start"], state.LOAD_RATE_DDL)


def stream_service_down_states(spark: SparkSession, base: str) -> DataFrame:
    """Service-down states maintained over arriving health samples."""
    run = run_folder(spark, "stream_service_down_states")
    state.start_service_down(spark, table_path(base, "health_samples"), f"{run}/store", f"{run}/checkpoint",
                             available_now=True).awaitTermination()
    return current_rows(spark, f"{run}/store/states", ["eval_ts", "job", "instance"], state.SERVICE_DOWN_DDL)


def stream_silence_alerts(spark: SparkSession, base: str, until=None) -> DataFrame:
    """State changes of the stalled-ingestion and absent-scheduler alerts, with a clock that runs on after the last row."""
    run = run_folder(spark, "stream_silence_alerts")
    for query in silence.watch_sources(spark, table_path(base, "price_rows"), table_path(base, "health_samples"), run, f"{run}/checkpoint"):
        query.awaitTermination()
    return silence.silence_changes(spark, run, until)


# DuckDB statements of the final tables the streaming jobs converge to.
STREAM_LOAD_RATE_SQL = """
SELECT date_trunc('minute', ingestion_timestamp) AS window_start, count(*) AS rows
FROM price_rows WHERE ingestion_timestamp IS NOT NULL GROUP BY 1"""

STREAM_DEDUPE_MESSAGES_SQL = """
WITH m AS (SELECT "partition", "offset", "timestamp",
                  CASE WHEN json_valid(try(decode(value))) THEN json_extract_string(decode(value), '$._id') END AS envelope_id
           FROM topic_messages),
f AS (SELECT *, min("timestamp") OVER (PARTITION BY envelope_id) AS first_ts,
             row_number() OVER (PARTITION BY envelope_id ORDER BY "timestamp", "partition", "offset") AS k FROM m)
SELECT "partition", "offset", envelope_id, "timestamp" FROM f
WHERE envelope_id IS NULL OR k = 1 OR "timestamp" > first_ts + INTERVAL 1 HOUR"""
