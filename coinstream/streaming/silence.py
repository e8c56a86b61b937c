"""Alerts on silence: the absence of rows, told while no rows arrive.

A stream only moves when data does, so it can't tell that data stopped. Here the
data streams do no more than note at which ticks they saw rows: one small row per tick,
however many rows arrive and in whatever order. A clock of its own, a stream that ticks by
itself, judges these notes up to the present moment.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstream.functions.timefn import ceil_to, floor_to
from coinstream.operators import alerts as A
from coinstream.sinks.files import read_batches, write_batch
from coinstream.sources.streams import read_table_stream

SEEN_DDL = "source string, tick timestamp, least timestamp, greatest timestamp"
CHANGES_DDL = "alertname string, eval_ts timestamp, from_state string, to_state string"
STEPS = {"prices": 60, "health": 15}


def _watch(rows: DataFrame, source: str, ts: str, watched, store: str, checkpoint: str, interval: str | None) -> StreamingQuery:
    """Note the ticks at which ``source`` delivered ``watched`` rows; other rows only widen its time range."""
    def note(batch: DataFrame, batch_id: int) -> None:
        tick = F.when(watched, ceil_to(F.col(ts), STEPS[source]))
        seen = batch.where(F.col(ts).isNotNull()).groupBy(tick.alias("tick")).agg(F.min(ts).alias("least"), F.max(ts).alias("greatest"))
        write_batch(seen.select(F.lit(source).alias("source"), "tick", "least", "greatest"), f"{store}/{source}", batch_id)

    writer = rows.writeStream.foreachBatch(note).option("checkpointLocation", f"{checkpoint}/{source}")
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def watch_sources(spark: SparkSession, prices: str, health: str, store: str, checkpoint: str, job: str = "airflow",
                  interval: str | None = None) -> list[StreamingQuery]:
    """Read both tables as streams; without ``interval`` they end once all stored rows are seen."""
    return [_watch(read_table_stream(spark, prices), "prices", A.TS, F.lit(True), store, checkpoint, interval),
            _watch(read_table_stream(spark, health), "health", "ts", F.col("job") == job, store, checkpoint, interval)]


def silence_changes(spark: SparkSession, store: str, until=None) -> DataFrame:
    """State changes of both silence alerts from the first row seen up to ``until``.

    By default the clock stands 30 minutes after the newest row of either source.
    """
    seen = {s: read_batches(spark, f"{store}/{s}", SEEN_DDL).select("source", "tick", "least", "greatest") for s in STEPS}
    if until is None:
        newest = seen["prices"].unionByName(seen["health"]).agg(F.max("greatest").alias("at"))
        until = newest.select(floor_to(F.col("at") + F.expr("INTERVAL 30 MINUTES"), 60)).first()[0]
    starts = {s: rows.agg(floor_to(F.min("least"), STEPS[s])).first()[0] for s, rows in seen.items()}
    found = [spark.createDataFrame([], CHANGES_DDL)]
    if starts["prices"] is not None:
        states = A.ingestion_stalled(seen["prices"].select(F.col("tick").alias(A.TS)), starts["prices"], until)
        found.append(A.transitions(states, [], STEPS["prices"], until).select(F.lit("IngestionStalled").alias("alertname"), "*"))
    if starts["health"] is not None:
        ticks = seen["health"].select(F.col("tick").alias("ts"), F.lit("watched").alias("job")).where("ts is not null")
        states = A.series_absent(ticks, "watched", starts["health"], until)
        found.append(A.transitions(states, [], STEPS["health"], until).select(F.lit("AirflowAbsent").alias("alertname"), "*"))
    out = found[0]
    for changes in found[1:]:
        out = out.unionByName(changes)
    return out


def start_clock(spark: SparkSession, store: str, alerts: str, checkpoint: str, interval: str = "1 minute", now=None) -> StreamingQuery:
    """Judge the sources every ``interval``, rows or no rows, and add new state changes to the table ``alerts``.

    ``now`` gives the present moment as a timestamp column, by default the clock on the wall.
    """
    def judge(_: DataFrame, batch_id: int) -> None:
        at = now() if now else F.timestamp_micros(F.lit(time.time_ns() // 1000))
        until = spark.range(1).select(floor_to(at, 15)).first()[0]
        known = read_batches(spark, alerts, CHANGES_DDL)
        if "batch_id" in known.columns:
            known = known.where(F.col("batch_id") != batch_id)
        write_batch(silence_changes(spark, store, until).join(known, ["alertname", "eval_ts", "to_state"], "left_anti").select(
            "alertname", "eval_ts", "from_state", "to_state"), alerts, batch_id)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return ticks.writeStream.foreachBatch(judge).option("checkpointLocation", f"{checkpoint}/clock").trigger(processingTime=interval).start()
