"""Stateful streaming jobs over the topic, the price table and the health samples.

* ``start_latest_prices``: newest price per asset by market time, a streaming
  aggregate in update mode written as versions;
* ``start_load_rate``: rows per minute of load time, same pattern, no
  watermark so late rows still count;
* ``start_dedupe``: drops envelopes published again within an hour of the
  first copy, with per-envelope state in the checkpoint;
* ``start_service_down``: service-down states maintained as samples arrive
  out of order; each batch re-evaluates only the ticks its samples can reach.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coinstream.operators import alerts as A
from coinstream.operators import parsing as P
from coinstream.sinks.files import read_batches, write_batch
from coinstream.sinks.versioned import write_version
from coinstream.sources.streams import read_messages, read_table_stream

LATEST_PRICE_DDL = "asset_id string, fetched_at timestamp, price_usd decimal(24,8), source string"
LOAD_RATE_DDL = "window_start timestamp, rows bigint"
DEDUPE_DDL = "partition int, offset bigint, envelope_id string, timestamp timestamp"
SERVICE_DOWN_DDL = ("eval_ts timestamp, job string, instance string, up int, firing_condition boolean, "
                    "state string, severity string")


def _run(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def latest_price_updates(messages: DataFrame) -> DataFrame:
    """Per asset, the loaded element with the greatest (fetched_at, partition, offset, pos)."""
    el = P.envelope_elements(P.parse_messages(messages)).where(
        F.col("reason").isNull() & F.col("asset_id").isNotNull())
    best = F.max_by(F.struct("fetched_at", "price_usd", "source"),
                    F.struct("fetched_at", "partition", "offset", "pos"))
    return el.groupBy("asset_id").agg(best.alias("b")).select("asset_id", "b.*")


def start_latest_prices(spark: SparkSession, source: str, target: str, checkpoint: str,
                        available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    agg = latest_price_updates(read_messages(spark, source))
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_version(df, target, bid))
    return _run(writer, checkpoint, available_now, interval)


def start_load_rate(spark: SparkSession, prices: str, target: str, checkpoint: str,
                    available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    rows = read_table_stream(spark, prices).where(F.col("ingestion_timestamp").isNotNull())
    agg = rows.groupBy(F.date_trunc("minute", "ingestion_timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"))
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_version(df, target, bid))
    return _run(writer, checkpoint, available_now, interval)


DEDUPE_WINDOW = dt.timedelta(hours=1)


def dedupe_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Messages with their envelope id; repeats of an id within an hour of its first copy dropped.

    With ``keep_value`` the message bytes travel along so the kept messages can
    feed the price load directly.
    """
    extra = ["value"] if keep_value else []
    ids = messages.select("partition", "offset", "timestamp", *extra, F.from_json(
        F.col("value").cast("string"), "struct<_id:string>")["_id"].alias("envelope_id"))
    cols = ["partition", "offset", "envelope_id", "timestamp", *extra]
    ddl = DEDUPE_DDL + (", value binary" if keep_value else "")
    loose = ids.where(F.col("envelope_id").isNull())
    keyed = ids.where(F.col("envelope_id").isNotNull())
    kept = keyed.groupBy("envelope_id").applyInPandasWithState(
        first_copy_filter(columns=cols), ddl, "first_ts timestamp, first_seen boolean", "append",
        GroupStateTimeout.NoTimeout)
    return loose.select(*cols).unionByName(kept)


def first_copy_filter(window: dt.timedelta = DEDUPE_WINDOW,
                      columns: tuple | list = ("partition", "offset", "envelope_id", "timestamp")):
    """Per-envelope state function: keep the first copy and copies more than ``window`` after it.

    Built as a closure so the function travels to the Python workers by value
    and needs no package installed there.
    """
    def keep(key, batches, state: GroupState):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames).sort_values(["timestamp", "partition", "offset"], kind="stable")
        if state.exists:
            first = pd.Timestamp(state.get[0])
            kept = rows[rows["timestamp"] > first + window]
        else:
            first = rows["timestamp"].iloc[0]
            mask = (rows["timestamp"] > first + window).to_numpy().copy()
            mask[0] = True
            kept = rows[mask]
            state.update((first.to_pydatetime(), True))
        yield kept[list(columns)]
    return keep


def start_dedupe(spark: SparkSession, source: str, target: str, checkpoint: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    kept = dedupe_messages(read_messages(spark, source))
    writer = kept.writeStream.outputMode("append").foreachBatch(lambda df, bid: write_batch(df, target, bid))
    return _run(writer, checkpoint, available_now, interval)


STEP, LOOKBACK, HOLD = 15, 300, 60


def _service_down_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store the batch's samples, then re-evaluate every tick they can influence.

    A sample at ``ts`` changes values at ticks in ``[ts, ts + lookback)`` and
    states up to ``hold`` later; ticks after the previous end are new. Those
    ticks are recomputed from stored samples reaching back one lookback plus
    one hold (the sample store is partitioned by day, so only the days
    touched are read), and written as this batch's version of them.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    (batch.withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy("day")
     .parquet(f"{store}/samples/batch_id={batch_id}"))
    span = batch.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
    if span["lo"] is None:
        batch.unpersist()
        return
    second = A.MICROS_PER_SECOND  # all times below are epoch microseconds, so no time zone comes in
    step = STEP * second
    progress = read_batches(spark, f"{store}/progress", "end long, batch_id int")
    previous = progress.where(F.col("batch_id") < batch_id).agg(F.max("end")).first()[0]
    end = max(span["hi"], previous or 0) // step * step
    lowest = -(-span["lo"] // step) * step
    start = lowest if previous is None else min(lowest, previous + step)

    def at(micros: int) -> Column:
        return F.timestamp_micros(F.lit(micros).cast("long"))

    needed = at(start - (LOOKBACK + HOLD) * second)
    samples = spark.read.parquet(f"{store}/samples").where(
        (F.col("batch_id") <= batch_id) & (F.col("day") >= F.to_date(needed)) & (F.col("ts") > needed) & (F.col("ts") <= at(end)))
    states = A.service_down(samples.drop("batch_id", "day"), at(start - HOLD * second), at(end))
    write_batch(states.where(F.col("eval_ts") >= at(start)), f"{store}/states", batch_id)
    write_batch(spark.createDataFrame([(end,)], "end long"), f"{store}/progress", batch_id)
    batch.unpersist()


def start_service_down(spark: SparkSession, samples: str, store: str, checkpoint: str,
                       available_now: bool = False, interval: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = read_messages(spark, samples, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _service_down_batch(df, bid, store))
    return _run(writer, checkpoint, available_now, interval)
