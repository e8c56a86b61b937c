"""Topic-to-price-table loads as Structured Streaming queries.

Both loads read the topic from a checkpointed position, transform each
micro-batch with the shared parsing operators and append it to the price
table through an idempotent per-batch sink:

* ``start_stream_load`` keeps NULLs and runs continuously (or drains what is
  available with ``available_now``);
* ``start_drain_load`` zero-fills, skips rows it cannot convert, and stops
  once everything after the committed position is loaded, so a rerun adds
  nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstream.operators import parsing as P
from coinstream.schemas import PRICE_VALUE_COLUMNS
from coinstream.sinks.files import write_batch
from coinstream.sinks.prices import append_prices
from coinstream.sources.streams import read_messages

LOADED_DDL = ("partition int, offset bigint, pos int, asset_id string, symbol string, name string, "
              "price_usd decimal(24,8), market_cap_usd decimal(24,2), volume_24h_usd decimal(24,2), "
              "change_percent_24h decimal(10,4), high_24h decimal(24,8), low_24h decimal(24,8), ath decimal(24,8), "
              "ath_change_percentage decimal(10,4), circulating_supply decimal(24,2), total_supply decimal(24,2), "
              "rank int, ingestion_timestamp timestamp")
QUARANTINE_DDL = "partition int, offset bigint, pos int, reason string, value string"
STATS_DDL = ("partition int, offset bigint, messages bigint, quarantined bigint, elements bigint, loaded bigint, "
             "skipped bigint")


def _load_time() -> Column:
    """Now, the same for all rows of a batch and whatever the driver's time zone."""
    return F.timestamp_micros(F.lit(time.time_ns() // 1000))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           interval: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def stream_load_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str, stamp: str = "load") -> None:
    """Load one micro-batch keeping NULLs; rejected rows and faulty messages go to quarantine."""
    parsed = P.parse_messages(batch).persist()
    load_ts = _load_time()
    write_batch(P.stream_price_rows(parsed, load_ts, stamp), target, batch_id)
    write_batch(P.quarantine(parsed), quarantine, batch_id)
    parsed.unpersist()


def start_stream_load(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                      fmt: str = "parquet", options: dict | None = None, available_now: bool = False,
                      interval: str | None = None, dedupe: bool = False, stamp: str = "load",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuous NULL-keeping load; with ``dedupe`` re-published envelopes are dropped first.

    ``stamp`` chooses load time (``"load"``) or market time (``"event"``) for
    ``ingestion_timestamp``.
    """
    stream = read_messages(spark, source, fmt, options, max_files_per_trigger)
    if dedupe:
        from coinstream.streaming.state import dedupe_messages

        stream = dedupe_messages(stream, keep_value=True)
    return _start(stream, lambda df, bid: stream_load_batch(df, bid, target, quarantine, stamp),
                  checkpoint, available_now, interval)


def start_table_load(spark: SparkSession, source: str, root: str, quarantine: str, checkpoint: str,
                     fmt: str = "parquet", options: dict | None = None, available_now: bool = False,
                     interval: str | None = None, load_ts=None) -> StreamingQuery:
    """Continuous NULL-keeping load into the price table at ``root`` that dashboard queries read.

    Each micro-batch is one batch of the table, so a retry or a restart adds nothing twice.
    ``load_ts`` is the stamp of all rows, by default the time at which their batch is loaded.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_messages(batch).persist()
        stamp = _load_time() if load_ts is None else F.lit(load_ts)
        append_prices(P.stream_price_rows(parsed, stamp).drop(*P.MESSAGE_KEY, "pos"), root, f"{checkpoint}/{batch_id}")
        write_batch(P.quarantine(parsed), quarantine, batch_id)
        parsed.unpersist()

    return _start(read_messages(spark, source, fmt, options), load, checkpoint, available_now, interval)


def drain_load_batch(batch: DataFrame, batch_id: int, target: str, rejects: str, stats: str) -> None:
    """Zero-filling load of one batch: rows, skipped rows and whole-message faults, and per-message counts."""
    parsed = P.parse_messages(batch, numbers="string", null_element_faults=True).persist()
    load_ts = _load_time()
    rows = P.drain_elements(parsed).persist()
    write_batch(rows.where(F.col("reason").isNull())
                .select(*P.MESSAGE_KEY, "pos", *PRICE_VALUE_COLUMNS, load_ts.alias("ingestion_timestamp")),
                target, batch_id)
    skipped = rows.where(F.col("reason").isNotNull()).select(*P.MESSAGE_KEY, "pos", "reason")
    faults = (parsed.where(F.col("fault").isNotNull())
              .select(*P.MESSAGE_KEY, F.lit(None).cast("int").alias("pos"), F.col("fault").alias("reason")))
    write_batch(skipped.unionByName(faults), rejects, batch_id)
    write_batch(P.drain_load_stats(parsed), stats, batch_id)
    rows.unpersist()
    parsed.unpersist()


def start_drain_load(spark: SparkSession, source: str, target: str, rejects: str, stats: str, checkpoint: str,
                     fmt: str = "parquet", options: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bounded catch-up: everything after the committed position (all on a first run), then stop."""
    opts = {"startingOffsets": "earliest", **(options or {})} if fmt == "kafka" else options
    stream = read_messages(spark, source, fmt, opts, max_files_per_trigger)
    return _start(stream, lambda df, bid: drain_load_batch(df, bid, target, rejects, stats),
                  checkpoint, True, None)
