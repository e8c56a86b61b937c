"""Lake-to-topic relay.

Two forms with the same encoding:

* ``relay_once``: a batch run that publishes every document after a stored
  cursor (an ``_id``; document ids sort in insertion order), then appends the
  new cursor to the cursor table, so the next run resumes after it;
* ``start_relay``: a continuous stream over the lake folder polling every 10
  seconds, whose checkpoint is the cursor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinstream.operators.lake import encode_envelopes, newest_document, relay_increment
from coinstream.session import path_exists
from coinstream.sinks.topic import publish
from coinstream.sources.streams import read_table_stream


def stored_cursor(spark: SparkSession, cursor_table: str) -> str | None:
    """The last published ``_id``, or None before the first run."""
    if not path_exists(spark, cursor_table):
        return None
    return spark.read.parquet(cursor_table).agg(F.max("cursor")).first()[0]


def relay_once(spark: SparkSession, lake: DataFrame, target: str, cursor_table: str, fmt: str = "parquet",
               options: dict | None = None) -> int:
    """Publish documents newer than the stored cursor; returns how many were sent."""
    cursor = stored_cursor(spark, cursor_table)
    batch = relay_increment(lake, cursor).persist()
    sent = batch.agg(F.count(F.lit(1)).alias("n"), F.max("_id").alias("last")).first()
    if sent["n"]:
        publish(batch, target, fmt, options)
        spark.createDataFrame([(sent["last"],)], "cursor string").write.mode("append").parquet(cursor_table)
    batch.unpersist()
    return sent["n"]


def relay_newest(lake: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish only the most recently inserted document (every run sends it again)."""
    publish(newest_document(lake), target, fmt, options)


def start_relay(spark: SparkSession, lake_path: str, target: str, checkpoint: str, fmt: str = "parquet",
                options: dict | None = None, interval: str = "10 seconds",
                available_now: bool = False) -> StreamingQuery:
    """Continuous relay: every new lake file's documents are encoded and published each poll."""
    docs = read_table_stream(spark, lake_path)

    def send(batch: DataFrame, batch_id: int) -> None:
        publish(encode_envelopes(batch).orderBy("_id"), f"{target.rstrip('/')}/batch_id={batch_id}"
                if fmt != "kafka" else target, fmt, options)

    writer = docs.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
