"""Message-stream checks that run as batch jobs over the stored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstream.operators import parsing as P
from coinstream.sources import read_table


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message and element the stream load cannot store, with the reason."""
    parsed = P.parse_messages(read_table(spark, base, "topic_messages"))
    return P.quarantine(parsed).select("partition", "offset", "pos", "reason")


def message_load_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rows processed per message for a load over the whole topic."""
    return P.message_load_stats(P.parse_messages(read_table(spark, base, "topic_messages")))


def drain_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """What the zero-filling catch-up load would skip: rows it cannot convert and whole faulty messages.

    One row per skipped element (with its position) and per quarantined
    message (position NULL), each with its reason.
    """
    from pyspark.sql import functions as F

    parsed = P.parse_messages(read_table(spark, base, "topic_messages"), numbers="string",
                              null_element_faults=True)
    skipped = P.drain_elements(parsed).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "pos", "reason")
    faults = parsed.where(F.col("fault").isNotNull()).select(
        "partition", "offset", F.lit(None).cast("int").alias("pos"), F.col("fault").alias("reason"))
    return skipped.unionByName(faults)
