"""Publishing message values: one keyless message per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(values: DataFrame) -> DataFrame:
    """Rows with a ``value`` string as topic records: NULL key, UTF-8 value bytes."""
    return values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish(values: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Send each row's ``value`` as one keyless message.

    ``fmt="kafka"`` writes to the topic named in ``options``; otherwise the
    records are appended to a stored copy of the topic at ``target``.
    """
    writer = as_messages(values).write.format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)
