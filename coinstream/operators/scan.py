"""Ordered scans over series that may be long: neighbours of a row, and the last marked row before it.

The rows are range-partitioned on (key, order), so one hot series is cut into
balanced chunks. Each chunk is summarised, the summaries (a row per series and
chunk) are carried on, and each chunk is then finished alone. Range bounds come
from a random sample, so the chunks are written once and every pass reads the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstream.session import materialize


def in_chunks(rows: DataFrame, keys: Sequence[str], order: Sequence[str], chunks: int | None = None) -> DataFrame:
    """``rows`` with the number of their ``_chunk``; the functions below take this table. Keys may not be NULL."""
    n = chunks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartitionByRange(n, *keys, *order).withColumn("_chunk", F.spark_partition_id()), "scan-chunks")


def _carried(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows beside what the other chunks of their series say; both sides are already dealt out by series and chunk."""
    return rows.join(summary, [*keys, "_chunk"], "left")


def neighbours(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column) -> DataFrame:
    """Add ``previous`` and ``next``: the struct ``value`` of the rows before and after, NULL at the ends of a series."""
    rows = ranged.withColumn("_value", value)
    place, chunks = F.struct(*order), Window.partitionBy(*keys).orderBy("_chunk")
    summary = rows.groupBy(*keys, "_chunk").agg(F.min_by("_value", place).alias("_first"), F.max_by("_value", place).alias("_last")).select(
        *keys, "_chunk", F.lag("_last").over(chunks).alias("_before"), F.lead("_first").over(chunks).alias("_after"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local = rows.withColumns({"previous": F.lag("_value").over(inside), "next": F.lead("_value").over(inside)})
    return _carried(local, summary, keys).withColumns(
        {"previous": F.coalesce("previous", "_before"), "next": F.coalesce("next", "_after")}).drop("_value", "_before", "_after")


def last_marked(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], mark: Column, name: str) -> DataFrame:
    """Add ``name``: the newest ``mark`` that is not NULL, from the row itself or any before it."""
    rows = ranged.withColumn("_mark", mark)
    place = F.when(F.col("_mark").isNotNull(), F.struct(*order))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy(*keys, "_chunk").agg(F.max_by("_mark", place).alias("_last")).select(
        *keys, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_before"))
    upto = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn(name, F.last("_mark", ignorenulls=True).over(upto))
    return _carried(local, summary, keys).withColumn(name, F.coalesce(name, "_before")).drop("_mark", "_before")
