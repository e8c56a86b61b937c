"""Ordered numbering and top-k without funnelling a large result through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstream.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add a gap-free 1-based row number following ``order``.

    The rows are range-partitioned on the order keys and sorted inside each
    partition; a tiny table of per-partition row counts (one row per partition,
    so safe to broadcast) gives each partition its starting offset. No step
    moves all rows into one task, unlike ``row_number()`` over an unpartitioned
    window. Range bounds come from a random sample, so the tagged rows are
    written once to the shared checkpoint folder: the counting pass and the
    numbering pass then read the same rows, and a lost executor cannot
    re-draw them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
        .select("*", F.shiftright("_mono", _LOCAL_BITS).alias("_part"),
                F.col("_mono").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local")), "numbered")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int" if name == "position" else "bigint"))
        .drop("_mono", "_part", "_local", "_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so numbering the survivors in one task is
    bounded by ``k``.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
