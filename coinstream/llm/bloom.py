"""Bloom filters built and probed with DataFrame functions only.

The bit map is one row holding an array of longs, so its broadcast size is
fixed by ``bits`` whatever the data: when a very large key set fills it up it
lets more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23  # one megabyte
MOST_BITS = 1 << 27  # 16 megabytes, the most that is broadcast: fits 8 million keys; more keys let more rows through
_SEEDS = (11, 29, 47)


def slots(key: Column, bits: int = BITS) -> list[Column]:
    """The bit positions of a key."""
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) for seed in _SEEDS]


def bits_for(keys: int) -> int:
    """Size of a filter in which at most a fifth of the positions is hit, up to ``MOST_BITS``."""
    return min(max(BITS, 1 << (16 * keys - 1).bit_length()), MOST_BITS) if keys else BITS


def bitmap(positions: DataFrame, bits: int = BITS) -> DataFrame:
    """One row ``bitmap array<long>`` with the bits of column ``slot`` set."""
    words = positions.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("mask"))
    grid = positions.sparkSession.range(bits >> 6).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    dense = words.unionByName(grid).groupBy("word").agg(F.expr("bit_or(mask)").alias("mask"))
    return dense.agg(F.array_sort(F.collect_list(F.struct("word", "mask"))).alias("entries")).select(
        F.col("entries.mask").alias("bitmap"))


def filter_of(keys: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """The filter of all values of one column."""
    return bitmap(keys.select(F.explode(F.array(*slots(F.col(column), bits))).alias("slot")), bits)


def possible(key: Column, bits: int = BITS, name: str = "bitmap") -> Column:
    """Whether all bits of a key are set in the joined column ``name``."""
    hit = F.lit(True)
    for slot in slots(key, bits):
        word = F.get(name, F.shiftright(slot, 6).cast("int"))
        hit = hit & (F.bit_get(word, slot.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return hit


def split_possible(rows: DataFrame, key: Column, flags: DataFrame, bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """The rows whose key cannot be in a filter, and those whose key may be.

    A NULL key is in no filter. ``rows`` may have any column names but ``_bitmap``.
    """
    hit = F.coalesce(possible(key, bits, "_bitmap"), F.lit(False))
    marked = rows.join(F.broadcast(flags.toDF("_bitmap")))
    return marked.where(~hit).drop("_bitmap"), marked.where(hit).drop("_bitmap")


def keep_rows(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is among ``keys (column)``; only rows that the filter of the keys lets through are shuffled."""
    wanted = keys.select(F.col(column).alias("_key")).distinct()
    # an inner join stays above the filter; Spark would move a semi join below it, and so shuffle all rows
    return split_possible(rows, F.col(column), filter_of(keys, column))[1].join(wanted, F.col(column) == F.col("_key")).drop("_key")


def drop_rows(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without those whose ``column`` is among ``keys (column)``.

    Only rows that the filter of the keys lets through are shuffled for the
    exact comparison; all others pass straight on.
    """
    clear, doubtful = split_possible(rows, F.col(column), filter_of(keys, column))
    gone = keys.select(F.col(column).alias("_key")).distinct()
    # an outer join stays above the filter; Spark would move an anti join below it, and so shuffle all rows
    return clear.union(doubtful.join(gone, F.col(column) == F.col("_key"), "left").where("_key is null").drop("_key"))
