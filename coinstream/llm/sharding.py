"""Shards of nearly equal bytes that never split a group of equal texts.

Groups are laid out in a line: first those that outweigh an even share of what is
left, one shard for each, then all others in the order of their text hash. The smallest
shard capacity is found for which cutting the line greedily yields no more than the
wanted number of shards. Within that capacity, each shard is cut where it comes nearest
to an even share. The line is never collected: the driver sees only sums over ranges
of the hash and looks closer, range by range, where a cut may fall.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstream.session import materialize

_STEP = 10  # every look divides a range into 2 ** _STEP parts
_SLOT_GROUPS = 1 << 10
_CLOSE = 1000  # a shard may miss its even share by one part in so many where smaller groups would allow better


def _greedy(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Where greedy filling starts new shards, or None if it needs more than ``shards``."""
    cuts, at = [], 0
    while at < len(ends) - 1:
        to = bisect_right(ends, ends[at] + capacity) - 1
        if to == at or len(cuts) == shards:
            return None
        cuts.append(at)
        at = to
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which consecutive ``sizes`` fit into ``shards`` shards."""
    ends = list(accumulate(sizes, initial=0))
    low, high = max([0, *sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _greedy(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Where the second and later shards start: each holds about its share of what is left, none more than ``capacity``."""
    earliest = [len(ends) - 1]  # first start from which 0, 1, ... shards can take all the rest
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for later in range(shards - 1, 0, -1):
        share = ends[at] + (ends[-1] - ends[at]) / (later + 1)
        to = bisect_left(ends, share)
        if to > at + 1 and share - ends[to - 1] < ends[to] - share:
            to -= 1
        at = min(max(to, earliest[later]), bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return cuts


def large_groups(rows: DataFrame, shards: int) -> list[int]:
    """Places of the groups that outweigh an even share of what larger ones leave, largest first."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = rows.groupBy("place").agg(F.sum("size").alias("size")).where(F.col("size") * 8 * shards > total)  # fewer than 8 * shards
    found = []
    for place, size in sorted(heavy.collect(), key=lambda r: (-r[1], r[0])):
        if size * (shards - len(found)) <= total or len(found) == shards - 1:
            break
        found.append(place)
        total -= size
    return found


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of ``place``, an unsigned reading of the text hash."""
    return F.shiftrightunsigned("place", 64 - bits) if bits < 64 else F.col("place")


def find_cuts(rows: DataFrame, shards: int) -> list[int]:
    """Hash values at which shards 1, 2, ... begin, for ``rows (place long, size long)``.

    Each look holds the line as ranges of the hash. With ranges as atoms the
    capacity is an upper bound; what the exact capacity could be at least is a
    lower bound. Ranges in which a cut for any capacity in between may fall are
    divided further, until such ranges hold one group each.
    """
    ranges = [((0, 0), rows.agg(F.sum("size")).first()[0] or 0, False)]  # (bits, prefix), bytes, one group only
    while True:
        sizes = [size for _, size, _ in ranges]
        ends = list(accumulate(sizes, initial=0))
        capacity = smallest_capacity(sizes, shards)
        floor = max([-(-ends[-1] // shards), *(size for _, size, single in ranges if single)])
        open_ranges, low, high = set(), 0, 0
        for _ in range(shards):
            low = bisect_right(ends, ends[low] + floor) - 1  # earliest and latest range the next cut may fall into
            high = min(bisect_right(ends, ends[high] + capacity), len(ranges))
            open_ranges.update(i for i in range(low, min(high + 1, len(ranges))) if not ranges[i][2])
        if capacity == floor or not open_ranges:
            starts = even_cuts(ends, capacity, shards)
            open_ranges = {i for s in starts for i in (s - 1, s) if 0 <= i < len(ranges) and not ranges[i][2]
                           and ranges[i][1] * shards * _CLOSE > ends[-1]}
            if not open_ranges:
                return [ranges[i][0][1] << (64 - ranges[i][0][0]) if ranges[i][0][0] else 0 for i in starts if i < len(ranges)]
        wanted: dict[int, list[int]] = {}
        for i in open_ranges:
            wanted.setdefault(ranges[i][0][0], []).append(ranges[i][0][1])
        found: dict[tuple[int, int], list] = {}
        for bits, prefixes in wanted.items():
            finer = min(bits + _STEP, 64)
            inside = rows.where(_prefix(bits).isin([_signed(p) for p in prefixes])) if bits else rows
            for r in inside.groupBy(_prefix(finer).alias("p")).agg(
                    F.sum("size"), (F.min("place") == F.max("place"))).collect():
                value = r[0] & ((1 << 64) - 1) if finer == 64 else r[0]
                found.setdefault((bits, value >> (finer - bits)), []).append(((finer, value), r[1], r[2]))
        ranges = [x for r in ranges for x in (sorted(found[r[0]]) if r[0] in found else [r])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``documents (doc_id, text, ...)``.

    ``size`` is the text's UTF-8 bytes (NULL: none) plus 1. Equal texts share a
    shard; shards differ in bytes by no more than their groups force. ``slot``
    numbers a shard's rows from 0 without gaps. The law is always ``bytes``, for
    which ``grown_shard`` is NULL. A NULL text is grouped and hashed as an empty
    one. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    flip = F.lit(-(1 << 63)).cast("long")
    rows = materialize(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("place"), F.pmod(F.xxhash64("doc_id"), F.lit(_SLOT_GROUPS)).alias("part")), "sized-documents")
    large = large_groups(rows, shards)
    alone = F.col("place").isin(large) if large else F.lit(False)
    cuts = find_cuts(rows.where(~alone), shards - len(large))
    shard = F.lit(len(large))
    for cut in cuts:
        shard = shard + (F.col("place").bitwiseXOR(flip) >= F.lit(_signed(cut ^ (1 << 63))).cast("long")).cast("int")
    for i, place in enumerate(large):
        shard = F.when(F.col("place") == place, i).otherwise(shard)
    placed = rows.withColumn("shard", shard)
    # slots are numbered within many small parts of a shard, each starting after the parts before it
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "place")
    return placed.withColumn("local", F.row_number().over(within)).join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("local") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
