"""As-of lookup: for each probe, the newest lookup row at or before the probe time.

Spark has no as-of join. Probes and lookup rows are unioned and
range-partitioned on (key, time), which cuts the ordered data into
balanced chunks even when one key holds a large share of the rows. Each
chunk is scanned in order per key; the row carried into a chunk from earlier
chunks comes from a small per-(key, chunk) summary and enters the scan as the
chunk's first row, so no join is needed. Range bounds come from a random
sample, so the chunked rows are written once to the checkpoint folder and
every later step reads the same chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstream.session import materialize


def asof_latest(probes: DataFrame, refs: DataFrame, keys: Sequence[str], probe_ts: str, ref_ts: str,
                ref_tiebreak: str, ref_value: str, out: str, chunks: int | None = None) -> DataFrame:
    """Add ``out``: ``ref_value`` of the newest ``refs`` row with ``ref_ts <= probe_ts`` (ties: greatest
    ``ref_tiebreak``), matched on ``keys``; NULL when there is none. Probe rows keep all their columns."""
    keys = list(keys)
    n = chunks or int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payload = F.struct(F.col(ref_ts).alias("t"), F.col(ref_tiebreak).alias("o"), F.col(ref_value).alias("v"))
    r = refs.select(*keys, F.col(ref_ts).alias("_time"), F.lit(0).alias("_kind"),
                    F.col(ref_tiebreak).alias("_order"), payload.alias("_ref"))
    order_type = r.schema["_order"].dataType
    ref_type = r.schema["_ref"].dataType
    p = probes.select(*keys, F.col(probe_ts).alias("_time"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(order_type).alias("_order"), F.lit(None).cast(ref_type).alias("_ref"),
                      F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"))
    probe_type = p.schema["_probe"].dataType
    scan_order = ["_time", "_kind", "_order"]
    ranged = materialize(r.withColumn("_probe", F.lit(None).cast(probe_type)).unionByName(p)
                         .repartitionByRange(n, *keys, *scan_order).withColumn("_chunk", F.spark_partition_id()),
                         "asof")
    newest = F.max_by("_ref", F.when(F.col("_ref").isNotNull(), F.struct("_ref.t", "_ref.o")))
    summary = ranged.groupBy(*keys, "_chunk").agg(newest.alias("_last"))
    carry = summary.select(*keys, "_chunk", F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_ref"))
    carried = carry.where(F.col("_ref").isNotNull()).select(
        *keys, F.lit(None).cast("timestamp").alias("_time"), F.lit(-1).alias("_kind"),
        F.lit(None).cast(order_type).alias("_order"), "_ref", F.lit(None).cast(probe_type).alias("_probe"),
        "_chunk")
    found = F.last("_ref", ignorenulls=True).over(
        Window.partitionBy(*keys, "_chunk").orderBy(*scan_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranged.unionByName(carried).withColumn("_found", found).where(F.col("_kind") == 1).select(
        "_probe.*", F.col("_found.v").alias(out))
