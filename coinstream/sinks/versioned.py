"""A keyed table kept as per-batch versions.

Streaming queries in update mode emit changed keys each micro-batch. Each
batch is written to its own ``batch_id=<n>`` folder (idempotent on retry);
the current table is, per key, the row from the newest batch. This gives
upsert semantics on plain files without rewriting old data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.sinks.files import read_batches, write_batch


def write_version(df: DataFrame, target: str, batch_id: int) -> None:
    write_batch(df, target, batch_id)


def current_rows(spark: SparkSession, target: str, keys: Sequence[str], ddl: str) -> DataFrame:
    """The newest version of every key (a hash aggregate with map-side partials)."""
    versions = read_batches(spark, target, ddl + ", batch_id int")
    if "batch_id" not in versions.columns:
        return versions
    values = [c for c in versions.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return versions.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")
