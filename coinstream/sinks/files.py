"""Idempotent file sinks.

Micro-batch sinks write each batch to its own ``batch_id=<n>`` folder in
overwrite mode, so a retried batch replaces its earlier attempt instead of
adding to it, and a reader sees every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstream.session import path_exists


def write_batch(df: DataFrame, target: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(f"{target.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, target: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """Everything written by ``write_batch`` under ``target``; empty when nothing was written yet."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], ddl)
    return spark.read.format(fmt).load(target)
