"""Batch readers for the pipeline's stored tables.

Every table is Parquet; the readers select by name so Catalyst prunes columns
and pushes filters to the scan. ``base`` is a folder holding ``<name>.parquet``
(a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstream.session import bound_batches, use_utc


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name from ``base``."""
    use_utc(spark)
    bound_batches(spark)
    return spark.read.parquet(table_path(base, name))


def read_prices(spark: SparkSession, base: str) -> DataFrame:
    """The typed price table: one row per asset per load, ``ingestion_timestamp`` is load time."""
    return read_table(spark, base, "price_rows")
