"""Versioned table writes: a rerun publishes a new version instead of deleting the old one.

Each write lands in ``<root>/version=<stamp>`` and then appends one row to
``<root>/_versions``; readers take the newest listed version, so a rerun
replaces what they see without doubling rows and nothing written earlier is
removed by the writer.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  max_records_per_file: int = 5_000_000) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns the version folder."""
    version = f"{root.rstrip('/')}/version={_stamp()}"
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "path string").write.mode("append").parquet(f"{root.rstrip('/')}/_versions")
    return version


def current_path(spark: SparkSession, root: str) -> str:
    """Folder of the newest published version of the table at ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/_versions").agg(F.max("path")).first()[0]


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version of the table at ``root``."""
    return spark.read.parquet(current_path(spark, root))
