"""Collected log files as a table of lines labelled with their job and file path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, folder: str, job: str, contains: str | None = None) -> DataFrame:
    """Every line of every ``*.log`` file under ``folder`` (recursively) as ``(job, path, line)``.

    The file path comes from the scan's ``_metadata`` column, so no per-file
    Python runs; ``contains`` is a case-sensitive substring filter.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.log")
             .text(folder).select(F.lit(job).alias("job"), F.col("_metadata.file_path").alias("path"),
                                  F.col("value").alias("line")))
    return lines if contains is None else lines.where(F.col("line").contains(contains))
