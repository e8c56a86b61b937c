"""Streaming sources.

The message topic is read with the Kafka source on a cluster. A stored copy
of the topic (Parquet with the Kafka source's columns) is read with the file
source, which gives the same ``partition, offset, timestamp, value`` columns,
so the same transforms and checkpoints serve both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from coinstream.session import is_single_file, use_utc


def _file_source(spark: SparkSession, reader: DataStreamReader, path: str) -> tuple[DataStreamReader, str]:
    """The file source watches folders; a single stored file is its folder filtered to that name."""
    if is_single_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name), folder
    return reader, path


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded message stream. ``fmt="kafka"`` passes ``options`` (servers, topic,
    ``startingOffsets``) to the Kafka source; otherwise ``source`` is a stored copy."""
    use_utc(spark)
    reader = spark.readStream.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if fmt == "kafka":
        return reader.load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader, folder = _file_source(spark, reader, source)
    return reader.schema(spark.read.format(fmt).load(source).schema).load(folder)


def read_table_stream(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored table read as a stream of appended files."""
    use_utc(spark)
    reader, folder = _file_source(spark, spark.readStream.format(fmt), path)
    return reader.schema(spark.read.format(fmt).load(path).schema).load(folder)
