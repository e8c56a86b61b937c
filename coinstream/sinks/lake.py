"""The raw document lake: envelopes appended, partitioned by fetch date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lake(envelopes: DataFrame, target: str) -> None:
    """Append envelopes to the lake at ``target``, one folder per UTC fetch date."""
    (envelopes.withColumn("fetch_date", F.to_date("fetched_at"))
     .write.mode("append").partitionBy("fetch_date").parquet(target))
