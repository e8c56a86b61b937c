"""Price-table layout for lookups by time, symbol and rank.

Rows are range-partitioned on (load date, load time) so every task writes a
contiguous slice of time: a busy date is split across tasks instead of
landing in one, while adaptive execution keeps files few and large. Inside each file rows are
sorted by load time, then symbol, so Parquet row-group statistics prune
time-range, latest-snapshot and symbol lookups.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coinstream.operators.ordering import number_rows
from coinstream.schemas import PRICE_COLUMNS, PRICE_TABLE_DDL
from coinstream.session import path_exists
from coinstream.sinks.tables import current_path, write_version

TS = "ingestion_timestamp"
LEDGER_DDL = "batch string, version string, first_id bigint, rows bigint, staged string"


def with_snapshot_date(prices: DataFrame) -> DataFrame:
    return prices.withColumn("snapshot_date", F.to_date(TS))


def layout_prices(prices: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partitioned on (date, time) and sorted; without an explicit ``partitions`` the
    adaptive executor sizes the output partitions (and so the files) from the data."""
    dated = with_snapshot_date(prices)
    ranged = (dated.repartitionByRange(partitions, "snapshot_date", TS) if partitions
              else dated.repartitionByRange("snapshot_date", TS))
    return ranged.sortWithinPartitions("snapshot_date", TS, "symbol")


def write_prices(prices: DataFrame, root: str, partitions: int | None = None) -> str:
    """Publish the price table partitioned by ``snapshot_date``; returns the version folder."""
    return write_version(layout_prices(prices, partitions), root, ["snapshot_date"])


def _stage(rows: DataFrame, root: str, path: str, entries: DataFrame) -> Row:
    """Number the rows of a new batch, keep them beside the table, and reserve their ids in the ledger."""
    spark = rows.sparkSession
    last = entries.where(F.col("version") == path).agg(F.max(F.col("first_id") + F.col("rows"))).first()[0]
    if last is None:  # nothing was appended to this version yet
        last = (spark.read.schema(PRICE_TABLE_DDL).parquet(path).agg(F.max("id")).first()[0] or 0) + 1
    missing = {f.name: F.lit(None).cast(f.dataType) for f in spark.createDataFrame([], PRICE_TABLE_DDL).schema
               if f.name not in rows.columns and f.name != "id"}
    numbered = number_rows(rows.drop("id").withColumns(missing), [F.asc(TS), F.asc("asset_id")], name="id")
    staged = f"{root.rstrip('/')}/_staged/{uuid.uuid4().hex}"
    numbered.withColumn("id", F.col("id") + last - 1).select(*PRICE_COLUMNS).write.parquet(staged)
    return Row(first_id=last, rows=spark.read.parquet(staged).count(), staged=staged)


def append_prices(rows: DataFrame, root: str, batch: str | None = None) -> int:
    """Add loaded rows to the price table at ``root``, which is made if there is none; returns how many were added.

    Columns that a feed lacks are NULL. Ids go on after the greatest one
    stored, in order of load time and asset. One writer at a time.

    A ledger keeps which ids each ``batch`` holds. A batch that comes again, after a retry or a restart, adds
    only what is missing of its first attempt: nothing if that was finished.
    """
    spark, batch = rows.sparkSession, batch or uuid.uuid4().hex
    if not path_exists(spark, root):
        write_prices(spark.createDataFrame([], PRICE_TABLE_DDL), root)
    path, ledger = current_path(spark, root), f"{root.rstrip('/')}/_ledger"
    entries = spark.read.schema(LEDGER_DDL).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], LEDGER_DDL)
    entry = entries.where(F.col("batch") == batch).first()
    if entry is None:
        entry = _stage(rows, root, path, entries)
        spark.createDataFrame([(batch, path, entry.first_id, entry.rows, entry.staged)], LEDGER_DDL).coalesce(1).write.mode(
            "append").parquet(ledger)
    own = F.col("id").between(entry.first_id, entry.first_id + entry.rows - 1)
    stored = spark.read.schema(PRICE_TABLE_DDL).parquet(path).where(own).select("id")
    there = stored.count()
    if there < entry.rows:
        new = spark.read.schema(PRICE_TABLE_DDL).parquet(entry.staged)
        with_snapshot_date(new.join(stored, "id", "left_anti") if there else new).select(*PRICE_COLUMNS, "snapshot_date").write.mode(
            "append").partitionBy("snapshot_date").parquet(path)
    return entry.rows - there


def read_price_table(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the price table at ``root``; filters on ``snapshot_date`` skip whole folders."""
    return spark.read.schema(f"{PRICE_TABLE_DDL}, snapshot_date date").parquet(current_path(spark, root))
