"""Jobs that rewrite stored tables: the partitioned price table and the lake rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.operators import lake as L
from coinstream.schemas import PRICE_COLUMNS
from coinstream.session import run_folder
from coinstream.sinks.prices import append_prices, write_prices
from coinstream.sinks.tables import read_current, write_version
from coinstream.sources import read_prices, read_table


def publish_prices(spark: SparkSession, base: str, root: str) -> str:
    return write_prices(read_prices(spark, base), root)


def write_prices_partitioned(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the price table partitioned by load date and read it back."""
    root = run_folder(spark, "write_prices_partitioned")
    publish_prices(spark, base, root)
    return read_current(spark, root).select(*PRICE_COLUMNS, "snapshot_date")


def rebuild_lake_job(spark: SparkSession, base: str, root: str, quarantine_root: str) -> None:
    """Rebuild the price table from the lake, partitioned by day of market time, quarantining rejects."""
    rows = L.rebuild_elements(read_table(spark, base, "lake_documents")).persist()
    good = rows.where(F.col("reason").isNull()).drop("reason").withColumn("day", F.to_date("ingestion_timestamp"))
    write_version(good.repartitionByRange("day", "ingestion_timestamp").sortWithinPartitions(
        "day", "ingestion_timestamp"), root, ["day"])
    write_version(rows.where(F.col("reason").isNotNull()).select("envelope_id", "pos", "reason"), quarantine_root)
    rows.unpersist()


def apply_retention(spark: SparkSession, base: str, lake_root: str, prices_root: str, now=None) -> DataFrame:
    """Publish the retained lake and price tables as new versions and return the retention report."""
    from coinstream.operators import retention as R

    lake, prices = read_table(spark, base, "lake_documents"), read_prices(spark, base)
    lake_cut, price_cut = R.retention_cutoffs(prices, now)
    write_version(R.retained(lake, "fetched_at", lake_cut), lake_root)
    write_version(R.retained(prices, "ingestion_timestamp", price_cut), prices_root)
    return R.retention_report(lake, prices, now)


def retention_apply(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Publish both retained tables and hold the rows found in them against the report; a difference fails the job.

    ``now`` is by default 30 days after the hour of the newest stored document.
    """
    if now is None:
        newest = read_table(spark, base, "lake_documents").agg(F.max("fetched_at").alias("at"))
        now = newest.select(F.date_trunc("hour", "at") + F.expr("INTERVAL 30 DAYS")).scalar()
    folder = run_folder(spark, "retention_apply")
    report = apply_retention(spark, base, f"{folder}/lake", f"{folder}/prices", now)
    found = [read_current(spark, f"{folder}/{root}").agg(
        F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("published"), F.min(ts).alias("oldest"))
        for root, table, ts in (("lake", "lake_documents", "fetched_at"), ("prices", "price_rows", "ingestion_timestamp"))]
    checked = F.when(F.col("published") == F.col("kept"), F.col("published")).otherwise(
        F.raise_error(F.lit("published rows differ from the retention report")).cast("long"))
    return report.join(found[0].unionByName(found[1]), "table_name").select(
        "table_name", "cutoff", "kept", "removed", checked.alias("published"), "oldest")


def load_quote_feed_job(spark: SparkSession, base: str, root: str) -> int:
    """Append the quote feed to the price table at ``root``; returns the number of rows added."""
    from coinstream.operators.quality import load_quotes

    quotes = read_table(spark, base, "asset_quotes")
    append_prices(load_quotes(quotes).drop("quote_id"), root)
    return quotes.count()


WRITE_PRICES_PARTITIONED_SQL = """
SELECT *, CAST(ingestion_timestamp AS DATE) AS snapshot_date FROM price_rows"""
