"""Dashboard panels and alert measures over the price table.

Each job reads ``price_rows`` under ``base``. The SQL constants state the same
results for DuckDB over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.operators import snapshot as S
from coinstream.sources import read_prices


def latest_snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.latest_snapshot_rows(read_prices(spark, base))


def current_prices(spark: SparkSession, base: str, symbols: Sequence[str] | None = None) -> DataFrame:
    return S.current_prices(read_prices(spark, base), symbols)


def price_history(spark: SparkSession, base: str, symbols: Sequence[str] | None = None,
                  start=None, end=None) -> DataFrame:
    return S.price_history(read_prices(spark, base), symbols, start, end)


def market_dominance(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return S.market_dominance(read_prices(spark, base), k)


def dominance_shares(spark: SparkSession, base: str) -> DataFrame:
    return S.dominance_shares(S.market_dominance(read_prices(spark, base), 5))


def top_gainers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return S.top_gainers(read_prices(spark, base), k)


def top_losers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return S.top_losers(read_prices(spark, base), k)


def market_overview(spark: SparkSession, base: str) -> DataFrame:
    return S.market_overview(read_prices(spark, base))


def symbol_list(spark: SparkSession, base: str) -> DataFrame:
    return S.list_symbols(read_prices(spark, base))


def change_bands(spark: SparkSession, base: str) -> DataFrame:
    return S.change_bands(read_prices(spark, base))


def price_stat_last_value(spark: SparkSession, base: str, symbols: Sequence[str] | None = None) -> DataFrame:
    return S.price_stat_last_value(S.current_prices(read_prices(spark, base), symbols))


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    return S.high_water_mark(read_prices(spark, base))


def recent_row_count(spark: SparkSession, base: str, now=None, window: str = "10 minutes") -> DataFrame:
    return S.recent_row_count(read_prices(spark, base), now, window)


def latest_change_bitcoin(spark: SparkSession, base: str, asset_id: str = "bitcoin") -> DataFrame:
    return S.latest_change(read_prices(spark, base), asset_id)


def latest_change_per_asset(spark: SparkSession, base: str) -> DataFrame:
    return S.latest_change_per_asset(read_prices(spark, base))


# DuckDB statements of the same results, over a view named price_rows.
_LATEST = "(SELECT * FROM price_rows WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM price_rows))"

def market_as_of(spark: SparkSession, base: str, moments: Sequence | None = None) -> DataFrame:
    """The market as it stood at past moments, by default at every full hour of the stored series."""
    prices = read_prices(spark, base)
    if moments is None:
        first, last = F.min(S.TS), F.max(S.TS)
        hours = prices.agg(F.date_trunc("hour", first - F.expr("INTERVAL 1 MICROSECOND")).alias("a"), last.alias("b")).where("b is not null")
        at = hours.select(F.explode(F.sequence(F.col("a") + F.expr("INTERVAL 1 HOUR"), F.greatest(
            "b", F.col("a") + F.expr("INTERVAL 1 HOUR")), F.expr("INTERVAL 1 HOUR"))).alias("as_of"), "b").where("as_of <= b").select("as_of")
    else:
        at = spark.createDataFrame([(m,) for m in moments], "as_of timestamp")
    return S.market_at(prices, at)


MARKET_AS_OF_SQL = """
WITH m AS (SELECT unnest(generate_series(date_trunc('hour', min(ingestion_timestamp) - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
                                         max(ingestion_timestamp), INTERVAL 1 HOUR)) AS as_of FROM price_rows),
t AS (SELECT ingestion_timestamp AS snapshot_ts, sum(market_cap_usd) AS total FROM price_rows
      WHERE ingestion_timestamp IS NOT NULL GROUP BY 1)
SELECT m.as_of, t.snapshot_ts, p.id, p.asset_id, p.name, p.price_usd, p.market_cap_usd, p.change_percent_24h, p.rank,
       CAST(p.market_cap_usd AS DOUBLE) / nullif(CAST(t.total AS DOUBLE), 0) AS share
FROM m ASOF JOIN t ON m.as_of >= t.snapshot_ts JOIN price_rows p ON p.ingestion_timestamp = t.snapshot_ts"""

LATEST_SNAPSHOT_ROWS_SQL = f"SELECT * FROM {_LATEST} s"

CURRENT_PRICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY symbol ASC NULLS LAST, asset_id ASC NULLS LAST, id) AS INTEGER) AS position,
       price_usd, symbol
FROM {_LATEST} s"""

PRICE_HISTORY_SQL = """
SELECT id, ingestion_timestamp AS time, price_usd AS value, symbol AS metric
FROM price_rows
WHERE ingestion_timestamp BETWEEN (SELECT max(ingestion_timestamp) - INTERVAL 3 HOUR FROM price_rows)
                              AND (SELECT max(ingestion_timestamp) FROM price_rows)"""

MARKET_DOMINANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY market_cap_usd DESC NULLS FIRST, asset_id ASC NULLS LAST, id) AS INTEGER)
         AS position, name, market_cap_usd
FROM {_LATEST} s
ORDER BY market_cap_usd DESC NULLS FIRST, asset_id ASC NULLS LAST, id LIMIT 5"""

DOMINANCE_SHARES_SQL = f"""
SELECT position, name, market_cap_usd,
       CAST(market_cap_usd AS DOUBLE) / CAST(nullif(sum(market_cap_usd) OVER (), 0) AS DOUBLE) AS share
FROM ({MARKET_DOMINANCE_SQL}) t"""

TOP_GAINERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY change_percent_24h DESC NULLS FIRST, asset_id ASC NULLS LAST, id) AS INTEGER)
         AS position, name, change_percent_24h
FROM {_LATEST} s
ORDER BY change_percent_24h DESC NULLS FIRST, asset_id ASC NULLS LAST, id LIMIT 5"""

TOP_LOSERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY change_percent_24h ASC NULLS LAST, asset_id ASC NULLS LAST, id) AS INTEGER)
         AS position, name, change_percent_24h
FROM {_LATEST} s
ORDER BY change_percent_24h ASC NULLS LAST, asset_id ASC NULLS LAST, id LIMIT 5"""

MARKET_OVERVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank ASC NULLS LAST, asset_id ASC NULLS LAST, id) AS INTEGER) AS position,
       rank, name, symbol, price_usd, high_24h, low_24h, ath, ath_change_percentage, market_cap_usd,
       volume_24h_usd, change_percent_24h
FROM {_LATEST} s"""

SYMBOL_LIST_SQL = "SELECT DISTINCT symbol FROM price_rows"

CHANGE_BANDS_SQL = f"""
SELECT id, name, change_percent_24h,
       CASE WHEN change_percent_24h >= 0 THEN 'green' WHEN change_percent_24h < 0 THEN 'red' END AS band
FROM {_LATEST} s"""

PRICE_STAT_LAST_VALUE_SQL = f"""
SELECT arg_max_null(price_usd, CASE WHEN price_usd IS NOT NULL THEN position END) AS price_usd,
       arg_max_null(symbol, CASE WHEN price_usd IS NOT NULL THEN position END) AS symbol
FROM ({CURRENT_PRICES_SQL}) c"""

HIGH_WATER_MARK_SQL = "SELECT max(ingestion_timestamp) AS last_ts FROM price_rows"

RECENT_ROW_COUNT_SQL = """
SELECT count(*) AS n FROM price_rows
WHERE ingestion_timestamp > (SELECT max(ingestion_timestamp) - INTERVAL 10 MINUTE FROM price_rows)"""

LATEST_CHANGE_BITCOIN_SQL = """
SELECT ingestion_timestamp, change_percent_24h FROM price_rows WHERE asset_id = 'bitcoin'
ORDER BY ingestion_timestamp DESC NULLS LAST, id DESC LIMIT 1"""

LATEST_CHANGE_PER_ASSET_SQL = """
SELECT asset_id, id, ingestion_timestamp, price_usd, change_percent_24h FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp DESC NULLS LAST, id DESC) AS rn
  FROM price_rows WHERE asset_id IS NOT NULL) t
WHERE rn = 1"""
