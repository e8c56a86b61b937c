"""Market analytics, data-quality reports and log/health summaries as named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstream.operators import analytics as AN
from coinstream.operators import quality as Q
from coinstream.operators.backfill import gap_history
from coinstream.sources import read_prices, read_table


def asset_daily_candles(spark: SparkSession, base: str) -> DataFrame:
    return AN.daily_candles(read_prices(spark, base))


def price_volatility(spark: SparkSession, base: str) -> DataFrame:
    return AN.daily_volatility(read_prices(spark, base))


def return_correlation(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return AN.return_correlation(read_prices(spark, base), k)


def whole_market_dominance(spark: SparkSession, base: str) -> DataFrame:
    return AN.whole_market_dominance(read_prices(spark, base))


def one_hour_drop_alert(spark: SparkSession, base: str, threshold: float = 5.0) -> DataFrame:
    return AN.one_hour_drops(read_prices(spark, base), threshold)


def market_cube(spark: SparkSession, base: str) -> DataFrame:
    return AN.market_cube(read_prices(spark, base))


def approx_daily_distinct_assets(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_daily_assets(read_prices(spark, base))


def approx_daily_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_daily_quantiles(read_prices(spark, base))


def repeated_price_loads(spark: SparkSession, base: str) -> DataFrame:
    return Q.repeated_loads(read_prices(spark, base))


def snapshot_completeness(spark: SparkSession, base: str) -> DataFrame:
    return Q.snapshot_completeness(read_prices(spark, base))


def asset_symbol_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return Q.symbol_conflicts(read_prices(spark, base))


def invalid_price_rows(spark: SparkSession, base: str) -> DataFrame:
    return Q.invalid_prices(read_prices(spark, base))


def load_quote_feed(spark: SparkSession, base: str) -> DataFrame:
    return Q.load_quotes(read_table(spark, base, "asset_quotes"))


def quote_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    return Q.quote_quality(read_table(spark, base, "asset_quotes"))


def log_search(spark: SparkSession, base: str, job: str | None = None, contains: str | None = None) -> DataFrame:
    return Q.log_search(read_table(spark, base, "service_logs"), job, contains)


def log_error_summary(spark: SparkSession, base: str) -> DataFrame:
    return Q.log_errors(read_table(spark, base, "service_logs"))


def service_uptime(spark: SparkSession, base: str) -> DataFrame:
    return Q.uptime(read_table(spark, base, "health_samples"))


def compare_price_feeds(spark: SparkSession, base: str, utc_offset: str = "1 hour") -> DataFrame:
    """How far each quoted price is from the listing price known at that moment."""
    return Q.compare_feeds(Q.load_quotes(read_table(spark, base, "asset_quotes")), read_prices(spark, base), utc_offset)


def outage_report(spark: SparkSession, base: str) -> DataFrame:
    """Failed fetches, logged errors and services that were down during each stretch without loads."""
    return Q.outage_findings(gap_history(read_prices(spark, base)), read_table(spark, base, "market_pages"),
                             read_table(spark, base, "service_logs"), read_table(spark, base, "health_samples"))


_PRICED = ("(SELECT * FROM price_rows WHERE asset_id IS NOT NULL AND ingestion_timestamp IS NOT NULL "
           "AND price_usd > 0)")

ASSET_DAILY_CANDLES_SQL = f"""
SELECT asset_id, CAST(ingestion_timestamp AS DATE) AS day,
       arg_min(price_usd, (ingestion_timestamp, id)) AS open, max(price_usd) AS high, min(price_usd) AS low,
       arg_max(price_usd, (ingestion_timestamp, id)) AS close, count(*) AS rows
FROM {_PRICED} p GROUP BY 1, 2"""

PRICE_VOLATILITY_SQL = f"""
SELECT asset_id, day, count(*) AS returns, avg(r) AS mean_return, stddev_samp(r) AS volatility FROM (
  SELECT asset_id, CAST(ingestion_timestamp AS DATE) AS day,
         ln(CAST(price_usd AS DOUBLE) / CAST(lag(price_usd) OVER (PARTITION BY asset_id ORDER BY ingestion_timestamp, id)
            AS DOUBLE)) AS r
  FROM {_PRICED} p) t
WHERE r IS NOT NULL GROUP BY 1, 2"""

WHOLE_MARKET_DOMINANCE_SQL = """
WITH s AS (SELECT * FROM price_rows WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM price_rows))
SELECT id, asset_id, market_cap_usd,
       CAST(market_cap_usd AS DOUBLE) / CAST(nullif((SELECT sum(market_cap_usd) FROM s), 0) AS DOUBLE) AS share
FROM s"""

ONE_HOUR_DROP_ALERT_SQL = f"""
WITH p AS {_PRICED},
r AS (SELECT asset_id, ingestion_timestamp AS ts, arg_max(price_usd, id) AS price FROM p GROUP BY 1, 2),
j AS (SELECT p.id, p.asset_id, p.ingestion_timestamp, p.price_usd, r.price AS price_1h_ago
      FROM p ASOF JOIN r ON p.asset_id = r.asset_id AND p.ingestion_timestamp - INTERVAL 1 HOUR >= r.ts)
SELECT *, (CAST(price_1h_ago AS DOUBLE) - CAST(price_usd AS DOUBLE)) / CAST(price_1h_ago AS DOUBLE) * 100 AS drop_pct
FROM j WHERE (CAST(price_1h_ago AS DOUBLE) - CAST(price_usd AS DOUBLE)) / CAST(price_1h_ago AS DOUBLE) * 100 > 5"""

MARKET_CUBE_SQL = """
SELECT CAST(grouping(day, asset_id) AS INTEGER) AS level, day, asset_id, count(*) AS rows,
       CAST(sum(price_usd) AS DOUBLE) / nullif(count(price_usd), 0) AS avg_price, max(market_cap_usd) AS max_cap,
       sum(volume_24h_usd) AS total_volume
FROM (SELECT *, CAST(ingestion_timestamp AS DATE) AS day FROM price_rows WHERE ingestion_timestamp IS NOT NULL) t
GROUP BY CUBE (day, asset_id)"""

REPEATED_PRICE_LOADS_SQL = """
SELECT asset_id, price_usd, market_cap_usd, count(*) AS copies, min(ingestion_timestamp) AS first_ts,
       max(ingestion_timestamp) AS last_ts, min(id) AS first_id
FROM price_rows WHERE asset_id IS NOT NULL AND price_usd > 0 AND market_cap_usd > 0
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

SNAPSHOT_COMPLETENESS_SQL = """
SELECT ingestion_timestamp, count(*) AS rows, count(DISTINCT asset_id) AS assets,
       count(asset_id) - count(DISTINCT asset_id) AS repeated,
       count(*) FILTER (WHERE market_cap_usd = 0) AS zero_cap, count(*) FILTER (WHERE price_usd IS NULL) AS null_price,
       count(*) FILTER (WHERE rank = 0) AS zero_rank, count(*) FILTER (WHERE change_percent_24h IS NULL) AS null_change
FROM price_rows WHERE ingestion_timestamp IS NOT NULL GROUP BY 1"""

ASSET_SYMBOL_CONFLICTS_SQL = """
SELECT asset_id, list_sort(list_distinct(list(symbol))) AS symbols, list_sort(list_distinct(list(name))) AS names,
       count(*) AS rows
FROM price_rows WHERE asset_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT symbol) >= 2 OR count(DISTINCT name) >= 2"""

INVALID_PRICE_ROWS_SQL = """
SELECT id, asset_id, ingestion_timestamp,
       CASE WHEN price_usd IS NULL THEN 'null_price' WHEN price_usd = 0 THEN 'zero_price' ELSE 'negative_price' END
         AS reason
FROM price_rows WHERE price_usd IS NULL OR price_usd <= 0"""

LOAD_QUOTE_FEED_SQL = """
SELECT _id AS quote_id, id AS asset_id, symbol, name,
       CASE WHEN isfinite(TRY_CAST(trim(priceUsd) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(priceUsd) AS DOUBLE) AS
         DECIMAL(24,8)) END AS price_usd,
       coalesce(try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime(ingestion_timestamp,
         '%Y-%m-%dT%H:%M:%S'), try_strptime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%f'),
         try_strptime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S')) AS ingestion_timestamp
FROM asset_quotes"""

LOG_SEARCH_SQL = "SELECT ts, job, path, line FROM service_logs WHERE path LIKE '%.log'"

LOG_ERROR_SUMMARY_SQL = """
SELECT job, date_trunc('hour', ts) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE upper(line) LIKE '%ERROR%') AS errors,
       count(*) FILTER (WHERE upper(line) LIKE '%ERROR%') / count(*) AS error_share
FROM service_logs GROUP BY 1, 2"""

SERVICE_UPTIME_SQL = """
SELECT job, instance, CAST(ts AS DATE) AS day, count(*) AS samples, count(*) FILTER (WHERE up = 1) AS up_samples,
       count(*) FILTER (WHERE up = 1) / count(*) AS uptime, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT job, instance, ts, max(up) AS up FROM health_samples GROUP BY 1, 2, 3) d GROUP BY 1, 2, 3"""

RETURN_CORRELATION_SQL = """
WITH snap AS (SELECT * FROM price_rows WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM price_rows)
              AND asset_id IS NOT NULL),
top AS (SELECT asset_id FROM snap GROUP BY 1 ORDER BY max(market_cap_usd) DESC NULLS LAST, asset_id LIMIT 10),
c AS (SELECT asset_id, date_trunc('hour', ingestion_timestamp) AS hour,
             arg_max(CAST(price_usd AS DOUBLE), (ingestion_timestamp, id)) AS close
      FROM price_rows WHERE asset_id IN (SELECT asset_id FROM top) AND ingestion_timestamp IS NOT NULL AND price_usd > 0
      GROUP BY 1, 2),
r AS (SELECT c.asset_id, c.hour, ln(c.close / p.close) AS ret FROM c JOIN c p
      ON c.asset_id = p.asset_id AND p.hour = c.hour - INTERVAL 1 HOUR)
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS hours,
       CASE WHEN count(*) >= 3 AND var_samp(a.ret) > 0 AND var_samp(b.ret) > 0 THEN corr(a.ret, b.ret) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.asset_id < b.asset_id GROUP BY 1, 2
UNION ALL
SELECT x.asset_id, y.asset_id, 0, NULL FROM top x JOIN top y ON x.asset_id < y.asset_id
WHERE NOT EXISTS (SELECT 1 FROM r a JOIN r b ON a.hour = b.hour WHERE a.asset_id = x.asset_id AND b.asset_id = y.asset_id)"""


def price_direction_model(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-sample next-hour direction predictions per asset and hour."""
    from coinstream.operators.model import predict_direction

    return predict_direction(read_prices(spark, base))

QUOTE_FEED_QUALITY_SQL = """
WITH q AS (SELECT *, coalesce(try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f'),
                              try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S'),
                              try_strptime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%f'),
                              try_strptime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S')) AS t,
                     coalesce(isfinite(TRY_CAST(trim(priceUsd) AS DOUBLE)), false) AS ok_price
           FROM asset_quotes)
SELECT id, count(*) AS documents,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT ingestion_timestamp, priceUsd FROM q q2
                                         WHERE q2.id IS NOT DISTINCT FROM q.id)) AS repeated,
       count(*) FILTER (WHERE NOT ok_price) AS bad_price, count(*) FILTER (WHERE t IS NULL) AS bad_time,
       min(t) AS first_time, max(t) AS last_time
FROM q GROUP BY id"""
