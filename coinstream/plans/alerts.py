"""Alert backtests and their derived tables (history, annotations, notifications)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.operators import alerts as A
from coinstream.sources import read_prices, read_table

RULE_STEPS = {"BitcoinPriceCrash": 60, "IngestionStalled": 60, "ServiceDown": 15, "AirflowAbsent": 15}


def _health(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "health_samples")


def price_crash_alert(spark: SparkSession, base: str, asset_id: str = "bitcoin", threshold: float = -10.0,
                      start=None, end=None) -> DataFrame:
    return A.price_crash(read_prices(spark, base), asset_id, threshold, start, end)


def ingestion_stalled_alert(spark: SparkSession, base: str, start=None, end=None, window: int = 600) -> DataFrame:
    return A.ingestion_stalled(read_prices(spark, base), start, end, window)


def service_down_alert(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return A.service_down(_health(spark, base), start, end)


def airflow_absent_alert(spark: SparkSession, base: str, job: str = "airflow", start=None, end=None) -> DataFrame:
    return A.series_absent(_health(spark, base), job, start, end)


def alert_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Every state change of the four rules, per series, over their default ticks.

    The four rules' states are unioned with their step and last tick, and all
    transitions are found in one pass.
    """
    prices, health = read_prices(spark, base), _health(spark, base)
    price_end = A.default_bounds(prices, A.TS, 60).select("end").scalar()
    health_end = A.default_bounds(health, "ts", 15).select("end").scalar()
    no_instance = F.lit(None).cast("string").alias("instance")

    def tagged(states: DataFrame, name: str, instance, end) -> DataFrame:
        return states.select(F.lit(name).alias("alertname"), instance, "eval_ts", "state",
                             F.lit(RULE_STEPS[name]).alias("_step"), end.alias("_last"))

    states = (tagged(A.price_crash(prices), "BitcoinPriceCrash", no_instance, price_end)
              .unionByName(tagged(A.ingestion_stalled(prices), "IngestionStalled", no_instance, price_end))
              .unionByName(tagged(A.service_down(health), "ServiceDown", F.col("instance"), health_end))
              .unionByName(tagged(A.series_absent(health), "AirflowAbsent", no_instance, health_end)))
    return A.transitions(states, ["alertname", "instance"], F.col("_step"), F.col("_last"))


def annotated_alerts(spark: SparkSession, base: str) -> DataFrame:
    health = _health(spark, base)
    return A.annotate(A.service_down(health), A.series_absent(health))


def alert_incidents(spark: SparkSession, base: str) -> DataFrame:
    """When each alert of the four rules fired and ended."""
    return A.incidents(alert_transitions(spark, base))


def alert_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Notifications of the four rules, grouped by alert name."""
    prices, health = read_prices(spark, base), _health(spark, base)
    none = F.lit(None).cast("string").alias("instance")
    firing = (
        A.price_crash(prices).where(F.col("state") == A.FIRING).select(
            F.lit("BitcoinPriceCrash").alias("alertname"), none, "eval_ts")
        .unionByName(A.ingestion_stalled(prices).where(F.col("state") == A.FIRING).select(
            F.lit("IngestionStalled").alias("alertname"), none, "eval_ts"))
        .unionByName(A.service_down(health).where(F.col("state") == A.FIRING).select(
            F.lit("ServiceDown").alias("alertname"), "instance", "eval_ts"))
        .unionByName(A.series_absent(health).where(F.col("state") == A.FIRING).select(
            F.lit("AirflowAbsent").alias("alertname"), none, "eval_ts")))
    price_end = A.default_bounds(prices, A.TS, 60).select("end").scalar()
    health_end = A.default_bounds(health, "ts", 15).select("end").scalar()
    return A.notifications(firing, RULE_STEPS, {"BitcoinPriceCrash": price_end, "IngestionStalled": price_end,
                                                "ServiceDown": health_end, "AirflowAbsent": health_end})


_PRICE_TICKS = """
bnd AS (SELECT date_trunc('minute', min(ingestion_timestamp)) AS s, date_trunc('minute', max(ingestion_timestamp)) AS e
        FROM price_rows),
ticks AS (SELECT unnest(generate_series(s, e, INTERVAL 1 MINUTE)) AS eval_ts FROM bnd)"""

PRICE_CRASH_ALERT_SQL = f"""
WITH {_PRICE_TICKS},
btc AS (SELECT ingestion_timestamp AS ts, arg_max_null(change_percent_24h, id) AS v FROM price_rows
        WHERE asset_id = 'bitcoin' AND ingestion_timestamp IS NOT NULL GROUP BY 1),
ev AS (SELECT t.eval_ts, b.v AS value, coalesce(b.v < -10, false) AS c FROM ticks t ASOF LEFT JOIN btc b ON t.eval_ts >= b.ts),
h AS (SELECT *, count(*) FILTER (WHERE c) OVER (ORDER BY eval_ts RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND CURRENT ROW)
        AS n FROM ev)
SELECT eval_ts, value, c AS firing_condition,
       CASE WHEN NOT c THEN 'normal' WHEN n >= 2 THEN 'firing' ELSE 'pending' END AS state FROM h"""

INGESTION_STALLED_ALERT_SQL = f"""
WITH {_PRICE_TICKS},
cnt AS (SELECT t.eval_ts, count(p.id) AS n FROM ticks t LEFT JOIN price_rows p
        ON p.ingestion_timestamp > t.eval_ts - INTERVAL 10 MINUTE AND p.ingestion_timestamp <= t.eval_ts GROUP BY 1),
h AS (SELECT *, count(*) FILTER (WHERE n < 1) OVER (ORDER BY eval_ts RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING
        AND CURRENT ROW) AS k FROM cnt)
SELECT eval_ts, n, n < 1 AS firing_condition,
       CASE WHEN n >= 1 THEN 'normal' WHEN k >= 6 THEN 'firing' ELSE 'pending' END AS state FROM h"""

_HEALTH_TICKS = """
bnd AS (SELECT to_timestamp(floor(epoch(min(ts)) / 15) * 15) AS s, to_timestamp(floor(epoch(max(ts)) / 15) * 15) AS e
        FROM health_samples),
ticks AS (SELECT unnest(generate_series(s, e, INTERVAL 15 SECOND)) AS eval_ts FROM bnd)"""

SERVICE_DOWN_ALERT_SQL = f"""
WITH {_HEALTH_TICKS},
series AS (SELECT DISTINCT job, instance FROM health_samples),
smp AS (SELECT job, instance, ts, max(up) AS up FROM health_samples GROUP BY ALL),
grid AS (SELECT t.eval_ts, s.job, s.instance FROM ticks t, series s),
ev AS (SELECT g.eval_ts, g.job, g.instance, m.up FROM grid g ASOF JOIN smp m
       ON g.job = m.job AND g.instance = m.instance AND g.eval_ts >= m.ts
       WHERE m.ts > g.eval_ts - INTERVAL 5 MINUTE),
h AS (SELECT *, count(*) FILTER (WHERE up = 0) OVER (PARTITION BY job, instance ORDER BY eval_ts
        RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND CURRENT ROW) AS k FROM ev)
SELECT eval_ts, job, instance, up, up = 0 AS firing_condition,
       CASE WHEN up <> 0 THEN 'normal' WHEN k >= 5 THEN 'firing' ELSE 'pending' END AS state,
       'critical' AS severity FROM h"""

AIRFLOW_ABSENT_ALERT_SQL = f"""
WITH {_HEALTH_TICKS},
smp AS (SELECT DISTINCT ts FROM health_samples WHERE job = 'airflow'),
ev AS (SELECT t.eval_ts, NOT coalesce(m.ts > t.eval_ts - INTERVAL 5 MINUTE, false) AS c
       FROM ticks t ASOF LEFT JOIN smp m ON t.eval_ts >= m.ts),
h AS (SELECT *, count(*) FILTER (WHERE c) OVER (ORDER BY eval_ts RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING
        AND CURRENT ROW) AS k FROM ev)
SELECT eval_ts, c AS firing_condition, CASE WHEN NOT c THEN 'normal' WHEN k >= 21 THEN 'firing' ELSE 'pending' END
       AS state, 'warning' AS severity FROM h"""

ALERT_TRANSITIONS_SQL = f"""
WITH pc AS ({PRICE_CRASH_ALERT_SQL}), st AS ({INGESTION_STALLED_ALERT_SQL}),
sd AS ({SERVICE_DOWN_ALERT_SQL}), ab AS ({AIRFLOW_ABSENT_ALERT_SQL}),
{_HEALTH_TICKS.strip()},
series AS (SELECT DISTINCT job, instance FROM health_samples),
sdg AS (SELECT t.eval_ts, s.job, s.instance, coalesce(sd.state, 'normal') AS state
        FROM ticks t CROSS JOIN series s LEFT JOIN sd ON sd.eval_ts = t.eval_ts AND sd.job = s.job
        AND sd.instance = s.instance),
allr AS (SELECT 'BitcoinPriceCrash' AS alertname, NULL AS instance, eval_ts, state FROM pc
         UNION ALL SELECT 'IngestionStalled', NULL, eval_ts, state FROM st
         UNION ALL SELECT 'ServiceDown', instance, eval_ts, state FROM sdg
         UNION ALL SELECT 'AirflowAbsent', NULL, eval_ts, state FROM ab),
w AS (SELECT *, coalesce(lag(state) OVER (PARTITION BY alertname, instance ORDER BY eval_ts), 'normal') AS prev
      FROM allr)
SELECT alertname, instance, eval_ts, prev AS from_state, state AS to_state FROM w WHERE prev <> state"""

ANNOTATED_ALERTS_SQL = f"""
SELECT 'ServiceDown' AS alertname, eval_ts, job, instance, severity,
       job || ' at ' || instance || ': newest health sample says down' AS summary,
       'Health samples of ' || instance || ' (job ' || job || ') have said down at every check of the last 60 seconds.'
       AS description
FROM ({SERVICE_DOWN_ALERT_SQL}) s WHERE state = 'firing'
UNION ALL
SELECT 'AirflowAbsent', eval_ts, 'airflow', NULL, severity, 'airflow: no health samples',
       'No instance of airflow sent a sample in the 300 seconds before any check of the last 300 seconds.'
FROM ({AIRFLOW_ABSENT_ALERT_SQL}) a WHERE state = 'firing'"""
