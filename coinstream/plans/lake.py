"""Jobs over the document lake and its relay to the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.operators import lake as L
from coinstream.operators import retention as R
from coinstream.session import run_folder
from coinstream.sources import read_prices, read_table
from coinstream.streaming.relay import relay_once, stored_cursor


def _lake(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lake_documents")


def lake_count(spark: SparkSession, base: str) -> DataFrame:
    return L.lake_count(_lake(spark, base))


def lake_preview(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return L.lake_preview(_lake(spark, base), n)


def assign_element_ids(spark: SparkSession, base: str) -> DataFrame:
    return L.assign_element_ids(_lake(spark, base))


def top_universe(spark: SparkSession, base: str, per_page: int = 100, page: int = 1) -> DataFrame:
    return L.top_universe(_lake(spark, base), per_page, page)


def rank_churn(spark: SparkSession, base: str) -> DataFrame:
    return L.rank_churn(_lake(spark, base))


def relay_lake_to_topic(spark: SparkSession, base: str, cursor: str | None = None) -> DataFrame:
    return L.relay_increment(_lake(spark, base), cursor)


def relay_newest_document(spark: SparkSession, base: str) -> DataFrame:
    return L.newest_document(_lake(spark, base))


def rebuild_prices_from_lake(spark: SparkSession, base: str) -> DataFrame:
    return L.rebuild_prices(_lake(spark, base))


def merge_envelope_feeds(spark: SparkSession, base: str, dedupe: bool = False) -> DataFrame:
    return L.merge_feeds(_lake(spark, base), read_table(spark, base, "topic_messages"), dedupe)


def lake_topic_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return L.reconcile_lake_topic(_lake(spark, base), read_table(spark, base, "topic_messages"))


def retention_purge(spark: SparkSession, base: str, now=None) -> DataFrame:
    return R.retention_report(_lake(spark, base), read_prices(spark, base), now)


def clean_price_series(spark: SparkSession, base: str) -> DataFrame:
    """One clean price series per asset by market time."""
    return L.clean_series(read_table(spark, base, "lake_documents"))


def relay_cursor_run(spark: SparkSession, base: str, late: int = 10) -> DataFrame:
    """Relay the lake twice with one stored cursor; the ``late`` newest documents arrive in between."""
    root, lake = run_folder(spark, "relay_cursor_run"), read_table(spark, base, "lake_documents")
    first_late = lake.orderBy(F.desc("_id")).limit(late).agg(F.min("_id")).first()[0]
    early = lake if first_late is None else lake.where(F.col("_id") < F.lit(first_late))
    runs = []
    for run, seen in enumerate((early, lake), 1):
        before = stored_cursor(spark, f"{root}/cursor")
        if relay_once(spark, seen, f"{root}/topic/run={run}", f"{root}/cursor"):
            runs.append((run, before))
    starts = spark.createDataFrame(runs, "run int, started_after string")
    if not runs:
        return starts.select(F.lit("").alias("_id"), "*")
    sent = spark.read.parquet(f"{root}/topic").select(F.get_json_object(F.col("value").cast("string"), "$._id").alias("_id"), "run")
    return sent.join(F.broadcast(starts), "run").select("_id", "run", "started_after")


def lake_table_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Which fetched prices never reached the price table, and how long the others took."""
    return L.reconcile_lake_prices(_lake(spark, base), read_prices(spark, base))


def continuous_price_series(spark: SparkSession, base: str) -> DataFrame:
    """One hourly price series per asset without holes."""
    return L.hourly_series(_lake(spark, base), read_table(spark, base, "market_charts"))


LAKE_COUNT_SQL = "SELECT count(*) AS n_documents FROM lake_documents"

LAKE_PREVIEW_SQL = """
SELECT _id, source, fetched_at, data_points, CAST(len(raw_data) AS INTEGER) AS elements,
       list_transform(raw_data[1:2], lambda e: e.id) AS first_ids
FROM lake_documents WHERE fetched_at IS NOT NULL
ORDER BY fetched_at DESC, _id DESC LIMIT 1"""

ASSIGN_ELEMENT_IDS_SQL = """
SELECT _id, pos, row_number() OVER (ORDER BY _id, pos) AS row_id, asset_id FROM (
  SELECT _id, CAST(u.i - 1 AS INTEGER) AS pos, raw_data[u.i].id AS asset_id
  FROM lake_documents, unnest(range(1, len(raw_data) + 1)) AS u(i)) t"""

TOP_UNIVERSE_SQL = """
SELECT _id, CAST(position AS INTEGER) AS position, asset_id, market_cap FROM (
  SELECT _id, raw_data[i].id AS asset_id, raw_data[i].market_cap AS market_cap,
         row_number() OVER (PARTITION BY _id ORDER BY raw_data[i].market_cap DESC NULLS LAST,
                            raw_data[i].id ASC NULLS LAST, i) AS position
  FROM lake_documents, unnest(range(1, len(raw_data) + 1)) AS u(i)
  WHERE raw_data[i] IS NOT NULL) t
WHERE position <= 100"""

LAKE_TOPIC_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT _id AS envelope_id FROM lake_documents WHERE _id IS NOT NULL),
t AS (SELECT CASE WHEN json_valid(try(decode(value))) THEN json_extract_string(decode(value), '$._id') END
             AS envelope_id, count(*) AS n
      FROM topic_messages GROUP BY 1 HAVING envelope_id IS NOT NULL)
SELECT coalesce(l.envelope_id, t.envelope_id) AS envelope_id, l.envelope_id IS NOT NULL AS in_lake,
       coalesce(t.n, 0) AS topic_copies,
       CASE WHEN coalesce(t.n, 0) >= 2 THEN 'repeated' WHEN l.envelope_id IS NOT NULL AND t.n = 1 THEN 'relayed'
            WHEN l.envelope_id IS NOT NULL THEN 'lake_only' ELSE 'topic_only' END AS status
FROM l FULL JOIN t ON l.envelope_id = t.envelope_id"""

RETENTION_PURGE_SQL = """
WITH n AS (SELECT max(ingestion_timestamp) AS now FROM price_rows)
SELECT 'lake_documents' AS table_name, (SELECT now FROM n) - INTERVAL 30 DAY AS cutoff,
       count(*) FILTER (WHERE NOT coalesce(fetched_at < (SELECT now FROM n) - INTERVAL 30 DAY, false)) AS kept,
       count(*) FILTER (WHERE coalesce(fetched_at < (SELECT now FROM n) - INTERVAL 30 DAY, false)) AS removed
FROM lake_documents
UNION ALL
SELECT 'price_rows', (SELECT now FROM n) - INTERVAL 365 DAY,
       count(*) FILTER (WHERE NOT coalesce(ingestion_timestamp < (SELECT now FROM n) - INTERVAL 365 DAY, false)),
       count(*) FILTER (WHERE coalesce(ingestion_timestamp < (SELECT now FROM n) - INTERVAL 365 DAY, false))
FROM price_rows"""

RANK_CHURN_SQL = """
WITH d AS (SELECT _id, fetched_at,
                  list_sort(list_distinct(list_filter(list_transform(raw_data, lambda e: e.id), lambda x: x IS NOT NULL)))
                    AS members
           FROM lake_documents WHERE source = 'CoinGecko' AND fetched_at IS NOT NULL),
s AS (SELECT *, lag(members) OVER (ORDER BY fetched_at, _id) AS prev FROM d)
SELECT _id, fetched_at,
       list_sort(list_filter(members, lambda x: NOT list_contains(prev, x))) AS entered,
       list_sort(list_filter(prev, lambda x: NOT list_contains(members, x))) AS "left"
FROM s WHERE prev IS NOT NULL"""


LAKE_TABLE_RECONCILIATION_SQL = """
WITH e AS (SELECT _id, fetched_at, u.i AS pos, raw_data[u.i].id AS asset_id,
                  try_cast(CAST(raw_data[u.i].current_price AS VARCHAR) AS DECIMAL(24,8)) AS price,
                  try_cast(CAST(coalesce(raw_data[u.i].market_cap, 0) AS VARCHAR) AS DECIMAL(24,2)) AS cap
           FROM lake_documents, unnest(range(1, len(raw_data) + 1)) AS u(i)),
m AS (SELECT e._id, e.pos, any_value(e.asset_id) AS asset_id, min(p.ingestion_timestamp) AS first
      FROM e LEFT JOIN price_rows p ON p.asset_id = e.asset_id AND p.price_usd = e.price
           AND coalesce(p.market_cap_usd, 0) = e.cap AND p.ingestion_timestamp >= e.fetched_at
      WHERE e.asset_id IS NOT NULL AND e.price > 0 GROUP BY ALL),
d AS (SELECT _id, count(*) AS elements, count(first) AS loaded, min(first) AS first_load,
             list_sort(list(DISTINCT asset_id) FILTER (WHERE first IS NULL)) AS missing FROM m GROUP BY _id)
SELECT _id, source, fetched_at, coalesce(elements, 0) AS elements, coalesce(loaded, 0) AS loaded,
       coalesce(missing, []) AS missing_ids, first_load,
       (epoch_us(first_load) - epoch_us(fetched_at)) / 1e6 AS delay_seconds
FROM lake_documents LEFT JOIN d USING (_id)"""
