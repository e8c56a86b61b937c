"""The price table that all loads share, and the run that refreshes the market from landed responses to dashboard.

``refresh_market`` keeps a journal: each step that reads the outside world or chooses
rows writes what it found to the run's own folder first. Spark marks a folder that
was written whole, so a run that broke off goes on after its last finished step and
works on the same rows. Appends to the lake and the price table add only what is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.operators import parsing as P
from coinstream.operators.backfill import ingest_documents
from coinstream.operators.lake import encode_envelopes
from coinstream.operators.quality import load_quotes
from coinstream.operators.recovery import SAVED_COLUMNS, saved_elements
from coinstream.operators.snapshot import latest_snapshot
from coinstream.schemas import PRICE_COLUMNS, PRICE_VALUE_COLUMNS
from coinstream.session import path_exists, run_folder
from coinstream.sinks.lake import write_lake
from coinstream.sinks.prices import append_prices, read_price_table, write_prices
from coinstream.sinks.topic import publish
from coinstream.sources import read_prices, read_table
from coinstream.sources.tables import table_path
from coinstream.streaming.loads import start_table_load

TS = "ingestion_timestamp"


def load_price_table(spark: SparkSession, base: str, load_ts=None) -> DataFrame:
    """Append the whole message topic and the quote feed to the stored prices, and read the table back.

    Messages are stamped with ``load_ts``, by default three minutes after the newest stored load.
    """
    folder, prices = run_folder(spark, "load_price_table"), read_prices(spark, base)
    if load_ts is None:
        load_ts = prices.agg(F.max(TS) + F.expr("INTERVAL 3 MINUTES")).first()[0]
    write_prices(prices, f"{folder}/prices")
    start_table_load(spark, table_path(base, "topic_messages"), f"{folder}/prices", f"{folder}/quarantine", f"{folder}/checkpoint",
                     available_now=True, load_ts=load_ts).awaitTermination()
    append_prices(load_quotes(read_table(spark, base, "asset_quotes")).drop("quote_id"), f"{folder}/prices", "quotes")
    return read_price_table(spark, f"{folder}/prices").select(*PRICE_COLUMNS)


def _step(spark: SparkSession, folder: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The rows of a finished step; if it is not finished, they are found and written first."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        rows().write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def refresh_market(spark: SparkSession, charts: DataFrame, pages: DataFrame, store: str, run: str, now) -> DataFrame:
    """One refresh of the lake, topic and price table under ``store``; returns the latest snapshot afterwards.

    Repairs a trailing gap from ``charts``, stores the newest listing of ``pages``, publishes each new document as one
    message, and loads the messages with the stamp ``now``. Call it again with the same ``run`` to finish a run that broke off.
    """
    journal, lake, topic, table = (f"{store.rstrip('/')}/{name}" for name in (f"runs/{run}", "lake", "topic", "prices"))
    documents = _step(spark, f"{journal}/documents", lambda: ingest_documents(read_price_table(spark, table), charts, pages, now))
    new = documents
    if path_exists(spark, lake):
        days = documents.select(F.to_date("fetched_at").alias("fetch_date")).distinct()
        stored = spark.read.parquet(lake).join(days, "fetch_date", "left_semi").select("_id")
        new = documents.join(stored, "_id", "left_anti")
    write_lake(new, lake)
    if not path_exists(spark, f"{topic}/run={run}/_SUCCESS"):
        publish(encode_envelopes(documents), f"{topic}/run={run}")
    messages = spark.read.parquet(f"{topic}/run={run}").select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.lit(now).cast("timestamp").alias("timestamp"), "value")
    parsed = P.parse_messages(messages)
    _step(spark, f"{journal}/quarantine", lambda: P.quarantine(parsed))
    append_prices(P.stream_price_rows(parsed, F.lit(now).cast("timestamp")).drop(*P.MESSAGE_KEY, "pos"), table, run)
    return latest_snapshot(read_price_table(spark, table))


def market_refresh_cycle(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Refresh a copy of the stored prices from the landed responses, as of ``now`` (by default the newest history request)."""
    store, charts = run_folder(spark, "market_refresh_cycle"), read_table(spark, base, "market_charts")
    now = now if now is not None else charts.agg(F.max("requested_at")).first()[0]
    write_prices(read_prices(spark, base), f"{store}/prices")
    return refresh_market(spark, charts, read_table(spark, base, "market_pages"), store, "first", now).select(*PRICE_VALUE_COLUMNS, TS)


def recover_messages(spark: SparkSession, messages: DataFrame, store: str, now) -> DataFrame:
    """Append what can be saved from set-aside messages to the price table under ``store``; returns all rows saved so far.

    Rows are first written to a numbered folder of ``recovered``, rejected ones included, and then appended under
    that number. A later run takes only messages that no folder holds, after finishing an append that broke off.
    """
    log, table = f"{store.rstrip('/')}/recovered", f"{store.rstrip('/')}/prices"
    found, run = saved_elements(messages), 0
    while path_exists(spark, f"{log}/run={run}/_SUCCESS"):
        run += 1
    if run:
        known = spark.read.parquet(log).select(*P.MESSAGE_KEY).distinct()
        found = found.join(known, P.MESSAGE_KEY, "left_anti")
    _step(spark, f"{log}/run={run}", lambda: found.withColumn(TS, F.lit(now).cast("timestamp")))
    for number in range(max(run - 1, 0), run + 1):
        rows = spark.read.parquet(f"{log}/run={number}").where("rejected IS NULL").select(*PRICE_VALUE_COLUMNS, TS)
        append_prices(rows, table, f"recovered-{number}")
    return spark.read.parquet(log).where("rejected IS NULL").select(*SAVED_COLUMNS)


def recover_quarantined_rows(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Reload the complete assets of messages that the stream load set aside whole, into a copy of the stored prices."""
    store, prices = run_folder(spark, "recover_quarantined_rows"), read_prices(spark, base)
    now = now if now is not None else prices.agg(F.max(TS) + F.expr("INTERVAL 3 MINUTES")).first()[0]
    write_prices(prices, f"{store}/prices")
    return recover_messages(spark, read_table(spark, base, "topic_messages"), store, now)
