import json
import os

from pyspark.sql import functions as F

from coinstream.plans import tables
from coinstream.sinks.tables import read_current
from coinstream.sources.logs import read_log_files
from coinstream.streaming import relay


def test_relay_cursor_resumes(spark, data_root, scratch):
    docs = spark.read.parquet(f"{data_root}/sf0.01/lake_documents.parquet")
    ids = sorted(r["_id"] for r in docs.select("_id").collect())
    first = docs.where(F.col("_id") <= ids[19])
    cursor, topic = f"{scratch}/cursor", f"{scratch}/topic"
    assert relay.relay_once(spark, first, topic, cursor) == 20
    assert relay.relay_once(spark, first, topic, cursor) == 0
    assert relay.relay_once(spark, docs, topic, cursor) == len(ids) - 20
    sent = [json.loads(bytes(r["value"]).decode())["_id"] for r in spark.read.parquet(topic).collect()]
    assert sorted(sent) == ids and len(sent) == len(set(sent))
    assert spark.read.parquet(topic).where("key IS NOT NULL").count() == 0


def test_relay_stream_publishes_each_document_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.01/lake_documents.parquet"
    for _ in range(2):
        relay.start_relay(spark, src, f"{scratch}/topic", f"{scratch}/ck", available_now=True).awaitTermination()
    n = spark.read.parquet(f"{scratch}/topic").count()
    assert n == spark.read.parquet(src).count()


def test_retention_publishes_kept_rows(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    report = {r["table_name"]: r for r in tables.apply_retention(
        spark, base, f"{scratch}/lake", f"{scratch}/prices", now="2026-02-10 00:00:00").collect()}
    assert read_current(spark, f"{scratch}/lake").count() == report["lake_documents"]["kept"]
    assert read_current(spark, f"{scratch}/prices").count() == report["price_rows"]["kept"]
    assert report["lake_documents"]["removed"] > 0


def test_log_files_are_read_recursively(spark, scratch):
    os.makedirs(f"{scratch}/logs/a/b")
    # made-up log lines for the test
    with open(f"{scratch}/logs/a/b/run.log", "w") as f:
        f.write("INFO started\nERROR boom\n")
    with open(f"{scratch}/logs/a/notes.txt", "w") as f:
        f.write("ERROR not a log file\n")
    rows = read_log_files(spark, f"{scratch}/logs", "airflow", contains="ERROR").collect()
    assert [(r["job"], r["line"], r["path"].endswith("/a/b/run.log")) for r in rows] == [("airflow", "ERROR boom", True)]


def test_rebuild_job_writes_rows_and_quarantine(spark, data_root, scratch):
    from coinstream.operators import lake as L
    base = f"{data_root}/odd"
    tables.rebuild_lake_job(spark, base, f"{scratch}/prices", f"{scratch}/quarantine")
    rows = L.rebuild_elements(spark.read.parquet(f"{base}/lake_documents.parquet"))
    good = read_current(spark, f"{scratch}/prices")
    bad = read_current(spark, f"{scratch}/quarantine")
    assert good.count() == rows.where("reason IS NULL").count()
    assert bad.count() == rows.where("reason IS NOT NULL").count()
    assert good.where(F.col("day") != F.to_date("ingestion_timestamp")).count() == 0


def test_quote_load_job_and_newest_relay(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    n = tables.load_quote_feed_job(spark, base, f"{scratch}/quotes")
    assert n == read_current(spark, f"{scratch}/quotes").count() == spark.read.parquet(
        f"{base}/asset_quotes.parquet").count()
    docs = spark.read.parquet(f"{base}/lake_documents.parquet")
    relay.relay_newest(docs, f"{scratch}/topic")
    relay.relay_newest(docs, f"{scratch}/topic")
    sent = [json.loads(bytes(r["value"]).decode())["_id"] for r in spark.read.parquet(f"{scratch}/topic").collect()]
    newest = max(r["_id"] for r in docs.select("_id").collect())
    assert sent == [newest, newest]


def test_published_tables_hold_what_the_retention_report_keeps(spark, sf0001):
    report = {r["table_name"]: r for r in tables.retention_apply(spark, sf0001).collect()}
    assert set(report) == {"lake_documents", "price_rows"}
    assert all(r["published"] == r["kept"] and (r["oldest"] is None or r["oldest"] >= r["cutoff"]) for r in report.values())
    assert report["lake_documents"]["removed"] > 0
