"""Prices saved from broken messages, prices that never arrived, and hourly series without holes."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from coinstream.operators.lake import hourly_series
from coinstream.operators.recovery import complete_assets
from coinstream.plans import ingest, lake, refresh, streams
from coinstream.schemas import PRICE_TABLE_DDL
from coinstream.sinks.prices import read_price_table, write_prices
from tests.compare import assert_same_rows, duck

NOW = dt.datetime(2026, 2, 1)


@pytest.mark.parametrize("text, positions", [  # texts made up for the test
    ('{"raw_data": [{"id": "a"}, {"id": "b"}, {"id": "c', [0, 1]),
    ('{"x": {"raw_data": [{"id": "no"}]}, "raw_data": [7, null, {"id": "a", "p": NaN}, "s", [1], {"id": 3}, {"id": "b"}]}', [2, 6]),
    ('{"raw_data": [{"id": "a"} {"id": "b"}]}', [0]),
    ('{"raw_data": [{"id": "a"}]} rest', [0]),
    ('{"raw_data": null}', []), ('{"raw_data": []}', []), ('[{"id": "a"}]', []), ('{"other": 1', []), ("", []), ("{", []),
    ('{"raw_data": [{"id": "a", "n": ' + "9" * 5000 + "}]}", [0]),
])
def test_complete_assets(text, positions):
    found = complete_assets(text)
    assert [p for p, _ in found] == positions
    assert all(isinstance(json.loads(t, parse_int=float)["id"], str) for _, t in found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovered_messages_are_those_set_aside_whole(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = refresh.recover_quarantined_rows(spark, base)
    keys = {(r.partition, r.offset, r.reason) for r in got.collect()}
    aside = {(r.partition, r.offset, r.reason) for r in ingest.quarantine_bad_messages(spark, base).where("pos is null").collect()}
    assert keys <= aside and (keys or scale == "odd")  # the odd table has no such message with whole assets
    loaded = {(r.partition, r.offset) for r in streams.stream_messages_to_prices(spark, base).select("partition", "offset").collect()}
    assert not {k[:2] for k in keys} & loaded


def test_recovery_adds_each_message_once(spark, scratch):
    def messages(*values):
        return spark.createDataFrame([(0, i, NOW, v.encode()) for i, v in enumerate(values)],
                                     "partition int, offset long, timestamp timestamp, value binary")
    # made up for the test: a message cut off after its first asset, and one with a number among its assets
    cut = '{"raw_data": [{"id": "a", "symbol": "A", "current_price": 1.5}, {"id": "b", "cur'
    mixed = '{"raw_data": [5, {"id": "c", "current_price": NaN}, {"id": "d", "current_price": "NaN", "market_cap_rank": 2}]}'
    write_prices(spark.createDataFrame([], PRICE_TABLE_DDL), f"{scratch}/prices")
    for _ in range(2):
        got = refresh.recover_messages(spark, messages(cut), scratch, NOW).collect()
        assert [(r.offset, r.pos, r.reason, r.asset_id, float(r.price_usd)) for r in got] == [(0, 0, "unparseable", "a", 1.5)]
        assert read_price_table(spark, f"{scratch}/prices").count() == 1
    got = refresh.recover_messages(spark, messages(cut, mixed), scratch, NOW)
    assert {(r.offset, r.pos, r.asset_id, r.rank) for r in got.collect()} == {(0, 0, "a", None), (1, 2, "d", 2)}
    table = read_price_table(spark, f"{scratch}/prices").orderBy("id").collect()
    assert [(r.id, r.asset_id, r.ingestion_timestamp) for r in table] == [(1, "a", NOW), (2, "d", NOW)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_lake_table_reconciliation(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(lake.lake_table_reconciliation(spark, base), duck(base), lake.LAKE_TABLE_RECONCILIATION_SQL)


def test_hourly_series_fills_holes(spark, data_root):
    schema = spark.read.parquet(f"{data_root}/sf0.001/lake_documents.parquet").schema
    fields = schema["raw_data"].dataType.elementType.names

    def document(key, hour, minute, price):
        asset = {"id": "a", "current_price": price}
        return key, "CoinGecko", dt.datetime(2026, 1, 1, hour, minute), 1, [tuple(asset.get(f) for f in fields)]
    docs = spark.createDataFrame([document("1", 1, 5, 1.0), document("2", 1, 50, 2.0), document("3", 6, 0, 6.0)],
                                 "_id string, source string, fetched_at timestamp, data_points int, raw_data " + schema["raw_data"].dataType.simpleString())
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000
    points = [[start + 3600e3 * 1.99, 9.0], [start + 3600e3 * 3.5, 3.5], [start + 3600e3 * 4.5, 0.0]]
    charts = spark.createDataFrame([(i, "a", NOW, 1, 200, json.dumps({"prices": [[int(t), p] for t, p in points]})) for i in (1, 2)],
                                   "response_id long, asset_id string, requested_at timestamp, days int, status int, body string")
    rows = hourly_series(docs, charts).orderBy("hour").select(F.hour("hour").alias("h"), "price_usd", "origin", F.hour("price_ts").alias("of"))
    assert [(r.h, float(r.price_usd), r.origin, r.of) for r in rows.collect()] == [
        (1, 2.0, "lake", 1), (2, 2.0, "carried", 1), (3, 3.5, "history", 3), (4, 3.5, "carried", 3), (5, 3.5, "carried", 3), (6, 6.0, "lake", 6)]
