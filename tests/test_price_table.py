"""The shared price table: batches that come again, and a refresh run that breaks off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinstream.operators.quality import load_quotes
from coinstream.plans import refresh
from coinstream.plans.dashboard import latest_snapshot_rows
from coinstream.plans.streams import stream_messages_to_prices
from coinstream.schemas import PRICE_COLUMNS, PRICE_VALUE_COLUMNS
from coinstream.sinks import prices as table
from coinstream.sources import read_prices, read_table
from coinstream.streaming.loads import start_table_load

TS = "ingestion_timestamp"


def bag(rows):
    return sorted(map(repr, rows.collect()))


def test_all_loads_reach_the_price_table(spark, sf0001):
    got, stored = refresh.load_price_table(spark, sf0001).persist(), read_prices(spark, sf0001)
    top = stored.agg(F.max("id"), F.max(TS)).first()
    messages, quotes = stream_messages_to_prices(spark, sf0001), load_quotes(read_table(spark, sf0001, "asset_quotes"))
    assert got.columns == PRICE_COLUMNS
    assert bag(got.where(F.col("id") <= top[0])) == bag(stored.select(*PRICE_COLUMNS))
    assert got.where("id is null").isEmpty() and got.select("id").distinct().count() == got.count()
    new = got.where(F.col("id") > top[0])
    stamp = top[1] + dt.timedelta(minutes=3)
    want = messages.select(*PRICE_VALUE_COLUMNS, F.lit(stamp).alias(TS)).unionByName(
        quotes.select("asset_id", "symbol", "name", "price_usd", TS), allowMissingColumns=True)
    assert bag(new.drop("id")) == bag(want.select(*PRICE_VALUE_COLUMNS, TS))


def test_a_batch_that_comes_again_adds_only_what_is_missing(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(f"asset{i}", dt.datetime(2026, 1, 1 + i % 3)) for i in range(30)], f"asset_id string, {TS} timestamp")
    root = f"{scratch}/prices"
    assert table.append_prices(rows, root, "a") == 30
    assert table.append_prices(rows, root, "a") == 0
    real = table.with_snapshot_date  # the second batch stops after a part of its rows was stored
    monkeypatch.setattr(table, "with_snapshot_date", lambda new: real(new.where("id % 4 = 0")))
    table.append_prices(rows, root, "b")
    monkeypatch.undo()
    assert table.append_prices(rows, root, "b") == 22
    assert table.append_prices(rows, root) == 30
    got = table.read_price_table(spark, root)
    assert sorted(r.id for r in got.collect()) == list(range(1, 91))
    assert {r["count"] for r in got.groupBy("asset_id", TS).count().collect()} == {3}


def test_a_restarted_load_adds_nothing(spark, sf0001, scratch):
    source, found = f"{sf0001}/topic_messages.parquet", []
    for _ in range(2):
        start_table_load(spark, source, f"{scratch}/prices", f"{scratch}/q", f"{scratch}/ck", available_now=True).awaitTermination()
        found.append(table.read_price_table(spark, f"{scratch}/prices").count())
    assert found[0] == found[1] > 0


def test_refresh_serves_listing_and_repair(spark, sf0001):
    got = refresh.market_refresh_cycle(spark, sf0001).persist()
    now = read_table(spark, sf0001, "market_charts").agg(F.max("requested_at")).first()[0]
    newest = read_prices(spark, sf0001).agg(F.max(TS)).first()[0]
    assert got.columns == [*PRICE_VALUE_COLUMNS, TS]
    assert {r[0] for r in got.select(TS).distinct().collect()} == {max(now, newest)}
    early = read_prices(spark, sf0001).agg(F.min(TS)).first()[0] - dt.timedelta(days=30)
    old = refresh.market_refresh_cycle(spark, sf0001, early)  # nothing to load, so the stored snapshot stays
    assert bag(old) == bag(latest_snapshot_rows(spark, sf0001).select(*PRICE_VALUE_COLUMNS, TS))


@pytest.mark.parametrize("broken", ["write_lake", "publish", "_step", "append_prices", "latest_snapshot"])
def test_a_broken_refresh_goes_on(spark, sf0001, scratch, monkeypatch, broken):
    charts, pages = (read_table(spark, sf0001, t) for t in ("market_charts", "market_pages"))
    now = charts.agg(F.max("requested_at")).first()[0]
    table.write_prices(read_prices(spark, sf0001), f"{scratch}/prices")
    real = getattr(refresh, broken)

    def fail(*args):
        if broken != "_step":
            real(*args)  # the step is done, but the run does not learn of it
        raise ConnectionError(broken)

    monkeypatch.setattr(refresh, broken, fail)
    with pytest.raises(ConnectionError):
        refresh.refresh_market(spark, charts, pages, scratch, "r", now)
    monkeypatch.undo()
    got = refresh.refresh_market(spark, charts, pages, scratch, "r", now).select(*PRICE_VALUE_COLUMNS, TS)
    assert bag(got) == bag(refresh.market_refresh_cycle(spark, sf0001, now))
    lake, topic = spark.read.parquet(f"{scratch}/lake"), spark.read.parquet(f"{scratch}/topic")
    assert lake.count() == lake.select("_id").distinct().count() == topic.count() > 0
