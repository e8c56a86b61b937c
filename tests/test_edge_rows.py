"""Rows that once broke a job or gave a wrong value, built by hand."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from coinstream.functions.conform import lenient_number
from coinstream.operators import alerts, analytics, lake, quality
from coinstream.schemas import PRICE_TABLE_DDL
from coinstream.sinks.prices import append_prices
from coinstream.sinks.tables import read_current

T0 = dt.datetime(2026, 1, 1)
MINUTE, HOUR = dt.timedelta(minutes=1), dt.timedelta(hours=1)
LAKE = ("_id string, source string, fetched_at timestamp, data_points int, raw_data array<struct<id: string, symbol: string, "
        "name: string, current_price: double, ingestion_timestamp: timestamp>>")


def price_rows(spark, rows):
    """Rows (id, asset, price, cap, time) with all other columns NULL."""
    short = spark.createDataFrame([(i, a, Decimal(str(p)), None if c is None else Decimal(c), t) for i, a, p, c, t in rows],
                                  "id long, asset_id string, price_usd decimal(24,8), market_cap_usd decimal(24,2), ingestion_timestamp timestamp")
    return spark.createDataFrame([], PRICE_TABLE_DDL).unionByName(short, allowMissingColumns=True)


def test_a_constant_price_has_no_correlation(spark):
    rows = [(10 * h + k, a, p, 5 - k, T0 + h * HOUR) for h in range(6)
            for k, (a, p) in enumerate([("stable", 1), ("up", 1 + h * h), ("down", 100 - h * h)])]
    got = {(r.asset_a, r.asset_b): (r.hours, r.correlation) for r in analytics.return_correlation(price_rows(spark, rows)).collect()}
    assert got["down", "stable"] == got["stable", "up"] == (5, None)
    assert got["down", "up"][0] == 5 and -1 <= got["down", "up"][1] <= 1


def test_the_mean_of_tiny_prices_is_exact(spark):
    rows = [(i, "a", p, 1, T0) for i, p in enumerate(["0.00000123", "0.00000124", "0.00000124"])]
    assert {r.avg_price for r in analytics.market_cube(price_rows(spark, rows)).collect()} == {0.00000371 / 3}


def test_numbers_in_text(spark):
    texts = ["1.5", " 2 ", "-3e2", ".5", "", None, " ", "5d", "1.5f", "0x1p3", "n/a"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(lenient_number(F.col("t"))).collect()
    assert [r[0] for r in got] == [1.5, 2.0, -300.0, 0.5, 0.0, 0.0, None, None, None, None, None]


def test_a_document_without_listing_has_no_members(spark):
    docs = spark.createDataFrame([("1", "CoinGecko", T0, 1, [("a", "a", "A", 1.0, None)]), ("2", "CoinGecko", T0 + HOUR, 0, None),
                                  ("3", "CoinGecko", T0 + 2 * HOUR, 1, [("b", "b", "B", 1.0, None)])], LAKE)
    assert {r._id: (r.entered, r.left) for r in lake.rank_churn(docs).collect()} == {"2": ([], ["a"]), "3": (["b"], [])}


def test_start_between_ticks_moves_to_the_next(spark):
    prices = price_rows(spark, [(i, "bitcoin", 1, 1, T0 + i * MINUTE) for i in range(5)])
    got = alerts.ingestion_stalled(prices, T0 + dt.timedelta(seconds=30), T0 + 4 * MINUTE, window=120).orderBy("eval_ts").collect()
    assert [(r.eval_ts, r.n) for r in got] == [(T0 + i * MINUTE, 2) for i in range(1, 5)]


def test_an_alert_firing_at_the_end_is_not_resolved(spark):
    firing = spark.createDataFrame([("Crash", None, T0 + i * MINUTE) for i in range(91)], "alertname string, instance string, eval_ts timestamp")
    got = alerts.notifications(firing, {"Crash": 60}, {"Crash": F.lit(T0 + 90 * MINUTE)}).orderBy("notify_ts").collect()
    assert [r.kind for r in got] == ["firing", "repeat"]


def test_incidents_know_when_they_began_and_ended(spark):
    states = ["normal", "pending", "firing", "normal", "pending", "firing"]
    rows = [("ServiceDown", "a:1", T0 + i * MINUTE, states[i - 1], states[i]) for i in range(1, 6)]
    got = alerts.incidents(spark.createDataFrame(
        rows, "alertname string, instance string, eval_ts timestamp, from_state string, to_state string")).orderBy("fired_at").collect()
    assert [(r.began_at, r.fired_at, r.ended_at) for r in got] == [
        (T0 + MINUTE, T0 + 2 * MINUTE, T0 + 3 * MINUTE), (T0 + 4 * MINUTE, T0 + 5 * MINUTE, None)]
    assert {(r.severity, "a:1" in r.summary) for r in got} == {("critical", True)}


def test_clean_series_prefers_live_prices_and_keeps_one_symbol(spark):
    docs = spark.createDataFrame([
        ("1", "CoinGecko", T0, 1, [("bitcoin", "btc", "Bitcoin", 1.0, None), ("bitcoin", "btc", "Bitcoin", 2.0, None)]),
        ("9", "CoinGecko-Backfill", T0, None, [("bitcoin", "bit", "Bitcoin", 3.0, T0)]),
        ("8", "CoinGecko-Backfill", T0, None, [("bitcoin", "bit", "Bitcoin", 4.0, T0 + HOUR), ("x", "x", "X", float("nan"), T0), None])], LAKE)
    got = lake.clean_series(docs).orderBy("market_ts").collect()
    assert [(r.market_ts, r.symbol, float(r.price_usd), r.source) for r in got] == [
        (T0, "btc", 2.0, "CoinGecko"), (T0 + HOUR, "btc", 4.0, "CoinGecko-Backfill")]


def test_quotes_meet_the_listing_price_of_their_moment(spark):
    prices = price_rows(spark, [(1, "a", 10, 5, T0), (2, "a", 99, 0, T0 + MINUTE), (3, "a", 20, 5, T0 + HOUR)])
    quotes = spark.createDataFrame([("q1", "a", Decimal(11), T0 + HOUR + 2 * MINUTE), ("q2", "a", Decimal(11), T0), ("q3", "b", Decimal(1), T0)],
                                   "quote_id string, asset_id string, price_usd decimal(24,8), ingestion_timestamp timestamp")
    got = {r.quote_id: (r.listing_ts, r.diff_pct) for r in quality.compare_feeds(quotes, prices).collect()}
    assert got == {"q1": (T0, 10.0), "q2": (None, None), "q3": (None, None)}


def test_outages_list_what_went_wrong(spark):
    gaps = spark.createDataFrame([(T0, T0 + 30 * HOUR, 108000), (T0 + 40 * HOUR, T0 + 41 * HOUR, 3600)], "gap_start timestamp, gap_end timestamp, gap_seconds long")
    pages = spark.createDataFrame([(T0, 429, "{}"), (T0 + HOUR, 200, "[]"), (T0 + 31 * HOUR, 500, "")], "requested_at timestamp, status int, body string")
    logs = spark.createDataFrame([(T0 + 26 * HOUR, "spark", "an error")] * 2 + [(T0, "relay", "fine")], "ts timestamp, job string, line string")
    samples = spark.createDataFrame([(T0 + 30 * HOUR, "b:1", 0), (T0, "a:1", 0), (T0, "c:1", 1)], "ts timestamp, instance string, up int")
    got = quality.outage_findings(gaps, pages, logs, samples).orderBy("gap_start").collect()
    assert [tuple(r)[3:] for r in got] == [(1, 2, ["spark"], ["a:1", "b:1"]), (0, 0, [], [])]


def test_appended_prices_go_on_with_the_ids(spark, scratch):
    root = f"{scratch}/prices"
    rows = price_rows(spark, [(7, "a", 1, 1, T0), (8, "b", 1, 1, T0)]).drop("id", "rank")
    append_prices(rows, root)
    append_prices(rows, root)
    assert sorted((r.id, r.asset_id) for r in read_current(spark, root).collect()) == [(1, "a"), (2, "b"), (3, "a"), (4, "b")]
