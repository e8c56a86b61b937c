"""Hand-built rows for the boundary cases of the dashboard, gap and alert rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from coinstream.operators import alerts as A
from coinstream.operators import snapshot as S
from coinstream.schemas import PRICE_TABLE_DDL

T0 = dt.datetime(2026, 1, 10, 12, 0, 0)


def _prices(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        base = dict(id=i, asset_id=None, symbol=None, name=None, price_usd=None, market_cap_usd=None,
                    volume_24h_usd=None, change_percent_24h=None, high_24h=None, low_24h=None, ath=None,
                    ath_change_percentage=None, circulating_supply=None, total_supply=None, rank=None,
                    ingestion_timestamp=T0)
        base.update(r)
        full.append(base)
    cols = [c.split()[0] for c in PRICE_TABLE_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], PRICE_TABLE_DDL)


def test_null_change_tops_gainers_and_ends_losers(spark):
    rows = [dict(asset_id=a, name=a, change_percent_24h=c) for a, c in
            [("a", Decimal("1.5")), ("b", None), ("c", Decimal("-2")), ("d", Decimal("0"))]]
    prices = _prices(spark, rows)
    gainers = [r["name"] for r in S.top_gainers(prices, 5).orderBy("position").collect()]
    losers = [r["name"] for r in S.top_losers(prices, 5).orderBy("position").collect()]
    assert gainers == ["b", "a", "d", "c"]
    assert losers == ["c", "d", "a", "b"]


def test_latest_snapshot_is_table_wide_and_symbol_match_is_exact(spark):
    old = T0 - dt.timedelta(minutes=3)
    rows = [dict(asset_id="bitcoin", symbol="btc", price_usd=Decimal("1"), ingestion_timestamp=old),
            dict(asset_id="ethereum", symbol="eth", price_usd=Decimal("2")),
            dict(asset_id="bitcoin", symbol="BTC", price_usd=Decimal("3")),
            dict(asset_id="x", symbol=None, price_usd=Decimal("4"))]
    prices = _prices(spark, rows)
    got = [(r["symbol"], r["price_usd"]) for r in S.current_prices(prices, ["btc", "eth"]).collect()]
    assert got == [("eth", Decimal("2.00000000"))]
    everything = [r["symbol"] for r in S.current_prices(prices).orderBy("position").collect()]
    assert everything == ["BTC", "eth", None]
    last = S.price_stat_last_value(S.current_prices(prices)).first()
    assert (last["price_usd"], last["symbol"]) == (Decimal("4.00000000"), None)


def test_zero_rank_sorts_first_in_overview(spark):
    rows = [dict(asset_id="a", rank=2), dict(asset_id="b", rank=0), dict(asset_id="c", rank=None),
            dict(asset_id="d", rank=1)]
    got = [r["rank"] for r in S.market_overview(_prices(spark, rows)).orderBy("position").collect()]
    assert got == [0, 1, 2, None]


def test_recent_rows_exclude_exactly_window_old(spark):
    rows = [dict(asset_id="a", ingestion_timestamp=T0 - dt.timedelta(minutes=10)),
            dict(asset_id="b", ingestion_timestamp=T0 - dt.timedelta(minutes=9, seconds=59)),
            dict(asset_id="c", ingestion_timestamp=T0 + dt.timedelta(hours=1))]
    assert S.recent_row_count(_prices(spark, rows), now=T0).first()["n"] == 2


def test_latest_change_keeps_a_null_newest_value(spark):
    rows = [dict(asset_id="bitcoin", change_percent_24h=Decimal("-20"), ingestion_timestamp=T0 - dt.timedelta(1)),
            dict(asset_id="bitcoin", change_percent_24h=None)]
    r = S.latest_change(_prices(spark, rows)).collect()
    assert len(r) == 1 and r[0]["change_percent_24h"] is None
    assert S.latest_change(_prices(spark, rows), "solana").count() == 0


def test_down_series_counts_as_present_and_gaps_break_runs(spark):
    rows = [(T0 + dt.timedelta(seconds=15 * i), "airflow", "a:1", 0) for i in range(6)]
    rows += [(T0 + dt.timedelta(minutes=10), "airflow", "a:1", 0)]
    samples = spark.createDataFrame(rows, "ts timestamp, job string, instance string, up int")
    absent = A.series_absent(samples)
    assert absent.where("firing_condition").where(F.col("eval_ts") <= T0 + dt.timedelta(minutes=5)).count() == 0
    down = {r["eval_ts"]: r["state"] for r in A.service_down(samples).collect()}
    assert down[T0] == "pending" and down[T0 + dt.timedelta(minutes=1)] == "firing"
    # no sample within 5 minutes of 10:06:30 -> no row; the run restarts at 10:10
    assert down[T0 + dt.timedelta(minutes=10)] == "pending"
