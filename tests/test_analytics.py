import math
from collections import defaultdict

import pytest

from coinstream.plans import analytics as AN
from tests.compare import assert_same_rows, duck

CASES = [
    (AN.asset_daily_candles, AN.ASSET_DAILY_CANDLES_SQL),
    (AN.price_volatility, AN.PRICE_VOLATILITY_SQL),
    (AN.whole_market_dominance, AN.WHOLE_MARKET_DOMINANCE_SQL),
    (AN.one_hour_drop_alert, AN.ONE_HOUR_DROP_ALERT_SQL),
    (AN.market_cube, AN.MARKET_CUBE_SQL),
    (AN.repeated_price_loads, AN.REPEATED_PRICE_LOADS_SQL),
    (AN.snapshot_completeness, AN.SNAPSHOT_COMPLETENESS_SQL),
    (AN.asset_symbol_conflicts, AN.ASSET_SYMBOL_CONFLICTS_SQL),
    (AN.invalid_price_rows, AN.INVALID_PRICE_ROWS_SQL),
    (AN.load_quote_feed, AN.LOAD_QUOTE_FEED_SQL),
    (AN.log_search, AN.LOG_SEARCH_SQL),
    (AN.log_error_summary, AN.LOG_ERROR_SUMMARY_SQL),
    (AN.service_uptime, AN.SERVICE_UPTIME_SQL),
    (AN.return_correlation, AN.RETURN_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analytics_match_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    exact = {r[0]: (r[1], r[2]) for r in duck(base).execute(
        "SELECT CAST(ingestion_timestamp AS DATE), count(DISTINCT asset_id), count(*) FROM price_rows "
        "WHERE ingestion_timestamp IS NOT NULL GROUP BY 1").fetchall()}
    got = {r["day"]: (r["assets"], r["rows"]) for r in AN.approx_daily_distinct_assets(spark, base).collect()}
    assert set(got) == set(exact)
    for day, (assets, rows) in exact.items():
        assert got[day][1] == rows
        assert abs(got[day][0] - assets) <= 0.05 * assets


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    values = defaultdict(list)
    for a, d, p in duck(base).execute(
            "SELECT asset_id, CAST(ingestion_timestamp AS DATE), CAST(price_usd AS DOUBLE) FROM price_rows "
            "WHERE asset_id IS NOT NULL AND ingestion_timestamp IS NOT NULL AND price_usd IS NOT NULL").fetchall():
        values[(a, d)].append(p)
    got = {(r["asset_id"], r["day"]): r for r in AN.approx_daily_price_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[key]
        assert r["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quote_feed_quality_matches_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(AN.quote_feed_quality(spark, base), duck(base), AN.QUOTE_FEED_QUALITY_SQL)
