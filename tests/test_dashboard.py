import pytest

from coinstream.plans import dashboard as D
from tests.compare import assert_same_rows, duck

CASES = [
    (D.latest_snapshot_rows, D.LATEST_SNAPSHOT_ROWS_SQL),
    (D.current_prices, D.CURRENT_PRICES_SQL),
    (D.price_history, D.PRICE_HISTORY_SQL),
    (D.market_dominance, D.MARKET_DOMINANCE_SQL),
    (D.dominance_shares, D.DOMINANCE_SHARES_SQL),
    (D.top_gainers, D.TOP_GAINERS_SQL),
    (D.top_losers, D.TOP_LOSERS_SQL),
    (D.market_overview, D.MARKET_OVERVIEW_SQL),
    (D.symbol_list, D.SYMBOL_LIST_SQL),
    (D.change_bands, D.CHANGE_BANDS_SQL),
    (D.price_stat_last_value, D.PRICE_STAT_LAST_VALUE_SQL),
    (D.high_water_mark, D.HIGH_WATER_MARK_SQL),
    (D.recent_row_count, D.RECENT_ROW_COUNT_SQL),
    (D.latest_change_bitcoin, D.LATEST_CHANGE_BITCOIN_SQL),
    (D.latest_change_per_asset, D.LATEST_CHANGE_PER_ASSET_SQL),
    (D.market_as_of, D.MARKET_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dashboard_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base), sql)
