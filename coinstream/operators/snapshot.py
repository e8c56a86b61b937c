"""Latest-snapshot dashboard operators over the typed price table.

A snapshot is every row sharing one ``ingestion_timestamp``; "latest" is the
table-wide greatest one, not the newest row per asset. Null order follows the
stored table's database: NULLs first on descending sorts, last on ascending
ones. Ties are broken by ``asset_id`` then ``id`` so results are stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstream.operators.asof import asof_latest
from coinstream.operators.ordering import number_rows, top_k
from coinstream.schemas import PRICE_COLUMNS

TS = "ingestion_timestamp"


def high_water_mark(prices: DataFrame) -> DataFrame:
    """One row: ``last_ts``, the newest load time (NULL on an empty table)."""
    return prices.agg(F.max(TS).alias("last_ts"))


def last_load_time(prices: DataFrame) -> Column:
    """The newest load time as a scalar subquery, evaluated once per query.

    On the date-partitioned layout the newest date comes from the partition
    column first, so only that date's files are scanned for the maximum.
    """
    if "snapshot_date" in prices.columns:
        last_day = prices.agg(F.max("snapshot_date")).scalar()
        return prices.where(F.col("snapshot_date") == last_day).agg(F.max(TS)).scalar()
    return prices.agg(F.max(TS)).scalar()


def latest_snapshot(prices: DataFrame) -> DataFrame:
    """Rows stamped with the table-wide greatest ``ingestion_timestamp``.

    The maximum is a one-row scalar subquery; the equality filter then reaches
    the Parquet scan, where row-group statistics skip everything else when the
    table is sorted by load time. A date-partitioned layout is pruned as well.
    """
    last = last_load_time(prices)
    cond = F.col(TS) == last
    if "snapshot_date" in prices.columns:
        cond = cond & (F.col("snapshot_date") == F.to_date(last))
    return prices.where(cond)


def filter_symbols(prices: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Exact multi-value symbol filter; ``None`` means every symbol (NULL included)."""
    if symbols is None:
        return prices
    return prices.where(F.col("symbol").isin(list(symbols)))


def _tiebreak() -> list[Column]:
    return [F.asc_nulls_last("asset_id"), F.asc("id")]


def current_prices(prices: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Price of each selected symbol in the latest snapshot, numbered by symbol."""
    snap = filter_symbols(latest_snapshot(prices), symbols)
    order = [F.asc_nulls_last("symbol"), *_tiebreak()]
    return number_rows(snap.select("id", "asset_id", "price_usd", "symbol"), order).select(
        "position", "price_usd", "symbol")


def price_stat_last_value(current: DataFrame) -> DataFrame:
    """The stat panel's reducer: the last non-NULL price in position order (one row)."""
    pick = F.max_by(F.struct("price_usd", "symbol"), F.when(F.col("price_usd").isNotNull(), F.col("position")))
    return current.agg(pick.alias("v")).select("v.price_usd", "v.symbol")


def price_history(prices: DataFrame, symbols: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Price series of the selected symbols between ``start`` and ``end`` (both inclusive).

    ``end`` defaults to the newest load time and ``start`` to three hours before it.
    On the date-partitioned layout only the dates in range are read.
    """
    end_c = F.lit(end).cast("timestamp") if end is not None else last_load_time(prices)
    start_c = F.lit(start).cast("timestamp") if start is not None else end_c - F.expr("INTERVAL 3 HOURS")
    in_range = F.col(TS).between(start_c, end_c)
    if "snapshot_date" in prices.columns:
        in_range = in_range & F.col("snapshot_date").between(F.to_date(start_c), F.to_date(end_c))
    rows = filter_symbols(prices, symbols).where(in_range)
    return rows.select("id", F.col(TS).alias("time"), F.col("price_usd").alias("value"),
                       F.col("symbol").alias("metric")).orderBy("time", "id")


def market_dominance(prices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest latest-snapshot rows by market cap (NULL caps first, as stored)."""
    order = [F.desc_nulls_first("market_cap_usd"), *_tiebreak()]
    return top_k(latest_snapshot(prices), order, k).select("position", "name", "market_cap_usd")


def dominance_shares(top: DataFrame) -> DataFrame:
    """Each row's share of the combined cap of the given rows (the pie chart)."""
    total = F.sum("market_cap_usd").over(Window.partitionBy())
    share = F.try_divide(F.col("market_cap_usd").cast("double"), F.nullif(total, F.lit(0)).cast("double"))
    return top.select("position", "name", "market_cap_usd", share.alias("share"))


def top_gainers(prices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest 24 h changes of the latest snapshot; a NULL change sorts first."""
    order = [F.desc_nulls_first("change_percent_24h"), *_tiebreak()]
    return top_k(latest_snapshot(prices), order, k).select("position", "name", "change_percent_24h")


def top_losers(prices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest 24 h changes of the latest snapshot; a NULL change sorts last."""
    order = [F.asc_nulls_last("change_percent_24h"), *_tiebreak()]
    return top_k(latest_snapshot(prices), order, k).select("position", "name", "change_percent_24h")


OVERVIEW_COLUMNS = ["rank", "name", "symbol", "price_usd", "high_24h", "low_24h", "ath", "ath_change_percentage",
                    "market_cap_usd", "volume_24h_usd", "change_percent_24h"]


def market_overview(prices: DataFrame) -> DataFrame:
    """Every latest-snapshot row ordered by rank (a zero-filled rank 0 sorts first)."""
    order = [F.asc_nulls_last("rank"), *_tiebreak()]
    numbered = number_rows(latest_snapshot(prices).select("id", "asset_id", *OVERVIEW_COLUMNS), order)
    return numbered.select("position", *OVERVIEW_COLUMNS)


def list_symbols(prices: DataFrame) -> DataFrame:
    """Distinct symbols over all history (exact comparison), for the symbol picker."""
    return prices.select("symbol").distinct()


def change_bands(prices: DataFrame) -> DataFrame:
    """Colour band of each latest-snapshot row's 24 h change: green from 0, red below."""
    c = F.col("change_percent_24h")
    band = F.when(c >= 0, F.lit("green")).when(c < 0, F.lit("red"))
    return latest_snapshot(prices).select("id", "name", "change_percent_24h", band.alias("band"))


def recent_row_count(prices: DataFrame, now=None, window: str = "10 minutes") -> DataFrame:
    """Rows stamped strictly after ``now - window`` (no upper bound), as one row ``n``."""
    now_c = F.lit(now).cast("timestamp") if now is not None else last_load_time(prices)
    cut = now_c - F.expr(f"INTERVAL {window}")
    return prices.where(F.col(TS) > cut).agg(F.count(F.lit(1)).alias("n"))


def latest_change(prices: DataFrame, asset_id: str = "bitcoin") -> DataFrame:
    """The 24 h change in the asset's newest row, however old; no row when it has none."""
    rows = prices.where(F.col("asset_id") == asset_id)
    return rows.orderBy(F.desc_nulls_last(TS), F.desc("id")).limit(1).select(TS, "change_percent_24h")


def latest_change_per_asset(prices: DataFrame) -> DataFrame:
    """Each asset's newest row (ties: greatest id). A hash aggregate with map-side partials,
    so a hot asset is reduced inside every scan task before the shuffle."""
    newest = F.max_by(F.struct("id", TS, "price_usd", "change_percent_24h"), F.struct(TS, "id"))
    return (prices.where(F.col("asset_id").isNotNull())
            .groupBy("asset_id").agg(newest.alias("r"))
            .select("asset_id", "r.id", f"r.{TS}", "r.price_usd", "r.change_percent_24h"))


def latest_snapshot_rows(prices: DataFrame) -> DataFrame:
    return latest_snapshot(prices).select(*PRICE_COLUMNS)


def market_at(prices: DataFrame, moments: DataFrame) -> DataFrame:
    """The snapshot that was the newest at each of ``moments (as_of)``, with every row's share of its market cap.

    Only load times are matched with the moments; each snapshot's rows are then found by their load time.
    """
    times = prices.where(F.col(TS).isNotNull()).groupBy(TS).agg(F.sum("market_cap_usd").alias("total")).withColumn("_one", F.lit(1))
    found = asof_latest(moments.distinct(), times.withColumn("row", F.struct(TS, "total")), [], "as_of", TS, "_one", "row", "newest")
    chosen = found.where("newest is not null").select("as_of", F.col(f"newest.{TS}").alias("snapshot_ts"), "newest.total")
    share = F.try_divide(F.col("market_cap_usd").cast("double"), F.col("total").cast("double"))
    return prices.join(chosen, F.col(TS) == F.col("snapshot_ts")).select(
        "as_of", "snapshot_ts", "id", "asset_id", "name", "price_usd", "market_cap_usd", "change_percent_24h", "rank", share.alias("share"))
