"""Market analytics over the stored price series: candles, returns, correlation, dominance, cubes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.operators.asof import asof_latest
from coinstream.operators.scan import in_chunks, neighbours
from coinstream.operators.snapshot import latest_snapshot

TS = "ingestion_timestamp"


def priced(prices: DataFrame) -> DataFrame:
    """Rows usable as market observations: known asset and time, positive price."""
    return prices.where(F.col("asset_id").isNotNull() & F.col(TS).isNotNull() & (F.col("price_usd") > 0))


def daily_candles(prices: DataFrame) -> DataFrame:
    """Open, high, low, close and row count per asset and UTC day."""
    order = F.struct(TS, "id")
    return priced(prices).groupBy("asset_id", F.to_date(TS).alias("day")).agg(
        F.min_by("price_usd", order).alias("open"), F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"), F.max_by("price_usd", order).alias("close"),
        F.count(F.lit(1)).alias("rows"))


def log_returns(prices: DataFrame) -> DataFrame:
    """Each observation after an asset's first with ``ret = ln(price / previous price)``.

    An ordered scan over range chunks finds the previous price, which spreads even a
    very hot asset over balanced tasks.
    """
    rows = priced(prices).select("asset_id", "id", TS, F.col("price_usd").cast("double").alias("p"))
    order = [TS, "id"]
    linked = neighbours(in_chunks(rows, ["asset_id"], order), ["asset_id"], order, F.struct("p")).where("previous is not null")
    return linked.select("asset_id", "id", TS, F.to_date(TS).alias("day"), F.ln(F.col("p") / F.col("previous.p")).alias("ret"))


def daily_volatility(prices: DataFrame) -> DataFrame:
    return log_returns(prices).groupBy("asset_id", "day").agg(
        F.count(F.lit(1)).alias("returns"), F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("volatility"))


def largest_assets(prices: DataFrame, k: int) -> list[str]:
    """The first ``k`` distinct asset ids of the latest snapshot by market cap (NULLs last, ties by id).

    Only ``k`` ids reach the driver.
    """
    snap = latest_snapshot(prices).where(F.col("asset_id").isNotNull())
    best = snap.groupBy("asset_id").agg(F.max("market_cap_usd").alias("cap"))
    return [r[0] for r in best.orderBy(F.desc_nulls_last("cap"), F.asc("asset_id")).limit(k).collect()]


def hourly_returns(prices: DataFrame, assets: list[str]) -> DataFrame:
    """Per asset and UTC hour: ln(close / previous hour's close), only when that hour has a close."""
    rows = prices.where(F.col("asset_id").isin(assets) & F.col(TS).isNotNull() & (F.col("price_usd") > 0))
    closes = rows.groupBy("asset_id", F.date_trunc("hour", TS).alias("hour")).agg(
        F.max_by(F.col("price_usd").cast("double"), F.struct(TS, "id")).alias("close"))
    prev = closes.select("asset_id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                         F.col("close").alias("prev_close"))
    return closes.join(prev, ["asset_id", "hour"]).select(
        "asset_id", "hour", F.ln(F.col("close") / F.col("prev_close")).alias("ret"))


def return_correlation(prices: DataFrame, k: int = 10) -> DataFrame:
    """Pearson correlation of hourly returns for every pair among the ``k`` largest assets.

    Returns are few (one per asset and hour), so they are joined on the hour
    and aggregated per pair. The correlation is NULL with fewer than three
    common hours or when either asset's returns never vary.
    """
    assets = sorted(largest_assets(prices, k))
    pairs = prices.sparkSession.createDataFrame(
        [(a, b) for i, a in enumerate(assets) for b in assets[i + 1:]], "asset_a string, asset_b string")
    returns = hourly_returns(prices, assets)
    one = returns.select("hour", F.col("asset_id").alias("asset_a"), F.col("ret").alias("ret_a"))
    other = returns.select("hour", F.col("asset_id").alias("asset_b"), F.col("ret").alias("ret_b"))
    common = one.join(other, "hour").where("asset_a < asset_b").groupBy("asset_a", "asset_b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("ret_a", "ret_b").alias("together"),
        (F.stddev_pop("ret_a") * F.stddev_pop("ret_b")).alias("apart"))
    return pairs.join(common, ["asset_a", "asset_b"], "left").select(
        "asset_a", "asset_b", F.coalesce("n", F.lit(0)).cast("long").alias("hours"),
        F.when(F.col("n") >= 3, F.try_divide("together", "apart")).alias("correlation"))


def whole_market_dominance(prices: DataFrame) -> DataFrame:
    """Each latest-snapshot row's share of the snapshot's total market cap."""
    snap = latest_snapshot(prices)
    total = snap.agg(F.sum("market_cap_usd")).scalar()
    share = F.try_divide(F.col("market_cap_usd").cast("double"), F.nullif(total, F.lit(0)).cast("double"))
    return snap.select("id", "asset_id", "market_cap_usd", share.alias("share"))


def one_hour_drops(prices: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Rows whose price fell more than ``threshold`` percent from the asset's price one hour earlier."""
    rows = priced(prices).select("id", "asset_id", TS, "price_usd")
    probes = rows.withColumn("_probe_ts", F.col(TS) - F.expr("INTERVAL 1 HOUR"))
    found = asof_latest(probes, rows, ["asset_id"], "_probe_ts", TS, "id", "price_usd", "price_1h_ago")
    drop = (F.col("price_1h_ago").cast("double") - F.col("price_usd").cast("double")) \
        / F.col("price_1h_ago").cast("double") * 100
    return found.select("id", "asset_id", TS, "price_usd", "price_1h_ago", drop.alias("drop_pct")).where(
        F.col("drop_pct") > threshold)


def market_cube(prices: DataFrame) -> DataFrame:
    """Rows, mean price, largest cap and summed volume by day and asset, with every subtotal.

    The mean divides the exact decimal sum, so it does not depend on summation order.
    """
    rows = prices.where(F.col(TS).isNotNull()).withColumn("day", F.to_date(TS))
    return rows.cube("day", "asset_id").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.sum("price_usd").cast("double"), F.count("price_usd")).alias("avg_price"), F.max("market_cap_usd").alias("max_cap"),
        F.sum("volume_24h_usd").alias("total_volume")).select(
        "level", "day", "asset_id", "rows", "avg_price", "max_cap", "total_volume")


def approx_daily_assets(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct assets per day (mergeable partials), with the exact row count."""
    return prices.where(F.col(TS).isNotNull()).groupBy(F.to_date(TS).alias("day")).agg(
        F.approx_count_distinct("asset_id", rsd).alias("assets"), F.count(F.lit(1)).alias("rows"))


def approx_daily_quantiles(prices: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate daily median and 95th percentile per asset (rank error at most n / accuracy)."""
    rows = prices.where(F.col("asset_id").isNotNull() & F.col(TS).isNotNull() & F.col("price_usd").isNotNull())
    q = F.percentile_approx(F.col("price_usd").cast("double"), [0.5, 0.95], accuracy)
    return rows.groupBy("asset_id", F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "asset_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
