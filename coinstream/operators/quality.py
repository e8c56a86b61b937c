"""Data-quality reports over the price table, the quote feed and the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstream.functions.conform import number_in
from coinstream.operators.asof import asof_latest

TS = "ingestion_timestamp"
QUOTE_TIME_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"]


def repeated_loads(prices: DataFrame) -> DataFrame:
    """Observations (asset, price, cap) stored in two or more rows."""
    rows = prices.where(F.col("asset_id").isNotNull() & (F.col("price_usd") > 0) & (F.col("market_cap_usd") > 0))
    return rows.groupBy("asset_id", "price_usd", "market_cap_usd").agg(
        F.count(F.lit(1)).alias("copies"), F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"),
        F.min("id").alias("first_id")).where(F.col("copies") >= 2)


def snapshot_completeness(prices: DataFrame) -> DataFrame:
    """Per load time: rows, assets, repeats and rows that look zero-filled, backfilled or incomplete."""
    g = prices.where(F.col(TS).isNotNull()).groupBy(TS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("asset_id").alias("assets"),
        F.count(F.when(F.col("asset_id").isNull(), 1)).alias("_null_ids"),
        F.count(F.when(F.col("market_cap_usd") == 0, 1)).alias("zero_cap"),
        F.count(F.when(F.col("price_usd").isNull(), 1)).alias("null_price"),
        F.count(F.when(F.col("rank") == 0, 1)).alias("zero_rank"),
        F.count(F.when(F.col("change_percent_24h").isNull(), 1)).alias("null_change"))
    return g.select(TS, "rows", "assets", (F.col("rows") - F.col("_null_ids") - F.col("assets")).alias("repeated"),
                    "zero_cap", "null_price", "zero_rank", "null_change")


def symbol_conflicts(prices: DataFrame) -> DataFrame:
    """Assets whose series carries several distinct symbols or names (exact comparison)."""
    g = prices.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.sort_array(F.collect_set("symbol")).alias("symbols"), F.sort_array(F.collect_set("name")).alias("names"),
        F.count(F.lit(1)).alias("rows"))
    return g.where((F.size("symbols") >= 2) | (F.size("names") >= 2))


def invalid_prices(prices: DataFrame) -> DataFrame:
    """Rows whose price is missing, zero or negative, with the reason."""
    p = F.col("price_usd")
    reason = F.when(p.isNull(), "null_price").when(p == 0, "zero_price").when(p < 0, "negative_price")
    return prices.select("id", "asset_id", TS, reason.alias("reason")).where(F.col("reason").isNotNull())


def quote_time(text: Column) -> Column:
    """Quote-feed wall-clock time, ``T`` or space separated, optional fraction, no zone shift."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in QUOTE_TIME_FORMATS])


def quote_price(text: Column) -> Column:
    """Quote-feed price text as a stored decimal (plain or exponent form, spaces ignored); NULL when unusable."""
    return F.trim(text).try_cast("decimal(24,8)")


def finite_number(text: Column) -> Column:
    d = number_in(text)
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def load_quotes(quotes: DataFrame) -> DataFrame:
    """The flat quote feed as price rows: typed price and timestamp; the feed's other columns are dropped."""
    return quotes.select(F.col("_id").alias("quote_id"), F.col("id").alias("asset_id"), "symbol", "name",
                         quote_price(F.col("priceUsd")).alias("price_usd"),
                         quote_time(F.col("ingestion_timestamp")).alias("ingestion_timestamp"))


def quote_quality(quotes: DataFrame) -> DataFrame:
    """Per quote asset: documents, repeats, unusable prices and times, and the parsed time range."""
    t = quote_time(F.col("ingestion_timestamp"))
    per_pair = quotes.groupBy("id", "ingestion_timestamp", "priceUsd").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.coalesce(finite_number(F.col("priceUsd")), F.lit(False)), 1)).alias("bad_price"),
        F.count(F.when(t.isNull(), 1)).alias("bad_time"), F.min(t).alias("t"))
    return per_pair.groupBy("id").agg(
        F.sum("n").alias("documents"), (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        F.sum("bad_price").alias("bad_price"), F.sum("bad_time").alias("bad_time"),
        F.min("t").alias("first_time"), F.max("t").alias("last_time"))


def log_search(logs: DataFrame, job: str | None = None, contains: str | None = None) -> DataFrame:
    """Log lines of ``job`` (all jobs by default) containing ``contains``, from ``*.log`` files only."""
    rows = logs.where(F.col("path").endswith(".log"))
    if job is not None:
        rows = rows.where(F.col("job") == job)
    if contains is not None:
        rows = rows.where(F.col("line").contains(contains))
    return rows.select("ts", "job", "path", "line")


def log_errors(logs: DataFrame) -> DataFrame:
    """Hourly lines and error lines (``ERROR`` in any case) per job."""
    err = F.upper(F.col("line")).contains("ERROR")
    g = logs.groupBy("job", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(err, 1)).alias("errors"))
    return g.withColumn("error_share", F.col("errors") / F.col("lines"))


def uptime(samples: DataFrame) -> DataFrame:
    """Daily availability per service instance; repeated samples (same job, instance, ts) count once."""
    distinct = samples.groupBy("job", "instance", "ts").agg(F.max("up").alias("up"))
    return distinct.groupBy("job", "instance", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.count(F.when(F.col("up") == 1, 1)).alias("up_samples"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).select(
        "job", "instance", "day", "samples", "up_samples", (F.col("up_samples") / F.col("samples")).alias("uptime"),
        "first_ts", "last_ts")


def compare_feeds(quotes: DataFrame, prices: DataFrame, utc_offset: str = "1 hour") -> DataFrame:
    """Each usable price of the quote feed beside the listing price known at that moment.

    ``quotes`` are rows of ``load_quotes``, whose clock is ``utc_offset`` ahead of
    UTC. Rows without a market cap come from no listing and are left out.
    """
    usable = F.col("asset_id").isNotNull() & F.col(TS).isNotNull() & (F.col("price_usd") > 0)
    own = quotes.where(usable).select("quote_id", "asset_id", (F.col(TS) - F.expr(f"INTERVAL {utc_offset}")).alias("quote_ts"),
                                      F.col("price_usd").alias("quote_price"))
    listed = prices.where(usable & (F.col("market_cap_usd") > 0)).select(
        "asset_id", "id", TS, F.struct(F.col(TS).alias("ts"), F.col("price_usd").alias("price")).alias("row"))
    found = asof_latest(own, listed, ["asset_id"], "quote_ts", TS, "id", "row", "listing")
    a, b = F.col("quote_price").cast("double"), F.col("listing.price").cast("double")
    return found.select("quote_id", "asset_id", "quote_ts", "quote_price", F.col("listing.ts").alias("listing_ts"),
                        F.col("listing.price").alias("listing_price"), ((a - b) / b * 100).alias("diff_pct"))


def outage_findings(gaps: DataFrame, pages: DataFrame, logs: DataFrame, samples: DataFrame) -> DataFrame:
    """What was recorded during each gap ``(gap_start, gap_end, gap_seconds)``, both ends included.

    Findings are counted per moment first and meet the gaps on the days these touch.
    """
    ok = (F.col("status") == 200) & F.json_array_length("body").isNotNull()
    fetches = pages.where(~F.coalesce(ok, F.lit(False))).select(F.col("requested_at").alias("ts"), F.lit("fetch").alias("kind"),
                                                                F.lit(None).cast("string").alias("name"))
    errors = logs.where(F.upper("line").contains("ERROR")).select("ts", F.lit("error").alias("kind"), F.col("job").alias("name"))
    down = samples.where("up = 0").select("ts", F.lit("down").alias("kind"), F.col("instance").alias("name"))
    found = fetches.union(errors).union(down).groupBy("ts", "kind", "name").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "day", F.to_date("ts"))
    days = gaps.select("gap_start", "gap_end", F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))).alias("day"))

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")))

    def names(kind: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("name"))))

    per_gap = days.join(found, "day").where("ts BETWEEN gap_start AND gap_end").groupBy("gap_start").agg(
        total("fetch").alias("fetches"), total("error").alias("errors"), names("error").alias("jobs"), names("down").alias("instances"))
    none = F.array().cast("array<string>")
    return gaps.join(per_gap, "gap_start", "left").select(
        "gap_start", "gap_end", "gap_seconds", F.coalesce("fetches", F.lit(0)).alias("failed_fetches"),
        F.coalesce("errors", F.lit(0)).alias("error_lines"), F.coalesce("jobs", none).alias("error_jobs"),
        F.coalesce("instances", none).alias("down_instances"))
