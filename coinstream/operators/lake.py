"""Operators over the raw document lake (one row per stored snapshot envelope)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstream.functions.conform import element_reject_reason, to_decimal
from coinstream.functions.text import wire_timestamp
from coinstream.operators.backfill import flatten_charts
from coinstream.operators.ordering import number_rows
from coinstream.operators.scan import in_chunks, last_marked, neighbours
from coinstream.operators.parsing import MESSAGE_KEY, parse_messages, typed_price_columns, wire_time
from coinstream.schemas import PRICE_VALUE_COLUMNS, WIRE_NUMERIC

ENVELOPE_FIELDS = ["_id", "source", "fetched_at", "data_points", "raw_data"]


def lake_count(lake: DataFrame) -> DataFrame:
    """Number of stored documents, every source and every copy counted."""
    return lake.agg(F.count(F.lit(1)).alias("n_documents"))


def lake_preview(lake: DataFrame, n: int = 2) -> DataFrame:
    """The document with the greatest ``fetched_at`` (ties: greatest ``_id``): metadata and first ids."""
    newest = lake.where(F.col("fetched_at").isNotNull()).orderBy(F.desc("fetched_at"), F.desc("_id")).limit(1)
    return newest.select(
        "_id", "source", "fetched_at", "data_points",
        F.when(F.col("raw_data").isNotNull(), F.size("raw_data")).cast("int").alias("elements"),
        F.transform(F.slice("raw_data", 1, n), lambda e: e["id"]).alias("first_ids"))


def lake_elements(lake: DataFrame) -> DataFrame:
    """One row per array element with its 0-based ``pos`` (NULL elements kept)."""
    return lake.select("_id", "source", "fetched_at", F.posexplode("raw_data").alias("pos", "el")) \
        .withColumn("pos", F.col("pos").cast("int"))


def assign_element_ids(lake: DataFrame) -> DataFrame:
    """A gap-free increasing ``row_id`` for every element in (``_id``, ``pos``) order."""
    el = lake_elements(lake).select("_id", "pos", F.col("el.id").alias("asset_id"))
    return number_rows(el, [F.asc("_id"), F.asc("pos")], name="row_id").select("_id", "pos", "row_id", "asset_id")


def _cap_order(left: Column, right: Column) -> Column:
    """Comparator: market cap descending with NULLs last, then id ascending, then array position."""
    lc, rc = left["e"]["market_cap"], right["e"]["market_cap"]
    li, ri = left["e"]["id"], right["e"]["id"]
    return (F.when(lc.isNull() & rc.isNotNull(), 1).when(lc.isNotNull() & rc.isNull(), -1)
            .when(lc > rc, -1).when(lc < rc, 1)
            .when(li.isNull() & ri.isNotNull(), 1).when(li.isNotNull() & ri.isNull(), -1)
            .when(li < ri, -1).when(li > ri, 1)
            .when(left["i"] < right["i"], -1).when(left["i"] > right["i"], 1).otherwise(0))


def top_universe(lake: DataFrame, per_page: int = 100, page: int = 1) -> DataFrame:
    """One listing page per document: its non-NULL elements ranked by market cap.

    Ranking sorts each document's own array, so no shuffle is involved.
    """
    indexed = F.transform("raw_data", lambda e, i: F.struct(e.alias("e"), i.alias("i")))
    ranked = F.array_sort(F.filter(indexed, lambda x: x["e"].isNotNull()), _cap_order)
    first = (page - 1) * per_page
    window = F.slice(ranked, first + 1, per_page) if first >= 0 else F.array()
    return (lake.select("_id", F.posexplode(window).alias("k", "x"))
            .select("_id", (F.col("k") + first + 1).cast("int").alias("position"),
                    F.col("x.e.id").alias("asset_id"), F.col("x.e.market_cap").alias("market_cap")))


def _members(raw: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(F.transform(raw, lambda e: e["id"]), lambda x: x.isNotNull())))


def rank_churn(lake: DataFrame, source: str = "CoinGecko") -> DataFrame:
    """Assets entering and leaving the listing between consecutive live documents.

    An ordered scan by (``fetched_at``, ``_id``) finds each document's predecessor. One without a listing has no members.
    """
    docs = lake.where((F.col("source") == source) & F.col("fetched_at").isNotNull()) \
        .select("_id", "fetched_at", F.coalesce(_members(F.col("raw_data")), F.array().cast("array<string>")).alias("members"))
    order = ["fetched_at", "_id"]
    linked = neighbours(in_chunks(docs, [], order), [], order, F.struct("members")).where("previous is not null")
    return linked.select("_id", "fetched_at", F.array_except("members", "previous.members").alias("entered"),
                         F.array_except("previous.members", "members").alias("left"))


def encode_envelopes(lake: DataFrame) -> DataFrame:
    """Each document as one JSON message value.

    Every field is written, NULLs as JSON null; times are naive UTC text with
    a zero fraction left out; ``ingestion_timestamp`` appears only inside
    elements that carry one. NaN and infinities stay bare words, as readers of numbers expect them.
    """
    elements = F.transform("raw_data", lambda e: F.when(e.isNull(), e).otherwise(
        e.withField("ingestion_timestamp", wire_timestamp(e["ingestion_timestamp"]))))
    doc = F.struct(F.col("_id"), F.col("source"), wire_timestamp(F.col("fetched_at")).alias("fetched_at"),
                   F.col("data_points"), elements.alias("raw_data"))
    text = F.to_json(doc, {"ignoreNullFields": "false"})
    text = F.regexp_replace(text, r',"ingestion_timestamp":null\}', "}")
    text = F.regexp_replace(text, rf'"({"|".join(WIRE_NUMERIC)})":"(NaN|-?Infinity)"', r'"$1":$2')
    return lake.select("_id", text.alias("value"))


def relay_increment(lake: DataFrame, cursor: str | None = None) -> DataFrame:
    """Documents after the relay cursor (all when there is none), encoded, in ``_id`` order."""
    rows = lake if cursor is None else lake.where(F.col("_id") > F.lit(cursor))
    return encode_envelopes(rows).orderBy("_id")


def newest_document(lake: DataFrame) -> DataFrame:
    """The most recently inserted document (greatest ``_id``), encoded."""
    return encode_envelopes(lake.orderBy(F.desc("_id")).limit(1))


REBUILD_COLUMNS = ["envelope_id", "pos", "source", *PRICE_VALUE_COLUMNS, "ingestion_timestamp"]


def rebuild_elements(lake: DataFrame) -> DataFrame:
    """Every lake element as a price row stamped with market time, plus its reject reason."""
    el = lake_elements(lake)
    stamp = F.coalesce(F.col("el.ingestion_timestamp"), F.col("fetched_at"))
    return el.select(F.col("_id").alias("envelope_id"), "pos", "source", *typed_price_columns(F.col("el")),
                     stamp.alias("ingestion_timestamp"), element_reject_reason(F.col("el")).alias("reason"))


def rebuild_prices(lake: DataFrame) -> DataFrame:
    return rebuild_elements(lake).where(F.col("reason").isNull()).select(*REBUILD_COLUMNS)


def merge_feeds(lake: DataFrame, messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Lake and topic elements as one feed (bag union); optionally one row per (envelope, pos).

    With ``dedupe`` the lake copy wins, then the topic copy with the lowest
    (partition, offset); the choice is a hash aggregate with map-side
    partials, so a hot envelope never lands whole in one task.
    """
    lk = lake_elements(lake).select(
        F.col("_id").alias("envelope_id"), "pos", F.lit("lake").alias("origin"), "source", "fetched_at",
        F.col("el.id").alias("asset_id"), F.col("el.current_price").alias("current_price"),
        F.lit(0).alias("_rank"), F.lit(None).cast("int").alias("_p"), F.lit(None).cast("long").alias("_o"))
    env = parse_messages(messages)
    price = F.col("el.current_price")
    tp = env.select(*MESSAGE_KEY, "env", F.posexplode("env.raw_data").alias("pos", "el")).select(
        F.col("env._id").alias("envelope_id"), F.col("pos").cast("int").alias("pos"), F.lit("topic").alias("origin"),
        F.col("env.source").alias("source"), wire_time(F.col("env.fetched_at")).alias("fetched_at"),
        F.col("el.id").alias("asset_id"), F.when(~F.isnan(price), price).alias("current_price"),
        F.lit(1).alias("_rank"), F.col("partition").alias("_p"), F.col("offset").alias("_o"))
    both = lk.unionByName(tp)
    cols = ["envelope_id", "pos", "origin", "source", "fetched_at", "asset_id", "current_price"]
    if not dedupe:
        return both.select(*cols)
    best = F.min_by(F.struct(*cols[2:]), F.struct("_rank", "_p", "_o"))
    return both.groupBy("envelope_id", "pos").agg(best.alias("r")).select("envelope_id", "pos", "r.*")


def reconcile_lake_topic(lake: DataFrame, messages: DataFrame) -> DataFrame:
    """Which envelopes were never relayed and which were relayed several times."""
    ids = lake.select(F.col("_id").alias("envelope_id")).where(F.col("envelope_id").isNotNull()).distinct() \
        .withColumn("in_lake", F.lit(True))
    tid = F.from_json(F.col("value").cast("string"), "struct<_id:string>")["_id"]
    copies = messages.select(tid.alias("envelope_id")).where(F.col("envelope_id").isNotNull()) \
        .groupBy("envelope_id").agg(F.count(F.lit(1)).alias("topic_copies"))
    j = ids.join(copies, "envelope_id", "full")
    in_lake = F.coalesce(F.col("in_lake"), F.lit(False))
    n = F.coalesce(F.col("topic_copies"), F.lit(0).cast("long"))
    status = (F.when(n >= 2, "repeated").when(in_lake & (n == 1), "relayed").when(in_lake, "lake_only")
              .otherwise("topic_only"))
    return j.select("envelope_id", in_lake.alias("in_lake"), n.alias("topic_copies"), status.alias("status"))


def clean_series(lake: DataFrame, live: str = "CoinGecko") -> DataFrame:
    """One price per asset and market time, under one symbol and name per asset.

    Elements of live documents win over backfilled ones, then the greatest
    ``_id``, then the last in the array. Symbol and name come from the newest
    live price, so stand-ins written by a backfill do not split a series.
    """
    el = lake_elements(lake).select(
        F.col("el.id").alias("asset_id"), F.coalesce("el.ingestion_timestamp", "fetched_at").alias("market_ts"),
        to_decimal(F.col("el.current_price"), "decimal(24,8)").alias("price_usd"), F.col("el.symbol").alias("symbol"),
        F.col("el.name").alias("name"), "source", F.coalesce(F.col("source") == live, F.lit(False)).alias("live"), "_id", "pos")
    best = F.max_by(F.struct("price_usd", "source", "symbol", "name", "live"), F.struct("live", "_id", "pos"))
    series = el.where("asset_id IS NOT NULL AND market_ts IS NOT NULL AND price_usd > 0").groupBy("asset_id", "market_ts").agg(
        best.alias("r")).select("asset_id", "market_ts", "r.*")
    labels = series.groupBy("asset_id").agg(F.max_by(F.struct("symbol", "name"), F.struct("live", "market_ts")).alias("label"))
    return series.select("asset_id", "market_ts", "price_usd", "source").join(labels, "asset_id").select(
        "asset_id", "market_ts", "label.symbol", "label.name", "price_usd", "source")


def reconcile_lake_prices(lake: DataFrame, prices: DataFrame) -> DataFrame:
    """Per lake document: how many of its prices reached the price table, which did not, and how long the first took.

    An element is loaded when a price row with its id, price and market cap
    (NULL read as 0) was stored at or after the fetch. The first such row is
    found by one backward scan over both tables in time order, so a price that
    is stored again and again is never multiplied by the documents that hold it.
    Documents without any price have ``elements`` 0. Documents are told apart by
    ``_id``, source and fetch time.
    """
    document = ["_id", "source", "fetched_at"]
    keys = ["asset_id", "price", "cap"]
    cap = F.col("el.market_cap")
    elements = lake.select(*document, F.explode_outer("raw_data").alias("el")).select(
        *document, F.col("el.id").alias("asset_id"), to_decimal(F.col("el.current_price"), "decimal(24,8)").alias("price"),
        F.when(cap.isNull(), F.lit(0).cast("decimal(24,2)")).otherwise(to_decimal(cap, "decimal(24,2)")).alias("cap")).withColumn(
        "counted", F.coalesce(F.col("asset_id").isNotNull() & (F.col("price") > 0), F.lit(False)))
    sought = F.col("counted") & F.col("cap").isNotNull() & F.col("fetched_at").isNotNull()
    stored = prices.where("asset_id IS NOT NULL AND price_usd > 0 AND ingestion_timestamp IS NOT NULL").select(
        "asset_id", F.col("price_usd").alias("price"), F.coalesce("market_cap_usd", F.lit(0)).cast("decimal(24,2)").alias("cap"),
        F.col("ingestion_timestamp").alias("stored_at")).distinct()
    both = elements.where(sought).withColumn("stored_at", F.lit(None).cast("timestamp")).unionByName(stored, allowMissingColumns=True)
    # latest first; a row stored at the very moment of the fetch comes before the element
    order = both.withColumns({"_back": -F.unix_micros(F.coalesce("stored_at", "fetched_at")), "_late": F.col("stored_at").isNull()})
    met = last_marked(in_chunks(order, keys, ["_back", "_late"]), keys, ["_back", "_late"], F.col("stored_at"), "first_stored")
    judged = met.where("_late").select(*document, "asset_id", "counted", "first_stored").unionByName(
        elements.where(~sought).select(*document, "asset_id", "counted", F.lit(None).cast("timestamp").alias("first_stored")))
    missing = F.when(F.col("counted") & F.col("first_stored").isNull(), F.col("asset_id"))
    report = judged.groupBy(*document).agg(
        F.count_if("counted").alias("elements"), F.count("first_stored").alias("loaded"),
        F.array_sort(F.collect_set(missing)).alias("missing_ids"), F.min("first_stored").alias("first_load"))
    delay = (F.unix_micros("first_load") - F.unix_micros("fetched_at")) / 1e6
    return report.withColumn("delay_seconds", delay)


def hourly_series(lake: DataFrame, charts: DataFrame) -> DataFrame:
    """One price per asset and hour without holes, from its first to its last price.

    The latest lake price within the hour is taken, else the latest landed
    history price, else the price of the hour before is carried on; ``price_ts``
    stays the time of the price itself.
    """
    known = clean_series(lake).select("asset_id", F.col("market_ts").alias("price_ts"), "price_usd", F.lit("lake").alias("origin"),
                                      F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("int").alias("idx"))
    history = flatten_charts(charts).select(
        "asset_id", F.col("point_ts").alias("price_ts"), to_decimal(F.col("price"), "decimal(24,8)").alias("price_usd"),
        F.lit("history").alias("origin"), "response_id", "idx").where("asset_id IS NOT NULL AND price_ts IS NOT NULL AND price_usd > 0")
    best = F.max_by(F.struct("price_usd", "price_ts", "origin"), F.struct(F.col("origin") == "lake", "price_ts", "response_id", "idx"))
    hours = known.unionByName(history).groupBy("asset_id", F.date_trunc("hour", "price_ts").alias("hour")).agg(best.alias("r"))
    ahead = neighbours(in_chunks(hours, ["asset_id"], ["hour"]), ["asset_id"], ["hour"], F.struct("hour"))
    step = F.expr("INTERVAL 1 HOUR")
    span = F.sequence("hour", F.coalesce(F.col("next.hour") - step, F.col("hour")), step)
    return ahead.select("asset_id", "r", F.posexplode(span).alias("later", "hour")).select(
        "asset_id", "hour", "r.price_usd", "r.price_ts", F.when(F.col("later") > 0, "carried").otherwise(F.col("r.origin")).alias("origin"))
