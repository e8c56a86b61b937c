"""From raw messages to typed price rows.

One pure DataFrame transform serves the continuous stream load, the bounded
drain load and batch rebuilds: decode the message bytes, parse the envelope
once with a fixed schema, explode the asset array with positions, rename and
conform to the stored types, and split off rows that cannot be stored with a
reason. No step shuffles, so the whole load fuses into one scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinstream.functions.conform import element_reject_reason, is_nan, lenient_number, to_decimal
from coinstream.schemas import (ENVELOPE_OUTLINE, PRICE_NUMERIC_FIELDS, PRICE_TEXT_FIELDS, PRICE_VALUE_COLUMNS,
                                RANK_FIELD, WIRE_NUMERIC, asset_struct, envelope_struct)

MESSAGE_KEY = ["partition", "offset"]
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message bytes as UTF-8 text, keeping the topic coordinates."""
    return messages.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("json"))


def wire_time(text: Column) -> Column:
    """Envelope datetimes are naive UTC text such as ``2026-02-06 08:00:00.123000``."""
    return F.coalesce(F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")))


def _without_quoted_words(json: Column) -> Column:
    """Number fields that hold a string such as ``"NaN"`` set to null; the JSON reader would take it for a number."""
    fields = "|".join([*WIRE_NUMERIC, RANK_FIELD[0]])
    quoted = json.contains('NaN"') | json.contains('Infinity"') | json.contains('INF"')
    return F.when(quoted, F.regexp_replace(json, rf'"({fields})"(\s*:\s*)"(?:NaN|[+-]?INF|[+-]?Infinity)"', '"$1"$2null')).otherwise(json)


def _texts_typed(el: Column, numbers: str) -> Column:
    """The element with text fields that hold no JSON string set to NULL."""
    texts = [w for w, _, _ in PRICE_TEXT_FIELDS]
    cleaned = [F.when(F.schema_of_variant(el[w]) == "STRING", F.variant_get(el[w], "$", "string")).alias(w) for w in texts]
    others = [el[n].alias(n) for n in asset_struct(numbers).names if n not in texts]
    return F.when(el.isNotNull(), F.struct(*cleaned, *others))


def element_from_json(json: Column) -> Column:
    """A single asset object, typed as the elements of a message are."""
    return _texts_typed(F.from_json(_without_quoted_words(json), asset_struct("double", T.VariantType())), "double")


def typed_price_columns(el: Column) -> list[Column]:
    """The stored price columns from a strictly typed element; NULLs are kept."""
    cols = {col: el[wire] for wire, col, _ in PRICE_TEXT_FIELDS}
    cols.update({col: to_decimal(el[wire], t) for wire, col, t in PRICE_NUMERIC_FIELDS})
    cols[RANK_FIELD[1]] = el[RANK_FIELD[0]]
    return [cols[name].alias(name) for name in PRICE_VALUE_COLUMNS]


def parse_messages(messages: DataFrame, numbers: str = "double", null_element_faults: bool = False) -> DataFrame:
    """Parse every message once: topic coordinates, the envelope ``env``, and message-level facts.

    ``fault`` says why a message with content yields no rows: ``unparseable``
    (not a JSON object), ``null_array`` (raw_data is JSON null) or
    ``bad_element`` (an element that is neither object nor null, which makes
    the typed array NULL). With ``null_element_faults`` a ``null`` element
    faults the message too (``null_element``), and so does a NULL value, as the
    zero-filling load requires. A missing or empty array is not a fault; a NULL value has no
    content. The slower outline parses run only for messages whose array did
    not parse. ``elements`` is the array length, NULL when there is no array.
    """
    dec = decode_messages(messages)
    # read as the first of two elements of an array, so that text after the object makes the message unparseable
    text = _without_quoted_words(F.col("json")) if numbers == "double" else F.col("json")
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(envelope_struct(numbers)))
    single = dec.select(*MESSAGE_KEY, "timestamp", "json", whole.alias("whole")).select(
        *MESSAGE_KEY, "timestamp", "json", F.when(F.size("whole") == 2, F.get("whole", F.lit(0))).alias("env"))
    typed = F.transform("env.raw_data", lambda e: _texts_typed(e, numbers))
    parsed = single.select(*MESSAGE_KEY, "timestamp", "json", F.col("env").withField("raw_data", typed).alias("env"))
    raw = F.col("env.raw_data")
    outline = F.from_json("json", ENVELOPE_OUTLINE)["raw_data"]
    has_raw = F.coalesce(F.array_contains(F.json_object_keys("json"), "raw_data"), F.lit(False))
    fault = (F.when(F.col("json").isNull() | raw.isNotNull(), F.lit(None).cast("string"))
             .when(F.col("env").isNull(), F.lit("unparseable"))
             .when(F.from_json("json", "raw_data string")["raw_data"].isNotNull(), F.lit("bad_element"))
             .when(has_raw, F.lit("null_array")))
    if null_element_faults:
        fault = (F.when(F.col("json").isNull(), F.lit("unparseable"))
                 .when(F.coalesce(F.exists(raw, lambda e: e.isNull()), F.lit(False)), F.lit("null_element"))
                 .otherwise(fault))
    elements = F.when(raw.isNotNull(), F.size(raw)).when(
        F.col("env").isNotNull(), F.when(outline.isNotNull(), F.size(outline)))
    return parsed.select("*", fault.alias("fault"), elements.cast("int").alias("elements"))


def envelope_elements(parsed: DataFrame) -> DataFrame:
    """Every element of every parsed message, with its reject reason (NULL when storable)."""
    el = parsed.select(*MESSAGE_KEY, "timestamp", "env", F.posexplode("env.raw_data").alias("pos", "el"))
    return el.select(*MESSAGE_KEY, "timestamp", F.col("env._id").alias("envelope_id"),
                     F.col("env.source").alias("source"), wire_time(F.col("env.fetched_at")).alias("fetched_at"),
                     F.col("pos").cast("int").alias("pos"), *typed_price_columns(F.col("el")),
                     element_reject_reason(F.col("el")).alias("reason"),
                     wire_time(F.col("el.ingestion_timestamp")).alias("element_ts"))


def stream_price_rows(parsed: DataFrame, load_ts: Column | None = None, stamp: str = "load") -> DataFrame:
    """Stored rows of the NULL-keeping load: storable elements with their ``ingestion_timestamp``.

    ``stamp="load"`` stamps every row with the load time, so a snapshot is
    one load. ``stamp="event"`` uses market time instead: the element's own
    time (backfill points carry one), else the envelope's fetch time, else the
    load time, so backfilled history lands where it belongs.
    """
    rows = envelope_elements(parsed).where(F.col("reason").isNull())
    loaded = load_ts if load_ts is not None else F.current_timestamp()
    ts = loaded if stamp == "load" else F.coalesce(F.col("element_ts"), F.col("fetched_at"), loaded)
    return rows.select(*MESSAGE_KEY, "pos", *PRICE_VALUE_COLUMNS, ts.alias("ingestion_timestamp"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every message and element the NULL-keeping load cannot store, with the reason.

    Message-level faults carry ``pos`` NULL; rejected elements carry their
    position. ``value`` keeps the raw message text so nothing is lost.
    """
    faults = parsed.where(F.col("fault").isNotNull()).select(
        *MESSAGE_KEY, F.lit(None).cast("int").alias("pos"), F.col("fault").alias("reason"),
        F.col("json").alias("value"))
    el = parsed.select(*MESSAGE_KEY, "json", F.posexplode("env.raw_data").alias("pos", "el"))
    bad = el.select(*MESSAGE_KEY, F.col("pos").cast("int").alias("pos"),
                    element_reject_reason(F.col("el")).alias("reason"),
                    F.col("json").alias("value")).where(F.col("reason").isNotNull())
    return faults.unionByName(bad)


def message_load_stats(parsed: DataFrame) -> DataFrame:
    """Per message: envelope id and source, element count, rows loaded and rows rejected.

    Counted with array functions on each message's own parsed array, so no
    explode or shuffle is needed; a run total is a plain sum over the rows.
    """
    storable = F.filter("env.raw_data", lambda e: element_reject_reason(e).isNull())
    loaded = F.coalesce(F.size(storable), F.lit(0)).cast("long")
    n = F.coalesce(F.col("elements"), F.lit(0)).cast("long")
    faulted = F.col("fault").isNotNull()
    return parsed.select(*MESSAGE_KEY, F.col("env._id").alias("envelope_id"), F.col("env.source").alias("source"),
                         "elements", F.when(faulted, F.lit(0).cast("long")).otherwise(loaded).alias("loaded"),
                         F.when(faulted, n).otherwise(n - loaded).alias("rejected"))


def drain_elements(parsed: DataFrame) -> DataFrame:
    """Zero-filling load: elements with lenient numbers plus a per-row ``reason``.

    ``parsed`` comes from ``parse_messages(..., numbers="string",
    null_element_faults=True)``; faulted messages yield no elements. For the
    rest, an absent, null or empty number is 0, numeric text is accepted,
    rank is truncated toward zero, and non-numeric text, NaN, overflow or
    over-long text reject the row (``reason``).
    """
    el = parsed.where(F.col("fault").isNull()).select(*MESSAGE_KEY, F.posexplode("env.raw_data").alias("pos", "el"))
    cols, reason = _drained(F.col("el"))
    return el.select(*MESSAGE_KEY, F.col("pos").cast("int").alias("pos"),
                     *[cols[c].alias(c) for c in PRICE_VALUE_COLUMNS], reason.alias("reason"))


def _drained(e: Column) -> tuple[dict[str, Column], Column]:
    """The zero-filled columns of one element, and why it is skipped (NULL when it is not)."""
    not_numeric = F.lit(False)
    nan = F.lit(False)
    over = F.lit(False)
    cols = {col: e[wire] for wire, col, _ in PRICE_TEXT_FIELDS}
    for wire, col, t in PRICE_NUMERIC_FIELDS:
        v = lenient_number(e[wire])
        not_numeric = not_numeric | v.isNull()
        nan = nan | is_nan(v)
        over = over | (v.isNotNull() & ~is_nan(v) & to_decimal(v, t).isNull())
        cols[col] = F.coalesce(to_decimal(v, t), F.lit(0).cast(t))
    rank = lenient_number(e[RANK_FIELD[0]])
    rank_fits = rank.isNotNull() & ~is_nan(rank) & (F.abs(rank) < F.lit(2147483648.0))
    not_numeric = not_numeric | rank.isNull()
    nan = nan | is_nan(rank)
    over = over | (rank.isNotNull() & ~is_nan(rank) & ~rank_fits)
    # casting a double to int truncates toward zero
    cols[RANK_FIELD[1]] = F.when(rank_fits, rank.cast("int")).otherwise(F.lit(0))
    too_long = F.lit(False)
    for wire, _, limit in PRICE_TEXT_FIELDS:
        too_long = too_long | F.coalesce(F.length(e[wire]) > limit, F.lit(False))
    reason = (F.when(not_numeric, F.lit("not_numeric")).when(nan, F.lit("nan")).when(over, F.lit("overflow"))
              .when(too_long, F.lit("text_too_long")))
    return cols, reason


def drain_load_stats(parsed: DataFrame) -> DataFrame:
    """Per message of the zero-filling load: elements, rows loaded and skipped, and whether it was kept out whole."""
    faulted = F.col("fault").isNotNull()
    n = F.coalesce("elements", F.lit(0)).cast("long")
    good = F.coalesce(F.size(F.filter("env.raw_data", lambda e: _drained(e)[1].isNull())), F.lit(0)).cast("long")
    counted = parsed.select(*MESSAGE_KEY, faulted.cast("long").alias("quarantined"), n.alias("elements"),
                            F.when(faulted, F.lit(0).cast("long")).otherwise(good).alias("loaded"))
    return counted.select(*MESSAGE_KEY, F.lit(1).cast("long").alias("messages"), "quarantined", "elements", "loaded",
                          (F.col("elements") - F.col("loaded")).alias("skipped"))
