"""Wire and table schemas of the market-data pipeline.

The wire format is the market listing's asset object, wrapped in a snapshot
envelope. The stored format is the typed price table. The mapping between the
two (wire field, stored column, stored type) is the single source of truth for
every loader.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire field -> stored column, with the stored SQL type (precision, scale or length).
# Numeric columns are fixed-point with the precision and scale of the price table.
PRICE_NUMERIC_FIELDS = [
    ("current_price", "price_usd", "decimal(24,8)"),
    ("market_cap", "market_cap_usd", "decimal(24,2)"),
    ("total_volume", "volume_24h_usd", "decimal(24,2)"),
    ("price_change_percentage_24h", "change_percent_24h", "decimal(10,4)"),
    ("high_24h", "high_24h", "decimal(24,8)"),
    ("low_24h", "low_24h", "decimal(24,8)"),
    ("ath", "ath", "decimal(24,8)"),
    ("ath_change_percentage", "ath_change_percentage", "decimal(10,4)"),
    ("circulating_supply", "circulating_supply", "decimal(24,2)"),
    ("total_supply", "total_supply", "decimal(24,2)"),
]

# Wire text field -> stored column and its maximum length in characters.
PRICE_TEXT_FIELDS = [
    ("id", "asset_id", 100),
    ("symbol", "symbol", 20),
    ("name", "name", 100),
]

RANK_FIELD = ("market_cap_rank", "rank")

# Stored column order of the price table (without the surrogate id).
PRICE_VALUE_COLUMNS = [
    "asset_id", "symbol", "name", "price_usd", "market_cap_usd", "volume_24h_usd", "change_percent_24h",
    "high_24h", "low_24h", "ath", "ath_change_percentage", "circulating_supply", "total_supply", "rank",
]
PRICE_COLUMNS = ["id", *PRICE_VALUE_COLUMNS, "ingestion_timestamp"]

WIRE_NUMERIC = [w for w, _, _ in PRICE_NUMERIC_FIELDS]


def asset_struct(numbers: str = "double", texts: T.DataType = T.StringType()) -> T.StructType:
    """One asset object as the loaders read it.

    With ``texts`` as variants the text fields keep the JSON type they came in.

    ``numbers="double"`` is the strict typed reading (a string price is NULL);
    ``numbers="string"`` keeps every numeric leaf as its JSON text so a lenient
    loader can accept ``"1.5"`` and report ``"n/a"``.
    """
    num = T.DoubleType() if numbers == "double" else T.StringType()
    rank = T.IntegerType() if numbers == "double" else T.StringType()
    fields = [T.StructField(w, texts) for w, _, _ in PRICE_TEXT_FIELDS]
    fields += [T.StructField(w, num) for w in WIRE_NUMERIC]
    fields += [T.StructField(RANK_FIELD[0], rank), T.StructField("ingestion_timestamp", T.StringType())]
    return T.StructType(fields)


def envelope_struct(numbers: str = "double") -> T.StructType:
    """A snapshot envelope on the wire: fetch metadata plus the array of assets."""
    return T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("data_points", T.LongType()),
        T.StructField("raw_data", T.ArrayType(asset_struct(numbers, T.VariantType()))),
    ])


# The envelope's outline only: every element kept as its JSON text, so element
# shapes can be checked one by one.
ENVELOPE_OUTLINE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("raw_data", T.ArrayType(T.StringType())),
])

CHART_STRUCT = T.StructType([T.StructField("prices", T.ArrayType(T.ArrayType(T.DoubleType())))])

PRICE_TABLE_DDL = (
    "id bigint, asset_id string, symbol string, name string, price_usd decimal(24,8), "
    "market_cap_usd decimal(24,2), volume_24h_usd decimal(24,2), change_percent_24h decimal(10,4), "
    "high_24h decimal(24,8), low_24h decimal(24,8), ath decimal(24,8), ath_change_percentage decimal(10,4), "
    "circulating_supply decimal(24,2), total_supply decimal(24,2), rank int, ingestion_timestamp timestamp"
)
