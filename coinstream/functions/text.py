"""Text and JSON helpers used by backfill and relay operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased (``usd-coin`` -> ``Usd-coin``).

    Unlike ``initcap`` it does not touch letters after spaces or dashes.
    """
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def first_chars(c: Column, n: int = 3) -> Column:
    return F.substring(c, 1, n)


def wire_timestamp(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` with the fraction left out when it is zero (UTC)."""
    whole = (F.unix_micros(ts) % 1000000) == 0
    return F.when(ts.isNull(), F.lit(None).cast("string")) \
        .when(whole, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")) \
        .otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
