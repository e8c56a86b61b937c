"""Conforming wire values to the stored types of the price table.

Casts use ``try_cast`` so a bad value becomes NULL instead of failing the task
under ANSI mode. A double cast to a fixed-point type rounds its shortest
decimal text half away from zero, as the table's database does with the text
its loaders send.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstream.schemas import PRICE_NUMERIC_FIELDS, PRICE_TEXT_FIELDS


def to_decimal(c: Column, sql_type: str) -> Column:
    """``c`` as a stored decimal; NULL for NaN, infinity or a value beyond the precision."""
    return c.try_cast(sql_type)


def is_nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def element_reject_reason(el: Column) -> Column:
    """First reason a parsed asset element cannot be stored, or NULL when it can.

    ``nan``: a NaN number. ``overflow``: a number (or infinity) the stored
    precision cannot hold. ``text_too_long``: a symbol over 20 characters, or
    an id or name over 100.
    """
    nan = F.lit(False)
    over = F.lit(False)
    for wire, _, sql_type in PRICE_NUMERIC_FIELDS:
        v = el[wire]
        nan = nan | is_nan(v)
        over = over | (v.isNotNull() & ~is_nan(v) & to_decimal(v, sql_type).isNull())
    too_long = F.lit(False)
    for wire, _, limit in PRICE_TEXT_FIELDS:
        too_long = too_long | F.coalesce(F.length(el[wire]) > limit, F.lit(False))
    return (F.when(nan, F.lit("nan")).when(over, F.lit("overflow"))
            .when(too_long, F.lit("text_too_long")))


# decimal or exponent form, or one of the words for what is no finite number
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i)(nan|[+-]?inf(inity)?)$"


def number_in(text: Column) -> Column:
    """The double that ``text`` spells, blanks around it ignored; NULL for anything else, such as ``5d``."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def lenient_number(text: Column) -> Column:
    """A numeric leaf read leniently: absent, null or empty is 0, numeric text is accepted.

    Returns a double; non-numeric text gives NULL (the caller reports it).
    """
    return F.when(text.isNull() | (text == ""), F.lit(0.0)).otherwise(number_in(text))
