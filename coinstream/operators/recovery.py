"""What can be saved from messages that a load set aside whole.

A message cut off in transfer, or one with a bare number among its assets, has
no typed array, so Spark's JSON reader gives up all of it. Here a small reader
walks such a message up to its first error and hands on every complete asset
object. Only set-aside messages pass through it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.functions.conform import element_reject_reason
from coinstream.operators.parsing import MESSAGE_KEY, element_from_json, parse_messages, typed_price_columns
from coinstream.schemas import PRICE_VALUE_COLUMNS

_READER = json.JSONDecoder(parse_int=float)
_BLANKS = re.compile(r"[ \t\r\n]*")
SAVED_COLUMNS = [*MESSAGE_KEY, "pos", "reason", *PRICE_VALUE_COLUMNS]


def _items(text: str, at: int) -> Iterator[tuple[object, int, int]]:
    """Values of the array that opens at ``at``, with their bounds in the text; an error ends them with an exception."""
    at = _BLANKS.match(text, at + 1).end()
    while text[at] != "]":
        value, end = _READER.raw_decode(text, at)
        yield value, at, end
        at = _BLANKS.match(text, end).end()
        if text[at] == ",":
            at = _BLANKS.match(text, at + 1).end()
        elif text[at] != "]":
            raise ValueError("neither comma nor end after an element")


def complete_assets(text: str) -> list[tuple[int, str]]:
    """Position and JSON text of every object with a string ``id`` in the top-level ``raw_data``, up to the first error."""
    found = []
    try:
        at = _BLANKS.match(text).end()
        more = text[at] == "{"
        while more:
            name, at = _READER.raw_decode(text, _BLANKS.match(text, at + 1).end())
            at = _BLANKS.match(text, at).end()
            if not isinstance(name, str) or text[at] != ":":
                break
            at = _BLANKS.match(text, at + 1).end()
            if name == "raw_data" and text[at] == "[":
                for pos, (value, start, end) in enumerate(_items(text, at)):
                    if isinstance(value, dict) and isinstance(value.get("id"), str):
                        found.append((pos, text[start:end]))
                break
            at = _BLANKS.match(text, _READER.raw_decode(text, at)[1]).end()
            more = text[at] == ","
    except (ValueError, IndexError, RecursionError):
        pass  # the message is broken from here on; what came before is kept
    return found


def _saved(batches):
    for batch in batches:
        for i, value in enumerate(batch.column("value")):
            found = complete_assets(value.as_py().decode("utf-8", "replace"))
            if found:
                keys = batch.slice(i, 1).select([*MESSAGE_KEY, "reason"]).take(pa.array([0] * len(found)))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array([p for p, _ in found], pa.int32()), pa.array([t.encode("utf-8", "replace").decode() for _, t in found])],
                    [*MESSAGE_KEY, "reason", "pos", "asset"])


def saved_elements(messages: DataFrame) -> DataFrame:
    """Every complete asset of the messages that the NULL-keeping load sets aside whole.

    ``reason`` says why the message was set aside, ``rejected`` why the asset
    itself cannot be stored (NULL when it can). Repeated messages repeat rows.
    """
    aside = parse_messages(messages).where("fault IS NOT NULL").select(
        F.col("partition").cast("int"), F.col("offset").cast("long"), F.col("fault").alias("reason"), F.col("json").cast("binary").alias("value"))
    assets = aside.mapInArrow(_saved, "partition int, offset long, reason string, pos int, asset string")
    typed = assets.withColumn("el", element_from_json(F.col("asset")))
    return typed.select(*MESSAGE_KEY, "pos", "reason", *typed_price_columns(F.col("el")),
                        element_reject_reason(F.col("el")).alias("rejected"), "asset")
