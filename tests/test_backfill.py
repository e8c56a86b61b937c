import datetime as dt
import json

import pytest


def _points(spark, base):
    pts = {}
    for r in spark.read.parquet(f"{base}/market_charts.parquet").collect():
        if r["status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        for ms, price in body.get("prices") or []:
            ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))
            pts.setdefault((r["asset_id"], ts), []).append((r["requested_at"], r["response_id"], price))
    return pts


def test_backfill_text_rules(spark):
    from pyspark.sql import functions as F

    from coinstream.functions.text import capitalize, first_chars
    df = spark.createDataFrame([("bitcoin",), ("usd-coin",), ("a",), ("",), (None,)], "id string")
    got = [tuple(r) for r in df.select(first_chars(F.col("id")), capitalize(F.col("id"))).collect()]
    assert got == [("bit", "Bitcoin"), ("usd", "Usd-coin"), ("a", "A"), ("", ""), (None, None)]


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
