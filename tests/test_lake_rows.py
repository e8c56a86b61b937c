import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from coinstream.plans import lake as LK
from coinstream.schemas import PRICE_NUMERIC_FIELDS, PRICE_TEXT_FIELDS


def _dec(x, sql_type):
    p, s = (int(v) for v in sql_type[len("decimal("):-1].split(","))
    if x is None:
        return None, False
    if math.isnan(x) or math.isinf(x):
        return None, True
    d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    return (None, True) if abs(d) >= Decimal(10) ** (p - s) else (d, False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuild_matches_row_by_row(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    want = {}
    for doc in spark.read.parquet(f"{base}/lake_documents.parquet").collect():
        for pos, el in enumerate(doc["raw_data"] or []):
            el = el.asDict() if el is not None else {}
            bad = False
            row = {}
            for wire, col, t in PRICE_NUMERIC_FIELDS:
                v, rejected = _dec(el.get(wire), t)
                bad |= rejected
                row[col] = v
            for wire, col, limit in PRICE_TEXT_FIELDS:
                v = el.get(wire)
                bad |= v is not None and len(v) > limit
                row[col] = v
            if bad:
                continue
            row["rank"] = el.get("market_cap_rank")
            row["ingestion_timestamp"] = el.get("ingestion_timestamp") or doc["fetched_at"]
            row["source"] = doc["source"]
            want[(doc["_id"], pos)] = row
    got = {(r["envelope_id"], r["pos"]): r.asDict() for r in LK.rebuild_prices_from_lake(spark, base).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for col, v in row.items():
            assert got[key][col] == v, (key, col, got[key][col], v)


@pytest.mark.parametrize("dedupe", [False, True])
def test_merge_feeds_counts(spark, data_root, dedupe):
    base = f"{data_root}/sf0.01"
    out = LK.merge_envelope_feeds(spark, base, dedupe=dedupe)
    lake_n = sum(len(d["raw_data"] or []) for d in spark.read.parquet(f"{base}/lake_documents.parquet").collect())
    rows = out.collect()
    assert sum(1 for r in rows if r["origin"] == "lake") == lake_n
    if dedupe:
        keys = [(r["envelope_id"], r["pos"]) for r in rows]
        assert len(keys) == len(set(keys))
        lake_keys = {(r["envelope_id"], r["pos"]) for r in rows if r["origin"] == "lake"}
        assert len(lake_keys) == lake_n
    else:
        topic = LK.merge_envelope_feeds(spark, base).where("origin = 'topic'").count()
        assert len(rows) == lake_n + topic
