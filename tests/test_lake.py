import json

import pytest

from coinstream.plans import lake as LK
from tests.compare import assert_same_rows, duck

CASES = [
    (LK.lake_count, LK.LAKE_COUNT_SQL),
    (LK.lake_preview, LK.LAKE_PREVIEW_SQL),
    (LK.assign_element_ids, LK.ASSIGN_ELEMENT_IDS_SQL),
    (LK.top_universe, LK.TOP_UNIVERSE_SQL),
    (LK.lake_topic_reconciliation, LK.LAKE_TOPIC_RECONCILIATION_SQL),
    (LK.retention_purge, LK.RETENTION_PURGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lake_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(job(spark, base), duck(base), sql)


def test_relay_round_trip(spark, data_root):
    base = f"{data_root}/sf0.01"
    lake = {r["_id"]: r for r in spark.read.parquet(f"{base}/lake_documents.parquet").collect()}
    out = LK.relay_lake_to_topic(spark, base).collect()
    assert [r["_id"] for r in out] == sorted(lake)
    for r in out:
        doc = json.loads(r["value"])
        src = lake[r["_id"]]
        assert set(doc) == {"_id", "source", "fetched_at", "data_points", "raw_data"}
        assert doc["source"] == src["source"] and doc["data_points"] == src["data_points"]
        if src["raw_data"] is None:
            assert doc["raw_data"] is None
            continue
        assert len(doc["raw_data"]) == len(src["raw_data"])
        for got, want in zip(doc["raw_data"], src["raw_data"]):
            if want is None:
                assert got is None
                continue
            assert got["id"] == want["id"]
            assert got["current_price"] == want["current_price"] or (got["current_price"] != got["current_price"])
            assert ("ingestion_timestamp" in got) == (want["ingestion_timestamp"] is not None)


def test_relay_cursor_and_newest(spark, data_root):
    base = f"{data_root}/sf0.01"
    ids = sorted(r["_id"] for r in spark.read.parquet(f"{base}/lake_documents.parquet").collect())
    after = LK.relay_lake_to_topic(spark, base, cursor=ids[10]).collect()
    assert [r["_id"] for r in after] == ids[11:]
    newest = LK.relay_newest_document(spark, base).collect()
    assert [r["_id"] for r in newest] == [ids[-1]]


def test_rank_churn_brute_force(spark, data_root):
    base = f"{data_root}/sf0.1"
    docs = [r for r in spark.read.parquet(f"{base}/lake_documents.parquet").collect()
            if r["source"] == "CoinGecko" and r["fetched_at"] is not None]
    docs.sort(key=lambda r: (r["fetched_at"], r["_id"]))
    want = {}
    for prev, cur in zip(docs, docs[1:]):
        p = {e["id"] for e in prev["raw_data"] or [] if e is not None and e["id"] is not None}
        c = {e["id"] for e in cur["raw_data"] or [] if e is not None and e["id"] is not None}
        want[cur["_id"]] = (sorted(c - p), sorted(p - c))
    got = {r["_id"]: (list(r["entered"]), list(r["left"])) for r in LK.rank_churn(spark, base).collect()}
    assert got == want
