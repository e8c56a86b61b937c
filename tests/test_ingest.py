import pytest
from pyspark.sql import functions as F

from coinstream.operators import parsing as P
from coinstream.plans import ingest, streams
from coinstream.streaming import loads


def _messages(spark, values):
    rows = [(0, i, None, "crypto-raw", None, None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, topic string, "
                                       "key binary, value binary")


# Hand-made envelopes covering the parsing edge cases; the values are made up for the test.
EDGE = [
    '{"_id": "a", "source": "CoinGecko", "fetched_at": "2026-01-01 00:00:00", "raw_data": ['
    '{"id": "bitcoin", "symbol": "btc", "name": "Bitcoin", "current_price": 1.005, "market_cap_rank": 1}, null, '
    '{"zz": 1}, {"id": "x", "current_price": "1.5", "market_cap_rank": 3.0}, {"id": "n", "current_price": NaN}, '
    '{"id": "o", "price_change_percentage_24h": 1234567.8}, {"id": "t", "symbol": "abcdefghijklmnopqrstu"}]}',
    '{"_id": "b", "raw_data": [{"id": "x"}, 5]}',
    '{"_id": "c", "raw_data": null}',
    '{"_id": "d", "raw_data": []}',
    '{"_id": "e"}',
    '{"_id": "f", "raw_data": [{"id": "x"',
    None,
]


def test_typed_load_edge_cases(spark):
    parsed = P.parse_messages(_messages(spark, EDGE))
    rows = P.stream_price_rows(parsed).orderBy("offset", "pos").collect()
    got = [(r["offset"], r["pos"], r["asset_id"], r["price_usd"], r["rank"]) for r in rows]
    assert [(o, p, a) for o, p, a, _, _ in got] == [(0, 0, "bitcoin"), (0, 1, None), (0, 2, None), (0, 3, "x")]
    assert str(got[0][3]) == "1.00500000" and got[0][4] == 1
    assert got[3][3] is None and got[3][4] is None
    q = {(r["offset"], r["pos"]): r["reason"] for r in P.quarantine(parsed).collect()}
    assert q == {(0, 4): "nan", (0, 5): "overflow", (0, 6): "text_too_long", (1, None): "bad_element",
                 (2, None): "null_array", (5, None): "unparseable"}
    stats = {r["offset"]: (r["elements"], r["loaded"], r["rejected"]) for r in P.message_load_stats(parsed).collect()}
    assert stats[0] == (7, 4, 3) and stats[1] == (2, 0, 2) and stats[2] == (None, 0, 0)
    assert stats[3] == (0, 0, 0) and stats[4] == (None, 0, 0) and stats[6] == (None, 0, 0)


def test_drain_edge_cases(spark):
    # made-up envelopes: lenient numbers, a non-numeric price and a null element
    values = [
        '{"_id": "a", "raw_data": [{"id": "x", "current_price": "1.5", "market_cap_rank": 3.9}, '
        '{"id": "y", "current_price": "n/a"}, {"id": "z", "current_price": ""}]}',
        '{"_id": "b", "raw_data": [{"id": "x"}, null]}',
    ]
    parsed = P.parse_messages(_messages(spark, values), numbers="string", null_element_faults=True)
    rows = {r["pos"]: r for r in P.drain_elements(parsed).collect()}
    assert set(rows) == {0, 1, 2}
    assert float(rows[0]["price_usd"]) == 1.5 and rows[0]["rank"] == 3 and rows[0]["reason"] is None
    assert rows[1]["reason"] == "not_numeric"
    assert float(rows[2]["price_usd"]) == 0 and rows[2]["total_supply"] == 0 and rows[2]["reason"] is None
    assert [r["fault"] for r in parsed.orderBy("offset").collect()] == [None, "null_element"]


def test_wrong_types_and_text_after_the_message(spark):
    # made-up envelopes: text fields of other JSON types, and messages followed by more text
    values = ['{"_id": "a", "raw_data": [{"id": 5, "symbol": {"x": 1}, "name": true}, {"id": "5", "name": "T"}]}',
              '{"_id": "b", "raw_data": [{"id": "x"}]} tail', '{"_id": "c", "raw_data": [{"id": "x"}]}{"_id": "d"}',
              '{"_id": "e", "raw_data": [{"id": "x", "current_price": NaN}, 5]}', '{"_id": "f", "raw_data": {"id": "x"}}']
    parsed = P.parse_messages(_messages(spark, values))
    got = [(r["offset"], r["asset_id"], r["symbol"], r["name"]) for r in P.stream_price_rows(parsed).orderBy("pos").collect()]
    assert got == [(0, None, None, None), (0, "5", None, "T")]
    assert {r["offset"]: r["reason"] for r in P.quarantine(parsed).collect()} == {
        1: "unparseable", 2: "unparseable", 3: "bad_element", 4: "bad_element"}


def test_quoted_words_are_no_numbers_and_nothing_may_follow_a_message(spark):
    # made-up envelopes: "NaN" as text in number fields and in a name, text after the closing bracket
    good = '{"_id": "a", "raw_data": [{"id": "x", "current_price": "NaN", "ath" : "-Infinity", "market_cap_rank": "NaN", "name": "NaN"}]}'
    parsed = P.parse_messages(_messages(spark, [good, '{"_id": "b", "raw_data": [{"id": "y"}]}] junk', '{"_id": "c", "raw_data": [{"id": "z"}]}, {}']))
    rows = P.stream_price_rows(parsed).collect()
    assert [(r.asset_id, r.name, r.price_usd, r.ath, r["rank"]) for r in rows] == [("x", "NaN", None, None, None)]
    assert {r.offset: r.reason for r in P.quarantine(parsed).collect()} == {1: "unparseable", 2: "unparseable"}


def test_drain_report_of_two_runs(spark, data_root):
    report = streams.drain_run_report(spark, f"{data_root}/sf0.01").collect()
    totals = {r["run"]: r for r in report if r["offset"] is None}
    messages = [r for r in report if r["offset"] is not None]
    assert all(r["elements"] == r["loaded"] + r["skipped"] for r in report)
    assert {r["run"] for r in messages} == {1} and totals[1]["messages"] == len(messages)
    assert totals[1]["loaded"] == sum(r["loaded"] for r in messages) > 0
    assert list(totals[2])[3:] == [0] * 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loaded_plus_rejected_equals_elements(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    stats = ingest.message_load_stats(spark, base)
    usable = stats.where(F.col("elements").isNotNull())
    totals = usable.agg(F.sum("elements"), F.sum("loaded"), F.sum("rejected")).first()
    assert totals[0] == totals[1] + totals[2]
    loaded = streams.stream_messages_to_prices(spark, base)
    assert loaded.count() == stats.agg(F.sum("loaded")).first()[0]
    quarantined = ingest.quarantine_bad_messages(spark, base).where(F.col("pos").isNotNull()).count()
    faulted_elements = P.message_load_stats(P.parse_messages(spark.read.parquet(f"{base}/topic_messages.parquet"))) \
        .where(F.col("loaded") == 0).agg(F.sum("rejected")).first()[0] or 0
    assert quarantined + faulted_elements == totals[2]


def test_stream_restart_adds_nothing(spark, data_root, scratch):
    src = f"{data_root}/sf0.01/topic_messages.parquet"
    for _ in range(2):
        q = loads.start_stream_load(spark, src, f"{scratch}/prices", f"{scratch}/q", f"{scratch}/ck",
                                    available_now=True)
        q.awaitTermination()
    out = spark.read.parquet(f"{scratch}/prices")
    assert out.count() == out.select("partition", "offset", "pos").distinct().count()
    assert out.count() == P.stream_price_rows(P.parse_messages(spark.read.parquet(src))).count()


def test_drain_rerun_adds_nothing(spark, data_root, scratch):
    src = f"{data_root}/sf0.01/topic_messages.parquet"
    for _ in range(2):
        loads.start_drain_load(spark, src, f"{scratch}/p", f"{scratch}/r", f"{scratch}/s", f"{scratch}/ck") \
            .awaitTermination()
    out = spark.read.parquet(f"{scratch}/p")
    assert out.count() == out.select("partition", "offset", "pos").distinct().count() > 0
    stats = spark.read.parquet(f"{scratch}/s")
    assert stats.agg(F.sum("loaded")).first()[0] == out.count()


def test_drain_rejects_and_loaded_cover_all_elements(spark, data_root):
    base = f"{data_root}/sf0.01"
    rejects = ingest.drain_rejected_rows(spark, base)
    parsed = P.parse_messages(spark.read.parquet(f"{base}/topic_messages.parquet"), numbers="string",
                              null_element_faults=True)
    rows = P.drain_elements(parsed)
    skipped = rejects.where(F.col("pos").isNotNull()).count()
    assert skipped == rows.where(F.col("reason").isNotNull()).count()
    usable = parsed.where(F.col("fault").isNull()).agg(F.sum("elements")).first()[0]
    assert rows.count() == usable


def test_event_stamping_puts_backfill_points_at_market_time(spark):
    # made-up envelopes: one live snapshot and one backfill point with its own time
    values = [
        '{"_id": "a", "source": "CoinGecko", "fetched_at": "2026-01-05 10:00:00", "raw_data": [{"id": "x"}]}',
        '{"_id": "b", "source": "CoinGecko-Backfill", "fetched_at": "2026-01-01 08:30:00.250000", '
        '"raw_data": [{"id": "bitcoin", "ingestion_timestamp": "2026-01-01 08:30:00.250000"}]}',
    ]
    parsed = P.parse_messages(_messages(spark, values))
    import datetime as dt
    got = {r["asset_id"]: r["ingestion_timestamp"] for r in P.stream_price_rows(parsed, stamp="event").collect()}
    assert got == {"x": dt.datetime(2026, 1, 5, 10), "bitcoin": dt.datetime(2026, 1, 1, 8, 30, 0, 250000)}


def _split_topic(spark, src, folder, parts):
    msgs = spark.read.parquet(src).withColumn("_k", F.col("offset") % parts)
    for k in range(parts):
        msgs.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/part{k}")


def test_stream_over_several_batches_equals_batch(spark, data_root, scratch):
    src = f"{data_root}/sf0.01/topic_messages.parquet"
    _split_topic(spark, src, f"{scratch}/topic", 3)
    loads.start_stream_load(spark, f"{scratch}/topic/*", f"{scratch}/p", f"{scratch}/q", f"{scratch}/ck",
                            available_now=True, max_files_per_trigger=1).awaitTermination()
    out = spark.read.parquet(f"{scratch}/p")
    assert out.select("batch_id").distinct().count() == 3
    cols = [c for c in loads.LOADED_DDL.split(", ")]
    names = [c.split()[0] for c in cols if not c.startswith("ingestion_timestamp")]
    want = P.stream_price_rows(P.parse_messages(spark.read.parquet(src))).select(names)
    assert out.select(names).exceptAll(want).count() == 0 and want.exceptAll(out.select(names)).count() == 0


def test_drain_resumes_after_committed_position(spark, data_root, scratch):
    src = f"{data_root}/sf0.01/topic_messages.parquet"
    _split_topic(spark, src, f"{scratch}/all", 2)
    import shutil
    shutil.copytree(f"{scratch}/all/part0", f"{scratch}/topic/part0")
    args = (f"{scratch}/p", f"{scratch}/r", f"{scratch}/s", f"{scratch}/ck")
    loads.start_drain_load(spark, f"{scratch}/topic/*", *args).awaitTermination()
    first = spark.read.parquet(f"{scratch}/p").count()
    shutil.copytree(f"{scratch}/all/part1", f"{scratch}/topic/part1")
    loads.start_drain_load(spark, f"{scratch}/topic/*", *args).awaitTermination()
    loads.start_drain_load(spark, f"{scratch}/topic/*", *args).awaitTermination()
    out = spark.read.parquet(f"{scratch}/p")
    parsed = P.parse_messages(spark.read.parquet(src), numbers="string", null_element_faults=True)
    assert 0 < first < out.count() == P.drain_elements(parsed).where(F.col("reason").isNull()).count()
