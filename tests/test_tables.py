from pyspark.sql import functions as F

from coinstream.plans import analytics, tables
from coinstream.schemas import PRICE_COLUMNS
from coinstream.sinks.tables import read_current


def test_partitioned_round_trip_and_rerun(spark, data_root, scratch):
    base = f"{data_root}/odd"
    src = spark.read.parquet(f"{base}/price_rows.parquet")
    root = f"{scratch}/prices"
    tables.publish_prices(spark, base, root)
    tables.publish_prices(spark, base, root)
    back = read_current(spark, root)
    want = src.withColumn("snapshot_date", F.to_date("ingestion_timestamp"))
    cols = [*PRICE_COLUMNS, "snapshot_date"]
    assert back.count() == src.count()
    assert back.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(back.select(cols)).count() == 0


def test_direction_model_out_of_sample(spark, data_root):
    base = f"{data_root}/sf0.1"
    out = analytics.price_direction_model(spark, base).cache()
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.min("prob_up").alias("lo"), F.max("prob_up").alias("hi"),
                    F.avg((F.col("predicted_up") == F.col("went_up")).cast("double")).alias("acc"),
                    F.sum(((F.col("prob_up") > 0.5).cast("int") != F.col("predicted_up")).cast("int")).alias("bad"),
                    F.avg("went_up").alias("up_rate")).first()
    assert stats["n"] > 100 and 0 <= stats["lo"] <= stats["hi"] <= 1 and stats["bad"] == 0
    assert stats["acc"] >= min(stats["up_rate"], 1 - stats["up_rate"])


def test_latest_snapshot_on_partitioned_layout(spark, data_root, scratch):
    from coinstream.operators import snapshot as S
    base = f"{data_root}/sf0.01"
    root = f"{scratch}/prices"
    tables.publish_prices(spark, base, root)
    stored = read_current(spark, root)
    flat = spark.read.parquet(f"{base}/price_rows.parquet")
    got = sorted(r["id"] for r in S.latest_snapshot(stored).collect())
    assert got == sorted(r["id"] for r in S.latest_snapshot(flat).collect())
    plan = S.latest_snapshot(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()


def test_price_history_prunes_dates_on_partitioned_layout(spark, data_root, scratch):
    from coinstream.operators import snapshot as S
    root = f"{scratch}/prices"
    tables.publish_prices(spark, f"{data_root}/sf0.01", root)
    stored = read_current(spark, root)
    plan = S.price_history(stored, ["btc"], start="2026-01-06 00:00:00", end="2026-01-06 03:00:00") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "PartitionFilters" in plan
    assert "snapshot_date" in plan.split("PartitionFilters", 1)[1][:300]
