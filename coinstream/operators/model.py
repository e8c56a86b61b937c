"""Direction model: will an asset's hourly close rise over the next hour?

Features are built with joins on hour offsets (no ordered scans): the last
1, 3 and 6 hourly log returns and the hour's price range. A logistic
regression is trained on the earlier part of the timeline and scored on the
later part, so the reported accuracy is out of sample.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TS = "ingestion_timestamp"
FEATURES = ["r1", "r3", "r6", "range"]


def hourly_bars(prices: DataFrame) -> DataFrame:
    rows = prices.where(F.col("asset_id").isNotNull() & F.col(TS).isNotNull() & (F.col("price_usd") > 0))
    return rows.groupBy("asset_id", F.date_trunc("hour", TS).alias("hour")).agg(
        F.max_by(F.col("price_usd").cast("double"), F.struct(TS, "id")).alias("close"),
        F.max(F.col("price_usd").cast("double")).alias("high"), F.min(F.col("price_usd").cast("double")).alias("low"))


def direction_features(prices: DataFrame) -> DataFrame:
    """One row per (asset, hour) with returns over the last 1, 3, 6 hours and next hour's direction (NULL if unknown)."""
    bars = hourly_bars(prices)

    def shifted(hours: int, name: str) -> DataFrame:
        return bars.select("asset_id", (F.col("hour") + F.expr(f"INTERVAL {hours} HOURS")).alias("hour"),
                           F.col("close").alias(name))

    j = (bars.join(shifted(1, "c1"), ["asset_id", "hour"]).join(shifted(3, "c3"), ["asset_id", "hour"])
         .join(shifted(6, "c6"), ["asset_id", "hour"]).join(shifted(-1, "next_close"), ["asset_id", "hour"], "left"))
    return j.select(
        "asset_id", "hour", F.ln(F.col("close") / F.col("c1")).alias("r1"),
        F.ln(F.col("close") / F.col("c3")).alias("r3"), F.ln(F.col("close") / F.col("c6")).alias("r6"),
        ((F.col("high") - F.col("low")) / F.col("close")).alias("range"),
        (F.col("next_close") > F.col("close")).cast("double").alias("label"))


def train_direction_model(features: DataFrame, train_fraction: float = 0.8):
    """Fit on hours before the ``train_fraction`` time quantile; return (model, split hour).

    The model is None when there is no earlier history to learn from.
    """
    split = features.select(F.percentile_approx(F.unix_seconds("hour"), train_fraction).alias("s")).first()["s"]
    if split is None:
        return None, None
    train = features.where((F.unix_seconds("hour") < split) & F.col("label").isNotNull())
    if train.limit(1).count() == 0:
        return None, split
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    return pipeline.fit(train), split


def predict_direction(prices: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Out-of-sample predictions for the later hours: probability of a rise, prediction and outcome.

    The newest hour is predicted too; its outcome is NULL.
    """
    feats = direction_features(prices).persist()
    model, split = train_direction_model(feats, train_fraction)
    if model is None:
        test = feats if split is None else feats.where(F.unix_seconds("hour") >= split)
        return test.select("asset_id", "hour", *FEATURES, F.lit(None).cast("double").alias("prob_up"),
                           F.lit(None).cast("int").alias("predicted_up"), F.col("label").cast("int").alias("went_up"))
    test = feats.where(F.unix_seconds("hour") >= split)
    scored = model.transform(test)
    return scored.select("asset_id", "hour", *FEATURES, vector_to_array("probability")[1].alias("prob_up"),
                         F.col("prediction").cast("int").alias("predicted_up"), F.col("label").cast("int").alias("went_up"))
