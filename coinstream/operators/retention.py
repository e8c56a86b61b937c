"""Retention: raw documents live 30 days, price rows one year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _now(prices: DataFrame, now) -> Column:
    return F.lit(now).cast("timestamp") if now is not None else prices.agg(F.max("ingestion_timestamp")).scalar()


def expired(ts: Column, cutoff: Column) -> Column:
    """NULL times never expire."""
    return F.coalesce(ts < cutoff, F.lit(False))


def retention_cutoffs(prices: DataFrame, now=None, lake_days: int = 30, price_days: int = 365):
    now_c = _now(prices, now)
    return now_c - F.expr(f"INTERVAL {lake_days} DAYS"), now_c - F.expr(f"INTERVAL {price_days} DAYS")


def retention_report(lake: DataFrame, prices: DataFrame, now=None, lake_days: int = 30,
                     price_days: int = 365) -> DataFrame:
    """Kept and removed counts per store, with the cutoff before which rows expire."""
    lake_cut, price_cut = retention_cutoffs(prices, now, lake_days, price_days)

    def report(df: DataFrame, name: str, ts: str, cut: Column) -> DataFrame:
        gone = F.count(F.when(expired(F.col(ts), cut), 1))
        return df.agg(F.lit(name).alias("table_name"), cut.alias("cutoff"),
                      (F.count(F.lit(1)) - gone).alias("kept"), gone.alias("removed"))

    return report(lake, "lake_documents", "fetched_at", lake_cut).unionByName(
        report(prices, "price_rows", "ingestion_timestamp", price_cut))


def retained(df: DataFrame, ts: str, cutoff: Column) -> DataFrame:
    return df.where(~expired(F.col(ts), cutoff))
