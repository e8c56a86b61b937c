"""Connected components of a link table, as joins and aggregates.

Every round re-links each node's neighbours to the smallest node among them
(first the larger neighbours, then the smaller ones). Stars shrink towards
their smallest member and the links of a component halve in depth each round,
so a few rounds suffice. No component is gathered in one task: each step is a
``min`` per node with partial aggregation and a join on the node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.session import materialize


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its smallest neighbour."""
    near = links.union(links.select("b", "a")).toDF("node", "other") if larger else links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("hub"), F.least("node", "low").alias("low"))
    joined = near.join(least, F.col("node") == F.col("hub"))
    if larger:
        out = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            joined.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named after its smallest node."""
    links = materialize(links.select("a", "b").where("a != b").distinct(), "components")
    while True:
        links = materialize(_relink(_relink(links, True), False), "components")
        if links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            break  # no node is both a member and a centre: every component is a star
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
