"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldline.session import materialize


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    ``large``: the neighbours above the node; else the node itself and those below it.
    """
    if large:
        near = links.union(links.select("b", "a")).toDF("a", "b")
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = materialize(near.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m")))
    joined = near.join(lowest, near["a"] == lowest["n"])
    if large:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            lowest.select(F.col("n").alias("a"), F.col("m").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, source: str, target: str) -> DataFrame:
    """Columns node and component, the smallest node of the component, for all linked nodes.

    The number of rounds grows with the logarithm of the longest chain; each round's links
    are written to the shared checkpoint folder. Nothing but two sums reaches the driver.
    """
    links = materialize(links.select(F.col(source).alias("a"), F.col(target).alias("b")).where(F.col(source) != F.col(target)).distinct())
    state = None
    while True:
        links = materialize(_stars(_stars(links, large=True), large=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
