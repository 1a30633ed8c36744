"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowave.llm import tables


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node on its least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
    joined = near.join(least, F.col("a") == F.col("_a")).withColumn("_least", F.least("_least", "a"))
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")) if larger else (
        joined.select(F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(joined.select("a", F.col("_least").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (``a, b``); a component is named by its least node.

    Large stars and small stars alternate until nothing changes; every pass is written, so a lost
    executor repeats one pass at most.
    """
    now = tables.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
    before = mark(now)
    while True:
        now = tables.store(_stars(_stars(now, larger=True), larger=False), "links")
        after = mark(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
