"""Hourly resampling and the six-series hourly panel.

Hours are UTC-aligned, left-closed and labelled by their start.  Each
(area, series) spans densely from the hour of its first instant to the hour of
its last; the panel of an area covers the union of its series' spans.

The dense hour grid is generated from span bounds (a handful of rows per
area) in two levels - blocks of hours, then hours - so no single array grows
with the length of history, and the blocks spread over tasks before the
second expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowave import SERIES

HOUR_BLOCK = 1024


def hour_of(ts) -> F.Column:
    return F.date_trunc("hour", ts)


def hour_grid(spans: DataFrame, keys: list[str], lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every hour in closed ``[lo, hi]`` per row of ``spans``, as ``(keys..., ts)``."""
    n = ((F.unix_seconds(F.col(hi)) - F.unix_seconds(F.col(lo))) / 3600).cast("long")
    blocks = spans.select(*keys, F.col(lo).alias("_lo"), n.alias("_n")).withColumn(
        "_b", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_n") / HOUR_BLOCK).cast("long")))
    )
    start = F.col("_b") * HOUR_BLOCK
    hours = blocks.withColumn(
        "_i", F.explode(F.sequence(start, F.least(F.col("_n"), start + (HOUR_BLOCK - 1))))
    )
    return hours.select(*keys, F.timestamp_seconds(F.unix_seconds("_lo") + F.col("_i") * 3600).alias("ts"))


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Union of closed hour intervals per key, as disjoint ``(keys..., lo, hi)`` islands."""
    w = Window.partitionBy(*keys).orderBy("lo", "hi")
    reach = F.max(F.unix_seconds("hi")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn(
        "_new", F.when(reach.isNull() | (F.unix_seconds("lo") > reach + 3600), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(*keys, "_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_island")


def hourly_by_series(obs: DataFrame, agg: str = "mean") -> DataFrame:
    """Hourly aggregate per (area, series, hour) over non-NULL values.

    ``mean`` / ``sum`` average or add non-NULL values; ``first`` / ``last``
    take the value at the smallest / largest instant among non-NULL rows.
    Only hours holding at least one row appear; see ``resample``.
    """
    v = F.col("value")
    if agg == "mean":
        a = F.avg(v)
    elif agg == "sum":
        a = F.sum(v)
    elif agg == "first":
        a = F.min_by(v, F.when(v.isNotNull(), F.col("ts")))
    elif agg == "last":
        a = F.max_by(v, F.when(v.isNotNull(), F.col("ts")))
    else:
        raise ValueError(f"unknown aggregation {agg!r}; use mean, sum, first or last")
    return obs.groupBy("area", "series", hour_of(F.col("ts")).alias("ts")).agg(a.alias("value"))


def resample(obs: DataFrame, series: str, agg: str = "mean") -> DataFrame:
    """Dense hourly ``(area, ts, value)`` of one series per area.

    Hours with no non-NULL value are NULL for mean, first and last and 0 for sum.
    """
    hourly = hourly_by_series(obs.where(F.col("series") == series), agg)
    spans = hourly.groupBy("area").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = hour_grid(spans, ["area"])
    out = grid.join(hourly.select("area", "ts", "value"), ["area", "ts"], "left")
    if agg == "sum":
        out = out.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    return out.select("area", "ts", F.col("value").cast("double").alias("value"))


def build_panel(obs: DataFrame, series: tuple[str, ...] = SERIES, parts: int | None = None) -> DataFrame:
    """Align the six series of every area on one hourly grid of hourly means.

    One row per (area, hour) in the union of the series' spans; a column is
    NULL where its series has no non-NULL value in the hour, or is absent.
    The pivot is a conditional aggregate over the hourly table, which is far
    smaller than the raw store, so there is no six-way join.  Observations of
    an hour meet once, in ``parts`` partitions if given, for the means and the pivot.
    """
    kept = obs.where(F.col("series").isin(list(series)))
    hour = hour_of(F.col("ts"))
    spans = kept.groupBy("area", "series").agg(hour_of(F.min("ts")).alias("lo"), hour_of(F.max("ts")).alias("hi"))
    dealt = kept.select("area", "series", "ts", "value")
    dealt = dealt.repartition("area", hour) if parts is None else dealt.repartition(parts, "area", hour)
    return align(hourly_by_series(dealt, "mean"), series, spans)


def align(hourly: DataFrame, series: tuple[str, ...] = SERIES, spans: DataFrame | None = None) -> DataFrame:
    """The panel of hourly values ``area, series, ts, value``; see ``build_panel``.

    ``spans`` holds the first and last hour of each series (``lo``, ``hi``), if they are known already.
    """
    if spans is None:
        spans = hourly.groupBy("area", "series").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = hour_grid(merge_spans(spans, ["area"]), ["area"])
    wide = hourly.groupBy("area", "ts").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in series]
    )
    return grid.join(wide, ["area", "ts"], "left").select("area", "ts", *[F.col(s).cast("double") for s in series])
