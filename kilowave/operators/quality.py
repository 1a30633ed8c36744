"""Data-quality checks: sampling step, coverage, gaps, continuity, freshness, profiles.

Everything is a grouped aggregate or a per-series window; gap grids are
generated from bounds in two levels so no single array grows with history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


GRID_BLOCK = 1024


def infer_frequency(obs: DataFrame, keys=("area", "series")) -> DataFrame:
    """Most common gap in seconds between consecutive instants, smallest on a tie; 3600 below two rows."""
    w = Window.partitionBy(*keys).orderBy("ts")
    gaps = obs.select(*keys, (F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(w))).alias("gap"))
    counts = gaps.where(F.col("gap").isNotNull()).groupBy(*keys, "gap").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*keys).agg(F.max(F.struct("n", (-F.col("gap")).alias("neg"))).alias("b"))
    pairs = obs.select(*keys).distinct()
    return pairs.join(best, list(keys), "left").select(
        *keys, F.coalesce(-F.col("b.neg"), F.lit(3600)).cast("long").alias("step_s"))


def coverage(obs: DataFrame, steps: DataFrame, start: Column, end: Column, keys=("area", "series")) -> DataFrame:
    """Expected instants ``ceil((end - start) / step)``, distinct stored ts in ``[start, end)``, their ratio."""
    inside = obs.where((F.col("ts") >= start) & (F.col("ts") < end))
    stored = inside.groupBy(*keys).agg(F.count_distinct("ts").alias("stored"))
    span = F.unix_seconds(end) - F.unix_seconds(start)
    out = steps.join(stored, list(keys), "left").select(
        *keys, F.ceil(span / F.col("step_s")).cast("long").alias("expected"),
        F.coalesce(F.col("stored"), F.lit(0)).cast("long").alias("stored"))
    return out.withColumn("coverage", F.when(F.col("expected") == 0, F.lit(1.0))
                          .otherwise(F.col("stored") / F.col("expected")))


def step_grid(steps: DataFrame, start: Column, end: Column, keys=("area", "series")) -> DataFrame:
    """Instants ``start + i * step_s`` below ``end`` per key, generated in blocks."""
    n = F.ceil((F.unix_seconds(end) - F.unix_seconds(start)) / F.col("step_s")).cast("long")
    blocks = steps.select(*keys, "step_s", n.alias("_n")).where(F.col("_n") > 0).withColumn(
        "_b", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / GRID_BLOCK).cast("long"))))
    lo = F.col("_b") * GRID_BLOCK
    idx = blocks.withColumn("_i", F.explode(F.sequence(lo, F.least(F.col("_n") - 1, lo + GRID_BLOCK - 1))))
    return idx.select(*keys, F.timestamp_seconds(F.unix_seconds(start) + F.col("_i") * F.col("step_s")).alias("ts"))


def missing_timestamps(obs: DataFrame, steps: DataFrame, start: Column, end: Column,
                       keys=("area", "series")) -> DataFrame:
    """Grid instants with no stored row (a stored NULL value counts as present)."""
    grid = step_grid(steps, start, end, keys)
    return grid.join(obs.select(*keys, "ts"), [*keys, "ts"], "left_anti")


def missing_ranges(missing: DataFrame, gap_s: int = 3600, keys=("area", "series")) -> DataFrame:
    """Contiguous ranges of missing instants: a step over ``gap_s`` starts a new range.

    ``gap_end`` is the last instant plus ``gap_s`` (half-open).
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    step = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(w))
    marked = missing.withColumn("_new", F.when(step.isNull() | (step > gap_s), 1).otherwise(0)).withColumn(
        "_rid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*keys, "_rid").agg(
        F.min("ts").alias("gap_start"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("n_missing")
    ).select(*keys, "gap_start", (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_s))).alias("gap_end"),
             "n_missing")


def first_missing_hours(panel: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` earliest absent hours inside ``[min ts, max ts]`` per area, ascending.

    Found from the gaps between consecutive rows (each gap expands to at most
    ``n`` hours), so no full hour grid is built.
    """
    w = Window.partitionBy("area").orderBy("ts")
    prev = F.lag("ts").over(w)
    gaps = panel.select("area", "ts", prev.alias("prev")).where(F.col("prev").isNotNull()).withColumn(
        "k", ((F.unix_seconds("ts") - F.unix_seconds("prev")) / 3600).cast("long") - 1).where(F.col("k") > 0)
    hours = gaps.withColumn("i", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("k"), F.lit(n)).cast("long"))))
    hours = hours.select("area", F.timestamp_seconds(F.unix_seconds("prev") + F.col("i") * 3600).alias("h"))
    ranked = hours.withColumn("r", F.row_number().over(Window.partitionBy("area").orderBy("h"))).where(F.col("r") <= n)
    return ranked.groupBy("area").agg(F.array_sort(F.collect_list("h")).alias("first_missing"))


def lag_alignment(df: DataFrame, k: int = 168) -> DataFrame:
    """Per area: rows with a row ``k`` earlier, how many of those are not exactly ``k`` hours back."""
    w = Window.partitionBy("area").orderBy("ts")
    back = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts", k).over(w))
    d = df.select("area", back.alias("d"))
    agg = d.groupBy("area").agg(F.count("d").alias("checked"), F.count_if(F.col("d") != k * 3600).alias("misaligned"))
    return agg.withColumn("aligned_share", F.when(F.col("checked") > 0,
                                                  1 - F.col("misaligned") / F.col("checked")))


def data_freshness(obs: DataFrame, as_of: Column, threshold_min: float = 65.0) -> DataFrame:
    """Per (area, series), newest instant at or before ``as_of``, minutes since then, stale flag."""
    newest = obs.where(F.col("ts") <= as_of).groupBy("area", "series").agg(F.max("ts").alias("newest_ts"))
    minutes = (F.unix_micros(as_of) - F.unix_micros("newest_ts")) / 60_000_000.0
    return newest.select("area", "series", "newest_ts", minutes.alias("minutes"),
                         (minutes > threshold_min).alias("stale"))


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, NULL count, NULL percent and zero count, from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(F.col(c) == 0).alias(f"_z{i}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("n_null"),
                                         F.col(f"_z{i}").alias("n_zero")) for i, c in enumerate(columns)]))
    long = wide.select(F.col("_rows").alias("rows"), stack.alias("s"))
    return long.select("s.column", "rows", "s.n_null",
                       F.try_divide(F.col("s.n_null") * 100.0, F.col("rows")).alias("pct_null"), "s.n_zero")


def describe_columns(df: DataFrame, columns, keys=("area",)) -> DataFrame:
    """n, mean, sample std, min, exact quartiles (linear interpolation) and max per key and column."""
    long = df.select(*keys, F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                                          F.col(c).cast("double").alias("v")) for c in columns]))
                     .alias("s")).select(*keys, "s.column", "s.v")
    q = F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = long.groupBy(*keys, "column").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), q.alias("q"), F.max("v").alias("max"))
    return agg.select(*keys, "column", "n", "mean", "std", "min", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"), "max")


def outliers_iqr(df: DataFrame, column: str = "price", k: float = 3.0) -> DataFrame:
    """Strictly outside ``[p25 - k*IQR, p75 + k*IQR]`` of the area's non-NULL values; NULL gives false."""
    stats = df.groupBy("area").agg(F.percentile(F.col(column), F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    j = df.join(stats, "area", "left")
    lo, hi = F.col("q")[0], F.col("q")[1]
    iqr = hi - lo
    x = F.col(column)
    flag = (x < lo - k * iqr) | (x > hi + k * iqr)
    return j.select("area", "ts", x.alias("value"), F.coalesce(flag, F.lit(False)).alias("is_outlier"))


def outliers_zscore(df: DataFrame, column: str = "price", k: float = 3.0) -> DataFrame:
    """``|x - mean| / sample std > k`` per area; NULL values and zero or undefined std give false."""
    stats = df.groupBy("area").agg(F.avg(column).alias("mu"), F.stddev_samp(column).alias("sd"))
    j = df.join(stats, "area", "left")
    x = F.col(column)
    z = F.try_divide(F.abs(x - F.col("mu")), F.when(F.col("sd") != 0, F.col("sd")))
    return j.select("area", "ts", x.alias("value"), F.coalesce(z > k, F.lit(False)).alias("is_outlier"))


def outliers_rolling(df: DataFrame, column: str = "price", k: float = 3.0, window: int = 24) -> DataFrame:
    """``|x - mean| / (std + 1e-6) > k`` over the trailing ``window`` rows; undefined std or NULL gives false."""
    frame = Window.partitionBy("area").orderBy("ts").rowsBetween(-(window - 1), 0)
    x = F.col(column)
    mean, sd = F.avg(x).over(frame), F.stddev_samp(x).over(frame)
    flag = F.abs(x - mean) / (sd + F.lit(1e-6)) > k
    return df.select("area", "ts", x.alias("value"), F.coalesce(flag, F.lit(False)).alias("is_outlier"))
