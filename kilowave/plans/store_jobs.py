"""Jobs over the landed feed files and the observation store.

Loading plans (backfill by month, incremental by last stored instant),
store scans, fetch reports and time localisation.  The clock is always an
``as_of`` argument, never read from the machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave import SERIES, workspace
from kilowave.functions import timefns
from kilowave.plans.jobs import areas, observations
from kilowave.sources import bundles, feeds, store, tables


def _series_check(series: str) -> None:
    if series not in SERIES:
        raise ValueError(f"unknown series {series!r}; expected one of {SERIES}")


def collapse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per (batch_id, area, feed, psr_code, instant) of every fetched response."""
    workspace.ensure_utc(spark)
    lines = feeds.parse_lines(tables.read_table(spark, tables_dir, "feed_points"))
    return feeds.collapse_batches(lines).select("batch_id", "area", "feed", "psr_code", "ts", "value", "n_columns")


def sanitize_nonfinite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (area, feed): lines landed and how many values were NULL, NaN, +inf or -inf."""
    return feeds.nonfinite_report(tables.read_table(spark, tables_dir, "feed_points"))


def upsert_observations(spark: SparkSession, tables_dir: str, cut="2024-12-01 00:00:00") -> DataFrame:
    """Store of batches fetched before ``cut``, merged with the batches fetched at or after it."""
    workspace.ensure_utc(spark)
    path = workspace.new_dir(spark, "upsert-store")
    store.ingest(spark, tables_dir, fetched_before=cut, store_path=path)
    fp, fb = store.batch_filter(tables.read_table(spark, tables_dir, "feed_points"),
                                tables.read_table(spark, tables_dir, "feed_batches"), fetched_from=cut)
    return store.load_lines(spark, path, fp, fb, quarantine_path=f"{path}/_quarantine_new")


def scan_series(spark: SparkSession, tables_dir: str, series: str = "price") -> DataFrame:
    """All stored rows of one series across areas (folder pruning on ``series``)."""
    _series_check(series)
    return observations(spark, tables_dir).where(F.col("series") == series).select("area", "ts", "value")


def scan_range(spark: SparkSession, tables_dir: str, area: str = "NL-MAIN", series: str = "price",
               start: str = "2024-06-01 00:00:00", end: str = "2024-07-01 00:00:00") -> DataFrame:
    """One area's series over half-open ``[start, end)`` compared as instants, ordered by time."""
    _series_check(series)
    obs = observations(spark, tables_dir)
    return (obs.where((F.col("area") == area) & (F.col("series") == series)
                      & (F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
            .select("ts", "value").orderBy("ts"))


def last_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored instant per (area, series), NULL values included."""
    return observations(spark, tables_dir).groupBy("area", "series").agg(F.max("ts").alias("last_ts"))


def fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (area, feed): fetch outcomes, lines reported by the service and lines landed."""
    fb = tables.read_table(spark, tables_dir, "feed_batches")
    landed = tables.read_table(spark, tables_dir, "feed_points").groupBy("batch_id").agg(
        F.count_distinct("line_no").alias("landed"))
    j = fb.join(landed, "batch_id", "left")
    return j.groupBy("area", "feed").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "partial").alias("partial"),
        F.count_if(F.col("job") == "retry").alias("retried"),
        F.coalesce(F.sum("n_points"), F.lit(0)).cast("long").alias("reported"),
        F.coalesce(F.sum("landed"), F.lit(0)).cast("long").alias("landed"),
        F.count_if(F.col("job") == "correction").alias("late_corrections"),
    )


def localize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored instants as market-local wall time, UTC offset and ISO text with offset."""
    obs = observations(spark, tables_dir).join(areas(spark, tables_dir).select("area", "tz"), "area")
    return obs.select("area", "series", "ts",
                      timefns.local_time("ts", "tz").alias("local_ts"),
                      timefns.utc_offset_minutes("ts", "tz").alias("utc_offset_min"),
                      timefns.iso_text("ts", "tz").alias("iso_text"))


def _area_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered area with each of the six series (a generator, not a join)."""
    return areas(spark, tables_dir).select("area", "tz", F.explode(F.array(*[F.lit(s) for s in SERIES])).alias("series"))


def backfill_months(spark: SparkSession, tables_dir: str, first_month: str = "2022-01",
                    last_month: str = "2024-12") -> DataFrame:
    """Plan historical loading per (area, series, local month) and load the incomplete months.

    The store holds backfill batches only.  A month is skipped when its
    coverage is exactly 1 and every hourly grid instant is stored; otherwise
    it is loaded from the other landed batches of that month (retries,
    incremental fetches, corrections) and upserted into the store.  Each month
    is planned independently, so a failed fetch never blocks the others.
    """
    workspace.ensure_utc(spark)
    path = workspace.new_dir(spark, "backfill-store")
    obs = store.ingest(spark, tables_dir, jobs=["backfill"], store_path=path)
    months = _area_series(spark, tables_dir).withColumn(
        "m", F.explode(F.sequence(F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")),
                                  F.expr("INTERVAL 1 MONTH"))))
    months = months.select(
        "area", "series", "tz", F.date_format("m", "yyyy-MM").alias("month"),
        F.to_utc_timestamp(F.col("m").cast("timestamp_ntz"), F.col("tz")).alias("m_start"),
        F.to_utc_timestamp(F.add_months("m", 1).cast("timestamp_ntz"), F.col("tz")).alias("m_end"))
    months = months.withColumn("expected", ((F.unix_seconds("m_end") - F.unix_seconds("m_start")) / 3600).cast("long"))
    tzs = areas(spark, tables_dir).select("area", "tz")
    local = F.from_utc_timestamp("ts", F.col("tz"))
    stored = (obs.join(tzs, "area")
              .withColumn("month", F.date_format(local, "yyyy-MM"))
              .withColumn("_start", F.to_utc_timestamp(F.date_trunc("month", local), F.col("tz")))
              .where(F.col("month").between(first_month, last_month)))
    on_grid = (F.unix_seconds("ts") - F.unix_seconds("_start")) % 3600 == 0
    per_month = stored.groupBy("area", "series", "month").agg(
        F.count_distinct("ts").alias("stored"), F.count_distinct(F.when(on_grid, F.col("ts"))).alias("_on_grid"))
    plan = months.join(per_month, ["area", "series", "month"], "left").withColumn(
        "stored", F.coalesce(F.col("stored"), F.lit(0)).cast("long"))
    plan = plan.withColumn("coverage", F.col("stored") / F.col("expected")).withColumn(
        "action", F.when((F.col("coverage") == 1.0) & (F.col("_on_grid") == F.col("expected")), F.lit("skip"))
        .otherwise(F.lit("load")))
    plan = plan.select("area", "series", "month", "m_start", "m_end", "expected", "stored", "coverage", "action")
    plan = workspace.materialize(plan, f"{path}/_plan")
    to_load = plan.where(F.col("action") == "load").select("area", "series", "m_start", "m_end")
    fp, fb = store.batch_filter(tables.read_table(spark, tables_dir, "feed_points"),
                                tables.read_table(spark, tables_dir, "feed_batches"),
                                jobs=["incremental", "retry", "correction"])
    rows = feeds.observation_rows(fp, fb)
    candidates = rows.join(to_load, ["area", "series"]).where(
        (F.col("ts") >= F.col("m_start")) & (F.col("ts") < F.col("m_end"))).select(*store.OBS_COLUMNS)
    store.upsert(spark, path, candidates)
    return plan.select("area", "series", "month", "expected", "stored", "coverage", "action")


def incremental_load(spark: SparkSession, tables_dir: str, as_of: str = "2024-12-01 00:00:00",
                     days_ahead: int = 3) -> DataFrame:
    """Per (area, series) load from the last stored instant to ``as_of + days_ahead`` and report the gain.

    The store holds batches fetched before ``as_of``; candidates are lines of
    later batches with ts in ``[window_start, window_end)``.  Windows under
    one hour are skipped.  Loaded rows are upserted into the store.
    """
    workspace.ensure_utc(spark)
    path = workspace.new_dir(spark, "incremental-store")
    obs = store.ingest(spark, tables_dir, fetched_before=as_of, store_path=path)
    last = obs.groupBy("area", "series").agg(F.max("ts").alias("last_ts"))
    end = F.lit(as_of).cast("timestamp") + F.make_dt_interval(F.lit(days_ahead))
    windows_ = (_area_series(spark, tables_dir).drop("tz").join(last, ["area", "series"], "left")
                .select("area", "series",
                        F.coalesce(F.col("last_ts"), F.lit("2024-01-01 00:00:00").cast("timestamp")).alias("window_start"),
                        end.alias("window_end")))
    windows_ = windows_.withColumn(
        "skipped", (F.unix_seconds("window_end") - F.unix_seconds("window_start")) < 3600)
    windows_ = workspace.materialize(windows_, f"{path}/_windows")
    fp, fb = store.batch_filter(tables.read_table(spark, tables_dir, "feed_points"),
                                tables.read_table(spark, tables_dir, "feed_batches"), fetched_from=as_of)
    active = windows_.where(~F.col("skipped"))
    cand = feeds.observation_rows(fp, fb).join(active, ["area", "series"]).where(
        (F.col("ts") >= F.col("window_start")) & (F.col("ts") < F.col("window_end")))
    cand = workspace.materialize(cand, f"{path}/_candidates")
    store.upsert(spark, path, cand.select(*store.OBS_COLUMNS))
    loaded = cand.groupBy("area", "series").agg(F.count_distinct("ts").alias("loaded"))
    return windows_.join(loaded, ["area", "series"], "left").select(
        "area", "series", "window_start", "window_end",
        F.coalesce(F.col("loaded"), F.lit(0)).cast("long").alias("loaded"), "skipped")


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, usable model bundles with their feature counts and whether their parameters parse."""
    return bundles.read_catalog(spark, tables_dir)
