"""Named jobs over a folder of landed tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Shared stages (the observation store, the hourly panel, the clean panel and
the training tables) are written once per session and input state under the
shared storage root and read back, so later jobs start from a short lineage
and a lost executor never recomputes the whole chain.
"""

from __future__ import annotations

import json
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave import SERIES, workspace
from kilowave.functions.values import finite
from kilowave.operators import evaluation, fill, panel, splits, windows
from kilowave.plans import features as feat
from kilowave.sources import store, tables

_MEMO: dict[tuple, str] = {}


def _memo_table(spark: SparkSession, tables_dir: str, name: str, build, partition_by=None) -> DataFrame:
    """Write ``build()`` once per (session, inputs, name) and return the stored table."""
    names = ["feed_points", "feed_batches", "series_history", "areas", "holidays"]
    key = (spark.sparkContext.applicationId, name,
           workspace.input_stamp(spark, [tables.table_path(tables_dir, n) for n in names]))
    path = _MEMO.get(key)
    if path is not None and workspace.path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    path = workspace.new_dir(spark, name)
    df = workspace.materialize(build(), path, partition_by)
    _MEMO[key] = path
    return df


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation store after loading every landed line (see ``ingest_feed_files``)."""
    return store.ingest(spark, tables_dir)


def areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "areas")


def holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "holidays")


def with_history(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Stored ``area, series, ts, value`` and the older observations that the store lacks; a stored NULL stays."""
    keys = ["area", "series", "ts"]
    older = history.select(*keys, finite("value").alias("value"), F.lit(1).alias("rank"))
    both = stored.select(*keys, "value", F.lit(0).alias("rank")).unionByName(older)
    return both.groupBy(*keys).agg(F.min(F.struct("rank", "value"))["value"].alias("value"))


def _table(name: str, history: bool) -> str:
    return f"{name}_with_history" if history else name


def hourly_panel(spark: SparkSession, tables_dir: str, history: bool = False) -> DataFrame:
    """Hourly panel of every area, stored partitioned by area; with ``history``, from before the feeds begin."""
    def build():
        obs = observations(spark, tables_dir)
        rows = obs.count()
        if history:
            older = tables.read_table(spark, tables_dir, "series_history")
            obs, rows = with_history(obs, older), rows + older.count()
        return panel.build_panel(obs, parts=workspace.partitions_for(spark, rows))
    df = _memo_table(spark, tables_dir, _table("hourly_panel", history), build, ["area"])
    return df.select("area", "ts", *SERIES)


def with_tz(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    tz = areas(spark, tables_dir).select("area", "tz")
    return df.join(tz, "area")


def clean_panel(spark: SparkSession, tables_dir: str, history: bool = False) -> DataFrame:
    """Hourly panel, forward fill of at most 24 rows, incomplete rows dropped, split tagged."""
    def build():
        p = fill.drop_missing(fill.forward_fill(hourly_panel(spark, tables_dir, history), SERIES, 24))
        return splits.time_split(with_tz(spark, tables_dir, p)).select("area", "ts", *SERIES, "split")
    return _memo_table(spark, tables_dir, _table("clean_panel", history), build).select("area", "ts", *SERIES, "split")


def clean_with_tz(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_tz(spark, tables_dir, clean_panel(spark, tables_dir))


def _spec_name(table: str, spec: feat.FeatureSpec) -> str:
    """Each feature specification has stored tables of its own."""
    return f"{table}_{crc32(repr(spec).encode()):08x}"


def feature_rows(spark: SparkSession, tables_dir: str, spec: feat.FeatureSpec = feat.DEFAULT_SPEC, history: bool = False) -> DataFrame:
    name = _spec_name(_table("feature_table", history), spec)

    def build():
        return feat.feature_table(clean_panel(spark, tables_dir, history), areas(spark, tables_dir),
                                  holidays(spark, tables_dir), spec)
    return _memo_table(spark, tables_dir, name, build)


def training_rows(spark: SparkSession, tables_dir: str, spec: feat.FeatureSpec = feat.DEFAULT_SPEC, history: bool = False) -> DataFrame:
    """Training table of ``spec``, stored with an ordered feature-name manifest beside it."""
    name = _spec_name(_table("training_table", history), spec)

    def build():
        return feat.training_table(feature_rows(spark, tables_dir, spec, history), spec)
    df = _memo_table(spark, tables_dir, name, build)
    manifest = df.inputFiles()[0].rsplit("/", 1)[0] + "/_features.json" if df.inputFiles() else None
    if manifest is not None and not workspace.path_exists(spark, manifest):
        workspace.write_text(spark, manifest, json.dumps({"features": spec.feature_names(), "label": "label",
                                                          "horizon_h": spec.horizon}))
    return df


# ---------------------------------------------------------------------------------------------
# Ingest and store
# ---------------------------------------------------------------------------------------------


def ingest_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed line into the observation store; one row per (area, series, ts)."""
    return observations(spark, tables_dir)


def build_hourly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six series of every area aligned on an hourly grid of hourly means."""
    return hourly_panel(spark, tables_dir)


def persistence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, accuracy of 'the price 24 hours ahead equals the current price' over all history."""
    clean = fill.drop_missing(fill.forward_fill(hourly_panel(spark, tables_dir), SERIES, 24))
    w = windows.series_window()
    scored = clean.select("area", F.col("price").alias("prediction"),
                          F.lead("price", 24).over(w).alias("label")).where(F.col("label").isNotNull())
    m = scored.groupBy("area").agg(*evaluation.metric_columns())
    return m.select("area", F.col("n").alias("rows"), "mae", "rmse", "r2")
