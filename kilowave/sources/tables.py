"""Declared schemas of the landed input tables and a reader that never infers.

A folder of inputs holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reading with a declared schema keeps the column types
fixed across files and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_POINTS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("area", StringType()),
        StructField("feed", StringType()),
        StructField("psr_code", StringType()),
        StructField("column_label", StringType()),
        StructField("ts_text", StringType()),
        StructField("value", DoubleType()),
        StructField("resolution", StringType()),
    ]
)

SERIES_HISTORY = StructType(
    [
        StructField("area", StringType()),
        StructField("series", StringType()),
        StructField("ts", TimestampType()),
        StructField("value", DoubleType()),
    ]
)

FEED_BATCHES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("area", StringType()),
        StructField("feed", StringType()),
        StructField("psr_code", StringType()),
        StructField("job", StringType()),
        StructField("period_start", TimestampType()),
        StructField("period_end", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", StringType()),
        StructField("n_points", IntegerType()),
        StructField("message", StringType()),
    ]
)

AREAS = StructType(
    [
        StructField("area", StringType()),
        StructField("country", StringType()),
        StructField("tz", StringType()),
        StructField("area_name", StringType()),
        StructField("resolution_min", IntegerType()),
        StructField("onshore_capacity_mw", DoubleType()),
        StructField("offshore_capacity_mw", DoubleType()),
        StructField("solar_capacity_mw", DoubleType()),
        StructField("active_from", TimestampType()),
    ]
)

HOLIDAYS = StructType(
    [
        StructField("country", StringType()),
        StructField("holiday_date", DateType()),
        StructField("holiday_name", StringType()),
        StructField("kind", StringType()),
    ]
)

MODEL_BUNDLES = StructType(
    [
        StructField("model_name", StringType()),
        StructField("model_kind", StringType()),
        StructField("horizon_h", IntegerType()),
        StructField("saved_at", TimestampType()),
        StructField("has_model_file", BooleanType()),
        StructField("has_engine_file", BooleanType()),
        StructField("has_feature_file", BooleanType()),
        StructField("features", ArrayType(StringType())),
        StructField("params_json", StringType()),
        StructField("size_bytes", LongType()),
    ]
)

PARAM = StructType([StructField("name", StringType()), StructField("value", DoubleType())])

TUNING_TRIALS = StructType(
    [
        StructField("study", StringType()),
        StructField("trial", IntegerType()),
        StructField("state", StringType()),
        StructField("started_at", TimestampType()),
        StructField("duration_s", DoubleType()),
        StructField("params", ArrayType(PARAM)),
        StructField("rmse", DoubleType()),
    ]
)

SCHEMAS = {
    "feed_points": FEED_POINTS,
    "series_history": SERIES_HISTORY,
    "feed_batches": FEED_BATCHES,
    "areas": AREAS,
    "holidays": HOLIDAYS,
    "model_bundles": MODEL_BUNDLES,
    "tuning_trials": TUNING_TRIALS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no schema inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
