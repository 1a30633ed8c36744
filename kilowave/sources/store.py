"""The observation store: a versioned Parquet table with upserts that rewrite only touched months.

Layout::

    <store>/v000002.json                                      manifest of a version: the folder of every month
    <store>/months/month=2024-01/written=<version>/part-*     rows sorted by area, series and ts

A version is its manifest.  An upsert writes new folders for the months that its rows touch, then the
manifest, which names them beside the untouched folders of the version before.  The manifest appears in one
step, so a failed write never shows up, and earlier versions stay readable; ``unused`` lists what can go.

Merging resolves the last write per (area, series, ts) by
(fetched_at, batch_id, line_no), so applying the same batch twice gives the
same version contents (a replay is a no-op).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kilowave import workspace
from kilowave.sources import feeds, tables

OBSERVATIONS = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("value", DoubleType()),
        StructField("batch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("area", StringType()),
        StructField("series", StringType()),
    ]
)

OBS_COLUMNS = ["area", "series", "ts", "value", "batch_id", "line_no", "fetched_at"]

_MEMO: dict[tuple, str] = {}


def versions(spark: SparkSession, store: str) -> list[str]:
    """Committed versions of a store, oldest first."""
    return [f.removesuffix(".json") for f in workspace.list_files(spark, store) if f.startswith("v") and f.endswith(".json")]


def manifest(spark: SparkSession, store: str, version: str | None = None) -> dict[str, str]:
    """The folder of every month in a version, the latest by default."""
    done = versions(spark, store)
    return json.loads(workspace.read_text(spark, f"{store}/{version or done[-1]}.json")) if done else {}


def read_months(spark: SparkSession, store: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], OBSERVATIONS).select(*OBS_COLUMNS)
    paths = [f"{store}/months/month={month}/written={written}" for month, written in sorted(folders.items())]
    return spark.read.schema(OBSERVATIONS).parquet(*paths).select(*OBS_COLUMNS)


def read_store(spark: SparkSession, store: str, version: str | None = None, months: set[str] | None = None) -> DataFrame:
    """A committed version of the store, the latest by default; of some ``months`` only, if given."""
    folders = manifest(spark, store, version)
    return read_months(spark, store, {m: f for m, f in folders.items() if months is None or m in months})


def month(ts: str = "ts") -> Column:
    """The month (UTC) that holds a row; rows without an instant have one of their own."""
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("none"))


#: Partitions for each slice of a month: with more slices, partitions are more even and files smaller.
PARTITIONS_PER_SLICE = 8


def dealt_by_month(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """``rows`` with their ``month`` and a ``slice`` of its areas; those of one slice lie together, in ``parts`` partitions if given."""
    slices = 1 + (parts or 0) // PARTITIONS_PER_SLICE
    keyed = rows.select("*", month().alias("month"), F.pmod(F.xxhash64("area"), F.lit(slices)).cast("int").alias("slice"))
    return keyed.repartition("month", "slice") if parts is None else keyed.repartition(parts, "month", "slice")


def write_version(spark: SparkSession, store: str, rows: DataFrame, untouched: dict[str, str]) -> DataFrame:
    """Commit ``rows`` beside the ``untouched`` months as the next version and return it.

    ``rows`` hold one row per key and whole months, dealt by month (see ``dealt_by_month``).
    """
    done = versions(spark, store)
    version = f"v{int(done[-1][1:]) + 1 if done else 1:06d}"
    written = f"{version}-{uuid.uuid4().hex[:8]}"  # a write that failed leaves a folder that no manifest names
    (
        rows.select(*OBS_COLUMNS, "month", F.lit(written).alias("written"))
        .sortWithinPartitions("month", "area", "series", "ts")
        .write.mode("append")
        .partitionBy("month", "written")
        .parquet(f"{store}/months")
    )
    new = [m.removeprefix("month=") for m in workspace.list_dirs(spark, f"{store}/months")
           if workspace.path_exists(spark, f"{store}/months/{m}/written={written}")]
    folders = untouched | {m: written for m in new}
    workspace.write_text(spark, f"{store}/{version}.json", json.dumps(folders))
    return read_months(spark, store, folders)


def upsert(spark: SparkSession, store: str, new_rows: DataFrame, whole_batches: bool = False, parts: int | None = None) -> DataFrame:
    """Merge candidate rows into the store as a new version; last write wins.

    New keys are inserted; an existing key takes the new row when it was
    written later, even if its value is NULL.  Only months with new rows are read and written.  An empty
    batch leaves the contents unchanged (a version is still committed, equal to the last one).
    With ``whole_batches``, ``new_rows`` come from all lines of their fetches so far
    and replace what earlier, partial deliveries of the same fetch had left.
    ``parts`` sets the number of partitions; Spark chooses it by default.
    """
    known = manifest(spark, store)
    touched = {r["month"] for r in new_rows.select(month().alias("month")).distinct().collect()} if known else set()
    current = read_months(spark, store, {m: f for m, f in known.items() if m in touched})
    if whole_batches:
        current = current.join(new_rows.select("area", "series", "ts", "batch_id"), ["area", "series", "ts", "batch_id"], "left_anti")
    rows = dealt_by_month(current.unionByName(new_rows.select(*OBS_COLUMNS)), parts)
    merged = feeds.resolve_latest(rows, within=("month", "slice"))
    return write_version(spark, store, merged, {m: f for m, f in known.items() if m not in touched})


def unused(spark: SparkSession, store: str, keep: int = 2) -> list[str]:
    """What can be deleted once nobody reads versions before the latest ``keep``: their manifests, and month folders that only they use."""
    done = versions(spark, store)
    items = lambda some: {item for v in some for item in manifest(spark, store, v).items()}
    old = done[:-keep]
    return [f"{store}/{v}.json" for v in old] + [f"{store}/months/month={m}/written={w}" for m, w in sorted(items(old) - items(done[-keep:]))]


def load_lines(spark: SparkSession, store: str, feed_points: DataFrame, feed_batches: DataFrame,
               quarantine_path: str | None = None, parts: int | None = None) -> DataFrame:
    """Parse, validate and map raw lines, quarantine the bad ones, upsert the rest."""
    if quarantine_path is not None:
        feeds.quarantine(feed_points).write.mode("overwrite").parquet(quarantine_path)
    return upsert(spark, store, feeds.observation_rows(feed_points, feed_batches, parts), parts=parts)


def ingest(spark: SparkSession, tables_dir: str, fetched_before=None, jobs: list[str] | None = None,
           store_path: str | None = None) -> DataFrame:
    """The observation store built from every landed line of ``tables_dir``.

    Optional ``fetched_before`` (an instant) and ``jobs`` restrict the lines to
    batches fetched before that time or of those job kinds.  Without
    ``store_path`` the result is written once per session and input state (a
    shared, read-only store); with it, the store is built at that path so the
    caller may upsert into it.
    """
    workspace.ensure_utc(spark)
    lines = tables.read_table(spark, tables_dir, "feed_points")
    if store_path is not None:
        fp, fb = batch_filter(lines, tables.read_table(spark, tables_dir, "feed_batches"), fetched_before=fetched_before, jobs=jobs)
        return load_lines(spark, store_path, fp, fb, f"{store_path}/_quarantine", workspace.partitions_for(spark, lines.count()))
    inputs = [tables.table_path(tables_dir, "feed_points"), tables.table_path(tables_dir, "feed_batches")]
    key = (spark.sparkContext.applicationId, workspace.input_stamp(spark, inputs), str(fetched_before),
           tuple(jobs or ()))
    if key in _MEMO and versions(spark, _MEMO[key]):
        return read_store(spark, _MEMO[key])
    store = workspace.new_dir(spark, "observations")
    fp, fb = batch_filter(
        lines,
        tables.read_table(spark, tables_dir, "feed_batches"),
        fetched_before=fetched_before,
        jobs=jobs,
    )
    out = load_lines(spark, store, fp, fb, f"{store}/_quarantine", workspace.partitions_for(spark, lines.count()))
    _MEMO[key] = store
    return out


def batch_filter(feed_points: DataFrame, feed_batches: DataFrame, fetched_before=None, fetched_from=None,
                 jobs: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Restrict lines to batches matching a fetch-time range and job kinds (a semi join)."""
    fb = feed_batches
    if fetched_before is not None:
        fb = fb.where(F.col("fetched_at") < F.lit(fetched_before).cast("timestamp"))
    if fetched_from is not None:
        fb = fb.where(F.col("fetched_at") >= F.lit(fetched_from).cast("timestamp"))
    if jobs:
        fb = fb.where(F.col("job").isin(list(jobs)))
    if fetched_before is None and fetched_from is None and not jobs:
        return feed_points, fb
    return feed_points.join(fb.select("batch_id"), "batch_id", "left_semi"), fb
