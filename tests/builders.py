"""Small hand-built inputs for unit tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from kilowave.sources import tables

T0 = datetime(2024, 1, 1)


def feed_lines(spark: SparkSession, rows):
    """Rows: (batch_id, line_no, area, feed, psr_code, column_label, ts_text, value)."""
    full = [r + ("PT60M",) for r in rows]
    return spark.createDataFrame(full, tables.FEED_POINTS)


def batches(spark: SparkSession, rows):
    """Rows: (batch_id, area, feed, fetched_at)."""
    full = [(b, a, f, None, "incremental", T0, T0 + timedelta(days=1), t, "ok", None, None) for b, a, f, t in rows]
    return spark.createDataFrame(full, tables.FEED_BATCHES)


def hourly(spark: SparkSession, columns: dict, area: str = "A", start: datetime = T0, schema_extra: str = ""):
    """A panel-like frame ``area, ts, <columns>`` with one row per hour."""
    names = list(columns)
    n = len(next(iter(columns.values())))
    data = [(area, start + timedelta(hours=i), *[None if columns[c][i] is None else float(columns[c][i])
                                                 for c in names]) for i in range(n)]
    schema = "area string, ts timestamp, " + ", ".join(f"{c} double" for c in names)
    return spark.createDataFrame(data, schema)
