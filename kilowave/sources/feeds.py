"""Landed feed lines: parsing, validation, series mapping and collapsing.

A feed file holds one line per delivered value.  This module turns the lines
into observations ``(area, series, ts, value)`` with the identity of the line
that delivered them:

1. ``parse_lines``  - trims and validates ``ts_text``; unparsable lines go to
   a quarantine instead of the store; NaN and infinities become NULL.
2. ``collapse_batches`` - one value per (batch, area, feed, production type,
   instant).  A response with several columns (e.g. actual load reported as
   "aggregated" plus "consumption") is summed over its columns.
3. ``resolve_latest`` - the store keeps, per (area, series, ts), the line
   written last by (fetched_at, batch_id, line_no), even when its value is
   NULL, so replays change nothing and corrections win.

Raw lines are hash-partitioned once by ``batch_id``; every per-batch step
(copy removal, per-column latest line, column count, join with the fetch log)
then runs without another shuffle of the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowave.functions.values import finite

# Valid instant text: date, 'T' or one space, time, then 'Z' or a +-HH:MM offset.
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"

# Feed name -> panel series for feeds without a production type.
FEED_SERIES = {
    "day_ahead_price": "price",
    "load_forecast": "load_forecast",
    "actual_load": "actual_load",
}

# Production-type codes of generation forecasts -> panel series: onshore wind, offshore wind, solar.
GENERATION_SERIES = {"B19": "wind_onshore", "B18": "wind_offshore", "B16": "solar"}

_NULL_LABEL = "\u0000"


# Whitespace removed from both ends of instant text: space, tab, newline, vertical tab, form feed, return.
BLANKS = " \t\n\u000b\f\r"


def trimmed(text: Column) -> Column:
    """Text without leading and trailing whitespace."""
    return F.trim(text, F.lit(BLANKS))


def instant_of(text: Column) -> Column:
    """UTC instant of instant text already checked against ``INSTANT_TEXT``; NULL for no real instant.

    The text always carries its own offset, so Spark's built-in string cast
    reads it as an absolute instant whatever the session zone; an impossible
    date (30 February, hour 24) or offset gives NULL.  The cast's hand-written
    reader is several times faster than a pattern-based parser.
    """
    return text.try_cast("timestamp")


def series_of(feed: Column, psr_code: Column) -> Column:
    """Panel series of a line, NULL for production types that are not modelled."""
    expr = None
    for name, series in FEED_SERIES.items():
        expr = (F.when(feed == name, F.lit(series)) if expr is None else expr.when(feed == name, F.lit(series)))
    for code, series in GENERATION_SERIES.items():
        expr = expr.when((feed == "generation_forecast") & (psr_code == code), F.lit(series))
    return expr


def parsed_instant(text: Column) -> Column:
    """UTC instant of a line's text, NULL if it has none; only text that is not valid as it stands is trimmed."""
    t = trimmed(text)
    return F.when(text.rlike(INSTANT_TEXT), instant_of(text)).when(t.rlike(INSTANT_TEXT), instant_of(t))


def with_parsed_time(feed_points: DataFrame) -> DataFrame:
    """Lines with ``ts`` (NULL when unparsable), ``reason`` and a finite ``value``; no shuffle."""
    t = trimmed(F.col("ts_text"))
    reason = F.when(F.col("ts").isNull(), F.when(t.isNull() | (t == ""), F.lit("empty"))
                    .when(~t.rlike(INSTANT_TEXT), F.lit("bad_format"))
                    .otherwise(F.lit("impossible_instant")))
    return feed_points.withColumn("ts", parsed_instant(F.col("ts_text"))).withColumn("reason", reason).withColumn("value", finite("value"))


def parse_lines(feed_points: DataFrame, parts: int | None = None) -> DataFrame:
    """Lines hash-partitioned by batch, with ``ts``, ``reason`` and a finite ``value``.

    ``parts`` sets the number of partitions (see ``workspace.partitions_for``); Spark chooses it by default.

    Instants are parsed before the shuffle, so the raw text never moves.  Exact copies of a line (same ``batch_id`` and ``line_no``) are kept here;
    the per-column latest-line step below removes them without a shuffle.
    """
    parsed = with_parsed_time(feed_points).select(
        "batch_id", "line_no", "area", "feed", "psr_code", "column_label", "ts", "value", "reason")
    return parsed.repartition("batch_id") if parts is None else parsed.repartition(parts, "batch_id")


def quarantine(feed_points: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, one row per distinct (batch_id, line_no), with the reason.

    Read straight from the landed lines (a filtered scan of five columns), so
    it never shuffles the valid lines: the filter needs one pattern test and
    one assembly per line, and only the few failing lines are classified and
    de-duplicated.
    """
    lines = feed_points.select("batch_id", "line_no", "area", "feed", "ts_text")
    bad = lines.where(parsed_instant(F.col("ts_text")).isNull())
    return with_parsed_time(bad.withColumn("value", F.lit(None).cast("double"))).where(
        F.col("reason").isNotNull()).dropDuplicates(["batch_id", "line_no"]).select(
        "batch_id", "line_no", "area", "feed", "ts_text", "reason")


def collapse_batches(lines: DataFrame) -> DataFrame:
    """One value per (batch_id, area, feed, psr_code, ts) from valid lines.

    Per column label the line with the highest ``line_no`` is kept.  A batch
    whose lines of a feed and production type carry at most one distinct label
    (NULL counts as a label) passes that value through, NULL kept; with two or
    more labels the value is the sum of non-NULL values over labels, 0 when
    all are NULL.  ``line_no`` is the first kept label line.

    Keys begin with what identifies a response, so one sort of the lines serves all steps.
    """
    valid = lines.where(F.col("reason").isNull()).withColumn(
        "label_key", F.coalesce(F.col("column_label"), F.lit(_NULL_LABEL))
    )
    keys = ["batch_id", "feed", "psr_code", "area", "ts"]
    per_label = valid.groupBy(*keys, "label_key").agg(F.max(F.struct("line_no", "value")).alias("w"))
    batch_feed = Window.partitionBy("batch_id", "feed", "psr_code")
    counted = per_label.withColumn("n_columns", F.size(F.collect_set("label_key").over(batch_feed)))
    per_instant = counted.groupBy(*keys).agg(
        F.min("w.line_no").alias("line_no"),
        F.max("n_columns").cast("int").alias("n_columns"),
        F.sum("w.value").alias("sum_value"),
        F.max(F.struct("w.value"))["value"].alias("one_value"),  # a struct keeps the order, a number would be hashed
    )
    return per_instant.select(
        "batch_id", "area", "feed", "psr_code", "ts",
        "line_no",
        "n_columns",
        F.when(F.col("n_columns") >= 2, F.coalesce(F.col("sum_value"), F.lit(0.0)))
        .otherwise(F.col("one_value"))
        .alias("value"),
    )


def with_series_and_fetch_time(collapsed: DataFrame, feed_batches: DataFrame) -> DataFrame:
    """Map feeds to series (dropping unmodelled production types) and attach ``fetched_at``."""
    batches = feed_batches.select("batch_id", "fetched_at")
    return (
        collapsed.withColumn("series", series_of(F.col("feed"), F.col("psr_code")))
        .where(F.col("series").isNotNull())
        .join(batches, "batch_id", "left")
        .select("area", "series", "ts", "value", "batch_id", "line_no", "fetched_at")
    )


def resolve_latest(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Keep the last-written row per (area, series, ts) by (fetched_at, batch_id, line_no).

    Rows dealt by columns ``within`` do not move; these stay in the result, which is sorted by the first of
    them, then by area, series and ts.
    """
    winner = F.max(F.struct("fetched_at", "batch_id", "line_no", "value")).alias("w")
    return rows.groupBy(*within[:1], "area", "series", "ts", *within[1:]).agg(winner).select(
        *within,
        "area",
        "series",
        "ts",
        F.col("w.value").alias("value"),
        F.col("w.batch_id").alias("batch_id"),
        F.col("w.line_no").alias("line_no"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def observation_rows(feed_points: DataFrame, feed_batches: DataFrame, parts: int | None = None) -> DataFrame:
    """Candidate observation rows (before resolving) from raw feed lines, in ``parts`` partitions if given."""
    return with_series_and_fetch_time(collapse_batches(parse_lines(feed_points, parts)), feed_batches)


def nonfinite_report(feed_points: DataFrame) -> DataFrame:
    """Per (area, feed): all lines (copies included) and counts of NULL, NaN, +inf, -inf values."""
    v = F.col("value")
    return feed_points.groupBy("area", "feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(F.isnan(v)).alias("n_nan"),
        F.count_if(v == F.lit(float("inf"))).alias("n_pos_inf"),
        F.count_if(v == F.lit(float("-inf"))).alias("n_neg_inf"),
    )
