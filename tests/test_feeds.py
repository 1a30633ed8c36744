"""Feed parsing, collapsing, last-write-wins resolution and the versioned store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from builders import batches, feed_lines
from kilowave import workspace
from kilowave.sources import feeds, store

NaN, INF = float("nan"), float("inf")


def _parsed(spark, texts):
    rows = [(1, i + 1, "A", "day_ahead_price", None, None, t, 1.0) for i, t in enumerate(texts)]
    out = feeds.with_parsed_time(feed_lines(spark, rows)).orderBy("line_no").collect()
    return [(r["ts"], r["reason"]) for r in out]


def test_instant_text_validation(spark):
    got = _parsed(spark, [
        "2024-03-01T10:00:00Z",
        " 2024-03-01 11:00:00+01:00 ",
        "2024-03-01T12:00:00+00:00",
        "",
        "NaT",
        "2023-02-30T10:00:00Z",
        "31/12/2023 23:00",
        "2023-10-29T02:30:00",
        None,
    ])
    assert got[0] == (datetime(2024, 3, 1, 10), None)
    assert got[1] == (datetime(2024, 3, 1, 10), None)
    assert got[2] == (datetime(2024, 3, 1, 12), None)
    assert got[3][1] == "empty"
    assert got[4][1] == "bad_format"
    assert got[5] == (None, "impossible_instant")
    assert got[6][1] == "bad_format"
    assert got[7][1] == "bad_format"
    assert got[8][1] == "empty"


def test_nonfinite_values_become_null(spark):
    rows = [(1, i + 1, "A", "load_forecast", None, None, f"2024-01-01T0{i}:00:00Z", v)
            for i, v in enumerate([NaN, INF, -INF, 5.0])]
    vals = [r["value"] for r in feeds.with_parsed_time(feed_lines(spark, rows)).orderBy("line_no").collect()]
    assert vals == [None, None, None, 5.0]


def test_collapse_sums_columns_and_keeps_single_column_nulls(spark):
    ts = "2024-01-01T00:00:00Z"
    ts2 = "2024-01-01T01:00:00Z"
    rows = [
        # two-column actual-load response: summed, NULL skipped, all-NULL gives 0
        (10, 1, "A", "actual_load", None, "Actual Aggregated", ts, 100.0),
        (10, 2, "A", "actual_load", None, "Actual Consumption", ts, 20.0),
        (10, 3, "A", "actual_load", None, "Actual Aggregated", ts2, None),
        (10, 4, "A", "actual_load", None, "Actual Consumption", ts2, None),
        # one-column response with a repeated instant: the later line wins, NULL kept
        (11, 1, "A", "actual_load", None, "Actual Load", ts, 50.0),
        (11, 2, "A", "actual_load", None, "Actual Load", ts, None),
        # an exact copy of a line counts once
        (12, 1, "A", "day_ahead_price", None, None, ts, 7.0),
        (12, 1, "A", "day_ahead_price", None, None, ts, 7.0),
    ]
    out = feeds.collapse_batches(feeds.parse_lines(feed_lines(spark, rows)))
    got = {(r["batch_id"], r["ts"].hour): (r["value"], r["n_columns"], r["line_no"]) for r in out.collect()}
    assert got[(10, 0)] == (120.0, 2, 1)
    assert got[(10, 1)] == (0.0, 2, 3)
    assert got[(11, 0)] == (None, 1, 2)
    assert got[(12, 0)] == (7.0, 1, 1)


def test_lines_are_sorted_once_and_partitions_follow_their_number(spark):
    lines = feeds.parse_lines(feed_lines(spark, [(1, 1, "A", "day_ahead_price", None, None, "2024-01-01T00:00:00Z", 1.0)]), 3)
    assert lines.rdd.getNumPartitions() == 3
    plan = feeds.collapse_batches(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
    rows = 1000 * workspace.ROWS_PER_TASK
    assert workspace.partitions_for(spark, rows) == 1000 and workspace.partitions_for(spark, 2 * rows) == 2000


def test_candidate_rows_move_once_and_are_sorted_once_for_the_store(spark):
    rows = feeds.resolve_latest(store.dealt_by_month(spark.createDataFrame([], store.OBSERVATIONS), 3), within=("month", "slice"))
    plan = rows.sortWithinPartitions("month", "area", "series", "ts")._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1


def test_last_write_wins_per_area_series_and_instant(spark):
    ts = "2024-01-01T00:00:00Z"
    lines = feed_lines(spark, [
        (1, 1, "NL", "day_ahead_price", None, None, ts, 1.0),
        (2, 1, "BE", "day_ahead_price", None, None, ts, 2.0),
        (3, 1, "NL", "day_ahead_price", None, None, ts, None),
        (4, 1, "NL", "generation_forecast", "B10", None, ts, 9.0),
    ])
    fb = batches(spark, [(1, "NL", "day_ahead_price", datetime(2024, 1, 2)),
                         (2, "BE", "day_ahead_price", datetime(2024, 1, 2)),
                         (3, "NL", "day_ahead_price", datetime(2024, 1, 3)),
                         (4, "NL", "generation_forecast", datetime(2024, 1, 3))])
    obs = feeds.resolve_latest(feeds.observation_rows(lines, fb))
    got = {(r["area"], r["series"]): (r["value"], r["batch_id"]) for r in obs.collect()}
    assert got == {("NL", "price"): (None, 3), ("BE", "price"): (2.0, 2)}


def test_upsert_is_idempotent_and_versioned(spark, tmp_path):
    ts = "2024-01-01T00:00:00Z"
    first = feed_lines(spark, [(1, 1, "A", "load_forecast", None, None, ts, 10.0)])
    second = feed_lines(spark, [(2, 1, "A", "load_forecast", None, None, ts, 11.0),
                                (2, 2, "A", "load_forecast", None, None, "2024-01-01T01:00:00Z", 12.0)])
    fb = batches(spark, [(1, "A", "load_forecast", datetime(2024, 1, 2)),
                         (2, "A", "load_forecast", datetime(2024, 1, 3))])
    path = str(tmp_path / "store")
    store.load_lines(spark, path, first, fb)
    once = store.load_lines(spark, path, second, fb).orderBy("ts").collect()
    twice = store.load_lines(spark, path, second, fb).orderBy("ts").collect()
    assert [r["value"] for r in once] == [11.0, 12.0]
    assert once == twice
    assert store.versions(spark, path) == ["v000001", "v000002", "v000003"]
    empty = store.load_lines(spark, path, second.where(F.lit(False)), fb).orderBy("ts").collect()
    assert empty == once
