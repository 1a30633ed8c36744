"""Revisions, forecasts as they were known, raw instants and replays on small made-up deliveries."""

from __future__ import annotations

from datetime import datetime, timedelta

import builders
import pytest

from kilowave.plans import revision_jobs

ROWS = "area string, series string, ts timestamp, value double, batch_id long, line_no int, fetched_at timestamp"


def at(hours: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def test_revisions_compare_the_last_delivery_with_the_first(spark):
    delivered = [(0, 1.0, 1, 5), (0, 9.0, 2, 6), (0, 3.5, 3, 7.5), (1, 1.0, 1, 5), (1, 1.0, 2, 6), (2, None, 1, 5), (2, None, 2, 6),
                 (3, 4.0, 1, 5), (3, None, 2, 6), (4, None, 1, 5)]
    rows = spark.createDataFrame([("A", "price", at(h), v, b, 0, at(f)) for h, v, b, f in delivered], ROWS)
    assert [tuple(r) for r in revision_jobs.revisions_of(rows).collect()] == [("A", "price", 5, 4, 2, 1, 2.5, 2.5)]


def test_deliveries_of_an_instant_meet_once_in_the_given_partitions(spark):
    plan = revision_jobs.revisions_of(spark.createDataFrame([], ROWS), 3)._jdf.queryExecution().executedPlan().toString()
    assert "series#" in plan and plan.count(", 3), REPARTITION_BY_NUM") == 1
    assert plan.count("Exchange ") == 2  # one for instants, one for the few rows of each series


def test_backtest_uses_only_what_had_landed(spark):
    first_day = [("A", "price", at(h), 10.0 + h, 1, h, at(0)) for h in range(13) if h != 12]
    # noon is missing until a correction lands after the origin; another hour is revised after it
    late = [("A", "price", at(12), 99.0, 2, 0, at(13)), ("A", "price", at(5), 50.0, 2, 1, at(13))]
    second_day = [("A", "price", at(24 + h), 20.0 + h, 3, h, at(20)) for h in (5, 12)]
    got = revision_jobs.backtest_of(spark.createDataFrame([*first_day, *late, *second_day], ROWS)).where("origin = '2024-01-01 12:00:00'").collect()
    # 05:00 was known as 15, noon falls back to 11:00 with 21
    errors = [25.0 - 15.0, 32.0 - 21.0]
    assert [(r["n"], r["mae"], r["bias"], r["revised"]) for r in got] == [(2, sum(errors) / 2, sum(errors) / 2, 2)]
    assert got[0]["rmse"] == pytest.approx((sum(e * e for e in errors) / 2) ** 0.5)


def test_raw_panel_keeps_instants_as_stored(spark):
    rows = spark.createDataFrame([("A", "price", at(0), 1.0, 1, 0, at(0)), ("A", "solar", at(0.25), None, 1, 1, at(0)),
                                  ("A", "solar", at(0), 2.0, 1, 2, at(0))], ROWS)
    got = {r["ts"]: (r["price"], r["solar"], r["actual_load"]) for r in revision_jobs.raw_panel_of(rows).collect()}
    assert got == {at(0): (1.0, 2.0, None), at(0.25): (None, None, None)}
