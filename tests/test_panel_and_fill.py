"""Hourly resampling, the panel grid, gap filling and row-window features."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from builders import T0, hourly
from kilowave import workspace
from kilowave.operators import fill, panel, windows


def _obs(spark, rows, series="load_forecast", area="A"):
    return spark.createDataFrame([(area, series, T0 + timedelta(minutes=m), v) for m, v in rows],
                                 "area string, series string, ts timestamp, value double")


def test_resample_mean_sum_first_last(spark):
    obs = _obs(spark, [(0, 1.0), (30, 3.0), (135, 5.0)])
    got = {}
    for agg in ("mean", "sum", "first", "last"):
        got[agg] = [r["value"] for r in panel.resample(obs, "load_forecast", agg).orderBy("ts").collect()]
    assert got == {"mean": [2.0, None, 5.0], "sum": [4.0, 0.0, 5.0], "first": [1.0, None, 5.0],
                   "last": [3.0, None, 5.0]}


def test_panel_rows_are_the_union_of_series_spans(spark):
    rows = [("A", "price", T0, 1.0), ("A", "price", T0 + timedelta(hours=1), 2.0),
            ("A", "solar", T0 + timedelta(hours=4), 5.0), ("A", "solar", T0 + timedelta(hours=5), None),
            ("B", "price", T0, 7.0)]
    obs = spark.createDataFrame(rows, "area string, series string, ts timestamp, value double")
    p = panel.build_panel(obs).orderBy("area", "ts").collect()
    assert [(r["area"], r["ts"].hour, r["price"], r["solar"]) for r in p] == [
        ("A", 0, 1.0, None), ("A", 1, 2.0, None), ("A", 4, None, 5.0), ("A", 5, None, None), ("B", 0, 7.0, None)]


def test_long_grid_is_dense(spark):
    spans = spark.createDataFrame([("A", T0, T0 + timedelta(hours=5000))], "area string, lo timestamp, hi timestamp")
    g = panel.hour_grid(spans, ["area"])
    assert g.count() == 5001
    assert g.agg(F.count_distinct("ts")).first()[0] == 5001


SERIES_X = [None, 1, None, None, None, 9, None, None, None]


def test_forward_fill_limit(spark):
    df = hourly(spark, {"x": SERIES_X})
    got = [r["x"] for r in fill.forward_fill(df, ["x"], 2).orderBy("ts").collect()]
    assert got == [None, 1, 1, 1, None, 9, 9, 9, None]
    unlimited = [r["x"] for r in fill.forward_fill(df, ["x"], None).orderBy("ts").collect()]
    assert unlimited == [None, 1, 1, 1, 1, 9, 9, 9, 9]


def test_interpolate_linear_limit(spark):
    df = hourly(spark, {"x": SERIES_X})
    got = [r["x"] for r in fill.interpolate_linear(df, ["x"], 2).orderBy("ts").collect()]
    assert got == [None, 1, 3, 5, None, 9, 9, 9, None]


def test_drop_and_zero(spark):
    df = hourly(spark, {"a": [1, None, 3, None, 5], "b": [1, 2, 3, 4, 5]})
    assert fill.drop_missing(df, ["a", "b"]).count() == 3
    assert [r["a"] for r in fill.fill_zero(df, ["a", "b"]).orderBy("ts").collect()] == [1, 0, 3, 0, 5]


def _select(df, exprs):
    return df.select("ts", *[c.alias(n) for n, c in exprs.items()]).orderBy("ts").collect()


def test_lag_fill_replaces_every_missing_result(spark):
    df = hourly(spark, {"x": [None, 1, None, None]})
    got = [r["x_lag_1"] for r in _select(df, windows.lag_features(df.columns, ["x"], [1], 0.0))]
    assert got == [0, 0, 1, 0]


def test_rolling_median_min_periods(spark):
    df = hourly(spark, {"x": SERIES_X})
    got = [r["x_rolling_5_median"] for r in
           _select(df, windows.rolling_stats(df.columns, ["x"], [5], functions=("median",), min_periods=1))]
    assert got == [None, 1, 1, 1, 1, 5, 9, 9, 9]


def test_rolling_and_expanding_match_pandas(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    vals = [None if rng.random() < 0.15 else float(v) for v in rng.normal(50, 10, 200)]
    df = hourly(spark, {"x": vals})
    exprs = windows.rolling_stats(df.columns, ["x"], [24], min_periods=3)
    exprs.update(windows.expanding_stats(df.columns, ["x"], ("mean", "std", "min", "max")))
    got = pd.DataFrame([r.asDict() for r in _select(df, exprs)])
    s = pd.Series(vals, dtype=float)
    r = s.rolling(24, min_periods=3)
    e = s.expanding(min_periods=1)
    for name, ref in [("x_rolling_24_mean", r.mean()), ("x_rolling_24_std", r.std()), ("x_rolling_24_min", r.min()),
                      ("x_rolling_24_max", r.max()), ("x_expanding_mean", e.mean()), ("x_expanding_std", e.std()),
                      ("x_expanding_min", e.min()), ("x_expanding_max", e.max())]:
        np.testing.assert_allclose(got[name].astype(float).to_numpy(), ref.to_numpy(), rtol=1e-9, equal_nan=True)


def test_label_and_future_covariate_alignment(spark):
    n = 100
    df = hourly(spark, {"price": list(range(n)), "load_forecast": [10 * i for i in range(n)]})
    lab = windows.horizon_label(df.select("area", "ts", "price", *[
        c.alias(k) for k, c in {**windows.lag_features(df.columns, ["price"], [0], 0.0),
                               **windows.future_covariates(df.columns, ["load_forecast"], 24)}.items()]), "price", 24)
    rows = lab.orderBy("ts").collect()
    assert len(rows) == n - 24
    assert rows[24]["price_lag_0"] == 24 and rows[24]["label"] == 48
    assert rows[0]["label"] == 24 and rows[0]["load_forecast_future"] == 240


def test_series_do_not_mix_across_areas(spark):
    a = hourly(spark, {"price": list(range(30))}, area="A")
    b = hourly(spark, {"price": [1000 + i for i in range(30)]}, area="B", start=datetime(2024, 1, 1))
    both = a.unionByName(b)
    out = both.select("area", "ts", windows.lag_features(both.columns, ["price"], [5], None)["price_lag_5"].alias("l"))
    only_a = a.select("area", "ts", windows.lag_features(a.columns, ["price"], [5], None)["price_lag_5"].alias("l"))
    assert sorted(out.where("area = 'A'").collect()) == sorted(only_a.collect())


def test_each_folder_of_a_partitioned_table_is_written_by_one_task(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select(F.concat(F.lit("A"), F.col("id") % 3).alias("area"), "id")
    table = workspace.materialize(rows, str(tmp_path / "t"), ["area"])
    assert len(table.inputFiles()) == 3
    assert sorted((r["area"], r["id"]) for r in table.collect()) == sorted((f"A{i % 3}", i) for i in range(400))


def test_observations_move_once_for_hourly_means_and_pivot(spark):
    rows = [("A", s, T0 + timedelta(minutes=15 * i), float(i)) for s in ("price", "solar") for i in range(8)]
    obs = spark.createDataFrame(rows, "area string, series string, ts timestamp, value double")
    built = panel.build_panel(obs, parts=5)
    plan = built._jdf.queryExecution().executedPlan().toString()
    # besides the observations: the span of each series, the spans of an area, the hour grid
    assert "REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 4
    assert [(r["price"], r["solar"]) for r in built.orderBy("ts").collect()] == [(1.5, 1.5), (5.5, 5.5)]
