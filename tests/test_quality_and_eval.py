"""Quality checks, metrics, scalers, folds and reports on hand-computed inputs."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from builders import T0, hourly
from kilowave.operators import quality, scaling, splits


def _obs(spark, seconds):
    return spark.createDataFrame([("A", "s", T0 + timedelta(seconds=s), 1.0) for s in seconds],
                                 "area string, series string, ts timestamp, value double")


def test_infer_frequency_smallest_mode(spark):
    steps = quality.infer_frequency(_obs(spark, [0, 3600, 4500, 8100, 9000])).collect()
    assert steps[0]["step_s"] == 900
    single = quality.infer_frequency(_obs(spark, [0])).collect()
    assert single[0]["step_s"] == 3600


def test_coverage_missing_instants_and_ranges(spark):
    obs = _obs(spark, [h * 3600 for h in (0, 1, 2, 5, 6)])
    steps = spark.createDataFrame([("A", "s", 3600)], "area string, series string, step_s long")
    start, end = F.lit(T0), F.lit(T0 + timedelta(hours=8))
    cov = quality.coverage(obs, steps, start, end).first()
    assert (cov["expected"], cov["stored"], cov["coverage"]) == (8, 5, 0.625)
    missing = quality.missing_timestamps(obs, steps, start, end)
    assert sorted(r["ts"].hour for r in missing.collect()) == [3, 4, 7]
    ranges = quality.missing_ranges(missing).orderBy("gap_start").collect()
    assert [(r["gap_start"].hour, r["gap_end"].hour, r["n_missing"]) for r in ranges] == [(3, 5, 2), (7, 8, 1)]


def test_first_missing_hours_and_lag_alignment(spark):
    rows = [("A", T0 + timedelta(hours=h)) for h in list(range(0, 3)) + list(range(10, 20))]
    df = spark.createDataFrame(rows, "area string, ts timestamp")
    first = quality.first_missing_hours(df, 5).first()["first_missing"]
    assert [t.hour for t in first] == [3, 4, 5, 6, 7]
    lag = quality.lag_alignment(df, 2).first()
    assert (lag["checked"], lag["misaligned"]) == (11, 2)


def test_scalers_fit_on_train_only(spark):
    rows = [("A", T0 + timedelta(hours=i), "train", float(v)) for i, v in enumerate([1, 2, 3, 4])]
    rows += [("A", T0 + timedelta(hours=10), "test", 1000.0), ("A", T0 + timedelta(hours=11), "test", None)]
    df = spark.createDataFrame(rows, "area string, ts timestamp, split string, x double")
    std = scaling.fit_scaler(df, ["x"], "standard").first()
    rob = scaling.fit_scaler(df, ["x"], "robust").first()
    assert std["center"] == pytest.approx(2.5) and std["scale"] == pytest.approx(1.118034, rel=1e-6)
    assert rob["center"] == pytest.approx(2.5) and rob["scale"] == pytest.approx(1.5)
    out = scaling.transform(df, scaling.fit_scaler(df, ["x"], "robust"), ["x"]).orderBy("ts").collect()
    assert out[-2]["x"] == pytest.approx((1000 - 2.5) / 1.5) and out[-1]["x"] is None


def test_fold_boundaries(spark):
    df = spark.createDataFrame([("A", T0 + timedelta(hours=i)) for i in range(1000)], "area string, ts timestamp")
    idx = {r["ts"]: i for i, r in enumerate(df.orderBy("ts").collect())}

    def starts(folds):
        tests = folds.where("role = 'test'").groupBy("fold").agg(F.min("ts").alias("s"), F.count("*").alias("n"))
        return sorted((r["fold"], idx[r["s"]], r["n"]) for r in tests.collect())

    assert starts(splits.cv_folds_fixed(df, 5, 168)) == [(1, 166, 168), (2, 332, 168), (3, 498, 168),
                                                        (4, 664, 168), (5, 830, 168)]
    assert starts(splits.cv_folds_equal(df, 5)) == [(1, 170, 166), (2, 336, 166), (3, 502, 166),
                                                   (4, 668, 166), (5, 834, 166)]
    f1 = splits.cv_folds_equal(df, 5).where("fold = 1")
    assert f1.where("role = 'train'").agg(F.max("ts")).first()[0] < f1.where("role = 'test'").agg(F.min("ts")).first()[0]


def test_time_split_local_midnight(spark):
    rows = [("A", T0 + timedelta(hours=i), "UTC") for i in range(0, 24 * 40)]
    df = spark.createDataFrame(rows, "area string, ts timestamp, tz string")
    out = splits.time_split(df, "tz", "2024-01-10", "2024-01-20")
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 9 * 24 + 1, "val": 10 * 24, "test": 40 * 24 - 9 * 24 - 1 - 10 * 24}


def test_outliers(spark):
    vals = [10.0] * 20 + [11.0] * 20 + [500.0, None]
    df = hourly(spark, {"price": vals})
    iqr = {r["value"]: r["is_outlier"] for r in quality.outliers_iqr(df).collect()}
    assert iqr[500.0] is True and iqr[10.0] is False and iqr[None] is False
    z = {r["value"]: r["is_outlier"] for r in quality.outliers_zscore(df).collect()}
    assert z[500.0] is True and z[None] is False


def test_quartiles_of_a_key_are_exact_and_read_its_rows_once(spark):
    values = [(key, float(i * i % 17), None if i % 3 else float("nan") if i == 6 else i / 7, None) for key in ("A", None) for i in range(23)]
    rows = spark.createDataFrame(values, "area string, x double, gaps double, none double")
    fitted = scaling.fit_scaler(rows, ["x", "gaps", "none"], "robust")
    got = {(r["area"], r["feature"]): (r["center"], r["scale"]) for r in fitted.collect()}
    q = {c: F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in ("x", "gaps")}
    want = rows.where("area = 'A'").agg(*q.values()).first()
    for area in ("A", None):
        assert got[area, "none"] == (None, None)
        assert all(got[area, c] == (want[c][1], want[c][2] - want[c][0]) for c in q)
    assert "Generate" not in fitted._jdf.queryExecution().optimizedPlan().toString()  # no row for each value
