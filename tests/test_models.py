"""Model checks on simulated series with known structure."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kilowave.operators import arimax


def simulate_arimax(n: int, b, phi: float, theta: float, seed: int, seasonal: float = 0.0):
    """y = x'b + u with (1 - phi B)(1 - seasonal B^24)(1 - B) u = (1 + theta B) e."""
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, len(b))).cumsum(axis=0) * 0.1 + rng.normal(size=(n, len(b)))
    e = rng.normal(size=n)
    du = np.zeros(n)
    for t in range(1, n):
        du[t] = phi * du[t - 1] + e[t] + theta * e[t - 1]
        if seasonal and t > 25:
            du[t] += seasonal * (du[t - 24] - phi * du[t - 25])
    u = du.cumsum()
    return X @ np.asarray(b) + u, X


def simulated_rows(spark, areas: dict, names: list[str]):
    """Hourly training rows; ``areas`` maps a name to the result of ``simulate_arimax``."""
    frames = [pd.DataFrame({"area": a, "ts": pd.date_range("2020-01-01", periods=len(y), freq="h"), "split": "train", "label": y}
                           | {c: X[:, i] for i, c in enumerate(names)}) for a, (y, X) in areas.items()]
    return spark.createDataFrame(pd.concat(frames))


def test_fit_recovers_planted_coefficients_from_blocks(spark, monkeypatch):
    monkeypatch.setattr(arimax, "BLOCK_HOURS", 1000)
    b, phi, theta, season = [2.0, -1.5, 0.8], 0.6, 0.3, 0.5
    plain, seasonal = simulate_arimax(6000, b, phi, theta, seed=1), simulate_arimax(20_000, b, phi, theta, seed=2, seasonal=season)
    names = ["x1", "x2", "x3"]
    for data, order in ((plain, arimax.Order()), (seasonal, arimax.Order(1, 1, 1, 1, 0, 0, 24))):
        rows = simulated_rows(spark, {"A": data}, names).withColumn("flat", F.lit(7.0))
        model = arimax.fit(rows, [*names, "flat"], order).first()
        assert model["status"] == "ok" and model["b"][3] == pytest.approx(0)
        np.testing.assert_allclose(np.array(model["b"][:3]) / model["spread"][:3], b, rtol=0.1)
        assert model["ma"][1] == pytest.approx(theta, rel=0.1)
        want = np.convolve([1, -1], [1, -phi])
        if order.P:
            want = np.convolve(want, np.r_[1, np.zeros(23), -season])
        np.testing.assert_allclose(model["ar"], want, atol=0.05)


def test_order_search_prefers_true_order(spark):
    areas = {f"A{seed}": simulate_arimax(3000, [1.0], 0.7, 0.0, seed=10 + seed) for seed in range(5)}
    areas["short"] = simulate_arimax(150, [1.0], 0.7, 0.0, seed=1)
    out = {r["area"]: (r["p"], r["d"], r["q"]) for r in arimax.best_orders(simulated_rows(spark, areas, ["x"]), ["x"]).collect()}
    assert out.pop("short") == (None, 1, None)
    assert sum(found == (1, 1, 0) for found in out.values()) >= 3


def test_saved_models_forecast_like_a_plain_recursion(spark, tmp_path):
    from kilowave.plans.model_jobs import arimax_on

    y, X = simulate_arimax(1200, [3.0], 0.5, 0.2, seed=5)
    rows = simulated_rows(spark, {"A": (y, X)}, ["x"]).withColumn("split", F.when(F.col("ts") < "2020-02-11", "train").otherwise("test"))
    path = str(tmp_path / "models")
    got = arimax_on(rows, ["x"], path=path).orderBy("ts").toPandas()
    again = arimax.forecast(spark.read.parquet(path), rows.where("split = 'test'"), ["x"]).orderBy("ts").toPandas()
    assert got.equals(again)
    m, n = spark.read.parquet(path).first(), len(y) - len(got)
    b = m["b"][0] / m["spread"][0]
    u, w_ahead = y[n - 1] - X[n - 1, 0] * b, 0.0
    phi = m["ar"][2]  # of (1 - phi B)(1 - B)
    before = (y[n - 1] - y[n - 2]) - (X[n - 1, 0] - X[n - 2, 0]) * b
    for i, value in enumerate(got["prediction"]):
        w_ahead = phi * before + m["ma"][1] * m["shocks"][-1] if i == 0 else phi * w_ahead
        u += w_ahead
        assert value == pytest.approx(X[n + i, 0] * b + u, abs=1e-6)


def test_without_a_season_the_seasonal_model_is_the_plain_one():
    assert arimax.Order(1, 1, 1, 0, 0, 0, 0) == arimax.Order(1, 1, 1)
    with pytest.raises(ValueError, match="season"):
        arimax.Order(1, 1, 1, 1, 0, 0, 1)


def test_arimax_per_area_job_forecasts_through_gaps(spark):
    frames = []
    for k, area in enumerate(["A", "B"]):
        y, X = simulate_arimax(900, [3.0, 1.0], 0.5, 0.2, seed=20 + k)
        ts = [datetime(2024, 1, 1) + timedelta(hours=i) for i in range(900)]
        split = ["train"] * 700 + ["test"] * 200
        pdf = pd.DataFrame({"area": area, "ts": ts, "split": split, "label": y, "x1": X[:, 0], "x2": X[:, 1]})
        frames.append(pdf.drop(index=range(720, 760)))
    rows = spark.createDataFrame(pd.concat(frames))
    from kilowave.plans.model_jobs import arimax_on

    out = arimax_on(rows, ["x1", "x2"]).toPandas()
    assert set(out["status"]) == {"ok"}
    assert len(out) == 2 * 160
    assert np.isfinite(out["prediction"]).all()
    short = arimax_on(rows.where("ts > '2024-01-29'"), ["x1", "x2"]).toPandas()
    assert set(short["status"]) == {"short"} and short["prediction"].isna().all()


def test_history_fills_only_what_the_store_lacks(spark):
    from kilowave.plans.jobs import with_history

    row = lambda hour, value: ("A", "price", datetime(2024, 1, 1, hour), value)
    schema = "area string, series string, ts timestamp, value double"
    stored = spark.createDataFrame([row(1, 5.0), row(2, None)], schema)
    older = spark.createDataFrame([row(0, 1.0), row(0, 1.0), row(1, 7.0), row(2, 7.0), row(3, float("inf"))], schema)
    got = {r["ts"].hour: r["value"] for r in with_history(stored, older).collect()}
    assert got == {0: 1.0, 1: 5.0, 2: None, 3: None}
