"""Planned loads, live forecasts and reports on the baselines, compared with plain pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import hourly
from kilowave import SERIES
from kilowave.plans import eval_jobs, jobs, model_jobs, panel_jobs, sql, store_jobs
from kilowave.sources import tables
from oracle import duck

AS_OF = pd.Timestamp("2024-12-29 12:00")
DAY = pd.Timedelta(hours=24)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def observations(folder: str, batches: str) -> pd.DataFrame:
    obs = duck(folder, sql.OBSERVATIONS_SQL, batches)
    if obs["ts"].dt.tz is not None:
        obs["ts"] = obs["ts"].dt.tz_convert(None)
    return obs


def areas_of(spark, folder: str) -> pd.DataFrame:
    return jobs.areas(spark, folder).toPandas().drop_duplicates("area")


def filled_panel(spark, folder: str) -> pd.DataFrame:
    p = jobs.build_hourly_panel(spark, folder).toPandas().sort_values(["area", "ts"]).reset_index(drop=True)
    p[list(SERIES)] = p.groupby("area")[list(SERIES)].ffill(limit=24)
    return p


def test_months_that_are_not_complete_are_loaded(spark, folder):
    got = store_jobs.backfill_months(spark, folder).toPandas()
    stored = observations(folder, "job = 'backfill'")
    zones = areas_of(spark, folder).set_index("area")["tz"]
    assert len(got) == len(zones) * len(SERIES) * 36
    instants = {k: set(v) for k, v in stored.groupby(["area", "series"])["ts"]}
    for row in got.itertuples():
        start = pd.Timestamp(f"{row.month}-01")
        edges = [t.tz_localize(zones[row.area]).tz_convert("UTC").tz_localize(None) for t in (start, start + pd.offsets.MonthBegin())]
        grid = set(pd.date_range(*edges, freq="h", inclusive="left"))
        inside = {t for t in instants.get((row.area, row.series), ()) if edges[0] <= t < edges[1]}
        complete = len(inside) == len(grid) and grid <= inside
        assert (row.expected, row.stored, row.action) == (len(grid), len(inside), "skip" if complete else "load"), row
        assert row.coverage == pytest.approx(len(inside) / len(grid))
    assert got["stored"].any() or stored.empty


def test_increment_starts_at_the_last_stored_instant(spark, folder):
    got = store_jobs.incremental_load(spark, folder).toPandas()
    before = observations(folder, "fetched_at < TIMESTAMP '2024-12-01'").groupby(["area", "series"])["ts"].max()
    later = {k: set(v) for k, v in observations(folder, "fetched_at >= TIMESTAMP '2024-12-01'").groupby(["area", "series"])["ts"]}
    end = pd.Timestamp("2024-12-04")
    assert len(got) == len(areas_of(spark, folder)) * len(SERIES)
    for row in got.itertuples():
        start = before.get((row.area, row.series), pd.Timestamp("2024-01-01"))
        skipped = end - start < pd.Timedelta(hours=1)
        loaded = 0 if skipped else sum(start <= t < end for t in later.get((row.area, row.series), ()))
        assert (row.window_start, row.window_end, row.skipped, row.loaded) == (start, end, skipped, loaded), row
    assert got["loaded"].sum() > 0


def test_live_forecast_repeats_the_price_of_its_origin(spark, folder):
    panel = filled_panel(spark, folder)
    window = panel[panel["ts"].between(AS_OF - 14 * DAY, AS_OF + DAY)].reset_index(drop=True)
    got = model_jobs.live_window(spark, folder).toPandas().sort_values(["area", "ts"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[["area", "ts", *SERIES]], window[["area", "ts", *SERIES]], check_dtype=False)

    origins = window[(window["ts"] > AS_OF - DAY) & (window["ts"] <= AS_OF)]
    expected = {(a, t + DAY): p for a, t, p in origins[["area", "ts", "price"]].itertuples(index=False)}
    forecast = model_jobs.live_forecast(spark, folder).toPandas()
    assert set(zip(forecast["area"], forecast["target_ts"])) == set(expected) and expected
    np.testing.assert_allclose(forecast["price_forecast"], [expected[k] for k in zip(forecast["area"], forecast["target_ts"])])

    known = origins.dropna(subset=["price"]).groupby("area")["price"].agg(["count", "mean", "min", "max"])
    summary = model_jobs.forecast_summary(spark, folder).toPandas().set_index("area").sort_index()
    np.testing.assert_allclose(summary[["n", "mean", "min", "max"]], known)

    timeline = model_jobs.forecast_timeline(spark, folder).toPandas()
    raw = jobs.build_hourly_panel(spark, folder).toPandas().dropna(subset=["price"])
    actual = raw[raw["ts"].between(AS_OF - 2 * DAY, AS_OF)]
    told = timeline[timeline["kind"] == "actual"]
    assert sorted(zip(told["area"], told["ts"], told["value"])) == sorted(zip(actual["area"], actual["ts"], actual["price"]))
    assert (timeline["kind"] == "forecast").sum() == len(expected)


def test_no_price_gives_no_forecast(spark, sf_small):
    area = areas_of(spark, sf_small)["area"].min()
    values = {c: [5.0, None, 7.0] if c == "price" else [1.0] * 3 for c in SERIES}
    got = model_jobs.live_forecast_of(spark, sf_small, hourly(spark, values, area), F.lit("2024-01-01 12:00:00").cast("timestamp"))
    assert [r["price_forecast"] for r in got.orderBy("target_ts").collect()] == [5.0, None, 7.0]


def test_every_clean_row_has_a_forecast(spark, folder):
    clean = jobs.clean_panel(spark, folder).toPandas()
    got = model_jobs.predict_future(spark, folder).toPandas()
    assert (got["target_ts"] - got["origin_ts"] == DAY).all()
    assert sorted(zip(got["area"], got["origin_ts"], got["price_forecast"])) == sorted(zip(clean["area"], clean["ts"], clean["price"]))


def scores(rows: pd.DataFrame) -> pd.Series:
    e = rows["label"] - rows["prediction"]
    variance = rows["label"].var(ddof=0)
    return pd.Series({"mae": e.abs().mean(), "rmse": np.sqrt((e**2).mean()), "r2": 1 - (e**2).mean() / variance if variance else np.nan})


def test_baselines_are_compared_on_pooled_rows_and_by_area(spark, folder):
    residuals = eval_jobs.residual_table(spark, folder).toPandas()
    pooled = pd.DataFrame({k: scores(v) for k, v in residuals.groupby(["split", "model"])}).T
    got = eval_jobs.model_comparison(spark, folder).toPandas().set_index(["split", "model"])
    assert set(got.index) == set(pooled.index)
    for (split, model), row in got.iterrows():
        own, rivals = pooled.loc[(split, model)], pooled.loc[split]
        np.testing.assert_allclose([row["mae"], row["rmse"], row["r2"]], own, atol=0.00501)
        assert row["best_mae"] == np.isclose(own["mae"], rivals["mae"].min(), rtol=1e-12)
        assert row["best_r2"] == np.isclose(own["r2"], rivals["r2"].max(), rtol=1e-12)

    by_area = {k: scores(v) for k, v in residuals.groupby(["area", "split", "model"])}
    gains = eval_jobs.baseline_improvement(spark, folder).toPandas()
    assert len(gains) == 2 * len(by_area)
    for r in gains.itertuples():
        own, base = by_area[r.area, r.split, r.model], by_area[r.area, r.split, r.baseline]
        for gain, metric in ((r.mae_gain_pct, "mae"), (r.rmse_gain_pct, "rmse")):
            assert np.isclose(gain, 100 * (base[metric] - own[metric]) / base[metric], atol=1e-6) if base[metric] else pd.isna(gain)


def test_slice_holds_the_first_week_of_test_rows(spark, folder):
    residuals = eval_jobs.residual_table(spark, folder).where("split = 'test'").toPandas()
    wide = residuals.pivot(index=["area", "ts", "label"], columns="model", values="prediction").reset_index().sort_values(["area", "ts"])
    for start, hours in ((0, 168), (5, 10)):
        expected = wide[wide.groupby("area").cumcount().between(start, start + hours - 1)]
        got = eval_jobs.prediction_slice(spark, folder, start, hours).toPandas().sort_values(["area", "ts"])
        columns = ["area", "ts", "label", "persistence_24h", "persistence_168h"]
        assert got[columns].values.tolist() == expected[columns].values.tolist() and len(got)


def test_diagnosis_names_why_last_week_misleads(spark, folder):
    rows = panel_jobs.training_table_wide(spark, folder).where("split = 'test'").select("area", "label", "price_lag_144").dropna().toPandas()
    got = eval_jobs.persistence_diagnosis(spark, folder, r2_band=5.0).toPandas().set_index("area")
    assert set(got.index) == set(rows["area"]) and len(got)
    for area, own in rows.groupby("area"):
        r, diff = got.loc[area], own["label"].mean() - own["price_lag_144"].mean()
        corr, r2 = own["label"].corr(own["price_lag_144"]), scores(own.rename(columns={"price_lag_144": "prediction"}))["r2"]
        np.testing.assert_allclose([r["diff"], r["corr"], r["r2"]], [diff, corr, r2], atol=1e-6)
        reason = None if abs(r2 + 0.09) > 5 else "bias" if abs(diff) > 10 else "low_correlation" if corr < 0.3 else "other"
        assert r["reason"] == reason


def test_importance_is_the_share_of_variance_between_value_groups(spark, folder):
    trials = eval_jobs.scored_trials(tables.read_table(spark, folder, "tuning_trials")).toPandas()
    raw = {}
    for study, own in trials.groupby("study"):
        long = pd.DataFrame([(p["name"], p["value"], t, y) for t, y, ps in own[["trial", "rmse", "params"]].itertuples(index=False) for p in ps],
                            columns=["param", "value", "trial", "rmse"])
        for param, rows in long.groupby("param"):
            y = rows.sort_values(["value", "trial"])["rmse"].to_numpy()
            total = ((y - y.mean()) ** 2).sum()
            between = sum(len(g) * (g.mean() - y.mean()) ** 2 for g in np.array_split(y, 4) if len(g))
            raw[study, param] = between / total if total > 0 else 0.0
    got = eval_jobs.param_importance(spark, folder).toPandas()
    assert set(zip(got["study"], got["param"])) == set(raw) and raw
    for r in got.itertuples():
        whole = sum(v for (study, _), v in raw.items() if study == r.study)
        assert r.importance == pytest.approx(raw[r.study, r.param] / whole if whole else 0.0, abs=1e-9)
