"""Every feature column compared with the same definition written in pandas, area by area."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kilowave.operators import scaling
from kilowave.plans import features as feat
from kilowave.plans import jobs, panel_jobs
from kilowave.sources import tables


def percent(part: pd.Series, whole) -> pd.Series:
    return (100 * part / whole).replace([np.inf, -np.inf], np.nan)


def features_of(rows: pd.DataFrame, zone: str, capacity: dict, holidays: set) -> pd.DataFrame:
    """All features of one area's clean rows, which are in time order."""
    f = rows.reset_index(drop=True).copy()
    local = f["ts"].dt.tz_localize("UTC").dt.tz_convert(zone)
    hour, price, load = local.dt.hour, f["price"], f["load_forecast"]
    year_days = np.where(local.dt.is_leap_year, 366, 365)
    for part, value, period in (("hour", hour, 24), ("day_of_week", local.dt.dayofweek, 7), ("month", local.dt.month, 12),
                                ("day_of_year", local.dt.dayofyear, year_days), ("quarter", local.dt.quarter, 4)):
        f[f"{part}_sin"], f[f"{part}_cos"] = np.sin(2 * np.pi * value / period), np.cos(2 * np.pi * value / period)
    f["value_sin"], f["value_cos"] = np.sin(2 * np.pi * load / 24), np.cos(2 * np.pi * load / 24)
    f["is_weekend"] = (local.dt.dayofweek >= 5).astype(int)
    for name, hours in (("is_holiday", 0), ("is_pre_holiday", 24), ("is_post_holiday", -24)):
        f[name] = [int(t.date() in holidays) for t in local + pd.Timedelta(hours=hours)]

    f["total_wind"] = f["wind_onshore"].fillna(0) + f["wind_offshore"].fillna(0)
    f["total_renewable"] = f["total_wind"] + f["solar"].fillna(0)
    f["residual_load"] = load - f["total_renewable"]
    f["residual_load_pct"] = percent(f["residual_load"], load)
    f["renewable_penetration"] = percent(f["total_renewable"], load)
    for source in ("wind_onshore", "wind_offshore", "solar"):
        f[f"{source}_ratio"] = percent(f[source], load)
        f[f"{source}_capacity_factor"] = percent(f[source], capacity[source])
    f["residual_load_x_hour"], f["solar_x_hour"], f["wind_x_hour"] = f["residual_load"] * hour, f["solar"] * hour, f["total_wind"] * hour
    f["high_renewable_penetration"] = (f["renewable_penetration"] > 50).astype(int)
    f["very_high_renewable_penetration"] = (f["renewable_penetration"] > 75).astype(int)

    for k in (1, 24, 168):
        f[f"price_diff_{k}"] = price - price.shift(k)
    error = load - f["actual_load"]
    f["load_forecast_error"] = error
    for n in (24, 168):
        last = price.rolling(n, min_periods=1)
        width = last.max() - last.min()
        f[f"price_spread_{n}h"], f[f"price_range_{n}h"] = price - last.mean(), width
        f[f"price_position_{n}h"] = (price - last.min()) / (width + 1e-6)
        f[f"price_cv_{n}h"] = last.std() / (last.mean() + 1e-6)
        f[f"load_mae_{n}h"], f[f"load_bias_{n}h"] = error.abs().rolling(n, min_periods=1).mean(), error.rolling(n, min_periods=1).mean()
        f[f"price_diff_{n}h"] = price - price.shift(n)
        f[f"load_forecast_lag_{n}"] = load.shift(n).fillna(0)
        f[f"residual_load_lag_{n}"] = f["residual_load"].shift(n).fillna(0)
    for k in (24, 48, 168):
        f[f"residual_load_lag_{k}h"] = f["residual_load"].shift(k)
        for name in ("mean", "std", "min", "max"):
            f[f"price_rolling_{k}_{name}"] = getattr(price.rolling(k, min_periods=1), name)().fillna(0)
    f["renewable_penetration_lag_24h"] = f["renewable_penetration"].shift(24)
    for k in (0, 1, 2, 23, 24, 47, 48, 167, 168):
        f[f"price_lag_{k}"] = price.shift(k).fillna(0)
    f["load_forecast_future"], f["label"] = load.shift(-24), price.shift(-24)
    return f


def in_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["area", "ts"]).reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    """A folder of tables and the expected features of its clean panel."""
    folder = f"{data_root}/{request.param}"
    clean = in_pandas(jobs.clean_panel(spark, folder))
    assert len(clean)
    areas = jobs.areas(spark, folder).toPandas().drop_duplicates("area").set_index("area")
    days = tables.read_table(spark, folder, "holidays").where("kind = 'national'").toPandas()
    parts = []
    for area, rows in clean.groupby("area"):
        a = areas.loc[area]
        capacity = {"wind_onshore": a["onshore_capacity_mw"], "wind_offshore": a["offshore_capacity_mw"], "solar": a["solar_capacity_mw"]}
        parts.append(features_of(rows, a["tz"], {k: np.nan if pd.isna(v) else float(v) for k, v in capacity.items()},
                                 set(days.loc[days["country"] == a["country"], "holiday_date"])))
    return folder, pd.concat(parts, ignore_index=True)


def assert_values(got: pd.DataFrame, expected: pd.DataFrame, columns) -> None:
    assert got[["area", "ts"]].values.tolist() == expected[["area", "ts"]].values.tolist()
    for c in columns:
        np.testing.assert_allclose(got[c].astype(float), expected[c].astype(float), rtol=1e-6, atol=1e-6, err_msg=c)


@pytest.mark.parametrize("job", [
    panel_jobs.calendar_cyclical, panel_jobs.cyclical_encode, panel_jobs.renewable_totals, panel_jobs.residual_load,
    panel_jobs.renewable_ratios, panel_jobs.hour_interactions, panel_jobs.penetration_flags, panel_jobs.capacity_factor,
    panel_jobs.difference_features, panel_jobs.price_spread, panel_jobs.load_forecast_error, panel_jobs.trend_features,
    panel_jobs.feature_table, panel_jobs.feature_union,
], ids=lambda job: job.__name__)
def test_feature_job_gives_the_defined_values(spark, case, job):
    folder, expected = case
    got = in_pandas(job(spark, folder))
    columns = [c for c in got.columns if c not in ("area", "ts", "split")]
    assert columns
    assert_values(got, expected, columns)


def test_training_table_drops_only_rows_without_a_label(spark, case):
    folder, expected = case
    names = feat.DEFAULT_SPEC.feature_names()
    got = in_pandas(panel_jobs.training_table(spark, folder))
    assert len(names) == 60 and [c for c in got.columns if c not in ("area", "ts", "split")] == [*names, "label"]
    assert_values(got, expected[expected["label"].notna()].reset_index(drop=True), [*names, "label"])


def test_imputation_carries_lags_forward_and_zeroes_the_rest(spark, case):
    folder, expected = case
    names = feat.DEFAULT_SPEC.feature_names()
    rows = expected[expected["label"].notna()].reset_index(drop=True)
    lagged = [c for c in names if "lag" in c]
    rows[lagged] = rows.groupby("area")[lagged].ffill()
    rows[names] = rows[names].fillna(0)
    assert_values(in_pandas(panel_jobs.impute_features(spark, folder)), rows, [*names, "label"])
    exogenous = in_pandas(panel_jobs.select_exogenous(spark, folder))
    assert_values(exogenous, rows, exogenous.columns[2:])


def test_null_profile_counts_missing_and_zero_values(spark, case):
    folder, expected = case
    rows = expected[expected["label"].notna()]
    got = panel_jobs.null_profile(spark, folder).toPandas().set_index("column")
    assert sorted(got.index) == sorted([*feat.DEFAULT_SPEC.feature_names(), "label"])
    for name, row in got.iterrows():
        missing = int(rows[name].isna().sum())
        assert (row["rows"], row["n_null"], row["n_zero"]) == (len(rows), missing, int((rows[name] == 0).sum())), name
        assert row["pct_null"] == pytest.approx(100 * missing / len(rows))


def test_basic_features_are_scaled_with_train_medians(spark, case):
    folder, expected = case
    middle = expected["ts"].median()
    clean = jobs.clean_panel(spark, folder).withColumn("split", F.when(F.col("ts") <= F.lit(middle), "train").otherwise("test"))
    rows, names = feat.basic_feature_set(clean, jobs.areas(spark, folder), jobs.holidays(spark, folder))
    got = in_pandas(scaling.transform(rows, scaling.fit_scaler(rows, names, "robust"), names))
    scaled, known = expected[["area", "ts"]].copy(), []
    for area, own in expected.groupby("area"):
        train = own.loc[own["ts"] <= middle, names].astype(float)
        if len(train):
            known.append(area)
            spread = (train.quantile(0.75) - train.quantile(0.25)).replace(0, 1)
            scaled.loc[own.index, names] = (own[names] - train.median()) / spread
    assert known
    assert_values(got[got["area"].isin(known)], scaled[scaled["area"].isin(known)], names)
    assert panel_jobs.basic_feature_set(spark, folder).count() == len(expected)


def test_rolling_outliers_lie_far_from_the_last_day(spark, case):
    folder, _ = case
    panel = in_pandas(jobs.build_hourly_panel(spark, folder))
    got = in_pandas(panel_jobs.outliers_rolling(spark, folder))
    last = panel.groupby("area")["price"].rolling(24, min_periods=1)
    mean, std = last.mean().to_numpy(), last.std().to_numpy()
    expected = np.abs(panel["price"] - mean) / (std + 1e-6) > 3
    assert got["is_outlier"].tolist() == expected.tolist() and expected.any()
