"""Feature pipelines: the feature table and the supervised training table.

``feature_table`` appends every default feature group to the clean panel in
two projections: one of row-local expressions (calendar, market ratios,
holiday flags) and one of window expressions over the per-area time order
(lags, rolling statistics, trends, the future covariate).  All window
expressions share one partitioning and ordering, so Spark plans a single
shuffle and sort for the whole table.

Feature order is part of a model's contract; ``FeatureSpec.feature_names``
gives it, and the training job writes it as a manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowave import SERIES
from kilowave.functions import market, timefns
from kilowave.functions.values import finite
from kilowave.operators import windows

RAW_INPUTS = ("load_forecast", "actual_load", "wind_onshore", "wind_offshore", "solar")
CALENDAR = ("hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos", "is_weekend")
MARKET = ("total_renewable", "total_wind", "residual_load", "residual_load_pct", "renewable_penetration",
          "wind_onshore_ratio", "wind_offshore_ratio", "solar_ratio", "residual_load_x_hour", "solar_x_hour",
          "wind_x_hour")
HOLIDAY = ("is_holiday", "is_pre_holiday", "is_post_holiday")
TREND = ("price_diff_24h", "price_diff_168h", "residual_load_lag_24h", "residual_load_lag_48h",
         "residual_load_lag_168h")
PENETRATION = ("high_renewable_penetration", "very_high_renewable_penetration")


@dataclass(frozen=True)
class FeatureSpec:
    """Lag and window choices of a feature set; the groups and their order are fixed."""

    price_lags: tuple[int, ...] = (0, 1, 2, 23, 24, 47, 48, 167, 168)
    rolling_windows: tuple[int, ...] = (24, 48, 168)
    load_lags: tuple[int, ...] = (24, 168)
    horizon: int = 24
    lag_fill: float = 0.0

    def feature_names(self) -> list[str]:
        names = list(RAW_INPUTS) + list(CALENDAR) + list(MARKET) + ["load_forecast_future"]
        names += [f"price_lag_{k}" for k in self.price_lags]
        names += [f"price_rolling_{n}_{fn}" for n in self.rolling_windows for fn in windows.ROLLING_FUNCTIONS]
        names += [f"load_forecast_lag_{k}" for k in self.load_lags]
        names += [f"residual_load_lag_{k}" for k in self.load_lags]
        names += list(HOLIDAY) + list(TREND) + list(PENETRATION) + ["renewable_penetration_lag_24h"]
        return names


DEFAULT_SPEC = FeatureSpec()
WIDE_SPEC = FeatureSpec(price_lags=(0, 1, 2, 3, 6, 12, 24, 48, 144, 168), rolling_windows=(6, 12, 24, 168),
                        load_lags=(1, 24, 168))


def national_calendar(holidays: DataFrame) -> DataFrame:
    """One row per country with the set of its national holiday dates (repeats collapse)."""
    return holidays.where(F.col("kind") == "national").groupBy("country").agg(
        F.collect_set("holiday_date").alias("holiday_dates"))


def with_area_attributes(df: DataFrame, areas: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Attach the area's zone, country, capacities and (optionally) national holiday dates.

    Both tables are small dimensions; they are broadcast after a size check.
    """
    attrs = areas.select("area", "tz", "country", "onshore_capacity_mw", "offshore_capacity_mw", "solar_capacity_mw")
    out = df.join(attrs, "area", "left")
    if holidays is not None:
        out = out.join(national_calendar(holidays), "country", "left")
    return out


def holiday_flags(ts: Column, tz: Column, dates: Column) -> dict[str, Column]:
    """0/1 flags: local date of ts, ts + 24 h and ts - 24 h is a holiday; no calendar gives 0."""
    def on(t):
        d = F.to_date(F.from_utc_timestamp(t, tz))
        return F.when(F.coalesce(F.array_contains(dates, d), F.lit(False)), 1).otherwise(0)

    day = F.expr("INTERVAL 24 HOURS")
    return {"is_holiday": on(ts), "is_pre_holiday": on(ts + day), "is_post_holiday": on(ts - day)}


def row_features(df: DataFrame) -> dict[str, Column]:
    """Row-local features: calendar, market structure, holiday and penetration flags."""
    cols = df.columns
    cal = timefns.calendar_cyclical("ts", "tz", parts=("hour", "day_of_week", "month"))
    parts = timefns.calendar_parts("ts", "tz")
    out: dict[str, Column] = dict(cal)
    out["is_weekend"] = parts["is_weekend"]
    out.update(market.renewable_totals(cols))
    out.update(market.residual_load(cols))
    out.update(market.renewable_ratios(cols))
    out.update(market.hour_interactions(cols, parts["hour"]))
    if "holiday_dates" in cols:
        out.update(holiday_flags(F.col("ts"), F.col("tz"), F.col("holiday_dates")))
    pen = out.get("renewable_penetration", F.lit(None).cast("double"))
    out.update(market.penetration_flags(pen))
    return out


def window_features(cols: list[str], spec: FeatureSpec) -> dict[str, Column]:
    """Lags, rolling statistics, trend lags and the future covariate over per-area time order."""
    w = windows.series_window()
    out: dict[str, Column] = {}
    out.update(windows.future_covariates(cols, ("load_forecast",), spec.horizon, w))
    out.update(windows.lag_features(cols, ["price"], spec.price_lags, spec.lag_fill, w))
    out.update(windows.rolling_stats(cols, ["price"], spec.rolling_windows, min_periods=1, fill=spec.lag_fill, w=w))
    out.update(windows.lag_features(cols, ["load_forecast"], spec.load_lags, spec.lag_fill, w))
    out.update(windows.lag_features(cols, ["residual_load"], spec.load_lags, spec.lag_fill, w))
    price = F.col("price")
    out["price_diff_24h"] = price - windows.lag_of(price, 24, w)
    out["price_diff_168h"] = price - windows.lag_of(price, 168, w)
    for k in (24, 48, 168):
        out[f"residual_load_lag_{k}h"] = windows.lag_of(F.col("residual_load"), k, w)
    out["renewable_penetration_lag_24h"] = windows.lag_of(F.col("renewable_penetration"), 24, w)
    return out


def feature_table(clean: DataFrame, areas: DataFrame, holidays: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                  keep: tuple[str, ...] = ("split",)) -> DataFrame:
    """The clean panel plus every feature of ``spec``, one row per input row.

    Output: ``area, ts, [split], price, <features in spec order>``.
    """
    base = with_area_attributes(clean, areas, holidays)
    rows = row_features(base)
    stage1 = base.select(*base.columns, *[c.alias(n) for n, c in rows.items()])
    wins = window_features(stage1.columns, spec)
    stage2 = stage1.select(*stage1.columns, *[c.alias(n) for n, c in wins.items()])
    kept = [k for k in keep if k in clean.columns]
    return stage2.select("area", "ts", *kept, "price", *[finite(F.col(n).cast("double")).alias(n) if n not in
                         ("is_weekend",) + HOLIDAY + PENETRATION else F.col(n).cast("int").alias(n)
                         for n in spec.feature_names()])


def training_table(features: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Supervised rows: ``label`` = price ``horizon`` rows later; rows without a label and price dropped.

    Warm-up rows stay, with lags filled by ``spec.lag_fill``, so an area with
    N rows gives N - horizon rows.
    """
    labelled = windows.horizon_label(features, "price", spec.horizon)
    return labelled.withColumn("label", finite("label"))


def basic_feature_set(clean: DataFrame, areas: DataFrame, holidays: DataFrame) -> tuple[DataFrame, list[str]]:
    """Calendar, holiday, market and load-error features without raw inputs or lags (to be scaled)."""
    base = with_area_attributes(clean, areas, holidays)
    rows = row_features(base)
    names = list(CALENDAR) + list(HOLIDAY) + list(MARKET)
    stage1 = base.select(*base.columns, *[rows[n].alias(n) for n in names])
    err = windows.load_forecast_error(stage1.columns)
    out = stage1.select("area", "ts", "split", *[F.col(n).cast("double") for n in names],
                        *[c.cast("double").alias(n) for n, c in err.items()])
    return out, names + list(err)


def feature_union(df: DataFrame, builders) -> DataFrame:
    """Apply several feature builders to one input and place their outputs side by side.

    A builder is any function from a DataFrame to ``{name: Column}`` (or a
    list of named Columns), including expressions over a user's pandas UDF.
    All outputs land in one projection, so there is no join.
    """
    cols: list[Column] = []
    seen: set[str] = set()
    for b in builders:
        got = b(df)
        items = list(got.items()) if isinstance(got, dict) else [(None, c) for c in got]
        for i, (name, c) in enumerate(items):
            label = name if name is not None else f"{getattr(b, '__name__', 'feature')}_{i}"
            if label in seen:
                raise ValueError(f"duplicate feature name {label!r}")
            seen.add(label)
            cols.append(c.alias(label))
    return df.select(*df.columns, *cols)


__all__ = ["FeatureSpec", "DEFAULT_SPEC", "WIDE_SPEC", "feature_table", "training_table", "SERIES"]
