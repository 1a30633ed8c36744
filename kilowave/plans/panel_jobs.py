"""Jobs over the hourly panel: resampling, gap handling, quality checks and features.

Feature jobs read the clean panel (written once per session), attach each
area's zone and calendar, and return the feature columns beside
``(area, ts)``.  Window features share one per-area time ordering.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowave import SERIES, workspace
from kilowave.functions import market, timefns
from kilowave.operators import fill, panel, quality, scaling, splits, windows
from kilowave.plans import features as feat
from kilowave.plans.jobs import (
    areas,
    clean_panel,
    clean_with_tz,
    feature_rows,
    holidays,
    hourly_panel,
    observations,
    training_rows,
    with_tz,
)

# Quartiles are found on Python workers, which need no installed copy of this package for it.
cloudpickle.register_pickle_by_value(scaling)


def _ts(text: str):
    return F.lit(text).cast("timestamp")


# --------------------------------------------------------------------------------------------
# Resampling and gap handling
# --------------------------------------------------------------------------------------------


def resample_mean_sum(spark: SparkSession, tables_dir: str, series: str = "load_forecast",
                      agg: str = "mean") -> DataFrame:
    """Dense hourly mean (NULL when empty) or sum (0 when empty) of one series per area."""
    if agg not in ("mean", "sum"):
        raise ValueError(f"agg must be 'mean' or 'sum', not {agg!r}")
    return panel.resample(observations(spark, tables_dir), series, agg)


def resample_first_last(spark: SparkSession, tables_dir: str, series: str = "load_forecast",
                        agg: str = "first") -> DataFrame:
    """Dense hourly earliest or latest non-missing value of one series per area."""
    if agg not in ("first", "last"):
        raise ValueError(f"agg must be 'first' or 'last', not {agg!r}")
    return panel.resample(observations(spark, tables_dir), series, agg)


def forward_fill(spark: SparkSession, tables_dir: str, limit: int | None = 24) -> DataFrame:
    return fill.forward_fill(hourly_panel(spark, tables_dir), SERIES, limit)


def interpolate_linear(spark: SparkSession, tables_dir: str, limit: int | None = 24) -> DataFrame:
    return fill.interpolate_linear(hourly_panel(spark, tables_dir), SERIES, limit)


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill.drop_missing(hourly_panel(spark, tables_dir))


def fill_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill.fill_zero(hourly_panel(spark, tables_dir))


def time_split(spark: SparkSession, tables_dir: str, train_end: str = splits.TRAIN_END,
               val_end: str = splits.VAL_END, test_end: str | None = None) -> DataFrame:
    """Panel rows tagged train / val / test by local-time bounds of each area's zone."""
    p = with_tz(spark, tables_dir, hourly_panel(spark, tables_dir))
    return splits.time_split(p, "tz", train_end, val_end, test_end).select("area", "ts", "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.split_summary(clean_panel(spark, tables_dir))


def outliers_iqr(spark: SparkSession, tables_dir: str, column: str = "price", k: float = 3.0) -> DataFrame:
    return quality.outliers_iqr(hourly_panel(spark, tables_dir), column, k)


def outliers_zscore(spark: SparkSession, tables_dir: str, column: str = "price", k: float = 3.0) -> DataFrame:
    return quality.outliers_zscore(hourly_panel(spark, tables_dir), column, k)


def outliers_rolling(spark: SparkSession, tables_dir: str, column: str = "price", k: float = 3.0) -> DataFrame:
    return quality.outliers_rolling(hourly_panel(spark, tables_dir), column, k)


# --------------------------------------------------------------------------------------------
# Store and panel quality
# --------------------------------------------------------------------------------------------


def infer_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.infer_frequency(observations(spark, tables_dir))


def coverage(spark: SparkSession, tables_dir: str, start: str = "2024-01-01 00:00:00",
             end: str = "2025-01-01 00:00:00") -> DataFrame:
    obs = observations(spark, tables_dir)
    return quality.coverage(obs, quality.infer_frequency(obs), _ts(start), _ts(end))


def missing_timestamps(spark: SparkSession, tables_dir: str, start: str = "2024-01-01 00:00:00",
                       end: str = "2025-01-01 00:00:00") -> DataFrame:
    obs = observations(spark, tables_dir)
    return quality.missing_timestamps(obs, quality.infer_frequency(obs), _ts(start), _ts(end))


def missing_ranges(spark: SparkSession, tables_dir: str, start: str = "2024-01-01 00:00:00",
                   end: str = "2025-01-01 00:00:00", gap_s: int = 3600) -> DataFrame:
    return quality.missing_ranges(missing_timestamps(spark, tables_dir, start, end), gap_s)


def continuity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: hours expected in ``[min, max]``, panel rows, first missing hours, rows lost to cleaning."""
    p = hourly_panel(spark, tables_dir)
    base = p.groupBy("area").agg(
        ((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))) / 3600 + 1).cast("long").alias("expected_hours"),
        F.count(F.lit(1)).alias("panel_rows"))
    clean = fill.drop_missing(fill.forward_fill(p, SERIES, 24)).groupBy("area").agg(
        F.count(F.lit(1)).alias("clean_rows"))
    first = quality.first_missing_hours(p, 5)
    out = base.join(first, "area", "left").join(clean, "area", "left")
    return out.select("area", "expected_hours", "panel_rows",
                      F.coalesce(F.col("first_missing"), F.array().cast("array<timestamp>")).alias("first_missing"),
                      F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
                      (F.col("panel_rows") - F.coalesce(F.col("clean_rows"), F.lit(0))).cast("long").alias("lost"))


def lag_alignment_audit(spark: SparkSession, tables_dir: str, k: int = 168) -> DataFrame:
    return quality.lag_alignment(clean_panel(spark, tables_dir), k)


def data_freshness(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01 00:00:00",
                   threshold_min: float = 65.0) -> DataFrame:
    return quality.data_freshness(observations(spark, tables_dir), _ts(as_of), threshold_min)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.describe_columns(hourly_panel(spark, tables_dir), SERIES)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = feat.DEFAULT_SPEC.feature_names() + ["label"]
    return quality.null_profile(training_rows(spark, tables_dir), cols)


# --------------------------------------------------------------------------------------------
# Feature groups on the clean panel
# --------------------------------------------------------------------------------------------


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_with_tz(spark, tables_dir)
    parts = timefns.calendar_parts("ts", "tz")
    return c.select("area", "ts", *[v.alias(k) for k, v in parts.items()])


def calendar_cyclical(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_with_tz(spark, tables_dir)
    return c.select("area", "ts", *[v.alias(k) for k, v in timefns.calendar_cyclical("ts", "tz").items()])


def cyclical_encode(spark: SparkSession, tables_dir: str, column: str = "load_forecast",
                    period: float = 24.0) -> DataFrame:
    c = clean_panel(spark, tables_dir)
    windows.check_columns(c.columns, [column])
    s, co = timefns.cyclical(F.col(column), period)
    return c.select("area", "ts", s.alias("value_sin"), co.alias("value_cos"))


def holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = feat.with_area_attributes(clean_panel(spark, tables_dir), areas(spark, tables_dir),
                                  holidays(spark, tables_dir))
    flags = feat.holiday_flags(F.col("ts"), F.col("tz"), F.col("holiday_dates"))
    return c.select("area", "ts", *[v.alias(k) for k, v in flags.items()])


def _market(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    c = clean_with_tz(spark, tables_dir)
    cols = c.columns
    hour = timefns.calendar_parts("ts", "tz")["hour"]
    exprs = {}
    exprs.update(market.renewable_totals(cols))
    exprs.update(market.residual_load(cols))
    exprs.update(market.renewable_ratios(cols))
    exprs.update(market.hour_interactions(cols, hour))
    exprs.update(market.penetration_flags(exprs["renewable_penetration"]))
    return c.select("area", "ts", *[exprs[n].alias(n) for n in names])


def renewable_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _market(spark, tables_dir, ["total_renewable", "total_wind"])


def residual_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _market(spark, tables_dir, ["residual_load", "residual_load_pct"])


def renewable_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _market(spark, tables_dir, ["renewable_penetration", "wind_onshore_ratio", "wind_offshore_ratio",
                                       "solar_ratio"])


def hour_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _market(spark, tables_dir, ["residual_load_x_hour", "solar_x_hour", "wind_x_hour"])


def penetration_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _market(spark, tables_dir, ["high_renewable_penetration", "very_high_renewable_penetration"])


def capacity_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = feat.with_area_attributes(clean_panel(spark, tables_dir), areas(spark, tables_dir))
    caps = {"wind_onshore": F.col("onshore_capacity_mw"), "wind_offshore": F.col("offshore_capacity_mw"),
            "solar": F.col("solar_capacity_mw")}
    return c.select("area", "ts", *[v.alias(k) for k, v in market.capacity_factors(caps).items()])


def _windowed(spark: SparkSession, tables_dir: str, exprs_of) -> DataFrame:
    c = clean_panel(spark, tables_dir)
    exprs = exprs_of(c.columns)
    return c.select("area", "ts", *[v.alias(k) for k, v in exprs.items()])


def lag_features(spark: SparkSession, tables_dir: str, columns=("price",), lags=(0, 1, 24, 168),
                 fill_value: float | None = 0.0) -> DataFrame:
    return _windowed(spark, tables_dir, lambda cols: windows.lag_features(cols, list(columns), lags, fill_value))


def rolling_stats(spark: SparkSession, tables_dir: str, windows_=(24, 168), min_periods=None,
                  fill_value=None) -> DataFrame:
    return _windowed(spark, tables_dir, lambda cols: windows.rolling_stats(
        cols, ["price"], windows_, min_periods=min_periods, fill=fill_value))


def rolling_median(spark: SparkSession, tables_dir: str, windows_=(24, 168), min_periods=None) -> DataFrame:
    return _windowed(spark, tables_dir, lambda cols: windows.rolling_stats(
        cols, ["price"], windows_, functions=("median",), min_periods=min_periods))


def difference_features(spark: SparkSession, tables_dir: str, periods=(1, 24, 168), fill_value=None) -> DataFrame:
    return _windowed(spark, tables_dir, lambda cols: windows.difference_features(cols, ["price"], periods, fill_value))


def expanding_stats(spark: SparkSession, tables_dir: str, min_periods: int = 1) -> DataFrame:
    return _windowed(spark, tables_dir, lambda cols: windows.expanding_stats(
        cols, ["price"], ("mean", "std", "min", "max"), min_periods))


def price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _windowed(spark, tables_dir, lambda cols: windows.price_spread(cols))


def load_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _windowed(spark, tables_dir, lambda cols: windows.load_forecast_error(cols))


def future_covariates(spark: SparkSession, tables_dir: str, horizon: int = 24) -> DataFrame:
    return _windowed(spark, tables_dir, lambda cols: windows.future_covariates(cols, ("load_forecast",), horizon))


def horizon_label(spark: SparkSession, tables_dir: str, horizon: int = 24) -> DataFrame:
    c = clean_panel(spark, tables_dir).select("area", "ts", "price")
    return windows.horizon_label(c, "price", horizon)


def trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = feature_rows(spark, tables_dir)
    return f.select("area", "ts", *feat.TREND, "renewable_penetration_lag_24h")


# --------------------------------------------------------------------------------------------
# Feature tables
# --------------------------------------------------------------------------------------------


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean panel with all 60 default features appended; row count unchanged."""
    return feature_rows(spark, tables_dir)


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60 default features and the 24-hour-ahead price label, with a feature manifest."""
    return training_rows(spark, tables_dir)


def training_table_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 67-feature training table used for model training."""
    return training_rows(spark, tables_dir, feat.WIDE_SPEC)


def many_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default training table for every area in one job; areas never affect each other."""
    return training_rows(spark, tables_dir)


def impute(df: DataFrame, feature_names: list[str]) -> DataFrame:
    """Lag features forward-filled without limit then 0; other features 0; label unchanged."""
    w = windows.series_window().rowsBetween(Window.unboundedPreceding, 0)
    out = []
    for c in df.columns:
        if c in feature_names and "lag" in c:
            out.append(F.coalesce(F.last(F.col(c), ignorenulls=True).over(w), F.lit(0.0)).alias(c))
        elif c in feature_names:
            out.append(F.coalesce(F.col(c), F.lit(0)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def impute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute(training_rows(spark, tables_dir), feat.DEFAULT_SPEC.feature_names())


def select_exogenous(spark: SparkSession, tables_dir: str,
                     columns=("load_forecast", "wind_onshore", "wind_offshore", "solar", "hour_sin", "hour_cos",
                              "day_of_week_sin", "day_of_week_cos")) -> DataFrame:
    t = training_rows(spark, tables_dir)
    cols = list(columns) if columns else feat.DEFAULT_SPEC.feature_names()
    return t.select("area", "ts", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def _scaled(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    names = feat.DEFAULT_SPEC.feature_names()
    rows = impute(training_rows(spark, tables_dir), names)
    scaler = workspace.materialize(scaling.fit_scaler(rows, names, kind), workspace.new_dir(spark, f"scaler-{kind}"))
    return scaling.transform(rows, scaler, names).select("area", "ts", "split", *names, "label")


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed training features standardised per area with train-split mean and population std."""
    return _scaled(spark, tables_dir, "standard")


def scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed training features robust-scaled per area with train-split median and IQR."""
    return _scaled(spark, tables_dir, "robust")


def basic_feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar, holiday, market and load-error features, robust-scaled on the train split per area."""
    rows, names = feat.basic_feature_set(clean_panel(spark, tables_dir), areas(spark, tables_dir),
                                         holidays(spark, tables_dir))
    scaler = workspace.materialize(scaling.fit_scaler(rows, names, "robust"), workspace.new_dir(spark, "scaler-basic"))
    return scaling.transform(rows, scaler, names).drop("split")


def feature_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar, market and load-error builders applied to the clean panel side by side."""
    c = clean_with_tz(spark, tables_dir)

    def calendar(df):
        return timefns.calendar_cyclical("ts", "tz", parts=("hour", "day_of_week", "month"))

    def market_structure(df):
        out = dict(market.renewable_totals(df.columns))
        out.update(market.residual_load(df.columns))
        return out

    def load_error(df):
        return windows.load_forecast_error(df.columns)

    return feat.feature_union(c, [calendar, market_structure, load_error]).drop("tz")


def cv_folds_fixed(spark: SparkSession, tables_dir: str, n_splits: int = 5, test_size: int = 168) -> DataFrame:
    """Expanding-window folds with a fixed test size over each area's training rows."""
    return splits.cv_folds_fixed(training_rows(spark, tables_dir), n_splits, test_size)


def cv_folds_equal(spark: SparkSession, tables_dir: str, n_splits: int = 5) -> DataFrame:
    """Expanding-window folds of equal test size over each area's training rows."""
    return splits.cv_folds_equal(training_rows(spark, tables_dir), n_splits)
