"""Model jobs: boosted trees, ARIMAX, bundles, scoring and the live forecast.

Training rows come from the 67-feature training table, imputed (lag columns
carried forward, then zero) and robust-scaled per area with a scaler fitted on
the training split only.  Scoring always uses the bundle's stored scaler and
feature order, so training and live scoring share one path.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kilowave import SERIES, workspace
from kilowave.operators import arimax, evaluation, fill, gbt, scaling, splits
from kilowave.plans import features as feat
from kilowave.plans.jobs import areas, feature_rows, holidays, hourly_panel, training_rows, with_tz
from kilowave.plans.panel_jobs import impute
from kilowave.sources import bundles, tables

WIDE = feat.WIDE_SPEC

# The per-area solver runs on Python workers; ship its module by value so
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(arimax)
_BUNDLES: dict[tuple, str] = {}
#: The models of this session as they were fitted, by the folder they were saved to.
_FITTED: dict[str, dict] = {}

PREDICTION_SCHEMA = StructType([StructField("area", StringType()), StructField("ts", TimestampType()),
                                StructField("label", DoubleType()), StructField("prediction", DoubleType())])


def fit_model_scaler(spark: SparkSession, rows: DataFrame, names: list[str]) -> DataFrame:
    """Per-area robust scaler fitted on train rows, plus a pooled row set (area NULL) for areas without any."""
    per_area = scaling.fit_scaler(rows, names, "robust")
    pooled = scaling.fit_pooled_scaler(rows, names)
    both = per_area.unionByName(pooled.withColumn("area", F.lit(None).cast("string")))
    return workspace.materialize(both, workspace.new_dir(spark, "gbt-scaler"))


def apply_model_scaler(rows: DataFrame, scaler: DataFrame, names: list[str]) -> DataFrame:
    """Scaled features, and the current price as it is: models learn the change from it."""
    pooled = scaling.pooled_values(scaler.where(F.col("area").isNull()))
    return scaling.transform(rows.withColumn("base", F.col("price_lag_0")), scaler, names, fallback=pooled)


def model_rows(spark: SparkSession, tables_dir: str, history: bool = False) -> DataFrame:
    """Imputed wide training rows, unscaled; with ``history``, from before the feeds begin as well."""
    return impute(training_rows(spark, tables_dir, WIDE, history), WIDE.feature_names())


def prepared_rows(spark: SparkSession, tables_dir: str, history: bool = False) -> tuple[DataFrame, DataFrame, list[str]]:
    """Imputed wide training rows, robust-scaled with a train-fitted scaler, and that scaler."""
    names = WIDE.feature_names()
    rows = model_rows(spark, tables_dir, history)
    scaler = fit_model_scaler(spark, rows, names)
    return apply_model_scaler(rows, scaler, names), scaler, names


def _has_rows(df: DataFrame) -> bool:
    return bool(df.limit(1).count())


def train_bundle(spark: SparkSession, tables_dir: str, params: gbt.BoostParams | None = None, history: bool = True) -> str | None:
    """Train the pooled boosted-tree model with early stopping and save its bundle; None without train rows."""
    params = params or gbt.BoostParams()
    inputs = [tables.table_path(tables_dir, n) for n in ("feed_points", "feed_batches", "series_history", "areas", "holidays")]
    key = (spark.sparkContext.applicationId, workspace.input_stamp(spark, inputs), repr(params), history)
    if key in _BUNDLES and workspace.path_exists(spark, f"{_BUNDLES[key]}/manifest.json"):
        return _BUNDLES[key]
    scaled, scaler, names = prepared_rows(spark, tables_dir, history)
    train = gbt.label_present(scaled.where(F.col("split") == "train"))
    valid = gbt.label_present(scaled.where(F.col("split") == "val"))
    if not _has_rows(train):
        return None
    model, best = gbt.fit_early_stopped(train, valid if _has_rows(valid) else None, names, params)
    path = workspace.new_dir(spark, "bundle-gbt")
    bundles.save_bundle(spark, path, "gbt_24h", "gbt", names, 24, model=model, scaler=scaler,
                        params=vars(params), best_round=best)
    _BUNDLES[key] = path
    _FITTED[path] = {"kind": "gbt", "features": names, "model": model, "scaler": scaler}
    return path


def score(spark: SparkSession, bundle: dict, rows: DataFrame) -> DataFrame:
    """Predictions of a bundle on imputed, unscaled feature rows (``prediction`` column added)."""
    if bundle["kind"] in bundles.PERSISTENCE_KINDS:
        col = next((c for c in bundles.PERSISTENCE_KINDS[bundle["kind"]] if c in rows.columns), None)
        if col is None:
            raise ValueError(f"{bundle['kind']} needs one of {bundles.PERSISTENCE_KINDS[bundle['kind']]}")
        return rows.withColumn("prediction", F.col(col))
    scaled = apply_model_scaler(rows, bundle["scaler"], bundle["features"])
    return gbt.predict(bundle["model"], scaled)


def train_gbt_forecast(spark: SparkSession, tables_dir: str, history: bool = True) -> DataFrame:
    """Test-split predictions of the pooled boosted-tree model (empty when there are no train rows).

    The table ``series_history`` adds the years before the feeds begin, unless ``history`` is false.
    """
    path = train_bundle(spark, tables_dir, history=history)
    if path is None:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    b = bundles.load_bundle(spark, path)
    rows = model_rows(spark, tables_dir, history).where(F.col("split") == "test")
    return score(spark, b, rows).select("area", "ts", "label", "prediction")


def model_roundtrip(spark: SparkSession, tables_dir: str, history: bool = True) -> DataFrame:
    """Test predictions before saving and after reloading the bundle from storage."""
    path = train_bundle(spark, tables_dir, history=history)
    if path is None:
        schema = StructType([StructField("area", StringType()), StructField("ts", TimestampType()),
                             StructField("before", DoubleType()), StructField("after", DoubleType())])
        return spark.createDataFrame([], schema)
    rows = model_rows(spark, tables_dir, history).where(F.col("split") == "test")
    predicted = lambda bundle, name: score(spark, bundle, rows).select("area", "ts", F.col("prediction").alias(name))
    before = workspace.materialize(predicted(_FITTED[path], "before"), workspace.new_dir(spark, "roundtrip-before"))
    after = predicted(bundles.load_bundle(spark, path), "after")
    return before.join(after, ["area", "ts"]).select("area", "ts", "before", "after")


def top_features(spark: SparkSession, tables_dir: str, n: int = 20, history: bool = True) -> DataFrame:
    """The ``n`` most important features of the trained model, ties by name."""
    schema = StructType([StructField("rank", IntegerType()), StructField("feature", StringType()),
                         StructField("importance", DoubleType())])
    path = train_bundle(spark, tables_dir, history=history)
    if path is None:
        return spark.createDataFrame([], schema)
    b = bundles.load_bundle(spark, path)
    imp = spark.createDataFrame(gbt.importances(b["model"], b["features"]), ["feature", "importance"])
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "rank", "feature", "importance")


def _bundle_or_persistence(spark: SparkSession, bundle_path: str | None, kind: str) -> dict:
    return bundles.load_bundle(spark, bundle_path) if bundle_path else bundles.persistence_bundle(kind)


def forecasts_of(spark: SparkSession, bundle: dict, feature_rows: DataFrame) -> DataFrame:
    """One forecast per feature row, stamped at origin plus the bundle's horizon.

    Daily persistence has no forecast (NULL) for an origin without a price.
    """
    names = feat.WIDE_SPEC.feature_names() if bundle["kind"] == "gbt" else feat.DEFAULT_SPEC.feature_names()
    names = [c for c in names if c in feature_rows.columns]
    rows = impute(feature_rows, names)
    scored = score(spark, bundle, rows)
    h = int(bundle.get("horizon_h", 24))
    forecast = F.col("prediction")
    if bundle["kind"] == "persistence_24h":  # its feature is 0 where the price is missing
        forecast = F.when(F.col("price").isNotNull(), forecast)
    return scored.select("area", F.lit(bundle["name"]).alias("model"), F.col("ts").alias("origin_ts"),
                         (F.col("ts") + F.make_dt_interval(hours=F.lit(h))).alias("target_ts"),
                         forecast.alias("price_forecast"))


def predict_future(spark: SparkSession, tables_dir: str, bundle_path: str | None = None,
                   kind: str = "persistence_24h") -> DataFrame:
    """Forecast for every feature-table row (no label needed) with a stored or baseline model."""
    b = _bundle_or_persistence(spark, bundle_path, kind)
    spec = feat.WIDE_SPEC if b["kind"] == "gbt" else feat.DEFAULT_SPEC
    return forecasts_of(spark, b, feature_rows(spark, tables_dir, spec))


# --------------------------------------------------------------------------------------------
# Live window and forecast
# --------------------------------------------------------------------------------------------

AS_OF = "2024-12-29 12:00:00"


def live_window_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, history_h: int = 336,
                   ahead_h: int = 24) -> DataFrame:
    """Panel forward-filled (24 rows) over full history, then cut to ``[as_of - history, as_of + ahead]``."""
    t = F.lit(as_of).cast("timestamp")
    filled = fill.forward_fill(hourly_panel(spark, tables_dir), SERIES, 24)
    lo = t - F.make_dt_interval(hours=F.lit(history_h))
    hi = t + F.make_dt_interval(hours=F.lit(ahead_h))
    return filled.where((F.col("ts") >= lo) & (F.col("ts") <= hi))


def live_window(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return live_window_of(spark, tables_dir, as_of)


def live_forecast_of(spark: SparkSession, tables_dir: str, window: DataFrame, as_of_col,
                     bundle_path: str | None = None, kind: str = "persistence_24h") -> DataFrame:
    """Forecasts from a live window for targets in ``(as_of, as_of + 24 h]``."""
    b = _bundle_or_persistence(spark, bundle_path, kind)
    spec = feat.WIDE_SPEC if b["kind"] == "gbt" else feat.DEFAULT_SPEC
    f = feat.feature_table(window, areas(spark, tables_dir), holidays(spark, tables_dir), spec, keep=())
    out = forecasts_of(spark, b, f)
    day = F.make_dt_interval(hours=F.lit(24))
    return out.where((F.col("target_ts") > as_of_col) & (F.col("target_ts") <= as_of_col + day))


def live_forecast(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, bundle_path: str | None = None,
                  kind: str = "persistence_24h") -> DataFrame:
    """Next-24-hour price forecast per area at ``as_of`` (persistence by default, any bundle by path)."""
    w = live_window_of(spark, tables_dir, as_of)
    return live_forecast_of(spark, tables_dir, w, F.lit(as_of).cast("timestamp"), bundle_path, kind)


def forecast_summary(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    f = live_forecast(spark, tables_dir, as_of).where(F.col("price_forecast").isNotNull())
    return f.groupBy("area", "model").agg(F.count(F.lit(1)).alias("n"), F.avg("price_forecast").alias("mean"),
                                          F.min("price_forecast").alias("min"), F.max("price_forecast").alias("max"))


def forecast_timeline(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, history_h: int = 48) -> DataFrame:
    """Actual prices over ``[as_of - history, as_of]`` followed by the next day's forecasts."""
    t = F.lit(as_of).cast("timestamp")
    p = hourly_panel(spark, tables_dir)
    actual = p.where(F.col("price").isNotNull() & (F.col("ts") >= t - F.make_dt_interval(hours=F.lit(history_h)))
                     & (F.col("ts") <= t)).select("area", F.lit("actual").alias("kind"), "ts",
                                                  F.col("price").alias("value"))
    fc = live_forecast(spark, tables_dir, as_of).select("area", F.lit("forecast").alias("kind"),
                                                        F.col("target_ts").alias("ts"),
                                                        F.col("price_forecast").alias("value"))
    return actual.unionByName(fc)


# --------------------------------------------------------------------------------------------
# Cross-validation and tuning
# --------------------------------------------------------------------------------------------


def cross_validate(spark: SparkSession, tables_dir: str, n_splits: int = 5, holdout: float = 0.1,
                   parallelism: int = 5) -> DataFrame:
    """Boosted-tree metrics per expanding-window fold, then their mean and population std.

    Each fold trains on its training rows (pooled over areas), stops early on
    the last ``holdout`` share of each area's training rows in time, and is
    scored on its test rows only.  Scalers are fitted on the fold's training
    rows.  Up to ``parallelism`` folds are fitted at once.
    """
    names = WIDE.feature_names()
    rows = impute(training_rows(spark, tables_dir, WIDE), names)
    folds = splits.cv_folds_equal(rows.select("area", "ts"), n_splits)
    folds = workspace.materialize(folds.join(rows, ["area", "ts"]), workspace.new_dir(spark, "cv-folds"))

    def one_fold(k: int):
        fr = folds.where(F.col("fold") == k)
        if not _has_rows(fr):
            return None
        w = Window.partitionBy("area").orderBy("ts")
        tr = fr.where(F.col("role") == "train").withColumn("_r", F.percent_rank().over(w))
        tr = tr.withColumn("split", F.when(F.col("_r") >= 1 - holdout, F.lit("val")).otherwise(F.lit("train")))
        scaler = fit_model_scaler(spark, tr, names)
        tr_s = apply_model_scaler(tr, scaler, names)
        fit_rows = gbt.label_present(tr_s.where(F.col("split") == "train"))
        val_rows = gbt.label_present(tr_s.where(F.col("split") == "val"))
        model, _ = gbt.fit_early_stopped(fit_rows, val_rows if _has_rows(val_rows) else None, names,
                                         gbt.BoostParams())
        te = apply_model_scaler(fr.where(F.col("role") == "test"), scaler, names)
        m = gbt.predict(model, te).agg(*evaluation.metric_columns()).first()
        return (str(k), m["mae"], m["rmse"], m["mape"], m["r2"])

    results = [r for r in gbt.run_concurrently(one_fold, list(range(1, n_splits + 1)), parallelism) if r]
    schema = StructType([StructField(c, StringType() if c == "fold" else DoubleType())
                         for c in ("fold", "mae", "rmse", "mape", "r2")])
    per_fold = spark.createDataFrame(results, schema)
    stats = [F.lit("mean").alias("fold")] + [F.avg(c).alias(c) for c in ("mae", "rmse", "mape", "r2")]
    spread = [F.lit("std").alias("fold")] + [F.stddev_pop(c).alias(c) for c in ("mae", "rmse", "mape", "r2")]
    if not results:
        return per_fold
    return per_fold.unionByName(per_fold.agg(*stats)).unionByName(per_fold.agg(*spread))


# Search space of the boosting parameters: (low, high, log scale, integer).
SEARCH_SPACE = {
    "n_estimators": (100, 1000, False, True),
    "learning_rate": (0.01, 0.1, True, False),
    "max_depth": (3, 7, False, True),
    "min_child_weight": (10, 100, False, True),
    "subsample": (0.5, 0.9, False, False),
    "colsample": (0.5, 0.9, False, False),
    "gamma": (0.1, 5.0, False, False),
}


def sample_params(n_trials: int, seed: int = 42) -> list[dict]:
    """Seeded random draws from ``SEARCH_SPACE``, one dict per trial."""
    rng = np.random.default_rng(seed)
    trials = []
    for _ in range(n_trials):
        draw = {}
        for name, (lo, hi, log, integer) in SEARCH_SPACE.items():
            v = float(np.exp(rng.uniform(np.log(lo), np.log(hi)))) if log else float(rng.uniform(lo, hi))
            draw[name] = float(int(round(v))) if integer else v
        trials.append(draw)
    return trials


def tune_gbt(spark: SparkSession, tables_dir: str, n_trials: int = 30, time_limit_s: float | None = None,
             seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Seeded random search minimising validation RMSE; writes the trials table and best parameters.

    Trials are drawn up front from the seed, so the set of trials and each
    trial's score do not depend on how many run at once.  With a time limit,
    trials not started before it passes are left out.
    """
    import time as _time

    names = WIDE.feature_names()
    scaled, _, _ = prepared_rows(spark, tables_dir)
    train = gbt.label_present(scaled.where(F.col("split") == "train"))
    valid = gbt.label_present(scaled.where(F.col("split") == "val"))
    ok = _has_rows(train) and _has_rows(valid)
    started = _time.monotonic()
    fit_data = gbt.assembled(train, names) if ok else None
    check_data = gbt.assembled(valid, names) if ok else None

    def one_trial(item):
        i, draw = item
        if time_limit_s is not None and _time.monotonic() - started > time_limit_s:
            return None
        rmse = None
        if ok:
            p = gbt.BoostParams(max_trees=int(draw["n_estimators"]), learning_rate=draw["learning_rate"],
                                max_depth=int(draw["max_depth"]), min_child_weight=int(draw["min_child_weight"]),
                                subsample=draw["subsample"], colsample=draw["colsample"], gamma=draw["gamma"],
                                seed=seed)
            model = gbt.fit_assembled(fit_data, names, p, p.max_trees)
            pred = model.stages[-1].transform(check_data)
            rmse = pred.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
        return (i, [(k, float(v)) for k, v in draw.items()], rmse)

    out = [t for t in gbt.run_concurrently(one_trial, list(enumerate(sample_params(n_trials, seed))), parallelism)
           if t is not None]
    if ok:
        fit_data.unpersist()
        check_data.unpersist()
    schema = StructType([StructField("trial", IntegerType()),
                         StructField("params", ArrayType(tables.PARAM)), StructField("rmse", DoubleType())])
    trials = spark.createDataFrame(out, schema)
    path = workspace.new_dir(spark, "tuning")
    trials = workspace.materialize(trials, f"{path}/trials")
    scored = [t for t in out if t[2] is not None]
    if scored:
        best = min(scored, key=lambda t: (t[2], t[0]))
        workspace.write_text(spark, f"{path}/best_params.json", json.dumps(dict(best[1])))
    return trials


# --------------------------------------------------------------------------------------------
# ARIMAX
# --------------------------------------------------------------------------------------------

EXOG = ["load_forecast", "wind_onshore", "wind_offshore", "solar", "hour_sin", "hour_cos", "day_of_week_sin",
        "day_of_week_cos"]


def _exog_rows(spark: SparkSession, tables_dir: str, covariates: list[str], history: bool = False) -> DataFrame:
    t = training_rows(spark, tables_dir, history=history)
    return t.select("area", "ts", "split", "label", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in covariates])


def _stored(df: DataFrame, name: str) -> DataFrame:
    return workspace.materialize(df, workspace.new_dir(df.sparkSession, name))


def arimax_forecast(spark: SparkSession, tables_dir: str, covariates: list[str] | None = None, p: int = 1,
                    q: int = 1, history: bool = False) -> DataFrame:
    """Per area, regression on standardised covariates with ARIMA(p,1,q) errors, forecasting the test rows."""
    cov = list(covariates or EXOG)
    return arimax_on(_exog_rows(spark, tables_dir, cov, history), cov, arimax.Order(p, 1, q))


def seasonal_arimax_forecast(spark: SparkSession, tables_dir: str, order: tuple[int, int, int] = (1, 1, 1),
                             season: tuple[int, int, int, int] = (1, 0, 0, 24), covariates: list[str] | None = None) -> DataFrame:
    """Like ``arimax_forecast`` on the whole history, with a multiplicative seasonal part, by default a daily one."""
    cov = list(covariates or EXOG)
    return arimax_on(_exog_rows(spark, tables_dir, cov, history=True), cov, arimax.Order(*order, *season))


def arima_order_search(spark: SparkSession, tables_dir: str, covariates: list[str] | None = None) -> DataFrame:
    """Per area, the ARIMA(p,1,q) order with the lowest AIC for p, q in 0..3 (ties: smaller p, then q), on the whole history."""
    cov = list(covariates or EXOG)
    return arimax.best_orders(_exog_rows(spark, tables_dir, cov, history=True), cov, keep=_stored)


def arimax_on(rows: DataFrame, covariates: list[str], order: arimax.Order = arimax.Order(), path: str | None = None) -> DataFrame:
    """ARIMAX forecasts of the test rows among any rows with ``area, ts, split, label`` and the covariates.

    The models are saved as a table, at ``path`` if given, which ``arimax.forecast`` can use again later.
    """
    path = path or workspace.new_dir(rows.sparkSession, "arimax-models")
    models = workspace.materialize(arimax.fit(rows, covariates, order, _stored), path)
    return arimax.forecast(models, rows.where(F.col("split") == "test"), covariates)


def with_splits(df: DataFrame, spark: SparkSession, tables_dir: str, train_end: str, val_end: str) -> DataFrame:
    """Re-tag ``split`` with other bounds (used to study models on short histories)."""
    return splits.time_split(with_tz(spark, tables_dir, df.drop("split")), "tz", train_end, val_end).drop("tz")
