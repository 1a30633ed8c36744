"""Baseline forecasts, residual tables, accuracy reports and tuning-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowave.functions import timefns
from kilowave.operators import evaluation
from kilowave.plans import features as feat
from kilowave.plans.jobs import training_rows, with_tz
from kilowave.sources import tables


def persistence_daily_of(training: DataFrame, horizon: int = 24) -> DataFrame:
    """Prediction = ``price_lag_0`` for target ``ts + horizon`` hours."""
    if "price_lag_0" not in training.columns:
        raise ValueError("daily persistence needs the price_lag_0 feature")
    return training.select("area", "ts", (F.col("ts") + F.make_dt_interval(hours=F.lit(horizon))).alias("target_ts"),
                           F.col("price_lag_0").alias("prediction"), "label", "split")


def persistence_weekly_of(training: DataFrame) -> DataFrame:
    """Prediction = ``price_lag_144`` if present, else ``price_lag_168``; chosen once from the schema."""
    if "price_lag_144" in training.columns:
        col = "price_lag_144"
    elif "price_lag_168" in training.columns:
        col = "price_lag_168"
    else:
        raise ValueError("weekly persistence needs price_lag_144 or price_lag_168")
    return training.select("area", "ts", F.col(col).alias("prediction"), "label", "split")


def persistence_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persistence_daily_of(training_rows(spark, tables_dir)).drop("split")


def persistence_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persistence_weekly_of(training_rows(spark, tables_dir)).drop("split")


def residuals_of(training: DataFrame) -> DataFrame:
    """Both persistence baselines beside the actuals, with ``residual = label - prediction``."""
    daily = persistence_daily_of(training).select("area", "ts", "split", "label", "prediction").withColumn(
        "model", F.lit("persistence_24h"))
    weekly = persistence_weekly_of(training).select("area", "ts", "split", "label", "prediction").withColumn(
        "model", F.lit("persistence_168h"))
    both = daily.unionByName(weekly)
    return both.select("area", "model", "ts", "split", "label", "prediction",
                       (F.col("label") - F.col("prediction")).alias("residual"))


def residual_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residuals_of(training_rows(spark, tables_dir))


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.forecast_metrics(residual_table(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.model_comparison(residual_table(spark, tables_dir))


def baseline_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.baseline_improvement(forecast_metrics(spark, tables_dir))


def error_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = with_tz(spark, tables_dir, residual_table(spark, tables_dir))
    return evaluation.error_by_hour(r, timefns.calendar_parts("ts", "tz")["hour"])


def error_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    r = residual_table(spark, tables_dir).where(F.col("split") == "test")
    return evaluation.error_histogram(r, bins)


def prediction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_profile(residual_table(spark, tables_dir))


def prediction_slice(spark: SparkSession, tables_dir: str, start: int = 0, n_hours: int = 168) -> DataFrame:
    """Test rows at positions ``start .. start + n_hours - 1`` per area, one prediction column per model."""
    r = residual_table(spark, tables_dir).where(F.col("split") == "test")
    models = ["persistence_24h", "persistence_168h"]
    wide = r.groupBy("area", "ts").pivot("model", models).agg(F.first("prediction"))
    labels = r.where(F.col("model") == models[0]).select("area", "ts", "label")
    pos = labels.withColumn("_pos", F.row_number().over(Window.partitionBy("area").orderBy("ts")) - 1).where(
        (F.col("_pos") >= start) & (F.col("_pos") < start + n_hours))
    return pos.join(wide, ["area", "ts"], "left").select("area", "ts", "label", *models)


def lag_correlation(spark: SparkSession, tables_dir: str, features=("price_lag_0", "price_lag_144")) -> DataFrame:
    """Pearson correlation of each feature with the label per area, over complete pairs."""
    t = training_rows(spark, tables_dir, feat.WIDE_SPEC)
    long = t.select("area", "label", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                                 F.col(f).alias("x")) for f in features])).alias("s"))
    long = long.select("area", "label", "s.feature", "s.x")
    both = F.col("x").isNotNull() & F.col("label").isNotNull()
    return long.groupBy("area", "feature").agg(
        F.count_if(both).alias("n"), evaluation.correlation(F.col("x"), F.col("label")).alias("corr"))


def persistence_diagnosis(spark: SparkSession, tables_dir: str, typical_r2: float = -0.09, r2_band: float = 0.1,
                          bias_threshold: float = 10.0, corr_threshold: float = 0.3) -> DataFrame:
    """Why weekly persistence does poorly on the test split: bias, weak correlation, or other."""
    t = training_rows(spark, tables_dir, feat.WIDE_SPEC).where(
        (F.col("split") == "test") & F.col("label").isNotNull() & F.col("price_lag_144").isNotNull())
    y, x = F.col("label"), F.col("price_lag_144")
    e = y - x
    agg = t.groupBy("area").agg(
        F.avg(y).alias("mean_label"), F.avg(x).alias("mean_lag"),
        evaluation.correlation(x, y).alias("corr"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.when(F.var_pop(y) != 0, F.var_pop(y)))).alias("r2"))
    agg = agg.withColumn("diff", F.col("mean_label") - F.col("mean_lag"))
    near = F.abs(F.col("r2") - typical_r2) <= r2_band
    reason = (F.when(near & (F.abs(F.col("diff")) > bias_threshold), F.lit("bias"))
              .when(near & (F.col("corr") < corr_threshold), F.lit("low_correlation"))
              .when(near, F.lit("other")))
    return agg.select("area", "mean_label", "mean_lag", "diff", "corr", "r2", reason.alias("reason"))


# --------------------------------------------------------------------------------------------
# Tuning logs
# --------------------------------------------------------------------------------------------


def scored_trials(trials: DataFrame) -> DataFrame:
    """Completed trials with a score, logged copies counted once."""
    return trials.where((F.col("state") == "COMPLETE") & F.col("rmse").isNotNull()).dropDuplicates(["study", "trial"])


def tuning_history_of(trials: DataFrame) -> DataFrame:
    w = Window.partitionBy("study").orderBy("trial").rowsBetween(Window.unboundedPreceding, 0)
    return scored_trials(trials).select("study", "trial", "rmse", F.min("rmse").over(w).alias("best_so_far"))


def tuning_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning_history_of(tables.read_table(spark, tables_dir, "tuning_trials"))


def best_trial_of(trials: DataFrame) -> DataFrame:
    best = scored_trials(trials).groupBy("study").agg(
        F.min_by(F.struct("trial", "rmse", "params"), F.struct("rmse", "trial")).alias("b"))
    return best.select("study", "b.trial", "b.rmse", "b.params")


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_trial_of(tables.read_table(spark, tables_dir, "tuning_trials"))


def param_importance_of(trials: DataFrame, groups: int = 4) -> DataFrame:
    """Between-group share of RMSE variance per parameter, normalised over the study's parameters.

    Trials are ranked by the parameter's value (ties by trial) and cut into
    ``groups`` near-equal groups, larger groups first.
    """
    s = scored_trials(trials)
    long = s.select("study", "trial", "rmse", F.explode("params").alias("p")).select(
        "study", "trial", "rmse", F.col("p.name").alias("param"), F.col("p.value").alias("value"))
    w = Window.partitionBy("study", "param").orderBy("value", "trial")
    g = long.withColumn("grp", F.ntile(groups).over(w))
    totals = g.groupBy("study", "param").agg(F.avg("rmse").alias("mu"),
                                             (F.var_pop("rmse") * F.count(F.lit(1))).alias("sst"))
    per = g.groupBy("study", "param", "grp").agg(F.count(F.lit(1)).alias("n"), F.avg("rmse").alias("gmu"))
    between = per.join(totals, ["study", "param"]).groupBy("study", "param", "sst").agg(
        F.sum(F.col("n") * (F.col("gmu") - F.col("mu")) * (F.col("gmu") - F.col("mu"))).alias("ssb"))
    raw = between.withColumn("raw", F.when(F.col("sst") > 0, F.col("ssb") / F.col("sst")).otherwise(F.lit(0.0)))
    tot = Window.partitionBy("study")
    s_raw = F.sum("raw").over(tot)
    return raw.select("study", "param", F.when(s_raw > 0, F.col("raw") / s_raw).otherwise(F.lit(0.0)).alias("importance"))


def param_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return param_importance_of(tables.read_table(spark, tables_dir, "tuning_trials"))
