"""Time splits and expanding-window cross-validation folds.

Split bounds are local times in each row's market zone: a date means local
midnight, so a bound of 2023-12-31 puts the last 23 hours of that day in the
next split.  Full timestamps are accepted as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowave.functions.timefns import local_midnight

TRAIN_END = "2023-12-31"
VAL_END = "2024-06-30"


def split_column(tz: str = "tz", train_end: str = TRAIN_END, val_end: str = VAL_END) -> F.Column:
    t = F.col("ts")
    return (F.when(t <= local_midnight(train_end, tz), F.lit("train"))
            .when(t <= local_midnight(val_end, tz), F.lit("val"))
            .otherwise(F.lit("test")))


def time_split(df: DataFrame, tz: str = "tz", train_end: str = TRAIN_END, val_end: str = VAL_END,
               test_end: str | None = None, embargo_rows: int = 0) -> DataFrame:
    """Tag rows ``train`` / ``val`` / ``test``; ``test_end`` drops later rows.

    ``embargo_rows`` > 0 removes that many rows at the end of train and of val
    per area, so labels reaching ``h`` rows ahead cannot leak across a bound.
    """
    out = df.withColumn("split", split_column(tz, train_end, val_end))
    if test_end is not None:
        out = out.where(F.col("ts") <= local_midnight(test_end, tz))
    if embargo_rows > 0:
        w = Window.partitionBy("area", "split").orderBy(F.col("ts").desc())
        out = out.withColumn("_r", F.row_number().over(w)).where(
            (F.col("split") == "test") | (F.col("_r") > embargo_rows)).drop("_r")
    return out


def split_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("area", "split").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows"))


def _numbered(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("area").orderBy("ts")
    return df.select("area", "ts", (F.row_number().over(w) - 1).alias("row"),
                     F.count(F.lit(1)).over(Window.partitionBy("area")).alias("n"))


def _folds(numbered: DataFrame, k: int, test_start, test_len) -> DataFrame:
    """Rows of each fold: train before the test block, test inside it; later rows are unused."""
    f = numbered.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    start, length = test_start(F.col("fold"), F.col("n")), test_len(F.col("n"))
    role = (F.when(F.col("row") < start, F.lit("train"))
            .when(F.col("row") < start + length, F.lit("test")))
    return f.withColumn("role", role).where(F.col("role").isNotNull()).select(
        "area", F.col("fold").cast("int"), "ts", "role")


def cv_folds_fixed(df: DataFrame, n_splits: int = 5, test_size: int = 168) -> DataFrame:
    """Fold i (1..k) tests ``test_size`` rows from row ``i * step``, ``step = (N - test_size) div k``."""
    numbered = _numbered(df)
    step = F.floor((F.col("n") - test_size) / n_splits)
    numbered = numbered.where(step >= 1)
    return _folds(numbered, n_splits, lambda i, n: i * F.floor((n - test_size) / n_splits),
                  lambda n: F.lit(test_size))


def cv_folds_equal(df: DataFrame, n_splits: int = 5) -> DataFrame:
    """Fold i (1..k) tests ``size = N div (k+1)`` rows from row ``N - (k - i + 1) * size``."""
    numbered = _numbered(df)
    size = F.floor(F.col("n") / (n_splits + 1))
    numbered = numbered.where(size >= 1)
    return _folds(numbered, n_splits,
                  lambda i, n: n - (F.lit(n_splits) - i + 1) * F.floor(n / (n_splits + 1)),
                  lambda n: F.floor(n / (n_splits + 1)))
