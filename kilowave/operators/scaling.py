"""Feature scaling fitted on the training split, per area.

The fitted scaler is a table ``(area, feature, center, scale)``: means and
population standard deviations, or medians and interquartile ranges (exact
percentiles with linear interpolation).  Only training rows enter the fit;
a zero scale counts as 1; NULL values are ignored by the fit and stay NULL.
Transforming joins the per-area scaler, which is small (areas x features),
after a size check.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def _long(rows: DataFrame, features: list[str], keys) -> DataFrame:
    """``keys..., feature, v``: one row for each value."""
    return rows.select(*keys, F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                                  for f in features])).alias("s")).select(*keys, "s.feature", "s.v")


def _by_quartiles(fitted: DataFrame, keys) -> DataFrame:
    return fitted.select(*keys, "feature", F.col("q")[1].alias("center"), (F.col("q")[2] - F.col("q")[0]).alias("scale"))


def _spread_or_one(fitted: DataFrame) -> DataFrame:
    return fitted.withColumn("scale", F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale")))


def quartiles(values: np.ndarray) -> list[float] | None:
    """Exact quartiles with linear interpolation; None without values."""
    if not len(values):
        return None
    at = np.array(QUARTILES) * (len(values) - 1)
    low, high = np.floor(at).astype(int), np.ceil(at).astype(int)
    placed = np.partition(values, np.unique([low, high]))
    between = (high - at) * placed[low] + (at - low) * placed[high]
    return np.where(placed[low] == placed[high], placed[low], between).tolist()


def key_quartiles(rows: DataFrame, features: list[str], keys) -> DataFrame:
    """``keys..., feature, q``: the rows of a key, one area's hours, meet in one place and are read column by column."""
    def found(table: pa.Table) -> pa.Table:
        first = {k: pa.array([table[k][0].as_py()] * len(features), table[k].type) for k in keys}
        q = [quartiles(table[f].drop_null().to_numpy()) for f in features]
        return pa.table(first | {"feature": features, "q": pa.array(q, pa.list_(pa.float64()))})

    types = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    values = rows.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    return values.groupBy(*keys).applyInArrow(found, f"{types}, feature string, q array<double>")


def fit_scaler(df: DataFrame, features: list[str], kind: str = "standard", split_col: str = "split",
               train: str = "train", keys=("area",)) -> DataFrame:
    """Fit a per-key scaler on rows tagged ``train``; returns the long scaler table."""
    rows = df.where(F.col(split_col) == train) if split_col in df.columns else df
    if kind == "standard":
        fitted = _long(rows, features, keys).groupBy(*keys, "feature").agg(F.avg("v").alias("center"), F.stddev_pop("v").alias("scale"))
    elif kind == "robust":
        fitted = _by_quartiles(key_quartiles(rows, features, keys), keys)
    else:
        raise ValueError(f"unknown scaler {kind!r}; use standard or robust")
    return _spread_or_one(fitted)


def fit_pooled_scaler(df: DataFrame, features: list[str]) -> DataFrame:
    """``feature, center, scale`` of a robust scaler fitted on the ``train`` rows of all keys together."""
    q = F.percentile(F.col("v"), F.array(*map(F.lit, QUARTILES)))
    found = _long(df.where(F.col("split") == "train"), features, ()).groupBy("feature").agg(q.alias("q"))
    return _spread_or_one(_by_quartiles(found, ()))


def pooled_values(pooled: DataFrame) -> dict[str, tuple[float, float]]:
    """A key-less scaler (one row per feature) as ``{feature: (center, scale)}``; bounded by the feature count."""
    return {r["feature"]: (r["center"], r["scale"]) for r in pooled.select("feature", "center", "scale").collect()}


def transform(df: DataFrame, scaler: DataFrame, features: list[str], keys=("area",),
              fallback: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """``(x - center) / scale`` per key and feature; other columns pass through.

    Keys without a fitted scaler (an area with no training rows) use the
    ``fallback`` values when given, else their features become NULL.
    """
    wide = scaler.where(F.col(keys[0]).isNotNull()).groupBy(*keys).pivot("feature", features).agg(
        F.first(F.struct("center", "scale")))
    wide = wide.select(*keys, *[F.col(f).alias(f"_sc_{f}") for f in features])
    # One wide row per key holds two doubles per feature (about 1 KB for 67 features),
    # so 20,000 keys stay near 20 MB when broadcast; more keys take a shuffle join.
    j = df.join(wide, list(keys), "left")

    def scaled(c):
        center, scale = F.col(f"_sc_{c}.center"), F.col(f"_sc_{c}.scale")
        if fallback and c in fallback and fallback[c][0] is not None:
            center = F.coalesce(center, F.lit(float(fallback[c][0])))
            scale = F.coalesce(scale, F.lit(float(fallback[c][1] or 1.0)))
        return ((F.col(c) - center) / scale).alias(c)

    return j.select(*[scaled(c) if c in features else F.col(c) for c in df.columns])
