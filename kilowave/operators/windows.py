"""Row-based window features per series: lags, rolling and expanding statistics.

All frames count rows of the (area) series in time order and trail, including
the current row.  After incomplete rows are dropped, k rows back may be more
than k hours back; ``lag_alignment`` in ``quality`` measures where.

Builders return ``{name: Column}`` so a pipeline can put every window
expression over the same partitioning and ordering in one ``select``: Spark
then plans one shuffle, one sort and one Window operator for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROLLING_FUNCTIONS = ("mean", "std", "min", "max")
EXPANDING_FUNCTIONS = ("mean", "std")


def series_window(keys=("area",), order: str = "ts") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def _fill(c: Column, fill) -> Column:
    return c if fill is None else F.coalesce(c, F.lit(float(fill)))


def lag_of(c: Column, k: int, w: WindowSpec) -> Column:
    """Value ``k`` rows earlier (``k`` < 0 looks ahead; 0 is the value itself)."""
    if k == 0:
        return c
    return F.lag(c, k).over(w) if k > 0 else F.lead(c, -k).over(w)


def check_columns(cols: list[str], wanted) -> None:
    missing = [c for c in wanted if c not in cols]
    if missing:
        raise ValueError(f"unknown columns {missing}")


def lag_features(cols: list[str], columns, lags, fill=None, w: WindowSpec | None = None) -> dict[str, Column]:
    """``{col}_lag_{k}``; every NULL result (warm-up or a NULL value) takes ``fill``."""
    check_columns(cols, columns)
    w = w or series_window()
    return {f"{c}_lag_{k}": _fill(lag_of(F.col(c), k, w), fill) for c in columns for k in lags}


def _rolling(c: Column, fn: str, frame: WindowSpec) -> Column:
    if fn == "mean":
        return F.avg(c).over(frame)
    if fn == "std":
        return F.stddev_samp(c).over(frame)
    if fn == "min":
        return F.min(c).over(frame)
    if fn == "max":
        return F.max(c).over(frame)
    if fn == "median":
        return F.percentile(c, 0.5).over(frame)
    raise ValueError(f"unknown rolling function {fn!r}")


def rolling_stats(cols: list[str], columns, windows, functions=ROLLING_FUNCTIONS, min_periods=None, fill=None,
                  w: WindowSpec | None = None) -> dict[str, Column]:
    """``{col}_rolling_{n}_{fn}`` over the last ``n`` rows, gated by ``min_periods`` non-NULL values.

    ``min_periods`` defaults to ``n``; ``fill`` replaces the remaining NULLs.
    """
    check_columns(cols, columns)
    w = w or series_window()
    out = {}
    for c in columns:
        for n in windows:
            frame = w.rowsBetween(-(n - 1), 0)
            need = n if min_periods is None else min_periods
            enough = F.count(F.col(c)).over(frame) >= need
            for fn in functions:
                out[f"{c}_rolling_{n}_{fn}"] = _fill(F.when(enough, _rolling(F.col(c), fn, frame)), fill)
    return out


def difference_features(cols: list[str], columns, periods, fill=None, w: WindowSpec | None = None) -> dict[str, Column]:
    """``{col}_diff_{p} = x[t] - x[t-p]``, then ``fill`` for NULL results."""
    check_columns(cols, columns)
    w = w or series_window()
    return {f"{c}_diff_{p}": _fill(F.col(c) - lag_of(F.col(c), p, w), fill) for c in columns for p in periods}


def expanding_stats(cols: list[str], columns, functions=EXPANDING_FUNCTIONS, min_periods: int = 1,
                    w: WindowSpec | None = None) -> dict[str, Column]:
    """``{col}_expanding_{fn}`` from the first row, NULL until ``min_periods`` values (std until two)."""
    check_columns(cols, columns)
    w = (w or series_window()).rowsBetween(Window.unboundedPreceding, 0)
    out = {}
    for c in columns:
        enough = F.count(F.col(c)).over(w) >= min_periods
        for fn in functions:
            if fn not in ("mean", "std", "min", "max"):
                raise ValueError(f"unknown expanding function {fn!r}")
            out[f"{c}_expanding_{fn}"] = F.when(enough, _rolling(F.col(c), fn, w))
    return out


def price_spread(cols: list[str], price: str = "price", windows=(24, 168), w: WindowSpec | None = None) -> dict[str, Column]:
    """Price minus, range of, position in and variation of its trailing window (at least one value)."""
    check_columns(cols, [price])
    w = w or series_window()
    x = F.col(price)
    out = {}
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        mean, lo, hi, sd = (F.avg(x).over(frame), F.min(x).over(frame), F.max(x).over(frame),
                            F.stddev_samp(x).over(frame))
        out[f"price_spread_{n}h"] = x - mean
        out[f"price_range_{n}h"] = hi - lo
        out[f"price_position_{n}h"] = F.try_divide(x - lo, hi - lo + F.lit(1e-6))
        out[f"price_cv_{n}h"] = F.try_divide(sd, mean + F.lit(1e-6))
    return out


def load_forecast_error(cols: list[str], forecast: str = "load_forecast", actual: str = "actual_load",
                        windows=(24, 168), w: WindowSpec | None = None) -> dict[str, Column]:
    """Signed load forecast error and its trailing mean absolute value and mean; empty if an input is absent."""
    if forecast not in cols or actual not in cols:
        return {}
    w = w or series_window()
    e = F.col(forecast) - F.col(actual)
    out = {"load_forecast_error": e}
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        out[f"load_mae_{n}h"] = F.avg(F.abs(e)).over(frame)
        out[f"load_bias_{n}h"] = F.avg(e).over(frame)
    return out


def future_covariates(cols: list[str], columns=("load_forecast",), horizon: int = 24,
                      w: WindowSpec | None = None) -> dict[str, Column]:
    """``{col}_future``: the value ``horizon`` rows later; absent columns are skipped."""
    w = w or series_window()
    return {f"{c}_future": F.lead(F.col(c), horizon).over(w) for c in columns if c in cols}


def horizon_label(df: DataFrame, target: str = "price", horizon: int = 24, keys=("area",)) -> DataFrame:
    """``label`` = target ``horizon`` rows later; rows without a label and the target are dropped."""
    w = series_window(keys)
    return df.withColumn("label", F.lead(F.col(target), horizon).over(w)).where(
        F.col("label").isNotNull()).drop(target)
