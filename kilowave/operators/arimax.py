"""Regression with seasonal ARIMA errors, fitted for every area from sums.

Model per area, on standardised covariates ``x``::

    y_t = x_t' b + u_t
    phi(B) PHI(B^s) (1 - B)^d (1 - B^s)^D u_t = theta(B) THETA(B^s) e_t

Estimation follows Hannan and Rissanen (Biometrika, 1982), which needs only least squares, and so only sums
of products: of the differenced series for ``b``, then of the lagged regression errors ``w``.  A long
autoregression expresses the shocks ``e`` by lags of ``w``; the regression on lagged errors and shocks
therefore needs no further pass over the data, for one order or for many.

Sums are taken over blocks of hours that carry the few hours before them, so no task holds the history of
an area, and hours are told apart by time: a product that would reach across a gap is left out.  A fitted
model is a row of a table: coefficients and the last errors of its area.  Forecasts are made from that row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hours that one task adds up at a time.
BLOCK_HOURS = 4096
#: Lags of the long autoregression, beside those of a season.
LONG_AR = 20
#: Areas with fewer training rows get no model.
LEAST_ROWS = 200

MODEL = ("area string, status string, n long, b array<double>, ar array<double>, ma array<double>, sigma2 double, "
         "levels array<double>, shocks array<double>, last_hour long")


@dataclass(frozen=True)
class Order:
    """``(p, d, q)`` and a seasonal part ``(P, D, Q, s)``; ``s`` is zero without one."""

    p: int = 1
    d: int = 1
    q: int = 1
    P: int = 0
    D: int = 0
    Q: int = 0
    s: int = 0

    def __post_init__(self):
        if (self.P or self.D or self.Q) and self.s <= max(self.p, self.q, 1):
            raise ValueError("a season must be longer than the lags inside it")

    def difference(self) -> np.ndarray:
        """Coefficients of ``(1 - B)^d (1 - B^s)^D``."""
        out = np.ones(1)
        for lag in [1] * self.d + [self.s] * self.D:
            out = np.convolve(out, np.r_[1.0, np.zeros(lag - 1), -1.0])
        return out

    def lags(self, short: int, seasonal: int) -> list[int]:
        """Lags of a product of two polynomials of these degrees."""
        return [i + self.s * j for j in range(seasonal + 1) for i in range(short + 1) if i + j]

    def long_ar(self) -> int:
        return LONG_AR + self.s * max(self.P, self.Q)

    def reach(self) -> int:
        """Lags whose products a fit needs."""
        return max([*self.lags(self.p, self.P), self.long_ar() + max(self.lags(self.q, self.Q), default=0)])


def hour(ts: str = "ts") -> Column:
    return F.floor(F.unix_timestamp(ts) / 3600)


def products(rows: DataFrame, difference: np.ndarray, lags: int) -> DataFrame:
    """Per area and block, ``n`` and the summed products of ``v``, differenced, with itself at every lag up to ``lags``.

    ``rows`` has ``area, hour, v``, an array without NULL.
    """
    before = len(difference) - 1 + lags
    hours = max(BLOCK_HOURS, before)
    block = F.floor(F.col("hour") / hours)
    blocks = F.when(F.col("hour") % hours >= hours - before, F.array(block, block + 1)).otherwise(F.array(block))

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        v = np.full((hours + before, len(part["v"].iloc[0])), np.nan)
        v[part["hour"].to_numpy() - (int(part["block"].iloc[0]) * hours - before)] = np.stack(part["v"])
        length = hours + lags
        apart = sum(c * v[len(difference) - 1 - i :][:length] for i, c in enumerate(difference))
        z = np.hstack([apart[lags - i :][:hours] for i in range(lags + 1)])
        z = z[np.isfinite(z).all(axis=1)]
        return pd.DataFrame({"area": [part["area"].iloc[0]], "n": [len(z)], "total": [(z.T @ z).ravel()]})

    return (rows.withColumn("block", F.explode(blocks)).groupBy("area", "block")
            .applyInPandas(add_up, "area string, n long, total array<double>"))


def summed(parts: pd.DataFrame) -> tuple[np.ndarray, int]:
    total = np.sum(np.stack(parts["total"]), axis=0)
    width = round(len(total) ** 0.5)
    return total.reshape(width, width), int(parts["n"].sum())


def solved(total: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Least squares from summed products; directions without variance get no weight."""
    return np.linalg.lstsq(total, target, rcond=1e-10)[0]


def arma(total: np.ndarray, n: int, order: Order) -> dict | None:
    """ARMA coefficients of ``w`` by lag, from its summed products; None without a solution."""
    unit = np.eye(len(total))
    m = order.long_ar()
    long = solved(total[1 : m + 1, 1 : m + 1], total[1 : m + 1, 0])
    shock = lambda lag: unit[lag] - long @ unit[lag + 1 : lag + m + 1]
    at_ar, at_ma = order.lags(order.p, order.P), order.lags(order.q, order.Q)
    z = np.array([unit[i] for i in at_ar] + [shock(i) for i in at_ma]).reshape(-1, len(total))
    c = solved(z @ total @ z.T, z @ total[:, 0])
    sigma2 = float(total[0, 0] - c @ (z @ total[:, 0])) / n if n > len(c) else 0.0
    if not (np.isfinite(sigma2) and sigma2 > 1e-12 * total[0, 0] / max(n, 1)):
        return None
    found = dict(zip([("ar", i) for i in at_ar] + [("ma", i) for i in at_ma], c))

    def polynomial(kind: str, short: int, seasonal: int, sign: float) -> np.ndarray:
        one = np.r_[1.0, [sign * found[kind, i] for i in range(1, short + 1)]]
        other = np.zeros(order.s * seasonal + 1)
        other[0] = 1.0
        for j in range(1, seasonal + 1):
            other[order.s * j] = sign * found[kind, order.s * j]
        return np.convolve(stable(one), stable(other)) if kind == "ar" else np.convolve(one, other)

    return {"ar": polynomial("ar", order.p, order.P, -1.0), "ma": polynomial("ma", order.q, order.Q, 1.0), "sigma2": sigma2, "long": long}


def stable(polynomial: np.ndarray) -> np.ndarray:
    """The same polynomial, drawn in where its recursion would grow without bound."""
    radius = np.abs(np.roots(polynomial)).max(initial=0.0)
    return polynomial * min(1.0, 0.999 / max(radius, 1e-9)) ** np.arange(len(polynomial))


def scale(train: DataFrame, covariates: list[str]) -> DataFrame:
    """Per area, the number of training rows, and mean and spread of the covariates."""
    listed = lambda f: F.array(*[f(c) for c in covariates]).cast("array<double>")
    return train.groupBy("area").agg(F.count(F.lit(1)).alias("n_train"), listed(F.avg).alias("mean"), listed(F.stddev_pop).alias("spread"))


def standardised(rows: DataFrame, scales: DataFrame, covariates: list[str]) -> DataFrame:
    """Add ``hour`` and the array ``x``; a covariate that never changes is zero."""
    raw = F.array(*covariates).cast("array<double>")
    one = lambda at: F.when(F.get("spread", at) > 1e-9 * F.greatest(F.abs(F.get("mean", at)), F.lit(1e-9)),
                            (F.get(raw, at) - F.get("mean", at)) / F.get("spread", at)).otherwise(0.0)
    x = F.transform(F.sequence(F.lit(0), F.lit(len(covariates) - 1)), one) if covariates else raw
    return rows.join(scales, "area").withColumn("hour", hour()).withColumn("x", x)


def without_regression(train: DataFrame, difference: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Per area the regression coefficients ``b``, and the errors ``u`` of the training rows."""
    moments = products(train.select("area", "hour", F.concat("x", F.array("y")).alias("v")), difference, 0)

    def regression(parts: pd.DataFrame) -> pd.DataFrame:
        total, _ = summed(parts)
        return pd.DataFrame({"area": [parts["area"].iloc[0]], "b": [solved(total[:-1, :-1], total[:-1, -1])]})

    coefficients = moments.groupBy("area").applyInPandas(regression, "area string, b array<double>")
    return coefficients, train.join(coefficients, "area").select("area", "hour", (F.col("y") - dot("x", "b")).alias("u"))


def dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def fit(rows: DataFrame, covariates: list[str], order: Order = Order(), keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """One model for each area of ``area, ts, split, label`` and the covariates; see ``MODEL`` for the columns.

    ``status`` is ``ok``, ``short`` for areas with few training rows, or ``singular`` without a solution.
    ``mean`` and ``spread`` of the covariates are columns too.  ``keep`` may store what several passes read.
    """
    train = rows.where((F.col("split") == "train") & F.col("label").isNotNull())
    scales = keep(scale(train, covariates), "arimax-scales")
    enough = scales.where(F.col("n_train") >= LEAST_ROWS)
    ready = keep(standardised(train, enough, covariates).select("area", "hour", F.col("label").alias("y"), "x"), "arimax-rows")
    difference = order.difference()
    coefficients, errors = without_regression(ready, difference)
    coefficients, errors = keep(coefficients, "arimax-regression"), keep(errors, "arimax-errors")
    moments = products(errors.select("area", "hour", F.array("u").alias("v")), difference, order.reach())
    # the last hours of each area, enough for the longest recursion
    span = order.reach() + len(difference)
    ends = errors.groupBy("area").agg(F.max("hour").alias("last_hour"))
    tails = errors.join(ends, "area").where(F.col("hour") > F.col("last_hour") - span).join(coefficients, "area")

    def model(key: tuple, parts: pd.DataFrame, tail: pd.DataFrame) -> pd.DataFrame:
        total, n = summed(parts)
        found = arma(total, n, order) if n else None
        if found is None:
            return pd.DataFrame({"area": [key[0]], "status": ["singular"], "n": [n]}).reindex(columns=[c.split()[0] for c in MODEL.split(", ")])
        last = int(tail["last_hour"].iloc[0])
        levels = np.full(span, np.nan)
        levels[span - 1 - (last - tail["hour"].to_numpy())] = tail["u"]
        w = np.convolve(levels, difference, "valid")
        long, need = found["long"], len(found["ma"]) - 1
        shocks = [w[i] - long @ w[i - len(long) : i][::-1] if i >= len(long) else 0.0 for i in range(len(w) - need, len(w))]
        full = np.convolve(found["ar"], difference)
        return pd.DataFrame({"area": [key[0]], "status": ["ok"], "n": [n], "b": [tail["b"].iloc[0]], "ar": [full], "ma": [found["ma"]],
                             "sigma2": [found["sigma2"]], "levels": [pd.Series(levels).ffill().bfill().to_numpy()[-max(1, len(full) - 1) :]],
                             "shocks": [np.nan_to_num(np.array(shocks, dtype=float))], "last_hour": [last]})

    models = moments.groupBy("area").cogroup(tails.groupBy("area")).applyInPandas(model, MODEL)
    return scales.join(models, "area", "left").withColumn(
        "status", F.when(F.col("n_train") < LEAST_ROWS, "short").otherwise(F.coalesce("status", F.lit("singular"))))


def path(ar: np.ndarray, ma: np.ndarray, levels: np.ndarray, shocks: np.ndarray, steps: int) -> np.ndarray:
    """Expected errors 0, 1, ... ``steps`` hours past the last one; ``ar`` includes the differences."""
    u, e = list(levels), np.r_[shocks, np.zeros(steps)]
    for t in range(steps):
        level = -sum(c * u[-k] for k, c in enumerate(ar[1:], 1) if c)
        u.append(level + sum(c * e[len(shocks) + t - k] for k, c in enumerate(ma[1:], 1) if len(shocks) + t - k < len(shocks)))
    return np.array(u[len(levels) - 1 :])


def forecast(models: DataFrame, rows: DataFrame, covariates: list[str]) -> DataFrame:
    """``area, ts, prediction, status`` of rows with ``area, ts`` and the covariates, however far past the training."""
    known = standardised(rows.select("area", "ts", *covariates), models, covariates)
    known = known.withColumn("regression", dot("x", "b")).withColumn("block", F.floor(F.col("hour") / BLOCK_HOURS))
    state = ["ar", "ma", "levels", "shocks"]
    known = known.select("area", "ts", "block", "status", "regression", F.greatest(F.col("hour") - F.col("last_hour"), F.lit(0)).alias("ahead"), *state)

    def run(part: pd.DataFrame) -> pd.DataFrame:
        out = part[["area", "ts", "status"]].assign(prediction=np.nan)
        if part["status"].iloc[0] == "ok":
            ahead = part["ahead"].to_numpy(dtype=int)
            errors = path(*[part[c].iloc[0] for c in state], int(ahead.max()))
            out["prediction"] = part["regression"].to_numpy() + errors[ahead]
        return out

    scored = known.groupBy("area", "block").applyInPandas(run, "area string, ts timestamp, status string, prediction double")
    scored = scored.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))
    untold = rows.select("area", "ts").join(models.select("area"), "area", "left_anti").select(
        "area", "ts", F.lit(None).cast("double").alias("prediction"), F.lit("short").alias("status"))
    return scored.select("area", "ts", "prediction", "status").unionByName(untold)


def best_orders(rows: DataFrame, covariates: list[str], most: int = 3, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Per area, the order ``(p, 1, q)`` up to ``most`` with the lowest AIC, all taken from the same sums; ties go to smaller p, then q."""
    train = rows.where((F.col("split") == "train") & F.col("label").isNotNull())
    scales = keep(scale(train, covariates), "arimax-scales")
    ready = keep(standardised(train, scales.where(F.col("n_train") >= LEAST_ROWS), covariates).select(
        "area", "hour", F.col("label").alias("y"), "x"), "arimax-rows")
    difference = Order().difference()
    _, errors = without_regression(ready, difference)
    moments = products(errors.select("area", "hour", F.array("u").alias("v")), difference, LONG_AR + most)

    def rank(parts: pd.DataFrame) -> pd.DataFrame:
        total, n = summed(parts)
        fits = [(p, q, arma(total, n, Order(p, 1, q)) if n else None) for p in range(most + 1) for q in range(most + 1)]
        scores = [(n * np.log(f["sigma2"]) + 2 * (p + q + len(covariates) + 1), p, q) for p, q, f in fits if f]
        aic, p, q = min(scores, default=(None, None, None))
        return pd.DataFrame({"area": [parts["area"].iloc[0]], "p": [p], "q": [q], "aic": [aic]})

    found = moments.groupBy("area").applyInPandas(rank, "area string, p int, q int, aic double")
    return scales.select("area").join(found, "area", "left").select("area", "p", F.lit(1).alias("d"), "q", "aic")
