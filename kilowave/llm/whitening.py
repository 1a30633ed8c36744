"""Whitening of embeddings: leading principal components, scaled to unit variance.

The leading eigenvalues of the covariance are found by spectrum slicing: the pivots of an LDL' factorisation
of ``V - shift`` tell how many eigenvalues lie above the shift, so halving an interval isolates the one of
a wanted number.  Rayleigh quotient iteration then converges on it, and two more counts certify that the
result has that number.

Components are whole numbers with a large common offset, so sums are exact and every product is taken
after centring.  Only sums and covariances, whose size is the width of a vector, come to the driver.

Results for odd input: vectors that are NULL or hold a NULL or a non-finite entry are left out; shorter
vectors count as ending in zeros; repeated rows count each; a NULL id stays; components without variance
can't be scaled and are left out, so equal vectors, one vector or an empty table give no rows;
``deviation`` is NULL where it exceeds a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import tables

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Eigenvalues are certified to this part of the largest possible one.
PRECISION = 1e-12


def negatives(matrix: np.ndarray) -> int:
    """Number of negative eigenvalues, from the pivots of an LDL' factorisation with complete pivoting."""
    rest, found = matrix.astype(float).copy(), 0
    while len(rest):
        diagonal, off = np.abs(rest.diagonal()), np.abs(np.tril(rest, -1))
        i, (p, q) = int(diagonal.argmax()), np.unravel_index(int(off.argmax()), off.shape)
        if diagonal[i] == off[p, q] == 0:
            break
        # a pair of rows is the pivot where no single entry is large enough; it has one eigenvalue of each sign
        chosen = [i] if diagonal[i] >= 0.64 * off[p, q] else [p, q]
        found += 1 if len(chosen) == 2 else int(rest[i, i] < 0)
        left = np.delete(np.arange(len(rest)), chosen)
        beside = rest[np.ix_(left, chosen)]
        rest = rest[np.ix_(left, left)] - beside @ np.linalg.solve(rest[np.ix_(chosen, chosen)], beside.T)
    return found


def refined(matrix: np.ndarray, near: float, others: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration finds from ``near``, at right angles to ``others``."""
    vector, shift = start, near
    size = np.abs(matrix).sum(1).max()
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + 1e-15 * size) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - others.T @ (others @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if step >= 2:  # the first steps keep the shift, to settle on the eigenvector nearest to it
            shift = value
        if step >= 3 and np.linalg.norm(matrix @ vector - value * vector) <= 4e-16 * size * len(matrix) ** 0.5:
            break
    return value, vector


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, falling, and their unit eigenvectors as rows."""
    width, size = len(matrix), float(np.abs(matrix).sum(1).max(initial=0.0))
    above = lambda shift: negatives(shift * np.eye(width) - matrix)
    slack = PRECISION * size
    draw = np.random.default_rng(0)
    values, vectors = [], np.empty((0, width))
    for number in range(1, min(count, width) + 1):
        low, high = 0.0, (values[-1] if values else size) + 2 * slack
        if size == 0 or above(slack) < number:
            break
        while True:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
            alone = above(low) == number and above(high) == number - 1
            if not alone and high - low > slack / 4:
                continue
            value, vector = refined(matrix, (low + high) / 2, vectors, draw.standard_normal(width))
            if above(value - slack) >= number > above(value + slack) or high - low <= slack / 4:
                break
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def sums(rows: DataFrame, column: str) -> np.ndarray:
    """Sum of every entry of an array column."""
    found = rows.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return np.array([r["total"] for r in found])


def matrix_of(arrays: pd.Series, width: int, fill) -> np.ndarray:
    return np.array([v if len(v) == width else np.pad(v, (0, width - len(v)), constant_values=fill) for v in arrays]).reshape(-1, width)


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int, fill=0) -> np.ndarray:
    """Covariance with divisor ``n``: each task adds up centred products, and only its sum is shuffled."""
    width = len(mean)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = matrix_of(batch[column], width, fill) - mean
            total += centred.T @ centred
        yield pd.DataFrame({"row": np.arange(width), "products": list(total)})

    parts = rows.select(column).mapInPandas(products, "row int, products array<double>").select("row", F.posexplode("products"))
    cells = parts.groupBy("row", "pos").agg(F.sum("col").alias("total")).toPandas()
    out = np.zeros((width, width))
    out[cells["row"], cells["pos"]] = cells["total"] / n
    return (out + out.T) / 2


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for ``vec_id, embedding``.

    One row for each vector and component.  ``deviation`` is the exact squared distance of ``n`` times
    the vector from the sum of all; ``explained`` is the component's share of the variance;
    ``identity_error`` is how far the covariance of the whitened vectors is from the identity.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("long") + OFFSET)
    rows = tables.store(vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", whole.alias("x")), "whole-vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    padded = F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), width - F.size("x")))
    total = sums(rows.select(padded.alias("x")), "x").astype(object)
    mean = np.array([float(s) / n for s in total])
    spread = covariance(rows, "x", mean, n, OFFSET) if width else np.zeros((0, 0))
    values, axes = leading(spread, components)

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix_of(batch["x"], width, OFFSET)
            white = (x - mean) @ axes.T / np.sqrt(values)
            largest = n * int(np.abs(x).max(initial=0)) + max((abs(int(s)) for s in total), default=0)
            apart = n * x - total.astype("i8") if largest < 1 << 63 else n * x.astype(object) - total
            far = int(np.abs(apart).max(initial=0))
            exact = apart if far * far * width < 1 << 63 else apart.astype(object)
            squares = [int(v) if v < 1 << 63 else None for v in (exact * exact).sum(1)]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": pd.array(squares, "Int64"), "white": list(white)})

    if not len(values):
        rows = rows.limit(0)
    white = tables.store(rows.mapInPandas(projected, "vec_id long, deviation long, white array<double>"), "white-vectors")
    error = 0.0
    if len(values):
        centre = sums(white, "white") / n
        error = float(np.abs(covariance(white, "white", centre, n) - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(v / spread.trace())) for v in values]) if len(values) else F.array(F.lit(0.0))
    return (white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whiten(tables.read(spark, tables_dir, "embeddings"))
