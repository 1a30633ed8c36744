"""Gap handling on panel columns: forward fill, linear interpolation, drop, zero.

Limits count rows of each area's series in time order, not hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowave import SERIES


def _w(keys, order):
    return Window.partitionBy(*keys).orderBy(order)


def forward_fill(df: DataFrame, columns=SERIES, limit: int | None = 24, keys=("area",), order: str = "ts") -> DataFrame:
    """A NULL takes the latest non-NULL value at most ``limit`` rows earlier (``None``: unlimited).

    Leading gaps and the rest of longer gaps stay NULL.
    """
    lo = Window.unboundedPreceding if limit is None else -int(limit)
    frame = _w(keys, order).rowsBetween(lo, 0)
    cols = [c for c in columns if c in df.columns]
    fills = {c: F.last(F.col(c), ignorenulls=True).over(frame) for c in cols}
    return df.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in df.columns])


def interpolate_linear(df: DataFrame, columns=SERIES, limit: int | None = 24, keys=("area",),
                       order: str = "ts") -> DataFrame:
    """Linear interpolation in row position, filling at most the first ``limit`` rows of a gap.

    The slope spans the whole gap.  A trailing gap repeats the last value for
    up to ``limit`` rows; a leading gap stays NULL.  The next valid value comes
    from a running frame in descending order, which stays linear in cost.
    """
    cols = [c for c in columns if c in df.columns]
    asc = _w(keys, order)
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    pos = df.withColumn("_pos", F.row_number().over(asc))
    prev = {c: F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))),
                      ignorenulls=True).over(asc.rowsBetween(Window.unboundedPreceding, 0)) for c in cols}
    pos = pos.select("*", *[prev[c].alias(f"_prev_{c}") for c in cols])
    nxt = {c: F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))),
                     ignorenulls=True).over(desc.rowsBetween(Window.unboundedPreceding, 0)) for c in cols}
    pos = pos.select("*", *[nxt[c].alias(f"_next_{c}") for c in cols])
    lim = None if limit is None else int(limit)

    def filled(c):
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        dist = F.col("_pos") - p["p"]
        within = F.lit(True) if lim is None else dist <= lim
        inner = p["v"] + (n["v"] - p["v"]) * dist / (n["p"] - p["p"])
        return (F.when(F.col(c).isNotNull(), F.col(c))
                .when(p.isNotNull() & n.isNotNull() & within, inner)
                .when(p.isNotNull() & n.isNull() & within, p["v"]))

    return pos.select(*[filled(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_missing(df: DataFrame, columns=SERIES) -> DataFrame:
    """Rows where none of ``columns`` is NULL."""
    return df.dropna(how="any", subset=[c for c in columns if c in df.columns])


def fill_zero(df: DataFrame, columns=SERIES) -> DataFrame:
    """Every NULL among ``columns`` becomes 0; row count unchanged."""
    return df.fillna(0.0, subset=[c for c in columns if c in df.columns])
