"""Market-structure column expressions: renewables, residual load, ratios.

Each builder takes the columns present in the frame and returns named
expressions; an output whose inputs are absent is skipped, so the feature set
follows the series an area actually has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowave.functions.values import pct_of


def _term(cols: list[str], name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0)) if name in cols else F.lit(0.0)


def renewable_totals(cols: list[str]) -> dict[str, Column]:
    """``total_renewable`` and ``total_wind``; a missing term counts as 0."""
    wind = _term(cols, "wind_onshore") + _term(cols, "wind_offshore")
    return {"total_renewable": wind + _term(cols, "solar"), "total_wind": wind}


def residual_load(cols: list[str], load: str = "load_forecast") -> dict[str, Column]:
    """Load minus renewables, absolute and as a percentage of load."""
    if load not in cols:
        return {}
    total = renewable_totals(cols)["total_renewable"]
    resid = F.col(load) - total
    return {"residual_load": resid, "residual_load_pct": pct_of(resid, F.col(load))}


def renewable_ratios(cols: list[str], load: str = "load_forecast") -> dict[str, Column]:
    """Renewable penetration and per-source shares of load, in percent."""
    if load not in cols:
        return {}
    out = {"renewable_penetration": pct_of(renewable_totals(cols)["total_renewable"], F.col(load))}
    for src, name in (("wind_onshore", "wind_onshore_ratio"), ("wind_offshore", "wind_offshore_ratio"),
                      ("solar", "solar_ratio")):
        if src in cols:
            out[name] = pct_of(F.col(src), F.col(load))
    return out


def hour_interactions(cols: list[str], hour: Column, load: str = "load_forecast") -> dict[str, Column]:
    """Residual load, solar and total wind multiplied by the local hour (0-23)."""
    out = {}
    resid = residual_load(cols, load)
    if resid:
        out["residual_load_x_hour"] = resid["residual_load"] * hour
    if "solar" in cols:
        out["solar_x_hour"] = F.col("solar") * hour
    out["wind_x_hour"] = renewable_totals(cols)["total_wind"] * hour
    return out


def capacity_factors(capacity: dict[str, Column]) -> dict[str, Column]:
    """``{series}_capacity_factor = 100 * x / capacity``, not clipped; NULL on 0 or NULL capacity."""
    return {f"{s}_capacity_factor": pct_of(F.col(s), cap) for s, cap in capacity.items()}


def penetration_flags(penetration: Column, high: float = 50.0, very_high: float = 75.0) -> dict[str, Column]:
    """0/1 flags for penetration strictly above the thresholds; NULL gives 0."""
    return {
        "high_renewable_penetration": F.when(penetration > high, 1).otherwise(0),
        "very_high_renewable_penetration": F.when(penetration > very_high, 1).otherwise(0),
    }
