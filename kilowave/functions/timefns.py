"""Time-zone and calendar column expressions.

Instants are UTC; calendar fields are read from market-local wall time, given
per row by a time-zone column (IANA name), so one plan serves areas in
different zones and clock changes give 23- and 25-hour local days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, tz: Column | str) -> Column:
    """Market-local wall-clock time of a UTC instant (as a timestamp without zone)."""
    return F.from_utc_timestamp(_col(ts), _col(tz)).cast("timestamp_ntz")


def utc_offset_minutes(ts: Column | str, tz: Column | str) -> Column:
    """Offset of the zone from UTC at that instant, in minutes."""
    ts = _col(ts)
    local = F.from_utc_timestamp(ts, _col(tz))
    return ((F.unix_seconds(local) - F.unix_seconds(ts)) / 60).cast("int")


def iso_text(ts: Column | str, tz: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+HH:MM`` text of the local time with its offset."""
    off = utc_offset_minutes(ts, tz)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(off)
    offset = F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                      F.lpad((a % 60).cast("string"), 2, "0"))
    local = F.from_utc_timestamp(_col(ts), _col(tz))
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), offset)


def local_midnight(date_text: str, tz: Column | str) -> Column:
    """UTC instant of a local date or timestamp text in the row's zone."""
    return F.to_utc_timestamp(F.lit(date_text).cast("timestamp_ntz"), _col(tz))


def calendar_parts(ts: Column | str, tz: Column | str) -> dict[str, Column]:
    """Local hour, day_of_week (Monday = 0), month, day_of_year, quarter and is_weekend."""
    local = F.from_utc_timestamp(_col(ts), _col(tz))
    dow = F.weekday(local)
    return {
        "hour": F.hour(local).cast("int"),
        "day_of_week": dow.cast("int"),
        "month": F.month(local).cast("int"),
        "day_of_year": F.dayofyear(local).cast("int"),
        "quarter": F.quarter(local).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
    }


def year_length(ts: Column | str, tz: Column | str) -> Column:
    """365 or 366: days in the local calendar year."""
    local = F.from_utc_timestamp(_col(ts), _col(tz))
    return F.dayofyear(F.make_date(F.year(local), F.lit(12), F.lit(31)))


# Period of each calendar part for its sine/cosine encoding.
PERIODS = {"hour": 24, "day_of_week": 7, "month": 12, "quarter": 4}


def cyclical(value: Column, period: Column | float) -> tuple[Column, Column]:
    """``sin(2*pi*v/p)`` and ``cos(2*pi*v/p)``; NULL for NULL ``v``."""
    p = period if isinstance(period, Column) else F.lit(float(period))
    angle = F.lit(2 * math.pi) * value / p
    return F.sin(angle), F.cos(angle)


def calendar_cyclical(ts: Column | str, tz: Column | str,
                      parts=("hour", "day_of_week", "month", "day_of_year", "quarter")) -> dict[str, Column]:
    """``{part}_sin`` and ``{part}_cos`` for each requested part; unknown parts raise."""
    raw = calendar_parts(ts, tz)
    out: dict[str, Column] = {}
    for part in parts:
        if part == "day_of_year":
            period = year_length(ts, tz)
        elif part in PERIODS:
            period = PERIODS[part]
        else:
            raise ValueError(f"unknown calendar part {part!r}")
        s, c = cyclical(raw[part], period)
        out[f"{part}_sin"] = s
        out[f"{part}_cos"] = c
    return out
