"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("feed_points", "feed_batches", "areas", "holidays", "model_bundles", "tuning_trials")


def duck(tables_dir: str, sql: str, batches: str = "true") -> pd.DataFrame:
    """Result of ``sql``; with a condition ``batches`` it sees only the fetches that meet it, and their lines."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    if batches != "true":
        con.execute(f"CREATE OR REPLACE VIEW feed_batches AS SELECT * FROM read_parquet('{tables_dir}/feed_batches.parquet') WHERE {batches}")
        con.execute(f"CREATE OR REPLACE VIEW feed_points AS SELECT * FROM read_parquet('{tables_dir}/feed_points.parquet') "
                    "WHERE batch_id IN (SELECT batch_id FROM feed_batches)")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_convert(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_pdf: pd.DataFrame, columns=None, rel: float = 1e-6) -> None:
    columns = list(columns or spark_df.columns)
    left = rows_of(spark_df.select(*columns).toPandas(), columns)
    right = rows_of(duck_pdf, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
