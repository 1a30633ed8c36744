"""Exact top-k search by inner product over an impact-ordered index.

Components are quantised to integers.  The index of a block of vectors keeps its postings in
segments by the size of the component, the largest impacts first.  A search adds up one segment at
a time for a block of queries.  After each, the lengths of what is still missing bound every score
from both sides; once few vectors can still be among the best, the search stops and those are
scored exactly.  If that can never be shown, all segments are read, and the scores are exact anyway.

Queries and vectors meet block by block, so the memory of a task does not grow with the table.

Results for odd input: vectors that are NULL or hold a NULL or a non-finite component take no part;
shorter vectors count as ending in zeros; rows that repeat an id are candidates each, but never for
a query of that id; a NULL id takes no part; an empty table gives no hits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowave.llm import tables

SCALE = 64
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000


def segments(x: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into parts of falling impact, each from one power of two to the next."""
    level = np.frexp(np.abs(x))[1]
    return [np.where(level == n, x, 0.0) for n in sorted(set(np.unique(level).tolist()) - {0}, reverse=True)]


def best(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int, few: float = 0.05):
    """The exact ``k`` best of ``x`` for each query, ties to the smaller id: ``query, id, score`` arrays."""
    parts = segments(x)
    missing = [np.sqrt(np.square(x - sum(parts[: n + 1])).sum(1)) for n in range(len(parts))]
    found = []
    for at in range(0, len(queries), 256):
        q, own = queries[at : at + 256], query_ids[at : at + 256, None] == ids
        length, scores, may = np.sqrt(np.square(q).sum(1))[:, None], np.zeros((len(q), len(x))), ~own
        for part, rest in zip(parts, missing):
            scores += q @ part.T
            if len(x) > k:
                slack = length * rest + 1e-6
                surely = np.where(own, -np.inf, scores - slack)
                may = ~own & (scores + slack >= np.partition(surely, -k, axis=1)[:, -k, None])
                if may.mean() <= few:
                    break
        for i, row in enumerate(may):
            at_row = np.flatnonzero(row)
            exact = (x[at_row] @ q[i]).astype(np.int64)
            first = np.lexsort((ids[at_row], -exact))[:k]
            found.append((np.full(len(first), query_ids[at + i]), ids[at_row][first], exact[first]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.array([], dtype=np.int64),) * 3


def search(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id, embedding``.
    """
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = tables.store(vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
                        .select("vec_id", whole.alias("x")), "quantised")
    n, n_queries = rows.count(), rows.where(is_query).count()
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_QUERIES))
    deal = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = rows.withColumn("block", deal(blocks)).withColumn("query_block", every(query_blocks))
    asked = rows.where(is_query).withColumn("query_block", deal(query_blocks)).withColumn("block", every(blocks))

    def hits(query: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) for part in (query, block) for v in part["x"]), default=0)
        matrix = lambda part: np.array([np.pad(v, (0, width - len(v))) for v in part["x"]], dtype=float).reshape(-1, width)
        found = best(matrix(query), query["vec_id"].to_numpy(), matrix(block), block["vec_id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["block", "query_block"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(hits, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return search(tables.read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
