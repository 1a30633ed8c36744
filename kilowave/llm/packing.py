"""Pack documents into padded batches with optimal length buckets.

A batch pads its documents to the length of its bucket.  Dynamic programming over the histogram of
all lengths finds the bucket boundaries with the least padding.  Long lengths that differ by less than
one part in ``STEPS`` are never cut apart, so the padding is the least up to that step; every boundary
is the length of a document.  Inside a bucket, batches hold as many documents as the token budget
allows at the bucket's length.

Results for odd input: a NULL or empty text has length 0 and needs no padding (bucket 0 where all
texts are empty, else the shortest bucket); a document longer than the budget is a batch of its own,
whole; repeated rows are packed each; an empty table gives no batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import tables

#: Number of length buckets.
BUCKETS = 16
#: Tokens of a batch, padding included.
BATCH_TOKENS = 65_536
#: Lengths up to twice this are told apart exactly, longer ones to one part in this many.
STEPS = 128


def stepped(length: str):
    """Round a length up so that it has few distinct values: at most ``STEPS`` per doubling."""
    n = F.col(length)
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(n, F.lit(1)))) - int(np.log2(STEPS)), F.lit(0)))
    return (F.ceil(n / step) * step).cast("long")


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least ``sum(bound - length)``.

    ``lengths`` ascend.  ``cost[j]`` is the least padded volume of the lengths up to ``j``; one more
    bucket per pass.
    """
    n = len(lengths)
    if n == 0:
        return []
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = lengths * total[1:]
    cuts = []
    for _ in range(min(buckets, n) - 1):
        before = np.concatenate([[0.0], cost])
        best, cut = np.empty(n), np.empty(n, dtype=int)
        for j in range(n):
            with_cut = before[: j + 1] + lengths[j] * (total[j + 1] - total[: j + 1])
            cut[j] = int(np.argmin(with_cut))
            best[j] = with_cut[cut[j]]
        cuts.append(cut)
        cost = best
    ends, j = [n - 1], n - 1
    for cut in reversed(cuts):
        if cut[j] == 0:
            break
        j = cut[j] - 1
        ends.append(j)
    return [int(lengths[j]) for j in reversed(ends)]


def pack(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add ``length, bucket, batch, slot, padding`` to the id of each document.

    ``bucket`` is the length to which the batch is padded; batches are numbered from 0 inside a
    bucket and slots inside a batch.  Only the histogram, of a bounded number of distinct lengths,
    comes to the driver.
    """
    lengths = tables.store(docs.select("doc_id", tables.word_count("text").alias("length")), "pack-lengths")
    histogram = (lengths.groupBy(stepped("length").alias("upto")).agg(F.count(F.lit(1)).alias("count"), F.max("length").alias("longest"))
                 .orderBy("upto").toPandas())
    bounds = boundaries(histogram["longest"].to_numpy(dtype=float), histogram["count"].to_numpy(dtype=float), buckets) or [0]
    bucket = F.element_at(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b >= F.col("length")), 1)
    rows = lengths.withColumn("bucket", bucket)
    # a fixed number of rows per part, however many documents a bucket holds
    parts = max(1, int(histogram["count"].sum() // 50_000))
    rows = tables.numbered(rows, ["bucket"], F.pmod(F.xxhash64("doc_id"), F.lit(parts)), [F.col("doc_id"), F.col("length")], "place")
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest(F.col("bucket"), F.lit(1))), F.lit(1)).cast("long")
    return rows.select("doc_id", "length", "bucket", F.floor(F.col("place") / room).alias("batch"),
                       (F.col("place") % room).alias("slot"), (F.col("bucket") - F.col("length")).alias("padding"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch and slot of every document."""
    return pack(tables.read(spark, tables_dir, "documents"))
