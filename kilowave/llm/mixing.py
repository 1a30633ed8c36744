"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target number of words.  A document's expected number of copies is its source's
target over its source's size, which is rarely whole.  Pivotal rounding makes it whole: two
documents with fractional copies trade words, one gaining what the other gives, until one of them
has a whole number of copies; the other goes on to meet the next document.  Which way the words
flow is drawn so that the expected copies stay as they were.  The words taken from a source never
change by more than the single document that is left at the end.

The trades run as a reduction tree: documents of a source are dealt to groups of bounded size, each
group ends with at most one fractional document, and these meet again in fewer groups, until one
is left per source.

Results for odd input: a NULL text has size 0 and is taken 0 times; a NULL source is a source of
its own; repeated rows are documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowave.llm import tables

#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words.
VOLUME = 1.5
#: Most copies of a source, on average.
MAX_COPIES = 2.0
#: Documents whose trades run in one task.
GROUP_ROWS = 20_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, volume: float = VOLUME, max_copies: float = MAX_COPIES) -> DataFrame:
    """One row per source: ``source, source_size, n_docs, target``.

    Targets are the smaller of ``max_copies * source_size`` and ``weight * level``, with the one
    level at which they add up to the volume.  Sources reach their cap in the order of cap over
    weight, so running sums in that order give the level.  The windows hold one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    per = (per.withColumn("weight", F.element_at(listed, (F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1).cast("int")))
           .withColumn("cap", F.col("source_size") * float(max_copies))
           .withColumn("wanted", F.least(F.lit(float(volume)), F.lit(float(max_copies))) * F.sum("source_size").over(everything)))
    full_at = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onwards = full_at.rowsBetween(Window.unboundedPreceding, -1), full_at.rowsBetween(0, Window.unboundedFollowing)
    # the level if exactly the sources before this one are full; the first that it does not fill is the right one
    level = (F.col("wanted") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
    per = per.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    target = F.coalesce(F.least(F.col("cap"), open_level["level"] * F.col("weight")), F.col("cap"))
    return per.select("source", "source_size", "n_docs", target.alias("target"))


def trade(size: np.ndarray, copies: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round ``copies`` pivotally; at most one entry stays fractional.  ``sum(size * copies)`` is kept."""
    whole = np.floor(copies + 1e-9)
    part = np.clip(copies - whole, 0.0, 1.0)
    part[part < 1e-9] = 0.0
    held, p = -1, 0.0
    for i in np.flatnonzero(part):
        if held < 0:
            held, p = i, part[i]
            continue
        q, a, b = part[i], float(size[held]), float(size[i])
        up = min((1 - p) * a, q * b)      # words that can flow from the new document to the held one
        down = min(p * a, (1 - q) * b)    # and back
        flow = up if draws[i] * (up + down) < down else -down
        p, q = p + flow / a, q - flow / b
        for at, x in ((held, p), (i, q)):
            part[at] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        held = next((at for at in (i, held) if 0 < part[at] < 1), -1)
        p = part[held] if held >= 0 else 0.0
    return whole + part


def _rounded(pdf: pd.DataFrame) -> pd.DataFrame:
    # large documents trade first, so what is left over at the end is small
    pdf = pdf.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], kind="stable")
    pdf["copies"] = trade(pdf["size"].to_numpy(), pdf["copies"].to_numpy(), pdf["draw"].to_numpy())
    return pdf


def mix(docs: DataFrame, seed: int = 7, group_rows: int = GROUP_ROWS, **targets) -> DataFrame:
    """Copies of each document: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` has ``doc_id, text, source``; further columns are ignored.
    """
    sizes = tables.store(docs.select("doc_id", "source", tables.word_count("text").alias("size")), "mix-sizes")
    per = tables.store(source_targets(sizes, **targets), "mix-targets")
    same = sizes["source"].eqNullSafe(per["source"])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 30)) / float(1 << 30)
    rows = (sizes.join(per, same).select(
        "doc_id", sizes["source"], "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("copies"),
        draw.alias("draw"),
        F.ceil(F.col("n_docs") / group_rows).alias("groups")))
    largest = per.agg(F.max("n_docs")).first()[0] or 0
    groups = -(-largest // group_rows)
    done = []
    while True:
        group = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "draw"), F.col("groups"))
        rounded = tables.store(rows.withColumn("part", group).groupBy("source", "part")
                               .applyInPandas(_rounded, rows.withColumn("part", group).schema).drop("part"), "mix-round")
        fractional = F.col("copies") != F.floor("copies")
        if groups <= 1:
            break
        done.append(rounded.where(~fractional))
        rows = rounded.where(fractional).withColumn("groups", F.ceil(F.col("groups") / group_rows))
        groups = -(-groups // group_rows)
    # the one document left per source rounds by its own draw
    final = rounded.withColumn("copies", F.floor("copies") + (F.col("draw") < F.col("copies") - F.floor("copies")).cast("int"))
    for part in done:
        final = final.unionByName(part)
    return final.select("doc_id", "source", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies, columns unchanged."""
    copies = mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(F.max("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, and its source's size and target in words."""
    taken = mix(tables.read(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")
