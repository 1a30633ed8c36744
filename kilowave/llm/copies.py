"""Find exact copies of texts through content-defined chunk recipes.

A text is cut where its content says so: at the first line end after ``SHORTEST`` characters, or
after ``LONGEST`` where no line ends.  A chunk's identifier is its 64-bit hash.  The distinct chunks
are gathered once, copies of a chunk being merged before they move, to verify that no two of them
share an identifier; chunks that do are spelled out in full.  From then on a text is its recipe, the
ordered list of its chunks' identifiers, and texts are equal exactly when their recipes are.  Long
texts move once, as distinct chunks, and never again.

Results for odd input: a NULL text counts as empty, and empty texts are copies of each other; rows
that repeat an id and a text share one result; a NULL id is smaller than any other; other columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import tables

SHORTEST, LONGEST = 256, 4096


def identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def chunks(text: Column) -> Column:
    """The content-defined chunks of a text, in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{{SHORTEST},{LONGEST}}}?\\n|.{{1,{LONGEST}}}"), F.lit(0))


def recipes(docs: DataFrame, identify: Callable[[Column], Column] = identifier) -> DataFrame:
    """``doc_id, text_sha256, recipe, spelled`` per row; the last two are equal exactly for equal texts."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), chunks(F.col("text")).alias("chunks"))
    listed = tables.store(cut.select("doc_id", "text_sha256", F.transform("chunks", identify).alias("recipe")), "recipes")
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    shared = tables.store(distinct.groupBy(identify(F.col("chunk")).alias("shared")).count().where("count > 1").select("shared"),
                          "shared-identifiers")
    nothing = F.array().cast("array<struct<pos:int,chunk:string>>")
    if shared.isEmpty():
        return listed.withColumn("spelled", nothing)
    placed = cut.select("doc_id", "text_sha256", F.posexplode("chunks").alias("pos", "chunk"))
    spelled = (placed.join(shared, identify(F.col("chunk")) == F.col("shared"), "left_semi")
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
               .agg(F.array_sort(F.collect_set(F.struct("pos", "chunk"))).alias("spelled")))
    return (listed.join(spelled, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha")), "left")
            .drop("_id", "_sha").withColumn("spelled", F.coalesce("spelled", nothing)))


def copy_groups(docs: DataFrame, identify: Callable[[Column], Column] = identifier) -> DataFrame:
    """For every row: which copy of its text stays (largest id), and how many there are."""
    listed = recipes(docs, identify)
    groups = (listed.groupBy(F.col("recipe").alias("_recipe"), F.col("spelled").alias("_spelled"))
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    same = (F.col("recipe") == F.col("_recipe")) & (F.col("spelled") == F.col("_spelled"))
    return listed.join(groups, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
        F.size("recipe").alias("n_chunks"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, columns unchanged."""
    # one key for the join and for repeated rows, so that texts move once
    key = lambda sha: F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), sha)
    kept = copy_groups(docs).where("kept").select(key(F.col("text_sha256")).alias("_kept"))
    named = docs.withColumn("_key", key(F.sha2(F.coalesce("text", F.lit("")), 256)))
    return named.join(kept, F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).drop("_key")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return copy_groups(tables.read(spark, tables_dir, "documents"))
