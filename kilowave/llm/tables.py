"""Readers and small building blocks that the text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave import workspace

#: A word is a maximal run of characters other than space, tab, newline, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that a lost executor costs no upstream work."""
    return workspace.materialize(df, workspace.new_dir(df.sparkSession, name))


def store_in_buckets(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``store``, in as many buckets of ``key`` as the session has shuffle partitions: joins on ``key`` leave these rows in place."""
    spark = df.sparkSession
    path = workspace.new_dir(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    df.write.option("path", path).bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table)
    return spark.table(table)


def split_of(doc_id: str | Column, modulus: int) -> Column:
    """Stable split number of a document: checksum of its id as text, modulo ``modulus`` (NULL id: 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % modulus, F.lit(0))


def word_count(text: str) -> Column:
    """Number of words of a text; NULL counts as empty."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, group: list[str], block: Column, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0, without sorting a whole group in one task.

    ``block`` splits a group into parts whose order is the order of the numbers; ``order`` sorts
    the rows of a part.  Part sizes are summed up per group, and each row's number is its rank
    inside its part plus the size of the earlier parts.
    """
    from pyspark.sql import Window

    parts = df.withColumn("_block", block)
    sizes = parts.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_block").alias("_b"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(*order))
    ranked = parts.withColumn("_rank", rank - 1)
    same = F.col("_block").eqNullSafe(F.col("_b"))
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (ranked.join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_rank"))
            .drop("_block", "_b", "_n", "_start", "_rank", *[f"_g{i}" for i in range(len(group))]))
