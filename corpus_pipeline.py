"""Turn a document collection into packed training batches, stage by stage.

Each stage takes the documents that the one before kept.  Its result is written before the next one
starts, so a run that breaks off repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowave.llm import copies, mixing, near, packing, quality, tables


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.accepted(docs, tables.read(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share."""
    return mixing.mixed(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document a place in a padded batch."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mix sources", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the table ``documents`` and return the packed batches."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
