"""Spelling variants of frequent words: exact neighbours at one inserted, deleted or replaced letter.

Every beginning of a word is a node of a trie, every ending a node of a trie of reversed words; both are
numbered.  A word with one letter skipped is then a pair of integers (node before, node after), and so is a
place between two letters.  Words with the same pair differ in that letter only: two skipped letters make a
replacement, a skipped letter and a bare place an insertion.  A pair fixes all but one letter, so no more
words than there are letters can share it, however many words there are.

Tries are numbered in parts, ranges of the sorted words.  A beginning that reaches from one part into the
next is also one of the next part's first word; such nodes are numbered by the first words, a list with one
entry for each part.

Results for odd input: a NULL or empty text has no words; repeated rows count each; an empty table gives
no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from math import ceil, log, log2
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import tables

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words with fewer letters or occurrences are left out.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word is a variant of a neighbour that is at least this many times as frequent.
RATIO = 5
#: Words that one part of a trie holds, about.
PART_WORDS = 50_000


def typed(doc_id: Column, word: Column) -> Column:
    """The word as typed: one letter is missing in about every 199th pair of document and word."""
    mark = F.crc32(F.concat_ws(":", doc_id.cast("string"), word))
    at = (mark % F.length(word)).cast("int")
    short = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(mark % 199 == 0, short).otherwise(word)


def word_counts(docs: DataFrame, spelled: Callable[[Column, Column], Column] = lambda doc_id, word: word) -> DataFrame:
    """``word, n`` of all frequent words; ``spelled(doc_id, word)`` may change a word before it is counted."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("run"))
    counts = runs.select(spelled(F.col("doc_id"), F.col("run")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))


def shared(a: str, b: str) -> int:
    return len(commonprefix((a, b)))


def with_nodes(words: DataFrame, key: str, nodes: str) -> DataFrame:
    """Add the trie node of every beginning of ``key``, from the empty one to the whole, as an array.

    Nodes of one part are numbered by where their letters first occur in it, those that parts share by the
    first words of the parts, below zero.
    """
    ranged = words.repartitionByRange(max(1, ceil(words.count() / PART_WORDS)), key).withColumn("part", F.spark_partition_id())
    ranged = tables.store(ranged, "trie-parts")
    firsts = [r["first"] for r in ranged.groupBy("part").agg(F.min(key).alias("first")).orderBy("first").collect()]
    starts = [0]
    for word in firsts:
        starts.append(starts[-1] + len(word) + 1)

    def number(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(key, key=lambda c: c.str.encode("utf-8"), ignore_index=True)
        offset, before, path, found = int(part["part"].iloc[0]) << 40, "", [], []
        for word in part[key]:
            same = shared(before, word) + 1 if path else 0
            path = path[:same] + [offset + i for i in range(same, len(word) + 1)]
            for i in range(same, len(word) + 1):
                first = bisect_left(firsts, word[:i])
                if first == len(firsts) or not firsts[first].startswith(word[:i]):
                    break
                path[i] = -1 - starts[first] - i
            found.append(path)
            offset, before = offset + len(word) + 1, word
        return part.drop(columns="part").assign(**{nodes: found})

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return ranged.groupBy("part").applyInPandas(number, f"{fields}, {nodes} array<long>")


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` for ``word, n``: how many words are near, and the most frequent (first in order) of them.

    Words without a near word are left out.
    """
    tried = with_nodes(words, "word", "before")
    tried = with_nodes(tried.withColumn("reversed", F.reverse("word")), "reversed", "after")
    tried = tables.store(tried.drop("reversed"), "tries")
    length, letter = F.length("word"), lambda at: F.substring("word", at + 1, F.lit(1))
    pair = lambda before, after, kind: F.struct(F.get("before", before).alias("left"), F.get("after", after).alias("right"), kind.alias("kind"))
    # a letter of a run such as "ll" counts as inserted at the first place only, or the pair would be found twice
    again = lambda at: F.when((at > 0) & (letter(at) == letter(at - 1)), "again").otherwise("skipped")
    skipped = F.transform(F.sequence(F.lit(0), length - 1), lambda at: pair(at, length - at - 1, again(at)))
    places = F.transform(F.sequence(F.lit(0), length), lambda at: pair(at, length - at, F.lit("place")))
    pairs = tried.select("word", "n", F.explode(F.concat(skipped, places)).alias("pair")).select("word", "n", "pair.*")
    member = F.struct((-F.col("n")).alias("rare"), "word", "kind")
    met = pairs.groupBy("left", "right").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1)

    def near(one: Column) -> Column:
        """The members near ``one``: with a letter skipped there, all others so; a bare place matches inserted letters."""
        return F.filter("all", lambda other: (other["word"] != one["word"]) & F.when(one["kind"] == "place", other["kind"] == "skipped")
                        .otherwise((other["kind"] != "place") | (one["kind"] == "skipped")))

    found = met.select(F.explode(F.transform("all", lambda one: F.struct(
        one["word"].alias("word"), F.size(near(one)).alias("count"), F.get(near(one), F.lit(0)).alias("best")))).alias("m")).select("m.*")
    return (found.where("count > 0").groupBy("word").agg(F.sum("count").alias("n_near"), F.min(F.struct("best.rare", "best.word")).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.rare")).alias("near_n")))


def grouped(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for ``word, n``.

    ``form`` is the most frequent near word where it is at least ``ratio`` times as frequent as the word;
    ``root`` is where the forms lead to.
    """
    words = tables.store(words.select("word", "n"), "words")
    close = neighbours(words).withColumnRenamed("word", "_word")
    is_form = F.col("near_n") >= ratio * F.col("n")
    told = tables.store(words.join(close, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    # counts grow by the ratio from form to form, which bounds the steps; each round doubles those taken
    most = told.agg(F.max("n")).first()[0] or 1
    steps = tables.store(told.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    for _ in range(ceil(log2(log(most, ratio) + 2))):
        further = steps.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        steps = tables.store(steps.join(further, F.col("root") == F.col("_word"), "left").select("word", F.coalesce("_root", "root").alias("root")), "roots")
    ends = steps.select(F.col("word").alias("_word"), "root")
    return told.join(ends, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of ``documents``, with typing errors put in, and the words that they are variants of."""
    return grouped(word_counts(tables.read(spark, tables_dir, "documents"), typed))
