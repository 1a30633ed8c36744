"""Group near copies with order MinHash and banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it has come before.  A
sketch keeps the few shingles with the least hash values, in text order, so that two texts share it
only if they share these shingles in the same order: that follows edits, not just vocabulary.  Texts
that share any of their sketches are candidates, and an alignment of their shingle sequences
decides: the shingles aligned must be at least ``SIMILARITY`` of the mean number in both.  The band of
the alignment is as wide as that share allows shingles to shift, so it loses no match.  A changed word
breaks five shingles, so a copy may have about one word in 25 changed.

Texts move between tasks as two bytes of checksum for each word, not as characters.

Texts with the same words are merged first.  Inside a group with the same sketch, texts are compared
with a few hubs, not with each other, since a chain of links is enough for a group.  Those that
match no hub are then compared with all others of another component, so no link is lost.

Results for odd input: case and ASCII punctuation do not count; texts without words (NULL, empty)
are copies of each other; a text of fewer than five words is one shingle; rows that repeat an id
share one result; a NULL id takes no part; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import links, tables

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches per text, and shingles in each: two texts at the least similarity share one of them with probability 0.996.
SKETCHES, KEPT = 16, 3
#: Up to this many shingles, every choice of them is a sketch too.
SHORT = 6
#: Texts on each side of one comparison between parts of a bucket.
BLOCK_TEXTS = 2_000
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
MULTIPLIERS = np.random.default_rng(3).integers(1 << 62, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(PLAIN).split()


def codes(words: list[bytes]) -> np.ndarray:
    """Two bytes for each word; different words have the same ones once in 65,536 cases."""
    return np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words)).astype("<u2")


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(coded: np.ndarray | bytes) -> np.ndarray:
    """Hashes of the shingles of coded words in text order, made distinct by their number of earlier occurrences."""
    w = np.frombuffer(coded, dtype="<u2").astype(np.uint64)
    if not len(w):
        return w
    n = max(1, len(w) - SHINGLE + 1)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE, len(w))):
        h = mixed(h * np.uint64(31) + w[i : i + n] + np.uint64(i + 1))
    order = np.argsort(h, kind="stable")
    new = np.concatenate([[True], h[order][1:] != h[order][:-1]])
    if not new.all():
        at = np.arange(n)
        earlier = np.empty(n, dtype=np.uint64)
        earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        h = np.where(earlier > 0, mixed(h + earlier * np.uint64(0x9E3779B97F4A7C15)), h)
    return h


def hashed(h: np.ndarray, kept: np.ndarray) -> list[int]:
    """One hash for each row of ``kept``, the places of some shingles in text order."""
    total = np.zeros(len(kept), dtype=np.uint64)
    for column in kept.T:
        total = mixed(total * np.uint64(31) + h[column])
    return (total >> np.uint64(1)).astype(np.int64).tolist()


def sketches(h: np.ndarray) -> list[int]:
    """One hash per sketch of the shingles it keeps, in text order.

    Short texts add every choice of shingles, also of one less than a sketch keeps if they have no
    more than that, since their sketches have too few to choose from to find every copy.
    """
    out = []
    for block in np.split(MULTIPLIERS, SKETCHES) if len(h) > 20_000 else [MULTIPLIERS]:
        ranked = mixed(h[None, :] * block[:, None])
        kept = np.sort(np.argpartition(ranked, KEPT - 1, axis=1)[:, :KEPT] if len(h) > KEPT else np.tile(np.arange(len(h)), (len(block), 1)), axis=1)
        out += hashed(h, kept)
    for kept in range(KEPT - 1, KEPT + 1):
        if kept <= len(h) <= (SHORT if kept == KEPT else KEPT):
            out += hashed(h, np.array(list(combinations(range(len(h)), kept))))
    return out


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles over the mean number in both texts; 0 where it is certainly below ``least``."""
    if not len(a) or 2 * min(len(a), len(b)) < least * (len(a) + len(b)):
        return 0.0
    band = (len(a) + len(b)) * (1 - least) + 1e-6  # a shift of exactly the band counts, however it is rounded
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    close = np.abs(at_a - at_b) <= band
    order = np.argsort(at_a[close])
    other = at_b[close][order]
    if len(other) and (np.diff(other) > 0).all():
        n = len(other)
    else:  # shingles are distinct, so the longest common subsequence is the longest rising one
        ends: list[int] = []
        for x in other.tolist():
            i = bisect_left(ends, x)
            ends[i : i + 1] = [x]
        n = len(ends)
    return 2 * n / (len(a) + len(b))


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, coded, same_words, length, sketch`` (a list) of every row with an id."""
    def rows(batches):
        for pdf in batches:
            out = []
            for text in pdf["text"]:
                words = words_of(text)
                coded = codes(words).tobytes()
                h = shingles(coded)
                out.append((coded, blake2b(b" ".join(words), digest_size=16).digest(), len(h), sketches(h) if len(h) else []))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], **dict(zip(("coded", "same_words", "length", "sketch"), map(list, zip(*out)) if out else ([], [], [], [])))})

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
            .mapInPandas(rows, "doc_id long, coded binary, same_words binary, length int, sketch array<long>"))


def matches(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The rows ``a, b`` of ``pairs`` whose texts align."""
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("coded").alias(f"coded_{side}")), side)

    def aligned(batches):
        known: dict[int, np.ndarray] = {}
        for pdf in batches:
            good = []
            for a, b, coded_a, coded_b in pdf[["a", "b", "coded_a", "coded_b"]].itertuples(index=False):
                if b not in known:  # hubs come again and again
                    known = {b: shingles(coded_b)} if len(known) > 50 else known | {b: shingles(coded_b)}
                good.append(aligned_share(shingles(coded_a), known[b], least) >= least)
            yield pdf.loc[good, ["a", "b"]]

    return pairs.mapInPandas(aligned, "a long, b long")


def links_between_parts(split: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` of the texts outside their bucket's main part to any other part of the bucket.

    ``split`` has ``nr, mark, n, doc_id, part, main``.  Both sides are dealt to blocks of bounded
    size and each pair of blocks is compared in one task, which counts common shingles for all its
    texts at once and aligns only those with enough; one link per text and part is returned.
    """
    rows = split.join(texts, "doc_id").withColumn("blocks", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asked = rows.where("part <> main").withColumn("row", own).withColumn("column", every)
    stored = rows.withColumn("column", own).withColumn("row", every)

    def compared(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        sequences = [shingles(t) for t in stored["coded"]]
        length, part, ids = np.array([len(h) for h in sequences]), stored["part"].to_numpy(), stored["doc_id"].to_numpy()
        owner, every = np.repeat(np.arange(len(sequences)), length), np.concatenate([*sequences, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(every, kind="stable")
        owner, every = owner[order], every[order]
        out = []
        for doc_id, own_part, coded in asked[["doc_id", "part", "coded"]].itertuples(index=False):
            h = shingles(coded)
            start, stop = np.searchsorted(every, h, "left"), np.searchsorted(every, h, "right")
            n = stop - start
            places = np.repeat(start - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            common = np.bincount(owner[places], minlength=len(sequences))
            linked = {own_part}
            for i in np.flatnonzero(2 * common >= least * (len(h) + length)):
                if part[i] not in linked and aligned_share(h, sequences[i], least) >= least:
                    linked.add(part[i])
                    out.append((max(doc_id, ids[i]), min(doc_id, ids[i])))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    keys = ["nr", "mark", "row", "column"]
    columns = [*keys, "doc_id", "part", "coded"]
    asked, stored = (side.select(columns).toDF(*columns).groupBy(keys) for side in (asked, stored))  # new columns for each side
    return asked.cogroup(stored).applyInPandas(compared, "a long, b long").distinct()


def near_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id, group_size, kept``: near copies share a group, and its smallest id stays."""
    rows = tables.store(sketched(docs), "sketched")
    first = tables.store(rows.groupBy("same_words").agg(F.min(F.struct("doc_id", "length", "sketch")).alias("first")).select("same_words", "first.*"), "distinct-words")
    # the added choices of short texts come after the sketches and share one number
    marks = (first.select("doc_id", "length", F.posexplode("sketch").alias("nr", "mark"))
             .withColumn("nr", F.least("nr", F.lit(SKETCHES))))
    counts = marks.groupBy("nr", "mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = tables.store(marks.join(counts, ["nr", "mark"]), "crowded")
    # the text that shares most with others is the likeliest original, the others hang on it
    weight = crowded.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    weighted = crowded.join(weight, "doc_id")
    hub = lambda order: F.max(F.struct(order.alias("order"), "doc_id", "length"))
    hubs = weighted.groupBy("nr", "mark").agg(F.array(hub(F.col("weight")), hub(F.xxhash64("doc_id"))).alias("hubs"))
    buckets = tables.store(crowded.join(hubs, ["nr", "mark"]), "buckets")
    texts = tables.store(rows.select("doc_id", "coded")
                         .join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    similar_length = lambda x, y: 2 * F.least(x, y) >= least * (x + y)
    to_hubs = (buckets.select("doc_id", "length", F.explode("hubs").alias("hub"))
               .where((F.col("doc_id") != F.col("hub.doc_id")) & similar_length(F.col("length"), F.col("hub.length")))
               .select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b")).distinct())
    found = tables.store(matches(to_hubs, texts, least), "links-to-hubs")

    # what is still apart although it shares a sketch: compare it with the rest of the bucket
    part = links.components(found)
    placed = tables.store(buckets.select("nr", "mark", "doc_id", "n").join(part, F.col("doc_id") == F.col("node"), "left")
                          .select("nr", "mark", "doc_id", "n", F.coalesce("component", "doc_id").alias("part")), "placed")
    sizes = placed.groupBy("nr", "mark", "part").agg(F.count(F.lit(1)).alias("m"))
    main = sizes.groupBy("nr", "mark").agg(F.max(F.struct("m", "part"))["part"].alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    found = found.unionByName(tables.store(links_between_parts(placed.join(main, ["nr", "mark"]), texts, least), "links-in-buckets"))

    part = links.components(found)
    groups = first.join(part, F.col("doc_id") == F.col("node"), "left").select(
        F.col("same_words").alias("_words"), F.coalesce("component", "doc_id").alias("group_id"))
    grouped = tables.store(rows.join(groups, F.col("same_words") == F.col("_words")).select("doc_id", "group_id"), "near-groups")
    sizes = grouped.groupBy(F.col("group_id").alias("_group")).agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, F.col("group_id") == F.col("_group")).select(
        "doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def without_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row for each group of near copies, columns unchanged."""
    dropped = near_groups(docs, least).where("not kept").select(F.col("doc_id").alias("_id"))
    return docs.join(dropped, F.col("doc_id") == F.col("_id"), "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and which document of each stays."""
    return near_groups(tables.read(spark, tables_dir, "documents"))
