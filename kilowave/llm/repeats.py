"""Remove passages that occur more than once, byte by byte.

Every ``LENGTH`` bytes of text hold an anchor: the ``GRAM`` bytes with the least hash among them.
Equal passages have equal anchors at equal places, so only texts around anchors that occur twice
need a closer look, and those around the same anchor meet in one task.  There a Burrows-Wheeler
transform of all these surroundings is searched breadth first: intervals of suffixes with a common
prefix are extended backwards by one symbol at a time, which gives the common prefixes of neighbouring
suffixes in rising order of their length.  A symbol is a word of ``WORD`` bytes, counted from the anchor.
The search stops one word short of ``LENGTH``; neighbours that are still together share a passage that
long if the bytes before and after these words are equal too.

Surroundings that are equal as a whole are told by their hash and searched once.  An anchor with
very many different surroundings is dealt to pairs of blocks, so that any two still meet.

Results for odd input: a NULL text has no bytes; texts shorter than ``LENGTH`` keep all; rows that
repeat both id and text count as one document; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

from hashlib import blake2b
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowave.llm import tables

LENGTH, GRAM = 400, 192
#: Surroundings searched in one task.
BLOCK_TEXTS = 4_000
SEGMENT = 1 << 20
SYMBOLS = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Bytes that the search takes as one symbol, at most; their number divides the length of a passage.
WORD = 8
#: Surroundings that are cut out before they are handed on.
PIECES = 20_000


def _spread(x: np.ndarray, width: int, choose) -> np.ndarray:
    """The least or largest of every ``width`` neighbours."""
    n, have = len(x) - width + 1, 1
    while have * 2 <= width:
        x = choose(x[:-have], x[have:])
        have *= 2
    return choose(x[:n], x[width - have : width - have + n])


def anchors(text: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all passages of ``length`` bytes."""
    at, hashes = [], []
    for start in range(0, len(text) - length + 1, SEGMENT):
        b = text[start : start + SEGMENT + length - 1]
        power = np.full(len(b), BASE)
        power[0] = 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(SYMBOLS[b] * np.cumprod(power))])
        power = np.full(len(b) - gram + 1, INVERSE)
        power[0] = 1
        h = (sums[gram:] - sums[:-gram]) * np.cumprod(power)
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)
        width = length - gram + 1
        least = _spread(h, width, np.minimum)
        edge = np.zeros(width - 1, dtype=np.uint64)
        found = np.flatnonzero(_spread(np.concatenate([edge, least, edge]), width, np.maximum) == h)
        at.append(found + start)
        hashes.append(h[found])
    if not at:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at, first = np.unique(np.concatenate(at), return_index=True)
    return at, np.concatenate(hashes)[first]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the rotations of ``text``, sorted by at least their first ``depth`` symbols."""
    n, every = len(text), np.arange(len(text))
    order, rank, done = np.argsort(text, kind="stable"), np.empty(n, dtype=np.int64), 1
    key, slots = text[order], every
    moving = order
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))
        rank[moving] = slots[first]
        tied = ~new | np.concatenate([~new[1:], [False]])
        if done >= depth or not tied.any():
            return order
        moving, slots = moving[tied], slots[tied]
        key = rank[moving] * n + rank[(moving + done) % n]
        by = np.argsort(key, kind="stable")
        moving, key = moving[by], key[by]
        order[slots] = moving
        done *= 2


def joined_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each sorted suffix, whether it shares ``length`` symbols with the one before it."""
    n = len(text)
    before = text[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, dtype=np.int64)
    step[by_symbol] = np.arange(n)
    same = before[by_symbol][1:] == before[by_symbol][:-1]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    joined = np.ones(n + 1, dtype=bool)
    joined[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        inside = np.repeat(low - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        # one symbol further back: each one that precedes the interval gives an interval of its own
        new_high = np.sort(step[inside[following[inside] >= np.repeat(high, size)]]) + 1
        new_low = np.sort(step[inside[previous[inside] < np.repeat(low, size)]])
        fresh = joined[new_high]
        low, high = new_low[fresh], new_high[fresh]
        joined[high] = False
        if not len(low):
            break
    return joined[:n]


def numbers(text: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes (1, 2, 4 or 8) from each place on as one number, the first byte highest."""
    found, have = text.astype(np.uint64), 1
    while have < width:
        found = found[:-have] << np.uint64(8 * have) | found[have:]
        have *= 2
    return found


def repeated_starts(texts: list[bytes], anchored: np.ndarray, places: np.ndarray, twice: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """Per text, the offsets of ``length`` bytes that also start elsewhere.

    ``anchored`` tells where each text has its anchor, ``places`` where it starts, as one number; ``twice`` marks
    texts known from two places.
    """
    width = gcd(length, WORD)
    text = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    number = numbers(text, width)
    # words are counted from the anchor, so equal passages are cut into equal words
    lead = anchored % width
    counts = (sizes - lead) // width
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = lead[owner] + width * (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner])
    symbols = number[starts[owner] + offset]
    inner = length // width - 1
    order = suffix_order(symbols, inner)
    run = np.cumsum(~joined_prefixes(symbols, order, inner))
    whole = offset[order] + inner * width <= sizes[owner[order]]
    order, run = order[whole], run[whole]
    alike = np.bincount(run)[run] > 1 if len(run) else whole[whole]
    alike |= twice[owner[order]]
    order, run = order[alike], run[alike]
    hits = np.zeros(len(text), dtype=bool)
    for before in range(width):
        # a passage is its whole words, the bytes before them and those after: together one word more
        start = offset[order] - before
        inside = (start >= 0) & (start + length <= sizes[owner[order]])
        if not inside.any():
            continue
        mine, start, group = owner[order][inside], start[inside], run[inside]
        at = starts[mine] + start
        after = np.uint64((1 << 8 * (width - before)) - 1)
        ends = number[at] & ~after | number[at + length - width] & after
        by = np.lexsort((ends, group))
        mine, at, group, ends, place = mine[by], at[by], group[by], ends[by], (places[mine] + start)[by]
        new = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (ends[1:] != ends[:-1])]))
        several = (np.minimum.reduceat(place, new) != np.maximum.reduceat(place, new)) | np.logical_or.reduceat(twice[mine], new)
        hits[at[np.repeat(several, np.diff(np.append(new, len(at))))]] = True
    return [np.flatnonzero(hits[a : a + n]) for a, n in zip(starts, sizes)]


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Union of the stretches ``[start, start + length)``; ``starts`` ascend."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + length).tolist()))


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """``key, start, stop`` of the repeated stretches of ``texts`` (``key, text``); stretches may overlap."""
    back = length - gram

    def anchored(batches):
        for pdf in batches:
            keys, places, hashes, around = [], [], [], []
            for key, text in zip(pdf["key"], pdf["text"]):
                raw = text.encode("utf-8", "replace")
                at, h = anchors(np.frombuffer(raw, dtype=np.uint8), length, gram)
                if len(at):
                    around += [blake2b(raw[max(0, p - back) : p + length], digest_size=8, salt=min(p, back).to_bytes(4)).digest() for p in at.tolist()]
                    keys.append(np.full(len(at), key))
                    places.append(at)
                    hashes.append(h.view(np.int64))
            if keys:
                yield pd.DataFrame({"key": np.concatenate(keys), "at": np.concatenate(places), "anchor": np.concatenate(hashes),
                                    "around": np.frombuffer(b"".join(around), dtype=np.int64)})

    found = tables.store(texts.where(F.length("text") > 0).mapInPandas(anchored, "key long, at long, anchor long, around long"), "anchors")
    kinds = found.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at")).alias("place"))
    kinds = tables.store(kinds, "surroundings")
    equal = kinds.where("n > 1").select(F.col("anchor").alias("_anchor"), F.col("around").alias("_around"))
    whole = (found.join(equal, (F.col("anchor") == F.col("_anchor")) & (F.col("around") == F.col("_around")))
             .select("key", F.greatest(F.col("at") - back, F.lit(0)).alias("start"), (F.col("at") + length).alias("stop")))

    # surroundings known from two places are repeated as a whole; the others are searched together with them
    same_anchor = Window.partitionBy("anchor")
    counted = kinds.select("anchor", "n", "place", F.count(F.lit(1)).over(same_anchor).alias("kinds"), F.min("n").over(same_anchor).alias("least"))
    wanted = tables.store(counted.where("kinds > 1 and least = 1").select("anchor", "n", "kinds", "place.*"), "to-search")
    blocks = max(1, -(-wanted.count() // block_texts))

    def cut(batches):
        columns, rows = ["key", "anchor", "n", "kinds", "at", "start", "bytes"], []
        for pdf in batches:
            for key, text, places in zip(pdf["key"], pdf["text"], pdf["places"]):
                raw = text.encode("utf-8", "replace")
                for p in places:
                    at, start = p["at"], max(0, p["at"] - back)
                    rows.append((key, p["anchor"], p["n"], p["kinds"], at, start, raw[start : at + length]))
                if len(rows) >= PIECES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct("at", "anchor", "n", "kinds")).alias("places"))
    pieces = texts.dropDuplicates(["key"]).join(by_text, "key").mapInPandas(cut, "key long, anchor long, n long, kinds long, at long, start long, bytes binary")
    parts = F.ceil(F.col("kinds") / block_texts).cast("int")
    own = F.pmod(F.xxhash64("key", "start"), parts).cast("int")
    pieces = (pieces.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .withColumn("block", F.when(parts > 1, F.col("anchor")).otherwise(F.pmod("anchor", F.lit(blocks))))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def searched(pdf: pd.DataFrame) -> pd.DataFrame:
        codes = pd.factorize(pdf["key"])[0].astype(np.int64) << 40
        hits = repeated_starts(pdf["bytes"].tolist(), (pdf["at"] - pdf["start"]).to_numpy(), codes + pdf["start"].to_numpy(), pdf["n"].to_numpy() > 1, length)
        out = [(key, start + a, start + b) for key, start, n, h in zip(pdf["key"], pdf["start"], pdf["n"], hits) if n == 1 for a, b in spans(h, length)]
        return pd.DataFrame(out, columns=["key", "start", "stop"], dtype="int64")

    partial = pieces.groupBy("block", "low", "high").applyInPandas(searched, "key long, start long, stop long")
    return whole.unionByName(partial)


def without_repeats(docs: DataFrame, **sizes) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): its bytes, the repeated ones, and the text that is left as ``kept`` bytes."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    found = tables.store(repeated_spans(texts.select("key", "text"), **sizes), "repeated-spans")
    by_text = found.groupBy(F.col("key").alias("_key")).agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def cut(batches):
        for pdf in batches:
            out = []
            for text, found in zip(pdf["text"], pdf["spans"]):
                raw, kept, at, n = text.encode("utf-8", "replace"), [], 0, 0
                for span in found if found is not None else []:
                    start, stop = (span["start"], min(span["stop"], len(raw)))
                    if start > at or not n:
                        kept.append(raw[at:start])
                        n += 1
                    at = max(at, stop)
                kept = b"".join([*kept, raw[at:]])
                out.append((len(raw), len(raw) - len(kept), n, kept))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=pdf["doc_id"].to_numpy())

    return texts.join(by_text, F.col("key") == F.col("_key"), "left").select(F.col("doc_id").cast("long"), "text", "spans").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    left = without_repeats(tables.read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
