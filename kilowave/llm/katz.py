"""Score texts with a bigram language model with Katz backoff.

Seen word pairs keep their Good-Turing discounted share; what the discount frees goes to the words
that never followed, in proportion to their own probability, so that for every context the
probabilities of all words and of one unknown word add up to one.  Evaluation is recursive: a pair
that was never seen backs off to its word, an unknown word to the mass kept for it.

Texts are encoded in batches of bounded size.  A batch asks for the counts of its distinct words and
pairs, never of its single tokens; the count tables are partitioned by the hash of what is counted,
so a very common word is one entry per batch.  A word that only one batch holds is settled
there: so are its pairs and what follows it, which no other batch adds to or asks for, and they are
never moved.  Batches are stored in buckets, so that answers come to them and their tokens stay in
place.  Words and pairs are told apart by 64-bit hashes.

Results for odd input: a NULL text counts as empty, and an empty text is one end token; other columns
are ignored; repeated rows are scored each; with nothing to learn from, every token is the unknown
word; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import tables

#: Tokens encoded together, and entries of a count table in one task.
BATCH_TOKENS, PART_ENTRIES = 700_000, 500_000
#: Counts above this are reliable and are not discounted.
RELIABLE = 5
#: What stands before the first word, and the token after the last; no word holds a space.
START, STOP = b" start", b" stop"


def entry_hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest())


START_HASH = entry_hash(START)


def packed(x: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, column by column: small numbers compress to little."""
    return np.ascontiguousarray(x.T.reshape(-1)).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def unpacked(raw: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def packed_hashes(hashes: np.ndarray) -> bytes:
    """Ascending hashes as their differences."""
    return packed(np.diff(hashes, prepend=np.uint64(0)))


def unpacked_hashes(raw: bytes) -> np.ndarray:
    return np.cumsum(unpacked(raw, "uint64"), dtype=np.uint64)


def pair_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    x = context * np.uint64(0x9E3779B97F4A7C15) ^ (word + np.uint64(0x632BE59BD9B4E019))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def encoded(docs: DataFrame) -> DataFrame:
    """Batches of documents (``doc_id, text, held_out``) as positions in a list of hashed words, which ascends."""
    def batches(frames):
        task, made, held = TaskContext.get().partitionId(), 0, []

        def batch():
            place = {START: 0}
            flat = np.array([place.setdefault(w, len(place)) for _, _, words in held for w in (START, *words, STOP)], dtype=np.int32)
            hashes = np.array([entry_hash(w) for w in place], dtype=np.uint64)
            order = np.argsort(hashes)
            rank = np.empty(len(order), dtype=np.int32)
            rank[order] = np.arange(len(order))
            return pd.DataFrame({"batch": [task << 24 | made], "ids": [[i for i, _, _ in held]], "held_out": [[bool(h) for _, h, _ in held]],
                                 "sizes": [[len(w) + 2 for _, _, w in held]], "tokens": [zlib.compress(packed(rank[flat]), 1)],
                                 "words": [packed_hashes(hashes[order])]})

        size = 0
        for pdf in frames:
            for row in pdf.itertuples(index=False):
                held.append((row.doc_id, row.held_out, (row.text or "").encode("utf-8", "replace").lower().split()))
                size += len(held[-1][2]) + 2
                if size >= BATCH_TOKENS:
                    yield batch()
                    made, size, held = made + 1, 0, []
        if held:
            yield batch()

    return docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInPandas(
        batches, "batch long, ids array<long>, held_out array<boolean>, sizes array<int>, tokens binary, words binary")


def entry_stats(counts: np.ndarray) -> list[float]:
    """Number of entries by count from 1 to one over ``RELIABLE``, number of all, and their sum."""
    return [*[float((counts == r).sum()) for r in range(1, RELIABLE + 2)], float((counts > 0).sum()), float(counts.sum())]


class Batch:
    """One encoded batch: its tokens with their contexts, and its distinct pairs in the order of their hashes."""

    def __init__(self, row):
        flat = unpacked(zlib.decompress(row.tokens), "int32")
        self.words, self.ids, self.held = unpacked_hashes(row.words), row.ids, np.array(row.held_out, dtype=bool)
        sizes = np.array(row.sizes)
        self.doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes - 1)
        first = np.zeros(len(flat), dtype=bool)
        first[np.cumsum(sizes) - sizes] = True
        self.word, self.context = flat[~first], flat[np.flatnonzero(~first) - 1]
        self.learned = ~self.held[self.doc]

    def word_counts(self) -> np.ndarray:
        counts = np.bincount(self.word[self.learned], minlength=len(self.words))
        counts[np.searchsorted(self.words, np.uint64(START_HASH))] = (~self.held).sum()
        return counts

    def pairs(self):
        """Context, word and hash of each distinct pair, and the pair of each token."""
        codes, of_token = np.unique(self.context.astype(np.int64) * len(self.words) + self.word, return_inverse=True)
        context, word = np.divmod(codes, len(self.words))
        hashes = pair_hash(self.words[context], self.words[word])
        order = np.argsort(hashes, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return context[order], word[order], hashes[order], rank[of_token]


class Pairs:
    """Distinct pairs of a batch whose word counts are known: the training counts that are settled here, and those still open."""

    def __init__(self, row):
        self.batch = Batch(row)
        self.words, holders = answer(row.word, "int64", 2)[0].T
        self.context, self.word, self.hashes, self.of_token = self.batch.pairs()
        self.count = np.bincount(self.of_token[self.batch.learned], minlength=len(self.hashes))
        self.new = self.count > 0
        self.open_words = holders > 1
        self.open = self.open_words[self.context] & self.open_words[self.word]

    def complete(self, row) -> Pairs:
        """Fill in the open counts."""
        found, new = answer(row.pair, "int32")
        self.count[self.open], self.new[self.open] = found[:, 0], new
        return self

    def followed(self, model: Model | None) -> np.ndarray:
        """Per word, kept counts and word probabilities of the pairs after it that this batch comes first with, summed."""
        if model is None:
            return np.zeros((len(self.words), 2))
        own = self.new & (self.count > 0)
        return np.stack([np.bincount(self.context[own], weights=w, minlength=len(self.words)) for w in (
            model.kept(self.count[own], model.pair_factor), model.word(self.words[self.word[own]]))], axis=1)


def for_each_batch(batches: DataFrame, work, schema: str) -> DataFrame:
    """The rows that ``work`` makes of each batch; a task holds one batch at a time, however many are stored."""
    return batches.groupBy("batch").applyInPandas(lambda pdf: work(next(pdf.itertuples(index=False))), schema)


def totals(batches: DataFrame, ask, parts: int, kind: str, name: str, columns: int = 1) -> tuple[DataFrame, DataFrame]:
    """Sum values over all batches: ``ask(row)`` gives ascending hashes, a value (or a row of values) for each,
    and the statistics of entries that need no sum, or None.

    Returns the sums for each batch's own hashes (``batch, {name}``: by part, with a mark on the
    entries that this batch comes first with), and the statistics of each part.
    """
    width = -(-(1 << 64) // parts)

    def asked(row) -> pd.DataFrame:
        hashes, values, settled = ask(row)
        edges = np.searchsorted(hashes, np.array([i * width for i in range(1, parts)], dtype=np.uint64))
        first, out = row.batch % parts, []  # every batch asks at least this part, and gets an answer
        for part, (h, v) in enumerate(zip(np.split(hashes, edges), np.split(values, edges))):
            if len(h) or part == first:
                out.append((part, row.batch, packed_hashes(h), packed(v.astype(kind)), settled if part == first else None))
        return pd.DataFrame(out, columns=["part", "batch", "hashes", "found", "settled"])

    def summed(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("batch")
        hashes = [unpacked_hashes(h) for h in pdf["hashes"]]
        every = np.concatenate(hashes)
        values = np.concatenate([unpacked(v, kind).reshape(columns, -1).T for v in pdf["found"]])
        distinct, first, of = np.unique(every, return_index=True, return_inverse=True)
        total = np.stack([np.bincount(of, weights=v, minlength=len(distinct)) for v in values.T], axis=1)
        new = np.zeros(len(every), dtype=bool)
        new[first] = True
        stats = np.sum([entry_stats(total[distinct != np.uint64(START_HASH), 0]), *pdf["settled"].dropna()], axis=0)
        edges = np.cumsum([len(h) for h in hashes])[:-1]
        answers = [packed(t.astype(kind)) for t in np.split(total[of], edges)]
        return pd.DataFrame({"part": pdf["part"], "batch": pdf["batch"], "found": answers, "new": [np.packbits(n).tobytes() for n in np.split(new, edges)],
                             "stats": [stats] + [None] * (len(pdf) - 1)})

    answers = tables.store(for_each_batch(batches, asked, "part int, batch long, hashes binary, found binary, settled array<double>").groupBy("part")
                           .applyInPandas(summed, "part int, batch long, found binary, new binary, stats array<double>"), f"{name}-totals")
    by_batch = answers.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("part", "found", "new"))).alias(name))
    return by_batch, answers.where("stats is not null").select("stats")


def answer(parts, kind: str, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Sums and first-comer marks of a batch's entries, in the order it asked."""
    found = [unpacked(p["found"], kind).reshape(columns, -1).T for p in parts]
    new = [np.unpackbits(np.frombuffer(p["new"], dtype=np.uint8), count=len(f)).astype(bool) for p, f in zip(parts, found)]
    return np.concatenate(found), np.concatenate(new)


def discounts(entries: np.ndarray) -> np.ndarray:
    """Factor of each count from 0 to ``RELIABLE``, by Good-Turing; half a count less where the counts of counts do not fall as they should."""
    r = np.arange(1, RELIABLE + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (RELIABLE + 1) * entries[RELIABLE] / entries[0]
        factor = ((r + 1) * entries[1 : RELIABLE + 1] / entries[:RELIABLE] / r - common) / (1 - common)
    return np.concatenate([[0.0], np.where(np.isfinite(factor) & (factor > 0) & (factor < 1), factor, (r - 0.5) / r)])


class Model:
    """The few numbers that all tokens share."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray):
        self.n, self.types = words[-1], words[-2]
        self.word_factor, self.pair_factor = discounts(words), discounts(pairs)
        few = words[:RELIABLE] * np.arange(1, RELIABLE + 1)
        # the unknown word gets what the discount frees, or one more token's share where it frees nothing
        freed = (few * (1 - self.word_factor[1:])).sum()
        self.scale, self.unknown = (1 / self.n, freed / self.n) if freed > 0 else (1 / (self.n + 1), 1 / (self.n + 1))

    def kept(self, count: np.ndarray, factor: np.ndarray) -> np.ndarray:
        return count * np.where(count > RELIABLE, 1.0, factor[np.minimum(count, RELIABLE)])

    def word(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, self.kept(count, self.word_factor) * self.scale, self.unknown)

    def pair(self, count: np.ndarray, context: np.ndarray, word: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """``seen``: kept counts and word probabilities of all that followed each context, summed."""
        whole = np.maximum(context + (seen[:, 0] >= context - 1e-9), 1)  # contexts whose counts are all reliable free one more
        backoff = np.where(context > 0, (whole - seen[:, 0]) / whole / (1 - seen[:, 1]), 1.0)
        return np.where(count > 0, self.kept(count, self.pair_factor) / whole, backoff * self.word(word))


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row; learns from those not held out."""
    batches = tables.store_in_buckets(encoded(docs.withColumn("held_out", held_out)), "batch", "encoded")
    size = batches.agg(F.sum(F.length("words") / 8).alias("words"), F.sum(F.aggregate("sizes", F.lit(0), lambda a, b: a + b)).alias("tokens")).first()
    parts = lambda entries: max(1, int(-(-(entries or 0) // PART_ENTRIES)))
    added = lambda df: np.array([x or 0.0 for x in df.agg(*[F.sum(F.col("stats")[i]) for i in range(RELIABLE + 3)]).first()])

    def all_words(row):
        batch = Batch(row)
        return batch.words, np.stack([batch.word_counts(), np.ones(len(batch.words), dtype=np.int64)], axis=1), None

    words, word_stats = totals(batches, all_words, parts(size["words"]), "int64", "word", columns=2)
    known = batches.join(words, "batch")

    def open_pairs(row):
        pairs = Pairs(row)
        return pairs.hashes[pairs.open], pairs.count[pairs.open], entry_stats(pairs.count[~pairs.open])

    pairs, pair_stats = totals(known, open_pairs, parts(size["tokens"]), "int32", "pair")
    known = known.join(pairs, "batch")
    counts = added(word_stats)
    model = Model(counts, added(pair_stats)) if counts[-1] > 0 else None

    def open_contexts(row):
        pairs = Pairs(row).complete(row)
        return pairs.batch.words[pairs.open_words], pairs.followed(model)[pairs.open_words], None

    seen, _ = totals(known, open_contexts, parts(size["words"]), "float64", "seen", columns=2)

    def scores(row) -> pd.DataFrame:
        pairs = Pairs(row).complete(row)
        batch, count, sums = pairs.batch, pairs.words, pairs.followed(model)
        sums[pairs.open_words] = answer(row.seen, "float64", 2)[0]
        chance = np.log10(model.pair(pairs.count, count[pairs.context], count[pairs.word], sums[pairs.context])) if model else np.zeros(len(pairs.count))
        base = np.log10((count + 1) / (counts[-1] + counts[-2] + 1))
        add = lambda x: np.bincount(batch.doc, weights=x, minlength=len(batch.ids))
        return pd.DataFrame({"doc_id": batch.ids, "held_out": batch.held, "n_tokens": add(np.ones(len(batch.word))).astype(int),
                             "n_known": add(count[batch.word] > 0).astype(int), "train_tokens": int(counts[-1]),
                             "base_score": add(base[batch.word]), "score": add(chance[pairs.of_token])})

    return for_each_batch(known.join(seen, "batch"), scores,
                          "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document, learned from six sevenths of them."""
    docs = tables.read(spark, tables_dir, "documents")
    return scored(docs, tables.split_of("doc_id", 7) == 2)
