"""Spelling variants against all pairs of words.  All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from kilowave.llm import variants


def edits(a: str, b: str) -> bool:
    """True where one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def plain(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if edits(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("part_words", [7, 50_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(variants, "PART_WORDS", part_words)
    draw = random.Random(3)
    stems = ["".join(draw.choice("abé") for _ in range(draw.randrange(6, 9))) for _ in range(120)]
    counts = {w: 5 ** draw.randrange(1, 7) + draw.randrange(2) for w in stems} | {"x" * 3000: 5, "x" * 2999: 30, "aabbaa": 9, "abbaa" + "a": 9}
    got = variants.grouped(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == plain(counts) and len(got) == len(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Château CHÂTEAU château,château château\nchâteau", None, "", "short five5letters wordy_", "repeat " * 5, "repeat " * 5]
    docs = spark.createDataFrame([(i % 5, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string")
    got = {r["word"]: r["n"] for r in variants.word_counts(docs).collect()}
    assert got == {"repeat": 10, "château": 5}  # only A to Z are lower-cased: "chÂteau" is another word
    assert variants.grouped(variants.word_counts(docs.limit(0))).count() == 0


def test_a_typing_error_drops_the_letter_that_the_checksum_names(spark):
    from zlib import crc32

    rows = [(d, w) for d in range(400) for w in ("letters", "spelling")]
    got = spark.createDataFrame(rows, "doc_id long, word string").select("doc_id", "word", variants.typed(*map(variants.F.col, ("doc_id", "word"))).alias("t"))
    changed = 0
    for d, w, t in got.collect():
        mark = crc32(f"{d}:{w}".encode())
        at = mark % len(w)
        assert t == (w if mark % 199 else w[:at] + w[at + 1 :])
        changed += t != w
    assert changed
