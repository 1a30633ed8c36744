"""Small tests of the text jobs.  All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowave.llm import copies, katz, language, links, mixing, near, packing, quality, repeats, search, threads

#: ``lang`` and extra columns with clashing names must not disturb any job.
SCHEMA = "doc_id long, text string, lang string, source string, n long, size long, key long"


def words(n: int, seed: int, kinds: int = 500) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(words(900, 1))
    edited = long.split()
    edited[200] = edited[600] = "changed"
    texts = [long, long, " ".join(edited), " ".join(words(900, 2)), None, "", " \n ", "é", "one two", "one two",
             "x" * 3000, " ".join(words(300, 3)) + long[:1500], " ".join(words(60, 4)).upper()]
    rows = [(i, t, "en" if i % 2 else None, "ab"[i % 2] if i % 5 else None, 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert copies.copy_groups(empty).count() == 0
    assert near.near_groups(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert packing.pack(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert quality.scored(empty, labels).count() == 0
    assert katz.scored(empty, F.lit(False)).count() == 0
    assert language.predict(empty, *language.learn(empty.withColumn("draw", F.lit(0.0)))).count() == 0
    assert search.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert threads.conversations_without_quotes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("identify", [copies.identifier, lambda chunk: F.length(chunk) % 3], ids=["hash", "clashing"])
def test_copies_are_equal_texts_even_if_identifiers_clash(docs, identify):
    groups: dict[str, list[int]] = {}
    for r in docs.collect():
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    want = {(i, max(g), len(g), i == max(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = copies.copy_groups(docs, identify).drop("n_chunks").collect()
    assert {tuple(r) for r in got} == want and len(got) == docs.count()


def test_without_copies_keeps_one_row_per_text_and_all_columns(docs):
    kept = copies.without_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_near_copies_follow_edits(docs):
    group = {r["doc_id"]: r["group_id"] for r in near.near_groups(docs).collect()}
    assert group[0] == group[1] == group[2] == 0 and group[3] == 3 and group[11] == 11
    assert group[4] == group[5] == group[6] and group[8] == group[9] and group[7] == 7


def test_short_texts_find_every_copy_with_a_word_added(spark):
    texts = [" ".join(words(8, 100 + i, 100_000)) for i in range(300)]
    rows = [(2 * i, t) for i, t in enumerate(texts)] + [(2 * i + 1, f"{t} more" if i % 2 else f"more {t}") for i, t in enumerate(texts)]
    groups = near.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["group_id"] == r["doc_id"] // 2 * 2 and r["group_size"] == 2 for r in groups) and len(groups) == 600


def test_groups_join_all_pairs_of_edited_texts(spark):
    """Texts with one word in 100, 40, 25 or 15 changed; a pair is near if 80 % of its shingles agree in order."""
    rng, texts = np.random.default_rng(8), []
    for i in range(60):
        base = words(int(rng.integers(6, 250)), 300 + i, 100_000)
        texts.append(base)
        for every in (100, 40, 25, 15):
            texts.append([f"new{rng.integers(1 << 30)}" if rng.random() < 1 / every else w for w in base])
    pieces = [[tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))] for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 2 * len(set(pieces[a]) & set(pieces[b])) >= 0.8 * (len(pieces[a]) + len(pieces[b])):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near.near_groups(frame).collect()}
    assert all(group[got[i]] == group[i] for i in got)  # nothing joined that is not near
    assert sum(got[i] == group[i] for i in got) >= 0.99 * len(texts) and len(set(group)) < 0.6 * len(texts)


def test_leftover_texts_are_linked_through_any_text_of_the_bucket(spark):
    base = words(200, 5, 10_000)
    near_to = lambda *at: " ".join("other" + str(i) if i in at else w for i, w in enumerate(base))
    texts = [" ".join(base), near_to(*range(10, 70, 10)), near_to(*range(10, 110, 10)), " ".join(words(200, 6))]
    parts = [0, 0, 2, 3]
    frame = near.sketched(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).select("doc_id", "coded")
    split = spark.createDataFrame([(0, 7, 4, i, p, 0) for i, p in enumerate(parts)], "nr int, mark long, n long, doc_id long, part long, main long")
    assert {tuple(r) for r in near.links_between_parts(split, frame, 0.8).collect()} == {(2, 1)}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30], "a long, b long")
    got = {r["node"]: r["component"] for r in links.components(chain).collect()}
    assert got == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_repeated_passages_match_a_plain_search(docs):
    length = 50
    rows = docs.collect()
    raw = [(r["text"] or "").encode() for r in rows]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs, length=length, gram=20, block_texts=5).collect()}
    for r, t in zip(rows, raw):
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (bytes(got[r["doc_id"]]["kept"]), got[r["doc_id"]]["n_removed"]) == (kept, int(gone.sum()))
        assert got[r["doc_id"]]["n_spans"] == int((gone & ~np.concatenate([[False], gone])[: len(t)]).sum())


@pytest.mark.parametrize("length, width", [(64, 8), (60, 4), (61, 1)])
def test_passages_are_searched_word_by_word(monkeypatch, length, width):
    searched, sort = [], repeats.suffix_order
    monkeypatch.setattr(repeats, "suffix_order", lambda text, depth: searched.append(len(text)) or sort(text, depth))
    draw = random.Random(length)
    base = bytes(draw.randrange(97, 123) for _ in range(120))
    # the anchor is at byte 50 of ``base``; texts begin and end at different bytes around it, and some are edited
    cuts = [(draw.randrange(40), draw.randrange(90, 121)) for _ in range(20)]
    texts = [base[a:b] if i % 3 else base[a : 45 - i % 2] + b"-" + base[46 - i % 2 : b] for i, (a, b) in enumerate(cuts)]
    places = np.arange(len(texts)) << 40
    got = repeats.repeated_starts(texts, np.array([50 - a for a, _ in cuts]), places, places < 0, length)
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    assert [g.tolist() for g in got] == [[i for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1] for t in texts]
    assert searched[0] <= sum(map(len, texts)) / width


def test_surroundings_to_search_are_found_without_a_join(docs, monkeypatch):
    plans, store = {}, repeats.tables.store
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(repeats.tables, "store", lambda df, name: plans.update({name: plan(df)}) or store(df, name))
    repeats.without_repeats(docs, length=50, gram=20)
    assert "Join" not in plans["to-search"]


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.randrange(1, 80), None, draw.choice(["a", "b", "c", None]), 0, 0, 0) for i in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix(frame, group_rows=100)
    taken = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
                                      F.max("copies").alias("most"), F.max("source_size").alias("size")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 80 and r["most"] <= 2 and r["target"] <= 2 * r["size"] + 1e-6 for r in taken)
    assert sum(r["target"] for r in taken) == pytest.approx(1.5 * sum(r["size"] for r in taken))
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.mix(frame.repartition(7), group_rows=100).collect()))


def test_trades_keep_the_volume():
    draw = np.random.default_rng(4)
    size, copies_ = draw.integers(1, 500, 300), draw.uniform(0, 2, 300)
    got = mixing.trade(size, copies_, draw.uniform(size=300))
    assert (size * got).sum() == pytest.approx((size * copies_).sum())
    assert (np.abs(got - np.round(got)) > 1e-9).sum() <= 1 and (np.abs(got - copies_) <= 1).all()


def test_bucket_bounds_have_the_least_padding():
    from itertools import combinations

    draw = np.random.default_rng(6)
    lengths, counts = np.sort(draw.choice(100, 9, replace=False)) + 1.0, draw.integers(1, 20, 9).astype(float)
    padding = lambda ends: sum(c * (min(e for e in ends if e >= x) - x) for x, c in zip(lengths, counts))
    best = min(padding([*some, lengths[-1]]) for some in combinations(lengths[:-1], 3))
    assert padding(packing.boundaries(lengths, counts, 4)) == best


def test_batches_hold_the_budget_and_every_row(docs):
    got = packing.pack(docs, buckets=3, batch_tokens=1000).collect()
    assert len(got) == docs.count() and all(r["padding"] >= 0 for r in got)
    for (bucket, _), n in Counter((r["bucket"], r["batch"]) for r in got).items():
        assert n == 1 or n * bucket <= 1000
    assert len({(r["bucket"], r["batch"], r["slot"]) for r in got}) == len(got)


def test_long_documents_are_padded_to_the_longest_of_their_bucket(spark):
    rows = [(i, "w " * n) for i, n in enumerate([3, 301, 1001, 5001, 4990])]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), buckets=4).collect()
    assert {(r["length"], r["bucket"]) for r in got} == {(3, 3), (301, 301), (1001, 1001), (5001, 5001), (4990, 5001)}


def test_search_is_exact_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=6) * 0.3).tolist()) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 340)]
    rows += [(400, None), (420, [1.0, None, 0.0]), (440, [float("nan")] * 6), (460, [float("inf")] * 6)]
    got = search.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5).collect()
    x = {i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in rows[:340]}
    want = {(q, n + 1, i, -s) for q in x if q % 20 == 0 for n, (s, i) in enumerate(sorted((-int(x[q] @ x[i]), i) for i in x if i != q)[:5])}
    assert {tuple(r) for r in got} == want


def test_languages_are_told_apart(spark):
    parts = {"en": "th ing er wh ow", "de": "sch ung ei tz pf", "fr": "eau oi que ç é", "es": "ción ll ñ ado ez"}
    draw = random.Random(3)
    rows = [(i, " ".join("".join(draw.choices(p.split(), k=3)) for _ in range(30)), c, None, 0, 0, 0) for c, p in parts.items() for i in range(60)]
    frame = spark.createDataFrame(rows + [(900, None, "en", None, 0, 0, 0), (901, "12 !", "de", None, 0, 0, 0)], SCHEMA)
    model = language.learn(frame.withColumn("draw", F.lit(0.5)))
    got = language.predict(frame.withColumn("doc_id", F.when(F.col("text").rlike("[a-z]"), F.ascii("lang") * 256 + F.ascii(F.substring("lang", 2, 1)))), *model)
    told = got.groupBy("doc_id", "lang_pred").count().collect()
    assert len(told) == 5 and {r["lang_pred"]: r["count"] for r in told if r["doc_id"] is None} == {"und": 2}


def test_quality_is_learned_and_calibrated(spark):
    good = [(i, " ".join(words(80, i)) + ".", None, None, 0, 0, 0) for i in range(150)]
    bad = [(i, " ".join(w.upper() + "$$$" for w in words(80, i)), None, None, 0, 0, 0) for i in range(150, 300)]
    frame = spark.createDataFrame([*good, *bad, (300, None, None, None, 0, 0, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.scored(frame, labels).collect()}
    assert len(got) == 301 and all(0 <= r["score"] <= 1 for r in got.values())
    assert sum(got[i]["predicted"] == (i < 150) for i in range(300) if got[i]["held_out"]) >= 0.95 * sum(got[i]["held_out"] for i in range(300))
    assert {r["doc_id"] for r in quality.accepted(frame, labels).collect()} == {i for i, r in got.items() if r["predicted"]}


def test_language_model_is_normalised(spark):
    texts = ["a b a c", "a b b", "c a b", None, "A b", "d d d d d d d d d"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    # each probe is one word, so its score is the chance of the word after the start and of the end after the word
    vocabulary = ["a", "b", "c", "d"]
    probes = spark.createDataFrame([(100 + i, f"{c} {w}") for i, (c, w) in enumerate((c, w) for c in vocabulary for w in [*vocabulary, "new"])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in katz.scored(frame.unionByName(probes), F.col("doc_id") >= 100).collect()}
    assert got[3]["n_tokens"] == 1 and all(math.isfinite(r["score"]) and r["score"] < 0 for r in got.values())
    n, v = got[0]["train_tokens"], 5
    assert n == 27 and got[0]["base_score"] == pytest.approx(sum(math.log10((c + 1) / (n + v + 1)) for c in (5, 5, 5, 2, 6)))
    counts = np.array([3.0, 2, 1, 0, 0, 1, 9, 40])
    model = katz.Model(counts, counts)
    followers, context = np.array([1, 1, 2]), 4
    word = model.word(np.array([1, 2, 3]))
    seen = np.array([[model.kept(followers, model.pair_factor).sum(), word.sum()]])
    left = model.pair(np.array([0]), np.array([context]), np.array([0]), seen) / model.word(np.array([0])) * (1 - word.sum())
    assert model.pair(followers, np.full(3, context), np.array([1, 2, 3]), np.repeat(seen, 3, 0)).sum() + left[0] == pytest.approx(1)


def test_likelihoods_do_not_depend_on_how_texts_are_dealt_to_batches(spark):
    rows = [(i, " ".join(words(40, i, 60)) + f" only{i} w{i}") for i in range(30)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    one, several = ({r["doc_id"]: r["score"] for r in katz.scored(dealt, F.col("doc_id") % 4 == 0).collect()}
                    for dealt in (texts.coalesce(1), texts.repartition(6, "doc_id")))
    assert len(one) == 30 and several == pytest.approx(one)


def test_quotes_give_threads(spark):
    rows = [(1, 0, "a", "Shall we meet?\nAt noon."), (1, 1, "b", "a wrote:\n> Shall we  MEET?\nYes."), (1, 2, "c", "> At noon.\nToo late."),
            (1, 3, "a", "b wrote:\n> > Shall we meet?\n> Yes.\nGood."), (1, 4, "d", "> nobody said this\nHm."), (2, 0, "a", None), (1, None, "x", "lost")]
    got = {(r["conv_id"], r["turn"]): r for r in threads.conversations_without_quotes(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    shape = {k: (r["parent_turn"], r["thread_turn"], r["depth"], r["place"], r["text"]) for k, r in got.items()}
    assert shape == {(1, 0): (None, 0, 0, 0, "Shall we meet?\nAt noon."), (1, 1): (0, 0, 1, 1, "Yes."), (1, 2): (0, 0, 1, 2, "Too late."),
                     (1, 3): (1, 0, 2, 3, "Good."), (1, 4): (None, 4, 0, 0, "Hm."), (2, 0): (None, 0, 0, 0, ""), (1, None): (None, None, 0, 0, "lost")}


@pytest.mark.parametrize("block_turns", [2, 1000])
def test_a_repeated_line_answers_the_latest_message_that_said_it(spark, monkeypatch, block_turns):
    monkeypatch.setattr(threads, "BLOCK_TURNS", block_turns)
    # made-up chat turns: "Yes." is said in turns 1, 5 and 7; turn 8 quotes all of turn 1, turn 9 lines of two messages
    texts = ["Lunch?", "Yes.\nAt one.", "Rain today.", "Bring a coat.", "Is it cold?", "Yes.", "> Yes.\nThanks.", "Yes.", "> Yes.\n> At one.\nFine.",
             "> Lunch?\n> Bring a coat.\nBoth.", "> > Yes.\n> Thanks.\nWelcome."]
    messages = spark.createDataFrame([(1, i, "a", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    assert {r["turn"]: r["parent_turn"] for r in threads.answered(messages).collect()} == {6: 5, 8: 1, 9: 3, 10: 6}
