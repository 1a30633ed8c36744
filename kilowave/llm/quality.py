"""Score texts for quality with random Fourier features.

A text is described by a few statistics: its length, its mix of characters, how its words and lines
repeat.  Random cosines of these approximate a Gaussian kernel; a ridge regression on them is fitted
from sums that every partition adds to, and isotonic calibration on labelled texts set aside turns
its output into the probability of good quality.  Only matrices of fixed size reach the driver.

Results for odd input: a NULL text counts as empty and is scored too; labels that are NULL are not
learned from; without labels of both kinds every text scores the share of good labels, or 0.5 where
there are none; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import tables

FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-3
#: Steps of raw scores that calibration tells apart.
STEPS = 500
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".!?", "pause": b",;:",
           "quote": b"\"'()[]{}", "sign": b"#$%&*+=@^_~|\\/<>`-", "line": b"\n"}
N_STATS = len(CLASSES) + 9


def statistics(text: str | None) -> np.ndarray:
    """Fixed-length description of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    n, n_words, high = max(1, len(raw)), max(1, len(words)), counts[128:].sum()
    shares = [counts[list(chars)].sum() / n for chars in CLASSES.values()]
    marked = sum(1 for w in words if w[-2:-1] == w[-1:] and not w[-1:].isalnum() and w[-1] < 128)
    return np.array([*np.sqrt(shares), np.sqrt(high / n), np.log1p(len(words)), np.log1p(n / n_words), len(set(words)) / n_words,
                     len(set(lines)) / len(lines), np.log1p(n / len(lines)), np.sqrt(marked / n_words),
                     np.sqrt(counts[33:128].max() / n), float(not words)])


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, stats`` of every row."""
    def rows(batches):
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "stats": [statistics(t) for t in pdf["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(rows, "doc_id long, stats array<double>")


class Scorer:
    """Kernel ridge score of statistics, calibrated to a probability."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 11):
        draws = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.turns, self.starts = draws.normal(size=(len(mean), FEATURES)) / WIDTH, draws.uniform(0, 2 * np.pi, FEATURES)
        self.weights, self.knots = np.zeros(FEATURES + 1), (np.array([0.0]), np.array([0.5]))

    def waves(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.spread, -8, 8)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(z @ self.turns + self.starts), np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.round(np.clip(self.waves(stats) @ self.weights, -1, 2) * STEPS)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.knots)


def rising(steps: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: pool neighbouring steps until the share of good labels never falls."""
    pools: list[list[float]] = []
    for s, g, c in zip(steps, good, count):
        pools.append([s, s, g, c])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, g, c = pools.pop()
            pools[-1] = [pools[-1][0], last, pools[-1][2] + g, pools[-1][3] + c]
    x = np.array([v for p in pools for v in p[:2]])
    return x, np.array([p[2] / p[3] for p in pools for _ in range(2)])


def fit(labelled: DataFrame) -> Scorer:
    """Fit on ``doc_id, stats, label``; a quarter of the rows calibrates."""
    each = [F.col("stats")[i] for i in range(N_STATS)]
    sums = labelled.agg(F.count("label").alias("n"), F.avg("label").alias("good"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(each)],
                        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(each)]).first()
    if not sums["n"]:
        return Scorer(np.zeros(N_STATS), np.ones(N_STATS))
    scorer = Scorer(*(np.array([sums[f"{k}{i}"] for i in range(N_STATS)]) for k in "ms"))
    if sums["good"] in (0.0, 1.0):
        scorer.knots = (np.array([0.0]), np.array([sums["good"]]))
        return scorer
    aside = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)) == 0

    def products(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for pdf in batches:
            z = scorer.waves(np.stack(pdf["stats"]))
            total += z.T @ np.hstack([z, pdf["label"].to_numpy(dtype=float)[:, None]])
        yield pd.DataFrame({"row": range(FEATURES + 1), "sums": list(total)})

    def added(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": pdf["row"].iloc[:1], "sums": [np.sum(np.stack(pdf["sums"]), axis=0)]})

    equations = (labelled.where(~aside).mapInPandas(products, "row int, sums array<double>")
                 .groupBy("row").applyInPandas(added, "row int, sums array<double>").orderBy("row").toPandas())
    total = np.stack(equations["sums"])
    scorer.weights = np.linalg.solve(total[:, :-1] + RIDGE * (total[-1, -2] + 1) * np.eye(FEATURES + 1), total[:, -1])

    def steps(batches):
        for pdf in batches:
            yield pd.DataFrame({"step": scorer.raw(np.stack(pdf["stats"])), "label": pdf["label"]})

    seen = (labelled.where(aside).mapInPandas(steps, "step double, label double").groupBy("step")
            .agg(F.sum("label").alias("good"), F.count("label").alias("n")).orderBy("step").toPandas())
    if len(seen):
        scorer.knots = rising(*(seen[c].to_numpy(dtype=float) for c in ("step", "good", "n")))
    return scorer


def scores(described: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id, score`` of every row of ``described``."""
    def rows(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"doc_id": pdf["doc_id"], "score": scorer.score(np.stack(pdf["stats"]))})

    return described.mapInPandas(rows, "doc_id long, score double")


def learned_scorer(described: DataFrame, labels: DataFrame) -> Scorer:
    """Fit on the labelled rows of ``described``, without every third document, which stays for testing."""
    good = labels.where("quality is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").cast("double").alias("label"))
    learned = described.where(tables.split_of("doc_id", 3) != 1).join(good, F.col("doc_id") == F.col("_id")).select("doc_id", "stats", "label")
    return fit(tables.store(learned, "labelled"))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``; every third document is held out from learning."""
    described = tables.store(describe(docs), "statistics")
    score = scores(described, learned_scorer(described, labels))
    return score.select("doc_id", (tables.split_of("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, columns unchanged; texts are read twice and never shuffled."""
    scorer = learned_scorer(tables.store(describe(docs), "statistics"), labels)

    @F.pandas_udf("boolean")
    def good(text: pd.Series) -> pd.Series:
        return pd.Series(scorer.score(np.stack([statistics(t) for t in text])) >= least if len(text) else [], dtype=bool)

    return docs.where(good("text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return scored(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
