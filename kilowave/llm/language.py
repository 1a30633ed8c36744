"""Tell the language of texts: the language family first, then the language within it.

Support vector machines, one for each pair of families and one for each pair of languages of a
family, read how often each run of three letters (as UTF-8 bytes) occurs.  The family that wins most
duels is taken, then the language that wins most duels inside it.  Each machine is fitted in its own
task, on a sample of at most about ``SAMPLE`` texts per language.

Results for odd input: a text that is NULL or has no letter is ``und`` with score 0; rows without a
language are not learned from; with one known language every text with letters gets it; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import tables

#: Texts that each language is learned from, about.
SAMPLE = 1000
#: Families of the languages by their two-letter codes; any other language is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl no nb nn sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Finnic": "et fi",
    "Celtic": "br cy ga gd",
    "Turkic": "az kk ky tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Iranian": "fa ku ps tg",
    "Semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BITS = 12
#: ASCII characters that are no letters all read as a space.
PLAIN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of the hashed three-byte runs; its length is 1."""
    b = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(PLAIN) + b" ", dtype=np.uint8).astype(np.uint32)
    runs = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
    return np.sqrt(np.bincount(runs, minlength=1 << BITS) / max(1, len(runs))).astype(np.float32)


def fit_machine(x: np.ndarray, side: np.ndarray, cost: float = 10.0, passes: int = 12) -> np.ndarray:
    """Weights (the last one is the offset) of a linear support vector machine, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    w, a, order = np.zeros(x.shape[1]), np.zeros(len(x)), np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            slope = side[i] * (x[i] @ w) - 1 + a[i] / (2 * cost)
            new = max(0.0, a[i] - slope / (2.0 + 1 / (2 * cost)))
            w += (new - a[i]) * side[i] * x[i]
            a[i] = new
    return w


def duels(languages: list[str]) -> list[tuple[str, str]]:
    """Pairs that a machine decides: families against families, languages against those of their family."""
    family = {c: FAMILY_OF.get(c, c) for c in languages}
    pairs = [(f"family {a}", f"family {b}") for a, b in combinations(sorted(set(family.values())), 2)]
    return pairs + [(a, b) for a, b in combinations(sorted(languages), 2) if family[a] == family[b]]


def learn(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], dict[tuple[str, str], np.ndarray]]:
    """Languages of ``labelled`` (``text, lang, draw``; ``draw`` is even over 0 to 1) and the weights of each duel."""
    known = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    pairs = duels(sorted(counts))
    if not pairs:
        return sorted(counts), {}
    share = F.create_map(*[F.lit(v) for c, n in counts.items() for v in (c, min(1.0, sample / n))])
    names = [{c, f"family {FAMILY_OF.get(c, c)}"} for c in sorted(counts)]
    roles = F.create_map(*[v for c, own in zip(sorted(counts), names) for v in (
        F.lit(c), F.array(*[F.struct(F.lit(i).alias("duel"), F.lit(1 if a in own else -1).alias("side"))
                            for i, (a, b) in enumerate(pairs) if (a in own) != (b in own)] or
                          [F.struct(F.lit(-1).alias("duel"), F.lit(1).alias("side"))]))])
    rows = (known.where(F.col("draw") < share[F.col("lang")]).select("text", F.explode(roles[F.col("lang")]).alias("r"))
            .select("text", "r.*").where("duel >= 0"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("text")
        w = fit_machine(np.stack([profile(t) for t in pdf["text"]]), pdf["side"].to_numpy())
        return pd.DataFrame({"duel": pdf["duel"].iloc[:1], "weights": [w]})

    fitted = rows.groupBy("duel").applyInPandas(fit, "duel int, weights array<double>").collect()
    return sorted(counts), {pairs[r["duel"]]: np.array(r["weights"]) for r in fitted}


def winner(sides: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the side with most wins per text, ties to the larger sum of margins; and how sure its closest duel is."""
    wins, total, closest = (np.zeros((len(sides), n)) for _ in range(3))
    closest += np.inf
    for (a, b), m in margins.items():
        if a in sides and b in sides:
            for side, own in ((sides.index(a), m), (sides.index(b), -m)):
                wins[side] += own > 0
                total[side] += own
                closest[side] = np.minimum(closest[side], own)
    first = np.argmax(wins + np.tanh(total) / 4, axis=0)
    return first, 1 / (1 + np.exp(-4 * np.clip(closest[first, np.arange(n)], -50, 50)))


def predict(docs: DataFrame, languages: list[str], machines: dict[tuple[str, str], np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row."""
    families = sorted({FAMILY_OF.get(c, c) for c in languages})
    inside = {f: [c for c in languages if FAMILY_OF.get(c, c) == f] for f in families}
    pairs, weights = list(machines), np.array(list(machines.values())).reshape(len(machines), (1 << BITS) + 1).T.astype(np.float32)

    def tell(batches):
        for pdf in batches:
            lang, score = np.full(len(pdf), "und", dtype=object), np.zeros(len(pdf))
            readable = np.flatnonzero([isinstance(t, str) and any(map(str.isalpha, t)) for t in pdf["text"]]) if languages else []
            for at in range(0, len(readable), 256):
                rows = readable[at : at + 256]
                margin = np.stack([profile(t) for t in pdf["text"].iloc[rows]]) @ weights[:-1] + weights[-1]
                margins = {pair: margin[:, i] for i, pair in enumerate(pairs)}
                family, sure = winner([f"family {f}" for f in families], margins, len(rows))
                for i, f in enumerate(families):
                    own = np.flatnonzero(family == i)
                    first, sure_too = winner(inside[f], {p: m[own] for p, m in margins.items()}, len(own))
                    lang[rows[own]] = np.array(inside[f], dtype=object)[first]
                    score[rows[own]] = sure[own] * sure_too
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "lang_pred": lang, "score": score})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tell, "doc_id long, lang_pred string, score double")


def languages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = tables.read(spark, tables_dir, "documents")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    model = learn(docs.where(tables.split_of("doc_id", 4) != 2).select("text", "lang", draw.alias("draw")))
    return predict(docs, *model).select("doc_id", (tables.split_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
