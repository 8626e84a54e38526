"""Toxic passages as maximum-scoring segments of word log-odds.

Each word carries the log-odds of standing in toxic rather than other text,
smoothed by a Dirichlet prior that follows the word's frequency overall.
One linear scan finds every maximal run of words with a positive total.
High totals also occur by chance, more so in long texts; an extreme-value
distribution fitted to clean texts tells how surprising a passage is.
"""

from __future__ import annotations

import math
import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.llm.common import fold, packed, read_table, training_labels

FOLDS, HELD_OUT = 4, 2
FLAG = 0.3
# Labelled documents used to fit.
TRAINING_ROWS = 60_000
# Words and word beginnings are counted in this many slots, whatever the corpus.
SLOTS = 1 << 19
# Inflected forms share their beginnings; counts of these lengths are kept too.
STEMS = (4, 5, 6)
# Weight of the prior, in documents.
PRIOR = 20.0
# Slots whose deviation is less than this many standard errors count as noise; every word also costs DRIFT.
SURE, DRIFT = 4.2, 0.4
# Words of toxic texts are at least this much likelier there (log-odds); weaker ones are matters of topic.
LEAST_ODDS = 2.0

WORDS = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[int]:
    """Slots of a word and of its beginnings."""
    parts = [word + "$", *(f"{word[:n]}{n}" for n in STEMS if len(word) >= n)]
    return [zlib.crc32(p.encode()) % SLOTS for p in parts]


def log_odds(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Log-odds of each slot, 0 where they are not clearly positive.

    ``toxic`` and ``other`` are numbers of documents in which a slot occurs.
    """
    share = (toxic + other + 0.5) / (n_toxic + n_other + 1)
    a, b = toxic + PRIOR * share, other + PRIOR * share
    odds = np.log(a / np.maximum(n_toxic + PRIOR - a, 0.5)) - np.log(b / np.maximum(n_other + PRIOR - b, 0.5))
    # The likelihood ratio also judges slots that never occur in other text.
    part = n_toxic / (n_toxic + n_other)
    both = toxic + other
    ratio = 2 * (_entropy_term(toxic, both * part) + _entropy_term(other, both * (1 - part)))
    return np.where((odds > LEAST_ODDS) & (ratio > SURE**2), odds, 0.0).astype(np.float32)


def _entropy_term(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0.0)


class WordScores(dict):
    """Score of each word by its strongest slot, remembered for the words of a task."""

    def __init__(self, odds: np.ndarray, limit: int = 500_000):
        super().__init__()
        self._odds, self._limit = odds, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self._limit:
            self.clear()
        score = float(max(self._odds[f] for f in features(word))) - DRIFT
        self[word] = score
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, total) in one linear scan.

    No segment can be made better by growing or shrinking it, and none
    overlap.  Only positive scores start work, so clean text costs nothing.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores, dtype=float)])
    # start, total before, total after, and the nearest earlier segment with a smaller total before
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = i, i + 1, totals[i], totals[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((start, end, before, after, j))
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
    return [(s, e, after - before) for s, e, before, after, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    odds: np.ndarray
    # Chance of a total above t in a clean text of n words: 1 - exp(-scale * n * exp(-decay * t)).
    decay: float
    scale: float
    # Logistic map from surprise to probability.
    slope: float
    intercept: float

    def surprise(self, totals: list[float], words: int) -> float:
        """How surprising the best passages of a text of ``words`` words are together.

        The value is the negative log of the chance that a clean text of this
        length holds the r best ones, for the r that surprises most (the sum
        statistic of extreme-value theory).  It is 0 without any passage.
        """
        best, evidence, ways = 0.0, 0.0, 0.0
        for r, total in enumerate(sorted(totals, reverse=True), 1):
            evidence += self.decay * total - math.log(self.scale * max(words, 1))
            ways += math.log(r) + math.log(max(r - 1, 1))
            if evidence > 1:
                best = max(best, evidence - (r - 1) * math.log(evidence) + ways)
        return best

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * surprise, -40, 40)))


def _text_scores(text: str | None, scores: WordScores) -> np.ndarray:
    words = WORDS.findall((text or "").lower())
    return np.fromiter(map(scores.__getitem__, words), np.float32, len(words))


def fit_extreme_values(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Decay and scale of the best totals of clean texts, by maximum likelihood over a grid of decays.

    Totals of 0 say only that nothing was found.
    """
    words = np.maximum(words, 1).astype(float)
    found = best > 0
    if found.sum() < 5:
        return 1.0, 0.5 / max(words.sum(), 1.0)
    options = []
    for decay in np.geomspace(0.05, 5, 60):
        weight = (words * np.exp(-decay * best)).sum()
        scale = found.sum() / weight
        fit = (np.log(scale * decay * words[found]) - decay * best[found]).sum() - scale * weight
        options.append((fit, float(decay), float(scale)))
    return max(options)[1:]


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope (never negative) and intercept of a lightly damped logistic regression."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + 0.1 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        change = np.linalg.solve(curve, slope)
        weights = weights - np.clip(change, -2, 2)
    return max(float(weights[0]), 0.0), float(weights[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on labelled documents outside the held-out fold, about ``max_rows`` at most.

    Log-odds come from two thirds of them and the calibration from the rest,
    so that it sees words as they occur in new texts.  Without labels of
    both kinds every text gets the same probability.
    """
    known = training_labels(labels, "toxic", HELD_OUT, FOLDS, max_rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "text", part.alias("part"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, SLOTS), np.int64)
        n = np.zeros(2, np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                slots = {f for w in set(WORDS.findall((text or "").lower())) for f in features(w)}
                counts[int(toxic > 0)][list(slots)] += 1
                n[int(toxic > 0)] += 1
        used = np.flatnonzero(counts.sum(0))
        rows = {"slot": np.append(used, -1), "other": np.append(counts[0][used], n[0]), "toxic": np.append(counts[1][used], n[1])}
        yield pd.DataFrame(rows)

    counted = texts.filter("part > 0").select("toxic", "text").mapInPandas(count, "slot long, other long, toxic long")
    sums = counted.groupBy("slot").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    # Slots outside toxic text never score; the rest is bounded by SLOTS.
    other, toxic, n_other, n_toxic = np.zeros(SLOTS), np.zeros(SLOTS), 0, 0
    for slot, o, t in sums.filter("toxic > 0 or slot = -1").collect():
        if slot < 0:
            n_other, n_toxic = o, t
        else:
            other[slot], toxic[slot] = o, t
    odds = log_odds(toxic, other, n_toxic, n_other) if n_toxic and n_other else np.zeros(SLOTS, np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for batch in batches:
            found = [_text_scores(t, scores) for t in batch["text"]]
            totals = [[total for *_, total in maximal_segments(s)] for s in found]
            yield pd.DataFrame({"toxic": batch["toxic"].astype("int64"), "totals": totals, "words": [len(s) for s in found]})

    # A few numbers for each of at most about max_rows documents.
    seen = texts.filter("part = 0").select("toxic", "text").mapInPandas(best, "toxic long, totals array<double>, words long").collect()
    clean = np.array([r.toxic == 0 for r in seen], bool)
    most = np.array([max(r.totals, default=0.0) for r in seen], float)
    decay, scale = fit_extreme_values(most[clean], np.array([r.words for r in seen], float)[clean])
    model = ToxicityModel(odds, decay, scale, 0.0, 0.0)
    if 0 < clean.sum() < len(clean):
        slope, intercept = fit_logistic(np.array([model.surprise(r.totals, r.words) for r in seen]), 1.0 - clean)
        model = ToxicityModel(odds, decay, scale, slope, intercept)
    return model


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, chance: float = 0.01) -> DataFrame:
    """Score every document and list its significant passages.

    Returns ``doc_id``, ``score`` (0 to 1, by its most surprising passages together)
    and ``passages``: text and surprise of each one that fewer than
    ``chance`` of clean texts of this length would hold.  Texts without
    words, NULL included, get the score of a text without any passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(packed(model))
    schema = "doc_id long, score double, passages array<struct<passage string, surprise double>>"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = pickle.loads(shared.value)
        scores = WordScores(model.odds)
        for batch in batches:
            surprises, passages = [], []
            for text in batch["text"]:
                found = _text_scores(text, scores)
                segments = maximal_segments(found)
                surprises.append(model.surprise([total for *_, total in segments], len(found)))
                single = [(model.surprise([total], len(found)), s, e) for s, e, total in segments]
                toxic = [x for x in single if x[0] > -math.log(chance)]
                at = [m.span() for m in WORDS.finditer(text.lower())] if toxic else []
                passages.append([{"passage": text[at[s][0] : at[e - 1][1]], "surprise": x} for x, s, e in toxic])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "score": model.probability(np.array(surprises)), "passages": passages,
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a model fitted on the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    found = find_toxic_passages(docs, train_toxicity(docs, read_table(spark, base_dir, "labels")))
    return found.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= FLAG).cast("int").alias("predicted"),
        "passages",
    )
