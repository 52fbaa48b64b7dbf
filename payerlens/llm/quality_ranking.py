"""Rank documents by quality with a Bradley-Terry model of preference pairs.

Each pair holds a document labelled good and one labelled bad.  All labelled documents are
dealt into groups, and each is compared with all others of its group.  The model gives
every document a strength, linear in simple measures of its text, such that the
chance of a document being preferred is the logistic function of the difference
in strength.  A cut at the quantile of the labelled bad share turns strengths
into scores: 0.5 lies at the cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add as add_up
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from payerlens.llm.shared import stored, texts_as_bytes

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b".,;:!?"
# Pairs that a group of documents holds, and the weight of the penalty on large weights.
PAIRS = 40_000
RIDGE = 1e-3
FEATURES = (
    "log_words", "word_bytes", "symbols", "upper", "digits", "marks", "bangs",
    "distinct_words", "repeats_of_neighbour", "repeated_lines", "words_per_line",
)


def text_features(text: bytes) -> tuple[float, ...]:
    """The measures named in ``FEATURES`` for a whole text; an empty text gives zeros."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)
    count = lambda chars: size - len(text.translate(None, chars))
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    # Long texts use a larger vocabulary share less; the expected share falls about with the root of the length.
    distinct = min(1.0, len(set(words)) / n * max(1.0, n / 100) ** 0.5)
    return (
        np.log1p(n), min(size / n, 30.0) / 10, min(1.0, count(SYMBOLS) / n) ** 0.5, count(UPPER) / size, count(DIGITS) / size,
        count(MARKS) / n, min(1.0, text.count(b"!") / n) ** 0.5, distinct,
        sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)),
    )


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised measures and the strength at the cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        strength = ((rows - self.mean) / self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.cut, -30, 30)))


def _features_column(text: Column) -> Column:
    @arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts_as_bytes(texts)], pa.list_(pa.float64()))

    return features(text)


def _groups(n_good: int, n_bad: int, pairs: int) -> int:
    """Groups to deal the rows into, so that each holds about ``pairs`` pairs of a good and a bad row."""
    return max(1, math.ceil(math.sqrt(n_good * n_bad / pairs)))


def _pair_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number, gradient and curvature of the logistic loss over all pairs of a good and a bad row, in one array."""
    missed = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -30, 30)))
    spread = missed * (1 - missed)
    gradient = bad.T @ missed.sum(0) - good.T @ missed.sum(1)
    cross = good.T @ spread @ bad
    curvature = (good.T * spread.sum(1)) @ good + (bad.T * spread.sum(0)) @ bad - cross - cross.T
    return np.concatenate([[missed.size], gradient, curvature.ravel()])


def _newton(sums: Callable[[np.ndarray], np.ndarray], ridge: float) -> np.ndarray:
    """The weights with the least loss, given the sums of :func:`_pair_sums` over all groups for any weights."""
    width = len(FEATURES)
    w = np.zeros(width)
    for _ in range(30):
        total = sums(w)
        n = max(1.0, total[0])
        gradient, curvature = total[1 : width + 1] / n, total[width + 1 :].reshape(width, width) / n
        w -= (step := np.linalg.solve(curvature + ridge * np.eye(width), gradient + ridge * w))
        if np.abs(step).max() < 1e-6:
            break
    return w


def _one_label(n_bad: int) -> QualityModel:
    width = len(FEATURES)
    return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.01 if n_bad else -0.01)


def fit_pairs(rows: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, ridge: float = RIDGE, seed: int = 7) -> QualityModel:
    """Fit strengths on all rows, dealt into groups of about ``pairs`` pairs, by Newton steps on the logistic loss.

    With rows of one label only there is nothing to prefer: every score is then
    just above 0.5 for label 1 and just below for label 0.
    """
    n_good, n_bad = int((labels == 1).sum()), int((labels == 0).sum())
    if not n_good or not n_bad:
        return _one_label(n_bad)
    mean, scale = rows.mean(0), rows.std(0) + 1e-6
    x = (rows - mean) / scale
    group = np.random.default_rng(seed).integers(_groups(n_good, n_bad, pairs), size=len(x))
    dealt = [(x[(group == g) & (labels == 1)], x[(group == g) & (labels == 0)]) for g in np.unique(group)]
    w = _newton(lambda w: sum(_pair_sums(good, bad, w) for good, bad in dealt), ridge)
    strength = np.sort(x @ w)  # the cut lies between as many of the weakest rows as are bad, and the others
    return QualityModel(mean, scale, w, float((strength[n_bad - 1] + strength[n_bad]) / 2))


def fit(docs: DataFrame, labels: DataFrame, pairs: int = PAIRS, ridge: float = RIDGE) -> QualityModel:
    """Fit on all ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label``) names, as :func:`fit_pairs` does, with the groups spread over the cluster.

    Texts are measured where they lie, so only their measures are shuffled, and only sums reach the driver.
    """
    width = len(FEATURES)
    measured = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), _features_column(F.col("text")).alias("x"))
    rows = stored(measured.join(labels, "doc_id").select("key", "x", "label"), "text-measures")
    x = [F.col("x")[i] for i in range(width)]
    totals = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    n_good, n_bad = totals[:2]
    if not n_good or not n_bad:
        return _one_label(n_bad)
    mean, scale = np.array(totals[2 : width + 2]), np.array(totals[width + 2 :]) + 1e-6

    def pack(group: pa.Table) -> pa.Table:
        x = (group["x"].combine_chunks().flatten().to_numpy().reshape(-1, width) - mean) / scale
        good = group["label"].to_numpy() == 1
        return pa.table({"good": pa.array([x[good].tobytes()], pa.binary()), "bad": pa.array([x[~good].tobytes()], pa.binary())})

    group = F.pmod("key", F.lit(_groups(n_good, n_bad, pairs)))
    dealt = stored(rows.select(group.alias("group"), "x", "label").groupBy("group").applyInArrow(pack, "good binary, bad binary"), "preferences")

    def sums(w: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + width + width * width)
            for batch in batches:
                for row in batch.to_pylist():
                    total += _pair_sums(*(np.frombuffer(row[side]).reshape(-1, width) for side in ("good", "bad")), w)
            yield pa.record_batch({"total": pa.array([total.tolist()], pa.list_(pa.float64()))})

        return np.sum(dealt.mapInArrow(add, "total array<double>").toArrow()["total"].to_pylist(), axis=0)

    w = _newton(sums, ridge)
    strength = reduce(add_up, [(c - float(m)) * float(v) for c, m, v in zip(x, mean, w / scale)])
    n = n_good + n_bad
    around = rows.agg(F.percentile_approx(strength, [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 100_000)).first()[0]
    return QualityModel(mean, scale, w, sum(around) / 2)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Quality of each whole text from 0 to 1; null counts as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(t) for t in texts_as_bytes(texts)], dtype=float).reshape(-1, len(FEATURES))
        return pa.array(model.score(rows), pa.float64())

    return score(text)
