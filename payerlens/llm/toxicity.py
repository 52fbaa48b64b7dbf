"""Score toxicity with a support vector machine over a gap-weighted subsequence kernel.

Two words are alike when they share letters in the same order, also with other
letters between them: each shared triple of letters counts less the wider it
is spread.  "id-iot" and "idiiot" are therefore close to "idiot".  The kernel is
approximated with Nystrom landmarks, which are words found mostly in toxic
texts and common words for contrast.  A text is as toxic as its worst sentence,
and a sentence as its worst word.

As the machine is linear in kernel values against fixed landmarks, and the
kernel is a sum over letter triples, its decision folds into one weight per
triple; scoring a word is then a few table look-ups.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from payerlens.llm.shared import texts_as_bytes

DECAY = 0.7  # factor for every letter that a triple spans
SPAN = 6  # a triple reaches over at most so many letters after its first
WIDTH = 24  # longer words are read in overlapping pieces of this many bytes
LANDMARKS = 160
_SYMBOLS = 32
_START = b"\x01"  # stands before the first letter, so that the start of a word counts
_SPACED = re.compile(rb"(?<!\S)(?:\S\s){3,}\S(?!\S)")
_SENTENCE = re.compile(rb"[\n.!?]+")


def _letter_classes() -> np.ndarray:
    """Class of each byte: letters 1 to 26 with look-alike digits and signs folded in, other UTF-8 bytes 27 to 30, the mark before a word 31, the rest 0."""
    table = np.zeros(256, np.int32)
    for i in range(26):
        table[ord("a") + i] = i + 1
    for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
        table[ord(sign)] = table[ord(letter)]
    table[0x80:0xC0] = 27 + np.arange(64) % 3
    table[0xC0:] = 30
    table[ord(_START)] = 31
    return table


_CLASSES = _letter_classes()


def words_of(text: bytes) -> set[bytes]:
    """Distinct lower-case words, with letters written apart ("i d i o t") also joined to one word."""
    low = text.lower()
    words = set(low.split())
    words.update(b"".join(m.split()) for m in _SPACED.findall(low))
    return words


def _matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of each word's pieces, and the index of each piece's word."""
    pieces, owner = [], []
    for i, w in enumerate(words):
        w = _START + w
        for at in range(0, max(1, len(w) - WIDTH // 2), WIDTH // 2):
            pieces.append(w[at : at + WIDTH].ljust(WIDTH, b"\0"))
            owner.append(i)
    flat = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, WIDTH)
    return _CLASSES[flat], np.array(owner, np.int64)


def _triples(classes: np.ndarray):
    """For every shape of gapped triple: its weight and the code of the triple at each position."""
    for last in range(2, SPAN + 1):
        for middle in range(1, last):
            a, b, c = classes[:, : WIDTH - last], classes[:, middle : WIDTH - last + middle], classes[:, last:]
            code = (a * _SYMBOLS + b) * _SYMBOLS + c
            yield DECAY ** (last - 2), np.where((a > 0) & (b > 0) & (c > 0), code, 0)


def _norm(classes: np.ndarray) -> np.ndarray:
    """Length correction of each piece, so that long words do not score by length alone."""
    return np.sqrt(np.maximum(1, (classes > 0).sum(1)))


def landmark_table(landmarks: list[bytes]) -> np.ndarray:
    """Weight of every letter triple in each landmark, one column per landmark."""
    classes, owner = _matrix([w[: WIDTH - 1] for w in landmarks])
    table = np.zeros((_SYMBOLS**3, len(landmarks)), np.float32)
    for weight, codes in _triples(classes):
        for i, row in zip(owner, codes):
            np.add.at(table[:, i], row, weight)
    table[0] = 0
    return table / _norm(classes)


def kernel(words: list[bytes], table: np.ndarray, block: int = 2_000) -> np.ndarray:
    """Kernel values of each word's first piece against the landmarks."""
    out = []
    for at in range(0, len(words), block):
        classes, _ = _matrix([w[: WIDTH - 1] for w in words[at : at + block]])
        total = np.zeros((len(classes), table.shape[1]), np.float32)
        for weight, codes in _triples(classes):
            for column in codes.T:
                total += weight * table[column]
        out.append(total / _norm(classes)[:, None])
    return np.concatenate(out) if out else np.zeros((0, table.shape[1]), np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton steps; y is -1 or 1, cost weighs rows; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        active = y * (x @ w) < 1
        xa, ca = x[active], cost[active]
        new = np.linalg.solve((xa * ca[:, None]).T @ xa + ridge * np.eye(x.shape[1]), xa.T @ (ca * y[active]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = (w + new) / 2 if _ > 10 else new
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per letter triple and the bias; ``slope`` turns margins into scores."""

    weights: np.ndarray
    bias: float
    slope: float = 4.0

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Margin of each word, the highest over its pieces."""
        if not words:
            return np.zeros(0)
        classes, owner = _matrix(words)
        total = np.zeros(len(classes), np.float32)
        for weight, codes in _triples(classes):
            total += weight * self.weights[codes].sum(1)
        best = np.full(len(words), -np.inf)
        np.maximum.at(best, owner, total / _norm(classes))
        return best + self.bias


def _witnesses(texts: list[tuple[set[bytes], int]], least: int) -> list[bytes]:
    """Words that tell toxic texts from clean ones, picked greedily: each new one must explain ``least`` texts that none before it explains.

    Picking greedily keeps out words that merely share a text with an insult,
    also when that text was copied many times.
    """
    clean = Counter(w for words, label in texts if not label for w in words)
    holders: dict[bytes, set[int]] = {}
    for i, (words, label) in enumerate(texts):
        for w in words if label else ():
            if clean[w] == 0:
                holders.setdefault(w, set()).add(i)
    found, left = [], {w: h for w, h in holders.items() if len(h) >= least}
    while left:
        word = max(left, key=lambda w: (len(left[w]), w))
        found.append(word)
        covered = left.pop(word)
        left = {w: rest for w, h in left.items() if len(rest := h - covered) >= least}
    return found


def fit_texts(texts: list[bytes], labels: list[int], least: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit on labelled texts, cut into sentences.

    Every sentence of a clean text is clean.  Of a toxic text only sentences
    holding a witness word count as toxic; the others are not used.  Without
    both labels, or without witnesses, all texts get one score below 0.5.
    """
    distinct = dict(zip(texts, labels))  # a copied text counts once
    rows = [(words_of(t), y) for t, y in distinct.items()]
    witnesses = _witnesses(rows, least)
    if not witnesses or all(y for _, y in rows):
        return ToxicityModel(np.zeros(_SYMBOLS**3, np.float32), -1.0)
    known = set(witnesses)
    toxic = Counter(w for t, y in distinct.items() if y for s in _SENTENCE.split(t) for w in known & words_of(s))
    clean = Counter(w for words, y in rows if not y for w in words if len(w) > 2)
    rng = np.random.default_rng(seed)
    common = [w for w, _ in clean.most_common(LANDMARKS // 4)]
    landmarks = [w for w, _ in toxic.most_common(LANDMARKS - len(common))] + common
    table = landmark_table(landmarks)
    values, vectors = np.linalg.eigh(kernel(landmarks, table).astype(float))
    kept = values > 1e-4 * values.max()
    nystrom = vectors[:, kept] / np.sqrt(values[kept])
    others = sorted(clean)
    chosen = [others[i] for i in rng.permutation(len(others))[:10_000]]
    bad = [w for w in toxic if len(w) > 2]
    for _ in range(4):  # clean words that the last fit gets wrong join the next one
        words = bad + chosen
        y = np.r_[np.ones(len(bad)), -np.ones(len(chosen))]
        cost = np.r_[np.full(len(bad), 0.25 * len(chosen) / max(1, len(bad))), np.ones(len(chosen))]
        w = fit_svm(kernel(words, table) @ nystrom, y, cost)
        model = ToxicityModel((table @ (nystrom @ w[:-1])).astype(np.float32), float(w[-1]))
        margins = model.margins(others)
        wrong = [others[i] for i in np.argsort(-margins)[:3_000] if margins[i] > -0.5]
        chosen = list(dict.fromkeys(chosen + wrong))
    return model


def fit(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded labelled sample with columns ``text`` and ``label``."""
    got = sample.select("text", "label").toArrow()
    return fit_texts(texts_as_bytes(got["text"].combine_chunks()), got["label"].to_pylist())


def toxicity_score(text: Column, model: ToxicityModel, remembered: int = 400_000) -> Column:
    """Toxicity of each whole text from 0 to 1; null counts as empty, which has the lowest score.

    A worker remembers the margins of up to ``remembered`` words, since most words come back.
    """
    cache: dict[bytes, float] = {}

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sets = [words_of(t) for t in texts_as_bytes(texts)]
        if len(cache) > remembered:
            cache.clear()
        new: set[bytes] = set()
        worst = np.full(len(sets), -10.0)
        start = 0
        for i, words in enumerate(sets):
            new.update(w for w in words if w not in cache)
            if len(new) > 50_000 or i == len(sets) - 1:
                fresh = list(new)
                cache.update(zip(fresh, model.margins(fresh).tolist()))
                for j in range(start, i + 1):
                    worst[j] = max(map(cache.__getitem__, sets[j]), default=-10.0)
                new, start = set(), i + 1
        return pa.array(1 / (1 + np.exp(-model.slope * np.clip(worst, -8, 8))), pa.float64())

    return score(text)
