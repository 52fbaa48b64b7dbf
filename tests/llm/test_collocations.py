"""Phrase mining against a plain count on small texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from payerlens.llm import collocations

SCHEMA = "text string, lang string, n long, rank string"
WORDS = "Red hot  chili pepper sauce on a New York street, in new york. über\tAlles! x\x0by ¿qué?".split(" ")


def plain(rows, least, absorb, top):
    uses, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                uses[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, of in uses.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= absorb * of[q]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("run_bytes", [300, 16_000_000])
def test_phrases_match_a_plain_count(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(collocations, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 20 * run_bytes)
    rng = random.Random(4)
    made = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(made(rng.randint(1, 60)), rng.choice(["en", "de", None])) for _ in range(80)]
    rows += [(None, "en"), ("", "fr"), (" .,\n", None), (made(5000), "en")] + [("same line again", "en")] * 30
    docs = spark.createDataFrame([(t, lang, 1, "clash") for t, lang in rows], SCHEMA)
    found = collocations.collocations(docs, least_uses=3, top=40).collect()
    assert sorted(map(tuple, found)) == plain(rows, 3, 50, 40)


def test_a_full_filter_only_costs_time():
    text = collocations.marked(b"b\tA. B a b")
    full = np.full(collocations.FILTER_BITS // 8, 255, np.uint8)
    for bits in (None, full):
        phrases, uses, _ = collocations.count_run(text, 2, "en", bits)
        assert list(zip(phrases.to_pylist(), uses)) == [(b"a b", 1), (b"b a", 2)]
    assert len(collocations.count_run(text, 2, "en", full * 0)[0]) == 0


def test_no_rows_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
