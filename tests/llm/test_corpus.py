"""Corpus operators against plain Python on small texts made up for these tests."""

import hashlib
import itertools
import os
import random
import re
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict
from re import _constants as parts
from re import _parser as parser

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payerlens.llm import decontamination, licenses, near_duplicates, packing, personal_data, quality_ranking, quality_rules, secrets, suffix_tree, toxicity

WORDS = "the cat sat on a mat while rain fell over green hills and quiet towns near old rivers".split()
EMPTY = "doc_id long, text string, source string, score double"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = sentence(rng, 60)
    made = [None, "", " \n ", "one", "Two words", base, base, base.upper(), base + " tail", sentence(rng, 3000), "a" * 5000]
    return made + [sentence(rng, rng.randint(5, 80)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with null and repeated ids and a column that clashes with the results' names."""
    rows = [(i, t, "src", 0.1) for i, t in enumerate(texts)] + [(5, texts[5], "src", 0.1), (6, "another text", None, None)]
    return spark.createDataFrame(rows, EMPTY)


def test_personal_data_spans():
    card = "4539 1488 0343 6467"
    text = f"mail a.b@x.example.com, 10.0.0.1 10.0.0.999, {card}; 4539148803436468, +44 (0)20 7946 0958 IBAN GB82 WEST 1234 5698 7654 32"
    found = {(s["kind"], text[s["start"] : s["end"]]) for s in personal_data.find_spans(text)}
    assert found >= {("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("card", card), ("phone", "+44 (0)20 7946 0958"), ("iban", "GB82 WEST 1234 5698 7654 32")}
    assert ("ip", "10.0.0.999") not in found and ("card", "4539148803436468") not in found
    assert personal_data.find_spans(None) == [] == personal_data.find_spans("no data here")


@pytest.mark.parametrize("seed", range(40))
def test_emails_match_the_plain_pattern(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice("ab1._-@@.. +") for _ in range(60))
    plain = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert list(personal_data._emails(text)) == plain


@pytest.mark.parametrize("seed", range(60))
def test_benchmark_search_equals_brute_force(seed):
    rng = random.Random(seed)
    make = lambda n: b" ".join(rng.choice([b"a", b"B", b"\xc3\xa9", b"zz"][: 2 + seed % 3]) for _ in range(n))
    items = [(str(i), make(rng.choice([0, 2, 8, 10, 13]))) for i in range(4)]
    texts = [make(rng.choice([0, 1, 12, 40])) for _ in range(5)] + [items[0][1]]
    word, windows = re.compile(rb"[0-9a-z\x80-\xff]+"), defaultdict(set)
    for item, text in items:
        w = word.findall(text.lower())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    for text, got in zip(texts, decontamination.search_shard(texts, decontamination.Phrases(items))):
        w = word.findall(text.lower())
        places = [(i, x) for x in windows for i in range(len(w) - len(x) + 1) if tuple(w[i : i + len(x)]) == x]
        assert [k for s in got["spans"] for k in range(s["first"], s["last"] + 1)] == sorted({i + k for i, x in places for k in range(len(x))})
        assert got["items"] == sorted({item for _, x in places for item in windows[x]})


def test_cut_spans_keeps_the_rest(spark):
    row = spark.createDataFrame([("One two, THREE four. Five", [(1, 2)]), (None, None)], "text string, spans array<struct<first:long,last:long>>")
    assert [r[0] for r in row.select(decontamination.without_spans(F.col("text"), F.col("spans"))).collect()] == ["One  four. Five", None]


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split()) for r in docs.collect()]
    sets = [{tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()) for _, w in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    least = {r: min(d for (d, _), x in zip(rows, root) if x == r) for r in root}
    want = Counter((d, len(s), least[r]) for (d, _), s, r in zip(rows, sets, root))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs, shingle_words=2).collect())) == want


def test_shingles_of_very_long_texts_stay_distinct():
    hashes = np.random.default_rng(2).integers(0, 2**64, 4_000_000, np.uint64)
    assert len(near_duplicates.shingle_set(range(len(hashes)), 1, hashes)) == len(np.unique(hashes)) == len(hashes)


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    rows = [(1, a), (2, a + " tail"), (2, b), (3, c), (3, c + " tail"), (None, d), (None, d + " tail"), (None, a), (4, b), (5, None), (5, ""), (5, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, "src", 0.1) for i, t in rows], EMPTY)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    either = lambda i, t: [x for x in kept if x in ((i, t), (i, t + " tail"))]
    assert len(either(3, c)) == len(either(None, d)) == 1
    assert Counter(kept) == Counter([(1, a), (2, b), *either(3, c), *either(None, d), (5, None), (5, ""), (None, None)])


def test_quality_measures_equal_brute_force(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.judge(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").where("doc_id != 6").collect():
        words = word.findall(r["text"] or "")
        places = defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        again = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))


def test_license_detection(spark):
    texts = ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: MIT", "All rights -- reserved; CC by CC BY", None, "accident by day"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(licenses.license_scan(F.col("text")).alias("s")).select("s.*").collect()
    assert [r["labels"] for r in got] == [["gpl", "lgpl-3.0"], ["mit"], ["cc-by", "reserved"], [], []]
    assert [(r["n_base"], r["first_word"], r["last_word"]) for r in got] == [(1, 5, 5), (0, None, None), (3, 0, 5), (0, None, None), (0, None, None)]
    assert len(licenses.rules()) > 200


def examples(tree):
    """Texts that a parsed pattern matches, together taking every alternative; words are apart by a line break."""
    made = [""]
    for kind, value in tree:
        if kind is parts.LITERAL:
            new = [chr(value)]
        elif kind is parts.IN:
            new = ["\n  "] if value == [(parts.CATEGORY, parts.CATEGORY_SPACE)] else ["x"] if value[0][0] is parts.CATEGORY else [chr(v if k is parts.LITERAL else v[0]) for k, v in value]
        elif kind is parts.BRANCH:
            new = [x for branch in value[1] for x in examples(branch)]
        elif kind is parts.SUBPATTERN:
            new = examples(value[3])
        elif kind is parts.MAX_REPEAT:
            new = ([] if value[0] else [""]) + examples(value[2])
        else:
            assert kind is parts.ASSERT_NOT
            new = [""]
        made = [a + b for a in made for b in new]
    return made


def test_every_license_rule_finds_wrapped_mentions(spark):
    notice = licenses._any_space(licenses._NOTICE)
    texts = sorted({t for *_, pattern in licenses.rules() if not pattern.startswith(notice) for t in examples(parser.parse(pattern))})
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licenses.detections(F.col("text")).alias("found")).collect()
    assert len(rows) > 500
    assert [r["text"] for r in rows if not any(s["start"] == 0 and s["end"] == len(r["text"]) for s in r["found"])] == []
    named = {"Mozilla Public\nLicense": "mpl-2.0", "Berkeley Software Distribution license": "bsd", "Creative Commons BY-SA": "cc-by-sa", "0BSD": "0bsd", "released under the\nMIT\tLicense": "mit"}
    found = spark.createDataFrame(list(named.items()), "text string, label string").select("label", licenses.license_scan(F.col("text"))["labels"]).collect()
    assert all(labels == [label] for label, labels in found)


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(docs, file, 256).collect()
    want, tokenizer = Counter(), Tokenizer.from_file(file)
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        for i, (start, n) in enumerate(packing.cut(len(ids), 256)):
            want[r["doc_id"], i, start, n, zlib.crc32(struct.pack(f"<{n}I", *ids[start : start + n]))] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(places)] == [0, *ends[:-1]]


def test_tokens_of_odd_white_space_and_special_strings():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = packing.TokenBytes(file)
    for text in ("", " ", "a  b", "a\n b", " x ", "don't stop", "é ß\tz", "end<|endoftext|> now", "a  b"):
        assert list(np.frombuffer(tokens.encode(text), "<u4")) == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_uses_few_sequences():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(1, 256, 20_000), return_counts=True)
    batches = packing.solve(dict(zip(lengths.tolist(), counts.tolist())), 256)
    used = Counter()
    for b in batches:
        assert sum(n * k for n, k in zip(b.lengths, b.counts)) <= 256
        used.update({n: k * b.copies for n, k in zip(b.lengths, b.counts)})
    assert used == dict(zip(lengths.tolist(), counts.tolist()))
    assert sum(b.copies for b in batches) <= 1.02 * (lengths @ counts) / 256


def test_word_frequency_scores(docs):
    train = F.col("doc_id") % 3 != 0
    rows = [(r["doc_id"], r["doc_id"] % 3 != 0, [*(r["text"] or "").encode().lower().split(), b""]) for r in docs.collect()]
    counts = Counter(w for _, t, words in rows if t for w in words)
    total, size = sum(counts.values()), len(counts)
    want = sorted((d, len(w), sum(counts[x] > 0 for x in w), round(sum(np.log10((counts[x] + 0.5) / (total + 0.5 * (size + 1))) for x in w), 6)) for d, _, w in rows)
    got = suffix_tree.score_texts(docs, train).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == want
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in got)


def tree_scores(spark, train, others):
    rows = [(i, t, "train", 0.0) for i, t in enumerate(train)] + [(len(train) + i, t, "other", 0.0) for i, t in enumerate(others)]
    got = suffix_tree.score_texts(spark.createDataFrame(rows, EMPTY), F.col("source") == "train").where("NOT train")
    return {rows[r["doc_id"]][1]: r["score"] for r in got.collect()}


def test_suffix_tree_is_a_distribution(spark):
    short = [" ".join(words) for n in range(5) for words in itertools.product("ab", repeat=n)]
    scores = tree_scores(spark, ["a b"] * 50 + ["a a b"] * 20 + ["b"] * 30 + [""] * 40, short)
    assert 0.9 < sum(10**x for x in scores.values()) <= 1 + 1e-9 and scores["a b"] > scores["b a"]


def plain_tree(train):
    """Chance of a word after others, by the rules of the suffix tree in plain Python."""
    counts = Counter()
    for text in train:
        words = ["<start>", *text.lower().split(), "<end>"]
        counts.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(len(words), i + 5) + 1))
    single = {p[0]: n for p, n in counts.items() if len(p) == 1 and p != ("<start>",)}
    smoothed = sum(single.values()) + 0.5 * (len(single) + 1)
    states = {}

    def chance(context, word):
        if not context:
            return (single.get(word, 0) + 0.5) / smoothed
        below = chance(context[1:], word)
        if context not in states:
            return below
        left, shares = states[context]
        return shares.get(word, 0) + left * below

    for size in range(1, 5):
        after = defaultdict(dict)
        for phrase, n in counts.items():
            if len(phrase) == size + 1 and n >= 5:
                after[phrase[:-1]][phrase[-1]] = n
        new = {}
        for context, own in after.items():
            total, below = counts[context], {w: chance(context[1:], w) for w in own}
            other = total - sum(own.values())
            gain = sum(n * np.log(n / total / below[w]) for w, n in own.items())
            gain += other * np.log(other / total / (1 - sum(below.values()))) if other else 0
            if gain >= 3 * len(own):
                new[context] = (1 - sum((n - 0.75) / total for n in own.values()), {w: (n - 0.75) / total for w, n in own.items()})
        if not new:
            break
        states.update(new)
    return chance, states


def test_suffix_tree_equals_plain_python_and_learns_rare_contexts_and_word_order(spark):
    rng = random.Random(9)
    train = [sentence(rng, 400) for _ in range(60)] + ["xylem jumps over red stones", "xylem jumps over", "old jumps over green stones"] * 15
    others = ["xylem jumps over red stones", "jumps xylem over", "old jumps over green stones", "the cat", "", "new\tWords", "Xylem  jumps"]
    chance, states = plain_tree(train)
    assert {len(context) for context in states} >= {1, 2, 3}
    frames = {t: ["<start>", *t.lower().split(), "<end>"] for t in others}
    want = {t: sum(np.log10(chance(tuple(f[max(0, i - 4) : i]), f[i])) for i in range(1, len(f))) for t, f in frames.items()}
    got = tree_scores(spark, train, others)
    assert got == pytest.approx(want)
    assert got["Xylem  jumps"] > got["jumps xylem over"] + 2


def test_suffix_tree_reads_long_parts_in_blocks(monkeypatch):
    sizes = np.random.default_rng(3).integers(1, 2_000, 400)
    tokens = np.random.default_rng(4).integers(0, 5_000, sizes.sum(), np.int32)
    words = np.random.default_rng(5).integers(1, 2**63, 5_000, np.uint64)
    part = suffix_tree._Part({"sizes": sizes.tolist(), "train": [True] * 400, "tokens": suffix_tree._compressed(tokens), "words": words.tobytes()})

    def phrases(size):
        """All phrases that lie within a text, and the most memory that one block took."""
        found, most = [], 0
        for block in part.blocks():
            tracemalloc.start()
            *_, (grams, contexts, shorter) = part.grams(size, block)
            most = max(most, tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            found.append(np.stack([grams, contexts, shorter])[:, part.since[block] >= size])
        return np.concatenate(found, axis=1), most

    monkeypatch.setattr(suffix_tree, "BLOCK_TOKENS", len(part.words))
    whole = [phrases(size) for size in (1, 2, 4)]
    monkeypatch.setattr(suffix_tree, "BLOCK_TOKENS", 10_007)
    for size, (want, memory) in zip((1, 2, 4), whole):
        got, less = phrases(size)
        assert (got == want).all() and less < memory / 20


def test_toxicity_finds_inserted_characters():
    # The insult is made up for this test.
    rng = random.Random(5)
    toxic = [f"{sentence(rng, 12)} grobnik {sentence(rng, 12)}".encode() for _ in range(40)]
    clean = [sentence(rng, 25).encode() for _ in range(160)]
    model = toxicity.fit_texts(toxic + clean, [1] * 40 + [0] * 160)
    worst = lambda text: model.margins(sorted(toxicity.words_of(text))).max()
    assert min(map(worst, (b"a grobnik", b"what a gro-bnik", b"g r o b n i k here"))) > 0 > worst(b"green hills near quiet towns")


def test_quality_ranking_separates_and_survives_one_label():
    rng = random.Random(6)
    good = [sentence(rng, 50).encode() for _ in range(60)]
    bad = [b" ".join(w + b"###" for w in t.split()) for t in good[:20]]
    rows = np.array([quality_ranking.text_features(t) for t in good + bad])
    model = quality_ranking.fit_pairs(rows, np.r_[np.ones(60, int), np.zeros(20, int)], pairs=2000)
    assert (model.score(rows[:60]) >= 0.5).all() and (model.score(rows[60:]) < 0.5).all()
    assert (quality_ranking.fit_pairs(rows[:5], np.ones(5, int)).score(rows) >= 0.5).all()


def test_quality_ranking_learns_from_every_labelled_row(spark):
    rng = random.Random(8)
    # Texts made up for the test; marks make a text bad.
    texts = [sentence(rng, 30 + i % 9) if i % 3 else " ".join(w + "#" * (i % 2 + 1) for w in sentence(rng, 20).split()) for i in range(300)]
    labelled = spark.createDataFrame([(i, t, int(i % 3 > 0)) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    rows = np.array([quality_ranking.text_features(t.encode()) for t in texts])
    labels = np.array([int(i % 3 > 0) for i in range(300)])
    whole = quality_ranking.fit_pairs(rows, labels)  # 20,000 pairs: all are compared
    good, bad = ((rows[labels == v] - whole.mean) / whole.scale for v in (1, 0))
    chance = 1 / (1 + np.exp((good @ whole.weights)[:, None] - bad @ whole.weights))
    slope = np.einsum("gb,gbf->f", chance, bad - good[:, None]) / chance.size
    assert np.abs(slope + quality_ranking.RIDGE * whole.weights).max() < 1e-6
    spread = quality_ranking.fit(labelled.drop("label"), labelled.drop("text"))
    assert np.allclose(spread.weights, whole.weights, atol=1e-5) and abs(spread.cut - whole.cut) < 1e-5
    dealt = quality_ranking.fit(labelled.drop("label"), labelled.drop("text"), pairs=500)
    assert (((dealt.score(rows) >= 0.5) == (labels == 1)).mean()) > 0.98


def test_secrets_are_found_and_masked(spark):
    # All credentials are made up for this test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'text token = "{key(i)}" more', "src", 0.0) for i in range(40)] + [(100 + i, f"card {4000000000000000 + i * 7919} of the buyer", "src", 0.0) for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], EMPTY)
    assert {r["secret"] for r in secrets.find_secrets(docs).collect()} == {key(i) for i in range(40)}
    cleaned = {r["doc_id"]: r["text"] for r in secrets.without_secrets(docs).collect()}
    assert len(cleaned) == 81 and cleaned[3] == 'text token = "[SECRET]" more' and cleaned[None] is None and cleaned[100] == rows[40][1]


def test_whole_secrets_are_masked(spark):
    # All credentials are made up for this test.
    long = "".join(hashlib.sha1(str(i).encode()).hexdigest() for i in range(7))[:260]
    rows = [
        (1, f'token = "{long}" end', "src", 0.0),
        (2, 'é password = "Abcdefgh12345678!x9" or Abcdefgh12345678 end', "src", 0.0),
        (3, r"pwd=a1\Eb2.c3$4 and pwd=a1\Eb2.c3$4", "src", 0.0),
    ]
    cleaned = {r["doc_id"]: r["text"] for r in secrets.without_secrets(spark.createDataFrame(rows, EMPTY)).collect()}
    assert cleaned == {1: 'token = "[SECRET]" end', 2: 'é password = "[SECRET]" or [SECRET] end', 3: "pwd=[SECRET] and pwd=[SECRET]"}
    overlap = spark.createDataFrame([("x abcdef y", ["abcd", "cdef", "d"])], "text string, found array<string>")
    assert overlap.select(secrets.masked(F.col("text"), F.col("found"), "#")).first()[0] == "x # y"


def test_empty_table(spark):
    empty = spark.createDataFrame([], EMPTY)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert suffix_tree.score_texts(empty, F.lit(True)).count() == 0
    assert secrets.find_secrets(empty).count() == 0
    assert quality_rules.judge(empty).count() == 0
    assert packing.pack(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
