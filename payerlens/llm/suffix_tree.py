"""Score texts with a probabilistic suffix tree over words and with smoothed word frequencies.

A text is a sequence of lower-case words and a final end token; a start mark stands
before it.  The tree predicts every token from the words before it.  A context, the last few
words, becomes a state if it is frequent and if the words that follow it diverge enough from those
that follow the context one word shorter.  A state keeps the shares of its frequent next words,
each discounted a little, and hands what is left to the next shorter state; the shortest one
is the plain word frequency.  So each token is predicted by its longest suffix that is a state.

A phrase cannot occur more often than its parts.  Phrases are therefore counted length by
length, and a longer one only where both phrases one word shorter are frequent.  Where a context always
has the same next word, longer ones have it too and can't become states; they are counted, as
they may be contexts of other words, but not looked at.  Words and phrases are known by 64-bit hashes.  All counts and states are tables, so the tree grows with the texts
it learns from.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlens.llm.shared import stored, texts_as_bytes

MOST_WORDS = 4  # words in the longest contexts that are tried
LEAST_USES = 5  # how often a context and its next word must occur together to be kept
LEAST_GAIN = 3.0  # nats a state must save on the training texts for each next word it keeps
DISCOUNT = 0.75
PART_TOKENS = 2_000_000
FILTER_BITS = 2**27
BLOCK_TOKENS = 2**18  # a part is worked on in blocks of this size, to need little memory besides it
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ROLE = np.uint64(0x5851F42D4C957F2D)  # added to the hash of a phrase where it has a second meaning
_START = np.uint64(xxhash.xxh64_intdigest(b" "))  # no word holds a space
_PARTS = "part long, doc_ids array<long>, train array<boolean>, sizes array<long>, tokens binary, words binary"
_COUNTS = "gram long, context long, shorter long, n long"


def _compressed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their first, second, third and fourth bytes together."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _encoded(docs: DataFrame, training: Column) -> DataFrame:
    """Texts in parts of about ``PART_TOKENS`` tokens: each part's token numbers, and the hashes of its distinct words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, serial = TaskContext.get().partitionId(), count()
        numbers, texts, size = defaultdict(count().__next__), [], 0

        def part() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            ids, train, tokens = zip(*texts)
            columns = [
                pa.array([(task << 24) + next(serial)], pa.int64()), pa.array([ids], pa.list_(pa.int64())), pa.array([train], pa.list_(pa.bool_())),
                pa.array([[len(t) for t in tokens]], pa.list_(pa.int64())), pa.array([_compressed(np.concatenate(tokens))], pa.binary()),
                pa.array([hashes.tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "doc_ids", "train", "sizes", "tokens", "words"])

        for rows in batches:
            for doc, train, text in zip(rows[0].to_pylist(), rows[1].to_pylist(), texts_as_bytes(rows[2])):
                words = text.lower().split()
                words.append(b"")
                texts.append((doc, train, np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))))
                size += len(words)
                if size >= PART_TOKENS:
                    yield part()
                    numbers, texts, size = defaultdict(count().__next__), [], 0
        if texts:
            yield part()

    return stored(docs.select(F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)), "text").mapInArrow(encode, _PARTS), "encoded-texts")


class _Part:
    """The tokens of a part in a row, each text behind a start mark."""

    def __init__(self, row: dict):
        sizes = np.array(row["sizes"])
        starts = np.cumsum(sizes + 1) - sizes - 1
        self.owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 1)
        self.since = np.arange(len(self.owner), dtype=np.int32)
        self.since -= np.repeat(starts.astype(np.int32), sizes + 1)  # tokens since the start mark
        self.train = np.array(row["train"], bool)[self.owner]
        self.words = np.full(len(self.owner), _START)
        raw = pa.decompress(row["tokens"], 4 * int(sizes.sum()), "zstd", asbytes=True)
        self.tokens = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(np.int32)[:, 0]
        self.vocabulary = np.frombuffer(row["words"], np.uint64)
        self.words[self.since > 0] = self.vocabulary[self.tokens]

    def blocks(self) -> list[slice]:
        return [slice(at, at + BLOCK_TOKENS) for at in range(0, len(self.words), BLOCK_TOKENS)]

    def grams(self, most: int, block: slice) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For contexts of 1 to ``most`` words: each token of a block with its context, the context, and the token with the context one word shorter."""
        before = min(block.start, most)  # contexts reach back into the block before
        words = grams = self.words[block.start - before : block.stop]
        for _ in range(most):
            contexts = np.append(np.uint64(0), grams[:-1])
            shorter, grams = grams, words + contexts * _MIX
            yield grams[before:], contexts[before:], shorter[before:]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts the keys of one bucket together, and where each bucket then is."""
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    return order, [(int(b), slice(a, z)) for b, a, z in zip(present, starts, np.append(starts[1:], len(keys)))]


def _reorder(columns: list[np.ndarray], order: np.ndarray) -> None:
    """Put all columns in ``order``, one after the other, so that few are held twice."""
    for i in range(len(columns)):
        columns[i] = columns[i][order]


def _second(column: str) -> Column:
    return F.col(column).bitwiseXOR(F.lit(int(_ROLE.view(np.int64))))


def _among(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    found = np.empty(len(keys), bool)
    for at in range(0, len(keys), 2**16):  # in blocks, to hold few numbers besides the keys
        slots = (keys[at : at + 2**16] % np.uint64(FILTER_BITS)).astype(np.int64)
        found[at : at + 2**16] = (bits[slots >> 3] >> (slots & 7)) & 1
    return found


def _filter_bits(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size that holds every ``key``; the fuller it is, the more others pass as well."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    slots = keys.select(F.pmod("key", F.lit(FILTER_BITS)).alias("slot"))
    pieces = slots.groupBy(F.floor(F.col("slot") / 32768).alias("piece")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    for row in pieces.toLocalIterator():
        bits[row.piece * 4096 : (row.piece + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _counts(encoded: DataFrame, size: int, bits: np.ndarray | None, buckets: int, least: int) -> DataFrame:
    """Training uses of every token with the ``size`` words before it, if at least ``least``.

    ``bits`` holds the frequent phrases one word shorter, and in their second role those that don't always follow
    their context.  Only what is longer than one of these comes with its ``context`` and ``shorter`` phrase.
    """

    def packed(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Distinct grams, the first column, with their counts; sorted by context, as equal numbers in a row take little room."""
        order = np.argsort(columns[0])
        first = np.flatnonzero(np.diff(columns[0][order], prepend=~columns[0][order[:1]]))
        n = np.diff(first, append=len(order)).astype(np.uint32)
        _reorder(columns, order[first])
        columns.append(n)
        if len(columns) > 2:
            _reorder(columns, np.argsort(columns[1]))
        order, places = _dealt(columns[0], buckets)
        _reorder(columns, order)
        for at in range(0, len(places), 100):
            some = places[at : at + 100]
            binary = [pa.array([c[s].tobytes() for _, s in some], pa.binary()) for c in columns]
            grams, contexts, shorter = (*binary[:-1], *[pa.nulls(len(some), pa.binary())] * 2)[:3]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in some], pa.int64()), grams, contexts, shorter, binary[-1]], ["bucket", "gram", "context", "shorter", "n"])

    def phrases_of(part: _Part) -> list[list[np.ndarray]]:
        """The columns to pack: first of phrases that can become states, then of the others."""
        if not size:
            return [[part.words[part.train]]]
        able, others = [], []
        for block in part.blocks():
            *_, (grams, contexts, shorter) = part.grams(size, block)
            chosen = np.flatnonzero(part.train[block] & (part.since[block] >= size))
            chosen = chosen[_among(contexts[chosen], bits) & _among(shorter[chosen], bits)]
            free = _among(shorter[chosen] ^ _ROLE, bits)
            # A single word is what its pair leaves without the context.
            able.append([c[chosen[free]] for c in (grams, contexts, shorter)[: 2 if size == 1 else 3]])
            others.append(grams[chosen[~free]])
        return [[np.concatenate(c) for c in zip(*able)], [np.concatenate(others)]]

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for columns in phrases_of(_Part(row)):
                yield from packed(columns)

    def add(table: pa.Table) -> pa.Table:
        lengths = [len(g.as_buffer()) // 8 for g in table["gram"]]

        def joined(name: str, kind: type = np.uint64) -> np.ndarray:
            """A column's packed numbers in a row, zeros where it has none."""
            return np.concatenate([np.frombuffer(v.as_buffer(), kind) if v.is_valid else np.zeros(n, kind) for v, n in zip(table[name], lengths)])

        grams = joined("gram")
        order = np.argsort(grams)
        first = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
        n = np.add.reduceat(joined("n", np.uint32)[order], first, dtype=np.int64)
        first, n = order[first[n >= least]], n[n >= least]
        grams, contexts = grams[first], joined("context")[first]
        shorter = grams - contexts * _MIX if size == 1 else joined("shorter")[first]
        signed = lambda column: pa.array(column.view(np.int64), mask=contexts == 0)
        return pa.table({"gram": grams.view(np.int64), "context": signed(contexts), "shorter": signed(shorter), "n": n})

    parts = encoded.mapInArrow(count_parts, "bucket long, gram binary, context binary, shorter binary, n binary")
    return stored(parts.groupBy("bucket").applyInArrow(add, _COUNTS), "phrase-uses")


def learn(encoded: DataFrame, words: DataFrame, buckets: int) -> DataFrame | None:
    """The states of the tree, learned from ``words`` with their probabilities ``p`` and from longer phrases.

    Each row has a ``key`` and a ``value``: for a state the share it leaves to the next shorter one, for a
    state with a next word the discounted share of that word.  Without any state the result is None.
    """
    learned = None
    phrases = words.where(F.col("n") >= LEAST_USES)
    free = phrases
    for size in range(1, MOST_WORDS + 1):
        bits = _filter_bits(phrases.select(F.col("gram").alias("key")).unionByName(free.select(_second("gram").alias("key"))))
        totals = phrases.select(F.col("gram").alias("context"), F.col("n").alias("total"))
        below = free.select(F.col("gram").alias("shorter"), F.col("p").alias("below"))
        phrases = _counts(encoded, size, bits, buckets, LEAST_USES)
        rows = phrases.where("shorter is not null").join(below, "shorter").join(totals, "context")
        other = 1 - F.sum("n") / F.first("total")
        gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("below"))) + F.when(
            other > 0, F.first("total") * other * F.log(other / F.greatest(1 - F.sum("below"), F.lit(1e-9)))).otherwise(0)
        states = rows.groupBy("context").agg((1 - F.sum((F.col("n") - DISCOUNT) / F.col("total"))).alias("left"), (gain / F.count("*")).alias("gain"))
        states = states.where(F.col("gain") >= LEAST_GAIN).drop("gain")
        share = (F.col("n") - DISCOUNT) / F.col("total")
        p = F.coalesce(share + F.col("left") * F.col("below"), "below")
        seen = stored(rows.join(states, "context", "left").select("gram", "context", "left", share.alias("share"), p.alias("p"), (F.col("n") < F.col("total")).alias("free")), "states")
        free, own = seen.where("free"), seen.where("left is not null")
        if own.isEmpty():
            break
        found = own.select(F.col("gram").alias("key"), F.col("share").alias("value")).unionByName(
            own.groupBy(_second("context").alias("key")).agg(F.first("left").alias("value")))
        learned = found if learned is None else learned.unionByName(found)
    return learned


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) after learning from the rows where ``training`` holds.

    Returns doc_id, train, n_tokens (with the end token), n_known (tokens seen in
    training), train_tokens, base_score (from word frequencies with half a count
    added) and score (from the suffix tree), both log10 probabilities.  A null or
    empty text is the end token alone.  Without training rows all words are new.
    """
    encoded = _encoded(docs, training)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, one: total + one)
    buckets = 1 + (encoded.agg(F.sum(size)).first()[0] or 0) // PART_TOKENS  # they grow in number with the texts, not in size
    counted = _counts(encoded, 0, None, buckets, 1)
    tokens, distinct = counted.where(F.col("gram") != int(_START.view(np.int64))).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    smoothed = tokens + 0.5 * (distinct + 1)
    learned = learn(encoded, counted.withColumn("p", (F.col("n") + 0.5) / smoothed), buckets)
    values = counted.select(F.col("gram").alias("key"), F.col("n").cast("double").alias("value"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    if learned is not None:
        values, bits = values.unionByName(learned), _filter_bits(learned)

    def wanted(part: _Part) -> tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """All keys that the texts of a part need, sorted; an order that puts those of one bucket together, and where each bucket then is."""
        keys = [part.vocabulary]
        for block in part.blocks():
            for size, (grams, contexts, _) in enumerate(part.grams(MOST_WORDS, block), 1):
                known = (part.since[block] >= size) & _among(contexts ^ _ROLE, bits)
                keys += [np.unique(contexts[known]) ^ _ROLE, np.unique(grams[known & _among(grams, bits)])]
        keys = np.unique(np.concatenate(keys))
        return keys, *_dealt(keys, buckets)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, order, places = wanted(_Part(row))
            packed = pa.array([keys[order[s]].tobytes() for _, s in places], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in places], pa.int64()), pa.array([row["part"]] * len(places)), packed], ["bucket", "asking", "keys"])

    def answer(asked: pa.Table, values: pa.Table) -> pa.Table:
        """The values of the keys in their order, NaN where there is none."""
        keys, value = values["key"].to_numpy().view(np.uint64), values["value"].to_numpy()
        order = np.argsort(keys)
        found = [_value_of(np.frombuffer(k, np.uint64), keys[order], value[order], np.nan).tobytes() for k in asked["keys"].to_pylist()]
        return pa.table({"asking": asked["asking"], "answered": asked["bucket"], "found": pa.array(found, pa.binary())})

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        part = _Part(row)
        keys, order, _ = wanted(part)
        value = np.empty(len(keys))
        value[order] = np.concatenate([np.frombuffer(v.as_buffer()) for v in answers.sort_by("answered")["found"]])
        vocabulary = np.nan_to_num(_value_of(part.vocabulary, keys, value, 0.0))
        n_known, base_score, score = np.zeros((3, len(row["sizes"])))
        for block in part.blocks():
            since, owner = part.since[block], part.owner[block]
            real = np.flatnonzero(since)
            uses = np.zeros(len(since))
            uses[real] = vocabulary[part.tokens[block.start + real - owner[real] - 1]]  # every text so far has a start mark
            base = (uses + 0.5) / smoothed
            p = base.copy()
            for size, (grams, contexts, _) in enumerate(part.grams(MOST_WORDS, block), 1):
                at = np.flatnonzero((since >= size) & _among(contexts ^ _ROLE, bits))
                left = _value_of(contexts[at] ^ _ROLE, keys, value, np.nan)
                at, left = at[~np.isnan(left)], left[~np.isnan(left)]
                p[at] = np.nan_to_num(_value_of(grams[at], keys, value, 0.0)) + left * p[at]
            for total, x in ((n_known, (uses > 0).astype(float)), (base_score, np.log10(base)), (score, np.log10(p))):
                np.add.at(total, owner[real], x[real])
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "train": pa.array(row["train"], pa.bool_()),
            "n_tokens": pa.array(row["sizes"], pa.int64()), "n_known": pa.array(n_known.astype(np.int64)),
            "train_tokens": pa.array([tokens] * len(row["sizes"]), pa.int64()),
            "base_score": pa.array(base_score), "score": pa.array(score),
        })

    bucket = F.pmod(F.shiftrightunsigned("key", 40), F.lit(buckets)).alias("in_bucket")
    asked = encoded.mapInArrow(ask, "bucket long, asking long, keys binary")
    answers = asked.groupBy("bucket").cogroup(values.select(bucket, "key", "value").groupBy("in_bucket")).applyInArrow(answer, "asking long, answered long, found binary")
    schema = "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return encoded.groupBy("part").cogroup(answers.groupBy("asking")).applyInArrow(add_up, schema)


def _value_of(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, missing: float) -> np.ndarray:
    """The value of each of ``wanted`` in the sorted ``keys``, or ``missing``."""
    out = np.full(len(wanted), missing)
    at = np.searchsorted(keys, wanted)
    hit = at < len(keys)
    hit[hit] = keys[at[hit]] == wanted[hit]
    out[hit] = values[at[hit]]
    return out
