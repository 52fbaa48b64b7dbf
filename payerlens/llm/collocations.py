"""Phrases whose words occur together far more often than apart.

Phrases are counted by length.  Every task cuts its texts into runs of about 16 MB and
writes each distinct phrase of a run once with its count, in order of its words.  Runs are
dealt into buckets by phrase, and each bucket adds up its parts of all runs.  A phrase
cannot occur more often than its parts, so a longer phrase is only written where both
phrases one word shorter reach the least count.  A bit filter of fixed size says so; it never
turns a frequent phrase away, so counts stay exact however full it gets.

The streams of counts are then read in two orders.  Sorted by first part, they meet the
counts of the left parts; sorted by last part, those of the right parts.  Longer phrases meet
the shorter ones they extend in the same way.  These are merge joins of sorted streams; no side is
loaded into a hash table.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from payerlens.llm.shared import stored, texts_as_bytes

RUN_BYTES = 16_000_000
BUCKET_BYTES = 8_000_000
FILTER_BITS = 2**27
NO_LANGUAGE = "und"
RANK_PARTS = 64
BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PARTS = "lang string, bucket long, phrases binary, uses binary"
_COUNTS = "lang string, phrase string, uses long"


def marked(text: bytes) -> bytes:
    """The text in lower case, with a word ``.`` wherever a piece ends."""
    return text.lower().translate(_TO_BREAK).replace(b".", b" . ")


def words_of(text: bytes) -> pa.Array:
    """The words between spaces and tabs of a marked text."""
    data = np.frombuffer(text, np.uint8)
    gap = (data == 32) | (data == 9)
    starts = ~gap
    starts[1:] &= gap[:-1]
    inside = ~gap
    offsets = np.append(np.flatnonzero(starts[inside]), inside.sum()).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def _hashes(words: pa.Array, lang: str) -> np.ndarray:
    salt = crc32(lang.encode())
    return np.fromiter((crc32(w, salt) for w in words.to_pylist()), np.uint64, len(words))


def _mixed(hashes: list[np.ndarray]) -> np.ndarray:
    """One number per phrase from the hashes of its first, second and further words."""
    mixed = np.full(len(hashes[0]), len(hashes), np.uint64)
    for h in hashes:
        mixed = (mixed ^ h) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _slots(hashes: list[np.ndarray]) -> np.ndarray:
    return (_mixed(hashes) % np.uint64(FILTER_BITS)).astype(np.int64)


def count_run(text: bytes, size: int, lang: str, bits: np.ndarray | None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct phrases of ``size`` words in a marked text in order of their words, their counts, and a number to deal them out by.

    With ``bits``, only phrases whose two parts one word shorter are in the filter are counted.
    """
    coded = words_of(text).dictionary_encode()
    ids, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    whole = np.ones(max(0, len(ids) - size + 1), bool)
    ends = pc.equal(words, pa.scalar(b".", pa.binary())).to_numpy(zero_copy_only=False)[ids]
    for k in range(size):
        whole &= ~ends[k : len(ids) - size + 1 + k]
    starts = np.flatnonzero(whole)
    hashes = _hashes(words, lang)
    for shift in (0, 1) if bits is not None else ():
        slots = _slots([hashes[ids[starts + shift + k]] for k in range(size - 1)])
        starts = starts[(bits[slots >> 3] >> (slots & 7)) & 1 == 1]

    # Number the words that are left in their own order, so that sorted numbers are sorted phrases.
    used = np.zeros(len(words), bool)
    for k in range(size):
        used[ids[starts + k]] = True
    used = np.flatnonzero(used)
    used = used[pc.array_sort_indices(words.take(pa.array(used))).to_numpy()]
    rank = np.zeros(len(words), np.int64)
    rank[used] = np.arange(len(used))
    key, found = rank[ids[starts]], []
    for k in range(1, size):
        if k > 1:
            distinct, key = np.unique(key, return_inverse=True)
            found.append(distinct)
        key = key * len(used) + rank[ids[starts + k]]
    key, uses = np.unique(key, return_counts=True)
    columns = []
    for _ in range(1, size):
        key, last = np.divmod(key, len(used)) if len(used) else (key, key)
        columns.insert(0, used[last])
        if found:
            key = found.pop()[key]
    columns.insert(0, used[key])
    parts = [words.take(pa.array(c)) for c in columns]
    phrases = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
    return phrases, uses, _mixed([hashes[c] for c in columns]) >> np.uint64(24)


def _runs(size: int, bits: np.ndarray | None, buckets: int):
    def parts(texts: list[bytes], lang: str) -> Iterator[pa.RecordBatch]:
        phrases, uses, deal = count_run(b" . ".join(texts), size, lang, bits)
        bucket = (deal % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        present, starts = np.unique(bucket[order], return_index=True)
        offsets = np.append(starts, len(order))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), phrases.take(pa.array(order))), b"\n")
        counts = [uses[order[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
        for at in range(0, len(present), 100):
            some = present[at : at + 100]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some), joined.slice(at, 100), pa.array(counts[at : at + 100], pa.binary())],
                ["lang", "bucket", "phrases", "uses"],
            )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size_held = 0
        for batch in batches:
            for text, lang in zip(texts_as_bytes(batch["text"]), batch["lang"].to_pylist()):
                held.setdefault(lang, []).append(marked(text))
                size_held += len(text)
                if size_held >= RUN_BYTES:
                    while held:
                        lang, texts = held.popitem()
                        yield from parts(texts, lang)
                    size_held = 0
        while held:
            lang, texts = held.popitem()
            yield from parts(texts, lang)

    return runs


def _added(least_uses: int):
    """Add up a bucket's parts; a row without a phrase has the sum of all counts."""

    def added(table: pa.Table) -> pa.Table:
        phrases = pc.list_flatten(pc.split_pattern(table["phrases"], "\n"))
        uses = np.frombuffer(b"".join(table["uses"].to_pylist()), np.int64)
        total = pa.table({"phrase": pa.array([None], pa.string()), "uses": pa.array([uses.sum()], pa.int64())})
        sums = pa.table({"phrase": phrases, "uses": uses}).group_by("phrase", use_threads=False).aggregate([("uses", "sum")])
        sums = sums.filter(pc.greater_equal(sums["uses_sum"], least_uses))
        frequent = pa.table({"phrase": sums["phrase"].cast(pa.string()), "uses": sums["uses_sum"]})
        out = pa.concat_tables([total, frequent])
        return out.add_column(0, "lang", pa.array([table["lang"][0].as_py()] * len(out), pa.string()))

    return added


def _counts(texts: DataFrame, size: int, bits: np.ndarray | None, buckets: int, least_uses: int) -> DataFrame:
    """Phrases of ``size`` words with at least ``least_uses`` uses, and rows without a phrase that add up to all counted."""
    parts = texts.mapInArrow(_runs(size, bits, buckets), _PARTS)
    return stored(parts.groupBy("lang", "bucket").applyInArrow(_added(least_uses), _COUNTS), "phrases")


def _filter_bits(frequent: DataFrame, size: int) -> np.ndarray:
    """A bit for each phrase of ``frequent``, put together by Spark in pieces of 4 KB."""

    @arrow_udf("long")
    def slot(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        salts = [crc32(lang.encode()) for lang in langs.to_pylist()]
        hashes = [[crc32(w, salt) for w in phrase.split(b" ")] for salt, phrase in zip(salts, texts_as_bytes(phrases))]
        columns = np.array(hashes, np.uint64).reshape(len(hashes), size).T
        return pa.array(_slots(list(columns)), pa.int64())

    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    slots = frequent.select(slot("lang", "phrase").alias("slot"))
    pieces = slots.groupBy(F.floor(F.col("slot") / 32768).alias("piece")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    for row in pieces.toLocalIterator():
        bits[row.piece * 4096 : (row.piece + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, max_words: int = 3, least_uses: int = 10, absorb_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words in each language of ``docs`` (``text``, ``lang``).

    A phrase occurs ``a`` times.  Cut in two, its parts occur ``l`` and ``r`` times, and its
    score is a * a / (l * r) in millionths, rounded down, at the cut where that is lowest.  Phrases with fewer than
    ``least_uses`` occurrences don't count, nor do those inside a longer one that occurs at least
    ``absorb_percent`` percent as often.  ``n`` is the number of words in the language.  Null texts
    are empty, a null language is ``und``; texts without words give no rows.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    # Buckets grow in number with the texts, not in size.
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    single = _counts(texts, 1, None, buckets, least_uses)
    totals = single.where("phrase is null").groupBy("lang").agg(F.sum("uses").alias("n"))
    by_size = [single.where("phrase is not null")]
    for size in range(2, max_words + 1):
        bits = _filter_bits(by_size[-1], size - 1)
        by_size.append(_counts(texts, size, bits, buckets, least_uses).where("phrase is not null"))
    streams = by_size[0]
    for more in by_size[1:]:
        streams = streams.unionByName(more)
    candidates = by_size[1]
    for more in by_size[2:]:
        candidates = candidates.unionByName(more)
    candidates = candidates.withColumn("words", F.split("phrase", " ", -1))

    # In order of their first part, then of their last part.
    size = F.size("words")
    cuts = candidates.select("lang", "phrase", F.col("uses").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), _words(F.lit(1), k).alias("left"), _words(k + 1, size).alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    left = streams.select("lang", F.col("phrase").alias("left"), F.col("uses").alias("l")).hint("merge")
    right = streams.select("lang", F.col("phrase").alias("right"), F.col("uses").alias("r")).hint("merge")
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    both = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("product", whole("l") * whole("r"))
    score = F.expr("(cast(1000000 as decimal(38,0)) * cast(a as decimal(38,0)) * cast(a as decimal(38,0))) div product")
    scored = both.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: _words(at, n))))
    longer = candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "uses").groupBy("lang", "phrase").agg(F.max("uses").alias("extended"))
    kept = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("extended").isNull() | (100 * F.col("extended") < absorb_percent * F.col("a"))
    ).select("lang", "phrase", "a", "best.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
