"""Group near-duplicate documents with b-bit MinHash.

The shingles of a text form a set; documents with equal sets are one class.
Every class has 128 minima of hashed shingles.  Groups of four minima are bands:
classes that agree on a band are candidates.  Only these get a signature, one bit
of each of 1024 further minima; counting equal bits, corrected for chance,
estimates the similarity of candidates.  Those not clearly below the limit are
confirmed on their full sets.

Comparing all members of a large band would take quadratic work, so first each
member is compared with the band's hub only: the member that meets most others
over all its bands, for edited copies usually their original.  The links found merge
most copies; then only candidates still in different components are compared.
No link between components is missed that way, and none inside them is needed.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from payerlens.llm.components import components
from payerlens.llm.shared import stored, texts_as_bytes
from payerlens.operators.joins import bounded_broadcast

BANDS, BAND_ROWS = 32, 4
SIGNATURE_BITS = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = pa.struct([("n", pa.int64()), ("node", pa.binary()), ("bands", pa.list_(pa.int64()))])
REMEMBERED_WORDS = 100_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_set(words: list[bytes], size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Distinct shingles of ``size`` words as sorted 64-bit hashes; fewer words make one shingle, none make no set."""
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i : len(h) - size + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _permutations(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.integers(0, 2**31, count, np.uint32)[:, None] * np.uint32(2) + np.uint32(1), rng.integers(0, 2**32, count, np.uint32)[:, None]


def minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each permutation."""
    x = ((shingles * _MIX) >> np.uint64(32)).astype(np.uint32)
    step = 2**17 // len(factors)
    return np.min([(factors * x[i : i + step] + shifts).min(1) for i in range(0, len(x), step)], axis=0)


def _sketch(text: Column, size: int) -> Column:
    hashes = _WordHashes()

    @arrow_udf("struct<n:long,node:binary,bands:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        factors, shifts = _permutations(BANDS * BAND_ROWS, 20)
        out = []
        for t in texts_as_bytes(texts):
            own = shingle_set(t.lower().split(), size, hashes)
            if not len(own):
                out.append({"n": 0})
                continue
            packed = own.tobytes()
            rows = minima(own, factors, shifts).reshape(BANDS, BAND_ROWS).astype(np.uint64)
            band = np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                band = (band ^ rows[:, k]) * _MIX
                band ^= band >> np.uint64(31)
            out.append({"n": len(own), "node": hashlib.blake2b(packed, digest_size=16).digest(), "bands": band.view(np.int64).tolist()})
        return pa.array(out, _SKETCH)

    return sketch(text)


def _shingles(text: Column, size: int) -> Column:
    """The text's full set, packed."""
    hashes = _WordHashes()

    @arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.lower().split(), size, hashes).tobytes() for t in texts_as_bytes(texts)], pa.binary())

    return shingles(text)


def _signature(shingles: Column) -> Column:
    """One bit of each of ``SIGNATURE_BITS`` minima of a packed set."""

    @arrow_udf("array<long>")
    def signature(sets: pa.Array) -> pa.Array:
        factors, shifts = _permutations(SIGNATURE_BITS, 21)
        mixed = ((minima(np.frombuffer(s, np.uint64), factors, shifts) * np.uint32(0x9E3779B1)) >> np.uint32(31) for s in sets.to_pylist())
        return pa.array([np.packbits(bits.astype(bool)).view(np.int64).tolist() for bits in mixed], pa.list_(pa.int64()))

    return signature(shingles)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two signatures: the share of equal bits, less the half that is equal by chance."""
    differing = reduce(lambda x, y: x + y, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SIGNATURE_BITS // 64)))
    return 1 - 2 * differing / SIGNATURE_BITS


def _least_estimate(percent: int) -> float:
    """Estimates below this belong to pairs under the limit, with a risk of about one in 300,000."""
    equal = (1 + percent / 100) / 2
    return percent / 100 - 4.5 * 2 * sqrt(equal * (1 - equal) / SIGNATURE_BITS)


def _similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two full sets share at least ``percent`` of their union."""

    @arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            both = np.sort(np.frombuffer(x + y, np.uint64), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return similar(a, b)


def _confirmed(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    left = classes.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = classes.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return stored(pairs.join(left, "a").join(right, "b").where(_similar(F.col("left"), F.col("right"), percent)).select("a", "b"), "similar-pairs")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links
    of at least ``percent`` similarity.  Texts without words, also null ones,
    are linked with nothing.  Rows that repeat an id are documents of their own.
    """
    mark = F.xxhash64("text").alias("mark")
    sketches = stored(docs.select("doc_id", mark, _sketch(F.col("text"), shingle_words).alias("s")).select("doc_id", "mark", "s.*"), "sketches")
    some = sketches.where("n > 0")
    # Equal sets have equal sketches, so any row of a class will do.
    classes = stored(some.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.min(F.struct("doc_id", "mark")).alias("row")), "classes")
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bands.join(shared, "band"), "bands")
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    # Only classes that share a band with another one need their full sets and signatures.  The sets are made
    # anew from the text of one row of each class, so no other set is ever stored.
    candidates = classes.join(members.select("node").distinct(), "node", "left_semi").select("node", "row.*")
    candidates = bounded_broadcast(stored(candidates, "candidates")).alias("c")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.mark") == F.col("c.mark"))
    chosen = docs.select("doc_id", "text", mark).alias("d").join(candidates, same_row)
    full = chosen.select("node", _shingles(F.col("text"), shingle_words).alias("shingles")).groupBy("node").agg(F.first("shingles").alias("shingles"))
    sets = stored(full.withColumn("bits", _signature(F.col("shingles"))), "sets")
    signatures = sets.select("node", "bits")
    least = _least_estimate(percent)

    stars = members.join(hubs, "band").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    likely = (
        stars.join(signatures.select(F.col("node").alias("a"), F.col("bits").alias("x")), "a")
        .join(signatures.select(F.col("node").alias("b"), F.col("bits").alias("y")), "b")
        .where(estimated_similarity(F.col("x"), F.col("y")) >= least)
        .select("a", "b")
    )
    links = _confirmed(likely, sets, percent)
    roots = components(links)

    placed = members.select("band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("band")
    still_open = placed.join(mixed, "band", "left_semi")
    own_bands = still_open.groupBy("node").agg(F.collect_list("band").alias("bands"))  # at most BANDS each
    open_ = stored(still_open.join(own_bands, "node").join(signatures, "node"), "open-bands")
    a, b = open_.alias("a"), open_.alias("b")
    apart = (F.col("a.band") == F.col("b.band")) & (F.col("a.root") < F.col("b.root"))
    likely = estimated_similarity(F.col("a.bits"), F.col("b.bits")) >= least
    # A pair that shares several bands is taken from one of them only.
    once = F.col("a.band") == F.array_min(F.array_intersect("a.bands", "b.bands"))
    across = a.join(b, apart & likely & once).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    roots = components(links.unionByName(_confirmed(across, sets, percent)))

    named = classes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stored(named.join(smallest, "root").select("node", "component_id"), "labels")
    return sketches.select("doc_id", F.col("n").alias("n_shingles"), "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

