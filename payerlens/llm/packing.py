"""Pack tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut; then all pieces are packed by a
configuration linear program.  A configuration is a multiset of piece lengths
that fits one sequence.  The program asks how often to use each configuration
so that every piece has a place and as few sequences as possible are used.  It
depends only on how many pieces of each length there are, a histogram no longer
than a sequence, so the driver solves it for any number of documents:

* multiplicative weights give each length a price that falls as it is served;
* a knapsack dynamic program finds the configuration worth most at these prices;
* the collected configurations are rounded to whole numbers, and what is left is
  packed by further knapsacks over the remaining pieces.

The plan says where the n-th piece of each length goes; a join places all pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlens.llm.shared import stored

END_ID = 2
_LOOSE_SPACE = r"\s | \s"
# How byte-level vocabularies of this kind split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()), ("part", pa.int64()), ("nth", pa.int64()),
])


class TokenBytes:
    """Token ids of texts as little-endian 32-bit numbers, remembering the ids of words already seen.

    A word takes the space before it along, as the tokenizer itself splits texts
    there.  Words are encoded from the same vocabulary by tiktoken, which is faster
    on short strings; texts with a space next to other white space, or with what may
    be a special token, go to the tokenizer whole.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        byte_of = _byte_letters()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items() if token not in special}
        self.special = re.compile("|".join([_LOOSE_SPACE, *map(re.escape, special)]))
        self.words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.remembered = remembered
        self.ids: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        if new := {w for w in rest if w not in self.ids}:
            if len(self.ids) > self.remembered:
                self.ids.clear()
                new = set(rest)
            self.ids.update((w, array("I", self.words.encode_ordinary(" " + w)).tobytes()) for w in new)
        return array("I", self.words.encode_ordinary(first)).tobytes() + b"".join(map(self.ids.__getitem__, rest))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first piece of a long one may be short."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """The pieces of every document, written once, as their numbering within a task must stay.

    ``nth`` counts the pieces of one length within their task ``part``.
    """

    def pieces(batches):
        tokens, part = TokenBytes(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                ids = tokens.encode(text or "") + END_ID.to_bytes(4, "little")
                for i, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc, i, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), part, int(seen[length])))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema), "token-pieces")


@dataclass(frozen=True)
class Batch:
    """``copies`` sequences that hold the same lengths: ``counts`` pieces of each of ``lengths``."""

    lengths: tuple[int, ...]
    counts: tuple[int, ...]
    copies: int


def best_fill(lengths: np.ndarray, values: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each length make the most valuable sequence, using at most ``counts`` of each.

    The dynamic program allows any number of a length; a length used too often is
    then cut back to its count and the room left is filled again.
    """
    used, room = np.zeros(len(lengths), np.int64), capacity
    left = counts.copy()
    while room:
        open_ = np.flatnonzero((left > 0) & (lengths <= room))
        if not len(open_):
            break
        size, value = lengths[open_], values[open_]
        best, choice = np.zeros(room + 1), np.full(room + 1, -1)
        for c in range(int(size.min()), room + 1):
            fits = np.searchsorted(size, c, "right")
            total = best[c - size[:fits]] + value[:fits]
            k = int(total.argmax())
            best[c], choice[c] = (total[k], k) if total[k] > best[c - 1] else (best[c - 1], -1)
        taken, c = np.zeros(len(open_), np.int64), room
        while c > 0:
            if choice[c] < 0:
                c -= 1
            else:
                taken[choice[c]] += 1
                c -= int(size[choice[c]])
        fit = np.minimum(taken, left[open_])
        used[open_] += fit
        left[open_] -= fit
        room -= int((fit * size).sum())
        if (fit == taken).all():
            break
    return used


def solve(histogram: dict[int, int], capacity: int, rounds: int = 4_000, rate: float = 0.001, step_share: float = 0.5) -> list[Batch]:
    """Batches of equal sequences that hold exactly the pieces in ``histogram`` (length to count)."""
    lengths = np.array(sorted(histogram), np.int64)
    need = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    if not len(lengths):
        return []
    left, batches = need.copy(), []

    def use(config: np.ndarray, copies: int) -> None:
        on = np.flatnonzero(config)
        left[on] -= copies * config[on]
        batches.append(Batch(tuple(lengths[on].tolist()), tuple(config[on].tolist()), copies))

    def around(piece: int, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The configuration worth most among those that hold ``piece``."""
        others = counts - (np.arange(len(lengths)) == piece)
        config = best_fill(lengths, values, others, capacity - int(lengths[piece]))
        config[piece] += 1
        return config

    # Fractional solution: the weight of a length falls by a constant factor each
    # time its whole need is served.  Each round serves the length of highest
    # weight (the longest of equals) with the best configuration at these prices.
    worth = lengths * (1 + lengths / capacity**2)  # of equally full sequences, the one with longer pieces
    share = int(lengths @ need) / capacity / rounds
    served, uses = np.zeros(len(lengths)), {}
    for _ in range(rounds if share >= 1 else 0):
        weight = np.exp(-rate * served / need)
        neediest = len(lengths) - 1 - int(weight[::-1].argmax())
        config = around(neediest, worth * weight, need)
        step = min(step_share * float(need[neediest]), float((need[config > 0] / config[config > 0]).min()))
        served += step * config
        key = tuple(config.tolist())
        uses[key] = uses.get(key, 0.0) + step
        if (served >= need).all():
            break
    # Rounding: whole numbers of the full configurations, as far as pieces last.
    for config, times in sorted(uses.items(), key=lambda u: -u[1]):
        config = np.array(config)
        copies = min(int(times), int((left[config > 0] // config[config > 0]).min()))
        if copies > 0 and int(config @ lengths) == capacity:
            use(config, copies)
    # What is left: the longest piece is the hardest to place, so each sequence starts with it.
    while left.any():
        config = around(int(np.flatnonzero(left)[-1]), worth, left)
        use(config, int((left[config > 0] // config[config > 0]).min()))
    return batches


def placements(batches: list[Batch]) -> list[tuple[int, int, int, int, int, int]]:
    """For runs of pieces of one length: length, first rank, one past the last rank, first sequence, first offset, pieces per sequence."""
    ranks: dict[int, int] = {}
    out, sequence = [], 0
    for b in batches:
        offset = 0
        for length, count in zip(b.lengths, b.counts):
            at = ranks.get(length, 0)
            ranks[length] = at + count * b.copies
            out.append((length, at, ranks[length], sequence, offset, count))
            offset += length * count
        sequence += b.copies
    return out


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Place every token of ``docs`` (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset.  Every row of ``docs`` is a document, also repeated ones; a null or
    empty text is a document of the end token alone.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer_file, capacity)
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    full = histogram.pop(capacity, 0)  # full pieces need no plan
    plan = placements([Batch((capacity,), (1,), full)] * (full > 0) + solve(histogram, capacity))
    # The plan has a row per length and kind of sequence: at most a few thousand kinds of at most 2 * sqrt(capacity) lengths.
    slots = spark.createDataFrame(plan, "length long, low long, high long, first_sequence long, first_offset long, per_sequence long")
    slots = slots.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("low", "high", "first_sequence", "first_offset", "per_sequence"))).alias("slots"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    # Ranks that one task holds for a length are consecutive, so each task needs few of the slots.
    ends = counts.join(offsets, ["length", "part"]).join(F.broadcast(slots), "length")
    near = ends.select(
        "length", "part", "before",
        F.filter("slots", lambda s: (s["high"] > F.col("before")) & (s["low"] < F.col("before") + F.col("n"))).alias("slots"),
    )
    rank = F.col("before") + F.col("nth")
    slot = F.filter("slots", lambda s: (s["low"] <= rank) & (rank < s["high"]))[0]
    placed = pieces.join(near, ["length", "part"]).withColumn("rank", rank).withColumn("slot", slot)
    inside = F.col("rank") - F.col("slot.low")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("slot.first_sequence") + F.floor(inside / F.col("slot.per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("slot.first_offset") + inside % F.col("slot.per_sequence") * F.col("length")).cast("long").alias("offset"),
    )
