"""Find and remove benchmark passages in training texts.

Benchmark items are cut into windows of ten consecutive words; an item of fewer
words is one window.  Each task indexes the texts of its shard (see
``fm_index``) and searches all windows in it.  Only stretches of words that all
occur in the benchmark can hold a window, so only those are indexed; nothing
else is lost by that.  Items are searched in blocks of bounded size, so a large
benchmark needs more passes and not more memory.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
A null text has no words and no hits.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from payerlens.llm.fm_index import FMIndex
from payerlens.llm.shared import texts_as_bytes

WINDOW = 10
BLOCK_BYTES = 32_000_000
SHARD_WORDS = 3_000_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

MATCHES = "struct<n_words:long,spans:array<struct<first:long,last:long>>,items:array<string>>"
_MATCHES = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


class Phrases:
    """The windows of a block of benchmark items, as rows of word numbers grouped by length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in _WORD.findall(text.lower())]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[i : i + window])].add(item)
        self.by_length = {
            n: (np.array([w for w in owners if len(w) == n], np.int64), [sorted(owners[w]) for w in owners if len(w) == n])
            for n in {len(w) for w in owners}
        }
        self.shortest = min(self.by_length, default=window)


def _stretches(codes: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``least`` benchmark words inside one text: first and one past the last position in ``codes``."""
    known = np.concatenate([[False], codes > 0, [False]])
    change = np.flatnonzero(known[1:] != known[:-1])
    first, last = change[::2], change[1::2]
    cuts = ends[:-1]
    inside = cuts[(np.searchsorted(first, cuts, "left") > np.searchsorted(last, cuts, "right"))] if len(first) else cuts[:0]
    first, last = np.sort(np.concatenate([first, inside])), np.sort(np.concatenate([last, inside]))
    long = last - first >= least
    return first[long], last[long]


def search_shard(texts: list[bytes], phrases: Phrases) -> list[dict]:
    """For each text its number of words, the merged spans of words inside benchmark windows (ends inclusive), and the items found."""
    get = phrases.numbers.get
    coded = [[get(w, 0) for w in _WORD.findall(t.lower())] for t in texts]
    out = [{"n_words": len(c), "spans": [], "items": []} for c in coded]
    ends = np.cumsum([len(c) for c in coded])
    codes = np.fromiter((x for c in coded for x in c), np.int64, int(ends[-1]) if len(ends) else 0)
    del coded
    first, last = _stretches(codes, ends, phrases.shortest)
    if not len(first):
        return out
    lengths = last - first + 1  # a separator follows each run
    starts = np.concatenate([[0], np.cumsum(lengths)])
    origin = np.arange(starts[-1]) + np.repeat(first - starts[:-1], lengths)
    text = np.where(np.isin(np.arange(starts[-1]), starts[1:] - 1), 0, codes[np.minimum(origin, len(codes) - 1)])
    index = FMIndex(text, len(phrases.numbers))
    covered = np.zeros(len(codes) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for n, (rows, owners) in phrases.by_length.items():
        low, high = index.search(rows)
        found = np.repeat(np.arange(len(rows)), high - low)
        ranks = np.arange(len(found)) + np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
        at = origin[index.locate(ranks)]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + n, -1)
        for doc, row in np.unique(np.stack([np.searchsorted(ends, at, "right"), found], 1), axis=0).tolist():
            items[doc].update(owners[row])
    hit = np.concatenate([[False], np.cumsum(covered[:-1]) > 0, [False]])
    for doc, own in items.items():
        end = int(ends[doc])
        begin = end - out[doc]["n_words"]
        own_hit = np.concatenate([[False], hit[begin + 1 : end + 1], [False]])
        change = np.flatnonzero(own_hit[1:] != own_hit[:-1])
        out[doc]["spans"] = [{"first": a, "last": b - 1} for a, b in zip(change[::2].tolist(), change[1::2].tolist())]
        out[doc]["items"] = sorted(own)
    return out


def _matches(text: Column, phrases: Phrases) -> Column:
    @arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        out, shard, size = [], [], 0
        for t in texts_as_bytes(texts):
            shard.append(t)
            size += len(t) // 5
            if size > SHARD_WORDS:
                out += search_shard(shard, phrases)
                shard, size = [], 0
        return pa.array(out + search_shard(shard, phrases) if shard else out, _MATCHES)

    return matches(text)


def _blocks(benchmark: DataFrame, item_id: str, item_text: str):
    """The items in blocks of about ``BLOCK_BYTES`` of text, streamed from the table; a null id counts as empty text."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.coalesce(item_text, F.lit("")))
    for item, text in rows.toLocalIterator():
        block.append((item, text.encode()))
        size += len(block[-1][1])
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text") -> Column:
    """For each whole text: ``n_words``, the word ``spans`` covered by benchmark windows, and the sorted ``items`` they belong to.

    With several blocks of items, spans of different blocks may overlap; an
    empty benchmark gives the numbers of words alone.
    """
    found = [_matches(text, Phrases(b)) for b in _blocks(benchmark, item_id, item_text)] or [_matches(text, Phrases([]))]
    if len(found) == 1:
        return found[0]
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.flatten(F.array(*(m["spans"] for m in found))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(m["items"] for m in found))))).alias("items"),
    )


def covered_words(spans: Column) -> Column:
    """Number of words that lie in at least one of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end"))
    step = lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(a["end"], s["first"] - 1))).alias("n"),
        F.greatest(a["end"], s["last"]).alias("end"),
    )
    return F.aggregate(F.array_sort(spans), start, step, lambda a: a["n"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given word spans and what stands between their words."""

    @arrow_udf("string")
    def cut(texts: pa.Array, spans_: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(texts.cast(pa.binary()).to_pylist(), spans_.to_pylist()):
            if t is None or not own:
                out.append(t)
                continue
            places = [m.span() for m in _WORD.finditer(t.lower())]
            kept, at = [], 0
            for s in sorted(own, key=lambda s: s["first"]):
                kept.append(t[at : max(at, places[s["first"]][0])])
                at = max(at, places[s["last"]][1])
            out.append(b"".join(kept) + t[at:])
        return pa.array(out, pa.binary()).cast(pa.string())

    return cut(text, spans)
