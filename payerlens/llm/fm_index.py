"""A full-text index over sequences of symbols, answering many phrase searches at once.

The text is kept only as its Burrows-Wheeler transform in a wavelet matrix.  A
phrase is found by backward search: each further symbol narrows an interval of
sorted suffixes by two rank queries.  Positions come from sampled suffixes,
reached by stepping backwards through the text.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before any position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, len(symbols) - int(before[-1]), before))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``position``."""
        start, end = np.zeros_like(position), position
        for bit, zeros, before in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


def _sorted_suffixes(text: np.ndarray, longest: int) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by doubling the compared length; separators (0) differ by position."""
    n = len(text)
    breaks = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(breaks)
    rank[breaks] = np.arange(len(breaks))
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        step *= 2
        if step > longest or rank.max() == n - 1:
            return order


class FMIndex:
    """Index over runs of symbols from 1 to ``alphabet``; phrases never reach from one run into the next.

    ``text`` holds the runs, each followed by a 0.
    """

    def __init__(self, text: np.ndarray, alphabet: int, sampled_every: int = 16):
        breaks = np.flatnonzero(text == 0)
        longest = int(np.diff(np.concatenate([[-1], breaks])).max(initial=1))
        order = _sorted_suffixes(text, longest)
        self.last = text[order - 1]  # the symbol before each suffix; before the first stands the final 0
        self.ranks = WaveletMatrix(self.last, max(1, int(alphabet).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet + 1))])
        sampled = np.zeros(len(text), bool)
        sampled[::sampled_every] = True
        sampled[0] = True
        sampled[breaks[:-1] + 1] = True  # stepping back stops at the start of a run
        self.sample = np.where(sampled[order], order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval of sorted suffixes for each row of ``phrases`` (all of one length)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            low = self.smaller[symbol] + self.ranks.rank(symbol, low)
            high = self.smaller[symbol] + self.ranks.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each sorted suffix."""
        at, steps, out = rows.copy(), np.zeros(len(rows), np.int64), np.full(len(rows), -1, np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.sample[at[open_]]
            done = known >= 0
            out[open_[done]] = known[done] + steps[open_[done]]
            open_ = open_[~done]
            symbol = self.last[at[open_]]
            at[open_] = self.smaller[symbol] + self.ranks.rank(symbol, at[open_])
            steps[open_] += 1
        return out
