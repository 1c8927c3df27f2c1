"""Compressed full-text index: backward search over a wavelet matrix of the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

from tictrail.llm.suffix_array import separated, suffix_array


class Bits:
    """A bit sequence in 64-bit words with a count per word; `ones(i)` counts the set bits before i."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])[:-1].astype(np.int32)

    def ones(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class Index:
    """Index of the texts given by `separated`; it answers how often a sequence occurs in them."""

    def __init__(self, text: np.ndarray, texts: int):
        order, _ = suffix_array(text)
        self.kinds = int(text.max()) + 1 - texts
        last = np.minimum(text[order - 1], self.kinds)  # one symbol stands for all separators
        self.size = len(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=self.kinds + 1))])
        self.levels = []
        for shift in reversed(range(self.kinds.bit_length())):
            bit = (last >> shift) & 1
            self.levels.append((shift, Bits(bit), int(len(bit) - bit.sum())))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        self.base = self._place(np.arange(self.kinds + 1), np.zeros(self.kinds + 1, np.int64))

    def _place(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(i)
            i = np.where((symbol >> shift) & 1, zeros + ones, i - ones)
        return i

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with `symbol` followed by what the suffixes [low, high) begin with."""
        shift = self.smaller[symbol] - self.base[symbol]
        return self._place(symbol, low) + shift, self._place(symbol, high) + shift


def matching_lengths(index: Index, text: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """How many symbols before each of `ends`, at most `most`, form a sequence that the index holds twice or more."""
    length = np.zeros(len(ends), np.int64)
    active = np.arange(len(ends))
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), index.size)
    for back in range(1, most + 1):
        low, high = index.extend(text[ends[active] - back], low, high)
        stays = high - low > 1
        active, low, high = active[stays], low[stays], high[stays]
        length[active] = back
        if not len(active):
            break
    return length


def repeated_windows(symbols: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """For each symbol of some texts, whether the `least` symbols from it on also start anywhere else in them."""
    text, begins = separated(symbols, bounds)
    index = Index(text, len(begins))
    sizes = np.diff(bounds)
    at = np.arange(len(symbols))
    left = np.repeat(bounds[1:], sizes) - at
    starts = at[left >= least]
    flags = np.zeros(len(symbols), bool)
    ends = starts + np.repeat(begins - bounds[:-1], sizes)[starts] + least
    flags[starts] = matching_lengths(index, text, ends, least) == least
    return flags
