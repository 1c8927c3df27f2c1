"""Enhanced suffix array of many short texts, and the maximal repeats of its common-prefix interval tree."""

from __future__ import annotations

import numpy as np


def separated(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the symbols with one separator after each text, and where each text begins there.

    Every separator is a symbol of its own, above all others, so no common prefix reaches beyond a text.
    """
    kinds, ranks = np.unique(symbols, return_inverse=True)
    texts = len(bounds) - 1
    out = np.empty(len(symbols) + texts, np.int64)
    out[np.arange(len(symbols)) + np.repeat(np.arange(texts), np.diff(bounds))] = ranks
    out[bounds[1:] + np.arange(texts)] = len(kinds) + np.arange(texts)
    return out, bounds[:-1] + np.arange(texts)


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the length of the common prefix of each with the one before it (the first: 0).

    `text` comes from `separated`.  Prefixes are ranked at doubling lengths;
    the ranks also give the common prefixes, from the longest length down.
    """
    size = len(text)
    ranks = [text.astype(np.int32)]
    reach = 1
    while len(ranks) == 1 or ranks[-1].max() < size - 1:
        key = ranks[-1].astype(np.int64) * (2 * size + 1)
        key[:-reach] += ranks[-1][reach:] + 1
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(size, np.int32)
        rank[order] = np.cumsum(np.diff(key, prepend=key[0]) != 0)
        ranks.append(rank)
        reach *= 2
    order = np.empty(size, np.int64)
    order[ranks[-1]] = np.arange(size)
    one, other = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks) - 1)):
        step = (ranks[level][one] == ranks[level][other]).astype(np.int64) << level
        one += step
        other += step
    return order, np.concatenate([np.zeros(1, np.int64), one - order[:-1]])


def maximal_repeats(text: np.ndarray, order: np.ndarray, common: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Groups (first, last, length): the suffixes order[first:last + 1] all begin with one repeat of `length` symbols.

    These are the intervals of the common-prefix tree whose occurrences differ
    in the symbol before them, so no repeat is reported that a longer one with
    the same occurrences contains.  Inner intervals come before outer ones.
    """
    before = np.where(order > 0, text[order - 1], -1)
    changes = np.cumsum(np.diff(before, prepend=before[:1]) != 0)
    # Runs of suffixes with long common prefixes; a run with one symbol before all of it holds no maximal repeat.
    long = np.concatenate([common >= least, [False]]).astype(np.int8)
    step = np.diff(long, prepend=np.int8(0))
    first, last = np.flatnonzero(step == 1) - 1, np.flatnonzero(step == -1) - 1
    diverse = changes[first] != changes[last]
    out = []
    for a, b in zip(first[diverse].tolist(), last[diverse].tolist(), strict=True):
        changed = changes[a : b + 1].tolist()
        stack: list[tuple[int, int]] = []
        for at, length in enumerate([*common[a + 1 : b + 1].tolist(), 0]):
            begin = at
            while stack and stack[-1][1] > length:
                begin, inner = stack.pop()
                if changed[begin] != changed[at]:
                    out.append((a + begin, a + at, inner))
            if length and (not stack or stack[-1][1] < length):
                stack.append((begin, length))
    return out


def repeated_windows(symbols: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """For each symbol of some texts, whether the `least` symbols from it on also start anywhere else in them."""
    text, begins = separated(symbols, bounds)
    order, common = suffix_array(text)
    length = np.zeros(len(text), np.int64)
    for first, last, size in reversed(maximal_repeats(text, order, common, least)):
        length[first : last + 1] = size
    held = np.flatnonzero(length)
    edge = np.bincount(order[held], minlength=len(text) + 1) - np.bincount(
        order[held] + length[held] - least + 1, minlength=len(text) + 1
    )
    flags = np.cumsum(edge) > 0
    return flags[np.arange(len(symbols)) + np.repeat(begins - bounds[:-1], np.diff(bounds))]
