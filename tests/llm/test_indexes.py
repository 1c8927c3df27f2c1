"""Suffix array and full-text index of short texts, against a look at every window."""

from collections import Counter

import numpy as np
import pytest

from tictrail.llm import fm_index, suffix_array


def made_up(seed):
    r = np.random.default_rng(seed)
    texts = [r.integers(0, r.integers(1, 5), r.integers(0, 40)) for _ in range(r.integers(1, 12))]
    texts += [t.copy() for t in texts[:3]]
    return np.concatenate(texts).astype(np.uint64), np.cumsum([0, *map(len, texts)]), texts


@pytest.mark.parametrize("method", [suffix_array, fm_index])
def test_repeated_windows(method):
    for seed in range(150):
        symbols, bounds, texts = made_up(seed)
        n = 1 + seed % 9
        windows = [tuple(t[i : i + n].tolist()) if i + n <= len(t) else None for t in texts for i in range(len(t))]
        times = Counter(windows)
        expect = [w is not None and times[w] > 1 for w in windows]
        assert method.repeated_windows(symbols, bounds, n).tolist() == expect


def test_maximal_repeats_have_all_occurrences():
    for seed in range(60):
        symbols, bounds, _ = made_up(seed)
        text, _ = suffix_array.separated(symbols, bounds)
        order, common = suffix_array.suffix_array(text)
        found = {}
        for first, last, length in suffix_array.maximal_repeats(text, order, common, 2):
            at = sorted(order[first : last + 1].tolist())
            found[tuple(text[at[0] : at[0] + length].tolist())] = at
        expect = {}
        for length in range(2, 41):
            places = {}
            for i in range(len(text) - length + 1):
                places.setdefault(tuple(text[i : i + length].tolist()), []).append(i)
            for repeat, at in places.items():
                before = {int(text[i - 1]) if i else -1 for i in at}
                after = {int(text[i + length]) for i in at if i + length < len(text)}
                if len(at) > 1 and len(before) > 1 and len(after) > 1:
                    expect[repeat] = at
        assert found == expect
