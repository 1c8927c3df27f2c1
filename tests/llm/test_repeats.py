"""Repeated strings and word sequences, against a count of every window."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tictrail.llm import repeats
from tictrail.llm.repeated_bytes import remove_repeated_bytes
from tictrail.llm.repeated_words import remove_repeated_words

SCHEMA = "doc_id long, text string, _key string, removed int"


def by_counting(texts, n):
    """Per text (a sequence): the mask of symbols inside a window that occurs twice."""
    seen = Counter(tuple(t[i : i + n]) for t in texts for i in range(len(t) - n + 1))
    out = []
    for t in texts:
        mask = [False] * len(t)
        for i in range(len(t) - n + 1):
            if seen[tuple(t[i : i + n])] > 1:
                mask[i : i + n] = [True] * n
        out.append(mask)
    return out


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, shared passages, loops, odd characters and blanks."""
    r = random.Random(5)
    word = lambda: r.choice(["und", "the", "é", "ñandu", "日本", "a"]) + r.choice(["", "x", "yz", str(r.randrange(40))])
    base = [" ".join(word() for _ in range(r.randrange(1, 160))) for _ in range(40)]
    shared = " ".join(word() for _ in range(45))
    texts = [*base, *base[:6], *(base[7] for _ in range(30)), "ab " * 150, "a" * 230, "", None, " \t\n", " x"]
    for i in range(40):
        w = base[i].split(" ")
        w[r.randrange(len(w))] = "edit"
        texts.append(" ".join(w))
        texts.append(base[i][: r.randrange(len(base[i]))] + "\n" + shared + "  " + word())
    out = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return [*out, (None, base[3], None, None), (5, base[5], "y", 2), (None, None, None, None)]


def test_bytes_match_a_count_of_every_window(spark, rows):
    for n, k in ((200, 64), (40, 8)):
        texts = [(t or "").encode() for _, t, *_ in rows]
        expect = sorted(
            (str(d), bytes(b for b, m in zip(t, mask) if not m), len(t), sum(m and not p for p, m in zip([0, *mask], mask)))
            for (d, *_), t, mask in zip(rows, texts, by_counting(texts, n))
        )
        got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), n, k).collect()
        assert sorted((str(r.doc_id), bytes(r.kept), r.n_bytes, len(r.removed)) for r in got) == expect


def test_words_match_a_count_of_every_window(spark, rows):
    for n, k in ((35, 14), (6, 2)):
        texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
        expect = sorted(
            (str(d), " ".join(w for w, m in zip(t, mask) if not m), len(t), sum(mask))
            for (d, *_), t, mask in zip(rows, texts, by_counting(texts, n))
        )
        got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA), n, k).collect()
        assert expect == sorted(
            (str(r.doc_id), r.kept, r.n_words, sum(s.end - s.start for s in r.removed)) for r in got
        )


def test_crowded_samples_give_the_same(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    by_index = sorted(map(str, remove_repeated_bytes(docs, 40, 8).collect()))
    monkeypatch.setattr(repeats, "MOST_PASSAGES", 2)
    assert sorted(map(str, remove_repeated_bytes(docs, 40, 8).collect())) == by_index


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(none).count() == remove_repeated_words(none).count() == 0
