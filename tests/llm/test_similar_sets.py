"""Groups of similar documents, against a comparison of all pairs."""

import random
import re

import numpy as np

from tictrail.llm.similar_sets import folded, one_of_each_group, parities, similar_documents

SCHEMA = "doc_id long, text string, key string, component int"


def by_pairs(rows, shingle=5, similarity=75):
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (d, *_) in enumerate(rows):
        if d is not None:
            least[root(i)] = min(d, least.get(root(i), d))
    return sorted((str(d), len(s), str(least.get(root(i)))) for i, ((d, *_), s) in enumerate(zip(rows, sets)))


def test_groups_match_all_pairs(spark):
    r = random.Random(11)
    word = lambda: r.choice("abcdefgh") + r.choice("xyz") + str(r.randrange(9))
    texts = [None, "", "  ", "One", "one", "one two", "ONE TWO", "É é", "é é"]
    passage = [word() for _ in range(40)]
    for size in (4, 5, 6, 7, 8, 9, 12, 16, 20, 31, 33, 60, 64, 130, 300):
        base = [word() for _ in range(size)]
        texts += [" ".join(base)] * 2
        for edits in range(1, 9):
            near = list(base)
            for _ in range(1 + edits * size // 150):
                at = r.randrange(len(near))
                near[at : at + r.randrange(2)] = [word()]
            texts += [" ".join(near), " ".join(near[edits:]), " ".join(near + passage[: edits * 5])]
    texts += [" ".join(passage + [word() for _ in range(k)]) for k in range(3, 18) for _ in range(3)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[20], None, 0), (None, texts[30], "", 0)]
    r.shuffle(rows)
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(x.doc_id), x.n_shingles, str(x.component_id)) for x in got) == by_pairs(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_differ_in_no_more_bits_than_sets_in_members():
    r = np.random.default_rng(3)
    for size in (1, 2, 31, 32, 33, 150, 2000):
        a = r.integers(0, 1 << 62, size, dtype=np.uint64)
        for changed in (0, size // 10, size):
            b = np.concatenate([a[changed:], r.integers(0, 1 << 62, size // 3, dtype=np.uint64)])
            x, y = parities(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), np.array([len(a), len(b)]))
            while len(x) != len(y):
                x, y = (folded(x), y) if len(x) > len(y) else (x, folded(y))
            differ = int(np.bitwise_count((x ^ y).view(np.uint64)).sum())
            assert differ <= len(set(a.tolist()) ^ set(b.tolist()))
            assert 64 * len(x) >= 2 * min(len(a), len(b))
            assert changed or len(b) > len(a) or differ == 0


def test_one_document_of_each_group_stays(spark):
    base = [f"w{i}" for i in range(60)]
    near = " ".join([*base[:-1], "other"])
    rows = [(4, near, "x", 1), (2, " ".join(base), None, 2), (9, " ".join(base), "y", 3), (5, "on its own", "z", 4)]
    rows += [(7, "said twice", "r", 5)] * 2 + [(1, None, "n", 6), (3, "", "n", 7), (None, near, "i", 8)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect())) == sorted([rows[1], rows[3], rows[4], rows[6], rows[7]])
