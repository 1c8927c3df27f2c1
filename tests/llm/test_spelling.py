"""Near words and forms against a comparison of every pair of words."""

import random

from tictrail.llm.spelling import near_words, spelling_forms


def is_near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio):
    out = {}
    for w, n in counts.items():
        near = [x for x in counts if is_near(w, x)]
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        out[w] = (form if form and counts[form] >= ratio * n else None, len(near))

    def root(w):
        return root(out[w][0]) if out[w][0] else w

    return {(w, f, root(w), counts[w], k, counts.get(f)) for w, (f, k) in out.items()}


def test_forms_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(4)
    words = {"".join(r.choice("abé") for _ in range(r.randrange(1, 7))) for _ in range(250)}
    words |= {"", "a" * 40, "a" * 41, "b" + "a" * 40, "a" * 20 + "b" + "a" * 20, "a" * 3000, "a" * 2999, "\U0001f600ab", "\U0001f600b"}
    counts = {w: 5 ** r.randrange(0, 6) for w in words}
    rows = [(w, n, 0) for w, n in counts.items()] + [(None, 7, 0)]
    df = spark.createDataFrame(rows, "word string, n long, block int")
    del counts[""]
    assert {tuple(x) for x in spelling_forms(df).collect()} == expected(counts, 5)
    assert spelling_forms(df.limit(0)).count() == 0


def test_rows_of_one_word_are_added_up(spark):
    df = spark.createDataFrame([("house", 3), ("house", 2), ("houze", 1)], "word string, n long")
    assert sorted(map(tuple, spelling_forms(df).collect())) == [("house", None, "house", 5, 1, None), ("houze", "house", "house", 1, 1, 5)]
    assert near_words(df.where("n = 3")).count() == 0
