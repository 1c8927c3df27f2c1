"""Toxicity, boilerplate lines, benchmark items and mixing, on small made-up tables."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tictrail.llm.decontaminate import Item, benchmark_matches, without_benchmark
from tictrail.llm.mixing import mix
from tictrail.llm.templates import drop_boilerplate
from tictrail.llm.toxicity import Model, Scorer, fit, learn, with_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string"


def sentence(r, n):
    return " ".join("".join(r.choice("bcdfgklmnprstv") + r.choice("aeiou") for _ in range(r.randrange(1, 4))) for _ in range(n))


def test_lexicon_scores(spark):
    r = random.Random(2)
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        words = sentence(r, 40).split()
        if bad:
            words[5:5] = ["zorgwit", "you", "Zorgwits!"]
        rows.append((i, " ".join(words), bad))
    docs = spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t, _ in rows] + [(None, None, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(b)) for i, _, b in rows] + [(3, None)], "doc_id long, toxic int")
    model = learn(docs, labels)
    assert any(w.startswith("zorg") for w in model.weights)
    got = {x.doc_id: x.toxicity for x in with_toxicity(docs, model).collect()}
    assert len(got) == 401 and all((got[i] >= 0.5) == b for i, _, b in rows) and got[None] < 0.5
    scorer = Scorer(model)
    assert min(scorer.score("a z0rgwіt " + sentence(r, 9)), scorer.score("ZÖRGWIT")) >= 0.5  # a digit, a Cyrillic letter
    assert not Scorer(fit(["trash can"], [0])).hits(" trash can ") and Scorer(Model()).score("") < 0.5
    assert learn(docs, labels.limit(0)) == Model()


def test_boilerplate_lines(spark):
    r = random.Random(3)
    rows, copied = [], "\n".join(sentence(r, 9) for _ in range(6))
    for i in range(40):
        own = [sentence(r, 8) for _ in range(4)]
        rows.append((i, "\n".join([*own[:2], f"Page {i} of 40 printed by the office", *own[2:]]), "\n".join(own)))
    rows += [(100 + i, copied, copied) for i in range(20)] + [(200, None, None), (201, "", ""), (201, "", "")]
    docs = spark.createDataFrame([(i, t, "x", "y", len(t or ""), "z") for i, t, _ in rows], DOCS)
    got = drop_boilerplate(docs).collect()
    assert sorted((x.doc_id, x.text or "") for x in got) == sorted((i, t or "") for i, _, t in rows)
    assert all(x.n_chars == len(x.text or "") for x in got)
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_leaves_other_columns_alone(spark):
    r = random.Random(16)
    rows = [(i, f"{sentence(r, 9)}\nread more here\n{sentence(r, 9)}", "k", i, None) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _gone int, _doc string")
    got = {x.doc_id: tuple(x) for x in drop_boilerplate(docs).collect()}
    assert got == {i: (i, t.replace("read more here\n", ""), k, g, d) for i, t, k, g, d in rows}


def test_copies_of_one_line_keep_their_text(spark):
    r = random.Random(13)
    line, edited = sentence(r, 7), sentence(r, 16).split()
    texts = [line] * 12 + [f"{line}\n"] * 6 + [" ".join([*edited[:15], sentence(r, 1) + str(i)]) for i in range(12)]
    texts += [" ".join([*edited[:14], sentence(r, 2)]) for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "x", "y", len(t), "z") for i, t in enumerate(texts)], DOCS)
    assert {x.doc_id: x.text for x in drop_boilerplate(docs).collect()} == dict(enumerate(texts))


def test_copies_are_one_context(spark):
    r = random.Random(14)
    line, thrice, words = sentence(r, 6), sentence(r, 5), [sentence(r, 1) for _ in range(60)]
    own = [[sentence(r, 9) for _ in range(3)] for _ in range(12)]
    with_lines = lambda ls: "\n".join([ls[0], thrice, line, ls[1], thrice, ls[2], thrice])
    rows = [(with_lines(ls), "\n".join(ls)) for ls in own] + [(with_lines(own[0]), "\n".join(own[0]))] * 60
    for i in range(60):
        near = [*words[:i], sentence(r, 1), *words[i + 1 :]]
        text = "\n".join(" ".join(near[a : a + 12]) for a in range(0, 60, 12))
        rows.append((text, text))
    docs = spark.createDataFrame([(i, t, "x", "y", len(t), "z") for i, (t, _) in enumerate(rows)], DOCS)
    assert {x.doc_id: x.text for x in drop_boilerplate(docs).collect()} == {i: t for i, (_, t) in enumerate(rows)}


def test_short_lines_recur_too(spark):
    r = random.Random(15)
    own = [[sentence(r, 9), str(i), "", sentence(r, 9)] for i in range(12)]
    texts = ["\n".join([ls[0], " Share\t", *ls[1:], "Read more"]) for ls in own]
    docs = spark.createDataFrame([(i, t, "x", "y", len(t), "z") for i, t in enumerate(texts)], DOCS)
    assert {x.doc_id: x.text for x in drop_boilerplate(docs).collect()} == {i: "\n".join(ls) for i, ls in enumerate(own)}


def test_distance_matches_dynamic_programming():
    r = random.Random(4)
    for _ in range(200):
        item = "".join(r.choice("abcd") for _ in range(r.randrange(8, 40)))
        text = "".join(r.choice("abcd") for _ in range(10)) + item[: r.randrange(len(item))] + "d" + item[3:]
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            last, row = row, [i]
            for j, t in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != t)))
        assert min(Item(1, item, len(item)).distance(text), len(item)) == min(row)


def test_benchmark_items(spark):
    r = random.Random(5)
    items = [sentence(r, 30) for _ in range(20)]
    changed = items[3].replace(items[3].split()[7], "xx", 1)
    texts = [sentence(r, 60) for _ in range(30)]
    texts[4] += "\n" + items[2].upper().replace(" ", "!!  ") + " " + texts[5]
    texts[9] = texts[9][:50] + " " + changed + texts[9]
    docs = spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in enumerate([*texts, None, ""])], DOCS)
    benchmark = spark.createDataFrame([*enumerate(items), (2, items[2]), (50, "short"), (51, None)], "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in benchmark_matches(docs, benchmark).collect()} == {(4, 2), (9, 3)}
    assert {x.doc_id for x in without_benchmark(docs, benchmark).collect()} == set(range(32)) - {4, 9}
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["So: who wrote\nHamlet?", "Who wrote Hamlets", "awho wrote hamlet", "who wrote Hamlxt", "Who wrote", "Hamlet", "3 + 4", "who wrote hamlets, who wrote hamlet"]
    docs = spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in enumerate(texts)], DOCS).coalesce(1)
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "3+4"), (3, "?!"), (4, "")], "item_id long, text string")
    got = {(x.doc_id, x.item_id, x.distance) for x in benchmark_matches(docs, benchmark).collect()}
    assert got == {(0, 1, 0), (6, 2, 0), (7, 1, 0)}
    assert {x.doc_id for x in without_benchmark(docs, benchmark).collect()} == {1, 2, 3, 4, 5}


def test_mix_meets_targets(spark):
    r = random.Random(6)
    rows = [(i, sentence(r, r.randrange(1, 60)), "x", r.choice(["a", "b", "b", "b", "c", None]), 1, "z") for i in range(600)]
    rows += [(700, None, "x", "a", 1, "z"), (5, *rows[5][1:]), (701, "", None, "d", 1, "z")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mix(docs).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for x in got:
        assert x.size == len((x.text or "").split()) and 0 <= x.copies <= 3
        size[x.source] += x.size
        taken[x.source] += x.size * x.copies
        target[x.source] = x.target
    # Weights 5, 2, 1, 5, 2 for a, b, c, d and null; a source stops at three times its size.
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    expect, free, left = {}, set(weights), sum(size.values())
    while over := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * size[s]}:
        expect |= {s: 3 * size[s] for s in over}
        free -= over
        left = sum(size.values()) - sum(expect.values())
    expect |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    assert len(got) == len(rows) and target == pytest.approx(expect)
    assert all(abs(taken[s] - target[s]) <= 3 for s in weights)
    again = mix(docs.orderBy(F.desc("doc_id")))
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert mix(docs.limit(0)).count() == 0
