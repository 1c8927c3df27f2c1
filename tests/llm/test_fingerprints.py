"""Trees of hashes, their likeness, and the comparison with an edited text."""

import hashlib

from pyspark.sql import functions as F

from tictrail.llm.fingerprints import compare_with_edit, edits, fingerprint

SCHEMA = "doc_id long, text string, fingerprint string, n_chars int"


def test_edited_text_and_likeness(spark):
    long = " ".join(f"sentence number {i} says é𝒳." for i in range(300))
    rows = [(7, long), (9, long + " More."), (12, "short"), (13, None), (20, ""), (21, "a\n\nb\nc" * 9), (30, long), (30, "zz")]
    got = {}
    for r in compare_with_edit(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect():
        got[r.doc_id, r.n_chars] = r
    assert len(got) == len(rows)
    following = dict(zip([7, 9, 12, 13, 20, 21, 30], [long + " More.", "short", "", "", "a\n\nb\nc" * 9, long, long]))
    for doc_id, text in rows:
        text = text or ""
        r = got[doc_id, len(text)]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[doc_id][:quarter]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest(), doc_id
        assert (r.fingerprint == r.edited_fingerprint) == (edited == text)
    assert got[7, len(long)].fingerprint == got[30, len(long)].fingerprint
    assert got[9, len(long) + 6].near_edited > 0.6
    assert got[7, len(long)].near_next > 0.95 and got[9, len(long) + 6].near_next == 0


def test_differing_branches_locate_the_edit(spark):
    df = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nc\nX"), ("same", "same")], "a string, b string")
    got = df.select(edits(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("e")).collect()
    assert [[tuple(x) for x in r.e] for r in got] == [[(1, 1)], []]


def test_null_id_and_empty_table(spark):
    rows = [(None, "abcdefgh", None, None), (1, "xyz", None, None)]
    got = compare_with_edit(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.edited_sha256) for r in got} == {
        (None, hashlib.sha256(b"abcdef").hexdigest()),
        (1, hashlib.sha256(b"xyz").hexdigest()),
    }
    assert compare_with_edit(spark.createDataFrame([], SCHEMA)).count() == 0
