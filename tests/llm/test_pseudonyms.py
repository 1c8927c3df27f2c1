"""Pseudonyms keep format, validity and links; all personal data here is made up for the test."""

import re
from datetime import date

import pytest

from tictrail.llm.pseudonyms import pseudonymised

# Made up for these tests.
KEY = "a key for tests"


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_formats_validity_and_links(spark):
    private = ["4111 1111 1111 1111", "5500005555555559", "+1 (017) 555-7713", "10.20.30.255", "1987-02-28", "078-05-1120",
               "jo.doe-3@mail7.example.com", "9233b8ecf7c5b09fe5949719b6b82bc439e9329b"]
    clean = ["4111 1111 1111 1112", "version 3.0.1 of 2.4.6.900", "1987-02-30", "call 555", "a@b", "12345678901234567890123"]
    rows = [(i, f"é {v}!! and {v}. End", "x") for i, v in enumerate(private + clean)]
    rows += [(20, None, "x"), (21, "", "x"), (None, " / ".join(private), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _found_by string")
    got = {r.doc_id: r for r in pseudonymised(df, KEY).collect()}
    new = []
    for i, v in enumerate(private):
        a, b = re.fullmatch(r"é (.*)!! and (.*)\. End", got[i].text).groups()
        assert a == b != v and (len(a) == len(v) or v.count(".") == 3 or "@" in v) and got[i].n_pseudonyms == 2, v
        assert re.sub("[0-9a-z]", "", a) == re.sub("[0-9a-z]", "", v) or "@" in v
        new.append(a)
    assert luhn(re.sub(" ", "", new[0])) and luhn(new[1])
    assert new[2].startswith("+1 (") and all(int(x) < 256 for x in new[3].split("."))
    date.fromisoformat(new[4])
    assert got[None].text == " / ".join(new)
    for i, _ in enumerate(clean, len(private)):
        assert (got[i].text, got[i].n_pseudonyms) == (rows[i][1], 0)
    assert (got[20].text, got[21].text) == (None, "")


def test_other_telephone_numbers_and_dates(spark):
    private = ["+44 20 7946 0958", "+442079460958", "+47 22 33 44 55", "+44 (0)20 7946 0958", "5551234567", "12/31/1999", "31.12.1999", "28-02-1987", "1/5/2001"]
    clean = ["31/31/1999", "12/31-1999", "1700000000", "12345678901", "1.2.3000", "3/4", "5551234567.25"]
    rows = [(i, f"See {v}, or {v}.") for i, v in enumerate(private + clean)]
    got = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), KEY).collect()}
    for i, v in enumerate(private):
        a, b = re.fullmatch(r"See (.*), or (.*)\.", got[i].text).groups()
        assert a == b != v and got[i].n_pseudonyms == 2, v
        assert re.sub("[0-9]+", "", a) == re.sub("[0-9]+", "", v) and (len(a) == len(v) or v == "1/5/2001"), v
    for i, (month, day) in {5: (0, 1), 6: (1, 0), 7: (1, 0), 8: (0, 1)}.items():
        parts = [int(x) for x in re.findall(r"\d+", got[i].text)[:3]]
        date(parts[2], parts[month], parts[day])
    for i, v in enumerate(clean, len(private)):
        assert (got[i].text, got[i].n_pseudonyms) == (rows[i][1], 0), v


def test_numbers_are_permuted_one_to_one(spark):
    rows = [(i, f"{i // 100:03d}-{i % 100:02d}-0000") for i in range(3000)]
    got = pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), KEY).select("text").distinct()
    assert got.count() == 3000


def test_empty_table(spark):
    assert pseudonymised(spark.createDataFrame([], "doc_id long, text string"), KEY).count() == 0


def test_columns_of_any_name_stay_as_they_are(spark):
    # A made-up address, and columns that bear the names of intermediate ones.
    df = spark.createDataFrame([("write to jo@example.com", "mine", 7, None)], "text string, _found string, _new int, _doc string")
    row = pseudonymised(df, KEY).first()
    assert (row["_found"], row["_new"], row["_doc"], row["n_pseudonyms"]) == ("mine", 7, None, 1) and "jo@" not in row["text"]


def test_short_mail_names_stay_apart_and_a_key_is_required(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(f"{a}{b}@mail.example",) for a in letters for b in letters]
    df = spark.createDataFrame(rows, "text string")
    new = {r.text for r in pseudonymised(df, KEY).collect()}
    assert len(new) == len(rows) and not new & {r for r, in rows}
    assert not new & {r.text for r in pseudonymised(df, "another key").collect()}
    with pytest.raises(ValueError):
        pseudonymised(df, "")
