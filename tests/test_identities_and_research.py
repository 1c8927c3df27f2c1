"""Spellings of tags, unmatched samples and the shareable data set, on made-up players."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tictrail import schemas
from tictrail.operators import cleaning
from tictrail.operators.identities import identity_key, link_identities
from tictrail.operators.reconcile import unmatched_samples
from tictrail.plans import flows, research
from tictrail.plans import model as model_mod
from tictrail.sources.snapshots import SnapshotStore

NOW = datetime(2024, 3, 1)


@pytest.fixture
def turkish(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    yield
    locale.setDefault(before)


def test_keys_ignore_outer_blanks_and_case_in_any_locale(spark, turkish):
    pairs = [(" TITAN ", "titan"), ("ÉMILE", "émile"), ("A B", "a b"), ("\tA", "\ta"), ("ΟΔΟΣ", "οδος"), ("", ""), ("  ", "")]
    got = spark.createDataFrame(pairs, "tag string, want string").select(identity_key("tag").alias("k"), "want").collect()
    assert [r["k"] for r in got] == [r["want"] for r in got]


def test_registered_spelling_comes_first(spark):
    feed = fixtures.telemetry(spark, [("Ana", 1, "E1M2", t, 0, 0, 1) for t in (1, 2)] + [(" ana", 1, "E1M2", 1, 0, 0, 1), ("BOB", 1, "E1M2", 1, 0, 0, 1), ("bob", 1, "E1M2", 1, 0, 0, 1)])
    registry = spark.createDataFrame([(1, "ANA", None, None, NOW, True)], schemas.USER_REGISTRY)
    scores = spark.createDataFrame([(1, "bob ", "q", 1, 3, NOW)] * 2, schemas.SURVEY_SCORES)
    got = {tuple(r) for r in link_identities(feed, registry, scores).collect()}
    assert got == {
        ("Ana", "ANA", 2, False, 0), (" ana", "ANA", 1, False, 0), ("ANA", "ANA", 0, True, 0),
        ("BOB", "BOB", 1, False, 0), ("bob", "BOB", 1, False, 0), ("bob ", "BOB", 0, False, 1),
    }


def test_repeats_nulls_and_nan_are_matched_one_to_one(spark, tmp_path):
    rows = fixtures.telemetry(spark, fixtures.GOLDEN).withColumn("angle", F.when(F.col("tic") == 1, F.lit(float("nan"))))
    store = SnapshotStore(spark, str(tmp_path / "m"))
    flows.load_telemetry_model(store, rows.withColumn("angle", F.lit(None).cast("double")))
    samples = store.read("samples").withColumn("angle", F.when(F.col("tic") == 1, F.lit(float("nan"))))
    store.publish({"samples": samples})
    assert unmatched_samples(rows, model_mod.from_store(store)).count() == 0
    twice = rows.unionByName(rows.where("player_name = 'cy'"))
    store.publish({"samples": store.read("samples").where("tic != 351")}, appends={})
    assert {tuple(r) for r in unmatched_samples(twice, model_mod.from_store(store)).collect()} == {("cy", 1, "E1M2", 1, 0), ("bob", 1, "E1M2", 1, 0)}
    assert {tuple(r) for r in unmatched_samples(rows.limit(0), model_mod.from_store(store)).where("player_name = 'dee'").collect()} == {("dee", 2, "E2M9", 0, 2)}


def test_clean_rows_are_not_shuffled_again_for_the_comparison(spark, tmp_path, capsys):
    raw = fixtures.telemetry(spark, fixtures.GOLDEN)
    store = SnapshotStore(spark, str(tmp_path / "m"))
    flows.load_telemetry_model(store, raw)
    unmatched_samples(cleaning.clean_feed(raw), model_mod.from_store(store)).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not [line for line in shuffles if "pos_x" in line]


def test_research_dataset_names_nobody(spark, tmp_path):
    names = [f"player{i}" for i in range(9)]
    feed = fixtures.telemetry(spark, [(n, 1, "E1M2", t, t, 0, 100) for n in names for t in (1, 2)])
    store = SnapshotStore(spark, str(tmp_path / "model"))
    flows.load_from_raw(store, feed)

    def registered(withdrawn):
        rows = [(i, n, "male" if i < 6 else "female", "expert", NOW, n not in withdrawn) for i, n in enumerate(names)]
        return spark.createDataFrame(rows, schemas.USER_REGISTRY)

    dataset, keys = (SnapshotStore(spark, str(tmp_path / n)) for n in ("dataset", "keys"))
    published = []
    for withdrawn in ([], ["player0"]):
        flows.enrich_users(store, registered(withdrawn))
        current = model_mod.from_store(store)
        published.append({r["pseudonym"]: tuple(r)[1:] for r in research.publish_research_dataset(current, dataset, keys).collect()})
    first, second = published
    assert len(first) == 9 and len(second) == 8 and set(second) < set(first)
    assert sorted(first.values(), key=str) == sorted([("male", "expert", 1, 2, 0)] * 6 + [(None, None, 1, 2, 0)] * 3, key=str)
    gone = (set(first) - set(second)).pop()
    secrets = [*names, gone] + [str(r[0]) for t in ("users", "players", "participants", "games") for r in store.read(t).collect()]
    for path in (tmp_path / "dataset" / "snapshots").glob("*/*"):
        text = str(spark.read.parquet(str(path)).collect())
        assert not any(s in text for s in secrets), path
