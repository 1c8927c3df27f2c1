"""What the survey, registry and erasure flows store, read back from the tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests import fixtures
from tictrail.operators import integrity
from tictrail.plans import flows
from tictrail.plans import model as model_mod
from tictrail.sources.snapshots import SnapshotStore
from tictrail.sources.tables import read_input

DAY = datetime(2024, 3, 1)


def loaded(spark, folder, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "m"))
    flows.load_from_raw(store, read_input(spark, folder, "telemetry_raw"), DAY)
    flows.register_instruments(store, read_input(spark, folder, "survey_instruments"), read_input(spark, folder, "survey_questions"))
    return store


def test_sheets_and_scores_are_stored_once(spark, sf0001, tmp_path):
    store, scores = loaded(spark, sf0001, tmp_path), read_input(spark, sf0001, "survey_scores")
    sizes = []
    for _ in range(2):
        flows.enroll_users(store, "PlayNeeds-9", DAY)
        flows.merge_scores(store, scores)
        sizes.append([store.read(n).count() for n in ("answers", "responses", "rejected_scores")])
    assert sizes[0] == sizes[1] and min(sizes[0]) > 0
    reasons = {r["reject_reason"]: r["rows"] for r in store.read("rejected_by_reason").collect()}
    assert sum(reasons.values()) == sizes[0][2] and "unknown_user" in reasons
    assert store.read("answers").groupBy("user_id", "instrument_id").count().where("count > 1").isEmpty()
    assert not integrity.check_foreign_keys(model_mod.from_store(store)).where("violations > 0").count()


def test_damaged_stored_tables_are_reported(spark, sf0001, tmp_path):
    store = loaded(spark, sf0001, tmp_path)
    store.publish({"maps": store.read("maps").limit(1), "users": store.read("users").withColumn("gender", F.lit("Female"))})
    stored = model_mod.from_store(SnapshotStore(spark, store.root))
    broken = {(r["child"], r["parent"]) for r in integrity.check_foreign_keys(stored).where("violations > 0").collect()}
    assert broken == {("sectors.map_id", "maps"), ("games.map_id", "maps")}
    assert integrity.check_domains(stored).where("column_name = 'gender'").first()["violations"] == stored.users.count()


def test_registered_profiles_replace_the_users(spark, sf0001, tmp_path):
    store = loaded(spark, sf0001, tmp_path)
    before = store.read("users").select("user_id").collect()
    flows.enrich_users(store, read_input(spark, sf0001, "user_registry"))
    users = SnapshotStore(spark, store.root).read("users")
    assert sorted(users.select("user_id").collect()) == sorted(before)
    assert users.where("gender IS NOT NULL").count() and users.where("NOT consent_given").count()


def test_merging_goes_on_where_the_last_load_ended(spark, sf0001, tmp_path):
    raw = read_input(spark, sf0001, "telemetry_raw")
    whole = flows.load_from_raw(SnapshotStore(spark, str(tmp_path / "whole")), raw).first()
    store = SnapshotStore(spark, str(tmp_path / "full"))
    flows.load_from_raw(store, raw)
    assert flows.incremental_load(store, raw).first() == whole  # a merge after a full load adds nothing
    latest = raw.agg(F.max("received_at")).first()[0]
    last_day = raw.where(F.to_date("received_at") == latest.date())
    noon = last_day.agg(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")), 0.5)).first()[0]
    half = raw.where(F.unix_micros(F.col("received_at").cast("timestamp")) <= noon)
    store = SnapshotStore(spark, str(tmp_path / "parts"))
    assert flows.incremental_load(store, half).first() != whole
    for _ in range(2):  # the rest of the day comes in once
        assert flows.incremental_load(store, raw).first() == whole


def test_no_file_holds_an_erased_user(spark, tmp_path):
    # A made-up player who withdraws consent.
    gone = "Quentin the erased"
    rows = [(gone, 1, "E1M2", t, t, 0, 100) for t in (1, 2, 3)] + [("ana", 1, "E1M2", t, t, 0, 100) for t in (1, 2)]
    store = SnapshotStore(spark, str(tmp_path / "e"))
    flows.load_from_raw(store, fixtures.telemetry(spark, rows, DAY + timedelta(days=1)))
    player = store.read("players").where(F.col("player_name") == gone).first()["player_id"]
    registry = spark.createDataFrame([(1, gone, None, None, DAY, False)], "account_id long, user_name string, gender string, experience string, created_at timestamp_ntz, consent_given boolean")
    flows.withdraw_consent_erasure(store, registry)
    tables = [p for p in (tmp_path / "e" / "snapshots").glob("*/*") if p.name != "erased_users"]
    assert {p.name for p in tables} >= {"users", "players", "samples"}
    for path in tables:
        for row in spark.read.parquet(str(path)).collect():
            assert gone not in map(str, row) and player not in map(str, row), path
    assert [r["user_name"] for r in store.read("erased_users").collect()] == [gone]
    assert store.read("samples").count() == 2
