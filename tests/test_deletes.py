"""Deletes follow cascade and restrict actions, atomically."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tictrail.operators import deletes
from tictrail.plans import flows
from tictrail.plans import model as model_mod


def test_deleting_a_game_removes_its_participants_and_samples(spark):
    m = model_mod.from_raw(fixtures.telemetry(spark, fixtures.GOLDEN))
    games = m.games.where((F.col("player_name") == "bob") & (F.col("map_code") == "E1M2")).select("game_id")
    after = deletes.delete_with_rules(m, "games", games)
    assert after.games.count() == 5 and after.participants.count() == 5 and after.samples.count() == 10
    assert after.users.count() == 4


def test_deleting_a_user_who_played_is_refused(spark):
    m = model_mod.from_raw(fixtures.telemetry(spark, fixtures.GOLDEN))
    with pytest.raises(deletes.DeleteRefused):
        deletes.delete_with_rules(m, "users", m.users.where(F.col("user_name") == "cy").select("user_id"))
    with pytest.raises(deletes.DeleteRefused):
        deletes.delete_with_rules(m, "maps", m.maps.where(F.col("map_code") == "E2M9").select("map_id"))


def test_user_deletable_after_games(spark):
    m = model_mod.from_raw(fixtures.telemetry(spark, fixtures.GOLDEN))
    cy_games = m.games.where(F.col("player_name") == "cy").select("game_id")
    m2 = deletes.delete_with_rules(m, "games", cy_games)
    m3 = deletes.delete_with_rules(m2, "users", m2.users.where(F.col("user_name") == "cy").select("user_id"))
    assert m3.users.count() == 3 and m3.players.count() == 3


def test_refused_store_delete_changes_nothing(spark, tmp_path):
    store = flows.SnapshotStore(spark, str(tmp_path / "m"))
    flows.load_from_raw(store, fixtures.telemetry(spark, fixtures.GOLDEN)).collect()
    before = store.current()
    users = store.read("users").where(F.col("user_name") == "ana").select("user_id")
    counts = {r["table_name"]: r["row_count"] for r in flows.delete_rows(store, "users", users).collect()}
    assert store.current() == before and counts["users"] == 4 and counts["samples"] == 13
