"""Shared matches join the solo sessions of a stored model, once."""

from __future__ import annotations

from tests import fixtures
from tictrail import schemas
from tictrail.operators import integrity
from tictrail.plans import flows
from tictrail.plans import model as model_mod
from tictrail.sources.snapshots import SnapshotStore


def test_matches_are_added_once(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "m"))
    flows.load_from_raw(store, fixtures.telemetry(spark, fixtures.GOLDEN))
    solo = {n: {tuple(r) for r in store.read(n).collect()} for n in ("games", "participants", "users")}
    # Made up: one match of a known and a new player, with a repeated row, another one of a known map, and unusable rows.
    rows = [(7, "ana", 1, "E1M2", 5, 1.0, 1.0, None)] * 2 + [(7, "zoe", 1, "E1M2", 5, 1.0, 1.0, 50), (7, "zoe", 1, "E1M2", 5, 1.0, 1.0, 51)]
    rows += [(7, "zoe", 1, "E1M2", 0, 1.0, 1.0, 50), (7, "zoe", 1, "E1M2", 6, float("nan"), 1.0, 50), (7, None, 1, "E1M2", 6, 1.0, 1.0, 50)]
    matches = spark.createDataFrame(rows, schemas.MATCH_TELEMETRY)
    later = spark.createDataFrame([(7, "ana", 1, "E1M2", 9, 2.0, 2.0, 10)], schemas.MATCH_TELEMETRY)
    want = {(7, 1, "E1M2", "ana", 1, 5, 5), (7, 1, "E1M2", "zoe", 2, 5, 5)}
    for _ in range(2):
        assert {tuple(r) for r in flows.load_matches(store, matches).collect()} == want
        assert [store.read(n).count() for n in ("users", "maps", "games", "participants", "samples")] == [5, 3, 7, 8, 16]
    assert {tuple(r) for r in flows.load_matches(store, later).collect()} == {(7, 1, "E1M2", "ana", 2, 5, 9)}
    assert all(before < {tuple(r) for r in store.read(n).collect()} for n, before in solo.items())
    stored = model_mod.from_store(store)
    for check in (integrity.check_not_null, integrity.check_unique_keys, integrity.check_foreign_keys):
        assert check(stored).where("violations > 0").isEmpty()
