"""Merging batches into a loaded model keeps what is stored; erasure is complete and repeatable."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tictrail.operators import cleaning
from tictrail.plans import flows
from tictrail.sources.snapshots import SnapshotStore
from tictrail.sources.tables import read_input


def test_new_day_joins_a_loaded_model(spark, sf0001, tmp_path):
    raw = read_input(spark, sf0001, "telemetry_raw")
    feed = cleaning.clean_feed(raw).persist()
    early = feed.where(F.crc32("player_name") % 3 > 0)
    store = SnapshotStore(spark, str(tmp_path / "merged"))
    flows.load_telemetry_model(store, early, datetime(2024, 1, 1))
    before = {tuple(r) for r in store.read("users").collect()}
    late = feed.where(F.crc32("player_name") % 3 == 0)
    assert flows.merge_batch(store, late, "second", datetime(2024, 1, 2))
    assert not flows.merge_batch(SnapshotStore(spark, store.root), late, "second")
    assert before < {tuple(r) for r in store.read("users").collect()}
    whole = SnapshotStore(spark, str(tmp_path / "whole"))
    flows.load_telemetry_model(whole, feed)
    for table, key in flows.DIMENSIONS.items():
        ids = lambda s: sorted(r[0] for r in s.read(table).select(key).collect())
        assert ids(store) == ids(whole), table
    assert store.read("samples").count() == whole.read("samples").count()
    orphans = store.read("samples").join(store.read("participants"), "participant_id", "left_anti")
    assert orphans.isEmpty()

    # A made-up registry: one stored user withdraws.
    name = store.read("users").agg(F.min("user_name")).first()[0]
    registry = read_input(spark, sf0001, "user_registry")
    gone = spark.createDataFrame([(1, name, None, None, datetime(2030, 1, 1), False)], registry.schema)
    for _ in range(2):
        flows.withdraw_consent_erasure(store, gone).collect()
        assert [r.user_name for r in store.read("erased_users").collect()] == [name]
        assert store.read("users").where(F.col("user_name") == name).isEmpty()


def test_stores_that_take_turns_lose_nothing(spark, tmp_path):
    one, two = (SnapshotStore(spark, str(tmp_path / "s")) for _ in range(2))
    one.publish({"a": spark.range(1)})
    assert two.tables() == ["a"]
    one.publish({"b": spark.range(2)})
    two.publish({"c": spark.range(3)})
    one.refresh()
    assert one.tables() == ["a", "b", "c"]
