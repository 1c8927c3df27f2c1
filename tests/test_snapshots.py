"""Snapshots publish all tables or none, and appends never rewrite rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tictrail.sources.snapshots import SnapshotStore


def test_failed_publish_leaves_previous_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "s"))
    store.publish({"a": spark.range(3), "b": spark.range(2)})
    before = store.current()
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made-up write failure"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.publish({"a": spark.range(10), "b": failing})
    fresh = SnapshotStore(spark, str(tmp_path / "s"))
    assert fresh.current() == before
    assert fresh.read("a").count() == 3 and fresh.read("b").count() == 2


def test_appends_and_batches(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "s"))
    store.publish({}, appends={"t": spark.range(2)}, batches=["one"])
    store.publish({}, appends={"t": spark.range(3)}, batches=["two"])
    fresh = SnapshotStore(spark, str(tmp_path / "s"))
    assert fresh.read("t").count() == 5 and fresh.batches() == ["one", "two"]
