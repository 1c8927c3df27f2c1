"""Streams survive stops: results after a restart equal the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.compare import assert_same_rows
from tictrail.plans import flows
from tictrail.plans import model as model_mod
from tictrail.sources.snapshots import SnapshotStore
from tictrail.sources.tables import read_input
from tictrail.streaming import  ingest
from tictrail.streaming.sources import run_until_caught_up, table_stream


def _rows():
    rows = []
    for s in range(4):
        for t in range(1, 30):
            rows.append((f"p{s}", 1, "E1M1" if s % 2 else "E2M2", t * (s + 1), float(t * 37 % 700 - 300), float(t * 53 % 900 - 450), 100 - t))
    return rows


def _write_parts(spark, raw, folder, parts):
    # Files written in order; late rows with small tics go in the last file, and the last
    # file repeats rows of the first, as an at-least-once feed would.
    ordered = raw.withColumn("_k", F.col("tic") % parts)
    paths = []
    for i in range(parts):
        part = ordered.where(F.col("_k") == i).drop("_k")
        if i == parts - 1:
            part = part.unionByName(ordered.where(F.col("_k") == 0).drop("_k"))
        path = f"{folder}/part-{i:03d}.parquet"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_table_stream_reads_one_table_of_a_folder(spark, sf0001):
    stream = table_stream(spark, sf0001, "telemetry_raw", glob="telemetry_raw*.parquet")
    assert stream.isStreaming and stream.columns[0] == "player_name"


def test_submissions_in_any_order_store_the_earliest_scores_and_sheets(spark, sf0001, tmp_path):
    raw, scores = read_input(spark, sf0001, "telemetry_raw"), read_input(spark, sf0001, "survey_scores")
    catalog = [read_input(spark, sf0001, n) for n in ("survey_instruments", "survey_questions")]
    stores = [SnapshotStore(spark, str(tmp_path / n)) for n in ("stream", "batch")]
    for store in stores:
        flows.load_from_raw(store, raw)
        flows.register_instruments(store, *catalog)
        flows.enroll_users(store, "PlayNeeds-9")
    streamed, merged = stores
    flows.merge_scores(merged, scores)
    start, src = model_mod.from_store(streamed), tmp_path / "src"
    # The latest submissions arrive first, and the stream stops after each file.
    for i, part in enumerate([F.col("response_id") % 2 == 1, F.col("response_id") % 2 == 0]):
        scores.where(part).orderBy(F.desc("submitted_at")).coalesce(1).write.mode("append").parquet(str(src))
        stream = spark.readStream.schema(scores.schema).parquet(str(src))
        run_until_caught_up(*ingest.start_survey_upsert(stream, start, streamed, str(tmp_path / "ck")))
    for table in ("answers", "responses"):
        assert_same_rows(streamed.read(table).collect(), merged.read(table).select(*streamed.read(table).columns).collect())
    assert spark.read.parquet(f"{streamed.root}/rejected_scores").count() == merged.read("rejected_scores").count()
