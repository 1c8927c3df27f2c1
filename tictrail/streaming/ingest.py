"""Streaming ingest into the model: telemetry files and survey submissions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tictrail.functions import ids
from tictrail.operators import survey
from tictrail.plans import flows
from tictrail.plans import model as model_mod
from tictrail.session import DEFAULT_LOAD_TS
from tictrail.sources.snapshots import SnapshotStore
from tictrail.streaming.clean import quarantine_stream


def start_telemetry_ingest(
    clean: DataFrame, store: SnapshotStore, checkpoint_dir: str, load_ts: datetime = DEFAULT_LOAD_TS, available_now: bool = True
) -> StreamingQuery:
    """Merges every micro-batch of clean rows into the model store.

    foreachBatch may run a batch again after a failure; the batch id is
    committed with the merged rows, so a replayed batch is skipped and no
    batch is applied twice or lost.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        flows.merge_batch(store, batch, f"stream-{batch_id}", load_ts)

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        clean.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint_dir}/telemetry_ingest")
        .trigger(**trigger)
        .start()
    )


def start_quarantine(raw_stream: DataFrame, store: SnapshotStore, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Files the invalid rows with the rules they break below the store, in the folder `quarantine`."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        quarantine_stream(raw_stream)
        .writeStream.format("parquet")
        .option("path", f"{store.root}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(**trigger)
        .start()
    )


def _upsert(store: SnapshotStore, enrolled: DataFrame, changed: DataFrame, batch_id: str) -> None:
    """Stores the changed best submissions, and the sheets and scores that follow from all of them."""
    store.refresh()
    if batch_id in store.batches():
        return
    key = ["user_id", "instrument_id", "item_id"]
    best = changed
    if "best_submissions" in store.tables():
        best = store.read("best_submissions").join(changed.select(*key), key, "left_anti").unionByName(changed)
    # A sheet ends with its earliest usable submission, which is the best one of its item.
    sheets = best.groupBy("user_id", "instrument_id").agg(F.min("best.submitted_at").alias("ended_at"))
    created = sheets.join(enrolled, ["user_id", "instrument_id"], "left_anti").select(
        ids.answer_id("user_id", "instrument_id").alias("answer_id"), "user_id", "instrument_id", "ended_at"
    )
    answers = enrolled.select(*created.columns).unionByName(created)
    scored = best.join(answers, ["user_id", "instrument_id"]).select("answer_id", "item_id", F.col("best.score").alias("score"))
    responses = scored.select(ids.response_id("answer_id", "item_id").alias("response_id"), "answer_id", "item_id", "score")
    store.publish({"best_submissions": best, "answers": answers, "responses": responses}, batches=[batch_id])


def start_survey_upsert(
    scores: DataFrame, model: model_mod.Model, store: SnapshotStore, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Keeps, per (user, instrument, item), the usable submission with the earliest time, then id.

    Usability joins each batch with the static users and catalog; the
    earliest-wins choice is a streaming min over a struct, so a later row
    replaces the stored one only when it is earlier.  A batch carries only the
    submissions that changed.  With the scores, the sheets that `model` lacks are
    stored.  Unusable rows are appended to a quarantine with their reason.
    """
    linked = survey.link_scores(model, scores)
    usable = linked.where(F.col("reject_reason").isNull())
    best = usable.groupBy("user_id", "instrument_id", "item_id").agg(
        F.min(F.struct("submitted_at", "response_id", "score")).alias("best")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    kept = (
        best.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: _upsert(store, model.answers, batch, f"scores-{batch_id}"))
        .option("checkpointLocation", f"{checkpoint_dir}/survey_upsert")
        .trigger(**trigger)
        .start()
    )
    rejected = (
        linked.where(F.col("reject_reason").isNotNull())
        .select(*scores.columns, "reject_reason")
        .writeStream.format("parquet")
        .option("path", f"{store.root}/rejected_scores")
        .option("checkpointLocation", f"{checkpoint_dir}/survey_rejected")
        .trigger(**trigger)
        .start()
    )
    return [kept, rejected]
