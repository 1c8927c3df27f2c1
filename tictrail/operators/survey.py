"""Questionnaires, answer sheets and scores.

Registration, enrollment and merging are insert-if-absent operations
expressed as anti-joins on natural keys, so running any of them twice adds
nothing.  Stored scores always win over new submissions, and among
submissions for the same sheet item the earliest (then the smallest
response id) wins.  Scores are kept raw: reverse-worded items are not
reversed and out-of-scale values are accepted.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.functions import ids
from tictrail.functions.numeric import rounded_mean
from tictrail.plans.model import Model


def register_instruments(model: Model, definitions: DataFrame, questions: DataFrame) -> Model:
    """Adds every instrument of `definitions` whose name is not registered yet, with its questions."""
    new = (
        definitions.dropDuplicates(["name"])
        .join(model.instruments.select("name"), "name", "left_anti")
        .select(
            ids.instrument_id("name").alias("instrument_id"),
            "name",
            "version",
            "description",
            "min_score",
            "max_score",
        )
    )
    new_questions = (
        questions.dropDuplicates(["instrument", "item_pos"])
        .join(new.select("instrument_id", F.col("name").alias("instrument")), "instrument")
        .select(
            ids.item_id("instrument_id", "item_pos").alias("item_id"),
            "instrument_id",
            "item_pos",
            "item_text",
            "subscale",
        )
    )
    return model.with_tables(
        instruments=model.instruments.unionByName(new), questions=model.questions.unionByName(new_questions)
    )


def catalog(model: Model) -> DataFrame:
    """One row per registered question with its instrument's name, version and scale."""
    return model.questions.join(model.instruments, "instrument_id").select(
        F.col("name").alias("instrument"), "version", "min_score", "max_score", "item_pos", "item_text", "subscale"
    )


class UnknownInstrument(ValueError):
    pass


def missing_sheets(model: Model, instrument: str, enrolled_at: datetime) -> DataFrame:
    """A new answer sheet for `instrument` for every user without one; fails on an unknown name."""
    found = model.instruments.where(F.col("name") == instrument).select("instrument_id").limit(1).collect()
    if not found:
        raise UnknownInstrument(f"no registered instrument is named {instrument!r}")
    iid = found[0][0]
    have = model.answers.where(F.col("instrument_id") == iid).select("user_id")
    new = model.users.select("user_id").join(have, "user_id", "left_anti")
    return new.select(
        ids.answer_id(F.col("user_id"), F.lit(iid)).alias("answer_id"),
        "user_id",
        F.lit(iid).alias("instrument_id"),
        F.lit(enrolled_at).cast("timestamp_ntz").alias("ended_at"),
    )


def enroll_users(model: Model, instrument: str, enrolled_at: datetime) -> Model:
    """The model with an answer sheet for `instrument` for every user."""
    return model.with_tables(answers=model.answers.unionByName(missing_sheets(model, instrument, enrolled_at)))


def sheets(model: Model) -> DataFrame:
    """(user_name, instrument, ended_at) of every answer sheet."""
    users, instruments = model.users.select("user_id", "user_name"), model.instruments.select("instrument_id", F.col("name").alias("instrument"))
    return model.answers.join(users, "user_id").join(instruments, "instrument_id").select("user_name", "instrument", "ended_at")


def link_scores(model: Model, scores: DataFrame) -> DataFrame:
    """Submitted scores with user, instrument and item ids, and the reason a row cannot be merged."""
    users = model.users.select("user_id", "user_name")
    inst = model.instruments.select("instrument_id", F.col("name").alias("instrument"))
    qs = model.questions.select("item_id", "instrument_id", "item_pos")
    linked = scores.join(users, "user_name", "left").join(inst, "instrument", "left").join(
        qs, ["instrument_id", "item_pos"], "left"
    )
    reason = (
        F.when(F.col("user_id").isNull(), "unknown_user")
        .when(F.col("instrument_id").isNull(), "unknown_instrument")
        .when(F.col("item_id").isNull(), "unknown_item")
        .when(F.col("score").isNull(), "null_score")
    )
    return linked.withColumn("reject_reason", reason)


@dataclass(frozen=True)
class MergeResult:
    model: Model
    rejected: DataFrame
    new_answers: DataFrame
    new_responses: DataFrame


def merge_scores(model: Model, scores: DataFrame) -> MergeResult:
    """Creates missing sheets and stores the earliest usable score of every unanswered sheet item."""
    linked = link_scores(model, scores)
    usable = linked.where(F.col("reject_reason").isNull())
    sheets = usable.groupBy("user_id", "instrument_id").agg(F.min("submitted_at").alias("ended_at"))
    new_sheets = sheets.join(model.answers.select("user_id", "instrument_id"), ["user_id", "instrument_id"], "left_anti")
    new_answers = new_sheets.select(
        ids.answer_id("user_id", "instrument_id").alias("answer_id"), "user_id", "instrument_id", "ended_at"
    )
    answers = model.answers.unionByName(new_answers)
    best = usable.groupBy("user_id", "instrument_id", "item_id").agg(
        F.min(F.struct("submitted_at", "response_id", "score")).alias("_b")
    )
    candidates = best.join(answers.select("answer_id", "user_id", "instrument_id"), ["user_id", "instrument_id"])
    new_responses = candidates.select("answer_id", "item_id", F.col("_b")["score"].alias("score")).join(
        model.responses.select("answer_id", "item_id"), ["answer_id", "item_id"], "left_anti"
    )
    new_responses = new_responses.select(
        ids.response_id("answer_id", "item_id").alias("response_id"), "answer_id", "item_id", "score"
    )
    rejected = linked.where(F.col("reject_reason").isNotNull()).select(*scores.columns, "reject_reason")
    merged = model.with_tables(answers=answers, responses=model.responses.unionByName(new_responses))
    return MergeResult(merged, rejected, new_answers, new_responses)


def scored_responses(model: Model) -> DataFrame:
    """Stored scores with user, player, instrument and question attributes."""
    return (
        model.responses.select("answer_id", "item_id", "score")
        .join(model.answers.select("answer_id", "user_id"), "answer_id")
        .join(model.questions.select("item_id", "instrument_id", "item_pos", "subscale"), "item_id")
        .join(model.instruments.select("instrument_id", F.col("name").alias("instrument"), "min_score", "max_score"), "instrument_id")
        .join(model.users.select("user_id", "user_name"), "user_id")
    )


def stored_scores(model: Model) -> DataFrame:
    """(user_name, instrument, item_pos, score) of every stored score."""
    return scored_responses(model).select("user_name", "instrument", "item_pos", "score")


def sheets_per_instrument(model: Model) -> DataFrame:
    """(instrument, sheets, responses) for every registered instrument."""
    sheets = model.answers.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("sheets"))
    scored = (
        model.responses.join(model.answers.select("answer_id", "instrument_id"), "answer_id")
        .groupBy("instrument_id")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    return (
        model.instruments.select("instrument_id", F.col("name").alias("instrument"))
        .join(sheets, "instrument_id", "left")
        .join(scored, "instrument_id", "left")
        .select(
            "instrument",
            F.coalesce("sheets", F.lit(0)).alias("sheets"),
            F.coalesce("responses", F.lit(0)).alias("responses"),
        )
    )


def player_responses(model: Model) -> DataFrame:
    """Stored scores of each player (through the player's user), with the question's subscale."""
    return (
        model.responses.select("answer_id", "item_id", "score")
        .join(model.answers.select("answer_id", "user_id", "instrument_id"), "answer_id")
        .join(model.questions.select("item_id", "item_pos", "subscale"), "item_id")
        .join(model.players.select("player_id", "user_id", "player_name"), "user_id")
    )


def survey_summary(model: Model) -> DataFrame:
    """Mean raw score (2 decimals, exact) and item count per player and subscale, instruments pooled."""
    return (
        player_responses(model)
        .groupBy("player_id", "player_name", "subscale")
        .agg(F.sum("score").alias("_total"), F.count(F.lit(1)).alias("items"))
        .select("player_id", "player_name", "subscale", rounded_mean("_total", "items", 2).alias("avg_score"), "items")
    )
