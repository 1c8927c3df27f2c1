"""The account registry: demographics and research consent of study users.

A user's registration is the registry row with exactly the user's tag; of
several, the latest created_at wins, then the larger account id.  Values
compare byte for byte: 'Female' is not a gender and ' ana' is not 'ana'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.operators.integrity import EXPERIENCE, GENDERS
from tictrail.plans.model import Model


def latest_registration(registry: DataFrame) -> DataFrame:
    """One row per user_name: the winning registration."""
    best = registry.groupBy("user_name").agg(
        F.max(F.struct("created_at", "account_id", "gender", "experience", "consent_given")).alias("_r")
    )
    return best.select("user_name", *[F.col("_r")[c].alias(c) for c in ["account_id", "gender", "experience", "created_at", "consent_given"]])


def enrich_users(users: DataFrame, registry: DataFrame) -> DataFrame:
    """Users with account_id, in-domain gender and experience, registration time and consent."""
    reg = latest_registration(registry)
    joined = users.select("user_id", "user_name", F.col("created_at").alias("_loaded")).join(reg, "user_name", "left")
    return joined.select(
        "user_id",
        "user_name",
        "account_id",
        F.when(F.col("gender").isin(GENDERS), F.col("gender")).alias("gender"),
        F.when(F.col("experience").isin(EXPERIENCE), F.col("experience")).alias("experience"),
        F.coalesce(F.col("created_at"), F.col("_loaded")).alias("created_at"),
        F.coalesce(F.col("consent_given"), F.lit(False)).alias("consent_given"),
    )


def enrich_model_users(model: Model, registry: DataFrame) -> Model:
    """The model with its users table replaced by the enriched users."""
    enriched = enrich_users(model.users, registry).select(*model.users.columns)
    return model.with_tables(users=enriched)


def validate_user_registry(registry: DataFrame) -> DataFrame:
    """(rule, violations) of the five registry rules, zero counts included."""
    row = registry.agg(
        F.count_if(~F.coalesce(F.col("consent_given"), F.lit(False))).alias("consent_not_given"),
        F.count_if(F.col("gender").isNotNull() & ~F.col("gender").isin(GENDERS)).alias("gender_domain"),
        F.count_if(F.col("experience").isNotNull() & ~F.col("experience").isin(EXPERIENCE)).alias("experience_domain"),
        (F.count(F.lit(1)) - F.count_distinct("user_name")).alias("duplicate_user_name"),
        F.count_if(F.col("user_name").rlike(r"^\s|\s$")).alias("untrimmed_user_name"),
    )
    names = ["consent_not_given", "gender_domain", "experience_domain", "duplicate_user_name", "untrimmed_user_name"]
    return row.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot([], names, "rule", "violations")


def validate_survey_scores(model: Model, scores: DataFrame) -> DataFrame:
    """(rule, violations) of the seven submission rules; rules overlap."""
    inst = model.instruments.select(F.col("name").alias("instrument"), "instrument_id", "min_score", "max_score")
    items = model.questions.select("instrument_id", "item_pos", F.lit(True).alias("_item"))
    users = model.users.select("user_name", F.lit(True).alias("_user"))
    linked = (
        scores.join(inst, "instrument", "left")
        .join(items, ["instrument_id", "item_pos"], "left")
        .join(users, "user_name", "left")
    )
    known = F.col("instrument_id").isNotNull()
    row = linked.agg(
        F.count_if(~known).alias("unknown_instrument"),
        F.count_if(known & F.col("_item").isNull()).alias("unknown_item"),
        F.count_if(F.col("_user").isNull()).alias("unknown_user"),
        F.count_if(F.col("score").isNull()).alias("null_score"),
        F.count_if(
            F.col("score").isNotNull() & known & ((F.col("score") < F.col("min_score")) | (F.col("score") > F.col("max_score")))
        ).alias("out_of_scale"),
    )
    total = scores.agg(F.count(F.lit(1)).alias("n")).scalar()
    distinct_rows = scores.distinct().agg(F.count(F.lit(1))).scalar()
    distinct_items = scores.select("user_name", "instrument", "item_pos").distinct().agg(F.count(F.lit(1))).scalar()
    names = ["exact_repeat", "unknown_instrument", "unknown_item", "unknown_user", "null_score", "out_of_scale", "resubmitted"]
    wide = row.select(
        (total - distinct_rows).alias("exact_repeat"),
        "unknown_instrument",
        "unknown_item",
        "unknown_user",
        "null_score",
        "out_of_scale",
        (distinct_rows - distinct_items).alias("resubmitted"),
    )
    return wide.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot([], names, "rule", "violations")


def consent_audit(model: Model, registry: DataFrame) -> DataFrame:
    """Users whose telemetry is stored without a consenting registration, with their data volume."""
    reg = latest_registration(registry).select("user_name", F.col("consent_given").alias("_consent"), F.lit(True).alias("_reg"))
    reason = (
        F.when(F.col("_reg").isNull(), "no_registration")
        .when(F.col("_consent").isNull(), "consent_null")
        .when(~F.col("_consent"), "consent_false")
    )
    flagged = model.users.select("user_name").join(reg, "user_name", "left").withColumn("reason", reason).where(
        F.col("reason").isNotNull()
    )
    ss = model.session_samples()
    volume = ss.groupBy("player_name", "episode", "map_code").agg(F.count(F.lit(1)).alias("n")).groupBy("player_name").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("samples")
    )
    return flagged.join(volume.withColumnRenamed("player_name", "user_name"), "user_name", "left").select(
        "user_name",
        "reason",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
    )
