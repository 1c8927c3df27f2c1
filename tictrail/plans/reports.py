"""Session, player, map and survey reports built on the model.

Per-session facts are computed once from the sample feed, then every report
joins or re-aggregates those much smaller rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.functions.grid import with_cells
from tictrail.functions.numeric import safe_ratio
from tictrail.operators import cells, registry, survey, trajectory
from tictrail.operators.sequence import positions
from tictrail.plans import analytics
from tictrail.plans.model import Model
from tictrail.schemas import MAP_KEY, SESSION_KEY
from tictrail.session import shared_dir

TICS_PER_SECOND = 35
SUBSCALES = ["Autonomy", "Competence", "Relatedness"]


def session_summary(model: Model) -> DataFrame:
    """One fact row per session: volume, tic span, arrival period, path, speed, cells, lowest health."""
    ss = model.session_samples()
    st = trajectory.steps(ss)
    facts = st.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("tic").alias("first_tic"),
        F.max("tic").alias("last_tic"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.sum("step").alias("distance"),
        F.min("health").alias("min_health"),
    )
    visited = (
        with_cells(ss).select(*SESSION_KEY, "cell_x", "cell_y").distinct().groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("cells"))
    )
    span = F.col("last_tic") - F.col("first_tic")
    return facts.join(visited, SESSION_KEY).select(
        *SESSION_KEY,
        "samples",
        "first_tic",
        "last_tic",
        (span / F.lit(float(TICS_PER_SECOND))).alias("seconds"),
        "first_received",
        "last_received",
        "distance",
        safe_ratio("distance", span).alias("speed_per_tic"),
        "cells",
        "min_health",
    )


def speed_by_map(model: Model) -> DataFrame:
    """Per map: sessions with a path, total path, total tics and their ratio."""
    moved = trajectory.session_movement(model.session_samples()).where(F.col("distance").isNotNull())
    return (
        moved.groupBy(*MAP_KEY)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("distance").alias("total_distance"),
            F.sum(F.col("tics").cast("long")).alias("total_tics"),
        )
        .withColumn("speed_per_tic", safe_ratio("total_distance", "total_tics"))
    )


def map_summary(model: Model) -> DataFrame:
    """One overview row per map: sessions, players, samples, cells, mean duration, hottest cell."""
    ss = model.session_samples()
    spans = trajectory.tic_span(ss)
    per_map = spans.groupBy(*MAP_KEY).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("player_name").alias("players"),
        F.sum("samples").alias("samples"),
        F.avg(F.col("tics") / F.lit(float(TICS_PER_SECOND))).alias("avg_seconds"),
    )
    counts = cells.cell_counts(ss)
    occupied = counts.groupBy(*MAP_KEY).agg(F.count(F.lit(1)).alias("cells"))
    top = cells.top_hotspot(ss).select(*MAP_KEY, F.col("cell").alias("top_cell"), F.col("visits").alias("top_visits"))
    return (
        model.maps.select(*MAP_KEY, "map_name")
        .join(per_map, MAP_KEY, "left")
        .join(occupied, MAP_KEY, "left")
        .join(top, MAP_KEY, "left")
        .select(
            *MAP_KEY,
            "map_name",
            F.coalesce("sessions", F.lit(0)).alias("sessions"),
            F.coalesce("players", F.lit(0)).alias("players"),
            F.coalesce("samples", F.lit(0)).alias("samples"),
            F.coalesce("cells", F.lit(0)).alias("cells"),
            "avg_seconds",
            "top_cell",
            "top_visits",
        )
    )


def episode_path_ranking(model: Model) -> DataFrame:
    """Players ranked within each episode by total path, shortest first; ties share a rank.

    Ranks come from distributed positions, so an episode holding most
    players is never sorted in one task.
    """
    totals = analytics.episode_totals(model)
    placed = positions(totals, ["total_distance", "player_name"], groups=["episode"])
    first = placed.groupBy("episode", "total_distance").agg(F.min("position").alias("_first"))
    sizes = totals.groupBy("episode").agg(F.count(F.lit(1)).alias("players"))
    return (
        placed.join(first, ["episode", "total_distance"])
        .join(sizes, "episode")
        .select("episode", "player_name", "total_distance", (F.col("_first") + 1).cast("int").alias("path_rank"), "players")
    )


def daily_activity(model: Model) -> DataFrame:
    """Samples, players, sessions and maps per calendar day of arrival.

    Rows are first reduced to (day, session) counts, which combine map-side;
    the distinct counts then run over that much smaller table.
    """
    per_session = (
        model.session_samples()
        .groupBy(F.to_date("received_at").alias("activity_date"), *SESSION_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_session.groupBy("activity_date").agg(
        F.sum("n").alias("samples"),
        F.count_distinct("player_name").alias("players"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("episode", "map_code").alias("maps"),
    )


def player_volume(model: Model) -> DataFrame:
    """(player_name, sessions, samples) of every player with samples."""
    per_session = trajectory.tic_span(model.session_samples())
    return per_session.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("samples").alias("samples")
    )


def players_without_survey(model: Model) -> DataFrame:
    """Players with telemetry and no stored score in any instrument, with their volume of play."""
    answered = survey.player_responses(model).select("player_name").distinct()
    return player_volume(model).join(answered, "player_name", "left_anti")


def subscale_means(model: Model, subscales: list[str] = SUBSCALES) -> DataFrame:
    """(player_name, <subscale lower-case>...) unrounded means of the named subscales, instruments pooled."""
    resp = survey.player_responses(model).where(F.col("subscale").isin(subscales))
    pivot = resp.groupBy("player_name").pivot("subscale", subscales).agg(F.avg("score"))
    return pivot.select("player_name", *[F.col(s).alias(s.lower()) for s in subscales])


def player_scorecard(model: Model, registry_rows: DataFrame) -> DataFrame:
    """One row per user: volume, movement, registry profile and subscale means."""
    users = registry.enrich_users(model.users, registry_rows).select(
        F.col("user_name").alias("player_name"), "experience", "consent_given"
    )
    movement = analytics.player_movement(model, view=None).drop("player_id")
    return (
        users.join(player_volume(model), "player_name", "left")
        .join(movement, "player_name", "left")
        .join(subscale_means(model), "player_name", "left")
        .select(
            "player_name",
            F.coalesce("sessions", F.lit(0)).alias("sessions"),
            F.coalesce("samples", F.lit(0)).alias("samples"),
            "total_distance",
            "total_tics",
            "speed_per_tic",
            "experience",
            "consent_given",
            "autonomy",
            "competence",
            "relatedness",
        )
    )


#: Playing habits and needs that are compared, as columns of the scorecard.
HABITS = ["sessions", "total_distance", "total_tics", "speed_per_tic"]
NEEDS = ["autonomy", "competence", "relatedness"]


def behavior_survey_correlation(scorecard: DataFrame) -> DataFrame:
    """Spearman's rank correlation of every habit with every need, over the players who have both.

    Equal values share the mean of their ranks.  The correlation is null with
    fewer than two players or where all of them have the same value.
    """
    pairs = [(h, n) for h in HABITS for n in NEEDS]
    both = lambda h, n: F.when(F.col(h).isNotNull() & F.col(n).isNotNull(), F.struct(F.lit(h).alias("measure"), F.lit(n).alias("subscale"), F.col(h).cast("double").alias("x"), F.col(n).alias("y")))
    found = F.filter(F.array(*[both(h, n) for h, n in pairs]), lambda p: p.isNotNull())
    shared_dir(scorecard.sparkSession)
    rows = scorecard.select("player_name", F.inline(found)).checkpoint()  # both the ranks and the sums read it
    pair = ["measure", "subscale"]
    sides = rows.select(*pair, "player_name", F.explode(F.create_map(F.lit("x"), "x", F.lit("y"), "y")).alias("side", "value"))
    placed = positions(sides, ["value", "player_name"], [*pair, "side"])
    ranks = placed.groupBy(*pair, "side", "value").agg((F.avg("position") + 1).alias("rank"), F.count(F.lit(1)).alias("players"))
    rank = lambda side: ranks.where(F.col("side") == side).select(*pair, F.col("value").alias(side), F.col("rank").alias(f"rank_{side}"))
    ranked = rows.join(rank("x"), [*pair, "x"]).join(rank("y"), [*pair, "y"])
    # All ranks of n players have the mean (n + 1) / 2, so sums around it are exact.
    middle = (ranks.where("side = 'x'").groupBy(*pair).agg(F.sum("players").alias("players"))).withColumn("middle", (F.col("players") + 1) / 2)
    x, y = F.col("rank_x") - F.col("middle"), F.col("rank_y") - F.col("middle")
    sums = ranked.join(F.broadcast(middle), pair).groupBy(*pair, "players").agg(F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"))
    every = scorecard.sparkSession.createDataFrame(pairs, "measure string, subscale string")
    correlation = F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))
    return every.join(sums, pair, "left").select(*pair, F.coalesce("players", F.lit(0)).cast("long").alias("players"), correlation.alias("correlation"))


def survey_by_experience(model: Model, registry_rows: DataFrame) -> DataFrame:
    """Mean raw subscale scores by registered experience level."""
    exp = registry.enrich_users(model.users, registry_rows).select("user_id", "experience")
    resp = survey.player_responses(model).join(exp, "user_id")
    return resp.groupBy("experience", "subscale").agg(
        F.count_distinct("player_id").alias("players"),
        F.count(F.lit(1)).alias("responses"),
        F.avg("score").alias("avg_score"),
    )


def survey_by_speed_quartile(model: Model) -> DataFrame:
    """Mean raw subscale scores by quartile of player speed (ranked ascending, ties by name)."""
    speed = analytics.player_movement(model, view=None).where(F.col("speed_per_tic").isNotNull())
    ranked = positions(speed.select("player_name", "speed_per_tic"), ["speed_per_tic", "player_name"])
    n = speed.agg(F.count(F.lit(1)).cast("long")).scalar()
    quart = ranked.select("player_name", (F.floor(F.lit(4) * F.col("position") / n) + 1).cast("int").alias("quartile"))
    resp = survey.player_responses(model).join(quart, "player_name")
    return resp.groupBy("quartile", "subscale").agg(
        F.count_distinct("player_name").alias("players"),
        F.count(F.lit(1)).alias("responses"),
        F.avg("score").alias("avg_score"),
    )


def survey_item_stats(model: Model) -> DataFrame:
    """Per question: stored answers, mean, sample standard deviation and answers outside the scale."""
    resp = model.responses.select("item_id", "score")
    stats = resp.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("sd_score"),
    )
    scale = model.questions.join(model.instruments, "instrument_id").select(
        "item_id", F.col("name").alias("instrument"), "item_pos", "subscale", "min_score", "max_score"
    )
    outside = (
        resp.join(scale.select("item_id", "min_score", "max_score"), "item_id")
        .groupBy("item_id")
        .agg(F.count_if((F.col("score") < F.col("min_score")) | (F.col("score") > F.col("max_score"))).alias("out_of_scale"))
    )
    return (
        scale.join(stats, "item_id", "left")
        .join(outside, "item_id", "left")
        .select(
            "instrument",
            "item_pos",
            "subscale",
            F.coalesce("responses", F.lit(0)).alias("responses"),
            "mean_score",
            F.when(F.col("responses") >= 2, F.col("sd_score")).alias("sd_score"),
            F.coalesce("out_of_scale", F.lit(0)).alias("out_of_scale"),
        )
    )


def survey_completeness(model: Model) -> DataFrame:
    """Per answer sheet: questions with a stored score, questions of its instrument, complete or not."""
    expected = model.questions.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("expected"))
    answered = model.responses.groupBy("answer_id").agg(F.count(F.lit(1)).alias("answered"))
    return (
        model.answers.join(model.users.select("user_id", "user_name"), "user_id")
        .join(model.instruments.select("instrument_id", F.col("name").alias("instrument")), "instrument_id")
        .join(expected, "instrument_id", "left")
        .join(answered, "answer_id", "left")
        .select(
            "user_name",
            "instrument",
            F.coalesce("answered", F.lit(0)).alias("answered"),
            F.coalesce("expected", F.lit(0)).alias("expected"),
            (F.coalesce("answered", F.lit(0)) == F.coalesce("expected", F.lit(0))).alias("complete"),
        )
    )


def subscale_reliability(model: Model) -> DataFrame:
    """Cronbach's alpha of each (instrument, subscale) over sheets answering all its items.

    A null subscale forms its own group, so groups are joined on one text
    key that spells the null out.
    """
    gkey = F.concat(F.col("instrument_id"), F.lit("|"), F.coalesce(F.concat(F.lit("s:"), F.col("subscale")), F.lit("-")))
    items = model.questions.select("item_id", "instrument_id", "subscale", gkey.alias("_g"))
    groups = (
        items.groupBy("_g", "instrument_id", "subscale")
        .agg(F.count(F.lit(1)).alias("items"))
        .join(model.instruments.select("instrument_id", F.col("name").alias("instrument")), "instrument_id")
    )
    resp = model.responses.select("answer_id", "item_id", "score").join(items.select("item_id", "_g"), "item_id")
    per_sheet = resp.groupBy("answer_id", "_g").agg(F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_sum"))
    full = per_sheet.join(groups.select("_g", "items"), "_g").where(F.col("_n") == F.col("items")).select("answer_id", "_g", "_sum")
    sum_var = full.groupBy("_g").agg(F.count(F.lit(1)).alias("sheets"), F.var_samp("_sum").alias("_sum_var"))
    item_var = (
        resp.join(full.select("answer_id", "_g"), ["answer_id", "_g"], "left_semi")
        .groupBy("_g", "item_id")
        .agg(F.var_samp("score").alias("_v"))
        .groupBy("_g")
        .agg(F.sum("_v").alias("_item_var"))
    )
    out = groups.join(sum_var, "_g", "left").join(item_var, "_g", "left")
    kk = F.col("items").cast("double")
    alpha = F.when(
        (F.col("items") >= 2) & (F.col("sheets") >= 2) & (F.col("_sum_var") != 0),
        kk / (kk - 1) * (F.lit(1.0) - F.col("_item_var") / F.col("_sum_var")),
    )
    return out.select(
        "instrument",
        "subscale",
        F.col("items").cast("long").alias("items"),
        F.coalesce("sheets", F.lit(0)).cast("long").alias("sheets"),
        alpha.alias("alpha"),
    )
