"""The project's analytic questions and views over the model.

Each analysis aggregates the samples down to one row per session first and
only then joins the small dimension tables, so the big input is shuffled
once (by session and tic chunk) and every later shuffle carries one row per
session or fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.functions import ids
from tictrail.functions.numeric import round_half_away, rounded_mean, safe_ratio
from tictrail.operators import cells, trajectory
from tictrail.plans.model import Model
from tictrail.schemas import MAP_KEY, SESSION_KEY

TICS_PER_SECOND = 35


def session_duration_by_map(model: Model, tics_per_second: int = TICS_PER_SECOND) -> DataFrame:
    """Sessions and mean duration in seconds per (map_code, map_name), 1 decimal, longest first.

    Durations are game tic spans over all participants of the game; the
    mean is rounded exactly from the integer tic total.
    """
    ss = model.session_samples()
    # Built from the feed, every game is one session; a stored game may hold several.
    game = ["game_id", *MAP_KEY] if "game_id" in ss.columns else SESSION_KEY
    per_game = ss.groupBy(*game).agg((F.max("tic") - F.min("tic")).alias("tics"))
    maps = model.maps.select(*MAP_KEY, "map_name")
    grouped = (
        per_game.join(maps, MAP_KEY)
        .groupBy("map_code", "map_name")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("tics").alias("_tics"))
    )
    return grouped.select(
        "map_code",
        "map_name",
        "sessions",
        rounded_mean("_tics", F.col("sessions") * tics_per_second, 1).alias("avg_seconds"),
    ).orderBy(F.col("avg_seconds").desc(), "map_code", "map_name")


def trajectory_extremes(model: Model) -> DataFrame:
    """Each player's shortest and longest single-session path, 2 decimals, by longest first."""
    paths = trajectory.path_length(model.session_samples())
    return (
        paths.groupBy("player_name")
        .agg(F.min("distance").alias("lo"), F.max("distance").alias("hi"))
        .select(
            "player_name",
            round_half_away("lo", 2).alias("min_distance"),
            round_half_away("hi", 2).alias("max_distance"),
        )
        .orderBy(F.col("max_distance").desc(), "player_name")
    )


def top_hotspot(model: Model) -> DataFrame:
    """The most visited cell of each map, by episode then map code."""
    return cells.top_hotspot(model.session_samples()).orderBy("episode", F.col("map_code").asc_nulls_last())


def player_movement(model: Model, view: str | None = "player_movement") -> DataFrame:
    """Per player: unrounded total path, total tics and their ratio, over sessions with a path."""
    moved = trajectory.session_movement(model.session_samples()).where(F.col("distance").isNotNull())
    out = (
        moved.groupBy("player_name")
        .agg(F.sum("distance").alias("total_distance"), F.sum(F.col("tics").cast("long")).alias("total_tics"))
        .select(
            ids.player_id("player_name").alias("player_id"),
            "player_name",
            "total_distance",
            "total_tics",
            safe_ratio("total_distance", "total_tics").alias("speed_per_tic"),
        )
    )
    if view:
        out.createOrReplaceTempView(view)
    return out


def player_distance_speed(model: Model) -> DataFrame:
    """Total path (2 decimals), total tics and speed per tic (4 decimals) per player, by distance."""
    mv = player_movement(model, view=None)
    return mv.select(
        "player_name",
        round_half_away("total_distance", 2).alias("total_distance"),
        "total_tics",
        round_half_away("speed_per_tic", 4).alias("speed_per_tic"),
    ).orderBy(F.col("total_distance").desc(), "player_name")


def cell_visits(model: Model, view: str | None = "cell_visits") -> DataFrame:
    """Samples in every occupied cell of every map, published as a view."""
    out = cells.cell_visits(model.session_samples())
    if view:
        out.createOrReplaceTempView(view)
    return out


def cell_probe(model: Model, map_code: str = "E3M2", cell_x: int = 0, cell_y: int = -2) -> DataFrame:
    """Samples and mean health in one cell of one map code; always one row."""
    return cells.cell_probe(model.session_samples(), map_code, cell_x, cell_y)


def above_average_responses(model: Model) -> DataFrame:
    """Item-level answers of players whose total tic span is strictly above the mean over players.

    The mean covers every player with samples, surveyed or not, and the test
    total * players > grand total runs on exact integers.  The two totals are
    one scalar subquery, computed once and shipped to every task.
    """
    spans = trajectory.tic_span(model.session_samples())
    per_player = spans.groupBy("player_name").agg(F.sum(F.col("tics").cast("long")).alias("total_tics"))
    totals = per_player.agg(
        F.struct(
            F.count(F.lit(1)).cast("decimal(38,0)").alias("players"), F.sum("total_tics").cast("decimal(38,0)").alias("grand")
        )
    ).scalar()
    above = per_player.where(F.col("total_tics").cast("decimal(38,0)") * totals["players"] > totals["grand"])
    from tictrail.operators import survey

    answers = survey.player_responses(model).join(
        model.instruments.select("instrument_id", F.col("name").alias("instrument")), "instrument_id"
    )
    return (
        above.join(answers, "player_name")
        .select("player_name", "total_tics", "instrument", "item_pos", "subscale", "score")
        .orderBy("player_name", "item_pos", "instrument")
    )


def episode_totals(model: Model) -> DataFrame:
    """(episode, player_name, total_distance): summed session paths of each player in each episode."""
    paths = trajectory.path_length(model.session_samples())
    return paths.groupBy("episode", "player_name").agg(F.sum("distance").alias("total_distance"))


def shortest_path_survey_score(model: Model) -> DataFrame:
    """Per episode, the player with the least total path and the exact mean of all their scores.

    The winner is chosen before the survey is joined, so an episode whose
    winner never answered has no row.
    """
    from tictrail.operators import survey

    winners = episode_totals(model).groupBy("episode").agg(
        F.min(F.struct("total_distance", "player_name")).alias("_w")
    )
    winners = winners.select("episode", F.col("_w")["player_name"].alias("player_name"), F.col("_w")["total_distance"].alias("_d"))
    scores = survey.player_responses(model).groupBy("player_name").agg(
        F.sum("score").alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    return (
        winners.join(scores, "player_name")
        .select(
            "episode",
            "player_name",
            round_half_away("_d", 2).alias("total_distance"),
            rounded_mean("_total", "_n", 2).alias("avg_score"),
        )
        .orderBy("episode")
    )
