"""Shared matches: telemetry of a match server, in which several players share one game and its clock."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tictrail.functions import ids
from tictrail.functions.grid import is_finite
from tictrail.operators import normalize
from tictrail.schemas import MATCH_TELEMETRY, SAMPLES

#: One map of one match is one game.
GAME_KEY = ["match_id", "episode", "map_code"]
PLAY_KEY = [*GAME_KEY, "player_name"]
TICS_PER_SECOND = 35


def valid_rows(matches: DataFrame) -> DataFrame:
    """The usable rows, each distinct one once: all columns but health given, positions finite, numbers in range."""
    given = [F.col(c).isNotNull() for c in MATCH_TELEMETRY.fieldNames() if c != "health"]
    rules = [*given, is_finite("pos_x"), is_finite("pos_y"), F.col("episode") > 0, F.col("tic") > 0]
    rules.append(F.col("health").isNull() | F.col("health").between(0, 200))
    usable = matches.select(*MATCH_TELEMETRY.fieldNames())
    for rule in rules:
        usable = usable.where(rule)
    return usable.distinct()


def game_id() -> Column:
    return ids.stable_id("match", *GAME_KEY)


def participant_id() -> Column:
    return ids.stable_id("match participant", *PLAY_KEY)


def derive_tables(rows: DataFrame, load_ts: datetime) -> dict[str, DataFrame]:
    """The model rows of valid match rows: one finished game per match and map, with all its players."""
    now = F.lit(load_ts).cast("timestamp_ntz")
    never = F.lit(None).cast("timestamp_ntz")
    plays = rows.select(*PLAY_KEY).distinct()
    users = normalize.derive_users(plays, load_ts)
    given = {"participant_id": participant_id(), "pos_z": F.lit(0.0), "registered_at": now}
    measured = {"tic", "pos_x", "pos_y", "health"}
    column = lambda f: given.get(f.name, F.col(f.name) if f.name in measured else F.lit(None)).cast(f.dataType).alias(f.name)
    return {
        "users": users,
        "players": normalize.derive_players(users),
        "maps": normalize.derive_maps(plays),
        "games": plays.select(*GAME_KEY).distinct().select(
            game_id().alias("game_id"), ids.map_id().alias("map_id"), F.lit("finished").alias("state"), now.alias("started_at"), never.alias("ended_at")
        ),
        "participants": plays.select(
            participant_id().alias("participant_id"), game_id().alias("game_id"), ids.player_id("player_name").alias("player_id"), now.alias("joined_at"), never.alias("left_at")
        ),
        "samples": rows.select(*[column(f) for f in SAMPLES.fields]),
    }


def company(rows: DataFrame) -> DataFrame:
    """(player_name, matches, match_seconds, teammates, company_seconds) from valid match rows.

    A player is present in a game from their first to their last tic.  How long
    others were there, too, follows from running counts of arrivals and
    departures, two rows per presence.  Pairs are formed only of players who
    met, to count each teammate once over all games.
    """
    stays = rows.groupBy(*PLAY_KEY).agg(F.min("tic").alias("first"), F.max("tic").alias("last"))
    moves = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("more")), F.struct(F.col("last").alias("at"), F.lit(-1).alias("more"))))
    changes = stays.select(*GAME_KEY, moves.alias("move")).groupBy(*GAME_KEY, F.col("move.at").alias("at")).agg(F.sum("move.more").alias("more"))
    in_order = Window.partitionBy(*GAME_KEY).orderBy("at")
    since = F.col("at") - F.lag("at", 1, 0).over(in_order)
    there = F.sum("more").over(in_order) - F.col("more")  # players between the previous change and this one
    shared = changes.select(*GAME_KEY, "at", F.when(there > 1, since).otherwise(0).alias("shared"))
    shared = shared.select(*GAME_KEY, "at", F.sum("shared").over(in_order).alias("shared"))
    until = lambda end: shared.select(*GAME_KEY, F.col("at").alias(end), F.col("shared").alias(f"until_{end}"))
    timed = stays.join(until("first"), [*GAME_KEY, "first"]).join(until("last"), [*GAME_KEY, "last"])
    played = timed.groupBy("player_name").agg(
        F.count_distinct("match_id").alias("matches"),
        (F.sum(F.col("last") - F.col("first")) / TICS_PER_SECOND).alias("match_seconds"),
        (F.sum(F.col("until_last") - F.col("until_first")) / TICS_PER_SECOND).alias("company_seconds"),
    )
    other = stays.select(*GAME_KEY, F.col("player_name").alias("mate"), F.col("first").alias("mate_first"), F.col("last").alias("mate_last"))
    met = stays.join(other, GAME_KEY).where("mate != player_name AND mate_first <= last AND first <= mate_last")
    mates = met.select("player_name", "mate").distinct().groupBy("player_name").agg(F.count(F.lit(1)).alias("teammates"))
    return played.join(mates, "player_name", "left").select(
        "player_name", "matches", "match_seconds", F.coalesce("teammates", F.lit(0)).cast("long").alias("teammates"), "company_seconds"
    )
