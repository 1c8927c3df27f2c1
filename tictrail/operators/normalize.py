"""Normalization of the staged telemetry into the game model.

Every id is a stable hash of its natural key (functions/ids.py), so each
table is a projection of one shared distinct over (player, episode, map,
source cell) and no table needs a join to find its parent's id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.functions import ids
from tictrail.schemas import MAP_KEY, MEASURES, SESSION_KEY

# Display names of the known maps, by exact map code; any other code,
# including case or blank variants of these, is its own name.
MAP_NAMES = {
    "E1M2": "Nuclear Plant",
    "E1M5": "Phobos Lab",
    "E2M1": "Deimos Anomaly",
    "E2M2": "Containment Area",
    "E3M1": "Hell Keep",
    "E3M2": "Slough of Despair",
    "E3M5": "Unholy Cathedral",
    "E4M1": "Hell Beneath",
}
MAP_SIZE = 250


def _ts(value: datetime):
    return F.lit(value).cast("timestamp_ntz")


def staging(clean: DataFrame) -> DataFrame:
    """The staging: clean rows without their arrival time (no further repeat removal)."""
    return clean.drop("received_at")


def cell_keys(st: DataFrame) -> DataFrame:
    """Distinct (player, episode, map, source cell): the one distinct every dimension derives from."""
    return st.select(*SESSION_KEY, "source_cell").distinct()


def session_keys(keys: DataFrame) -> DataFrame:
    return keys.select(*SESSION_KEY).distinct()


def derive_users(st_or_keys: DataFrame, load_ts: datetime) -> DataFrame:
    """One consenting study user per distinct player tag."""
    names = st_or_keys.select("player_name").distinct()
    return names.select(
        ids.user_id("player_name").alias("user_id"),
        F.col("player_name").alias("user_name"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("string").alias("experience"),
        _ts(load_ts).alias("created_at"),
        F.lit(True).alias("consent_given"),
    )


def derive_players(users: DataFrame) -> DataFrame:
    """Exactly one player profile per user, with the user's name."""
    return users.select(
        ids.player_id("user_name").alias("player_id"),
        F.col("user_id"),
        F.col("user_name").alias("player_name"),
    )


def map_name(code: str = "map_code"):
    names = F.create_map(*[F.lit(x) for pair in MAP_NAMES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, F.col(code)), F.col(code))


def derive_maps(st_or_keys: DataFrame) -> DataFrame:
    """One map per distinct (episode, map_code), byte for byte, with its display name."""
    maps = st_or_keys.select(*MAP_KEY).distinct()
    return maps.select(
        ids.map_id().alias("map_id"),
        "episode",
        "map_code",
        map_name().alias("map_name"),
        F.lit(MAP_SIZE).alias("width"),
        F.lit(MAP_SIZE).alias("length"),
    )


def derive_sectors(keys: DataFrame) -> DataFrame:
    """Catalog of the source cell labels seen in each map, exactly as given."""
    sectors = keys.select(*MAP_KEY, "source_cell").distinct()
    return sectors.select(
        ids.sector_id(ids.map_id(), F.col("source_cell")).alias("sector_id"),
        ids.map_id().alias("map_id"),
        "episode",
        "map_code",
        F.col("source_cell").alias("sector_code"),
        F.lit(None).cast("string").alias("description"),
    )


def derive_games(keys: DataFrame, load_ts: datetime) -> DataFrame:
    """One finished game per session; replays of a map by the same player are one game."""
    sessions = keys.select(*SESSION_KEY).distinct()
    return sessions.select(
        ids.game_id().alias("game_id"),
        ids.map_id().alias("map_id"),
        *SESSION_KEY,
        F.lit("finished").alias("state"),
        _ts(load_ts).alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"),
    )


def derive_participants(keys: DataFrame, load_ts: datetime) -> DataFrame:
    """One participation per game, linking it to the session's player."""
    sessions = keys.select(*SESSION_KEY).distinct()
    return sessions.select(
        ids.participant_id().alias("participant_id"),
        ids.game_id().alias("game_id"),
        ids.player_id("player_name").alias("player_id"),
        *SESSION_KEY,
        _ts(load_ts).alias("joined_at"),
        F.lit(None).cast("timestamp_ntz").alias("left_at"),
    )


def derive_samples(st: DataFrame, load_ts: datetime) -> DataFrame:
    """Every staged row attached to its participation, with its twelve measurements; no repeat removal."""
    return st.select(
        ids.participant_id().alias("participant_id"),
        *MEASURES,
        _ts(load_ts).alias("registered_at"),
    )


STORED_COLUMNS = {
    "games": ["game_id", "map_id", "state", "started_at", "ended_at"],
    "participants": ["participant_id", "game_id", "player_id", "joined_at", "left_at"],
    "sectors": ["sector_id", "map_id", "sector_code", "description"],
}


def stored(table: str, df: DataFrame) -> DataFrame:
    """The columns a table keeps when written; the key columns shown by derive_* are dropped."""
    cols = STORED_COLUMNS.get(table)
    return df.select(*cols) if cols else df
