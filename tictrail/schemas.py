"""Fixed schemas of the inputs and of the model tables.

Inputs are always read with these schemas, never inferred, so a changed
upstream type fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A session is one player on one map of one episode; a map is one
# (episode, map_code).  Text keys compare byte for byte.
SESSION_KEY = ["player_name", "episode", "map_code"]
MAP_KEY = ["episode", "map_code"]

# The twelve measurement columns that a sample keeps.
MEASURES = [
    "tic",
    "pos_x",
    "pos_y",
    "pos_z",
    "angle",
    "momentum_x",
    "momentum_y",
    "momentum_z",
    "fov",
    "health",
    "armor",
    "ammo",
]

TELEMETRY_RAW = _schema(
    ("player_name", StringType()),
    ("episode", IntegerType()),
    ("map_code", StringType()),
    ("source_cell", StringType()),
    ("tic", IntegerType()),
    ("pos_x", DoubleType()),
    ("pos_y", DoubleType()),
    ("pos_z", DoubleType()),
    ("angle", DoubleType()),
    ("momentum_x", DoubleType()),
    ("momentum_y", DoubleType()),
    ("momentum_z", DoubleType()),
    ("fov", DoubleType()),
    ("health", IntegerType()),
    ("armor", IntegerType()),
    ("ammo", IntegerType()),
    ("received_at", TimestampNTZType()),
)

# The staging is the telemetry without its arrival time: what a CSV export
# of a game client carries, column for column.
STAGING = StructType([f for f in TELEMETRY_RAW.fields if f.name != "received_at"])

USER_REGISTRY = _schema(
    ("account_id", LongType()),
    ("user_name", StringType()),
    ("gender", StringType()),
    ("experience", StringType()),
    ("created_at", TimestampNTZType()),
    ("consent_given", BooleanType()),
)

SURVEY_INSTRUMENTS = _schema(
    ("name", StringType()),
    ("version", StringType()),
    ("description", StringType()),
    ("min_score", IntegerType()),
    ("max_score", IntegerType()),
)

SURVEY_QUESTIONS = _schema(
    ("instrument", StringType()),
    ("item_pos", IntegerType()),
    ("item_text", StringType()),
    ("subscale", StringType()),
)

SURVEY_SCORES = _schema(
    ("response_id", LongType()),
    ("user_name", StringType()),
    ("instrument", StringType()),
    ("item_pos", IntegerType()),
    ("score", IntegerType()),
    ("submitted_at", TimestampNTZType()),
)

MATCH_TELEMETRY = _schema(
    ("match_id", LongType()),
    ("player_name", StringType()),
    ("episode", IntegerType()),
    ("map_code", StringType()),
    ("tic", IntegerType()),
    ("pos_x", DoubleType()),
    ("pos_y", DoubleType()),
    ("health", IntegerType()),
)

INPUTS = {
    "match_telemetry": MATCH_TELEMETRY,
    "telemetry_raw": TELEMETRY_RAW,
    "user_registry": USER_REGISTRY,
    "survey_instruments": SURVEY_INSTRUMENTS,
    "survey_questions": SURVEY_QUESTIONS,
    "survey_scores": SURVEY_SCORES,
}

# The eleven model tables, in dependency order (parents first).
USERS = _schema(
    ("user_id", StringType()),
    ("user_name", StringType()),
    ("gender", StringType()),
    ("experience", StringType()),
    ("created_at", TimestampNTZType()),
    ("consent_given", BooleanType()),
)
PLAYERS = _schema(("player_id", StringType()), ("user_id", StringType()), ("player_name", StringType()))
MAPS = _schema(
    ("map_id", StringType()),
    ("episode", IntegerType()),
    ("map_code", StringType()),
    ("map_name", StringType()),
    ("width", IntegerType()),
    ("length", IntegerType()),
)
SECTORS = _schema(
    ("sector_id", StringType()),
    ("map_id", StringType()),
    ("sector_code", StringType()),
    ("description", StringType()),
)
GAMES = _schema(
    ("game_id", StringType()),
    ("map_id", StringType()),
    ("state", StringType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
)
PARTICIPANTS = _schema(
    ("participant_id", StringType()),
    ("game_id", StringType()),
    ("player_id", StringType()),
    ("joined_at", TimestampNTZType()),
    ("left_at", TimestampNTZType()),
)
SAMPLES = StructType(
    [StructField("participant_id", StringType(), True)]
    + [f for f in STAGING.fields if f.name in MEASURES]
    + [StructField("registered_at", TimestampNTZType(), True)]
)
INSTRUMENTS = _schema(
    ("instrument_id", StringType()),
    ("name", StringType()),
    ("version", StringType()),
    ("description", StringType()),
    ("min_score", IntegerType()),
    ("max_score", IntegerType()),
)
QUESTIONS = _schema(
    ("item_id", StringType()),
    ("instrument_id", StringType()),
    ("item_pos", IntegerType()),
    ("item_text", StringType()),
    ("subscale", StringType()),
)
ANSWERS = _schema(
    ("answer_id", StringType()),
    ("user_id", StringType()),
    ("instrument_id", StringType()),
    ("ended_at", TimestampNTZType()),
)
RESPONSES = _schema(
    ("response_id", StringType()),
    ("answer_id", StringType()),
    ("item_id", StringType()),
    ("score", IntegerType()),
)

MODEL_TABLES = {
    "users": USERS,
    "players": PLAYERS,
    "maps": MAPS,
    "sectors": SECTORS,
    "games": GAMES,
    "participants": PARTICIPANTS,
    "samples": SAMPLES,
    "instruments": INSTRUMENTS,
    "questions": QUESTIONS,
    "answers": ANSWERS,
    "responses": RESPONSES,
}
GAME_TABLES = ["users", "players", "maps", "sectors", "games", "participants", "samples"]
SURVEY_TABLES = ["instruments", "questions", "answers", "responses"]
