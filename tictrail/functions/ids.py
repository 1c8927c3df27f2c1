"""Stable surrogate keys.

A key is the md5 of an entity tag and the natural-key parts, each part
prefixed with its length, so that ('ab', 'c') and ('a', 'bc') never collide
and a separator inside a name cannot fake another key.  The same natural key
gives the same id in every run and in every partitioning, so ids can be
recomputed on any executor instead of being looked up with a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(col: Column) -> Column:
    text = col.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def stable_id(entity: str, *parts: str | Column) -> Column:
    """Opaque 32-hex-digit id of `entity` for the given natural-key columns."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat(F.lit(entity), *[F.concat(F.lit("|"), _part(c)) for c in cols]))


def user_id(name: str | Column = "player_name") -> Column:
    return stable_id("user", name)


def player_id(name: str | Column = "player_name") -> Column:
    return stable_id("player", name)


def map_id(episode: str | Column = "episode", code: str | Column = "map_code") -> Column:
    return stable_id("map", episode, code)


def sector_id(map_key: str | Column, sector_code: str | Column) -> Column:
    return stable_id("sector", map_key, sector_code)


def game_id(*session: str | Column) -> Column:
    return stable_id("game", *(session or ("player_name", "episode", "map_code")))


def participant_id(*session: str | Column) -> Column:
    return stable_id("participant", *(session or ("player_name", "episode", "map_code")))


def instrument_id(name: str | Column = "name") -> Column:
    return stable_id("instrument", name)


def item_id(instrument: str | Column, item_pos: str | Column) -> Column:
    return stable_id("item", instrument, item_pos)


def answer_id(user: str | Column, instrument: str | Column) -> Column:
    return stable_id("answer", user, instrument)


def response_id(answer: str | Column, item: str | Column) -> Column:
    return stable_id("response", answer, item)
