"""A shareable data set of consenting players, without anything that names them."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.operators import survey
from tictrail.plans import model as model_mod
from tictrail.schemas import MEASURES
from tictrail.sources.snapshots import SnapshotStore

#: Fewest players who may share a published pair of gender and experience.
SMALLEST_GROUP = 5
KEYS = "research_keys"


def research_keys(keys: SnapshotStore, users: DataFrame) -> DataFrame:
    """(user_name, pseudonym, salt) of all users ever published; those of `users` without one are drawn and stored.

    Pseudonyms are random, so only this table leads from one to a name.  It
    belongs in a place of its own, which readers of the data set cannot open.
    """

    def known() -> DataFrame:
        # Two runs at once may both draw one for the same user; everyone then reads the same of the two.
        drawn = keys.read(KEYS).groupBy("user_name").agg(F.min(F.struct("pseudonym", "salt")).alias("k"))
        return drawn.select("user_name", "k.pseudonym", "k.salt")

    new = users.select("user_name")
    keys.refresh()
    if KEYS in keys.tables():
        new = new.join(known(), "user_name", "left_anti")
    keys.publish({}, appends={KEYS: new.select("user_name", F.uuid().alias("pseudonym"), F.uuid().alias("salt"))})
    return known()


def _profiles(users: DataFrame) -> DataFrame:
    """(user_name, gender, experience), both null where fewer than SMALLEST_GROUP users share the pair."""
    pair = ["gender", "experience"]
    rare = users.groupBy(*pair).count().where(F.col("count") < SMALLEST_GROUP).select(*[F.col(c).alias(f"_{c}") for c in pair])
    same = F.col("gender").eqNullSafe(F.col("_gender")) & F.col("experience").eqNullSafe(F.col("_experience"))
    # Both columns have a few fixed values, so there are at most 25 pairs.
    common = users.join(F.broadcast(rare.withColumn("_rare", F.lit(True))), same, "left")
    return common.select("user_name", *[F.when(F.col("_rare").isNull(), F.col(c)).alias(c) for c in pair])


def publish_research_dataset(model: model_mod.Model, dataset: SnapshotStore, keys: SnapshotStore) -> DataFrame:
    """Replaces the data set by the telemetry and answers of the users who consent; returns one row per user.

    The published tables are users, sessions, samples and responses.  They hold
    pseudonyms instead of tags and ids; a session's id is a hash with the user's
    secret salt.  Older versions that `dataset` wrote are deleted; those of
    earlier runs are named in a warning.
    """
    users = model.users.where("consent_given").select("user_id", "user_name", "gender", "experience")
    known = users.join(research_keys(keys, users), "user_name")
    session = F.sha2(F.concat("salt", "participant_id"), 256).alias("session")
    players = model.players.select("player_id", "user_id").join(known.select("user_id", "pseudonym", "salt"), "user_id")
    games = model.games.select("game_id", "map_id").join(model.maps.select("map_id", "episode", "map_code"), "map_id")
    played = model.participants.select("participant_id", "game_id", "player_id").join(players, "player_id").join(games, "game_id")
    scores = survey.stored_scores(model).join(known.select("user_name", "pseudonym"), "user_name")
    tables = {
        "users": _profiles(users).join(known.select("user_name", "pseudonym"), "user_name").select("pseudonym", "gender", "experience"),
        "sessions": played.select("pseudonym", session, "episode", "map_code"),
        "samples": model.samples.join(played, "participant_id").select("pseudonym", session, *MEASURES),
        "responses": scores.select("pseudonym", "instrument", "item_pos", "score"),
    }
    dataset.publish(tables, keep=False)
    left = dataset.remove_superseded()
    if left:
        warnings.warn(f"earlier versions of the data set are still there; delete them: {', '.join(left)}", stacklevel=2)
    out = dataset.read("users")
    for name in ("sessions", "samples", "responses"):
        out = out.join(dataset.read(name).groupBy("pseudonym").agg(F.count(F.lit(1)).alias(name)), "pseudonym", "left").fillna(0, [name])
    return out.select("pseudonym", "gender", "experience", "sessions", "samples", "responses")
