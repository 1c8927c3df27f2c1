"""The eleven-table model as one value.

A Model holds one DataFrame per table.  Built from telemetry in the same
run, it also keeps the session-keyed sample feed, so analyses group the
feed by natural keys directly; read from a snapshot, the feed is rebuilt by
joining samples to their session keys.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tictrail import schemas
from tictrail.operators import cleaning, normalize
from tictrail.operators.sequence import chunked
from tictrail.session import DEFAULT_LOAD_TS
from tictrail.sources.snapshots import SnapshotStore


@dataclass(frozen=True)
class Model:
    users: DataFrame
    players: DataFrame
    maps: DataFrame
    sectors: DataFrame
    games: DataFrame
    participants: DataFrame
    samples: DataFrame
    instruments: DataFrame
    questions: DataFrame
    answers: DataFrame
    responses: DataFrame
    feed: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.users.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name != "feed"}

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Model":
        return replace(self, **tables)

    def stored_tables(self) -> dict[str, DataFrame]:
        return {name: normalize.stored(name, df) for name, df in self.tables().items()}

    def session_samples(self) -> DataFrame:
        """Samples with their session's player_name, episode and map_code, chunk-partitioned.

        Read from a snapshot, the samples also carry their game_id, since a
        stored game may have several participants.
        """
        if self.feed is not None:
            return self.feed
        return chunked(self.samples.join(self.session_keys(), "participant_id"))

    def session_keys(self) -> DataFrame:
        """(participant_id, game_id, player_name, episode, map_code) of every participation."""
        return (
            normalize.stored("participants", self.participants)
            .join(self.players.select("player_id", "player_name"), "player_id")
            .join(normalize.stored("games", self.games).select("game_id", "map_id"), "game_id")
            .join(self.maps.select("map_id", "episode", "map_code"), "map_id")
            .select("participant_id", "game_id", *schemas.SESSION_KEY)
        )


def empty(spark: SparkSession, table: str) -> DataFrame:
    """An empty table whose plan carries an exact size of zero, so joins with it broadcast or vanish."""
    schema = schemas.MODEL_TABLES[table]
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def from_feed(
    feed: DataFrame,
    load_ts: datetime = DEFAULT_LOAD_TS,
    survey: dict | None = None,
    key_rows: DataFrame | None = None,
) -> Model:
    """The game model derived from a clean feed (clean_feed output), lazily.

    `key_rows` may give rows with the same distinct keys as the feed (the
    valid rows before repeat removal) to derive the dimensions from.
    """
    spark = feed.sparkSession
    st = normalize.staging(feed)
    keys = normalize.cell_keys(key_rows if key_rows is not None else st)
    users = normalize.derive_users(keys, load_ts)
    survey = survey or {}
    return Model(
        users=users,
        players=normalize.derive_players(users),
        maps=normalize.derive_maps(keys),
        sectors=normalize.derive_sectors(keys),
        games=normalize.derive_games(keys, load_ts),
        participants=normalize.derive_participants(keys, load_ts),
        samples=normalize.derive_samples(st, load_ts),
        instruments=survey.get("instruments", empty(spark, "instruments")),
        questions=survey.get("questions", empty(spark, "questions")),
        answers=survey.get("answers", empty(spark, "answers")),
        responses=survey.get("responses", empty(spark, "responses")),
        feed=feed,
    )


def from_raw(raw: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS, narrow: bool = False) -> Model:
    """The game model of a raw telemetry feed: cleaned (see clean_feed for `narrow`), then normalized."""
    return from_feed(cleaning.clean_feed(raw, narrow=narrow), load_ts, key_rows=cleaning.valid_rows(raw))


def from_store(store: SnapshotStore) -> Model:
    """The model of the newest published snapshot; missing survey tables are empty."""
    spark = store.spark
    present = set(store.tables())
    tables = {
        name: (store.read(name) if name in present else empty(spark, name)) for name in schemas.MODEL_TABLES
    }
    return Model(**tables)


def counts(model: Model, names: list[str] | None = None) -> DataFrame:
    """(table_name, row_count) of the given tables, in order."""
    names = names or list(schemas.MODEL_TABLES)
    parts = [
        model.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
