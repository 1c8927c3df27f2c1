"""End-to-end flows that write: full reload, survey ingest, summary refresh, erasure.

Each flow publishes every table it changes as one snapshot of a
SnapshotStore, so readers see the whole change or none of it, and a failed
step leaves the previous snapshot readable.
"""

from __future__ import annotations

import warnings
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tictrail import schemas
from tictrail.functions.grid import with_cells
from tictrail.operators import cleaning, deletes, identities, matches, normalize, registry, survey
from tictrail.operators.sequence import CHUNK
from tictrail.plans import analytics
from tictrail.plans import model as model_mod
from tictrail.session import DEFAULT_LOAD_TS, shared_dir
from tictrail.sources.snapshots import SnapshotStore
from tictrail.sources.tables import read_telemetry_csv


class LoadRefused(RuntimeError):
    pass


COUNT_COLUMNS = ["users", "players", "maps", "sectors", "games", "samples"]


def count_row(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the six entity counts, each a scalar aggregate over its table."""
    return spark.range(1).select(
        *[tables[n].agg(F.count(F.lit(1)).cast("int")).scalar().alias(n) for n in COUNT_COLUMNS]
    )


def table_counts(store: SnapshotStore) -> DataFrame:
    """(table_name, row_count) of the eleven model tables of the current snapshot."""
    return model_mod.counts(model_mod.from_store(store))


def load_telemetry_model(
    store: SnapshotStore,
    staging: DataFrame,
    load_ts: datetime = DEFAULT_LOAD_TS,
    key_rows: DataFrame | None = None,
    received_until: datetime | None = None,
) -> DataFrame:
    """Full refresh of the seven game tables from a staging frame; returns the count row.

    The staging is validated before anything is written; one bad row
    refuses the load.  Survey sheets and scores of users still present are
    kept, the rest dropped; the catalog is kept whole.  `received_until`, the
    latest arrival in the staging, lets incremental_load go on from there.
    """
    spark = store.spark
    # Rows with the same distinct values as the staging (key_rows) break the same rules.
    broken = cleaning.validate_staging(key_rows if key_rows is not None else staging)
    bad = broken.where(F.col("violations") > 0).collect()
    if bad:
        raise LoadRefused("staging breaks rules: " + ", ".join(f"{r['rule']}={r['violations']}" for r in bad))
    feed = staging
    keys_src = key_rows if key_rows is not None else feed
    keys = normalize.cell_keys(normalize.staging(keys_src)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fresh = model_mod.from_feed(feed, load_ts, key_rows=keys)
        tables = {n: normalize.stored(n, fresh.table(n)) for n in schemas.GAME_TABLES}
        previous = set(store.tables())
        if "answers" in previous:
            users = tables["users"].select("user_id")
            answers = store.read("answers").join(users, "user_id", "left_semi")
            tables["answers"] = answers
            tables["responses"] = store.read("responses").join(answers.select("answer_id"), "answer_id", "left_semi")
        batches = [_received(received_until)] if received_until else []
        store.publish(tables, sort_within={"samples": ["participant_id", "tic"]}, batches=batches)
    finally:
        keys.unpersist()
    return count_row(spark, {n: store.read(n) for n in COUNT_COLUMNS})


def load_staging_csv(store: SnapshotStore, path: str) -> DataFrame:
    """Replaces the stored staging by a CSV export; a malformed record fails the load and changes nothing."""
    store.publish({"staging": read_telemetry_csv(store.spark, path)})
    return store.read("staging")


def load_from_raw(store: SnapshotStore, raw: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Cleans the raw feed and fully reloads the game model from it."""
    valid = cleaning.valid_rows(raw)
    latest = valid.agg(F.max("received_at")).first()[0]
    return load_telemetry_model(store, cleaning.clean_feed(raw), load_ts, key_rows=valid, received_until=latest)


def register_instruments(store: SnapshotStore, instruments: DataFrame, questions: DataFrame) -> None:
    """Stores the questionnaires whose names are not registered yet, with their questions."""
    registered = survey.register_instruments(model_mod.from_store(store), instruments, questions)
    store.publish({"instruments": registered.instruments, "questions": registered.questions})


def enroll_users(store: SnapshotStore, instrument: str, enrolled_at: datetime = DEFAULT_LOAD_TS) -> None:
    """Stores an answer sheet for `instrument` for every user who has none; stored sheets are not rewritten."""
    store.publish({}, appends={"answers": survey.missing_sheets(model_mod.from_store(store), instrument, enrolled_at)})


def merge_scores(store: SnapshotStore, scores: DataFrame) -> None:
    """Adds the submitted scores that the stored sheets lack, and the sheets that are missing for them.

    The rows that cannot be used are stored with their reasons as
    `rejected_scores`, and their number per reason as `rejected_by_reason`.
    """
    merged = survey.merge_scores(model_mod.from_store(store), scores)
    by_reason = merged.rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))
    reports = {"rejected_scores": merged.rejected, "rejected_by_reason": by_reason}
    store.publish(reports, appends={"answers": merged.new_answers, "responses": merged.new_responses})


def enrich_users(store: SnapshotStore, registry_rows: DataFrame) -> None:
    """Replaces the users table by the same users with profile, registration time and consent as registered."""
    store.publish({"users": registry.enrich_model_users(model_mod.from_store(store), registry_rows).users})


def ingest_survey(
    store: SnapshotStore,
    instruments: DataFrame,
    questions: DataFrame,
    scores: DataFrame,
    main_instrument: str,
    enrolled_at: datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Registers the catalog, enrolls every user in the main instrument and merges the scores.

    Publishes the four survey tables and the rejected rows; returns
    (instrument, sheets, responses).
    """
    current = model_mod.from_store(store)
    registered = survey.register_instruments(current, instruments, questions)
    enrolled = survey.enroll_users(registered, main_instrument, enrolled_at)
    merged = survey.merge_scores(enrolled, scores)
    tables = {n: merged.model.table(n) for n in schemas.SURVEY_TABLES}
    tables["rejected_scores"] = merged.rejected
    store.publish(tables)
    return survey.sheets_per_instrument(model_mod.from_store(store))


def refresh_survey_summary(store: SnapshotStore, view: str = "survey_summary") -> DataFrame:
    """Stores the survey summary as a snapshot table sorted by player, and registers it as a view."""
    summary = survey.survey_summary(model_mod.from_store(store))
    store.publish({"survey_summary": summary.repartitionByRange("player_id")}, sort_within={"survey_summary": ["player_id"]})
    stored = store.read("survey_summary")
    stored.createOrReplaceTempView(view)
    return stored


def register_views(store: SnapshotStore) -> None:
    """Publishes the movement and hotspot views over the current snapshot."""
    current = model_mod.from_store(store)
    analytics.player_movement(current, view="player_movement")
    analytics.cell_visits(current, view="cell_visits")


def end_to_end_refresh(
    store: SnapshotStore,
    raw: DataFrame,
    instruments: DataFrame,
    questions: DataFrame,
    scores: DataFrame,
    main_instrument: str,
    load_ts: datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Load, register, enroll, merge and refresh, in order; returns (table_name, row_count)."""
    load_from_raw(store, raw, load_ts).collect()
    ingest_survey(store, instruments, questions, scores, main_instrument, load_ts).collect()
    refresh_survey_summary(store)
    register_views(store)
    return table_counts(store)


def merge_player_identities(
    store: SnapshotStore,
    raw: DataFrame,
    registry_rows: DataFrame,
    instruments: DataFrame,
    questions: DataFrame,
    scores: DataFrame,
    main_instrument: str,
    load_ts: datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Rebuilds the whole model with one user per person, whatever spellings of their tag the inputs hold.

    All eleven tables are published in one commit.  Returns one row per user:
    user_name, the number of staged spellings, sessions, samples and responses.
    """
    clean = cleaning.clean_feed(raw).drop(CHUNK)
    links = identities.link_identities(clean, registry_rows, scores).persist(StorageLevel.MEMORY_AND_DISK)
    staging = identities.with_main_spelling(clean, links, "player_name")
    keys = identities.with_main_spelling(cleaning.valid_rows(raw).select(*schemas.SESSION_KEY, "source_cell"), links, "player_name")
    keys = normalize.cell_keys(keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = survey.register_instruments(model_mod.from_feed(staging, load_ts, key_rows=keys), instruments, questions)
        model = survey.enroll_users(model, main_instrument, load_ts)
        model = survey.merge_scores(model, identities.with_main_spelling(scores, links, "user_name")).model
        spellings = links.where("telemetry_rows > 0").groupBy(F.col("player").alias("user_name")).agg(F.count(F.lit(1)).alias("spellings"))
        store.publish({**model.stored_tables(), "spellings": spellings}, sort_within={"samples": ["participant_id", "tic"]})
    finally:
        keys.unpersist()
        links.unpersist()
    stored = model_mod.from_store(store)
    samples = stored.samples.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n"))
    played = stored.session_keys().join(samples, "participant_id").groupBy(F.col("player_name").alias("user_name"))
    played = played.agg(F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("samples"))
    answered = survey.stored_scores(stored).groupBy("user_name").agg(F.count(F.lit(1)).alias("responses"))
    out = stored.users.select("user_name").join(store.read("spellings"), "user_name").join(played, "user_name").join(answered, "user_name", "left")
    return out.select("user_name", "spellings", "sessions", "samples", F.coalesce("responses", F.lit(0)).alias("responses"))


def withdraw_consent_erasure(store: SnapshotStore, registry_rows: DataFrame) -> DataFrame:
    """Erases telemetry and survey data of users whose winning registration withdraws consent.

    Their participants and samples go first, then games left without a
    participant, then the users with their players, sheets and scores.  The
    erased user names are published with the snapshot for audit.  Older
    snapshots that the store object wrote are deleted, since they hold the
    erased data; folders that earlier runs wrote are named in a warning.
    """
    spark = store.spark
    current = model_mod.from_store(store)
    reg = registry.latest_registration(registry_rows)
    withdrawn = reg.where(F.col("consent_given") == F.lit(False)).select("user_name")
    users = current.users.join(withdrawn, "user_name", "left_semi").select("user_id", "user_name")
    players = current.players.join(users.select("user_id"), "user_id", "left_semi").select("player_id")
    parts = current.participants.join(players, "player_id", "left_semi")
    step = deletes.plan_delete(current, "participants", parts.select("participant_id"))
    after_parts = deletes.apply_delete(current, step)
    orphan_games = (
        current.games.join(parts.select("game_id"), "game_id", "left_semi")
        .join(after_parts.participants.select("game_id"), "game_id", "left_anti")
        .select("game_id")
    )
    after_games = deletes.apply_delete(after_parts, deletes.plan_delete(after_parts, "games", orphan_games))
    user_plan = deletes.plan_delete(after_games, "users", users.select("user_id"))
    blocked = deletes.restrict_violations(after_games, user_plan)
    if blocked:
        raise deletes.DeleteRefused(f"erasure refused: {blocked}")
    final = deletes.apply_delete(after_games, user_plan)
    changed = {n: final.table(n) for n in ["users", "players", "games", "participants", "samples", "answers", "responses"]}
    published = store.tables()
    if "survey_summary" in published:
        changed["survey_summary"] = store.read("survey_summary").join(players, "player_id", "left_anti")
    if "rejected_scores" in published:
        changed["rejected_scores"] = store.read("rejected_scores").join(withdrawn, "user_name", "left_anti")
    erased = users.select("user_name", F.current_timestamp().cast("timestamp_ntz").alias("erased_at"))
    if "erased_users" in published:
        erased = erased.join(store.read("erased_users"), "user_name", "left_anti")
    # The audit table only grows, so a second run keeps the names of the first.
    store.publish(changed, appends={"erased_users": erased})
    left = store.remove_superseded()
    if left:
        warnings.warn(f"folders of earlier runs still hold erased users; delete them: {', '.join(left)}", stacklevel=2)
    return table_counts(store)


def delete_rows(store: SnapshotStore, table: str, keys: DataFrame) -> DataFrame:
    """Deletes rows and their cascade children as one snapshot, or changes nothing when refused."""
    current = model_mod.from_store(store)
    plan = deletes.plan_delete(current, table, keys)
    if not deletes.restrict_violations(current, plan):
        final = deletes.apply_delete(current, plan)
        store.publish({n: final.table(n) for n in plan.doomed})
    return table_counts(store)


def write_cell_layout(samples: DataFrame, out_dir: str, size: int = 250) -> DataFrame:
    """Rewrites samples with stored cell columns, range-partitioned and sorted by cell, plus a copy
    clustered by (participant, tic); a non-finite position fails the job.  Returns the cell layout.

    Players crowd in a few cells, so the ranges go on by participant and tic
    within a cell, and a crowded cell spreads over several tasks and files."""
    with_cell, within = with_cells(samples, size), ["cell_x", "cell_y", "participant_id", "tic"]
    (
        with_cell.repartitionByRange(*within)
        .sortWithinPartitions(*within)
        .write.mode("errorifexists")
        .parquet(f"{out_dir}/by_cell")
    )
    (
        with_cell.repartitionByRange("participant_id", "tic")
        .sortWithinPartitions("participant_id", "tic")
        .write.mode("errorifexists")
        .parquet(f"{out_dir}/by_participant")
    )
    columns = [c for c in samples.columns if c != "registered_at"] + ["cell_x", "cell_y"]
    return samples.sparkSession.read.parquet(f"{out_dir}/by_cell").select(*columns)


#: Dimension tables and their ids.
DIMENSIONS = {
    "users": "user_id",
    "players": "player_id",
    "maps": "map_id",
    "sectors": "sector_id",
    "games": "game_id",
    "participants": "participant_id",
}


def merge_batch(store: SnapshotStore, batch_feed: DataFrame, batch_id: str, load_ts: datetime = DEFAULT_LOAD_TS) -> bool:
    """Merges one batch of clean rows into the model without a rebuild; returns False if already merged."""
    store.refresh()
    if batch_id in store.batches():
        return False
    append_rows(store, batch_feed, [batch_id], load_ts)
    return True


def append_rows(store: SnapshotStore, feed: DataFrame, batch_ids: list[str], load_ts: datetime = DEFAULT_LOAD_TS) -> None:
    """Adds the clean rows of batches that the model does not hold yet.

    Appends their samples and the dimension rows whose ids the model does not
    hold yet, in one commit; ids are stable, so stored rows never change and
    no sample is without its parents.  The batch ids are committed with them,
    so a rerun can tell that they are merged.
    """
    st = normalize.staging(feed)
    keys = normalize.cell_keys(st).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        users = normalize.derive_users(keys, load_ts)
        derived = {
            "users": users,
            "players": normalize.derive_players(users),
            "maps": normalize.derive_maps(keys),
            "sectors": normalize.derive_sectors(keys),
            "games": normalize.derive_games(keys, load_ts),
            "participants": normalize.derive_participants(keys, load_ts),
        }
        appends, published = {}, store.tables()
        for name, key in DIMENSIONS.items():
            rows = normalize.stored(name, derived[name])
            if name in published:
                rows = rows.join(store.read(name).select(key), key, "left_anti").select(*rows.columns)
            appends[name] = rows
        appends["samples"] = normalize.stored("samples", normalize.derive_samples(st, load_ts))
        store.publish({}, appends=appends, batches=batch_ids)
    finally:
        keys.unpersist()


def load_matches(store: SnapshotStore, match_telemetry: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Adds shared matches to the stored model, in one commit; what is stored already is not added again.

    Returns one row per participation in these matches, as stored: match_id,
    episode, map_code, player_name, samples, first_tic and last_tic.
    """
    store.refresh()
    rows = matches.valid_rows(match_telemetry).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        appends, published = matches.derive_tables(rows, load_ts), store.tables()
        for name in set(appends) & set(published):
            # Samples have no id: those of one participation differ in what the match server measured.
            keys = [DIMENSIONS[name]] if name in DIMENSIONS else ["participant_id", "tic", "pos_x", "pos_y", "health"]
            known = store.read(name).select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            appends[name] = appends[name].join(known, same, "left_anti")
        store.publish({}, appends=appends)
        plays = rows.select(*matches.PLAY_KEY).distinct().withColumn("participant_id", matches.participant_id())
        stored = store.read("samples").join(plays, "participant_id").groupBy(*matches.PLAY_KEY)
        # The result is checkpointed, since it no longer needs the rows then.
        shared_dir(store.spark)
        return stored.agg(F.count(F.lit(1)).alias("samples"), F.min("tic").alias("first_tic"), F.max("tic").alias("last_tic")).checkpoint()
    finally:
        rows.unpersist()


#: Begins the batch ids that say up to which arrival time the model holds the feed.
RECEIVED = "received="


def _received(until: datetime) -> str:
    return RECEIVED + until.isoformat()


def received_until(store: SnapshotStore) -> datetime | None:
    """Latest arrival time that the newest load or merge of the feed covered; None before the first."""
    known = [b.removeprefix(RECEIVED) for b in store.batches() if b.startswith(RECEIVED)]
    return datetime.fromisoformat(known[-1]) if known else None


def incremental_load(store: SnapshotStore, raw: DataFrame, load_ts: datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Merges the rows that arrived after those the model holds; returns the count row.

    Each load, full or incremental, records the latest arrival it covered, so a
    merge finds new days and the rest of a day that was merged in part, and a
    rerun finds nothing.  Everything that waits is merged in one pass and one
    commit.  An exact repeat carries the arrival time of its original, so both
    are always in the same merge.
    """
    store.refresh()
    valid, known = cleaning.valid_rows(raw), received_until(store)
    if known:
        valid = valid.where(F.col("received_at") > F.lit(known).cast("timestamp_ntz"))
    latest = valid.agg(F.max("received_at")).first()[0]
    if latest or not store.tables():
        append_rows(store, cleaning.clean_feed(valid), [_received(latest)] if latest else [], load_ts)
    return count_row(store.spark, {n: store.read(n) for n in COUNT_COLUMNS})
