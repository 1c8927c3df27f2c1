"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The input folder holds one Parquet table per input (telemetry_raw,
user_registry, survey_instruments, survey_questions, survey_scores).  Jobs
that write tables write them below the session's shared checkpoint folder,
in a new folder per run, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tictrail.operators import cells, cleaning, trajectory
from tictrail.plans import analytics
from tictrail.plans import model as model_mod
from tictrail.session import DEFAULT_LOAD_TS
from tictrail.sources.tables import read_input


def raw_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "telemetry_raw")


def game_model(spark: SparkSession, root: str) -> model_mod.Model:
    """The game model of the telemetry under `root`, derived lazily (nothing written)."""
    return model_mod.from_raw(raw_telemetry(spark, root), DEFAULT_LOAD_TS)


# Cleaning and normalization -------------------------------------------------


def validate_staging(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.validate_staging(raw_telemetry(spark, root))


def clean_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Writes clean rows, quarantine and counts to a new run folder; returns the clean rows written."""
    from tictrail.session import new_run_dir

    out = new_run_dir(spark, "clean_telemetry")
    cleaning.write_clean_telemetry(raw_telemetry(spark, root), out).collect()
    return spark.read.schema(raw_telemetry(spark, root).schema).parquet(f"{out}/clean")


def _written(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Writes a job's table to a new run folder and returns it read back."""
    from tictrail.session import new_run_dir

    out = new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def derive_users(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "derive_users", game_model(spark, root).users)


def derive_players(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "derive_players", game_model(spark, root).players)


def derive_maps(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "derive_maps", game_model(spark, root).maps)


def derive_sectors(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "derive_sectors", game_model(spark, root).sectors)


def derive_games(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "derive_games", game_model(spark, root).games)


def derive_participants(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "derive_participants", game_model(spark, root).participants)


def derive_samples(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "derive_samples", game_model(spark, root).samples)


def read_telemetry_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the clean rows as CSV files and replaces the stored staging by them; returns the staging."""
    from tictrail.operators import normalize
    from tictrail.plans import flows
    from tictrail.session import new_run_dir
    from tictrail.sources.tables import write_telemetry_csv

    export = new_run_dir(spark, "telemetry_csv")
    write_telemetry_csv(normalize.staging(cleaning.clean_telemetry(raw_telemetry(spark, root))), export)
    return flows.load_staging_csv(_store(spark, "read_telemetry_csv"), export)


# Trajectory and grid building blocks ----------------------------------------


def trajectory_steps(spark: SparkSession, root: str) -> DataFrame:
    return trajectory.trajectory_steps(game_model(spark, root).session_samples())


def path_length(spark: SparkSession, root: str) -> DataFrame:
    return trajectory.path_length(game_model(spark, root).session_samples())


def tic_span(spark: SparkSession, root: str) -> DataFrame:
    return trajectory.tic_span(game_model(spark, root).session_samples())


def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return cells.grid_cells(game_model(spark, root).session_samples())


def session_replays(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import replays

    return replays.session_replays(_ss(spark, root))


def resample_trajectories(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import replays

    return _written(spark, "resample_trajectories", replays.resample_trajectories(_ss(spark, root)))


# The core analyses and views --------------------------------------------------


def session_duration_by_map(spark: SparkSession, root: str) -> DataFrame:
    return analytics.session_duration_by_map(game_model(spark, root))


def trajectory_extremes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trajectory_extremes(game_model(spark, root))


def top_hotspot(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_hotspot(game_model(spark, root))


def player_distance_speed(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_distance_speed(game_model(spark, root))


def player_movement(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_movement(game_model(spark, root))


def cell_visits(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cell_visits(game_model(spark, root))


def cell_probe(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cell_probe(game_model(spark, root), "E3M2", 0, -2)


# Survey ------------------------------------------------------------------------

MAIN_INSTRUMENT = "PlayNeeds-9"


def registered_model(spark: SparkSession, root: str) -> model_mod.Model:
    """The game model with every questionnaire of the catalog registered."""
    from tictrail.operators import survey

    return survey.register_instruments(
        game_model(spark, root), read_input(spark, root, "survey_instruments"), read_input(spark, root, "survey_questions")
    )


def enrolled_model(spark: SparkSession, root: str) -> model_mod.Model:
    from tictrail.operators import survey

    return survey.enroll_users(registered_model(spark, root), MAIN_INSTRUMENT, DEFAULT_LOAD_TS)


def survey_model(spark: SparkSession, root: str) -> model_mod.Model:
    """Game model, catalog registered, users enrolled in the main instrument, scores merged."""
    from tictrail.operators import survey

    return survey.merge_scores(enrolled_model(spark, root), read_input(spark, root, "survey_scores")).model


def register_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Stores the questionnaires and their questions; returns the stored catalog."""
    from tictrail.operators import survey
    from tictrail.plans import flows

    store = _store(spark, "register_instrument")
    flows.register_instruments(store, read_input(spark, root, "survey_instruments"), read_input(spark, root, "survey_questions"))
    return survey.catalog(model_mod.from_store(store))


def _registered_store(spark: SparkSession, root: str, job: str):
    """A stored game model with every questionnaire of the catalog registered."""
    from tictrail.plans import flows

    store = _store(spark, job)
    flows.load_from_raw(store, raw_telemetry(spark, root), DEFAULT_LOAD_TS).collect()
    flows.register_instruments(store, read_input(spark, root, "survey_instruments"), read_input(spark, root, "survey_questions"))
    return store


def enroll_users(spark: SparkSession, root: str) -> DataFrame:
    """Stores the sheets of the main instrument for all users; returns the stored sheets."""
    from tictrail.operators import survey
    from tictrail.plans import flows

    store = _registered_store(spark, root, "enroll_users")
    flows.enroll_users(store, MAIN_INSTRUMENT, DEFAULT_LOAD_TS)
    return survey.sheets(model_mod.from_store(store))


def merge_survey_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stores the submitted scores with missing sheets and the rejected rows; returns the stored scores."""
    from tictrail.operators import survey
    from tictrail.plans import flows

    store = _registered_store(spark, root, "merge_survey_scores")
    flows.enroll_users(store, MAIN_INSTRUMENT, DEFAULT_LOAD_TS)
    flows.merge_scores(store, read_input(spark, root, "survey_scores"))
    return survey.stored_scores(model_mod.from_store(store))


def survey_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Loads the game model, then stores catalog, sheets, scores and rejected rows; returns counts per instrument."""
    from tictrail.plans import flows

    store = _store(spark, "survey_ingest")
    flows.load_from_raw(store, raw_telemetry(spark, root), DEFAULT_LOAD_TS).collect()
    catalog = [read_input(spark, root, n) for n in ("survey_instruments", "survey_questions")]
    return flows.ingest_survey(store, *catalog, read_input(spark, root, "survey_scores"), MAIN_INSTRUMENT, DEFAULT_LOAD_TS)


def survey_summary(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import survey

    return survey.survey_summary(survey_model(spark, root))


def above_average_responses(spark: SparkSession, root: str) -> DataFrame:
    return analytics.above_average_responses(survey_model(spark, root))


def shortest_path_survey_score(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shortest_path_survey_score(survey_model(spark, root))


# Flows that write ------------------------------------------------------------


def _store(spark: SparkSession, job: str):
    from tictrail.session import new_run_dir
    from tictrail.sources.snapshots import SnapshotStore

    return SnapshotStore(spark, new_run_dir(spark, job))


def _refreshed_store(spark: SparkSession, root: str, job: str):
    from tictrail.plans import flows

    store = _store(spark, job)
    flows.end_to_end_refresh(
        store,
        raw_telemetry(spark, root),
        read_input(spark, root, "survey_instruments"),
        read_input(spark, root, "survey_questions"),
        read_input(spark, root, "survey_scores"),
        MAIN_INSTRUMENT,
        DEFAULT_LOAD_TS,
    ).collect()
    return store


def load_telemetry_model(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import flows

    return flows.load_from_raw(_store(spark, "load_telemetry_model"), raw_telemetry(spark, root), DEFAULT_LOAD_TS)


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import flows

    return flows.table_counts(_refreshed_store(spark, root, "end_to_end_refresh"))


def refresh_survey_summary(spark: SparkSession, root: str) -> DataFrame:
    return _refreshed_store(spark, root, "refresh_survey_summary").read("survey_summary")


def withdraw_consent_erasure(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import flows

    store = _refreshed_store(spark, root, "withdraw_consent_erasure")
    return flows.withdraw_consent_erasure(store, read_input(spark, root, "user_registry"))


def delete_with_rules(spark: SparkSession, root: str) -> DataFrame:
    """Deletes the games logged under map codes outside the known list, with their participants and samples."""
    from tictrail.operators.normalize import MAP_NAMES
    from tictrail.plans import flows

    store = _refreshed_store(spark, root, "delete_with_rules")
    stray_maps = store.read("maps").where(~F.col("map_code").isin(list(MAP_NAMES))).select("map_id")
    games = store.read("games").join(stray_maps, "map_id", "left_semi").select("game_id")
    return flows.delete_rows(store, "games", games)


def cell_index_layout(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import flows
    from tictrail.session import new_run_dir

    samples = game_model(spark, root).samples
    return flows.write_cell_layout(samples, new_run_dir(spark, "cell_index_layout"))


# Integrity ---------------------------------------------------------------------


def _stored_model(spark: SparkSession, root: str, job: str) -> model_mod.Model:
    """The eleven tables as a full refresh stored them."""
    return model_mod.from_store(_refreshed_store(spark, root, job))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import integrity

    return integrity.check_not_null(_stored_model(spark, root, "check_not_null"))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import integrity

    return integrity.check_row_rules(_stored_model(spark, root, "check_row_rules"))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import integrity

    return integrity.check_domains(_stored_model(spark, root, "check_domains"))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import integrity

    return integrity.check_unique_keys(_stored_model(spark, root, "check_unique_keys"))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import integrity

    return integrity.check_foreign_keys(_stored_model(spark, root, "check_foreign_keys"))


def validate_model(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import integrity

    return integrity.validate_model(_stored_model(spark, root, "validate_model"))


# Registry and consent ----------------------------------------------------------


def enrich_users_from_registry(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the stored users by their registered profiles; returns them with their account ids."""
    from tictrail.operators import registry
    from tictrail.plans import flows

    store, accounts = _store(spark, "enrich_users_from_registry"), read_input(spark, root, "user_registry")
    flows.load_from_raw(store, raw_telemetry(spark, root), DEFAULT_LOAD_TS).collect()
    flows.enrich_users(store, accounts)
    with_account = store.read("users").join(registry.latest_registration(accounts).select("user_name", "account_id"), "user_name", "left")
    return with_account.select("user_name", "account_id", "gender", "experience", "created_at", "consent_given")


def link_player_identities(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import identities

    clean = cleaning.clean_telemetry(raw_telemetry(spark, root))
    return identities.link_identities(clean, read_input(spark, root, "user_registry"), read_input(spark, root, "survey_scores"))


def merge_player_identities(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import flows

    inputs = [read_input(spark, root, n) for n in ("user_registry", "survey_instruments", "survey_questions", "survey_scores")]
    store = _store(spark, "merge_player_identities")
    return flows.merge_player_identities(store, raw_telemetry(spark, root), *inputs, MAIN_INSTRUMENT, DEFAULT_LOAD_TS)


def publish_research_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the consenting users' data; the key table outlives the run, so pseudonyms stay the same."""
    from tictrail.plans import flows, research
    from tictrail.session import shared_dir
    from tictrail.sources.snapshots import SnapshotStore

    store = _refreshed_store(spark, root, "research_model")
    flows.enrich_users(store, read_input(spark, root, "user_registry"))
    keys = SnapshotStore(spark, f"{shared_dir(spark)}/tictrail/research_keys")
    return research.publish_research_dataset(model_mod.from_store(store), _store(spark, "research_dataset"), keys)


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """New users from the registry and from the telemetry, each completed with the model's defaults."""
    from tictrail.operators import defaults

    columns = ["user_name", "gender", "experience", "created_at", "consent_given"]
    tags = raw_telemetry(spark, root).select(F.col("player_name").alias("user_name")).where("user_name is not null").distinct()
    sources = {"registry": read_input(spark, root, "user_registry").select(*columns), "telemetry": tags}
    registry, telemetry = (
        defaults.apply_defaults("users", rows, DEFAULT_LOAD_TS).select(F.lit(name).alias("source"), *columns)
        for name, rows in sources.items()
    )
    return registry.unionByName(telemetry)


def validate_user_registry(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import registry

    return registry.validate_user_registry(read_input(spark, root, "user_registry"))


def validate_survey_scores(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import registry

    return registry.validate_survey_scores(registered_model(spark, root), read_input(spark, root, "survey_scores"))


def consent_audit(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import registry

    return registry.consent_audit(game_model(spark, root), read_input(spark, root, "user_registry"))


# Cell analyses -------------------------------------------------------------------


def _ss(spark: SparkSession, root: str) -> DataFrame:
    return game_model(spark, root).session_samples()


def health_by_cell(spark: SparkSession, root: str) -> DataFrame:
    return cells.health_by_cell(_ss(spark, root))


def distinct_players_per_cell(spark: SparkSession, root: str) -> DataFrame:
    return cells.distinct_players_per_cell(_ss(spark, root))


def cell_entries(spark: SparkSession, root: str) -> DataFrame:
    return cells.cell_entries(_ss(spark, root))


def cell_transitions(spark: SparkSession, root: str) -> DataFrame:
    return cells.cell_transitions(_ss(spark, root))


def next_cell_model(spark: SparkSession, root: str) -> DataFrame:
    return cells.next_cell_model(_ss(spark, root))


def death_cells(spark: SparkSession, root: str) -> DataFrame:
    return cells.death_cells(_ss(spark, root))


def multi_resolution_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return cells.multi_resolution_heatmap(_ss(spark, root))


def map_coverage_by_player(spark: SparkSession, root: str) -> DataFrame:
    return cells.map_coverage_by_player(_ss(spark, root))


def source_cell_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return cells.source_cell_mismatch(_ss(spark, root))


# Quality reports -------------------------------------------------------------------


# Session, player and map reports -------------------------------------------------


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return _written(spark, "session_summary", reports.session_summary(game_model(spark, root)))


def map_summary(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.map_summary(game_model(spark, root))


def episode_path_ranking(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.episode_path_ranking(game_model(spark, root))


def speed_by_map(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.speed_by_map(game_model(spark, root))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.daily_activity(game_model(spark, root))


def player_scorecard(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.player_scorecard(survey_model(spark, root), read_input(spark, root, "user_registry"))


def behavior_survey_correlation(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.behavior_survey_correlation(player_scorecard(spark, root))


def players_without_survey(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.players_without_survey(survey_model(spark, root))


def survey_by_experience(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.survey_by_experience(survey_model(spark, root), read_input(spark, root, "user_registry"))


def survey_by_speed_quartile(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.survey_by_speed_quartile(survey_model(spark, root))


def survey_item_stats(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.survey_item_stats(survey_model(spark, root))


def survey_completeness(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.survey_completeness(survey_model(spark, root))


def subscale_reliability(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import reports

    return reports.subscale_reliability(survey_model(spark, root))


# Sketches and sampling -------------------------------------------------------------


def approx_distinct_cells_per_map(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import sketches

    return sketches.approx_distinct_cells_per_map(_ss(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import sketches

    return sketches.approx_session_duration_quantiles(_ss(spark, root))


def approx_heavy_hitter_cells(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import sketches

    return sketches.approx_heavy_hitter_cells(_ss(spark, root))


def sample_sessions(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import sketches

    return sketches.sample_sessions(_ss(spark, root), 0.1, 42)


def incremental_telemetry_load(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.plans import flows

    return flows.incremental_load(_store(spark, "incremental_telemetry_load"), raw_telemetry(spark, root), DEFAULT_LOAD_TS)


# Streaming ---------------------------------------------------------------------------


def _telemetry_stream(spark: SparkSession, root: str):
    from tictrail.streaming.sources import table_stream

    return table_stream(spark, root, "telemetry_raw", glob="telemetry_raw*.parquet")


def _stream_dirs(spark: SparkSession, job: str):
    from tictrail.session import new_run_dir
    from tictrail.sources.snapshots import SnapshotStore

    run = new_run_dir(spark, job)
    return SnapshotStore(spark, f"{run}/store"), f"{run}/checkpoints", run


def stream_survey_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges the submissions into the stored sheets as they arrive; returns the stored scores."""
    from tictrail.operators import survey
    from tictrail.plans import flows
    from tictrail.streaming import ingest
    from tictrail.streaming.sources import run_until_caught_up, table_stream

    store = _registered_store(spark, root, "stream_survey_upsert")
    flows.enroll_users(store, MAIN_INSTRUMENT, DEFAULT_LOAD_TS)
    scores = table_stream(spark, root, "survey_scores", glob="survey_scores*.parquet")
    run_until_caught_up(*ingest.start_survey_upsert(scores, model_mod.from_store(store), store, f"{store.root}/checkpoints"))
    return survey.stored_scores(model_mod.from_store(store))


# Graphs over cells -------------------------------------------------------------------


def cell_regions(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import graph

    return graph.cell_regions(_ss(spark, root))


def cell_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import graph

    return graph.cell_flow_rank(_ss(spark, root))


# Learning and anomalies ----------------------------------------------------------------


def position_hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import graph

    return graph.position_hotspot_clusters(_ss(spark, root))


# Cooperation ---------------------------------------------------------------------------


def team_cohesion(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import cooperation

    return cooperation.team_cohesion(read_input(spark, root, "match_telemetry"))


def time_together(spark: SparkSession, root: str) -> DataFrame:
    from tictrail.operators import cooperation

    return cooperation.time_together(read_input(spark, root, "match_telemetry"))


def load_match_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Adds the shared matches to the stored model of the solo sessions; returns their participations."""
    from tictrail.plans import flows

    store = _store(spark, "load_match_telemetry")
    flows.load_from_raw(store, raw_telemetry(spark, root), DEFAULT_LOAD_TS).collect()
    return flows.load_matches(store, read_input(spark, root, "match_telemetry"), DEFAULT_LOAD_TS)


def company_and_relatedness(spark: SparkSession, root: str) -> DataFrame:
    """How much each player of the matches plays in company, and how related to others they feel."""
    from tictrail.operators import matches
    from tictrail.plans import reports

    played = matches.company(matches.valid_rows(read_input(spark, root, "match_telemetry")))
    return played.join(reports.subscale_means(survey_model(spark, root), ["Relatedness"]), "player_name", "left")
