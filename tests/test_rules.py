"""Unusual and bad inputs: repeated tics, one-sample sessions, rounding, rule violations."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tictrail import schemas
from tictrail.operators import cleaning, integrity, survey, trajectory
from tictrail.plans import analytics, flows
from tictrail.plans import model as model_mod


def model_of(spark, rows):
    return model_mod.from_raw(fixtures.telemetry(spark, rows))


def test_shared_tic_loads_and_has_no_speed(spark):
    m = model_of(spark, [("p", 1, "E1M1", 5, 0, 0, 1), ("p", 1, "E1M1", 5, 3, 4, 1)])
    assert m.samples.count() == 2
    assert [tuple(r) for r in analytics.player_distance_speed(m).collect()] == [("p", 5.0, 0, None)]


def test_same_spot_has_zero_path_and_one_sample_has_none(spark):
    m = model_of(spark, [("p", 1, "E1M1", 1, 7, 7, 1), ("p", 1, "E1M1", 2, 7, 7, 1), ("q", 1, "E1M1", 1, 0, 0, 1)])
    paths = {r["player_name"]: r["distance"] for r in trajectory.path_length(m.session_samples()).collect()}
    assert paths == {"p": 0.0}
    assert [r[0] for r in analytics.trajectory_extremes(m).collect()] == ["p"]


def test_mean_of_equal_totals_selects_nobody(spark):
    m = model_of(spark, [("a", 1, "E1M1", 1, 0, 0, 1), ("a", 1, "E1M1", 11, 0, 0, 1), ("b", 1, "E1M1", 1, 0, 0, 1), ("b", 1, "E1M1", 11, 0, 0, 1)])
    reg = survey.register_instruments(m, fixtures.instruments(spark), fixtures.questions(spark))
    merged = survey.merge_scores(reg, fixtures.scores(spark, {"a": [1] * 9, "b": [2] * 9})).model
    assert analytics.above_average_responses(merged).count() == 0


def test_tic_totals_against_mean(spark):
    rows = [("z", 1, "E1M1", 1, 0, 0, 1), ("s", 1, "E1M1", 1, 0, 0, 1), ("s", 1, "E1M1", 61, 0, 0, 1),
            ("t", 1, "E1M1", 1, 0, 0, 1), ("t", 1, "E1M1", 91, 0, 0, 1)]
    m = model_of(spark, rows)
    reg = survey.register_instruments(m, fixtures.instruments(spark), fixtures.questions(spark))
    merged = survey.merge_scores(reg, fixtures.scores(spark, {"s": [1] * 9, "t": [2] * 9})).model
    got = {r["player_name"] for r in analytics.above_average_responses(merged).collect()}
    assert got == {"s", "t"}


def test_duration_mean_rounds_half_up(spark):
    # Four games on one map whose spans total 7 tics: 0.05 s rounds to 0.1.
    rows = [("a", 1, "E1M1", 1, 0, 0, 1), ("a", 1, "E1M1", 8, 0, 0, 1), ("b", 1, "E1M1", 1, 0, 0, 1),
            ("c", 1, "E1M1", 1, 0, 0, 1), ("d", 1, "E1M1", 1, 0, 0, 1)]
    got = analytics.session_duration_by_map(model_of(spark, rows)).collect()
    assert [(r["sessions"], r["avg_seconds"]) for r in got] == [(4, 0.1)]


def test_score_mean_rounds_half_away(spark):
    m = model_of(spark, [("a", 1, "E1M1", 1, 0, 0, 1)])
    reg = survey.register_instruments(m, fixtures.instruments(spark), fixtures.questions(spark))
    scores = {"a": [1, 1, 2, 2, 3, 3, 2, 3, 9]}  # totals 26 over 9 items, and a score of 9 outside the scale
    merged = survey.merge_scores(reg, fixtures.scores(spark, scores)).model
    rows = {r["subscale"]: r["avg_score"] for r in survey.survey_summary(merged).collect()}
    assert rows["Relatedness"] == 4.67
    # Eight scores totalling 17: 2.125 rounds to 2.13.
    m8 = survey.merge_scores(reg, fixtures.scores(spark, {"a": [2, 2, 2, 2, 2, 2, 2, 3]})).model
    total = survey.player_responses(m8).groupBy("player_name").agg(F.sum("score").alias("s"), F.count("score").alias("n"))
    from tictrail.functions.numeric import rounded_mean

    assert total.select(rounded_mean("s", "n", 2)).first()[0] == 2.13
    assert spark.range(1).select(rounded_mean(F.lit(-17), F.lit(8), 2)).first()[0] == -2.13


def test_stored_scores_win_and_merge_is_idempotent(spark):
    m = model_of(spark, [("a", 1, "E1M1", 1, 0, 0, 1)])
    reg = survey.enroll_users(
        survey.register_instruments(m, fixtures.instruments(spark), fixtures.questions(spark)), fixtures.INSTRUMENT, datetime(2024, 2, 1)
    )
    first = survey.merge_scores(reg, fixtures.scores(spark, {"a": [1] * 9})).model
    again = survey.merge_scores(first, fixtures.scores(spark, {"a": [5] * 9})).model
    assert sorted(r["score"] for r in survey.stored_scores(again).collect()) == [1] * 9
    assert again.answers.count() == 1 and again.responses.count() == 9


def test_unknown_instrument_fails(spark):
    m = survey.register_instruments(model_of(spark, [("a", 1, "E1M1", 1, 0, 0, 1)]), fixtures.instruments(spark), fixtures.questions(spark))
    with pytest.raises(survey.UnknownInstrument):
        survey.enroll_users(m, "NoSuchScale", datetime(2024, 2, 1))


def test_register_twice_changes_nothing(spark):
    m = model_of(spark, [("a", 1, "E1M1", 1, 0, 0, 1)])
    once = survey.register_instruments(m, fixtures.instruments(spark), fixtures.questions(spark))
    twice = survey.register_instruments(once, fixtures.instruments(spark), fixtures.questions(spark))
    assert twice.instruments.count() == 1 and twice.questions.count() == 9


BAD = [
    ("tic_positive", ("p", 1, "E1M1", 0, 0, 0, 1)),
    ("episode_positive", ("p", 0, "E1M1", 1, 0, 0, 1)),
    ("health_range", ("p", 1, "E1M1", 1, 0, 0, 201)),
    ("player_name_null", (None, 1, "E1M1", 1, 0, 0, 1)),
    ("map_code_null", ("p", 1, None, 1, 0, 0, 1)),
    ("position_not_finite", ("p", 1, "E1M1", 1, float("nan"), 0, 1)),
    ("position_not_finite", ("p", 1, "E1M1", 1, float("inf"), 0, 1)),
]


@pytest.mark.parametrize("rule,row", BAD)
def test_each_bad_row_breaks_its_rule_and_is_quarantined(spark, rule, row):
    raw = fixtures.telemetry(spark, [row, ("ok", 1, "E1M1", 1, 0, 0, 0)])
    report = {r["rule"]: r["violations"] for r in cleaning.validate_staging(raw).collect()}
    assert len(report) == 15 and report[rule] == 1
    assert sum(report.values()) == 1
    assert cleaning.clean_telemetry(raw).count() == 1
    q = cleaning.quarantine(raw).collect()
    assert len(q) == 1 and rule in q[0]["broken_rules"]


def test_boundary_values_are_valid(spark):
    raw = spark.createDataFrame(
        [("p", 1, "E1M1", "(0,0)", 1, 0.0, 0.0, 0.0, 0.0, None, None, None, None, 0, 200, 999, fixtures.ARRIVAL),
         ("p", 1, "E1M1", "(0,0)", 2, 0.0, 0.0, 0.0, 359.9, None, None, None, None, 200, 0, 0, fixtures.ARRIVAL)],
        schemas.TELEMETRY_RAW,
    )
    assert all(r["violations"] == 0 for r in cleaning.validate_staging(raw).collect())


def test_angle_360_armor_minus_one_ammo_1000_fail(spark):
    raw = spark.createDataFrame(
        [("p", 1, "E1M1", "(0,0)", 1, 0.0, 0.0, 0.0, 360.0, None, None, None, None, 10, -1, 1000, fixtures.ARRIVAL)],
        schemas.TELEMETRY_RAW,
    )
    report = {r["rule"]: r["violations"] for r in cleaning.validate_staging(raw).collect()}
    assert report["angle_range"] == 1 and report["armor_range"] == 1 and report["ammo_range"] == 1


def test_exact_repeats_removed_and_text_kept(spark):
    rows = [("p", 1, "E3M2", 1, 0, 0, 1), ("p", 1, "E3M2", 1, 0, 0, 1), ("p", 1, "E3M2 ", 1, 0, 0, 1), ("P", 1, "e3m2", 1, 0, 0, 1)]
    clean = cleaning.clean_telemetry(fixtures.telemetry(spark, rows))
    assert clean.count() == 3
    again = cleaning.clean_telemetry(clean)
    assert again.count() == 3


def test_bad_staging_refuses_load_and_keeps_previous(spark, tmp_path):
    store = flows.SnapshotStore(spark, str(tmp_path / "m"))
    flows.load_from_raw(store, fixtures.telemetry(spark, fixtures.GOLDEN)).collect()
    before = store.current()
    bad = fixtures.telemetry(spark, [("p", 1, "E1M1", 0, 0, 0, 1)]).drop("received_at")
    with pytest.raises(flows.LoadRefused):
        flows.load_telemetry_model(store, bad)
    store.refresh()
    assert store.current() == before and store.read("samples").count() == 13


def test_empty_input_gives_zero_counts(spark, tmp_path):
    store = flows.SnapshotStore(spark, str(tmp_path / "e"))
    raw = spark.createDataFrame([], schemas.TELEMETRY_RAW)
    assert [tuple(r) for r in flows.load_from_raw(store, raw).collect()] == [(0, 0, 0, 0, 0, 0)]
    assert [tuple(r) for r in analytics.cell_probe(model_mod.from_raw(raw)).collect()] == [(0, None)]


def test_injected_faults_are_counted(spark):
    m = model_of(spark, fixtures.GOLDEN)
    users = m.users.unionByName(
        spark.createDataFrame([("u-x", "ana", "Female", None, datetime(2024, 2, 1), False)], schemas.USERS)
    )
    games = m.games.select("game_id", "map_id", "state", "started_at", "ended_at").unionByName(
        spark.createDataFrame([("g-x", "m-missing", "paused", datetime(2024, 2, 1), datetime(2024, 2, 1))], schemas.GAMES)
    )
    bad = m.with_tables(users=users, games=games)
    rules = {(r["table_name"], r["rule"]): r["violations"] for r in integrity.check_row_rules(bad).collect()}
    assert rules[("users", "consent_true")] == 1 and rules[("games", "end_after_start")] == 1
    doms = {(r["table_name"], r["column_name"]): r["violations"] for r in integrity.check_domains(bad).collect()}
    assert doms[("users", "gender")] == 1 and doms[("games", "state")] == 1
    uniq = {(r["table_name"], r["key_columns"]): r["violations"] for r in integrity.check_unique_keys(bad).collect()}
    assert uniq[("users", "user_name")] == 1 and uniq[("users", "user_id")] == 0
    fks = {r["child"]: r["violations"] for r in integrity.check_foreign_keys(bad).collect()}
    assert fks["games.map_id"] == 1 and sum(fks.values()) == 1
    nulls = integrity.check_not_null(bad).collect()
    assert len(nulls) == 40 and all(r["violations"] == 0 for r in nulls)


def test_game_with_two_participants_is_one_session(spark, tmp_path):
    store = flows.SnapshotStore(spark, str(tmp_path / "g"))
    rows = [("p1", 1, "E1M1", 1, 0, 0, 1), ("p1", 1, "E1M1", 36, 0, 0, 1), ("p2", 1, "E1M1", 71, 0, 0, 1), ("p2", 1, "E1M1", 141, 0, 0, 1)]
    flows.load_from_raw(store, fixtures.telemetry(spark, rows)).collect()
    stored = model_mod.from_store(store)
    first = stored.games.orderBy("game_id").first()["game_id"]
    shared = stored.with_tables(
        participants=stored.participants.withColumn("game_id", F.lit(first)),
        games=stored.games.where(F.col("game_id") == first),
    )
    got = [tuple(r) for r in analytics.session_duration_by_map(shared).collect()]
    assert got == [("E1M1", "E1M1", 1, 4.0)]
