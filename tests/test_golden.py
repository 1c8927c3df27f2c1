"""The golden session set: every analysis against values worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests import fixtures
from tictrail.operators import cells, survey
from tictrail.plans import analytics, flows
from tictrail.plans import model as model_mod


@pytest.fixture(scope="module")
def golden(spark):
    base = model_mod.from_raw(fixtures.telemetry(spark, fixtures.GOLDEN))
    reg = survey.register_instruments(base, fixtures.instruments(spark), fixtures.questions(spark))
    enrolled = survey.enroll_users(reg, fixtures.INSTRUMENT, datetime(2024, 2, 1))
    return survey.merge_scores(enrolled, fixtures.scores(spark)).model


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_entity_counts(golden):
    got = [golden.table(n).count() for n in ["users", "players", "maps", "sectors", "games", "samples"]]
    assert got == [4, 4, 3, 7, 6, 13]


def test_session_duration_by_map(golden):
    assert rows(analytics.session_duration_by_map(golden)) == [
        ("E1M2", "Nuclear Plant", 3, 7.3),
        ("E3M2", "Slough of Despair", 2, 1.0),
        ("E2M9", "E2M9", 1, 0.2),
    ]


def test_trajectory_extremes(golden):
    assert rows(analytics.trajectory_extremes(golden)) == [("bob", 50.0, 501.0), ("ana", 17.0, 50.0), ("dee", 0.5, 0.5)]


def test_above_average_responses(golden):
    got = rows(analytics.above_average_responses(golden))
    assert [r[0] for r in got] == ["bob"] * 9
    assert {r[1] for r in got} == {735}
    assert [r[3] for r in got] == list(range(1, 10))
    assert [r[5] for r in got] == fixtures.GOLDEN_SCORES["bob"]


def test_top_hotspot(golden):
    assert rows(analytics.top_hotspot(golden)) == [
        (1, "E1M2", "(0,0)", 4),
        (2, "E2M9", "(0,0)", 1),
        (3, "E3M2", "(0,-2)", 4),
    ]


def test_shortest_path_survey_score(golden):
    assert rows(analytics.shortest_path_survey_score(golden)) == [(1, "ana", 17.0, 3.44), (3, "ana", 50.0, 3.44)]


def test_player_distance_speed(golden):
    assert rows(analytics.player_distance_speed(golden)) == [
        ("bob", 551.0, 735, 0.7497),
        ("ana", 67.0, 105, 0.6381),
        ("dee", 0.5, 7, 0.0714),
    ]


def test_cell_visits(golden):
    got = sorted(rows(analytics.cell_visits(golden, view=None)))
    assert got == sorted(
        [
            (1, "E1M2", "(0,0)", 4),
            (1, "E1M2", "(-1,0)", 1),
            (1, "E1M2", "(-1,-1)", 1),
            (1, "E1M2", "(1,-1)", 1),
            (2, "E2M9", "(0,0)", 1),
            (2, "E2M9", "(1,0)", 1),
            (3, "E3M2", "(0,-2)", 4),
        ]
    )


def test_survey_summary_is_raw(golden):
    got = {(r["player_name"], r["subscale"]): (r["avg_score"], r["items"]) for r in survey.survey_summary(golden).collect()}
    assert got[("ana", "Autonomy")] == (3.67, 3)
    assert got[("ana", "Competence")] == (4.0, 3)
    assert got[("ana", "Relatedness")] == (2.67, 3)
    assert got[("bob", "Autonomy")] == (1.67, 3)
    assert got[("bob", "Competence")] == (3.33, 3)
    assert got[("bob", "Relatedness")] == (5.0, 3)
    assert all(got[("cy", s)] == (3.0, 3) for s in ["Autonomy", "Competence", "Relatedness"])
    assert not any(k[0] == "dee" for k in got)


def test_cell_probe(golden):
    assert rows(analytics.cell_probe(golden, "E3M2", 0, -2)) == [(4, 70.0)]
    assert rows(analytics.cell_probe(golden, "E3M2", 9, 9)) == [(0, None)]


def test_load_counts_and_rerun(spark, tmp_path):
    store = flows.SnapshotStore(spark, str(tmp_path / "model"))
    raw = fixtures.telemetry(spark, fixtures.GOLDEN)
    first = rows(flows.load_from_raw(store, raw))
    ids_first = sorted(r[0] for r in store.read("participants").collect())
    second = rows(flows.load_from_raw(store, raw))
    ids_second = sorted(r[0] for r in store.read("participants").collect())
    assert first == second == [(4, 4, 3, 7, 6, 13)]
    assert ids_first == ids_second


def test_grid_boundaries(spark):
    raw = fixtures.telemetry(spark, [("p", 1, "E1M1", 1, -1, 249.5, 1), ("p", 1, "E1M1", 2, 250, -250, 1)])
    got = [(r["cell_x"], r["cell_y"], r["cell"]) for r in cells.grid_cells(model_mod.from_raw(raw).session_samples()).orderBy("tic").collect()]
    assert got == [(-1, 0, "(-1,0)"), (1, -1, "(1,-1)")]
