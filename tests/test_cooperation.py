"""Players of one match acting together, on hand-made cases."""

from __future__ import annotations

from tictrail import schemas
from tictrail.operators import cooperation


def test_players_near_each_other_and_alone(spark):
    # Made up: two players 6 units apart in the first slot, in different cells in the second; a third plays alone.
    rows = [
        (1, "ana", 1, "E1M1", 10, 10.0, 0.0, 100),
        (1, "ana", 1, "E1M1", 10, 10.0, 0.0, 100),
        (1, "bob", 1, "E1M1", 20, 16.0, 0.0, 100),
        (1, "ana", 1, "E1M1", 180, 0.0, 0.0, 100),
        (1, "bob", 1, "E1M1", 190, 400.0, 0.0, 100),
        (2, "cy", 1, "E1M1", 10, 12.0, 0.0, 100),
        (2, None, 1, "E1M1", 10, 12.0, 0.0, 100),
        (2, "dee", 1, "E1M1", 10, float("nan"), 0.0, 100),
        (2, "dee", 1, "E1M1", 0, 12.0, 0.0, 100),
    ]
    matches = spark.createDataFrame(rows, schemas.MATCH_TELEMETRY)
    got = {r.match_id: (r.players, r.slots, r.shared_slots, r.mean_spread) for r in cooperation.team_cohesion(matches).collect()}
    assert got == {1: (2, 2, 2, (3.0 + 200.0) / 2), 2: (1, 1, 0, None)}
    assert [tuple(r) for r in cooperation.time_together(matches).collect()] == [(1, "E1M1", 5, 2, 0.4)]


def test_mean_distance_of_three_and_maps_of_other_episodes(spark):
    # Made up: three players in a row, and a fourth on the map of the same code in another episode.
    rows = [(1, n, e, "E1M1", 10, x, 0.0, 100) for n, e, x in (("a", 1, 0.0), ("b", 1, 0.0), ("c", 1, 30.0), ("d", 2, 0.0))]
    matches = spark.createDataFrame(rows, schemas.MATCH_TELEMETRY)
    got = {r.episode: (r.players, round(r.mean_spread, 6) if r.mean_spread else None) for r in cooperation.team_cohesion(matches).collect()}
    assert got == {1: (3, round(40 / 3, 6)), 2: (1, None)}
    assert {tuple(r) for r in cooperation.time_together(matches).collect()} == {(1, "E1M1", 3, 3, 1.0), (2, "E1M1", 1, 0, 0.0)}


def test_no_rows(spark):
    none = spark.createDataFrame([], schemas.MATCH_TELEMETRY)
    assert cooperation.team_cohesion(none).count() == cooperation.time_together(none).count() == 0
