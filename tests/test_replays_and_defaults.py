"""Replays of a session and defaults of new rows, on hand-made cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests import fixtures
from tictrail.operators.defaults import apply_defaults
from tictrail.operators.replays import latest_around, resample_trajectories, session_replays


def test_clock_restart_begins_a_replay_and_late_rows_do_not(spark):
    start = datetime(2024, 3, 1, 12, 0, 0)

    def rows(begin, tics, late=0):
        out = None
        for tic in tics:
            row = fixtures.telemetry(spark, [("ana", 1, "E1M2", tic, tic, 0, 100)], begin + timedelta(seconds=tic / 35 + late))
            out = row if out is None else out.unionByName(row)
        return out

    # Tic 70 of the first replay arrives 100 s late; the second replay begins an hour later.
    feed = rows(start, [35, 105]).unionByName(rows(start, [70], late=100)).unionByName(rows(start + timedelta(hours=1), [35, 140]))
    got = [(r.replay, r.samples, r.first_tic, r.last_tic, r.seconds, r.distance) for r in session_replays(feed).orderBy("replay").collect()]
    assert got == [(1, 3, 35, 105, 2.0, 70.0), (2, 2, 35, 140, 3.0, 105.0)]


def test_defaults_fill_omitted_columns_only(spark):
    now = datetime(2024, 5, 1)
    given = spark.createDataFrame([("g", None)], "game_id string, state string")
    row = apply_defaults("games", given, now).first()
    assert (row.game_id, row.state, row.started_at, row.ended_at) == ("g", None, now, None)
    assert apply_defaults("games", given.select("game_id"), now).first().state == "active"
    assert apply_defaults("samples", spark.range(1).selectExpr("'p' AS participant_id"), now).first().pos_z == 0.0


def test_latest_range_around_a_point(spark):
    r = random.Random(8)
    ranges = [(r.choice("ab"), at, low := r.randrange(1, 200), low + r.randrange(0, 90)) for at in range(0, 120, 2)]
    ranges += [("a", 1000, 1, 2**31 - 1), ("b", 1001, 2**31 - 3, 2**31 - 1)]
    points = [(r.choice("ab"), at, r.randrange(1, 250)) for at in range(1, 121, 2)] + [("b", 2000, 2**31 - 2), ("a", 2001, 70_000), ("a", 2002, 1)]
    got = latest_around(
        spark.createDataFrame(ranges, "k string, at int, low int, high int"), spark.createDataFrame(points, "k string, at int, tic int"), ["k"]
    )
    want = {(k, at, max((a for q, a, low, high in ranges if q == k and a < at and low < tic < high), default=None)) for k, at, tic in points}
    assert {tuple(x) for x in got.collect()} == {w for w in want if w[2] is not None}


def test_positions_at_whole_seconds(spark):
    start = datetime(2024, 3, 1)
    rows = [(30, 0, 0), (40, 10, 20), (40, 10, 40), (105, 140, 30), (110, 0, 0)]
    feed = None
    for tic, x, y in rows:
        row = fixtures.telemetry(spark, [("ana", 1, "E1M2", tic, x, y, 100)], start + timedelta(seconds=tic / 35))
        feed = row if feed is None else feed.unionByName(row)
    got = [(x.replay, x.second, x.pos_x, x.pos_y) for x in resample_trajectories(feed).orderBy("second").collect()]
    assert got == [(1, 1, 5.0, 15.0), (1, 2, 70.0, 30.0), (1, 3, 140.0, 30.0)]
