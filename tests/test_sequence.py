"""Chunked ordered operators against a brute-force pass over sorted rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tests import fixtures
from tictrail.operators.sequence import chunked, positions, with_previous
from tictrail.plans import model as model_mod
from tictrail.operators import cleaning, trajectory


def _rows(seed=7, sessions=6):
    rnd = random.Random(seed)
    rows = []
    for s in range(sessions):
        tic = rnd.randint(1, 5)
        for _ in range(rnd.randint(1, 40)):
            tic += rnd.choice([0, 1, 1, 2, 9, 30])
            rows.append((f"p{s % 3}", 1 + s % 2, "E1M1", tic, float(rnd.randint(-600, 600)), float(rnd.randint(-600, 600)), rnd.choice([None, 0, 50, 100])))
    return rows


def _brute_paths(rows):
    by = {}
    for r in rows:
        by.setdefault((r[0], r[1], r[2]), []).append(r)
    out = {}
    for k, rs in by.items():
        rs.sort(key=lambda r: (r[3], r[4], r[5]))
        if len(rs) > 1:
            out[k] = sum(math.sqrt((b[4] - a[4]) ** 2 + (b[5] - a[5]) ** 2) for a, b in zip(rs, rs[1:]))
    return out


def test_previous_row_across_small_chunks(spark):
    rows = _rows()
    ss = model_mod.from_raw(fixtures.telemetry(spark, rows)).session_samples().drop("_chunk")
    for chunk in [1, 3, 8, 1 << 16]:
        got = with_previous(ss, ["tic", "pos_x", "pos_y"], ["pos_x", "pos_y"], chunk_tics=chunk)
        dx = F.col("pos_x") - F.col("prev_pos_x")
        dy = F.col("pos_y") - F.col("prev_pos_y")
        paths = got.where("has_prev").groupBy("player_name", "episode", "map_code").agg(F.sum(F.sqrt(dx * dx + dy * dy)).alias("d"))
        result = {(r[0], r[1], r[2]): r[3] for r in paths.collect()}
        expected = _brute_paths(list({r for r in rows}))
        assert result.keys() == expected.keys()
        for k in expected:
            assert math.isclose(result[k], expected[k], rel_tol=1e-9), (chunk, k)


def test_path_ignores_input_order_and_translation(spark):
    rows = _rows(seed=3)
    a = trajectory.path_length(model_mod.from_raw(fixtures.telemetry(spark, rows)).session_samples())
    shuffled = list(rows)
    random.Random(1).shuffle(shuffled)
    moved = [(r[0], r[1], r[2], r[3], r[4] + 1000.0, r[5] - 500.0, r[6]) for r in shuffled]
    b = trajectory.path_length(model_mod.from_raw(fixtures.telemetry(spark, moved).repartition(5)).session_samples())
    da = {tuple(r[:3]): r[3] for r in a.collect()}
    db = {tuple(r[:3]): r[3] for r in b.collect()}
    assert da.keys() == db.keys()
    assert all(math.isclose(da[k], db[k], rel_tol=1e-9) for k in da)


def test_positions_are_a_permutation_within_groups(spark):
    df = spark.createDataFrame([(g, v, f"n{i}") for i, (g, v) in enumerate([(1, 5.0), (1, 2.0), (2, 9.0), (1, 2.0), (2, 1.0), (1, 7.0)])], "g int, v double, n string")
    got = sorted((r["g"], r["v"], r["n"], r["position"]) for r in positions(df.repartition(3), ["v", "n"], groups=["g"]).collect())
    assert got == sorted([(1, 2.0, "n1", 0), (1, 2.0, "n3", 1), (1, 5.0, "n0", 2), (1, 7.0, "n5", 3), (2, 1.0, "n4", 0), (2, 9.0, "n2", 1)])


def test_visits_sum_to_samples(spark, sf0001):
    from tictrail import jobs

    m = jobs.game_model(spark, sf0001)
    total = jobs.cell_visits(spark, sf0001).agg(F.sum("visits")).first()[0]
    assert total == m.samples.count()


# 100 units for each of 30 million tics are more than an int holds.
LONG_GAP = [("ana", 1, "E1M1", 1, 0, 0, 1), ("ana", 1, "E1M1", 30_000_001, 900, 0, 1), ("ana", 1, "E1M1", 30_000_002, 0, 0, 1)]


def test_narrow_rows_keep_all_shuffle_partitions(spark):
    raw = fixtures.telemetry(spark, _rows())
    assert cleaning.clean_feed(raw, narrow=True).select("tic").distinct().count() == cleaning.clean_feed(raw).select("tic").distinct().count()
    number = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert cleaning.clean_feed(raw, narrow=True).rdd.getNumPartitions() == number


def test_narrow_chunks_keep_all_shuffle_partitions(spark):
    raw = fixtures.telemetry(spark, _rows())
    assert chunked(raw, narrow=True).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
