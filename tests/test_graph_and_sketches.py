"""Regions, flow ranks, sketches and sampling against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests import fixtures
from tictrail import jobs
from tictrail.operators import graph, sketches


def _cells(rows):
    return {(r[1], r[2], math.floor(r[4] / 250), math.floor(r[5] / 250)) for r in rows}


def test_regions_match_flood_fill(spark):
    # Two regions on one map joined only diagonally, and a lone cell elsewhere.
    pts = [(0, 0), (1, 0), (1, 1), (2, 2), (3, 2), (10, -4)]
    rows = [("p", 1, "E1M1", i + 1, x * 250 + 5.0, y * 250 + 5.0, 1) for i, (x, y) in enumerate(pts)]
    ss = jobs.model_mod.from_raw(fixtures.telemetry(spark, rows)).session_samples()
    got = {r["cell"]: (r["region_label"], r["region_cells"]) for r in graph.cell_regions(ss).collect()}
    assert got == {
        "(0,0)": ("(0,0)", 3), "(1,0)": ("(0,0)", 3), "(1,1)": ("(0,0)", 3),
        "(2,2)": ("(2,2)", 2), "(3,2)": ("(2,2)", 2), "(10,-4)": ("(10,-4)", 1),
    }


def test_component_labels_on_a_snake():
    xs = np.array([0, 0, 0, 1, 2, 2, 2, 5], dtype=np.int64)
    ys = np.array([0, 1, 2, 2, 2, 1, 0, 5], dtype=np.int64)
    order = np.lexsort((ys, xs))
    labels = graph.component_labels(xs[order], ys[order])
    assert len(set(labels[:-1].tolist())) == 1 and labels[-1] == len(xs) - 1


def test_flow_ranks_solve_their_equation(spark, sf0001):
    ss = jobs._ss(spark, sf0001)
    ranks = {(r["episode"], r["map_code"], r["cell"]): r["flow_rank"] for r in graph.cell_flow_rank(ss).collect()}
    moves = jobs.cell_transitions(spark, sf0001).collect()
    by_map = defaultdict(list)
    for k in ranks:
        by_map[(k[0], k[1])].append(k[2])
    out = defaultdict(float)
    for m in moves:
        out[(m["episode"], m["map_code"], m["from_cell"])] += m["moves"]
    for mp, cells in by_map.items():
        n = len(cells)
        total = sum(ranks[(*mp, c)] for c in cells)
        assert math.isclose(total, 1.0, rel_tol=1e-9)
        dangling = sum(ranks[(*mp, c)] for c in cells if out[(*mp, c)] == 0)
        inflow = defaultdict(float)
        for m in moves:
            if (m["episode"], m["map_code"]) == mp:
                src = (*mp, m["from_cell"])
                inflow[m["to_cell"]] += ranks[src] * m["moves"] / out[src]
        for c in cells:
            expected = 0.15 / n + 0.85 * (inflow[c] + dangling / n)
            assert math.isclose(ranks[(*mp, c)], expected, rel_tol=1e-4)


def test_distinct_cells_estimate_is_exact_below_sketch_size(spark, sf0001):
    ss = jobs._ss(spark, sf0001)
    est = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_cells_per_map(ss).collect()}
    exact = {(r["episode"], r["map_code"]): r["cells"] for r in jobs.map_summary(spark, sf0001).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k] == exact[k] for k in est)


@pytest.mark.parametrize("seed", [1, 42])
def test_sample_takes_ceil_tenth_per_map_reproducibly(spark, sf0001, seed):
    ss = jobs._ss(spark, sf0001)
    picked = sketches.sample_sessions(ss, 0.1, seed)
    per_map = {(r[0], r[1]): r[2] for r in picked.groupBy("episode", "map_code").count().collect()}
    sessions = {(r[0], r[1]): r[2] for r in jobs.tic_span(spark, sf0001).groupBy("episode", "map_code").count().collect()}
    assert per_map == {k: math.ceil(n / 10) for k, n in sessions.items()}
    again = sketches.sample_sessions(ss.repartition(3), 0.1, seed)
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, again.collect()))


def test_sample_with_wide_band_is_unchanged(spark, sf0001):
    # A coarse quantile summary widens the band to whole maps; the choice must not change.
    ss = jobs._ss(spark, sf0001)
    picked = sketches.sample_sessions(ss, 0.1, 42, accuracy=2)
    exact = sketches.sample_sessions(ss, 0.1, 42)
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, exact.collect()))


def test_heavy_hitters_are_the_top_visits(spark, sf0001):
    top = sketches.approx_heavy_hitter_cells(jobs._ss(spark, sf0001)).collect()
    visits = sorted((r["visits"] for r in jobs.cell_visits(spark, sf0001).collect()), reverse=True)
    assert [r["visits_estimate"] for r in top] == [float(v) for v in visits[:10]]
