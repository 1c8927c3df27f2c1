"""Graph analyses over grid cells: connected regions and flow ranks.

Spark first reduces the samples to one row per occupied cell and per
observed move.  A map's graph then has one node per occupied cell, which
the map's extent bounds however many samples arrive (a map spans at most
65,536 units a side, so at most 263 x 263 cells of 250 units), and each
map's graph is solved in one task with numpy: labels for regions, a power
iteration for flow ranks.  All maps are solved in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tictrail.functions.grid import cell_label
from tictrail.operators import cells
from tictrail.schemas import MAP_KEY


_REGION_OUT = StructType(
    [
        StructField("episode", IntegerType()),
        StructField("map_code", StringType()),
        StructField("x", IntegerType()),
        StructField("y", IntegerType()),
        StructField("lx", IntegerType()),
        StructField("ly", IntegerType()),
        StructField("region_cells", LongType()),
    ]
)


def component_labels(xs: np.ndarray, ys: np.ndarray, diagonal: bool = False) -> np.ndarray:
    """Index of the smallest (x, y) node of each node's edge-connected component.

    Nodes must be sorted by (x, y).  Labels start as each node's own index;
    every pass lowers both ends of each edge to the smaller label and then
    jumps each label to its label's label, until nothing changes.
    """
    n = len(xs)
    index = pd.Series(np.arange(n), index=pd.MultiIndex.from_arrays([xs, ys]))
    src, dst = [], []
    for dx, dy in [(1, 0), (0, 1)] + ([(1, 1), (1, -1)] if diagonal else []):
        hit = index.reindex(pd.MultiIndex.from_arrays([xs + dx, ys + dy])).to_numpy()
        ok = ~np.isnan(hit)
        src.append(np.arange(n)[ok])
        dst.append(hit[ok].astype(np.int64))
    a, b = np.concatenate(src), np.concatenate(dst)
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _regions(frame: pd.DataFrame) -> pd.DataFrame:
    """Regions of one map's cells linked by shared edges."""
    return _label_frame(frame, diagonal=False)


def _touching_regions(frame: pd.DataFrame) -> pd.DataFrame:
    """Regions of one map's cells linked by shared edges or corners."""
    return _label_frame(frame, diagonal=True)


def _label_frame(frame: pd.DataFrame, diagonal: bool) -> pd.DataFrame:
    frame = frame.sort_values(["x", "y"]).reset_index(drop=True)
    xs, ys = frame["x"].to_numpy(np.int64), frame["y"].to_numpy(np.int64)
    labels = component_labels(xs, ys, diagonal)
    sizes = np.bincount(labels, minlength=len(labels))
    return pd.DataFrame(
        {
            "episode": frame["episode"],
            "map_code": frame["map_code"],
            "x": xs.astype(np.int32),
            "y": ys.astype(np.int32),
            "lx": xs[labels].astype(np.int32),
            "ly": ys[labels].astype(np.int32),
            "region_cells": sizes[labels].astype(np.int64),
        }
    )


def cell_regions(ss: DataFrame) -> DataFrame:
    """Every occupied cell with the label of its region's smallest cell and the region's size.

    Regions are connected groups of edge-adjacent occupied cells of one map;
    diagonal neighbours are not linked.  Spark reduces the samples to the
    occupied cells of each map, whose number the map's extent bounds, and
    labels each map's cells in one task.
    """
    occupied = cells.cell_counts(ss).select(*MAP_KEY, F.col("cell_x").alias("x"), F.col("cell_y").alias("y"))
    labelled = occupied.groupBy(*MAP_KEY).applyInPandas(_regions, _REGION_OUT)
    return labelled.select(
        *MAP_KEY, cell_label("x", "y").alias("cell"), cell_label("lx", "ly").alias("region_label"), "region_cells"
    )


DAMPING = 0.85
_RANK_OUT = StructType(
    [
        StructField("episode", IntegerType()),
        StructField("map_code", StringType()),
        StructField("x", IntegerType()),
        StructField("y", IntegerType()),
        StructField("flow_rank", DoubleType()),
    ]
)


def _solve_ranks(frame: pd.DataFrame) -> pd.DataFrame:
    """Stationary ranks of one map's move graph; dangling cells spread their rank evenly."""
    nodes = frame[frame["kind"] == "n"]
    moves = frame[frame["kind"] == "e"]
    keys = list(zip(nodes["fx"].tolist(), nodes["fy"].tolist()))
    index = {k: i for i, k in enumerate(keys)}
    n = len(keys)
    src = np.array([index[k] for k in zip(moves["fx"].tolist(), moves["fy"].tolist())], dtype=np.int64)
    dst = np.array([index[k] for k in zip(moves["tx"].tolist(), moves["ty"].tolist())], dtype=np.int64)
    weight = moves["moves"].to_numpy(dtype=np.float64)
    out = np.bincount(src, weights=weight, minlength=n)
    share = weight / out[src] if len(src) else weight
    dangling = out == 0
    rank = np.full(n, 1.0 / n)
    while True:
        flow = np.bincount(dst, weights=rank[src] * share, minlength=n)
        new = (1 - DAMPING) / n + DAMPING * (flow + rank[dangling].sum() / n)
        new /= new.sum()
        if np.max(np.abs(new - rank) / new) < 1e-12:
            rank = new
            break
        rank = new
    first = frame.iloc[0]
    return pd.DataFrame(
        {
            "episode": first["episode"],
            "map_code": first["map_code"],
            "x": nodes["fx"].to_numpy(dtype=np.int32),
            "y": nodes["fy"].to_numpy(dtype=np.int32),
            "flow_rank": rank,
        }
    )


def cell_flow_rank(ss: DataFrame) -> DataFrame:
    """Stationary visiting probability of every occupied cell under the map's observed moves."""
    nodes = cells.cell_counts(ss).select(
        *MAP_KEY, F.lit("n").alias("kind"), F.col("cell_x").alias("fx"), F.col("cell_y").alias("fy"),
        F.lit(None).cast("int").alias("tx"), F.lit(None).cast("int").alias("ty"), F.lit(None).cast("long").alias("moves")
    )
    moves = cells.cell_moves(ss).select(
        *MAP_KEY, F.lit("e").alias("kind"), F.col("from_x").alias("fx"), F.col("from_y").alias("fy"),
        F.col("to_x").alias("tx"), F.col("to_y").alias("ty"), "moves"
    )
    ranks = nodes.unionByName(moves).groupBy(*MAP_KEY).applyInPandas(_solve_ranks, _RANK_OUT)
    return ranks.select(*MAP_KEY, cell_label("x", "y").alias("cell"), "flow_rank")


HOTSPOT_CELL = 64
HOTSPOT_TIMES_MEAN = 2.0


def position_hotspot_clusters(ss: DataFrame, cell: int = HOTSPOT_CELL, times_mean: float = HOTSPOT_TIMES_MEAN) -> DataFrame:
    """Dense clusters of raw positions per map, independent of the 250-unit grid.

    Positions are binned into fine squares of `cell` units; a square is
    dense when it holds at least `times_mean` times the map's mean samples per
    occupied square, whatever the volume of the feed, and dense squares
    touching by an edge or a corner form one cluster (a grid-accelerated
    density clustering).  Each cluster reports its samples, its
    sample-weighted centre and its bounding box.
    """
    fine = ss.select(
        *MAP_KEY,
        "pos_x",
        "pos_y",
        F.floor(F.col("pos_x") / F.lit(float(cell))).cast("int").alias("x"),
        F.floor(F.col("pos_y") / F.lit(float(cell))).cast("int").alias("y"),
    )
    squares = fine.groupBy(*MAP_KEY, "x", "y").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("pos_x").alias("_sx"),
        F.sum("pos_y").alias("_sy"),
        F.min("pos_x").alias("_minx"),
        F.max("pos_x").alias("_maxx"),
        F.min("pos_y").alias("_miny"),
        F.max("pos_y").alias("_maxy"),
    )
    mean = squares.groupBy(*MAP_KEY).agg(F.avg("samples").alias("_mean"))
    dense = squares.join(mean, MAP_KEY).where(F.col("samples") >= times_mean * F.col("_mean")).drop("_mean")
    labelled = dense.select(*MAP_KEY, "x", "y").groupBy(*MAP_KEY).applyInPandas(_touching_regions, _REGION_OUT)
    joined = labelled.join(dense, [*MAP_KEY, "x", "y"])
    return joined.groupBy(*MAP_KEY, "lx", "ly").agg(
        F.count(F.lit(1)).alias("squares"),
        F.sum("samples").alias("samples"),
        (F.sum("_sx") / F.sum("samples")).alias("center_x"),
        (F.sum("_sy") / F.sum("samples")).alias("center_y"),
        F.min("_minx").alias("min_x"),
        F.max("_maxx").alias("max_x"),
        F.min("_miny").alias("min_y"),
        F.max("_maxy").alias("max_y"),
    ).select(
        *MAP_KEY,
        cell_label("lx", "ly").alias("cluster"),
        "squares",
        "samples",
        "center_x",
        "center_y",
        "min_x",
        "max_x",
        "min_y",
        "max_y",
    )
