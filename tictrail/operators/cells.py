"""Grid-cell analyses: visits, hotspots, probes, entries, flows and deaths.

Cells are grouped by their integer indexes and labelled only at the end,
so the hot aggregations hash two ints instead of a string.  Every
aggregation here combines map-side before it shuffles, so a hot cell or map
costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.functions.grid import CELL_SIZE, cell_index, cell_label, with_cells
from tictrail.operators.sequence import with_previous
from tictrail.schemas import MAP_KEY, SESSION_KEY


def grid_cells(ss: DataFrame, size: int = CELL_SIZE) -> DataFrame:
    """Every sample with cell_x, cell_y and its label; a non-finite position fails the job."""
    return with_cells(ss, size).select(
        *SESSION_KEY, "tic", "pos_x", "pos_y", "cell_x", "cell_y", cell_label().alias("cell")
    )


def cell_counts(ss: DataFrame, size: int = CELL_SIZE) -> DataFrame:
    """(episode, map_code, cell_x, cell_y, visits): samples per occupied cell."""
    return with_cells(ss, size).groupBy(*MAP_KEY, "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("visits"))


def cell_visits(ss: DataFrame) -> DataFrame:
    """(episode, map_code, cell, visits) of every occupied cell; a visit is one sample."""
    return cell_counts(ss).select(*MAP_KEY, cell_label().alias("cell"), "visits")


def _best(value: str, x: str, y: str):
    """Struct whose max is the largest value, ties going to the smallest x, then y."""
    return F.max(F.struct(F.col(value).alias("v"), (-F.col(x)).alias("nx"), (-F.col(y)).alias("ny")))


def _argmax_cell(counts: DataFrame, groups: Sequence[str], value: str, x: str, y: str) -> DataFrame:
    """Per group, the cell with the largest value; ties go to the smallest x, then y."""
    best = counts.groupBy(*groups).agg(_best(value, x, y).alias("_b"))
    return best.select(
        *groups,
        cell_label(-F.col("_b")["nx"], -F.col("_b")["ny"]).alias("cell"),
        F.col("_b")["v"].alias(value),
        (-F.col("_b")["nx"]).alias(x),
        (-F.col("_b")["ny"]).alias(y),
    )


def top_hotspot(ss: DataFrame) -> DataFrame:
    """(episode, map_code, cell, visits): the most visited cell of each map."""
    best = _argmax_cell(cell_counts(ss), MAP_KEY, "visits", "cell_x", "cell_y")
    return best.select(*MAP_KEY, "cell", "visits")


def probe_filter(map_code: str, cell_x: int, cell_y: int, size: int = CELL_SIZE):
    """Predicate of one cell of one map code.

    Besides the exact floor test it states the cell's coordinate range, with
    a margin of one unit, which Parquet can use to skip row groups of a
    cell-clustered layout.
    """
    lo_x, hi_x = cell_x * size - 1.0, (cell_x + 1) * size + 1.0
    lo_y, hi_y = cell_y * size - 1.0, (cell_y + 1) * size + 1.0
    return (
        (F.col("map_code") == map_code)
        & (F.col("pos_x") >= lo_x)
        & (F.col("pos_x") < hi_x)
        & (F.col("pos_y") >= lo_y)
        & (F.col("pos_y") < hi_y)
        & (cell_index("pos_x", size) == cell_x)
        & (cell_index("pos_y", size) == cell_y)
    )


def cell_probe(ss: DataFrame, map_code: str = "E3M2", cell_x: int = 0, cell_y: int = -2) -> DataFrame:
    """Exactly one row (samples, avg_health) for one cell of one map code, over every episode using the code."""
    return ss.where(probe_filter(map_code, cell_x, cell_y)).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("health").alias("avg_health")
    )


def health_by_cell(ss: DataFrame) -> DataFrame:
    """Danger map: samples, samples with health, and mean health per occupied cell."""
    return (
        with_cells(ss)
        .groupBy(*MAP_KEY, "cell_x", "cell_y")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count("health").alias("health_samples"),
            F.avg("health").alias("avg_health"),
        )
    )


def distinct_players_per_cell(ss: DataFrame) -> DataFrame:
    """Distinct players and sessions that were ever in each cell.

    Within one map a player has exactly one session, so the two counts are
    equal per cell.  Rows are first reduced to distinct (map, cell, player)
    pairs, which combine map-side, so a hot cell never gathers its raw
    samples in one task.
    """
    per_session = with_cells(ss).select(*MAP_KEY, "cell_x", "cell_y", "player_name").distinct()
    return per_session.groupBy(*MAP_KEY, "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("players")
    ).select(*MAP_KEY, cell_label().alias("cell"), "players", F.col("players").alias("sessions"))


def multi_resolution_heatmap(ss: DataFrame, sizes: Sequence[int] = (64, 250, 1000)) -> DataFrame:
    """Visits per occupied cell at several grid sizes, from one scan of the samples."""
    sized = ss.select(*MAP_KEY, "pos_x", "pos_y", F.explode(F.array(*[F.lit(s) for s in sizes])).alias("grid_size"))
    cx = F.floor(F.col("pos_x") / F.col("grid_size").cast("double")).cast("int")
    cy = F.floor(F.col("pos_y") / F.col("grid_size").cast("double")).cast("int")
    return (
        sized.select("grid_size", *MAP_KEY, cx.alias("cell_x"), cy.alias("cell_y"))
        .groupBy("grid_size", *MAP_KEY, "cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def map_coverage_by_player(ss: DataFrame) -> DataFrame:
    """Share of each map's occupied cells that each player visited."""
    pairs = with_cells(ss).select(*SESSION_KEY, "cell_x", "cell_y").distinct()
    per_player = pairs.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("cells_visited"))
    per_map = pairs.select(*MAP_KEY, "cell_x", "cell_y").distinct().groupBy(*MAP_KEY).agg(
        F.count(F.lit(1)).alias("map_cells")
    )
    return per_player.join(per_map, MAP_KEY).select(
        *SESSION_KEY, "cells_visited", "map_cells", (F.col("cells_visited") / F.col("map_cells")).alias("coverage")
    )


def source_cell_mismatch(clean: DataFrame) -> DataFrame:
    """Per map: rows, rows whose client cell label differs from the computed one, and of those
    the ones that differ only by white space."""
    label = cell_label(cell_index("pos_x"), cell_index("pos_y"))
    rows = clean.select(*MAP_KEY, "source_cell", label.alias("_cell"))
    mismatched = F.col("source_cell") != F.col("_cell")
    format_only = mismatched & (F.regexp_replace("source_cell", r"\s", "") == F.col("_cell"))
    return rows.groupBy(*MAP_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(mismatched).alias("mismatched"),
        F.count_if(format_only).alias("format_only"),
    )


def _cell_sequence(ss: DataFrame, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    cells = with_cells(ss)
    return with_previous(cells, order, carry)


def cell_entries(ss: DataFrame) -> DataFrame:
    """Entries per cell: samples that start a session or change cell from the previous sample."""
    seq = _cell_sequence(ss, ["tic", "pos_x", "pos_y"], ["pos_x", "pos_y", "cell_x", "cell_y"])
    entry = ~F.col("has_prev") | (F.col("cell_x") != F.col("prev_cell_x")) | (F.col("cell_y") != F.col("prev_cell_y"))
    return (
        seq.where(entry)
        .groupBy(*MAP_KEY, "cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("entries"))
        .select(*MAP_KEY, cell_label().alias("cell"), "entries")
    )


def cell_moves(ss: DataFrame) -> DataFrame:
    """(episode, map_code, from_x, from_y, to_x, to_y, moves) over consecutive samples changing cell."""
    seq = _cell_sequence(ss, ["tic", "pos_x", "pos_y"], ["pos_x", "pos_y", "cell_x", "cell_y"])
    moved = F.col("has_prev") & ((F.col("cell_x") != F.col("prev_cell_x")) | (F.col("cell_y") != F.col("prev_cell_y")))
    return (
        seq.where(moved)
        .select(
            *MAP_KEY,
            F.col("prev_cell_x").alias("from_x"),
            F.col("prev_cell_y").alias("from_y"),
            F.col("cell_x").alias("to_x"),
            F.col("cell_y").alias("to_y"),
        )
        .groupBy(*MAP_KEY, "from_x", "from_y", "to_x", "to_y")
        .agg(F.count(F.lit(1)).alias("moves"))
    )


def cell_transitions(ss: DataFrame) -> DataFrame:
    return cell_moves(ss).select(
        *MAP_KEY,
        cell_label("from_x", "from_y").alias("from_cell"),
        cell_label("to_x", "to_y").alias("to_cell"),
        "moves",
    )


def next_cell_model(ss: DataFrame) -> DataFrame:
    """Per map and cell, the most likely next different cell and its share of the moves out."""
    moves = cell_moves(ss)
    best = moves.groupBy(*MAP_KEY, "from_x", "from_y").agg(
        _best("moves", "to_x", "to_y").alias("_b"),
        F.sum("moves").alias("out_moves"),
    )
    return best.select(
        *MAP_KEY,
        cell_label("from_x", "from_y").alias("from_cell"),
        cell_label(-F.col("_b")["nx"], -F.col("_b")["ny"]).alias("next_cell"),
        (F.col("_b")["v"] / F.col("out_moves")).alias("probability"),
        "out_moves",
    )


def death_cells(ss: DataFrame) -> DataFrame:
    """Deaths per cell: a sample at health 0 whose previous sample had health above 0."""
    seq = _cell_sequence(ss, ["tic", "pos_x", "pos_y", "health"], ["health"])
    death = F.col("has_prev") & (F.col("health") == 0) & (F.col("prev_health") > 0)
    return (
        seq.where(death)
        .groupBy(*MAP_KEY, "cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("deaths"))
        .select(*MAP_KEY, cell_label().alias("cell"), "deaths")
    )


def probe_layout(layout: DataFrame, participants_of_maps: DataFrame, cell_x: int, cell_y: int) -> DataFrame:
    """cell_probe over the cell-clustered sample layout: one row (samples, avg_health).

    The equality on the stored cell columns reaches the Parquet scan, whose
    row-group statistics skip everything outside the cell because the layout
    is sorted by cell; the map is then chosen with a semi-join to its
    participants.
    """
    in_cell = layout.where((F.col("cell_x") == cell_x) & (F.col("cell_y") == cell_y))
    return in_cell.join(participants_of_maps.select("participant_id"), "participant_id", "left_semi").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("health").alias("avg_health")
    )
