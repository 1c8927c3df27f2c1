"""Small hand-built inputs.  All names and values are made up for the tests."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tictrail import schemas

ARRIVAL = datetime(2024, 3, 1, 12, 0, 0)


def label(x: float, y: float) -> str:
    return f"({math.floor(x / 250)},{math.floor(y / 250)})"


def telemetry(spark: SparkSession, rows: list[tuple], received: datetime = ARRIVAL) -> DataFrame:
    """Raw telemetry from (player_name, episode, map_code, tic, pos_x, pos_y, health) tuples.

    pos_z is 0, source_cell is the computed label, other measures are null.
    """
    full = []
    for i, (name, ep, code, tic, x, y, health) in enumerate(rows):
        cell = label(x, y) if x is not None and y is not None and math.isfinite(x) and math.isfinite(y) else "(0,0)"
        full.append((name, ep, code, cell, tic, None if x is None else float(x), None if y is None else float(y), 0.0,
                     None, None, None, None, None, health, None, None, received))
    return spark.createDataFrame(full, schemas.TELEMETRY_RAW)


# The golden session set: rows 2 and 3 are out of tic order on purpose.
GOLDEN = [
    ("ana", 1, "E1M2", 1, 0, 0, 100),
    ("ana", 1, "E1M2", 71, 3, 16, 90),
    ("ana", 1, "E1M2", 36, 3, 4, 100),
    ("ana", 3, "E3M2", 10, 10, -300, 100),
    ("ana", 3, "E3M2", 45, 40, -260, 80),
    ("bob", 1, "E1M2", 1, -1, 0, 100),
    ("bob", 1, "E1M2", 351, -1, -250, 50),
    ("bob", 1, "E1M2", 701, 250, -250, 0),
    ("bob", 3, "E3M2", 5, 0, -500, None),
    ("bob", 3, "E3M2", 40, 30, -460, 30),
    ("cy", 1, "E1M2", 7, 0, 0, 200),
    ("dee", 2, "E2M9", 1, 249.5, 0, 100),
    ("dee", 2, "E2M9", 8, 250, 0, 100),
]

GOLDEN_SCORES = {
    "ana": [5, 1, 5, 4, 4, 4, 3, 3, 2],
    "bob": [1, 2, 2, 3, 3, 4, 5, 5, 5],
    "cy": [3] * 9,
}

INSTRUMENT = "NeedsCheck"


def instruments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(INSTRUMENT, "1.0", "made-up nine-item scale", 1, 5)], schemas.SURVEY_INSTRUMENTS)


def questions(spark: SparkSession) -> DataFrame:
    subs = ["Autonomy"] * 3 + ["Competence"] * 3 + ["Relatedness"] * 3
    return spark.createDataFrame(
        [(INSTRUMENT, i + 1, f"item {i + 1}", subs[i]) for i in range(9)], schemas.SURVEY_QUESTIONS
    )


def scores(spark: SparkSession, table: dict[str, list[int]] = GOLDEN_SCORES) -> DataFrame:
    rows = []
    rid = 1
    for name, values in table.items():
        for pos, score in enumerate(values, start=1):
            rows.append((rid, name, INSTRUMENT, pos, score, datetime(2024, 3, 2, 9, 0, 0)))
            rid += 1
    return spark.createDataFrame(rows, schemas.SURVEY_SCORES)
