"""Trajectory building blocks: steps, path lengths and tic spans of sessions.

A step is the 2-D distance from the previous sample of the session in
(tic, pos_x, pos_y) order; z and tic gaps are ignored.  A session's path is
the sum of its steps, so a one-sample session has no path (never 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.operators.sequence import with_previous
from tictrail.schemas import SESSION_KEY

STEP_ORDER = ["tic", "pos_x", "pos_y"]


def steps(ss: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Session samples with prev_tic, prev_pos_x, prev_pos_y, has_prev and step (null on a session's first sample)."""
    d = with_previous(ss, STEP_ORDER, ["tic", "pos_x", "pos_y"], keys)
    dx = F.col("pos_x") - F.col("prev_pos_x")
    dy = F.col("pos_y") - F.col("prev_pos_y")
    return d.withColumn("step", F.when(F.col("has_prev"), F.sqrt(dx * dx + dy * dy)))


def trajectory_steps(ss: DataFrame) -> DataFrame:
    return steps(ss).select(*SESSION_KEY, "tic", "pos_x", "pos_y", "step")


def session_movement(ss: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """One row per session (or other `keys`): samples, first_tic, last_tic, tics (span) and distance (null for one sample)."""
    return (
        steps(ss, keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.min("tic").alias("first_tic"),
            F.max("tic").alias("last_tic"),
            F.sum("step").alias("distance"),
        )
        .withColumn("tics", F.col("last_tic") - F.col("first_tic"))
    )


def path_length(ss: DataFrame) -> DataFrame:
    """(session, distance) for sessions with at least two samples, unrounded."""
    return session_movement(ss).where(F.col("distance").isNotNull()).select(*SESSION_KEY, "distance")


def tic_span(ss: DataFrame) -> DataFrame:
    """(session, samples, first_tic, last_tic, tics); a one-sample session spans 0 tics."""
    return (
        ss.groupBy(*SESSION_KEY)
        .agg(F.count(F.lit(1)).alias("samples"), F.min("tic").alias("first_tic"), F.max("tic").alias("last_tic"))
        .withColumn("tics", F.col("last_tic") - F.col("first_tic"))
    )
