"""Approximate and sampled answers with mergeable, bounded-memory state.

Sketches are aggregated map-side and merged after the shuffle, so a hot
map costs one small sketch per task, never its raw rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tictrail.functions.grid import cell_label, with_cells
from tictrail.operators import cells, trajectory
from tictrail.schemas import MAP_KEY, SESSION_KEY

TICS_PER_SECOND = 35


def cell_key(x: str = "cell_x", y: str = "cell_y"):
    """One long per cell: x in the high 32 bits, y in the low 32."""
    return F.shiftleft(F.col(x).cast("long"), 32).bitwiseOR(F.col(y).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def approx_distinct_cells_per_map(ss: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct occupied cells per map from a theta sketch.

    A theta sketch with 2^14 nominal entries is exact below that many
    distinct cells and has about 0.8% relative standard error above it.
    """
    keyed = with_cells(ss).select(*MAP_KEY, cell_key().alias("_cell"))
    return keyed.groupBy(*MAP_KEY).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("_cell", lg_nom_entries)).cast("double").alias("cells_estimate")
    )


def approx_session_duration_quantiles(ss: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per map: sessions (exact) and approximate median and 90th percentile of session seconds.

    percentile_approx keeps a mergeable summary whose rank error is at most
    sessions / accuracy, and it returns durations that occur in the data.
    """
    spans = trajectory.tic_span(ss).select(*MAP_KEY, (F.col("tics") / F.lit(float(TICS_PER_SECOND))).alias("_s"))
    q = spans.groupBy(*MAP_KEY).agg(
        F.count(F.lit(1)).alias("sessions"), F.percentile_approx("_s", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select(*MAP_KEY, "sessions", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"))


def approx_heavy_hitter_cells(ss: DataFrame, top: int = 10) -> DataFrame:
    """The `top` busiest (map, cell) pairs with their visit counts.

    Counters are kept per (map, cell): their number is bounded by the map
    geometry, not by the data volume, so the partial aggregates stay small
    however many samples arrive, and the counts carry no error.  The final
    top-k keeps `top` rows per task.
    """
    counts = cells.cell_counts(ss)
    return (
        counts.orderBy(F.col("visits").desc(), "episode", "map_code", "cell_x", "cell_y")
        .limit(top)
        .select(*MAP_KEY, cell_label().alias("cell"), F.col("visits").cast("double").alias("visits_estimate"))
    )


def sample_sessions(ss: DataFrame, fraction: float = 0.1, seed: int = 42, accuracy: int = 10000) -> DataFrame:
    """Exactly ceil(fraction * n) sessions of each map with n sessions, uniformly without replacement.

    Each session draws a pseudo-random key from a hash of the seed and its
    natural key, so the choice depends on neither partitioning nor order;
    a map keeps its sessions with the smallest keys.  To find the cut
    without sorting a whole map in one task, an approximate quantile gives
    a narrow band of keys around it: keys below the band are taken, and
    only the band is ranked exactly.  A map whose band misses the cut
    (never expected) is ranked whole, which is slower but still exact.
    """
    share = Fraction(fraction).limit_denominator(1_000_000)
    num, den = share.numerator, share.denominator
    margin = 3.0 / accuracy
    lo_q, hi_q = max(0.0, float(share) - margin), min(1.0, float(share) + margin)
    sessions = trajectory.tic_span(ss).select(*SESSION_KEY, "samples", F.xxhash64(F.lit(seed), *SESSION_KEY).alias("_u"))
    stats = sessions.groupBy(*MAP_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_u", [lo_q, hi_q], accuracy).alias("_t")
    )
    take = F.floor((F.col("_n") * num + (den - 1)) / F.lit(den)).cast("long")
    stats = stats.select(*MAP_KEY, take.alias("_k"), F.col("_t")[0].alias("_lo"), F.col("_t")[1].alias("_hi"))
    flagged = sessions.join(stats, MAP_KEY)
    below = F.col("_u") < F.col("_lo")
    inside = (F.col("_u") >= F.col("_lo")) & (F.col("_u") <= F.col("_hi"))
    check = flagged.groupBy(*MAP_KEY).agg(F.count_if(below).alias("_below"), F.count_if(inside).alias("_band"))
    ok = (F.col("_below") <= F.col("_k")) & (F.col("_below") + F.col("_band") >= F.col("_k"))
    bounds = stats.join(check, MAP_KEY).select(
        *MAP_KEY,
        "_k",
        F.when(ok, F.col("_lo")).alias("_lo"),
        F.when(ok, F.col("_hi")).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_base"),
    )
    rows = sessions.join(bounds, MAP_KEY)
    sure = rows.where(F.col("_lo").isNotNull() & (F.col("_u") < F.col("_lo")))
    band = rows.where(F.col("_lo").isNull() | ((F.col("_u") >= F.col("_lo")) & (F.col("_u") <= F.col("_hi"))))
    w = Window.partitionBy(*MAP_KEY).orderBy("_u", *SESSION_KEY)
    picked = band.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_k") - F.col("_base"))
    cols = [*SESSION_KEY, "samples"]
    return sure.select(*cols).unionByName(picked.select(*cols))
