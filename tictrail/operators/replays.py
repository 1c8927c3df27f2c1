"""Replays: a player may play one map several times, and the game clock restarts each time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tictrail.operators.sequence import CHUNK, chunked, with_previous
from tictrail.operators.trajectory import session_movement
from tictrail.schemas import SESSION_KEY
from tictrail.session import shared_dir

TICS_PER_SECOND = 35
#: Seconds that the clock start may rise from one row to the next within a replay.
GAP_SECONDS = 10
#: Levels of the tic axis' halving: 2^31 tics down to single ones.
LEVELS = 31
#: Seconds of play that are resampled in one array.
SPAN_SECONDS = 3600


def clock_start() -> Column:
    """When the row's game clock stood at 0, in microseconds times TICS_PER_SECOND, so that it is a whole number."""
    since = "(received_at - timestamp_ntz'1970-01-01 00:00:00')"
    micros = F.expr(
        f"extract(DAY FROM {since}) * 86400000000L + extract(HOUR FROM {since}) * 3600000000L"
        f" + extract(MINUTE FROM {since}) * 60000000L + cast(extract(SECOND FROM {since}) * 1000000 AS bigint)"
    )
    return micros * TICS_PER_SECOND - F.col("tic").cast("long") * 1_000_000


def _at_level(tic: Column, level: Column, up: bool = False) -> Column:
    """Number of the block of 2^level tics that holds `tic`, or of the first that begins at it or later."""
    size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
    return F.floor((tic.cast("long") + (size - 1 if up else F.lit(0))) / size)


def latest_around(ranges: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each point (keys, at, tic), the latest range (keys, at, low, high) before it with low < tic < high.

    Returns (keys, at, around) for the points that have one.  A range is cut
    into the largest aligned blocks of tics that it covers, at most two of each
    size, and a point lies in one block of each size.  So ranges and points
    meet in equal blocks, and no point is compared with every range.
    """

    def covered(level: Column) -> Column:
        first, end = _at_level(F.col("low") + 1, level, up=True), _at_level(F.col("high"), level)
        block = lambda number, is_end: F.when((first < end) & is_end, F.struct(level.alias("level"), number.alias("block")))
        return F.array(block(first, first % 2 == 1), block(end - 1, end % 2 == 1))

    levels = F.sequence(F.lit(0), F.lit(LEVELS))
    blocks = F.array_distinct(F.filter(F.flatten(F.transform(levels, covered)), lambda b: b.isNotNull()))
    cut = ranges.select(*keys, "at", F.col("at").alias("range_at"), F.inline(blocks))
    own = F.transform(levels, lambda level: F.struct(level.alias("level"), _at_level(F.col("tic"), level).alias("block")))
    placed = points.select(*keys, "at", F.lit(None).cast("int").alias("range_at"), F.inline(own))
    before = Window.partitionBy(*keys, "level", "block").orderBy("at")
    met = cut.unionByName(placed).withColumn("around", F.last("range_at", ignorenulls=True).over(before))
    return met.where("range_at IS NULL").groupBy(*keys, "at").agg(F.max("around").alias("around")).where("around IS NOT NULL")


def with_replay(ss: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Session samples with `replay`, numbered from 1 within their session by clock start.

    A replay begins where the clock start rises by more than `gap_seconds`.
    A row that would be a replay of its own joins the latest earlier replay
    with both a smaller and a larger tic, since it was only delivered late.

    Rows are first summed up in slots as long as the gap, in which no replay
    can begin, so only slots are put in order, never a session's rows.  The
    slots, few to a session, are checkpointed.
    """
    shared_dir(ss.sparkSession)
    gap = gap_seconds * 1_000_000 * TICS_PER_SECOND
    start = F.col("_start")
    rows = ss.drop(CHUNK).withColumn("_start", clock_start()).withColumn("_slot", start - F.pmod(start, F.lit(gap)))
    slots = rows.groupBy(*SESSION_KEY, "_slot").agg(
        F.min("_start").alias("_from"), F.max("_start").alias("_to"), F.count(F.lit(1)).alias("_rows"), F.min("tic").alias("low"), F.max("tic").alias("high")
    )
    in_order = Window.partitionBy(*SESSION_KEY).orderBy("_slot")
    begins = F.coalesce(F.col("_from") - F.lag("_to").over(in_order) > gap, F.lit(True)).cast("int")
    slots = slots.withColumn("_begins", begins).withColumn("at", F.sum("_begins").over(in_order).cast("int")).checkpoint()
    runs = slots.groupBy(*SESSION_KEY, "at").agg(F.sum("_rows").alias("_rows"), F.min("low").alias("low"), F.max("high").alias("high"))
    late = latest_around(runs.where("_rows > 1"), runs.where("_rows = 1").withColumnRenamed("low", "tic"), SESSION_KEY)
    homes = runs.select(*SESSION_KEY, "at").join(late, [*SESSION_KEY, "at"], "left")
    # A late row takes the number of its home; only the others count.
    number = F.sum(F.col("around").isNull().cast("int")).over(Window.partitionBy(*SESSION_KEY).orderBy("at"))
    own = Window.partitionBy(*SESSION_KEY, F.coalesce("around", "at"))
    numbered = homes.withColumn("_number", number).withColumn("replay", F.min("_number").over(own).cast("int"))
    placed = slots.select(*SESSION_KEY, "_slot", "at").join(numbered.select(*SESSION_KEY, "at", "replay"), [*SESSION_KEY, "at"]).drop("at")
    return rows.join(placed, [*SESSION_KEY, "_slot"]).drop("_start", "_slot")


def session_replays(ss: DataFrame) -> DataFrame:
    """One row per replay: its samples, first and last tic, duration and path (null for one sample)."""
    moves = session_movement(with_replay(ss), [*SESSION_KEY, "replay"])
    return moves.select(
        *SESSION_KEY, "replay", "samples", "first_tic", "last_tic", (F.col("tics") / TICS_PER_SECOND).alias("seconds"), "distance"
    )


def resample_trajectories(ss: DataFrame) -> DataFrame:
    """The position of every replay at each whole second of its game clock.

    Rows of one tic count as one, at their mean position; between two tics the
    position moves along a straight line, however long the gap.
    """
    keys = [*SESSION_KEY, "replay"]
    points = with_replay(ss).groupBy(*keys, "tic").agg(F.avg("pos_x").alias("pos_x"), F.avg("pos_y").alias("pos_y"))
    steps = with_previous(chunked(points, keys, narrow=True), ["tic"], ["tic", "pos_x", "pos_y"], keys)
    # The seconds after the previous tic up to this one, in spans, so that a long gap needs no long array.
    first = F.floor(F.coalesce("prev_tic", F.col("tic") - 1) / TICS_PER_SECOND) + 1
    last = F.floor(F.col("tic") / TICS_PER_SECOND)
    steps = steps.withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
    spans = steps.select("*", F.explode(F.sequence("_first", "_last", F.lit(SPAN_SECONDS).cast("long"))).alias("_from"))
    seconds = F.sequence("_from", F.least(F.col("_last"), F.col("_from") + SPAN_SECONDS - 1))
    rows = spans.select("*", F.explode(seconds).alias("_second"))
    share = (F.col("_second") * TICS_PER_SECOND - F.col("prev_tic")) / (F.col("tic") - F.col("prev_tic"))
    between = lambda c: F.when(F.col("_second") * TICS_PER_SECOND == F.col("tic"), F.col(c)).otherwise(F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * share)
    return rows.select(*keys, F.col("_second").cast("int").alias("second"), between("pos_x").alias("pos_x"), between("pos_y").alias("pos_y"))
