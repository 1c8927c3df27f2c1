"""How players of one match act together, measured on the clock that the match shares.

Time is cut into slots.  A player's samples of a slot become one position, and
players are compared with their team's center or counted per cell, so the work
grows with the samples and no pairs of players are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tictrail.functions.grid import CELL_SIZE

#: One map of one match; the same code in another episode is another map.
GAME = ["match_id", "episode", "map_code"]
#: Length of a time slot: five seconds of 35 tics.
SLOT_TICS = 175


def player_slots(matches: DataFrame, slot_tics: int = SLOT_TICS) -> DataFrame:
    """One row per match, map, slot and player: the mean position of the player in that slot.

    Rows without a map, player, positive tic or finite position are left out;
    repeated rows, and further rows of a player at one tic, count once.
    """
    infinite = F.lit(float("inf"))
    usable = matches.where(
        F.col("match_id").isNotNull()
        & F.col("episode").isNotNull()
        & F.col("map_code").isNotNull()
        & F.col("player_name").isNotNull()
        & (F.col("tic") > 0)
        & (F.abs("pos_x") < infinite)
        & (F.abs("pos_y") < infinite)
    )
    keys = [*GAME, "slot", "player_name"]
    slots = usable.withColumn("slot", F.floor(F.col("tic") / slot_tics))
    # Both groupings below run on this one shuffle.
    dealt = slots.select(*keys, "tic", "pos_x", "pos_y").repartition(*keys)
    ticks = dealt.groupBy(*keys, "tic").agg(F.min(F.struct("pos_x", "pos_y")).alias("at"))
    return ticks.groupBy(*keys).agg(F.avg("at.pos_x").alias("pos_x"), F.avg("at.pos_y").alias("pos_y"))


def team_cohesion(matches: DataFrame, slot_tics: int = SLOT_TICS) -> DataFrame:
    """How close the players of a match stay on each map.

    Per match, episode and map code: players, slots (with any player), shared_slots (with two
    or more), and mean_spread, the mean distance of the players from the center
    of all present, over the shared slots (null without any).
    """
    slots = player_slots(matches, slot_tics)
    players = slots.groupBy(*GAME).agg(F.countDistinct("player_name").alias("players"))
    centers = slots.groupBy(*GAME, "slot").agg(F.count("*").alias("n"), F.avg("pos_x").alias("center_x"), F.avg("pos_y").alias("center_y"))
    away = F.hypot(F.col("pos_x") - F.col("center_x"), F.col("pos_y") - F.col("center_y"))
    distances = slots.join(centers, [*GAME, "slot"]).groupBy(*GAME, "slot", "n").agg(F.avg(away).alias("spread"))
    shared = F.col("n") > 1
    spread = distances.groupBy(*GAME).agg(
        F.count("*").alias("slots"), F.count_if(shared).alias("shared_slots"), F.avg(F.when(shared, F.col("spread"))).alias("mean_spread")
    )
    return players.join(spread, GAME)


def time_together(matches: DataFrame, slot_tics: int = SLOT_TICS, cell_size: int = CELL_SIZE) -> DataFrame:
    """Per map, the share of play time that players spend in one cell with another player of their match.

    Columns: episode, map_code, player_slots (slots of all players), together_slots
    (those with company in the cell) and together_share.
    """
    cell = [F.floor(F.col(c) / cell_size).alias(f"cell_{c[-1]}") for c in ("pos_x", "pos_y")]
    held = player_slots(matches, slot_tics).select(*GAME, "slot", *cell)
    cells = held.groupBy(*GAME, "slot", "cell_x", "cell_y").agg(F.count("*").alias("n"))
    together = F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
    totals = cells.groupBy("episode", "map_code").agg(F.sum("n").alias("player_slots"), together.alias("together_slots"))
    return totals.withColumn("together_share", F.col("together_slots") / F.col("player_slots"))
