"""Ordered operations over sessions that stay parallel when one session is huge.

A session can hold a large share of all rows (a bot account that never
logs off), so nothing here sorts a whole session in one task.  Rows are
partitioned by the session and a tic chunk, each chunk is ordered on its
own, and the first row of a chunk finds its predecessor in a small table
holding the last row of every chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tictrail.schemas import SESSION_KEY

# Tics per chunk: 2^16 tics is about half an hour of play at 35 tics a second.
CHUNK_TICS = 1 << 16
CHUNK = "_chunk"


def chunk_of(tic: str | Column = "tic", chunk_tics: int = CHUNK_TICS) -> Column:
    c = F.col(tic) if isinstance(tic, str) else tic
    return F.floor(c / F.lit(chunk_tics))


def by_chunk(df: DataFrame, keys: Sequence[str] = SESSION_KEY, narrow: bool = False) -> DataFrame:
    """Hash-partitions rows with a chunk column by (keys, chunk).

    Adaptive execution merges partitions up to a size in compressed bytes.  Rows of
    few columns compress so well that a task would hold many millions of them, so
    `narrow` rows keep all of the session's shuffle partitions.
    """
    number = [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if narrow else []
    return df.repartition(*number, *keys, CHUNK)


def chunked(
    df: DataFrame, keys: Sequence[str] = SESSION_KEY, chunk_tics: int = CHUNK_TICS, narrow: bool = False
) -> DataFrame:
    """Adds the chunk column and partitions the rows as by_chunk does, unless already done."""
    if CHUNK in df.columns:
        return df
    return by_chunk(df.withColumn(CHUNK, chunk_of("tic", chunk_tics)), keys, narrow)


def with_previous(
    df: DataFrame,
    order: Sequence[str],
    carry: Sequence[str],
    keys: Sequence[str] = SESSION_KEY,
    prefix: str = "prev_",
    chunk_tics: int = CHUNK_TICS,
) -> DataFrame:
    """Adds, for every column c in `carry`, prev_<c>: its value on the previous row of the same
    key group in `order` (ascending, nulls first), plus has_prev, false on the first row of a group.

    `order` must start with the tic.  Columns of `carry` that are not in
    `order` break remaining ties, so the order is total up to identical rows.
    """
    order_all = list(order) + [c for c in carry if c not in order]
    d = chunked(df, keys, chunk_tics)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order_all)
    lagged = d.select(
        "*",
        (F.row_number().over(w) == 1).alias("_chunk_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_chunk_last"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
    )
    # The last row of every chunk comes from the same ordered rows as the
    # main branch, so both read one shuffle of the input; only one row per
    # chunk moves on to find each chunk's predecessor.
    last = lagged.where(F.col("_chunk_last")).select(*keys, CHUNK, F.struct(*order_all).alias("_last"))
    before = last.select(
        *keys, CHUNK, F.lag("_last").over(Window.partitionBy(*keys).orderBy(CHUNK)).alias("_before")
    ).where(F.col("_before").isNotNull())
    joined = lagged.join(before, [*keys, CHUNK], "left")
    first = F.col("_chunk_first")
    extra = [F.when(first, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")).alias(prefix + c) for c in carry]
    has_prev = F.when(first, F.col("_before").isNotNull()).otherwise(F.lit(True)).alias("has_prev")
    return joined.select(*[F.col(c) for c in d.columns], *extra, has_prev)


def positions(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()) -> DataFrame:
    """Adds `position`: the 0-based rank of each row in `order` within its group, without a
    window over a whole group.

    Rows are range-partitioned and sorted; each row's position is the count
    of rows in earlier partitions plus its index inside its own partition,
    less the position where its group starts.  The order must be total.
    The sorted rows are checkpointed so that positions stay fixed if a task
    is re-run.
    """
    spark = df.sparkSession
    from tictrail.session import shared_dir

    shared_dir(spark)
    sorted_rows = df.orderBy(*groups, *order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_rid"), 33)
    index = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted_rows.groupBy(part.alias("_part")).count()
    offsets = sizes.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")).alias(
            "_offset"
        ),
    )
    placed = sorted_rows.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        "_global", F.col("_offset") + index
    )
    if groups:
        starts = placed.groupBy(*groups).agg(F.min("_global").alias("_start"))
        placed = placed.join(starts, list(groups)).withColumn("position", F.col("_global") - F.col("_start"))
        placed = placed.drop("_start")
    else:
        placed = placed.withColumn("position", F.col("_global"))
    return placed.drop("_rid", "_part", "_offset", "_global")
