"""Per-player movement kept current while rows arrive in any order.

The stream keeps one summary row per (session, tic chunk): its sample
count, tic range, first and last position and the path inside the chunk.
A batch recomputes only the chunks it touches, from their stored rows and
the new ones, so a late row with a small tic is put into its place and the
steps around it are recomputed.  A session's path is the sum of its chunk
paths plus the steps joining consecutive chunks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tictrail.functions.numeric import safe_ratio
from tictrail.operators.sequence import CHUNK, CHUNK_TICS, chunk_of
from tictrail.schemas import SESSION_KEY
from tictrail.sources.snapshots import SnapshotStore

ROWS = "movement_rows"
CHUNKS = "movement_chunks"
TOTALS = "player_movement"
# Stored rows are filed under a hash bucket of their session, so a batch reads
# back only the buckets of the sessions it touches, not the whole history.
BUCKETS = 64
BUCKET = "_bucket"


def _bucket():
    return F.pmod(F.xxhash64(*SESSION_KEY), F.lit(BUCKETS)).cast("int")


def chunk_summaries(rows: DataFrame) -> DataFrame:
    """One row per (session, chunk) from its rows (SESSION_KEY, CHUNK, tic, pos_x, pos_y)."""
    order = ["tic", "pos_x", "pos_y"]
    w = Window.partitionBy(*SESSION_KEY, CHUNK).orderBy(*order)
    dx = F.col("pos_x") - F.lag("pos_x").over(w)
    dy = F.col("pos_y") - F.lag("pos_y").over(w)
    stepped = rows.select(*SESSION_KEY, CHUNK, *order, F.sqrt(dx * dx + dy * dy).alias("step"))
    return stepped.groupBy(*SESSION_KEY, CHUNK).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("tic").alias("min_tic"),
        F.max("tic").alias("max_tic"),
        F.min(F.struct(*order)).alias("first"),
        F.max(F.struct(*order)).alias("last"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("inner_path"),
    )


def session_paths(chunks: DataFrame) -> DataFrame:
    """(session, samples, tics, distance) from chunk summaries; distance is null for one sample."""
    w = Window.partitionBy(*SESSION_KEY).orderBy(CHUNK)
    prev = F.lag("last").over(w)
    dx = F.col("first.pos_x") - prev["pos_x"]
    dy = F.col("first.pos_y") - prev["pos_y"]
    joined = chunks.select("*", F.sqrt(dx * dx + dy * dy).alias("_join"))
    per = joined.groupBy(*SESSION_KEY).agg(
        F.sum("samples").alias("samples"),
        (F.max("max_tic") - F.min("min_tic")).alias("tics"),
        (F.sum("inner_path") + F.coalesce(F.sum("_join"), F.lit(0.0))).alias("_path"),
    )
    return per.select(*SESSION_KEY, "samples", "tics", F.when(F.col("samples") >= 2, F.col("_path")).alias("distance"))


def player_totals(chunks: DataFrame) -> DataFrame:
    moved = session_paths(chunks).where(F.col("distance").isNotNull())
    return moved.groupBy("player_name").agg(
        F.sum("distance").alias("total_distance"), F.sum(F.col("tics").cast("long")).alias("total_tics")
    ).withColumn("speed_per_tic", safe_ratio("total_distance", "total_tics"))


def merge_rows(store: SnapshotStore, batch: DataFrame, batch_id: str, chunk_tics: int = CHUNK_TICS) -> None:
    """Appends a batch of clean rows, recomputes the summaries of the chunks it touches, and publishes the players' totals."""
    if batch_id in store.batches():
        return
    rows = batch.select(*SESSION_KEY, chunk_of("tic", chunk_tics).alias(CHUNK), "tic", "pos_x", "pos_y", _bucket().alias(BUCKET))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = rows.select(*SESSION_KEY, CHUNK).distinct()
        have = set(store.tables())
        all_rows = rows
        if ROWS in have:
            buckets = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            stored = store.read(ROWS).where(F.col(BUCKET).isin(buckets))
            all_rows = rows.unionByName(stored.join(touched, [*SESSION_KEY, CHUNK], "left_semi"))
        fresh = chunk_summaries(all_rows.drop(BUCKET))
        chunks = fresh
        if CHUNKS in have:
            chunks = store.read(CHUNKS).join(touched, [*SESSION_KEY, CHUNK], "left_anti").unionByName(fresh)
        chunks = chunks.persist(StorageLevel.MEMORY_AND_DISK)
        store.publish({CHUNKS: chunks, TOTALS: player_totals(chunks)}, appends={ROWS: rows.repartition(BUCKET)}, partition_by={ROWS: [BUCKET]}, batches=[batch_id])
        chunks.unpersist()
    finally:
        rows.unpersist()


def start_player_movement(clean: DataFrame, store: SnapshotStore, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(store, batch, f"movement-{batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        clean.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint_dir}/player_movement")
        .trigger(**trigger)
        .start()
    )
