"""Streaming readers of input tables arriving as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tictrail import schemas

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def table_stream(
    spark: SparkSession, folder: str, table: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files of input `table` in `folder` (those matching `glob`), read with the table's schema.

    A match may also be a folder, as Spark writes tables: then its files are read, whatever their names.
    A micro-batch takes all new files unless `max_files_per_trigger` is given.
    Repeat removal remembers every row, so where the session has Spark's default
    store for such state, which is memory, it gets one on disk.
    """
    if spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(schemas.INPUTS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Waits for queries started with an available-now trigger; re-raises a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
