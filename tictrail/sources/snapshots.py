"""Atomic publication of a set of tables.

Parquet has no transactions, so a set of tables is published as a snapshot:
every changed table is written under a new snapshot folder, and only then a
one-row marker naming where each table of the set lives is committed.
Readers resolve the newest committed marker first, so they see the old set
or the new one, never a mix, and a failed write leaves the previous snapshot
readable.  Unchanged tables are not rewritten: the new marker points at
their existing folders.  Nothing is overwritten in place.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType

_MARKER = StructType(
    [
        StructField("snapshot", StringType(), False),
        StructField("published_at", TimestampNTZType(), False),
        StructField("sequence", LongType(), False),
        StructField("locations", MapType(StringType(), StringType()), False),
        StructField("batches", ArrayType(StringType()), False),
    ]
)


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


class SnapshotStore:
    """Sets of tables published together under `root`.

    Publishing is serialized within a process (streaming queries may share
    a store); processes take turns, and each publish starts from the newest
    committed snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._resolved: tuple[str, dict[str, str], list[str], int] | None = None
        self._written: set[str] = set()

    def refresh(self) -> None:
        """Forgets the resolved snapshot, so the next read finds the newest committed one."""
        self._resolved = None

    def _resolve(self) -> tuple[str, dict[str, str], list[str], int] | None:
        if self._resolved is None:
            row = self._newest_marker()
            if row is None:
                return None
            self._resolved = (row["snapshot"], dict(row["locations"]), list(row["batches"] or []), row["sequence"])
        return self._resolved

    def _newest_marker(self):
        files, folder = self._files(f"{self.root}/_published")
        if not files.exists(folder):
            return None  # nothing published yet; any other failure to read ends the job
        markers = self.spark.read.schema(_MARKER).parquet(f"{self.root}/_published")
        return markers.orderBy(F.col("sequence").desc(), F.col("snapshot").desc()).first()

    def current(self) -> str | None:
        """Id of the snapshot this store reads: the newest committed one when first resolved."""
        resolved = self._resolve()
        return resolved[0] if resolved else None

    def locations(self) -> dict[str, str]:
        resolved = self._resolve()
        return dict(resolved[1]) if resolved else {}

    def batches(self) -> list[str]:
        """Ids of the batches merged into the resolved snapshot, in merge order."""
        resolved = self._resolve()
        return list(resolved[2]) if resolved else []

    def tables(self) -> list[str]:
        return sorted(self.locations())

    def read(self, table: str) -> DataFrame:
        """The table as of the resolved snapshot; an appended table spans several folders."""
        where = self.locations().get(table)
        if where is None:
            raise FileNotFoundError(f"table {table} is not published under {self.root}")
        paths = where.split(",")
        try:
            return self.spark.read.parquet(*paths)
        except Exception:  # folders partitioned by column cannot share one file index
            parts = [self.spark.read.parquet(path) for path in paths]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        sort_within: Mapping[str, list[str]] | None = None,
        keep: bool = True,
        drop: tuple[str, ...] = (),
        appends: Mapping[str, DataFrame] | None = None,
        batches: Sequence[str] = (),
        partition_by: Mapping[str, list[str]] | None = None,
    ) -> str:
        """Writes `tables` (replacing) and `appends` (adding rows), then commits them with the current
        unchanged tables; returns the snapshot id.

        With keep=False only the given tables form the new set; names in
        `drop` leave the set.  Appended rows go to a new folder that the
        table's location list gains, so earlier rows are never rewritten.
        The ids in `batches` are recorded with the snapshot, in the same commit.
        """
        with _lock_for(self.root):
            self.refresh()
            return self._publish_locked(tables, sort_within, keep, drop, appends or {}, batches, partition_by or {})

    def _publish_locked(self, tables, sort_within, keep, drop, appends, new_batches, partition_by) -> str:
        previous = self.locations() if keep else {}
        batches = [*self.batches(), *new_batches]
        # Numbered after the newest snapshot, not by the clock, which may differ between machines.
        sequence = self._resolved[3] + 1 if self._resolve() else 1
        now = datetime.now()
        snap = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        locations = {k: v for k, v in previous.items() if k not in drop}
        writes = []
        for name, df in tables.items():
            order = (sort_within or {}).get(name)
            where = f"{self.root}/snapshots/{snap}/{name}"
            writes.append(((df.sortWithinPartitions(*order) if order else df).write, where))
            locations[name] = where
        for name, df in appends.items():
            where = f"{self.root}/snapshots/{snap}/{name}"
            writes.append((df.write.partitionBy(*partition_by.get(name, [])), where))
            locations[name] = f"{locations[name]},{where}" if name in locations else where
        self._written |= {where for _, where in writes}
        # Small tables wait on scheduling, not on work, so they are written side by side.
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda w: w[0].mode("errorifexists").parquet(w[1]), writes))
        marker = self.spark.createDataFrame([(snap, now, sequence, locations, batches)], _MARKER)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/_published")
        self._resolved = (snap, dict(locations), batches, sequence)
        return snap

    def remove_superseded(self) -> list[str]:
        """Deletes the table folders that this store object wrote and the newest snapshot no longer uses.

        Returns the superseded folders that others wrote.  They still hold what
        has since been deleted from the tables, and are left to their owner.
        Readers of an older snapshot fail from now on.
        """
        with _lock_for(self.root):
            self.refresh()
            used = {path for where in self.locations().values() for path in where.split(",")}
            markers = self.spark.read.schema(_MARKER).parquet(f"{self.root}/_published")
            paths = markers.select(F.explode(F.map_values("locations")).alias("where")).select(F.explode(F.split("where", ",")).alias("path"))
            known = {row["path"] for row in paths.distinct().collect()}  # a few per snapshot
            for path in self._written - used:
                files, folder = self._files(path)
                files.delete(folder, True)
            self._written &= used
            left = ((path, *self._files(path)) for path in sorted(known - used))
            return [path for path, files, folder in left if files.exists(folder)]

    def _files(self, path: str):
        """The file system that holds `path`, and the path in its terms."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder
