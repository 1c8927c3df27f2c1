"""Documents dealt into blocks, and questions between blocks about values that occur in several.

Finding values that occur twice in a corpus needs every value to meet its
equals once.  One Spark row per value would cost far more than the value, so
each block of documents packs its distinct values into one binary per
bucket of the value range; the task that owns a bucket answers every block
with one byte per value.  A value that a block holds a thousand times
travels once, so a frequent value burdens no task.  A block sends at most one
row per bucket and never more rows than it has distinct values.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY, BLOCK = "_key", "_block"
ASKED = "_block long, _bucket long, _step int, _data binary"
#: Bytes of text that one block holds, about.
BLOCK_BYTES = 6 << 20
#: Bytes of text whose values one bucket owns, about, and the fewest buckets.
BUCKET_BYTES, LEAST_BUCKETS = 24 << 20, 32
#: Bytes of text whose hashes are in memory at once.
SLICE_BYTES = 1 << 20


def in_blocks(docs: DataFrame, columns: list[str]) -> tuple[DataFrame, int, int]:
    """The given columns with a row key and a block number, the number of blocks and of buckets.

    The key covers the given columns, so rows with equal keys are equal and
    take each other's place; the number of blocks follows the volume of text.
    """
    spark = docs.sparkSession
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(2 * parts, -(-volume // BLOCK_BYTES))
    n_buckets = max(LEAST_BUCKETS, volume // BUCKET_BYTES)
    keyed = docs.select(*columns, F.xxhash64(*columns).alias(KEY))
    return keyed.withColumn(BLOCK, F.pmod(F.col(KEY), F.lit(n_blocks)).cast("long")), n_blocks, n_buckets


def texts(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A block's rows in the order of their keys, all their bytes, and where each text begins (and the last ends)."""
    table = table.sort_by(KEY).combine_chunks()
    column = table.column("text").fill_null("").cast(pa.large_binary()).combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_binary())
    if not len(column):
        return table, np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return table, raw, bounds - bounds[0]


class Question:
    """A block's distinct values, each with further 8-byte columns, dealt to the buckets that own them."""

    def __init__(self, values: np.ndarray, n_buckets: int, halved: bool = False):
        """`values`: one row per occurrence; the first column decides the bucket.

        `halved` sends the upper 32 bits only, where a rare mix-up does no harm.
        """
        packed = np.ascontiguousarray(values).view([(f"f{i}", np.uint64) for i in range(values.shape[1])]).ravel()
        if values.shape[1] == 1:
            unique, self.first, self.where, times = np.unique(
                values[:, 0], return_index=True, return_inverse=True, return_counts=True
            )
            unique = unique[:, None]
        else:
            order = np.lexsort([packed[f"f{i}"] for i in reversed(range(values.shape[1]))])
            rows = values[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
            group = np.cumsum(new) - 1
            self.where = np.empty(len(rows), np.int64)
            self.where[order] = group
            self.first = order[new]
            times = np.bincount(group, minlength=int(new.sum()))
            unique = rows[new]
        bucket = (unique[:, 0] % np.uint64(n_buckets)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.unique, self.twice = unique[self.order], (times[self.order] > 1).astype(np.uint8)
        self.bucket = bucket[self.order]
        if halved:
            self.unique = (self.unique >> np.uint64(32)).astype(np.uint32)

    def rows(self, block: int, step: int) -> pa.Table:
        cuts = np.flatnonzero(np.diff(self.bucket, prepend=-1))
        ends = np.append(cuts[1:], len(self.bucket))[: len(cuts)]
        data = [
            self.unique[a:b].tobytes(order="F") + self.twice[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)
        ]
        n = len(cuts)
        return pa.table(
            {
                "_block": pa.array(np.full(n, block), pa.int64()),
                "_bucket": pa.array(self.bucket[cuts], pa.int64()),
                "_step": pa.array(np.full(n, step), pa.int32()),
                "_data": pa.array(data, pa.binary()),
            }
        )

    def answers(self, table: pa.Table, step: int) -> np.ndarray:
        """The answer to each occurrence, in the order of the values asked about."""
        got = table.filter(pa.compute.equal(table["_step"], step)).sort_by("_bucket")
        flat = np.frombuffer(b"".join(got["_data"].to_pylist()), np.uint8)
        by_unique = np.empty(len(flat), np.uint8)
        by_unique[self.order] = flat
        return by_unique[self.where]


def answer_rows(table: pa.Table, width: int, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], kind=np.uint64) -> pa.Table:
    """The questions of all blocks to one bucket, their values replaced by one byte each."""
    table = table.sort_by("_block")
    parts = [np.frombuffer(x, np.uint8) for x in table["_data"].to_pylist()]
    size = np.dtype(kind).itemsize * width
    sizes = [len(x) // (size + 1) for x in parts]
    values = np.concatenate([x[: size * n].view(kind).reshape(width, n).T for x, n in zip(parts, sizes, strict=True)])
    twice = np.concatenate([x[size * n :] for x, n in zip(parts, sizes, strict=True)])
    return with_data(table, np.split(answer(values, twice), np.cumsum(sizes)[:-1]))


def with_data(table: pa.Table, data: list[np.ndarray]) -> pa.Table:
    column = pa.array([x.tobytes() for x in data], pa.binary())
    return table.set_column(table.schema.get_field_index("_data"), "_data", column)


def answered(asked: DataFrame, width: int, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], kind=np.uint64) -> DataFrame:
    """One row per question, its values replaced by one byte each.

    `answer(values, twice)` sees every distinct value of each block in one
    bucket, `twice` telling that the block holds it more than once.
    """
    return asked.groupBy("_bucket").applyInArrow(lambda table: answer_rows(table, width, answer, kind), ASKED)


def seen_twice(values: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """1 for each value that the corpus holds more than once."""
    _, where, times = np.unique(values[:, 0], return_inverse=True, return_counts=True)
    return ((times + np.bincount(where, weights=twice, minlength=len(times)))[where] > 1).astype(np.uint8)


def frequency(values: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """How many hold each value, up to 255; a block that holds it several times counts as two."""
    _, where, times = np.unique(values[:, 0], return_inverse=True, return_counts=True)
    return np.minimum(255, times + np.bincount(where, weights=twice, minlength=len(times)))[where].astype(np.uint8)
