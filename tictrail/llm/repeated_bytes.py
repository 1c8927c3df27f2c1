"""Removal of byte strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tictrail.llm import pieces
from tictrail.llm.hashing import byte_values
from tictrail.llm.repeats import covered
from tictrail.llm.suffix_array import repeated_windows

#: Length of the shared strings that count as repeats, and of the samples that bring them together.
MIN_BYTES, SAMPLE_BYTES = 200, 64


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Removes every byte covered by a string of `min_bytes` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, removed (the maximal removed runs, as {start,
    end} in bytes) and kept (the other bytes, in order; a cut may fall inside
    a character).  Repeats are judged on the input, may overlap and may lie in
    one document.  A null text counts as empty; rows with equal or null
    doc_id are documents of their own.  Other columns are ignored.

    Passages that share a sample but are not equal meet in a suffix array,
    whose tree of common prefixes gives the maximal repeats among them.
    """

    def symbols(raw: np.ndarray, bounds: np.ndarray):
        return raw, byte_values(raw), bounds

    def finish(table: pa.Table, raw: np.ndarray, bounds: np.ndarray, mask: np.ndarray) -> pa.Table:
        left = np.concatenate([[0], np.cumsum(np.diff(bounds) - pieces.per_text(mask, bounds))])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array(np.diff(bounds), pa.int64()),
                "removed": pieces.spans(mask, bounds),
                "kept": pieces.binaries(raw[~mask], left),
            }
        )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
    schema += "removed array<struct<start: long, end: long>>, kept binary"
    return covered(docs, ["doc_id", "text"], min_bytes, sample_bytes, symbols, np.uint8, repeated_windows, finish, schema)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes takes from each document."""
    out = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
