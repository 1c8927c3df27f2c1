"""Removal of word sequences that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tictrail.llm import pieces
from tictrail.llm.fm_index import repeated_windows
from tictrail.llm.hashing import word_hashes, words
from tictrail.llm.repeats import covered

#: Length of the shared sequences that count as repeats, and of the samples that bring them together.
MIN_WORDS, SAMPLE_WORDS = 35, 14


def bounds_in_words(start: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(start, bounds)


def apart(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one blank after each, so that no word runs into the next text."""
    out = np.full(len(raw) + len(bounds) - 1, 32, np.uint8)
    sizes = np.diff(bounds)
    out[np.arange(len(raw)) + np.repeat(np.arange(len(sizes)), sizes)] = raw
    return out, bounds + np.arange(len(bounds))


def remove_repeated_words(docs: DataFrame, min_words: int = MIN_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """Removes every word covered by `min_words` consecutive words that also start anywhere else.

    Words are runs of characters other than space and tab to carriage return.
    Returns doc_id, n_words, removed (the maximal removed runs, as {start,
    end} in words) and kept (the other words, joined by one blank).  Repeats
    are judged on the input, may overlap and may lie in one document.  A null
    text has no words; rows with equal or null doc_id are documents of their
    own.  Other columns are ignored.

    Passages that share a sample but are not equal meet in a compressed
    full-text index, and backward search tells how much of them it holds twice.
    """

    def symbols(raw: np.ndarray, bounds: np.ndarray):
        data, bounds = apart(raw, bounds)
        start, end = words(data)
        hashes = word_hashes(data, start, end)
        return hashes, hashes, bounds_in_words(start, bounds)

    def finish(table: pa.Table, raw: np.ndarray, bounds: np.ndarray, mask: np.ndarray) -> pa.Table:
        data, bounds = apart(raw, bounds)
        start, end = words(data)
        within = bounds_in_words(start, bounds)
        edge = np.zeros(len(data) + 1, np.int8)
        edge[start[~mask]] = 1
        edge[end[~mask] + 1] -= 1  # the blank after a word stays with it
        stays = np.cumsum(edge[:-1], dtype=np.int8) > 0
        data[end] = 32
        sizes = pieces.per_text(stays, bounds)
        kept = pieces.binaries(data[stays], np.concatenate([[0], np.cumsum(sizes)]))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(np.diff(within), pa.int64()),
                "removed": pieces.spans(mask, within),
                "kept": kept.cast(pa.string()),
            }
        )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
    schema += "removed array<struct<start: long, end: long>>, kept string"
    out = covered(docs, ["doc_id", "text"], min_words, sample_words, symbols, np.uint64, repeated_windows, finish, schema)
    return out.withColumn("kept", F.rtrim("kept"))


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated sequences of 35 words takes from each document."""
    out = remove_repeated_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
