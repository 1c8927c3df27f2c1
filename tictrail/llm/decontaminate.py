"""Documents that contain benchmark items, found even when a few characters of the item were changed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tictrail.llm.hashing import slices

#: Share of an item's bytes that may differ, and the shortest item that may differ at all.
ERROR_RATE, MIN_BYTES = 0.08, 32
#: Bytes of benchmark text that one pass over the documents looks for.
PART_BYTES = 8 << 20
#: Bytes of documents that are searched at a time; a longer text is searched alone.
SLICE_BYTES = 1 << 20
#: Length of the substrings whose absence rules out a match before it is measured.
GRAM = 4

#: Letters, digits and bytes of other scripts stay; everything else separates words.
_WORDS = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)


def plain(column: pa.Array) -> tuple[str, np.ndarray]:
    """All texts in lower case, without punctuation, one blank between words and around texts; and their bounds.

    One character stands for one byte of UTF-8.
    """
    lower = pc.utf8_lower(column.fill_null("").cast(pa.large_string())).cast(pa.large_binary())
    _, offsets, data = lower.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lower.offset : lower.offset + len(lower) + 1]
    raw = _WORDS[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    texts = np.repeat(np.arange(len(lower)), np.diff(bounds))
    spaced = np.full(len(raw) + len(lower) + 1, 32, np.uint8)
    spaced[np.arange(len(raw)) + texts + 1] = raw
    keep = np.ones(len(spaced), bool)
    keep[1:] = (spaced[1:] != 32) | (spaced[:-1] != 32)
    left = np.concatenate([[0], np.cumsum(keep)])
    return spaced[keep].tobytes().decode("latin-1"), left[bounds + np.arange(len(bounds))]


@dataclass
class Item:
    """A benchmark item prepared for search: its text, error budget, letters' bit masks and substrings."""

    item_id: object
    text: str
    budget: int

    def __post_init__(self) -> None:
        self.masks: dict[str, int] = {}
        for i, c in enumerate(self.text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i
        self.grams = {self.text[i : i + GRAM] for i in range(len(self.text) - GRAM + 1)}

    def pieces(self) -> Iterator[tuple[int, str]]:
        """One piece more than there may be errors, so that one of them is intact in every match."""
        cuts = [len(self.text) * i // (self.budget + 1) for i in range(self.budget + 2)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def distance(self, text: str) -> int:
        """Least edit distance between the item and any substring of the text (bit-parallel)."""
        if self.text in text:
            return 0
        shared = len(self.grams.intersection([text[i : i + GRAM] for i in range(len(text) - GRAM + 1)]))
        if shared < len(self.grams) - GRAM * self.budget:
            return self.budget + 1
        size = len(self.text)
        every, top = (1 << size) - 1, 1 << (size - 1)
        up, down, score = every, 0, size
        best = size
        for c in text:
            same = self.masks.get(c, 0)
            across = same | down
            diagonal = (((same & up) + up) ^ up) | same
            more = down | (every & ~(diagonal | up))
            less = up & diagonal
            if more & top:
                score += 1
            elif less & top:
                score -= 1
                best = min(best, score)
            more, less = (more << 1) & every, (less << 1) & every
            up, down = less | (every & ~(across | more)), more & across
        return best


class Searcher:
    """Looks for prepared items in batches of texts."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        # A short item has to be there as it is, in whole words: a blank precedes it here, and _matches looks for the one behind it.
        self.items = [Item(i, t, int(error_rate * len(t))) if len(t) >= MIN_BYTES else Item(i, f" {t}", 0) for i, t in items]
        self.pieces = ahocorasick.Automaton()
        for n, item in enumerate(self.items):
            for offset, piece in item.pieces():
                self.pieces.get(piece, None) or self.pieces.add_word(piece, [])
                self.pieces.get(piece).append((n, offset, len(piece)))
        self.pieces.make_automaton()

    def matches(self, column: pa.Array) -> dict[tuple[int, int], int]:
        """{(row, item): distance} of all items found, a few texts at a time so that memory stays bounded."""
        found: dict[tuple[int, int], int] = {}
        sizes = pc.binary_length(column.fill_null("")).to_numpy(zero_copy_only=False)
        for a, b in slices(sizes, SLICE_BYTES):
            found |= {(a + row, n): d for (row, n), d in self._matches(column.slice(a, b - a)).items()}
        return found

    def _matches(self, column: pa.Array) -> dict[tuple[int, int], int]:
        joined, bounds = plain(column)
        found: dict[tuple[int, int], int] = {}
        tried = set()
        for end, hits in self.pieces.iter(joined):
            row = int(np.searchsorted(bounds, end, side="right")) - 1
            for n, offset, size in hits:
                start = end + 1 - size - offset
                if (row, n) in found or (n, start) in tried:
                    continue
                tried.add((n, start))
                item = self.items[n]
                if item.text[0] == " " and joined[end + 1] != " ":
                    continue
                a = max(start - item.budget, int(bounds[row]))
                b = min(start + len(item.text) + item.budget, int(bounds[row + 1]))
                distance = item.distance(joined[a:b])
                if distance <= item.budget:
                    found[row, n] = distance
        return found


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The searchable items, in parts of bounded size; the driver and each task hold one part at a time."""
    sized = benchmark.select("item_id", "text").where(F.octet_length("text") > 0)
    volume = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-volume // PART_BYTES)
    for part in range(n):
        rows = sized.where(F.pmod(F.xxhash64("text"), F.lit(n)) == part).distinct().collect()
        texts = [plain(pa.array([r.text]))[0].strip() for r in rows]
        items = [(r.item_id, t) for r, t in zip(rows, texts, strict=True) if t]
        if items:
            yield items


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains: doc_id, item_id, distance.

    Texts are compared in lower case and without punctuation or line breaks.
    An item counts as contained when its edit distance to some part of the
    document is at most `error_rate` of its length; distance is that number,
    in bytes.  Items of less than 32 bytes count only as they are and in whole
    words, since ordinary sentences come close to them.  Null texts contain nothing.  Repeated rows of
    either table give repeated pairs for documents, and one pair for items.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
    schema += f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, distance int"
    id_type = pa.int64() if benchmark.schema["item_id"].dataType.simpleString() == "bigint" else None
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _parts(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(items, error_rate)
            for batch in batches:
                found = searcher.matches(batch["text"])
                rows = pa.array([r for r, _ in found], pa.int64())
                ids = pa.array([searcher.items[n].item_id for _, n in found], id_type)
                distances = pa.array(list(found.values()), pa.int32())
                yield pa.record_batch([batch["doc_id"].take(rows), ids, distances], ["doc_id", "item_id", "distance"])

        out = out.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; see `benchmark_matches`."""
    for items in _parts(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(items, error_rate)
            for batch in batches:
                bad = {row for row, _ in searcher.matches(batch["text"])}
                yield batch.filter(pa.array([i not in bad for i in range(len(batch))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that contain a benchmark item, with the item."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, items)
