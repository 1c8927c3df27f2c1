"""Spelling variants: rare words that are one edit away from a much more frequent word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tictrail.session import shared_dir

#: How many times as frequent as a word its form has to be.
RATIO = 5
#: Characters compared at once, so that a task's matrices stay small.
TILE_CHARS = 4_000_000


def _free(longer: int | Column) -> int | Column:
    """Letters that words of one block may differ in: two, or an eighth of a long word."""
    return F.greatest(F.lit(2), F.ceil(longer / 8)).cast("int") if isinstance(longer, Column) else max(2, -(-longer // 8))


def _blocks(word: Column) -> Column:
    """The blocks that a word is compared in, as structs (longer, free_at, block).

    With one edit between two words, a common beginning and a common end cover
    all but one letter of the longer one.  So for some stretch of a few free
    letters, both words agree in all that stands before it and all that stands
    after it.  A block holds the words that agree so, for one length of the
    longer word and one place of the free stretch; two free letters allow only
    the square of the alphabet, however many words there are.
    """

    def places(longer: Column) -> Column:
        width = _free(longer)
        key = lambda i: F.xxhash64(F.left(word, i * width), F.right(word, F.greatest(longer - (i + 1) * width, F.lit(0))))
        place = lambda i: F.struct(longer.alias("longer"), i.alias("free_at"), key(i).alias("block"))
        return F.transform(F.sequence(F.lit(0), F.ceil(longer / width).cast("int") - 1), place)

    return F.flatten(F.transform(F.array(F.length(word), F.length(word) + 1), places))


def _tile(longer: int, free_at: np.ndarray, block: np.ndarray, words: np.ndarray, n: np.ndarray) -> dict[str, list]:
    """Near words of each row among the rows of its block; all rows belong to one length and are sorted by block.

    The words' code points fill two padded matrices, one aligned at the
    beginning and one at the end.  Rows are compared with those 1, 2, 3, ... places
    below for all blocks at once, until no block is that tall.
    """
    rows = len(words)
    from_start = np.ascontiguousarray(words).view(np.uint32).reshape(rows, longer)
    short = np.char.str_len(words) < longer
    from_end = np.where(short[:, None], np.roll(from_start, 1, axis=1), from_start)
    same_block = (block[1:] == block[:-1]) & (free_at[1:] == free_at[:-1])
    starts = np.flatnonzero(np.concatenate([[True], ~same_block]))
    ends = np.repeat(np.append(starts[1:], rows), np.diff(np.append(starts, rows)))
    rank = np.empty(rows, np.int64)
    rank[np.lexsort((words, -n))] = np.arange(rows)
    n_near, best = np.zeros(rows, np.int64), np.full(rows, rows)
    upper, step = np.arange(rows), 1
    while len(upper := upper[upper + step < ends[upper]]):
        lower = upper + step
        differs = from_start[upper] != from_start[lower]
        start = np.where(differs.any(axis=1), differs.argmax(axis=1), longer)
        differs = (from_end[upper] != from_end[lower])[:, ::-1]
        end = np.where(differs.any(axis=1), differs.argmax(axis=1), longer)
        near = (start + end >= longer - 1) & ~(short[upper] & short[lower])
        # A pair that shares several blocks counts in the one whose free letters hold the first difference.
        near &= np.minimum(start, longer - 1) // _free(longer) == free_at[upper]
        for one, other in ((upper[near], lower[near]), (lower[near], upper[near])):
            np.add.at(n_near, one, 1)
            np.minimum.at(best, one, rank[other])
        step += 1
    found, by_rank = np.flatnonzero(n_near), np.argsort(rank)
    chosen = by_rank[best[found]]
    return {"word": words[found], "n_near": n_near[found], "best_n": n[chosen], "best": words[chosen]}


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words per row, from rows sorted by length and block; a block is never cut."""

    def tiles(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lengths = table["longer"].to_numpy()
        for longer in np.unique(lengths):
            part = table.slice(np.searchsorted(lengths, longer), int((lengths == longer).sum()))
            words = np.array(part["word"].to_pylist(), dtype=f"U{longer}")
            out = _tile(int(longer), part["free_at"].to_numpy(), part["block"].to_numpy(), words, part["n"].to_numpy())
            yield pa.RecordBatch.from_pydict({k: pa.array(v.tolist(), pa.int64() if v.dtype.kind == "i" else pa.string()) for k, v in out.items()})

    waiting, chars = [], 0
    for batch in batches:
        waiting.append(batch)
        chars += sum(batch["longer"].to_pylist())
        if chars >= TILE_CHARS:
            table = pa.Table.from_batches(waiting).combine_chunks()
            keys = [table[c].to_numpy() for c in ("longer", "free_at", "block")]
            open_rows = np.logical_and.reduce([k == k[-1] for k in keys])
            cut = int(len(open_rows) - open_rows.sum())
            if cut:
                yield from tiles(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
                chars = sum(table["longer"].slice(cut).to_pylist())
    if waiting:
        yield from tiles(pa.Table.from_batches(waiting).combine_chunks())


def near_words(counts: DataFrame) -> DataFrame:
    """Words (word, n) with `n_near`, their number of near words, and `best_n` and `best`, the most frequent of these.

    Two words are near if exactly one code point is inserted, deleted or
    replaced between them.  Of equally frequent ones the first in code-point
    order is the best; words without near words are not in the result.
    """
    placed = counts.where(F.length("word") > 0).select("word", "n", F.inline(_blocks(F.col("word"))))
    # Blocks are dealt by hash, and each task reads its own in order, so no task needs more than a block and a tile.
    ordered = placed.repartition("longer", "free_at", "block").sortWithinPartitions("longer", "free_at", "block")
    found = ordered.mapInArrow(_near_in_blocks, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct(-F.col("best_n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("best_n").alias("best_n"), best["best"].alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead in the end; each round doubles the steps taken."""
    shared_dir(forms.sparkSession)  # checkpoints go to the folder that all executors share
    links = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while not links.where("moved").isEmpty():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        onward = F.coalesce("next", "root").alias("root")
        links = links.join(ahead, "root", "left").select("word", onward, F.col("next").isNotNull().alias("moved")).checkpoint()
    return links.drop("moved")


def spelling_forms(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The usual form of each word in `counts` (word, n: its number of occurrences).

    A word's `form` is its most frequent near word (see `near_words`), if that
    one is at least `ratio` times as frequent; otherwise it is null, and so is
    `form_n`.  `root` is the word that the forms lead to, or the word itself.
    Rows of one word are added up; null and empty words are left out.
    """
    words = counts.where(F.length("word") > 0).groupBy("word").agg(F.sum("n").alias("n"))
    near = words.join(near_words(words), "word", "left")
    usual = F.col("best_n") >= ratio * F.col("n")
    formed = near.select(
        "word",
        F.when(usual, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best_n")).alias("form_n"),
    ).checkpoint()
    rooted = formed.join(_roots(formed.where("form IS NOT NULL").select("word", "form")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
