"""Which symbols of a corpus lie in a run of n symbols that also starts somewhere else.

Every window of n symbols is filed under its smallest k-gram hash.  Windows
that follow each other under one k-gram form a stretch.  Two windows can only
be equal under one k-gram, so a first exchange of one pair (k-gram, stretch)
per stretch settles most of the corpus: a k-gram seen once means no repeat,
a stretch seen twice means that all of it repeats.  The distinct stretches that
share their k-gram with other ones then travel as passages to the bucket that
owns the k-gram, where an index of the passages tells which of their windows
repeat.  A k-gram with more passages than one index should hold, as in a large
family of edited copies, has its windows dealt out by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tictrail.llm.blocks import ASKED, BLOCK, SLICE_BYTES, Question, answer_rows, answered, in_blocks, seen_twice, texts, with_data
from tictrail.llm.hashing import RunHashes, runs, slices
from tictrail.session import shared_dir

#: What is known of a stretch: whether all of it repeats, and whether its windows are to be looked up.
WHOLE, INDEXED, CROWDED = 1, 2, 4
#: Passages under one k-gram beyond which they are not indexed together.
MOST_PASSAGES = 2048
#: Symbols that one index holds, about.
INDEX_SYMBOLS = 1 << 19

#: Tells for each symbol of some texts whether the window from it on also starts anywhere else in them.
Lookup = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass
class Slice:
    """Some texts of a block: their symbols, bounds, hashes, and stretches [first, last] of window starts."""

    symbols: np.ndarray
    bounds: np.ndarray
    hashes: RunHashes
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray


def stretches(values: np.ndarray, bounds: np.ndarray, n: int, k: int) -> tuple:
    """Stretches of windows of n symbols under one smallest k-gram; none crosses a text's bounds."""
    hashes = RunHashes(values)
    none = np.zeros(0, np.int64)
    if len(values) < n:
        return hashes, none, none, np.zeros(0, np.uint64)
    every = hashes.every(k)
    least, width, reach = every, n - k + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    sizes = np.diff(bounds)
    starts = np.flatnonzero(np.repeat(bounds[1:] - n, sizes)[: len(least)] >= np.arange(len(least)))
    if not len(starts):
        return hashes, none, none, np.zeros(0, np.uint64)
    grams = least[starts]
    new = np.ones(len(starts), bool)
    # A k-gram that leaves its window ends the stretch even if an equal one follows, so no stretch holds a window twice.
    new[1:] = (grams[1:] != grams[:-1]) | (np.diff(starts) != 1) | (every[starts[:-1]] == grams[:-1])
    at = np.flatnonzero(new)
    return hashes, starts[at], starts[np.append(at[1:], len(starts)) - 1], grams[at]


def _judge(values: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """What each (k-gram, stretch) needs: see the constants above; one block looks up a stretch for all."""
    order = np.lexsort((values[:, 1], values[:, 0]))
    gram, stretch = values[order, 0], values[order, 1]
    new_gram = np.ones(len(order), bool)
    new_gram[1:] = gram[1:] != gram[:-1]
    new = new_gram.copy()
    new[1:] |= stretch[1:] != stretch[:-1]
    of_gram, of_stretch = np.cumsum(new_gram) - 1, np.cumsum(new) - 1
    copies = np.bincount(of_stretch, weights=1 + twice[order])[of_stretch]
    kinds = np.bincount(of_gram, weights=new)[of_gram]
    look_up = np.where(kinds > MOST_PASSAGES, CROWDED, INDEXED)
    out = np.empty(len(order), np.uint8)
    out[order] = np.where(copies > 1, WHOLE, 0) + np.where((kinds > 1) & new, look_up, 0)
    return out


class Passages:
    """A block's stretches that are looked up in an index, dealt to the buckets that own their k-grams."""

    def __init__(self, grams: np.ndarray, sizes: np.ndarray, symbols: np.ndarray, n_buckets: int):
        bucket = (grams % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(sizes)
        self.place = runs((ends - sizes)[order], ends[order])
        self.bucket, self.grams, self.sizes, self.symbols = bucket[order], grams[order], sizes[order], symbols[self.place]

    def rows(self, block: int, step: int) -> pa.Table:
        """One row per bucket: the number of passages, their k-grams, their sizes and their symbols."""
        cuts = np.flatnonzero(np.diff(self.bucket, prepend=-1))
        ends = np.append(cuts[1:], len(self.bucket))[: len(cuts)]
        bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        data = [
            np.int64(b - a).tobytes()
            + self.grams[a:b].tobytes()
            + self.sizes[a:b].tobytes()
            + self.symbols[bounds[a] : bounds[b]].tobytes()
            for a, b in zip(cuts, ends, strict=True)
        ]
        columns = [np.full(len(cuts), block), self.bucket[cuts], np.full(len(cuts), step, np.int32), data]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["_block", "_bucket", "_step", "_data"])

    def answers(self, table: pa.Table, step: int) -> np.ndarray:
        """For each symbol of the passages, in the order given, whether a repeated window starts there."""
        got = table.filter(pa.compute.equal(table["_step"], step)).sort_by("_bucket")
        flat = np.frombuffer(b"".join(got["_data"].to_pylist()), np.uint8)
        out = np.zeros(len(self.place), bool)
        out[self.place] = flat == 1
        return out


def look_up(table: pa.Table, n: int, kind: type, lookup: Lookup) -> pa.Table:
    """The passages of all blocks in one bucket, their data replaced by one byte for each symbol."""
    grams, sizes, symbols = [], [], []
    for row in table["_data"].to_pylist():
        number = int(np.frombuffer(row, np.int64, 1)[0])
        grams.append(np.frombuffer(row, np.uint64, number, 8))
        sizes.append(np.frombuffer(row, np.int64, number, 8 + 8 * number))
        symbols.append(np.frombuffer(row, kind, -1, 8 + 16 * number))
    gram, size, symbol = np.concatenate(grams), np.concatenate(sizes), np.concatenate(symbols)
    order = np.argsort(gram, kind="stable")
    ends = np.cumsum(size)
    first = np.flatnonzero(np.append(True, np.diff(gram[order]) != 0))
    edges = np.append(first, len(order))
    flags = np.zeros(len(symbol), np.uint8)
    for a, b in slices(np.add.reduceat(size[order], first), INDEX_SYMBOLS):
        some = order[edges[a] : edges[b]]
        place = runs(ends[some] - size[some], ends[some])
        flags[place] = lookup(symbol[place], np.concatenate([[0], np.cumsum(size[some])]), n)
    return with_data(table, np.split(flags, np.cumsum([len(x) for x in symbols])[:-1]))


def covered(
    docs: DataFrame,
    columns: list[str],
    n: int,
    k: int,
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    kind: type,
    lookup: Lookup,
    finish: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Applies `finish(rows, bytes, bounds, mask)` to every block, the mask telling the repeated symbols.

    `symbols(bytes, bounds)` gives each symbol of some texts as it is, its hash
    value, and the bounds of the texts counted in symbols; `kind` is the type
    of the symbols, and `lookup` the index that passages are looked up in.
    """
    blocked, _, n_buckets = in_blocks(docs, columns)
    by_block = blocked.groupBy(BLOCK)

    def cut(raw: np.ndarray, bounds: np.ndarray) -> Iterator[Slice]:
        for a, b in slices(np.diff(bounds), SLICE_BYTES):
            plain, values, within = symbols(raw[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            yield Slice(plain, within, *stretches(values, within, n, k))

    def stretches_of(parts: list[Slice]) -> Question:
        pairs = [np.stack([s.gram, s.hashes.of(s.first, s.last + n)], axis=1) for s in parts]
        return Question(np.concatenate([*pairs, np.zeros((0, 2), np.uint64)]), n_buckets)

    def open_of(parts: list[Slice], answers: pa.Table) -> tuple:
        """What was said of each stretch; the places that remain to be looked up, and both questions about them."""
        question = stretches_of(parts)
        code = question.answers(answers, 1)
        first = np.zeros(len(code), bool)
        first[question.first] = True
        cuts = np.cumsum([len(s.first) for s in parts])[:-1]
        indexed = [np.flatnonzero(o) for o in np.split(first & (code & INDEXED > 0), cuts)]
        crowded = [np.flatnonzero(o) for o in np.split(first & (code & CROWDED > 0), cuts)]
        places = [runs(s.first[o], s.last[o] + n) for s, o in zip(parts, indexed, strict=True)]
        passages = Passages(
            np.concatenate([*(s.gram[o] for s, o in zip(parts, indexed, strict=True)), np.zeros(0, np.uint64)]),
            np.concatenate([*(s.last[o] + n - s.first[o] for s, o in zip(parts, indexed, strict=True)), np.zeros(0, np.int64)]),
            np.concatenate([*(s.symbols[w] for s, w in zip(parts, places, strict=True)), np.zeros(0, kind)]),
            n_buckets,
        )
        starts = [runs(s.first[o], s.last[o] + 1) for s, o in zip(parts, crowded, strict=True)]
        found = [s.hashes.of(w, w + n) for s, w in zip(parts, starts, strict=True)]
        windows = Question(np.concatenate([*found, np.zeros(0, np.uint64)])[:, None], n_buckets)
        return code, places, passages, starts, windows

    def ask(table: pa.Table) -> pa.Table:
        table, raw, bounds = texts(table)
        return stretches_of(list(cut(raw, bounds))).rows(table[BLOCK][0].as_py(), 1)

    def ask_again(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, raw, bounds = texts(table)
        _, _, passages, _, windows = open_of(list(cut(raw, bounds)), answers)
        block = table[BLOCK][0].as_py()
        return pa.concat_tables([passages.rows(block, 2), windows.rows(block, 3)])

    def own(table: pa.Table) -> pa.Table:
        if table["_step"][0].as_py() == 2:
            return look_up(table, n, kind, lookup)
        return answer_rows(table, 1, seen_twice)

    def close(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, raw, bounds = texts(table)
        parts = list(cut(raw, bounds))
        code, places, passages, starts, windows = open_of(parts, answers)
        indexed, crowded = passages.answers(answers, 2), windows.answers(answers, 3) == 1
        cuts = [np.cumsum([len(x) for x in xs])[:-1] for xs in (places, starts, [p.first for p in parts])]
        masks = []
        for part, place, yes, start, also, known in zip(
            parts, places, np.split(indexed, cuts[0]), starts, np.split(crowded, cuts[1]), np.split(code, cuts[2]), strict=True
        ):
            whole = known & WHOLE > 0
            single = np.concatenate([place[yes], start[also]])
            size = int(part.bounds[-1]) + 1
            opened = np.bincount(np.concatenate([part.first[whole], single]), minlength=size)
            closed = np.bincount(np.concatenate([part.last[whole], single]) + n, minlength=size)
            masks.append(np.cumsum(opened - closed)[:-1] > 0)
        return finish(table, raw, bounds, np.concatenate([*masks, np.zeros(0, bool)]))

    shared_dir(docs.sparkSession)
    # Both later passes read these answers.
    answers = answered(by_block.applyInArrow(ask, ASKED), 2, _judge).checkpoint()
    again = by_block.cogroup(answers.groupBy(BLOCK)).applyInArrow(ask_again, ASKED)
    found = again.groupBy("_bucket", "_step").applyInArrow(own, ASKED)
    return by_block.cogroup(answers.unionByName(found).groupBy(BLOCK)).applyInArrow(close, schema)
