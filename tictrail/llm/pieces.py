"""Counts and cuts of many texts at once, given one mask over all their symbols."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set symbols in each text."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def spans(mask: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The maximal runs of set symbols of each text, as {start, end} counted from the text's begin."""
    if not len(mask):
        starts = ends = np.zeros(0, np.int64)
    else:
        first = np.zeros(len(mask) + 1, bool)
        first[bounds] = True
        starts = np.flatnonzero(mask & (first[:-1] | ~np.concatenate([[False], mask[:-1]])))
        ends = np.flatnonzero(mask & (first[1:] | ~np.concatenate([mask[1:], [False]]))) + 1
    text = np.searchsorted(bounds, starts, side="right") - 1
    offsets = np.searchsorted(starts, bounds).astype(np.int32)
    inner = pa.StructArray.from_arrays(
        [pa.array(starts - bounds[text], pa.int64()), pa.array(ends - bounds[text], pa.int64())], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets), inner)


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary per text from bytes that lie side by side."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])
