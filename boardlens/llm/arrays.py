"""Numpy helpers for whole columns of texts inside Arrow-backed functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Upper bound on the text handled at once inside a task.  It bounds memory only;
# a single longer text still forms a slice of its own.
SLICE_BYTES = 1_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and each text's start (one more at the end).

    Null counts as the empty text.
    """
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def row_slices(starts: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges that hold about ``size`` bytes each, at least one row."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = int(np.searchsorted(starts, starts[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start+1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow list column from flat values and the length of every list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_spans(data: np.ndarray, starts: np.ndarray, word_bytes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the words of back-to-back texts; ``word_bytes`` tells word bytes."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    after = np.concatenate([[False], inside[:-1]])[:len(data)] & ~edge[:-1]
    before = np.concatenate([inside[1:], [False]])[:len(data)] & ~edge[1:]
    return np.flatnonzero(inside & ~after), np.flatnonzero(inside & ~before) + 1


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, alike wherever these stand."""
    # A span's hash is a difference of running sums, moved back to position 0.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mixed(data.astype(np.uint64) + np.uint64(1)) * powers(HASH_BASE, len(data)),
              out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * powers(HASH_INVERSE, len(data) + 1)[begins])
