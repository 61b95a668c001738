"""Vectorised text helpers: Arrow string columns seen as UTF-8 bytes in numpy.

Tasks receive documents in Arrow batches.  These helpers cut a batch into slices of a few
megabytes, so that temporary arrays stay small however many rows a batch has, find words,
and hash words and word sequences for a whole slice at once.  Texts are always taken whole;
only a single text longer than a slice makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


@dataclass(frozen=True)
class Texts:
    """Several texts in one byte array: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """The rows of a string column as bytes; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    if not len(column):
        return Texts(data[:0], np.zeros(1, np.int64))
    return Texts(data[ends[0] : ends[-1]], ends - ends[0])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Consecutive rows of about ``size`` bytes of text, as ``(rows, texts)``."""
    whole = texts_of(column)
    first = 0
    while first < len(whole):
        last = int(np.searchsorted(whole.offsets, whole.offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(whole))
        begin, end = whole.offsets[first], whole.offsets[last]
        yield slice(first, last), Texts(whole.data[begin:end], whole.offsets[first : last + 1] - begin)
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a text's edge."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of the first word of each text (and the end)."""
    starts, ends = runs(~WHITE[texts.data], texts.offsets)
    return starts, ends, np.searchsorted(starts, texts.offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) <= n:
        n = max(n + 1, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for base, name in ((_BASE, "_powers"), (inverse, "_inverse_powers")):
            steps = np.full(n, base)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    _grow_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SALTS[data] * _powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _inverse_powers[starts])


def sequence_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each ``n`` consecutive items (``len(items) - n + 1`` of them)."""
    if len(items) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(items) - n + 1, np.uint64)
    for k in range(n):
        out = (out + items[k : len(items) - n + 1 + k]) * _BASE
        out ^= out >> np.uint64(29)
    return mixed(out)
