"""Stretches of a text that repeat with a period, found exactly by recompression.

Each task turns the words of its texts into symbols and compresses the sequence again and again:
one level replaces blocks of equal symbols, the next replaces pairs of different ones, chosen by
what they are and not by where they stand.  Equal stretches so get equal symbols, save for a few at
their edges, and how far two places agree can be read by climbing a few levels up and down again.

A run of period p covers two places p apart on any grid whose step is its length less p.  One grid
for each period gives about n log n pairs of places for n words; pairs that agree for a few words
are extended to both sides, and what is long enough is a run.  Names of symbols are exact, never
hashes.

Work and memory follow the texts of a task, a few megabytes at a time; no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.textbytes import SLICE_BYTES, mixed

LEAST_WORDS = 12
_FIRST_PAIRS, _PAIRS_AT_ONCE = 1 << 18, 1 << 21
_RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _names(keys: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where the keys are."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Level:
    """Symbols, and how the next level groups them."""

    symbols: np.ndarray
    group: np.ndarray  # the next level's symbol that each one belongs to
    first: np.ndarray  # the first member of each of those
    rest: np.ndarray  # members of its group from each symbol on
    blocks: bool


class Grammar:
    """A run-length grammar of a sequence, built level by level as far as questions need it.

    The sequence must end with a symbol that occurs nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[Level] = []
        self._top = _names(symbols)

    def level(self, number: int) -> Level:
        while len(self._levels) <= number:
            self._compress()
        return self._levels[number]

    def _compress(self) -> None:
        now, number = self._top, len(self._levels)
        blocks = number % 2 == 0
        if blocks:
            joined = now[1:] == now[:-1]
        else:
            left = mixed(now.astype(np.uint64) + (np.uint64(number) << np.uint64(40))) & np.uint64(1) == 0
            joined = left[:-1] & ~left[1:]
        begins = np.concatenate(([True], ~joined))
        first = np.flatnonzero(begins)
        size = np.diff(np.append(first, len(now)))
        group = np.cumsum(begins) - 1
        rest = (first + size)[group] - np.arange(len(now))
        second = size if blocks else np.where(size == 2, now[first + size - 1] + 1, 0)
        self._levels.append(Level(now, group, first, rest, blocks))
        self._top = _names(now[first] * (int(second.max()) + 1) + second)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols from ``x`` on equal those from ``y`` on, for many pairs ``x < y``."""
        asked, start, number = np.arange(len(x)), y, 0
        stopped = []
        while len(asked):
            at = self.level(number)
            same = at.symbols[x] == at.symbols[y]
            stopped.append((asked[~same], x[~same], y[~same]))
            asked, x, y = asked[same], x[same], y[same]
            # Finish groups that either place is in the middle of, then go on with whole groups.
            inside = (at.first[at.group[x]] != x) | (at.first[at.group[y]] != y)
            step = np.where(inside, np.minimum(at.rest[x], at.rest[y]), 0)
            differ = inside & (at.rest[x] != at.rest[y])
            x, y = x + step, y + step
            stopped.append((asked[differ], x[differ], y[differ]))
            asked, x, y = asked[~differ], at.group[x[~differ]], at.group[y[~differ]]
            number += 1
        out = np.zeros(len(start), np.int64)
        for number in range(number - 1, -1, -1):
            if len(asked):  # these differ one level up: part of their first groups may agree
                at = self.level(number)
                x, y = at.first[x], at.first[y]
                step = np.minimum(at.rest[x], at.rest[y]) if at.blocks else 1
                step = np.where(at.symbols[x] == at.symbols[y], step, 0)
                x, y = x + step, y + step
            here = stopped[2 * number : 2 * number + 2]
            asked, x, y = (np.concatenate(c) for c in zip((asked, x, y), *here, strict=True))
        out[asked] = y - start[asked]
        return out


def _grid(starts: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that every run has a place on the grid of its period."""
    most = np.where(sizes >= least, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = np.maximum(period, least - period)
    count = (sizes[text] - period - 1) // step + 1
    ends = np.cumsum(count)
    begin, pairs = 0, _FIRST_PAIRS
    while begin < len(text):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + pairs, "right")))
        part = slice(begin, end)
        which = np.repeat(np.arange(begin, end), count[part])
        place = np.arange(len(which)) + before - (ends[which] - count[which])
        yield starts[text[which]] + place * step[which], period[which]
        begin, pairs = end, _PAIRS_AT_ONCE


def _open(symbols: np.ndarray, at: np.ndarray, period: np.ndarray, runs: np.ndarray, least: int) -> np.ndarray:
    """Which places may lie in a run of their period that is not known yet."""
    held = np.flatnonzero(symbols[at] == symbols[at + period])
    # Half of the words that must agree lie on one side.
    half = (least - least // 2) // 2
    for side in range(2):
        agree = held
        for k in range(1, half):
            x = at[agree] + (-k if side else k)
            y = x + period[agree]
            agree = agree[(x >= 0) & (y < len(symbols)) & (symbols[x] == symbols[np.minimum(y, len(symbols) - 1)])]
        found = agree if not side else np.union1d(found, agree)
    if len(runs):  # a known run answers for all multiples of its period
        furthest = np.maximum.accumulate(runs[:, 1])
        longest = np.maximum.accumulate(np.where(runs[:, 1] == furthest, np.arange(len(runs)), 0))
        last = np.searchsorted(runs[:, 0], at[found], "right") - 1
        near = runs[longest[last]]
        known = (last >= 0) & (near[:, 1] > at[found] + period[found]) & (period[found] % near[:, 2] == 0)
        found = found[~known]
    return found


def _chosen(symbols: np.ndarray, starts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of some texts only, and how far each of these texts moved."""
    ends = np.append(starts[1:], len(symbols))
    sizes = (ends - starts)[texts]
    moved = starts[texts] - (np.cumsum(sizes) - sizes)
    return symbols[np.arange(sizes.sum()) + np.repeat(moved, sizes)], moved


def runs_of(words: np.ndarray, offsets: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs in several texts, as rows ``(start, end, period)`` by start, then period.

    ``words`` holds numbers from 0, text after text; ``offsets`` says where each text begins, and
    the end.  A run is a stretch of at least ``least`` words and two smallest periods that cannot be
    extended.
    """
    sizes = np.diff(offsets)
    texts = len(sizes)
    # A symbol of its own after each text keeps runs within texts.
    starts = offsets[:-1] + np.arange(texts)
    symbols = np.empty(len(words) + texts, np.int64)
    close = np.zeros(len(symbols), bool)
    close[starts + sizes] = True
    symbols[~close] = words
    symbols[close] = np.arange(texts) + (int(words.max()) + 1 if len(words) else 0)
    held = np.zeros(0, np.int64)
    found = np.zeros((0, 3), np.int64)
    for at, period in _grid(starts, sizes, least):
        open_ = _open(symbols, at, period, found, least)
        at, period = at[open_], period[open_]
        if not len(at):
            continue
        text = np.searchsorted(starts, at, "right") - 1
        if not np.array_equal(held, concerned := np.unique(text)):  # a long text keeps its grammars
            held = concerned
            part, moved = _chosen(symbols, starts, held)
            onward, backward = Grammar(part), Grammar(np.append(part[::-1], symbols.max() + 1))
        x = at - moved[np.searchsorted(held, text)]
        end = at + period + onward.common(x, x + period)
        # Read backwards, the later place comes first.
        start = at - backward.common(len(part) - x - period, len(part) - x)
        long = end - start >= np.maximum(least, 2 * period)
        found = np.unique(np.concatenate((found, np.stack((start, end, period), axis=1)[long])), axis=0)
        # Multiples of a period give the same stretch: the smallest one stands first.
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[new]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    found[:, :2] -= np.searchsorted(starts, found[:, 0], "right")[:, None] - 1
    return found


def _parts(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """Consecutive texts of a few megabytes together."""
    part, size = [], 0
    for text in texts:
        part.append(text or b"")
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _described(texts: list[bytes], least: int) -> Iterator[tuple[list[dict[str, int]], bytes]]:
    """Each text's runs, and its words without the repeats."""
    split = [t.split() for t in texts]
    offsets = np.cumsum([0, *map(len, split)])
    numbers = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    runs = runs_of(numbers, offsets, least)
    edges = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges) == 0
    ends = np.searchsorted(runs[:, 0], offsets)
    for i, words in enumerate(split):
        own = runs[ends[i] : ends[i + 1]]
        if len(own):
            words = [w for w, keep in zip(words, kept[offsets[i] : offsets[i + 1]].tolist(), strict=True) if keep]
        shown = [{"start": s - int(offsets[i]), "length": e - s, "period": p} for s, e, p in own.tolist()]
        yield shown, b" ".join(words)


def repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every row's text and the text without its repeats: ``(key, runs, collapsed)``.

    Words are separated by ASCII white space and compared exactly.  ``runs`` lists
    ``(start, length, period)`` in words, by start, then period.  ``collapsed`` leaves out each word
    that some run holds after its first period, and joins the others by one space.

    Every row gives one row, repeated rows too.  A null or empty text has no runs and collapses to
    an empty one; other columns are not read, and an empty table gives an empty result.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in _parts(batch.column(1).cast(pa.large_binary()).to_pylist()):
                runs, collapsed = zip(*_described(part, least), strict=True)
                keys = batch.column(0).slice(row, len(part))
                row += len(part)
                shape = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
                left = pa.array(collapsed, pa.large_binary()).cast(pa.large_string()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([keys, pa.array(runs, shape), left], ["key", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), text).mapInArrow(describe, f"key {kind}, runs {_RUN}, collapsed string")
    return found.withColumnRenamed("key", key)


def described_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of what collapsing leaves."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    rows = repetitions(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, start, period = (F.col("longest").getField(n) for n in ("length", "col2", "col3"))
    return rows.select(
        "doc_id",
        "n_runs",
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
