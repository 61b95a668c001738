"""Removing passages that earlier documents hold already, byte by byte and exactly.

A byte goes when a string of ``LEAST`` bytes around it also starts in a document with a smaller
key.  Nobody can hold the whole corpus in one suffix array, so equal strings are brought together
first and sorted there:

1. Each document is cut into stretches of neighbouring strings that share a *guide*, the smallest
   hash of the ``GUIDE`` bytes at any place in the string.  Equal strings have equal guides.
   Stretches are dealt by guide.  Where whole stretches are equal, all but those of the smallest
   key go, and no text needs to move for that.  A guide that very many different stretches share,
   as at the edges of a common passage, would gather them all in one place; their strings are
   dealt one by one instead, each by its own hash.
2. Different stretches with one guide may still share strings.  Only their text is fetched, and a
   Burrows-Wheeler transform of it is searched breadth-first: intervals of suffixes that share
   ``n`` bytes are extended backwards to those that share ``n + 1``, until ``LEAST`` is reached.
   The smallest key in an interval decides for all its strings.
3. Each document loses what the first two steps found.

Arrays of many entries travel as single binary values, so Spark moves few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.storage import read_corpus, stored
from churnkit.llm.textbytes import Texts, slices, span_hashes, texts_of
from churnkit.llm.tokens import gathered

LEAST = 50
GUIDE = 20
# Text bytes whose stretches, or documents, are worked on together.
_TOGETHER = 8 << 20
_HELD = 32 << 20
# Different stretches that may share a guide, and text bytes that are enough to tell which guides have more.
MOST = 16_384
_SAMPLE = 32 << 20
_NO_KEY = np.iinfo(np.int64).max
_PLACES = [("key", "<i8"), ("start", "<i4"), ("size", "<i4")]


def stretches(texts: Texts, least: int = LEAST, guide: int = GUIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Guide, text, start and end of each stretch of ``least``-byte strings; starts are in ``data``."""
    size = len(texts.data)
    if size < least:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    at = np.arange(size - guide + 1)
    lowest = span_hashes(texts.data, at, at + guide)
    width, have = least - guide + 1, 1
    while have < width:  # the smallest of twice as many hashes each time
        step = min(have, width - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    whole = np.zeros(size + 1, np.int32)
    lengths = np.diff(texts.offsets)
    long = lengths >= least
    np.add.at(whole, texts.offsets[:-1][long], 1)
    np.add.at(whole, texts.offsets[1:][long] - least + 1, -1)
    whole = np.cumsum(whole)[: len(lowest)] > 0
    new = np.ones(len(lowest), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | ~whole[:-1]
    new[texts.offsets[:-1][texts.offsets[:-1] < len(new)]] = True
    starts = np.flatnonzero(new & whole)
    stops = np.append(np.flatnonzero(new | ~whole), len(lowest))
    ends = stops[np.searchsorted(stops, starts, "right")] - 1 + least
    return lowest[starts], np.searchsorted(texts.offsets, starts, "right") - 1, starts, ends


def string_by_string(texts: Texts, found: tuple[np.ndarray, ...], common: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches ``found``, those with a common guide cut into their strings, guided by their own hashes."""
    guides, of, starts, ends = found
    cut = np.isin(guides, common)
    if not cut.any():
        return found
    n = (ends - starts)[cut] - LEAST + 1
    at = np.arange(n.sum()) + np.repeat(starts[cut] - np.cumsum(n) + n, n)
    strings = (span_hashes(texts.data, at, at + LEAST), np.repeat(of[cut], n), at, at + LEAST)
    return tuple(np.concatenate((x[~cut], y)) for x, y in zip(found, strings, strict=True))


def _common_guides(rows: DataFrame, total: int, most: int) -> np.ndarray:
    """Guides of more than about ``most`` different stretches.  The result is right with any choice of them."""
    share = 1 + total // _SAMPLE

    def guides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                found, _, starts, ends = stretches(texts)
                contents = span_hashes(texts.data, starts, ends)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(contents.view(np.int64))], ["guide", "content"])

    some = rows.where(F.pmod(F.xxhash64("key"), F.lit(share)) == 0).select("text")
    counts = some.mapInArrow(guides, "guide long, content long").distinct().groupBy("guide").count()
    return np.array([r["guide"] for r in counts.where(F.col("count") > most // share).collect()], np.int64).view(np.uint64)


def shared_starts(data: np.ndarray, owners: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Where in ``data`` a ``least``-byte string starts that also starts at a place of a smaller owner.

    ``owners`` holds the key each place belongs to, or the largest integer where no string may
    start.  Suffixes are sorted by their first bytes only, as many as the search will look at.
    """
    if not len(data):
        return np.zeros(0, bool)
    symbols = np.append(data.astype(np.uint16) + np.uint16(1), np.uint16(0))  # 0 ends the text
    owners = np.append(owners, _NO_KEY)
    n = len(symbols)
    padded = np.concatenate((symbols, np.zeros(7, np.uint16)))
    rank = np.zeros(n, np.uint64)
    for k in range(7):
        rank = (rank << np.uint64(9)) | padded[k : n + k]
    depth = 7
    while True:
        order = np.argsort(rank, kind="stable")
        steps = np.concatenate(([False], rank[order[1:]] != rank[order[:-1]]))
        place = np.zeros(n, np.uint64)
        place[order] = np.cumsum(steps).astype(np.uint64) + np.uint64(1)
        if depth >= least + 1:
            break
        later = np.zeros(n, np.uint64)
        later[: max(0, n - depth)] = place[depth:]
        rank = (place << np.uint64(32)) | later
        depth *= 2
    transform = symbols[order - 1]
    # The suffix in row i of the sorted list comes, with the byte before it, to the row that lists it here.
    back = np.argsort(transform, kind="stable")
    first = transform[back]
    other_byte = np.concatenate(([True], first[1:] != first[:-1]))
    edge = np.zeros(n, bool)
    edge[0] = True
    for _ in range(least):  # intervals of suffixes with one more byte in common
        interval = np.cumsum(edge, dtype=np.int32)[back]
        edge = other_byte | np.concatenate(([True], interval[1:] != interval[:-1]))
    begins = np.flatnonzero(edge)
    smallest = np.minimum.reduceat(owners[order], begins)
    found = np.zeros(n, bool)
    found[order] = np.repeat(smallest, np.diff(np.append(begins, n))) < owners[order]
    return (found & (owners != _NO_KEY))[:-1]


def _packed(places: np.ndarray) -> bytes:
    """Compress places column by column, as differences."""
    columns = [np.diff(places[c], prepend=places[c].dtype.type(0)).tobytes() for c, _ in _PLACES]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(columns))


def _unpacked(held: bytes) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(held)
    out, at = np.zeros(len(raw) // 16, _PLACES), 0
    for c, kind in _PLACES:
        size = int(kind[-1]) * len(out)
        out[c] = np.cumsum(np.frombuffer(raw[at : at + size], kind), dtype=kind)
        at += size
    return out


def _deal(by: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of the items that go to each bucket that gets any."""
    order = np.argsort(by, kind="stable")
    edges = np.searchsorted(by[order], np.arange(count + 1))
    for b in np.flatnonzero(np.diff(edges)):
        yield int(b), order[edges[b] : edges[b + 1]]


def _by_key(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a document; Spark computes the same number in ``_bucket``."""
    return keys % buckets


def _bucket(key: str, buckets: int) -> F.Column:
    return F.coalesce(F.pmod(F.col(key), F.lit(buckets)), F.lit(0)).cast("int")


def _later_copies(guides: np.ndarray, contents: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by guide, content and key, and which items in it have an equal with a smaller key."""
    order = np.lexsort((places["key"], contents, guides))
    g, c, k = guides[order], contents[order], places["key"][order]
    new = np.concatenate(([True], (g[1:] != g[:-1]) | (c[1:] != c[:-1])))
    return order, k > k[np.flatnonzero(new)][np.cumsum(new) - 1] if len(k) else new[:0]


_SENT = "bucket int, guides binary, contents binary, places binary, gone binary"


def _send(buckets: int, common: np.ndarray):
    """Deal all stretches of a task's documents by guide, and by key those that are known to go."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            guides, contents, places = (np.concatenate(x) for x in zip(*held, strict=True))
            order, gone = _later_copies(guides, contents, places)
            gone_at = np.zeros(len(order), bool)
            gone_at[order] = gone
            by = np.where(gone_at, _by_key(places["key"], buckets), (guides % np.uint64(buckets)).astype(np.int64))
            for b, items in _deal(by, buckets):
                stay, go = items[~gone_at[items]], items[gone_at[items]]
                row = [b, (guides[stay] >> np.uint64(32)).astype("<u4").tobytes()]
                row += [contents[stay].astype("<u8").tobytes(), _packed(places[stay]), _packed(places[go])]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _SENT_TYPES, strict=True)], _SENT_NAMES)

        for batch in batches:
            keys = batch.column("key").to_numpy()
            for rows, texts in slices(batch.column("text")):
                guides, of, starts, ends = string_by_string(texts, stretches(texts), common)
                places = np.zeros(len(guides), _PLACES)
                places["key"], places["start"], places["size"] = keys[rows][of], starts - texts.offsets[of], ends - starts
                held.append((guides, span_hashes(texts.data, starts, ends), places))
                size += len(texts.data)
                if size >= _HELD:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return send


_SENT_TYPES = (pa.int32(), *[pa.binary()] * 4)
_SENT_NAMES = ["bucket", "guides", "contents", "places", "gone"]
# What the first two steps say of documents: stretches that go, and stretches whose text is needed.
_SAID = "doc_bucket int, gone binary, wanted binary, guide_bucket int"


def _say(gone: np.ndarray, wanted: np.ndarray, guide_bucket: int, buckets: int) -> pa.Table:
    out = {}
    for name, places in (("gone", gone), ("wanted", wanted)):
        for b, items in _deal(_by_key(places["key"], buckets), buckets):
            out.setdefault(b, {})[name] = _packed(np.sort(places[items], order=["key", "start"]))
    rows = sorted(out.items())
    columns = [pa.array([b for b, _ in rows], pa.int32())]
    columns += [pa.array([x.get(name) for _, x in rows], pa.binary()) for name in ("gone", "wanted")]
    return pa.table([*columns, pa.array([guide_bucket] * len(rows), pa.int32())], ["doc_bucket", "gone", "wanted", "guide_bucket"])


def _compare(buckets: int):
    """In one bucket of guides: which stretches are later copies, and which need a closer look."""

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        guides = np.concatenate([np.frombuffer(r["guides"], "<u4") for r in rows])
        contents = np.concatenate([np.frombuffer(r["contents"], "<u8") for r in rows])
        places = np.concatenate([_unpacked(r["places"]) for r in rows])
        order, gone = _later_copies(guides, contents, places)
        left = order[~gone]
        g, c = guides[left], contents[left]
        group = np.cumsum(np.concatenate(([True], g[1:] != g[:-1]))) - 1 if len(g) else np.zeros(0, int)
        mixed_text = np.zeros(len(g) and group[-1] + 1, bool)
        several = np.flatnonzero((g[1:] == g[:-1]) & (c[1:] != c[:-1]))
        mixed_text[group[several]] = True
        wanted = places[left[mixed_text[group]]] if len(g) else places[:0]
        out = np.concatenate([places[order[gone]], *[_unpacked(r["gone"]) for r in rows]])
        return _say(out, wanted, rows[0]["bucket"], buckets)

    return compare


_FETCHED = "guide_bucket int, places binary, text binary"


def _spread(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, Texts]:
    """Documents of a bucket in order of key: the keys, their row numbers, and all texts."""
    docs = docs.combine_chunks()
    keys = docs["key"].to_numpy()
    keys = np.where(np.isnan(keys), -1, keys).astype(np.int64) if keys.dtype.kind == "f" else keys
    order = np.argsort(keys, kind="stable")
    texts = texts_of(docs["text"].combine_chunks() if isinstance(docs["text"], pa.ChunkedArray) else docs["text"])
    return keys[order], order, texts


def _fetch(said: pa.Table, docs: pa.Table) -> pa.Table:
    """The text of all wanted stretches of a bucket of documents."""
    out = []
    if docs.num_rows:
        keys, order, texts = _spread(docs)
        for r in said.to_pylist():
            if r["wanted"] is not None:
                places = _unpacked(r["wanted"])
                starts = texts.offsets[order[np.searchsorted(keys, places["key"])]] + places["start"]
                text = gathered(texts.data, starts, places["size"].astype(np.int64))
                out.append((r["guide_bucket"], _packed(places), zstandard.ZstdCompressor(level=1).compress(text)))
    types = (pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array([o[k] for o in out], t) for k, t in enumerate(types)], ["guide_bucket", "places", "text"])


def _search(buckets: int):
    """In one bucket of guides: the strings that different stretches share."""

    def search(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        places = np.concatenate([_unpacked(r["places"]) for r in rows])
        text = np.concatenate([np.frombuffer(zstandard.ZstdDecompressor().decompress(r["text"]), np.uint8) for r in rows])
        sizes = places["size"].astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        inside = np.arange(len(text)) - np.repeat(begins, sizes)
        owners = np.where(inside + LEAST <= np.repeat(sizes, sizes), np.repeat(places["key"], sizes), _NO_KEY)
        at = np.flatnonzero(shared_starts(text, owners))
        of = np.searchsorted(begins, at, "right") - 1
        # Neighbouring strings make one stretch.
        new = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (of[1:] != of[:-1]))) if len(at) else np.zeros(0, bool)
        last = np.append(np.flatnonzero(new)[1:], len(at)) - 1 if len(at) else np.zeros(0, int)
        gone = np.zeros(int(new.sum()), _PLACES)
        gone["key"], gone["start"] = places["key"][of[new]], places["start"][of[new]] + inside[at[new]]
        gone["size"] = at[last] - at[new] + LEAST
        return _say(gone, places[:0], rows[0]["guide_bucket"], buckets)

    return search


_RESULT = "key long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(said: pa.Table, docs: pa.Table) -> pa.Table:
    """What is left of a bucket's documents."""
    if not docs.num_rows:
        return pa.table([pa.array([], t) for t in (*[pa.int64()] * 4, pa.binary())], ["key", "n_bytes", "n_removed", "n_spans", "kept"])
    keys, order, texts = _spread(docs)
    edges = np.zeros(len(texts.data) + 1, np.int32)
    for r in said.to_pylist():
        if r["gone"] is not None:
            places = _unpacked(r["gone"])
            low, high = (np.searchsorted(keys, places["key"], side) for side in ("left", "right"))
            for extra in range(int((high - low).max(initial=0))):  # more than one only for repeated rows
                row = low + extra
                some = row < high
                starts = texts.offsets[order[row[some]]] + places["start"][some]
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + places["size"][some], -1)
    gone = np.cumsum(edges[:-1]) > 0
    before = np.concatenate(([False], gone[:-1]))
    before[texts.offsets[:-1][texts.offsets[:-1] < len(gone)]] = False
    counts = [np.concatenate(([0], np.cumsum(x)))[texts.offsets] for x in (gone, gone & ~before)]
    left = texts.data[~gone].tobytes()
    ends = texts.offsets - counts[0]
    kept = [left[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    columns = [docs["key"], pa.array(np.diff(texts.offsets)), *(pa.array(np.diff(x)) for x in counts), pa.array(kept, pa.binary())]
    return pa.table(columns, ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", digest_only: bool = False, most: int = MOST) -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` for every row: what is left of its text.

    ``kept`` holds the remaining bytes, or the hexadecimal SHA-256 of them with ``digest_only``.  A
    null text counts as empty.  Rows of equal key count as one document.  A row without a key
    neither loses bytes nor costs others any.  Guides of more than ``most`` different stretches are
    spread over many tasks, which changes nothing in the result.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // _TOGETHER
    long = rows.where("key is not null and octet_length(text) >= 50")
    sent = long.mapInArrow(_send(buckets, _common_guides(long, total, most)), _SENT)
    said = stored(sent.groupBy("bucket").applyInArrow(_compare(buckets), _SAID), "stretches")
    by_bucket = rows.withColumn("doc_bucket", _bucket("key", buckets)).groupBy("doc_bucket")
    fetched = said.where("wanted is not null").groupBy("doc_bucket").cogroup(by_bucket).applyInArrow(_fetch, _FETCHED)
    shared = fetched.groupBy("guide_bucket").applyInArrow(_search(buckets), _SAID)
    said = said.select("doc_bucket", "gone").union(shared.select("doc_bucket", "gone"))

    def finish(said: pa.Table, docs: pa.Table) -> pa.Table:
        out = _remove(said, docs)
        if digest_only:
            digests = [hashlib.sha256(x.as_buffer()).hexdigest().encode() for x in out["kept"]]
            out = out.set_column(4, "kept", pa.array(digests, pa.binary()))
        return out

    return said.groupBy("doc_bucket").cogroup(by_bucket).applyInArrow(finish, _RESULT).withColumnRenamed("key", key)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many bytes repeat earlier documents, and a digest of what is left."""
    left = without_repeats(read_corpus(spark, tables_dir), digest_only=True)
    return left.withColumn("kept_sha256", F.col("kept").cast("string")).drop("kept")
