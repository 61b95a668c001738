"""Finding benchmark passages in documents by a prefix-filtered set join.

Items are cut into windows of consecutive words, and windows into shingles of three words.  A
window can only stand in a document that holds all its shingles, so one of them is enough to join
on, and the rarest one finds the fewest documents.  Rarity is counted over all documents, for the
shingles of the benchmark only; a window with a shingle that no document holds is dropped at once.

A document sends on the places of these rarest shingles with the words around them.  Where a
shingle stands in its window tells where the window would begin: it must fit into the document, and
then all its words are compared.

Documents are read twice and never shuffled; what is shuffled grows with the places that may hold a
window.  Neither side of the join is broadcast by hand, so Spark can split common passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.members import BITS, are_set, bitmap
from churnkit.llm.storage import read_corpus, stored
from churnkit.llm.textbytes import Texts, runs, sequence_hashes, slices, span_hashes

WINDOW = 10
SHINGLE = 3

# Words are made of ASCII letters and digits and of all other characters beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The lower-cased words of several texts."""

    def __init__(self, texts: Texts):
        self._data = _LOWER[texts.data]
        self._starts, self._ends = runs(_IN_WORD[texts.data], texts.offsets)
        self.first = np.searchsorted(self._starts, texts.offsets)
        self._hashes = span_hashes(self._data, self._starts, self._ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all stretches of ``size`` words within a text."""
        hashes = sequence_hashes(self._hashes, size)
        inside = np.ones(len(hashes), bool)
        for k in range(1, size):
            edges = self.first[1:-1] - k
            inside[edges[(edges >= 0) & (edges < len(hashes))]] = False
        return np.flatnonzero(inside), hashes[inside].view(np.int64)

    def between(self, first: int, end: int) -> list[str]:
        return [self._data[a:b].tobytes().decode() for a, b in zip(self._starts[first:end], self._ends[first:end], strict=True)]


def _item_windows(items: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``(item, words, shingles)`` for every window of every item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, words, shingles = [], [], []
            for rows, texts in slices(batch.column(1)):
                found = _Words(texts)
                names = batch.column(0).slice(rows.start, len(texts)).to_pylist()
                hashes = {}
                for size in range(1, SHINGLE + 1):
                    hashes[size] = dict(zip(*(x.tolist() for x in found.shingles(size)), strict=True))
                for name, first, end in zip(names, found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
                    own = found.between(first, end)
                    wide = min(length, len(own))
                    size = min(SHINGLE, wide)
                    for at in range(len(own) - wide + 1 if own else 0):
                        of.append(name)
                        words.append(own[at : at + wide])
                        shingles.append([hashes[size][first + at + k] for k in range(wide - size + 1)])
            arrays = [pa.array(of, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(shingles, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["item", "words", "shingles"])

    rows = items.select(F.col(key).cast("string").alias("item"), text)
    return rows.mapInArrow(cut, "item string, words array<string>, shingles array<long>")


def _known_shingles(shingles: DataFrame, sizes: list[int]) -> Callable[[_Words], Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """A function for tasks: places and hashes of words' shingles that are in ``shingles``, and few others."""
    shared = shingles.sparkSession.sparkContext.broadcast(bitmap(shingles, F.pmod("shingle", F.lit(BITS))))

    def known(words: _Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for size in sizes:
            at, hashes = words.shingles(size)
            held = are_set(shared.value, pa.array(hashes & (BITS - 1))).to_numpy(zero_copy_only=False)
            yield size, at[held], hashes[held]

    return known


def _counted(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """How often each of the shingles, and few others, stands in the documents: ``(shingle, n)``."""
    known = _known_shingles(shingles, sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                for _, _, hashes in known(_Words(texts)):
                    found, n = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, shingles: DataFrame, sizes: list[int], length: int) -> DataFrame:
    """One row per document with its key and number of words, and one for each place of a shingle.

    Such a place comes with the words around it, ``place`` being the number of the first of these
    and ``at`` the shingle's place among them.
    """
    known = _known_shingles(shingles, sizes)
    around = pa.list_(pa.string())
    kind = docs.schema["key"].dataType.simpleString()
    columns = f"row long, key {kind}, n_words long, shingle long, place long, at long, around array<string>"
    names = [c.split()[0] for c in columns.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch.column(2)):
                own, keys = (batch.column(k).slice(rows.start, len(texts)) for k in range(2))
                words = _Words(texts)
                none = [pa.nulls(len(own), t) for t in (pa.int64(), pa.int64(), pa.int64(), around)]
                yield pa.RecordBatch.from_arrays([own, keys, pa.array(np.diff(words.first)), *none], names)
                for size, at, hashes in known(words):
                    text = np.searchsorted(words.first, at, "right") - 1
                    first = words.first[text]
                    begin = np.maximum(at - (length - size), first)
                    end = np.minimum(at + length, words.first[text + 1])
                    near = [words.between(b, e) for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
                    found = [pa.array(x) for x in (hashes, begin - first, at - begin)]
                    none = [pa.nulls(len(at), t) for t in (keys.type, pa.int64())]
                    yield pa.RecordBatch.from_arrays([own.take(pa.array(text)), *none, *found, pa.array(near, around)], names)

    return docs.mapInArrow(find, columns)


def _hit_stretches(found: DataFrame) -> DataFrame:
    """Overlapping and touching windows of a document joined: ``(row, start, end)``."""
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    marked = found.withColumn("new", F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)))
    upto = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumn("stretch", F.sum(F.col("new").cast("int")).over(upto))
    return numbered.groupBy("row", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = WINDOW, key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """What each document holds of the items: ``(key, n_words, n_hit, spans, items)``.

    A window is ``length`` consecutive words of an item, or a shorter item as a whole.  ``spans``
    lists the stretches of document words, ``(start, end)`` with the end exclusive, that occurrences
    of windows cover, ``n_hit`` their words; ``items`` the ids, as sorted text, of items with such
    an occurrence.  Words are compared without the case of A-Z and without punctuation.

    Every row of ``docs`` gives one row, repeated rows and rows without a key too.  Null and empty
    texts have no words, and items without words no windows.  Rows of one item id count as one item,
    and what rows without an id hold is hit but not listed.  Empty tables and other columns do no
    harm.
    """
    windows = stored(_item_windows(items, item_key, text, length), "item-windows")
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    counts = _counted(docs.select(F.col(text).alias("text")), windows.select(F.explode("shingles").alias("shingle")), sizes)

    # The rarest shingle of each distinct window.  Windows with one that never occurs drop out.
    distinct = windows.select("words", "shingles").distinct()
    distinct = distinct.select("words", F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "shingle"))
    rarest = distinct.join(counts, "shingle").groupBy("words", "size").agg(F.count("*").alias("held"), F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
    rarest = stored(rarest.where("held = size").select("words", "rarest.shingle", "rarest.offset"), "rarest-shingles")

    # Rows are numbered in the job that writes them, so the numbers stay.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    places = stored(_places(rows, rarest.select("shingle"), sizes, length), "shingle-places")
    begin, wide = F.col("at") - F.col("offset"), F.size("words")
    met = places.where("shingle is not null").join(rarest, "shingle").where((begin >= 0) & (begin + wide <= F.size("around")))
    met = met.where(F.slice("around", (begin + 1).cast("int"), wide) == F.col("words"))
    start = F.col("place") + begin
    found = stored(met.select("row", start.alias("start"), (start + wide).alias("end"), "words"), "window-hits")

    spans = _hit_stretches(found.select("row", "start", "end").distinct()).groupBy("row")
    spans = spans.agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    listed = found.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words")
    listed = listed.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (
        places.where("shingle is null")
        .join(spans, "row", "left")
        .join(listed, "row", "left")
        .select(
            F.col("key").alias(key),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of words that benchmark items share with it, and a digest of these items."""
    hits = benchmark_hits(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
