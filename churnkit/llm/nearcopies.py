"""Near-duplicate documents by an LSH forest of MinHash signatures, confirmed on full sets.

A text is the set of its distinct word sequences (shingles).  Documents with equal sets are one
node from the start.  Every node gets a MinHash signature, cut into the labels of several trees.
Each tree is one sorted order of all labels, so texts with many shingles in common stand close
together: nodes that share the first ``DEPTH`` values are a region, and a region of more than
``REGION`` nodes is split where deeper values differ, as deep as it takes.  Within such a region
signatures are compared, and every node proposes its most similar neighbours and the region's
most central node.

Proposed pairs are confirmed on the full sets, the most promising ones first; pairs that the
confirmed links already connect need no look.  A group of many copies therefore costs a few pairs
per copy, is sorted into many tasks, and is never gathered.

The trees leave some links out: those between parts of a region, and those of texts with many
closer neighbours.  An exact search finds them.  With all shingles in one order, rare ones first,
two linked texts share one of their leading shingles.  Lists of texts by leading shingle therefore
hold every link, and only lists that more than one component shares are still of interest.  First
each text in them is compared with the list's best-linked one, until that joins nothing more; then
all pairs that are left are compared, unless their leading shingles rule a link out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.components import components
from churnkit.llm.members import are_set, bitmap, key_bit, likely_members
from churnkit.llm.storage import read_corpus, stored
from churnkit.llm.textbytes import Texts, sequence_hashes, slices, span_hashes, words

TREES = 14
LABEL = 8
DEPTH = 3
REGION = 1024
PARTNERS = 12
# How far a signature's similarity may fall short of the limit: over three standard deviations.
SLACK = 0.12
# Counters for how often shingles occur, told apart by their highest bits, and how many travel together.
_COUNTER_BITS = 22
_COUNTERS_TOGETHER = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 32, 32 * LABEL, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, 32 * LABEL, dtype=np.uint32)


def shingles(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word sequences of ``length``, and where each text's start (and the end).

    A text with fewer words has all of them as its one shingle, one without words has none.
    Only A to Z are lower-cased.
    """
    starts, ends, first = words(texts)
    hashes = span_hashes(_LOWER[texts.data], starts, ends)
    n = np.diff(first)
    sizes = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    edges = np.concatenate(([0], np.cumsum(sizes)))
    out = np.zeros(edges[-1], np.uint64)
    long = n >= length
    if long.any():
        windows = sequence_hashes(hashes, length)
        before = np.cumsum(sizes[long]) - sizes[long]
        at = np.arange(int(sizes[long].sum())) + np.repeat(first[:-1][long] - before, sizes[long])
        out[np.repeat(long, sizes)] = windows[at]
    for i in np.flatnonzero((n > 0) & ~long):
        out[edges[i]] = sequence_hashes(hashes[first[i] : first[i + 1]], int(n[i]))[0]
    return out, edges


def _signatures(found: np.ndarray, edges: np.ndarray, trees: int) -> np.ndarray:
    """Low halves of the smallest hashes of each non-empty set, one row per set."""
    filled = edges[:-1][np.diff(edges) > 0]
    x = (found >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(filled), trees * LABEL), np.uint16)
    if len(filled):
        for k in range(trees * LABEL):
            out[:, k] = np.minimum.reduceat(x * _FACTORS[k] + _SHIFTS[k], filled) & np.uint32(0xFFFF)
    return out


def _described(docs: DataFrame, length: int, trees: int) -> DataFrame:
    """``(key, n_shingles, digest, signature)``; digest and signature are null for an empty set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch.column("text")):
                found, edges = shingles(texts, length)
                signatures = iter(_signatures(found, edges, trees))
                sizes, digests, labels = [], [], []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    distinct = np.unique(found[a:b])
                    sizes.append(len(distinct))
                    digests.append(hashlib.blake2b(distinct, digest_size=16).digest() if b > a else None)
                    # Most significant byte first, so that labels sort by their values in turn.
                    labels.append(next(signatures).astype(">u2").tobytes() if b > a else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[rows], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(labels, pa.binary())],
                    ["key", "n_shingles", "digest", "signature"],
                )

    return docs.mapInArrow(describe, "key long, n_shingles long, digest binary, signature binary")


def _propose(least: float):
    """A function that reads nodes in a tree's sorted order and yields pairs worth a look."""

    def region_pairs(nodes: np.ndarray, marks: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        m = len(nodes)
        alike = np.zeros((m, m), np.float32)
        for a in range(0, m, 32):
            alike[a : a + 32] = (marks[a : a + 32, None] == marks[None]).mean(axis=2)
        np.fill_diagonal(alike, 0)
        centre = int(alike.sum(axis=1).argmax())
        k = min(PARTNERS, m - 1)
        best = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        score = np.take_along_axis(alike, best, axis=1)
        first = score == score.max(axis=1, keepdims=True)
        rows = np.repeat(np.arange(m), k)
        out = [
            (rows, best.ravel(), score.ravel(), first.ravel()),
            (np.arange(m), np.full(m, centre), alike[:, centre], np.ones(m, bool)),
        ]
        return [(nodes[a][s >= least], nodes[b][s >= least], s[s >= least], f[s >= least]) for a, b, s, f in out]

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_nodes, held_labels, held_marks = np.zeros(0, np.int64), np.zeros((0, 2 * DEPTH + 1), np.uint8), None

        def pairs(nodes: np.ndarray, labels: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]).any(axis=1), [True])))
            out = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b - a > 1:
                    out += region_pairs(nodes[a:b], marks[a:b])
            if out:
                a, b, score, first = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(score.astype(np.float32)), pa.array(first)], ["a", "b", "score", "first"])

        for batch in batches:
            if not batch.num_rows:
                continue
            tree = batch.column("tree").to_numpy().astype(np.uint8)[:, None]
            label, mark = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("label", "marks"))
            nodes = np.concatenate((held_nodes, batch.column("node").to_numpy()))
            labels = np.concatenate((held_labels, np.hstack((tree, label[:, : 2 * DEPTH]))))
            marks = mark if held_marks is None else np.concatenate((held_marks, mark))
            # The last region may go on in the next batch; a large one is worked on in parts, which
            # in sorted order are the nodes that share the deepest values.
            last = len(labels) - 1
            while last > 0 and (labels[last - 1] == labels[-1]).all():
                last -= 1
            begin = 0
            while begin < last:
                end = begin + REGION
                if end < last:
                    same = (labels[begin:end] == labels[end]).all(axis=1)
                    end = begin + int(same.argmax()) if same.any() and not same[0] else end
                yield from pairs(nodes[begin : min(end, last)], labels[begin : min(end, last)], marks[begin : min(end, last)])
                begin = min(end, last)
            while len(nodes) - last >= 2 * REGION:
                yield from pairs(nodes[last : last + REGION], labels[last : last + REGION], marks[last : last + REGION])
                last += REGION
            held_nodes, held_labels, held_marks = nodes[last:], labels[last:], marks[last:]
        for a in range(0, len(held_nodes), REGION):
            yield from pairs(held_nodes[a : a + REGION], held_labels[a : a + REGION], held_marks[a : a + REGION])

    return propose


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets overlap by ``percent`` of their union or more."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long")


def _full_sets(docs: DataFrame, keys: DataFrame, length: int) -> DataFrame:
    """The sets of the documents named in ``keys``; most others are dropped as they are read."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(keys))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(are_set(shared.value, batch.column("at")))
            for rows, texts in slices(batch.column("text")):
                found, edges = shingles(texts, length)
                sets = [np.unique(found[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("key")[rows], pa.array(sets, pa.binary())], ["key", "set"])

    sets = docs.withColumn("at", key_bit()).mapInArrow(collect, "key long, set binary")
    return sets.join(keys, "key", "left_semi").withColumnRenamed("key", "node")


def _frequencies(docs: DataFrame, length: int) -> np.ndarray:
    """How often the shingles of each counter occur, up to 65,535."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.uint32)
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                np.add.at(counts, shingles(texts, length)[0] >> np.uint64(64 - _COUNTER_BITS), np.uint32(1))
        for part, some in enumerate(counts.reshape(-1, _COUNTERS_TOGETHER)):
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([some.tobytes()], pa.binary())], ["part", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(_COUNTERS_TOGETHER, np.uint64)
        for x in parts["counts"]:
            total += np.frombuffer(x.as_buffer(), np.uint32)
        return pa.table([parts["part"][:1], pa.array([np.minimum(total, 65535).astype(np.uint16).tobytes()], pa.binary())], ["part", "counts"])

    kind = "part int, counts binary"
    out = np.zeros(1 << _COUNTER_BITS, np.uint16).reshape(-1, _COUNTERS_TOGETHER)
    for r in docs.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect():
        out[r["part"]] = np.frombuffer(r["counts"], np.uint16)
    return out.ravel()


def _leading(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``(node, size, leading)``: of each text its rarest shingles, one of which every linked text leads with too.

    Any order of shingles gives all links; rare ones first give short lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, length))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch.column("text")):
                found, edges = shingles(texts, length)
                often = shared.value[found >> np.uint64(64 - _COUNTER_BITS)]
                sizes, leading = [], []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    distinct, at = np.unique(found[a:b], return_index=True)
                    n = len(distinct)
                    sizes.append(n)
                    # A linked text shares at least percent * n / 100 of them, so it misses no more than the rest.
                    leading.append(distinct[np.argsort(often[a:b][at], kind="stable")[: n + -percent * n // 100 + 1]].view(np.int64))
                ends = np.cumsum([0, *map(len, leading)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(leading)))
                yield pa.RecordBatch.from_arrays([batch.column("key")[rows], pa.array(sizes, pa.int64()), lists], ["node", "size", "leading"])

    return docs.where("key is not null").mapInArrow(lead, "node long, size long, leading array<long>")


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links."""
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links.select("a", "b")))


def _completed(docs: DataFrame, nodes: DataFrame, found: DataFrame, links: DataFrame, length: int, percent: int) -> DataFrame:
    """The components ``found`` from ``links``, joined by all links that are missing between them."""

    def named(rows: DataFrame) -> DataFrame:
        return rows.join(found, "node", "left").withColumn("of", F.coalesce("component", "node")).drop("component")

    def enough(shared: F.Column, size_a: str, size_b: str) -> F.Column:
        return (100 + percent) * shared >= percent * (F.col(size_a) + F.col(size_b))

    def new_links(pairs: DataFrame, a: str, b: str) -> DataFrame:
        # Two texts share no more than what follows a common shingle, if that is their first.
        rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
        pairs = pairs.where(enough(rest, f"{a}.size", f"{b}.size"))
        pairs = pairs.select(F.least(f"{a}.node", f"{b}.node").alias("a"), F.greatest(f"{a}.node", f"{b}.node").alias("b")).distinct()
        # Nor more than the leading shingles they share and all others of one of them.
        for x in "ab":
            pairs = pairs.join(leading.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("leading").alias(f"leading_{x}")), x)
        others = F.greatest(*[F.col(f"size_{x}") - F.size(f"leading_{x}") for x in "ab"])
        likely = pairs.where(enough(F.size(F.array_intersect("leading_a", "leading_b")) + others, "size_a", "size_b"))
        likely = stored(likely.select("a", "b").distinct(), "pairs")
        involved = stored(likely.select(F.col("a").alias("key")).union(likely.select("b")).distinct(), "involved")
        sets = stored(_full_sets(docs, involved, length).dropDuplicates(["node"]), "sets")
        return stored(_confirmed(likely, sets, percent), "links")

    leading = _leading(docs, length, percent).join(nodes.select("node").distinct(), "node", "left_semi")
    leading = stored(leading.dropDuplicates(["node", "leading"]), "leading")
    listed = named(leading).select("node", "size", "of", F.posexplode("leading").alias("place", "key"))
    several = stored(listed.groupBy("key").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("key"), "shared")
    listed = stored(likely_members(listed.drop("of"), several).join(several, "key", "left_semi"), "lists")

    while True:
        linked = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").agg(F.count("*").alias("links"))
        member = F.struct(F.coalesce("links", F.lit(0)).alias("links"), "node", "of", "size", "place")
        best = named(listed).join(linked, "node", "left").groupBy("key").agg(F.max(member).alias("best"))
        fresh = new_links(named(listed).alias("x").join(best, "key").where(F.col("x.of") != F.col("best.of")), "x", "best")
        if fresh.isEmpty():
            break
        found, links = _joined(found, fresh), links.union(fresh)
    x, y = (named(listed).alias(n) for n in "xy")
    return _joined(found, new_links(x.join(y, F.col("x.key") == F.col("y.key")).where(F.col("x.of") < F.col("y.of")), "x", "y"))


def near_copies(docs: DataFrame, length: int = 5, percent: int = 80, trees: int = TREES, key: str = "doc_id") -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row, over links of ``percent`` similarity.

    ``component_id`` is the smallest key reachable over links; the row that bears it is kept.  A
    text without words has no shingles and is linked with nothing.  Rows of equal key count as one
    document.  A row without a key is compared with nothing: its component is null, and it stays.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    described = stored(_described(rows, length, trees), "signatures")
    known = described.where("digest is not null and key is not null")
    nodes = known.groupBy("digest").agg(F.min(F.struct("key", "signature")).alias("least"))
    nodes = stored(nodes.select("digest", F.col("least.key").alias("node"), F.col("least.signature").alias("signature")), "nodes")

    # Every second byte, the low one, is enough to compare signatures.
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            marks = pa.array([x.tobytes() for x in whole[:, 1::2]], pa.binary())
            for t in range(trees):
                labels = [x.tobytes() for x in whole[:, t * 2 * LABEL : (t + 1) * 2 * LABEL]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(batch.num_rows, t, np.int32)), pa.array(labels, pa.binary()), batch.column("node"), marks],
                    ["tree", "label", "node", "marks"],
                )

    forest = nodes.select("node", "signature").mapInArrow(spread, "tree int, label binary, node long, marks binary")
    ordered = forest.repartitionByRange("tree", "label", "node").sortWithinPartitions("tree", "label", "node")
    proposed = ordered.mapInArrow(_propose(percent / 100 - SLACK), "a long, b long, score float, first boolean").where("a <> b")
    proposed = stored(proposed.groupBy("a", "b").agg(F.max("score").alias("score"), F.max("first").alias("first")), "pairs")

    involved = stored(proposed.select(F.col("a").alias("key")).union(proposed.select("b")).distinct(), "involved")
    sets = stored(_full_sets(rows, involved, length).dropDuplicates(["node"]), "sets")
    links = stored(_confirmed(proposed.where("first"), sets, percent), "links")
    found = components(links)
    # Whatever else was proposed matters only between texts that are not connected yet.
    a, b = (found.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    apart = F.coalesce("of_a", "a") != F.coalesce("of_b", "b")
    rest = proposed.where("not first").join(a, "a", "left").join(b, "b", "left").where(apart)
    found = _joined(found, _confirmed(rest, sets, percent))
    found = _completed(rows, nodes, found, links, length, percent)

    named = nodes.select("digest", "node").join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    out = described.select("key", "n_shingles", "digest").join(named, "digest", "left").withColumn("component_id", component)
    kept = F.coalesce(F.col("key") == F.col("component_id"), F.lit(True))
    return out.select(F.col("key").alias(key), "n_shingles", "component_id", kept.alias("kept"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 distinct three-word shingles."""
    return near_copies(read_corpus(spark, tables_dir), length=3, percent=85)
