"""Nearest neighbours by cross-polytope hashing, reranked exactly.

A fast pseudo-random rotation (random signs and a Hadamard transform, three times) turns a unit
vector, whose nearest signed axis is then its bucket.  Each rotation gives a table, and longer
vectors get more of them.  A query probes the buckets of all tables in the order of how near it is
to their axes: the sum of its coordinates along the axes of a row's buckets tells the angle between
the two to expect, and with the lengths the distance.  The first rows by that are compared by
their exact distance.

Rows are dealt into blocks of bounded size, and every block of queries meets every block of rows
in one task, so no bucket, however common, is ever gathered in one place.  Equal vectors are
compared once and only the smallest ids among them can be results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.storage import read_corpus, stored

LEAST_TABLES = 20
COMPARED_SHARE = 0.1
ROWS_PER_BLOCK = 20_000
_QUERIES_AT_ONCE = 64
_RESULT = "query_id long, vec_id long, score double"


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, without scaling."""
    size, half = x.shape[1], 1
    while half < size:
        x = x.reshape(len(x), size // (2 * half), 2, half)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(len(x), size)
        half *= 2
    return x


def tables_for(length: int) -> int:
    """How many rotations vectors of a length need: one tells less about longer ones."""
    return max(LEAST_TABLES, length // 12)


@cache
def _rotation(length: int, table: int, seed: int = 1) -> np.ndarray:
    """The pseudo-random rotation of ``table`` as a matrix, one row for each component."""
    size = 1 << max(0, length - 1).bit_length()
    x = np.eye(length, size, dtype=np.float32)
    for signs in np.random.default_rng((seed, table)).choice(np.array([-1, 1], np.float32), (3, size)):
        x = _hadamard(x * signs) / np.float32(np.sqrt(size))
    return x


def coordinates(units: np.ndarray, table: int) -> np.ndarray:
    """Each unit vector's coordinates along all signed axes after the rotation of ``table``."""
    x = units @ _rotation(units.shape[1], table)
    return np.concatenate((x, -x), axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


class Tables:
    """The buckets of a block of rows in every table."""

    def __init__(self, rows: np.ndarray):
        self._lengths = np.linalg.norm(rows, axis=1).astype(np.float32)
        units = (rows / self._lengths[:, None]).astype(np.float32)
        found = [coordinates(units, t) for t in range(tables_for(rows.shape[1]))]
        self._buckets = [x.argmax(axis=1) for x in found]
        own = np.sum([x.max(axis=1) for x in found], axis=0)
        # What the sum of coordinates along the buckets' axes says of the cosine.
        self._weight = own / (len(found) + own**2)

    def probe(self, queries: np.ndarray, least: int, share: float = COMPARED_SHARE) -> np.ndarray:
        """For each query a share of the rows, ``least`` at least: those expected to be nearest."""
        many = min(len(self._lengths), max(least, int(np.ceil(share * len(self._lengths)))))
        lengths = np.linalg.norm(queries, axis=1, keepdims=True).astype(np.float32)
        units = (queries / lengths).astype(np.float32)
        near = np.zeros((len(queries), len(self._lengths)), np.float32)
        for table, buckets in enumerate(self._buckets):
            near += coordinates(units, table)[:, buckets]
        distance = self._lengths**2 - 2 * lengths * (self._lengths * self._weight) * near
        return np.argpartition(distance, many - 1, axis=1)[:, :many]


def _search(count: int, share: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function from a block of queries and a block of rows to each query's best rows."""

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, scores, of = [], [], []
        if queries.num_rows and rows.num_rows:
            wanted, held = _matrix(queries["vector"]).astype(np.float64), _matrix(rows["vector"]).astype(np.float64)
            tables = Tables(held)
            members, names = rows["ids"].to_pylist(), queries["query_id"].to_pylist()
            for first in range(0, len(wanted), _QUERIES_AT_ONCE):
                part = slice(first, first + _QUERIES_AT_ONCE)
                for own, query, near in zip(names[part], wanted[part], tables.probe(wanted[part], count + 1, share), strict=True):
                    distance = np.sqrt(((held[near] - query) ** 2).sum(axis=1))
                    edge = np.partition(distance, count)[count] if len(near) > count else np.inf
                    best = np.flatnonzero(distance <= edge)
                    found = sorted((distance[b], v) for b in best for v in members[near[b]] if v != own)[:count]
                    of += [own] * len(found)
                    scores += [float(d) for d, _ in found]
                    ids += [v for _, v in found]
        return pa.table([pa.array(of, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])

    return search


def nearest(
    vectors: DataFrame, is_query: F.Column, count: int = 10, key: str = "vec_id", vector: str = "embedding", share: float = COMPARED_SHARE
) -> DataFrame:
    """The ``count`` nearest other rows found for each row that ``is_query`` picks.

    Returns ``(query_id, rank, vec_id, score)``, score being the Euclidean distance of the given
    vectors in double precision; ties go to the smaller id.  ``share`` of the rows is compared
    exactly for each query.

    Vectors that are null, all zero or hold a null or a number that is not finite take no part, nor
    do rows without an id, and only vectors of equal length are compared.  Repeated rows count once.
    Of an id with several vectors, the nearest one counts, so a query may then get fewer results.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & x.isNotNull() & (F.size(x) > 0) & finite & F.exists(x, lambda v: v != 0))
    rows = rows.select(F.col(key).alias("id"), x.alias("vector"), is_query.alias("asked")).distinct()
    least = Window.partitionBy("vector").orderBy("id")
    # A query's own id may be among its equals, so one more of them than asked for can matter.
    distinct = stored(
        rows.withColumn("place", F.row_number().over(least)).where(F.col("place") <= count + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")),
        "vectors",
    )
    queries = rows.where("asked").select(F.col("id").alias("query_id"), "vector")
    row_blocks = 1 + distinct.count() // ROWS_PER_BLOCK
    query_blocks = 1 + queries.count() // ROWS_PER_BLOCK

    def dealt(df: DataFrame, by: str, blocks: int, own: str, others: int, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64(by), F.lit(blocks)).cast("int").alias(own)
        return df.select("*", F.size("vector").alias("length"), own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ("length", "query_block", "row_block")
    asked = dealt(queries, "query_id", query_blocks, "query_block", row_blocks, "row_block")
    held = dealt(distinct, "vector", row_blocks, "row_block", query_blocks, "query_block")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_search(count, share), _RESULT)
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
