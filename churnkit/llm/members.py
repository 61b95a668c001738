"""Dropping rows that cannot be in a set of keys where they are read, before any shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def key_bit() -> Column:
    """The bit that stands for a row's ``key``."""
    return F.pmod(F.xxhash64("key"), F.lit(BITS))


def bitmap(keys: DataFrame, bit: Column | None = None) -> np.ndarray:
    """A bitmap of ``BITS`` bits with the ``bit`` of every key set; never larger than 4 MB."""
    at = (key_bit() if bit is None else bit) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for r in parts.collect():
        bits = np.frombuffer(r["bits"], np.uint8)
        out[(r["part"] - 1) * len(bits) :][: len(bits)] = bits
    return out


def are_set(bits: np.ndarray, at: pa.Array) -> pa.Array:
    """Which of the given bits are set."""
    at = at.to_numpy()
    return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)


def likely_members(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and few others: those that share a bit with one.

    A join can then drop the others exactly, and shuffles little more than it returns.
    """
    shared = rows.sparkSession.sparkContext.broadcast(bitmap(keys))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.num_columns - 1
            yield batch.select(range(last)).filter(are_set(shared.value, batch.column(last)))

    return rows.withColumn("at", key_bit()).mapInArrow(choose, rows.schema)
