"""Keeping a table in executor memory for the repeated passes of model fitting."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a block and release it afterwards.

    Partitions that do not fit in memory spill to local disk; a lost executor's
    partitions are recomputed from the lineage, so callers should cache a table
    with a short lineage (for instance one read back from storage).
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


# Rows per partition for inputs that model fitting passes over many times.
ROWS_PER_PARTITION = 250_000


def dealt(df: DataFrame, rows: int, *keys: str, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Bring equal ``keys`` together in partitions of about ``rows_per_partition`` of the ``rows`` rows.

    Adaptive execution merges partitions by their compressed size.  Rows of a few numbers
    compress so well that a task then sorts millions of them at once; a partition count that is
    asked for stays.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-int(rows) // rows_per_partition)), *keys)


def right_sized(df: DataFrame, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Give a table about ``rows / rows_per_partition`` partitions, at least one per core.

    Model fitting reads its input tens of times, so the partition count is set once
    to match the data: a small per-user table left with hundreds of near-empty
    shuffle partitions is coalesced (no shuffle), and a large table read from few
    files is spread over all cores with one round-robin shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = max(cores, -(-int(rows) // rows_per_partition))
    current = df.rdd.getNumPartitions()
    if current > target:
        return df.coalesce(target)
    if current < target:
        return df.repartition(target)
    return df
