"""Tables and models that change as a whole: each change writes a new version next to the old ones.

A version consists of named parts, and a marker written after all of them.  Only marked
versions count, so a reader always sees a whole version and a stop while writing leaves the
previous one current.  Finding the newest version costs one listing however many there are.
"""

from __future__ import annotations

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnkit.sources.storage import list_children, path_exists

_MARKER = "complete"


def latest(spark: SparkSession, root: str) -> int:
    """The number of the newest complete version, 0 when there is none."""
    for name in reversed(list_children(spark, root)):
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/{_MARKER}/_SUCCESS"):
            return int(name[2:])
    return 0


def part_path(root: str, version: int, name: str) -> str:
    """The folder of one part of a version."""
    return f"{root}/v={version:08d}/{name}"


def read_part(spark: SparkSession, root: str, version: int, name: str, schema: T.StructType | str) -> DataFrame:
    """One part of a version; empty for version 0."""
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(part_path(root, version, name))


def commit(spark: SparkSession, root: str, version: int, parts: dict[str, DataFrame | MLWritable]) -> None:
    """Write a new version; it becomes current when all its parts are stored."""
    for name, part in parts.items():
        path = part_path(root, version, name)
        if isinstance(part, DataFrame):
            part.write.mode("overwrite").parquet(path)
        else:
            part.write().overwrite().save(path)
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(part_path(root, version, _MARKER))
