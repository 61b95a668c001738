"""Reading the project's tables and JSON logs, and exporting tables as JSON."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnkit.sources import snapshots
from churnkit.sources.storage import list_children, path_exists, table_fingerprint, work_path

LOG_TABLE = "listen_events"

# The activity log: one row per user action, columns in the order of the source log.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.LongType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

# A landing batch: one row per line of a landed JSON-lines file.
EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Stored churn scores of model runs.
PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("userId", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("raw_prediction", T.ArrayType(T.DoubleType())),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# US Census regions by two-letter state code.
REGIONS_SCHEMA = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("region", T.StringType())]
)

SCHEMAS = {
    "listen_events": LOG_SCHEMA,
    "event_lines": EVENT_LINES_SCHEMA,
    "churn_predictions": PREDICTIONS_SCHEMA,
    "state_regions": REGIONS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def log_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the activity log of a folder is.

    That is ``listen_events.parquet``, else JSON lines in ``listen_events.json`` (a file or
    a folder), else the folder itself when it holds JSON files.
    """
    parquet = table_path(tables_dir, LOG_TABLE)
    if path_exists(spark, parquet):
        return parquet
    if path_exists(spark, json := os.path.join(tables_dir, f"{LOG_TABLE}.json")):
        return json
    names = list_children(spark, tables_dir)
    return tables_dir if any(n.endswith((".json", ".json.gz")) for n in names) else parquet


def log_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A short key that changes when the activity log of a folder does."""
    return table_fingerprint(spark, log_path(spark, tables_dir))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``tables_dir``.

    Parquet carries its own schema, so there is no inference pass; columns a query
    does not use are pruned from the scan by Catalyst.  An activity log of JSON files is
    imported when it is first read, and again when its files have changed.
    """
    if name == LOG_TABLE and (path := log_path(spark, tables_dir)) != table_path(tables_dir, name):
        root = work_path(spark, tables_dir, "imported_log", table_fingerprint(spark, path))
        return read_imported(spark, root) if snapshots.latest(spark, root) else import_log(spark, path, root)
    return spark.read.parquet(table_path(tables_dir, name))


def import_log(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Store the activity log in the JSON files at ``path`` as the table at ``root``.

    The files are read once with the declared schema; each line gives one row, and a field
    that no line has is a column of nulls.  The table is replaced as a whole: readers see the
    former one until the new one is complete.
    """
    snapshots.commit(spark, root, snapshots.latest(spark, root) + 1, {"events": read_events(spark, path)})
    return read_imported(spark, root)


def read_imported(spark: SparkSession, root: str) -> DataFrame:
    """The imported log that is stored at ``root``."""
    return snapshots.read_part(spark, root, snapshots.latest(spark, root), "events", LOG_SCHEMA)


def read_events(spark: SparkSession, path: str, schema: T.StructType | None = LOG_SCHEMA) -> DataFrame:
    """Scan an activity log of JSON lines.

    With the declared ``schema`` (the default) Spark reads in one pass; ``schema=None``
    infers the schema, which costs an extra full scan of the input.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_features(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Export a table as JSON lines to ``path``, replacing what is there.

    Vector columns should be converted to arrays first (JSON would write a vector as a
    type/values struct).  Tasks write in parallel by default; ``single_file=True``
    funnels all rows through one task and is only meant for small exports.
    ``compression`` is a codec of Spark's JSON writer, such as ``gzip``.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path, compression=compression)
