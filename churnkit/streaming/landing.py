"""Streaming reads of the landing feed and exactly-once sinks for streaming results.

The feed is read with a declared schema from a folder of Parquet files of landed
lines; new files are picked up as they arrive.  Results are written through
``foreachBatch`` into one output folder per micro-batch id, overwritten when a
batch is replayed after a restart; together with the query checkpoint this makes
every sink exactly-once.  Aggregates over a small key space emit their whole result
each batch (complete mode) and the last batch is the answer; aggregates over many
keys emit only changed keys (update mode) and the answer is each key's latest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.sources.landing import parse_lines, valid_events
from churnkit.sources.tables import EVENT_LINES_SCHEMA


def landing_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed lines read as a stream from Parquet files under ``path``."""
    reader = spark.readStream.schema(EVENT_LINES_SCHEMA)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def valid_stream(lines: DataFrame) -> DataFrame:
    """The valid events of a stream of landed lines."""
    return valid_events(parse_lines(lines))


def _writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def run_to_end(stream: DataFrame, out_path: str, checkpoint: str, mode: str) -> None:
    """Process everything available now, in micro-batches, then stop.

    A restart with the same checkpoint resumes after the last committed batch.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(_writer(out_path))
        .start()
    )
    query.awaitTermination()


def read_appended(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """All rows an append-mode job has emitted, from its committed batch folders."""
    batches = _committed(spark, out_path, "batch_id")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{out_path}/batch_id={b}" for b in batches])


def read_last_batch(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """The result of a complete-mode job: the output of its last committed batch."""
    batches = _committed(spark, out_path, "batch_id")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_path}/batch_id={max(batches)}")


def _committed(spark: SparkSession, out_path: str, prefix: str) -> list[int]:
    from churnkit.sources.storage import list_children, path_exists

    return sorted(
        int(name.split("=", 1)[1])
        for name in list_children(spark, out_path)
        if name.startswith(prefix + "=") and path_exists(spark, f"{out_path}/{name}/_SUCCESS")
    )


def _latest_per_key(parts: list[DataFrame], schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    stored = parts[0]
    for part in parts[1:]:
        stored = stored.unionByName(part)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_latest(
    spark: SparkSession,
    out_path: str,
    schema: T.StructType,
    keys: Sequence[str],
    compact_after: int | None = 16,
) -> DataFrame:
    """The current result of an update-mode job: each key's row from its latest batch.

    Reads the newest snapshot and the batches after it; ``max_by`` keeps one row per
    key without sorting a key's history.  When more than ``compact_after`` batches
    follow the snapshot, a new snapshot of the current result is written first, so
    reads stay bounded however long the stream has run.  Old batch folders are left
    in place and are simply no longer read.
    """
    snapshots = _committed(spark, out_path, "snapshot_upto")
    since = snapshots[-1] if snapshots else -1
    batches = [b for b in _committed(spark, out_path, "batch_id") if b > since]
    parts = []
    if snapshots:
        snapshot = spark.read.schema(schema).parquet(f"{out_path}/snapshot_upto={since}")
        parts.append(snapshot.withColumn("batch_id", F.lit(since).cast("long")))
    parts += [
        spark.read.schema(schema).parquet(f"{out_path}/batch_id={b}").withColumn("batch_id", F.lit(b).cast("long"))
        for b in batches
    ]
    if not parts:
        return spark.createDataFrame([], schema)
    current = _latest_per_key(parts, schema, keys)
    if compact_after is not None and len(batches) > compact_after:
        target = f"{out_path}/snapshot_upto={batches[-1]}"
        current.write.mode("overwrite").parquet(target)
        return spark.read.schema(schema).parquet(target)
    return current
