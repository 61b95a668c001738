"""An activity-log table partitioned by event day, to which batches are added.

Each batch lies in its own ``batch`` partition of every event day it touches, so a batch
written again after a stop replaces what was left.  Which rows count is up to the reader:
it names the files of each batch that hold, and the rows of other files are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import epoch_day
from churnkit.sources.tables import LOG_SCHEMA

DAY_TABLE_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType())]
    + list(LOG_SCHEMA.fields)
    + [T.StructField("event_day", T.DateType()), T.StructField("batch", T.StringType())]
)


def write_days(events: DataFrame, path: str, cluster: bool = True) -> None:
    """Write log rows with their ``file`` and ``batch`` to the day table at ``path``.

    With ``cluster`` the rows are first range-partitioned by (event_day, ts): each
    write task then holds a contiguous stretch of time and writes files for one or
    two days, instead of every task writing a small file into every day it saw.
    Range boundaries come from a sample, so the tasks stay balanced even when one
    day or one user holds a large share of the rows.
    """
    keyed = events.withColumn("event_day", epoch_day("ts")).select(*[f.name for f in DAY_TABLE_SCHEMA.fields])
    if cluster:
        keyed = keyed.repartitionByRange("event_day", "ts")
    (
        keyed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_day", "batch")
        .parquet(f"{path}/rows")
    )


def read_day_table(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """The rows of the day table that belong to the given ``(file, batch)`` pairs."""
    rows = spark.read.schema(DAY_TABLE_SCHEMA).parquet(f"{path}/rows")
    return rows.join(files.select("file", "batch"), ["file", "batch"], "left_semi")
