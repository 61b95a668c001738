"""Tables that corpus operators write on the way, in the session's shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnkit.sources.storage import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name that no other run uses, on storage that all executors share."""
    return os.path.join(checkpoint_root(spark), "churnkit-corpus", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and go on from the files, so that lost executors cost no recomputation."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A table of the corpus by name."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
