"""Streaming jobs over the landing feed: page counts, churn alerts, hourly plays, users.

Each job reads the feed's Parquet files as a stream, keeps its state in a
checkpoint under the session's checkpoint folder and writes exactly-once output
there; it returns the current result read back from that output.  Rerunning a job
resumes from its checkpoint, so lines are neither lost nor counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import is_millis, parse_user_id
from churnkit.operators.cleaning import churn_flag
from churnkit.sources.storage import is_directory, work_path
from churnkit.sources.tables import table_path
from churnkit.streaming.landing import (
    landing_stream,
    read_appended,
    read_last_batch,
    read_latest,
    run_to_end,
    valid_stream,
)

FEED_TABLE = "event_lines"


def feed(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid events of the landing table of ``tables_dir``, read as a stream.

    The table may be a folder of Parquet files, where new files are new arrivals,
    or a single Parquet file.
    """
    path = table_path(tables_dir, FEED_TABLE)
    if is_directory(spark, path):
        lines = landing_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    else:
        lines = landing_stream(spark, tables_dir, glob=os.path.basename(path), max_files_per_trigger=max_files_per_trigger)
    return valid_stream(lines)


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = work_path(spark, tables_dir, "streams", name)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def page_counts_stream(events: DataFrame) -> DataFrame:
    """Running count of valid lines per page (null is a page).

    Pages are a small, fixed vocabulary, so every batch emits the whole table.
    """
    return events.groupBy("page").agg(F.count(F.lit(1)).alias("count"))


def streaming_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running page counts over the landing stream."""
    out, ck = _paths(spark, tables_dir, "page_counts")
    run_to_end(page_counts_stream(feed(spark, tables_dir)), out, ck, "complete")
    schema = T.StructType([T.StructField("page", T.StringType()), T.StructField("count", T.LongType())])
    return read_last_batch(spark, out, schema)


ALERT_KEYS = ("userId_raw", "sessionId", "itemInSession", "ts", "page")


def churn_alerts_stream(events: DataFrame) -> DataFrame:
    """Each distinct churn event once; a line delivered twice is dropped the second time.

    The deduplication state holds one key per churn event seen, a small share of
    all events.
    """
    churn = events.where(churn_flag("page") == 1).withColumnRenamed("userId", "userId_raw")
    return churn.dropDuplicates(list(ALERT_KEYS)).select(
        "userId_raw", parse_user_id("userId_raw").alias("userId"), "sessionId", "itemInSession", "ts", "page"
    )


def streaming_churn_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn events of the landing stream, each emitted once."""
    out, ck = _paths(spark, tables_dir, "churn_alerts")
    run_to_end(churn_alerts_stream(feed(spark, tables_dir)), out, ck, "append")
    schema = T.StructType(
        [
            T.StructField("userId_raw", T.StringType()),
            T.StructField("userId", T.IntegerType()),
            T.StructField("sessionId", T.LongType()),
            T.StructField("itemInSession", T.LongType()),
            T.StructField("ts", T.LongType()),
            T.StructField("page", T.StringType()),
        ]
    )
    return read_appended(spark, out, schema)


def hourly_plays_stream(events: DataFrame) -> DataFrame:
    """Song plays per one-hour event-time window, late lines included.

    There is no watermark: a line counts however late it comes, and one dated far ahead
    costs no other line.  State grows by 24 small rows for each day of events.
    """
    plays = events.where((F.col("page") == "NextSong") & is_millis("ts")).withColumn(
        "event_time", F.timestamp_millis("ts")
    )
    return (
        plays.groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(F.col("window.start").alias("window_start"), "plays")
    )


def streaming_hourly_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song plays per UTC hour over the landing stream."""
    out, ck = _paths(spark, tables_dir, "hourly_song_plays")
    run_to_end(hourly_plays_stream(feed(spark, tables_dir)), out, ck, "update")
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("plays", T.LongType())])
    return read_latest(spark, out, schema, ["window_start"])


# Per-user counters of the stream and the page each one counts.
STREAM_COUNTERS = {
    "songs": "NextSong",
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "roll_advert": "Roll Advert",
    "errors": "Error",
}


def user_counters_stream(events: DataFrame) -> DataFrame:
    """Running per-user counters of valid lines with a parsed user id."""
    users = events.withColumn("userId", parse_user_id("userId")).where(F.col("userId").isNotNull())
    page = F.col("page")
    return users.groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(page == p).alias(name) for name, p in STREAM_COUNTERS.items()],
    )


def streaming_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-user engagement counters from the landing stream."""
    out, ck = _paths(spark, tables_dir, "user_features")
    run_to_end(user_counters_stream(feed(spark, tables_dir)), out, ck, "update")
    schema = T.StructType(
        [T.StructField("userId", T.IntegerType()), T.StructField("events", T.LongType())]
        + [T.StructField(c, T.LongType()) for c in STREAM_COUNTERS]
    )
    return read_latest(spark, out, schema, ["userId"])


def _valid_lines_cte() -> str:
    from churnkit.plans.ingest import INGEST_EVENT_LINES_SQL

    return "v AS (" + INGEST_EVENT_LINES_SQL + ")"


_PARSED_USER = r"""CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
     THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END"""

STREAMING_PAGE_COUNTS_SQL = "WITH " + _valid_lines_cte() + """
SELECT page, count(*) AS count FROM v GROUP BY page"""

STREAMING_CHURN_ALERTS_SQL = "WITH " + _valid_lines_cte() + f"""
SELECT DISTINCT userId AS userId_raw, {_PARSED_USER} AS userId, sessionId, itemInSession, ts, page
FROM v WHERE page IN ('Cancellation Confirmation', 'Submit Downgrade')"""

STREAMING_HOURLY_SONG_PLAYS_SQL = "WITH " + _valid_lines_cte() + """
SELECT make_timestamp((ts // 3600000) * 3600000000) AS window_start, count(*) AS plays
FROM v WHERE page = 'NextSong' AND ts >= 1000000000000 GROUP BY 1"""

STREAMING_USER_FEATURES_SQL = "WITH " + _valid_lines_cte() + f"""
SELECT userId, count(*) AS events,
       {", ".join(f"count(*) FILTER (WHERE page = '{p}') AS {n}" for n, p in STREAM_COUNTERS.items())}
FROM (SELECT * REPLACE ({_PARSED_USER} AS userId) FROM v) WHERE userId IS NOT NULL GROUP BY userId"""
