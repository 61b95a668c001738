"""Keeping stored tables current as landing batches arrive.

``log_table_by_day`` appends the raw log and then landed files to a table partitioned by
event day, each exactly once.  ``incremental_user_features_upsert`` keeps per-user
counters current by merging the counts of new files into the stored table, which touches
only the users in them rather than recomputing the log.

Both store with each version which landed files it holds, and in which batch.  A run
compares that with the ledger of landed files, so it reads only what is new, all at once,
however many batches came before.  Lines of a file that has grown or was replaced leave
with the file's old batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions import parse_user_id
from churnkit.plans.common import raw_log
from churnkit.plans.ingest import FILES_SCHEMA, landed, landed_files, read_valid
from churnkit.sources import snapshots
from churnkit.sources.daytable import read_day_table, write_days
from churnkit.operators.engagement import BROADCAST_USER_ROWS
from churnkit.sources.storage import checkpoint_root, work_path
from churnkit.sources.tables import log_fingerprint

LOG_BATCH = "listen_events"


def _log_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder for a table that starts from the log: another log starts another table."""
    return work_path(spark, tables_dir, name, log_fingerprint(spark, tables_dir))


_SAME_FILE = ["file", "batch"]


def log_table_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day of the stored day table: rows, and distinct non-empty user texts."""
    path = _log_path(spark, tables_dir, "log_by_day")
    landing = landed(spark, tables_dir)
    version = snapshots.latest(spark, f"{path}/files")
    held = snapshots.read_part(spark, f"{path}/files", version, "files", FILES_SCHEMA)
    # The log itself counts as one more file.
    log = spark.createDataFrame([(LOG_BATCH, None, None, LOG_BATCH)], FILES_SCHEMA)
    now = landed_files(spark, landing).union(log)
    if not version:
        write_days(raw_log(spark, tables_dir).withColumns({"file": F.lit(LOG_BATCH), "batch": F.lit(LOG_BATCH)}), path)
    new = now.where(F.col("batch") != LOG_BATCH).join(held, _SAME_FILE, "left_anti")
    if not new.isEmpty():
        write_days(read_valid(spark, landing, new), path)
    if not version or not new.isEmpty():
        snapshots.commit(spark, f"{path}/files", version + 1, {"files": now})
    user = F.col("userId")
    return read_day_table(spark, path, now).groupBy("event_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(user != "", user)).alias("users"),
    )


# Per-user counters kept current, and the page each one counts.
USER_COUNTERS = {
    "songs": "NextSong",
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "roll_advert": "Roll Advert",
    "add_friend": "Add Friend",
    "add_to_playlist": "Add to Playlist",
    "save_settings": "Save Settings",
    "errors": "Error",
}
USER_ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("userId", T.IntegerType()), T.StructField("events", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in USER_COUNTERS]
    + [T.StructField("last_ts", T.LongType())]
)
_SUMMED = ["events", *USER_COUNTERS]


def user_activity(events: DataFrame) -> DataFrame:
    """Per parsed user of a batch of log rows: events, page counters and last ts."""
    rows = events.withColumn("userId", parse_user_id("userId")).where(F.col("userId").isNotNull())
    page = F.col("page")
    return rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(page == p).alias(name) for name, p in USER_COUNTERS.items()],
        F.max("ts").alias("last_ts"),
    )


def _summed(a: str, b: str) -> list:
    return [
        *[(F.coalesce(F.col(f"{a}.{c}"), F.lit(0)) + F.coalesce(F.col(f"{b}.{c}"), F.lit(0))).alias(c) for c in _SUMMED],
        F.greatest(F.col(f"{a}.last_ts"), F.col(f"{b}.last_ts")).alias("last_ts"),
    ]


def merge_user_activity(
    current: DataFrame | None, batch: DataFrame, broadcast_rows: int = BROADCAST_USER_ROWS
) -> DataFrame:
    """Matched users get the sums of both sides, new users are inserted as they are.

    The batch's per-user table is checkpointed and counted.  When it is small
    (the usual case: a batch touches a fraction of all users) it is broadcast: the
    stored table is updated through a left join and the batch's new users are found
    with semi and anti joins against broadcast keys, so the stored table is read
    but never shuffled.  A large batch falls back to a full outer join on the key.
    Users absent from the batch keep their row either way.
    """
    if current is None:
        return batch
    checkpoint_root(batch.sparkSession)
    stored_batch = batch.checkpoint(eager=True)
    if stored_batch.count() <= broadcast_rows:
        b = F.broadcast(stored_batch).alias("b")
        updated = current.alias("a").join(b, F.col("a.userId") == F.col("b.userId"), "left").select(
            F.col("a.userId").alias("userId"), *_summed("a", "b")
        )
        seen = current.select("userId").join(F.broadcast(stored_batch.select("userId")), "userId", "left_semi")
        new = stored_batch.join(F.broadcast(seen), "userId", "left_anti")
        return updated.unionByName(new.select(*updated.columns))
    joined = current.alias("a").join(stored_batch.alias("b"), F.col("a.userId") == F.col("b.userId"), "full_outer")
    return joined.select(F.coalesce(F.col("a.userId"), F.col("b.userId")).alias("userId"), *_summed("a", "b"))


def _replaced(users: DataFrame, events: DataFrame, current: DataFrame) -> DataFrame:
    """The stored table with the given users counted anew from all events."""
    own = user_activity(events.withColumn("user", parse_user_id("userId")).join(users.toDF("user"), "user", "left_semi"))
    return current.join(users, "userId", "left_anti").unionByName(own)


def incremental_user_features_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity built from the log, then the lines of new landed files merged into it.

    When a file that was merged before has changed, the users in its old or new lines are
    counted anew, since a last time cannot be taken back; all others keep their row.
    """
    root = _log_path(spark, tables_dir, "user_activity")
    landing = landed(spark, tables_dir)
    version = snapshots.latest(spark, root)
    held = snapshots.read_part(spark, root, version, "files", FILES_SCHEMA)
    now = landed_files(spark, landing)
    new, old = now.join(held, _SAME_FILE, "left_anti"), held.join(now, _SAME_FILE, "left_anti")
    if not version or not new.isEmpty():
        log = raw_log(spark, tables_dir)
        table = snapshots.read_part(spark, root, version, "users", USER_ACTIVITY_SCHEMA) if version else user_activity(log)
        batch = read_valid(spark, landing, new)
        if old.isEmpty():
            merged = merge_user_activity(table, user_activity(batch))
        else:
            changed = read_valid(spark, landing, old).unionByName(batch)
            users = changed.select(parse_user_id("userId").alias("userId")).where("userId is not null").distinct()
            both = log.unionByName(read_valid(spark, landing).select(log.columns))
            merged = _replaced(users, both, table)
        version += 1
        snapshots.commit(spark, root, version, {"users": merged.select(USER_ACTIVITY_SCHEMA.names), "files": now})
    return snapshots.read_part(spark, root, version, "users", USER_ACTIVITY_SCHEMA)


def _both_inputs_sql() -> str:
    from churnkit.plans.ingest import INGEST_EVENT_LINES_SQL
    from churnkit.sources.tables import LOG_SCHEMA

    cols = ", ".join(f.name for f in LOG_SCHEMA.fields)
    return f"""v AS ({INGEST_EVENT_LINES_SQL}),
b AS (SELECT {cols} FROM listen_events UNION ALL SELECT {cols} FROM v)"""


LOG_TABLE_BY_DAY_SQL = "WITH " + _both_inputs_sql() + """
SELECT CAST(to_timestamp((ts // 86400000) * 86400) AS DATE) AS event_day, count(*) AS rows,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM b GROUP BY 1"""

INCREMENTAL_USER_FEATURES_UPSERT_SQL = "WITH " + _both_inputs_sql() + rf""",
p AS (SELECT * REPLACE (
        CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId)
      FROM b)
SELECT userId, count(*) AS events,
       {", ".join(f"count(*) FILTER (WHERE page = '{p}') AS {n}" for n, p in USER_COUNTERS.items())},
       max(ts) AS last_ts
FROM p WHERE userId IS NOT NULL GROUP BY userId"""
