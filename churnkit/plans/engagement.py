"""Per-user engagement measures and their attachment to events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.engagement import COUNTERS, MEASURES, attach_user_features, page_counts, user_features
from churnkit.operators.sampling import oversample
from churnkit.plans.common import OVERSAMPLED_LOG_CTE, WORKING_LOG_CTE, weighted_oversampled_log, working_log


def user_engagement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine measures over the oversampled log, for users who have all of them.

    num_songs counts every oversampled row of the user, so each churn event adds the
    ratio: the measure leaks the label, as the event-level training table intends.
    """
    o, _ = weighted_oversampled_log(spark, tables_dir)
    return user_features(o, require_all=True, weight="copies")


def user_engagement_features_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine measures over the oversampled log for every user, zeros where missing."""
    o, _ = weighted_oversampled_log(spark, tables_dir)
    return user_features(o, require_all=False, weight="copies")


def events_with_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every oversampled event of a user who has all nine measures, with those measures.

    The working log is joined first and the churn rows are repeated after the join,
    so the shuffle moves each event once instead of once per copy.
    """
    o, ratio = weighted_oversampled_log(spark, tables_dir)
    feats = user_features(o, require_all=True, weight="copies")
    events = o.select("userId", "page", "ts", "sessionId", "churn")
    joined = attach_user_features(events, feats)
    return oversample(joined, ratio).select("userId", "page", "ts", "sessionId", "churn", *MEASURES)


def user_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's working-log rows per page."""
    return page_counts(working_log(spark, tables_dir))


USER_PAGE_COUNTS_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT userId, page, count(*) AS rows FROM w WHERE userId IS NOT NULL GROUP BY userId, page"""


def measures_sql(source: str, songs_only: bool) -> str:
    """DuckDB CTEs s (per user and session) and u (per user) of the nine measures over ``source``."""
    counters = ",\n".join(
        f"CAST(sum(CASE WHEN page = '{p}' THEN copies ELSE 0 END) AS BIGINT) AS {name}"
        for name, p in COUNTERS.items()
    )
    total = "CASE WHEN page = 'NextSong' THEN copies ELSE 0 END" if songs_only else "copies"
    return f"""
s AS (
  SELECT userId, sessionId,
         {counters},
         CAST(sum({total}) AS BIGINT) AS num_songs,
         sum(CASE WHEN page = 'NextSong' THEN copies ELSE 0 END) AS songs
  FROM {source} WHERE userId IS NOT NULL GROUP BY userId, sessionId
),
u AS (
  SELECT userId,
         {", ".join(f"CAST(sum({n}) AS BIGINT) AS {n}" for n in COUNTERS)},
         CAST(sum(num_songs) AS BIGINT) AS num_songs,
         avg(CASE WHEN songs > 0 THEN songs END) AS songs_persession
  FROM s GROUP BY userId
)"""


_MEASURE_LIST = ", ".join(MEASURES)
USER_ENGAGEMENT_FEATURES_SQL = "WITH " + OVERSAMPLED_LOG_CTE + "," + measures_sql("o", False) + f"""
SELECT userId, {_MEASURE_LIST} FROM u
WHERE songs_persession IS NOT NULL AND {" AND ".join(f"{n} >= 1" for n in COUNTERS)}"""

USER_ENGAGEMENT_FEATURES_ALL_SQL = "WITH " + OVERSAMPLED_LOG_CTE + "," + measures_sql("o", False) + f"""
SELECT userId, {", ".join(MEASURES[:-1])}, coalesce(songs_persession, 0.0) AS songs_persession FROM u"""

EVENTS_WITH_USER_FEATURES_SQL = "WITH " + OVERSAMPLED_LOG_CTE + "," + measures_sql("o", False) + f""",
f AS (SELECT userId, {_MEASURE_LIST} FROM u
      WHERE songs_persession IS NOT NULL AND {" AND ".join(f"{n} >= 1" for n in COUNTERS)})
SELECT e.userId, e.page, e.ts, e.sessionId, e.churn, {", ".join("f." + m for m in MEASURES)}
FROM (SELECT o.*, unnest(range(copies)) AS _k FROM o) e JOIN f ON e.userId = f.userId"""
