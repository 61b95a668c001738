"""User-level views of the working log: labels, sessions, spans, segments and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.engagement import COUNTERS, MEASURES, user_features
from churnkit.operators.regions import with_region
from churnkit.operators.sampling import key_split
from churnkit.operators.sketches import approx_daily_users, approx_quantiles, daily_user_sketches, users_over_ranges
from churnkit.operators.users import (
    activity_span,
    churn_by,
    churn_labels,
    cutoff_labels,
    daily_activity,
    gap_sessions,
    level_transitions as level_transitions_of,
    session_summary as session_summary_of,
)
from churnkit.plans.common import WORKING_LOG_CTE, working_log
from churnkit.sources import snapshots
from churnkit.sources.storage import work_path
from churnkit.sources.tables import log_fingerprint, read_table


def user_churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user churned or not, from any churn event, with the count and first time."""
    return churn_labels(working_log(spark, tables_dir))


USER_CHURN_LABELS_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT userId, CAST(max(churn) AS INTEGER) AS churned, count(*) FILTER (WHERE churn = 1) AS churn_events,
       min(CASE WHEN churn = 1 THEN ts END) AS first_churn_ts
FROM w WHERE userId IS NOT NULL GROUP BY userId"""


def user_churn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user, without oversampling leaks: user label and nine measures.

    num_songs counts only song plays here, and no user is dropped.  Labels and
    measures come from one aggregate per user, so the table costs one scan.
    """
    w = working_log(spark, tables_dir)
    feats = user_features(w, require_all=False, songs_only=True, max_cols=["churn"])
    return feats.select("userId", F.col("churn").cast("double").alias("label"), *MEASURES)


USER_CHURN_FEATURES_SQL = "WITH " + WORKING_LOG_CTE + f""",
s AS (
  SELECT userId, sessionId, max(churn) AS churned,
         {", ".join(f"count(*) FILTER (WHERE page = '{p}') AS {n}" for n, p in COUNTERS.items())},
         count(*) FILTER (WHERE page = 'NextSong') AS songs
  FROM w WHERE userId IS NOT NULL GROUP BY userId, sessionId
)
SELECT userId, CAST(max(churned) AS DOUBLE) AS label,
       {", ".join(f"CAST(sum({n}) AS BIGINT) AS {n}" for n in ("saved_settings",))},
       CAST(sum(songs) AS BIGINT) AS num_songs,
       {", ".join(f"CAST(sum({n}) AS BIGINT) AS {n}" for n in MEASURES[2:-1])},
       coalesce(avg(CASE WHEN songs > 0 THEN songs END), 0.0) AS songs_persession
FROM s GROUP BY userId"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user session: events, song plays, first and last time, duration."""
    return session_summary_of(working_log(spark, tables_dir))


SESSION_SUMMARY_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT userId, sessionId, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS songs,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS duration_ms
FROM w WHERE userId IS NOT NULL AND ts >= 1000000000000 GROUP BY userId, sessionId"""


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first and last activity, active UTC days and sessions."""
    return activity_span(working_log(spark, tables_dir))


USER_ACTIVITY_SPAN_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT userId, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT ts // 86400000) AS active_days,
       count(DISTINCT coalesce(CAST(sessionId AS VARCHAR), 'null')) AS sessions
FROM w WHERE userId IS NOT NULL AND ts >= 1000000000000 GROUP BY userId"""


def level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: submitted upgrades and downgrades, and events per tier."""
    return level_transitions_of(working_log(spark, tables_dir))


LEVEL_TRANSITIONS_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT userId, count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades, count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       count(*) FILTER (WHERE level = 'paid') AS paid_events, count(*) FILTER (WHERE level = 'free') AS free_events
FROM w WHERE userId IS NOT NULL GROUP BY userId"""


def churned_users_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and churned users per (gender, tier) segment; a user counts in each of theirs."""
    return churn_by(working_log(spark, tables_dir), ["gender", "level"])


CHURNED_USERS_BY_SEGMENT_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT gender, level, count(*) AS users, count(*) FILTER (WHERE churned = 1) AS churned_users,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM (SELECT gender, level, userId, max(churn) AS churned FROM w WHERE userId IS NOT NULL
      GROUP BY gender, level, userId)
GROUP BY gender, level"""


def _regioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_region(working_log(spark, tables_dir), read_table(spark, tables_dir, "state_regions"))


def events_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-log rows and distinct users per US Census region (null when unknown)."""
    return _regioned(spark, tables_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("userId").alias("users")
    )


_REGION_CTE = WORKING_LOG_CTE + r""",
g AS (
  SELECT w.*, sr.region FROM w LEFT JOIN state_regions sr
    ON sr.state = split_part(regexp_replace(string_split(w.location, ',')[2], '^\s+|\s+$', '', 'g'), '-', 1)
)"""

EVENTS_BY_REGION_SQL = "WITH " + _REGION_CTE + """
SELECT region, count(*) AS rows, count(DISTINCT userId) AS users FROM g GROUP BY region"""


def region_churn_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and churned users per US Census region; a user counts in each of theirs."""
    return churn_by(_regioned(spark, tables_dir), ["region"])


REGION_CHURN_RATES_SQL = "WITH " + _REGION_CTE + """
SELECT region, count(*) AS users, count(*) FILTER (WHERE churned = 1) AS churned_users,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM (SELECT region, userId, max(churn) AS churned FROM g WHERE userId IS NOT NULL GROUP BY region, userId)
GROUP BY region"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: events, distinct known users and song plays."""
    return daily_activity(working_log(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT CAST(to_timestamp((ts // 86400000) * 86400) AS DATE) AS day, count(*) AS events,
       count(DISTINCT userId) AS users, count(*) FILTER (WHERE page = 'NextSong') AS songs
FROM w WHERE ts >= 1000000000000 GROUP BY 1"""


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day from HyperLogLog++ sketches."""
    return approx_daily_users(working_log(spark, tables_dir))


def approx_songs_per_session_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of song plays per session."""
    w = working_log(spark, tables_dir).where(F.col("userId").isNotNull())
    sessions = (
        w.where(F.col("page") == "NextSong")
        .groupBy("userId", "sessionId")
        .agg(F.count(F.lit(1)).alias("songs"))
    )
    return approx_quantiles(sessions, "songs", (0.5, 0.9, 0.99))


def user_split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known user in train or test by the MD5 bucket of the decimal user id."""
    users = working_log(spark, tables_dir).where(F.col("userId").isNotNull()).select("userId").distinct()
    bucket, part = key_split(F.col("userId").cast("string"))
    return users.select("userId", bucket.alias("bucket"), part.alias("split"))


USER_SPLIT_TRAIN_TEST_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT userId, bucket, CASE WHEN bucket % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT userId, CAST(concat('0x', substr(md5(CAST(userId AS VARCHAR)), 1, 8)) AS BIGINT) AS bucket
      FROM (SELECT DISTINCT userId FROM w WHERE userId IS NOT NULL))"""


def user_tenure_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and churned users per 30-day band of account age at churn or last activity."""
    from churnkit.operators.users import tenure_churn
    from churnkit.plans.common import raw_log

    return tenure_churn(raw_log(spark, tables_dir))


USER_TENURE_CHURN_SQL = r"""
WITH p AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS uid,
         registration, ts,
         CASE WHEN page IN ('Cancellation Confirmation', 'Submit Downgrade') THEN 1 ELSE 0 END AS churn
  FROM listen_events WHERE ts >= 1000000000000
),
u AS (
  SELECT uid, min(registration) AS reg, max(churn) AS churned,
         min(CASE WHEN churn = 1 THEN ts END) AS churn_ts, max(ts) AS last_ts
  FROM p WHERE uid IS NOT NULL GROUP BY uid
)
SELECT CAST(floor((coalesce(churn_ts, last_ts) - reg) / 2592000000) AS INTEGER) AS tenure_bucket,
       count(*) AS users, count(*) FILTER (WHERE churned = 1) AS churned_users, count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM u GROUP BY 1"""


def advert_exposure_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and churned users per band of five adverts per 100 songs."""
    from churnkit.operators.users import advert_exposure_churn as exposure

    return exposure(working_log(spark, tables_dir))


ADVERT_EXPOSURE_CHURN_SQL = "WITH " + WORKING_LOG_CTE + """,
u AS (
  SELECT userId, count(*) FILTER (WHERE page = 'NextSong') AS songs, count(*) FILTER (WHERE page = 'Roll Advert') AS ads, max(churn) AS churned
  FROM w WHERE userId IS NOT NULL GROUP BY userId
)
SELECT CASE WHEN songs > 0 THEN CAST(floor(ads * 100 / songs / 5) * 5 AS INTEGER) END AS ads_per_100_songs,
       count(*) AS users, count(*) FILTER (WHERE churned = 1) AS churned_users, count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM u GROUP BY 1"""


def churn_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who showed an intent to cancel, downgrade or upgrade, and how many completed it."""
    from churnkit.operators.users import funnel_counts

    return funnel_counts(working_log(spark, tables_dir))


CHURN_FUNNEL_SQL = "WITH " + WORKING_LOG_CTE + """,
u AS (
  SELECT userId,
         max(CASE WHEN page = 'Cancel' THEN 1 ELSE 0 END) AS ci, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS cd,
         max(CASE WHEN page = 'Downgrade' THEN 1 ELSE 0 END) AS di, max(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) AS dd,
         max(CASE WHEN page = 'Upgrade' THEN 1 ELSE 0 END) AS ui, max(CASE WHEN page = 'Submit Upgrade' THEN 1 ELSE 0 END) AS ud
  FROM w WHERE userId IS NOT NULL GROUP BY userId
),
t AS (
  SELECT 'cancel' AS funnel, CAST(sum(ci) AS BIGINT) AS intent_users, CAST(sum(ci * cd) AS BIGINT) AS completed_users FROM u
  UNION ALL SELECT 'downgrade', CAST(sum(di) AS BIGINT), CAST(sum(di * dd) AS BIGINT) FROM u
  UNION ALL SELECT 'upgrade', CAST(sum(ui) AS BIGINT), CAST(sum(ui * ud) AS BIGINT) FROM u
)
SELECT funnel, intent_users, completed_users,
       CASE WHEN intent_users > 0 THEN completed_users / intent_users END AS completion_rate
FROM t"""


# 2026-11-01 00:00 UTC: about half of the log lies on either side.
FORECAST_CUTOFF_MS = 1_793_491_200_000


def user_churn_features_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user to forecast: nine measures from before a cut-off, churn from after it.

    Nothing after the cut-off reaches a measure, so a model learns to forecast churn
    instead of describing it.
    """
    w = working_log(spark, tables_dir)
    early = w.where((F.col("ts") >= 1_000_000_000_000) & (F.col("ts") < FORECAST_CUTOFF_MS))
    measures = user_features(early, require_all=False, songs_only=True)
    return cutoff_labels(w, FORECAST_CUTOFF_MS).join(measures, "userId").select("userId", "label", *MEASURES)


def session_gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions rebuilt from 30-minute gaps in activity, to check the log's own session ids."""
    return gap_sessions(working_log(spark, tables_dir))


def active_users_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users over the 7 and 28 days that end on each day of the log.

    One sketch per day is stored when a log is first seen; every range is answered from these.
    """
    root = work_path(spark, tables_dir, "daily_users", log_fingerprint(spark, tables_dir))
    if not snapshots.latest(spark, root):
        snapshots.commit(spark, root, 1, {"sketches": daily_user_sketches(working_log(spark, tables_dir))})
    sketches = snapshots.read_part(spark, root, snapshots.latest(spark, root), "sketches", "day date, users binary")
    return users_over_ranges(sketches, (7, 28))
