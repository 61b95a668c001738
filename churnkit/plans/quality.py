"""Data-quality checks and redelivery removal on the raw activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import parse_user_id
from churnkit.operators.history import users_of_sessions
from churnkit.operators.quality import KNOWN_PAGES, dedupe, rule_violations
from churnkit.plans.common import raw_log


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct log row: redelivered copies removed, columns unchanged."""
    return dedupe(raw_log(spark, tables_dir))


DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each data-quality rule of the log, one row per rule."""
    return rule_violations(raw_log(spark, tables_dir))


_PAGES = ", ".join("'" + p + "'" for p in KNOWN_PAGES)
VALIDATE_EVENTS_SQL = rf"""
WITH d AS (SELECT *, count(*) AS n FROM listen_events GROUP BY ALL),
t AS (
  SELECT
    coalesce(sum(CASE WHEN userId IS NULL THEN n ELSE 0 END), 0) AS user_null,
    coalesce(sum(CASE WHEN userId = '' THEN n ELSE 0 END), 0) AS user_anonymous,
    coalesce(sum(CASE WHEN userId IS NOT NULL AND userId <> ''
      AND NOT coalesce(regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                       AND TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL, false)
      THEN n ELSE 0 END), 0) AS user_malformed,
    coalesce(sum(CASE WHEN sessionId IS NULL THEN n ELSE 0 END), 0) AS session_null,
    coalesce(sum(CASE WHEN page IS NULL THEN n ELSE 0 END), 0) AS page_null,
    coalesce(sum(CASE WHEN page IS NOT NULL AND page NOT IN ({_PAGES}) THEN n ELSE 0 END), 0) AS page_unknown,
    coalesce(sum(CASE WHEN ts < 1000000000000 THEN n ELSE 0 END), 0) AS ts_not_millis,
    coalesce(sum(n - 1), 0) AS repeated
  FROM d
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM t
UNPIVOT (rows FOR rule IN (user_null, user_anonymous, user_malformed, session_null, page_null,
                           page_unknown, ts_not_millis, repeated))"""


def recover_missing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its user: its own, else the only user that its session number names.

    Only rows without a usable id are joined; all others pass through without a shuffle.
    """
    log = raw_log(spark, tables_dir).select("userId", "sessionId", "ts", "page", "auth", parse_user_id("userId").alias("user_id"))
    own = log.where("user_id is not null").withColumn("found", F.lit("own"))
    lost = log.where("user_id is null").drop("user_id").join(users_of_sessions(log), "sessionId", "left")
    found = F.when(F.col("session_user").isNotNull(), "session").otherwise("none")
    lost = lost.select("userId", "sessionId", "ts", "page", "auth", F.col("session_user").alias("user_id"), found.alias("found"))
    return own.union(lost)


RECOVER_MISSING_USERS_SQL = r"""
WITH t AS (SELECT *, regexp_replace(userId, '^\s+|\s+$', '', 'g') AS id FROM listen_events),
p AS (SELECT *, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS own FROM t),
s AS (SELECT sessionId AS sid, min(own) AS named FROM p GROUP BY 1 HAVING count(DISTINCT own) = 1)
SELECT userId, sessionId, ts, page, auth, coalesce(own, named) AS user_id,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN named IS NOT NULL THEN 'session' ELSE 'none' END AS found
FROM p LEFT JOIN s ON sessionId = sid"""
