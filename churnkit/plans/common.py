"""Inputs shared by the jobs: the raw log, the working log and the oversampled log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.cleaning import working_events
from churnkit.operators.sampling import ratio_of, with_copies
from churnkit.sources.tables import read_table


def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity log as stored."""
    return read_table(spark, tables_dir, "listen_events")


def working_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working log W: projected, user ids parsed, churn flagged, gender filled."""
    return working_events(raw_log(spark, tables_dir))


def weighted_oversampled_log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """W with a ``copies`` weight column standing for the oversampled log O, and the ratio.

    Aggregates over O sum ``copies`` instead of counting materialised copies.
    """
    w = working_log(spark, tables_dir)
    ratio = ratio_of(w)
    return with_copies(w, ratio), ratio


# The working log W in DuckDB SQL, as a CTE named w; later statements build on it.
WORKING_LOG_CTE = r"""
w AS (
  SELECT auth, coalesce(gender, 'U') AS gender, length, level, location, page, sessionId,
         song, status, ts, userAgent,
         CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId,
         CASE WHEN page IN ('Cancellation Confirmation', 'Submit Downgrade') THEN 1 ELSE 0 END AS churn
  FROM listen_events
)"""

# The class ratio r and the weighted oversampled log o (W plus copies) as CTEs.
OVERSAMPLED_LOG_CTE = WORKING_LOG_CTE + r""",
r AS (
  SELECT count(*) FILTER (WHERE churn = 0) AS n0, count(*) FILTER (WHERE churn = 1) AS n1,
         CAST(CASE WHEN count(*) FILTER (WHERE churn = 1) = 0 THEN 1
                   ELSE greatest(count(*) FILTER (WHERE churn = 0) // count(*) FILTER (WHERE churn = 1), 1) END AS BIGINT) AS ratio
  FROM w
),
o AS (
  SELECT w.*, CASE WHEN churn = 1 THEN r.ratio ELSE 1 END AS copies FROM w CROSS JOIN r
)"""

# Operating system and browser of a user agent, in DuckDB SQL, over a column ua.
_OS_SQL = r"regexp_extract(ua, '\(([A-Za-z0-9_]+);?[ \t\n\r\f\v]+', 1)"
_BROWSER_SQL = r"""regexp_extract(ua, '(?s)[ \t\n\r\f\v]([A-Za-z0-9_]+)/[0-9]+.[0-9]+"?$', 1)"""


def os_sql(col: str) -> str:
    """DuckDB expression for the raw os of a user-agent column."""
    return _OS_SQL.replace("ua", col)


def browser_sql(col: str) -> str:
    """DuckDB expression for the raw browser of a user-agent column."""
    return _BROWSER_SQL.replace("ua", col)
