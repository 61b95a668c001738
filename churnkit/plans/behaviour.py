"""What churned and staying users do: actions, page paths, subscription periods, survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.behaviour import action_rates, labels_of, page_transitions, survival_curve, tier_periods
from churnkit.operators.cleaning import label_churn, with_parsed_user_id
from churnkit.operators.quality import dedupe
from churnkit.plans.common import WORKING_LOG_CTE, raw_log, working_log


def churned_vs_stayed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often churned and staying users do each action, per 100 songs and per active day."""
    return action_rates(working_log(spark, tables_dir))


CHURNED_VS_STAYED_ACTIONS_SQL = "WITH " + WORKING_LOG_CTE + """,
l AS (SELECT userId, max(churn) AS churned FROM w WHERE userId IS NOT NULL GROUP BY userId),
t AS (SELECT churned, userId, page, ts // 86400000 AS day FROM w JOIN l USING (userId) WHERE ts >= 1000000000000),
g AS (SELECT churned, count(*) FILTER (WHERE page = 'NextSong') AS songs, count(DISTINCT (userId, day)) AS days FROM t GROUP BY churned)
SELECT CAST(churned AS INTEGER) AS churned, page, count(DISTINCT userId) AS users, count(*) AS events,
       CASE WHEN any_value(songs) > 0 THEN 100 * count(*) / any_value(songs) END AS per_100_songs, count(*) / any_value(days) AS per_user_day
FROM t JOIN g USING (churned) GROUP BY churned, page"""


def page_transitions_by_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page follows which within a session, for churned and staying users."""
    log = raw_log(spark, tables_dir)
    return page_transitions(with_parsed_user_id(dedupe(log)), labels_of(working_log(spark, tables_dir)), log.count())


PAGE_TRANSITIONS_BY_CHURN_SQL = "WITH " + WORKING_LOG_CTE + r""",
l AS (SELECT userId, CAST(max(churn) AS INTEGER) AS churned FROM w WHERE userId IS NOT NULL GROUP BY userId),
d AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                         THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId)
  FROM (SELECT DISTINCT * FROM listen_events)
),
s AS (
  SELECT userId, page, lead(page) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, page) AS next_page
  FROM d WHERE userId IS NOT NULL AND page IS NOT NULL AND ts >= 1000000000000
),
c AS (SELECT churned, page, next_page, count(*) AS transitions FROM s JOIN l USING (userId) WHERE next_page IS NOT NULL GROUP BY ALL)
SELECT *, CAST(transitions / sum(transitions) OVER (PARTITION BY churned, page) AS DOUBLE) AS share FROM c"""


def subscription_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated subscription periods per user, to match any event with the tier valid then."""
    return tier_periods(working_log(spark, tables_dir))


SUBSCRIPTION_HISTORY_SQL = "WITH " + WORKING_LOG_CTE + """,
m AS (SELECT userId, ts, max(level) AS level FROM w WHERE userId IS NOT NULL AND ts >= 1000000000000 GROUP BY userId, ts),
b AS (SELECT *, lag(level) OVER u AS before, row_number() OVER u AS n FROM m WINDOW u AS (PARTITION BY userId ORDER BY ts)),
p AS (SELECT userId, level, epoch_ms(ts) AS valid_from FROM b WHERE n = 1 OR level IS DISTINCT FROM before)
SELECT userId, row_number() OVER u AS period_no, level, valid_from, lead(valid_from) OVER u AS valid_to
FROM p WINDOW u AS (PARTITION BY userId ORDER BY valid_from)"""


def churn_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of users still not churned at each account age."""
    return survival_curve(label_churn(with_parsed_user_id(raw_log(spark, tables_dir))))


CHURN_SURVIVAL_CURVE_SQL = r"""
WITH p AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS uid,
         registration, ts, page IN ('Cancellation Confirmation', 'Submit Downgrade') AS churn
  FROM listen_events WHERE ts >= 1000000000000
),
u AS (
  SELECT min(registration) AS born, min(ts) AS first, max(ts) AS last, min(ts) FILTER (WHERE churn) AS churn_ts
  FROM p WHERE uid IS NOT NULL GROUP BY uid HAVING min(registration) IS NOT NULL
),
a AS (
  SELECT greatest(first - born, 0) // 86400000 AS entry, greatest(coalesce(churn_ts, last) - born, 0) // 86400000 AS leave,
         churn_ts IS NOT NULL AS churned FROM u
),
e AS (SELECT leave AS age_days, count(*) AS churned FROM a WHERE churned GROUP BY leave),
r AS (SELECT e.age_days, count(*) AS at_risk, any_value(e.churned) AS churned FROM e JOIN a ON a.entry <= e.age_days AND e.age_days <= a.leave GROUP BY e.age_days)
SELECT age_days, at_risk, churned, product(1 - churned / at_risk) OVER (ORDER BY age_days) AS survival FROM r"""
