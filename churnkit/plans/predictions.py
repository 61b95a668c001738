"""Reports over stored churn scores: metrics, confusion counts, top risks and rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import is_millis, parse_user_id
from churnkit.operators.cleaning import filter_events
from churnkit.operators.engagement import MEASURES
from churnkit.operators.evaluation import classification_metrics, confusion, ranking_quality, top_k_per_group
from churnkit.operators.history import latest_before
from churnkit.plans.common import raw_log
from churnkit.plans.ingest import INGEST_EVENT_LINES_SQL, ingest_event_lines
from churnkit.plans.users import USER_CHURN_FEATURES_SQL as _USERS_SQL, user_churn_features
from churnkit.sources.tables import read_table

RUN_KEYS = ("run_id", "model")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "churn_predictions")


def prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1, precision, recall and accuracy per stored run and model."""
    return classification_metrics(_scores(spark, tables_dir), RUN_KEYS)


_COUNTS_CTE = """
c AS (
  SELECT run_id, model, count(*) AS n,
         count(*) FILTER (WHERE label = 0) AS s0, count(*) FILTER (WHERE prediction = 0) AS p0, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS t0,
         count(*) FILTER (WHERE label = 1) AS s1, count(*) FILTER (WHERE prediction = 1) AS p1, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS t1
  FROM churn_predictions WHERE label IS NOT NULL GROUP BY run_id, model
),
m AS (
  SELECT *,
    CASE WHEN p0 = 0 THEN 0.0 ELSE t0 / p0 END AS prec0, CASE WHEN s0 = 0 THEN 0.0 ELSE t0 / s0 END AS rec0,
    CASE WHEN p1 = 0 THEN 0.0 ELSE t1 / p1 END AS prec1, CASE WHEN s1 = 0 THEN 0.0 ELSE t1 / s1 END AS rec1
  FROM c
)"""

PREDICTION_METRICS_SQL = "WITH " + _COUNTS_CTE + """
SELECT run_id, model, n AS rows,
  s0 / n * CASE WHEN prec0 + rec0 = 0 THEN 0.0 ELSE 2 * prec0 * rec0 / (prec0 + rec0) END
  + s1 / n * CASE WHEN prec1 + rec1 = 0 THEN 0.0 ELSE 2 * prec1 * rec1 / (prec1 + rec1) END AS f1,
  s0 / n * prec0 + s1 / n * prec1 AS weighted_precision,
  s0 / n * rec0 + s1 / n * rec1 AS weighted_recall,
  (t0 + t1) / n AS accuracy
FROM m"""


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and churn-class precision and recall per stored run and model."""
    return confusion(_scores(spark, tables_dir), RUN_KEYS)


CONFUSION_COUNTS_SQL = """
SELECT run_id, model, tn, tp, fn, fp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fp = 0 OR tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM (
  SELECT run_id, model,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp
  FROM churn_predictions WHERE label IS NOT NULL GROUP BY run_id, model
)"""


def top_risk_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 most churn-like rows of each run and model: lowest class-0 score first."""
    scored = _scores(spark, tables_dir).withColumn("raw0", F.col("raw_prediction")[0])
    top = top_k_per_group(scored, RUN_KEYS, [F.col("raw0").asc(), F.col("prediction_id").asc()], 25)
    return top.select(
        *RUN_KEYS, F.col("rank").cast("int"), "prediction_id", "userId", "raw0", "prediction"
    )


TOP_RISK_PREDICTIONS_SQL = """
SELECT run_id, model, CAST(rank AS INTEGER) AS rank, prediction_id, userId, raw0, prediction
FROM (
  SELECT run_id, model, prediction_id, userId, raw_prediction[1] AS raw0, prediction,
         row_number() OVER (PARTITION BY run_id, model ORDER BY raw_prediction[1], prediction_id) AS rank
  FROM churn_predictions
) WHERE rank <= 25"""


def prediction_rates_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and run: users scored, predicted churn rate, mean P(churn), actual rate."""
    s = _scores(spark, tables_dir)
    labelled = F.count(F.col("label"))
    out = s.groupBy("model", "run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("userId").alias("users"),
        F.avg(F.when(F.col("prediction") == 1.0, 1.0).otherwise(0.0)).alias("predicted_rate"),
        F.avg(F.col("probability")[1]).alias("mean_p_churn"),
        labelled.alias("labelled"),
        (F.count_if(F.col("label") == 1.0) / F.when(labelled > 0, labelled)).alias("actual_rate"),
    )
    return out.orderBy("model", "run_id")


PREDICTION_RATES_BY_RUN_SQL = """
SELECT model, run_id, count(*) AS rows, count(DISTINCT userId) AS users,
  avg(CASE WHEN prediction = 1.0 THEN 1.0 ELSE 0.0 END) AS predicted_rate,
  avg(probability[2]) AS mean_p_churn,
  count(label) AS labelled,
  CASE WHEN count(label) = 0 THEN NULL ELSE count(*) FILTER (WHERE label = 1.0) / count(label) END AS actual_rate
FROM churn_predictions GROUP BY model, run_id ORDER BY model, run_id"""


def churn_ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each stored run and model ranks churners, and the threshold that finds them best."""
    labelled = _scores(spark, tables_dir).where("label is not null")
    return ranking_quality(labelled.withColumn("score", F.col("probability")[1]), RUN_KEYS)


# Outcomes of a score as conditions over its columns; a null label meets none.
OUTCOMES = {
    "tn": "prediction = 0 AND label = 0",
    "tp": "prediction = 1 AND label = 1",
    "fn": "prediction = 0 AND label = 1",
    "fp": "prediction = 1 AND label = 0",
}


def outcome_profile(scores: DataFrame, measures: DataFrame, outcomes: Mapping[str, str] = OUTCOMES) -> DataFrame:
    """How the users of each outcome behave: their number and mean measures per run and model.

    ``outcomes`` names SQL conditions over the columns of ``scores``; a row may meet several.
    A user counts once per outcome however often the score is stored.  Users without measures
    count as users but enter no mean, which is null when no user has measures.
    """
    conditions = list(outcomes.values())
    met = F.filter(F.array(*[F.when(F.expr(c), F.lit(n)) for n, c in outcomes.items()]), lambda n: n.isNotNull())
    # The joined condition reaches the scan of the scores.
    some = filter_events(scores, " OR ".join(f"({c})" for c in conditions))
    users = some.select(*RUN_KEYS, F.explode(met).alias("outcome"), "userId").distinct()
    joined = users.join(measures.select("userId", *MEASURES), "userId", "left")
    return joined.groupBy(*RUN_KEYS, "outcome").agg(F.count("*").alias("users"), *[F.avg(m).alias(m) for m in MEASURES])


def churn_outcome_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean engagement of users whom each stored model judged rightly and wrongly."""
    return outcome_profile(_scores(spark, tables_dir), user_churn_features(spark, tables_dir))


CHURN_OUTCOME_PROFILE_SQL = f"""
WITH f AS ({_USERS_SQL}),
u AS ({" UNION ".join(f"SELECT run_id, model, '{n}' AS outcome, userId FROM churn_predictions WHERE {c}" for n, c in OUTCOMES.items())})
SELECT run_id, model, outcome, count(*) AS users, {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
FROM u LEFT JOIN f USING (userId) GROUP BY run_id, model, outcome"""


def scores_with_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored score with the tier its user had when it was made, and since which event.

    The history is the log and the valid landed events; an event counts by its own time,
    whenever it arrived.
    """
    columns = [parse_user_id("userId").cast("bigint").alias("userId"), "ts", "level"]
    history = raw_log(spark, tables_dir).select(*columns).union(ingest_event_lines(spark, tables_dir).select(*columns))
    history = history.where(F.col("userId").isNotNull() & F.col("level").isNotNull() & is_millis("ts"))
    scores = _scores(spark, tables_dir).withColumn("at", F.unix_millis("scored_at"))
    tiers = latest_before(scores, history, "level").withColumnRenamed("found_ts", "tier_ts")
    return scores.join(tiers, ["userId", "at"], "left").select("prediction_id", *RUN_KEYS, "userId", "level", "tier_ts")


SCORES_WITH_TIER_SQL = rf"""
WITH e AS (
  SELECT regexp_replace(userId, '^\s+|\s+$', '', 'g') AS id, ts, level FROM listen_events
  UNION ALL SELECT regexp_replace(userId, '^\s+|\s+$', '', 'g'), ts, level FROM ({INGEST_EVENT_LINES_SQL})
),
h AS (
  SELECT CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS uid, ts, max(level) AS level
  FROM e WHERE level IS NOT NULL AND ts >= 1000000000000 GROUP BY 1, 2
)
SELECT prediction_id, run_id, model, userId, h.level, h.ts AS tier_ts
FROM churn_predictions ASOF LEFT JOIN h ON userId = uid AND epoch_us(scored_at) >= h.ts * 1000"""
