"""Replaying past weeks: what churn forecasters would have said each Monday, and what users did."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import is_millis
from churnkit.operators.caching import cached, right_sized
from churnkit.operators.engagement import MEASURES, user_features
from churnkit.operators.evaluation import ranking_quality
from churnkit.operators.features import assemble, normalize
from churnkit.operators.models import KINDS, compare_models
from churnkit.plans.common import working_log
from churnkit.sources.storage import checkpoint_root

DAY_MS = 86_400_000
# Mondays 2026-10-19 to 2026-11-16, 00:00 UTC.
CUTOFFS_MS = [1_792_368_000_000 + week * 7 * DAY_MS for week in range(5)]
HISTORY_MS, HORIZON_MS = 14 * DAY_MS, 7 * DAY_MS

_REPORT_SCHEMA = "cutoff timestamp, model string, train_rows bigint, train_churned bigint, test_users bigint, test_churned bigint, f1 double"


def users_at(events: DataFrame, cutoff_ms: int, history_ms: int = HISTORY_MS, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """``(userId, label, measures)`` of users seen in the history before a cut-off who had not left.

    Measures come from the history alone; the label tells whether the user churns within the
    horizon from the cut-off on.
    """
    ts = F.col("ts")
    known = events.where(F.col("userId").isNotNull() & is_millis("ts") & (ts < cutoff_ms + horizon_ms))
    recent = (ts >= cutoff_ms - history_ms) & (ts < cutoff_ms)
    users = known.groupBy("userId").agg(
        F.bool_or(recent).alias("seen"),
        F.bool_or((ts < cutoff_ms) & F.col("page").eqNullSafe("Cancellation Confirmation")).alias("gone"),
        F.max(F.when((ts >= cutoff_ms) & (F.col("churn") == 1), 1.0).otherwise(0.0)).alias("label"),
    )
    measures = user_features(known.where(recent), require_all=False, songs_only=True)
    return users.where("seen and not gone").select("userId", "label").join(measures, "userId").select("userId", "label", *MEASURES)


def backtest(events: DataFrame, cutoffs_ms: Sequence[int]) -> DataFrame:
    """For each cut-off but the first, how well models of all earlier cut-offs forecast it.

    ``f1`` is the weighted F1 and ``auc`` the area under the ROC curve.  If the earlier cut-offs
    hold one label, every kind predicts it.  Without users to learn from or to forecast, both are null.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    tables = [users_at(events, c).withColumn("at", F.lit(c)) for c in cutoffs_ms]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.union(table)
    rows = normalize(assemble(rows, MEASURES)).select("at", "label", "features").checkpoint()
    sizes = {r["at"]: (r["n"], r["churned"]) for r in rows.groupBy("at").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("churned")).collect()}

    report, scores = [], None
    for i, cutoff in enumerate(cutoffs_ms[1:], 1):
        learned = [sum(x) for x in zip((0, 0), *[sizes.get(c, (0, 0)) for c in cutoffs_ms[:i]], strict=True)]
        asked = sizes.get(cutoff, (0, 0))
        found = [(kind, None, {"f1": None}) for kind in KINDS]
        if learned[0] and asked[0]:
            test = rows.where(F.col("at") == cutoff).select("label", "features")
            with cached(right_sized(rows.where(F.col("at") < cutoff).select("label", "features"), learned[0])) as train:
                if 0 < learned[1] < learned[0]:
                    found = compare_models(train, test)
                else:  # boosted trees always have two classes, so they can learn either one alone
                    _, model, metrics = compare_models(train, test, ["gbt"])[0]
                    found = [(kind, model, metrics) for kind in KINDS]
        when = dt.datetime.fromtimestamp(cutoff / 1000, dt.timezone.utc)
        for kind, model, metrics in found:
            report.append((when, kind, *learned, *asked, metrics["f1"]))
            if model:
                scored = model.transform(test).select(F.lit(when).alias("cutoff"), F.lit(kind).alias("model"), "label", vector_to_array("probability")[1].alias("score"))
                scores = scored if scores is None else scores.union(scored)
    out = spark.createDataFrame(report, _REPORT_SCHEMA)
    if scores is None:
        return out.withColumn("auc", F.lit(None).cast("double"))
    return out.join(ranking_quality(scores, ["cutoff", "model"]).select("cutoff", "model", "auc"), ["cutoff", "model"], "left")


def churn_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four kinds of churn forecaster, refitted on what was known each Monday, against what users then did."""
    return backtest(working_log(spark, tables_dir), CUTOFFS_MS)
