"""Forecasting churn per user: choosing a model, and scoring current users with it.

Models learn from measures before a cut-off time and the churn after it.  They are fitted on
one part of the users and chosen on a second; a third part, which decides nothing, tells how
good the chosen one is.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.hashing import hash_bucket
from churnkit.functions.times import is_millis
from churnkit.operators.caching import cached, right_sized
from churnkit.operators.cleaning import working_events
from churnkit.operators.engagement import MEASURES, user_features
from churnkit.operators.evaluation import classification_metrics
from churnkit.operators.features import assemble, normalize
from churnkit.operators.models import KINDS, compare_models
from churnkit.plans.common import working_log
from churnkit.plans.ingest import landed, read_valid
from churnkit.plans.users import user_churn_features_cutoff
from churnkit.sources import snapshots
from churnkit.sources.storage import checkpoint_root, work_path
from churnkit.sources.tables import log_fingerprint

TRAIN, TEST, VALIDATION = "train", "test", "validation"
# Percent of users in the train part, and in it and the test part together.
TRAIN_PERCENT, CHOICE_PERCENT = 60, 80

# 2026-12-01 00:00 UTC, the end of the landed data.
RISK_NOW_MS = 1_796_083_200_000
# As long as the history that the forecasters learned from.
HISTORY_MS = 31 * 86_400_000

_SELECTION_SCHEMA = (
    "model string, train_users bigint, test_users bigint, validation_users bigint, test_f1 double, "
    "test_accuracy double, winner boolean, validation_f1 double, validation_accuracy double"
)
_RISK_SCHEMA = "userId int, last_ts bigint, p_churn double, prediction double"


def user_part(user: Column) -> Column:
    """The part of a user, from a hash of the id: train, test or validation."""
    place = F.pmod(hash_bucket(user.cast("string")), F.lit(100))
    return F.when(place < TRAIN_PERCENT, TRAIN).when(place < CHOICE_PERCENT, TEST).otherwise(VALIDATION)


def _root(spark: SparkSession, tables_dir: str) -> str:
    return work_path(spark, tables_dir, "forecaster", log_fingerprint(spark, tables_dir))


def choose_forecaster(users: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Fit every kind on the train users, choose on the test users, report on the others.

    ``users`` holds ``(userId, label)`` and the nine measures.  Returns the report, a row for
    each kind, and the model with the best weighted F1 on test users; ties go to the first name.
    If all train users have one label, every kind predicts it.  Metrics of an empty part are null.
    """
    spark = users.sparkSession
    checkpoint_root(spark)
    rows = normalize(assemble(users.withColumn("part", user_part(F.col("userId"))), MEASURES))
    rows = rows.select("part", "label", "features").checkpoint()
    sizes = {r["part"]: (r["users"], r["labels"]) for r in rows.groupBy("part").agg(F.count("*").alias("users"), F.count_distinct("label").alias("labels")).collect()}
    counts = [sizes.get(p, (0, 0))[0] for p in (TRAIN, TEST, VALIDATION)]
    if not counts[0]:
        raise ValueError("no users to learn from")

    def part(name: str) -> DataFrame:
        return rows.where(F.col("part") == name).select("label", "features")

    with cached(right_sized(part(TRAIN), counts[0])) as train, cached(part(TEST)) as test:
        if sizes[TRAIN][1] > 1:
            found = compare_models(train, test)
        else:  # boosted trees always have two classes, so they can learn either one alone
            _, model, metrics = compare_models(train, test, ["gbt"])[0]
            found = [(kind, model, metrics) for kind in KINDS]
    best, model, _ = min(found, key=lambda r: (-r[2]["f1"] if counts[1] else 0.0, r[0]))
    final = classification_metrics(model.transform(part(VALIDATION))).first() if counts[2] else {"f1": None, "accuracy": None}
    report = []
    for kind, _, metrics in found:
        on_test = (metrics["f1"], metrics["accuracy"]) if counts[1] else (None, None)
        report.append((kind, *counts, *on_test, kind == best, *((final["f1"], final["accuracy"]) if kind == best else (None, None))))
    return spark.createDataFrame(report, _SELECTION_SCHEMA), PipelineModel([model])


def churn_forecast_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four kinds of churn forecaster compared on test users, and the best one on held-back users.

    The winning model is stored for scoring current users.
    """
    report, model = choose_forecaster(user_churn_features_cutoff(spark, tables_dir))
    root = _root(spark, tables_dir)
    snapshots.commit(spark, root, snapshots.latest(spark, root) + 1, {"model": model})
    return report


def forecaster(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The stored winner; one is chosen first when none is stored for this log."""
    root = _root(spark, tables_dir)
    if not snapshots.latest(spark, root):
        churn_forecast_selection(spark, tables_dir)
    return PipelineModel.load(snapshots.part_path(root, snapshots.latest(spark, root), "model"))


def risks_at(events: DataFrame, model: PipelineModel, now_ms: int, history_ms: int = HISTORY_MS) -> DataFrame:
    """Churn risk at a time of every user seen in the history before it who has not left.

    ``events`` are working events.  Only what lies before ``now_ms`` counts: the measures come
    from the history, whether a user has left from all earlier events.
    """
    past = events.where(F.col("userId").isNotNull() & is_millis("ts") & (F.col("ts") < now_ms))
    since = now_ms - history_ms
    users = past.groupBy("userId").agg(F.max("ts").alias("last_ts"), F.bool_or(F.col("page").eqNullSafe("Cancellation Confirmation")).alias("gone"))
    users = users.where((F.col("last_ts") >= since) & ~F.col("gone")).select("userId", "last_ts")
    measures = user_features(past.where(F.col("ts") >= since), require_all=False, songs_only=True)
    scored = model.transform(normalize(assemble(users.join(measures, "userId"), MEASURES)))
    risk = vector_to_array("probability")[1]
    return scored.select("userId", "last_ts", risk.alias("p_churn"), (risk > 0.5).cast("double").alias("prediction"))


def churn_risk_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users by how likely they are to churn, from the log and all landed events.

    The list is stored as a table that each run replaces as a whole.
    """
    model = forecaster(spark, tables_dir)
    batch = working_events(read_valid(spark, landed(spark, tables_dir)))
    risks = risks_at(working_log(spark, tables_dir).unionByName(batch), model, RISK_NOW_MS)
    root = work_path(spark, tables_dir, "risk_list")
    version = snapshots.latest(spark, root) + 1
    snapshots.commit(spark, root, version, {"users": risks})
    return snapshots.read_part(spark, root, version, "users", _RISK_SCHEMA).orderBy(F.desc("p_churn"), "userId")
