"""How far a landing batch differs from the log that models and dictionaries were fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.cleaning import working_events
from churnkit.operators.features import with_agent_parts
from churnkit.plans.common import WORKING_LOG_CTE, browser_sql, os_sql, working_log
from churnkit.plans.ingest import INGEST_EVENT_LINES_SQL, landed, read_valid
from churnkit.sources.storage import checkpoint_root

DRIFT_FEATURES = ("gender", "level", "os", "browser", "page")


def drift(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Per feature, how the shares of its values differ between two sets of working events.

    ``drift`` is half the sum of the absolute differences, 0 for equal shares and 1 when no
    value is common, null when a side is empty.  ``new_values`` counts values of the batch that
    the log lacks, ``new_rows`` their rows; null is a value.  There is one row for each feature.
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    columns = ["gender", "level", "userAgent", "page"]
    sides = log.select(*columns, F.lit(1).alias("old")).unionByName(batch.select(*columns, F.lit(0).alias("old")))
    # Agent patterns run once per distinct combination rather than per event.
    combos = sides.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new"))
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in DRIFT_FEATURES]))
    counts = with_agent_parts(combos).select(values.alias("v"), "old", "new").groupBy("v.feature", "v.value")
    counts = counts.agg(F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint()
    total = counts.where(F.col("feature") == "page").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).first()
    n_old, n_new = total["old"] or 0, total["new"] or 0
    apart = F.sum(F.abs(F.col("old") / n_old - F.col("new") / n_new)) / 2 if n_old and n_new else F.lit(None).cast("double")
    unseen = (F.col("old") == 0) & (F.col("new") > 0)
    found = counts.groupBy("feature").agg(apart.alias("drift"), F.count_if(unseen).alias("new_values"), F.sum(F.when(unseen, F.col("new")).otherwise(0)).alias("new_rows"))
    features = spark.createDataFrame([(f, n_old, n_new) for f in DRIFT_FEATURES], "feature string, log_rows bigint, batch_rows bigint")
    return features.join(found, "feature", "left").fillna(0, ["new_values", "new_rows"])


def batch_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of gender, tier, os, browser and page between the log and all landed events."""
    return drift(working_log(spark, tables_dir), working_events(read_valid(spark, landed(spark, tables_dir))))


def _sides_sql() -> str:
    os_raw, br_raw = os_sql("userAgent"), browser_sql("userAgent")
    parts = f"""coalesce({os_raw}, 'Undefined') AS os, CASE WHEN {br_raw} IS NULL OR {br_raw} = '' THEN 'Undefined' ELSE {br_raw} END AS browser"""
    return f"""
b AS ({INGEST_EVENT_LINES_SQL}),
e AS (SELECT 1 AS old, gender, level, page, {parts} FROM w
      UNION ALL SELECT 0, coalesce(gender, 'U'), level, page, {parts} FROM b),
n AS (SELECT count(*) FILTER (WHERE old = 1) AS log_rows, count(*) FILTER (WHERE old = 0) AS batch_rows FROM e)"""


BATCH_DRIFT_CHECK_SQL = "WITH " + WORKING_LOG_CTE + "," + _sides_sql() + """,
v AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f} AS value, count(*) FILTER (WHERE old = 1) AS o, count(*) FILTER (WHERE old = 0) AS c FROM e GROUP BY {f}"
    for f in DRIFT_FEATURES
) + """)
SELECT feature, log_rows, batch_rows,
       CASE WHEN log_rows > 0 AND batch_rows > 0 THEN sum(abs(o / log_rows - c / batch_rows)) / 2 END AS drift,
       count(*) FILTER (WHERE o = 0) AS new_values, CAST(coalesce(sum(c) FILTER (WHERE o = 0), 0) AS BIGINT) AS new_rows
FROM v CROSS JOIN n GROUP BY feature, log_rows, batch_rows"""
