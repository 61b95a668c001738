"""Classification metrics and confusion counts as single aggregates.

Each metric table comes from one pass of conditional counts per group, instead of
one evaluator job per metric.  Definitions for a two-class label in {0.0, 1.0}:
for class c, support s_c, predicted p_c and true t_c; w_c = s_c / N,
P_c = t_c / p_c, R_c = t_c / s_c and F_c = 2 P_c R_c / (P_c + R_c), each 0 when its
denominator is 0.  Weighted F1, precision and recall sum w_c times the class value;
they equal the ``f1``, ``weightedPrecision`` and ``weightedRecall`` of Spark's
``MulticlassClassificationEvaluator``, and weighted recall always equals accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLASSES = (0.0, 1.0)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_metrics(
    pred: DataFrame,
    keys: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    copies: str | None = None,
) -> DataFrame:
    """Per group of ``keys``: rows, f1, weighted_precision, weighted_recall, accuracy.

    Rows with a null label are ignored.  ``copies`` names a column that says how many equal
    rows a row stands for.
    """
    lab, prd = F.col(label), F.col(prediction)

    def count(cond: Column) -> Column:
        return F.count_if(cond) if copies is None else F.coalesce(F.sum(F.when(cond, F.col(copies))), F.lit(0))

    aggs = [count(F.lit(True)).alias("rows")]
    for i, c in enumerate(CLASSES):
        aggs += [
            count(lab == c).alias(f"_s{i}"),
            count(prd == c).alias(f"_p{i}"),
            count((lab == c) & (prd == c)).alias(f"_t{i}"),
        ]
    counts = pred.where(lab.isNotNull()).groupBy(*keys).agg(*aggs)
    n = F.col("rows")
    f1 = wp = wr = F.lit(0.0)
    for i, _ in enumerate(CLASSES):
        s, p, t = F.col(f"_s{i}"), F.col(f"_p{i}"), F.col(f"_t{i}")
        w = _ratio(s, n)
        prec, rec = _ratio(t, p), _ratio(t, s)
        f = _ratio(F.lit(2.0) * prec * rec, prec + rec)
        f1, wp, wr = f1 + w * f, wp + w * prec, wr + w * rec
    acc = _ratio(F.col("_t0") + F.col("_t1"), n)
    return counts.select(
        *keys,
        "rows",
        f1.alias("f1"),
        wp.alias("weighted_precision"),
        wr.alias("weighted_recall"),
        acc.alias("accuracy"),
    )


def confusion(
    pred: DataFrame,
    keys: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Per group: tn, tp, fn, fp with class 1 positive, and churn precision and recall.

    When nothing is predicted positive both are 0; recall is also 0 when there are
    no actual positives.  Rows with a null label are ignored.
    """
    lab, prd = F.col(label), F.col(prediction)
    counts = pred.where(lab.isNotNull()).groupBy(*keys).agg(
        F.count_if((lab == 0.0) & (prd == 0.0)).alias("tn"),
        F.count_if((lab == 1.0) & (prd == 1.0)).alias("tp"),
        F.count_if((lab == 1.0) & (prd == 0.0)).alias("fn"),
        F.count_if((lab == 0.0) & (prd == 1.0)).alias("fp"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    none_predicted = (tp + fp) == 0
    precision = F.when(none_predicted, F.lit(0.0)).otherwise(tp / (tp + fp))
    recall = F.when(none_predicted, F.lit(0.0)).otherwise(_ratio(tp, tp + fn))
    return counts.select(*keys, "tn", "tp", "fn", "fp", precision.alias("precision"), recall.alias("recall"))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group and a large group is
    never sorted whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_risk(pred: DataFrame, k: int = 25, raw_col: str = "rawPrediction", id_col: str | None = None) -> DataFrame:
    """The ``k`` scored rows with the lowest class-0 raw score, i.e. the most churn-like.

    Sorting on the scalar first raw score (ties by ``id_col`` when given) lets
    Spark keep a bounded top-k per task instead of sorting all predictions.
    """
    from pyspark.ml.functions import vector_to_array

    scored = pred.withColumn("raw0", vector_to_array(raw_col)[0])
    order = [F.col("raw0").asc()] + ([F.col(id_col).asc()] if id_col else [])
    return scored.orderBy(*order).limit(k)


def ranking_quality(scores: DataFrame, keys: Sequence[str], steps: int = 1024) -> DataFrame:
    """Per group: rows, churned rows, area under the ROC curve, and the best churn F1 with its threshold.

    ``scores`` has ``score`` (0 to 1) and a 0/1 ``label``.  Rows are counted per distinct score, and
    running counts are taken within one of ``steps`` bands of scores and then across bands, so a
    large group is never sorted in one task.
    """
    churned = F.count_if(F.col("label") == 1)
    counts = scores.groupBy(*keys, "score").agg(F.count("*").alias("n"), churned.alias("pos"))
    counts = counts.withColumn("band", F.floor(F.col("score") * steps))
    bands = counts.groupBy(*keys, "band").agg(F.sum("n").alias("band_n"), F.sum("pos").alias("band_pos"))
    group = Window.partitionBy(*keys)
    higher = group.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        *keys,
        "band",
        F.coalesce(F.sum("band_n").over(higher), F.lit(0)).alias("above_n"),
        F.coalesce(F.sum("band_pos").over(higher), F.lit(0)).alias("above_pos"),
        F.sum("band_pos").over(group).alias("all_pos"),
    )
    within = Window.partitionBy(*keys, "band").orderBy(F.desc("score"))
    rows = counts.withColumns({"top_n": F.sum("n").over(within), "top_pos": F.sum("pos").over(within)}).join(bands, [*keys, "band"])
    taken, hits = F.col("top_n") + F.col("above_n"), F.col("top_pos") + F.col("above_pos")
    f1 = 2 * hits / (taken + F.col("all_pos"))
    # Each other row is outranked by the churned rows above it and ties with those of its score.
    others = F.col("n") - F.col("pos")
    out = rows.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.sum("pos").alias("churned"),
        F.sum(others * (hits - F.col("pos") / 2)).alias("won"),
        F.max(f1).alias("best_f1"),
        F.max_by("score", f1).alias("best_threshold"),
    )
    pairs = F.col("churned").cast("double") * (F.col("rows") - F.col("churned"))
    any_churned = F.col("churned") > 0
    return out.select(
        *keys,
        "rows",
        "churned",
        F.when(pairs > 0, F.col("won") / pairs).alias("auc"),
        F.when(any_churned, F.col("best_f1")).alias("best_f1"),
        F.when(any_churned, F.col("best_threshold")).alias("best_threshold"),
    )
