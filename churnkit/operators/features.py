"""Category dictionaries, event attributes and the packed, row-normalised feature vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Normalizer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import browser_of, day_of_week, filled_browser, filled_os, hour_of_day, os_of
from churnkit.operators.engagement import MEASURES

# Categorical columns coded by frequency rank, and the names of their codes.
CATEGORICAL = ("gender", "level", "os", "browser")
CODES = tuple(f"{c}_int" for c in CATEGORICAL)
# Feature order of the packed vector: six event attributes, then the nine user measures.
FEATURES = CODES + ("day_of_week", "hour") + MEASURES


def encode_label(df: DataFrame, col: str = "churn", out: str = "label") -> DataFrame:
    """The churn flag as a double label.

    This equals the frequency-ordered code of the flag whenever class 0 is not the
    rarer class, which oversampling guarantees.
    """
    return df.withColumn(out, F.col(col).cast("double"))


def training_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Keep only the given columns, in order: the label, the features and their vectors."""
    return df.select(*keep)


def with_agent_parts(df: DataFrame, ua: str = "userAgent") -> DataFrame:
    """Add filled ``os`` and ``browser`` derived from the user agent."""
    return df.withColumns({"os": filled_os(os_of(ua)), "browser": filled_browser(browser_of(ua))})


def with_time_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add UTC ``day_of_week`` (Sunday 1) and ``hour`` of an epoch-millisecond column."""
    return df.withColumns({"day_of_week": day_of_week(ts), "hour": hour_of_day(ts)})


def frequency_dictionaries(df: DataFrame, cols: Sequence[str], weight: str | None = None) -> DataFrame:
    """Frequency-rank codes of the values of several columns, from one aggregate.

    Rows are unpivoted to (column, value) pairs and counted together, so all
    dictionaries cost a single scan and shuffle whose output has one row per
    distinct value.  Codes rank values by rows descending from 0.0, ties by value in
    code-point order: the ``frequencyDesc`` order of Spark's ``StringIndexer``.
    Columns: column, value, code, rows.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = (
        df.select(F.explode(pairs).alias("_p"), w.alias("_w"))
        .groupBy(F.col("_p.column").alias("column"), F.col("_p.value").alias("value"))
        .agg(F.sum("_w").cast("bigint").alias("rows"))
    )
    rank = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("code", (F.row_number().over(rank) - 1).cast("double")).select(
        "column", "value", "code", "rows"
    )


def indexer_from(dictionaries: DataFrame, cols: Sequence[str], outputs: Sequence[str]) -> PipelineModel:
    """One ``StringIndexerModel`` per column holding the given dictionaries, as a pipeline.

    The dictionaries have one row per distinct categorical value, so collecting them
    is bounded by the columns' cardinality, as in ``StringIndexer.fit``.  Values the
    model has not seen get the code equal to the dictionary size.
    """
    rows = dictionaries.where(F.col("column").isin(list(cols))).select("column", "value", "code").collect()
    labels = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r["column"], r["code"])):
        labels[r["column"]].append(r["value"])
    return PipelineModel(
        [
            StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=o, handleInvalid="keep")
            for c, o in zip(cols, outputs)
        ]
    )


def fit_categories(
    df: DataFrame, cols: Sequence[str], outputs: Sequence[str] | None = None, weight: str | None = None
) -> PipelineModel:
    """Fit frequency-ordered code dictionaries of ``cols`` in one aggregate.

    Codes follow ``StringIndexer``'s ``frequencyDesc`` order (ties by value); unseen
    values get the dictionary size.  ``weight`` counts each row that many times.
    """
    outs = list(outputs) if outputs is not None else [f"{c}_int" for c in cols]
    return indexer_from(frequency_dictionaries(df, cols, weight=weight), cols, outs)


def assemble(df: DataFrame, cols: Sequence[str] = FEATURES, out: str = "vector_features") -> DataFrame:
    """Pack columns into one vector, in order; a null is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def normalize(df: DataFrame, col: str = "vector_features", out: str = "features", p: float = 2.0) -> DataFrame:
    """Scale each row's vector to unit p-norm (an all-zero vector stays zero)."""
    return Normalizer(inputCol=col, outputCol=out, p=p).transform(df)


def vectors_as_arrays(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace vector columns by arrays of doubles, for export and comparison."""
    return df.withColumns({c: vector_to_array(c) for c in cols})


def without_metadata(df: DataFrame) -> DataFrame:
    """Drop ML attribute metadata from every column, before writing plain tables."""
    return df.select(*[F.col(c).alias(c, metadata={}) for c in df.columns])
