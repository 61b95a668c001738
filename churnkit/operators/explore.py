"""Distributions, distinct values, profiles and previews of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ORDERS = ("count_desc", "count_asc", "key_desc", "key_asc")


def value_counts(
    df: DataFrame,
    col: str,
    order: str = "count_desc",
    limit: int | None = None,
    weight: str | None = None,
    out: str = "count",
) -> DataFrame:
    """Rows per distinct value of ``col`` (null is a group), as ``col, count``.

    ``weight`` names a per-row multiplicity column (see ``with_copies``) whose sum is
    counted instead of rows.  ``order`` is one of count_desc (ties by key ascending,
    null first), count_asc, key_desc and key_asc.  With ``limit`` the first rows in
    that order are kept, which Spark plans as a top-k rather than a full sort.
    """
    if order not in _ORDERS:
        raise ValueError(f"order must be one of {_ORDERS}")
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(col).agg(agg.cast("bigint").alias(out))
    key = F.col(col)
    by = {
        "count_desc": [F.col(out).desc(), key.asc_nulls_first()],
        "count_asc": [F.col(out).asc(), key.asc_nulls_first()],
        "key_desc": [key.desc_nulls_last()],
        "key_asc": [key.asc_nulls_first()],
    }[order]
    counts = counts.orderBy(*by)
    return counts.limit(limit) if limit is not None else counts


def ranked(df: DataFrame, order_by: Sequence, rank_col: str = "rank", limit: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in the given order, optionally keeping the first ``limit``.

    The limit is applied before numbering, so Spark keeps a bounded top-k per task
    and the single-partition window only ever sees ``limit`` rows.
    """
    top = df.orderBy(*order_by)
    if limit is not None:
        top = top.limit(limit)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w))


def distinct_values(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """Distinct values of ``col``; with ``limit``, the first ones ascending, null first."""
    values = df.select(col).distinct()
    if limit is None:
        return values
    return ranked(values, [F.col(col).asc_nulls_first()], limit=limit).select("rank", col)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, Spark SQL type name and table rows.

    The row count is one aggregate; the column list comes from the schema and is
    unpacked next to that single count, so there is never a scan per column.
    """
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return rows.select(F.inline(entries), "rows").select("position", "column", "type", "rows")


def preview(df: DataFrame, cols: Sequence[str], n: int, order_by: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows of ``cols``; in ``order_by`` order with ``rank`` from 1 when given.

    Without an order any ``n`` rows are returned, as a plain limit.
    """
    if order_by is None:
        return df.select(*cols).limit(n)
    return ranked(df, order_by, limit=n).select("rank", *cols)


def activity_by(df: DataFrame, part: str, page: str = "NextSong", weight: str | None = None) -> DataFrame:
    """Rows of ``page`` per value of a time part (``hour`` or ``day_of_week``), ascending.

    Parts without such rows are absent.
    """
    hits = df.where(F.col("page") == page)
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return hits.groupBy(part).agg(agg.cast("bigint").alias("count")).orderBy(part)
