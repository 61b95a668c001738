"""Bounded-error sketches for large logs: distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions import epoch_day, is_millis


def approx_daily_users(df: DataFrame, user_col: str = "userId", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day with HyperLogLog++ (relative sd ``rsd``).

    Each task keeps a fixed-size sketch per day, so memory does not grow with the
    number of users, unlike an exact distinct count.
    """
    rows = df.where(is_millis("ts")).withColumn("day", epoch_day("ts"))
    return rows.groupBy("day").agg(F.approx_count_distinct(user_col, rsd).alias("users_estimate"))


def approx_quantiles(values: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``col`` by Greenwald-Khanna summaries, rank error about 1/accuracy.

    One row per q with the estimate as a double.
    """
    est = values.agg(F.percentile_approx(F.col(col), list(qs), accuracy).alias("_est"))
    return est.select(
        F.posexplode("_est").alias("_i", "songs")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("songs").cast("double").alias("songs"),
    )


def daily_user_sketches(df: DataFrame, user_col: str = "userId", log2_size: int = 14) -> DataFrame:
    """``(day, users)``: one HyperLogLog sketch of distinct users per UTC day with events.

    Sketches can be merged, so they answer for any days without the events.  A sketch takes at
    most ``2 ** log2_size`` bytes, and its relative standard error is 1.04 / sqrt(2 ** log2_size).
    """
    rows = df.where(is_millis("ts")).groupBy(epoch_day("ts").alias("day"))
    return rows.agg(F.hll_sketch_agg(user_col, log2_size).alias("users"))


def users_over_ranges(sketches: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``(last_day, days, users_estimate)`` for each length in days and each day with a sketch.

    A user counts once however many of the range's days hold them.  Days without a sketch add nobody.
    """
    days = F.explode(F.array(*[F.lit(n) for n in lengths]))
    parts = sketches.select("day", "users", days.alias("days"))
    # A day belongs to the ranges that end on it or up to days - 1 later.
    last_day = F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1)))
    parts = parts.select("days", "users", last_day.alias("last_day"))
    ends = sketches.select(F.col("day").alias("last_day"))
    merged = parts.join(ends, "last_day", "left_semi").groupBy("last_day", "days")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"))
