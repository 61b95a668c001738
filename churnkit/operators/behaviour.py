"""What churned and staying users do: actions, page paths, tier periods and survival.

Functions take the working log.  A shared account may hold a large share of all events, so
nothing sorts a whole user's events in one task: rows are ordered within a user's day, and only
one row per day, or per change, is ordered across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import epoch_day, is_millis
from churnkit.operators.caching import dealt
from churnkit.operators.users import churn_labels

DAY_MS = 86_400_000


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("userId").isNotNull() & is_millis("ts"))


def action_rates(df: DataFrame) -> DataFrame:
    """Per churned or staying users and page: users, events, and events per 100 songs and active day.

    Both divisors cover the whole group of users.  One scan and no join: one page of each user
    and day carries the count of that day.
    """
    day = F.when(is_millis("ts"), epoch_day("ts"))
    counts = df.where(F.col("userId").isNotNull()).groupBy("userId", "page", day.alias("day"))
    counts = counts.agg(F.count("*").alias("n"), F.max("churn").cast("int").alias("churn"))
    one_page = F.row_number().over(Window.partitionBy("userId", "day").orderBy("page")) == 1
    counts = counts.withColumn("churned", F.max("churn").over(Window.partitionBy("userId")))
    counts = counts.where("day is not null").withColumn("days", one_page.cast("int"))
    per_user = counts.groupBy("userId", "churned", "page").agg(F.sum("n").alias("n"), F.sum("days").alias("days"))
    pages = per_user.groupBy("churned", "page").agg(F.count("*").alias("users"), F.sum("n").alias("events"), F.sum("days").alias("days"))
    group = Window.partitionBy("churned")
    songs = F.sum(F.when(F.col("page") == "NextSong", F.col("events"))).over(group)
    return pages.select(
        "churned",
        "page",
        "users",
        "events",
        (100 * F.col("events") / songs).alias("per_100_songs"),
        (F.col("events") / F.sum("days").over(group)).alias("per_user_day"),
    )


def page_transitions(df: DataFrame, labels: DataFrame, most: int | None = None) -> DataFrame:
    """How often one page follows another within a session, for churned and staying users.

    ``df`` holds each event once, with ``itemInSession``; ``labels`` is ``churn_labels`` of the log.
    ``most`` is a known upper bound of its rows, by which tasks are sized; without it they are counted.
    Steps from one day to the next come from each day's first and last event.
    """
    keys = ["userId", "sessionId"]
    order = F.struct("ts", "itemInSession", "page")
    rows = _timed(df).where("page is not null").select(*keys, order.alias("at"), epoch_day("ts").alias("day"))
    # Both uses need the same columns, so that Spark deals the rows once.
    rows = dealt(rows, df.count() if most is None else most, *keys, "day")
    following = F.lead("at.page").over(Window.partitionBy(*keys, "day").orderBy("at"))
    within = rows.select("userId", F.col("at.page").alias("page"), following.alias("next_page"))
    days = rows.groupBy(*keys, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    tomorrow = F.lead("first.page").over(Window.partitionBy(*keys).orderBy("day"))
    across = days.select("userId", F.col("last.page").alias("page"), tomorrow.alias("next_page"))
    steps = within.union(across).where("next_page is not null").groupBy("userId", "page", "next_page").agg(F.count("*").alias("n"))
    out = steps.join(labels.select("userId", "churned"), "userId").groupBy("churned", "page", "next_page").agg(F.sum("n").alias("transitions"))
    return out.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("churned", "page")))


def tier_periods(df: DataFrame) -> DataFrame:
    """Dated periods of one subscription tier per user, the last one open.

    Where a user's events of one time name several tiers, the greatest text counts.
    """
    moments = _timed(df).groupBy("userId", "ts").agg(F.max("level").alias("level"))
    day = Window.partitionBy("userId", epoch_day("ts")).orderBy("ts")
    user = Window.partitionBy("userId").orderBy("ts")
    for window in (day, user):  # first the changes within each day, then those that last across days
        before = F.struct(F.row_number().over(window).alias("n"), F.lag("level").over(window).alias("level"))
        moments = moments.withColumn("before", before)
        moments = moments.where((F.col("before.n") == 1) | ~F.col("level").eqNullSafe(F.col("before.level"))).drop("before")
    start = F.timestamp_millis("ts")
    return moments.select(
        "userId",
        F.row_number().over(user).cast("long").alias("period_no"),
        "level",
        start.alias("valid_from"),
        F.lead(start).over(user).alias("valid_to"),
    )


def survival_curve(df: DataFrame) -> DataFrame:
    """Share of users not churned by account age in days (Kaplan-Meier with delayed entry).

    ``df`` needs ``registration``.  Users count from the age of their first event to that of their
    first churn or last event; those without a registration are left out.  The running sums go
    over one row per age, of which there are a few thousand at most.
    """
    users = _timed(df).groupBy("userId").agg(
        F.min("registration").alias("born"),
        F.min("ts").alias("first"),
        F.min(F.when(F.col("churn") == 1, F.col("ts"))).alias("churn_ts"),
        F.max("ts").alias("last"),
    )

    def age(ts: F.Column) -> F.Column:
        return F.greatest(F.floor((ts - F.col("born")) / DAY_MS), F.lit(0)).cast("long")

    left = F.struct(
        age(F.coalesce("churn_ts", "last")).alias("age_days"), F.lit(0).alias("came"), F.lit(1).alias("went"), F.col("churn_ts").isNotNull().cast("int").alias("churned")
    )
    came = F.struct(age(F.col("first")).alias("age_days"), F.lit(1).alias("came"), F.lit(0).alias("went"), F.lit(0).alias("churned"))
    ages = users.where("born is not null").select(F.inline(F.array(came, left))).groupBy("age_days")
    ages = ages.agg(*[F.sum(c).alias(c) for c in ("came", "went", "churned")])
    so_far = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("came").over(so_far) - F.sum("went").over(so_far) + F.col("went")
    ages = ages.withColumn("at_risk", at_risk).where("churned > 0")
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    return ages.select("age_days", "at_risk", "churned", survival.alias("survival"))


def labels_of(df: DataFrame) -> DataFrame:
    """Each user of the working log, churned (1) or not (0)."""
    return churn_labels(df).select("userId", "churned")
