"""Per-user and per-session summaries of the working log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import epoch_day, is_millis
from churnkit.operators.caching import dealt


def _known_users(df: DataFrame, user_col: str) -> DataFrame:
    return df.where(F.col(user_col).isNotNull())


def churn_labels(df: DataFrame, user_col: str = "userId", label: str = "churn") -> DataFrame:
    """One row per user: churned (0/1), churn_events and first_churn_ts (null if none)."""
    is_churn = F.col(label) == 1
    return _known_users(df, user_col).groupBy(user_col).agg(
        F.max(F.col(label)).cast("int").alias("churned"),
        F.count_if(is_churn).alias("churn_events"),
        F.min(F.when(is_churn, F.col("ts"))).alias("first_churn_ts"),
    )


def session_summary(df: DataFrame, user_col: str = "userId", session_col: str = "sessionId") -> DataFrame:
    """One row per (user, session) of millisecond-valued events.

    events, songs (NextSong rows), first_ts, last_ts and duration_ms.  A null session
    id is one session per user.
    """
    rows = _known_users(df, user_col).where(is_millis("ts"))
    return (
        rows.groupBy(user_col, session_col)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("page") == "NextSong").alias("songs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("duration_ms", F.col("last_ts") - F.col("first_ts"))
    )


def activity_span(df: DataFrame, user_col: str = "userId", session_col: str = "sessionId") -> DataFrame:
    """One row per user: first_ts, last_ts, active_days and sessions (null counts as one).

    Distinct days and sessions are counted exactly.  Spark rewrites the two distinct
    counts into one expanded aggregate that deduplicates (user, day) and (user,
    session) pairs map-side, so a heavy user costs one row per pair and task.
    """
    rows = _known_users(df, user_col).where(is_millis("ts"))
    return rows.groupBy(user_col).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(epoch_day("ts")).alias("active_days"),
        # A null session id is a session of its own, so count it through a non-null marker.
        F.count_distinct(F.coalesce(F.col(session_col).cast("string"), F.lit("null"))).alias("sessions"),
    )


def level_transitions(df: DataFrame, user_col: str = "userId") -> DataFrame:
    """Submitted upgrades and downgrades and events per tier, per user."""
    page, level = F.col("page"), F.col("level")
    return _known_users(df, user_col).groupBy(user_col).agg(
        F.count_if(page == "Submit Upgrade").alias("upgrades"),
        F.count_if(page == "Submit Downgrade").alias("downgrades"),
        F.count_if(level == "paid").alias("paid_events"),
        F.count_if(level == "free").alias("free_events"),
    )


def churn_by(df: DataFrame, keys: list[str], user_col: str = "userId", label: str = "churn") -> DataFrame:
    """Per group: distinct users, distinct churned users and their ratio.

    Users are first reduced to one row per (group, user) with their max churn flag,
    so the distinct counts never hold a group's users in one task.
    """
    per_user = (
        _known_users(df, user_col)
        .groupBy(*keys, user_col)
        .agg(F.max(F.col(label)).alias("_churned"))
    )
    return per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_churned") == 1).alias("churned_users"),
    ).withColumn("churn_rate", F.col("churned_users") / F.col("users"))


def daily_activity(df: DataFrame, user_col: str = "userId") -> DataFrame:
    """Per UTC day of millisecond-valued events: events, distinct users, song plays."""
    rows = df.where(is_millis("ts")).withColumn("day", epoch_day("ts"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.col(user_col)).alias("users"),
        F.count_if(F.col("page") == "NextSong").alias("songs"),
    )


def tenure_churn(log: DataFrame, days_per_bucket: int = 30, user_col: str = "userId") -> DataFrame:
    """Churn by account age: users per tenure bucket and how many of them churned.

    A user's tenure runs from registration to their first churn event, or to their
    last event when they did not churn, and is bucketed by ``days_per_bucket``.
    Rows without a parsed user or a millisecond ts are ignored; users without a
    registration time fall in the null bucket.  Users are reduced to one row each
    first, so no bucket ever holds one user's events.
    """
    from churnkit.functions import parse_user_id
    from churnkit.operators.cleaning import churn_flag

    rows = log.withColumn(user_col, parse_user_id(user_col)).where(F.col(user_col).isNotNull() & is_millis("ts"))
    churn = churn_flag("page") == 1
    per_user = rows.groupBy(user_col).agg(
        F.min("registration").alias("_reg"),
        F.max(churn_flag("page")).alias("_churned"),
        F.min(F.when(churn, F.col("ts"))).alias("_churn_ts"),
        F.max("ts").alias("_last_ts"),
    )
    end = F.coalesce(F.col("_churn_ts"), F.col("_last_ts"))
    bucket = F.floor((end - F.col("_reg")) / F.lit(86_400_000 * days_per_bucket)).cast("int")
    return per_user.groupBy(bucket.alias("tenure_bucket")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_churned") == 1).alias("churned_users"),
    ).withColumn("churn_rate", F.col("churned_users") / F.col("users"))


def advert_exposure_churn(df: DataFrame, step: int = 5, user_col: str = "userId", label: str = "churn") -> DataFrame:
    """Churn by advert exposure: users per band of adverts per 100 songs played.

    Bands are ``step`` wide (0 covers 0 to under ``step`` adverts per 100 songs);
    users without songs fall in the null band.  One aggregate per user, then one
    per band.
    """
    page = F.col("page")
    per_user = _known_users(df, user_col).groupBy(user_col).agg(
        F.count_if(page == "NextSong").alias("_songs"),
        F.count_if(page == "Roll Advert").alias("_ads"),
        F.max(F.col(label)).alias("_churned"),
    )
    band = F.when(
        F.col("_songs") > 0,
        (F.floor(F.col("_ads") * F.lit(100) / F.col("_songs") / F.lit(step)) * F.lit(step)).cast("int"),
    )
    return per_user.groupBy(band.alias("ads_per_100_songs")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_churned") == 1).alias("churned_users"),
    ).withColumn("churn_rate", F.col("churned_users") / F.col("users"))


# Funnels of the service: the page that shows an intent and the page that completes it.
FUNNELS = {
    "cancel": ("Cancel", "Cancellation Confirmation"),
    "downgrade": ("Downgrade", "Submit Downgrade"),
    "upgrade": ("Upgrade", "Submit Upgrade"),
}


def funnel_counts(df: DataFrame, funnels=FUNNELS, user_col: str = "userId") -> DataFrame:
    """Per funnel: users who reached the intent page, those of them who completed, and the rate.

    Users are reduced to one row of page flags first (one shuffle with map-side
    combine), then a single global aggregate sums the flags.
    """
    page = F.col("page")
    flags = []
    for name, (intent, done) in funnels.items():
        flags += [
            F.max(F.when(page == intent, 1).otherwise(0)).alias(f"{name}_intent"),
            # Completions count only for users who were on the intent page.
            (F.max(F.when(page == done, 1).otherwise(0)) * F.max(F.when(page == intent, 1).otherwise(0))).alias(f"{name}_done"),
        ]
    per_user = _known_users(df, user_col).groupBy(user_col).agg(*flags)
    totals = per_user.agg(
        *[F.sum(f"{n}_{k}").cast("bigint").alias(f"{n}_{k}") for n in funnels for k in ("intent", "done")]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("funnel"),
                F.col(f"{n}_intent").alias("intent_users"),
                F.col(f"{n}_done").alias("completed_users"),
            )
            for n in funnels
        ]
    )
    out = totals.select(F.inline(rows))
    rate = F.when(F.col("intent_users") > 0, F.col("completed_users") / F.col("intent_users"))
    return out.withColumn("completion_rate", rate)


def cutoff_labels(df: DataFrame, cutoff_ms: int, user_col: str = "userId") -> DataFrame:
    """Users to forecast at a cut-off time, and whether they churn from then on.

    A user takes part with an event before the cut-off and no confirmed cancellation
    before it.  Only millisecond-valued events count.
    """
    late = F.col("ts") >= cutoff_ms
    gone = ~late & (F.col("page") == "Cancellation Confirmation")
    users = _known_users(df, user_col).where(is_millis("ts")).groupBy(user_col).agg(
        F.min("ts").alias("_first"),
        F.coalesce(F.max(gone), F.lit(False)).alias("_gone"),
        F.max(F.when(late & (F.col("churn") == 1), 1.0).otherwise(0.0)).alias("label"),
    )
    return users.where((F.col("_first") < cutoff_ms) & ~F.col("_gone")).select(user_col, "label")


def gap_sessions(df: DataFrame, gap_ms: int = 1_800_000, user_col: str = "userId", session_col: str = "sessionId") -> DataFrame:
    """Sessions that end where a user is idle for more than ``gap_ms``, compared with the log's own ids.

    Events are ordered within a user's day only; a table with one row per user and day
    carries the last event and the number of sessions over to the next day, so an
    account with a large share of all events is still sorted in many tasks.
    """
    keys = [user_col, "_day"]
    rows = _known_users(df, user_col).where(is_millis("ts")).select(user_col, session_col, "ts", epoch_day("ts").alias("_day"))
    rows = dealt(rows, df.count(), *keys)
    in_order, by_day = Window.partitionBy(*keys).orderBy("ts"), Window.partitionBy(user_col).orderBy("_day")
    last = rows.groupBy(*keys).agg(F.max("ts").alias("_last")).withColumn("_before", F.lag("_last").over(by_day))
    idle = F.col("ts") - F.coalesce(F.lag("ts").over(in_order), "_before")
    rows = rows.join(last.drop("_last"), keys).withColumn("_new", F.coalesce(idle > gap_ms, F.lit(True)).cast("int"))
    rows = rows.withColumn("_no", F.sum("_new").over(in_order))
    begun = rows.groupBy(*keys).agg(F.sum("_new").alias("_begun"))
    earlier = F.coalesce(F.sum("_begun").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.join(begun.select(*keys, earlier.alias("_earlier")), keys)
    parts = rows.groupBy(user_col, (F.col("_no") + F.col("_earlier")).alias("session_no"), F.col(session_col).alias("_id")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("events")
    )
    ids = parts.groupBy(F.col(user_col).alias("_user"), F.col("_id").alias("_own")).agg(F.sum("events").alias("_all"))
    shared = ids.groupBy(F.col("_own").alias("_shared")).agg(F.count("*").alias("_users"))
    parts = parts.join(ids, (parts[user_col] == ids["_user"]) & parts["_id"].eqNullSafe(ids["_own"]))
    parts = parts.join(shared, F.col("_id") == F.col("_shared"), "left")
    return parts.groupBy(user_col, "session_no").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("events").alias("events"),
        F.count("*").alias("log_ids"),
        F.count_if(F.col("_users") > 1).alias("shared_ids"),
        ((F.count("*") == 1) & (F.sum("events") == F.sum("_all"))).alias("matches_log"),
    )
