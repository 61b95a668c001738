"""What was true of a user at a given time, from the user's history of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def latest_before(points: DataFrame, history: DataFrame, value: str, slot_ms: int = HOUR_MS) -> DataFrame:
    """``(userId, at, found_ts, value)``: for each point the user's latest event at or before it.

    ``points`` has ``userId`` and ``at``, ``history`` has ``userId``, ``ts`` and ``value``, times in
    milliseconds.  Of events with one ``ts`` the greatest value counts.  Each distinct point gives
    one row, with nulls when nothing came before; points without a user or a time give none.

    Events are ordered within a user's slot of ``slot_ms`` only, and only in slots that hold a
    point; one row per slot carries the latest event on.  So an account with a large share of all
    events is spread over many tasks.
    """
    points = points.select("userId", "at").where("userId is not null and at is not null").distinct()
    events = history.select("userId", F.col("ts").alias("at"), F.struct("ts", value).alias("event"))

    def slotted(rows: DataFrame) -> DataFrame:
        return rows.withColumn("slot", F.floor(F.col("at") / slot_ms))

    points, events = slotted(points), slotted(events)
    asked = points.select("userId", "slot").distinct()
    last = events.groupBy("userId", "slot").agg(F.max("event").alias("last"))
    last = last.unionByName(asked, allowMissingColumns=True).groupBy("userId", "slot").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("userId").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("userId", "slot", F.max("last").over(earlier).alias("earlier"))

    near = events.join(asked, ["userId", "slot"], "left_semi").withColumn("point", F.lit(False))
    near = near.unionByName(points.withColumn("point", F.lit(True)), allowMissingColumns=True)
    # A range takes in all events of the point's own millisecond.
    until = Window.partitionBy("userId", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("within", F.max("event").over(until)).where("point").drop("event")
    found = near.join(last, ["userId", "slot"]).withColumn("found", F.coalesce("within", "earlier"))
    return found.select("userId", "at", F.col("found.ts").alias("found_ts"), F.col(f"found.{value}").alias(value))


def users_of_sessions(df: DataFrame) -> DataFrame:
    """``(sessionId, session_user)`` for session numbers whose rows name exactly one user.

    ``df`` has ``sessionId`` and ``user_id``, null where a row names nobody.
    """
    known = df.where("sessionId is not null and user_id is not null")
    users = known.groupBy("sessionId").agg(F.min("user_id").alias("session_user"), F.max("user_id").alias("other"))
    return users.where("session_user = other").drop("other")
