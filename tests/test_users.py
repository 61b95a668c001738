"""Hand-worked results of the per-user jobs, over made-up events."""

from __future__ import annotations

from churnkit.operators import caching
from churnkit.operators.regions import with_region
from churnkit.operators.users import cutoff_labels, funnel_counts, gap_sessions

T0 = 1_793_491_200_000
MINUTE = 60_000


def test_sessions_end_after_half_an_hour(spark):
    day = 1440 * MINUTE
    rows = [
        (1, 10, T0 - 5 * MINUTE), (1, 10, T0 + 25 * MINUTE), (1, 10, T0 + 25 * MINUTE),  # one session over midnight
        (1, 11, T0 + 55 * MINUTE + 1), (1, None, T0 + 60 * MINUTE),
        (1, 12, T0 + 3 * day),
        (2, 12, T0), (2, 12, T0 + 31 * MINUTE),
        (None, 12, T0), (2, 12, 1_793_491_200),
    ]
    got = gap_sessions(spark.createDataFrame(rows, "userId int, sessionId bigint, ts bigint"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, T0 - 5 * MINUTE, T0 + 25 * MINUTE, 3, 1, 0, True),
        (1, 2, T0 + 55 * MINUTE + 1, T0 + 60 * MINUTE, 2, 2, 0, False),
        (1, 3, T0 + 3 * day, T0 + 3 * day, 1, 1, 1, True),
        (2, 1, T0, T0, 1, 1, 1, False),
        (2, 2, T0 + 31 * MINUTE, T0 + 31 * MINUTE, 1, 1, 1, False),
    ]


def test_cutoff_decides_who_is_forecast(spark):
    rows = [
        (1, T0 - 1, "NextSong", 0), (1, T0, "Cancellation Confirmation", 1),
        (2, T0 - 2, "Cancellation Confirmation", 1), (2, T0 + 1, "Home", 0),
        (3, T0 - 1, "Submit Downgrade", 1), (3, T0 + 1, None, 0),
        (4, T0, "Submit Downgrade", 1),
        (5, T0 - 1, None, 0),
    ]
    got = cutoff_labels(spark.createDataFrame(rows, "userId int, ts bigint, page string, churn int"), T0)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1.0), (3, 0.0), (5, 0.0)]


def test_funnel_counts_only_those_who_came_in(spark):
    rows = [(1, "Upgrade"), (1, "Submit Upgrade"), (2, "Submit Upgrade"), (3, "Upgrade"), (3, "Cancel")]
    got = {r["funnel"]: tuple(r)[1:] for r in funnel_counts(spark.createDataFrame(rows, "userId int, page string")).collect()}
    assert got == {"cancel": (1, 0, 0.0), "downgrade": (0, 0, None), "upgrade": (2, 1, 0.5)}


def test_region_table_may_be_large(spark):
    regions = spark.range(10_001).selectExpr("cast(id as string) state", "'West' region")
    places = spark.createDataFrame([("Somewhere, 7-8",), ("Nowhere",)], "location string")
    assert {r["location"]: r["region"] for r in with_region(places, regions).collect()} == {"Somewhere, 7-8": "West", "Nowhere": None}


def test_tasks_of_sessions_are_sized_by_events(spark, monkeypatch):
    monkeypatch.setattr(caching.dealt, "__kwdefaults__", {"rows_per_partition": 2})
    log = spark.range(1_000).selectExpr("cast(id % 9 as int) userId", "id sessionId", f"{T0} + id ts")
    assert "500), REPARTITION_BY_NUM" in gap_sessions(log)._jdf.queryExecution().executedPlan().toString()
