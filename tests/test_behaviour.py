"""Hand-worked results of the behaviour jobs, over made-up events."""

from __future__ import annotations

from churnkit.operators.behaviour import page_transitions, survival_curve, tier_periods

T0 = 1_793_491_200_000
DAY = 86_400_000


def test_pages_follow_each_other_over_midnight(spark):
    rows = [
        (1, 5, T0 - 2, 0, "Home"), (1, 5, T0 - 1, 1, "NextSong"), (1, 5, T0, 2, "NextSong"), (1, 5, T0 + 3 * DAY, 3, "Cancel"),
        (1, 6, T0 + 1, 0, "Home"),
        (2, None, T0, 0, "Home"), (2, None, T0, 1, None), (2, None, T0, 2, "Help"),
    ]
    log = spark.createDataFrame(rows, "userId int, sessionId bigint, ts bigint, itemInSession bigint, page string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "userId int, churned int")
    assert sorted(tuple(r) for r in page_transitions(log, labels).collect()) == [
        (0, "Home", "Help", 1, 1.0),
        (1, "Home", "NextSong", 1, 1.0),
        (1, "NextSong", "Cancel", 1, 0.5),
        (1, "NextSong", "NextSong", 1, 0.5),
    ]


def test_periods_go_on_over_days_and_end_at_a_change(spark):
    rows = [(1, T0, "free"), (1, T0 + DAY, "free"), (1, T0 + DAY + 1, "free"), (1, T0 + DAY + 1, "paid"), (1, T0 + 2 * DAY, "paid"), (1, T0 + 3 * DAY, "free")]
    got = tier_periods(spark.createDataFrame(rows, "userId int, ts bigint, level string"))
    got = got.selectExpr("period_no", "level", "unix_millis(valid_from)", "unix_millis(valid_to)").collect()
    assert sorted(tuple(r) for r in got) == [(1, "free", T0, T0 + DAY + 1), (2, "paid", T0 + DAY + 1, T0 + 3 * DAY), (3, "free", T0 + 3 * DAY, None)]


def test_users_count_only_while_seen(spark):
    rows = [
        (1, T0, T0, 0), (1, T0, T0 + 2 * DAY, 1), (1, T0, T0 + 9 * DAY, 0),  # churns at age 2
        (2, T0, T0, 0), (2, T0, T0 + 5 * DAY, 1),  # churns at age 5
        (3, T0, T0 + 3 * DAY, 0), (3, T0, T0 + 5 * DAY, 0),  # first seen at age 3
        (4, None, T0, 1),
    ]
    got = survival_curve(spark.createDataFrame(rows, "userId int, registration bigint, ts bigint, churn int"))
    assert sorted(tuple(r) for r in got.collect()) == [(2, 2, 1, 0.5), (5, 2, 1, 0.25)]


def test_tasks_are_sized_by_events(spark):
    log = spark.createDataFrame([(1, 5, T0, 0, "Home")], "userId int, sessionId bigint, ts bigint, itemInSession bigint, page string")
    labels = spark.createDataFrame([(1, 1)], "userId int, churned int")
    plan = page_transitions(log, labels, most=100_000_000)._jdf.queryExecution().executedPlan().toString()
    assert "400), REPARTITION_BY_NUM" in plan
