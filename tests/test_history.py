"""Tiers at a time, users over ranges of days and users of sessions, over made-up events."""

from __future__ import annotations

import random

import pytest

from churnkit.operators.history import latest_before, users_of_sessions
from churnkit.operators.sketches import daily_user_sketches, users_over_ranges
from churnkit.plans.users import active_users_by_range
from tests.conftest import duck

DAY = 86_400_000
T0 = 20_000 * DAY


def test_latest_event_equals_a_plain_search(spark):
    rng = random.Random(5)
    # User 1 makes most events; user 4 has points but no events.
    events = [(rng.choice([1, 1, 1, 2, 3]), T0 + rng.randrange(400), rng.choice(["free", "paid"])) for _ in range(600)]
    points = [(u, T0 + rng.randrange(-50, 900)) for u in (1, 2, 3, 4) for _ in range(40)]
    want = set()
    for user, at in points:
        before = [(ts, level) for u, ts, level in events if u == user and ts <= at]
        want.add((user, at, *max(before, default=(None, None))))
    history = spark.createDataFrame(events, "userId bigint, ts bigint, level string")
    asked = spark.createDataFrame([*points, points[0], (None, T0), (1, None)], "userId bigint, at bigint")
    for slot in (7, 100, DAY):
        got = [tuple(r) for r in latest_before(asked, history, "level", slot).collect()]
        assert len(got) == len(want) and set(got) == want


def test_users_count_once_over_a_range(spark):
    rows = [(1, T0), (2, T0), (1, T0 + DAY), (None, T0 + 3 * DAY), (3, T0 + 9 * DAY), (9, 5)]
    sketches = daily_user_sketches(spark.createDataFrame(rows, "userId int, ts bigint"))
    got = users_over_ranges(sketches, (1, 3)).selectExpr(f"unix_date(last_day) - {T0 // DAY}", "days", "users_estimate")
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 2), (0, 3, 2), (1, 1, 1), (1, 3, 2), (3, 1, 0), (3, 3, 1), (9, 1, 1), (9, 3, 1)]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_range_estimates_are_close(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = duck(folder).sql(r"""
        WITH e AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, TRY_CAST(CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN trim(userId) END AS INTEGER) AS u
                   FROM listen_events WHERE ts >= 1000000000000),
        d AS (SELECT DISTINCT day, n FROM e, (VALUES (7), (28)) AS t(n))
        SELECT d.day, d.n, count(DISTINCT u) FROM d JOIN e ON e.day BETWEEN d.day - (d.n - 1) AND d.day GROUP BY 1, 2""").fetchall()
    got = {(r.last_day, r.days): r.users_estimate for r in active_users_by_range(spark, folder).collect()}
    assert got.keys() == {(day, n) for day, n, _ in exact}
    assert all(abs(got[day, n] - users) <= 0.05 * users for day, n, users in exact)


def test_a_session_names_its_only_user(spark):
    rows = [(5, 1), (5, None), (5, 1), (6, 1), (6, 2), (7, None), (None, 3)]
    got = users_of_sessions(spark.createDataFrame(rows, "sessionId bigint, user_id int"))
    assert [tuple(r) for r in got.collect()] == [(5, 1)]
