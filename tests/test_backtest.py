"""Replayed forecasts use only what was known at each cut-off, over made-up events and the log."""

from __future__ import annotations

from churnkit.plans.backtest import CUTOFFS_MS, DAY_MS, backtest, churn_forecast_backtest, users_at
from tests.test_forecasts import _events

C = CUTOFFS_MS[1]


def test_history_gives_measures_and_the_week_after_gives_labels(spark):
    rows = [
        ("1", "NextSong", C - 14 * DAY_MS), ("1", "NextSong", C - 14 * DAY_MS - 1), ("1", "NextSong", C), ("1", "Submit Downgrade", C + 7 * DAY_MS - 1),
        ("2", "Thumbs Up", C - 1), ("2", "Cancellation Confirmation", C + 7 * DAY_MS),
        ("3", "Cancellation Confirmation", C - 30 * DAY_MS), ("3", "NextSong", C - 1),
        ("4", "NextSong", C - 15 * DAY_MS), ("5", "NextSong", C), ("x", "NextSong", C - 1),
    ]
    got = users_at(_events(spark, rows), C).select("userId", "label", "num_songs", "thumbs_up")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1.0, 1, 0), (2, 0.0, 0, 1)]


def test_nothing_to_learn_from_gives_no_metrics(spark):
    got = backtest(_events(spark, [("1", "NextSong", C - 1)]), [C - 30 * DAY_MS, C]).collect()
    assert {tuple(r)[2:] for r in got} == {(0, 0, 1, 0, None, None)} and len(got) == 4


def test_each_week_learns_from_all_earlier_ones(spark, sf_dir):
    rows = churn_forecast_backtest(spark, sf_dir).collect()
    assert len({(r.cutoff, r.model) for r in rows}) == len(rows) == 16
    weeks = sorted({(r.cutoff, r.train_rows, r.train_churned, r.test_users, r.test_churned) for r in rows})
    assert len(weeks) == 4
    for before, after in zip(weeks, weeks[1:]):
        assert after[1:3] == (before[1] + before[3], before[2] + before[4])
    assert all(0 <= r.f1 <= 1 and (r.auc is None or 0 <= r.auc <= 1) for r in rows)
    # Weeks in which some users churn and others stay can be ranked.
    assert all((r.auc is not None) == (0 < r.test_churned < r.test_users) for r in rows) and any(r.auc for r in rows)
