"""Choosing a forecaster, scoring current users, and comparing behaviour, on hand-worked rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnkit.operators.cleaning import working_events
from churnkit.operators.engagement import MEASURES
from churnkit.plans import drift, forecasts, predictions
from churnkit.plans.users import user_churn_features_cutoff
from churnkit.sources.tables import LOG_SCHEMA

DAY = 86_400_000
NOW = forecasts.RISK_NOW_MS


def _users(spark, labels):
    # Made-up users: those who churn give more thumbs down than up.
    rng = random.Random(3)
    rows = [(i, float(y), 1, 50, *((2, 3, 20) if y else (20, 3, 2)), *(rng.randint(0, 3) for _ in range(3)), 9.0) for i, y in enumerate(labels)]
    types = ["bigint"] * 8 + ["double"]
    return spark.createDataFrame(rows, "userId int, label double, " + ", ".join(f"{m} {t}" for m, t in zip(MEASURES, types, strict=True)))


def test_the_best_kind_on_test_users_is_reported_on_the_others(spark):
    users = _users(spark, [i % 3 == 0 for i in range(300)])
    report, model = forecasts.choose_forecaster(users)
    rows = {r["model"]: r for r in report.collect()}
    parts = {r["part"]: r["count"] for r in users.groupBy(forecasts.user_part(F.col("userId")).alias("part")).count().collect()}
    assert set(rows) == {"lr", "rf", "gbt", "nb"} and sum(parts.values()) == 300
    for r in rows.values():
        assert (r["train_users"], r["test_users"], r["validation_users"]) == (parts["train"], parts["test"], parts["validation"])
        assert (r["validation_f1"] is not None) == r["winner"]
    best = max(r["test_f1"] for r in rows.values())
    assert [r["model"] for r in rows.values() if r["winner"]] == [min(k for k, r in rows.items() if r["test_f1"] == best)]
    assert best == 1.0 and len(model.stages) == 1


@pytest.mark.parametrize("label", [0, 1])
def test_one_label_is_predicted_by_all(spark, label):
    report, _ = forecasts.choose_forecaster(_users(spark, [label] * 40))
    assert {r["test_accuracy"] for r in report.collect()} == {1.0}


def _events(spark, rows):
    # Made-up events of users by text id, page and time.
    frame = spark.createDataFrame(rows, "userId string, page string, ts bigint")
    return working_events(frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields]))


def test_risks_depend_on_the_history_alone(spark):
    _, model = forecasts.choose_forecaster(_users(spark, [i % 2 for i in range(60)]))
    past = [
        ("1", "NextSong", NOW - 5 * DAY),
        ("1", "Thumbs Up", NOW - 1),
        (" 2", "NextSong", NOW - 3 * DAY),
        ("2", "Thumbs Down", NOW - 2 * DAY),
        ("3", "NextSong", NOW - 40 * DAY),  # not seen in the history
        ("4", "NextSong", NOW - DAY),
        ("4", "Cancellation Confirmation", NOW - 50 * DAY),  # gone
        ("5", "Thumbs Up", NOW - DAY),
        ("5", "NextSong", NOW - 5 * DAY),
        ("5", "Thumbs Down", NOW - 60 * DAY),  # before the history
        (None, "NextSong", NOW - DAY),
        ("6", "NextSong", NOW // 1000 - 10),  # a time in seconds
    ]
    risks = {r["userId"]: tuple(r)[1:] for r in forecasts.risks_at(_events(spark, past), model, NOW).collect()}
    assert {u: r[0] for u, r in risks.items()} == {1: NOW - 1, 2: NOW - 2 * DAY, 5: NOW - DAY}
    assert risks[1][1:] == risks[5][1:] and risks[2][1] > risks[1][1]
    assert all(p == float(r > 0.5) for _, r, p in risks.values())
    later = [("1", "Thumbs Down", NOW), ("2", "Cancellation Confirmation", NOW + 1), ("7", "NextSong", NOW + DAY)]
    assert {r["userId"]: tuple(r)[1:] for r in forecasts.risks_at(_events(spark, past + later), model, NOW).collect()} == risks


def test_risk_list_uses_the_stored_winner(spark, small_dir, monkeypatch):
    selection = forecasts.churn_forecast_selection(spark, small_dir).collect()
    assert sum(r["winner"] for r in selection) == 1 and len(selection) == 4
    assert sum(selection[0][1:4]) == user_churn_features_cutoff(spark, small_dir).count()
    monkeypatch.setattr(forecasts, "choose_forecaster", None)  # no refit
    rows = [(-r["p_churn"], r["userId"]) for r in forecasts.churn_risk_list(spark, small_dir).collect()]
    assert rows and rows == sorted(rows) and len({u for _, u in rows}) == len(rows)


def test_outcomes_by_hand(spark):
    # Made-up scores: one stored twice, one without a label, one of a user without measures.
    scores = [("r", "lr", 1, 1.0, 0.0), ("r", "lr", 1, 1.0, 0.0), ("r", "lr", 2, 1.0, 0.0), ("r", "lr", 9, 0.0, 0.0), ("r", "nb", 3, None, 1.0)]
    frame = spark.createDataFrame(scores, "run_id string, model string, userId bigint, label double, prediction double")
    users = _users(spark, [0, 1, 0, 1])
    got = {tuple(r)[:4]: r for r in predictions.outcome_profile(frame, users).collect()}
    assert set(got) == {("r", "lr", "fn", 2), ("r", "lr", "tn", 1)}
    assert got["r", "lr", "fn", 2]["thumbs_up"] == 11.0 and got["r", "lr", "tn", 1]["thumbs_up"] is None
    own = predictions.outcome_profile(frame, users, {"unknown": "label IS NULL", "all": "true"}).collect()
    assert {tuple(r)[1:4] for r in own} == {("nb", "unknown", 1), ("nb", "all", 1), ("lr", "all", 3)}


def test_drift_by_hand(spark):
    log = _events(spark, [("1", "Home", 1), ("1", "Home", 1), ("1", None, 1), ("1", "Help", 1)])
    batch = _events(spark, [("2", "Home", 2), ("2", "New", 2), ("2", "New", 2), ("2", None, 2)])
    got = {r["feature"]: tuple(r)[1:] for r in drift.drift(log, batch).collect()}
    # Shares of Home, null, Help and New: 1/2, 1/4, 1/4, 0 against 1/4, 1/4, 0, 1/2.
    assert got.pop("page") == (4, 4, 0.5, 1, 2)
    assert len(got) == 4 and set(got.values()) == {(4, 4, 0.0, 0, 0)}
    assert {r["feature"]: r["drift"] for r in drift.drift(log.where("page = 'Help'"), batch).collect()}["page"] == 1.0
    empty = drift.drift(log, batch.limit(0)).collect()
    assert len(empty) == 5 and {tuple(r)[1:] for r in empty} == {(4, 0, None, 0, 0)}
