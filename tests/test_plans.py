"""Plan shape: one scan per job where intended, pushdown, pruning and no Python UDFs."""

from __future__ import annotations

import pytest

from churnkit.plans import engagement, exploration, predictions, quality, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet]")


def test_user_features_scan_the_log_once(spark, sf_dir):
    plan = _plan(engagement.user_engagement_features(spark, sf_dir))
    assert _scans(plan, "listen_events") == 1


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(exploration.churn_events(spark, sf_dir))
    assert "PushedFilters: [In(page" in plan or "PushedFilters: [Or(" in plan or "page IN" in plan
    assert "ReadSchema: struct<auth:string,level:string,page:string,sessionId:bigint,ts:bigint,userId:string>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(predictions.top_risk_predictions(spark, sf_dir))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job",
    [
        exploration.parse_user_agents,
        exploration.events_by_browser,
        engagement.events_with_user_features,
        users.events_by_region,
        users.user_churn_features,
        quality.validate_events,
    ],
)
def test_no_python_udfs(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_join_fallback_matches_broadcast(spark, sf_dir):
    from pyspark.sql import functions as F

    from churnkit.operators.engagement import attach_user_features, user_features
    from churnkit.plans.common import weighted_oversampled_log

    o, _ = weighted_oversampled_log(spark, sf_dir)
    feats = user_features(o, weight="copies")
    events = o.select("userId", "page", "ts")
    small = attach_user_features(events, feats)
    large = attach_user_features(events, feats, broadcast_rows=0)
    assert "BroadcastHashJoin" in _plan(small)
    plan = _plan(large)
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    cols = small.columns
    assert small.exceptAll(large.select(*cols)).count() == 0
    assert large.select(*cols).exceptAll(small).count() == 0
    assert small.where(F.col("userId").isNull()).count() == 0
