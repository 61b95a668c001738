"""Ranking quality against all pairs and all thresholds, over made-up scores with many ties."""

from __future__ import annotations

import random

import pytest

from churnkit.operators.evaluation import ranking_quality


def test_ranking_equals_all_pairs_and_thresholds(spark):
    rng = random.Random(3)
    rows = [(m, round(rng.random() ** 2, 2), float(rng.random() < 0.3)) for m in "ab" for _ in range(150)]
    rows += [("a", 1.0, 1.0), ("a", 0.0, 0.0), ("none", 0.5, 0.0), ("all", 0.5, 1.0)]
    got = {r["model"]: r for r in ranking_quality(spark.createDataFrame(rows, "model string, score double, label double"), ["model"]).collect()}
    for m in "ab":
        pos, neg = ([s for k, s, y in rows if k == m and y == label] for label in (1, 0))
        auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)

        def f1(t):
            return 2 * sum(p >= t for p in pos) / (sum(p >= t for p in pos + neg) + len(pos))

        best = max(f1(t) for t in pos + neg)
        assert (got[m]["rows"], got[m]["churned"]) == (len(pos) + len(neg), len(pos))
        assert got[m]["auc"] == pytest.approx(auc) and got[m]["best_f1"] == pytest.approx(best)
        assert f1(got[m]["best_threshold"]) == pytest.approx(best)
    assert tuple(got["none"])[1:] == (1, 0, None, None, None)
    assert tuple(got["all"])[1:] == (1, 1, None, 1.0, 0.5)
