"""Laws of the seeded samples, splits and bounded-error sketches on the test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnkit.plans import exploration, users
from churnkit.plans.common import raw_log


def _within(count: int, n: int, p: float) -> bool:
    return abs(count - p * n) <= 4 * math.sqrt(p * (1 - p) * n)


def test_sample_events_bounds_and_subset(spark, sf_dir):
    log = raw_log(spark, sf_dir)
    sample = exploration.sample_events(spark, sf_dir)
    n, k = log.count(), sample.count()
    assert _within(k, n, 0.2)
    # Every sampled row occurs in the input at least as often as in the sample.
    cols = log.columns
    s = sample.groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
    i = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    joined = s.join(i, [s[c].eqNullSafe(i[c]) for c in cols], "left")
    assert joined.where(F.col("n").isNull() | (F.col("n") < F.col("k"))).count() == 0


def test_user_split_is_per_user(spark, sf_dir):
    split = users.user_split_train_test(spark, sf_dir)
    assert split.count() == split.select("userId").distinct().count()
    bad = split.where((F.pmod("bucket", F.lit(100)) < 80) != (F.col("split") == "train"))
    assert bad.count() == 0


def test_approx_daily_users_within_five_percent(spark, sf_dir):
    exact = {r["day"]: r["users"] for r in users.daily_active_users(spark, sf_dir).collect()}
    approx = {r["day"]: r["users_estimate"] for r in users.approx_daily_active_users(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_song_quantiles_rank_error(spark, sf_dir):
    from churnkit.plans.common import working_log

    w = working_log(spark, sf_dir).where(F.col("userId").isNotNull() & (F.col("page") == "NextSong"))
    counts = sorted(r[0] for r in w.groupBy("userId", "sessionId").count().select("count").collect())
    n = len(counts)
    for row in users.approx_songs_per_session_quantiles(spark, sf_dir).collect():
        below = sum(1 for c in counts if c < row["songs"])
        at_most = sum(1 for c in counts if c <= row["songs"])
        target = row["q"] * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n
