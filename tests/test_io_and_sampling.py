"""JSON round trips, keyed samples and top-risk selection on rows built here."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnkit.operators.evaluation import top_risk
from churnkit.operators.sampling import sample_rows, union_all
from churnkit.__main__ import main
from churnkit.plans import engagement, exploration
from churnkit.sources.tables import LOG_SCHEMA, import_log, read_events, read_table, write_features


def test_json_round_trip(spark, small_dir):
    log = read_table(spark, small_dir, "listen_events")
    out = os.path.join(tempfile.mkdtemp(prefix="run-json-"), "log")
    write_features(log, out)
    back = read_events(spark, out, LOG_SCHEMA)
    assert back.schema == LOG_SCHEMA
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    inferred = read_events(spark, out, schema=None)
    assert inferred.count() == log.count()


def test_imported_log_equals_its_lines(spark):
    # Made-up events: repeated lines, accents, spaces, an empty text, large and fractional numbers.
    lines = ['{"ts":1790812800123,"userId":" é ","song":"","length":0.1}'] * 2 + ['{"userId":"\\u00e9","registration":9007199254740993}', '{"artist":null}']
    source, root = tempfile.mkdtemp(prefix="run-json-"), os.path.join(tempfile.mkdtemp(prefix="run-import-"), "log")
    for n in range(2):
        with open(os.path.join(source, f"{n}.json"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines[2 * n : 2 * n + 2]) + "\n")
    for _ in range(2):
        log = import_log(spark, source, root)
        assert log.schema == LOG_SCHEMA
        rows = sorted((r["ts"], r["userId"], r["song"], r["length"], r["registration"]) for r in log.where("ts is not null").collect())
        assert rows == [(1790812800123, " é ", "", 0.1, None)] * 2
        assert sorted((str(r["userId"]), r["registration"]) for r in log.where("ts is null").collect()) == [("None", None), ("é", 9007199254740993)]


def test_jobs_take_a_json_log(spark, small_dir):
    log = read_table(spark, small_dir, "listen_events")
    folder = tempfile.mkdtemp(prefix="run-json-")
    write_features(log.repartition(3), os.path.join(folder, "listen_events.json"))
    for job in (exploration.events_by_page, engagement.user_engagement_features):
        want = sorted(map(str, job(spark, small_dir).collect()))
        assert sorted(map(str, job(spark, folder).collect())) == want
    # The command line, on the folder of JSON files itself.
    out = os.path.join(folder, "out")
    assert main(["run", "events_by_page", os.path.join(folder, "listen_events.json"), out]) == 0
    assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, exploration.events_by_page(spark, small_dir).collect()))


def test_keyed_sample_keeps_whole_keys(spark, sf_dir):
    log = read_table(spark, sf_dir, "listen_events").where(F.col("userId").isNotNull())
    once = sample_rows(log, 0.5, 1234, key="userId")
    again = sample_rows(log.repartition(7), 0.5, 1234, key="userId")
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    kept = {r[0] for r in once.select("userId").distinct().collect()}
    per_key = once.groupBy("userId").count().join(log.groupBy("userId").count().withColumnRenamed("count", "all"), "userId")
    assert per_key.where(F.col("count") != F.col("all")).count() == 0
    assert 0 < len(kept) < log.select("userId").distinct().count()


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    assert union_all(a, a).count() == 2


def test_top_risk_orders_by_first_raw_score(spark):
    # Made-up scores: the most churn-like rows have the lowest class-0 score.
    rows = [(i, Vectors.dense([float(m), -float(m)])) for i, m in enumerate([0.5, -2.0, 1.0, -2.0, 0.0])]
    pred = spark.createDataFrame(rows, ["id", "rawPrediction"])
    got = [r["id"] for r in top_risk(pred, k=3, id_col="id").collect()]
    assert got == [1, 3, 4]


def test_keyed_split_is_complete_and_disjoint(spark, sf_dir):
    from churnkit.operators.sampling import split

    log = read_table(spark, sf_dir, "listen_events").where(F.col("userId").isNotNull())
    parts = split(log, (0.6, 0.3, 0.1), seed=7, key="userId")
    assert sum(p.count() for p in parts) == log.count()
    keys = [set(r[0] for r in p.select("userId").distinct().collect()) for p in parts]
    assert not (keys[0] & keys[1]) and not (keys[0] & keys[2]) and not (keys[1] & keys[2])
    random_parts = split(log, (0.8, 0.2), seed=1234)
    assert sum(p.count() for p in random_parts) == log.count()


def test_local_root_is_made_once_per_session(spark):
    from churnkit.sources.storage import _local_root

    first = _local_root(spark.sparkContext)
    assert os.path.isdir(first)
    assert _local_root(spark.sparkContext) == first


def test_each_copy_is_drawn_on_its_own(spark):
    from churnkit.operators.sampling import with_random_split

    rows = spark.createDataFrame([(1, 25_000), (2, 1), (3, 0)], "id int, copies int")
    parts = with_random_split(rows, copies="copies").groupBy("id", "split").sum("copies").collect()
    found = {(r[0], r[1]): r[2] for r in parts}
    assert found[1, "train"] + found[1, "test"] == 25_000
    assert abs(found[1, "test"] - 5_000) < 4 * (0.16 * 25_000) ** 0.5
    assert sum(n for (i, _), n in found.items() if i == 2) == 1
    assert not any(i == 3 for i, _ in found)


def test_large_logs_are_compared_in_small_tasks(spark, odd_dir):
    from churnkit.operators.quality import dedupe, rule_violations

    log = read_table(spark, odd_dir, "listen_events")
    log = log.union(log.limit(1).withColumn("_", F.explode(F.array_repeat(F.lit(1), 3_000))).drop("_"))
    assert log.count() > 100 * spark.sparkContext.defaultParallelism
    whole, dealt = dedupe(log), dedupe(log, rows_per_task=100)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert whole.count() == dealt.count() and dealt.exceptAll(whole).count() == 0
    assert sorted(rule_violations(log).collect()) == sorted(rule_violations(log, rows_per_task=100).collect())
