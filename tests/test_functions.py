"""Column functions and small operators on rows built here, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit.functions import (
    browser_of,
    day_of_week,
    event_time,
    filled_browser,
    filled_os,
    hour_of_day,
    os_of,
    parse_user_id,
    region_code,
    state_of,
)
from churnkit.operators.cleaning import label_churn, working_events
from churnkit.operators.engagement import user_features
from churnkit.operators.evaluation import classification_metrics, confusion
from churnkit.operators.features import frequency_dictionaries
from churnkit.operators.sampling import class_ratio, oversample, ratio_of, with_copies
from churnkit.sources.tables import LOG_SCHEMA


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_user_id(spark):
    raw = ["7", "", "abc", None, " 1000123", "1000123 ", "1000123.0", "u1000123", "１２３", "+5", "-3", "99999999999"]
    got = [r[0] for r in _one_col(spark, raw).select(parse_user_id("v")).collect()]
    assert got == [7, None, None, None, 1000123, 1000123, None, None, None, 5, -3, None]


def test_churn_label_pages(spark):
    df = _one_col(spark, ["Submit Downgrade", "Cancellation Confirmation", "Downgrade", None, "cancellation confirmation"])
    df = label_churn(df.withColumnRenamed("v", "page"))
    assert [r["churn"] for r in df.collect()] == [1, 1, 0, 0, 0]


def test_state_and_region_code(spark):
    locs = ["Albany, NY", "Louisville, KY-IN", "Unknown", None, "A, B, C", "Ka-Lo,  NY-NJ"]
    df = _one_col(spark, locs).select(state_of("v").alias("s")).select("s", region_code("s").alias("r"))
    rows = [(r["s"], r["r"]) for r in df.collect()]
    assert rows == [(" NY", "NY"), (" KY-IN", "KY"), (None, None), (None, None), (" B", "B"), ("  NY-NJ", "NY")]


# User-agent texts made up for the test in the shape of real ones; some are wrapped in
# literal double quotes as they appear in logs.
AGENTS = [
    ('"Mozilla/5.0 (Windows NT 6.1; WOW64) AppleWebKit/537.36 Chrome/36.0.1985.143 Safari/537.36"', "Windows", "Safari"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10.9; rv:31.0) Gecko/20100101 Firefox/31.0", "Macintosh", "Firefox"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:31.0) Gecko/20100101 Firefox/31.0", "X11", "Firefox"),
    ('"Mozilla/5.0 (iPhone; CPU iPhone OS 7_1 like Mac OS X) Mobile/11D257 Safari/9537.53"', "iPhone", "Safari"),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "Windows", "Undefined"),
    ("Mozilla/5.0 (compatible; MSIE 10.0; Windows NT 6.1; Trident/6.0)", "compatible", "Undefined"),
    ("curl/7.64.1", "", "Undefined"),
    (None, "Undefined", "Undefined"),
]


def test_user_agent_parts(spark):
    df = _one_col(spark, [a for a, _, _ in AGENTS]).select(
        filled_os(os_of("v")).alias("os"), filled_browser(browser_of("v")).alias("browser")
    )
    assert [(r["os"], r["browser"]) for r in df.collect()] == [(o, b) for _, o, b in AGENTS]


def test_time_parts_are_utc(spark):
    df = _one_col(spark, [1704067199999, 1704067200000, 1704067200], "bigint").select(
        day_of_week("v").alias("d"), hour_of_day("v").alias("h"), event_time("v").alias("t")
    )
    rows = df.collect()
    assert [(r["d"], r["h"]) for r in rows[:2]] == [(1, 23), (2, 0)]
    # Second-valued timestamps are read as milliseconds and fall in January 1970.
    assert rows[2]["t"].year == 1970


def _log(spark, rows):
    # Log rows made up for the test; unspecified columns are null.
    defaults = {f.name: None for f in LOG_SCHEMA.fields}
    full = [{**defaults, "auth": "Logged In", "level": "paid", "ts": 1790000000000, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in LOG_SCHEMA.fields) for r in full], LOG_SCHEMA)


def test_ratio_and_oversample(spark):
    pages = ["NextSong"] * 7 + ["Cancellation Confirmation"] * 2
    w = working_events(_log(spark, [{"page": p, "userId": "1"} for p in pages]))
    assert ratio_of(w) == 3
    assert oversample(w, 3).count() == 13
    # No churn rows, or more churn rows than others: the log is unchanged.
    none = working_events(_log(spark, [{"page": "NextSong", "userId": "1"}] * 4))
    assert ratio_of(none) == 1 and oversample(none, ratio_of(none)).count() == 4
    more = working_events(_log(spark, [{"page": "NextSong"}] * 2 + [{"page": "Submit Downgrade"}] * 5))
    row = class_ratio(more).first()
    assert (row["n0"], row["n1"], row["ratio"]) == (2, 5, 1)
    assert oversample(more, row["ratio"]).count() == 7


def test_num_songs_counts_copies(spark):
    pages = ["NextSong"] * 9 + ["Cancellation Confirmation"]
    w = working_events(_log(spark, [{"page": p, "userId": "5", "sessionId": 1} for p in pages]))
    feats = user_features(with_copies(w, 3), require_all=False, weight="copies").first()
    assert feats["num_songs"] == 12


def test_require_all_and_songs_per_session(spark):
    counted = ["Save Settings", "Thumbs Up", "Roll Advert", "Thumbs Down", "Add to Playlist", "Add Friend"]
    rows = [{"page": p, "userId": "9", "sessionId": 1} for p in counted]
    rows += [{"page": "NextSong", "userId": "9", "sessionId": s} for s in (1, 1, 1, 2)]
    rows += [{"page": "Home", "userId": "9", "sessionId": 3}]
    w = working_events(_log(spark, rows))
    assert user_features(w, require_all=True).count() == 0
    kept = user_features(w, require_all=False).first()
    assert kept["errors_pages"] == 0
    assert kept["songs_persession"] == pytest.approx(2.0)


def test_null_session_is_one_session(spark):
    rows = [{"page": "NextSong", "userId": "3", "sessionId": None}] * 2 + [{"page": "NextSong", "userId": "3", "sessionId": 8}]
    feats = user_features(working_events(_log(spark, rows)), require_all=False).first()
    assert feats["songs_persession"] == pytest.approx(1.5)


def test_frequency_codes_break_ties_by_value(spark):
    df = _one_col(spark, ["c"] * 3 + ["b"] * 2 + ["a"] * 2 + ["d"])
    codes = {r["value"]: r["code"] for r in frequency_dictionaries(df, ["v"]).collect()}
    assert codes == {"c": 0.0, "a": 1.0, "b": 2.0, "d": 3.0}


def _predictions(spark, tp, fn, tn, fp):
    rows = [(1.0, 1.0)] * tp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp
    return spark.createDataFrame(rows, "label double, prediction double")


def test_metrics_and_confusion(spark):
    pred = _predictions(spark, tp=2, fn=1, tn=5, fp=2)
    m = classification_metrics(pred).first()
    assert m["f1"] == pytest.approx(0.709890, abs=1e-6)
    assert m["weighted_precision"] == pytest.approx(0.733333, abs=1e-6)
    assert m["weighted_recall"] == pytest.approx(0.7) and m["accuracy"] == pytest.approx(0.7)
    c = confusion(pred).first()
    assert (c["tp"], c["fn"], c["tn"], c["fp"]) == (2, 1, 5, 2)
    assert c["precision"] == pytest.approx(0.5) and c["recall"] == pytest.approx(2 / 3)


def test_metrics_match_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    pred = _predictions(spark, tp=3, fn=4, tn=9, fp=1)
    ours = classification_metrics(pred).first()
    for name, metric in [("f1", "f1"), ("weighted_precision", "weightedPrecision"), ("weighted_recall", "weightedRecall"), ("accuracy", "accuracy")]:
        want = MulticlassClassificationEvaluator(metricName=metric).evaluate(pred)
        assert ours[name] == pytest.approx(want)


def test_precision_recall_without_positives(spark):
    none_predicted = confusion(_predictions(spark, tp=0, fn=3, tn=4, fp=0)).first()
    assert (none_predicted["precision"], none_predicted["recall"]) == (0.0, 0.0)
    none_actual = confusion(_predictions(spark, tp=0, fn=0, tn=4, fp=2)).first()
    assert (none_actual["precision"], none_actual["recall"]) == (0.0, 0.0)


def test_normalize_rows(spark):
    from pyspark.ml.linalg import Vectors

    from churnkit.operators.features import normalize, vectors_as_arrays

    df = spark.createDataFrame([(Vectors.dense([3.0, 4.0]),), (Vectors.dense([0.0, 0.0]),)], ["vector_features"])
    out = vectors_as_arrays(normalize(df), ["features"]).select("features").collect()
    assert out[0][0] == pytest.approx([0.6, 0.8]) and out[1][0] == [0.0, 0.0]


def test_weighted_counts_equal_materialised_copies(spark):
    from churnkit.operators.explore import value_counts

    rows = [{"page": p, "userId": "2", "location": loc} for p, loc in
            [("NextSong", "A, NY"), ("Cancellation Confirmation", "A, NY"), ("Home", None), ("Submit Downgrade", None), ("NextSong", "B, TX")]]
    w = working_events(_log(spark, rows))
    weighted = value_counts(with_copies(w, 4), "location", weight="copies").collect()
    materialised = value_counts(oversample(w, 4), "location").collect()
    assert weighted == materialised


def test_sql_string_filters_and_blank_fill(spark):
    from churnkit.operators.cleaning import fill_blank, filter_events

    w = working_events(_log(spark, [{"page": "NextSong", "userId": "1"}, {"page": "Home", "userId": "2"}, {"page": "NextSong"}]))
    assert filter_events(w, 'page == "NextSong" AND churn = 0').count() == 2
    assert filter_events(w, F.col("userId") == 2).count() == 1
    blank = spark.createDataFrame([("",), ("Safari",), (None,)], "browser string")
    assert [r[0] for r in fill_blank(blank, {"browser": "Undefined"}).collect()] == ["Undefined", "Safari", None]


def test_right_sized_partitions(spark):
    from churnkit.operators.caching import right_sized

    cores = spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(cores * 5)
    assert right_sized(many, 100).rdd.getNumPartitions() == cores
    few = spark.range(1000).coalesce(1)
    assert right_sized(few, 1000, rows_per_partition=10).rdd.getNumPartitions() == 100
    assert sorted(r[0] for r in right_sized(few, 1000, rows_per_partition=10).collect()) == list(range(1000))


def test_hash_bucket_and_day_agree_with_duckdb(spark):
    import duckdb

    from churnkit.functions import epoch_day, hash_bucket

    keys = ["1000000", "77", "1234:1000001", ""]
    got = [r[0] for r in _one_col(spark, keys).select(hash_bucket("v")).collect()]
    con = duckdb.connect()
    want = [con.sql(f"SELECT CAST(concat('0x', substr(md5('{k}'), 1, 8)) AS BIGINT)").fetchall()[0][0] for k in keys]
    assert got == want
    salted = _one_col(spark, ["1000001"]).select(hash_bucket("v", salt="1234")).first()[0]
    assert salted == want[2]
    days = _one_col(spark, [0, 86_399_999, 86_400_000, 1790813003622], "bigint").select(epoch_day("v")).collect()
    assert [str(r[0]) for r in days] == ["1970-01-01", "1970-01-01", "1970-01-02", "2026-10-01"]


def test_region_lookup_edge_cases(spark):
    from churnkit.operators.regions import with_region

    regions = spark.createDataFrame([("NY", "Northeast"), ("KY", "South"), ("CA", "West")], "state string, region string")
    # Made-up locations: a padded code, a multi-state suffix, a non-US code, no comma and null.
    locs = ["Albany,  NY", "Louisville, KY-IN", "Toronto, ON", "Unknown", None, "Fresno, ca"]
    df = with_region(_one_col(spark, locs).withColumnRenamed("v", "location"), regions)
    got = {r["location"]: r["region"] for r in df.collect()}
    assert got == {"Albany,  NY": "Northeast", "Louisville, KY-IN": "South", "Toronto, ON": None,
                   "Unknown": None, None: None, "Fresno, ca": None}
    assert df.count() == len(locs)
