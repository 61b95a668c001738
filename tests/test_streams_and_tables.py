"""Exactly-once behaviour of the landing ingest, stored tables and streaming jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnkit.plans import incremental
from churnkit.sources import snapshots
from churnkit.sources.tables import LOG_SCHEMA, read_table
from churnkit.streaming import jobs
from churnkit.streaming.landing import read_appended, read_last_batch, read_latest, run_to_end


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_feed(spark, sf_dir):
    """A table folder whose landing table is four Parquet files, one per line range."""
    root = tempfile.mkdtemp(prefix="run-feed-")
    lines = read_table(spark, sf_dir, "event_lines")
    quarter = lines.select(F.ntile(4).over(Window.orderBy("file", "line_no")).alias("q"), "*")
    parts = []
    for q in range(1, 5):
        path = os.path.join(root, f"part{q}")
        quarter.where(F.col("q") == q).drop("q").coalesce(1).write.parquet(path)
        parts.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return root, parts


def _stage(root: str, files: list[str]) -> str:
    """A tables folder whose event_lines.parquet folder holds the given files."""
    feed_dir = os.path.join(root, "event_lines.parquet")
    os.makedirs(feed_dir, exist_ok=True)
    for f in files:
        target = os.path.join(feed_dir, os.path.basename(os.path.dirname(f)) + ".parquet")
        if not os.path.exists(target):
            os.link(f, target)
    return root


@pytest.mark.parametrize(
    "name,make,mode,keys",
    [
        ("page_counts", jobs.page_counts_stream, "complete", "last"),
        ("user_features", jobs.user_counters_stream, "update", ["userId"]),
        ("hourly_song_plays", jobs.hourly_plays_stream, "update", ["window_start"]),
        ("churn_alerts", jobs.churn_alerts_stream, "append", None),
    ],
)
def test_stream_restart_and_micro_batches(spark, sf_dir, split_feed, name, make, mode, keys):
    root, parts = split_feed
    whole = {
        "page_counts": jobs.streaming_page_counts,
        "user_features": jobs.streaming_user_features,
        "hourly_song_plays": jobs.streaming_hourly_song_plays,
        "churn_alerts": jobs.streaming_churn_alerts,
    }[name](spark, sf_dir)
    tables = _stage(tempfile.mkdtemp(prefix=f"run-{name}-"), parts[:2])
    out, ck = os.path.join(tables, "out"), os.path.join(tables, "ck")

    def run():
        run_to_end(make(jobs.feed(spark, tables, max_files_per_trigger=1)), out, ck, mode)
        if keys is None:
            return read_appended(spark, out, whole.schema)
        if keys == "last":
            return read_last_batch(spark, out, whole.schema)
        return read_latest(spark, out, whole.schema, keys, compact_after=1)

    first = run()
    assert first.count() <= whole.count()
    _stage(tables, parts[2:])
    # Restart on the same checkpoint after more files arrived: nothing lost or repeated.
    assert _rows(run()) == _rows(whole)
    assert _rows(run()) == _rows(whole)


def test_merge_paths_agree(spark):
    from churnkit.plans.incremental import merge_user_activity

    # Made-up per-user counters: user 1 in both tables, 2 only stored, 3 only in the batch.
    cols = "userId int, events bigint, songs bigint, thumbs_up bigint, thumbs_down bigint, roll_advert bigint, " \
           "add_friend bigint, add_to_playlist bigint, save_settings bigint, errors bigint, last_ts bigint"
    stored = spark.createDataFrame([(1, 5, 4, 1, 0, 0, 0, 0, 0, 0, 100), (2, 3, 3, 0, 0, 0, 0, 0, 0, 1, 50)], cols)
    batch = spark.createDataFrame([(1, 2, 1, 0, 1, 0, 0, 0, 0, 0, 200), (3, 1, 1, 0, 0, 0, 0, 0, 0, 0, 300)], cols)
    small = _rows(merge_user_activity(stored, batch))
    large = _rows(merge_user_activity(stored, batch, broadcast_rows=0))
    assert small == large
    assert small == [(1, 7, 5, 1, 1, 0, 0, 0, 0, 0, 200), (2, 3, 3, 0, 0, 0, 0, 0, 0, 1, 50), (3, 1, 1, 0, 0, 0, 0, 0, 0, 0, 300)]


def _landing(spark, folder: str, rows: list[tuple[str, int, str]], mode: str = "append") -> None:
    """Add made-up landed lines to a tables folder."""
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string").coalesce(1)
    lines.write.mode(mode).parquet(os.path.join(folder, "event_lines.parquet"))


def _log_of(spark, folder: str, lines: list[str]) -> None:
    """A tables folder whose log holds the given made-up events."""
    text = spark.createDataFrame([(line,) for line in lines], "line string")
    text.select(F.from_json("line", LOG_SCHEMA).alias("e")).select("e.*").write.parquet(os.path.join(folder, "listen_events.parquet"))


def test_old_batches_cost_no_storage_calls(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-calls-")
    line = '{"ts":1790812800000,"userId":"1","page":"NextSong"}'
    _log_of(spark, folder, [line])
    calls: list[str] = []
    for name in ("list_children", "path_exists"):
        real = getattr(snapshots, name)
        monkeypatch.setattr(snapshots, name, lambda s, path, real=real: calls.append(path) or real(s, path))
    counts = []
    for n in range(3):
        _landing(spark, folder, [(f"2026-11-28/{n}.json", 1, line)])
        for _ in range(2):
            calls.clear()
            assert incremental.incremental_user_features_upsert(spark, folder).first()["events"] == n + 2
            assert incremental.log_table_by_day(spark, folder).first()["rows"] == n + 2
        counts.append(len(calls))
    assert len(set(counts)) == 1


def test_late_and_far_dated_plays_count(spark):
    day = 86_400_000
    start = 1_790_812_800_000
    # Made-up plays: one dated years ahead, then one thirty days behind the others.
    batches = [[start + 30 * day, start + 3000 * day], [start]]
    folder = tempfile.mkdtemp(prefix="run-late-")
    for i, times in enumerate(batches):
        _landing(spark, folder, [(f"2026-11-28/{i}.json", n, f'{{"ts":{t},"page":"NextSong"}}') for n, t in enumerate(times)])
        plays = jobs.streaming_hourly_song_plays(spark, folder)
    assert [r["plays"] for r in plays.collect()] == [1, 1, 1]
