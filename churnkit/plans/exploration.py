"""Exploration of the activity log: profiles, distributions and parsed attributes.

Counts are of event rows, not users.  Jobs over the oversampled log sum the copies
weight of each row rather than materialising the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import (
    browser_of,
    day_of_week,
    epoch_digits,
    event_time,
    filled_browser,
    filled_os,
    hour_of_day,
    os_of,
    parse_user_id,
    state_of,
)
from churnkit.operators.cleaning import CHURN_PAGES
from churnkit.operators.explore import activity_by, distinct_values, preview, profile, ranked, value_counts
from churnkit.operators.sampling import class_ratio as class_ratio_of
from churnkit.operators.sampling import oversample, ratio_of, sample_rows
from churnkit.plans.common import (
    OVERSAMPLED_LOG_CTE,
    WORKING_LOG_CTE,
    browser_sql,
    os_sql,
    raw_log,
    weighted_oversampled_log,
    working_log,
)


def profile_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the raw log and every column's position, name and type."""
    return profile(raw_log(spark, tables_dir))


PROFILE_EVENTS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS "column",
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        ELSE lower(column_type) END AS type,
       (SELECT count(*) FROM listen_events) AS rows
FROM (DESCRIBE listen_events)
"""


def working_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working log: twelve columns, parsed user ids, churn flag, gender filled."""
    return working_log(spark, tables_dir)


WORKING_EVENTS_SQL = "WITH " + WORKING_LOG_CTE + " SELECT * FROM w"


def parse_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw user id text parses, with its row count.

    Rows are counted per text first, so the parser runs once per distinct text.
    """
    counts = raw_log(spark, tables_dir).groupBy(F.col("userId").alias("raw_user_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("raw_user_id", parse_user_id("raw_user_id").alias("user_id"), "rows")


PARSE_USER_IDS_SQL = r"""
SELECT userId AS raw_user_id,
       CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS user_id,
       count(*) AS rows
FROM listen_events GROUP BY userId
"""


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-log rows per churn class, before rebalancing."""
    return value_counts(working_log(spark, tables_dir), "churn")


CLASS_BALANCE_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT churn, count(*) AS count FROM w GROUP BY churn ORDER BY count DESC, churn"""


def _raw_counts(col: str, order: str = "count_desc"):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return value_counts(raw_log(spark, tables_dir), col, order=order)

    return job


def events_by_auth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per authentication state."""
    return _raw_counts("auth")(spark, tables_dir)


def events_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per raw gender value, null a group of its own."""
    return _raw_counts("gender")(spark, tables_dir)


def events_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per subscription tier, tier descending (the pie-chart series)."""
    return _raw_counts("level", order="key_desc")(spark, tables_dir)


def events_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per page as stored; off-case or padded names are pages of their own."""
    return _raw_counts("page")(spark, tables_dir)


def events_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per HTTP status code."""
    return _raw_counts("status")(spark, tables_dir)


def _raw_count_sql(col: str, order: str) -> str:
    return f"SELECT {col}, count(*) AS count FROM listen_events GROUP BY {col} ORDER BY {order}"


EVENTS_BY_AUTH_SQL = _raw_count_sql("auth", "count DESC, auth NULLS FIRST")
EVENTS_BY_GENDER_SQL = _raw_count_sql("gender", "count DESC, gender NULLS FIRST")
EVENTS_BY_LEVEL_SQL = _raw_count_sql("level", "level DESC NULLS LAST")
EVENTS_BY_PAGE_SQL = _raw_count_sql("page", "count DESC, page NULLS FIRST")
EVENTS_BY_STATUS_SQL = _raw_count_sql("status", "count DESC, status NULLS FIRST")


def events_by_gender_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-log rows per gender, missing gender counted as U."""
    return value_counts(working_log(spark, tables_dir), "gender")


EVENTS_BY_GENDER_FILLED_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT gender, count(*) AS count FROM w GROUP BY gender ORDER BY count DESC, gender"""


def distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page values of the log, compared exactly; null is one value."""
    return distinct_values(raw_log(spark, tables_dir), "page")


DISTINCT_PAGES_SQL = "SELECT DISTINCT page FROM listen_events"


def parse_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state part of every distinct location text, with its row count."""
    counts = raw_log(spark, tables_dir).groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("location", state_of("location").alias("state"), "rows")


PARSE_LOCATIONS_SQL = """
SELECT location, string_split(location, ',')[2] AS state, count(*) AS rows
FROM listen_events GROUP BY location
"""


def distinct_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten distinct state parts ascending, null first, as a parsing spot check.

    Oversampling only repeats rows, so the distinct states of the oversampled log are
    those of the working log, which is read instead.
    """
    states = working_log(spark, tables_dir).select(state_of("location").alias("state"))
    return distinct_values(states, "state", limit=10).select(F.col("rank").cast("int"), "state")


DISTINCT_STATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY state ASC NULLS FIRST) AS INTEGER) AS rank, state
FROM (SELECT DISTINCT string_split(location, ',')[2] AS state FROM listen_events)
ORDER BY state ASC NULLS FIRST LIMIT 10
"""


def _agents(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {"os_raw": os_of("userAgent"), "browser_raw": browser_of("userAgent")}
    ).withColumns({"os": filled_os("os_raw"), "browser": filled_browser("browser_raw")})


def parse_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating system and browser of every distinct user-agent text, raw and filled."""
    counts = raw_log(spark, tables_dir).groupBy("userAgent").agg(F.count(F.lit(1)).alias("rows"))
    return _agents(counts).select("userAgent", "os_raw", "browser_raw", "os", "browser", "rows")


PARSE_USER_AGENTS_SQL = f"""
SELECT userAgent, os_raw, browser_raw, coalesce(os_raw, 'Undefined') AS os,
       CASE WHEN browser_raw IS NULL OR browser_raw = '' THEN 'Undefined' ELSE browser_raw END AS browser,
       rows
FROM (SELECT userAgent, {os_sql('userAgent')} AS os_raw, {browser_sql('userAgent')} AS browser_raw,
             count(*) AS rows
      FROM listen_events GROUP BY userAgent)
"""


def _oversampled_agent_counts(spark: SparkSession, tables_dir: str, attribute: str, name: str) -> DataFrame:
    """Oversampled rows per derived agent attribute, output as column ``name``.

    Rows are summed per user-agent text first, so the patterns run once per distinct
    text rather than once per event; a second small aggregate groups by attribute.
    """
    o, _ = weighted_oversampled_log(spark, tables_dir)
    per_agent = o.groupBy("userAgent").agg(F.sum("copies").alias("copies"))
    parts = _agents(per_agent).select(F.col(attribute).alias(name), "copies")
    return value_counts(parts, name, weight="copies")


def events_by_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oversampled rows per raw browser; '' and null are separate values."""
    return _oversampled_agent_counts(spark, tables_dir, "browser_raw", "browser")


def events_by_browser_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oversampled rows per browser after null and '' become Undefined."""
    return _oversampled_agent_counts(spark, tables_dir, "browser", "browser")


def events_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oversampled rows per operating system after null becomes Undefined ('' kept)."""
    return _oversampled_agent_counts(spark, tables_dir, "os", "os")


def _agent_count_sql(expr: str, name: str) -> str:
    return "WITH " + OVERSAMPLED_LOG_CTE + f"""
SELECT {expr} AS {name}, CAST(sum(copies) AS BIGINT) AS count
FROM o GROUP BY 1 ORDER BY count DESC, {name} NULLS FIRST"""


EVENTS_BY_BROWSER_SQL = _agent_count_sql(browser_sql("userAgent"), "browser")
EVENTS_BY_BROWSER_FILLED_SQL = _agent_count_sql(
    f"CASE WHEN {browser_sql('userAgent')} IS NULL OR {browser_sql('userAgent')} = '' "
    "THEN 'Undefined' ELSE " + browser_sql("userAgent") + " END",
    "browser",
)
EVENTS_BY_OS_SQL = _agent_count_sql(f"coalesce({os_sql('userAgent')}, 'Undefined')", "os")


def event_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit count, event time, UTC weekday (Sunday 1) and hour of every distinct ts."""
    ts = raw_log(spark, tables_dir).select("ts").distinct()
    return ts.select(
        "ts",
        epoch_digits("ts").alias("digits"),
        event_time("ts").alias("ts_date"),
        day_of_week("ts").alias("day_of_week"),
        hour_of_day("ts").alias("hour"),
    )


EVENT_TIME_PARTS_SQL = """
SELECT ts, CAST(length(CAST(ts AS VARCHAR)) AS INTEGER) AS digits,
       make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS ts_date,
       CAST(((ts // 86400000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
       CAST((ts // 3600000) % 24 AS INTEGER) AS hour
FROM (SELECT DISTINCT ts FROM listen_events)
"""


def ts_digit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows by the digit length of ts: 13 for milliseconds, 10 for seconds."""
    log = raw_log(spark, tables_dir)
    return log.groupBy(epoch_digits("ts").alias("digits")).agg(F.count(F.lit(1)).alias("rows"))


TS_DIGIT_COUNTS_SQL = """
SELECT CAST(length(CAST(ts AS VARCHAR)) AS INTEGER) AS digits, count(*) AS rows
FROM listen_events GROUP BY 1
"""


def songs_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song plays per UTC hour of the day; hours without plays are absent.

    Song rows are never churn rows, so the oversampled log has exactly the song rows
    of the working log, which is read instead.
    """
    w = working_log(spark, tables_dir).withColumn("hour", hour_of_day("ts"))
    return activity_by(w, "hour")


SONGS_BY_HOUR_SQL = """
SELECT CAST((ts // 3600000) % 24 AS INTEGER) AS hour, count(*) AS count
FROM listen_events WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""


def songs_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song plays per UTC day of the week, 1 = Sunday first."""
    w = working_log(spark, tables_dir).withColumn("day_of_week", day_of_week("ts"))
    return activity_by(w, "day_of_week")


SONGS_BY_WEEKDAY_SQL = """
SELECT CAST(((ts // 86400000) + 4) % 7 + 1 AS INTEGER) AS day_of_week, count(*) AS count
FROM listen_events WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""


def preview_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five log rows in time order (ties by user, session, item; nulls first)."""
    order = [F.col(c).asc_nulls_first() for c in ("ts", "userId", "sessionId", "itemInSession")]
    cols = ["userId", "sessionId", "itemInSession", "page", "ts"]
    out = preview(raw_log(spark, tables_dir), cols, 5, order)
    return out.select(F.col("rank").cast("int"), *cols)


PREVIEW_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, userId NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST)
            AS INTEGER) AS rank,
       userId, sessionId, itemInSession, page, ts
FROM listen_events
ORDER BY ts, userId NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST LIMIT 5
"""


def churn_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every churn event of the working log, repeats kept."""
    # Filtering on the churn pages themselves, rather than on the derived flag, lets
    # the predicate reach the Parquet scan and skip row groups without churn events.
    w = working_log(spark, tables_dir)
    return w.where(F.col("page").isin(list(CHURN_PAGES))).select("userId", "sessionId", "ts", "page", "level", "auth")


CHURN_EVENTS_SQL = "WITH " + WORKING_LOG_CTE + """
SELECT userId, sessionId, ts, page, level, auth FROM w WHERE churn = 1"""


def class_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both churn classes of the working log and the oversampling ratio."""
    return class_ratio_of(working_log(spark, tables_dir))


CLASS_RATIO_SQL = "WITH " + OVERSAMPLED_LOG_CTE + " SELECT n0, n1, ratio FROM r"


def oversample_churn_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working log with every churn row repeated ratio times (the oversampled log)."""
    w = working_log(spark, tables_dir)
    return oversample(w, ratio_of(w))


OVERSAMPLE_CHURN_EVENTS_SQL = "WITH " + OVERSAMPLED_LOG_CTE + """
SELECT auth, gender, length, level, location, page, sessionId, song, status, ts, userAgent, userId, churn
FROM (SELECT o.*, unnest(range(copies)) AS _k FROM o)"""


def class_balance_resampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per churn class after oversampling."""
    o, _ = weighted_oversampled_log(spark, tables_dir)
    return value_counts(o, "churn", weight="copies")


CLASS_BALANCE_RESAMPLED_SQL = "WITH " + OVERSAMPLED_LOG_CTE + """
SELECT churn, CAST(sum(copies) AS BIGINT) AS count FROM o GROUP BY churn ORDER BY count DESC, churn"""


def top_locations_resampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent locations of the oversampled log, with rank."""
    o, _ = weighted_oversampled_log(spark, tables_dir)
    counts = o.groupBy("location").agg(F.sum("copies").cast("bigint").alias("count"))
    top = ranked(counts, [F.col("count").desc(), F.col("location").asc_nulls_first()], limit=20)
    return top.select(F.col("rank").cast("int"), "location", "count")


TOP_LOCATIONS_RESAMPLED_SQL = "WITH " + OVERSAMPLED_LOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, location ASC NULLS FIRST) AS INTEGER) AS rank,
       location, count
FROM (SELECT location, CAST(sum(copies) AS BIGINT) AS count FROM o GROUP BY location)
ORDER BY count DESC, location ASC NULLS FIRST LIMIT 20"""


def sample_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 20% Bernoulli sample of log rows, for development on a subset."""
    return sample_rows(raw_log(spark, tables_dir), 0.2, 1234)
