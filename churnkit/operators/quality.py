"""Data-quality rules and redelivery removal for the activity log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions import is_millis, parse_user_id
from churnkit.operators.caching import ROWS_PER_PARTITION

# Every page name of the service's log, exactly as written.
KNOWN_PAGES = (
    "NextSong",
    "Thumbs Up",
    "Thumbs Down",
    "Home",
    "Add to Playlist",
    "Add Friend",
    "Roll Advert",
    "Logout",
    "Downgrade",
    "Submit Downgrade",
    "Upgrade",
    "Submit Upgrade",
    "Settings",
    "Save Settings",
    "Help",
    "About",
    "Error",
    "Cancel",
    "Cancellation Confirmation",
    "Login",
    "Register",
    "Submit Registration",
)
RULES = (
    "user_null",
    "user_anonymous",
    "user_malformed",
    "session_null",
    "page_null",
    "page_unknown",
    "ts_not_millis",
    "repeated",
)


def _collapse(
    df: DataFrame, cols: Sequence[str], collapse: Callable[[DataFrame], DataFrame], rows_per_task: int
) -> DataFrame:
    """Apply ``collapse``, an aggregate by ``cols``, in tasks that hold about ``rows_per_task`` rows.

    An aggregate that finds few equal rows holds nearly all rows of its task, and a compressed
    file has millions in one task.  A large table is therefore dealt by its values first.  Values
    that fill a task alone are collapsed where they are read, which leaves one row per task.
    """
    # Spark normalises fractions before it groups by them, so it would deal them once more.
    exact = [c for c, kind in df.select(*cols).dtypes if kind not in ("double", "float")]
    if not exact or df.count() <= rows_per_task * df.sparkSession.sparkContext.defaultParallelism:
        return collapse(df)
    value = F.xxhash64(*exact)
    sizes = df.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    many = F.collect_list(F.when(F.col("n") > rows_per_task, F.col("value")))
    total, often = sizes.agg(F.sum("n"), many).first()
    dealt = collapse(df.where(~value.isin(often)).repartition(-(-total // rows_per_task), *exact))
    return dealt.unionByName(collapse(df.where(value.isin(often)))) if often else dealt


def dedupe(df: DataFrame, cols: Sequence[str] | None = None, rows_per_task: int = ROWS_PER_PARTITION) -> DataFrame:
    """One row per distinct row (nulls equal, text compared exactly).

    A task holds about ``rows_per_task`` rows however large the table is.
    """
    keys = list(cols) if cols is not None else df.columns
    return _collapse(df, keys, lambda rows: rows.dropDuplicates(keys), rows_per_task)


def rule_violations(log: DataFrame, rows_per_task: int = ROWS_PER_PARTITION) -> DataFrame:
    """Rows breaking each data-quality rule, one row per rule (0 when none break it).

    One aggregate over distinct rows with their multiplicity: rules are functions of
    the row, so each distinct row contributes its multiplicity to the rules it breaks,
    and ``repeated`` is the sum of multiplicities minus one.  A task holds about
    ``rows_per_task`` rows however large the log is.
    """
    cols = log.columns
    grouped = _collapse(log, cols, lambda rows: rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")), rows_per_task)
    uid, page, sess, ts = F.col("userId"), F.col("page"), F.col("sessionId"), F.col("ts")
    n = F.col("_n")
    checks = {
        "user_null": uid.isNull(),
        "user_anonymous": uid == "",
        "user_malformed": uid.isNotNull() & (uid != "") & parse_user_id(uid).isNull(),
        "session_null": sess.isNull(),
        "page_null": page.isNull(),
        "page_unknown": page.isNotNull() & ~page.isin(list(KNOWN_PAGES)),
        "ts_not_millis": ~is_millis(ts),
    }
    sums = [
        F.coalesce(F.sum(F.when(cond, n).otherwise(0)), F.lit(0)).cast("bigint").alias(rule)
        for rule, cond in checks.items()
    ]
    sums.append(F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated"))
    totals = grouped.agg(*sums)
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in RULES])
    return totals.select(F.inline(pairs))
