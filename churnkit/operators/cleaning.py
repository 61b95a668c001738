"""Projection, parsing, churn labelling and fill rules of the working log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions import parse_user_id

# The twelve columns of the log that feature building works with.
WORKING_COLUMNS = (
    "auth",
    "gender",
    "length",
    "level",
    "location",
    "page",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)
# Pages that mark a churn event: a confirmed cancellation or a submitted downgrade.
CHURN_PAGES = ("Cancellation Confirmation", "Submit Downgrade")
# Value given to a missing gender.
UNKNOWN_GENDER = "U"


def select_events(df: DataFrame, cols: Iterable[str] = WORKING_COLUMNS) -> DataFrame:
    """Keep the working columns, in the given order."""
    return df.select(*cols)


def with_parsed_user_id(df: DataFrame, col: str = "userId", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the raw user id text by its int value, null if malformed."""
    return df.withColumn(out or col, parse_user_id(col))


def churn_flag(page: Column | str = "page", pages: Iterable[str] = CHURN_PAGES) -> Column:
    """Int 1 when the page is exactly one of ``pages`` (case and spaces matter), else 0."""
    p = F.col(page) if isinstance(page, str) else page
    return F.when(p.isin(list(pages)), F.lit(1)).otherwise(F.lit(0))


def label_churn(df: DataFrame, pages: Iterable[str] = CHURN_PAGES, page_col: str = "page", out: str = "churn") -> DataFrame:
    """Add the event-level churn flag; a null page gives 0."""
    return df.withColumn(out, churn_flag(page_col, pages))


def fill_missing(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls of the given columns by their default value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def fill_blank(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace empty-text values of the given columns by their default value."""
    return df.withColumns(
        {c: F.when(F.col(c) == "", F.lit(v)).otherwise(F.col(c)) for c, v in defaults.items()}
    )


def filter_events(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Filter by a Column predicate or a SQL condition string."""
    return df.where(predicate)


def working_events(log: DataFrame) -> DataFrame:
    """The working log: twelve columns, parsed user id, churn flag, gender filled with U.

    One output row per input row; repeats are kept.  Columns: auth, gender, length,
    level, location, page, sessionId, song, status, ts, userAgent, userId (int),
    churn (int).
    """
    w = select_events(log)
    w = with_parsed_user_id(w)
    w = label_churn(w)
    return fill_missing(w, {"gender": UNKNOWN_GENDER})
