"""Operating system and browser from a user-agent text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that decide the os and browser of a user agent.  The browser pattern takes
# the last product token before the end of the text (an optional literal double quote
# may close it), so a Chrome agent that ends in "Safari/537.36" reads as Safari; the
# dot is deliberately unescaped and stands for any character, line breaks included.
OS_PATTERN = r"\((\w+);?\s+"
BROWSER_PATTERN = r'(?s)\s(\w+)/\d+.\d+"?\z'
# Value given to an os or browser that could not be determined.
UNDEFINED = "Undefined"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def os_of(user_agent: Column | str, pattern: str = OS_PATTERN) -> Column:
    """First word after an opening parenthesis; ``''`` without a match, null for null."""
    return F.regexp_extract(_col(user_agent), pattern, 1)


def browser_of(user_agent: Column | str, pattern: str = BROWSER_PATTERN) -> Column:
    """Last product token of the agent; ``''`` without a match, null for null."""
    return F.regexp_extract(_col(user_agent), pattern, 1)


def filled_os(os_raw: Column | str) -> Column:
    """Null becomes ``Undefined``; an empty os stays ``''``."""
    return F.coalesce(_col(os_raw), F.lit(UNDEFINED))


def filled_browser(browser_raw: Column | str) -> Column:
    """Null and ``''`` become ``Undefined``."""
    b = _col(browser_raw)
    return F.when(b.isNull() | (b == ""), F.lit(UNDEFINED)).otherwise(b)
