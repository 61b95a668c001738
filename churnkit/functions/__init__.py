"""Column expressions (``Column -> Column``) used by the operators.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from churnkit.functions.agents import browser_of, filled_browser, filled_os, os_of
from churnkit.functions.hashing import hash_bucket
from churnkit.functions.ids import parse_user_id
from churnkit.functions.locations import region_code, state_of
from churnkit.functions.times import (
    day_of_week,
    epoch_day,
    epoch_digits,
    event_time,
    hour_of_day,
    is_millis,
)

__all__ = [
    "browser_of",
    "day_of_week",
    "epoch_day",
    "epoch_digits",
    "event_time",
    "filled_browser",
    "filled_os",
    "hash_bucket",
    "hour_of_day",
    "is_millis",
    "os_of",
    "parse_user_id",
    "region_code",
    "state_of",
]
