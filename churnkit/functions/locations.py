"""State and region codes from a ``Place, ST`` location text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_of(location: Column | str) -> Column:
    """Text between the first and the second comma (or the end), untrimmed.

    ``'Ashmor, TX'`` gives ``' TX'`` and ``'A, B, C'`` gives ``' B'``; a null location
    or one without a comma gives null.  ``get`` returns null for a missing part
    instead of raising under ANSI mode.
    """
    return F.get(F.split(_col(location), ","), 1)


def region_code(state: Column | str) -> Column:
    """The first state code of a state part: white space trimmed, cut before the first ``-``.

    ``' KY-IN'`` gives ``'KY'``; null stays null.
    """
    return F.substring_index(F.regexp_replace(_col(state), r"^\s+|\s+$", ""), "-", 1)
