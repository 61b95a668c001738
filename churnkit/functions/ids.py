"""User id parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, with optional surrounding ASCII
# white space; full-width digits, letters and decimal points do not match.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def parse_user_id(c: Column | str) -> Column:
    """Parse a raw user id text to an int.

    Surrounding white space is ignored; an optional sign and ASCII digits within the
    int range give that int.  Null, ``''``, decimals such as ``'1000123.0'``, letters
    and full-width digits give null.  Never raises, also under ANSI mode.
    """
    col = F.col(c) if isinstance(c, str) else c
    # One pattern both checks the text and extracts the digits ('' without a match),
    # and try_cast turns '' and out-of-range values into null.
    return F.regexp_extract(col, _INTEGER_TEXT, 1).try_cast("int")
