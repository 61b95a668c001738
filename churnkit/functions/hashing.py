"""Deterministic hash buckets for keyed splits and samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key_text: Column | str, salt: str | None = None) -> Column:
    """First 8 hex digits of ``md5(key_text)`` read as an unsigned number (bigint).

    With a ``salt`` the digest is taken of ``salt:key_text``.  The value depends only
    on the key, never on partitioning or input order, so a split made with it is
    reproducible on any cluster.
    """
    text = F.col(key_text) if isinstance(key_text, str) else key_text
    if salt is not None:
        text = F.concat(F.lit(f"{salt}:"), text)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
