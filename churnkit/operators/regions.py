"""US Census regions of log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions import region_code, state_of


def with_region(df: DataFrame, regions: DataFrame, location_col: str = "location", out: str = "region") -> DataFrame:
    """Add the region of each row's location: trimmed state, cut before the first ``-``.

    The code is matched exactly (case matters); an unknown code or a location
    without a state gives null.  Spark broadcasts the region table when it is small; a left
    join keeps every row of ``df``.
    """
    lookup = regions.select(F.col("state").alias("_code"), F.col("region").alias(out))
    keyed = df.withColumn("_code", region_code(state_of(location_col)))
    return keyed.join(lookup, "_code", "left").drop("_code")
