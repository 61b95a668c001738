"""Class ratio, oversampling, random samples and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions import hash_bucket


def class_ratio(df: DataFrame, label: str = "churn") -> DataFrame:
    """One row: n0, n1 and ratio = floor(n0 / n1), at least 1, and 1 when n1 is 0.

    A single aggregate with map-side partial counts; its result is one row whatever
    the size of the input.
    """
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    ratio = F.when(F.col("n1") == 0, F.lit(1)).otherwise(
        F.greatest(F.expr("n0 div n1"), F.lit(1))
    )
    return counts.select("n0", "n1", ratio.cast("bigint").alias("ratio"))


def ratio_of(df: DataFrame, label: str = "churn") -> int:
    """The oversampling ratio as a Python int (runs the one-row aggregate)."""
    return int(class_ratio(df, label).first()["ratio"])


def copies(ratio: int, label: str = "churn") -> Column:
    """How many times a row appears after oversampling: ``ratio`` for class 1, else 1."""
    return F.when(F.col(label) == 1, F.lit(int(ratio))).otherwise(F.lit(1))


def with_copies(df: DataFrame, ratio: int, label: str = "churn", out: str = "copies") -> DataFrame:
    """Add the oversampling multiplicity of each row as a weight column.

    Aggregates over the oversampled log (counts, dictionaries, per-user measures)
    sum this weight instead of materialising the copies, so they read the log once
    and shuffle nothing extra.
    """
    return df.withColumn(out, copies(ratio, label))


def replicate(df: DataFrame, n: Column | int) -> DataFrame:
    """Emit each row ``n`` times (a per-row count or a constant); a narrow Generate."""
    times = F.lit(int(n)) if isinstance(n, int) else n
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).drop("_copy")


def oversample(df: DataFrame, ratio: int, label: str = "churn") -> DataFrame:
    """Class 0 rows once and class 1 rows ``ratio`` times in total; repeats multiply alike.

    The rows of the result are ``n0 + ratio * n1``.  With ratio 1 the input is
    returned unchanged.
    """
    if int(ratio) <= 1:
        return df
    return replicate(df, copies(ratio, label))


def sample_rows(df: DataFrame, fraction: float = 0.2, seed: int = 1234, key: str | None = None) -> DataFrame:
    """Seeded sample without replacement.

    Without ``key`` each row is kept independently with probability ``fraction``
    (Bernoulli sampling, narrow, no shuffle).  With ``key`` whole keys are kept or
    dropped by the MD5 bucket of ``seed:key``, which gives the same sample on any
    cluster and input order, and keeps all rows of a kept key together.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    bucket = hash_bucket(F.col(key).cast("string"), salt=str(seed))
    return df.where(bucket < F.lit(int(fraction * 2**32)))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return a.unionByName(b)


# Most copies that one row stands for after a split; rows with more are dealt over several.
COPIES_PER_ROW = 10_000


def with_random_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    names: Sequence[str] = ("train", "test"),
    seed: int = 1234,
    out: str = "split",
    copies: str | None = None,
) -> DataFrame:
    """Assign every row independently to one part, with probabilities ``weights``.

    The draw is ``rand(seed)``, which is only reproducible over a fixed input order,
    so callers that reuse the assignment should checkpoint the result.

    ``copies`` names a column that says how many equal rows a row stands for.  Each of them
    is drawn on its own, and the result has a row per part with the number that fell to it.
    """
    total = float(sum(weights))
    if copies is not None:
        return _split_copies(df, [w / total for w in weights], names, seed, out, copies)
    u = F.rand(seed)
    expr = None
    bound = 0.0
    for w, name in list(zip(weights, names))[:-1]:
        bound += w / total
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[len(weights) - 1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def _split_copies(df: DataFrame, shares: Sequence[float], names: Sequence, seed: int, out: str, copies: str) -> DataFrame:
    n, k = F.col(copies).cast("bigint"), F.lit(COPIES_PER_ROW)
    rows = df.where(n > 0).withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, k.cast("bigint"))))
    some = F.sequence(F.lit(1), F.least(n - F.col("_from"), k).cast("int"))
    rows = rows.withColumn("_draws", F.transform(some, lambda _: F.rand(seed)))

    def part(name, low: float, high: float) -> Column:
        drawn = F.size(F.filter("_draws", lambda u: (u >= low) & (u < high)))
        return F.struct(F.lit(name).alias(out), drawn.cast("bigint").alias(copies))

    # The last part takes what rounding leaves.
    bounds = [sum(shares[:i]) for i in range(len(shares))] + [2.0]
    parts = [part(name, bounds[i], bounds[i + 1]) for i, name in enumerate(names)]
    kept = [c for c in df.columns if c != copies]
    return rows.select(*kept, F.inline(F.array(*parts))).where(F.col(copies) > 0)


def key_split(
    key_text: Column | str,
    train_percent: int = 80,
    salt: str | None = None,
) -> tuple[Column, Column]:
    """Bucket and train/test part of a key, from the MD5 hash of its text.

    Every row of one key lands in the same part, independent of input order,
    partitioning and other keys.
    """
    bucket = hash_bucket(key_text, salt)
    part = F.when(F.pmod(bucket, F.lit(100)) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))
    return bucket, part


def split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 1234,
    key: str | None = None,
) -> list[DataFrame]:
    """Split rows into parts with the given relative weights.

    Without ``key`` rows are assigned independently at random (``randomSplit``,
    which sorts within partitions to stay consistent across the parts).  With
    ``key`` whole keys are assigned by the MD5 bucket of ``seed:key``, so every row
    of a key lands in one part on any cluster and input order.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    bucket = hash_bucket(F.col(key).cast("string"), salt=str(seed)) / F.lit(float(2**32))
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        high = 1.0 if i == len(weights) - 1 else low + w / total
        parts.append(df.where((bucket >= F.lit(low)) & (bucket < F.lit(high)) if i < len(weights) - 1 else bucket >= F.lit(low)))
        low = high
    return parts
