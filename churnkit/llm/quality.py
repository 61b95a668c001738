"""Graded text quality from an ordinal cumulative-link regression over hashed text features.

Ratings are grades 0, 1, 2 and so on.  One set of weights turns a text into a single strength;
ordered thresholds cut the strength into grades: ``P(grade <= k) = logistic(threshold_k -
strength)``.  From that follow an expected grade and the probability of the top grade, by which
texts are selected.

Features are the presence of words and of their first four and five bytes, and the shares of
three-byte shapes (letters, capitals, digits, spaces and each punctuation mark told apart), all
hashed.  Only words that differ clearly between grades (a chi-square test) get a weight, since
rare words would be learned by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.storage import read_corpus
from churnkit.llm.textbytes import Texts, runs, sequence_hashes, slices, span_hashes

WORDS = 1 << 17
SHAPES = 1 << 12
_WORD_VALUE = 0.5
_SHAPE_VALUE = 6.0
_GROUP = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TOKEN = np.zeros(256, bool)
_TOKEN[48:58] = _TOKEN[65:91] = _TOKEN[97:123] = _TOKEN[128:] = True
# 1: small or non-ASCII letter, 2: capital, 3: digit; every other byte is a shape of its own.
_SHAPE = np.arange(256, dtype=np.uint64) + np.uint64(10)
_SHAPE[97:123] = _SHAPE[128:] = 1
_SHAPE[65:91] = 2
_SHAPE[48:58] = 3


@dataclass(frozen=True)
class GradeModel:
    """Weights of all hashed features, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word features and their text, shape features and their text."""
    starts, ends = runs(_TOKEN[texts.data], texts.offsets)
    of = np.searchsorted(texts.offsets, starts, "right") - 1
    low = _LOWER[texts.data]
    hashes = [span_hashes(low, starts, ends)]
    hashes += [span_hashes(low, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in (4, 5)]
    shapes = sequence_hashes(_SHAPE[texts.data], 3)
    at = np.arange(len(shapes))
    shape_of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(shapes)]
    within = at + 3 <= texts.offsets[1:][shape_of] if len(shapes) else np.zeros(0, bool)
    return (
        (np.concatenate(hashes) & np.uint64(WORDS - 1)).astype(np.int64),
        np.tile(of, len(hashes)),
        (shapes[within] & np.uint64(SHAPES - 1)).astype(np.int64),
        shape_of[within],
    )


def train(
    examples: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]],
    epochs: int = 10,
    rate: float = 0.5,
    least_difference: float = 30.0,
    seed: int = 1,
) -> GradeModel | None:
    """Fit on ``(grade, distinct word features, shape features, shape counts)``.

    ``least_difference`` is the chi-square value from which a word feature is used.  Returns
    ``None`` when fewer than two grades occur, as nothing can be told apart then.
    """
    examples = sorted(examples, key=lambda e: (e[0], e[1].tobytes(), e[2].tobytes()))
    grades = np.array([e[0] for e in examples], int)
    if len(set(grades.tolist())) < 2:
        return None
    top = int(grades.max())
    seen = np.stack(
        [np.bincount(np.concatenate([e[1] for e in examples if e[0] == g] or [np.zeros(0, int)]), minlength=WORDS) for g in range(top + 1)]
    ).astype(float)
    size = np.bincount(grades, minlength=top + 1).astype(float)

    def difference(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        share = counts.sum(0) / max(sizes.sum(), 1)
        expected = share * sizes[:, None]
        return ((counts - expected) ** 2 / np.maximum(expected, 1e-9)).sum(0) / np.maximum(1 - share, 1e-3)

    used = np.max([difference(seen[g:], size[g:]) for g in range(top)], axis=0) >= least_difference
    rows = []
    for grade, found, shapes, counts in examples:
        found = found[used[found]]
        values = np.concatenate((np.full(len(found), _WORD_VALUE), _SHAPE_VALUE * np.sqrt(counts / max(counts.sum(), 1))))
        rows.append((grade, np.concatenate((found, shapes + WORDS)), values))
    weights, squares = np.zeros(WORDS + SHAPES), np.full(WORDS + SHAPES, 1e-3)
    below = np.clip(np.cumsum(size)[:-1] / size.sum(), 0.01, 0.99)
    thresholds = np.log(below / (1 - below))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            grade, at, values = rows[i]
            under = _logistic(thresholds - weights[at] @ values)
            low, high = under[grade - 1] if grade else 0.0, under[grade] if grade < top else 1.0
            p = max(high - low, 1e-9)
            low_slope, high_slope = low * (1 - low) / p, high * (1 - high) / p
            step = (high_slope - low_slope) * values
            squares[at] += step * step
            weights[at] -= rate * step / np.sqrt(squares[at])
            if grade < top:
                thresholds[grade] += 0.05 * high_slope
            if grade:
                thresholds[grade - 1] -= 0.05 * low_slope
            thresholds.sort()
    return GradeModel(weights, thresholds)


def sample_examples(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", most: int = 6000) -> list:
    """Features of at most ``most`` rated texts, drawn by a hash of ``key``.

    ``ratings`` holds ``(key, grade)``.  The drawn ratings are few by construction and are
    broadcast, so that only their texts are worked on.
    """
    rated = ratings.where(F.col(key).isNotNull() & F.col("grade").isNotNull()).select(key, "grade")
    drawn = rated.orderBy(F.xxhash64(F.col(key), F.lit("grade")), key).limit(most)
    chosen = docs.select(key, "text").join(F.broadcast(drawn), key).select("grade", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = batch.column("grade").to_pylist()
            for rows, texts in slices(batch.column("text")):
                found, of, shapes, shape_of = _features(texts)
                out = []
                for i in range(len(texts)):
                    s, n = np.unique(shapes[shape_of == i], return_counts=True)
                    out.append((grades[rows.start + i], *(x.astype("<i4").tobytes() for x in (np.unique(found[of == i]), s, n))))
                kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)], ["grade", "words", "shapes", "counts"]
                )

    rows = chosen.withColumn("grade", F.col("grade").cast("int")).mapInArrow(
        count, "grade int, words binary, shapes binary, counts binary"
    )
    return [(r["grade"], *(np.frombuffer(r[k], "<i4") for k in ("words", "shapes", "counts"))) for r in rows.collect()]


def strengths(texts: Texts, model: GradeModel) -> np.ndarray:
    """The strength of each text; 0 for one without any feature."""
    found, of, shapes, shape_of = _features(texts)
    used = model.weights[found] != 0
    pairs = np.unique(of[used] * WORDS + found[used])
    out = _WORD_VALUE * np.bincount(pairs // WORDS, model.weights[pairs % WORDS], len(texts))
    edges = np.searchsorted(shape_of, np.arange(0, len(texts) + _GROUP, _GROUP))
    for k in range(len(edges) - 1):  # a dense table of counts for some hundred texts at a time
        first, last = k * _GROUP, min((k + 1) * _GROUP, len(texts))
        part = slice(edges[k], edges[k + 1])
        counts = np.bincount((shape_of[part] - first) * SHAPES + shapes[part], minlength=(last - first) * SHAPES)
        counts = counts.reshape(last - first, SHAPES)
        share = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
        out[first:last] += _SHAPE_VALUE * (share @ model.weights[WORDS:])
    return out


def _judged(column: pa.Array, model: GradeModel) -> tuple[np.ndarray, np.ndarray]:
    strength = np.concatenate([strengths(t, model) for _, t in slices(column)] or [np.zeros(0)])
    above = 1 - _logistic(model.thresholds[None, :] - strength[:, None])
    return above.sum(axis=1), above[:, -1]


def graded(docs: DataFrame, model: GradeModel | None, key: str = "doc_id", least: float = 0.4) -> DataFrame:
    """``(key, expected_grade, top_probability, kept)`` of every row's whole text.

    A row is kept when its top grade is at least ``least`` likely.  A null text counts as empty,
    and an empty one is judged by the thresholds alone.  Without a model nothing is rejected and
    both numbers are null.
    """
    rows = docs.select(F.col(key).alias("key"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value is None:
                nothing = pa.nulls(batch.num_rows, pa.float64())
                out = [nothing, nothing, pa.array(np.ones(batch.num_rows, bool))]
            else:
                grade, top = _judged(batch.column("text"), shared.value)
                out = [pa.array(grade), pa.array(top), pa.array(top >= least)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *out], names=["key", "expected_grade", "top_probability", "kept"])

    schema = T.StructType([rows.schema["key"]])
    schema = schema.add("expected_grade", "double").add("top_probability", "double").add("kept", "boolean")
    return rows.mapInArrow(judge, schema).withColumnRenamed("key", key)


def select_good(docs: DataFrame, model: GradeModel | None, least: float = 0.4) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``graded`` would keep."""
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch if shared.value is None else batch.filter(pa.array(_judged(batch.column(at), shared.value)[1] >= least))

    return docs.mapInArrow(choose, docs.schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no labels: 0 poor text, 1 good but toxic text, 2 good and clean text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def fitted_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> GradeModel | None:
    """A model learned from the labelled documents among ``docs``."""
    return train(sample_examples(docs, ratings_of(read_corpus(spark, tables_dir, "labels"))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade, probability of the top grade and verdict for every document."""
    docs = read_corpus(spark, tables_dir)
    return graded(docs, fitted_model(spark, docs, tables_dir))
