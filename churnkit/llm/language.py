"""Language identification from averaged embeddings of hashed subwords.

A text is folded to lower case and everything but letters becomes a gap.  Every 2, 3 and 4
letters in a row (with the gap as mark of a word's edge) hash to a row of an embedding table;
a text is the mean of its rows, and a linear softmax names the language.  Embeddings and
softmax are trained together by stochastic gradient descent in numpy.  Labelled texts held
back from the fit set the softmax temperature and the score below which a text is rejected.

Once trained, embeddings times softmax weights is one small table of scores per subword, so
whole texts are labelled by table look-ups in the tasks.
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
from churnkit.llm.textbytes import Texts, slices

BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
UNKNOWN = "und"
_GAP = 32
_fold = np.zeros(0, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword and language, calibrated.

    ``reject_below`` is the probability that all but ``rejected_share`` of the rightly labelled
    texts kept back from training reach.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float


def _folding() -> np.ndarray:
    """For each code point its lower-case letter, or the gap."""
    global _fold
    if not len(_fold):
        _fold = np.full(0x110000, _GAP, np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                low = c.lower()
                _fold[i] = ord(low) if len(low) == 1 else i
    return _fold


def _subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each subword (``BUCKETS`` for none), where each text starts, and if it has letters."""
    lengths = np.diff(texts.offsets)
    spaced = np.full(len(texts.data) + len(texts), _GAP, np.uint8)
    spaced[np.arange(len(texts.data)) + np.repeat(np.arange(len(texts)), lengths)] = texts.data
    lead = np.concatenate(([0], np.cumsum((spaced & 0xC0) != 0x80)))
    starts = lead[texts.offsets[:-1] + np.arange(len(texts))]
    points = np.frombuffer(spaced.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    x = _folding()[points]
    letter = x != _GAP
    has_letter = np.logical_or.reduceat(letter, starts)
    x = np.concatenate((x, np.full(max(ORDERS), _GAP, np.uint32)))
    letter = np.concatenate((letter, np.zeros(max(ORDERS), bool)))
    n = len(points)
    out = np.full((len(ORDERS), n), BUCKETS, np.int32)
    for row, order in enumerate(ORDERS):
        h = np.full(n, order, np.uint32)
        for k in range(order):
            h = (h ^ x[k : n + k]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
        inner = letter[:n] | letter[1 : n + 1] if order == 2 else letter[1 : n + 1]
        for k in range(2, order - 1):
            inner = inner & letter[k : n + k]
        out[row] = np.where(inner, h & np.uint32(BUCKETS - 1), BUCKETS)
    return out, starts, has_letter


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    examples: list[tuple[str, np.ndarray, np.ndarray]],
    dimensions: int = 16,
    epochs: int = 8,
    rate: float = 0.5,
    rejected_share: float = 0.01,
    seed: int = 1,
) -> LanguageModel | None:
    """Fit on ``(language, subword buckets, counts)``; ``None`` without any example.

    Every fifth example is kept back to calibrate.  Examples are sorted first, so their order
    does not matter.
    """
    if not examples:
        return None
    examples = sorted(examples, key=lambda e: (e[0], e[1].tobytes(), e[2].tobytes()))
    languages = tuple(sorted({e[0] for e in examples}))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    labels = np.array([languages.index(e[0]) for e in examples])
    fit = np.array([i for i in range(len(examples)) if i % 5 or len(examples) < 5])
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(fit):
            _, at, counts = examples[i]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ embeddings[at]
            error = _softmax(mean @ weights + bias).astype(np.float32)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * np.float32(0.1) * error
            # Each subword moves by its share of the text, scaled so that rare ones learn too.
            embeddings[at] -= step * np.sqrt(share)[:, None] * back
    table = np.vstack((embeddings @ weights, np.zeros(len(languages), np.float32)))
    kept = np.array([i for i in range(len(examples)) if i % 5 == 0])
    raw = np.stack([(examples[i][2] / examples[i][2].sum()) @ table[examples[i][1]] + bias for i in kept])
    truth = labels[kept]

    def loss(t: float) -> float:
        return float(-np.log(_softmax(raw / t)[np.arange(len(kept)), truth] + 1e-12).mean())

    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    sure = _softmax(raw / temperature)
    right = sure.argmax(axis=1) == truth
    reject_below = float(np.quantile(sure.max(axis=1)[right], rejected_share)) if right.any() else 0.0
    return LanguageModel(languages, table, bias, float(temperature), reject_below)


def sample_examples(
    labelled: DataFrame, key: str, per_language: int
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Subword counts of about ``per_language`` texts of each language, drawn by a hash of ``key``.

    The driver gets at most twice ``per_language`` examples of a language, none longer than the
    number of buckets.  Counting languages reads no text; only chosen texts are read.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return []
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(draw < rates[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for rows, texts in slices(batch.column("text")):
                found, starts, has_letter = _subwords(texts)
                ends = np.append(starts[1:], found.shape[1])
                out = []
                for i in np.flatnonzero(has_letter):
                    at, n = np.unique(found[:, starts[i] : ends[i]], return_counts=True)
                    seen = at < BUCKETS
                    out.append((langs[rows.start + i], at[seen].astype("<i4").tobytes(), n[seen].astype("<i4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.string(), pa.binary(), pa.binary()))],
                    ["lang", "buckets", "counts"],
                )

    rows = chosen.mapInArrow(count, "lang string, buckets binary, counts binary").collect()
    taken: dict[str, int] = {}
    out = []
    for r in sorted(rows, key=lambda r: (r["lang"], bytes(r["buckets"]))):
        taken[r["lang"]] = taken.get(r["lang"], 0) + 1
        if taken[r["lang"]] <= 2 * per_language:
            out.append((r["lang"], np.frombuffer(r["buckets"], "<i4"), np.frombuffer(r["counts"], "<i4")))
    return out


def predict(texts: Texts, model: LanguageModel | None) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language (-1: no letter or no model) and its calibrated probability."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if model is None or not len(texts):
        return best, score
    found, starts, has_letter = _subwords(texts)
    at_each = model.table.take(found[0], axis=0)
    for row in found[1:]:
        at_each += model.table.take(row, axis=0)
    total = np.add.reduceat(at_each, starts, axis=0)
    seen = np.add.reduceat((found < BUCKETS).sum(axis=0, dtype=np.int32), starts)
    sure = _softmax((total / np.maximum(seen, 1)[:, None] + model.bias) / model.temperature)
    best[has_letter] = sure.argmax(axis=1)[has_letter]
    score[has_letter] = sure.max(axis=1)[has_letter]
    return best, score


def identify(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Label every row's whole text.

    Returns the ``keep`` columns with ``lang_pred`` (``und`` for a null text or one without a
    letter, or when nothing could be learned), ``score`` (0 then) and ``accepted`` (the score
    reaches the model's rejection level).  Other columns of ``docs`` are not read.
    """
    source = docs.select(*keep, F.col("text").alias("_text"))
    schema = T.StructType(
        [*docs.select(*keep).schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*(model.languages if model else ()), UNKNOWN], object)
        for batch in batches:
            got = [predict(texts, model) for _, texts in slices(batch.column("_text"))]
            best = np.concatenate([g[0] for g in got] or [np.zeros(0, int)])
            score = np.concatenate([g[1] for g in got] or [np.zeros(0)])
            accepted = (best >= 0) & (score >= (model.reject_below if model else 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)],
                names=schema.names,
            )

    return source.mapInArrow(label, schema)


def document_languages(spark: SparkSession, tables_dir: str, per_language: int = 500) -> DataFrame:
    """Language of every document, with a fifth of the labelled documents held out.

    Documents whose ``crc32(doc_id)`` leaves no remainder by five are never learned from, so
    the result measures accuracy on them.
    """
    docs = read_corpus(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(sample_examples(docs.where(~held_out), "doc_id", per_language))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
