"""Quality rules: plain counts per text, and how much more a text looks like trusted texts.

Trusted texts and the whole corpus each give a distribution of hashed byte triples.  A text's
score is the mean, over its triples, of the log of the ratio between the two: above zero it
reads like trusted texts, far below zero like what they lack.  The same cut holds for every
text.  Both distributions are counted over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.members import likely_members
from churnkit.llm.storage import read_corpus
from churnkit.llm.textbytes import WHITE, Texts, mixed, runs, sequence_hashes, slices, span_hashes, words

BUCKETS = 1 << 15
LEAST_SCORE = -0.25
_UNIT = 1 << 24
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _summed(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The five counts of each text.

    ``n_dup_lines`` are lines with a word that equal an earlier line; ``n_repeat_words`` are words
    inside a three-word window that the text has more than once.
    """
    data, offsets = texts.data, texts.offsets
    n = len(texts)
    starts, ends, first = words(texts)
    of = np.repeat(np.arange(n), np.diff(first))
    solid = ~WHITE[data]
    out = {
        "n_words": np.diff(first),
        "word_chars": _summed(solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _summed(_SYMBOL[data], offsets),
    }
    line_starts, line_ends = runs(data != 10, offsets)
    filled = np.concatenate(([0], np.cumsum(solid, dtype=np.int64)))
    has_word = filled[line_ends] > filled[line_starts]
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_of = np.searchsorted(offsets, line_starts, "right") - 1
    keys = mixed(span_hashes(data, line_starts, line_ends) + line_of.astype(np.uint64))
    _, earliest = np.unique(keys, return_index=True)
    out["n_dup_lines"] = np.bincount(line_of, minlength=n) - np.bincount(line_of[earliest], minlength=n)

    windows = sequence_hashes(span_hashes(data, starts, ends), 3)
    same_text = np.flatnonzero(of[: len(windows)] == of[2:]) if len(windows) else np.zeros(0, int)
    keys = mixed(windows[same_text] + of[same_text].astype(np.uint64))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[same_text[again] + k] = True
    out["n_repeat_words"] = np.bincount(of[covered], minlength=n)
    return out


def _triples(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each three bytes in a row, and whether they lie in one text."""
    buckets = (sequence_hashes(texts.data.astype(np.uint64), 3) & np.uint64(BUCKETS - 1)).astype(np.int32)
    inside = np.ones(len(buckets), bool)
    for k in (1, 2):
        last = texts.offsets[1:] - k
        inside[last[(last >= 0) & (last < len(buckets))]] = False
    return buckets, inside


def corpus_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``.

    Each task sends one number per bucket, Spark adds them up, and the driver gets ``BUCKETS``
    numbers whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                buckets, inside = _triples(texts)
                total += np.bincount(buckets[inside], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for r in docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of the ratio of two smoothed distributions; all zero when nothing is trusted."""
    if not trusted.sum() or not corpus.sum():
        return np.zeros(BUCKETS, np.float32)
    share = [(x + 1) / (x.sum() + BUCKETS) for x in (trusted, corpus)]
    return np.log(share[0] / share[1]).astype(np.float32)


def judged(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", least: float = LEAST_SCORE) -> DataFrame:
    """Counts, score and verdict of every row's whole text.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows (so null
    and empty texts fail).  ``kept``: the base passes and the score reaches ``least``.  Every row
    gives one row, and repeated rows give the same.
    """
    rows = docs.select(F.col(key).alias("key"), "text")
    # Whole numbers, so that a sum does not depend on what stands before it.
    shared = docs.sparkSession.sparkContext.broadcast(np.round(ratios.astype(np.float64) * _UNIT).astype(np.int64))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch.column("text")):
                counts = text_counts(texts)
                buckets, inside = _triples(texts)
                edges = np.minimum(texts.offsets, len(buckets))
                score = _summed(np.where(inside, shared.value[buckets], 0), edges) / np.maximum(_summed(inside, edges), 1) / _UNIT
                n_words = counts["n_words"]
                failed = (n_words < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * n_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part.start : part.stop],
                        *[pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                        *[pa.array(x) for x in (score, failed, ~failed & (score >= least))],
                    ],
                    ["key", *COUNTS, "score", "base_failed", "kept"],
                )

    schema = T.StructType([rows.schema["key"]])
    for c in COUNTS:
        schema = schema.add(c, "long")
    schema = schema.add("score", "double").add("base_failed", "boolean").add("kept", "boolean")
    return rows.mapInArrow(judge, schema).withColumnRenamed("key", key)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document; trusted are those labelled good and not toxic."""
    docs = read_corpus(spark, tables_dir)
    labels = read_corpus(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    trusted = labels.withColumnRenamed("doc_id", "key")
    rows = likely_members(docs.select(F.col("doc_id").alias("key"), "text"), trusted).join(trusted, "key", "left_semi")
    ratios = log_ratios(corpus_counts(rows), corpus_counts(docs))
    return judged(docs, ratios)
