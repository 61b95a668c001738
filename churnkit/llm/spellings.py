"""Grouping spelling variants of words through an index of variable-length grams.

Grams are one character long unless they are frequent: a frequent gram is made longer, up to a
limit.  Which grams are frequent is counted over all words; as each must hold a fixed share of all
places, the dictionary of them stays small for any vocabulary and goes to every task.

Words are decomposed into such grams from their start and from their end.  An edit at some place of
a word affects at most one gram of either decomposition there; all grams before and after must
survive in the other word.  A word therefore enters one list for each set of surviving grams, and
two words one edit apart meet in at least one list.  A list holds words that differ in a few
characters only, so lists stay short however large the vocabulary is.  Candidates are compared by
what differs, then verified on the whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.storage import stored
from churnkit.llm.textbytes import mixed, span_hashes

LONGEST_GRAM = 3
FREQUENT_SHARE = 0.02
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def vocabulary(docs: DataFrame, shortest: int = 7, least: int = 2, text: str = "text") -> DataFrame:
    """Words of Latin letters with at least ``shortest`` characters and ``least`` occurrences: ``(id, word, n)``.

    Only A-Z are lower-cased.  All texts count as a whole; a null text has no words.
    """
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))).alias("word"))
    written = found.groupBy("word").agg(F.count("*").alias("n"))
    words = written.groupBy(F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return stored(words.where(F.col("n") >= least).select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")


def frequent_grams(words: DataFrame, longest: int = LONGEST_GRAM, share: float = FREQUENT_SHARE) -> list[str]:
    """Grams shorter than ``longest`` that hold over ``share`` of all places; at most ``longest / share``."""
    out = []
    for size in range(1, longest):
        places = F.sequence(F.lit(1), F.length("word") - size + 1)
        grams = words.where(F.length("word") >= size).select(F.explode(F.transform(places, lambda i: F.substring("word", i, size))).alias("gram"))
        counts = stored(grams.groupBy("gram").count(), "grams")
        total = counts.agg(F.sum("count")).first()[0] or 0
        out += [r["gram"] for r in counts.where(F.col("count") > share * total).select("gram").collect()]
    return out


def _gram_codes(points: np.ndarray, size: int) -> np.ndarray:
    """A number for the gram of ``size`` characters at each place."""
    padded = np.concatenate((points, np.zeros(size, points.dtype))).astype(np.uint64)
    out = np.zeros(len(points), np.uint64)
    for k in range(size):
        out = (out << np.uint64(21)) | padded[k : k + len(points)]
    return out


def _edges(places: np.ndarray, sizes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Marks the places reached from the given ones by whole grams without leaving the word."""
    marked = np.zeros(len(sizes), bool)
    while len(places):
        marked[places] = True
        after = places + sizes[places]
        places = after[word[after] == word[places]]
    return marked


def surviving(words: list[str], frequent: list[str], longest: int = LONGEST_GRAM) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For every word and place of an edit, the grams that it leaves alone.

    Returns, one entry for each distinct set: the word's number, a hash of the surviving grams, and
    the characters between them.
    """
    whole = "\0" + "".join(w + "\0" for w in words)
    points = np.frombuffer(whole.encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = 1 + np.cumsum(lengths + 1) - (lengths + 1)
    ends = starts + lengths
    # Each place before a character, and the one after the last, is a possible edge of a gram.
    # Steps out of the array, to either side, end where no word is.
    word = np.concatenate(([-1], np.repeat(np.arange(len(words)), lengths + 1), np.full(longest, -1)))
    onward, back = np.ones(len(points), np.int64), np.ones(len(points), np.int64)
    for size in range(1, longest):
        codes = [_gram_codes(np.frombuffer(g.encode("utf-32-le"), "<u4"), size)[0] for g in frequent if len(g) == size]
        often = np.isin(_gram_codes(points, size), np.array(codes, np.uint64))
        onward[(onward == size) & often] = size + 1
        before = np.concatenate((np.zeros(size, bool), often[:-size]))
        back[(back == size) & before] = size + 1
    place = np.arange(len(points))
    left = np.maximum.accumulate(np.where(_edges(starts, onward, word), place, 0))
    right = np.minimum.accumulate(np.where(_edges(ends, -back, word), place, len(points))[::-1])[::-1]
    # An edit puts a character in at a place, or changes or removes the one after it.
    first = np.repeat(left, 2)
    last = np.stack((right, np.append(right[1:], 0)), axis=1).ravel()
    of = np.repeat(word[: len(points)], 2)
    use = of >= 0
    use[2 * ends + 1] = False
    first, last, of = first[use], last[use], of[use]
    new = np.ones(len(of), bool)
    new[1:] = (first[1:] != first[:-1]) | (last[1:] != last[:-1]) | (of[1:] != of[:-1])
    first, last, of = first[new], last[new], of[new]
    raw = points.view(np.uint8)
    before, after = span_hashes(raw, 4 * starts[of], 4 * first), span_hashes(raw, 4 * last, 4 * ends[of])
    keys = mixed(before * np.uint64(3) + mixed(after + np.uint64(1)))
    return of, keys, [whole[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def near_words(words: DataFrame, longest: int = LONGEST_GRAM, share: float = FREQUENT_SHARE) -> DataFrame:
    """Pairs of different words one edit apart, once each way: ``(word, n, near, near_n)``.

    ``words`` holds ``(id, word, n)`` with unique ids and words.  An edit inserts, deletes or
    replaces one character.
    """
    frequent = frequent_grams(words, longest, share)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, keys, between = surviving(batch.column(1).to_pylist(), frequent, longest)
            ids = batch.column(0).to_numpy()[of]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids), pa.array(between, pa.string())], ["key", "id", "between"])

    lists = words.select("id", "word").mapInArrow(index, "key long, id long, between string")
    lists = stored(lists, "gram-lists")
    a, b = lists.alias("a"), lists.alias("b")
    one_edit = F.levenshtein("a.between", "b.between", 1) == 1
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & one_edit)
    pairs = met.select(F.col("a.id").alias("id"), F.col("b.id").alias("near_id")).distinct()
    other = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = pairs.join(words, "id").join(other, "near_id").where(F.levenshtein("word", "near", 1) == 1)
    pairs = stored(pairs.select("word", "n", "near", "near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where a chain of ``(word, form)`` ends; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(roots.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10, text: str = "text") -> DataFrame:
    """The words of a corpus with the more common spelling that each one probably stands for.

    A word's ``form`` is its near word with most occurrences (of equals the first by code point), if
    it occurs at least ``times`` as often as the word; else null.  ``root`` follows forms to the
    last.  Returns ``(word, form, root, n, n_near, form_n)``, one row for each word of
    ``vocabulary``, none for an empty table or texts without words.  Repeated rows count each time,
    and columns other than the text are not read.
    """
    words = vocabulary(docs, shortest, least, text)
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(enough, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = _last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
