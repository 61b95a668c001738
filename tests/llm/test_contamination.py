"""Benchmark passages in documents against a search of all windows, over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from churnkit.llm.contamination import benchmark_hits

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _hits(text: str | None, items: list[tuple[int | None, str | None]], length: int) -> tuple[int, list[tuple[int, int]], list[str]]:
    windows = defaultdict(set)
    for item, passage in items:
        w = _words(passage)
        for k in range(max(1, len(w) - length + 1) if w else 0):
            windows[tuple(w[k : k + length])].add(item)
    words, hit, held = _words(text), set(), set()
    for size in {len(w) for w in windows}:
        for k in range(len(words) - size + 1):
            if found := windows.get(tuple(words[k : k + size])):
                hit.update(range(k, k + size))
                held |= found
    spans = [k for k in sorted(hit) if k - 1 not in hit], [k + 1 for k in sorted(hit) if k + 1 not in hit]
    return len(hit), list(zip(*spans, strict=True)), sorted(str(i) for i in held if i is not None)


@pytest.mark.parametrize("length", [10, 2])
def test_hits_equal_a_search_of_all_windows(spark, length):
    rng = random.Random(6)
    vocabulary = [f"{rng.choice('aeéio')}{i}" for i in range(60)]
    # Made-up items, some short, some without words, one id twice, one missing.
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for i in range(20)]
    items += [(3, "Solo"), (None, "two words"), (21, None), (22, "?! ..."), (23, "three WORDS here"), (5, items[4][1])]
    texts: list[str | None] = [None, "", "?!", "solo", "x" * 10_000, "SOLO, two-words; three words: here " * 300]
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            passage = (rng.choice(items)[1] or "").upper().split()
            words[(at := rng.randint(0, len(words))) : at] = passage[rng.randint(0, 5) :]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    rows = [(i, t, 1, "z") for i, t in enumerate(texts)] + [(2, texts[8], 1, "z"), (None, "so solo", 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int, shingle string").repartition(4)
    benchmark = spark.createDataFrame([(*i, 0.5) for i in items], "item_id bigint, text string, n double")
    got = benchmark_hits(docs, benchmark, length)
    found = sorted(((r["doc_id"], r["n_words"], r["n_hit"], [tuple(s) for s in r["spans"]], r["items"]) for r in got.collect()), key=str)
    assert found == sorted(((i, len(_words(t)), *_hits(t, items, length)) for i, t, *_ in rows), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert benchmark_hits(docs.limit(0), items).count() == 0
    assert [r["n_hit"] for r in benchmark_hits(docs, items.limit(0)).collect()] == [0]
