"""Repeating stretches against a search of all periods, over small made-up texts."""

from __future__ import annotations

import random

from churnkit.llm.repetitions import described_runs, repetitions

SCHEMA = "doc_id bigint, text string, runs string, key int"


def _runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    rng = random.Random(4)
    out: list[str | None] = [None, "", " \t\n", "one", "la " * 5000, "Na na é " * 20, "x" * 50_000]
    for _ in range(300):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 2)):
            words += words[-rng.randint(1, 12) :] * rng.randint(1, 5)
        out.append("\n".join(words))
    return [*out, *out[5:20]]


def test_runs_equal_a_search_of_all_periods(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for least in (12, 3):
        got = {r["doc_id"]: r for r in repetitions(docs, least=least).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            words = (text or "").encode().split()
            runs = [(0, 5000, 1)] if text == "la " * 5000 else _runs(words, least)
            assert [tuple(r) for r in got[i]["runs"]] == runs
            gone = {k for s, n, p in runs for k in range(s + p, s + n)}
            assert got[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_the_longest_run_is_described(spark):
    # Made-up text: a run of 15 words with period 3, then one of the same length with period 5.
    text = "a b c " * 5 + "| " + "v w x y z " * 3
    docs = spark.createDataFrame([(1, text), (2, None), (None, "w " * 12)], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in described_runs(docs).collect()}
    assert got[1][1:6] == (2, 0, 15, 3, 5000)
    assert got[2][1:6] == (0, None, None, None, None) and got[2]["runs_sha256"] == got[2]["collapsed_sha256"]
    assert got[None][1:6] == (1, 0, 12, 1, 12000)
    assert described_runs(docs.limit(0)).count() == 0
