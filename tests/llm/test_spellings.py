"""Spelling variants against a comparison of all words, over small made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from churnkit.llm import spellings


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _edited(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abné")
    return word[:at] + rng.choice([letter, "", letter + word[at]]) + word[at + 1 :]


@pytest.fixture(scope="module")
def words() -> Counter:
    """Made-up words in families of misspellings, with counts that make chains of forms and ties."""
    rng = random.Random(8)
    out: Counter = Counter({"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "b" * 3000: 2, "b" * 2999: 30, "seldomly": 1})
    for _ in range(60):
        word = "".join(rng.choices(["an", "be", "é", "nab", "a"], k=rng.randint(4, 6)))
        for _ in range(12):
            out[word] += rng.choice([1, 2, 2, 3, 20, 30, 300])
            word = _edited(rng, word) if len(word) > 5 else word + "nab"
    return out


def test_forms_equal_a_comparison_of_all_words(spark, words):
    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if _one_edit(w, v)] for w in kept}
    form = {w: min(v, key=lambda x: (-kept[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and kept[f] >= 10 * kept[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert any(form[w] and form[form[w]] for w in kept)
    # Capital letters, marks and short words between them change nothing.
    occurrences = [w.replace("a", "A") if i % 3 else w for i, w in enumerate(words.elements())]
    rows = [(i, "; the ".join(occurrences[i : i + 100]), 1) for i in range(0, len(occurrences), 100)] + [(None, None, 1), (1, "", 1), (2, "12 %", 1)]
    got = spellings.spelling_variants(spark.createDataFrame(rows, "id bigint, text string, n int").repartition(4)).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert len(got) == len(kept)


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_an_edit_leaves_a_common_set_of_grams(words, longest):
    rng = random.Random(longest)
    frequent = [g for g in {w[i : i + k] for w in words for k in range(1, 4) for i in range(len(w) - k + 1)} if rng.random() < 0.4]
    for word in list(words)[:80]:
        both = [word, _edited(rng, word)]
        of, keys, between = spellings.surviving(both, frequent, longest)
        assert set(keys[of == 0]) & set(keys[of == 1])
        assert max(map(len, between)) <= 2 * longest + 1


def test_no_words(spark):
    nothing = spark.createDataFrame([(1, None), (2, "too few of us")], "doc_id bigint, text string")
    assert spellings.spelling_variants(nothing).count() == 0
    assert spellings.spelling_variants(nothing.limit(0)).count() == 0
