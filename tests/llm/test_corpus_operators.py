"""The corpus operators against plain versions of the same, over small made-up texts and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnkit.llm import language, mixing, nearcopies, neighbours, packing, passages, personal, quality, rules, tokenfiles
from churnkit.llm.storage import new_folder
from churnkit.llm.textbytes import Texts, texts_of
from churnkit.llm.tokens import default_tokenizer, encoder, tokenizer_json

SCHEMA = "doc_id bigint, text string, source string, score double, kept boolean"


def _texts(n: int = 60) -> list[str | None]:
    """Made-up texts with exact copies, near copies and shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(400)]
    out: list[str | None] = [None, "", " \n\t", "one", "two words", "Same line\nSame line\nsame line", "x" * 300]
    for _ in range(n):
        text = rng.choices(words, k=rng.randint(5, 200))
        out.append(" ".join(text))
        if rng.random() < 0.4:
            text[rng.randrange(len(text))] = "changed"
            out += [" ".join(text), " ".join(text)]
        if rng.random() < 0.3:
            out.append("new start " + " ".join(text[: len(text) // 2]) + "\nnew end")
    return [*out, " ".join(rng.choices(words, k=40_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0.5, None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def plain(docs):
    return dict(sorted((r["doc_id"], r["text"] or "") for r in docs.collect()))


@pytest.mark.parametrize("most", [passages.MOST, 1])
def test_passages_equal_a_search_of_all_strings(docs, plain, most):
    first: dict[bytes, int] = {}
    got = {r["doc_id"]: r for r in passages.without_repeats(docs, most=most).collect()}
    assert got.keys() == plain.keys()
    for i, text in plain.items():
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = True
        assert got[i]["n_removed"] == gone.sum() and got[i]["n_bytes"] == len(data)
        assert got[i]["n_spans"] == np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1])))
        assert bytes(got[i]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()


def test_edges_of_a_common_passage_are_not_gathered():
    # Made-up texts: one passage between different words.
    passage = " ".join(f"passage{i}" for i in range(30))
    texts = texts_of(pa.array([f"{i:09} before {passage} after {i:09}" for i in range(500)]))

    def largest(found: tuple) -> int:
        pairs = set(zip(found[0].tolist(), (texts.data[a:b].tobytes() for a, b in zip(found[2], found[3], strict=True)), strict=True))
        return int(np.unique(np.array([g for g, _ in pairs], np.uint64), return_counts=True)[1].max())

    found = passages.stretches(texts)
    assert largest(found) > 400
    assert largest(passages.string_by_string(texts, found, np.unique(found[0]))) == 1


def test_near_copies_equal_all_comparisons(docs, plain):
    def shingles(text: str) -> set:
        w = text.translate({c: c + 32 for c in range(65, 91)}).split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t in plain.items()}
    component = {i: i for i in plain}
    for _ in plain:
        before = dict(component)
        for a in plain:
            for b in plain:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if before == component:
            break
    got = nearcopies.near_copies(docs, length=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), c, c == i) for i, c in component.items()
    }


def _changed(words: list[str], at: list[int], name: str) -> list[str]:
    return [f"{name}-{i}" if i in at else w for i, w in enumerate(words)]


def test_copies_that_resemble_only_their_original_stay_together(spark):
    # Made-up words.  Two changed words leave 88 % in common with the original, and mostly 78 % with each other.
    rng = random.Random(3)
    original = [f"word{i}" for i in range(100)]
    texts = [_changed(original, [rng.randrange(3, 47), rng.randrange(50, 97)], f"own{n}") for n in range(6000)]
    texts[4321] = original
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = nearcopies.near_copies(frame, length=3, percent=85)
    assert got.where("component_id <> 0").count() == 0


def test_families_joined_by_one_pair_are_one_group(spark):
    # Made-up words.  Only the first texts of two families are linked, and each has 39 closer relatives.
    rows = []
    for case in range(30):
        first = [f"word{case}x{i}" for i in range(300)]
        second = _changed(first, [20, 50, 80, 110, 140, 170, 200], "second")
        for family, words in enumerate((first, second)):
            rows.append((1000 * case + 40 * family, " ".join(_changed(words, [220, 230], "both"))))
            rows += [(1000 * case + 40 * family + n, " ".join(_changed(words, [250 + n], f"own{family}x{n}"))) for n in range(1, 40)]
    got = nearcopies.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), length=3, percent=86)
    assert got.where("component_id <> doc_id - doc_id % 1000").count() == 0


def test_token_files_give_back_the_ids(spark, docs, plain):
    path = new_folder(spark, "test-tokens")
    tokenfiles.write_tokens(docs, path, default_tokenizer("word_bpe_49k.json"), end_id=2)
    tokenizer, start = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json")), 0
    got = {r["key"]: r for r in tokenfiles.read_tokens(spark, path).collect()}
    for i, text in plain.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert list(got[i]["ids"]) == ids and got[i]["start"] == start
        assert got[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packed_pieces_make_up_all_documents(docs, plain):
    tokenizer = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    pieces = packing.packed(docs, default_tokenizer("byte_bpe_50k.json"), with_ids=True).collect()
    found: dict[int, list[int]] = {i: [] for i in plain}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(found[p["doc_id"]])
        found[p["doc_id"]] += p["ids"]
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in plain.items()}
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 1024


def test_personal_data_is_checked():
    text = "Mail é@b a.b@c.org, card 4111 1111 1111 1111, not 4111 1111 1111 1112, ip 10.0.0.1 or 300.1.1.1; call +1 (555) 010-9999. IBAN DE89370400440532013000"
    found = [(s.kind, text[s.start : s.end]) for s in personal.find_spans(text)]
    assert found == [
        ("email", "a.b@c.org"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
        ("iban", "DE89370400440532013000"),
    ]
    assert personal.redact("to a.b@c.org!") == "to <EMAIL>!"
    assert personal.redact(None) is None and personal.find_spans("") == []


@pytest.mark.parametrize(
    "text",
    [
        "IBAN {} BIC COBADEFF",
        "pay to {} Please",
        "bank account REF AB12 {} 2024",
        "iban {}, or {}",
    ],
)
@pytest.mark.parametrize("number", ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
def test_account_numbers_end_before_what_follows(text, number):
    # The numbers are the public specimens of their countries, the sentences are made up for the test.
    whole = text.replace("{}", number)
    assert [whole[s.start : s.end] for s in personal.find_spans(whole) if s.kind == "iban"] == [number] * text.count("{}")
    assert personal.redact(whole) == text.replace("{}", "<IBAN>")


def test_mix_meets_its_targets(spark, docs):
    targets = mixing.capped_targets({"a": 10, "b": 100, None: 100}, {"a": 5, "b": 2, None: 1})
    assert targets == {"a": 30.0, "b": 120.0, None: 60.0}
    # Documents of both sources serve the one that lacks text before anything is repeated.
    assert mixing.routed({("a",): 10, ("a", "b"): 20, ("b",): 30}, {"a": 30, "b": 30}) == {("a",): 10, ("a", "b"): 20, ("b",): 30}
    plan, targets, sizes = mixing.plan_mix(docs)
    taken = mixing.with_copies(docs, plan).groupBy("row.source").agg(F.sum(F.col("mix_size") * F.col("mix_copies")).alias("n"), F.max("mix_copies").alias("most"))
    for r in taken.collect():
        assert r["most"] <= 3 and r["n"] <= 3 * sizes[r["source"]]
    assert mixing.mixed(docs).columns == docs.columns


def test_rule_counts(spark, plain):
    texts = list(plain.values())
    got = rules.text_counts(texts_of(pa.array(texts)))
    for i, text in enumerate(texts):
        w, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        again = {k + j for k, x in enumerate(windows) for j in range(3) if windows.count(x) > 1} if len(w) < 1000 else None
        assert got["n_words"][i] == len(w) and got["word_chars"][i] == sum(map(len, w))
        assert got["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert again is None or got["n_repeat_words"][i] == len(again)


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 12)).astype(np.float32))]
    rows += [(400 + i, rows[0][1]) for i in range(30)] + rows[:50] * 3 + [(None, rows[1][1])] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12)]
    got: dict[int, list] = {}
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    vectors = {i: np.array(v) for i, v in rows if i is not None and i < 900}
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert got.keys() == {0, 100, 200, 300, 400}
    for q, found in got.items():
        assert found == sorted((float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in vectors.items() if i != q)[:10]


@pytest.mark.parametrize("length", [64, 384])
def test_hashing_finds_nine_of_ten_neighbours(length):
    # Random vectors are the hardest case: nothing is much nearer than the rest.
    rng = np.random.default_rng(length)
    rows = rng.normal(size=(6000, length)) * rng.uniform(0.5, 2, (6000, 1))
    found = neighbours.Tables(rows).probe(rows[:60], 11)
    assert found.shape[1] == 600
    right = 0
    for i, near in enumerate(found):
        distance = ((rows - rows[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        right += len(set(np.argsort(distance)[:10].tolist()) & set(near.tolist()))
    assert right >= 0.9 * 600


def test_mix_keeps_rows_without_sources_and_columns_of_any_name(spark):
    rows = [(i, "some words here", s, i, "x", 0.5) for i, s in enumerate([["a"], ["a", "b"], ["b", "a"], [], None, [None]] * 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source array<string>, whole int, mix_size string, row double")
    plan, targets, sizes = mixing.plan_mix(docs)
    assert sizes == {"a": 63, "b": 42, None: 63}
    copies = mixing.with_copies(docs, plan)
    assert copies.count() == len(rows)
    got = mixing.mixed(docs)
    assert got.schema == docs.schema and got.count() == copies.agg(F.sum("mix_copies")).first()[0]


def test_scores_do_not_depend_on_how_rows_are_dealt(spark, docs):
    trusted = docs.where("doc_id % 3 = 0")
    found = []
    for parts in (1, 7):
        ratios = rules.log_ratios(rules.corpus_counts(trusted.repartition(parts)), rules.corpus_counts(docs.repartition(parts)))
        found.append({r["doc_id"]: r["score"] for r in rules.judged(docs.repartition(parts), ratios).collect()})
    assert found[0] == found[1] and len(set(found[0].values())) > 50
    # The score by its definition, for one text.
    text = docs.where("doc_id = 20").first()["text"].encode()
    buckets = [rules._triples(Texts(np.frombuffer(text[i : i + 3], np.uint8), np.array([0, 3])))[0][0] for i in range(len(text) - 2)]
    assert found[0][20] == pytest.approx(np.mean(ratios[buckets]), abs=1e-6)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_names_of_special_tokens(name):
    path = default_tokenizer(name)
    texts = ["a<|endoftext|>b", "no name", " <|endoftext|> <|endoftext|>", "<|endoftext|", "x " * 50 + "<|endoftext|>"]
    for names_are_text in (False, True):
        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = names_are_text
        ids, edges = encoder(tokenizer_json(path), names_are_text).encode(texts_of(pa.array(texts)))
        for i, text in enumerate(texts):
            assert ids[edges[i] : edges[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_one_document_of_a_token_table(spark, docs):
    path = new_folder(spark, "test-one")
    tokenfiles.write_tokens(docs.union(docs.where("doc_id = 20")), path, default_tokenizer("word_bpe_49k.json"), end_id=2)
    whole = tokenfiles.read_tokens(spark, path)
    one = tokenfiles.read_tokens(spark, path, only=20).collect()
    assert len(one) == 2 and sorted(one) == sorted(whole.where("key = 20").collect())
    spark.createDataFrame([("other", 2, bytearray(b""))], "dictionary string, width int, content binary").write.mode("overwrite").parquet(f"{path}/dictionary")
    with pytest.raises(Exception, match="another dictionary"):
        tokenfiles.read_tokens(spark, path).collect()


def test_language_and_quality_on_held_out_documents(spark, sf_dir):
    got = language.document_languages(spark, sf_dir).join(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), "doc_id")
    right = got.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    docs = spark.createDataFrame([(1, None), (2, "123 !?"), (None, "the")], "doc_id bigint, text string")
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}
    assert quality.graded(docs, None).where("kept").count() == 3
    graded = quality.document_quality(spark, sf_dir).join(spark.read.parquet(os.path.join(sf_dir, "labels.parquet")), "doc_id")
    shares = {r["quality"]: r["kept"] for r in graded.where("toxic = 0").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.2


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    tokenizer = default_tokenizer("byte_bpe_50k.json")
    assert passages.without_repeats(empty).count() == 0
    assert nearcopies.near_copies(empty).count() == 0
    assert packing.packed(empty, tokenizer).count() == 0
    assert personal.personal_data(empty).count() == 0
    assert mixing.mixed(empty).count() == 0
    assert rules.judged(empty, rules.log_ratios(rules.corpus_counts(empty), rules.corpus_counts(empty))).count() == 0
    path = new_folder(spark, "test-empty")
    tokenfiles.write_tokens(empty, path, tokenizer, end_id=0)
    assert tokenfiles.read_tokens(spark, path).count() == 0


def test_pipeline_keeps_columns_until_packing(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "near copies", "personal data", "source mix", "packing"]
    some = docs.union(docs.limit(5))
    kept = corpus_pipeline.keep_one_copy(spark, some, sf_dir)
    # Made-up texts of their own under one id, and the same without an id.
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(300)]
    own = spark.createDataFrame([(i, " ".join(words[k : k + 100]), "en", "s", 1) for i in (-5, None) for k in (0, 0, 100, 200)], docs.schema)
    assert corpus_pipeline.keep_one_copy(spark, own, sf_dir).groupBy("doc_id").count().orderBy("doc_id").collect() == [(None, 4), (-5, 3)]
    assert kept.columns == docs.columns and kept.count() == kept.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, sf_dir).count() > 0


def test_shingles_are_counted_in_all_texts(spark):
    docs = spark.createDataFrame([(i, "made up words") for i in range(40)], "key bigint, text string")
    assert nearcopies._frequencies(docs, 3).max() == 40
