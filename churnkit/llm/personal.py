"""Personal data: expressions propose spans, checks confirm them, context sets a score.

Four kinds are fixed by their expression and check alone: ``email``, ``ip``, ``card`` (16 to 19
digits that pass the Luhn check) and ``phone`` (8 to 15 digits after a plus sign).  Two more
need a checksum or a telling word close by: ``iban`` (mod-97) and ``ssn`` (an American social
security number in a valid range, next to a word that names it).  Words near a span move its
score up or down; spans of the last two kinds count only from ``LEAST_SCORE`` on.

Positions are code points of the text, ends exclusive.  Spans of one kind never overlap, spans
of different kinds may.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.storage import read_corpus

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
LEAST_SCORE = 0.7
_NEAR = 40

# Possessive parts and look-behinds keep long runs of digits or letters linear to search.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Only the head is consumed: what may belong to the number can hold the start of another one.
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]){11,30}+))")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile("[^0-9]+")
_ALNUM = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
# Characters of an account number by country, without spaces.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}

_START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.5}
# Words that speak for a kind when they stand within 40 characters.
_FOR = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write)", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit|payment)", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|fax)", re.I),
    "iban": re.compile(r"\b(?:iban|bank|account|transfer)", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security|taxpayer)", re.I),
}
# Words that speak against any kind.
_AGAINST = re.compile(r"\b(?:version|release|example|isbn|serial)\b", re.I)


class Span(NamedTuple):
    """A piece of personal data: ``text[start:end]``."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others by the Luhn rule."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(int(d) for d in digits[::-2])) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number's check digits fit (ISO 7064, mod 97)."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that end where their country's do, or with the capitals and digits there."""
    free = 0
    for m in _IBAN.finditer(text):
        if m.start() < free:
            continue
        ends = [i + 1 for i in range(*m.span(1)) if text[i] != " "]
        for size in (_IBAN_SIZES.get(m[0][:2], 0) - 4, len(ends)):
            if 0 < size <= len(ends):
                end = ends[size - 1]
                if text[end : end + 1] not in _ALNUM and mod_97(text[m.start() : end].replace(" ", "")):
                    yield m.start(), end
                    free = end
                    break


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", m.start(), m.end()


_DIGIT = re.compile("[0-9]")


def find_spans(text: str | None) -> list[Span]:
    """All personal data of a text, by kind as in ``KINDS``, then by start; none in a null text."""
    if not text:
        return []
    found = [("email", *x) for x in _emails(text)]
    if _DIGIT.search(text):
        found += _numbers(text)
    out = []
    for kind, start, end in found:
        near = f"{text[max(0, start - _NEAR) : start]}\n{text[end : end + _NEAR]}"
        score = _START_SCORE[kind] + 0.3 * bool(_FOR[kind].search(near)) - 0.2 * bool(_AGAINST.search(near))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            out.append(Span(kind, start, end, round(min(1.0, score), 2)))
    return sorted(out, key=lambda s: (KINDS.index(s.kind), s.start))


def redact(text: str | None) -> str | None:
    """The text with each piece of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one mark, named by the span that starts first.
    """
    spans = sorted(find_spans(text), key=lambda s: (s.start, -s.end))
    if not spans:
        return text
    parts, done = [], 0
    for s in spans:
        if s.start >= done:
            parts += [text[done : s.start], f"<{s.kind.upper()}>"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The spans of every row's whole text, as ``(key, spans)``; none for a null or empty text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(x.as_py())] for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), "text")
    schema = T.StructType([rows.schema["key"]]).add("spans", T.DataType.fromDDL(SPANS))
    return rows.mapInArrow(find, schema).withColumnRenamed("key", key)


def redacted(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with personal data in ``text`` replaced; null texts stay null."""
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redact(x.as_py()) for x in batch.column(at)], batch.column(at).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], names=batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)


def _as_text(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of e-mail addresses, IP addresses, cards and phones, a digest of
    where they stand, and all spans as ``kind:start:end``."""
    found = personal_data(read_corpus(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_as_text(base).cast("binary"), 256).alias("base_sha256"),
        _as_text(F.col("spans")).alias("spans"),
    )
