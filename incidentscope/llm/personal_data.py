"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

The base kinds are always reported where their pattern and check hold:

* ``email``: an address with a dotted domain;
* ``ip``: four dotted numbers of at most 255;
* ``card``: 16 to 19 digits, single spaces or hyphens between them, that pass Luhn's check;
* ``phone``: ``+`` and 8 to 15 digits.

Further kinds need a checksum or words that speak for them, and don't overlap base spans:

* ``iban``: two letters, two check digits and an account number whose remainder modulo 97 is 1, as long as the country
  prescribes;
* ``national``: 6 to 15 digits in groups right after words such as "phone", "passport" or "account".

Each span has a score from 0 to 1: 0.5 for the pattern, more for a passed checksum, more or less for context words
before it. Base spans are kept whatever their score. Offsets are code points, ends exclusive.
Null and empty texts have no spans; repeated rows are searched one by one; columns other than the text pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national")

#: Words before a span that speak for it, by kind, and words that speak against any.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|bank|account|konto", re.I),
    "national": re.compile(r"(phone|tel|mobile|passport|ssn|social security|account|license)\W{0,3}(no|number|nr)?\W{0,3}$", re.I),
}
AGAINST = re.compile(r"version|example|isbn|sample|order", re.I)
CONTEXT_CHARS = 40
EXTRA_SCORE = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_WORD_END = re.compile(r"(?<=[A-Z0-9])(?= |$)")
#: Characters of an international account number, by country.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


class Span(NamedTuple):
    """One finding; ``start`` and ``end`` count code points."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Luhn's check: every second digit from the right doubled, the digit sum divisible by 10."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check of international account numbers: letters as 10 to 35, remainder 1 modulo 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without the capitals and numbers that follow them.

    The number ends with a word: where its country's length is reached or, for countries without a known length, at
    the last word with which it passes the check.
    """
    found = _IBAN.search(text)
    while found:
        start, done = found.start(), found.start() + 1
        length = _IBAN_LENGTHS.get(found[0][:2])
        for end in reversed([m.start() for m in _WORD_END.finditer(found[0])]):
            account = found[0][:end].replace(" ", "")
            if (len(account) == length if length else len(account) >= 15) and passes_mod97(account):
                done = start + end
                yield start, done
                break
        found = _IBAN.search(text, done)


def _score(text: str, kind: str, start: int, checked: bool) -> float:
    before = text[max(0, start - CONTEXT_CHARS):start]
    score = 0.5 + 0.3 * checked
    if CONTEXT[kind].search(before):
        score += 0.2
    if AGAINST.search(before):
        score -= 0.2
    return round(score, 2)


def find_spans(text: str | None) -> list[Span]:
    """All findings of one text: base kinds in their order, then the others, each by position."""
    if not text:
        return []
    out = [Span("email", a, b, _score(text, "email", a, False)) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            out.append(Span("ip", *m.span(), _score(text, "ip", m.start(), True)))
    others = []
    for m in _DIGITS.finditer(text):
        length = m.end() - m.start()
        if length < 6 or length > 37:
            continue
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(Span("card", *m.span(), _score(text, "card", m.start(), True)))
        elif 6 <= len(digits) <= 15 and CONTEXT["national"].search(text[max(0, m.start() - CONTEXT_CHARS):m.start()]):
            others.append(Span("national", *m.span(), _score(text, "national", m.start(), False)))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append(Span("phone", *m.span(), _score(text, "phone", m.start(), False)))
    others += [Span("iban", a, b, _score(text, "iban", a, True)) for a, b in _ibans(text)]
    others = [x for x in others if x.score >= EXTRA_SCORE and not any(x.start < y.end and y.start < x.end for y in out)]
    return out + sorted(others, key=lambda x: (KINDS.index(x.kind), x.start))


def mask_spans(text: str | None, spans: list[Span]) -> str | None:
    """The text with each finding replaced by its kind in brackets; overlapping findings are replaced once."""
    if not spans:
        return text
    out, done = [], 0
    for span in sorted(spans, key=lambda x: (x.start, -x.end)):
        if span.start >= done:
            out += [text[done:span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with ``spans``, a list of (kind, start, end, score), in place of the text and of any such column."""
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])
    fields = [f for f in documents.schema.fields if f.name not in ("spans", "text")]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            spans = pa.array([[x._asdict() for x in find_spans(y)] for y in rows["text"].to_pylist()], _SPANS)
            yield pa.RecordBatch.from_arrays([*(rows[n] for n in names), spans], [*names, "spans"])

    return documents.mapInArrow(run, T.StructType([*fields, T.StructField("spans", T.ArrayType(span))]))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = pa.array([mask_spans(x, find_spans(x)) for x in rows["text"].to_pylist()], rows["text"].type)
            yield pa.RecordBatch.from_arrays([texts if n == "text" else rows[n] for n in names], names)

    masked = documents.mapInArrow(run, documents.schema)
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return masked


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of findings of each base kind, their digest, and all findings."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    text = "transform({}, x -> concat_ws(':', x.kind, x.start, x.end))"
    base = "filter(spans, x -> x.kind in ('email', 'ip', 'card', 'phone'))"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.concat_ws(",", F.expr(text.format(base))), 256).alias("base_sha256"),
        F.concat_ws(",", F.expr(text.format("spans"))).alias("spans"))
