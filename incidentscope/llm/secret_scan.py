"""Secrets in texts: known shapes, and a battery of randomness tests for unknown keys.

All work is done by Spark's own functions. Base findings, leftmost first and without overlap within a kind:

* ``assign``: a name such as ``password`` or ``api_key``, ``:`` or ``=``, and a value of at least 8 characters;
* ``access``: ``AKIA`` and capitals or digits, at least 16 characters;
* ``hex``: at least 32 digits ``0-9a-f``.

Besides, every run of at least 20 key characters with a letter and a digit is tested for randomness (``random``). Its
encoding is inferred from the characters it uses: hexadecimal, letters and digits, or base 64. A run must look like
uniform draws from that alphabet:

* chi-squared test of uniform character counts;
* runs test: how often neighbours lie on different sides of the alphabet's middle;
* serial correlation of neighbouring characters.

Ordinary text can pass by luck, the more so the shorter it is. The chance that text repeats its characters as seldom as
the run does falls with length, and serves as p-value. Hexadecimal runs repeat theirs as often as text; their p-value
is the chance that text has no letters but a to f and changes as often between letters and digits. The Benjamini-Hochberg
rule over all runs of a document keeps the expected share of false findings at 1 %. Findings that overlap a base
finding are left out.

Offsets are code points, ends exclusive. Null and empty texts have no findings; repeated rows are searched one
by one; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")

#: Pattern of each kind; the number of the group that must be long enough, and its least length.
SHAPES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    # Runs that may be keys: whole, and with a letter and a digit.
    "random": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
               r"[A-Za-z0-9+/_=-]{20,}+", 0, 20),
}
FALSE_SHARE = 0.01
#: How many standard deviations a random run may be off in each test.
MOST_OFF = 3.0
#: The chance that two characters of ordinary text are the same.
TEXT_REPEAT = 0.065
#: The chance that a letter of ordinary text is one of a to f.
TEXT_HEX = 0.32
#: The chance that a letter is followed by a digit, or a digit by a letter, in names and numbers that people write.
TEXT_CHANGE = 0.1
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _matches(kind: str) -> Column:
    """``(start, end, value)`` of the matches of a kind: what lies between them gives their places."""
    pattern, group, least = SHAPES[kind]
    steps = F.arrays_zip(F.split("text", pattern, -1).alias("between"), F.col(kind).alias("found"),
                         F.col(f"{kind}_value" if group else kind).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["between"])
        end = begin + F.coalesce(F.length(step["found"]), F.lit(0))
        new = F.struct(begin.alias("start"), end.alias("end"), step["found"].alias("value"))
        long_enough = F.coalesce(F.length(step["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"),
                        F.when(long_enough, F.concat(state["out"], F.array(new))).otherwise(state["out"]).alias("out"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda state: state["out"])
    return F.when(F.size(kind) > 0, spans).otherwise(none)


def _base_spans(order: int, kind: str) -> Column:
    return F.transform(_matches(kind), lambda x: F.struct(
        x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def _decoded(run: Column) -> Column:
    """A run's span, its characters without padding, and the alphabet of its likely encoding."""
    body = F.translate(F.rtrim(F.translate(run["value"], "=", " ")), "-_ ", "+/")
    lower = F.lower(body)
    is_hex = lower.rlike("^[0-9a-f]+$") & ((body == lower) | (body == F.upper(body)))
    text = F.when(is_hex, lower).otherwise(body)
    alphabet = (F.when(is_hex, F.lit("0123456789abcdef")).when(text.rlike("[+/]"), F.lit(BASE64))
                .when(text == F.lower(text), F.lit(BASE64[26:62])).when(text == F.upper(text), F.lit(BASE64[:26] + BASE64[52:62]))
                .otherwise(F.lit(BASE64[:62])))
    return F.struct(run["start"].alias("start"), run["end"].alias("end"), text.alias("text"), alphabet.alias("alphabet"))


#: For each run: whether it passes all tests, and the chance that ordinary text looks as random. The chance of as many
#: changes between letters and digits is Chernoff's bound, as is that of as few repeats in more than 100 characters,
#: where the sum's terms would leave the range of doubles.
_BATTERY = """
transform(transform(transform(runs, x -> struct(
    x.start, x.end, double(length(x.text)) as n, double(length(x.alphabet)) as k,
    transform(split(x.text, ''), c -> double(instr(x.alphabet, c) - 1)) as codes,
    transform(split(x.alphabet, ''), c -> double(length(x.text) - length(replace(x.text, c, '')))) as counts)),
  x -> struct(x.start, x.end, x.n, x.k,
    aggregate(x.counts, 0D, (s, c) -> s + c * (c - 1) / 2) as repeats,
    aggregate(x.counts, 0D, (s, c) -> s + (c - x.n / x.k) * (c - x.n / x.k) * x.k / x.n) as chi,
    aggregate(sequence(2, int(x.n)), 0D, (s, i) -> s + if((x.codes[i - 1] < x.k / 2) <> (x.codes[i - 2] < x.k / 2), 1D, 0D)) as turns,
    aggregate(sequence(2, int(x.n)), 0D, (s, i) -> s
        + (x.codes[i - 1] - (x.k - 1) / 2) * (x.codes[i - 2] - (x.k - 1) / 2)) * 12 / (x.k * x.k - 1) as serial,
    if(x.k = 16, size(filter(x.codes, c -> c >= 10)), 0) as letters,
    if(x.k = 16, aggregate(sequence(2, int(x.n)), 0D, (s, i) -> s + if((x.codes[i - 1] < 10) <> (x.codes[i - 2] < 10), 1D, 0D)), 0D)
      as changes)),
  x -> struct(x.start, x.end,
    (x.chi - (x.k - 1)) / sqrt(2 * (x.k - 1) * (1 - 1 / x.n)) <= {off}
      and abs(x.turns - (x.n - 1) / 2) / sqrt((x.n - 1) / 4) <= {off}
      and abs(x.serial) / sqrt(x.n - 1) <= {off} as passes,
    case when x.k = 16 then pow({hex}, x.letters) * if(x.changes > (x.n - 1) * {change},
        exp(x.changes - (x.n - 1) * {change} + x.changes * ln((x.n - 1) * {change} / x.changes)), 1D)
      when x.n > 100 then if(x.repeats < x.n * (x.n - 1) / 2 * {repeat}, exp(x.repeats - x.n * (x.n - 1) / 2 * {repeat}
        + x.repeats * ln(x.n * (x.n - 1) / 2 * {repeat} / x.repeats)), 1D)
      else aggregate(sequence(0, int(x.repeats)), struct(1D as term, 0D as total), (s, i) -> struct(
        s.term * x.n * (x.n - 1) / 2 * {repeat} / (i + 1) as term, s.total + s.term as total),
      s -> s.total) * exp(-x.n * (x.n - 1) / 2 * {repeat}) end as chance))
"""


def find_secrets(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: all findings as (kind, start, end), sorted by start, then kind."""
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("*", *(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(i)).alias(kind if i == 0 else f"{kind}_value")
        for kind, (pattern, group, _) in SHAPES.items() for i in {0, group}))
    found = found.select("doc_id", F.concat(*map(_base_spans, range(3), BASE_KINDS)).alias("base"),
                         F.transform(_matches("random"), _decoded).alias("runs"))
    overlap = "exists(base, y -> x.start < y.end and y.start < x.end)"
    found = (found.withColumn("runs", F.expr(f"filter(runs, x -> not {overlap})"))
             .withColumn("tested", F.when(F.size("runs") > 0, F.expr(
                 _BATTERY.format(off=MOST_OFF, repeat=TEXT_REPEAT, hex=TEXT_HEX, change=TEXT_CHANGE))))
             .withColumn("ranked", F.expr("array_sort(transform(filter(tested, x -> x.passes), x -> x.chance))"))
             .withColumn("limit", F.expr(
                 f"array_max(filter(ranked, (p, i) -> p <= {FALSE_SHARE} * (i + 1) / size(tested)))"))
             .withColumn("random", F.expr(
                 "transform(filter(tested, x -> x.passes and x.chance <= limit), "
                 "x -> struct(x.start as start, 3 as order, 'random' as kind, x.end as end))")))
    spans = F.array_sort(F.concat("base", F.coalesce("random", F.expr("filter(base, x -> false)"))))
    return found.select("doc_id", F.transform(spans, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans"))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of findings of each base kind, their digest, and all findings."""
    found = find_secrets(read_table(spark, folder, "documents"))
    text = "transform({}, x -> concat_ws(':', x.kind, x.start, x.end))"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.concat_ws(",", F.expr(text.format("filter(spans, x -> x.kind <> 'random')"))), 256).alias("base_sha256"),
        F.concat_ws(",", F.expr(text.format("spans"))).alias("spans"))
