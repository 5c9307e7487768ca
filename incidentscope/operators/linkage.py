"""Incidents that two agencies of one place probably both reported, under different ids.

Two reports of one day and place by different agencies are a candidate pair. Each code they share speaks for one incident, more so if the
code is rare; each code in which they differ speaks against it. How reliable a code is, is learnt from resubmitted reports:
how often the last version kept the first one's code. No labelled pairs are needed.

A pair's score follows from the codes it shares, so reports are blocked by every set of shared codes whose score is above 0 and
only meet there. Common codes in a busy place score below 0 and form no block: the work grows with the pairs
that are found, not with the square of a place's reports.
"""

from __future__ import annotations

from itertools import combinations
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.functions.columns import valid_incident_date
from incidentscope.session import materialize

CODES = ("offence_code", "location_code", "bias_code", "offender_race_code")
_PLACE = ["day", "state_code", "place"]


def report_versions(incidents: DataFrame) -> DataFrame:
    """Per report: the place, day, agency and codes of its latest version, and the ``first`` version's codes if there are ``several``.

    Rows without a time of submission are no version. Both versions are kept whole: mostly they are the same row, which compresses well.
    """
    version = F.struct("submitted_at", "agency_id", valid_incident_date("incident_date").alias("day"), "state_code",
                       F.upper(F.trim("city")).alias("place"), *CODES)
    several = F.col("first.submitted_at") < F.col("latest.submitted_at")
    return (incidents.where("submitted_at is not null").groupBy("report_id").agg(F.max(version).alias("latest"), F.min(version).alias("first"))
            .select("report_id", *(f"latest.{c}" for c in ("agency_id", *_PLACE, *CODES)),
                    F.when(several, F.struct(*(f"first.{c}" for c in CODES))).alias("first"), several.alias("several")))


def code_reliability(versions: DataFrame) -> dict[str, float]:
    """Per code column, the chance that two reports of one incident agree in it."""
    both = {c: F.col(c).isNotNull() & F.col(f"first.{c}").isNotNull() for c in CODES}
    row = versions.where("several").agg(
        *((F.count_if(both[c] & (F.col(c) == F.col(f"first.{c}"))) + 1) / (F.count_if(both[c]) + 2) for c in CODES)).first()
    return dict(zip(CODES, row, strict=True))


def double_reported(incidents: DataFrame) -> DataFrame:
    """Pairs that score above 0: ``report_a, report_b, candidates, score``, the smaller id first.

    ``candidates`` counts the candidate pairs of that day and place. Only reports with a city, a real date and all four codes are
    compared. Exact repeats of a row change nothing.
    """
    versions = materialize(report_versions(incidents))
    reliable = code_reliability(versions)
    reports = versions.dropna(subset=["day", "place", *CODES]).select("report_id", "agency_id", *_PLACE, *CODES)
    # One row per code in use: the code lists stay short however many incidents there are.
    used = materialize(reports.groupingSets([[c] for c in CODES], *CODES).agg(F.count("*").alias("n")))
    total = used.where(F.col(CODES[0]).isNotNull()).agg(F.sum("n")).first()[0] or 0

    per_agency = reports.groupBy(*_PLACE, "agency_id").agg(F.count("*").alias("n"))
    pairs = (per_agency.groupBy(_PLACE).agg(F.sum("n").alias("n"), F.sum(F.expr("n * n")).alias("same"))
             .select(*_PLACE, F.expr("(n * n - same) div 2").alias("candidates")).where("candidates > 0"))
    weighed = reports.join(pairs, _PLACE)
    for c in CODES:
        agree = F.log2(F.lit(reliable[c]) * total / F.col("n"))
        weighed = weighed.join(F.broadcast(used.where(F.col(c).isNotNull()).select(c, agree.alias(f"{c}_agrees"))), c)

    blocks = []
    for n in range(1, len(CODES) + 1):
        for shared in combinations(CODES, n):
            differ = [c for c in CODES if c not in shared]
            against = sum(log2(1 - reliable[c]) for c in differ)
            score = sum((F.col(f"{c}_agrees") for c in shared), F.lit(against)) - F.log2("candidates")
            blocks.append(F.when(score > 0, F.struct(
                F.lit(",".join(shared)).alias("shared"), F.array(*shared).alias("values"),
                F.array(*differ).cast("array<string>").alias("others"), score.alias("score"))))
    dealt = materialize(
        weighed.select("report_id", "agency_id", *_PLACE, "candidates", F.explode(F.array_compact(F.array(*blocks))).alias("block"))
        .select("report_id", "agency_id", *_PLACE, "candidates", "block.*"))
    other = dealt.select(F.col("report_id").alias("report_b"), F.col("agency_id").alias("agency_b"), *_PLACE, "shared", "values",
                         F.col("others").alias("others_b"))
    differs = F.forall(F.zip_with("others", "others_b", lambda a, b: a != b), lambda x: x)
    return (dealt.join(other, [*_PLACE, "shared", "values"])
            .where((F.col("report_id") < F.col("report_b")) & (F.col("agency_id") != F.col("agency_b")) & differs)
            .select(F.col("report_id").alias("report_a"), "report_b", "candidates", "score"))
