"""Misspelt names against comparing all pairs, and incidents reported twice. All names and incidents are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime

from incidentscope.operators.linkage import double_reported, report_versions
from incidentscope.operators.spelling import similar_names


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_similar_names_equal_comparing_all_pairs(spark):
    rng = random.Random(7)
    known = {"".join(rng.choices("ABÉ ", k=rng.randint(0, 9))) for _ in range(250)} | {"X" * 3000}
    names = {"".join(rng.choices("ABÉ ", k=rng.randint(0, 9))) for _ in range(250)} | {"X" * 2998 + "YY", "X" * 2997}
    states = ("OR", "WA")
    got = similar_names(spark.createDataFrame([(s, n) for n in names for s in states], "state string, name string"),
                        spark.createDataFrame([("OR", n) for n in known], "state string, known_name string"), "state").collect()
    short = {(n, k, _edits(n, k)) for n in names for k in known if len(n) < 100 > len(k)}
    want = {("OR", *x) for x in short if x[2] <= 2} | {("OR", "X" * 2998 + "YY", "X" * 3000, 2)}
    assert len(got) == len(want) and {tuple(row) for row in got} == want


SCHEMA = ("report_id long, agency_id long, incident_date string, city string, state_code string, offence_code string, location_code string, "
          "bias_code string, offender_race_code string, submitted_at timestamp")


def _incidents(rng: random.Random) -> list[tuple]:
    def codes() -> tuple:
        return (rng.choice(["13A", "13B", "290", "23D", "35A"]), str(rng.randint(1, 25)), str(rng.randint(11, 40)), rng.choice("ABWU"))

    rows = []
    for report in range(1000):
        day = f"2014{rng.randint(1, 12):02d}{rng.randint(1, 28):02d}"
        rows.append((report, report % 2, day, "Old Town", "OR", *codes(), datetime(2015, 1, 1)))
    for report in range(0, 1000, 50):  # the other agency reports the same incident, and some reports come again unchanged
        _, agency, day, _, state, *same = rows[report]
        rows.append((5000 + report, 1 - agency, day, " OLD TOWN ", state, *same))
        rows.append((*rows[report][:-1], datetime(2015, 2, 1)))
    return rows


def test_incidents_reported_twice_are_found(spark):
    rows = _incidents(random.Random(4))
    pairs = {(row.report_a, row.report_b) for row in double_reported(spark.createDataFrame(rows, SCHEMA)).collect()}
    planted = {(report, 5000 + report) for report in range(0, 1000, 50)}
    assert len(pairs & planted) >= 18
    assert len(pairs - planted) <= 30  # out of some 700 candidate pairs
    assert {(row.report_a, row.report_b) for row in double_reported(spark.createDataFrame(rows * 2, SCHEMA)).collect()} == pairs


def test_a_busy_place_makes_no_more_pairs_than_it_reports(spark):
    rows = [(i, i % 2, "20140101", "Busy", "OR", "13A", "1", "11", "W", datetime(2015, 1, 1)) for i in range(20_000)]
    assert double_reported(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_first_and_latest_version_of_a_report(spark):
    def row(report: int | None, agency: int | None, day: str | None, city: str | None, offence: str | None, month: int | None) -> tuple:
        return report, agency, day, city, "OR", offence, "20", "12", "W", month and datetime(2015, month, 1)

    rows = [row(1, 5, "20140102", " Salem ", "13B", 3), row(1, 5, "20140101", "Bend", None, 1), row(1, 5, "20140101", "Bend", "290", None),
            row(1, 5, "20140102", " Salem ", "13B", 3), row(2, None, "20140231", None, "13A", 2), row(2, None, "20140231", None, "13A", 2),
            row(3, 5, "20140101", "Bend", "13A", None), row(None, 5, None, "", "13A", 2)]
    got = {r.report_id: (r.agency_id, r.day, r.place, r.offence_code, r.first and r.first.offence_code, r.several)
           for r in report_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (5, date(2014, 1, 2), "SALEM", "13B", None, True), 2: (None, None, None, "13A", None, False),
                   None: (5, None, "", "13A", None, False)}


def test_incomplete_reports_are_in_no_pair(spark):
    rows = _incidents(random.Random(4))
    whole = {(row.report_a, row.report_b) for row in double_reported(spark.createDataFrame(rows, SCHEMA)).collect()}
    odd = []
    for place, missing in enumerate(("agency_id", "incident_date", "city", "state_code", "offence_code", "submitted_at")):
        at = [c.split()[0] for c in SCHEMA.split(", ")].index(missing)
        for report in (9000 + 2 * place, 9001 + 2 * place):
            row = [report, report % 2, "20130101", f"Town {place}", "OR", "09A", "20", "12", "W", datetime(2015, 1, 1)]
            odd.append((*row[:at], None, *row[at + 1:]))
    pairs = {(row.report_a, row.report_b) for row in double_reported(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert len(pairs & whole) >= 18
    assert max(max(pair) for pair in pairs) < 9000


def test_reports_are_weighed_once(spark):
    """Both sides of the last join read the same weighed reports instead of working them out again."""
    plan = double_reported(spark.createDataFrame(_incidents(random.Random(4)), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1 and "Generate" not in plan


def test_no_incidents(spark):
    assert double_reported(spark.createDataFrame([], SCHEMA)).count() == 0
