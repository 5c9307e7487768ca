"""Text parsing agrees with a plain-Python statement of each rule on random input."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incidentscope.functions.columns import (
    MONTH_NAMES,
    address_city,
    address_state,
    month_abbrev,
    population_value,
    report_year,
    valid_incident_date,
)

TEXT = st.text(alphabet="0123456789 .,aZ\t\n-", max_size=12)
MAYBE_TEXT = st.one_of(st.none(), TEXT)


def year_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if t and all(c in "0123456789" for c in t):
        value = int(t)
        return value if value < 2**31 else None
    return None


def month_rule(s):
    if s is None:
        return None
    mm = s[4:6]
    return MONTH_NAMES[int(mm) - 1] if mm in {f"{i:02d}" for i in range(1, 13)} else None


def population_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    parts = t.split(".")
    digits = set("0123456789")
    if len(parts) <= 2 and parts[0] and set(parts[0]) <= digits and \
            (len(parts) == 1 or (parts[1] and set(parts[1]) <= digits)):
        return float(t)
    return None


def date_rule(s):
    if s is None or len(s) != 8 or not all(c in "0123456789" for c in s):
        return None
    try:
        return datetime.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def address_rule(s):
    if s is None:
        return (None, None)
    pieces = s.split(",")
    return (pieces[0], pieces[1].strip(" ") if len(pieces) > 1 else None)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MAYBE_TEXT, min_size=1, max_size=200))
def test_parsers_match_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", report_year("s").alias("y"), month_abbrev("s").alias("m"),
                    population_value("s").alias("p"), valid_incident_date("s").alias("d"),
                    address_city("s").alias("c"), address_state("s").alias("st")).collect()
    for r in got:
        assert r.y == year_rule(r.s), r.s
        assert r.m == month_rule(r.s), r.s
        assert r.p == population_rule(r.s), r.s
        if r.s is None or not r.s.startswith("0000"):
            assert r.d == date_rule(r.s), r.s
        assert (r.c, r.st) == address_rule(r.s), r.s


def test_calendar_dates_including_leap_days(spark):
    values = ["20160229", "20150229", "20151231", "20150431", "20150000", "20151301"]
    got = [r.d for r in spark.createDataFrame([(v,) for v in values], "s string")
           .select(valid_incident_date("s").alias("d")).collect()]
    assert got == [datetime.date(2016, 2, 29), None, datetime.date(2015, 12, 31), None, None, None]
