"""Operators agree with brute-force Python versions on random small tables."""

from __future__ import annotations

import statistics
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incidentscope.operators.aggregate import zero_fill
from incidentscope.operators.rank import (
    dominant,
    flag_above_median,
    rank_labels,
    running_total,
)

LABEL = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " c", "é"]))
CELLS = st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]), LABEL,
                           st.integers(min_value=0, max_value=9)), min_size=1, max_size=25)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _unique(rows):
    """One row per (row key, label): later duplicates are summed."""
    out = defaultdict(int)
    for r, c, n in rows:
        out[(r, c)] += n
    return [(r, c, n) for (r, c), n in out.items()]


def _label_key(label):
    """Binary order with null last, as the operators sort labels."""
    return (label is None, (label or "").encode("utf-8"))


@SETTINGS
@given(CELLS)
def test_zero_fill_is_the_full_grid_of_observed_values(spark, rows):
    rows = _unique(rows)
    df = spark.createDataFrame(rows, "r string, c string, n long")
    got = {(x.r, x.c): x.n for x in zero_fill(df, "r", "c").collect()}
    rs, cs = {r for r, _, _ in rows}, {c for _, c, _ in rows}
    want = {(r, c): 0 for r in rs for c in cs}
    want.update({(r, c): n for r, c, n in rows})
    assert got == want


@SETTINGS
@given(CELLS)
def test_dominant_keeps_every_tied_maximum(spark, rows):
    rows = _unique(rows)
    df = spark.createDataFrame(rows, "r string, c string, n long")
    got = sorted((x.r, x.c or "", x.n) for x in dominant(df, ["r"]).collect())
    top = defaultdict(int)
    for r, _, n in rows:
        top[r] = max(top[r], n)
    assert got == sorted((r, c or "", n) for r, c, n in rows if n == top[r])


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=20), min_size=1, max_size=15))
def test_median_flag_and_positions(spark, totals):
    rows = [(f"k{i:02d}", n) for i, n in enumerate(totals)]
    df = spark.createDataFrame(rows, "k string, n long")
    med = statistics.median(totals)
    got = {x.k: x.level for x in flag_above_median(df).collect()}
    assert got == {k: ("high crime" if n > med else "low crime") for k, n in rows}
    positions = {x.k: x.position for x in rank_labels(df, "k").collect()}
    order = sorted(rows, key=lambda kv: (kv[1], kv[0]))
    assert positions == {k: i + 1 for i, (k, _) in enumerate(order)}


@SETTINGS
@given(CELLS)
def test_running_total_follows_label_order(spark, rows):
    rows = _unique(rows)
    df = spark.createDataFrame(rows, "r string, c string, n long")
    got = {(x.r, x.c): x.running for x in running_total(df, ["r"], "c").collect()}
    want = {}
    for r in {r for r, _, _ in rows}:
        acc = 0
        for _, c, n in sorted((x for x in rows if x[0] == r), key=lambda x: _label_key(x[1])):
            acc += n
            want[(r, c)] = acc
    assert got == want


INCIDENT_ROWS = st.lists(st.tuples(
    st.sampled_from(["TOWN", "CITY", None]),           # city
    st.sampled_from(["2014", "2015", " 2015", None]),  # reporting year as filed
    st.sampled_from(["1000", "2000", "0", "N/A", None, " 500 "]),  # population as filed
    st.sampled_from(["X", "Y", None]),                  # offence code
), min_size=1, max_size=30)


@SETTINGS
@given(INCIDENT_ROWS)
def test_city_rates_for_year_match_brute_force(spark, rows):
    # Made-up incidents in two cities; both cities are located.
    from pyspark.sql import functions as F

    from incidentscope.operators.geo import coordinates_by_place
    from incidentscope.plans import city

    df = spark.createDataFrame(rows, "city string, master_year string, population string, "
                                     "offence_code string") \
        .withColumns({"state": F.lit("ST"), "offence": F.col("offence_code")})
    df = df.withColumn("yr", F.trim("master_year").try_cast("int"))
    places = coordinates_by_place(spark.createDataFrame(
        [("TOWN, ST", 1.0, 2.0), ("CITY, ST", 3.0, 4.0)], "address string, lat double, lon double"))
    got = {(r.city, r.offence, r.rate) for r in
           city.city_rates_for_year(city.city_incidents(df), places, 2015).collect()}

    groups = defaultdict(int)
    for c, y, p, o in rows:
        year = y.strip(" ") if y is not None else None
        if c is None or year != "2015":
            continue
        pop = float(p.strip(" ")) if p is not None and p.strip(" ").isdigit() else None
        groups[(c, o, pop)] += 1 if o is not None else 0
    want = {(c, o, n / pop * 1000) for (c, o, pop), n in groups.items() if pop}
    assert got == want
