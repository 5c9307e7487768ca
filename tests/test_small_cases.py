"""Hand-worked cases for the rules the reports follow, on rows built here."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from incidentscope.functions.columns import (
    address_city,
    address_state,
    month_abbrev,
    point_caption,
    population_value,
    report_year,
)
from incidentscope.operators.aggregate import zero_fill
from incidentscope.operators.enrich import enrich_incidents
from incidentscope.operators.filters import adhoc_query, compare, exclude_label, slice_by
from incidentscope.operators.geo import coordinates_by_place, parse_geocode_replies
from incidentscope.operators.lookups import CodeTableError, code_tables_from_frames
from incidentscope.operators.rank import (
    dominant,
    flag_above_mean,
    flag_above_median,
    rank_labels,
    top_n,
)
from incidentscope.plans import city, views
from incidentscope.sources.delimited import read_incident_files, write_report
from incidentscope.sources.tables import INCIDENT_COLUMNS

INCIDENT_DDL = ", ".join(
    f"{c} {'bigint' if c in ('report_id', 'agency_id') else 'int' if c == 'victim_count' else 'timestamp' if c == 'submitted_at' else 'string'}"
    for c in INCIDENT_COLUMNS)
TS = datetime.datetime(2016, 1, 1)


def incidents(spark, rows):
    """Incident rows from dicts; unspecified columns are null (invented test data)."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in INCIDENT_COLUMNS}
        base.update(report_id=i, agency_id=1, state_code="ST", submitted_at=TS, source_file="f")
        base.update(r)
        full.append(tuple(base[c] for c in INCIDENT_COLUMNS))
    return spark.createDataFrame(full, INCIDENT_DDL)


def codes(spark, offences=(("X", "  X label"), ("Y", "Y label"))):
    # Made-up code tables for the tests.
    lookup = "code string, label string"
    return code_tables_from_frames(
        spark.createDataFrame(list(offences), lookup),
        spark.createDataFrame([("1", " Home")], lookup),
        spark.createDataFrame([("11", " Anti-A, mixed")], lookup),
        spark.createDataFrame([("U", "Unknown"), ("W", "Group 1")], lookup))


def test_month_year_and_population_parsing(spark):
    df = spark.createDataFrame(
        [("20150231", " 2014 ", "1000"), ("20151301", "FY2012", "N/A"), (None, None, " 0 "),
         ("2013-07-04", "2014\n", "")], "d string, y string, p string")
    got = df.select(month_abbrev("d"), report_year("y"), population_value("p")).collect()
    assert [tuple(r) for r in got] == [("Feb", 2014, 1000.0), (None, None, None),
                                       (None, None, 0.0), (None, None, None)]


def test_codes_match_exactly_and_rows_stay(spark):
    raw = incidents(spark, [{"location_code": "1"}, {"location_code": "01"},
                            {"location_code": None}, {"location_code": "1 "}])
    out = enrich_incidents(raw, codes(spark), ["location"])
    assert out.count() == 4
    labels = sorted((r.location_code or "", r.location or "") for r in out.collect())
    assert labels == [("", ""), ("01", ""), ("1", "Home"), ("1 ", "")]


def test_repeated_code_in_a_code_table_is_refused(spark):
    with pytest.raises(CodeTableError):
        codes(spark, offences=(("X", "a"), ("X", "b")))


def test_zero_incident_rows_form_a_group_with_count_zero(spark):
    raw = incidents(spark, [{"master_year": "2015"}, {"master_year": "2015"},
                            {"master_year": "2015", "offence_code": "X", "bias_code": "11"}])
    from incidentscope.plans.counts import monthly_bias_counts
    got = sorted((r.bias or "", r.n) for r in
                 monthly_bias_counts(enrich_incidents(raw, codes(spark), ["bias"])).collect())
    assert got == [("", 0), ("Anti-A, mixed", 1)]


def _city_rows(spark, rows, coords):
    raw = incidents(spark, rows)
    enriched = enrich_incidents(raw, codes(spark), ["offence"])
    places = coordinates_by_place(spark.createDataFrame(coords, "address string, lat double, lon double"))
    return city.city_incidents(enriched), places


def test_all_years_reports_attach_years_both_ways(spark):
    base = {"city": "TOWN", "state_code": "ST", "population": "1000"}
    rows = [dict(base, master_year="2014", offence_code="X"),
            dict(base, master_year="2015", offence_code="X"),
            dict(base, master_year="2015", offence_code="X"),
            dict(base, master_year="2015", offence_code="Y")]
    r, places = _city_rows(spark, rows, [("TOWN, ST", 1.0, 2.0)])
    rates = {(x.offence, x.rate, x.yr) for x in city.city_rates_all_years(r, places, per_year=False).collect()}
    assert rates == {(o, v, y) for o, v in (("X label", 1.0), ("X label", 2.0), ("Y label", 1.0))
                     for y in (2014, 2015)}
    per_year = {(x.offence, x.rate, x.yr) for x in city.city_rates_all_years(r, places, per_year=True).collect()}
    assert per_year == {("X label", 1.0, 2014), ("X label", 2.0, 2015), ("Y label", 1.0, 2015)}
    totals = sorted((x.offence, x.n, x.yr) for x in city.city_counts_all_years(r, places, per_year=False).collect())
    assert totals == [("X label", 3, 2014), ("X label", 3, 2015), ("Y label", 1, 2014), ("Y label", 1, 2015)]
    counted = sorted((x.offence, x.n, x.yr) for x in city.city_counts_all_years(r, places, per_year=True).collect())
    assert counted == [("X label", 1, 2014), ("X label", 2, 2015), ("Y label", 1, 2015)]


def test_population_zero_null_and_text_give_no_rate(spark):
    rows = [{"city": "TOWN", "master_year": "2015", "offence_code": "X", "population": p}
            for p in ("1000", "2000", "0", None, "abc")]
    r, places = _city_rows(spark, rows, [("TOWN, ST", 1.0, 2.0)])
    assert sorted(x.rate for x in city.city_rates_for_year(r, places, 2015).collect()) == [0.5, 1.0]


def test_duplicate_coordinates_do_not_inflate_counts(spark):
    rows = [{"city": "TOWN", "master_year": "2015", "offence_code": "X"}]
    r, places = _city_rows(spark, rows, [("TOWN, ST", 1.0, 2.0), ("TOWN, ST", 1.0, 2.0),
                                         ("TOWN, ST", 0.5, 9.0)])
    got = city.city_counts_for_year(r, places, 2015).collect()
    assert [(x.n, x.lat, x.lon) for x in got] == [(1, 0.5, 9.0)]


def test_addresses_split_on_commas(spark):
    df = spark.createDataFrame([("A, ST",), ("A",), ("A, B, ST",), (" A ,  ST ",)], "address string")
    got = [tuple(r) for r in df.select(address_city("address"), address_state("address")).collect()]
    assert got == [("A", "ST"), ("A", None), ("A", "B"), (" A ", "ST")]


def test_filter_values_match_as_literal_strings(spark):
    # Made-up values that look like SQL keywords, codes and quoted text.
    values = ["OR", "23D", "NEW TOWN", "a, b", "it's", "x OR 1=1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for v in values:
        assert [r.v for r in slice_by(df, v=v).collect()] == [v]
        assert df.where(compare("v", "=", v)).count() == 1


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 10)], "k string, n long")
    med = {r.k: r.level for r in flag_above_median(df).collect()}
    assert med == {"a": "low crime", "b": "low crime", "c": "high crime", "d": "high crime"}
    mean = {r.k: r.level for r in flag_above_mean(df).collect()}
    assert [k for k, v in mean.items() if v == "above nat avg"] == ["d"]
    equal = spark.createDataFrame([("a", 5), ("b", 5), ("c", 5)], "k string, n long")
    assert {r.level for r in flag_above_median(equal).collect()} == {"low crime"}
    assert {r.level for r in flag_above_mean(equal).collect()} == {"below nat avg"}


def test_ties_in_dominant_and_top_n(spark):
    df = spark.createDataFrame([("s", "a", 5), ("s", "b", 5), ("s", "c", 1)], "state string, k string, n long")
    assert sorted(r.k for r in dominant(df, ["state"]).collect()) == ["a", "b"]
    assert [r.k for r in top_n(df, "k", n=1).collect()] == ["a"]
    assert top_n(df, "k", n=10).count() == 3


def test_positions_break_ties_by_label_with_null_last(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 1), ("c", 1)], "k string, n long")
    got = [(r.k, r.position) for r in rank_labels(df, "k").orderBy("position").collect()]
    assert got == [("a", 1), ("c", 2), (None, 3), ("b", 4)]


def test_zero_fill_covers_observed_values_only(spark):
    cells = spark.createDataFrame([("Jan", "a", 1), ("Mar", "b", 2)], "m string, k string, n long")
    got = sorted(tuple(r) for r in zero_fill(cells, "m", "k").collect())
    assert got == [("Jan", "a", 1), ("Jan", "b", 0), ("Mar", "a", 0), ("Mar", "b", 2)]


def test_zero_fill_keeps_null_labels(spark):
    cells = spark.createDataFrame([("x", None, 3), ("y", "a", 1)], "r string, c string, n long")
    got = sorted((r.r, r.c or "", r.n) for r in zero_fill(cells, "r", "c").collect())
    assert got == [("x", "", 3), ("x", "a", 0), ("y", "", 0), ("y", "a", 1)]


def test_unknown_placeholder_is_dropped_but_null_stays(spark):
    df = spark.createDataFrame([("Unknown",), (None,), ("Group 1",)], "offender string")
    assert sorted((r.offender or "") for r in exclude_label(df, "offender").collect()) == ["", "Group 1"]


def test_reply_statuses(spark):
    # Made-up geocoder replies: candidates, an empty list, an error object, broken text.
    replies = spark.createDataFrame([
        ("A, ST", '[{"lat":"1.5","lon":"-2"},{"lat":"9","lon":"9"}]'),
        ("B, ST", "[]"),
        ("C, ST", '{"error":"Unable to geocode"}'),
        ("D, ST", "<html>502</html>"),
        ("E, ST", '[{"lat":"n/a"}]'),
    ], "address string, body string").withColumn("requested_at", F.lit(TS))
    got = {r.address: (r.status, r.lat, r.lon, r.error) for r in parse_geocode_replies(replies).collect()}
    assert got == {"A, ST": ("OK", 1.5, -2.0, None), "B, ST": ("NOT_FOUND", None, None, None),
                   "C, ST": ("ERROR", None, None, "Unable to geocode"),
                   "D, ST": ("ERROR", None, None, None), "E, ST": ("OK", None, None, None)}


def test_caption_has_fixed_decimals(spark):
    df = spark.createDataFrame([("Theft", "TOWN", "ST", 0.123456)], "o string, c string, s string, r double")
    text = df.select(point_caption("o", "c", "s", "r")).first()[0]
    assert text == "Theft in TOWN, ST: 0.1235 per 1,000 residents"


def test_swapped_headers_fail_the_read(spark, scratch):
    good = os.path.join(scratch, "in")
    os.makedirs(good)
    header = "\t".join(INCIDENT_COLUMNS)
    swapped = "\t".join([INCIDENT_COLUMNS[1], INCIDENT_COLUMNS[0]] + INCIDENT_COLUMNS[2:])
    row = "\t".join(["1"] * len(INCIDENT_COLUMNS))
    with open(os.path.join(good, "a.tsv"), "w") as fh:
        fh.write(header + "\n" + row + "\n")
    with open(os.path.join(good, "b.tsv"), "w") as fh:
        fh.write(swapped + "\n" + row + "\n")
    with pytest.raises(Exception):
        read_incident_files(spark, good).collect()


def test_writing_over_an_existing_report_fails(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, n long")
    path = os.path.join(scratch, "report")
    write_report(df, path)
    with pytest.raises(Exception):
        write_report(df, path)


def test_adhoc_query_shapes(spark):
    raw = incidents(spark, [{"master_year": "2014", "offence_code": "X", "bias_code": "11"},
                            {"master_year": "2012", "offence_code": "Y"}])
    e = enrich_incidents(raw, codes(spark))
    assert adhoc_query(e, ["yr", "offence"]).count() == 2
    assert adhoc_query(e, ["yr"], where="yr > 2013").count() == 1
    grouped = adhoc_query(e, ["count(offence_code) AS n", "yr"], group_by=["yr"])
    assert grouped.columns == ["n", "yr"]
    assert adhoc_query(e, ["count(*) AS n"]).first().n == 2


def test_views_drop_empty_groups_but_keep_unknown_codes(spark):
    report = spark.createDataFrame([("a", "S", 2), (None, "S", 0), (None, "T", 3)],
                                   "offence string, state string, n long")
    got = sorted((r.offence or "", r.n) for r in views.offence_totals(report).collect())
    assert got == [("", 3), ("a", 2)]


def test_calendar_order_puts_unknown_names_last(spark):
    from incidentscope.operators.rank import calendar_order
    df = spark.createDataFrame([("Mar",), ("xx",), ("Jan",), (None,)], "month string")
    got = [tuple(r) for r in calendar_order(df).collect()]
    assert got[:2] == [("Jan", 1), ("Mar", 3)]
    assert {r[0] for r in got[2:]} == {"xx", None} and all(r[1] is None for r in got[2:])


def test_keep_members_matches_null_keys(spark):
    from incidentscope.operators.aggregate import keep_members
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, n long")
    members = spark.createDataFrame([(None,), ("a",)], "k string")
    assert sorted(r.n for r in keep_members(df, members, "k", max_members=10).collect()) == [1, 2]


def test_code_tables_are_rechecked_when_their_files_change(spark, scratch):
    # Made-up code tables written to a fresh folder.
    from incidentscope.operators.lookups import load_code_tables
    folder = os.path.join(scratch, "codes")
    rows = [("X", "a")]
    spark.createDataFrame(rows, "offence_code string, offence_label string") \
        .write.parquet(os.path.join(folder, "offence_codes.parquet"))
    assert load_code_tables(spark, folder, names=("offence",)).broadcast_safe
    assert load_code_tables(spark, folder, names=("offence",)).broadcast_safe
    spark.createDataFrame([("X", "b")], "offence_code string, offence_label string") \
        .write.mode("append").parquet(os.path.join(folder, "offence_codes.parquet"))
    with pytest.raises(CodeTableError):
        load_code_tables(spark, folder, names=("offence",))


def test_gazetteer_picks_best_us_candidate(spark):
    # Made-up places and gazetteer candidates, including a foreign decoy and a broken row.
    from incidentscope.operators.geo import geocode_places
    places = spark.createDataFrame([("A", "ST", "A, ST"), ("B", "ST", "B, ST"), ("C", "ST", "C, ST")],
                                   "city string, state string, address string")
    gaz = spark.createDataFrame([
        ("A, ST", "us", 2, 1.0, 1.0), ("A, ST", "us", 1, 5.0, 5.0), ("A, ST", "us", 1, 4.0, 9.0),
        ("A, ST", "fr", 0, 0.0, 0.0),
        ("B, ST", "us", 1, None, 3.0), ("B, ST", None, 1, 2.0, 2.0),
        ("C, ST", "US", 1, 1.0, 1.0),
    ], "address string, country string, candidate_rank int, lat double, lon double")
    got = [tuple(r) for r in geocode_places(places, gaz).collect()]
    assert got == [("A, ST", "A", "ST", 4.0, 9.0, 1)]


def test_reply_edge_cases(spark):
    # Made-up reply bodies: numbers instead of strings, scalars, nulls inside the list.
    replies = spark.createDataFrame([
        ("A", '[{"lat": 1.25, "lon": -3}]'), ("B", '"just text"'), ("C", "null"),
        ("D", "[null]"), ("E", '{"error": null}'), ("F", ""),
    ], "address string, body string").withColumn("requested_at", F.lit(TS))
    got = {r.address: (r.status, r.lat, r.lon, r.error) for r in parse_geocode_replies(replies).collect()}
    assert got == {"A": ("OK", 1.25, -3.0, None), "B": ("ERROR", None, None, None),
                   "C": ("ERROR", None, None, None), "D": ("OK", None, None, None),
                   "E": ("ERROR", None, None, None), "F": ("ERROR", None, None, None)}


def test_late_arrival_boundaries(spark):
    # Made-up submissions around the 90-day limit after 2015-01-01.
    from incidentscope.operators.quality import late_arrival_summary, late_rows
    rows = [
        ("20150101", datetime.datetime(2015, 4, 1, 0, 0, 0)),   # exactly 90 days: not late
        ("20150101", datetime.datetime(2015, 4, 1, 0, 0, 1)),   # one second later: late
        ("20150101", datetime.datetime(2015, 1, 1, 23, 59, 59)),
        ("20150231", datetime.datetime(2016, 1, 1)),            # not a real day: ignored
    ]
    raw = incidents(spark, [{"incident_date": d, "submitted_at": ts} for d, ts in rows])
    summary = late_arrival_summary(raw).collect()
    assert [(r.incident_year, r.incident_month, r.rows, r.late_rows, r.max_lag_days) for r in summary] \
        == [(2015, 1, 3, 1, 90)]
    assert [r.lag_days_actual for r in late_rows(raw).collect()] == [90]
