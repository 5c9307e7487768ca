"""Worked cases of the resident rates, reporting gaps, release revisions, refresh jobs and audits. All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from incidentscope.operators.lookups import CodeTables
from incidentscope.operators.quality import duplicate_report_audit, population_conflicts, unknown_code_audit, validation_report
from incidentscope.operators.rank import with_position
from incidentscope.plans import city, completeness, refresh, residents
from incidentscope.plans.comparisons import city_rankings
from incidentscope.sources.tables import INCIDENT_COLUMNS, incident_reports

_TYPES = {"report_id": "bigint", "agency_id": "bigint", "victim_count": "int", "submitted_at": "timestamp"}
SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in INCIDENT_COLUMNS)
_GIVEN = {"report_id": 1, "agency_id": 1, "master_year": "2015", "incident_date": "20150110", "city": "A", "state_code": "OR",
          "population": "1000", "offence_code": "X", "location_code": "L", "offender_race_code": "R", "bias_code": "B",
          "victim_count": 1, "submitted_at": dt.datetime(2015, 2, 1), "source_file": "f"}


def _incidents(spark, *rows):
    return spark.createDataFrame([tuple((_GIVEN | r)[c] for c in INCIDENT_COLUMNS) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def codes(spark):
    known = {"offence": "X", "location": "L", "offender": "R", "bias": "B"}
    return CodeTables({name: spark.createDataFrame([(c, c.lower(), c.lower())], "code string, raw_label string, label string")
                       for name, c in known.items()}, broadcast_safe=True)


def test_state_rate_takes_the_largest_population_of_each_place(spark):
    rows = _incidents(spark, {"population": "1000"}, {"city": "a ", "population": "1200"}, {"city": "B", "population": "800"},
                      {"city": "B", "population": "N/A"}, {"city": None}, {"city": "C", "population": "0"})
    got = residents.state_rates_per_year(residents.place_years(rows)).collect()
    assert [tuple(r) for r in got] == [("OR", 2015, 4, 2000.0, 2.0, 2)]


def test_city_rankings_of_typed_rows_keep_large_cities(spark):
    rows = spark.createDataFrame([("A", "OR", 2015, 12_000_000.0, "X")], "city string, state string, yr int, population double, offence_code string")
    assert [r.population for r in city_rankings(rows).collect()] == [12_000_000.0]


def test_expected_offences_follow_population(spark):
    rows = _incidents(spark, *[{}] * 9, *[{"city": "B", "population": "3000"}] * 11)
    got = {r.city: (r.n, r.expected, round(r.score, 3)) for r in
           residents.city_expected_offences(residents.place_years(rows)).collect()}
    assert got["A"] == (9, 5.0, 1.528) and got["B"][:2] == (11, 15.0)


def test_reporting_gaps(spark):
    rows = _incidents(spark, {}, {"incident_date": "20150401", "submitted_at": dt.datetime(2015, 4, 1), "offence_code": None},
                      {"agency_id": 2}, {"agency_id": 2, "incident_date": "20990101"})
    agencies = spark.createDataFrame([(i, f"agency {i}", "OR") for i in (1, 2, 3)],
                                     "agency_id bigint, agency_name string, state_code string")
    got = {tuple(str(x) for x in (r.agency_id, r.first_month, r.last_month, r.months, r.ongoing))
           for r in completeness.reporting_gaps(rows, agencies).collect()}
    assert got == {("1", "2015-02-01", "2015-03-01", "2", "False"), ("2", "2015-02-01", "2015-04-01", "3", "True"),
                   ("3", "None", "None", "None", "True")}


def test_release_revisions(spark, codes):
    before, after = dt.datetime(2016, 6, 30, 23), dt.datetime(2016, 7, 1)
    rows = _incidents(spark, {"report_id": 1}, {"report_id": 1, "submitted_at": after, "bias_code": "other"},
                      {"report_id": 2, "submitted_at": before}, {"report_id": 2, "submitted_at": after, "offence_code": "Y"},
                      {"report_id": 3, "submitted_at": after}, {"report_id": 4, "submitted_at": before, "offence_code": None},
                      {"report_id": 4, "submitted_at": after})
    got = {r.bias: tuple(r)[2:] for r in completeness.release_revisions(rows, codes).collect()}
    assert got == {"b": (2, 3, 1, 1, 1), None: (0, 1, 0, 1, 0)}


def test_positions_equal_counting_greater_measures(spark):
    values = [("a", float(i * i % 7)) for i in range(40)] + [("b", 1.0)] * 5
    got = with_position(spark.createDataFrame(values, "g string, m double"), "g", "m").collect()
    assert len(got) == 45
    assert all(r.position == 1 + sum(g == r.g and m > r.m for g, m in values) for r in got)


def test_audits_tell_copies_from_corrections(spark, codes):
    later = dt.datetime(2015, 3, 1)
    rows = _incidents(spark, {}, {}, {"submitted_at": later, "offence_code": "99", "source_file": "g"}, {"report_id": 2},
                      {"report_id": 3, "offence_code": None, "master_year": "x", "population": "0", "incident_date": "20150231"})
    audit = duplicate_report_audit(rows).collect()
    assert [(r.report_id, r["rows"], r.versions, r.changed_offence, r.changed_bias) for r in audit] == [(1, 3, 2, True, False)]
    files = {r.source_file: tuple(r)[1:] for r in validation_report(rows, codes).collect()}
    assert files == {"f": (4, 1, 1, 1, 1, 0, 1), "g": (1, 0, 0, 0, 0, 1, 0)}
    assert [tuple(r) for r in unknown_code_audit(rows, codes).collect()] == [("offence", "99", 1)]
    found = population_conflicts(_incidents(spark, {}, {"population": "900"}, {"city": "B"})).collect()
    assert [(r.city, r.populations) for r in found] == [("A", [900.0, 1000.0])]


def test_curated_reports_ignore_resubmitted_rows(spark, codes, odd, scratch):
    raw = incident_reports(spark, odd).limit(300)
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    once = refresh.curated_reports(raw, codes, os.path.join(scratch, "once"))
    twice = refresh.curated_reports(raw.union(raw), codes, os.path.join(scratch, "twice"))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    assert once.groupBy("report").agg(F.sum("n").alias("n")).select("n").distinct().count() == 1


def test_map_refresh_saves_coordinates_and_sorted_reports(spark, small, scratch):
    got = refresh.run_city_map_refresh(spark, small, scratch + "/map")
    known = city.run_city_counts_per_year(spark, small)
    assert got.where("report = 'counts' and not new_place").count() == known.count()
    saved = city.run_coordinates_load(spark, scratch + "/map")
    assert saved.count() >= city.run_coordinates_load(spark, small).count()
    part, = glob.glob(scratch + "/map/rates/part-*")
    positions = [int(line.rsplit(",", 1)[1]) for line in open(part)]
    assert positions == sorted(positions) and len(positions) == got.where("report = 'rates'").count()
    with pytest.raises(Exception, match="exist"):
        refresh.run_city_map_refresh(spark, small, scratch + "/map")
