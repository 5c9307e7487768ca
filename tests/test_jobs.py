"""Jobs that write files: what they write, and what they refuse to overwrite."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from incidentscope.plans import audits, city, geocoding, jobs
from incidentscope.sources.delimited import read_report, write_incident_files, write_report
from incidentscope.sources.ingest import ingest_incident_files, type_incidents
from incidentscope.sources.tables import incident_reports
from tests.oracle import as_multiset


def _csv_lines(folder):
    parts = glob.glob(os.path.join(folder, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        return fh.read().splitlines()


def test_quarantine_holds_failing_rows_with_reasons(spark, odd, scratch):
    out = os.path.join(scratch, "quarantine")
    audits.write_quarantine(spark, odd, out)
    rows = spark.read.parquet(out)
    report = audits.run_incident_validation_report(spark, odd)
    assert rows.where(F.size("reasons") == 0).count() == 0
    worst = report.agg(F.sum("no_offence")).first()[0]
    assert rows.where(F.array_contains("reasons", "no_offence")).count() == worst


def test_geocode_refresh_job_writes_rows_and_failures(spark, medium, scratch):
    paths = geocoding.geocode_refresh_job(spark, medium, scratch)
    found = _csv_lines(paths["coordinates"])
    assert found[0] == "address,latitude,longitude,comment"
    assert len(found) - 1 == geocoding.run_geocode_refresh(spark, medium).count()
    failures = _csv_lines(paths["failures"])
    assert failures[0] == "address,reason"
    candidates = geocoding.refresh_candidates(spark, medium)
    assert len(failures) - 1 == candidates.where(F.col("status") != "OK").count()


def test_place_lists_are_written_with_headers(spark, small, scratch):
    city.write_places_to_geocode(spark, small, os.path.join(scratch, "places"))
    assert _csv_lines(os.path.join(scratch, "places"))[0] == "city,state,address,rows"
    geocoding.write_geocoded_places(spark, small, os.path.join(scratch, "geo"))
    assert _csv_lines(os.path.join(scratch, "geo"))[0] == "address,city,state,lat,lon,candidate_rank"


def test_lookup_files_keep_quoted_commas_and_leading_spaces(spark, scratch):
    # Made-up code tables written as delimited files.
    paths = {}
    for name, body in (("offence", 'code,label\n13A," Assault, aggravated"\n'),
                       ("location", "code,label\n1, Home\n"),
                       ("bias", 'code,label\n11," Anti-A, mixed"\n'),
                       ("offender", "code,label\nU,Unknown\n")):
        path = os.path.join(scratch, f"{name}.csv")
        with open(path, "w") as fh:
            fh.write(body)
        paths[name] = path
    got = {(r.lookup, r.code): (r.raw_label, r.label)
           for r in jobs.lookup_load_from_files(spark, paths).collect()}
    assert got[("offence", "13A")] == (" Assault, aggravated", "Assault, aggravated")
    assert got[("location", "1")] == (" Home", "Home")
    assert got[("offender", "U")] == ("Unknown", "Unknown")


def test_ingest_types_every_row_and_refuses_to_overwrite(spark, odd, scratch):
    raw = os.path.join(scratch, "raw")
    table = incident_reports(spark, odd)
    as_text = table.withColumn("submitted_at",
                               F.date_format("submitted_at", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    write_incident_files(as_text.repartition(3), raw)
    out = os.path.join(scratch, "typed")
    got = ingest_incident_files(spark, raw, out)
    assert as_multiset(got.collect()) == as_multiset(type_incidents(table).select(*got.columns).collect())
    with pytest.raises(Exception):
        ingest_incident_files(spark, raw, out)
    ingest_incident_files(spark, raw, out, overwrite=True)
    assert spark.read.parquet(out).count() == table.count()


def test_written_enriched_table_is_partitioned_by_year(spark, small, scratch):
    out = os.path.join(scratch, "enriched")
    jobs.write_enriched(spark, small, out)
    assert any(d.startswith("yr=") for d in os.listdir(out))
    assert spark.read.parquet(out).count() == incident_reports(spark, small).count()


def test_adhoc_job_writes_grouped_results_as_one_file(spark, small, scratch):
    grouped = os.path.join(scratch, "grouped")
    jobs.adhoc_query_job(spark, small, grouped, jobs.DOCUMENTED_SELECT, jobs.DOCUMENTED_WHERE,
                         jobs.DOCUMENTED_GROUP_BY)
    assert len(glob.glob(os.path.join(grouped, "part-*"))) == 1
    rows = os.path.join(scratch, "rows")
    jobs.adhoc_query_job(spark, small, rows, ["report_id", "state"], "yr = 2015")
    assert spark.read.csv(rows).count() == jobs.run_adhoc_incident_query(
        spark, small, ["report_id", "state"], "yr = 2015").count()


def test_large_report_files_are_read_by_many_tasks(spark, scratch):
    report = spark.range(20_000).selectExpr("concat('He said \"', id, '\", then left') as said", "id as n")
    broken = spark.createDataFrame([("two\nlines", 1), ("a\rb", 2), ("", 3), (None, 4)], "said string, n long")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        for name, df, parts in (("plain", report, 5), ("broken", report.unionByName(broken), 1)):
            path = os.path.join(scratch, name)
            write_report(df, path)
            got = read_report(spark, path, "said string, n long")
            assert got.rdd.getNumPartitions() >= parts
            assert as_multiset(got.collect()) == as_multiset(df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
