"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from incidentscope.functions.columns import valid_incident_date
from incidentscope.plans import audits
from incidentscope.sources.tables import incident_reports


def test_distinct_places_within_five_percent(spark, medium):
    raw = incident_reports(spark, medium)
    exact = {r.state: r.c for r in raw.groupBy(F.col("state_code").alias("state"))
             .agg(F.count_distinct("city").alias("c")).collect()}
    for r in audits.run_approx_distinct_places_by_state(spark, medium).collect():
        assert abs(r.places - exact[r.state]) <= 0.05 * exact[r.state]


def test_distinct_reports_within_five_percent(spark, medium):
    raw = incident_reports(spark, medium)
    d = valid_incident_date("incident_date")
    exact = {(r.y, r.m): r.c for r in raw.where(d.isNotNull())
             .groupBy(F.year(d).alias("y"), F.month(d).alias("m"))
             .agg(F.count_distinct("report_id").alias("c")).collect()}
    got = audits.run_approx_distinct_reports_by_month(spark, medium).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.incident_year, r.incident_month)]
        assert abs(r.reports - want) <= 0.05 * want


def test_top_offences_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    raw = incident_reports(spark, folder).where(F.col("offence_code").isNotNull())
    total = raw.count()
    exact = {r.offence_code: r.n for r in raw.groupBy("offence_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = audits.run_approx_top_offences(spark, folder).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.n - exact[r.offence_code]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {c for c, n in exact.items() if n > tenth + 0.002 * total}
    assert must <= {r.offence_code for r in got}
