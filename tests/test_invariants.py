"""Laws the reports keep: row counts, shared totals, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from incidentscope.operators.enrich import enrich_incidents
from incidentscope.operators.lookups import load_code_tables
from incidentscope.plans import counts, views
from incidentscope.plans.inputs import decoded_incidents
from incidentscope.sources.tables import incident_reports
from tests.oracle import as_multiset


def test_enrichment_keeps_rows_and_codes(spark, odd):
    raw = incident_reports(spark, odd)
    enriched = decoded_incidents(spark, odd, ["offence", "location", "bias", "offender"])
    assert enriched.count() == raw.count()
    got = as_multiset(enriched.select("report_id", "offence_code", "bias_code").collect())
    assert got == as_multiset(raw.select("report_id", "offence_code", "bias_code").collect())


def test_unfiltered_reports_and_views_share_one_total(spark, odd):
    expected = incident_reports(spark, odd).where(F.col("offence_code").isNotNull()).count()
    assert all(r.matches and r.expected == expected
               for r in views.run_count_reconciliation(spark, odd).collect())
    for view in (views.run_offence_totals, views.run_state_totals, views.run_bias_offender_matrix,
                 views.run_offence_seasonality, views.run_bias_seasonality):
        df = view(spark, odd)
        assert df.agg(F.sum("n")).first()[0] <= expected
    assert views.run_bias_offender_matrix(spark, odd).agg(F.sum("n")).first()[0] == expected
    assert views.run_offence_totals(spark, odd).agg(F.sum("n")).first()[0] == expected
    pivot = views.run_offence_month_pivot(spark, odd)
    months = [c for c in pivot.columns if c != "offence"]
    in_pivot = pivot.agg(sum(F.sum(c) for c in months)).first()[0]
    assert in_pivot == views.run_offence_seasonality(spark, odd).agg(F.sum("n")).first()[0]


def test_results_do_not_depend_on_partitioning(spark, odd):
    codes = load_code_tables(spark, odd)
    raw = incident_reports(spark, odd)
    one = counts.monthly_bias_counts(enrich_incidents(raw.coalesce(1), codes), None)
    many = counts.monthly_bias_counts(enrich_incidents(raw.repartition(17), codes), None)
    assert as_multiset(one.collect()) == as_multiset(many.collect())


def test_reports_run_on_the_typed_year_partitioned_table(spark, odd, scratch):
    import contextlib
    import io
    import os

    from incidentscope.plans import city
    from incidentscope.operators.geo import coordinates_by_place
    from incidentscope.sources.ingest import type_incidents, write_typed
    from incidentscope.sources.tables import place_coordinates

    raw = incident_reports(spark, odd)
    typed_path = os.path.join(scratch, "typed")
    write_typed(type_incidents(raw), typed_path)
    typed = spark.read.parquet(typed_path)
    codes = load_code_tables(spark, odd)
    from_raw = counts.monthly_bias_counts(enrich_incidents(raw, codes, ["bias"]), 2013)
    report = counts.monthly_bias_counts(enrich_incidents(typed, codes, ["bias"]), 2013)
    assert as_multiset(report.select(*from_raw.columns).collect()) == as_multiset(from_raw.collect())
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        report.explain("formatted")
    assert "PartitionFilters: [isnotnull(yr" in plan.getvalue()
    places = coordinates_by_place(place_coordinates(spark, odd))
    want = city.city_rates_for_year(city.city_incidents(enrich_incidents(raw, codes, ["offence"])), places)
    got = city.city_rates_for_year(city.city_incidents(enrich_incidents(typed, codes, ["offence"])), places)
    assert as_multiset(got.collect()) == as_multiset(want.collect())
