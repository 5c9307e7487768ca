"""Plan shapes: no Python in the hot path, lookups broadcast, columns pruned at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from incidentscope.operators.dedup import latest_per_report
from incidentscope.operators.lookups import load_code_tables
from incidentscope.operators.spelling import similar_names
from incidentscope.plans import audits, city, completeness, counts, jobs, views
from incidentscope.sources.tables import incident_reports
from incidentscope.streaming import jobs as streaming


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("run", [
    counts.run_monthly_bias_counts, counts.run_offence_location_state_counts,
    city.run_city_rates_for_year, city.run_city_counts_all_years, views.run_top_offence_timeline,
    audits.run_duplicate_report_audit, audits.run_incident_validation_report,
])
def test_no_python_evaluation(spark, small, run):
    plan = formatted_plan(run(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookups_are_broadcast_and_facts_not_shuffled_for_them(spark, small):
    plan = formatted_plan(counts.run_offence_location_state_counts(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1 or "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = formatted_plan(counts.run_monthly_bias_counts(spark, small))
    assert ("ReadSchema: struct<master_year:string,incident_date:string,"
            "offence_code:string,bias_code:string>") in plan


def test_city_report_aggregates_before_attaching_coordinates(spark, small):
    plan = formatted_plan(city.run_city_counts_for_year(spark, small))
    head = plan.split("\n\n")[0]
    join_at = head.find("Join")
    aggregate_at = head.rfind("HashAggregate")
    assert join_at != -1 and aggregate_at > join_at


def _incident_scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines()
               if line.startswith("Location:") and "incident_reports.parquet" in line)


def test_validation_report_scans_incidents_once(spark, small):
    plan = formatted_plan(audits.run_incident_validation_report(spark, small))
    assert _incident_scans(plan) == 1


@pytest.mark.parametrize("run", [city.run_city_rates_all_years, city.run_city_counts_all_years])
def test_all_years_city_reports_scan_incidents_once(spark, small, run):
    assert _incident_scans(formatted_plan(run(spark, small))) == 1


def test_several_reports_start_from_counted_incidents(spark, small):
    for report in jobs.dashboard_reports(spark, small).values():
        assert _incident_scans(formatted_plan(report)) == 0


def test_reconciliation_scans_incidents_once(spark, small):
    plan = formatted_plan(views.run_count_reconciliation(spark, small))
    assert _incident_scans(plan) == 1
    assert "Expand" in plan


def sorted_after_shuffle_only(df) -> bool:
    """Sorting before the shuffle would hold a large piece of the table in one task's memory."""
    tree = formatted_plan(df).split("\n\n")[0]
    shuffle = tree.rindex("Exchange (")
    return "Sort (" in tree[:shuffle] and "Sort" not in tree[shuffle:]


def test_submissions_are_sorted_in_small_parts(spark, small):
    assert sorted_after_shuffle_only(latest_per_report(incident_reports(spark, small)))


def test_streamed_submissions_are_merged_in_small_parts(spark, small):
    assert sorted_after_shuffle_only(streaming.run_streaming_report_upsert(spark, small))


def test_versions_for_releases_are_sorted_in_small_parts(spark, small):
    codes = load_code_tables(spark, small, names=("bias",))
    assert sorted_after_shuffle_only(completeness.release_revisions(incident_reports(spark, small), codes))


def test_pieces_of_names_are_not_collected(spark):
    """Each name has about 65 pieces to look up; making them distinct would hold them all in memory."""
    names = spark.createDataFrame([("OR", "SALEM", "SALEN")], "state string, name string, known_name string")
    plan = formatted_plan(similar_names(names, names, "state"))
    assert not [line for line in plan.splitlines() if line.startswith("Keys [") and "piece" in line]


def test_narrow_submissions_keep_their_number_of_parts(spark, small):
    """Joined by their compressed size, a few parts would need much memory once unpacked."""
    rows = incident_reports(spark, small).select("report_id", "submitted_at", "offence_code")
    assert "REPARTITION_BY_NUM" in formatted_plan(latest_per_report(rows, narrow=True))
