"""Jobs that write and read tables also run on an incident table without rows."""

from __future__ import annotations

import os

import pytest

from incidentscope.plans import city, completeness, jobs, matching, report_files, surroundings, views
from incidentscope.sources.delimited import write_incident_files
from incidentscope.sources.ingest import TYPED_COLUMNS, ingest_incident_files
from incidentscope.sources.tables import incident_reports
from incidentscope.streaming import jobs as streaming


@pytest.fixture(scope="module")
def empty(spark, odd, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("no-incidents"))
    for file in os.listdir(odd):
        if file.endswith("_codes.parquet") or file.split(".")[0] in ("incident_reports", "gazetteer", "place_coordinates", "agencies"):
            table = spark.read.parquet(os.path.join(odd, file))
            (table.where("false") if file.startswith("incident") else table).write.parquet(os.path.join(folder, file))
    return folder


@pytest.mark.parametrize("run", [
    report_files.enriched_incidents, report_files.incident_validation_report, report_files.monthly_bias_counts,
    streaming.run_incremental_incident_ingest, streaming.run_streaming_corrected_bias_counts, jobs.run_incident_dedup_upsert,
    matching.run_double_reported_incidents, matching.run_misspelt_place_lookup, city.run_rate_map_points, views.run_offence_totals,
    surroundings.run_offence_burst_scan, surroundings.run_city_peer_rates, surroundings.run_smoothed_intensity_map,
    views.run_offender_matrix_completed, completeness.run_recent_month_estimates])
def test_no_rows_in_no_rows_out(spark, empty, run):
    assert run(spark, empty).count() == 0


def test_submission_files_without_lines(spark, empty, scratch):
    write_incident_files(incident_reports(spark, empty), f"{scratch}/raw")
    typed = ingest_incident_files(spark, f"{scratch}/raw", f"{scratch}/typed")
    assert typed.columns == TYPED_COLUMNS and typed.count() == 0
