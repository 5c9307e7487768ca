"""Audits of the submitted incident records and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentscope.operators.approx import (
    approx_distinct_places_by_state,
    approx_distinct_reports_by_month,
    approx_top_codes,
)
from incidentscope.operators.lookups import load_code_tables
from incidentscope.operators.quality import (
    duplicate_report_audit,
    failing_rows,
    late_arrival_summary,
    population_conflicts,
    unknown_code_audit,
    validation_report,
)
from incidentscope.sources.tables import incident_reports


def run_incident_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission file, rows failing each basic check."""
    return validation_report(incident_reports(spark, folder), load_code_tables(spark, folder))


def write_quarantine(spark: SparkSession, folder: str, out: str) -> None:
    """Write every failing row, with its reasons, to a quarantine folder (Parquet).

    The folder must not exist yet.
    """
    rows = failing_rows(incident_reports(spark, folder), load_code_tables(spark, folder))
    rows.write.mode("errorifexists").parquet(out)


def run_duplicate_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids submitted more than once, copies told apart from corrections."""
    return duplicate_report_audit(incident_reports(spark, folder))


def run_unknown_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Incident codes the code tables cannot decode, with their frequency."""
    return unknown_code_audit(incident_reports(spark, folder), load_code_tables(spark, folder))


def run_late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident month, how many records arrived more than 90 days late."""
    return late_arrival_summary(incident_reports(spark, folder))


def run_population_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Place-years with more than one usable population."""
    return population_conflicts(incident_reports(spark, folder))


def run_approx_distinct_places_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting cities per state."""
    return approx_distinct_places_by_state(incident_reports(spark, folder))


def run_approx_distinct_reports_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct incident reports per incident month."""
    return approx_distinct_reports_by_month(incident_reports(spark, folder))


def run_approx_top_offences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ten most frequent offence codes."""
    return approx_top_codes(incident_reports(spark, folder), "offence_code", 10)
