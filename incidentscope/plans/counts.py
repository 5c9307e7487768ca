"""Count reports: offences counted by time, place and category.

Each report counts, per group, the incident rows that carry an offence code.
Rows without one (zero-incident reports) still form their groups, with a
count of 0, so a report's groups cover every input row. Null keys group
together. Reports are unordered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.operators.aggregate import count_by
from incidentscope.plans.inputs import decoded_incidents

# Grouping keys of each count report, in output column order.
REPORT_KEYS = {
    "monthly_bias_counts": ["yr", "month", "bias"],
    "monthly_offence_counts": ["yr", "month", "offence"],
    "monthly_offender_counts": ["yr", "month", "offender"],
    "bias_offender_counts": ["bias", "offender"],
    "state_offender_counts": ["state", "offender"],
    "offence_bias_counts": ["offence", "bias"],
    "offence_location_counts": ["offence", "location"],
    "offence_state_counts": ["offence", "state"],
    "bias_state_counts": ["bias", "state"],
    "offence_location_state_counts": ["offence", "location", "state"],
}


def count_once(enriched: DataFrame) -> DataFrame:
    """Counted incidents by the keys of all reports together.

    Its size is bounded by the categories, not by the incidents. Summing ``n`` over some of the keys gives a report.
    """
    return count_by(enriched, list(dict.fromkeys(c for keys in REPORT_KEYS.values() for c in keys)))


def tagged_reports(cells: DataFrame, reports: Mapping[str, Sequence[str]]) -> DataFrame:
    """Several reports over counted cells as one table: ``report``, all key columns, ``n``.

    Each report is one grouping set, so all come from one pass. Columns that a report doesn't have are null.
    """
    cols = [c for c in cells.columns if c != "n"]

    def set_id(keys: Sequence[str]) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)

    names = F.create_map(*[F.lit(x) for name, keys in reports.items() for x in (set_id(keys), name)])
    groups = cells.groupingSets([list(keys) for keys in reports.values()], *cols).agg(
        F.sum("n").alias("n"), F.grouping_id().cast("int").alias("__set"))
    return groups.select(F.element_at(names, F.col("__set")).alias("report"), *cols, "n")


def monthly_bias_counts(enriched: DataFrame, after_year: int | None = None) -> DataFrame:
    """``yr, month, bias, n`` for reporting years after ``after_year`` (all years if None)."""
    rows = enriched if after_year is None else enriched.where(F.col("yr") > F.lit(after_year))
    return count_by(rows, REPORT_KEYS["monthly_bias_counts"])


def monthly_offence_counts(enriched: DataFrame) -> DataFrame:
    """``yr, month, offence, n``."""
    return count_by(enriched, REPORT_KEYS["monthly_offence_counts"])


def monthly_offender_counts(enriched: DataFrame) -> DataFrame:
    """``yr, month, offender, n``."""
    return count_by(enriched, REPORT_KEYS["monthly_offender_counts"])


def bias_offender_counts(enriched: DataFrame) -> DataFrame:
    """``bias, offender, n``: the input of the bias-by-offender heat map."""
    return count_by(enriched, REPORT_KEYS["bias_offender_counts"])


def state_offender_counts(enriched: DataFrame) -> DataFrame:
    """``state, offender, n``."""
    return count_by(enriched, REPORT_KEYS["state_offender_counts"])


def offence_bias_counts(enriched: DataFrame) -> DataFrame:
    """``offence, bias, n``."""
    return count_by(enriched, REPORT_KEYS["offence_bias_counts"])


def offence_location_counts(enriched: DataFrame) -> DataFrame:
    """``offence, location, n``."""
    return count_by(enriched, REPORT_KEYS["offence_location_counts"])


def offence_state_counts(enriched: DataFrame) -> DataFrame:
    """``offence, state, n``."""
    return count_by(enriched, REPORT_KEYS["offence_state_counts"])


def bias_state_counts(enriched: DataFrame) -> DataFrame:
    """``bias, state, n``."""
    return count_by(enriched, REPORT_KEYS["bias_state_counts"])


def location_state_counts(enriched: DataFrame) -> DataFrame:
    """``location, state, n``: the location rollup of the offence-location-state report."""
    return count_by(enriched, ["location", "state"])


def offence_location_state_counts(enriched: DataFrame) -> DataFrame:
    """``offence, location, state, n``."""
    return count_by(enriched, REPORT_KEYS["offence_location_state_counts"])


# Flagship: the documented run keeps reporting years after 2013.
FLAGSHIP_AFTER_YEAR = 2013


def run_monthly_bias_counts(spark: SparkSession, folder: str,
                            after_year: int | None = FLAGSHIP_AFTER_YEAR) -> DataFrame:
    """Offences by reporting year, month and bias, for years after ``after_year``."""
    return monthly_bias_counts(decoded_incidents(spark, folder, ["bias"]), after_year)


def run_monthly_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by reporting year, month and offence."""
    return monthly_offence_counts(decoded_incidents(spark, folder, ["offence"]))


def run_monthly_offender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by reporting year, month and offender group."""
    return monthly_offender_counts(decoded_incidents(spark, folder, ["offender"]))


def run_bias_offender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by bias and offender group."""
    return bias_offender_counts(decoded_incidents(spark, folder, ["bias", "offender"]))


def run_state_offender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by state and offender group."""
    return state_offender_counts(decoded_incidents(spark, folder, ["offender"]))


def run_offence_bias_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by offence and bias."""
    return offence_bias_counts(decoded_incidents(spark, folder, ["offence", "bias"]))


def run_offence_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by offence and location type."""
    return offence_location_counts(decoded_incidents(spark, folder, ["offence", "location"]))


def run_offence_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by offence and state."""
    return offence_state_counts(decoded_incidents(spark, folder, ["offence"]))


def run_bias_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by bias and state."""
    return bias_state_counts(decoded_incidents(spark, folder, ["bias"]))


def run_offence_location_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by offence, location type and state."""
    return offence_location_state_counts(
        decoded_incidents(spark, folder, ["offence", "location"]))
