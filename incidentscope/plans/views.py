"""Dashboard views: the data behind each chart, as long-form tables.

Every view starts from a count report, not from incident rows, so it works on
a table whose size is bounded by the number of categories. Report groups with
a count of 0 hold only rows without an offence; views drop them first. A null
label with a positive count (an unknown code) is a category like any other,
so totals still add up. Ties are broken by label ascending, in binary order,
with null last. Zero-filled matrices cover observed values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentscope.functions.columns import MONTH_NAMES, month_number_of_abbrev, month_start
from incidentscope.operators.aggregate import keep_members, pivot_wide, sum_by, zero_fill
from incidentscope.operators.margins import share_out_unknown
from incidentscope.operators.rank import (
    dominant,
    flag_above_mean,
    flag_above_median,
    preview,
    rank_labels,
    running_total,
    top_n,
)
from incidentscope.plans import counts
from incidentscope.plans.inputs import decoded_incidents
from incidentscope.session import materialize

# Offender label that stands for "not known"; some charts leave it out.
UNKNOWN_OFFENDER = "Unknown"
# Location panels shown by default: schools, homes and streets.
DEFAULT_PANEL_LOCATIONS = ("School, primary or secondary", "Home or residence",
                           "School or college", "Street or roadway")
TOP_OFFENCES = 10
PREVIEW_ROWS = 20


def counted(report: DataFrame) -> DataFrame:
    """Report groups that hold at least one counted incident."""
    return report.where(F.col("n") > 0)


def without_label(df: DataFrame, col: str, label: str = UNKNOWN_OFFENDER) -> DataFrame:
    """Drop a placeholder category; null labels stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit(label)))


def _month_names(month_no: str = "month_no"):
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col(month_no))


def label_totals_by_median(report: DataFrame, label: str) -> DataFrame:
    """``label, n, level, position``: totals split at their median, ascending positions."""
    totals = sum_by(counted(report), [label])
    return rank_labels(flag_above_median(totals), label).select(label, "n", "level", "position")


def offence_totals(offence_state: DataFrame) -> DataFrame:
    """Total offences per offence label, flagged against the median, with positions."""
    return label_totals_by_median(offence_state, "offence")


def bias_totals(bias_state: DataFrame) -> DataFrame:
    """Total offences per bias label, flagged against the median, with positions."""
    return label_totals_by_median(bias_state, "bias")


def state_totals(offence_state: DataFrame) -> DataFrame:
    """Total offences per state."""
    return sum_by(counted(offence_state), ["state"])


def offender_totals(state_offender: DataFrame) -> DataFrame:
    """Total offences per offender group without ``Unknown``, ascending positions."""
    totals = sum_by(without_label(counted(state_offender), "offender"), ["offender"])
    return rank_labels(totals, "offender").select("offender", "n", "position")


def offender_stack_by_state(state_offender: DataFrame) -> DataFrame:
    """Per state and offender group, the count and the running total a stacked bar draws."""
    cells = sum_by(counted(state_offender), ["state", "offender"])
    return running_total(cells, ["state"], "offender", out="stack_end") \
        .select("state", "offender", "n", "stack_end")


def dominant_bias_by_state(bias_state: DataFrame) -> DataFrame:
    """Per state, the bias (or tied biases) with the most offences, states ranked by it.

    The ranking window spans one row per state and dominant bias, a table
    bounded by the number of states.
    """
    cells = sum_by(counted(bias_state), ["state", "bias"])
    top = dominant(cells, ["state"])
    order = Window.orderBy(F.col("n").desc(), F.col("state").asc_nulls_last())
    return top.withColumn("position", F.dense_rank().over(order)) \
        .select("state", "n", "bias", "position")


def bias_offender_matrix(bias_offender: DataFrame) -> DataFrame:
    """Zero-filled bias × offender group matrix, ``Unknown`` kept."""
    cells = sum_by(counted(bias_offender), ["bias", "offender"])
    return zero_fill(cells, "bias", "offender")


def location_totals(offence_location_state: DataFrame) -> DataFrame:
    """Total offences per location type, flagged against the mean, with positions."""
    totals = sum_by(counted(offence_location_state), ["location"])
    return rank_labels(flag_above_mean(totals), "location") \
        .select("location", "n", "level", "position")


def location_state_panels(offence_location_state: DataFrame,
                          locations: Sequence[str] = DEFAULT_PANEL_LOCATIONS) -> DataFrame:
    """Offences per state for each chosen location type."""
    chosen = counted(offence_location_state).where(F.col("location").isin(list(locations)))
    return sum_by(chosen, ["location", "state"])


def top_offence_timeline(monthly_offence: DataFrame, n: int = TOP_OFFENCES) -> DataFrame:
    """Monthly counts of the ``n`` offences with the largest totals, zero-filled.

    The month axis is taken after keeping only the top offences. The monthly counts, a small table,
    are computed once for the totals and for the timeline.
    """
    rows = materialize(counted(monthly_offence))
    top = top_n(sum_by(rows, ["offence"]), "offence", n=n).select("offence")
    kept = keep_members(rows, top, "offence", max_members=n)
    dated = kept.withColumn("month_start", month_start("yr", month_number_of_abbrev("month"))) \
        .where(F.col("month_start").isNotNull())
    cells = sum_by(dated, ["month_start", "offence"])
    return zero_fill(cells, "month_start", "offence")


def _seasonal(report: DataFrame, label: str) -> DataFrame:
    rows = counted(report).withColumn("month_no", month_number_of_abbrev("month")) \
        .where(F.col("month_no").isNotNull())
    filled = zero_fill(sum_by(rows, [label, "month_no"]), label, "month_no")
    return filled.select("month_no", _month_names().alias("month"), label, "n")


def _yearly(report: DataFrame, label: str) -> DataFrame:
    rows = counted(report).where(F.col("yr").isNotNull())
    return zero_fill(sum_by(rows, ["yr", label]), "yr", label).select("yr", label, "n")


def offence_seasonality(monthly_offence: DataFrame) -> DataFrame:
    """Offences by calendar month over all years, zero-filled."""
    return _seasonal(monthly_offence, "offence")


def offender_yearly_trend(monthly_offender: DataFrame) -> DataFrame:
    """Offences per reporting year and offender group without ``Unknown``, zero-filled."""
    return _yearly(without_label(monthly_offender, "offender"), "offender")


def offender_seasonality(monthly_offender: DataFrame) -> DataFrame:
    """Offences by calendar month and offender group without ``Unknown``, zero-filled."""
    return _seasonal(without_label(monthly_offender, "offender"), "offender")


def bias_yearly_trend(monthly_bias: DataFrame) -> DataFrame:
    """Offences per reporting year and bias, zero-filled."""
    return _yearly(monthly_bias, "bias")


def bias_seasonality(monthly_bias: DataFrame) -> DataFrame:
    """Offences by calendar month and bias over all years, zero-filled."""
    return _seasonal(monthly_bias, "bias")


def offence_month_pivot(monthly_offence: DataFrame) -> DataFrame:
    """One row per offence, one count column per calendar month (``Jan`` … ``Dec``)."""
    rows = counted(monthly_offence).where(F.col("month").isNotNull())
    return pivot_wide(rows, "offence", "month", "n", MONTH_NAMES)


def report_preview(report: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First rows of the monthly bias report: largest counts first, then keys ascending."""
    order = [F.col("n").desc(), F.col("yr").asc_nulls_last(), F.col("month").asc_nulls_last(),
             F.col("bias").asc_nulls_last()]
    return preview(report, order, n).select("row_no", "yr", "month", "bias", "n")


# Unfiltered count reports whose counts must all add up to the same total.
RECONCILED_REPORTS = (
    "monthly_offence_counts", "monthly_offender_counts", "bias_offender_counts",
    "state_offender_counts", "offence_bias_counts", "offence_location_counts",
    "offence_state_counts", "bias_state_counts", "offence_location_state_counts",
)


def count_reconciliation(enriched: DataFrame,
                         reports: Sequence[str] = RECONCILED_REPORTS) -> DataFrame:
    """Per unfiltered count report: the sum of its counts against the counted incidents.

    The incidents are counted once by all keys; all reports and the number of counted
    incidents come from that table in one pass. The ten totals are then compared in one small window.
    """
    groups = counts.tagged_reports(counts.count_once(enriched), {r: counts.REPORT_KEYS[r] for r in reports} | {"": []})
    totals = groups.groupBy("report").agg(F.sum("n").cast("bigint").alias("total"))
    expected = F.max(F.when(F.col("report") == "", F.col("total"))).over(Window.partitionBy())
    return (totals.withColumn("expected", expected)
            .where(F.col("report") != "")
            .select("report", "total", "expected", (F.col("total") == F.col("expected")).alias("matches")))


# ---- runs over a folder of tables -------------------------------------------------------

def run_offence_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total offences per offence label, flagged against the median, with positions."""
    return offence_totals(counts.run_offence_state_counts(spark, folder))


def run_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total offences per state."""
    return state_totals(counts.run_offence_state_counts(spark, folder))


def run_offender_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total offences per offender group without Unknown, with ascending positions."""
    return offender_totals(counts.run_state_offender_counts(spark, folder))


def run_offender_stack_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, offences by offender group with the running total of a stacked bar."""
    return offender_stack_by_state(counts.run_state_offender_counts(spark, folder))


def run_bias_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total offences per bias label, flagged against the median, with positions."""
    return bias_totals(counts.run_bias_state_counts(spark, folder))


def run_dominant_bias_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The bias with the most offences in each state (ties kept), states ranked."""
    return dominant_bias_by_state(counts.run_bias_state_counts(spark, folder))


def run_bias_offender_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled bias by offender-group matrix for a heat map."""
    return bias_offender_matrix(counts.run_bias_offender_counts(spark, folder))


def run_offender_matrix_completed(spark: SparkSession, folder: str) -> DataFrame:
    """The bias by offender-group matrix with offences of unknown groups shared out over the known ones."""
    return share_out_unknown(run_bias_offender_matrix(spark, folder), "bias", "offender", UNKNOWN_OFFENDER)


def run_location_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total offences per location type, flagged against the mean, with positions."""
    return location_totals(counts.location_state_counts(decoded_incidents(spark, folder, ["location"])))


def run_location_state_panels(spark: SparkSession, folder: str,
                              locations: Sequence[str] = DEFAULT_PANEL_LOCATIONS) -> DataFrame:
    """Offences per state for the chosen location types."""
    rows = decoded_incidents(spark, folder, ["location"])
    return location_state_panels(counts.location_state_counts(rows), locations)


def run_top_offence_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts of the ten largest offences, zero-filled."""
    return top_offence_timeline(counts.run_monthly_offence_counts(spark, folder))


def run_offence_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by calendar month and offence over all years, zero-filled."""
    return offence_seasonality(counts.run_monthly_offence_counts(spark, folder))


def run_offender_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Offences per reporting year and offender group without Unknown, zero-filled."""
    return offender_yearly_trend(counts.run_monthly_offender_counts(spark, folder))


def run_offender_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by calendar month and offender group without Unknown, zero-filled."""
    return offender_seasonality(counts.run_monthly_offender_counts(spark, folder))


def run_bias_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Offences per reporting year and bias, zero-filled."""
    return bias_yearly_trend(counts.run_monthly_bias_counts(spark, folder, after_year=None))


def run_bias_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Offences by calendar month and bias over all years, zero-filled."""
    return bias_seasonality(counts.run_monthly_bias_counts(spark, folder, after_year=None))


def run_offence_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per offence with a count column for each calendar month."""
    return offence_month_pivot(counts.run_monthly_offence_counts(spark, folder))


def run_report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the monthly bias report after 2013, largest counts first."""
    return report_preview(counts.run_monthly_bias_counts(spark, folder))


def run_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every unfiltered count report adds up to the counted incidents."""
    return count_reconciliation(decoded_incidents(spark, folder, ["offence", "location", "bias",
                                                                  "offender"]))
