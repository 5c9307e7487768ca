"""Comparisons across states, cities, biases and time of year.

These answer the questions the dashboard is built around: which biases drive
offences, how states and cities compare, and when in the year offences peak.
Each starts from counted incident rows, aggregates first, and runs its windows
over the aggregated table only (one row per category, state or city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentscope.functions.columns import (
    arrived_late,
    MONTH_NAMES,
    month_number_of_abbrev,
    valid_incident_date,
)
from incidentscope.operators.aggregate import sum_by
from incidentscope.operators.enrich import population_number
from incidentscope.operators.quality import LATE_AFTER_DAYS
from incidentscope.operators.rank import dominant
from incidentscope.plans import counts
from incidentscope.plans.inputs import decoded_incidents
from incidentscope.plans.views import counted
from incidentscope.sources.tables import AGENCIES, incident_reports, read_table

CITIES_PER_STATE = 5
RANKING_YEAR = 2015


def bias_share_by_state(bias_state: DataFrame) -> DataFrame:
    """Per state and bias: offences and their share of the state's offences."""
    cells = sum_by(counted(bias_state), ["state", "bias"])
    state_total = F.sum("n").over(Window.partitionBy("state"))
    return cells.withColumn("share", F.col("n") / state_total).select("state", "bias", "n", "share")


def city_rankings(rows: DataFrame, year: int = RANKING_YEAR,
                  per_state: int = CITIES_PER_STATE) -> DataFrame:
    """The cities with the highest offence rate per 1,000 residents in each state.

    A city's rate in ``year`` is its offences divided by its population. When
    a city reports more than one usable population that year, the largest is
    used, which gives the lower, conservative rate. Cities without a usable
    population have no rate. Ties are broken by city name.
    """
    pop = population_number(rows)
    per_city = (rows.where(F.col("yr") == F.lit(year))
                .groupBy("state", "city")
                .agg(F.count("offence_code").alias("n"),
                     F.max(F.when(pop > 0, pop)).alias("population"))
                .where(F.col("city").isNotNull() & F.col("population").isNotNull()))
    rated = per_city.withColumn("rate", F.col("n") / F.col("population") * F.lit(1000.0))
    order = Window.partitionBy("state").orderBy(F.col("rate").desc(), F.col("city").asc())
    ranked = rated.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= per_state) \
        .select("state", "rank", "city", "n", "population", "rate")


def bias_yearly_change(monthly_bias: DataFrame) -> DataFrame:
    """Per bias and reporting year: offences, and the change since the bias' previous year."""
    cells = sum_by(counted(monthly_bias).where(F.col("yr").isNotNull()), ["bias", "yr"])
    previous = Window.partitionBy("bias").orderBy("yr")
    return (cells.withColumns({"prev_yr": F.lag("yr").over(previous),
                               "prev_n": F.lag("n").over(previous)})
            .withColumn("change", F.col("n") - F.col("prev_n"))
            .select("bias", "yr", "n", "prev_yr", "prev_n", "change"))


def peak_month_by_bias(monthly_bias: DataFrame) -> DataFrame:
    """Per bias, the calendar month (or tied months) with the most offences, over all years."""
    rows = counted(monthly_bias).withColumn("month_no", month_number_of_abbrev("month")) \
        .where(F.col("month_no").isNotNull())
    cells = sum_by(rows, ["bias", "month_no"])
    with_share = cells.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("bias")))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return dominant(with_share, ["bias"]).select(
        "bias", "month_no", F.element_at(names, F.col("month_no")).alias("month"), "n", "share")


def agency_reporting_summary(raw: DataFrame, agencies: DataFrame,
                             lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per reporting agency: rows, distinct reports, zero-incident rows and late arrivals.

    Rows are aggregated per agency first; the agency table, which grows with
    the number of agencies, is joined to the one-row-per-agency result.
    """
    day = valid_incident_date("incident_date")
    late = arrived_late(day, "submitted_at", lag_days)
    per_agency = raw.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("report_id").alias("reports"),
        F.count_if(F.col("offence_code").isNull()).alias("zero_incident_rows"),
        F.count_if(day.isNotNull() & late).alias("late_rows"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"))
    return (per_agency.join(agencies.select("agency_id", "agency_name", "agency_type",
                                            F.col("state_code").alias("state")),
                            "agency_id", "left")
            .select("agency_id", "agency_name", "agency_type", "state", "rows", "reports",
                    "zero_incident_rows", "late_rows", "first_submitted", "last_submitted"))


# ---- runs over a folder of tables -------------------------------------------------------

def run_bias_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each bias' share of each state's offences."""
    return bias_share_by_state(counts.run_bias_state_counts(spark, folder))


def run_city_rankings_for_year(spark: SparkSession, folder: str, year: int = RANKING_YEAR) -> DataFrame:
    """The five cities with the highest offence rates in each state, in one year."""
    rows = decoded_incidents(spark, folder, [])
    return city_rankings(rows, year)


def run_bias_yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of offences per bias."""
    return bias_yearly_change(counts.run_monthly_bias_counts(spark, folder, after_year=None))


def run_peak_month_by_bias(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar month in which each bias' offences peak."""
    return peak_month_by_bias(counts.run_monthly_bias_counts(spark, folder, after_year=None))


def run_agency_reporting_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Submission volume, zero-incident reports and late arrivals per agency."""
    return agency_reporting_summary(incident_reports(spark, folder), read_table(spark, folder, AGENCIES))


