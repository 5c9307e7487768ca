"""Offences against residents: rates per state, and what a city's population leads one to expect.

A place is a city with its state. Outer spaces and case don't count, so spelling variants are one place and its
residents count once. A place's population in a year is the largest whole number above 0 that its rows report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.functions.columns import all_digits, report_year
from incidentscope.session import materialize
from incidentscope.sources.tables import incident_reports


def place_years(raw: DataFrame) -> DataFrame:
    """``city, state, yr, population, n`` per place and reporting year. Rows without a city form a place of their own."""
    people = F.trim("population")
    rows = raw.select(F.upper(F.trim("city")).alias("city"), F.col("state_code").alias("state"),
                      report_year("master_year").alias("yr"), "offence_code",
                      F.when(all_digits(people), people.try_cast("double")).alias("people"))
    return (rows.where("yr is not null").groupBy("city", "state", "yr")
            .agg(F.max(F.when(F.col("people") > 0, F.col("people"))).alias("population"),
                 F.count("offence_code").alias("n")))


def state_rates_per_year(places: DataFrame) -> DataFrame:
    """Offences per 1,000 residents of each state and year.

    Offences of places without a population, and of rows without a city, are counted in ``left_out`` instead.
    """
    known = F.col("city").isNotNull() & F.col("population").isNotNull()
    totals = places.groupBy("state", "yr").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n"),
        F.sum(F.when(known, F.col("population"))).alias("population"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("left_out"))
    return totals.where("population is not null").select(
        "state", "yr", "n", "population", (F.col("n") / F.col("population") * 1000).alias("rate"), "left_out")


def city_expected_offences(places: DataFrame) -> DataFrame:
    """Each city's offences beside the number expected if all residents of that year were alike.

    ``score`` is twice the difference of the square roots. Chance moves it by about 1 for small and large cities alike,
    so that a tiny place doesn't top the list by a single offence.
    """
    known = materialize(places.where("city is not null and population is not null"))
    years = known.groupBy("yr").agg((F.sum("n") / F.sum("population")).alias("per_head"))
    expected = F.col("population") * F.col("per_head")
    return known.join(years, "yr").select("city", "state", "yr", "n", "population", expected.alias("expected"),
                                          (2 * (F.sqrt("n") - F.sqrt(expected))).alias("score"))


def run_state_rates_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Offences per 1,000 residents for each state and reporting year."""
    return state_rates_per_year(place_years(incident_reports(spark, folder)))


def run_city_expected_offences(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's yearly offences compared with what its population leads one to expect."""
    return city_expected_offences(place_years(incident_reports(spark, folder)))
