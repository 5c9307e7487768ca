"""Reports that see a place together with its surroundings: bursts, similar cities nearby, and a smooth heat map."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.functions.columns import valid_incident_date
from incidentscope.operators.bursts import burst_scan
from incidentscope.operators.dedup import latest_per_report
from incidentscope.operators.geo import attach_coordinates, coordinates_by_place, smoothed_grid
from incidentscope.operators.nearby import peer_rates
from incidentscope.plans import city
from incidentscope.plans.residents import place_years
from incidentscope.sources.tables import incident_reports, place_coordinates

SCANNED_YEARS = (2011, 2015)


def offence_bursts(incidents: DataFrame, places: DataFrame, years: tuple[int, int] = SCANNED_YEARS) -> DataFrame:
    """Each located place's most unusual months in the years from the first to the last, by the latest version of each report."""
    latest = latest_per_report(incidents.select("report_id", "submitted_at", "offence_code", "incident_date", "city", "state_code"), narrow=True)
    day = valid_incident_date("incident_date")
    month = (F.year(day) - years[0]) * 12 + F.month(day) - 1
    months = (years[1] - years[0] + 1) * 12
    counted = (latest.where(F.col("offence_code").isNotNull())
               .groupBy("city", F.col("state_code").alias("state"), month.alias("month")).agg(F.count("*").alias("n"))
               .where((F.col("month") >= 0) & (F.col("month") < months)))
    return burst_scan(attach_coordinates(counted, places), date(years[0], 1, 1), months)


def run_offence_burst_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Places and months with an unusual burst of offences."""
    return offence_bursts(incident_reports(spark, folder), coordinates_by_place(place_coordinates(spark, folder)))


def run_city_peer_rates(spark: SparkSession, folder: str, year: int = city.LATEST_YEAR) -> DataFrame:
    """Each located city's offence rate in one year beside that of the nearest cities of similar size."""
    cities = place_years(incident_reports(spark, folder)).where((F.col("yr") == year) & F.col("population").isNotNull())
    return peer_rates(attach_coordinates(cities, coordinates_by_place(place_coordinates(spark, folder))))


def run_smoothed_intensity_map(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly offence-count map as a smooth heat map."""
    return smoothed_grid(city.run_intensity_map_points(spark, folder))
