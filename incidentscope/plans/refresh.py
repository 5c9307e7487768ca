"""Refresh jobs: prepare a table once, save it, and publish the reports that start from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.operators.dedup import latest_per_report
from incidentscope.operators.enrich import enrich_incidents, enriched_table
from incidentscope.operators.lookups import CodeTables, load_code_tables
from incidentscope.operators.rank import with_position
from incidentscope.plans import city, counts
from incidentscope.plans.geocoding import refresh_candidates
from incidentscope.plans.inputs import decoded_incidents
from incidentscope.session import materialize, new_scratch_folder
from incidentscope.sources.delimited import write_report
from incidentscope.sources.tables import PLACE_COORDINATES, incident_reports, place_coordinates, table_path

CURATED_REPORT_COLUMNS = ["report", "yr", "month", "offence", "location", "bias", "offender", "state", "n"]
MAP_REPORT_COLUMNS = ["report", "city", "state", "offence", "measure", "lat", "lon", "yr", "new_place"]


def curated_reports(raw: DataFrame, codes: CodeTables, out: str) -> DataFrame:
    """All ten count reports, free of repeats and outdated versions, tagged by ``report``.

    The latest version of each report is decoded once and saved at ``out``, by reporting year; the count reports are
    answered from there. Submitting a row again changes nothing. ``out`` must not exist yet.
    """
    decoded = enriched_table(enrich_incidents(latest_per_report(raw), codes))
    decoded.hint("rebalance", "yr").write.mode("errorifexists").partitionBy("yr").parquet(out)
    saved = raw.sparkSession.read.schema(decoded.schema).parquet(out)
    return counts.tagged_reports(counts.count_once(saved), counts.REPORT_KEYS).select(*CURATED_REPORT_COLUMNS)


def merged_coordinates(known: DataFrame, resolved: DataFrame) -> DataFrame:
    """Known places with their coordinates, and newly resolved ones marked by ``new_place``."""
    new = resolved.where("lat is not null and lon is not null")
    return (known.select("city", "state", "lat", "lon", F.lit(False).alias("new_place"))
            .unionByName(new.select("city", "state", "lat", "lon", F.lit(True).alias("new_place"))))


def city_map_reports(rows: DataFrame, places: DataFrame, year: int = city.LATEST_YEAR) -> DataFrame:
    """City rates of one year and city counts of all years as one table, with each row's position by its measure."""
    rows = materialize(city.count_once(rows))
    located = places.drop("new_place")
    rates = city.city_rates_for_year(rows, located, year).select(
        F.lit("rates").alias("report"), "*", F.col("rate").alias("measure"), F.lit(year).alias("yr"))
    counted = city.city_counts_all_years(rows, located, per_year=True).select(
        F.lit("counts").alias("report"), "*", F.col("n").cast("double").alias("measure"))
    flags = places.select("city", "state", "new_place")
    both = rates.drop("rate").unionByName(counted.drop("n")).join(flags, ["city", "state"])
    return with_position(both.select(*MAP_REPORT_COLUMNS), "report", "measure")


def city_map_refresh(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Add newly resolved places to the known coordinates and publish both city map reports with them.

    Below ``out``, which must not exist yet, the merged coordinates are saved as a coordinate table that the city reports
    load, and each report as one headerless CSV file, highest measure first.
    """
    resolved = refresh_candidates(spark, folder).where(F.col("status") == "OK")
    known = city.coordinates_by_place(place_coordinates(spark, folder))
    places = materialize(merged_coordinates(known, resolved))
    places.select(F.concat_ws(", ", "city", "state").alias("address"), "lat", "lon").write.mode("errorifexists").parquet(
        table_path(out, PLACE_COORDINATES))
    rows = city.city_incidents(decoded_incidents(spark, folder, ["offence"]))
    reports = materialize(city_map_reports(rows, places))
    for name in ("rates", "counts"):
        write_report(reports.where(F.col("report") == name).drop("report"), os.path.join(out, name),
                     order=[F.col("position"), F.col("state"), F.col("city"), F.col("offence"), F.col("yr")])
    return reports


def run_curated_report_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ten count reports over the latest version of each report."""
    return curated_reports(incident_reports(spark, folder), load_code_tables(spark, folder),
                           out or new_scratch_folder(spark, "curated-decoded"))


def run_city_map_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both city map reports, with the places that the geocoder has newly resolved."""
    return city_map_refresh(spark, folder, out or new_scratch_folder(spark, "city-map"))
