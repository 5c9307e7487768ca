"""Reports written as CSV files, and read back.

Each job computes one report, writes it to ``out`` as a single headerless file (place lists have a header) and returns
the written rows. Without ``out`` the file goes to a new folder under the shared checkpoint folder. An existing path fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from incidentscope.plans import audits, city, counts, geocoding, jobs
from incidentscope.session import new_scratch_folder
from incidentscope.sources.delimited import read_report, write_report


def _written(run: Callable[..., DataFrame], header: bool = False) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
        report = run(spark, folder)
        path = out or new_scratch_folder(spark, "report")
        write_report(report, path, header=header)
        return read_report(spark, path, report.schema, header=header)

    job.__doc__ = run.__doc__
    return job


monthly_bias_counts = _written(counts.run_monthly_bias_counts)
monthly_offence_counts = _written(counts.run_monthly_offence_counts)
monthly_offender_counts = _written(counts.run_monthly_offender_counts)
bias_offender_counts = _written(counts.run_bias_offender_counts)
state_offender_counts = _written(counts.run_state_offender_counts)
offence_bias_counts = _written(counts.run_offence_bias_counts)
offence_location_counts = _written(counts.run_offence_location_counts)
offence_state_counts = _written(counts.run_offence_state_counts)
bias_state_counts = _written(counts.run_bias_state_counts)
offence_location_state_counts = _written(counts.run_offence_location_state_counts)
city_rates_for_year = _written(city.run_city_rates_for_year)
city_counts_for_year = _written(city.run_city_counts_for_year)
adhoc_incident_query = _written(jobs.run_adhoc_incident_query)
places_to_geocode = _written(city.run_places_to_geocode, header=True)
geocoded_places = _written(geocoding.run_geocode_places, header=True)


def geocode_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """New coordinates of places that had none; the places still without any are written beside them and logged."""
    paths = geocoding.geocode_refresh_job(spark, folder, out or new_scratch_folder(spark, "geocoding"))
    return read_report(spark, paths["coordinates"], "address string, latitude double, longitude double, comment string",
                       header=True).toDF("address", "lat", "lon", "status")


def incident_validation_report(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per submission file, rows failing each basic check. The failing rows go to ``quarantine`` with their reasons."""
    audits.write_quarantine(spark, folder, quarantine or new_scratch_folder(spark, "quarantine"))
    return audits.run_incident_validation_report(spark, folder)


def enriched_incidents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The decoded incident table, written as Parquet by reporting year for later reports."""
    path = out or new_scratch_folder(spark, "enriched")
    jobs.write_enriched(spark, folder, path)
    schema = jobs.run_enrich_incidents(spark, folder).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)
