"""Reading the incident tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Readers return lazy
DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INCIDENT_REPORTS = "incident_reports"
AGENCIES = "agencies"
PLACE_COORDINATES = "place_coordinates"
GAZETTEER = "gazetteer"
GEOCODE_REPLIES = "geocode_replies"

# Columns of a submitted incident record, in file order.
INCIDENT_COLUMNS = [
    "report_id", "agency_id", "master_year", "incident_date", "city", "state_code",
    "population", "offence_code", "location_code", "offender_race_code", "bias_code",
    "victim_count", "submitted_at", "source_file",
]


def table_path(folder: str, name: str) -> str:
    """Path of one table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """One Parquet table of the folder.

    A declared ``schema`` (DDL) skips reading file footers to infer one, which
    matters for the many small reads of fixed-shape tables.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The incident fact table as submitted: codes, years and populations as text."""
    return read_table(spark, folder, INCIDENT_REPORTS)


def place_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded addresses: ``address`` (``CITY, ST``), ``lat``, ``lon``."""
    return read_table(spark, folder, PLACE_COORDINATES)


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate locations per address, ranked."""
    return read_table(spark, folder, GAZETTEER)


def geocode_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw replies of a geocoding service, one per request."""
    return read_table(spark, folder, GEOCODE_REPLIES)
