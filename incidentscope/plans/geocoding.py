"""Geocoding places and building map layers.

Places come from the incidents; coordinates come from a gazetteer table or
from stored replies of a geocoding service. Nothing here calls a network
service: replies are data, parsed with Spark's JSON functions.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.operators.geo import (
    cluster_points,
    coordinates_by_place,
    density_grid,
    geocode_places,
    incident_places,
    parse_geocode_replies,
    resolve_from_replies,
    unlocated_places,
)
from incidentscope.operators.markers import marker_tree
from incidentscope.plans import city
from incidentscope.session import materialize
from incidentscope.sources.delimited import write_report
from incidentscope.sources.tables import (
    gazetteer,
    geocode_replies,
    incident_reports,
    place_coordinates,
)

log = logging.getLogger(__name__)

DEFAULT_COUNTRY = "us"


def run_geocode_places(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Every incident place resolved from the gazetteer; unresolved places are absent."""
    places = incident_places(incident_reports(spark, folder), "city", "state_code")
    return geocode_places(places, gazetteer(spark, folder), country)


def write_geocoded_places(spark: SparkSession, folder: str, out: str,
                          country: str = DEFAULT_COUNTRY) -> None:
    """Write the gazetteer-resolved places as one CSV file with a header."""
    write_report(run_geocode_places(spark, folder, country), out, header=True)


def run_parse_geocode_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Status and first-candidate coordinates of every stored reply."""
    return parse_geocode_replies(geocode_replies(spark, folder))


def refresh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Places without coordinates, with the status of their latest stored reply."""
    places = coordinates_by_place(place_coordinates(spark, folder))
    missing = unlocated_places(incident_places(incident_reports(spark, folder), "city",
                                               "state_code"), places)
    return resolve_from_replies(missing, geocode_replies(spark, folder))


def geocode_refresh(candidates: DataFrame) -> DataFrame:
    """New coordinate rows: places whose latest reply found them."""
    return candidates.where(F.col("status") == "OK").select("address", "lat", "lon", "status")


def geocode_failures(candidates: DataFrame) -> DataFrame:
    """Places still unresolved, with the reason."""
    reason = F.when(F.col("status") == "ERROR",
                    F.concat(F.lit("ERROR: "), F.coalesce(F.col("error"), F.lit("invalid reply"))))
    return candidates.where(F.col("status") != "OK").select(
        "address", F.coalesce(reason, F.col("status")).alias("reason"))


def run_geocode_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates for places that had none, from their latest stored reply."""
    return geocode_refresh(refresh_candidates(spark, folder))


def geocode_refresh_job(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the new coordinate rows and the failure log as CSV files with headers.

    New rows have the columns ``address, latitude, longitude, comment``; the
    log has ``address, reason``. Both folders must not exist yet.
    """
    candidates = materialize(refresh_candidates(spark, folder))
    found = geocode_refresh(candidates).select(
        "address", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.col("status").alias("comment"))
    paths = {"coordinates": os.path.join(out_dir, "coordinates"),
             "failures": os.path.join(out_dir, "failures")}
    write_report(found, paths["coordinates"], header=True)
    failures = geocode_failures(candidates)
    write_report(failures, paths["failures"], header=True)
    # One log line per status (at most three); the reasons of single places are in the file.
    unresolved = candidates.where(F.col("status") != "OK").groupBy("status").count()
    for row in unresolved.collect():
        log.warning("geocoding left %d place(s) unresolved with status %s (details in %s)",
                    row["count"], row["status"], paths["failures"])
    return paths


def run_cluster_points(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-map points of the default offence and year, clustered at the opening zoom."""
    return cluster_points(city.run_rate_map_points(spark, folder))


def run_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted intensity per screen cell of the yearly offence-count map."""
    return density_grid(city.run_intensity_map_points(spark, folder), "n")


def run_marker_cluster_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Marker clusters of the rate map at every zoom level, linked to their parents."""
    return marker_tree(city.run_rate_map_points(spark, folder))
