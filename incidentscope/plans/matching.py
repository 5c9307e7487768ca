"""Reports that tell which records mean the same thing: incidents reported twice, and places spelt slightly wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentscope.operators.geo import geocode_places, incident_places
from incidentscope.operators.linkage import double_reported
from incidentscope.operators.spelling import plain_name, similar_names
from incidentscope.plans.geocoding import DEFAULT_COUNTRY
from incidentscope.sources.tables import gazetteer, incident_reports


def run_double_reported_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reports by two agencies that are probably one incident."""
    return double_reported(incident_reports(spark, folder))


def misspelt_places(incidents: DataFrame, candidates: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Places that the gazetteer doesn't have as written, with its most similar entries of their state.

    Entries are at most two edits away, outer spaces and case apart; equally near ones each give a row. ``incidents`` counts the
    place's rows.
    """
    entries = candidates.select("address").distinct().withColumn("state", F.substring_index("address", ", ", -1)).withColumn(
        "city", F.expr("left(address, length(address) - length(state) - 2)")).where("length(address) > length(state) + 1")
    located = (geocode_places(entries, candidates, country)
               .select(F.col("address").alias("match"), "state", plain_name("city").alias("known_name"), "lat", "lon"))
    places = incident_places(incidents, "city", "state_code")
    missed = (places.join(geocode_places(places, candidates, country), ["city", "state"], "left_anti")
              .select("city", "state", plain_name("city").alias("name"), F.col("rows").alias("incidents")))
    nearest = F.min("distance").over(Window.partitionBy("state", "name"))
    similar = similar_names(missed, located, "state").withColumn("nearest", nearest).where("distance = nearest")
    return (missed.join(similar, ["state", "name"]).join(located, ["state", "known_name"])
            .select("city", "state", "match", "distance", "lat", "lon", "incidents"))


def run_misspelt_place_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident place that the gazetteer misses by its spelling, with its likely entry."""
    return misspelt_places(incident_reports(spark, folder), gazetteer(spark, folder))
