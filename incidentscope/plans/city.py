"""City reports: offence counts and rates per 1,000 residents, placed on the map.

All reports sum ``n``, which is 1 for a row with an offence code and 0 for any other.
They give the same result over single incident rows and over rows counted once by
:func:`count_once`, from which a job derives several reports. They aggregate per city and
offence first and only then attach coordinates, so the join moves one row per group. Places
are matched on ``(city, state)`` exactly; cities without coordinates drop out.

Two all-years reports exist in two forms. The ``per_year=False`` form is the
established all-years report layout: it lists each rate (or each all-years
total) under every reporting year in which the city has any row, so existing
consumers of that layout keep working. The ``per_year=True`` form lists each
value under its own year.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentscope.functions.columns import point_caption
from incidentscope.operators.aggregate import rate_by, sum_by
from incidentscope.operators.enrich import population_number
from incidentscope.operators.geo import (
    attach_coordinates,
    coordinates_by_place,
    incident_places,
    unlocated_places,
)
from incidentscope.plans.inputs import decoded_incidents
from incidentscope.session import materialize, new_scratch_folder
from incidentscope.sources.delimited import read_report, write_report
from incidentscope.sources.tables import incident_reports, place_coordinates

# The single-year reports describe the latest full reporting year by default.
LATEST_YEAR = 2015
# The offence the rate map opens with.
DEFAULT_MAP_OFFENCE = "Simple assault"

RATE_COLUMNS = ["city", "state", "offence", "rate", "lat", "lon"]
COUNT_COLUMNS = ["city", "state", "offence", "n", "lat", "lon"]


def city_incidents(enriched: DataFrame) -> DataFrame:
    """The narrow incident rows the city reports need: ``city, state, offence, yr, pop, n``."""
    return enriched.select("city", "state", "offence", "yr", population_number(enriched).alias("pop"),
                           F.col("offence_code").isNotNull().cast("bigint").alias("n"))


def count_once(rows: DataFrame) -> DataFrame:
    """City incident rows counted by all their keys: a small table that all city reports can start from."""
    return sum_by(rows, ["city", "state", "offence", "yr", "pop"])


def _with_place_years(located: DataFrame) -> DataFrame:
    """Add ``years``: every reporting year (null included) in which the row's place has a row."""
    return located.withColumn("years", F.collect_set(F.struct("yr")).over(Window.partitionBy("city", "state")))


def city_rates_for_year(rows: DataFrame, places: DataFrame, year: int = LATEST_YEAR) -> DataFrame:
    """Rate per 1,000 residents per located city and offence, in one reporting year.

    A city that reports two populations that year gets two rates; equal rows collapse.
    """
    rates = rate_by(rows.where(F.col("yr") == F.lit(year)), ["city", "state", "offence"])
    return attach_coordinates(rates, places).select(*RATE_COLUMNS).distinct()


def city_rates_all_years(rows: DataFrame, places: DataFrame, *, per_year: bool) -> DataFrame:
    """Yearly rates per located city and offence, with a ``yr`` column.

    ``per_year=True`` lists each rate under its own year. ``per_year=False``
    lists every yearly rate of a city under each year the city appears in.
    """
    if per_year:
        located = attach_coordinates(rate_by(rows, ["city", "state", "offence", "yr"]), places)
        return located.select(*RATE_COLUMNS, "yr").distinct()
    return _rates_with_years(rows, places).select(*RATE_COLUMNS, F.inline("years"))


def _rates_with_years(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Yearly rates per located city and offence, each once, with all ``years`` of the city."""
    located = _with_place_years(attach_coordinates(count_once(rows), places))
    return (rate_by(located, ["city", "state", "offence", "lat", "lon", "yr", "years"])
            .groupBy(*RATE_COLUMNS).agg(F.any_value("years").alias("years")))


def city_counts_for_year(rows: DataFrame, places: DataFrame, year: int = LATEST_YEAR) -> DataFrame:
    """Offence count per located city and offence in one reporting year."""
    counted = sum_by(rows.where(F.col("yr") == F.lit(year)), ["city", "state", "offence"])
    return attach_coordinates(counted, places).select(*COUNT_COLUMNS)


def city_counts_all_years(rows: DataFrame, places: DataFrame, *, per_year: bool) -> DataFrame:
    """Offence counts per located city and offence, with a ``yr`` column.

    ``per_year=True`` counts per year. ``per_year=False`` counts over all years
    and lists each total under every year the city appears in.
    """
    if per_year:
        counted = sum_by(rows, ["city", "state", "offence", "yr"])
        return attach_coordinates(counted, places).select(*COUNT_COLUMNS, "yr")
    return _totals_with_years(rows, places).select(*COUNT_COLUMNS, F.inline("years"))


def _totals_with_years(rows: DataFrame, places: DataFrame) -> DataFrame:
    """All-years count per located city and offence, with all ``years`` of the city."""
    yearly = attach_coordinates(sum_by(rows, ["city", "state", "offence", "yr"]), places)
    return _with_place_years(yearly).groupBy("city", "state", "offence", "lat", "lon").agg(
        F.sum("n").alias("n"), F.any_value("years").alias("years"))


def offence_choices(rates_for_year: DataFrame) -> DataFrame:
    """Offences the rate map can show, with how many points each has."""
    return (rates_for_year.where(F.col("offence").isNotNull())
            .groupBy("offence").agg(F.count(F.lit(1)).alias("points")))


def rate_map_points(rates_for_year: DataFrame, offence: str | None) -> DataFrame:
    """One offence's located city rates with a caption; no offence gives no rows."""
    chosen = rates_for_year.where(F.col("offence") == F.lit(offence)) if offence is not None \
        else rates_for_year.where(F.lit(False))
    return chosen.select(*RATE_COLUMNS,
                         point_caption("offence", "city", "state", "rate").alias("caption"))


def intensity_map_points(counts_per_year: DataFrame, year: int = LATEST_YEAR) -> DataFrame:
    """One year's located city counts, all offences, as weighted map points."""
    return counts_per_year.where(F.col("yr") == F.lit(year))


def places_to_geocode(incidents: DataFrame, places: DataFrame) -> DataFrame:
    """Incident places with no coordinates yet: city, state, address, rows."""
    missing = unlocated_places(incident_places(incidents, "city", "state_code"), places)
    return missing.select("city", "state", "address", "rows")


def unlocated_incident_share(incidents: DataFrame, places: DataFrame) -> DataFrame:
    """Per state: incident rows, rows whose place has no coordinates, and their share."""
    per_place = incidents.groupBy(F.col("state_code").alias("state"), "city") \
        .agg(F.count(F.lit(1)).alias("rows"))
    flagged = per_place.join(places.select("city", "state", F.lit(True).alias("located")),
                             ["city", "state"], "left")
    per_state = flagged.groupBy("state").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("located").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("unlocated"))
    return per_state.withColumn("share", F.col("unlocated") / F.col("rows"))


# ---- runs over a folder of tables -------------------------------------------------------

def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = city_incidents(decoded_incidents(spark, folder, ["offence"]))
    places = coordinates_by_place(place_coordinates(spark, folder))
    return rows, places


def run_coordinates_load(spark: SparkSession, folder: str) -> DataFrame:
    """One coordinate per place, keyed by city and state."""
    return coordinates_by_place(place_coordinates(spark, folder))


def run_city_rates_for_year(spark: SparkSession, folder: str, year: int = LATEST_YEAR) -> DataFrame:
    """City offence rates per 1,000 residents in one year."""
    return city_rates_for_year(*_inputs(spark, folder), year)


def run_city_rates_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly city rates listed under every year the city appears in."""
    return city_rates_all_years(*_inputs(spark, folder), per_year=False)


def run_city_rates_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly city rates, each under its own year."""
    return city_rates_all_years(*_inputs(spark, folder), per_year=True)


def run_city_counts_for_year(spark: SparkSession, folder: str, year: int = LATEST_YEAR) -> DataFrame:
    """City offence counts in one year."""
    return city_counts_for_year(*_inputs(spark, folder), year)


def run_city_counts_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """All-years city offence totals listed under every year the city appears in."""
    return city_counts_all_years(*_inputs(spark, folder), per_year=False)


def run_city_counts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """City offence counts per reporting year."""
    return city_counts_all_years(*_inputs(spark, folder), per_year=True)


def run_offence_choices(spark: SparkSession, folder: str, year: int = LATEST_YEAR) -> DataFrame:
    """Offences selectable on the rate map, with their number of points."""
    return offence_choices(city_rates_for_year(*_inputs(spark, folder), year))


def run_rate_map_points(spark: SparkSession, folder: str, offence: str = DEFAULT_MAP_OFFENCE,
                        year: int = LATEST_YEAR) -> DataFrame:
    """Rate map points of one offence in one year, with captions."""
    return rate_map_points(city_rates_for_year(*_inputs(spark, folder), year), offence)


def run_intensity_map_points(spark: SparkSession, folder: str, year: int = LATEST_YEAR) -> DataFrame:
    """Offence counts per located city for one year, feeding an intensity map."""
    return intensity_map_points(city_counts_all_years(*_inputs(spark, folder), per_year=True), year)


def run_places_to_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Places in the incidents that still need coordinates."""
    places = coordinates_by_place(place_coordinates(spark, folder))
    return places_to_geocode(incident_reports(spark, folder), places)


def write_places_to_geocode(spark: SparkSession, folder: str, out: str) -> None:
    """Write the places still needing coordinates as one CSV file with a header."""
    write_report(run_places_to_geocode(spark, folder), out, header=True)


def run_unlocated_incident_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the incident rows that cannot be placed on the map."""
    places = coordinates_by_place(place_coordinates(spark, folder))
    return unlocated_incident_share(incident_reports(spark, folder), places)


# ---- the city report job ----------------------------------------------------------------

BATCH_REPORTS = ("rates_year", "rates_all", "counts_year", "counts_all")

_BATCH_SCHEMAS = {
    "rates_year": "city string, state string, offence string, rate double, lat double, lon double",
    "rates_all": "city string, state string, offence string, rate double, lat double, lon double, yr int",
    "counts_year": "city string, state string, offence string, n bigint, lat double, lon double",
    "counts_all": "city string, state string, offence string, n bigint, lat double, lon double, yr int",
}

BATCH_SCHEMA = ("report string, city string, state string, offence string, measure double, "
                "lat double, lon double, yr int")


def city_report_batch(rows: DataFrame, places: DataFrame, out_dir: str,
                      year: int = LATEST_YEAR) -> dict[str, str]:
    """Write the four city reports, each as one headerless CSV file in its own folder.

    The incidents are read and counted once; all four reports start from that small table. Rows that only repeat
    a value for every year of its city are made while writing, as one task writes each file.
    Each report folder must not exist yet. Returns the folder of each report.
    """
    kept = materialize(count_once(rows))
    reports = {
        "rates_year": (city_rates_for_year(kept, places, year), ()),
        "rates_all": (_rates_with_years(kept, places), (*RATE_COLUMNS, F.inline("years"))),
        "counts_year": (city_counts_for_year(kept, places, year), ()),
        "counts_all": (_totals_with_years(kept, places), (*COUNT_COLUMNS, F.inline("years"))),
    }
    paths = {}
    for name, (df, columns) in reports.items():
        path = os.path.join(out_dir, name)
        write_report(df, path, columns=columns)
        paths[name] = path
    return paths


def read_city_report_batch(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The written city reports as one tagged table (rate or count as ``measure``)."""
    parts = []
    for name in BATCH_REPORTS:
        df = read_report(spark, paths[name], _BATCH_SCHEMAS[name])
        measure = "rate" if name.startswith("rates") else "n"
        yr = F.col("yr") if "yr" in df.columns else F.lit(None).cast("int")
        parts.append(df.select(F.lit(name).alias("report"), "city", "state", "offence",
                               F.col(measure).cast("double").alias("measure"), "lat", "lon",
                               yr.alias("yr")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_city_report_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the city report job and return what it wrote, tagged by report."""
    out_dir = out_dir or new_scratch_folder(spark, "city-reports")
    paths = city_report_batch(*_inputs(spark, folder), out_dir)
    return read_city_report_batch(spark, paths)
