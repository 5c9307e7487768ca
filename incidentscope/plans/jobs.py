"""Jobs that read, decode, publish and write: the decoded table, slices, lookups,
ad-hoc queries, CSV round trips, the dashboard export and the curated table."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.operators.aggregate import sum_by
from incidentscope.operators.dedup import read_curated, upsert_reports
from incidentscope.operators.enrich import enriched_table
from incidentscope.operators.filters import adhoc_query, slice_by
from incidentscope.operators.lookups import (
    CODE_TABLES,
    LOOKUP_NAMES,
    check_code_tables,
    normalise_code_table,
)
from incidentscope.plans import city, counts
from incidentscope.plans.inputs import decoded_incidents
from incidentscope.session import materialize, new_scratch_folder
from incidentscope.sources.delimited import read_lookup, read_report, write_report
from incidentscope.sources.tables import incident_reports, read_table

ALL_LABELS = LOOKUP_NAMES


def run_enrich_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident row with reporting year, month and the four labels."""
    return enriched_table(decoded_incidents(spark, folder, ALL_LABELS))


def write_enriched(spark: SparkSession, folder: str, out: str) -> None:
    """Write the decoded table (Parquet, partitioned by year) for the report jobs."""
    run_enrich_incidents(spark, folder).write.mode("errorifexists").partitionBy("yr").parquet(out)


SLICE_COLUMNS = ["report_id", "yr", "month", "city", "state", "offence_code", "offence",
                 "location", "bias", "offender"]


def incident_slice(enriched: DataFrame, state: str, year: int) -> DataFrame:
    """Decoded rows of one state and reporting year; values match as literal strings."""
    return slice_by(enriched, state=state, yr=year).select(*SLICE_COLUMNS)


def run_incident_slice(spark: SparkSession, folder: str, state: str = "OR",
                       year: int = 2015) -> DataFrame:
    """Decoded incident rows of Oregon in 2015 by default."""
    return incident_slice(decoded_incidents(spark, folder, ALL_LABELS), state, year)


def combined_lookup(frames: dict[str, DataFrame]) -> DataFrame:
    """One table of all code tables: lookup, code, raw_label, label; codes checked unique."""
    check_code_tables(frames)
    out = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("lookup"), "code", "raw_label", "label")
        out = part if out is None else out.unionByName(part)
    return out


def run_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """The four code tables of a folder as one checked lookup."""
    frames = {name: normalise_code_table(
        read_table(spark, folder, table, schema=f"{code} string, {label} string"), code, label)
        for name, (table, code, label, _) in CODE_TABLES.items()}
    return combined_lookup(frames)


def lookup_load_from_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The code tables from delimited files (``{lookup name: path}``) as one checked lookup."""
    frames = {name: normalise_code_table(read_lookup(spark, path), "code", "label")
              for name, path in paths.items()}
    return combined_lookup(frames)


# The documented ad-hoc run: offences by year, month and bias for years after 2013.
DOCUMENTED_SELECT = ["yr", "month", "bias", "count(offence_code) AS n"]
DOCUMENTED_WHERE = "yr > 2013"
DOCUMENTED_GROUP_BY = ["yr", "month", "bias"]


def run_adhoc_incident_query(spark: SparkSession, folder: str, select=None, where=None,
                             group_by=None) -> DataFrame:
    """A select / filter / group-by over the decoded table; the documented run by default."""
    if select is None:
        select, where, group_by = DOCUMENTED_SELECT, DOCUMENTED_WHERE, DOCUMENTED_GROUP_BY
    return adhoc_query(decoded_incidents(spark, folder, ALL_LABELS), select, where, group_by)


def adhoc_query_job(spark: SparkSession, folder: str, out: str, select, where=None,
                    group_by=None, single_file: bool | None = None) -> None:
    """Run an ad-hoc query and write its result as headerless CSV.

    A grouped result is small and is written as one file by default. An
    ungrouped select can be as large as the incident table, so by default it
    is written as parallel part files rather than through one writer task.
    """
    if single_file is None:
        single_file = bool(group_by)
    write_report(run_adhoc_incident_query(spark, folder, select, where, group_by), out,
                 single_file=single_file)


ROUNDTRIP_SCHEMA = "bias string, state string, n bigint"


def report_roundtrip(spark: SparkSession, report: DataFrame, path: str,
                     schema: str = ROUNDTRIP_SCHEMA) -> DataFrame:
    """Write a report as one headerless CSV file, then read it back with its schema."""
    write_report(report, path)
    return read_report(spark, path, schema)


def run_report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The bias-by-state report after a trip through CSV."""
    path = new_scratch_folder(spark, "roundtrip")
    return report_roundtrip(spark, counts.run_bias_state_counts(spark, folder), path)


# Dashboard reports written at the same time.
EXPORT_WRITERS = 4

# Reports the dashboard reads, with their schemas.
DASHBOARD_REPORTS = {
    "offence_state_counts": "offence string, state string, n bigint",
    "state_offender_counts": "state string, offender string, n bigint",
    "bias_state_counts": "bias string, state string, n bigint",
    "bias_offender_counts": "bias string, offender string, n bigint",
    "offence_location_state_counts": "offence string, location string, state string, n bigint",
    "monthly_offence_counts": "yr int, month string, offence string, n bigint",
    "monthly_offender_counts": "yr int, month string, offender string, n bigint",
    "monthly_bias_counts": "yr int, month string, bias string, n bigint",
    "city_rates_for_year": "city string, state string, offence string, rate double, lat double, lon double",
    "city_counts_per_year": ("city string, state string, offence string, n bigint, lat double, "
                             "lon double, yr int"),
}


def dashboard_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every report the dashboard reads.

    The incidents are counted once by category and once by city; all reports start from these two small tables.
    """
    cells = materialize(counts.count_once(decoded_incidents(spark, folder, ALL_LABELS)))
    rows = materialize(city.count_once(city.city_incidents(decoded_incidents(spark, folder, ["offence"]))))
    places = city.coordinates_by_place(read_table(spark, folder, "place_coordinates"))
    return {name: sum_by(cells, counts.REPORT_KEYS[name]) for name in DASHBOARD_REPORTS if name in counts.REPORT_KEYS} | {
        "city_rates_for_year": city.city_rates_for_year(rows, places),
        "city_counts_per_year": city.city_counts_all_years(rows, places, per_year=True),
    }


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_named_csv(spark: SparkSession, df: DataFrame, out_file: str, staging: str) -> None:
    """Write a report as exactly one CSV file named ``out_file``.

    Spark writes the single part file into ``staging`` (a new folder); the
    file is then renamed to its final name and the staging folder, which
    this call created, is removed.
    """
    write_report(df, staging)
    jvm, fs = _hadoop_fs(spark, staging)
    parts = fs.globStatus(jvm.org.apache.hadoop.fs.Path(staging + "/part-*"))
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(out_file)
    if fs.exists(target):
        raise FileExistsError(out_file)
    if not fs.rename(parts[0].getPath(), target):
        raise RuntimeError(f"could not move the report to {out_file}")
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)


def dashboard_input_export(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write each dashboard report as ``<out_dir>/<report>.csv``; returns the files.

    The reports are small and independent, so up to ``EXPORT_WRITERS`` of them are written at the same
    time as concurrent Spark jobs.
    """
    reports = dashboard_reports(spark, folder)
    files = {name: os.path.join(out_dir, f"{name}.csv") for name in reports}

    def export(name: str) -> None:
        write_named_csv(spark, reports[name], files[name], os.path.join(out_dir, f"_staging_{name}"))

    with ThreadPoolExecutor(max_workers=EXPORT_WRITERS) as pool:
        for done in [pool.submit(export, name) for name in reports]:
            done.result()
    return files


def run_dashboard_input_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dashboard inputs and list them: report, file, rows read back."""
    files = dashboard_input_export(spark, folder, new_scratch_folder(spark, "dashboard"))
    listed = None
    for name, path in files.items():
        part = read_report(spark, path, DASHBOARD_REPORTS[name]).agg(
            F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("file"), "rows")
        listed = part if listed is None else listed.unionByName(part)
    return listed


def run_incident_dedup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all submissions into a new curated table; return its rows."""
    table = new_scratch_folder(spark, "curated")
    upsert_reports(incident_reports(spark, folder), table)
    return read_curated(spark, table).select(*incident_reports(spark, folder).columns)

