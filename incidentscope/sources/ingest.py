"""Typing raw incident submissions into the incident table.

Raw submissions carry every value as text. Ingest types the reporting year and
the population once, adds the month name, renames two columns, and writes the
result as Parquet partitioned by year, so later reports read only the years
and columns they need. No row is dropped, merged or trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.functions.columns import month_abbrev, population_value, report_year
from incidentscope.sources.delimited import RAW_INCIDENT_SCHEMA, read_incident_files

# Columns of the typed incident table, in order.
TYPED_COLUMNS = [
    "report_id", "agency_id", "yr", "incident_date", "month", "city", "state", "population",
    "offence_code", "location_code", "offender_code", "bias_code", "victim_count",
    "submitted_at", "source_file",
]


def type_incidents(raw: DataFrame) -> DataFrame:
    """Typed incident rows from raw ones, text or already typed.

    ``yr`` is the trimmed year when it is all digits, ``population`` the
    trimmed number as a double (``N/A`` or empty give null, ``0`` stays 0.0),
    ``month`` the name of characters 5-6 of the incident date. Other values
    keep their text; ids, counts and timestamps are read as numbers and times.
    """
    return raw.select(
        F.col("report_id").try_cast("bigint").alias("report_id"),
        F.col("agency_id").try_cast("bigint").alias("agency_id"),
        report_year("master_year").alias("yr"),
        F.col("incident_date").cast("string").alias("incident_date"),
        month_abbrev("incident_date").alias("month"),
        F.col("city"),
        F.col("state_code").alias("state"),
        population_value("population").alias("population"),
        F.col("offence_code"), F.col("location_code"),
        F.col("offender_race_code").alias("offender_code"),
        F.col("bias_code"),
        F.col("victim_count").try_cast("int").alias("victim_count"),
        F.col("submitted_at").try_cast("timestamp").alias("submitted_at"),
        F.col("source_file"),
    )


def write_typed(df: DataFrame, out: str, overwrite: bool = False) -> None:
    """Write the typed table partitioned by ``yr``; refuses an existing path unless asked."""
    (df.hint("rebalance", "yr").write.mode("overwrite" if overwrite else "errorifexists")
     .partitionBy("yr").parquet(out))


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """The typed incident table in its column order, also one without rows."""
    schema = type_incidents(spark.createDataFrame([], RAW_INCIDENT_SCHEMA)).schema
    return spark.read.schema(schema).parquet(path).select(*TYPED_COLUMNS)


def ingest_incident_files(spark: SparkSession, source: str, out: str,
                          overwrite: bool = False) -> DataFrame:
    """Read every submission file under ``source``, type it, write it to ``out``.

    Every file must carry the declared header. Returns the written table.
    """
    write_typed(type_incidents(read_incident_files(spark, source)), out, overwrite)
    return read_typed(spark, out)
