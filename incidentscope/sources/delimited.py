"""Delimited text at the edges: raw submission files in, CSV reports out.

Incident submissions arrive as tab-separated files with a header. Reports leave
as CSV, usually one headerless file per report, and can be read back with a
declared schema. The options below make that round trip lossless: quotes are
escaped by doubling, outer spaces are kept, a null is written as an empty field
and an empty string as ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.sources.tables import INCIDENT_COLUMNS

# Every column of a raw submission file is read as text; typing happens once, at ingest.
RAW_INCIDENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INCIDENT_COLUMNS])

# Code tables as delimited files: a code and its label, both text.
LOOKUP_FILE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
])

# Headerless coordinate files: ``"CITY, ST"``, latitude, longitude.
COORDINATE_FILE_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The writer leaves a null field empty and quotes an empty string as ``""``. A
# null marker that never occurs in data makes the reader keep the two apart:
# an empty field reads as null, ``""`` as the empty string.
_NULL_MARKER = "\u0000"
_CSV_READ_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "nullValue": _NULL_MARKER,
}


def read_incident_files(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """All submission files under ``path`` as one table of strings.

    Every file must carry the header of :data:`RAW_INCIDENT_SCHEMA`; a file whose
    header names other columns, or the same columns in another order, fails the
    read instead of silently shifting values into the wrong columns.
    """
    return (spark.read.schema(RAW_INCIDENT_SCHEMA)
            .option("sep", sep)
            .option("header", "true")
            .option("enforceSchema", "false")
            .options(**_CSV_READ_OPTIONS)
            .csv(path))


def write_incident_files(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write incident rows as delimited submission files with a header."""
    (df.select(*[df[c].cast("string").alias(c) for c in INCIDENT_COLUMNS])
     .write.option("sep", sep).option("header", "true")
     .options(**_CSV_WRITE_OPTIONS)
     .csv(path))


def read_lookup(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A code table file with a header: code and label as written.

    Quoted commas and leading spaces in labels are kept.
    """
    return (spark.read.schema(LOOKUP_FILE_SCHEMA)
            .option("sep", sep).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .options(**_CSV_READ_OPTIONS)
            .csv(path))


def read_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """A headerless coordinate file or folder: address, lat, lon."""
    return (spark.read.schema(COORDINATE_FILE_SCHEMA)
            .option("header", "false")
            .options(**_CSV_READ_OPTIONS)
            .csv(path))


def read_report(spark: SparkSession, path: str, schema: T.StructType | str,
                header: bool = False) -> DataFrame:
    """Read a written report back with its declared names and types.

    Many tasks share a large file. Only if a quoted value holds a line break, which leaves its first line with an odd
    number of quotes, does one task read the whole file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return (spark.read.schema(schema)
            .option("header", "true" if header else "false")
            .option("multiLine", "true" if broken else "false")
            .options(**_CSV_READ_OPTIONS)
            .csv(path))


def write_report(df: DataFrame, path: str, header: bool = False,
                 single_file: bool = True, overwrite: bool = False, order: Sequence[Column] = (),
                 columns: Sequence[Column | str] = ()) -> None:
    """Write a report as CSV; fails if ``path`` exists unless ``overwrite``. Each file has the rows in ``order``.

    ``single_file`` gathers the rows into one part file. The gathering is a
    shuffle into one partition placed after the report's own work, so the
    aggregation above it still runs in parallel; only the final, already
    reduced rows pass through one writer task. ``columns`` are selected by the
    writer, so rows that a generator makes there are not shuffled.
    """
    out = df.repartition(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order)
    if columns:
        out = out.select(*columns)
    (out.write.mode("overwrite" if overwrite else "errorifexists")
     .option("header", "true" if header else "false")
     .options(**_CSV_WRITE_OPTIONS)
     .csv(path))


def publish_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Expose a table to SQL under ``name``; optionally keep it cached for several reports."""
    if cache:
        df = df.persist()
    df.createOrReplaceTempView(name)
    return df
