"""Loading submission files of which some lines are broken.

A submission file starts with a header line; every other line is one incident, its fields separated by tabs. Inside a field a
tab, line break, carriage return and backslash are written as ``\\t``, ``\\n``, ``\\r`` and two backslashes, and a missing value as ``\\N``.
Quotes have no meaning. So a line of the file is always one record: large files are read by many tasks, and a broken
line can't swallow the next one.

Good lines become rows of the typed incident table. Broken ones go to a quarantine with their file, text and the reason:

* ``columns``: the line doesn't have as many fields as the header;
* ``number``: its victim count isn't a whole number. A missing one is fine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.sources.ingest import read_typed, type_incidents, write_typed
from incidentscope.sources.tables import INCIDENT_COLUMNS

HEADER = "\t".join(INCIDENT_COLUMNS)
QUARANTINE_SCHEMA = "file string, report_id bigint, reason string, line string"
_ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
_MISSING = "\\N"


def as_field(value: Column) -> Column:
    """A value as the text of one field."""
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return F.coalesce(text, F.lit(_MISSING))


def from_field(field: Column) -> Column:
    """The value that a field's text stands for."""
    def plain(piece: Column) -> Column:
        for value, written in _ESCAPES:
            piece = F.replace(piece, F.lit(written), F.lit(value))
        return piece

    # Between two doubled backslashes, each remaining one starts an escape. Most fields have none and are taken as they are.
    pieces = F.transform(F.split(field, r"\\\\", -1), plain)
    return F.when(field != _MISSING, F.when(F.contains(field, F.lit("\\")), F.array_join(pieces, "\\")).otherwise(field))


def submission_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines below ``path`` but the headers: ``file``, ``line``, its ``fields`` and the ``reason`` if it is broken."""
    lines = (spark.read.option("lineSep", "\n").text(path).where(F.col("value") != HEADER)
             .select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"), F.split("value", "\t", -1).alias("fields")))
    victims = from_field(F.get("fields", F.lit(INCIDENT_COLUMNS.index("victim_count"))))
    return lines.withColumn("reason", F.when(F.size("fields") != len(INCIDENT_COLUMNS), "columns")
                            .when(victims.isNotNull() & victims.try_cast("int").isNull(), "number"))


def load_submissions(spark: SparkSession, path: str, out: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Write the good lines below ``path`` as a typed table and the broken ones to a quarantine; returns both as written.

    Neither folder may exist. Every line but the headers ends up in exactly one of them.
    """
    lines = submission_lines(spark, path)
    good = lines.where("reason is null").select(
        *(from_field(F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(INCIDENT_COLUMNS)))
    write_typed(type_incidents(good), out)
    report = from_field(F.get("fields", F.lit(INCIDENT_COLUMNS.index("report_id")))).try_cast("bigint")
    (lines.where("reason is not null").select("file", report.alias("report_id"), "reason", "line")
     .write.mode("errorifexists").parquet(quarantine))
    return read_typed(spark, out), spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
