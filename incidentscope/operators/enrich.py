"""Decoding incidents: typed year, month name, state, and the four labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentscope.functions.columns import month_abbrev, population_value, report_year
from incidentscope.operators.lookups import LOOKUP_NAMES, CodeTables, decode_lookup

# Columns of the decoded incident table, in order.
ENRICHED_COLUMNS = [
    "report_id", "yr", "month", "city", "state", "offence_code", "location_code",
    "offender_code", "bias_code", "offence", "location", "bias", "offender",
]

# Code column of the prepared incident table for each lookup.
_CODE_COLUMN = {"offence": "offence_code", "location": "location_code",
                "bias": "bias_code", "offender": "offender_code"}


def prepare_incidents(raw: DataFrame) -> DataFrame:
    """Raw submission rows with analysis names and types added.

    Adds ``yr`` (the reporting year as int, null unless all digits after
    trimming spaces) and ``month`` (``Jan`` … ``Dec`` from characters 5-6 of the
    incident date), and renames ``state_code`` to ``state`` and
    ``offender_race_code`` to ``offender_code``. Every other column passes
    through unchanged; no row is dropped.

    The typed incident table written by ingest already carries ``yr``,
    ``month``, ``state`` and ``offender_code`` and is accepted as it is; when
    it is partitioned by ``yr``, a year filter reads only the matching
    partitions.
    """
    out = raw
    if "state_code" in raw.columns:
        out = out.withColumnRenamed("state_code", "state")
    if "offender_race_code" in raw.columns:
        out = out.withColumnRenamed("offender_race_code", "offender_code")
    added = {}
    if "yr" not in out.columns:
        added["yr"] = report_year("master_year")
    if "month" not in out.columns:
        added["month"] = month_abbrev("incident_date")
    return out.withColumns(added) if added else out


def population_number(rows: DataFrame) -> Column:
    """The population as a number: parsed where rows are raw text, as it is where they are typed."""
    typed = isinstance(rows.schema["population"].dataType, T.NumericType)
    return F.col("population").cast("double") if typed else population_value("population")


def add_labels(prepared: DataFrame, codes: CodeTables,
               labels: Iterable[str] = LOOKUP_NAMES) -> DataFrame:
    """Decode only the wanted codes into labels; each is a broadcast left join."""
    out = prepared
    for name in labels:
        out = decode_lookup(out, codes.get(name), _CODE_COLUMN[name], name,
                            broadcast=codes.broadcast_safe)
    return out


def enrich_incidents(raw: DataFrame, codes: CodeTables,
                     labels: Iterable[str] = LOOKUP_NAMES) -> DataFrame:
    """Prepared incidents with the wanted labels; row count equals the input's."""
    return add_labels(prepare_incidents(raw), codes, labels)


def enriched_table(enriched: DataFrame) -> DataFrame:
    """The decoded incident table in its published column order."""
    return enriched.select(*[F.col(c) for c in ENRICHED_COLUMNS])
