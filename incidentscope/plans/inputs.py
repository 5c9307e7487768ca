"""Loading the inputs a report needs from a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from incidentscope.operators.enrich import enrich_incidents
from incidentscope.operators.lookups import load_code_tables
from incidentscope.sources.tables import incident_reports


def decoded_incidents(spark: SparkSession, folder: str, labels: Sequence[str]) -> DataFrame:
    """Incidents of the folder with year, month and the wanted labels.

    Only the code tables a report needs are read, checked and joined.
    """
    labels = tuple(labels)
    codes = load_code_tables(spark, folder, names=labels)
    return enrich_incidents(incident_reports(spark, folder), codes, labels)
