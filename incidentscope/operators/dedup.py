"""Latest version per report id, and merging new submissions into a curated table.

A report id can be submitted several times: exact copies (a file loaded
twice) and corrections (a later ``submitted_at``). The curated table keeps,
per report id, the row with the greatest ``submitted_at``.

An upsert appends: each batch is deduplicated and written to a folder of its own
inside the table, and readers take the latest row per report over all of them. Nothing
written before is touched, so a job that dies half-way loses no rows, and running the batch
again under its name replaces just what it had written. "Latest wins" doesn't depend on
the order of batches. From time to time ``compact_reports`` writes the merged rows as a new table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "report_id"
VERSION = "submitted_at"
# Folders of a curated table, one for each batch.
UPSERT = "upsert"


def dealt_by_report(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of few columns, dealt out by ``key`` into as many parts as ``spark.sql.shuffle.partitions`` says.

    Such rows compress so well that Spark would join the parts into a few that need much memory once unpacked.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def latest_per_report(df: DataFrame, key: str = KEY, version: str = VERSION, narrow: bool = False) -> DataFrame:
    """The row with the greatest ``version`` per ``key``, all columns as stored.

    Comparing whole rows sorts them. They are dealt out by ``key`` first, so each
    task sorts one small part, and only once. ``narrow`` tells that there are few columns.
    """
    dealt = dealt_by_report(df, key) if narrow else df.repartition(key)
    best = dealt.groupBy(key).agg(F.max_by(F.struct(*df.columns), version).alias("__row"))
    return best.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])


def upsert_reports(batch: DataFrame, table: str, name: str | None = None) -> None:
    """Add a batch of submissions to the curated table at ``table``, created on first use.

    ``name`` tells batches apart; a batch that is run again needs the same one.
    """
    latest_per_report(batch).write.mode("overwrite").parquet(f"{table}/{UPSERT}={name or uuid.uuid4().hex}")


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    """The curated table: one row per report."""
    return latest_per_report(spark.read.parquet(table).drop(UPSERT))


def compact_reports(spark: SparkSession, table: str, out: str) -> None:
    """Write the merged rows of a curated table as a new one, which must not exist. The old table stays."""
    read_curated(spark, table).write.mode("errorifexists").parquet(f"{out}/{UPSERT}=merged")
