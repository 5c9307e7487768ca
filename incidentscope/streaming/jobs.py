"""The streaming jobs, and runs of them over a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incidentscope.functions.columns import valid_incident_date
from incidentscope.operators.dedup import read_curated, upsert_reports
from incidentscope.operators.enrich import enrich_incidents
from incidentscope.operators.lookups import CodeTables, load_code_tables
from incidentscope.operators.quality import LATE_AFTER_DAYS, late_rows
from incidentscope.plans.counts import FLAGSHIP_AFTER_YEAR, monthly_bias_counts
from incidentscope.session import new_scratch_folder
from incidentscope.sources.ingest import read_typed, type_incidents
from incidentscope.streaming.corrections import COUNT_CHANGES, bias_count_changes
from incidentscope.streaming.publish import latest_snapshot, read_latest_snapshot, write_snapshot
from incidentscope.streaming.sources import await_completion, incident_table_stream

# How long after a month ends its counts stay open for late rows.
DEFAULT_LATENESS_DAYS = 90
# The longest calendar month; a month's start plus this reaches past its end.
_MONTH_DAYS = 31


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def start_incremental_ingest(stream: DataFrame, out: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Type arriving submissions and append them to a table partitioned by year.

    The file sink commits each batch's files in its metadata log exactly once;
    readers of ``out`` see committed batches only.
    """
    typed = type_incidents(stream)
    return (_writer(typed, checkpoint, available_now).format("parquet")
            .partitionBy("yr").option("path", out).start())


def start_report_upsert(stream: DataFrame, table: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Merge each micro-batch into the curated one-row-per-report table.

    Batches are named after their checkpoint and number, so one that is run again replaces itself.
    """
    source = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_reports(batch, table, f"{source}-{batch_id}")

    return _writer(stream, checkpoint, available_now).foreachBatch(merge).start()


def start_monthly_bias_counts(stream: DataFrame, codes: CodeTables, out: str, checkpoint: str,
                              after_year: int | None = FLAGSHIP_AFTER_YEAR,
                              available_now: bool = False) -> StreamingQuery:
    """Keep the monthly bias counts current and publish the whole table after each batch.

    Running counts live in the checkpoint's state store, one entry per
    ``(yr, month, bias)`` group, so no row is ever dropped for being late.
    """
    report = monthly_bias_counts(enrich_incidents(stream, codes, ["bias"]), after_year)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out, batch_id)

    return _writer(report, checkpoint, available_now, "complete").foreachBatch(publish).start()


def offence_counts_with_watermark(stream: DataFrame, codes: CodeTables,
                                  lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Counted rows per incident month and offence, each month closed after a lateness limit.

    The event time of a row is the first instant of its incident month. A
    month is final once the stream has seen an incident from a month starting
    more than ``31 + lateness_days`` days after it; rows for a final month
    arriving later are dropped. Incident dates after the day of submission are
    mistyped and left out, as one of them would close every month.
    """
    day = valid_incident_date("incident_date")
    rows = (enrich_incidents(stream, codes, ["offence"])
            .where(F.col("offence_code").isNotNull() & F.coalesce(day <= F.to_date("submitted_at"), day.isNotNull()))
            .withColumn("month_start", F.to_timestamp(F.trunc(day, "month"))))
    delay = f"{_MONTH_DAYS + int(lateness_days)} days"
    return (rows.withWatermark("month_start", delay)
            .groupBy("month_start", "offence").agg(F.count(F.lit(1)).alias("n")))


def start_offence_counts_with_watermark(stream: DataFrame, codes: CodeTables, out: str,
                                        checkpoint: str,
                                        lateness_days: int = DEFAULT_LATENESS_DAYS,
                                        available_now: bool = False) -> StreamingQuery:
    """Publish the counts that each batch changed, those of months still open included.

    A batch that is run again replaces what it had written. :func:`read_offence_counts` gives the current counts.
    """
    counts = offence_counts_with_watermark(stream, codes, lateness_days)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out, batch_id)

    return _writer(counts, checkpoint, available_now, "update").foreachBatch(publish).start()


def read_offence_counts(spark: SparkSession, out: str, lateness_days: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Current counts per month and offence; ``closed`` tells whether the month takes no more rows."""
    published = spark.read.schema("month_start timestamp, offence string, n bigint, batch bigint").parquet(out)
    current = published.groupBy("month_start", "offence").agg(F.max_by("n", "batch").alias("n"))
    latest = published.agg(F.max("month_start").alias("latest"))
    closed = F.expr(f"month_start <= latest - interval {_MONTH_DAYS + int(lateness_days)} days")
    return current.crossJoin(F.broadcast(latest)).select(
        F.to_date("month_start").alias("month_start"), "offence", "n", closed.alias("closed"))


def start_late_row_capture(stream: DataFrame, out: str, checkpoint: str,
                           lag_days: int = LATE_AFTER_DAYS,
                           available_now: bool = False) -> StreamingQuery:
    """Route rows arriving more than ``lag_days`` after their incident to a late table."""
    return (_writer(late_rows(stream, lag_days), checkpoint, available_now).format("parquet")
            .option("path", out).start())


def start_corrected_bias_counts(stream: DataFrame, codes: CodeTables, out: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Keep monthly bias counts that each report enters once, in its latest version, and publish them after each batch.

    A batch's changes are added to the table that the batch before published, so the work grows with the batch.
    One that is run again starts from the same table and replaces its own.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = latest_snapshot(spark, out, before=batch_id)
        changes = batch if before is None else batch.unionByName(spark.read.schema(COUNT_CHANGES).parquet(before))
        counts = changes.groupBy("yr", "month", "bias").agg(F.sum("reports").alias("reports"), F.sum("n").alias("n"))
        write_snapshot(counts.where("reports > 0"), out, batch_id)

    return _writer(bias_count_changes(stream, codes), checkpoint, available_now, "update").foreachBatch(publish).start()


# ---- runs over a folder of tables -------------------------------------------------------

def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = new_scratch_folder(spark, purpose)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def run_incremental_incident_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the incident table into the typed table and return what was committed."""
    out, checkpoint = _folders(spark, "ingest-stream")
    await_completion(start_incremental_ingest(incident_table_stream(spark, folder), out,
                                              checkpoint, available_now=True))
    return read_typed(spark, out)


def run_streaming_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the incident table into a curated table and return its rows."""
    table, checkpoint = _folders(spark, "upsert-stream")
    stream = incident_table_stream(spark, folder)
    await_completion(start_report_upsert(stream, table, checkpoint, available_now=True))
    return read_curated(spark, table).select(*stream.columns)


def run_streaming_monthly_bias_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the incident table through the running monthly bias counts; return the latest table."""
    out, checkpoint = _folders(spark, "bias-stream")
    stream = incident_table_stream(spark, folder)
    codes = load_code_tables(spark, folder, names=("bias",))
    await_completion(start_monthly_bias_counts(stream, codes, out, checkpoint, available_now=True))
    return read_latest_snapshot(spark, out, "yr int, month string, bias string, n bigint")


def run_streaming_corrected_bias_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the incident table through the self-correcting bias counts; return the latest table."""
    out, checkpoint = _folders(spark, "corrected-stream")
    codes = load_code_tables(spark, folder, names=("bias",))
    await_completion(start_corrected_bias_counts(incident_table_stream(spark, folder), codes, out, checkpoint, available_now=True))
    return read_latest_snapshot(spark, out, COUNT_CHANGES).select("yr", "month", "bias", "n")


def run_streaming_offence_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the incident table through the watermarked monthly offence counts."""
    out, checkpoint = _folders(spark, "watermark-stream")
    stream = incident_table_stream(spark, folder)
    codes = load_code_tables(spark, folder, names=("offence",))
    await_completion(start_offence_counts_with_watermark(stream, codes, out, checkpoint,
                                                         available_now=True))
    return read_offence_counts(spark, out)


def run_streaming_late_row_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the incident table and return the rows routed to the late table."""
    out, checkpoint = _folders(spark, "late-stream")
    await_completion(start_late_row_capture(incident_table_stream(spark, folder), out,
                                            checkpoint, available_now=True))
    return spark.read.parquet(out).select("report_id", "incident_date", "submitted_at",
                                          "source_file", "lag_days_actual")
