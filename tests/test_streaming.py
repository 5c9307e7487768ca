"""Streaming jobs stopped and restarted between arriving files give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from incidentscope.operators.dedup import latest_per_report, read_curated
from incidentscope.operators.lookups import load_code_tables
from incidentscope.operators.quality import late_rows
from incidentscope.plans.counts import monthly_bias_counts
from incidentscope.operators.enrich import enrich_incidents
from incidentscope.sources.ingest import type_incidents
from incidentscope.sources.tables import incident_reports
from incidentscope.streaming.corrections import COUNT_CHANGES
from incidentscope.streaming.jobs import (
    read_offence_counts,
    start_corrected_bias_counts,
    start_incremental_ingest,
    start_late_row_capture,
    start_monthly_bias_counts,
    start_offence_counts_with_watermark,
    start_report_upsert,
)
from incidentscope.streaming.publish import read_latest_snapshot
from incidentscope.streaming.sources import await_completion, submission_stream
from tests.oracle import as_multiset


def _arrive_in_parts(spark, table, landing, parts):
    """Split a table into ``parts`` slices by submission time, written one by one."""
    ordered = table.withColumn("__slice", F.ntile(parts).over(
        Window.orderBy("submitted_at", "report_id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("__slice") == i).drop("__slice").coalesce(1) \
            .write.parquet(os.path.join(landing, f"part{i:02d}"))
        yield i


def _run_in_restarts(spark, odd, scratch, start, parts=3):
    table = incident_reports(spark, odd)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    checkpoint = os.path.join(scratch, "checkpoint")
    for _ in _arrive_in_parts(spark, table, landing, parts):
        stream = submission_stream(spark, landing + "/*", table.schema, "parquet")
        await_completion(start(stream, checkpoint))
    return table


def test_incremental_ingest_resumes_without_loss_or_doubles(spark, odd, scratch):
    out = os.path.join(scratch, "typed")
    table = _run_in_restarts(spark, odd, scratch,
                             lambda s, ck: start_incremental_ingest(s, out, ck, available_now=True))
    got = spark.read.parquet(out).select(*type_incidents(table).columns)
    assert as_multiset(got.collect()) == as_multiset(type_incidents(table).collect())


def test_streaming_upsert_equals_batch_latest(spark, odd, scratch):
    curated = os.path.join(scratch, "curated")
    table = _run_in_restarts(spark, odd, scratch,
                             lambda s, ck: start_report_upsert(s, curated, ck,
                                                               available_now=True))
    got = read_curated(spark, curated).select(*table.columns)
    assert as_multiset(got.collect()) == as_multiset(latest_per_report(table).collect())


def test_running_bias_counts_survive_restarts(spark, odd, scratch):
    out = os.path.join(scratch, "counts")
    codes = load_code_tables(spark, odd, names=("bias",))
    table = _run_in_restarts(spark, odd, scratch,
                             lambda s, ck: start_monthly_bias_counts(s, codes, out, ck,
                                                                     available_now=True))
    got = read_latest_snapshot(spark, out, "yr int, month string, bias string, n bigint")
    want = monthly_bias_counts(enrich_incidents(table, codes, ["bias"]), 2013)
    assert as_multiset(got.collect()) == as_multiset(want.select(*got.columns).collect())


@pytest.mark.parametrize("newest_first", [False, True])
def test_corrected_counts_do_not_depend_on_the_order_of_arrival(spark, odd, scratch, newest_first):
    out, landing, checkpoint = (os.path.join(scratch, name) for name in ("bias", "landing", "checkpoint"))
    codes, table = load_code_tables(spark, odd, names=("bias",)), incident_reports(spark, odd)
    list(_arrive_in_parts(spark, table, os.path.join(scratch, "all"), 3))
    for part in sorted(os.listdir(os.path.join(scratch, "all")), reverse=newest_first):
        spark.read.parquet(os.path.join(scratch, "all", part)).repartition(2).write.parquet(os.path.join(landing, part))
        stream = submission_stream(spark, landing + "/*", table.schema, "parquet", max_files_per_trigger=1)
        await_completion(start_corrected_bias_counts(stream, codes, out, checkpoint, available_now=True))
    got = read_latest_snapshot(spark, out, COUNT_CHANGES).select("yr", "month", "bias", "n")
    latest = enrich_incidents(latest_per_report(table), codes, ["bias"])
    want = latest.groupBy("yr", "month", "bias").agg(F.count("offence_code").alias("n"))
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_neighbouring_reports_share_their_state(spark, odd, scratch):
    codes, table = load_code_tables(spark, odd, names=("bias",)), incident_reports(spark, odd)
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("landing", "bias", "checkpoint"))
    many = table.limit(1).drop("report_id").crossJoin(spark.range(5_000).withColumnRenamed("id", "report_id"))
    many.select(*table.columns).write.parquet(landing)
    query = start_corrected_bias_counts(submission_stream(spark, landing, table.schema), codes, out, checkpoint, available_now=True)
    await_completion(query)
    assert [r.reports for r in read_latest_snapshot(spark, out, COUNT_CHANGES).collect()] == [5_000]
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress) == 1


def test_late_rows_are_captured_once(spark, odd, scratch):
    out = os.path.join(scratch, "late")
    table = _run_in_restarts(spark, odd, scratch,
                             lambda s, ck: start_late_row_capture(s, out, ck, available_now=True))
    got = spark.read.parquet(out)
    want = late_rows(table)
    assert as_multiset(got.select(*want.columns).collect()) == as_multiset(want.collect())


def test_watermark_closes_months_and_drops_later_rows(spark, scratch):
    # Made-up submissions: two 2015 months, then a row far in the future closes them,
    # then a late row for January 2015 arrives and must be dropped.
    codes_dir = os.path.join(scratch, "codes")
    spark.createDataFrame([("X", "Theft")], "offence_code string, offence_label string") \
        .write.parquet(os.path.join(codes_dir, "offence_codes.parquet"))
    codes = load_code_tables(spark, codes_dir, names=("offence",))
    schema = "master_year string, incident_date string, offence_code string, submitted_at timestamp"
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    batches = [[("20150105", "X"), ("20150210", "X")], [("20160901", "X")], [("20150120", "X")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame([(d[:4], d, c, None) for d, c in rows], schema).coalesce(1) \
            .write.parquet(os.path.join(landing, f"b{i}"))
        stream = submission_stream(spark, landing + "/*", spark.read.parquet(
            os.path.join(landing, "b0")).schema, "parquet")
        await_completion(start_offence_counts_with_watermark(stream, codes, out, ck,
                                                             lateness_days=30,
                                                             available_now=True))
    got = sorted((str(r.month_start), r.n, r.closed) for r in read_offence_counts(spark, out, 30).collect())
    assert got == [("2015-01-01", 1, True), ("2015-02-01", 1, True), ("2016-09-01", 1, False)]


def test_mistyped_future_date_closes_no_month(spark, scratch):
    # Made-up submissions: the year 2099 is a typing error in a row of 2015.
    codes_dir = os.path.join(scratch, "codes")
    spark.createDataFrame([("X", "Theft")], "offence_code string, offence_label string") \
        .write.parquet(os.path.join(codes_dir, "offence_codes.parquet"))
    codes = load_code_tables(spark, codes_dir, names=("offence",))
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    for i, dates in enumerate([["20150105", "20990101"], ["20150120"], ["20150901"]]):
        rows = spark.createDataFrame([(d[:4], d, "X") for d in dates],
                                     "master_year string, incident_date string, offence_code string")
        rows.selectExpr("*", "timestamp'2015-12-31 00:00:00' as submitted_at").coalesce(1) \
            .write.parquet(os.path.join(landing, f"b{i}"))
        stream = submission_stream(spark, landing + "/*", spark.read.parquet(
            os.path.join(landing, "b0")).schema, "parquet")
        await_completion(start_offence_counts_with_watermark(stream, codes, out, ck, lateness_days=30,
                                                             available_now=True))
    got = sorted((str(r.month_start), r.n, r.closed) for r in read_offence_counts(spark, out, 30).collect())
    assert got == [("2015-01-01", 2, True), ("2015-09-01", 1, False)]


def test_watermarked_counts_add_up_to_all_dated_offences(spark, odd):
    from incidentscope.functions.columns import valid_incident_date
    from incidentscope.streaming.jobs import run_streaming_offence_counts_with_watermark
    day = valid_incident_date("incident_date")
    want = incident_reports(spark, odd).where(F.col("offence_code").isNotNull() & (day <= F.to_date("submitted_at"))).count()
    assert run_streaming_offence_counts_with_watermark(spark, odd).agg(F.sum("n")).first()[0] == want


def test_incremental_ingest_of_raw_text_files(spark, odd, scratch):
    from incidentscope.sources.delimited import write_incident_files
    table = incident_reports(spark, odd)
    as_text = table.withColumn("submitted_at",
                               F.date_format("submitted_at", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "typed", "ck"))
    halves = as_text.randomSplit([1.0, 1.0], seed=3)
    for i, part in enumerate(halves):
        write_incident_files(part.coalesce(2), os.path.join(landing, f"drop{i}"))
        stream = submission_stream(spark, landing + "/*", fmt="csv", max_files_per_trigger=1)
        await_completion(start_incremental_ingest(stream, out, ck, available_now=True))
    got = spark.read.parquet(out).select(*type_incidents(table).columns)
    assert as_multiset(got.collect()) == as_multiset(type_incidents(table).collect())


def test_table_stored_as_a_directory_streams_all_its_files(spark, odd, scratch):
    from incidentscope.streaming.jobs import run_streaming_late_row_capture
    folder = os.path.join(scratch, "tables")
    table = incident_reports(spark, odd)
    table.repartition(3).write.parquet(os.path.join(folder, "incident_reports.parquet"))
    got = run_streaming_late_row_capture(spark, folder)
    assert as_multiset(got.collect()) == as_multiset(late_rows(table).collect())
