"""The curated table: latest version per report, whatever the batch order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from incidentscope.operators.dedup import compact_reports, latest_per_report, read_curated, upsert_reports
from incidentscope.sources.tables import incident_reports
from tests.oracle import as_multiset


def test_upserts_in_any_order_equal_latest_of_union(spark, odd, scratch):
    table = incident_reports(spark, odd)
    parts = table.randomSplit([1.0, 1.0, 1.0], seed=7)
    want = as_multiset(latest_per_report(table).collect())
    for order, name in (((2, 0, 1), "a"), ((0, 1, 2), "b")):
        path = os.path.join(scratch, name)
        for i in order:
            upsert_reports(parts[i], path)
        got = read_curated(spark, path).select(*table.columns)
        assert as_multiset(got.collect()) == want
    upsert_reports(parts[0], os.path.join(scratch, "b"))
    again = read_curated(spark, os.path.join(scratch, "b")).select(*table.columns)
    assert as_multiset(again.collect()) == want


def test_older_version_never_replaces_newer(spark, scratch):
    # Made-up submissions of one report: a correction first, then two copies of the older version.
    schema = "report_id bigint, offence_code string, submitted_at timestamp"
    new = spark.createDataFrame([(1, "B", "2015-02-01")], "report_id bigint, offence_code string, submitted_at string") \
        .withColumn("submitted_at", F.to_timestamp("submitted_at"))
    old = spark.createDataFrame([(1, "A", "2015-01-01"), (1, "A", "2015-01-01")],
                                "report_id bigint, offence_code string, submitted_at string") \
        .withColumn("submitted_at", F.to_timestamp("submitted_at"))
    path = os.path.join(scratch, "t")
    upsert_reports(new.select(*[c.split()[0] for c in schema.split(", ")]), path)
    upsert_reports(old, path)
    assert [(r.report_id, r.offence_code) for r in read_curated(spark, path).collect()] == [(1, "B")]


def test_empty_first_batch_interrupted_batch_and_replay(spark, odd, scratch):
    table = incident_reports(spark, odd)
    path, out = os.path.join(scratch, "t"), os.path.join(scratch, "merged")
    upsert_reports(table.where("false"), path, "0")
    assert read_curated(spark, path).count() == 0
    first, second = table.where("report_id % 2 = 0"), table.where("report_id % 2 = 1")
    upsert_reports(first, path, "1")
    # The second batch dies half-way: some of its rows are there, then it runs again.
    upsert_reports(second.limit(5), path, "2")
    upsert_reports(second, path, "2")
    upsert_reports(first, path, "1")
    want = as_multiset(latest_per_report(table.where("report_id is not null")).collect())
    assert as_multiset(read_curated(spark, path).select(*table.columns).collect()) == want
    compact_reports(spark, path, out)
    assert as_multiset(read_curated(spark, out).select(*table.columns).collect()) == want
