"""Small cases worked out by hand: late rows, ad-hoc queries, geocoder replies, grids, report files, named operators."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from incidentscope.operators.aggregate import axis_label, group_max, zero_fill
from incidentscope.operators.filters import (
    adhoc_query,
    drop_incomplete,
    filter_boolean,
    filter_compare,
    project,
)
from incidentscope.operators.geo import parse_geocode_replies
from incidentscope.operators.quality import late_arrival_summary, late_rows
from incidentscope.operators.rank import sort_by_measure
from incidentscope.plans import counts, report_files
from incidentscope.sources.delimited import publish_view
from tests.oracle import as_multiset


def test_placeholder_dates_and_half_seconds(spark):
    rows = spark.createDataFrame(
        [(1, "19000101", "2015-01-01 00:00:00"), (2, "20990101", "2015-01-01 00:00:00"),
         (3, "20150101", "2015-04-01 00:00:00"), (4, "20150101", "2015-04-01 00:00:00.5")],
        "report_id long, incident_date string, at string").select(
        "report_id", "incident_date", F.to_timestamp("at").alias("submitted_at"), F.lit("f").alias("source_file"))
    assert sorted(r.report_id for r in late_rows(rows).collect()) == [1, 4]
    assert {r.incident_year: r.late_rows for r in late_arrival_summary(rows).collect()} == {1900: 1, 2015: 1, 2099: 0}


def test_adhoc_query_mixes_keys_and_repeats_aggregates(spark):
    rows = spark.createDataFrame([(2014, "OR", 1), (2015, "OR", 2), (2015, "WA", 3)], "yr int, state string, n int")
    got = adhoc_query(rows, ["state", "sum(n)", F.col("yr"), "sum(n)"], group_by=[F.col("yr"), "state"])
    assert got.columns == ["state", "sum(n)", "yr", "sum(n)"]
    assert sorted(map(tuple, got.collect())) == [("OR", 1, 2014, 1), ("OR", 2, 2015, 2), ("WA", 3, 2015, 3)]


def test_geocoder_replies_are_strict(spark):
    bodies = ['[{"lat": "1.5", "lon": "-2"}]', '[{"lat": "1", "lon": "2"}] and more', '[{"lat": "NaN", "lon": "12.5d"}]',
              "[]", "", None, '{"error": "busy"}', "[],[]"]
    replies = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "address string, body string")
    got = parse_geocode_replies(replies.withColumn("requested_at", F.current_timestamp())).orderBy("address").collect()
    assert [r.status for r in got] == ["OK", "ERROR", "OK", "NOT_FOUND", "ERROR", "ERROR", "ERROR", "ERROR"]
    assert (got[0].lat, got[0].lon, got[2].lat, got[2].lon, got[6].error) == (1.5, -2.0, None, None, "busy")


def test_grid_has_no_limit_on_labels(spark):
    cells = spark.range(12_000).select(F.col("id").cast("string").alias("b"), F.lit("x").alias("a"), F.lit(1).alias("n"))
    cells = cells.unionByName(spark.createDataFrame([(None, "y", 2)], "b string, a string, n int"))
    got = zero_fill(cells, "a", "b")
    assert got.count() == 2 * 12_001
    assert got.agg(F.sum("n")).first()[0] == 12_002


def test_report_is_written_once(spark, small, scratch):
    path = os.path.join(scratch, "report")
    got = report_files.bias_state_counts(spark, small, path)
    assert as_multiset(got.collect()) == as_multiset(counts.run_bias_state_counts(spark, small).collect())
    assert len([x for x in os.listdir(path) if x.startswith("part-")]) == 1
    with pytest.raises(Exception, match="(?i)exist"):
        report_files.bias_state_counts(spark, small, path)


def test_named_operators(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("b", None)], "k string, n int")
    assert [tuple(r) for r in group_max(rows, ["k"]).orderBy("k").collect()] == [("a", 3), ("b", None)]
    assert filter_compare(rows, "n", ">", 1).count() == 1
    assert filter_boolean(rows, (F.col("k") == "a") & ~(F.col("n") == 1)).count() == 1
    assert drop_incomplete(rows, ["k", "n"]).count() == 2
    assert project(rows, ["n + 1 as m", "k"]).columns == ["m", "k"]
    assert rows.select(axis_label("n").alias("n")).dtypes == [("n", "string")]
    assert [r.n for r in sort_by_measure(rows.dropna(), "n").collect()] in ([1, 3], [3, 1])
    publish_view(rows, "published_rows")
    assert spark.sql("select count(n) from published_rows").first()[0] == 2
