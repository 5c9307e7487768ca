"""Submission files with broken lines. All incidents and lines are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from incidentscope.sources.submissions import HEADER, as_field, from_field, load_submissions


def test_fields_keep_every_value(spark):
    values = ["a\tb", 'say "hi', "line\nbreak\r", "\\", "\\\\t", "\\\t\\n\\", "\\N", "", None, " x "]
    table = spark.createDataFrame([(v,) for v in values], "v string").select("v", as_field(F.col("v")).alias("field"))
    got = table.select("v", "field", from_field(table["field"]).alias("back")).collect()
    assert [r.back for r in got] == values
    assert not any(c in r.field for r in got for c in "\t\n\r")


def test_only_fields_with_a_backslash_are_unescaped(spark, scratch):
    """Taking every field apart would cost more than all the rest of a load."""
    spark.createDataFrame([("plain",)], "value string").write.text(f"{scratch}/fields")
    plan = spark.read.text(f"{scratch}/fields").select(from_field(F.col("value")))._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().index("contains(value") < plan.index("transform(")


GOOD = ["7", "1", "2014", "20140305", 'OLD "TOWN\\tEAST', "OR", "1200", "13A", "20", "W", "12", "2", "2014-04-01 10:00:00Z", "a.tsv"]


def test_one_bad_line_does_not_stop_the_load(spark, scratch):
    lines = {"2014-03.tsv": [GOOD, GOOD, GOOD[:5], [*GOOD, "x"], [*GOOD[:11], "two", *GOOD[12:]], [""]],
             "2014-04.tsv": [["8", *GOOD[1:11], "\\N", *GOOD[12:]], ["x", *GOOD[1:11], "1.5", *GOOD[12:]]], "2014-05.tsv": []}
    source = os.path.join(scratch, "incoming")
    os.mkdir(source)
    for name, rows in lines.items():
        with open(os.path.join(source, name), "w") as file:
            file.write("".join(x + "\n" for x in [HEADER, *("\t".join(r) for r in rows)]))
    good, broken = load_submissions(spark, source, f"{scratch}/typed", f"{scratch}/quarantine")
    assert sorted((r.report_id, r.yr, r.city, r.victim_count) for r in good.collect() if r.victim_count) == [(7, 2014, 'OLD "TOWN\tEAST', 2)] * 2
    assert [(r.report_id, r.submitted_at) for r in good.where("victim_count is null").collect()] == [(8, datetime(2014, 4, 1, 10))]
    assert sorted((r.file, r.report_id or 0, r.reason) for r in broken.collect()) == [
        ("2014-03.tsv", 0, "columns"), ("2014-03.tsv", 7, "columns"), ("2014-03.tsv", 7, "columns"), ("2014-03.tsv", 7, "number"),
        ("2014-04.tsv", 0, "number")]
    assert "\t".join(GOOD[:5]) in {r.line for r in broken.collect()}
    with pytest.raises(Exception, match="already exists"):
        load_submissions(spark, source, f"{scratch}/typed", f"{scratch}/quarantine")
