"""How complete the reports are: months that agencies left out, and how published counts moved afterwards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentscope.functions.columns import arrived_late, report_year, utc_day_number, valid_incident_date
from incidentscope.operators.dedup import dealt_by_report
from incidentscope.operators.lookups import CodeTables, decode_lookup, load_code_tables
from incidentscope.session import materialize
from incidentscope.sources.tables import AGENCIES, incident_reports, read_table

# A year's counts are first released on the first day of this month of the next year.
RELEASE_MONTH = 7
# Reports sent from this day (UTC) on are not yet known to the estimates of recent months.
CUT_OFF = date(2016, 1, 1)


def reporting_gaps(raw: DataFrame, agencies: DataFrame) -> DataFrame:
    """Runs of calendar months in which an agency sent nothing, so that silence isn't read as falling crime.

    An agency is expected to report from its first month to the latest month of any agency. Zero-incident reports count
    as reports; rows dated after their submission don't. An agency that never reported has one open gap without dates.
    """
    day = valid_incident_date("incident_date")
    months = materialize(raw.where(day.isNotNull() & (arrived_late(day, "submitted_at", 0) | _at_midnight(day)))
                         .select("agency_id", F.trunc(day, "month").alias("month")).distinct())
    following = F.lead("month").over(Window.partitionBy("agency_id").orderBy("month"))
    latest = months.agg(F.add_months(F.max("month"), 1).alias("end"))
    gaps = (months.withColumn("next", following).crossJoin(F.broadcast(latest))
            .select("agency_id", F.add_months("month", 1).alias("first_month"),
                    F.add_months(F.coalesce("next", "end"), -1).alias("last_month"), F.col("next").isNull().alias("ongoing"))
            .where("first_month <= last_month")
            .withColumn("months", (F.months_between("last_month", "first_month") + 1).cast("int")))
    silent = agencies.select("agency_id").join(months, "agency_id", "left_anti").select(
        "agency_id", *(F.lit(None).cast("date").alias(c) for c in ("first_month", "last_month")),
        F.lit(True).alias("ongoing"), F.lit(None).cast("int").alias("months"))
    names = agencies.select("agency_id", "agency_name", F.col("state_code").alias("state"))
    return gaps.unionByName(silent).join(names, "agency_id", "left").select(
        "agency_id", "agency_name", "state", "first_month", "last_month", "months", "ongoing")


def _at_midnight(day):
    return F.unix_micros("submitted_at") == F.unix_date(day).cast("bigint") * F.lit(86_400_000_000)


def release_revisions(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """Each year's bias counts at their first release and now, and what moved them.

    Submissions fall into release periods, from one July to the next. Of each report only the last version in every
    period matters: it is the version that all releases before its next one saw. Rows are dealt out by report first, so
    all steps for a report run in one task, which sorts only a small part of them.
    """
    submitted = F.date_from_unix_date(utc_day_number("submitted_at"))
    period = F.year(submitted) - F.when(F.month(submitted) < RELEASE_MONTH, 1).otherwise(0)
    year = F.when(F.length(F.trim("master_year")) == 4, report_year("master_year"))
    versions = (dealt_by_report(raw.select("report_id", "submitted_at", period.alias("period"), F.struct(
                    year.alias("yr"), "bias_code", F.col("offence_code").isNotNull().alias("counts")).alias("version")))
                .groupBy("report_id", "period").agg(F.max_by("version", "submitted_at").alias("version")))
    report = Window.partitionBy("report_id")
    seen = versions.select("report_id", "period", "version.*",
                           F.lead("period").over(report.orderBy("period")).alias("next_period"),
                           F.min("period").over(report).alias("first_period")).where("counts and yr is not null")
    seen = decode_lookup(seen, codes.get("bias"), "bias_code", "bias", broadcast=codes.broadcast_safe)
    per_report = seen.groupBy("report_id", "yr", "bias").agg(
        F.max(F.expr("period <= yr and (next_period is null or yr < next_period)")).alias("first"),
        F.max(F.expr("next_period is null")).alias("final"),
        F.max(F.expr("first_period > yr")).alias("new"))
    return (per_report.where("first or final").groupBy("yr", "bias").agg(
        F.count_if("first").alias("first_n"), F.count_if("final").alias("final_n"),
        F.count_if(F.expr("final and new")).alias("late"),
        F.count_if(F.expr("final and not first and not new")).alias("moved_in"),
        F.count_if(F.expr("first and not final")).alias("moved_out")))


def recent_month_estimates(raw: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """Offences per incident month as reported before ``cut_off``, and how many to expect once late reports are in.

    Older months show by how much the counts of a month grow from one month after the incidents to the next. A recent
    month's count is raised by all the growth still ahead of it. Each report counts as first submitted.
    """
    first = dealt_by_report(raw.select("report_id", "offence_code", "incident_date", "submitted_at")).groupBy("report_id").agg(
        F.min_by(F.struct("offence_code", "incident_date", "submitted_at"), "submitted_at").alias("r"))
    day, sent = valid_incident_date("incident_date"), F.date_from_unix_date(utc_day_number("submitted_at"))
    latest = F.add_months(F.lit(cut_off), -1)

    def number(when: Column) -> Column:
        return F.year(when) * 12 + F.month(when)

    months = materialize(
        first.select("r.*").where(F.col("offence_code").isNotNull() & (day < F.lit(cut_off)) & (sent < F.lit(cut_off)))
        .groupBy(F.trunc(day, "month").alias("month_start"), (number(latest) - number(day)).alias("age"),
                 F.greatest(number(sent) - number(day), F.lit(0)).alias("delay")).agg(F.count("*").alias("n")))

    # Growth from delay d to d + 1 compares what months older than d had by then. A month's reports count as known from their
    # delay on, until d reaches the month's age; those with delay d + 1 are the growth.
    def step(d: Column, known: Column, new: Column) -> Column:
        return F.struct(d.alias("d"), known.alias("known"), new.alias("new"))

    n, none = F.col("n"), F.lit(0).cast("long")
    steps = months.select(F.inline(F.array(step(F.col("delay"), n, none), step(F.col("age"), -n, none), step(F.col("delay") - 1, none, n))))
    # These windows span at most two rows for each month.
    known = F.sum("known").over(Window.orderBy("d"))
    ahead = F.sum(F.when((F.col("known") > 0) & (F.col("d") >= 0), F.ln(1 + F.col("new") / F.col("known"))).otherwise(0.0)).over(
        Window.orderBy(F.desc("d")))
    growth = (steps.groupBy("d").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
              .withColumn("known", known).select(F.col("d").alias("age"), F.exp(ahead).alias("growth")))
    return (months.groupBy("month_start", "age").agg(F.sum("n").alias("reported")).join(growth, "age")
            .select("month_start", "reported", (F.col("reported") * F.col("growth")).alias("estimate")))


def run_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which agencies stopped reporting."""
    return reporting_gaps(incident_reports(spark, folder), read_table(spark, folder, AGENCIES))


def run_release_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How far each year's bias counts moved after their first release."""
    return release_revisions(incident_reports(spark, folder), load_code_tables(spark, folder, names=("bias",)))


def run_recent_month_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Offences per month as known at the cut-off, with those still to be expected."""
    return recent_month_estimates(incident_reports(spark, folder))
