"""Data-quality audits over raw submissions.

Each audit is an aggregation that reduces rows before they move between
executors: counts are combined per task first, and exact repeats are told by report id,
submission time and a hash of the whole row, so that only these narrow keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentscope.functions.columns import (
    all_digits,
    arrived_late,
    population_value,
    report_year,
    utc_day_number,
    valid_incident_date,
)
from incidentscope.operators.lookups import CODE_TABLES, CodeTables

LATE_AFTER_DAYS = 90


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def row_hash(raw: DataFrame) -> Column:
    """A 64-bit hash of all columns. Each null counts in its own place."""
    return F.xxhash64(*[x for c in raw.columns for x in (F.col(c), F.col(c).isNull())])


def row_checks(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """Raw rows with one boolean column per failed check.

    ``bad_year``: the year is not four digits after trimming spaces.
    ``bad_date``: the incident date is not 8 digits forming a real day.
    ``bad_population``: not all digits after trimming, or zero.
    ``no_offence``: no offence code. ``unknown_code``: some non-null code is
    missing from its code table (exact match).
    """
    year = F.trim(F.col("master_year"))
    pop = F.trim(F.col("population"))
    out = raw.withColumns({
        "bad_year": ~_flag((F.length(year) == 4) & all_digits(year)),
        "bad_date": valid_incident_date("incident_date").isNull(),
        "bad_population": ~_flag(all_digits(pop) & (population_value(pop) != 0)),
        "no_offence": F.col("offence_code").isNull(),
    })
    unknown = F.lit(False)
    for name, (_, _, _, incident_col) in CODE_TABLES.items():
        if name not in codes.frames:
            continue
        flag = f"__known_{name}"
        side = codes.get(name).select(F.col("code").alias(f"__code_{name}"),
                                      F.lit(True).alias(flag))
        if codes.broadcast_safe:
            side = F.broadcast(side)
        out = out.join(side, out[incident_col] == side[f"__code_{name}"], "left") \
            .drop(f"__code_{name}")
        unknown = unknown | (F.col(incident_col).isNotNull() & F.col(flag).isNull())
    known_cols = [c for c in out.columns if c.startswith("__known_")]
    return out.withColumn("unknown_code", unknown).drop(*known_cols)


CHECK_COLUMNS = ["bad_year", "bad_date", "bad_population", "no_offence", "unknown_code"]


def validation_report(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """Per submission file: rows, failures per check, and exact repeats within the file.

    The checks run where the rows are read. Then copies collapse, known by report id, submission
    time and row hash. One scan and one shuffle of these narrow keys serve every count.
    """
    keys = ["source_file", "report_id", "submitted_at", "__row"]
    checked = (row_checks(raw.withColumn("__row", row_hash(raw)), codes)
               .groupBy(*keys, *CHECK_COLUMNS).agg(F.count(F.lit(1)).alias("__copies")))
    weight = F.col("__copies")
    return checked.groupBy("source_file").agg(
        F.sum(weight).cast("bigint").alias("rows"),
        *[F.coalesce(F.sum(F.when(F.col(c), weight)), F.lit(0)).cast("bigint").alias(c)
          for c in CHECK_COLUMNS],
        (F.sum(weight) - F.count(F.lit(1))).cast("bigint").alias("repeated"))


def failing_rows(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """Rows failing at least one check, with the names of the checks they fail."""
    checked = row_checks(raw, codes)
    reasons = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in CHECK_COLUMNS]),
                       lambda r: r.isNotNull())
    return checked.withColumn("reasons", reasons).where(F.size("reasons") > 0) \
        .drop(*CHECK_COLUMNS)


def duplicate_report_audit(raw: DataFrame) -> DataFrame:
    """Report ids submitted more than once: copies versus corrected versions.

    Exact copies, known by report id, submission time and row hash, collapse before the
    per-report grouping.
    """
    versions = (raw.select("report_id", "submitted_at", "offence_code", "bias_code", row_hash(raw).alias("__row"))
                .groupBy("report_id", "submitted_at", "offence_code", "bias_code", "__row")
                .agg(F.count(F.lit(1)).alias("__copies")))

    def changed(col: str) -> Column:
        # The set holds distinct codes, not rows, so it stays small even for a
        # report id with very many rows; it avoids the row expansion of a
        # distinct count.
        values = F.size(F.collect_set(col)) + F.max(F.col(col).isNull().cast("int"))
        return values >= 2

    per_report = versions.groupBy("report_id").agg(
        F.sum("__copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
        changed("offence_code").alias("changed_offence"),
        changed("bias_code").alias("changed_bias"))
    return per_report.where(F.col("rows") >= 2)


def unknown_code_audit(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """Incident codes that their code table cannot decode, with their row counts.

    The four code columns are stacked into ``(lookup, code)`` pairs in one scan
    and counted; only the small counted table meets the code tables.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("lookup"), F.col(col).alias("code"))
                      for name, (_, _, _, col) in CODE_TABLES.items()])
    used = (raw.select(F.inline(pairs))
            .where(F.col("code").isNotNull())
            .groupBy("lookup", "code").agg(F.count(F.lit(1)).alias("rows")))
    known = None
    for name in CODE_TABLES:
        part = codes.get(name).select(F.lit(name).alias("lookup"), "code")
        known = part if known is None else known.unionByName(part)
    if codes.broadcast_safe:
        known = F.broadcast(known)
    return used.join(known, ["lookup", "code"], "left_anti")


def late_arrival_summary(raw: DataFrame, lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per incident month: rows, rows arriving more than ``lag_days`` after the day, worst lag.

    Only rows with a real ``yyyyMMdd`` incident date count. Days are counted on
    UTC calendar dates, independent of the session time zone.
    """
    day = valid_incident_date("incident_date")
    dated = raw.select(day.alias("d"), "submitted_at").where(F.col("d").isNotNull())
    incident_day = F.unix_date("d")
    late = arrived_late(F.col("d"), "submitted_at", lag_days)
    lag = utc_day_number("submitted_at") - incident_day
    out = dated.groupBy(F.year("d").alias("incident_year"), F.month("d").alias("incident_month")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
             F.max(lag).cast("int").alias("max_lag_days"))
    return out.withColumn("share_late", F.col("late_rows") / F.col("rows"))


def late_rows(raw: DataFrame, lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows that arrived more than ``lag_days`` after their (real) incident date."""
    day = valid_incident_date("incident_date")
    incident_day = F.unix_date(day)
    late = arrived_late(day, "submitted_at", lag_days)
    return (raw.where(day.isNotNull() & late)
            .select("report_id", "incident_date", "submitted_at", "source_file",
                    (utc_day_number("submitted_at") - incident_day).cast("int")
                    .alias("lag_days_actual")))


def population_conflicts(raw: DataFrame) -> DataFrame:
    """Place-years reporting two or more usable populations, which split their rates."""
    pop = population_value("population")
    rows = raw.select("city", F.col("state_code").alias("state"),
                      report_year("master_year").alias("yr"),
                      F.when(pop != 0, pop).alias("pop"))
    per_group = rows.where(F.col("city").isNotNull() & F.col("yr").isNotNull()) \
        .groupBy("city", "state", "yr") \
        .agg(F.array_sort(F.collect_set("pop")).alias("populations"),
             F.count(F.lit(1)).alias("rows"))
    return per_group.where(F.size("populations") >= 2) \
        .select("city", "state", "yr", "populations", "rows")
