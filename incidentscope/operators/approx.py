"""Approximate distinct counts and heavy hitters, cheap at any scale.

Each estimate is a mergeable sketch: every task builds a small sketch of its
rows, and only sketches travel to be merged, whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.functions.columns import valid_incident_date

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Items a frequent-items sketch tracks; the count error is a small fraction of the rows.
TRACKED_ITEMS = 10_000


def approx_distinct_places_by_state(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null city spellings per state."""
    return raw.groupBy(F.col("state_code").alias("state")).agg(
        F.approx_count_distinct("city", rsd).cast("double").alias("places"))


def approx_distinct_reports_by_month(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct report ids per incident month (real ``yyyyMMdd`` dates only)."""
    d = valid_incident_date("incident_date")
    dated = raw.select(d.alias("d"), "report_id").where(F.col("d").isNotNull())
    return dated.groupBy(F.year("d").alias("incident_year"), F.month("d").alias("incident_month")) \
        .agg(F.approx_count_distinct("report_id", rsd).cast("double").alias("reports"))


def approx_top_codes(raw: DataFrame, col: str = "offence_code", k: int = 10,
                     tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``k`` most frequent non-null values with estimated counts, in one pass.

    A frequent-items sketch per task is merged into one; its ranked items are
    then numbered 1..k.
    """
    sketch = raw.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})").alias("top"))
    return sketch.select(F.posexplode("top").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias(col),
        F.col("item.count").cast("bigint").alias("n"))
