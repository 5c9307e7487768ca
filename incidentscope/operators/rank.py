"""Ranking, thresholds, top-k and ordering over aggregated tables.

The windows here without a partition (thresholds, display positions) run over
category totals, one row per label, whose size is bounded by the code tables,
never over incident rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentscope.functions.columns import MONTH_NAMES
from incidentscope.session import materialize


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def dominant(df: DataFrame, keys: Sequence[str], measure: str = "n") -> DataFrame:
    """Rows that reach their group's largest measure; ties all stay."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn("__r", F.rank().over(w)).where(F.col("__r") == 1).drop("__r")


def flag_above_median(df: DataFrame, measure: str = "n", out: str = "level",
                      high: str = "high crime", low: str = "low crime") -> DataFrame:
    """``high`` when the measure is strictly above the exact median of all rows, else ``low``."""
    med = F.median(measure).over(Window.partitionBy())
    return df.withColumn(out, F.when(F.col(measure) > med, F.lit(high)).otherwise(F.lit(low)))


def flag_above_mean(df: DataFrame, measure: str = "n", out: str = "level",
                    high: str = "above nat avg", low: str = "below nat avg") -> DataFrame:
    """``high`` when the measure is strictly above the mean of all rows, else ``low``."""
    mean = F.avg(measure).over(Window.partitionBy())
    return df.withColumn(out, F.when(F.col(measure) > mean, F.lit(high)).otherwise(F.lit(low)))


def rank_labels(df: DataFrame, label: str, measure: str = "n", descending: bool = False,
                out: str = "position") -> DataFrame:
    """Display position 1..k by measure; ties by label ascending, nulls last."""
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.withColumn(out, F.row_number().over(Window.orderBy(m, _asc(label))))


def top_n(df: DataFrame, label: str, measure: str = "n", n: int = 10) -> DataFrame:
    """The ``n`` labels with the largest measure; ties by label ascending, nulls last."""
    return df.orderBy(F.col(measure).desc(), _asc(label)).limit(n)


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str] = ()) -> DataFrame:
    """Largest measure first, nulls last, then the keys ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[_asc(k) for k in keys])


def calendar_order(df: DataFrame, month: str = "month", out: str = "month_no") -> DataFrame:
    """Add the month number of a month name and order January to December, unknown names last."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    pos = F.array_position(names, F.col(month)).cast("int")
    return df.withColumn(out, F.when(pos > 0, pos)).orderBy(F.col(out).asc_nulls_last())


def with_position(df: DataFrame, group: str, measure: str, out: str = "position") -> DataFrame:
    """Add 1 plus the number of rows of the same ``group`` with a greater measure; equal measures share a position.

    For tables of any size. Equal measures are counted first and dealt out by range. A row's position is then its place
    within its range plus the rows of all higher ranges, so no task sees a whole group.
    """
    ranged = materialize(df.groupBy(group, measure).agg(F.count(F.lit(1)).alias("__rows"))
                         .repartitionByRange(F.col(group), F.col(measure).desc())
                         .withColumn("__range", F.spark_partition_id()))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    above = ranged.groupBy(group, "__range").agg(F.sum("__rows").alias("__total")).withColumn(
        "__above", F.sum("__total").over(earlier.partitionBy(group).orderBy("__range")))
    within = F.sum("__rows").over(earlier.partitionBy(group, "__range").orderBy(F.col(measure).desc()))
    places = ranged.withColumn("__within", within).join(above, [group, "__range"]).select(
        group, measure, (1 + F.coalesce("__above", F.lit(0)) + F.coalesce("__within", F.lit(0))).alias(out))
    return df.join(places, [group, measure]).select(*df.columns, out)


def preview(df: DataFrame, order: Sequence[Column], n: int = 20,
            out: str = "row_no") -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1.

    ``orderBy().limit()`` is planned as a per-task top-k followed by a merge of
    at most ``n`` rows per task, so no full sort of the input happens.
    """
    first = df.orderBy(*order).limit(n)
    return first.withColumn(out, F.row_number().over(Window.orderBy(*order)))


def running_total(df: DataFrame, keys: Sequence[str], order: str, measure: str = "n",
                  out: str = "running") -> DataFrame:
    """Sum of the measure over each group's rows ordered at or before this one."""
    w = (Window.partitionBy(*keys).orderBy(_asc(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(measure).over(w).cast("bigint"))
