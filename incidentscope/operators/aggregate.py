"""Counting, rolling up, rates and zero-filled grids.

Every aggregate here is a ``groupBy`` whose partial aggregation runs before
the shuffle, so a hot key (one city holding a large share of all rows)
collapses to one row per task before anything moves between executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentscope.session import materialize


def count_by(df: DataFrame, keys: Sequence[str], counted: str = "offence_code",
             out: str = "n") -> DataFrame:
    """Per group of ``keys``, the number of non-null ``counted`` values.

    Null keys form their own groups, and a group whose rows all lack the
    counted value still appears, with a count of 0.
    """
    return df.groupBy(*keys).agg(F.count(counted).alias(out))


def sum_by(df: DataFrame, keys: Sequence[str], measure: str = "n") -> DataFrame:
    """Roll a count table up to fewer dimensions; the sum stays a long."""
    return df.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(measure))


def group_max(df: DataFrame, keys: Sequence[str], measure: str = "n") -> DataFrame:
    """Largest measure per group."""
    return df.groupBy(*keys).agg(F.max(measure).alias(measure))


def rate_by(df: DataFrame, keys: Sequence[str], population: str = "pop", per: float = 1000.0,
            measure: str = "n", out: str = "rate") -> DataFrame:
    """Summed counts per group divided by the group's population, times ``per``.

    The population is itself a grouping key, so a place that reports two
    populations gets two rates. Groups whose population is null or zero have
    no rate and are dropped. The arithmetic order is ``count / population * per``.
    """
    counted_groups = df.where(F.col(population) > 0).groupBy(*keys, population).agg(F.sum(measure).alias("__n"))
    rated = counted_groups.withColumn(
        out, F.col("__n") / F.col(population) * F.lit(float(per)))
    return rated.drop("__n")


def keep_members(df: DataFrame, members: DataFrame, key: str, max_members: int | None = None) -> DataFrame:
    """Keep rows whose ``key`` is in a computed set (null matches null).

    ``max_members`` states that the set is known to be at most that small
    (a top-k list, whose own limit is the bound); it is then shipped to every
    task. Without it the planner picks the join.
    """
    side = members.select(F.col(key).alias("__member"))
    if max_members is not None:
        side = F.broadcast(side)
    return df.join(side, df[key].eqNullSafe(side["__member"]), "left_semi")


def axis_label(c: Column | str) -> Column:
    """A year or category as label text for an axis."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def zero_fill(cells: DataFrame, row: str, col: str, measure: str = "n") -> DataFrame:
    """Complete a long-form matrix: every observed ``row`` × every observed ``col``.

    Missing cells get a measure of 0. Only values present in ``cells`` span the
    axes; nothing else is invented. The grid is the product of the two lists of
    distinct labels, made within the plan, and is completed with a null-safe
    equi-join, so a null label is a row or column like any other. ``cells`` is
    an aggregated table; it is computed once and checkpointed, since the axes
    and the matrix read it.
    """
    cells = materialize(cells)
    g = cells.select(row).distinct().crossJoin(cells.select(col).distinct()).alias("g")
    c = cells.select(row, col, measure).alias("c")
    joined = g.join(c, (F.col(f"g.{row}").eqNullSafe(F.col(f"c.{row}")))
                    & (F.col(f"g.{col}").eqNullSafe(F.col(f"c.{col}"))), "left")
    return joined.select(F.col(f"g.{row}").alias(row), F.col(f"g.{col}").alias(col),
                         F.coalesce(F.col(f"c.{measure}"), F.lit(0)).cast("bigint").alias(measure))


def pivot_wide(df: DataFrame, row: str, col: str, measure: str, values: Sequence,
               names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one row per ``row`` value, one column per listed ``col`` value.

    ``values`` fixes the columns, so the schema never depends on the data and
    no extra job is needed to discover them. Absent cells become 0.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    wide = df.groupBy(row).pivot(col, list(values)).agg(F.sum(measure))
    renamed = wide.toDF(row, *names)
    return renamed.select(row, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                 for n in names])
