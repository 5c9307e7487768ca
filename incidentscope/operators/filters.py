"""Projections and predicates with literal values.

Values are always Spark literals, never pasted into SQL text, so a state code
such as ``OR``, a code such as ``23D`` or text with commas and quotes matches
only as the literal string it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMPARISONS = {
    "=": lambda c, v: c == v, "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v, "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def as_column(e: Column | str) -> Column:
    """A column from a Column or from a Spark SQL expression string."""
    return e if isinstance(e, Column) else F.expr(e)


def project(df: DataFrame, exprs: Sequence[Column | str]) -> DataFrame:
    """Select columns, expressions and aliases; duplicates are kept."""
    return df.select(*[as_column(e) for e in exprs])


def compare(col: str, op: str, value) -> Column:
    """A comparison of a column with a literal number or string."""
    if op not in _COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}")
    return _COMPARISONS[op](F.col(col), F.lit(value))


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col op value`` is true (null compares as not true)."""
    return df.where(compare(col, op, value))


def filter_boolean(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where a predicate built with ``&``, ``|`` and ``~`` (or SQL text) is true."""
    return df.where(as_column(predicate))


def slice_by(df: DataFrame, **equals) -> DataFrame:
    """Keep rows whose columns equal the given literal values."""
    out = df
    for col, value in equals.items():
        out = out.where(F.col(col) == F.lit(value))
    return out


def exclude_label(df: DataFrame, col: str, label: str = "Unknown") -> DataFrame:
    """Drop rows carrying a placeholder label; null labels stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit(label)))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows lacking any of the given columns."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def adhoc_query(enriched: DataFrame, select: Sequence[Column | str],
                where: Column | str | None = None,
                group_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Run one of four shapes: select, filter + select, group, or filter + group.

    ``select`` is required and takes Spark expressions (Columns or SQL
    expression text). With ``group_by`` they are grouping keys or aggregates, in
    any order and as often as wanted; the output keeps the order of ``select``.
    Aggregates without grouping give one row.
    """
    if not select:
        raise ValueError("select needs at least one column or expression")
    rows = enriched if where is None else enriched.where(as_column(where))
    if not group_by:
        return rows.select(*[as_column(e) for e in select])
    grouped = rows.groupBy(*[as_column(k) for k in group_by])
    items = [as_column(e) for e in select]
    names = grouped.agg(*items).columns[-len(items):]
    places = [f"__item{i}" for i in range(len(items))]
    result = grouped.agg(*[item.alias(place) for item, place in zip(items, places, strict=True)])
    return result.select(*places).toDF(*names)
