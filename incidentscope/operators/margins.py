"""Sharing out counts of an unknown category by iterative proportional fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.session import materialize

# How far the groups' totals may be off, relative to their targets.
TOLERANCE = 1e-9


def share_out_unknown(matrix: DataFrame, row: str, col: str, unknown: str) -> DataFrame:
    """Estimated counts per ``row`` and known ``col`` label, with those of null and ``unknown`` labels shared out.

    Each row keeps its whole total, and the known groups keep their proportions over all rows. Within that, the estimates stay as close as
    possible to the counts (half an offence is added to each, so that none is impossible). ``matrix`` has every combination of labels
    once, with its count ``n``: a table of categories. Rows and columns are scaled to their totals in turn; only the groups' factors
    pass from one round to the next. Without a known group there are no rows.
    """
    matrix = materialize(matrix.select(row, col, "n"))
    known = matrix.where(F.col(col).isNotNull() & (F.col(col) != unknown))
    groups = known.groupBy(col).agg(F.sum("n").alias("n")).orderBy(col).collect()  # one row per category
    if not groups:
        return known.withColumn("estimate", F.lit(0.0))
    counted = sum(g.n for g in groups)
    everything = matrix.agg(F.sum("n")).first()[0]
    targets = [g.n * everything / counted if counted else 0.0 for g in groups]

    cells = F.array_sort(F.collect_list(F.when(F.col(col).isNotNull() & (F.col(col) != unknown), F.struct(col, "n"))))
    rows = materialize(matrix.groupBy(row).agg(cells.alias("cells"), F.sum("n").alias("total")))
    factors = [1.0] * len(groups)
    while True:
        weighted = F.zip_with("cells", F.array(*map(F.lit, factors)), lambda cell, factor: (cell["n"] + 0.5) * factor)
        fitted = rows.withColumn("weighted", weighted).withColumn(
            "scale", F.col("total") / F.aggregate("weighted", F.lit(0.0), lambda x, y: x + y))
        sums = fitted.agg(*(F.sum(F.get("weighted", F.lit(i)) * F.col("scale")) for i in range(len(groups)))).first()
        if all(abs(got - want) <= TOLERANCE * want for got, want in zip(sums, targets, strict=True)) or not counted:
            break
        factors = [f * want / got for f, want, got in zip(factors, targets, sums, strict=True)]
    estimates = F.zip_with("cells", "weighted", lambda cell, x: F.struct(cell[col].alias(col), cell["n"].alias("n"), x.alias("estimate")))
    return fitted.select(row, "scale", F.inline(estimates)).select(row, col, "n", (F.col("estimate") * F.col("scale")).alias("estimate"))
