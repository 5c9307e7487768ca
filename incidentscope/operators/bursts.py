"""Unusual bursts of offences in space and time, told from chance by a scan statistic.

Each place is looked at together with its surroundings, over every run of one to three months. A window expects the share of the
zone's offences that its months have everywhere, so busy places and busy seasons are no bursts by themselves. The window that differs
most from its expectation stands for the place. As very many windows are tried, the chance of its count is multiplied by their number.
"""

from __future__ import annotations

from datetime import date
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.operators.nearby import pairs_within
from incidentscope.session import materialize

ZONE_KM = 50.0
LONGEST = 3
SIGNIFICANT = 0.05


def poisson_tail(n: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The chance that a Poisson variable reaches ``n``, summed from ``n`` away from the mean, where terms only shrink."""
    out = np.ones(len(n))
    for above in (True, False):
        chosen = (n > 0) & ((n > mean) == above)
        if not chosen.any():
            continue
        m = mean[chosen].astype(float)
        k = n[chosen].astype(float) - (0 if above else 1)
        term = np.exp(k * np.log(m) - m - np.array([lgamma(x + 1) for x in k]))
        total = np.zeros(len(k))
        while (term > 1e-15 * total).any():
            total += term
            k += 1 if above else 0
            term = term * (m / k if above else k / m)
            k -= 0 if above else 1
        out[chosen] = total if above else 1 - total
    return out


def burst_scan(place_months: DataFrame, first: date, months: int, km: float = ZONE_KM, longest: int = LONGEST) -> DataFrame:
    """One row per place: its most unusual window, how unusual it is (``score``), and the chance ``p`` of one like it anywhere.

    ``place_months`` holds the counted offences ``n`` per place (``city, state, lat, lon``) and ``month``, numbered from 0 at ``first``. A
    place's zone are all places at most ``km`` away. Of equal scores the earliest start counts, then the shortest window.
    """
    counts = materialize(place_months)
    everywhere = [0] * months
    for row in counts.groupBy("month").agg(F.sum("n").alias("n")).collect():  # at most one row a month
        everywhere[row.month] = row.n
    # One row a place, with its count for each month: pairs of places are many, and would else meet once a month.
    by_month = F.array(*(F.sum(F.when(F.col("month") == m, F.col("n")).otherwise(0)) for m in range(months)))
    places = materialize(counts.groupBy("city", "state", "lat", "lon").agg(by_month.alias("by_month")))
    tried = places.count() * sum(months - length + 1 for length in range(1, longest + 1))

    zones = (pairs_within(places.drop("by_month"), places, km).groupBy(F.struct("a.city", "a.state").alias("zone"))
             .agg(F.array(*(F.sum(F.get("b.by_month", F.lit(m))) for m in range(months))).alias("by_month"))
             .withColumn("total", F.aggregate("by_month", F.lit(0).cast("long"), lambda total, n: total + n)))

    def windows(length: int):
        sums = F.array(*(F.lit(sum(everywhere[m:m + length])).cast("long") for m in range(months - length + 1)))

        def window(everyone, start):
            n = sum((F.get("by_month", start + k) for k in range(1, length)), F.get("by_month", start))
            expected = F.col("total") * everyone / F.lit(float(sum(everywhere)))
            score = F.when(n > expected, n * F.ln(n / expected) - n + expected).otherwise(0.0)
            return F.struct(score.alias("score"), (-start).alias("start"), F.lit(-length).alias("length"), n.alias("n"),
                            expected.alias("expected"))
        return F.transform(sums, window)

    @F.pandas_udf("double")
    def chance(n: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series(poisson_tail(n.to_numpy(), mean.to_numpy()))

    best = zones.select("zone", F.array_max(F.concat(*(windows(x) for x in range(1, longest + 1)))).alias("best"))
    return (best.select("zone.*", F.add_months(F.lit(first), -F.col("best.start")).alias("first_month"), (-F.col("best.length")).alias("months"),
                        "best.n", "best.expected", "best.score")
            .withColumn("p", F.round(F.least(F.lit(1.0), chance("n", "expected") * float(tried)), 6))
            .withColumn("burst", F.col("p") < SIGNIFICANT))
