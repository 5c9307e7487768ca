"""Pairs of points that lie close together on the globe, and the nearest peers of each city.

Points are put into cubes of space as wide as the distance looked for, so a point's neighbours are in its own cube or one
that touches it. This holds at the poles and the date line too, and a point only meets points around it.
"""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentscope.session import materialize

EARTH_KM = 6371.0
# Distances up to which peers are looked for, one after the other; the last one reaches every point.
RINGS_KM = (50.0, 200.0, 800.0, 3200.0, EARTH_KM * 3.2)
PEERS = 10


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two structs with ``lat`` and ``lon``."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    across = F.sin((F.radians(f"{b}.lon") - F.radians(f"{a}.lon")) / 2)
    up = F.sin((lat_b - lat_a) / 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(up * up + F.cos(lat_a) * F.cos(lat_b) * across * across)))


def pairs_within(points: DataFrame, others: DataFrame, km: float, same: list[str] | None = None) -> DataFrame:
    """All pairs at most ``km`` apart and alike in the columns ``same``: the rows as structs ``a`` and ``b``, and their distance ``km``.

    A point present on both sides meets itself.
    """
    width = 2 * EARTH_KM * sin(min(km / (2 * EARTH_KM), pi / 2)) * 1.0001
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = [F.floor(EARTH_KM * x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    keys = [F.col(c).alias(f"same_{c}") for c in same or []]
    left = points.select(F.struct(*points.columns).alias("a"), *keys, *(c.alias(f"at_{i}") for i, c in enumerate(cube)))
    for i in range(3):
        left = left.withColumn(f"at_{i}", F.explode(F.sequence(F.col(f"at_{i}") - 1, F.col(f"at_{i}") + 1)))
    right = others.select(F.struct(*others.columns).alias("b"), *keys, *(c.alias(f"at_{i}") for i, c in enumerate(cube)))
    met = left.join(right, [*(f"same_{c}" for c in same or []), "at_0", "at_1", "at_2"])
    return met.select("a", "b", distance_km("a", "b").alias("km")).where(F.col("km") <= km)


def peer_rates(cities: DataFrame, peers: int = PEERS) -> DataFrame:
    """Each city's offences per 1,000 residents beside those of its nearest cities of similar size.

    ``cities`` has one row per city: ``city, state, population, n, lat, lon``. Peers have at least half and at most twice the
    population. Cities that don't find enough of them nearby look farther away, so that a lonely city has peers too.
    """
    size = F.floor(F.log2("population"))
    cities = materialize(cities.select("city", "state", "population", "n", "lat", "lon").withColumn("size", size))
    searching, found = cities, []
    nearest = Window.partitionBy("a.city", "a.state").orderBy("km", "b.state", "b.city")
    for km in RINGS_KM:
        # Twice the population is at most one power of two away.
        wanted = searching.withColumn("size", F.explode(F.sequence(F.col("size") - 1, F.col("size") + 1)))
        pairs = pairs_within(wanted, cities, km, ["size"]).where(
            "b.population * 2 >= a.population and b.population <= a.population * 2 and (a.city != b.city or a.state != b.state)")
        near = (pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= peers)
                .groupBy("a.city", "a.state")
                .agg(F.count("*").cast("int").alias("peers"), (F.sum("b.n") / F.sum("b.population") * 1000).alias("peer_rate"),
                     F.max("km").alias("reach_km")))
        found.append(materialize(near if km == RINGS_KM[-1] else near.where(F.col("peers") == peers)))
        searching = materialize(searching.join(found[-1], ["city", "state"], "left_anti"))
        if searching.isEmpty():
            break
    results = found[0]
    for more in found[1:]:
        results = results.unionByName(more)
    return cities.join(results, ["city", "state"], "left").select(
        "city", "state", (F.col("n") / F.col("population") * 1000).alias("rate"), F.coalesce("peers", F.lit(0)).alias("peers"),
        "peer_rate", "reach_km")
