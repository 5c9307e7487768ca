"""Matching names that are spelt slightly differently.

Names within a few edits of each other are found without comparing all of them. A known name is cut into one piece more than
there may be edits, so at least one piece survives unchanged, moved by no more than the number of edits. The pieces
are joined with the substrings of the other names at those places, and what meets is compared in full.
The work grows with the length of the names, also for very long ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def plain_name(c: str) -> F.Column:
    """A name without outer spaces and in upper case."""
    return F.upper(F.trim(F.col(c)))


def similar_names(names: DataFrame, known: DataFrame, group: str, most: int = MOST_EDITS) -> DataFrame:
    """``name, known_name, distance`` of equal ``group``, at most ``most`` edits apart.

    ``names`` has ``group, name`` and ``known`` has ``group, known_name``. An edit inserts, deletes or replaces one character.
    """
    pieces = most + 1
    start = "k * size div {n}".format(n=pieces)
    length = "(k + 1) * size div {n} - k * size div {n}".format(n=pieces)
    indexed = (known.select(group, "known_name").distinct().withColumn("size", F.length("known_name"))
               .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(most))))
               .select(group, "known_name", "size", "k", F.expr(f"substring(known_name, cast({start} as int) + 1, cast({length} as int))").alias("piece")))
    # Hardly any two probes of a name are equal, so only the pairs found are made distinct: there are far fewer of them.
    probes = (names.select(group, "name").distinct()
              .withColumn("size", F.explode(F.expr(f"sequence(greatest(length(name) - {most}, 0), length(name) + {most})")))
              .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(most))))
              .withColumn("at", F.explode(F.expr(f"sequence(greatest(cast({start} as int) - {most}, 0), cast({start} as int) + {most})")))
              .select(group, "name", "size", "k", F.expr(f"substring(name, at + 1, cast({length} as int))").alias("piece")))
    return (probes.join(indexed, [group, "size", "k", "piece"])
            .withColumn("distance", F.levenshtein("name", "known_name", most)).where("distance >= 0")
            .select(group, "name", "known_name", "distance").distinct())
