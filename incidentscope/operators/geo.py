"""Places, coordinates, geocoding and map cells.

A place is a ``(city, state)`` pair; only the pair is a key, since one city
name occurs in several states. Coordinates are attached to aggregated report
rows, never to incident rows, so the join moves one row per group rather than
one per incident, and a duplicated coordinate row cannot inflate a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.functions.columns import (
    address_city,
    address_state,
    build_address,
    mercator_cell_x,
    mercator_cell_y,
    mercator_cells_per_side,
    mercator_x,
    mercator_y,
)

# Screen-cell sizes in pixels of the two maps, and the zoom both open at.
CLUSTER_CELL_PX = 80
DENSITY_CELL_PX = 8
MAP_ZOOM = 4
# How far a heat map's point shines, in pixels: its radius of 8 and a blur of 15.
HEAT_REACH_PX = 23
# Centroids are rounded to 1e-10 degrees (about 0.01 mm), so that they do not
# depend on the order in which a cell's points were added up.
CENTROID_DECIMALS = 10


def coordinates_by_place(coords: DataFrame, address: str = "address") -> DataFrame:
    """One ``(lat, lon)`` per ``(city, state)`` from geocoded addresses.

    The address is split on commas: the city is the first piece exactly as
    written, the state the second piece trimmed of spaces. Addresses without a
    comma have no state and are dropped. When a place is listed more than once
    the row with the smallest latitude, then longitude, wins, so repeats and
    near-duplicates collapse to one deterministic point.
    """
    split = coords.select(address_city(address).alias("city"),
                          address_state(address).alias("state"), "lat", "lon")
    best = (split.where(F.col("state").isNotNull())
            .groupBy("city", "state")
            .agg(F.min(F.struct("lat", "lon")).alias("p")))
    return best.select("city", "state", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))


def attach_coordinates(df: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Join coordinates on ``(city, state)``, matching exactly (case and spaces count).

    The default inner join drops rows of places that have no coordinates. The
    join strategy is left to the planner: coordinate tables grow with the
    number of places, so adaptive execution broadcasts them only when their
    measured size allows.
    """
    return df.join(places, ["city", "state"], how)


def attach_group_attributes(agg: DataFrame, detail: DataFrame, keys: list[str],
                            attrs: list[str]) -> DataFrame:
    """Give each aggregate row every distinct attribute tuple seen for its key.

    The detail rows are reduced to distinct ``keys + attrs`` before the join,
    so the join never multiplies raw rows. Null keys drop out.
    """
    distinct_attrs = detail.select(*keys, *attrs).distinct()
    return agg.join(distinct_attrs, keys, "inner")


def incident_places(incidents: DataFrame, city: str = "city", state: str = "state") -> DataFrame:
    """Distinct ``(city, state)`` of incidents with a city, with its ``address`` and row count."""
    return (incidents.where(F.col(city).isNotNull())
            .groupBy(F.col(city).alias("city"), F.col(state).alias("state"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("address", build_address("city", "state")))


def unlocated_places(places: DataFrame, located: DataFrame) -> DataFrame:
    """Places with no coordinates yet: an anti join on ``(city, state)``."""
    return places.join(located.select("city", "state"), ["city", "state"], "left_anti")


def geocode_places(places: DataFrame, gazetteer: DataFrame, country: str = "us") -> DataFrame:
    """Resolve places to the best gazetteer candidate in one country.

    ``places`` has ``city``, ``state`` and ``address``. A candidate must match
    the address exactly, be in ``country`` and have both coordinates. The best
    has the smallest rank, then the smallest latitude and longitude. Places
    without a candidate are absent.
    """
    best = (gazetteer
            .where((F.col("country") == F.lit(country)) & F.col("lat").isNotNull()
                   & F.col("lon").isNotNull())
            .groupBy("address")
            .agg(F.min(F.struct("candidate_rank", "lat", "lon")).alias("b")))
    return (places.select("address", "city", "state")
            .join(best, "address", "inner")
            .select("address", "city", "state",
                    F.col("b.lat").alias("lat"), F.col("b.lon").alias("lon"),
                    F.col("b.candidate_rank").alias("candidate_rank")))


def parse_reply(body: str = "body"):
    """Status, first-candidate coordinates and error text of a raw geocoder reply.

    Returns a dict of columns: ``status`` is ``OK`` for a JSON array with at
    least one element, ``NOT_FOUND`` for an empty array and ``ERROR`` for a
    JSON object or text that is not JSON. ``lat`` and ``lon`` are the first
    element's values read as numbers, only when the status is ``OK``.
    ``error`` is an object's ``error`` text.
    """
    # Within brackets, text after the reply makes the whole invalid or a second element.
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))), "$", "array<variant>")
    v = F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))
    kind = F.upper(F.schema_of_variant(v))
    is_array = kind.startswith("ARRAY")
    is_object = kind.startswith("OBJECT")
    size = F.size(F.try_variant_get(v, "$", "array<variant>"))
    status = (F.when(v.isNull(), F.lit("ERROR"))
              .when(is_array & (size > 0), F.lit("OK"))
              .when(is_array, F.lit("NOT_FOUND"))
              .otherwise(F.lit("ERROR")))
    ok = status == F.lit("OK")

    def coordinate(name: str):
        text = F.try_variant_get(v, f"$[0].{name}", "string")
        return F.when(ok & text.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"), text.try_cast("double"))

    error = F.when(is_object, F.try_variant_get(v, "$.error", "string"))
    return {"status": status, "lat": coordinate("lat"), "lon": coordinate("lon"), "error": error}


def parse_geocode_replies(replies: DataFrame) -> DataFrame:
    """One row per stored reply: address, requested_at, status, lat, lon, error."""
    cols = parse_reply("body")
    return replies.select("address", "requested_at", cols["status"].alias("status"),
                          cols["lat"].alias("lat"), cols["lon"].alias("lon"),
                          cols["error"].alias("error"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The most recent reply per address (equal timestamps hold equal rows)."""
    return (replies.groupBy("address")
            .agg(F.max_by(F.struct("requested_at", "body"), F.col("requested_at")).alias("r"))
            .select("address", "r.requested_at", "r.body"))


def resolve_from_replies(missing: DataFrame, replies: DataFrame) -> DataFrame:
    """Missing places with the status and coordinates of their latest stored reply.

    Places never requested keep a null reply; the status says so.
    """
    latest = parse_geocode_replies(latest_replies(replies))
    joined = missing.select("address", "city", "state").join(latest, "address", "left")
    return joined.withColumn("status", F.coalesce(F.col("status"), F.lit("NOT_REQUESTED")))


def with_cells(points: DataFrame, zoom: int, cell_px: int, lat: str = "lat",
               lon: str = "lon") -> DataFrame:
    """Add the Web-Mercator screen cell (``cell_x``, ``cell_y``) of each point."""
    return points.withColumns({"cell_x": mercator_cell_x(lon, zoom, cell_px),
                               "cell_y": mercator_cell_y(lat, zoom, cell_px)})


def cluster_points(points: DataFrame, zoom: int = MAP_ZOOM,
                   cell_px: int = CLUSTER_CELL_PX) -> DataFrame:
    """Points grouped into screen cells: count and centroid per occupied cell."""
    return (with_cells(points, zoom, cell_px)
            .groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("points"), _centroid("lat"), _centroid("lon")))


def _centroid(col: str):
    return F.round(F.avg(col), CENTROID_DECIMALS).alias(col)


def density_grid(points: DataFrame, weight: str = "n", zoom: int = MAP_ZOOM,
                 cell_px: int = DENSITY_CELL_PX) -> DataFrame:
    """Summed weight and point count per occupied screen cell."""
    return (with_cells(points, zoom, cell_px)
            .groupBy("cell_x", "cell_y")
            .agg(F.sum(weight).cast("bigint").alias("weight"),
                 F.count(F.lit(1)).alias("points")))


def smoothed_grid(points: DataFrame, weight: str = "n", zoom: int = MAP_ZOOM, cell_px: int = DENSITY_CELL_PX,
                  reach_px: int = HEAT_REACH_PX) -> DataFrame:
    """Intensity per screen cell, with each point's weight spread over the cells around it.

    A cell's share falls with the square of its centre's distance and ends at ``reach_px``, which must be longer than a cell. The shares of a
    point add up to its weight. Points of one position are added up first. Points without weight shine nowhere.
    """
    side = mercator_cells_per_side(zoom, cell_px)
    places = (points.where(F.col(weight) > 0).groupBy("lat", "lon").agg(F.sum(weight).alias("weight"))
              .select("weight", (mercator_x("lon") * side * cell_px).alias("x"), (mercator_y("lat") * side * cell_px).alias("y")))

    def cells(at: str):
        return F.sequence(F.floor((F.col(at) - reach_px) / cell_px), F.floor((F.col(at) + reach_px) / cell_px))

    def cell(x, y):
        across, down = (x + 0.5) * cell_px - F.col("x"), (y + 0.5) * cell_px - F.col("y")
        share = 1 - (across * across + down * down) / float(reach_px ** 2)
        return F.struct(x.alias("cell_x"), y.alias("cell_y"), share.alias("share"))

    around = F.flatten(F.transform(cells("x"), lambda x: F.transform(cells("y"), lambda y: cell(x, y))))
    lit = places.withColumn("around", F.filter(around, lambda c: c["share"] > 0))
    whole = F.aggregate("around", F.lit(0.0), lambda total, c: total + c["share"])
    return (lit.select((F.col("weight") / whole).alias("unit"), F.inline("around"))
            .groupBy("cell_x", "cell_y").agg(F.sum(F.col("unit") * F.col("share")).alias("intensity")))
