"""Marker clusters of an interactive map: markers closer than a distance on screen merge, zoom level by zoom level.

From the closest zoom outwards, each level merges the markers that the level before left. A marker leads if no more important one
lies within reach. The others join the most important one if that leads; if not, they choose again once it has joined another. So leaders
lie further apart than the reach, no two markers stay apart because of a cell's border, and each level holds all points.

Only neighbouring cells are compared, and leaders being apart, a cell holds few of them: work grows with the markers of a level.
Points on one pixel of the closest zoom are one marker from the start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentscope.functions.columns import TILE_PX, mercator_x, mercator_y
from incidentscope.session import new_scratch_folder

# Zoom levels an interactive web map offers, and how near on screen markers merge.
MIN_ZOOM = 0
MAX_ZOOM = 18
REACH_PX = 80

_MARKER = "id long, x double, y double, points long, lat double, lon double"


def _markers(points: DataFrame, max_zoom: int) -> DataFrame:
    """One marker per pixel: the position of its first point, how many it has, and the sums of their coordinates."""
    pixels = TILE_PX * 2 ** max_zoom
    placed = points.select("lat", "lon", mercator_x("lon").alias("x"), mercator_y("lat").alias("y")).dropna()
    return (placed.groupBy(F.floor(F.col("x") * pixels).alias("px"), F.floor(F.col("y") * pixels).alias("py"))
            .agg(F.min(F.struct("x", "y")).alias("first"), F.count("*").alias("points"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
            .select(F.expr(f"py * {pixels} + px").alias("id"), "first.*", "points", "lat", "lon"))


def _join_leaders(markers: DataFrame, reach: float) -> DataFrame:
    """``markers`` with ``leader``: the marker itself, the leader that it joins, or null if it has to choose again."""
    near = F.sequence(F.lit(-1), F.lit(1))
    here = markers.select("id", "x", "y", F.struct("points", F.xxhash64("id").alias("hash"), "id").alias("rank"),
                          F.floor(F.col("x") / reach).alias("cx"), F.floor(F.col("y") / reach).alias("cy"))
    there = (here.select(F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("rank").alias("other"), "cx", "cy")
             .withColumn("dx", F.explode(near)).withColumn("dy", F.explode(near))
             .select("ox", "oy", "other", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy")))
    best = (here.join(there, ["cx", "cy"]).where(F.hypot(F.col("x") - F.col("ox"), F.col("y") - F.col("oy")) <= reach)
            .groupBy("id").agg(F.max("other").alias("best")).select("id", F.col("best.id").alias("best")))
    leaders = best.where("id = best").select(F.col("id").alias("best"), F.col("id").alias("leader"))
    return markers.join(best.join(leaders, "best", "left").drop("best"), "id")


def marker_tree(points: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM, reach_px: int = REACH_PX) -> DataFrame:
    """The clusters of every zoom level: ``zoom, marker, points, lat, lon, parent``.

    ``marker`` names the cluster's leader, which keeps its name in the levels that it leads; ``parent`` is the cluster one level out that
    it merges into, null at the outermost level. ``lat`` and ``lon`` are the means of the cluster's points. Points without a position are left out.
    """
    spark, folder = points.sparkSession, new_scratch_folder(points.sparkSession, "markers")
    joined = f"{_MARKER}, leader long"
    _markers(points, max_zoom).write.parquet(f"{folder}/start")
    markers, levels = spark.read.schema(_MARKER).parquet(f"{folder}/start"), []
    for zoom in range(max_zoom, min_zoom - 1, -1):
        reach, turn, done, still = reach_px / (TILE_PX * 2.0 ** zoom), 0, [], markers
        while True:
            path = f"{folder}/{zoom}-{turn}"
            _join_leaders(still, reach).write.parquet(path)
            now = spark.read.schema(joined).parquet(path)
            if now.where("leader is null").isEmpty():
                break
            done.append(now.where("leader <> id"))
            still, turn = now.where("leader is null or leader = id").drop("leader"), turn + 1
        members = reduce(DataFrame.unionByName, done, now)
        if zoom < max_zoom:
            levels.append(members.withColumn("zoom", F.lit(zoom + 1)))
        lead = F.max_by(F.struct("x", "y"), F.col("id") == F.col("leader"))
        markers = (members.groupBy(F.col("leader").alias("id"))
                   .agg(lead.alias("at"), *(F.sum(c).alias(c) for c in ("points", "lat", "lon")))
                   .select("id", "at.*", "points", "lat", "lon"))
    tree = markers.withColumns({"leader": F.lit(None).cast("long"), "zoom": F.lit(min_zoom)})
    for level in levels:
        tree = tree.unionByName(level)
    return tree.select("zoom", F.col("id").alias("marker"), "points", (F.col("lat") / F.col("points")).alias("lat"),
                       (F.col("lon") / F.col("points")).alias("lon"), F.col("leader").alias("parent"))
