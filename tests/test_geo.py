"""Map layers keep their totals; the cluster tree is consistent across zoom levels."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from incidentscope.operators.geo import cluster_points, density_grid
from incidentscope.operators.markers import marker_tree
from incidentscope.plans import city


def test_cells_keep_point_and_weight_totals(spark, medium):
    points = city.run_rate_map_points(spark, medium)
    assert cluster_points(points).agg(F.sum("points")).first()[0] == points.count()
    weighted = city.run_intensity_map_points(spark, medium)
    grid = density_grid(weighted).agg(F.sum("weight"), F.sum("points")).first()
    assert tuple(grid) == (weighted.agg(F.sum("n")).first()[0], weighted.count())


def test_every_cluster_is_the_merge_of_its_children(spark, medium):
    points = city.run_rate_map_points(spark, medium)
    tree = marker_tree(points, 3, 9).collect()
    per_zoom = Counter()
    children, parents = Counter(), {}
    for row in tree:
        per_zoom[row.zoom] += row.points
        parents[row.zoom, row.marker] = row.points
        if row.zoom > 3:
            children[row.zoom - 1, row.parent] += row.points
    assert set(per_zoom) == set(range(3, 10)) and set(per_zoom.values()) == {points.count()}
    assert children == {key: n for key, n in parents.items() if key[0] < 9}


def _pixel(lat, lon, zoom):
    side = 256 * 2 ** zoom
    phi = math.radians(lat)
    return (lon + 180) / 360 * side, (1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2 * side


def test_near_points_merge_across_cell_borders(spark):
    # Two points a pixel apart at zoom 5 around each of many longitudes, so that some lie on both sides of a border.
    width = 360 / (256 * 2 ** 5)
    rows = [(10.0, x * width * 200 + side * width) for x in range(-18, 18) for side in (-0.5, 0.5)]
    tree = marker_tree(spark.createDataFrame(rows, "lat double, lon double"), 5, 5).collect()
    assert sorted(row.points for row in tree) == [2] * 36


def test_leaders_lie_further_apart_than_the_reach(spark):
    rng = random.Random(3)
    points = [(rng.gauss(40, 3), rng.gauss(-90, 5)) for _ in range(300)] + [(40.0, -90.0)] * 20 + [(None, 1.0)]
    tree = marker_tree(spark.createDataFrame(points, "lat double, lon double"), 4, 7).collect()
    side = 256 * 2 ** 7
    for zoom in range(4, 8):
        level = [row for row in tree if row.zoom == zoom]
        assert sum(row.points for row in level) == 320
        # A marker is named after its leader's pixel at the closest zoom, so the position is known to a pixel there.
        at = [(row.marker % side * 2 ** zoom / 2 ** 7, row.marker // side * 2 ** zoom / 2 ** 7) for row in level]
        assert all(math.dist(a, b) > 80 - 2 for i, a in enumerate(at) for b in at[:i])
    close = min(((row.lat, row.lon) for row in tree if row.zoom == 7), key=lambda p: math.dist(p, (40, -90)))
    assert math.dist(_pixel(*close, 7), _pixel(40, -90, 7)) < 80


def test_no_points(spark):
    assert marker_tree(spark.createDataFrame([], "lat double, lon double"), 0, 2).count() == 0
