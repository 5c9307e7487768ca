"""Bursts, nearby peers, the smooth map and shared-out unknowns against direct calculation. All places and counts are made up for the tests."""

from __future__ import annotations

import random
from datetime import date
from math import asin, cos, exp, factorial, log, radians, sin, sqrt

import numpy as np
import pytest

from incidentscope.operators.bursts import burst_scan, poisson_tail
from incidentscope.operators.geo import smoothed_grid
from incidentscope.operators.margins import share_out_unknown
from incidentscope.operators.nearby import pairs_within, peer_rates

PLACE_MONTHS = "city string, state string, lat double, lon double, month int, n long"


def _km(a: tuple, b: tuple) -> float:
    (x, y), (u, v) = (map(radians, p) for p in (a, b))
    return 2 * 6371 * asin(min(1, sqrt(sin((u - x) / 2) ** 2 + cos(x) * cos(u) * sin((v - y) / 2) ** 2)))


def test_pairs_within_a_distance_equal_comparing_all(spark):
    rng = random.Random(2)
    points = [(float(i), rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    points += [(150.0, 90.0, 0.0), (151.0, 89.9, 180.0), (152.0, 0.0, 180.0), (153.0, 0.0, -179.9), (154.0, 0.0, 180.0)]
    table = spark.createDataFrame(points, "id double, lat double, lon double")
    for km in (50, 1500, 21_000):
        got = [(r.a.id, r.b.id) for r in pairs_within(table, table, km).collect()]
        assert sorted(got) == sorted((a[0], b[0]) for a in points for b in points if _km(a[1:], b[1:]) <= km)


def test_chance_of_a_count():
    cases = [(n, mean) for n in range(12) for mean in (0.01, 0.7, 3.0, 11.0)]
    want = [1 - sum(exp(-m) * m ** k / factorial(k) for k in range(n)) for n, m in cases]
    assert poisson_tail(np.array([c[0] for c in cases]), np.array([c[1] for c in cases])) == pytest.approx(want, abs=1e-12)
    assert poisson_tail(np.array([10 ** 8]), np.array([1e8]))[0] == pytest.approx(0.5, abs=1e-3)


def test_windows_equal_trying_all(spark):
    rng = random.Random(3)
    where = {f"C{i}": (rng.uniform(40, 42), rng.uniform(-100, -98)) for i in range(12)}
    counts = {(c, m): rng.randint(1, 6) for c in where for m in range(8) if rng.random() < 0.6}
    counts |= {(c, 0): 1 for c in where}
    got = burst_scan(spark.createDataFrame([(c, "NE", *where[c], m, n) for (c, m), n in counts.items()], PLACE_MONTHS), date(2011, 1, 1), 8)
    got = {r.city: (r.first_month.month - 1, r.months, r.n, r.expected, r.score) for r in got.collect()}
    everything = sum(counts.values())
    for city, at in where.items():
        zone = {c for c in where if _km(at, where[c]) <= 50}
        total, best = sum(n for (c, _), n in counts.items() if c in zone), None
        for start in range(8):
            for length in range(1, min(3, 8 - start) + 1):
                months = range(start, start + length)
                n = sum(n for (c, m), n in counts.items() if c in zone and m in months)
                expected = total * sum(n for (_, m), n in counts.items() if m in months) / everything
                score = n * log(n / expected) - n + expected if n > expected else 0
                if best is None or score > best[4] + 1e-12:
                    best = (start, length, n, expected, score)
        assert got[city] == pytest.approx(best)


def test_planted_bursts_are_found_and_chance_is_not(spark):
    rng = np.random.default_rng(5)
    rows = [(f"C{i}", "NE", 30.0 + i % 20, -100.0 + i // 20, m, int(n)) for i in range(300) for m, n in enumerate(rng.poisson(3, 24)) if n]
    calm = burst_scan(spark.createDataFrame(rows, PLACE_MONTHS), date(2014, 1, 1), 24)
    assert calm.where("burst").count() <= 1
    busy = [(*r[:5], r[5] + 25) if r[0] in ("C7", "C100") and r[4] == 13 else r for r in rows]
    found = burst_scan(spark.createDataFrame(busy, PLACE_MONTHS), date(2014, 1, 1), 24).where("burst").collect()
    assert {"C7", "C100"} <= {r.city for r in found} and len(found) <= 3
    assert all(r.first_month <= date(2015, 2, 1) for r in found)
    assert burst_scan(spark.createDataFrame([], PLACE_MONTHS), date(2014, 1, 1), 24).count() == 0


def test_lonely_cities_have_peers_and_giants_have_none(spark):
    rows = [(f"C{i}", "NE", 1000.0, i, 40 + i / 100, -100.0) for i in range(12)]
    rows += [("FAR", "HI", 1500.0, 3, -20.0, 80.0), ("GIANT", "NE", 1e7, 5, 40.0, -100.0)]
    got = {r.city: r for r in peer_rates(spark.createDataFrame(rows, "city string, state string, population double, n long, lat double, lon double")).collect()}
    assert len(got) == len(rows)
    assert got["FAR"].peers == 10 and got["FAR"].reach_km > 10_000
    assert got["C0"].peers == 10 and got["C0"].peer_rate == pytest.approx(5.5)
    assert (got["GIANT"].peers, got["GIANT"].peer_rate, got["GIANT"].reach_km) == (0, None, None)


def test_the_smooth_map_keeps_all_weight(spark):
    rows = [(40.0, -100.0, 7), (40.0, -100.0, 1), (89.9, 179.99, 2), (-89.0, -180.0, 4), (10.0, 10.0, 0)]
    got = smoothed_grid(spark.createDataFrame(rows, "lat double, lon double, n long")).collect()
    assert sum(r.intensity for r in got) == pytest.approx(14)
    assert len({(r.cell_x, r.cell_y) for r in got}) == len(got) > 60


def test_unknown_groups_are_shared_out(spark):
    counts = {"a": (30, 10, 5, 1), "b": (3, 9, 0, 4), None: (0, 0, 6, 0), "c": (0, 2, 0, 0)}
    labels = ("x", "y", "Unknown", None)
    matrix = spark.createDataFrame([(b, o, n) for b, row in counts.items() for o, n in zip(labels, row, strict=True)], "bias string, offender string, n long")
    got = {(r.bias, r.offender): r.estimate for r in share_out_unknown(matrix, "bias", "offender", "Unknown").collect()}
    assert len(got) == 8
    for bias, row in counts.items():
        assert got[bias, "x"] + got[bias, "y"] == pytest.approx(sum(row))
    for i, group in enumerate(("x", "y")):
        assert sum(got[b, group] for b in counts) == pytest.approx(sum(r[i] for r in counts.values()) * 70 / 54)
    ratios = [got[b, "x"] / got[b, "y"] * (row[1] + 0.5) / (row[0] + 0.5) for b, row in counts.items()]
    assert ratios == pytest.approx([ratios[0]] * 4)
    assert share_out_unknown(matrix.where("offender = 'Unknown'"), "bias", "offender", "Unknown").count() == 0
