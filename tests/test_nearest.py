"""Nearest neighbours of other groups against all pairs, within the promised error."""

from __future__ import annotations

import math
import os
import random
import statistics
from collections import defaultdict

import pytest

from tests.conftest import data_root
from tierline.operators.nearest import nearest_of_other_groups
from tierline.plans import golden

MEASURES = ["x", "y", "z"]


def check(points, found, k=5):
    """points: (block, key) -> (group, place); found: (block, key) -> [(rank, neighbour, distance)]."""
    blocks = defaultdict(list)
    for (block, key), (group, place) in points.items():
        blocks[block].append((key, group, place))
    for (block, key), (group, place) in points.items():
        exact = sorted(math.dist(place, p) for _, g, p in blocks[block] if g != group)[:k]
        got = sorted(found.get((block, key), []))
        assert [r for r, _, _ in got] == list(range(1, len(exact) + 1))
        assert len({n for _, n, _ in got}) == len(got)
        for (_, neighbour, distance), want in zip(got, exact, strict=True):
            other, there = points[block, neighbour]
            assert other != group and distance == pytest.approx(math.dist(place, there), abs=1e-9)
            assert want - 1e-9 <= distance <= 1.1 * want + 0.001


def test_dense_places_outliers_and_rare_groups(spark):
    draw = random.Random(3)
    points = {}
    for i in range(1500):
        place = [draw.gauss(0, 1) for _ in MEASURES]
        if i % 3 == 0:
            place = [0.5, 0.25, 0.125]  # many at one place
        elif i % 100 == 1:
            place = [p * 60 for p in place]
        points["a", i] = (draw.choice([1, 1, 1, 1, 2, 3, 4]), place)
    points |= {("b", i): (7 if i else 8, [float(i), 0.0, 0.0]) for i in range(40)}  # one point of another group
    points |= {("c", i): (1, [0.0, 0.0, 0.0]) for i in range(3)}  # none
    rows = [(b, i, g, *map(float, p)) for (b, i), (g, p) in points.items()]
    frame = spark.createDataFrame(rows, "b string, i long, g long, x double, y double, z double")
    found = defaultdict(list)
    for r in nearest_of_other_groups(frame, ["b"], "i", "g", MEASURES).collect():
        found[r.b, r.i].append((r["rank"], r.neighbour, r.distance))
    check(points, found)
    assert nearest_of_other_groups(frame.where("false"), ["b"], "i", "g", MEASURES).count() == 0


def test_many_small_boxes_give_exact_neighbours(spark):
    draw = random.Random(5)
    points = {}
    for i in range(900):
        place = [draw.gauss(0, 1), draw.choice([0.0, 1.0]), draw.expovariate(1)]
        points["a", i] = ("rare" if i % 300 == 0 else draw.choice(["x", "y"]) if i % 2 else "x", place)
    points |= {("b", i): ("x" if i % 200 else "rare", [draw.random() for _ in MEASURES]) for i in range(600)}
    rows = [(b, i, g, *p) for (b, i), (g, p) in points.items()]
    frame = spark.createDataFrame(rows, "b string, i long, g string, x double, y double, z double")
    found = defaultdict(list)
    for r in nearest_of_other_groups(frame, ["b"], "i", "g", MEASURES, box_points=20).collect():
        found[r.b, r.i].append((r["rank"], r.neighbour, r.distance))
    check(points, found)
    for (block, i), (group, place) in points.items():
        exact = sorted(math.dist(place, p) for (b, _), (g, p) in points.items() if b == block and g != group)[:5]
        assert [d for _, _, d in sorted(found[block, i])] == pytest.approx(exact, abs=1e-9)


def test_of_equally_near_points_the_smallest_keys_count(spark):
    draw = random.Random(8)
    points = {i: (draw.choice("xyz"), [float(draw.randrange(6)) for _ in MEASURES]) for i in range(500)}
    frame = spark.createDataFrame([("a", i, g, *p) for i, (g, p) in points.items()], "b string, i long, g string, x double, y double, z double")
    found = defaultdict(list)
    for r in nearest_of_other_groups(frame, ["b"], "i", "g", MEASURES, box_points=30).orderBy("rank").collect():
        found[r.i].append(r.neighbour)
    for i, (group, place) in points.items():
        others = [(sum((a - b) ** 2 for a, b in zip(place, p, strict=True)), j) for j, (g, p) in points.items() if g != group]
        assert found[i] == [j for _, j in sorted(others)[:5]]


def test_competing_vehicles(spark):
    path = os.path.join(data_root(), "sf0.01")
    found = defaultdict(list)
    for r in golden.competing_vehicles(spark, path).collect():
        found[r.feed, r.folded_name].append((r["rank"], r.competitor, r.distance))
    complete = [v for v in spark.table(golden.GOLDEN_TABLE).collect() if None not in tuple(v)]
    for feed in ("car", "bike"):
        vehicles = [v for v in complete if v.feed == feed]
        scale = [statistics.pstdev(v[m] for v in vehicles) for m in golden.STANDARD_MEASURES]
        points = {}
        for v in vehicles:
            place = [v[m] / s if s else 0.0 for m, s in zip(golden.STANDARD_MEASURES, scale, strict=True)]
            points[v.type, v.folded_name] = (v.brand_id, place)
        check(points, {key: found.get((feed, key[1]), []) for key in points})
    assert found.keys() <= {(v.feed, v.folded_name) for v in complete}
