"""The grid's levels and the search for several closest features, against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from layerforge.operators import spatial_join as SJ
from layerforge.plans import spatial
from tests.geoms import layer, point, polygon


def _box(x, y, w, h):
    return polygon([(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)])


@pytest.mark.parametrize("seed", [1, 2])
def test_features_of_all_sizes_meet_once(spark, seed):
    draw = random.Random(seed)
    size = lambda: 10 ** draw.uniform(-1, 4.5)
    boxes = [[(draw.uniform(-9e3, 9e3), draw.uniform(-9e3, 9e3), size(), size()) for _ in range(150)] for _ in range(2)]
    left, right = (
        layer(spark, [(i, _box(*b)) for i, b in enumerate(side)]).withColumnsRenamed({"id": key, "geom": geom})
        for side, key, geom in zip(boxes, ("a", "b"), ("l_geom", "r_geom"))
    )
    got = [(r["a"], r["b"]) for r in SJ.grid_pairs(left, right, "l_geom", "r_geom", 5.0, 3.0).select("a", "b").collect()]
    meet = lambda p, q: p[0] - 3 <= q[0] + q[2] and q[0] <= p[0] + p[2] + 3 and p[1] - 3 <= q[1] + q[3] and q[1] <= p[1] + p[3] + 3
    assert sorted(got) == [(i, j) for i, p in enumerate(boxes[0]) for j, q in enumerate(boxes[1]) if meet(p, q)]


def test_a_feature_as_large_as_the_map_takes_few_cells(spark):
    small = [(i, _box(i * 7.0, i * 5.0, 4, 4)) for i in range(500)]
    table = layer(spark, [*small, (900, _box(-1e5, -1e5, 3e5, 3e5))])
    rows = SJ._cells(table, "geom", 5.0, 0.0, "_l_", 5, "left").groupBy("id").count().collect()
    assert max(r["count"] for r in rows) <= 2 * 25 + 4 * 5


def _distance(x, y, box):
    x0, y0, w, h = box
    return math.hypot(max(x0 - x, 0, x - x0 - w), max(y0 - y, 0, y - y0 - h))


def test_three_closest_with_ties_and_few_in_range(spark):
    draw = random.Random(7)
    boxes = [(draw.randrange(0, 900, 5), draw.randrange(0, 900, 5), draw.choice([5, 10, 300]), 5) for _ in range(250)]
    boxes += boxes[:40]  # the same shape under another key: equal distances
    points = [(draw.randrange(0, 900, 5), draw.randrange(0, 900, 5)) for _ in range(80)] + [(1290, 5), (5000, 5000)]
    p = layer(spark, [(i, point(*c)) for i, c in enumerate(points)]).withColumnsRenamed({"id": "pid", "geom": "p_geom"})
    t = layer(spark, [(i, _box(*b)) for i, b in enumerate(boxes)]).withColumnsRenamed({"id": "gid", "geom": "t_geom"})
    got = {(r["pid"], r["rank"]): (r["gid"], r["distance"]) for r in SJ.nearest_within(p, t, "pid", "gid", radius=200.0, k=3).collect()}
    want = {}
    for i, (x, y) in enumerate(points):
        near = sorted((_distance(x, y, b), j) for j, b in enumerate(boxes) if _distance(x, y, b) <= 200)
        want |= {(i, n + 1): (j, pytest.approx(d)) for n, (d, j) in enumerate(near[:3])}
    assert got == want and not any(i == 81 for i, _ in got)


def test_closest_buildings_of_chambers(spark, sf0001):
    rows = spatial.closest_buildings_per_chamber(spark, sf0001).collect()
    one = {r["chamber_id"]: r["distance"] for r in rows if r["rank"] == 1}
    far = SJ.nearest_within(
        spark.read.parquet(f"{sf0001}/chambers.parquet").where(SJ.nonempty("geom")).select("chamber_id", F.col("geom").alias("p_geom")),
        spatial._drawn_buildings(spark, sf0001), "chamber_id", "gid", radius=1000.0, stages=[1000.0],
    )
    assert one == {r["chamber_id"]: r["distance"] for r in far.collect()}
    assert all(r["distance"] <= 1000 and 1 <= r["rank"] <= 3 for r in rows)
