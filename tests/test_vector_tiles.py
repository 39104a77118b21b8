"""Vector tile files read back with a small decoder and compared with the features' shapes in plain Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions.geometry import EQUATOR_LENGTH, MERCATOR_HALF_WORLD
from layerforge.plans import reports
from layerforge.session import job_dir
from tests.geoms import layer, line, multipolygon, point, polygon

X, Y = 700_000.0, 6_600_000.0


def _box(x, y, w, h):
    return [(X + x, Y + y), (X + x + w, Y + y), (X + x + w, Y + y + h), (X + x, Y + y + h), (X + x, Y + y)]


PARCELS = [
    (1, polygon(_box(0, 0, 900, 700), _box(300, 200, 300, 300))),
    (2, polygon(_box(1000, 0, 30, 30))),  # smaller than a pixel at zoom 12
    (3, polygon(_box(50, 50, 1, 1))),  # smaller than a pixel at every zoom
    (4, polygon([(X, Y + 2000), (X + 900, Y + 2700), (X + 900, Y + 2000), (X, Y + 2700), (X, Y + 2000)])),  # a bow tie
    (5, None),
    (6, polygon(_box(0, 0, 900, 700), srid=0)),
]
BUILDINGS = [(7, multipolygon([_box(10, 10, 200, 200)], [_box(4000, 10, 200, 200)])), (8, point(X, Y))]
CABLES = [(9, line([(X - 500, Y - 500), (X + 6000, Y + 3100), (X + 6000, Y)])), (10, line([(X, Y), (X + 0.1, Y)]))]
TABLES = {"parcels": ("parcel_id", PARCELS), "buildings": ("gid", BUILDINGS), "cables": ("cable_id", CABLES)}


def _varint(data, at):
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift, at = shift + 7, at + 1
        if data[at - 1] < 128:
            return value, at


def _fields(data):
    at, found = 0, defaultdict(list)
    while at < len(data):
        tag, at = _varint(data, at)
        value, at = _varint(data, at)
        if tag & 7 == 2:
            value, at = data[at : at + value], at + value
        found[tag >> 3].append(value)
    return found


def _paths(data):
    at, pen, paths = 0, (0, 0), []
    while at < len(data):
        command, at = _varint(data, at)
        if command & 7 == 7:
            paths[-1].append(paths[-1][0])
            continue
        for _ in range(command >> 3):
            dx, at = _varint(data, at)
            dy, at = _varint(data, at)
            pen = (pen[0] + (dx >> 1 ^ -(dx & 1)), pen[1] + (dy >> 1 ^ -(dy & 1)))
            if command & 7 == 1:
                paths.append([])
            paths[-1].append(pen)
    return paths


def _read_tile(path):
    """{layer: {feature id: (kind, paths)}}"""
    with open(path.removeprefix("file:"), "rb") as file:
        layers = [_fields(x) for x in _fields(file.read())[3]]
    assert all(x[15] == [2] and x[5] == [4096] for x in layers)
    features = lambda x: {f[1][0]: (f[3][0], _paths(f[4][0])) for f in map(_fields, x[2])}
    return {x[1][0].decode(): features(x) for x in layers}


def _sides(rings):
    return [s for r in rings for s in zip(r, r[1:])]


def _inside(p, rings):
    return sum((a[1] > p[1]) != (b[1] > p[1]) and p[0] < a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in _sides(rings)) % 2 == 1


def _meets(side, box):
    """Whether a straight side shares a point with a box."""
    (ax, ay), (bx, by) = side
    low, high = 0.0, 1.0
    for a, d, least, most in ((ax, bx - ax, box[0], box[2]), (ay, by - ay, box[1], box[3])):
        if d == 0:
            if not least <= a <= most:
                return False
        else:
            s, t = sorted(((least - a) / d, (most - a) / d))
            low, high = max(low, s), min(high, t)
    return low <= high


def _square(z, x, y):
    side = 2 * MERCATOR_HALF_WORLD / 2**z
    return (x * side - MERCATOR_HALF_WORLD, MERCATOR_HALF_WORLD - (y + 1) * side, (x + 1) * side - MERCATOR_HALF_WORLD, MERCATOR_HALF_WORLD - y * side)


def _area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


@pytest.fixture(scope="module")
def rendered(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("layers"))
    shapes = {}
    for name, (key, rows) in TABLES.items():
        df = layer(spark, rows, key)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
        for r in G.reproject(df.where("geom.srid = 2154"), 3857).collect():
            shapes[name, r[0]] = [[(v["x"], v["y"]) for v in ring] for p in r["geom"]["parts"] for ring in p["rings"]]
    found = {tuple(r[:3]): tuple(r[3:]) for r in reports.rendered_tiles(spark, folder).collect()}
    files = spark.read.parquet(f"{job_dir(spark, 'render_tiles', folder)}/tiles").select(F.struct("z", "x", "y").alias("tile"), "path").collect()
    return shapes, found, {tuple(r["tile"]): _read_tile(r["path"]) for r in files}


def test_features_are_counted_in_every_tile_that_they_meet(rendered):
    shapes, found, _ = rendered
    expected = defaultdict(lambda: [0, 0, 0])
    for (name, key), rings in shapes.items():
        if key == 4:  # the bow tie covers two triangles that meet halfway, each a quarter of its box
            xs, ys = zip(*rings[0])
            area = (max(xs) - min(xs)) * (max(ys) - min(ys)) / 2
        else:
            area = sum((-1 if key == 1 and i else 1) * abs(_area(r)) for i, r in enumerate(rings))
        for z in range(12, 17):
            if name != "cables" and math.sqrt(area) < EQUATOR_LENGTH / 256 / 2**z:
                continue
            side = 2 * MERCATOR_HALF_WORLD / 2**z
            xs, ys = zip(*(v for r in rings for v in r))
            for x in range(int((min(xs) + MERCATOR_HALF_WORLD) / side), int((max(xs) + MERCATOR_HALF_WORLD) / side) + 1):
                for y in range(int((MERCATOR_HALF_WORLD - max(ys)) / side), int((MERCATOR_HALF_WORLD - min(ys)) / side) + 1):
                    box = _square(z, x, y)
                    if any(_meets(s, box) for s in _sides(rings)) or (name != "cables" and _inside(box[:2], rings)):
                        expected[z, x, y][list(TABLES).index(name)] += 1
    assert found == {k: tuple(v) for k, v in expected.items()}
    assert len({k[0] for k in found}) == 5


def test_files_draw_the_features_within_a_pixel(rendered):
    shapes, found, files = rendered
    assert files.keys() == found.keys()
    for tile, layers in files.items():
        box = _square(*tile)
        unit = (box[2] - box[0]) / 4096
        for name, features in layers.items():
            assert len(features) <= found[tile][list(TABLES).index(name)]
            for key, (kind, paths) in features.items():
                assert kind == (2 if name == "cables" else 3)
                if kind == 3:
                    assert _area(paths[0]) > 0
                rings, drawn = shapes[name, key], [[(box[0] + px * unit, box[3] - py * unit) for px, py in p] for p in paths]
                near = lambda p, lines: any(_meets(s, (p[0] - 16 * unit, p[1] - 16 * unit, p[0] + 16 * unit, p[1] + 16 * unit)) for s in _sides(lines))
                if kind == 3:
                    spots = [(box[0] + (i + 0.5) * 4096 / 24 * unit, box[1] + (j + 0.5) * 4096 / 24 * unit) for i in range(24) for j in range(24)]
                    assert all(_inside(p, rings) == _inside(p, drawn) for p in spots if not near(p, rings))
                else:
                    along = [(a[0] + (b[0] - a[0]) * t / 500, a[1] + (b[1] - a[1]) * t / 500) for a, b in _sides(rings) for t in range(501)]
                    assert all(near(p, drawn) for p in along if _meets((p, p), box))
                    assert all(near(p, rings) for path in drawn for p in path)
    assert any(len(paths) == 2 and _area(paths[1]) < 0 for f in files.values() for _, paths in f.get("parcels", {}).values())  # the hole
