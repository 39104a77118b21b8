"""Spatial joins against brute force, and the hand-computed join cases."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerforge.functions import topology as T
from layerforge.operators import spatial_join as SJ
from tests.geoms import HOLE, SQUARE, layer, line, multipolygon, point, polygon


def _rects(seed, n, size=30.0, extent=200.0):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        x, y = rnd.uniform(0, extent), rnd.uniform(0, extent)
        w, h = rnd.uniform(0.5, size), rnd.uniform(0.5, size)
        out.append((i, x, y, x + w, y + h))
    return out


def _rect_geom(x0, y0, x1, y1):
    return polygon([(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)])


@settings(max_examples=6, deadline=None)
@given(cell=st.sampled_from([3.0, 17.0, 60.0, 500.0]), seed=st.integers(0, 1000))
def test_grid_pairs_equal_brute_force(spark, cell, seed):
    left = _rects(seed, 40)
    right = _rects(seed + 1, 40)
    l_df = layer(spark, [(i, _rect_geom(*r)) for i, *r in left], key="lid").withColumnRenamed("geom", "l_geom")
    r_df = layer(spark, [(i, _rect_geom(*r)) for i, *r in right], key="rid").withColumnRenamed("geom", "r_geom")
    got = sorted((r["lid"], r["rid"]) for r in SJ.grid_pairs(l_df, r_df, "l_geom", "r_geom", cell).collect())
    expected = sorted(
        (a[0], b[0]) for a in left for b in right if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    )
    assert got == expected


def test_point_in_hole_and_on_shell(spark):
    zone = layer(spark, [(1, multipolygon([SQUARE, HOLE]))], key="zid").withColumnRenamed("geom", "r_geom")
    pts = layer(spark, [(1, point(5, 5)), (2, point(0, 5)), (3, point(2, 2))], key="pid").withColumnRenamed("geom", "l_geom")
    hits = {r["pid"] for r in SJ.spatial_join(pts, zone, "l_geom", "r_geom", "intersects").collect()}
    inside = {r["pid"] for r in SJ.spatial_join(pts, zone, "l_geom", "r_geom", "within").collect()}
    assert hits == {2, 3}
    assert inside == {3}


def test_drawn_point_in_polygon_cases(spark):
    # a square with a hole, a bowtie, and two overlapping squares in one multipolygon
    bowtie = polygon([(20, 0), (30, 10), (30, 0), (20, 10), (20, 0)])
    overlap = multipolygon([[(40, 0), (50, 0), (50, 10), (40, 10), (40, 0)]], [[(45, 0), (55, 0), (55, 10), (45, 10), (45, 0)]])
    zones = layer(spark, [(1, multipolygon([SQUARE, HOLE])), (2, bowtie), (3, overlap)], key="zid").withColumnRenamed("geom", "r_geom")
    pts = [(1, 5, 5), (2, 0, 5), (3, 2, 2), (4, 25, 3), (5, 22, 5), (6, 25, 5), (7, 42, 5), (8, 47, 5), (9, 45, 5), (10, 60, 5)]
    p_df = layer(spark, [(i, point(x, y)) for i, x, y in pts], key="pid").withColumnRenamed("geom", "l_geom")
    covered = {(r["pid"], r["zid"]) for r in SJ.point_in_drawn_polygon(p_df, zones, "l_geom", "r_geom").collect()}
    strict = {(r["pid"], r["zid"]) for r in SJ.point_in_drawn_polygon(p_df, zones, "l_geom", "r_geom", strict=True).collect()}
    assert covered == {(2, 1), (3, 1), (5, 2), (6, 2), (7, 3), (9, 3)}
    assert strict == {(3, 1), (5, 2), (7, 3)}


def test_triangle_box_meets_but_no_match(spark):
    tri = layer(spark, [(1, polygon([(0, 0), (10, 0), (0, 10), (0, 0)]))], key="zid").withColumnRenamed("geom", "r_geom")
    pts = layer(spark, [(1, point(9, 9))], key="pid").withColumnRenamed("geom", "l_geom")
    assert SJ.spatial_join(pts, tri, "l_geom", "r_geom", "intersects").count() == 0


def _dist_point_rect(px, py, r):
    _, x0, y0, x1, y1 = r
    dx = max(x0 - px, 0.0, px - x1)
    dy = max(y0 - py, 0.0, py - y1)
    return math.hypot(dx, dy)


def test_nearest_within_spreads_targets_not_points(spark, monkeypatch):
    spread, cells = {}, SJ._cells

    def counted(df, *args):
        out = cells(df, *args)
        spread.setdefault("pid" in df.columns, []).append((df.count(), out.count()))
        return out

    monkeypatch.setattr(SJ, "_cells", counted)
    t_df = layer(spark, [(1, _rect_geom(0.0, 0.0, 8.0, 8.0))], key="gid").withColumnRenamed("geom", "t_geom")
    p_df = layer(spark, [(i, point(7.0 * i, 3.0 * i)) for i in range(30)], key="pid").withColumnRenamed("geom", "p_geom")
    SJ.nearest_within(p_df, t_df, "pid", "gid", radius=100.0).collect()
    assert all(rows == cells for rows, cells in spread[True])


def test_nearest_within_equals_brute_force(spark):
    rnd = random.Random(7)
    targets = _rects(3, 60, size=8.0, extent=400.0)
    pts = [(i, rnd.uniform(-50, 450), rnd.uniform(-50, 450)) for i in range(120)]
    pts.append((120, 5000.0, 5000.0))  # far from every target: no row
    t_df = layer(spark, [(i, _rect_geom(*r)) for i, *r in targets], key="gid").withColumnRenamed("geom", "t_geom")
    p_df = layer(spark, [(i, point(x, y)) for i, x, y in pts], key="pid").withColumnRenamed("geom", "p_geom")
    got = {r["pid"]: (r["gid"], r["distance"]) for r in SJ.nearest_within(p_df, t_df, "pid", "gid", radius=100.0).collect()}
    expected = {}
    for i, x, y in pts:
        best = min(((_dist_point_rect(x, y, t), t[0]) for t in targets), default=None)
        if best is not None and best[0] <= 100.0:
            expected[i] = (best[1], best[0])
    assert set(got) == set(expected)
    for k, (gid, d) in expected.items():
        assert got[k][1] == pytest.approx(d, abs=1e-9)
        assert got[k][0] == gid


def test_point_distance_join_with_row_radius(spark):
    pts = [(1, point(0, 0)), (2, point(0, 10)), (3, point(0, 25))]
    left = layer(spark, pts, key="a").withColumnRenamed("geom", "l_geom")
    right = layer(spark, pts, key="b").withColumnRenamed("geom", "r_geom")
    radius = F.when(F.col("a") == 2, F.lit(15.0)).otherwise(F.lit(10.0))
    pairs = SJ.point_distance_join(left, right, "l_geom", "r_geom", radius, cell=40.0).where("a != b")
    assert sorted((r["a"], r["b"]) for r in pairs.collect()) == [(1, 2), (2, 1), (2, 3)]


def _covered_as_drawn(px, py, g):
    """Brute force: on some ring, or inside an odd number of rings."""
    crossings = 0
    for dim, rings in ((p["dim"], p["rings"]) for p in g["parts"]):
        if dim != 2:
            continue
        for ring in rings:
            pts = [(v["x"], v["y"]) for v in ring]
            if pts and pts[0] != pts[-1]:
                pts.append(pts[0])
            for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
                cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    return True
                if (y1 > py) != (y2 > py):
                    xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                    if xi > px:
                        crossings += 1
    return crossings % 2 == 1


def _location(px, py, g):
    """Brute force (boundary, odd) of a point against every polygon ring of ``g``."""
    on_ring = False
    crossings = 0
    for part in g["parts"]:
        if part["dim"] != 2:
            continue
        for ring in part["rings"]:
            pts = [(v["x"], v["y"]) for v in ring]
            for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
                cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    on_ring = True
                if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
    return on_ring, crossings % 2 == 1


_ring = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=3, max_size=7)


@settings(max_examples=5, deadline=None)
@given(
    polys=st.lists(st.lists(st.lists(_ring, min_size=1, max_size=2), min_size=1, max_size=2), min_size=1, max_size=6),
    pts=st.lists(st.tuples(st.integers(-1, 26), st.integers(-1, 26)), min_size=1, max_size=40),
)
def test_drawn_point_in_polygon_equals_brute_force(spark, polys, pts):
    # random, often self-intersecting rings on a coarse grid; points on a half grid hit vertices and edges
    zones = [(i, multipolygon(*[[r + r[:1] for r in poly] for poly in parts])) for i, parts in enumerate(polys)]
    z_df = layer(spark, zones, key="zid").withColumnRenamed("geom", "r_geom")
    p_df = layer(spark, [(i, point(x / 2, y / 2)) for i, (x, y) in enumerate(pts)], key="pid").withColumnRenamed("geom", "l_geom")
    covered = {(r["pid"], r["zid"]) for r in SJ.point_in_drawn_polygon(p_df, z_df, "l_geom", "r_geom", cell=3.0).collect()}
    strict = {
        (r["pid"], r["zid"])
        for r in SJ.point_in_drawn_polygon(p_df, z_df, "l_geom", "r_geom", strict=True, cell=3.0).collect()
    }
    want_covered, want_strict = set(), set()
    for i, (x, y) in enumerate(pts):
        for zid, g in zones:
            on_ring, odd = _location(x / 2, y / 2, {"parts": [{"dim": d, "rings": [[{"x": v[0], "y": v[1]} for v in r] for r in rings]} for d, rings in g[3]]})
            if on_ring or odd:
                want_covered.add((i, zid))
            if odd and not on_ring:
                want_strict.add((i, zid))
    assert covered == want_covered
    assert strict == want_strict


def _parcel_buckets(parcels):
    """Parcels listed under every 100 m bucket their box touches, so a point only
    looks at nearby parcels; every parcel whose box holds the point is still found."""
    buckets = {}
    for p in parcels:
        g = p["geom"]
        if g is None or not g["parts"]:
            continue
        b = g["bbox"]
        for i in range(math.floor(b["xmin"] / 100), math.floor(b["xmax"] / 100) + 1):
            for j in range(math.floor(b["ymin"] / 100), math.floor(b["ymax"] / 100) + 1):
                buckets.setdefault((i, j), []).append(p)
    return buckets


def _covering_parcels(point_geom, buckets):
    """Brute force: parcels covering a point as drawn (same SRID)."""
    if point_geom is None or not point_geom["parts"]:
        return []
    v = point_geom["parts"][0]["rings"][0][0]
    out = []
    for p in buckets.get((math.floor(v["x"] / 100), math.floor(v["y"] / 100)), []):
        g = p["geom"]
        b = g["bbox"]
        if g["srid"] != point_geom["srid"]:
            continue
        if b["xmin"] <= v["x"] <= b["xmax"] and b["ymin"] <= v["y"] <= b["ymax"] and _covered_as_drawn(v["x"], v["y"], g):
            out.append(p)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_address_parcel_join_equals_brute_force(spark, scale):
    import os

    from layerforge.plans import spatial

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted((r["addr_id"], r["parcel_id"]) for r in spatial.address_parcel_pairs(spark, tables).collect())
    addrs = spark.read.parquet(f"{tables}/addresses.parquet").select("addr_id", "geom").collect()
    parcels = spark.read.parquet(f"{tables}/parcels.parquet").select("parcel_id", "geom").collect()
    buckets = _parcel_buckets(parcels)
    expected = [(a["addr_id"], p["parcel_id"]) for a in addrs for p in _covering_parcels(a["geom"], buckets)]
    assert got == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_addresses_in_zones_equal_brute_force(spark, scale):
    import os

    from layerforge.plans import spatial

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(
        (r["addr_id"], r["commune_id"], r["insee_code"]) for r in spatial.addresses_in_opportunity_zones(spark, tables).collect()
    )
    addrs = spark.read.parquet(f"{tables}/addresses.parquet").select("addr_id", "geom").collect()
    zones = spark.read.parquet(f"{tables}/communes.parquet").where("opp_zone IS NOT NULL").select("commune_id", "insee_code", "geom").collect()
    expected = []
    for a in addrs:
        if a["geom"] is None or not a["geom"]["parts"]:
            continue
        v = a["geom"]["parts"][0]["rings"][0][0]
        for z in zones:
            g = z["geom"]
            if g is None or not g["parts"] or g["srid"] != a["geom"]["srid"]:
                continue
            b = g["bbox"]
            if not (b["xmin"] <= v["x"] <= b["xmax"] and b["ymin"] <= v["y"] <= b["ymax"]):
                continue
            on_ring, odd = _location(v["x"], v["y"], g)
            if odd and not on_ring:
                expected.append((a["addr_id"], z["commune_id"], z["insee_code"]))
    assert got == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_addresses_outside_parcels_equal_brute_force(spark, scale):
    import os

    from layerforge.plans import spatial

    def order(row):
        return tuple((v is None, v) for v in row)

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted((tuple(r) for r in spatial.addresses_outside_parcels(spark, tables).collect()), key=order)
    addrs = spark.read.parquet(f"{tables}/addresses.parquet").select("addr_id", "st_num", "street", "geom").collect()
    parcels = spark.read.parquet(f"{tables}/parcels.parquet").select("parcel_id", "geom").collect()
    buckets = _parcel_buckets(parcels)
    expected = [(a["addr_id"], a["st_num"], a["street"]) for a in addrs if not _covering_parcels(a["geom"], buckets)]
    assert got == sorted(expected, key=order)


def test_spatial_join_reads_only_keys_and_geometry(spark, sf0001):
    from layerforge.plans import spatial

    plan = spatial.address_parcel_pairs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    for line in scans:
        read = line.split("ReadSchema: ", 1)[1]
        assert "geom:struct" in read
        assert not any(c in read for c in ("street", "st_num", "nature", "section", "declared_area"))


def test_union_leaves_polygons_far_from_others_as_drawn(spark):
    own = polygon([(100, 0), (110, 0), (110, 10), (100, 10), (100, 0)])
    shapes = layer(spark, [(1, polygon([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)])), (2, polygon([(5, 0), (15, 0), (15, 10), (5, 10), (5, 0)])), (3, own)])
    united = shapes.agg(T.call("lf_union_all", F.collect_list("geom")).alias("u"))
    parts, area = united.select("u.parts", T.call("lf_jts_area", F.col("u"))).first()
    assert area == pytest.approx(250.0) and len(parts) == 2
    assert [(100, 0), (110, 0), (110, 10), (100, 10), (100, 0)] in [[(v["x"], v["y"]) for v in p["rings"][0]] for p in parts]


def test_a_long_slanting_side_meets_only_sides_along_it(spark):
    long = layer(spark, [(1, line([(0, 0), (9000, 9000)]))])
    short = layer(spark, [(i * 100 + j, line([(i * 300, j * 300), (i * 300 + 20, j * 300)])) for i in range(30) for j in range(30)])
    pairs = SJ.side_pairs(SJ.line_sides(long, "id", "geom", "a_"), SJ.line_sides(short.withColumnRenamed("id", "other"), "other", "geom", "b_"), "a_", "b_", 0.1, 40.0)
    found = {r["other"] for r in pairs.select("other").collect()}
    assert {i * 101 for i in range(30)} <= found and len(found) < 60
