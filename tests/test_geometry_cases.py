"""Hand-computed geometry cases: measures, repair, validity, rings, projections, tiles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators import quality as Q
from layerforge.operators import transforms as TR
from tests.geoms import BOWTIE, HOLE, ISLAND, SPIKE, SQUARE, geom, layer, line, multipolygon, point, polygon


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [
        (0, polygon(SQUARE)),
        (1, polygon(BOWTIE)),
        (2, polygon(SPIKE)),
        (3, polygon([(0, 0), (0, 0), (5, 0), (10, 0), (10, 10), (0, 10), (0, 0)])),
        (4, multipolygon([SQUARE, HOLE], [ISLAND])),
        (5, None),
        (6, multipolygon([SQUARE], [[(x + 5, y + 5) for x, y in SQUARE]])),
        (7, geom("POLYGON", [])),
    ]
    return layer(spark, rows)


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def test_native_area_and_centroid(shapes):
    areas = _by_id(shapes.withColumn("a", G.area()), "a")
    assert areas[0] == pytest.approx(100.0)
    assert areas[4] == pytest.approx(97.0)
    assert areas[5] is None
    assert areas[7] == 0.0
    c = {r["id"]: r["centroid"] for r in G.with_centroid(shapes).collect()}
    assert (c[0]["x"], c[0]["y"]) == pytest.approx((5.0, 5.0))
    assert c[5] is None and c[7] is None


def test_validity_and_reasons(shapes):
    inv = _by_id(shapes.withColumn("r", Q.invalidity("geom").getField("reason")), "r")
    assert inv[0] is None and inv[3] is None and inv[4] is None
    assert inv[1] is not None and inv[2] is not None and inv[6] is not None
    assert inv[5] is None and inv[7] is None


def test_unclosed_ring_is_invalid(spark):
    df = layer(spark, [(1, polygon([(0, 0), (10, 0), (10, 10), (0, 10)]))])
    row = df.select(Q.invalidity("geom").alias("r")).first()
    assert row["r"]["reason"] == "unclosed_ring"


def test_repair_reads_the_shape_as_drawn(shapes):
    fixed = shapes.withColumn("g", T.call("lf_repair", F.col("geom")))
    area = _by_id(fixed.withColumn("a", T.call("lf_jts_area", F.col("g"))), "a")
    types = _by_id(fixed.withColumn("t", F.col("g.type")), "t")
    assert area[1] == pytest.approx(50.0)  # two triangles of 25 each, as drawn
    assert area[2] == pytest.approx(100.0)
    assert types[2] == "GEOMETRYCOLLECTION"  # the spike stays as a line
    assert area[6] == pytest.approx(150.0)  # overlapping copies: the overlap is out


def test_zero_buffer_is_lossy_on_a_bowtie(spark):
    df = layer(spark, [(1, polygon(BOWTIE))])
    out = Q.repair_zero_buffer(df).select(T.call("lf_jts_area", F.col("geom")).alias("a")).first()
    assert out["a"] == pytest.approx(25.0)  # one lobe is lost


def test_repair_layer_gives_valid_multipolygons(shapes):
    result = Q.repair_layer(shapes)
    rows = result.layer.select("id", F.col("geom.type").alias("t"), Q.invalidity("geom").alias("inv")).collect()
    assert {r["id"] for r in rows} == {0, 1, 2, 3, 4, 6, 7}
    assert all(r["t"] == "MULTIPOLYGON" and r["inv"] is None for r in rows)
    before = {r["check"]: r["n"] for r in result.audit_before.collect()}
    assert before["null"] == 1 and before["invalid"] == 3 and before["collection"] == 1
    after = {r["check"]: r["n"] for r in result.audit_after.collect()}
    assert after["null"] == 0


def test_redundant_vertices_go(shapes):
    out = shapes.where("id = 3").select(Q.drop_redundant_vertices(F.col("geom")).alias("g"))
    assert out.select(F.expr(G.n_vertices_sql("g")).alias("n")).first()["n"] == 5


def test_sieve_rings_thresholds(spark):
    df = layer(spark, [(4, multipolygon([SQUARE, HOLE], [ISLAND]))])
    for threshold, expected in ((1.0, 96.0), (4.0, 100.0), (100.0, None)):
        out = TR.sieve_rings_input(df, threshold)
        a = out.select(T.call("lf_jts_area", T.call("lf_as_drawn", F.col("geom"))).alias("a")).first()["a"]
        assert (a is None and expected is None) or a == pytest.approx(expected)


def test_reprojection_to_lambert93_and_back(spark):
    df = layer(spark, [(1, point(3.0, 46.5, 4326))])
    l93 = TR.reproject(df, 2154).select("geom.parts").first()[0][0]["rings"][0][0]
    assert (l93["x"], l93["y"]) == pytest.approx((700000.0, 6600000.0), abs=1e-6)
    back = TR.reproject(TR.reproject(df, 2154), 4326).select("geom.parts").first()[0][0]["rings"][0][0]
    assert (back["x"], back["y"]) == pytest.approx((3.0, 46.5), abs=1e-9)


def test_mercator_ground_length_at_60_degrees(spark):
    y = 8399737.89
    df = layer(spark, [(1, line([(0, y), (1000, y)], srid=3857))])
    g = TR.mercator_lengths(df).first()["ground_length"]
    assert g == pytest.approx(500.0, rel=1e-3)


def test_shrink_square(spark):
    sq = [(0, 0), (100, 0), (100, 100), (0, 100), (0, 0)]
    df = layer(spark, [(1, polygon(sq))])
    out = df.select(T.call("lf_shrink", F.col("geom"), F.lit(0.6), F.lit(False)).alias("g"))
    assert out.select(T.call("lf_jts_area", F.col("g"))).first()[0] == pytest.approx(7056.0)


def test_half_circle_arc(spark):
    routes = spark.createDataFrame([(1, -100.0, 0.0, 0.0, 100.0, 100.0, 0.0, 3857)], "id long, x0 double, y0 double, x1 double, y1 double, x2 double, y2 double, srid int")
    arcs = TR.build_arcs(routes, ("x0", "y0"), ("x1", "y1"), ("x2", "y2"), "srid").first()
    ring = arcs["geom"]["parts"][0]["rings"][0]
    assert arcs["radius"] == pytest.approx(100.0)
    assert len(ring) == 65
    assert (ring[-1]["x"], ring[-1]["y"]) == (100.0, 0.0)
    assert all(math.hypot(v["x"], v["y"]) == pytest.approx(100.0) for v in ring)


def test_collinear_route_stays_straight(spark):
    routes = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0, 2.0, 2.0, 2154)], "id long, x0 double, y0 double, x1 double, y1 double, x2 double, y2 double, srid int")
    arcs = TR.build_arcs(routes, ("x0", "y0"), ("x1", "y1"), ("x2", "y2"), "srid").first()
    assert arcs["radius"] is None and len(arcs["geom"]["parts"][0]["rings"][0]) == 3


def test_largest_and_first_part(spark):
    g = geom("GEOMETRYCOLLECTION", [(1, [[(0, 0), (100, 0)]]), (2, [[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]]), (2, [SQUARE])])
    df = layer(spark, [(1, g), (2, None), (3, polygon(SQUARE))])
    lp = {r["id"]: (r["part_no"], r["area"]) for r in TR.largest_part(df).collect()}
    assert lp[1] == (3, pytest.approx(100.0)) and lp[2] == (None, None) and lp[3][0] == 1
    fp = {r["id"]: r["geom"] for r in TR.first_part(df).collect()}
    assert fp[1]["type"] == "LINESTRING" and fp[2] is None and fp[3]["type"] == "POLYGON"
