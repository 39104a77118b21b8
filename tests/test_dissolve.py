"""Cell-wise dissolving against a single union of each whole group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators import dissolve as D
from tests.geoms import line, polygon

SCHEMA = StructType([StructField("id", LongType()), StructField("grp", StringType()), StructField("geom", G.GEOM_TYPE)])


def _box(x, y, w, h):
    return polygon([(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)])


def _dissolved(spark, shapes, cell):
    df = spark.createDataFrame([(i, grp, g) for i, (grp, g) in enumerate(shapes)], SCHEMA).repartition(3)
    got = D.dissolve_polygons(df, ["grp"], "geom", cell).collect()
    return sorted(((r["grp"] or "", round(r["area"], 6), r["n_holes"]) for r in got))


def _whole(spark, shapes):
    df = spark.createDataFrame([(i, grp, g) for i, (grp, g) in enumerate(shapes)], SCHEMA)
    union = df.groupBy("grp").agg(T.call("lf_union_all", F.collect_list("geom")).alias("u"))
    polys = union.select("grp", F.explode("u.parts").alias("part")).where("part.dim = 2")
    got = polys.select("grp", F.expr(G.part_area_sql("part")).alias("area"), (F.size("part.rings") - 1).alias("n_holes")).collect()
    return sorted(((r["grp"] or "", round(r["area"], 6), r["n_holes"]) for r in got))


@pytest.mark.parametrize("seed,cell", [(1, 3.0), (2, 7.0), (3, 1000.0)])
def test_polygons_equal_a_single_union(spark, seed, cell):
    rnd = random.Random(seed)
    shapes = []
    for _ in range(260):  # a group with most rows, full of gaps, and a few in others
        grp = rnd.choice(["hot"] * 6 + ["small", None])
        shapes.append((grp, _box(rnd.randrange(40), rnd.randrange(40), rnd.randint(1, 6), rnd.randint(1, 3))))
    assert _dissolved(spark, shapes, cell) == _whole(spark, shapes)


def test_frame_over_many_cells_keeps_its_hole_and_its_island(spark):
    frame = [_box(0, 0, 40, 5), _box(0, 35, 40, 5), _box(0, 0, 5, 40), _box(35, 0, 5, 40)]
    shapes = [("a", g) for g in [*frame, _box(15, 15, 10, 10)]]
    assert _dissolved(spark, shapes, 4.0) == [("a", 100.0, 0), ("a", 700.0, 1)]


def test_polygons_that_meet_at_a_corner_stay_separate(spark):
    shapes = [("a", _box(0, 0, 10, 10)), ("a", _box(10, 10, 10, 10)), ("b", _box(10, 0, 10, 10)), ("b", None)]
    assert _dissolved(spark, shapes, 6.0) == [("a", 100.0, 0), ("a", 100.0, 0), ("b", 100.0, 0)]


def test_ring_closed_at_a_corner_has_a_hole(spark):
    # five squares around an empty one; the last two meet at a corner only
    at = [(0, 0), (10, 0), (20, 0), (20, 10), (0, 10), (10, 20), (0, 20)]
    shapes = [("a", _box(x, y, 10, 10)) for x, y in at]
    for cell in (7.0, 100.0):
        assert _dissolved(spark, shapes, cell) == _whole(spark, shapes) == [("a", 700.0, 1)]


@pytest.mark.parametrize("seed,cell", [(1, 2.0), (2, 9.0)])
def test_lines_equal_a_single_union(spark, seed, cell):
    rnd = random.Random(seed)
    rows = []
    for i in range(120):  # along streets, so that many overlap, and some across them
        x, y, n = rnd.randrange(20), rnd.randrange(20), rnd.randint(1, 9)
        ends = rnd.choice([[(x, y), (x + n, y)], [(x, y + n), (x, y)], [(x, y), (x + n, y), (x + n, y + 2)], [(x, y), (x + n, y + 3)]])
        rows.append((i, rnd.choice(["hot", "hot", "hot", None]), line(ends)))
    rows += [(900, "empty", None), (901, "ring", line([(0, 0), (5, 0), (5, 5), (0, 0)])), (902, "ring", line([(5, 0), (0, 0)]))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["grp"]: (r["n_lines"], r["length"]) for r in D.dissolve_lines(df, ["grp"], "geom", cell).collect()}
    union = df.where("geom is not null").groupBy("grp").agg(T.call("lf_union_all", F.collect_list("geom")).alias("u"))
    sewn = union.select("grp", T.call("lf_sew_lines", F.col("u"), F.lit(True)).alias("s")).select("grp", "s.*")
    expected = {r["grp"]: (r["n_lines"], pytest.approx(r["length"], rel=1e-9)) for r in sewn.collect()}
    assert got == expected
    assert got["ring"][0] == 1
