"""Lines cut by polygons and points, rows appended to a written table, quotes inside uploaded fields."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from layerforge.operators import spatial_join as SJ
from layerforge.plans import io, spatial
from layerforge.sources import layers as L
from tests.geoms import SQUARE, layer, line, point, polygon

LOOP = [(1, 5), (8, 5), (8, 8), (5, 8), (5, 1)]  # crosses itself at (5, 5)
LOOP_LENGTH = 7 + 3 + 3 + 7


def _write(df, folder, name):
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_self_crossing_line_in_one_polygon_is_one_piece(spark, tmp_path):
    folder = str(tmp_path)
    cables = [(1, "loop", line(LOOP)), (2, "through", line([(-5, 2), (15, 2)])), (3, "touch", line([(10, 12), (10, 10), (12, 10)])), (4, "none", None)]
    _write(layer(spark, cables, "cable_id", extra=["cable_code"]), folder, "cables")
    _write(layer(spark, [(7, polygon(SQUARE)), (8, None)], "commune_id"), folder, "communes")
    found = [tuple(r) for r in spatial.cable_pieces_by_commune(spark, folder).collect()]
    assert found == [("L1", "P7", "loop", 1, LOOP_LENGTH), ("L2", "P7", "through", 1, 10.0), ("L3", "P7", "touch", 0, 0.0)]


def test_chambers_cut_only_the_lines_that_they_meet(spark, tmp_path):
    folder = str(tmp_path)
    cables = [(1, "loop", line(LOOP)), (2, "cut", line([(100, 0), (400, 0)])), (None, "unnamed", line([(100, 50), (400, 50)]))]
    _write(layer(spark, cables, "cable_id", extra=["cable_code"]), folder, "cables")
    chambers = [(1, point(6, 6)), (2, point(200, 0)), (3, point(200, 0)), (4, point(300, 50)), (5, None)]
    _write(layer(spark, chambers, "chamber_id"), folder, "chambers")
    found = sorted((r["cable_code"], round(r["length"], 6)) for r in spatial.cables_cut_at_chambers(spark, folder).collect())
    assert found == [("cut", 100.0), ("cut", 200.0), ("loop", LOOP_LENGTH), ("unnamed", 100.0), ("unnamed", 200.0)]


def _gap(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy or 1.0)))
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def test_points_near_lines_equal_brute_force(spark):
    draw = random.Random(5)
    place = lambda: (draw.uniform(-200, 200), draw.uniform(-200, 200))
    lines = {i: [place() for _ in range(draw.randint(2, 5))] for i in range(30)}
    lines[30] = [(3.0, 3.0), (3.0, 3.0)]
    points = [place() for _ in range(300)] + [(3.0, 4.0)]
    a = layer(spark, [(i, line(c)) for i, c in lines.items()]).withColumnRenamed("geom", "l_geom")
    b = layer(spark, [(i, point(*p)) for i, p in enumerate(points)]).withColumnRenamed("geom", "r_geom")
    found = {tuple(r) for r in SJ.points_near_lines(a, b.select("r_geom"), "id", "l_geom", "r_geom", 6.0).collect()}
    assert found == {(i, *p) for i, c in lines.items() for p in points if min(_gap(p, *s) for s in zip(c, c[1:])) <= 6.0}


def test_chambers_are_not_sent_whole_to_every_task(spark, sf0001):
    cut = spatial.cables_cut_at_chambers(spark, sf0001)
    assert cut.count() >= spark.read.parquet(f"{sf0001}/cables.parquet").where("geom is not null").count()
    assert "Broadcast" not in cut._jdf.queryExecution().executedPlan().toString()


def test_append_returns_the_whole_target(spark, sf0001):
    found = io.trenches_appended_to_cables(spark, sf0001)
    cables, trenches = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("cables", "trenches"))
    expected = cables.select("cable_id", "cable_code", F.col("geom.bbox").alias("box"), F.lit(False).alias("from_append")).unionAll(
        trenches.select("trench_id", F.lit(None).cast("string"), "geom.bbox", F.lit(True))
    )
    found = found.select("cable_id", "cable_code", F.col("geom.bbox").alias("box"), "from_append")
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_quotes_inside_a_field_do_not_reject_a_line(spark):
    # names made up for the test
    rows = [("couche_a.csv", 1, L.LAYER_HEADER), ("couche_a.csv", 2, '7;la "petite" rue;x;2154;POINT (1 2)')]
    loaded = L.ingest_layers(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert [(r["fid"], r["nom"]) for r in loaded.rows.collect()] == [(7, 'la "petite" rue')]
    assert loaded.rejects.count() == 0
