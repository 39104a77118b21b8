"""Registered layer jobs against plain Python over the same rows, on the small and the odd tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerforge.operators import graph
from layerforge.plans import generalise, io, layers, records
from layerforge.session import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request) -> str:
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {request.param}")
    return folder


def _rows(df) -> Counter:
    return Counter(map(repr, df.collect()))


def test_cables_counted_on_each_trench(spark, tables):
    drawn = lambda g: repr((g["type"], g["srid"], g["parts"]))
    cables = Counter(drawn(r["geom"]) for r in read_table(spark, tables, "cables").where("geom is not null").collect())
    want = Counter()
    for r in read_table(spark, tables, "trenches").where("geom is not null").collect():
        n, said = cables[drawn(r["geom"])], r["declared_cables"]
        if n:
            want[r["trench_id"], n, said, None if said is None else said == n] += 1
    assert want and Counter(map(tuple, generalise.trench_cable_reconciliation(spark, tables).collect())) == want


def test_changed_cable_columns(spark, tables):
    text = lambda v: None if v is None else str(v)
    cables = read_table(spark, tables, "cables").select("cable_id", "capacity", "start_year", "label").collect()
    out = records.cable_schema_change(spark, tables)
    types = dict(out.dtypes)
    assert (types["capacity"], types["start_year"], types["owner"]) == ("bigint", "string", "string")
    assert Counter(map(tuple, out.collect())) == Counter((r[0], r[1], text(r[2]), r[3], None, None) for r in cables)


def test_flat_and_relabelled_buildings(spark, tables):
    def changed(row, flat: bool):
        geom = row["geom"] and row["geom"].asDict(recursive=True)
        if geom and flat:
            for part in geom["parts"] or []:
                for ring in part["rings"]:
                    for vertex in ring:
                        vertex["z"] = None
        elif geom:
            geom["srid"] = 2154
        return repr((row["gid"], geom))

    before = read_table(spark, tables, "buildings").select("gid", "geom").collect()
    plain = lambda df: Counter(repr((r["gid"], r["geom"] and r["geom"].asDict(recursive=True))) for r in df.collect())
    assert plain(layers.buildings_2d(spark, tables)) == Counter(changed(r, True) for r in before)
    assert plain(layers.buildings_lambert93(spark, tables)) == Counter(changed(r, False) for r in before)


def test_place_bounds_are_the_points_in_degrees(spark, tables):
    from math import atan, degrees, exp, pi

    radius = 6378137.0
    points = read_table(spark, tables, "places").where("geom.bbox is not null and geom.srid = 3857").select("place_id", "geom.bbox").collect()
    want = sorted((r[0], r[1]["xmin"] / radius, r[1]["ymin"] / radius) for r in points if r[0] is not None)
    ids = {w[0] for w in want}
    found = sorted((r["place_id"], *r["bounds"]) for r in layers.place_bounds_lonlat(spark, tables).where("bounds is not null").collect() if r["place_id"] in ids)
    assert len(found) == len(want) > 0
    for (_, x0, y0, x1, y1), (_, x, y) in zip(found, want):
        assert (x0, y0) == (x1, y1) == pytest.approx((degrees(x), degrees(2 * atan(exp(y)) - pi / 2)), abs=1e-8)


def test_appended_and_stacked_rows(spark, tables):
    cables, trenches = (read_table(spark, tables, t) for t in ("cables", "trenches"))
    want = _rows(cables.select("cable_id", "cable_code", "geom", F.lit(False).alias("from_append")))
    want += _rows(trenches.select(F.col("trench_id").alias("cable_id"), F.lit(None).cast("string").alias("cable_code"), "geom", F.lit(True).alias("from_append")))
    assert _rows(io.trenches_appended_to_cables(spark, tables)) == want
    counts = {r[0]: r[1] for r in io.stacked_layers(spark, tables).groupBy("source_file").count().collect()}
    assert counts == {name: n for name in io.LAYER_TABLES if (n := read_table(spark, tables, name).count())}


def test_a_cycle_behind_a_root_is_noticed_at_once(spark):
    chain = [(i, i + 1) for i in range(5)]
    graph.check_acyclic(spark.createDataFrame(chain, "ref long, dep long"), ["ref"], ["dep"])
    looped = spark.createDataFrame([*chain, (10, 11), (11, 12), (12, 11), *((12, i) for i in range(20, 400))], "ref long, dep long")
    with pytest.raises(RuntimeError, match="cycle"):
        graph.dependency_depths(looped, ["ref"], ["dep"])
