"""Audit, repair, projection, window and CSV load jobs over whole tables, checked
against independent counts, exact round trips and the operators' invariants."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.operators import quality as Q
from layerforge.plans import generalise, io, layers, quality


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_counts_match_independent_counts(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["check"]: r["n"] for r in quality.building_audit(spark, tables).collect()}
    b = spark.read.parquet(f"{tables}/buildings.parquet")
    assert got["null"] == b.where(F.col("geom").isNull()).count()
    assert got["invalid"] == quality.invalid_building_reasons(spark, tables).count()
    assert 0 <= got["collection"] <= got["invalid"]


def test_made_valid_buildings_are_valid_and_valid_ones_unchanged(spark, odd):
    out = quality.buildings_made_valid(spark, odd)
    b = spark.read.parquet(f"{odd}/buildings.parquet").select("gid", F.col("geom").alias("g"))
    rows = out.join(b, "gid").select("gid", "valid", "was_valid", "area", G.area("g").alias("area0"), F.col("g").isNull().alias("null")).collect()
    assert len(rows) == b.count()
    for r in rows:
        if r["null"]:
            continue
        assert r["valid"]
        if r["was_valid"]:
            assert r["area"] == pytest.approx(r["area0"], abs=1e-9)


def test_repaired_parcels_are_valid_multipolygons(spark, odd):
    out = quality.parcels_repaired_to_polygons(spark, odd)
    p = spark.read.parquet(f"{odd}/parcels.parquet").select("parcel_id", F.col("geom").alias("g"))
    p = p.withColumn("bad", Q.is_invalid("g"))
    rows = out.join(p, "parcel_id").select("type", "bad", F.col("g.type").alias("type0")).collect()
    assert len(rows) == p.count()
    for r in rows:
        if r["bad"]:
            assert r["type"] == "MULTIPOLYGON"
        else:
            assert r["type"] == r["type0"]


def test_zero_buffer_keeps_every_row(spark, odd):
    out = quality.buildings_zero_buffered(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/buildings.parquet").count()


def test_redundant_vertices_go_and_length_stays(spark, odd):
    rows = quality.trenches_without_redundant_vertices(spark, odd).collect()
    assert rows
    for r in rows:
        if r["n_before"] is None:
            continue
        assert r["n_after"] <= r["n_before"]
        assert r["length_after"] == pytest.approx(r["length_before"], rel=1e-9, abs=1e-6)


def test_ground_buffers_nearly_fill_their_circles(spark, odd):
    places = spark.read.parquet(f"{odd}/places.parquet").select("place_id", "geom").collect()
    expected = sorted((p["place_id"], p["geom"] and 500 * math.cosh(p["geom"]["bbox"]["ymin"] / 6378137)) for p in places if p["place_id"] is not None)
    found = sorted((r["place_id"], r["radius"], r["area"]) for r in generalise.place_ground_buffers(spark, odd).collect() if r["place_id"] is not None)
    assert [f[0] for f in found] == [e[0] for e in expected]
    for (_, radius, area), (_, wanted) in zip(found, expected):
        if wanted is None:
            assert radius is None and area is None
        else:
            assert radius == pytest.approx(wanted, rel=1e-9)
            assert 0.99 <= area / (math.pi * radius**2) <= 1


def test_places_to_lambert93_and_back(spark, odd):
    from layerforge.operators import transforms as TR

    l93 = layers.places_lambert93(spark, odd)
    assert {r["srid"] for r in l93.collect() if r["srid"] is not None} == {2154}
    p = spark.read.parquet(f"{odd}/places.parquet").select("place_id", "geom")
    back = TR.reproject(TR.reproject(p, 2154), 3857)
    first = F.col("geom.parts")[0]["rings"][0][0]
    pairs = back.select("place_id", first.alias("b")).join(p.select("place_id", first.alias("a")), "place_id")
    for r in pairs.collect():
        if r["a"] is None:
            assert r["b"] is None
            continue
        assert r["b"]["x"] == pytest.approx(r["a"]["x"], abs=1e-6)
        assert r["b"]["y"] == pytest.approx(r["a"]["y"], abs=1e-6)


def test_window_filter_reaches_the_parquet_scan(spark, odd):
    plan = layers.buildings_in_central_window(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "geom.bbox.xmax" in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_load_round_trip(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = io.addresses_loaded_from_csv(spark, tables)
    cols = [c for c in got.columns if c != "note"]
    assert got.where(F.col("note").isNotNull()).count() == 0
    a = spark.read.parquet(f"{tables}/addresses.parquet").select(*cols)
    assert got.select(*cols).exceptAll(a).count() == 0
    assert a.exceptAll(got.select(*cols)).count() == 0
