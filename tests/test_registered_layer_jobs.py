"""Jobs over parcels and buildings against all pairs, and written tables that must not mix."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from layerforge.functions import topology as T
from layerforge.operators import graph as GR
from layerforge.operators import spatial_join as SJ
from layerforge.plans import io, quality, spatial
from layerforge.sources import layers as L
from layerforge.sources import tables as TB
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture
def meeting(spark, tables):
    """Every parcel and building that meet, by comparing all pairs of nearby rows' shapes without a grid."""
    read = lambda name, key, geom: SJ.as_drawn(spark.read.parquet(f"{tables}/{name}.parquet").where(SJ.nonempty("geom") & (F.col("geom.srid") == 2154)).select(key, F.col("geom").alias(geom)), geom)
    parcels, buildings = read("parcels", "parcel_id", "p"), read("buildings", "gid", "b")
    boxes = F.expr("p.bbox.xmin <= b.bbox.xmax and b.bbox.xmin <= p.bbox.xmax and p.bbox.ymin <= b.bbox.ymax and b.bbox.ymin <= p.bbox.ymax")
    return parcels.join(buildings, boxes).where(T.call("lf_relate", F.col("p"), F.col("b"), F.lit("intersects")))


def test_building_usage_comes_from_the_lowest_parcel(spark, tables, meeting):
    nature = {r["parcel_id"]: r["nature"] for r in spark.read.parquet(f"{tables}/parcels.parquet").collect()}
    lowest = defaultdict(lambda: None) | {r["gid"]: r["p"] for r in meeting.groupBy("gid").agg(F.min("parcel_id").alias("p")).collect()}
    got = {r["gid"]: (r["usage"], r["parcel_id"]) for r in spatial.building_usage_from_parcels(spark, tables).collect()}
    own = {r["gid"]: r["usage"] for r in spark.read.parquet(f"{tables}/buildings.parquet").collect()}
    assert got == {g: (nature[lowest[g]] if g in lowest else u, lowest.get(g)) for g, u in own.items()}


def test_parcels_lose_the_buildings_they_meet(spark, tables, meeting):
    one = meeting.groupBy("parcel_id").agg(F.first("p").alias("p"), T.call("lf_union_all", F.collect_list("b")).alias("b"), F.count(F.lit(1)).alias("n"))
    want = {r[0]: tuple(r[1:]) for r in one.select("parcel_id", T.call("lf_jts_area", T.call("lf_overlay", F.col("p"), F.col("b"), F.lit("difference"))), "n").collect()}
    got = {r["parcel_id"]: (r["area"], r["n_masks"]) for r in spatial.parcels_minus_buildings(spark, tables).collect()}
    assert {k: v for k, v in got.items() if v[1]} == {k: (pytest.approx(a, abs=1e-6), n) for k, (a, n) in want.items()}
    assert len(got) == len({r["parcel_id"] for r in spark.read.parquet(f"{tables}/parcels.parquet").collect()})


def test_repaired_parts_cover_the_building_and_are_numbered(spark, tables):
    got = sorted(quality.repaired_building_parts(spark, tables).collect())
    assert [r["row_id"] for r in got] == [*range(1, len(got) + 1)]
    assert [(r["gid"], -r["area"]) for r in got] == sorted((r["gid"], -r["area"]) for r in got)
    areas = defaultdict(float)
    for r in got:
        areas[r["gid"]] += r["area"]
    drawn = SJ.as_drawn(spark.read.parquet(f"{tables}/buildings.parquet").where(SJ.nonempty("geom")))
    want = {r["gid"]: r["a"] for r in drawn.select("gid", T.call("lf_jts_area", F.col("geom")).alias("a")).collect() if r["a"]}
    assert areas == {g: pytest.approx(a) for g, a in want.items()}


def test_label_points_lie_on_their_parcel(spark, tables):
    points = quality.parcel_label_points(spark, tables)
    x, y = [c for c in points.columns if c.endswith("x")][0], [c for c in points.columns if c.endswith("y")][0]
    drawn = SJ.as_drawn(spark.read.parquet(f"{tables}/parcels.parquet").select(F.col("parcel_id").alias("id"), "geom"))
    spot = F.expr(f"named_struct('type', 'POINT', 'srid', 2154, 'bbox', named_struct('xmin', {x}, 'ymin', {y}, 'xmax', {x}, 'ymax', {y}), 'parts', array(named_struct('dim', 0, 'rings', array(array(named_struct('x', {x}, 'y', {y}, 'z', cast(null as double)))))))")
    rows = points.join(drawn, F.col("parcel_id") == F.col("id")).select("method", F.when(F.col(x).isNotNull(), T.call("lf_distance", spot, F.col("geom"))).alias("d"), SJ.nonempty("geom").alias("shape")).collect()
    assert all(r["d"] < 1e-6 for r in rows if r["method"] not in (None, "centroid"))
    assert all((r["d"] is not None) == bool(r["shape"]) for r in rows)


def test_results_over_two_folders_stay_apart(spark):
    one, two = (os.path.join(data_root(), f) for f in ("sf0.001", "odd"))
    for job in (quality.quarantine_buildings, quality.repair_buildings):
        first = job(spark, one)
        before = sorted(first.collect(), key=str)
        job(spark, two).count()
        assert sorted(first.collect(), key=str) == before
    invalid = {r["gid"] for r in quality.invalid_building_reasons(spark, one).collect()}
    assert {r["gid"] for r in quality.quarantine_buildings(spark, one).where("quarantined").collect()} == invalid


def test_urls_reach_the_chambers_of_today(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    chambers = spark.read.parquet(f"{source}/chambers.parquet")
    spark.read.parquet(f"{source}/opportunity_changes.parquet").write.parquet(str(tmp_path / "opportunity_changes.parquet"))
    chambers.write.parquet(str(tmp_path / "chambers.parquet"))
    all_rows = {r["chamber_id"]: r["url"] for r in io.chamber_urls_from_change_stream(spark, str(tmp_path)).collect()}
    chambers.orderBy("chamber_id").limit(10).write.mode("overwrite").parquet(str(tmp_path / "chambers.parquet"))
    fewer = {r["chamber_id"]: r["url"] for r in io.chamber_urls_from_change_stream(spark, str(tmp_path)).collect()}
    assert len(all_rows) > len(fewer) == 10 and fewer.items() <= all_rows.items()


def test_a_run_reads_back_only_what_it_wrote(spark, tmp_path):
    first = spark.createDataFrame([(1, "A"), (2, "B")], "id int, code string")
    TB.split_by_value(first, "code", str(tmp_path / "split"))
    run = TB.split_by_value(first.where("code = 'A'"), "code", str(tmp_path / "split"))
    assert TB.read_split(spark, str(tmp_path / "split"), first.schema, run).collect() == [(1, "A")]


def test_quoted_empty_coordinates_are_no_fault(spark):
    lines = ["nom,categorie,description,quartier,lat,lon", 'a,b,c,d,"",""', "a,b,c,d,48.5,2.5"]
    table = spark.createDataFrame([("signalements_1.csv", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    loaded = L.load_reports(table)
    assert loaded.rejects.count() == 0 and sorted(r["lat"] or 0 for r in loaded.rows.collect()) == [0, 48.5]


def test_crowded_points_are_grouped_like_all_pairs(spark):
    draw = random.Random(3)
    spots = [(draw.randrange(400) / 2, draw.randrange(60) / 2) for _ in range(150)] + [(5.0, 5.0)] * 5000
    table = spark.createDataFrame([(i, 2154, x, y) for i, (x, y) in enumerate(spots)], "id long, srid int, x double, y double")
    links = SJ.linking_pairs(table, 4.0)
    assert links.count() < 3 * len(spots)
    got = {r["id"]: r["label"] for r in GR.connected_components(table.select("id"), links).collect()}
    label = list(range(len(spots)))
    distinct = {s: i for i, s in reversed(list(enumerate(spots)))}
    changed = True
    for i, s in enumerate(spots):
        label[i] = distinct[s]
    while changed:
        changed = False
        for a, i in distinct.items():
            for b, j in distinct.items():
                if label[i] > label[j] and (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 16:
                    label[i], changed = label[j], True
    assert got == {i: label[distinct[s]] for i, s in enumerate(spots)}
