"""Ways along cables, shared trenches, merged addresses, serving zones and delivery faults against plain Python."""

from __future__ import annotations

import heapq
import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layerforge.functions import topology as T
from layerforge.operators import attributes as A
from layerforge.operators import spatial_join as SJ
from layerforge.plans import reports, spatial
from layerforge.session import job_dir
from tests.conftest import data_root

_UPPER = str.maketrans("abcdefghijklmnopqrstuvwxyz ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ-")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _code(text):
    return (text or "").strip(" ").translate(_UPPER) or None


def _length(geom):
    return sum(math.dist((a["x"], a["y"]), (b["x"], b["y"])) for p in geom["parts"] if p["dim"] == 1 for r in p["rings"] for a, b in zip(r, r[1:]))


def test_distances_along_cables(spark, tables):
    ways, codes, works = defaultdict(list), set(), set()
    for r in _rows(tables, "chambers"):
        codes.add(_code(r["chamber_code"]))
        works |= {_code(r["chamber_code"])} if r["mission"] == "Travaux" else set()
    for r in _rows(tables, "cables"):
        a, b = _code(r["chamber_a"]), _code(r["chamber_b"])
        codes |= {a, b}
        if a and b and r["geom"] and r["geom"]["parts"]:
            ways[a].append((b, _length(r["geom"])))
            ways[b].append((a, _length(r["geom"])))
    best, queue = {}, [(0.0, c) for c in works - {None}]
    heapq.heapify(queue)
    while queue:
        d, c = heapq.heappop(queue)
        if c not in best:
            best[c] = d
            for other, n in ways[c]:
                heapq.heappush(queue, (d + n, other))
    got = {r["chamber"]: r for r in reports.works_near_chambers(spark, tables).collect()}
    assert {c: r["distance"] for c, r in got.items()} == {c: pytest.approx(best[c]) if c in best else None for c in codes - {None}}
    assert all((r["works_chamber"] in works) if c in best else r["works_chamber"] is None for c, r in got.items())


def test_merged_addresses(spark, tables):
    a = spark.read.parquet(f"{tables}/addresses.parquet").select("*", A.slug(F.col("st_num")).alias("n"), A.slug(F.col("street")).alias("s")).collect()
    groups = defaultdict(list)
    for r in a:
        if r["n"] and r["s"]:
            groups[r["insee_code"], r["n"], r["s"]].append(r)
    last = lambda rows: min(rows, key=lambda r: (r["updated_year"] is None, -(r["updated_year"] or 0), r["addr_id"]))
    want = {k: (len({r["addr_id"] for r in v}), len({r["source"].lower() for r in v}), last(v)["addr_id"], last(v)["updated_year"]) for k, v in groups.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in reports.merged_addresses(spark, tables).collect()} == want
    out = job_dir(spark, "merged_addresses", tables)
    assert spark.read.parquet(f"{out}/unnamed").count() == sum(not (r["n"] and r["s"]) for r in a)
    replaced = {(r["insee_code"], r["num_slug"], r["street_slug"], r["addr_id"]): r["kept_id"] for r in spark.read.parquet(f"{out}/replaced").collect()}
    assert replaced == {(*k, r["addr_id"]): want[k][2] for k, v in groups.items() for r in v}


def test_stretches_near_a_side(spark):
    draw = random.Random(9)
    rows = [tuple(float(draw.randrange(0, 12)) for _ in range(8)) for _ in range(400)] + [(0.0, 0.0, 9.0, 0.0, 2.0, 0.5, 5.0, 0.5)]
    rows = [r for r in rows if r[:2] != r[2:4] and r[4:6] != r[6:]]
    names = [f"{s}_{c}" for s in "ct" for c in ("ax", "ay", "bx", "by")]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    for reach in (0.75, 2.0):
        for r in table.select(*names, F.expr(SJ.stretch_near_sql("c_", "t_", reach)).alias("w")).collect():
            ax, ay, bx, by, px, py, qx, qy = r[:8]

            def away(t):
                x, y = ax + (bx - ax) * t, ay + (by - ay) * t
                u = min(1, max(0, ((x - px) * (qx - px) + (y - py) * (qy - py)) / ((qx - px) ** 2 + (qy - py) ** 2)))
                return math.hypot(x - px - u * (qx - px), y - py - u * (qy - py))

            for k in range(201):
                inside = r["w"] is not None and r["w"]["low"] <= k / 200 <= r["w"]["high"]
                assert inside == (away(k / 200) <= reach) or abs(away(k / 200) - reach) < 1e-6


def test_cable_shares_in_trenches(spark, tables):
    got = {r["cable_id"]: r for r in reports.cable_shares_in_trenches(spark, tables).collect()}
    usable = lambda g: g and g["parts"] and g["srid"] == 2154
    assert {c: r["length"] for c, r in got.items()} == {r["cable_id"]: pytest.approx(_length(r["geom"]) if usable(r["geom"]) else 0.0) for r in _rows(tables, "cables")}
    read = lambda name, key, geom: spark.read.parquet(f"{tables}/{name}.parquet").where(SJ.nonempty("geom") & (F.col("geom.srid") == 2154)).select(key, F.col("geom").alias(geom))
    near = F.expr("c.bbox.xmin <= t.bbox.xmax + 1 and t.bbox.xmin <= c.bbox.xmax + 1 and c.bbox.ymin <= t.bbox.ymax + 1 and t.bbox.ymin <= c.bbox.ymax + 1")
    pairs = read("cables", "cable_id", "c").join(read("trenches", "trench_id", "t"), near).withColumn("b", T.call("lf_buffer", F.col("t"), F.lit(0.1), F.lit(16)))
    cut = T.call("lf_overlay", F.col("c"), F.col("b"), F.lit("intersection"))
    held = pairs.select("cable_id", "c", "b", F.expr("1").alias("one"), T.call("lf_sew_lines", cut, F.lit(False))["length"].alias("n")).where("n > 0.99")
    whole = held.groupBy("cable_id").agg(F.first("c").alias("c"), T.call("lf_union_all", F.collect_list("b")).alias("b"), F.count(F.lit(1)).alias("k"))
    want = {r["cable_id"]: (r["k"], r["n"]) for r in whole.select("cable_id", "k", T.call("lf_sew_lines", T.call("lf_overlay", F.col("c"), F.col("b"), F.lit("intersection")), F.lit(False))["length"].alias("n")).collect()}
    assert {c: r["n_trenches"] for c, r in got.items() if r["n_trenches"]} == {c: k for c, (k, _) in want.items()}
    twice = sum(r["in_trench"] > want[c][1] * 1.01 for c, r in got.items() if c in want)  # a cable that runs along itself counts twice
    assert all(r["in_trench"] >= want[c][1] * 0.99 for c, r in got.items() if c in want) and twice <= len(want) // 20


def test_serving_zones(spark, tables):
    got = {r["sro_code"]: r for r in reports.serving_zones(spark, tables).collect()}
    nodes = {r["addr_id"]: None for r in _rows(tables, "addresses")}
    ids, lots = defaultdict(set), defaultdict(set)
    a = spark.read.parquet(f"{tables}/addresses.parquet")
    for r in a.select("sro_code", "addr_id").collect():
        node = (r["sro_code"] or "").strip(" ").upper()
        if node:
            ids[node].add(r["addr_id"])
    pairs = SJ.point_in_drawn_polygon(a.select("sro_code", F.col("geom").alias("l_geom")), spatial._parcels(spark, tables), "l_geom", "r_geom")
    for r in pairs.select("sro_code", "parcel_id").collect():
        node = (r["sro_code"] or "").strip(" ").upper()
        if node:
            lots[node].add(r["parcel_id"])
    owners = Counter(p for v in lots.values() for p in v)
    assert nodes and {n: (r["n_addresses"], r["n_parcels"], r["n_shared"]) for n, r in got.items()} == {n: (len(v), len(lots[n]), sum(owners[p] > 1 for p in lots[n])) for n, v in ids.items()}
    drawn = SJ.as_drawn(spatial._parcels(spark, tables), "r_geom")
    for node in sorted(lots)[:3]:
        union = drawn.where(F.col("parcel_id").isin(*lots[node])).agg(T.call("lf_union_all", F.collect_list("r_geom")).alias("u"))
        area, pieces = union.select(T.call("lf_jts_area", F.col("u")), F.size(F.filter("u.parts", lambda p: p["dim"] == 2))).first()
        assert got[node]["area"] == pytest.approx(area) and got[node]["n_pieces"] == pieces


def test_zone_layer_is_cut_by_cells(spark, tables):
    got = {r["sro_code"]: r for r in reports.serving_zones(spark, tables).collect()}
    zones = spark.read.parquet(f"{job_dir(spark, 'serving_zones', tables)}/zones")
    side = F.greatest(F.expr("geom.bbox.xmax - geom.bbox.xmin"), F.expr("geom.bbox.ymax - geom.bbox.ymin"))
    drawn = zones.groupBy("node").agg(F.max(side).alias("side"), F.countDistinct("polygon").alias("n"), F.sum(T.call("lf_jts_area", F.col("geom"))).alias("area")).collect()
    assert {r["node"]: (r["n"], r["area"]) for r in drawn} == {n: (r["n_pieces"], pytest.approx(r["area"])) for n, r in got.items() if r["n_pieces"]}
    assert drawn and max(r["side"] for r in drawn) <= 1000.001


def test_delivery_faults(spark, tables):
    got = defaultdict(set)
    for r in reports.delivery_faults(spark, tables).collect():
        assert (r["layer"], r["feature_id"]) not in got[r["fault"]]
        got[r["fault"]].add((r["layer"], r["feature_id"]))
    rows = {n: _rows(tables, n) for n in ("trenches", "cables", "chambers")}
    key, want = {"trenches": "trench_id", "cables": "cable_id", "chambers": "chamber_id"}, defaultdict(set)
    drawn = lambda g: bool(g and g["parts"])
    shape = lambda g: repr((g["type"], g["srid"], g["parts"]))
    cables = Counter(shape(r["geom"]) for r in rows["cables"] if drawn(r["geom"]))
    known = Counter(_code(r["chamber_code"]) for r in rows["chambers"])
    for name, features in rows.items():
        for r in features:
            g, at = r["geom"], (name, r[key[name]])
            if not drawn(g):
                want["no_geometry"].add(at)
            else:
                want["wrong_srid"] |= {at} if g["srid"] != 2154 else set()
                want["wrong_type"] |= {at} if g["type"].upper() not in (["POINT"] if name == "chambers" else ["LINESTRING", "MULTILINESTRING"]) else set()
                if name == "trenches" and r["declared_cables"] not in (None, cables[shape(g)]):
                    want["wrong_count"].add(at)
            if name == "cables":
                ends = {_code(r["chamber_a"]), _code(r["chamber_b"])}
                want["open_end"] |= {at} if None in ends else set()
                want["unknown_chamber"] |= {at} if ends - {None} - set(known) else set()
            if name == "chambers" and _code(r["chamber_code"]) and known[_code(r["chamber_code"])] > 1:
                want["repeated_code"].add(at)
    for fault in ("no_geometry", "wrong_srid", "wrong_type", "wrong_count", "open_end", "unknown_chamber", "repeated_code"):
        assert got[fault] == want[fault], fault
