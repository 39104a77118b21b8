"""Reports, registers and plans over the network tables against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators import graph as GR
from layerforge.operators import polygon_cells as PC
from layerforge.operators import spatial_join as SJ
from layerforge.plans import reports
from layerforge.session import job_dir
from layerforge.sources import tables as TB
from layerforge.streaming import history as H
from tests.conftest import data_root
from tests.geoms import layer, line, multipolygon, point, polygon


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_points_and_lengths_in_cells_match_whole_polygons(spark):
    draw = random.Random(5)
    spot = lambda: (draw.randrange(0, 60, 3), draw.randrange(0, 60, 3))
    shapes = [polygon([(0, 0), (57, 0), (57, 57), (0, 57), (0, 0)], [(9, 9), (9, 30), (30, 30), (30, 9), (9, 9)])]
    shapes += [polygon([a, b, c, a]) for a, b, c in ((spot(), spot(), spot()) for _ in range(15)) if (b[0] - a[0]) * (c[1] - a[1]) != (b[1] - a[1]) * (c[0] - a[0])]
    shapes += [multipolygon([[(0, 0), (12, 0), (12, 12), (0, 12), (0, 0)]], [[(6, 0), (18, 0), (18, 12), (6, 12), (6, 0)]]), None]
    areas = layer(spark, list(enumerate(shapes)), key="zid").withColumnRenamed("geom", "r_geom")
    points = layer(spark, [(i, point(*spot())) for i in range(200)] + [(900, None)], key="pid").withColumnRenamed("geom", "l_geom")
    lines = layer(spark, [(i, line([spot() for _ in range(4)])) for i in range(60)] + [(901, line([(0, 0), (57, 57)])), (902, line([(9, 9), (9, 30)]))], key="lid")
    whole = SJ.point_in_drawn_polygon(points, areas, "l_geom", "r_geom")
    want = sorted((r["pid"], r["zid"]) for r in whole.collect())
    pairs = SJ.grid_pairs(lines.withColumnRenamed("geom", "l_geom"), SJ.as_drawn(areas, "r_geom"), "l_geom", "r_geom", 20.0)
    # each side by itself, so that lines drawn over themselves count twice
    sides = pairs.select("zid", "r_geom", F.explode(F.expr("transform(sequence(0, size(l_geom.parts[0].rings[0]) - 2), i -> slice(l_geom.parts[0].rings[0], i + 1, 2))")).alias("s"))
    box = "named_struct('xmin', least(s[0].x, s[1].x), 'ymin', least(s[0].y, s[1].y), 'xmax', greatest(s[0].x, s[1].x), 'ymax', greatest(s[0].y, s[1].y))"
    sides = sides.withColumn("g", F.expr(f"named_struct('type', 'LINESTRING', 'srid', 2154, 'bbox', {box}, 'parts', array(named_struct('dim', 1, 'rings', array(s))))"))
    sides = sides.where("s[0] != s[1]").withColumn("cut", T.call("lf_overlay", F.col("g"), F.col("r_geom"), F.lit("intersection")))
    lengths = {r["zid"]: r["n"] for r in sides.groupBy("zid").agg(F.sum(F.expr(G.line_length_sql("cut"))).alias("n")).collect() if r["n"]}
    for cell in (4.7, 100.0):
        cells = PC.polygon_cells(areas, "zid", "r_geom", cell)
        assert sorted((r["pid"], r["zid"]) for r in PC.points_in_cells(points, "l_geom", cells, cell).select("pid", "zid").collect()) == want
        got = {r["zid"]: r["length"] for r in PC.lengths_in_cells(lines, "geom", cells, "zid", cell).collect() if r["length"]}
        assert got == {k: pytest.approx(v) for k, v in lengths.items()}
    assert any(r["_inside"] and not r["_edges"] for r in PC.polygon_cells(areas, "zid", "r_geom", 4.7).collect())


def test_commune_inventory(spark, tables):
    got = {r["commune_id"]: r for r in reports.commune_inventory(spark, tables).collect()}
    communes = _rows(tables, "communes")
    ids = defaultdict(set)
    for r in _rows(tables, "opportunities"):
        ids[r["insee_code"]].add(r["id_opp"])
    assert {k: r["n_opportunities"] for k, r in got.items()} == {c["commune_id"]: len(ids[c["insee_code"]]) for c in communes}
    areas = spark.read.parquet(f"{tables}/communes.parquet").select("commune_id", F.col("geom").alias("r_geom"))
    for name, key, count in (("addresses", "addr_id", "n_addresses"), ("chambers", "chamber_id", "n_chambers")):
        points = spark.read.parquet(f"{tables}/{name}.parquet").select(key, F.col("geom").alias("l_geom"))
        found = SJ.point_in_drawn_polygon(points, areas, "l_geom", "r_geom").groupBy("commune_id")
        want = found.agg(F.countDistinct(key) if name == "addresses" else F.count(key)).collect()
        assert {k: r[count] for k, r in got.items() if r[count]} == {k: n for k, n in want}
    drawn = sum(math.dist((a["x"], a["y"]), (b["x"], b["y"])) for c in _rows(tables, "cables") if c["geom"] and c["geom"]["srid"] == 2154 for p in c["geom"]["parts"] if p["dim"] == 1 for r in p["rings"] for a, b in zip(r, r[1:]))
    assert sum(r["cable_length"] for r in got.values()) >= drawn * 0.9999


def test_address_register_and_conflicts(spark, tables):
    got = {r["addr_id"]: r for r in reports.address_register(spark, tables).collect()}
    versions = defaultdict(set)
    for r in _rows(tables, "addresses"):
        versions[r["addr_id"]].add(repr(r))
    assert set(got) == {k for k, v in versions.items() if len(v) == 1}
    out = job_dir(spark, "address_register", tables)
    conflicts = spark.read.parquet(f"{out}/conflicts")
    assert Counter(r["addr_id"] for r in conflicts.collect()) == {k: len(v) for k, v in versions.items() if len(v) > 1}
    assert set(conflicts.columns) == set(spark.read.parquet(f"{tables}/addresses.parquet").columns)
    own = {r["addr_id"]: r["insee_code"] for r in _rows(tables, "addresses")}
    assert all(r["code_agrees"] == (None if r["insee_code"] is None else r["insee_code"] == own[k]) for k, r in got.items())


def test_chamber_subnetworks(spark, tables):
    upper = str.maketrans("abcdefghijklmnopqrstuvwxyz ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ-")
    code = lambda c: (c or "").strip(" ").translate(upper)
    listed = {code(r["chamber_code"]) for r in _rows(tables, "chambers")} - {""}
    ends = [(code(r["chamber_a"]), code(r["chamber_b"])) for r in _rows(tables, "cables")]
    group = {c: {c} for c in listed | {e for pair in ends for e in pair} - {""}}
    links = [(a, b) for a, b in ends if a and b]
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for c in group[b]:
                group[c] = group[a]
    want = {min(g): (len(g), len(g - listed), sum(a in g for a, _ in links)) for g in group.values()}
    got = {r["first_chamber"]: (r["n_chambers"], r["n_unlisted"], r["n_cables"]) for r in reports.chamber_subnetworks(spark, tables).collect()}
    assert got == want


def test_view_rebuild_plan(spark, tables):
    above = defaultdict(set)
    for r in _rows(tables, "view_deps"):
        ref, dep = (r["ref_schema"], r["ref_name"]), (r["dep_schema"], r["dep_name"])
        above[dep] |= {ref} - {dep}
    depths: dict[tuple, int] = {}

    def depth(o):
        if o not in depths:
            depths[o] = max((1 + depth(r) for r in above.get(o, ())), default=0)
        return depths[o]

    order = sorted((-depth(o), o) for o in above if above[o])
    got = sorted(reports.view_rebuild_plan(spark, tables).collect(), key=lambda r: r["drop_no"])
    assert [(-r["depth"], (r["obj_schema"], r["obj_name"])) for r in got] == order
    assert [r["drop_no"] for r in got] == [*range(1, len(order) + 1)] and all(r["drop_no"] + r["rebuild_no"] == len(order) + 1 for r in got)


def test_object_depths_fail_on_a_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("a", "a")], "ref string, dep string")
    with pytest.raises(RuntimeError, match="cycle"):
        GR.object_depths(edges, ["ref"], ["dep"])
    assert GR.object_depths(edges.where("ref = 'a'"), ["ref"], ["dep"]).collect() == [("b", 1)]


def test_heat_zones(spark, tables):
    ids = defaultdict(set)
    for r in _rows(tables, "addresses"):
        if r["geom"] and r["geom"]["parts"]:
            p = r["geom"]["parts"][0]["rings"][0][0]
            ids[math.floor(p["x"] / 100), math.floor(p["y"] / 100)].add(r["addr_id"])
    left, want = {c: len(v).bit_length() - 1 for c, v in ids.items()}, {}
    for first in sorted(left):
        if first in left:
            kind, zone, open_ = left.pop(first), [first], [first]
            while open_:
                x, y = open_.pop()
                for c in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                    if left.get(c) == kind:
                        del left[c]
                        zone.append(c)
                        open_.append(c)
            want[first] = (kind, len(zone), sum(len(ids[c]) for c in zone))
    got = reports.address_heat_zones(spark, tables).collect()
    assert {(r["cell_x"], r["cell_y"]): (r["range_id"], r["n_cells"], r["n_addresses"]) for r in got} == want
    for r in got:
        assert r["area"] > 10_000 * r["n_cells"]
        if r["n_cells"] == 1:  # a square and its buffer of 40
            assert r["area"] == pytest.approx(100**2 + 4 * 100 * 40 + math.pi * 40**2, rel=0.01)


def test_sorted_table_overlaps_at_end_values_only(spark, tmp_path):
    rows = [(i % 700, None if i % 9 == 0 else "common" if i % 2 else f"v{i % 50:02d}") for i in range(6000)] + [(1, "é")] * 5
    table = spark.createDataFrame(rows, "id long, value string")
    back = TB.write_sorted(table, str(tmp_path / "sorted"), "value", num_files=8)
    assert Counter(map(tuple, back.collect())) == Counter(rows)
    spans, common = [], 0
    for name in sorted(os.listdir(tmp_path / "sorted")):
        if name.endswith(".parquet"):
            values = pq.read_table(tmp_path / "sorted" / name).column("value").to_pylist()
            assert values == sorted(values, key=lambda v: (v is None, v or ""))
            common += "common" in values
            stats = pq.ParquetFile(tmp_path / "sorted" / name).metadata.row_group(0).column(1).statistics
            spans += [(stats.min, stats.max)] if stats.has_min_max else []
    assert common > 1 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_history_is_one_however_the_stream_is_cut(spark, tmp_path):
    draw = random.Random(2)
    changes = [(seq, draw.choice("IUUD"), f"o{draw.randrange(12)}", draw.choice([None, "u1", "u2"])) for seq in range(200)]
    want = []
    for key in {c[2] for c in changes}:
        own, version = [c for c in changes if c[2] == key], 0
        for c, after in zip(own, [*own[1:], None]):
            if c[1] != "D":
                version += 1
                want.append((key, version, c[3], c[0], after and after[0]))
    late = draw.sample(changes, len(changes)) + changes[:20]  # out of order, some twice
    schema = "seq long, op string, id string, url string"
    for n, parts in enumerate((1, 7)):
        source, root = str(tmp_path / f"in{n}"), str(tmp_path / f"out{n}")
        stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        for i in range(parts):
            spark.createDataFrame(late[i::parts], schema).coalesce(1).write.mode("append").parquet(source)
            if i in (2, parts - 1):  # stopped and started again
                H.keep_history(stream(), root, "id", "seq", "op", ["url"]).awaitTermination()
        columns = ["id", "version", "url", "from_seq", "to_seq"]
        found = lambda: sorted(map(tuple, H.current_history(spark, root).select(*columns).collect()))
        assert found() == sorted(want)
        keeper = H.HistoryKeeper(root, "id", "seq", "op", ["url"])
        keeper(spark.createDataFrame(late[:50], schema), 0)  # a committed batch once more
        keeper(spark.createDataFrame(late[50:90], schema), 1000)  # replayed rows in a new batch
        assert found() == sorted(want)


def test_history_batches_write_their_own_rows(spark, tmp_path):
    keeper = H.HistoryKeeper(str(tmp_path), "id", "seq", "op", ["url"])
    for n in range(7):
        keeper(spark.createDataFrame([(n, "U", "a", f"u{n}")], "seq long, op string, id string, url string"), n)
    assert [r["url"] for r in H.current_history(spark, str(tmp_path)).orderBy("version").collect()] == [f"u{n}" for n in range(7)]
    assert sorted(os.listdir(tmp_path / "versions")) == ["batch_id=0", "batch_id=1", "batch_id=3"]


def test_only_blocks_of_boxes_are_turned_to_find_tiles(spark, tmp_path, monkeypatch):
    squares = [(i, polygon([(x, y), (x + 5, y), (x + 5, y + 5), (x, y + 5), (x, y)])) for i, (x, y) in enumerate((700100 + 7 * (i % 20), 6600100 + 7 * (i // 20)) for i in range(400))]
    for name in ("parcels", "buildings", "cables"):
        layer(spark, squares).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows, write = [], reports.cut_lineage
    monkeypatch.setattr(reports, "cut_lineage", lambda df: rows.append(df.count()) or write(df))
    found = reports.tiles_to_render(spark, str(tmp_path)).collect()
    assert found and all(r["n_parcels"] == r["n_buildings"] == r["n_cables"] for r in found)
    assert rows and max(rows) <= 50
