"""Reports, registers and plans that combine several of the network's tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators import attributes as A
from layerforge.operators import dissolve as DS
from layerforge.operators import graph as GR
from layerforge.operators import merge as M
from layerforge.operators import polygon_cells as PC
from layerforge.operators import quality as Q
from layerforge.operators import spatial_join as SJ
from layerforge.operators import tiles as TL
from layerforge.operators import vector_tiles as VT
from layerforge.operators.dedupe import duplicate_lines, ordered_row_number
from layerforge.plans.generalise import trench_cable_reconciliation, unsewable_cables
from layerforge.plans.spatial import _grid, _parcels
from layerforge.session import cut_lineage, job_dir, read_table


def _commune_cells(spark: SparkSession, tables: str) -> tuple[DataFrame, float]:
    communes = read_table(spark, tables, "communes").select("commune_id", "geom")
    cell = SJ.default_cell_size(communes) / 8
    return cut_lineage(PC.polygon_cells(communes, "commune_id", "geom", cell)), cell


def commune_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """What the operator has in each commune: addresses, chambers, metres of cable and opportunities.

    A commune includes its border, so what lies on a shared one counts in both.
    """
    cells, cell = _commune_cells(spark, tables)
    inside = lambda name, *columns: PC.points_in_cells(read_table(spark, tables, name).select(*columns, "geom"), "geom", cells, cell)
    addresses = inside("addresses", "addr_id").groupBy("commune_id").agg(F.countDistinct("addr_id").alias("n_addresses"))
    chambers = inside("chambers").groupBy("commune_id").agg(F.count(F.lit(1)).alias("n_chambers"))
    cables = PC.lengths_in_cells(read_table(spark, tables, "cables").select("geom"), "geom", cells, "commune_id", cell)
    opportunities = read_table(spark, tables, "opportunities").groupBy("insee_code").agg(F.countDistinct("id_opp").alias("n_opportunities"))
    out = read_table(spark, tables, "communes").select("commune_id", "insee_code")
    for counts, on in ((addresses, "commune_id"), (chambers, "commune_id"), (cables, "commune_id"), (opportunities, "insee_code")):
        out = out.join(counts, on, "left")
    return out.select(
        "commune_id", "insee_code", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_addresses", "n_chambers")],
        F.coalesce("length", F.lit(0.0)).alias("cable_length"), F.coalesce("n_opportunities", F.lit(0)).cast("bigint").alias("n_opportunities"),
    )


def address_register(spark: SparkSession, tables: str) -> DataFrame:
    """One cleaned row per address id, tied to the commune and the parcel it stands on.

    Rows that are alike count as one. Ids whose rows still differ go to a table of
    conflicts, with all columns. Returns the written register.
    """
    out = job_dir(spark, "address_register", tables)
    rows = cut_lineage(read_table(spark, tables, "addresses").distinct())
    clashing = rows.groupBy("addr_id").count().where("count > 1").select("addr_id")
    rows.join(clashing, "addr_id", "left_semi").write.mode("overwrite").parquet(f"{out}/conflicts")
    single = rows.join(clashing, "addr_id", "left_anti")
    points = single.select("addr_id", F.col("geom").alias("l_geom"))
    cells, cell = _commune_cells(spark, tables)
    communes = read_table(spark, tables, "communes").select("commune_id", F.col("insee_code").alias("_insee"))
    commune = PC.points_in_cells(points, "l_geom", cells, cell).groupBy("addr_id").agg(F.min("commune_id").alias("commune_id")).join(communes, "commune_id")
    parcel = SJ.point_in_drawn_polygon(points, _parcels(spark, tables), "l_geom", "r_geom", **_grid(spark, tables, "parcels"))
    parcel = parcel.groupBy("addr_id").agg(F.min("parcel_id").alias("parcel_id"))
    register = single.join(commune, "addr_id", "left").join(parcel, "addr_id", "left").select(
        "addr_id", A.clean_int(F.col("st_num")).alias("st_int"), A.slug(F.col("street")).alias("street_slug"),
        F.col("_insee").alias("insee_code"), (F.col("insee_code") == F.col("_insee")).alias("code_agrees"), "parcel_id",
    )
    register.write.mode("overwrite").parquet(f"{out}/register")
    return spark.read.schema(register.schema).parquet(f"{out}/register")


def _chamber_code(code: str) -> Column:
    """A chamber code in upper case, with hyphens for inner spaces; null if there is none."""
    clean = F.translate(F.trim(code), "abcdefghijklmnopqrstuvwxyz ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ-")
    return F.when(clean != "", clean)


def chamber_subnetworks(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of chambers that cables link, directly or through others, each with its size and cable length."""
    listed = read_table(spark, tables, "chambers").select(_chamber_code("chamber_code").alias("id")).where("id is not null").distinct()
    cables = read_table(spark, tables, "cables").select(_chamber_code("chamber_a").alias("src"), _chamber_code("chamber_b").alias("dst"), F.expr(G.line_length_sql("geom")).alias("length"))
    cables = cut_lineage(cables)
    named = cables.select(F.explode(F.array("src", "dst")).alias("id")).where("id is not null").distinct()
    codes = listed.withColumn("listed", F.lit(True)).join(named, "id", "full").select("id", F.col("listed").isNull().alias("unlisted"))
    links = cables.where("src is not null and dst is not null")
    groups = cut_lineage(GR.connected_components(codes.select("id"), links.select("src", "dst")))
    size = codes.join(groups, "id").groupBy("label").agg(F.count(F.lit(1)).alias("n_chambers"), F.count_if("unlisted").alias("n_unlisted"))
    drawn = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("length")).join(groups, F.col("src") == F.col("id"))
    drawn = drawn.groupBy("label").agg(F.sum("n").alias("n_cables"), F.sum("length").alias("length"))
    return size.join(drawn, "label", "left").select(
        F.col("label").alias("first_chamber"), "n_chambers", "n_unlisted", F.coalesce("n_cables", F.lit(0)).cast("bigint").alias("n_cables"), F.coalesce("length", F.lit(0.0)).alias("length")
    )


def works_near_chambers(spark: SparkSession, tables: str) -> DataFrame:
    """How far along the cables each chamber is from the nearest one with works in progress."""
    chambers = read_table(spark, tables, "chambers").select(_chamber_code("chamber_code").alias("id"), "mission").where("id is not null")
    cables = read_table(spark, tables, "cables").select(
        _chamber_code("chamber_a").alias("src"), _chamber_code("chamber_b").alias("dst"), F.expr(G.line_length_sql("geom")).alias("length"), SJ.nonempty("geom").alias("drawn")
    )
    codes = chambers.select("id").unionByName(cables.select(F.explode(F.array("src", "dst")).alias("id")).where("id is not null")).distinct()
    links = cables.where("src is not null and dst is not null and drawn").select("src", "dst", F.coalesce("length", F.lit(0.0)).alias("length"))
    ways = GR.shortest_ways(chambers.where("mission = 'Travaux'"), links)
    return codes.join(ways, "id", "left").select(F.col("id").alias("chamber"), "distance", F.col("start").alias("works_chamber"))


def merged_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """One row per real address among the ids that several sources gave it, with the id of the latest record.

    House number and street are compared as slugs. Rows without either go to the
    table ``unnamed``; the table ``replaced`` tells which id stands for each.
    """
    out = job_dir(spark, "merged_addresses", tables)
    a = read_table(spark, tables, "addresses")
    slugs = {"num_slug": A.slug(F.col("st_num")), "street_slug": A.slug(F.col("street"))}
    named = (F.coalesce("num_slug", F.lit("")) != "") & (F.coalesce("street_slug", F.lit("")) != "")
    rows = a.withColumns(slugs)
    rows.where(~named).select(*a.columns).write.mode("overwrite").parquet(f"{out}/unnamed")
    key = ["insee_code", "num_slug", "street_slug"]
    rows = cut_lineage(rows.where(named).select(*key, "addr_id", F.lower("source").alias("source"), "updated_year").distinct())
    latest = F.max(F.struct(F.col("updated_year").isNotNull().alias("known"), "updated_year", (-F.col("addr_id")).alias("id"))).alias("last")
    merged = rows.groupBy(*key).agg(F.countDistinct("addr_id").alias("n_ids"), F.countDistinct("source").alias("n_sources"), latest)
    merged = cut_lineage(merged.select(*key, "n_ids", "n_sources", (-F.col("last.id")).alias("addr_id"), "last.updated_year"))
    kept = merged.select(*[F.col(k).alias(f"_{k}") for k in key], F.col("addr_id").alias("kept_id"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    rows.select(*key, "addr_id").distinct().join(kept, same).select(*key, "addr_id", "kept_id").write.mode("overwrite").parquet(f"{out}/replaced")
    return merged


def cable_shares_in_trenches(spark: SparkSession, tables: str, reach: float = 0.1, least: float = 1.0) -> DataFrame:
    """How much of each cable lies in a trench: within 0.1 m of one that holds at least a metre of it."""
    cables, trenches = (read_table(spark, tables, name).select(key, "geom") for name, key in (("cables", "cable_id"), ("trenches", "trench_id")))
    usable = SJ.nonempty("geom") & (F.col("geom.srid") == 2154)
    sides = SJ.line_sides(cables.where(usable), "cable_id", "geom", "c_")
    dug = SJ.line_sides(trenches.where(usable), "trench_id", "geom", "t_")
    near = SJ.side_pairs(sides, dug, "c_", "t_", reach, SJ.default_cell_size(dug, "t_box"))
    # as a generator, so that the test of a pair runs once for the filter and the result
    close = F.explode(F.expr(f"filter(array({SJ.stretch_near_sql('c_', 't_', reach)}), w -> w.high > w.low)"))
    near = near.select("cable_id", "trench_id", "c_n", F.expr("hypot(c_bx - c_ax, c_by - c_ay)").alias("long"), close.alias("near"))
    held = near.groupBy("cable_id", "trench_id", "c_n").agg(F.first("long").alias("long"), F.collect_set("near").alias("near"))
    held = cut_lineage(held.withColumn("in", F.col("long") * F.expr(SJ.covered_share_sql("near"))))
    holds = held.groupBy("cable_id", "trench_id").agg(F.sum("in").alias("in")).where(F.col("in") >= least * (1 - 1e-9)).select("cable_id", "trench_id")
    within = held.join(holds, ["cable_id", "trench_id"]).groupBy("cable_id", "c_n").agg(F.first("long").alias("long"), F.flatten(F.collect_list("near")).alias("near"))
    within = within.groupBy("cable_id").agg(F.sum(F.col("long") * F.expr(SJ.covered_share_sql("near"))).alias("in_trench"))
    counts = holds.groupBy("cable_id").agg(F.count(F.lit(1)).alias("n_trenches"))
    length = F.coalesce(F.when(usable, F.expr(G.line_length_sql("geom"))), F.lit(0.0))
    out = cables.select("cable_id", length.alias("length")).join(within, "cable_id", "left").join(counts, "cable_id", "left")
    return out.select("cable_id", "length", F.least("length", F.coalesce("in_trench", F.lit(0.0))).alias("in_trench"), F.coalesce("n_trenches", F.lit(0)).cast("bigint").alias("n_trenches"))


def serving_zones(spark: SparkSession, tables: str, cell: float = 1000.0) -> DataFrame:
    """The zone that each serving node covers, from the parcels under its addresses, and where zones compete.

    Writes the layer ``zones`` with the shapes, cut by map cells; the pieces of one polygon share a number.
    """
    out = job_dir(spark, "serving_zones", tables)
    node = F.translate(F.trim("sro_code"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    a = read_table(spark, tables, "addresses").select(F.when(node != "", node).alias("node"), "addr_id", F.col("geom").alias("l_geom")).where("node is not null")
    met = SJ.point_in_drawn_polygon(a.select("node", "l_geom"), _parcels(spark, tables), "l_geom", "r_geom", **_grid(spark, tables, "parcels"))
    pairs = cut_lineage(met.select("node", "parcel_id").distinct())
    shared = pairs.groupBy("parcel_id").agg((F.count(F.lit(1)) > 1).alias("shared"))
    counts = pairs.join(shared, "parcel_id").groupBy("node").agg(F.count(F.lit(1)).alias("n_parcels"), F.count_if("shared").alias("n_shared"))
    # as a generator, so that each parcel is drawn once for the filters and the result
    drawn = _parcels(spark, tables).select("parcel_id", F.explode(F.array(Q.polygonal(T.call("lf_as_drawn", F.col("r_geom"))))).alias("geom"))
    zones = DS.dissolved_shapes(pairs.join(drawn, "parcel_id").select("node", "geom"), ["node"], "geom", cell)
    zones.write.mode("overwrite").parquet(f"{out}/zones")
    zones = spark.read.schema(zones.schema).parquet(f"{out}/zones")
    shapes = zones.groupBy("node").agg(F.countDistinct("polygon").alias("n_pieces"), F.sum("area").alias("area"))
    nodes = a.groupBy("node").agg(F.countDistinct("addr_id").alias("n_addresses")).join(counts, "node", "left").join(shapes, "node", "left")
    return nodes.select(
        F.col("node").alias("sro_code"), "n_addresses", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_parcels", "n_shared", "n_pieces")],
        F.coalesce("area", F.lit(0.0)).alias("area"),
    )


def delivery_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Every fault in the delivered trenches, cables and chambers, one row each; returns the written table."""
    out = job_dir(spark, "delivery_faults", tables)
    lines = ["LINESTRING", "MULTILINESTRING"]
    layers = {"trenches": ("trench_id", lines), "cables": ("cable_id", lines), "chambers": ("chamber_id", ["POINT"])}
    found: list[DataFrame] = []

    def add(layer: str, rows: DataFrame, key: str, fault: str | Column) -> None:
        fault = F.lit(fault) if isinstance(fault, str) else fault
        found.append(rows.select(F.lit(layer).alias("layer"), F.col(key).alias("feature_id"), fault.alias("fault")))

    for layer, (key, types) in layers.items():
        rows = read_table(spark, tables, layer)
        drawn = SJ.nonempty("geom")
        faults = F.when(~drawn, F.array(F.lit("no_geometry"))).otherwise(
            F.array(F.when(~F.col("geom.srid").eqNullSafe(F.lit(2154)), "wrong_srid"), F.when(~F.coalesce(F.upper("geom.type").isin(types), F.lit(False)), "wrong_type"))
        )
        add(layer, rows.select(key, F.explode(F.array_compact(faults)).alias("fault")), key, F.col("fault"))
        if layer != "chambers":
            add(layer, duplicate_lines(rows.where(drawn), key), key, "drawn_twice")
    add("cables", unsewable_cables(spark, tables), "cable_id", "split_line")
    counted = trench_cable_reconciliation(spark, tables).select(F.col("trench_id").alias("_id"), "counted")
    declared = read_table(spark, tables, "trenches").where(SJ.nonempty("geom")).select("trench_id", "declared_cables").join(counted, F.col("trench_id") == F.col("_id"), "left")
    add("trenches", declared.where(F.col("declared_cables") != F.coalesce("counted", F.lit(0))), "trench_id", "wrong_count")
    chambers = read_table(spark, tables, "chambers").select("chamber_id", _chamber_code("chamber_code").alias("code")).where("code is not null")
    codes = chambers.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    add("chambers", chambers.join(codes.where("n > 1"), "code"), "chamber_id", "repeated_code")
    ends = read_table(spark, tables, "cables").select("cable_id", F.explode(F.array(_chamber_code("chamber_a"), _chamber_code("chamber_b"))).alias("code"))
    add("cables", ends.where("code is null"), "cable_id", "open_end")
    add("cables", ends.where("code is not null").join(codes, "code", "left_anti"), "cable_id", "unknown_chamber")
    faults = found[0]
    for more in found[1:]:
        faults = faults.unionByName(more)
    faults.distinct().write.mode("overwrite").parquet(f"{out}/faults")
    return spark.read.schema(faults.schema).parquet(f"{out}/faults")


def view_rebuild_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Every view in one order in which all can be dropped; the reverse order rebuilds them."""
    found = GR.object_depths(read_table(spark, tables, "view_deps"), ["ref_schema", "ref_name"], ["dep_schema", "dep_name"])
    numbered = ordered_row_number(found, [F.desc("depth"), F.asc("dep_schema"), F.asc("dep_name")], (), "drop_no")
    n = found.count()
    return numbered.select(
        F.col("dep_schema").alias("obj_schema"), F.col("dep_name").alias("obj_name"), F.col("depth").cast("int").alias("depth"),
        F.col("drop_no").cast("bigint").alias("drop_no"), (F.lit(n + 1) - F.col("drop_no")).cast("bigint").alias("rebuild_no"),
    )


def tiles_to_render(spark: SparkSession, tables: str, zoom: int = 14, srid: int = 2154) -> DataFrame:
    """The Web Mercator tiles whose box in another projection meets a feature's box, with counts per layer."""
    layers = {"n_parcels": "parcels", "n_buildings": "buildings", "n_cables": "cables"}
    boxes = None
    for count, name in layers.items():
        rows = read_table(spark, tables, name).where((F.col("geom.srid") == srid) & SJ.nonempty("geom")).select(F.lit(count).alias("layer"), "geom.bbox.*")
        boxes = rows if boxes is None else boxes.unionByName(rows)
    # few distinct blocks of map cells hold all boxes: only the blocks are turned to find their tiles
    cell = 1000.0
    block = {f"b_{k}": F.floor(F.col(k) / cell) for k in ("xmin", "ymin", "xmax", "ymax")}
    boxes = boxes.withColumns(block)
    edges = {k: F.col(f"b_{k}") * cell + (cell + 1.0 if k.endswith("max") else -1.0) for k in ("xmin", "ymin", "xmax", "ymax")}
    blocks = boxes.select(*block).distinct().withColumns(edges)
    corners = lambda source, target: [G.reproject_xy_sql(x, y, source, target) for x in ("xmin", "xmax") for y in ("ymin", "ymax")]
    half, side = G.MERCATOR_HALF_WORLD, 2 * G.MERCATOR_HALF_WORLD / 2**zoom
    xs, ys = (", ".join(c[i] for c in corners(srid, 3857)) for i in (0, 1))
    last = 2**zoom - 1
    # a tile more on each side, as boxes grow when they are turned
    span = lambda low, high: f"sequence(greatest(0, cast(floor({low}) AS int) - 1), least({last}, cast(floor({high}) AS int) + 1))"
    near = blocks.withColumn("x", F.explode(F.expr(span(f"(least({xs}) + {half!r}D) / {side!r}D", f"(greatest({xs}) + {half!r}D) / {side!r}D"))))
    near = near.withColumn("y", F.explode(F.expr(span(f"({half!r}D - greatest({ys})) / {side!r}D", f"({half!r}D - least({ys})) / {side!r}D"))))
    near = cut_lineage(near)
    footprints = TL.tile_footprints(near.select(F.lit(zoom).alias("z"), "x", "y").distinct())
    turned = {f"t_{k}": F.expr(f"{f}({', '.join(c[i] for c in corners(3857, srid))})") for k, f, i in (("xmin", "least", 0), ("ymin", "least", 1), ("xmax", "greatest", 0), ("ymax", "greatest", 1))}
    footprints = cut_lineage(footprints.withColumns(turned).select("z", "x", "y", *turned))
    meets = "xmin <= t_xmax and t_xmin <= xmax and ymin <= t_ymax and t_ymin <= ymax"
    tiles_of = cut_lineage(near.join(footprints, ["x", "y"]).where(meets).select(*block, *footprints.columns))
    met = boxes.join(tiles_of, list(block)).where(meets)
    tiles = met.groupBy("z", "x", "y", *turned).agg(*[F.count_if(F.col("layer") == c).alias(c) for c in layers])
    return tiles.select("z", "x", "y", *[F.col(t).alias(t[2:]) for t in turned], *layers)


def rendered_tiles(spark: SparkSession, tables: str, zooms: tuple[int, int] = (12, 16), srid: int = 2154) -> DataFrame:
    """Parcels, buildings and cables as vector tile files, one for each tile that a feature meets, with counts per layer.

    Every run writes a folder of its own, ``<run>/<z>/<x>/<y>.mvt``, and then the
    table ``tiles`` beside it, which names each tile's file (``path``) and size.
    Polygons smaller than a pixel at a zoom are left out there.
    """
    out = job_dir(spark, "render_tiles", tables)
    pieces = None
    for name, key in (("parcels", "parcel_id"), ("buildings", "gid"), ("cables", "cable_id")):
        # null in the column too, as Spark may move a later filter on the new shapes before this one
        usable = (F.col("geom.srid") == srid) & SJ.nonempty("geom")
        rows = read_table(spark, tables, name).where(usable).select(F.col(key).alias("key"), F.when(usable, F.col("geom")).alias("geom"))
        rows = SJ.as_drawn(G.reproject(rows, 3857), "geom")
        cut = VT.cut_into_tiles(rows, "key", "geom", *zooms, drop_small=name != "cables")
        cut = cut.select(F.lit(name).alias("layer"), "*")
        pieces = cut if pieces is None else pieces.unionByName(cut)
    counts = {f"n_{name}": name for name in ("parcels", "buildings", "cables")}
    VT.write_tiles(pieces, f"{out}/{uuid.uuid4().hex}", counts).write.mode("overwrite").parquet(f"{out}/tiles")
    return spark.read.parquet(f"{out}/tiles").select("z", "x", "y", *counts)


def address_heat_zones(spark: SparkSession, tables: str, cell: int = 100, simplify: float = 10.0, buffers=(10.0, -10.0, 40.0)) -> DataFrame:
    """Zones of neighbouring map cells with about as many addresses each, their outlines smoothed.

    A cell's class is the power of two below its number of addresses. Cells of a
    class that share an edge are a zone; those that touch at a corner are not.
    """
    v = "geom.parts[0].rings[0][0]"
    rows = read_table(spark, tables, "addresses").where(SJ.nonempty("geom"))
    rows = rows.select("addr_id", *[F.floor(F.expr(f"{v}.{a}") / cell).alias(f"cell_{a}") for a in "xy"])
    cells = rows.groupBy("cell_x", "cell_y").agg(F.countDistinct("addr_id").alias("n"))
    cells = cut_lineage(cells.select(F.struct("cell_x", "cell_y").alias("id"), "n", (F.length(F.bin("n")) - 1).alias("range_id")))
    beside = F.explode(F.array(*[F.struct((F.col("id.cell_x") + dx).alias("cell_x"), (F.col("id.cell_y") + dy).alias("cell_y")) for dx, dy in ((1, 0), (0, 1))]))
    links = cells.select(F.col("id").alias("src"), "range_id", beside.alias("dst")).join(cells.select(F.col("id").alias("dst"), "range_id"), ["dst", "range_id"])
    zones = cells.join(GR.connected_components(cells.select("id"), links.select("src", "dst")), "id")
    square = {"xmin": F.col("id.cell_x") * cell, "ymin": F.col("id.cell_y") * cell, "xmax": (F.col("id.cell_x") + 1) * cell, "ymax": (F.col("id.cell_y") + 1) * cell}
    zones = cut_lineage(zones.withColumns({k: c.cast("double") for k, c in square.items()}).withColumn("geom", TL.footprint_geometry(srid=2154)))
    counts = zones.groupBy("label").agg(F.first("range_id").alias("range_id"), F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_addresses"))
    shape = T.call("lf_simplify", F.col("geom"), F.lit(float(simplify)), F.lit(True))
    for distance in buffers:
        shape = T.call("lf_buffer", shape, F.lit(float(distance)), F.lit(16))
    shapes = M.tree_merge(zones.select("label", "geom"), ["label"], "geom", "lf_union_all", 20.0 * cell).select("label", T.call("lf_jts_area", shape).alias("area"))
    return counts.join(shapes, "label").select("label.cell_x", "label.cell_y", F.col("range_id").cast("int").alias("range_id"), "n_cells", "n_addresses", "area")
