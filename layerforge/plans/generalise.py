"""Generalisation, dissolving, sewing, clustering and dependency jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators import dissolve as D
from layerforge.operators import graph as GR
from layerforge.operators import merge as M
from layerforge.operators import quality as Q
from layerforge.operators import spatial_join as SJ
from layerforge.operators import tiles as TL
from layerforge.operators import transforms as TR
from layerforge.operators.dedupe import ordered_row_number
from layerforge.session import read_table


def parcels_dissolved_by_commune(spark: SparkSession, tables: str, cell: float = 5000.0) -> DataFrame:
    """Parcels merged per commune code; one row per resulting polygon."""
    p = read_table(spark, tables, "parcels").where(SJ.nonempty("geom"))
    drawn = p.select("insee_code", Q.polygonal(T.call("lf_as_drawn", F.col("geom"))).alias("geom"))
    return D.dissolve_polygons(drawn.where(F.size("geom.parts") > 0), ["insee_code"], "geom", cell)


def cables_dissolved_by_phase(spark: SparkSession, tables: str, cell: float = 100.0) -> DataFrame:
    """Cables unioned per phase and period (overlaps collapse, crossings node), then sewn."""
    c = read_table(spark, tables, "cables")
    keys = ["phase", "start_year", "end_year"]
    sewn = D.dissolve_lines(c.where(SJ.nonempty("geom")), keys, "geom", cell)
    sewn = sewn.select(*[F.col(k).alias(f"_{k}") for k in keys], "n_lines", "length")
    return c.select(*keys).distinct().join(sewn, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").select(
        *keys,
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("length", F.lit(0.0)).alias("length"),
    )


def cables_sewn_by_code(spark: SparkSession, tables: str) -> DataFrame:
    """Per cable code, the number of lines after sewing at ends shared by exactly two
    part ends (no noding) and the total length of the parts."""
    c = read_table(spark, tables, "cables")
    parts = GR.line_parts(c.select("cable_code", "cable_id", "geom"), ["cable_code", "cable_id"])
    sewn = GR.sew_components(parts, ["cable_code"])
    per_part = parts.join(sewn, "part_id")
    stats = per_part.groupBy("cable_code").agg(
        F.countDistinct("line").alias("n_parts"), F.sum("length").alias("length")
    )
    groups = c.select("cable_code").distinct()
    stats = stats.withColumnRenamed("cable_code", "_code")
    return groups.join(stats, F.col("cable_code").eqNullSafe(F.col("_code")), "left").select(
        "cable_code",
        F.coalesce(F.col("n_parts"), F.lit(0)).cast("bigint").alias("n_parts"),
        F.coalesce(F.col("length"), F.lit(0.0)).alias("length"),
    )


def unsewable_cables(spark: SparkSession, tables: str) -> DataFrame:
    """Cables still made of several lines after sewing their own parts."""
    c = read_table(spark, tables, "cables").where(F.col("geom").isNotNull())
    parts = GR.line_parts(c.select("cable_id", "geom"), ["cable_id"])
    sewn = GR.sew_components(parts, ["cable_id"])
    per_part = parts.join(sewn, "part_id")
    counts = per_part.groupBy("cable_id").agg(F.countDistinct("line").cast("int").alias("n_lines"))
    return counts.where(F.col("n_lines") > 1)


def chamber_clusters(spark: SparkSession, tables: str, distance: float = 10.0) -> DataFrame:
    """Single-linkage clusters of chambers at 10 m, singletons included."""
    ch = read_table(spark, tables, "chambers").where(SJ.nonempty("geom")).select("chamber_id", "geom")
    at = F.col("geom.parts")[0]["rings"][0][0]
    links = SJ.linking_pairs(ch.select(F.col("chamber_id").alias("id"), "geom.srid", at["x"].alias("x"), at["y"].alias("y")), distance)
    comps = GR.connected_components(ch.select(F.col("chamber_id").alias("id")), links)
    members = ch.join(comps.withColumnRenamed("id", "chamber_id"), "chamber_id")
    x = F.col("geom.parts")[0]["rings"][0][0]["x"]
    y = F.col("geom.parts")[0]["rings"][0][0]["y"]
    stats = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"),
        F.min("chamber_id").alias("min_chamber_id"),
        F.avg(x).alias("centroid_x"),
        F.avg(y).alias("centroid_y"),
    )
    hull_cell = 100.0 * distance
    hulls = M.tree_merge(members.select("label", "geom"), ["label"], "geom", "lf_hull_all", hull_cell)
    circles = hulls.select("label", T.call("lf_min_circle", F.col("geom")).alias("_c"))
    clusters = stats.join(circles, "label").select(
        "size", "min_chamber_id", "centroid_x", "centroid_y", F.col("_c.radius").alias("radius")
    )
    numbered = ordered_row_number(clusters, [F.col("min_chamber_id").asc()], (), "cluster_id")
    return numbered.select("cluster_id", "size", "min_chamber_id", "centroid_x", "centroid_y", "radius")


def view_dependency_order(spark: SparkSession, tables: str) -> DataFrame:
    """Every object depending on each base object, with its longest path depth."""
    e = read_table(spark, tables, "view_deps")
    d = GR.dependency_depths(e, ["ref_schema", "ref_name"], ["dep_schema", "dep_name"])
    return d.select(
        F.col("root_0").alias("root_schema"),
        F.col("root_1").alias("root_name"),
        F.col("cur_0").alias("dep_schema"),
        F.col("cur_1").alias("dep_name"),
        F.col("depth").cast("int").alias("depth"),
    )


def trench_cable_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Each trench's declared cable count against the cables drawn on exactly its geometry."""
    cables = read_table(spark, tables, "cables").where(F.col("geom").isNotNull())
    key = F.struct(F.col("geom.type").alias("t"), F.col("geom.srid").alias("s"), F.col("geom.parts").alias("p"))
    counted = cables.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("counted"))
    trenches = read_table(spark, tables, "trenches").where(F.col("geom").isNotNull()).withColumn("_k", key)
    out = trenches.join(counted, "_k")
    agree = F.when(F.col("declared_cables").isNotNull(), F.col("declared_cables") == F.col("counted"))
    return out.select("trench_id", "counted", "declared_cables", agree.alias("agree"))


def parcel_ring_sieve(spark: SparkSession, tables: str, min_area: float = 20.0) -> DataFrame:
    """Parcels with rings of area at most 20 removed (small holes fill, small islands go)."""
    p = read_table(spark, tables, "parcels").select("parcel_id", "geom")
    kept = TR.sieve_rings_input(p, min_area)
    area = F.when(F.col("geom").isNotNull(), T.call("lf_jts_area", T.call("lf_as_drawn", F.col("geom"))))
    return kept.select("parcel_id", F.col("n_rings").cast("int").alias("n_rings"), area.alias("area"))


def parcels_smoothed(spark: SparkSession, tables: str, distances=(30.0, -2.0, 20.0), quad_segs: int = 16) -> DataFrame:
    """Parcel outlines smoothed by chained buffers of 30, -2 and 20 metres."""
    p = read_table(spark, tables, "parcels").select("parcel_id", "geom")
    g = T.call("lf_as_drawn", F.col("geom"))  # with its spikes: the result covers the whole drawn shape
    for d in distances:
        g = T.call("lf_buffer", g, F.lit(float(d)), F.lit(quad_segs))
    ok = F.col("geom").isNotNull() & (F.size("geom.parts") > 0)
    return p.select("parcel_id", F.when(ok, T.call("lf_jts_area", g)).alias("area"))


def parcels_shrunk(spark: SparkSession, tables: str, ratio: float = 0.6, simplify: bool = False) -> DataFrame:
    """Each parcel shrunk by the largest inset of 4, 8, 16, ... metres keeping a share of its area."""
    p = read_table(spark, tables, "parcels").select("parcel_id", "geom")
    shrunk = p.withColumn("_s", T.call("lf_shrink", F.col("geom"), F.lit(float(ratio)), F.lit(bool(simplify))))
    return shrunk.select(
        "parcel_id",
        F.when(F.col("_s").isNotNull(), T.call("lf_jts_area", F.col("_s"))).alias("area"),
        F.when(F.col("_s").isNotNull(), F.expr(G.n_vertices_sql("_s"))).alias("n_vertices"),
    )


def trenches_simplified_for_zoom14(spark: SparkSession, tables: str, zoom: int = 14) -> DataFrame:
    """Trench lines simplified with Douglas-Peucker at the pixel size of zoom 14."""
    t = read_table(spark, tables, "trenches").select("trench_id", "geom")
    tol = float(G.EQUATOR_LENGTH / (256 * 2**zoom))
    s = t.withColumn("geom", T.call("lf_simplify", F.col("geom"), F.lit(tol), F.lit(False)))
    return s.select(
        "trench_id",
        F.when(F.col("geom").isNotNull(), F.expr(G.n_vertices_sql("geom"))).alias("n_vertices"),
        F.when(F.col("geom").isNotNull(), F.expr(G.line_length_sql("geom"))).alias("length"),
    )


def building_oriented_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Area of the smallest rectangle around each building aligned with a hull edge."""
    b = read_table(spark, tables, "buildings")
    return b.select("gid", T.call("lf_oriented_envelope_area", F.col("geom")).alias("area"))


def place_ground_buffers(spark: SparkSession, tables: str, metres: float = 500.0) -> DataFrame:
    """Each place's disc of 500 m of ground distance on Web Mercator: its radius and the area it is drawn with."""
    p = G.with_centroid(read_table(spark, tables, "places").select("place_id", "geom"), "geom", "_c")
    p = p.withColumn("radius", F.lit(float(metres)) * TR.mercator_scale(F.col("_c.y")))
    return p.withColumn("disc", TR.disc("_c.x", "_c.y", "radius", 3857)).select("place_id", "radius", G.area("disc").alias("area"))


def parcel_tile_layer(spark: SparkSession, tables: str, zoom: int = 14) -> DataFrame:
    """Parcels prepared for one zoom of vector tiles: subpixel parcels dropped,
    the rest repaired and simplified at the pixel size, clipped to each tile they
    meet, with a label point per clipped piece."""
    parcels = read_table(spark, tables, "parcels").select("parcel_id", "geom")
    tol = float(G.EQUATOR_LENGTH / (256 * 2**zoom))  # a pixel, in Web Mercator metres
    merc = TR.reproject(parcels.where(SJ.nonempty("geom")), 3857)
    visible = TL.drop_subpixel(merc, zoom)
    prepared = visible.withColumn("geom", Q.polygonal(T.call("lf_as_drawn", F.col("geom"))))
    merc = prepared.withColumn("geom", T.call("lf_simplify", F.col("geom"), F.lit(tol), F.lit(True))).where(SJ.nonempty("geom"))
    tiled = TL.tile_footprints(TL.explode_tiles(merc, zoom))
    pairs = tiled.withColumnRenamed("geom", "l_geom").withColumn("r_geom", TL.footprint_geometry())
    clipped = pairs.withColumn("tile_geom", T.call("lf_overlay", F.col("l_geom"), F.col("r_geom"), F.lit("intersection")))
    clipped = clipped.where(SJ.nonempty("tile_geom")).withColumn("_pt", T.call("lf_interior_point", F.col("tile_geom")))
    return clipped.select(
        "parcel_id",
        "z",
        "x",
        "y",
        T.call("lf_jts_area", F.col("tile_geom")).alias("area"),
        F.col("_pt.x").alias("label_x"),
        F.col("_pt.y").alias("label_y"),
    )
