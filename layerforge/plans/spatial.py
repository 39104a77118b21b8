"""Spatial joins and overlays over the network layers.

Polygon layers are "read as drawn": a valid geometry is used as it is and an
invalid one through its even-odd repair, computed once per feature before
the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.functions import topology as T
from layerforge.operators import merge as M
from layerforge.operators import spatial_join as SJ
from layerforge.operators import transforms as TR
from layerforge.session import cut_lineage, read_table


def _row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """A key per input row (repeated rows get different keys), written once so that every job sees the same keys."""
    return cut_lineage(df.withColumn(name, F.monotonically_increasing_id()))


def _addresses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "addresses")


def _drawn_parcels(spark: SparkSession, tables: str) -> DataFrame:
    p = read_table(spark, tables, "parcels").select("parcel_id", "nature", F.col("geom").alias("r_geom"))
    return SJ.as_drawn(p.where(SJ.nonempty("r_geom")), "r_geom")


def _parcels(spark: SparkSession, tables: str) -> DataFrame:
    p = read_table(spark, tables, "parcels").select("parcel_id", F.col("geom").alias("r_geom"))
    return p.where(SJ.nonempty("r_geom"))


def _cell(spark: SparkSession, tables: str, name: str) -> float:
    """Grid cell size from the stored boxes of a layer (reads only the box columns)."""
    return SJ.default_cell_size(read_table(spark, tables, name))


def _grid(spark: SparkSession, tables: str, name: str, *others: str) -> dict[str, float]:
    """The finest cell of a grid for a layer and how wide its features get, or those of the others."""
    return {"cell": _cell(spark, tables, name), "widest": max(SJ.widest_side(read_table(spark, tables, n)) for n in (name, *others))}


def address_parcel_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Each address point with every parcel covering it, boundary included."""
    a = _addresses(spark, tables).select("addr_id", F.col("geom").alias("l_geom"))
    pairs = SJ.point_in_drawn_polygon(a, _parcels(spark, tables), "l_geom", "r_geom", **_grid(spark, tables, "parcels"))
    return pairs.select("addr_id", "parcel_id")


def addresses_outside_parcels(spark: SparkSession, tables: str) -> DataFrame:
    """Address rows whose point meets no parcel; rows without geometry are kept."""
    a = _row_key(_addresses(spark, tables).select("addr_id", "st_num", "street", F.col("geom").alias("l_geom")))
    pairs = SJ.point_in_drawn_polygon(a, _parcels(spark, tables), "l_geom", "r_geom", **_grid(spark, tables, "parcels"))
    return SJ.anti_join_keys(a, pairs, "_row").select("addr_id", "st_num", "street")


def addresses_in_opportunity_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Address points strictly inside communes that belong to an opportunity zone."""
    a = _addresses(spark, tables).select("addr_id", F.col("geom").alias("l_geom"))
    zones = read_table(spark, tables, "communes").where(F.col("opp_zone").isNotNull())
    zones = zones.select("commune_id", "insee_code", F.col("geom").alias("r_geom"))
    pairs = SJ.point_in_drawn_polygon(a, zones, "l_geom", "r_geom", strict=True, **_grid(spark, tables, "communes"))
    return pairs.select("addr_id", "commune_id", "insee_code")


def building_usage_from_parcels(spark: SparkSession, tables: str) -> DataFrame:
    """Each building's usage overwritten by the nature of the lowest-id parcel it meets."""
    b = read_table(spark, tables, "buildings")
    b2154 = SJ.as_drawn(
        b.where(F.col("geom.srid") == 2154).where(SJ.nonempty("geom")).select("gid", F.col("geom").alias("l_geom")), "l_geom"
    )
    parcels = _drawn_parcels(spark, tables).where(F.col("r_geom.srid") == 2154)
    pairs = SJ.spatial_join(b2154, parcels, "l_geom", "r_geom", "intersects", **_grid(spark, tables, "parcels", "buildings"))
    best = SJ.lowest_match(pairs, "gid", "parcel_id", "nature").withColumnRenamed("gid", "_gid")
    out = b.join(best, F.col("gid") == F.col("_gid"), "left")
    usage = F.when(F.col("_gid").isNotNull(), F.col("nature")).otherwise(F.col("usage"))
    return out.select("gid", usage.alias("usage"), "parcel_id")


def _drawn_buildings(spark: SparkSession, tables: str) -> DataFrame:
    b = read_table(spark, tables, "buildings").where((F.col("geom.srid") == 2154) & SJ.nonempty("geom"))
    return SJ.as_drawn(b.select("gid", F.col("geom").alias("t_geom")), "t_geom")


def nearest_building_per_address(spark: SparkSession, tables: str, radius: float = 1000.0) -> DataFrame:
    """For every address, the closest building within 1000 m (0 inside)."""
    a = _row_key(_addresses(spark, tables).where(SJ.nonempty("geom")).select("addr_id", F.col("geom").alias("p_geom")))
    near = SJ.nearest_within(a, _drawn_buildings(spark, tables), "_row", "gid", "p_geom", "t_geom", radius)
    return a.join(near, "_row").select("addr_id", "gid", "distance")


def closest_buildings_per_chamber(spark: SparkSession, tables: str, radius: float = 1000.0, k: int = 3) -> DataFrame:
    """For every chamber, the three closest buildings within 1000 m, ranked (distance 0 inside)."""
    c = read_table(spark, tables, "chambers").where(SJ.nonempty("geom")).select("chamber_id", F.col("geom").alias("p_geom"))
    near = SJ.nearest_within(c, _drawn_buildings(spark, tables), "chamber_id", "gid", "p_geom", "t_geom", radius, k=k)
    return near.select("chamber_id", F.col("rank").cast("int").alias("rank"), "gid", "distance")


def places_within_ground_distance(spark: SparkSession, tables: str, metres: float = 100.0) -> DataFrame:
    """Place pairs within a ground distance, the radius scaled by the left place's latitude."""
    p = read_table(spark, tables, "places").where(SJ.nonempty("geom"))
    left = p.select(F.col("place_id").alias("place_id_left"), F.col("geom").alias("l_geom"))
    right = p.select(F.col("place_id").alias("place_id_right"), F.col("geom").alias("r_geom"))
    radius = F.lit(float(metres)) * TR.mercator_scale(F.col("l_geom.bbox.ymin"))
    # A cell comfortably larger than the largest radius at the layer's latitudes.
    cell = 8.0 * metres
    pairs = SJ.point_distance_join(left, right, "l_geom", "r_geom", radius, cell)
    return pairs.where(F.col("place_id_left") != F.col("place_id_right")).select(
        "place_id_left", "place_id_right", "distance"
    )


def cable_pieces_by_commune(spark: SparkSession, tables: str) -> DataFrame:
    """Each cable cut into its maximal pieces inside each commune, sorted by both keys."""
    c = read_table(spark, tables, "cables").select("cable_id", "cable_code", F.col("geom").alias("l_geom"))
    m = read_table(spark, tables, "communes").select("commune_id", F.col("geom").alias("r_geom"))
    m = SJ.as_drawn(m.where(SJ.nonempty("r_geom")), "r_geom")
    pairs = SJ.spatial_join(c.where(SJ.nonempty("l_geom")), m, "l_geom", "r_geom", "intersects", **_grid(spark, tables, "communes", "cables"))
    pieces = pairs.withColumn("_cut", T.call("lf_overlay", F.col("l_geom"), F.col("r_geom"), F.lit("intersection")))
    pieces = pieces.withColumn("_sewn", T.call("lf_sew_pieces", F.col("_cut")))
    exploded = pieces.select("cable_id", "commune_id", "cable_code", F.explode("_sewn").alias("_piece"))
    return exploded.select(
        F.concat(F.lit("L"), F.col("cable_id").cast("string")).alias("line_key"),
        F.concat(F.lit("P"), F.col("commune_id").cast("string")).alias("polygon_key"),
        "cable_code",
        F.col("_piece.dim").alias("dim"),
        F.col("_piece.length").alias("length"),
    ).orderBy("line_key", "polygon_key")


def parcels_minus_buildings(spark: SparkSession, tables: str) -> DataFrame:
    """Each parcel minus the union of the buildings it meets."""
    p = read_table(spark, tables, "parcels").select("parcel_id", F.col("geom").alias("l_geom"))
    drawn = SJ.as_drawn(p, "l_geom")
    masks = read_table(spark, tables, "buildings").where((F.col("geom.srid") == 2154) & SJ.nonempty("geom"))
    masks = SJ.as_drawn(masks.select("gid", F.col("geom").alias("r_geom")), "r_geom")
    grid = _grid(spark, tables, "buildings", "parcels")
    cell = grid["cell"]
    pairs = SJ.spatial_join(drawn.where(SJ.nonempty("l_geom")), masks, "l_geom", "r_geom", "intersects", **grid)
    masks = M.tree_merge(pairs.select("parcel_id", "r_geom"), ["parcel_id"], "r_geom", "lf_union_all", cell, count_as="n_masks")
    joined = drawn.join(masks.withColumnRenamed("parcel_id", "_pid"), F.col("parcel_id") == F.col("_pid"), "left")
    erased = F.when(F.col("r_geom").isNull(), F.col("l_geom")).otherwise(
        T.call("lf_overlay", F.col("l_geom"), F.col("r_geom"), F.lit("difference"))
    )
    return joined.select(
        "parcel_id",
        F.when(F.col("l_geom").isNotNull(), T.call("lf_jts_area", erased)).alias("area"),
        F.coalesce(F.col("n_masks"), F.lit(0)).cast("bigint").alias("n_masks"),
    )


def cables_cut_at_chambers(spark: SparkSession, tables: str, gap: float = 0.05, snap: float = 0.1) -> DataFrame:
    """Cables cut around chamber points, cut ends snapped back onto the chambers."""
    c = read_table(spark, tables, "cables").where(SJ.nonempty("geom"))
    lines = c.select("cable_id", "cable_code", F.col("geom").alias("l_geom"))
    ch = read_table(spark, tables, "chambers").where(SJ.nonempty("geom")).select(F.col("geom").alias("r_geom"))
    reach = 1.001 * max(gap * 2**0.5, snap)  # a square's corner, and a little more for rounding
    near = SJ.points_near_lines(lines, ch, "cable_id", "l_geom", "r_geom", reach)
    pts = near.groupBy(F.col("cable_id").alias("_cid")).agg(F.collect_list(F.struct("x", "y")).alias("_pts"))
    joined = lines.join(pts.hint("merge"), F.col("cable_id").eqNullSafe(F.col("_cid")), "left")
    lengths = T.call("lf_split_at_points", F.col("l_geom"), F.col("_pts"), F.lit(float(gap)), F.lit(float(snap)))
    return joined.select("cable_id", "cable_code", F.explode(lengths).alias("length"))
