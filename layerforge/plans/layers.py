"""Layer transforms, profiles and tile preparation over the network tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.operators import dedupe as D
from layerforge.operators import tiles as TL
from layerforge.operators import transforms as TR
from layerforge.session import output_dir, read_table

LABEL_CELL = 10000.0
WHOLE_PLANE = (float("-inf"), float("-inf"), float("inf"), float("inf"))


def building_extent(spark: SparkSession, tables: str) -> DataFrame:
    """Box around the whole building layer."""
    return TR.layer_extent(read_table(spark, tables, "buildings"))


def building_multipart_census(spark: SparkSession, tables: str) -> DataFrame:
    """Multi-part building geometries and all non-NULL ones."""
    return TR.multipart_census(read_table(spark, tables, "buildings"))


def building_geometry_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Geometry types, SRIDs and Z presence in the building layer."""
    return TR.profile_geometry(read_table(spark, tables, "buildings"))


def building_type_violations(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Buildings that are not Lambert-93 multipolygons, written as a violations table."""
    b = read_table(spark, tables, "buildings")
    v = TR.enforce_geometry_type(b, "MULTIPOLYGON", 2154, "table")
    out = target or f"{output_dir(spark)}/building_type_violations/{_tag(tables)}"
    v.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    return written.select("gid", F.col("geom.type").alias("type"), F.col("geom.srid").alias("srid"))


def _tag(tables: str) -> str:
    return hashlib.sha1(tables.rstrip("/").encode("utf-8")).hexdigest()[:12]


def buildings_2d(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings without Z."""
    return TR.force_2d(read_table(spark, tables, "buildings")).select("gid", "geom")


def buildings_lambert93(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings relabelled as SRID 2154."""
    return TR.set_srid(read_table(spark, tables, "buildings"), 2154).select("gid", "geom")


def building_parts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per building part with its box and the building's height."""
    b = read_table(spark, tables, "buildings").select("gid", "height", "geom")
    p = TR.explode_parts(b, keep=["gid", "height"])
    return p.select(
        "gid",
        "part_no",
        "type",
        "n_vertices",
        F.col("part_bbox.xmin").alias("xmin"),
        F.col("part_bbox.ymin").alias("ymin"),
        F.col("part_bbox.xmax").alias("xmax"),
        F.col("part_bbox.ymax").alias("ymax"),
        "height",
    )


def building_first_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Each building reduced to its first part."""
    return TR.first_part(read_table(spark, tables, "buildings")).select("gid", "geom")


def building_largest_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Each building reduced to its largest part."""
    out = TR.largest_part(read_table(spark, tables, "buildings"))
    return out.select("gid", F.col("geom.type").alias("type"), "part_no", "area")


def parcel_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Centroid of each parcel."""
    out = TR.add_centroids(read_table(spark, tables, "parcels"))
    return out.select("parcel_id", F.col("centroid.x").alias("cx"), F.col("centroid.y").alias("cy"))


def cable_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Start and end node, length and vertex count of every cable."""
    out = TR.add_line_nodes(read_table(spark, tables, "cables"))
    return out.select("cable_id", "start_x", "start_y", "end_x", "end_y", "length", "n_vertices")


def place_bounds_lonlat(spark: SparkSession, tables: str) -> DataFrame:
    """Bounds of each place in longitude and latitude."""
    return TR.add_bounds(read_table(spark, tables, "places"), 4326).select("place_id", "bounds")


def cable_ground_length_by_phase(spark: SparkSession, tables: str) -> DataFrame:
    """Ground length of cables per phase, measured on Web Mercator."""
    c = read_table(spark, tables, "cables")
    g = TR.mercator_lengths(c, source_srid=2154)
    return g.groupBy("phase").agg(F.count(F.lit(1)).alias("n_cables"), F.sum("ground_length").alias("ground_length"))


def parcels_visible_at_zoom16(spark: SparkSession, tables: str) -> DataFrame:
    """Parcels large enough to show at zoom 16."""
    return TL.drop_subpixel(read_table(spark, tables, "parcels"), 16).select("parcel_id", "area")


def cables_labelable_at_zoom14(spark: SparkSession, tables: str) -> DataFrame:
    """Cables whose label fits along them at zoom 14."""
    return TL.filter_labelable_lines(read_table(spark, tables, "cables"), "label", 14).select("cable_id", "label", "length")


def place_labels(spark: SparkSession, tables: str, window=WHOLE_PLANE, size: float = LABEL_CELL) -> DataFrame:
    """Most important place per 10 km label cell within a window, by importance."""
    p = read_table(spark, tables, "places")
    return TL.thin_labels(
        p, size, "population", "place_id", ["place_id", "name", "class", "population"], window=window
    )


def place_label_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Rank of every place by population within its label cell."""
    p = read_table(spark, tables, "places")
    p = p.where(F.col("geom").isNotNull() & (F.size("geom.parts") > 0))
    cells = TL.label_cell(p, LABEL_CELL)
    return D.rank_within(cells, ["cell_x", "cell_y"], "population", "rank").select("place_id", "cell_x", "cell_y", "rank")


def place_labels_zoom10(spark: SparkSession, tables: str, min_zoom: int = 10) -> DataFrame:
    """Labels for zoom 10: places shown at that zoom, one per 64-pixel cell."""
    p = read_table(spark, tables, "places")
    shown = TL.filter_by_scale(p, "display_scale", min_zoom, "zoom")
    size = 64 * 40075016.6855785 / (256 * 2**min_zoom)
    return TL.thin_labels(shown, size, "population", "place_id", ["place_id", "zoom", "population"])


def place_tile_footprints(spark: SparkSession, tables: str, zoom: int = 12) -> DataFrame:
    """Footprints of the zoom-12 tiles holding a place."""
    tiles = TL.tiles_covering_points(read_table(spark, tables, "places"), zoom)
    return TL.tile_footprints(tiles).select("z", "x", "y", "xmin", "ymin", "xmax", "ymax")


def central_window(df: DataFrame, geom: str = "geom") -> tuple[float, float, float, float]:
    """The middle cell of a 3 x 3 split of a layer's extent (one aggregation over
    the box columns only)."""
    e = df.agg(
        F.min(f"{geom}.bbox.xmin").alias("x0"),
        F.min(f"{geom}.bbox.ymin").alias("y0"),
        F.max(f"{geom}.bbox.xmax").alias("x1"),
        F.max(f"{geom}.bbox.ymax").alias("y1"),
    ).first()
    if e is None or e["x0"] is None:
        return WHOLE_PLANE
    dx = (e["x1"] - e["x0"]) / 3
    dy = (e["y1"] - e["y0"]) / 3
    return (e["x0"] + dx, e["y0"] + dy, e["x0"] + 2 * dx, e["y0"] + 2 * dy)


def buildings_in_central_window(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings whose box meets the central window of the building layer's extent,
    edges included; a box test only, pushed down to the Parquet scan."""
    b = read_table(spark, tables, "buildings")
    return TL.filter_bbox(b, *central_window(b)).select("gid", "building_code", "usage")


def places_by_display_scale(spark: SparkSession, tables: str, min_zoom: int = 12) -> DataFrame:
    """Places whose display scale puts them at zoom ``min_zoom`` or above, with that zoom."""
    p = read_table(spark, tables, "places")
    return TL.filter_by_scale(p, "display_scale", min_zoom, "zoom").select("place_id", "name", "display_scale", "zoom")


def buildings_as_multi(spark: SparkSession, tables: str) -> DataFrame:
    """Building geometries promoted to multi types."""
    b = TR.promote_to_multi(read_table(spark, tables, "buildings"))
    return b.select("gid", F.col("geom.type").alias("type"), F.size("geom.parts").alias("n_parts"))


def places_lambert93(spark: SparkSession, tables: str) -> DataFrame:
    """Places moved from Web Mercator to Lambert-93: the point's coordinates."""
    p = TR.reproject(read_table(spark, tables, "places").select("place_id", "geom"), 2154)
    v = F.col("geom.parts")[0]["rings"][0][0]
    return p.select("place_id", F.col("geom.srid").alias("srid"), v["x"].alias("x"), v["y"].alias("y"))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; the tests compare the jobs with them.

BUILDING_EXTENT_SQL = """
SELECT min(geom.bbox.xmin) AS xmin, min(geom.bbox.ymin) AS ymin, max(geom.bbox.xmax) AS xmax,
       max(geom.bbox.ymax) AS ymax, count(*) AS n_geoms
FROM buildings WHERE geom IS NOT NULL AND len(geom.parts) > 0
"""

BUILDING_MULTIPART_CENSUS_SQL = """
SELECT count(*) FILTER (WHERE len(geom.parts) > 1) AS n_multipart, count(geom) AS n_geoms FROM buildings
"""

BUILDING_GEOMETRY_PROFILE_SQL = """
SELECT geom.type AS type, geom.srid AS srid,
       CASE WHEN geom IS NULL THEN NULL ELSE coalesce(list_bool_or(list_transform(
         flatten(list_transform(geom.parts, lambda p: flatten(p.rings))), lambda v: v.z IS NOT NULL)), false) END AS has_z,
       count(*) AS n
FROM buildings GROUP BY ALL
"""

BUILDING_TYPE_VIOLATIONS_SQL = """
SELECT gid, geom.type AS type, geom.srid AS srid FROM buildings
WHERE geom IS NOT NULL AND (upper(geom.type) IS DISTINCT FROM 'MULTIPOLYGON' OR geom.srid IS DISTINCT FROM 2154)
"""

BUILDING_PARTS_SQL = """
WITH p AS (SELECT gid, height, unnest(geom.parts) AS part, generate_subscripts(geom.parts, 1) AS part_no
           FROM buildings WHERE geom IS NOT NULL)
SELECT gid, CAST(part_no AS INTEGER) AS part_no,
       CASE part.dim WHEN 2 THEN 'POLYGON' WHEN 1 THEN 'LINESTRING' ELSE 'POINT' END AS type,
       CAST(len(flatten(part.rings)) AS INTEGER) AS n_vertices,
       list_min(list_transform(flatten(part.rings), lambda v: v.x)) AS xmin,
       list_min(list_transform(flatten(part.rings), lambda v: v.y)) AS ymin,
       list_max(list_transform(flatten(part.rings), lambda v: v.x)) AS xmax,
       list_max(list_transform(flatten(part.rings), lambda v: v.y)) AS ymax,
       height
FROM p
"""

CABLE_NODES_SQL = """
SELECT cable_id,
       geom.parts[1].rings[1][1].x AS start_x, geom.parts[1].rings[1][1].y AS start_y,
       geom.parts[-1].rings[-1][-1].x AS end_x, geom.parts[-1].rings[-1][-1].y AS end_y,
       CASE WHEN geom IS NULL THEN NULL ELSE coalesce(list_sum(list_transform(
         list_filter(geom.parts, lambda p: p.dim = 1),
         lambda p: coalesce(list_sum(list_transform(p.rings, lambda r: coalesce(list_sum(list_transform(
           range(2, len(r) + 1), lambda i: sqrt((r[i].x - r[i-1].x)^2 + (r[i].y - r[i-1].y)^2))), 0))), 0))), 0) END AS length,
       CASE WHEN geom IS NULL THEN NULL ELSE CAST(coalesce(list_sum(list_transform(geom.parts,
         lambda p: len(flatten(p.rings)))), 0) AS INTEGER) END AS n_vertices
FROM cables
"""

PARCELS_VISIBLE_AT_ZOOM16_SQL = """
WITH a AS (
  SELECT parcel_id,
    CASE WHEN geom IS NULL THEN NULL ELSE coalesce(list_sum(list_transform(
      list_filter(geom.parts, lambda p: p.dim = 2 AND len(p.rings) > 0),
      lambda p: coalesce(list_sum(list_transform(generate_series(1, len(p.rings)),
        lambda k: (CASE WHEN k = 1 THEN 1 ELSE -1 END) * abs(coalesce(list_sum(list_transform(
          range(2, len(p.rings[k])), lambda i:
            (p.rings[k][i].x - p.rings[k][1].x) * (p.rings[k][i+1].y - p.rings[k][1].y)
          - (p.rings[k][i+1].x - p.rings[k][1].x) * (p.rings[k][i].y - p.rings[k][1].y))), 0)) / 2)), 0))), 0) END AS area
  FROM parcels)
SELECT parcel_id, area FROM a
WHERE area IS NULL OR sqrt(area) >= 40075016.6855785 / (256 * pow(2, 16))
"""

CABLES_LABELABLE_AT_ZOOM14_SQL = """
WITH l AS (
  SELECT cable_id, label,
    CASE WHEN geom IS NULL THEN NULL ELSE coalesce(list_sum(list_transform(
      list_filter(geom.parts, lambda p: p.dim = 1),
      lambda p: coalesce(list_sum(list_transform(p.rings, lambda r: coalesce(list_sum(list_transform(
        range(2, len(r) + 1), lambda i: sqrt((r[i].x - r[i-1].x)^2 + (r[i].y - r[i-1].y)^2))), 0))), 0))), 0) END AS length
  FROM cables)
SELECT cable_id, label, length FROM l
WHERE length = 0 OR (length(label) >= 1 AND length(label) <= length / pow(2, 20 - 14))
"""

PLACE_LABELS_SQL = """
WITH c AS (
  SELECT place_id, name, class, population,
         round_even((geom.parts[1].rings[1][1].x - 5000.0) / 10000.0, 0) * 10000.0 + 5000.0 AS cell_x,
         round_even((geom.parts[1].rings[1][1].y - 5000.0) / 10000.0, 0) * 10000.0 + 5000.0 AS cell_y
  FROM places WHERE geom IS NOT NULL AND len(geom.parts) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY cell_x, cell_y
                ORDER BY population DESC NULLS FIRST, place_id) AS rn FROM c)
SELECT place_id, name, class, population, cell_x, cell_y FROM r WHERE rn = 1
ORDER BY population DESC NULLS FIRST, place_id
"""

PLACE_LABEL_RANKS_SQL = """
WITH c AS (
  SELECT place_id, population,
         round_even((geom.parts[1].rings[1][1].x - 5000.0) / 10000.0, 0) * 10000.0 + 5000.0 AS cell_x,
         round_even((geom.parts[1].rings[1][1].y - 5000.0) / 10000.0, 0) * 10000.0 + 5000.0 AS cell_y
  FROM places WHERE geom IS NOT NULL AND len(geom.parts) > 0)
SELECT place_id, cell_x, cell_y,
       CAST(rank() OVER (PARTITION BY cell_x, cell_y ORDER BY population DESC NULLS FIRST) AS INTEGER) AS rank
FROM c
"""

PLACE_LABELS_ZOOM10_SQL = """
WITH z AS (
  SELECT *, CASE WHEN display_scale > 0 AND display_scale <= 600000000
                 THEN CAST(round(log2(559082264.028 / display_scale)) AS INTEGER) END AS zoom
  FROM places WHERE geom IS NOT NULL AND len(geom.parts) > 0),
c AS (
  SELECT place_id, zoom, population,
         round_even((geom.parts[1].rings[1][1].x - (64 * 40075016.6855785 / (256 * 1024)) / 2) / (64 * 40075016.6855785 / (256 * 1024)), 0) * (64 * 40075016.6855785 / (256 * 1024))
           + (64 * 40075016.6855785 / (256 * 1024)) / 2 AS cell_x,
         round_even((geom.parts[1].rings[1][1].y - (64 * 40075016.6855785 / (256 * 1024)) / 2) / (64 * 40075016.6855785 / (256 * 1024)), 0) * (64 * 40075016.6855785 / (256 * 1024))
           + (64 * 40075016.6855785 / (256 * 1024)) / 2 AS cell_y
  FROM z WHERE zoom >= 10),
r AS (SELECT *, row_number() OVER (PARTITION BY cell_x, cell_y
                ORDER BY population DESC NULLS FIRST, place_id) AS rn FROM c)
SELECT place_id, zoom, population, cell_x, cell_y FROM r WHERE rn = 1
ORDER BY population DESC NULLS FIRST, place_id
"""

PLACE_TILE_FOOTPRINTS_SQL = """
WITH t AS (
  SELECT DISTINCT 12 AS z,
         CAST(floor((geom.parts[1].rings[1][1].x + 20037508.34) / (2 * 20037508.34 / 4096)) AS INTEGER) AS x,
         CAST(floor((20037508.34 - geom.parts[1].rings[1][1].y) / (2 * 20037508.34 / 4096)) AS INTEGER) AS y
  FROM places WHERE geom IS NOT NULL AND len(geom.parts) > 0)
SELECT z, x, y, -20037508.34 + x * (2 * 20037508.34 / 4096) AS xmin,
       20037508.34 - y * (2 * 20037508.34 / 4096) - (2 * 20037508.34 / 4096) AS ymin,
       -20037508.34 + x * (2 * 20037508.34 / 4096) + (2 * 20037508.34 / 4096) AS xmax,
       20037508.34 - y * (2 * 20037508.34 / 4096) AS ymax
FROM t
"""


BUILDINGS_IN_CENTRAL_WINDOW_SQL = """
WITH e AS (
    SELECT min(geom.bbox.xmin) AS x0, min(geom.bbox.ymin) AS y0, max(geom.bbox.xmax) AS x1, max(geom.bbox.ymax) AS y1
    FROM buildings
), w AS (
    SELECT x0 + (x1 - x0) / 3 AS wx0, y0 + (y1 - y0) / 3 AS wy0,
           x0 + 2 * ((x1 - x0) / 3) AS wx1, y0 + 2 * ((y1 - y0) / 3) AS wy1
    FROM e
)
SELECT gid, building_code, usage
FROM buildings, w
WHERE geom.bbox.xmax >= wx0 AND geom.bbox.xmin <= wx1 AND geom.bbox.ymax >= wy0 AND geom.bbox.ymin <= wy1
"""

PLACES_BY_DISPLAY_SCALE_SQL = """
SELECT place_id, name, display_scale, CAST(round(log2(559082264.028 / display_scale)) AS INTEGER) AS zoom
FROM places
WHERE display_scale > 0 AND display_scale <= 6e8 AND round(log2(559082264.028 / display_scale)) >= 12
"""

BUILDINGS_AS_MULTI_SQL = """
SELECT gid,
       CASE upper(geom.type) WHEN 'POINT' THEN 'MULTIPOINT' WHEN 'LINESTRING' THEN 'MULTILINESTRING'
            WHEN 'POLYGON' THEN 'MULTIPOLYGON' ELSE upper(geom.type) END AS type,
       len(geom.parts) AS n_parts
FROM buildings
"""
