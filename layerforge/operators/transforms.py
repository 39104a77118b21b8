"""Per-feature layer transforms and layer profiles built from native expressions.

These are narrow projections (or one aggregation for the profiles): no
shuffle beyond the final partial/final aggregate, no Python, and the box of
every output geometry is recomputed in the same projection chain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerforge.functions import geometry as G


def _g(geom: str) -> str:
    return G.col_sql(geom)


def points_from_lonlat(df: DataFrame, lon: str, lat: str, srid: int = 4326, out: str = "geom") -> DataFrame:
    """Point layer from two columns, x = longitude; NULL when either is NULL."""
    return df.withColumn(out, F.expr(G.point_sql(G.col_sql(lon), G.col_sql(lat), str(int(srid)))))


def force_2d(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Every z set to NULL; everything else unchanged."""
    g = _g(geom)
    parts = (
        f"transform({g}.parts, p_2 -> named_struct('dim', p_2.dim, 'rings', transform(p_2.rings, r_2 -> "
        f"transform(r_2, v_2 -> named_struct('x', v_2.x, 'y', v_2.y, 'z', CAST(NULL AS DOUBLE))))))"
    )
    return df.withColumn(geom, F.expr(f"if({g} IS NULL, NULL, named_struct('type', {g}.type, 'srid', {g}.srid, 'bbox', {g}.bbox, 'parts', {parts}))"))


def set_srid(df: DataFrame, srid: int, geom: str = "geom") -> DataFrame:
    """Relabel the SRID without moving coordinates; NULL stays NULL."""
    return df.withColumn(geom, F.when(F.col(geom).isNotNull(), F.col(geom).withField("srid", F.lit(int(srid)))))


def reproject(df: DataFrame, srid: int, geom: str = "geom") -> DataFrame:
    """Move every vertex to SRID 2154, 3857 or 4326 from whichever of them each row has."""
    return G.reproject(df, srid, geom)


def promote_to_multi(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Single types become multi types; multi types and collections are unchanged."""
    g = _g(geom)
    return df.withColumn(geom, F.when(F.col(geom).isNotNull(), F.col(geom).withField("type", F.expr(G.multi_type_sql(f"{g}.type")))))


def explode_parts(df: DataFrame, geom: str = "geom", keep: list[str] | None = None) -> DataFrame:
    """One row per part of each non-NULL, non-empty geometry, in part order.

    Adds part_no (1-based), part (the part struct), type (by the part's
    dimension), n_vertices and the part's box; NULL and empty give no row.
    """
    cols = keep if keep is not None else [c for c in df.columns if c != geom]
    g = _g(geom)
    exploded = df.select(*cols, F.col(f"{geom}.srid").alias("_srid"), F.posexplode(F.col(f"{geom}.parts")).alias("_pos", "part"))
    box = G.bbox_of_vertices_sql("flatten(part.rings)")
    del g
    return exploded.select(
        *cols,
        (F.col("_pos") + 1).cast("int").alias("part_no"),
        "part",
        F.col("_srid").alias("srid"),
        F.expr(G.single_type_sql("part.dim")).alias("type"),
        F.expr("aggregate(part.rings, 0, (a_e, r_e) -> a_e + size(r_e))").alias("n_vertices"),
        F.expr(box).alias("part_bbox"),
    )


def part_geometry(part: str = "part", srid: str = "srid") -> Column:
    """A single geometry from an exploded part column and an SRID column."""
    p = G.col_sql(part)
    return F.expr(
        f"named_struct('type', {G.single_type_sql(f'{p}.dim')}, 'srid', {G.col_sql(srid)}, "
        f"'bbox', {G.bbox_of_vertices_sql(f'flatten({p}.rings)')}, 'parts', array({p}))"
    )


def first_part(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Part 1 as a single geometry; single types unchanged; NULL and empty give NULL."""
    g = _g(geom)
    single = f"upper({g}.type) IN ('POINT', 'LINESTRING', 'POLYGON')"
    first = G.single_from_part_sql(g, f"get({g}.parts, 0)")
    return df.withColumn(geom, F.expr(f"if({g} IS NULL OR size({g}.parts) = 0, NULL, if({single}, {g}, {first}))"))


def largest_part(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Reduce each geometry to its largest part.

    Single types pass through (part_no 1). Otherwise the polygon part of
    largest area, else the longest line part, else the first part; ties go to
    the earliest. Adds part_no and area (of the result); NULL and empty give
    NULL.
    """
    g = _g(geom)
    scored = (
        f"transform({g}.parts, (p_l, i_l) -> named_struct("
        f"'cls', CASE p_l.dim WHEN 2 THEN 2 WHEN 1 THEN 1 ELSE 0 END, "
        f"'measure', CASE p_l.dim WHEN 2 THEN {G.part_area_sql('p_l')} WHEN 1 THEN {G.part_length_sql('p_l')} ELSE 0D END, "
        f"'neg_pos', -i_l, 'part', p_l))"
    )
    tmp = "_largest"
    out = df.withColumn(tmp, F.expr(f"if({g} IS NULL OR size({g}.parts) = 0, NULL, array_max({scored}))"))
    single = f"upper({g}.type) IN ('POINT', 'LINESTRING', 'POLYGON')"
    t = G.col_sql(tmp)
    return (
        out.withColumn("part_no", F.expr(f"if({t} IS NULL, NULL, if({single}, 1, 1 - {t}.neg_pos))"))
        .withColumn(geom, F.expr(f"if({t} IS NULL, NULL, if({single}, {g}, {G.single_from_part_sql(g, f'{t}.part')}))"))
        .withColumn("area", F.expr(f"if({g} IS NULL, NULL, {G.area_sql(g)})"))
        .drop(tmp)
    )


def add_centroids(df: DataFrame, geom: str = "geom", out: str = "centroid") -> DataFrame:
    """Centroid weighted by area, else length, else vertex count; NULL for NULL and empty."""
    return G.with_centroid(df, geom, out)


def add_line_nodes(df: DataFrame, geom: str = "geom") -> DataFrame:
    """start_x/y (first vertex of the first part), end_x/y (last vertex of the last
    part), length of the line parts and the vertex count."""
    g = _g(geom)
    first = G.first_vertex_sql(g)
    last = G.last_vertex_sql(g)
    nonempty = f"({g} IS NOT NULL AND size({g}.parts) > 0)"
    return df.withColumns(
        {
            "start_x": F.expr(f"if({nonempty}, {first}.x, NULL)"),
            "start_y": F.expr(f"if({nonempty}, {first}.y, NULL)"),
            "end_x": F.expr(f"if({nonempty}, {last}.x, NULL)"),
            "end_y": F.expr(f"if({nonempty}, {last}.y, NULL)"),
            "length": F.expr(G.line_length_sql(g)),
            "n_vertices": F.expr(G.n_vertices_sql(g)),
        }
    )


def add_bounds(df: DataFrame, srid: int | None = None, geom: str = "geom", out: str = "bounds") -> DataFrame:
    """[xmin, ymin, xmax, ymax] per feature, after reprojection to ``srid`` if given."""
    moved = G.reproject(df.withColumn("_bounds_geom", F.col(geom)), srid, "_bounds_geom") if srid else df.withColumn(
        "_bounds_geom", G.e(G.with_bbox_sql(_g(geom)))
    )
    b = "_bounds_geom.bbox"
    return moved.withColumn(
        out, F.when(F.col(b).isNotNull(), F.array(F.col(f"{b}.xmin"), F.col(f"{b}.ymin"), F.col(f"{b}.xmax"), F.col(f"{b}.ymax")))
    ).drop("_bounds_geom")


def mercator_scale(y: Column) -> Column:
    """1 / cos(latitude) of a Web Mercator y: cosh(y / R)."""
    return F.cosh(y / F.lit(G.EARTH_RADIUS))


def disc(x: str, y: str, radius: str, srid: int, sides: int = 64) -> Column:
    """A POLYGON inscribed in the circle around (x, y), all given as SQL; NULL if one of them is.

    With 64 sides it covers 99.8% of the circle.
    """
    angle = f"(i % {sides}) * {2 * math.pi / sides!r}D"
    ring = f"transform(sequence(0, {sides}), i -> named_struct('x', {x} + {radius} * cos({angle}), 'y', {y} + {radius} * sin({angle}), 'z', CAST(NULL AS DOUBLE)))"
    box = f"named_struct('xmin', {x} - {radius}, 'ymin', {y} - {radius}, 'xmax', {x} + {radius}, 'ymax', {y} + {radius})"
    shape = f"named_struct('type', 'POLYGON', 'srid', {srid}, 'bbox', {box}, 'parts', array(named_struct('dim', 2, 'rings', array({ring}))))"
    return F.expr(f"if({x} + {y} + {radius} IS NULL, NULL, {shape})")


def mercator_lengths(df: DataFrame, geom: str = "geom", out: str = "ground_length", source_srid: int | None = None) -> DataFrame:
    """Ground length per feature: planar Web Mercator length times cos(latitude of
    the length-weighted centroid). Features in another SRID are reprojected first;
    ``source_srid`` overrides the per-row SRID."""
    moved = df.withColumn("_m_geom", F.col(geom))
    if source_srid is not None:
        moved = moved.withColumn("_m_geom", F.col("_m_geom").withField("srid", F.lit(int(source_srid))))
    moved = G.reproject(moved, 3857, "_m_geom")
    moved = G.with_line_centroid(moved, "_m_geom", "_m_c")
    length = F.expr(G.line_length_sql("_m_geom"))
    ground = F.when(F.col("_m_c").isNotNull(), length / mercator_scale(F.col("_m_c.y"))).otherwise(F.lit(0.0))
    return moved.withColumn(out, ground).drop("_m_geom", "_m_c")


def layer_extent(df: DataFrame, by: list[str] | None = None, geom: str = "geom") -> DataFrame:
    """Box around every non-NULL, non-empty geometry, and how many were counted."""
    b = f"{geom}.bbox"
    counted = F.col(geom).isNotNull() & (F.size(F.col(f"{geom}.parts")) > 0)
    return df.where(counted).groupBy(*(by or [])).agg(
        F.min(f"{b}.xmin").alias("xmin"),
        F.min(f"{b}.ymin").alias("ymin"),
        F.max(f"{b}.xmax").alias("xmax"),
        F.max(f"{b}.ymax").alias("ymax"),
        F.count(F.lit(1)).alias("n_geoms"),
    )


def multipart_census(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Geometries with more than one part, and non-NULL geometries (empty included)."""
    return df.agg(
        F.count_if(F.coalesce(F.size(F.col(f"{geom}.parts")) > 1, F.lit(False))).alias("n_multipart"),
        F.count(F.col(geom)).alias("n_geoms"),
    )


def profile_geometry(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Geometry types, SRIDs and Z presence with counts; NULL geometries form one group."""
    g = _g(geom)
    return (
        df.select(
            F.col(f"{geom}.type").alias("type"),
            F.col(f"{geom}.srid").alias("srid"),
            F.expr(f"if({g} IS NULL, NULL, {G.has_z_sql(g)})").alias("has_z"),
        )
        .groupBy("type", "srid", "has_z")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def geometry_type_violations(df: DataFrame, type_name: str | None, srid: int | None, geom: str = "geom") -> DataFrame:
    """Rows whose non-NULL geometry has another type (case-insensitive) or SRID."""
    bad = F.lit(False)
    if type_name is not None:
        bad = bad | ~F.coalesce(F.upper(F.col(f"{geom}.type")) == F.lit(type_name.upper()), F.lit(False))
    if srid is not None:
        bad = bad | ~F.coalesce(F.col(f"{geom}.srid") == F.lit(int(srid)), F.lit(False))
    return df.where(F.col(geom).isNotNull() & bad)


def enforce_geometry_type(
    df: DataFrame, type_name: str | None, srid: int | None, on_error: str = "table", geom: str = "geom"
) -> DataFrame:
    """Violations of a required type and SRID.

    ``on_error='table'`` returns the violating rows; ``'fail'`` returns the
    layer with a check that fails the job at the first violation.
    """
    if on_error == "fail":
        ok = F.col(geom).isNull()
        if type_name is not None:
            ok = ok | (F.upper(F.col(f"{geom}.type")) == F.lit(type_name.upper()))
        cond = ok
        if srid is not None:
            cond = F.col(geom).isNull() | (cond & (F.col(f"{geom}.srid") == F.lit(int(srid))))
        # a filter, which no column pruning removes
        return df.where(F.when(F.coalesce(cond, F.lit(False)), F.lit(True)).otherwise(F.raise_error(F.lit("geometry type or SRID violation")).cast("boolean")))
    return geometry_type_violations(df, type_name, srid, geom)


def sieve_rings_input(df: DataFrame, min_area: float, geom: str = "geom") -> DataFrame:
    """Keep only rings with absolute area strictly above ``min_area`` (adds n_rings).

    Each ring is judged on its own; the kept rings are read with the even-odd
    rule by the repair that follows (see quality.sieve_rings).
    """
    g = _g(geom)
    kept = (
        f"filter(transform({g}.parts, p_k -> named_struct('dim', p_k.dim, 'rings', "
        f"filter(p_k.rings, r_k -> p_k.dim = 2 AND {G.ring_abs_area_sql('r_k', 'i_k')} > {float(min_area)!r}D))), "
        f"q_k -> q_k.dim = 2 AND size(q_k.rings) > 0)"
    )
    out = df.withColumn("_kept_parts", F.expr(f"if({g} IS NULL, NULL, {kept})"))
    return out.withColumn(
        "n_rings", F.expr("aggregate(_kept_parts, 0, (a_k, p_q) -> a_k + size(p_q.rings))")
    ).withColumn(
        geom,
        F.expr(
            f"if({g} IS NULL OR size(_kept_parts) = 0, NULL, named_struct('type', 'MULTIPOLYGON', 'srid', {g}.srid, "
            f"'bbox', {g}.bbox, 'parts', _kept_parts))"
        ),
    ).drop("_kept_parts")


def build_arcs(routes: DataFrame, p0: tuple[str, str], p1: tuple[str, str], p2: tuple[str, str], srid: str, segments_per_quadrant: int = 32) -> DataFrame:
    """Circular arc lines through three points, from the first to the last.

    Adds radius, center_x, center_y (NULL for collinear points, which give the
    straight line p0, p1, p2) and ``geom``, a LINESTRING drawn with
    ``segments_per_quadrant`` segments per quarter circle and ending exactly on
    p2.
    """
    (x0, y0), (x1, y1), (x2, y2) = [(F.col(a), F.col(b)) for a, b in (p0, p1, p2)]
    ax, ay = x1 - x0, y1 - y0
    bx, by = x2 - x0, y2 - y0
    d = F.lit(2.0) * (ax * by - ay * bx)
    scale = F.greatest(F.abs(ax) + F.abs(ay), F.abs(bx) + F.abs(by))
    collinear = F.abs(d) <= F.lit(1e-12) * scale * scale
    ux = (by * (ax * ax + ay * ay) - ay * (bx * bx + by * by)) / d
    uy = (ax * (bx * bx + by * by) - bx * (ax * ax + ay * ay)) / d
    out = routes.withColumns(
        {
            "_collinear": collinear,
            "center_x": F.when(~collinear, x0 + ux),
            "center_y": F.when(~collinear, y0 + uy),
            "radius": F.when(~collinear, F.hypot(ux, uy)),
        }
    )
    step = 3.141592653589793 / (2 * segments_per_quadrant)
    cx, cy = F.col("center_x"), F.col("center_y")
    a0 = F.atan2(y0 - cy, x0 - cx)
    a1 = F.atan2(y1 - cy, x1 - cx)
    a2 = F.atan2(y2 - cy, x2 - cx)
    two_pi = F.lit(2 * 3.141592653589793)
    ccw_02 = F.pmod(a2 - a0, two_pi)
    ccw_01 = F.pmod(a1 - a0, two_pi)
    ccw = ccw_01 < ccw_02
    sweep = F.when(ccw, ccw_02).otherwise(two_pi - ccw_02)
    out = out.withColumns({"_a0": a0, "_dir": F.when(ccw, F.lit(1.0)).otherwise(F.lit(-1.0)), "_sweep": sweep})
    out = out.withColumn("_nseg", F.greatest(F.ceil(F.col("_sweep") / F.lit(step)), F.lit(1)).cast("int"))
    vertex = "named_struct('x', {x}, 'y', {y}, 'z', CAST(NULL AS DOUBLE))"
    arc = (
        f"transform(sequence(0, _nseg), k_a -> if(k_a = _nseg, {vertex.format(x=G.col_sql(p2[0]), y=G.col_sql(p2[1]))}, "
        f"{vertex.format(x='center_x + radius * cos(_a0 + _dir * _sweep * k_a / _nseg)', y='center_y + radius * sin(_a0 + _dir * _sweep * k_a / _nseg)')}))"
    )
    straight = "array(" + ", ".join(vertex.format(x=G.col_sql(a), y=G.col_sql(b)) for a, b in (p0, p1, p2)) + ")"
    line = f"if(_collinear, {straight}, {arc})"
    out = out.withColumn(
        "geom",
        F.expr(
            f"named_struct('type', 'LINESTRING', 'srid', CAST({G.col_sql(srid)} AS INT), "
            f"'bbox', CAST(NULL AS struct<xmin:double,ymin:double,xmax:double,ymax:double>), "
            f"'parts', array(named_struct('dim', 1, 'rings', array({line}))))"
        ),
    )
    return G.set_bbox(out, "geom").drop("_collinear", "_a0", "_dir", "_sweep", "_nseg")
