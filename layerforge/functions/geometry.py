"""Native Spark expressions over the layer geometry struct.

A geometry is one struct column::

    struct<type: string, srid: int,
           bbox: struct<xmin, ymin, xmax, ymax: double>,
           parts: array<struct<dim: int, rings: array<array<struct<x, y, z: double>>>>>>

``type`` is upper case. ``dim`` is 0 (point), 1 (line) or 2 (polygon) per part, so
a collection is a list of mixed parts. Ring 0 of a polygon part is its shell and
the others are holes; a line part has one ring, a point part one ring of one
vertex. An empty geometry has no parts and a NULL ``bbox``; a NULL geometry is
NULL. ``z`` is nullable.

Everything here builds Catalyst expressions (higher-order functions over the
nested arrays), so measuring, boxing and reprojecting run inside the executor
JVM without Python. The builders take SQL text for the geometry column, which
lets them nest inside each other's lambdas; :func:`col_sql` quotes a plain
column name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

GEOM_DDL = (
    "struct<type:string,srid:int,"
    "bbox:struct<xmin:double,ymin:double,xmax:double,ymax:double>,"
    "parts:array<struct<dim:int,rings:array<array<struct<x:double,y:double,z:double>>>>>>"
)
VERTEX_TYPE = StructType([StructField(n, DoubleType()) for n in ("x", "y", "z")])
BBOX_TYPE = StructType([StructField(n, DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])
PART_TYPE = StructType(
    [StructField("dim", IntegerType()), StructField("rings", ArrayType(ArrayType(VERTEX_TYPE)))]
)
GEOM_TYPE: StructType = StructType(
    [
        StructField("type", StringType()),
        StructField("srid", IntegerType()),
        StructField("bbox", BBOX_TYPE),
        StructField("parts", ArrayType(PART_TYPE)),
    ]
)
VERTEX_DDL = "struct<x:double,y:double,z:double>"
PART_DDL = "struct<dim:int,rings:array<array<struct<x:double,y:double,z:double>>>>"

# Web Mercator sphere radius and the constants used for tile pixel sizes.
EARTH_RADIUS = 6378137.0
EQUATOR_LENGTH = 40075016.6855785
MERCATOR_HALF_WORLD = 20037508.34


def col_sql(name: str) -> str:
    """SQL text for a top-level column, back-quoted."""
    return "`" + name.replace("`", "``") + "`"


def e(sql: str) -> Column:
    return F.expr(sql)


# ---------------------------------------------------------------- vertices


def vertices_sql(g: str) -> str:
    """Every vertex of every ring of every part, in order."""
    return f"flatten(transform({g}.parts, p_v -> flatten(p_v.rings)))"


def n_vertices_sql(g: str) -> str:
    return f"aggregate({g}.parts, 0, (a_nv, p_nv) -> a_nv + aggregate(p_nv.rings, 0, (b_nv, r_nv) -> b_nv + size(r_nv)))"


def part_vertices_sql(p: str) -> str:
    return f"flatten({p}.rings)"


def bbox_of_vertices_sql(vs: str) -> str:
    """Box of a vertex array in one pass; NULL when there is no vertex."""
    return (
        f"aggregate({vs}, named_struct('xmin', double('inf'), 'ymin', double('inf'), "
        f"'xmax', double('-inf'), 'ymax', double('-inf')), "
        f"(b_b, v_b) -> named_struct('xmin', least(b_b.xmin, v_b.x), 'ymin', least(b_b.ymin, v_b.y), "
        f"'xmax', greatest(b_b.xmax, v_b.x), 'ymax', greatest(b_b.ymax, v_b.y)), "
        f"b_f -> if(b_f.xmin > b_f.xmax, CAST(NULL AS struct<xmin:double,ymin:double,xmax:double,ymax:double>), b_f))"
    )


def with_bbox_sql(g: str) -> str:
    """The geometry with its box recomputed from its vertices."""
    return f"if({g} IS NULL, NULL, named_struct('type', {g}.type, 'srid', {g}.srid, 'bbox', {bbox_of_vertices_sql(vertices_sql(g))}, 'parts', {g}.parts))"


def first_vertex_sql(g: str) -> str:
    return f"get(get(get({g}.parts, 0).rings, 0), 0)"


def last_vertex_sql(g: str) -> str:
    return (
        f"element_at(element_at(element_at({g}.parts, -1).rings, -1), -1)"
    )


def is_empty_sql(g: str) -> str:
    return f"(size({g}.parts) = 0)"


def has_z_sql(g: str) -> str:
    return f"exists({vertices_sql(g)}, v_z -> v_z.z IS NOT NULL)"


# ---------------------------------------------------------------- measures


def ring_area2_sql(r: str, lv: str = "i_a") -> str:
    """Twice the signed shoelace area of a ring (counter-clockwise positive).

    A fan from vertex 0 keeps the products small for projected coordinates and
    closes an unclosed ring implicitly.
    """
    o = f"get({r}, 0)"
    return (
        f"if(size({r}) < 3, 0D, aggregate(sequence(1, size({r}) - 2), 0D, "
        f"(acc_{lv}, {lv}) -> acc_{lv} + (get({r}, {lv}).x - {o}.x) * (get({r}, {lv} + 1).y - {o}.y) "
        f"- (get({r}, {lv} + 1).x - {o}.x) * (get({r}, {lv}).y - {o}.y)))"
    )


def ring_abs_area_sql(r: str, lv: str = "i_a") -> str:
    return f"abs({ring_area2_sql(r, lv)}) / 2D"


def part_area_sql(p: str) -> str:
    """Shell area minus hole areas for a polygon part, 0 for other parts."""
    return (
        f"if({p}.dim = 2 AND size({p}.rings) > 0, "
        f"{ring_abs_area_sql(f'get({p}.rings, 0)', 'i_s')} - "
        f"aggregate(slice({p}.rings, 2, greatest(size({p}.rings) - 1, 0)), 0D, "
        f"(acc_h, r_h) -> acc_h + {ring_abs_area_sql('r_h', 'i_h')}), 0D)"
    )


def area_sql(g: str) -> str:
    """Planar area: per polygon part, |shell| minus |holes|, summed. NULL for NULL."""
    return f"aggregate({g}.parts, 0D, (acc_pa, p_pa) -> acc_pa + {part_area_sql('p_pa')})"


def ring_length_sql(r: str, lv: str = "i_l") -> str:
    return (
        f"if(size({r}) < 2, 0D, aggregate(sequence(1, size({r}) - 1), 0D, "
        f"(acc_{lv}, {lv}) -> acc_{lv} + hypot(get({r}, {lv}).x - get({r}, {lv} - 1).x, "
        f"get({r}, {lv}).y - get({r}, {lv} - 1).y)))"
    )


def part_length_sql(p: str) -> str:
    return f"aggregate({p}.rings, 0D, (acc_rl, r_rl) -> acc_rl + {ring_length_sql('r_rl')})"


def line_length_sql(g: str) -> str:
    """Planar length of the line parts only; polygons and points count 0."""
    return f"aggregate(filter({g}.parts, p_ll -> p_ll.dim = 1), 0D, (acc_ll, p_ll2) -> acc_ll + {part_length_sql('p_ll2')})"


def area(g: str = "geom") -> Column:
    return e(area_sql(col_sql(g)))


def line_length(g: str = "geom") -> Column:
    return e(line_length_sql(col_sql(g)))


def n_vertices(g: str = "geom") -> Column:
    return e(n_vertices_sql(col_sql(g)))


# ---------------------------------------------------------------- centroid


def _ring_moments_sql(r: str, ox: str, oy: str, lv: str) -> str:
    """struct(a2, mx, my): twice the signed area and its first moments (relative to ox, oy)."""
    v0 = f"get({r}, 0)"
    vi = f"get({r}, {lv})"
    vj = f"get({r}, {lv} + 1)"
    cross = f"(({vi}.x - {v0}.x) * ({vj}.y - {v0}.y) - ({vj}.x - {v0}.x) * ({vi}.y - {v0}.y))"
    sx = f"(({v0}.x - {ox}) + ({vi}.x - {ox}) + ({vj}.x - {ox}))"
    sy = f"(({v0}.y - {oy}) + ({vi}.y - {oy}) + ({vj}.y - {oy}))"
    zero = "named_struct('a2', 0D, 'mx', 0D, 'my', 0D)"
    return (
        f"if(size({r}) < 3, {zero}, aggregate(sequence(1, size({r}) - 2), {zero}, "
        f"(m_{lv}, {lv}) -> named_struct('a2', m_{lv}.a2 + {cross}, "
        f"'mx', m_{lv}.mx + {cross} * {sx} / 3D, 'my', m_{lv}.my + {cross} * {sy} / 3D)))"
    )


def _moments_sql(g: str) -> str:
    """Area, segment and vertex moments of ``g`` relative to its first vertex, as one struct."""
    o = first_vertex_sql(g)
    ox, oy = f"{o}.x", f"{o}.y"
    zero = "named_struct('a2', 0D, 'mx', 0D, 'my', 0D)"
    parts_m = (
        f"transform(filter({g}.parts, p_f -> p_f.dim = 2 AND size(p_f.rings) > 0), p_c -> named_struct("
        f"'s', signum({ring_area2_sql('get(p_c.rings, 0)', 'i_cs')}), "
        f"'ms', transform(p_c.rings, r_c -> {_ring_moments_sql('r_c', ox, oy, 'i_c')})))"
    )
    area_m = (
        f"aggregate(flatten(transform({parts_m}, q_m -> transform(q_m.ms, m_m -> named_struct("
        f"'a2', q_m.s * m_m.a2, 'mx', q_m.s * m_m.mx, 'my', q_m.s * m_m.my)))), {zero}, "
        f"(acc_m, n_m) -> named_struct('a2', acc_m.a2 + n_m.a2, 'mx', acc_m.mx + n_m.mx, 'my', acc_m.my + n_m.my))"
    )
    return (
        f"named_struct('ox', {ox}, 'oy', {oy}, 'area', {area_m}, "
        f"'line', {_segment_moments_sql(g, ox, oy, 'true')}, "
        f"'pts', aggregate({vertices_sql(g)}, named_struct('n', 0D, 'mx', 0D, 'my', 0D), (m_v, v_c) -> "
        f"named_struct('n', m_v.n + 1D, 'mx', m_v.mx + (v_c.x - {ox}), 'my', m_v.my + (v_c.y - {oy}))))"
    )


def _segment_moments_sql(g: str, ox: str, oy: str, part_filter: str) -> str:
    seg = (
        f"flatten(transform(flatten(transform(filter({g}.parts, p_q -> {part_filter}), p_s -> p_s.rings)), r_s -> "
        f"if(size(r_s) < 2, array(), transform(sequence(1, size(r_s) - 1), i_s2 -> named_struct("
        f"'len', hypot(get(r_s, i_s2).x - get(r_s, i_s2 - 1).x, get(r_s, i_s2).y - get(r_s, i_s2 - 1).y), "
        f"'mx', (get(r_s, i_s2).x + get(r_s, i_s2 - 1).x) / 2D - {ox}, "
        f"'my', (get(r_s, i_s2).y + get(r_s, i_s2 - 1).y) / 2D - {oy})))))"
    )
    return (
        f"aggregate({seg}, named_struct('l', 0D, 'mx', 0D, 'my', 0D), (m_l, s_l) -> named_struct("
        f"'l', m_l.l + s_l.len, 'mx', m_l.mx + s_l.len * s_l.mx, 'my', m_l.my + s_l.len * s_l.my))"
    )


def with_centroid(df, geom: str = "geom", out: str = "centroid"):
    """Add ``out`` = struct<x, y>, the centroid of ``geom``.

    Area-weighted over polygon parts (holes subtract, because each ring's signed
    area is taken relative to the orientation of its part's shell); if that area
    is 0, length-weighted over all segments; if the length is also 0, the mean
    vertex. NULL for NULL and empty geometries. The moments are computed in one
    projection and combined in the next.
    """
    g = col_sql(geom)
    tmp = f"__{out}_moments"
    m = col_sql(tmp)
    df = df.withColumn(tmp, e(f"if({g} IS NULL OR size({g}.parts) = 0, NULL, {_moments_sql(g)})"))
    return df.withColumn(
        out,
        e(
            f"CASE WHEN {m} IS NULL THEN CAST(NULL AS struct<x:double,y:double>) "
            f"WHEN {m}.area.a2 != 0D THEN named_struct('x', {m}.ox + {m}.area.mx / {m}.area.a2, 'y', {m}.oy + {m}.area.my / {m}.area.a2) "
            f"WHEN {m}.line.l > 0D THEN named_struct('x', {m}.ox + {m}.line.mx / {m}.line.l, 'y', {m}.oy + {m}.line.my / {m}.line.l) "
            f"ELSE named_struct('x', {m}.ox + {m}.pts.mx / {m}.pts.n, 'y', {m}.oy + {m}.pts.my / {m}.pts.n) END"
        ),
    ).drop(tmp)


def with_line_centroid(df, geom: str = "geom", out: str = "centroid"):
    """Add ``out``: the length-weighted centroid of the line parts' segments, NULL without length."""
    g = col_sql(geom)
    tmp = f"__{out}_lmoments"
    m = col_sql(tmp)
    o = first_vertex_sql(g)
    df = df.withColumn(
        tmp,
        e(
            f"if({g} IS NULL OR size({g}.parts) = 0, NULL, named_struct('ox', {o}.x, 'oy', {o}.y, "
            f"'line', {_segment_moments_sql(g, f'{o}.x', f'{o}.y', 'p_q.dim = 1')}))"
        ),
    )
    return df.withColumn(
        out,
        e(
            f"if({m} IS NULL OR {m}.line.l <= 0D, CAST(NULL AS struct<x:double,y:double>), "
            f"named_struct('x', {m}.ox + {m}.line.mx / {m}.line.l, 'y', {m}.oy + {m}.line.my / {m}.line.l))"
        ),
    ).drop(tmp)


# ---------------------------------------------------------------- constructors


def point_sql(x: str, y: str, srid: str) -> str:
    """A POINT geometry from two numeric expressions; NULL if either is NULL."""
    return (
        f"if(({x}) IS NULL OR ({y}) IS NULL, CAST(NULL AS {GEOM_DDL}), named_struct("
        f"'type', 'POINT', 'srid', CAST({srid} AS INT), "
        f"'bbox', named_struct('xmin', CAST({x} AS DOUBLE), 'ymin', CAST({y} AS DOUBLE), 'xmax', CAST({x} AS DOUBLE), 'ymax', CAST({y} AS DOUBLE)), "
        f"'parts', array(named_struct('dim', 0, 'rings', array(array(named_struct('x', CAST({x} AS DOUBLE), 'y', CAST({y} AS DOUBLE), 'z', CAST(NULL AS DOUBLE))))))))"
    )


def single_type_sql(dim: str) -> str:
    return f"CASE {dim} WHEN 2 THEN 'POLYGON' WHEN 1 THEN 'LINESTRING' ELSE 'POINT' END"


def single_from_part_sql(g: str, p: str) -> str:
    """A single geometry made of one part of ``g``."""
    return (
        f"named_struct('type', {single_type_sql(f'{p}.dim')}, 'srid', {g}.srid, "
        f"'bbox', {bbox_of_vertices_sql(part_vertices_sql(p))}, 'parts', array({p}))"
    )


def multi_type_sql(t: str) -> str:
    """Upper-case multi type for a single type; multi types and collections unchanged."""
    return (
        f"CASE upper({t}) WHEN 'POINT' THEN 'MULTIPOINT' WHEN 'LINESTRING' THEN 'MULTILINESTRING' "
        f"WHEN 'POLYGON' THEN 'MULTIPOLYGON' ELSE upper({t}) END"
    )


# ---------------------------------------------------------------- reprojection

# Lambert-93 (EPSG:2154): Lambert conformal conic on GRS80, standard parallels
# 44 and 49 degrees, origin 46.5 N 3 E, false origin (700000, 6600000).
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
L93_LAT1 = 44.0
L93_LAT2 = 49.0
L93_LAT0 = 46.5
L93_LON0 = 3.0
L93_X0 = 700000.0
L93_Y0 = 6600000.0


def _lcc_constants():
    f = 1.0 / GRS80_INV_F
    ecc = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - ecc**2 * math.sin(phi) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - ecc * math.sin(phi)) / (1 + ecc * math.sin(phi))) ** (ecc / 2)

    p1, p2, p0 = (math.radians(v) for v in (L93_LAT1, L93_LAT2, L93_LAT0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = GRS80_A * big_f * t(p0) ** n
    return ecc, n, big_f, rho0


_ECC, _N, _F, _RHO0 = _lcc_constants()


def _lonlat_to_l93(lon: str, lat: str) -> tuple[str, str]:
    """SQL for Lambert-93 x, y from degrees (Snyder 1987, eq. 15-1 to 15-11)."""
    phi = f"radians({lat})"
    es = f"({_ECC!r}D * sin({phi}))"
    t = f"(tan(pi() / 4D - {phi} / 2D) / pow((1D - {es}) / (1D + {es}), {_ECC / 2!r}D))"
    rho = f"({GRS80_A * _F!r}D * pow({t}, {_N!r}D))"
    theta = f"({_N!r}D * (radians({lon}) - radians({L93_LON0!r}D)))"
    x = f"({L93_X0!r}D + {rho} * sin({theta}))"
    y = f"({L93_Y0!r}D + {_RHO0!r}D - {rho} * cos({theta}))"
    return x, y


def _l93_to_lonlat(x: str, y: str) -> tuple[str, str]:
    """SQL for degrees from Lambert-93: the conformal-latitude series, refined by one
    step of the exact latitude equation."""
    dx = f"({x} - {L93_X0!r}D)"
    dy = f"({_RHO0!r}D - ({y} - {L93_Y0!r}D))"
    rho = f"hypot({dx}, {dy})"
    t = f"pow({rho} / {GRS80_A * _F!r}D, {1 / _N!r}D)"
    theta = f"atan2({dx}, {dy})"
    lon = f"degrees({theta} / {_N!r}D + radians({L93_LON0!r}D))"
    chi = f"(pi() / 2D - 2D * atan({t}))"
    e2 = _ECC**2
    c2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
    c4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
    c6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
    c8 = 4279 * e2**4 / 161280
    phi0 = (
        f"({chi} + {c2!r}D * sin(2D * {chi}) + {c4!r}D * sin(4D * {chi}) "
        f"+ {c6!r}D * sin(6D * {chi}) + {c8!r}D * sin(8D * {chi}))"
    )
    # one step of the exact fixed-point equation removes the series' truncation error
    es = f"({_ECC!r}D * sin({phi0}))"
    lat = f"degrees(pi() / 2D - 2D * atan({t} * pow((1D - {es}) / (1D + {es}), {_ECC / 2!r}D)))"
    return lon, lat


def _lonlat_to_merc(lon: str, lat: str) -> tuple[str, str]:
    x = f"({EARTH_RADIUS!r}D * radians({lon}))"
    y = f"({EARTH_RADIUS!r}D * ln(tan(pi() / 4D + radians({lat}) / 2D)))"
    return x, y


def _merc_to_lonlat(x: str, y: str) -> tuple[str, str]:
    lon = f"degrees({x} / {EARTH_RADIUS!r}D)"
    lat = f"degrees(2D * atan(exp({y} / {EARTH_RADIUS!r}D)) - pi() / 2D)"
    return lon, lat


SUPPORTED_SRIDS = (2154, 3857, 4326)


def reproject_xy_sql(x: str, y: str, src: int, dst: int) -> tuple[str, str]:
    """SQL for (x, y) moved from one of the supported SRIDs to another."""
    if src == dst:
        return x, y
    if src == 4326:
        lon, lat = x, y
    elif src == 3857:
        lon, lat = _merc_to_lonlat(x, y)
    elif src == 2154:
        lon, lat = _l93_to_lonlat(x, y)
    else:
        raise ValueError(f"unsupported source SRID {src}")
    if dst == 4326:
        return lon, lat
    if dst == 3857:
        return _lonlat_to_merc(lon, lat)
    if dst == 2154:
        return _lonlat_to_l93(lon, lat)
    raise ValueError(f"unsupported target SRID {dst}")


def reproject_sql(g: str, dst: int) -> str:
    """Move every vertex of ``g`` to SRID ``dst``; the source SRID is read per row.

    Rows whose SRID is not one of 2154, 3857 and 4326 fail the job.
    """
    branches = []
    for src in SUPPORTED_SRIDS:
        x, y = reproject_xy_sql("v_r.x", "v_r.y", src, dst)
        parts = (
            f"transform({g}.parts, p_r -> named_struct('dim', p_r.dim, 'rings', transform(p_r.rings, r_r -> "
            f"transform(r_r, v_r -> named_struct('x', {x}, 'y', {y}, 'z', v_r.z)))))"
        )
        branches.append(f"WHEN {src} THEN {parts}")
    parts_sql = (
        f"CASE {g}.srid {' '.join(branches)} "
        f"ELSE raise_error(concat('unsupported SRID ', CAST({g}.srid AS STRING))) END"
    )
    return (
        f"if({g} IS NULL, NULL, named_struct('type', {g}.type, 'srid', {dst}, "
        f"'bbox', CAST(NULL AS struct<xmin:double,ymin:double,xmax:double,ymax:double>), 'parts', {parts_sql}))"
    )


def set_bbox(df, column: str = "geom"):
    """Recompute the box of a geometry column in its own projection step."""
    c = col_sql(column)
    return df.withColumn(column, e(f"if({c} IS NULL, NULL, named_struct('type', {c}.type, 'srid', {c}.srid, 'bbox', {bbox_of_vertices_sql(vertices_sql(c))}, 'parts', {c}.parts))"))


def reproject(df, dst: int, column: str = "geom"):
    """A layer with every vertex of ``column`` moved to SRID ``dst`` and its box recomputed."""
    return set_bbox(df.withColumn(column, e(reproject_sql(col_sql(column), dst))), column)


# ---------------------------------------------------------------- points against drawn polygons


def ring_segments_sql(g: str) -> str:
    """Every segment of every ring of the polygon parts, each ring closed implicitly:
    array<struct<ax, ay, bx, by>>."""
    return (
        f"flatten(transform(flatten(transform(filter({g}.parts, p_g -> p_g.dim = 2), p_g2 -> p_g2.rings)), r_g -> "
        f"if(size(r_g) = 0, array(), transform(sequence(0, size(r_g) - 1), i_g -> named_struct("
        f"'ax', get(r_g, i_g).x, 'ay', get(r_g, i_g).y, "
        f"'bx', get(r_g, (i_g + 1) % size(r_g)).x, 'by', get(r_g, (i_g + 1) % size(r_g)).y)))))"
    )


def _on_segment_sql(px: str, py: str, s: str) -> str:
    return (
        f"(({s}.bx - {s}.ax) * ({py} - {s}.ay) - ({s}.by - {s}.ay) * ({px} - {s}.ax) = 0D "
        f"AND {px} BETWEEN least({s}.ax, {s}.bx) AND greatest({s}.ax, {s}.bx) "
        f"AND {py} BETWEEN least({s}.ay, {s}.by) AND greatest({s}.ay, {s}.by))"
    )


def _crosses_sql(px: str, py: str, s: str) -> str:
    return (
        f"(({s}.ay > {py}) != ({s}.by > {py}) AND "
        f"{px} < {s}.ax + ({py} - {s}.ay) * ({s}.bx - {s}.ax) / ({s}.by - {s}.ay))"
    )


def point_location_sql(px: str, py: str, segs: str) -> str:
    """struct(boundary, odd): whether the point lies on a ring, and whether an odd
    number of rings enclose it (even-odd rule over all polygon rings)."""
    return (
        f"named_struct('boundary', exists({segs}, s_b -> {_on_segment_sql(px, py, 's_b')}), "
        f"'odd', size(filter({segs}, s_c -> {_crosses_sql(px, py, 's_c')})) % 2 = 1)"
    )
