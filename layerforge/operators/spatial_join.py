"""Spatial joins as grid equi-joins followed by an exact test.

A spatial predicate on its own plans as a nested-loop join. Here each side is
exploded over the cells of a regular grid that its (optionally grown) box
covers, the two sides are equi-joined on the cell with box overlap as a
residual condition, and a pair is kept only in the cell holding the
lower-left corner of the two boxes' intersection, so no ``distinct`` is
needed (Patel and DeWitt 1996; Dittrich and Seeger 2000). Only then does the
exact JTS test run, on candidate pairs.

The grid has several levels, each with wider cells. A feature lies at the level
of its size, where it covers few cells, and is found by the other side's smaller
features through the cells above them. So a feature as large as the map takes a
handful of rows, not one for each small cell.

The equi-join is an ordinary shuffle join: adaptive execution broadcasts a
small side when its measured size allows and splits skewed cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.session import cut_lineage


LEVEL_STEP = 8  # cells of a level are so many times as wide as those of the level below
WIDEST = 4.0  # a feature up to so many cells wide stays at the first level


def nonempty(geom: str = "geom") -> Column:
    return F.col(geom).isNotNull() & (F.size(F.col(f"{geom}.parts")) > 0) & F.col(f"{geom}.bbox").isNotNull()


def default_cell_size(df: DataFrame, geom: str = "geom", quantile: float = 0.9, floor: float = 1.0) -> float:
    """A high quantile of the boxes' larger side: most features then cover at most four cells.

    One small aggregation job, returning one number.
    """
    side = F.greatest(F.col(f"{geom}.bbox.xmax") - F.col(f"{geom}.bbox.xmin"), F.col(f"{geom}.bbox.ymax") - F.col(f"{geom}.bbox.ymin"))
    row = df.where(nonempty(geom)).agg(F.percentile_approx(side, quantile, 1000).alias("q")).first()
    q = row["q"] if row is not None else None
    return max(float(q or 0.0), floor)


def widest_side(df: DataFrame, geom: str = "geom") -> float:
    """The larger side of the largest box in a layer."""
    side = F.greatest(F.col(f"{geom}.bbox.xmax") - F.col(f"{geom}.bbox.xmin"), F.col(f"{geom}.bbox.ymax") - F.col(f"{geom}.bbox.ymin"))
    return float(df.where(nonempty(geom)).agg(F.max(side)).first()[0] or 0.0)


def _cells(df: DataFrame, geom: str, cell: float, grow: Column | float, prefix: str, top: int, above: str) -> DataFrame:
    """Rows exploded over the grid cells that their box (grown by ``grow``) covers, from the level of their size up to ``top``.

    ``_meets`` tells which rows of the two sides may meet in a cell: features of
    the cell's own level (``own``), or one such with smaller ones of the side
    that ``above`` names. Smaller features never meet each other there.
    """
    g = grow if isinstance(grow, Column) else F.lit(float(grow))
    b = f"{geom}.bbox"
    out = df.where(nonempty(geom)).withColumns(
        {
            f"{prefix}xmin": F.col(f"{b}.xmin") - g,
            f"{prefix}ymin": F.col(f"{b}.ymin") - g,
            f"{prefix}xmax": F.col(f"{b}.xmax") + g,
            f"{prefix}ymax": F.col(f"{b}.ymax") + g,
        }
    )
    if top:
        side = F.greatest(F.col(f"{prefix}xmax") - F.col(f"{prefix}xmin"), F.col(f"{prefix}ymax") - F.col(f"{prefix}ymin"))
        level = F.greatest(F.lit(0), F.least(F.lit(top), F.ceil(F.log(side / (WIDEST * cell)) / math.log(LEVEL_STEP)).cast("int")))
        out = out.withColumn("_own", level).withColumn("_level", F.explode(F.sequence("_own", F.lit(top))))
        other = "left" if above == "right" else "right"
        own = F.when(F.col("_level") == 0, F.array(F.lit("own"))).otherwise(F.array(F.lit("own"), F.lit(other)))
        out = out.withColumn("_meets", F.explode(F.when(F.col("_level") == F.col("_own"), own).otherwise(F.array(F.lit(above))))).drop("_own")
    else:
        out = out.withColumns({"_level": F.lit(0), "_meets": F.lit("own")})
    c = _width(cell, "_level")
    ix = F.sequence(F.floor(F.col(f"{prefix}xmin") / c), F.floor(F.col(f"{prefix}xmax") / c))
    iy = F.sequence(F.floor(F.col(f"{prefix}ymin") / c), F.floor(F.col(f"{prefix}ymax") / c))
    return out.withColumn("_ix", F.explode(ix)).withColumn("_iy", F.explode(iy))


def _width(cell: float, level: str) -> Column:
    return F.lit(float(cell)) * F.pow(F.lit(float(LEVEL_STEP)), F.col(level))


def grid_pairs(
    left: DataFrame,
    right: DataFrame,
    left_geom: str,
    right_geom: str,
    cell: float,
    radius: Column | float = 0.0,
    same_srid: bool = True,
    widest: float | None = None,
) -> DataFrame:
    """Candidate pairs whose boxes meet once the left box is grown by ``radius``.

    ``cell`` is the finest level's width. ``widest`` says how large the largest
    box of either side is, grown boxes included; left out, the layers are
    measured first. Column names of the two sides must not clash. Each pair
    appears once, at the level of its larger feature.
    """
    if widest is None:
        grown = left.where(nonempty(left_geom)).agg(F.max(radius)).first()[0] or 0.0 if isinstance(radius, Column) else radius
        widest = max(widest_side(left, left_geom) + 2.0 * grown, widest_side(right, right_geom))
    top = max(0, math.ceil(math.log(widest / (WIDEST * cell), LEVEL_STEP))) if widest > 0 else 0
    lc = _cells(left, left_geom, cell, radius, "_l_", top, "left")
    rc = _cells(right, right_geom, cell, 0.0, "_r_", top, "right").withColumnsRenamed({"_ix": "_rix", "_iy": "_riy", "_level": "_rlevel", "_meets": "_rmeets"})
    cond = [
        F.col("_meets") == F.col("_rmeets"),
        F.col("_level") == F.col("_rlevel"),
        F.col("_ix") == F.col("_rix"),
        F.col("_iy") == F.col("_riy"),
    ]
    if same_srid:
        cond.append(F.col(f"{left_geom}.srid") == F.col(f"{right_geom}.srid"))
    joined = lc.join(rc, cond, "inner")
    c = _width(cell, "_level")
    ref_x = F.floor(F.greatest(F.col("_l_xmin"), F.col("_r_xmin")) / c)
    ref_y = F.floor(F.greatest(F.col("_l_ymin"), F.col("_r_ymin")) / c)
    # after the join, so that the boxes are compared before any costlier test that follows
    x_meets = (F.col("_l_xmin") <= F.col("_r_xmax")) & (F.col("_r_xmin") <= F.col("_l_xmax"))
    y_meets = (F.col("_l_ymin") <= F.col("_r_ymax")) & (F.col("_r_ymin") <= F.col("_l_ymax"))
    kept = joined.where(x_meets & y_meets & (ref_x == F.col("_ix")) & (ref_y == F.col("_iy")))
    return kept.drop(
        "_ix", "_iy", "_level", "_meets", "_rix", "_riy", "_rlevel", "_rmeets", "_l_xmin", "_l_ymin", "_l_xmax", "_l_ymax", "_r_xmin", "_r_ymin", "_r_xmax", "_r_ymax"
    )


def points_near_lines(lines: DataFrame, points: DataFrame, key: str, line_geom: str, point_geom: str, reach: float, cell: float = 50.0) -> DataFrame:
    """The distinct points (x, y) within ``reach`` of each line, with the line's ``key``.

    Lines are placed on the grid by stretches no longer than a cell, so a long
    line takes cells in proportion to its length, not to its box. Both sides are
    shuffled: file sizes make the points look small enough to send whole to every task.
    """
    rings = f"filter(flatten(transform(filter({line_geom}.parts, p -> p.dim = 1), p -> p.rings)), r -> size(r) > 1)"
    sides = f"flatten(transform({rings}, r -> transform(sequence(0, size(r) - 2), i -> struct(r[i] AS a, r[i + 1] AS b))))"
    side = lines.select(key, F.col(f"{line_geom}.srid").alias("_srid"), F.explode(F.expr(sides)).alias("_s"))
    n = f"cast(greatest(1, ceil(greatest(abs(_s.b.x - _s.a.x), abs(_s.b.y - _s.a.y)) / {float(cell)!r}D)) AS int)"
    side = side.withColumn("_n", F.expr(n)).withColumn("_k", F.explode(F.expr("sequence(0, _n - 1)")))
    at = lambda axis, k: f"_s.a.{axis} + (_s.b.{axis} - _s.a.{axis}) * ({k}) / _n"
    side = side.select(key, "_srid", *[F.expr(at(axis, k)).alias(f"_{axis}{i}") for axis in "xy" for i, k in enumerate(("_k", "_k + 1"))])
    box = "named_struct('xmin', least(_x0, _x1), 'ymin', least(_y0, _y1), 'xmax', greatest(_x0, _x1), 'ymax', greatest(_y0, _y1))"
    side = side.withColumn("_stretch", F.expr(f"named_struct('srid', _srid, 'bbox', {box}, 'parts', array(1))"))
    pairs = grid_pairs(side, points.select(F.col(point_geom).alias("_point")).hint("merge"), "_stretch", "_point", cell, reach, widest=cell + 2 * reach)
    pairs = pairs.withColumns({"x": F.expr("_point.parts[0].rings[0][0].x"), "y": F.expr("_point.parts[0].rings[0][0].y"), "_dx": F.expr("_x1 - _x0"), "_dy": F.expr("_y1 - _y0")})
    along = "least(1D, greatest(0D, coalesce(try_divide((x - _x0) * _dx + (y - _y0) * _dy, _dx * _dx + _dy * _dy), 0D)))"
    pairs = pairs.withColumn("_t", F.expr(along))
    return pairs.where(F.expr(f"hypot(x - _x0 - _t * _dx, y - _y0 - _t * _dy) <= {float(reach)!r}D")).select(key, "x", "y").distinct()


def line_sides(lines: DataFrame, key: str, geom: str, prefix: str) -> DataFrame:
    """The sides of all line parts, by number: ``key``, then n, ax, ay, bx, by and their box, named with ``prefix``."""
    rings = f"filter(flatten(transform(filter({geom}.parts, p -> p.dim = 1), p -> p.rings)), r -> size(r) > 1)"
    sides = f"flatten(transform({rings}, r -> transform(sequence(0, size(r) - 2), i -> struct(r[i].x AS ax, r[i].y AS ay, r[i + 1].x AS bx, r[i + 1].y AS by))))"
    s = lines.select(key, F.col(f"{geom}.srid").alias("srid"), F.posexplode(F.expr(sides)).alias("n", "s")).select(key, "srid", "n", "s.*").where("ax != bx or ay != by")
    box = "named_struct('srid', srid, 'bbox', named_struct('xmin', least(ax, bx), 'ymin', least(ay, by), 'xmax', greatest(ax, bx), 'ymax', greatest(ay, by)), 'parts', array(1))"
    return s.select(key, *[F.col(c).alias(prefix + c) for c in ("n", "ax", "ay", "bx", "by")], F.expr(box).alias(f"{prefix}box"))


def side_pairs(left: DataFrame, right: DataFrame, a: str, b: str, reach: float, cell: float) -> DataFrame:
    """Pairs of sides (see :func:`line_sides`) that may lie within ``reach`` of each other; a pair can come more than once.

    Sides are placed on the grid by stretches no longer than a cell: the box of a
    long slanting side would meet most of a map.
    """

    def stretches(sides: DataFrame, p: str) -> DataFrame:
        n = f"cast(greatest(1, ceil(greatest(abs({p}bx - {p}ax), abs({p}by - {p}ay)) / {float(cell)!r}D)) AS int)"
        s = sides.withColumn("_n", F.expr(n)).withColumn("_k", F.explode(F.expr("sequence(0, _n - 1)")))
        at = lambda axis, k: f"{p}a{axis} + ({p}b{axis} - {p}a{axis}) * ({k}) / _n"
        ends = {f"{axis}{f}": f"{f}({at(axis, '_k')}, {at(axis, '_k + 1')})" for f in ("least", "greatest") for axis in "xy"}
        box = f"named_struct('xmin', {ends['xleast']}, 'ymin', {ends['yleast']}, 'xmax', {ends['xgreatest']}, 'ymax', {ends['ygreatest']})"
        return s.withColumn(f"{p}box", F.expr(f"named_struct('srid', {p}box.srid, 'bbox', {box}, 'parts', array(1))")).drop("_n", "_k")

    grown = 1.001 * reach  # a little more for rounding
    pairs = grid_pairs(stretches(left, a), stretches(right, b).hint("merge"), f"{a}box", f"{b}box", cell, grown, widest=cell + 2 * grown)
    return pairs.drop(f"{a}box", f"{b}box")


def stretch_near_sql(a: str, b: str, reach: float) -> str:
    """struct(low, high): between which shares of side ``a`` it lies within ``reach`` of side ``b``; null if nowhere.

    What lies within reach of a side is convex, so it is one stretch: from the
    first to the last place near the side's line between its ends, or near an end.
    """
    r = f"{float(reach)!r}D"
    dx, dy, ex, ey = f"({a}bx - {a}ax)", f"({a}by - {a}ay)", f"({b}bx - {b}ax)", f"({b}by - {b}ay)"
    wide = f"hypot({ex}, {ey})"

    def between(low: str, high: str, at: str, by: str) -> str:
        whole = f"if({at} BETWEEN {low} AND {high}, struct(-1D AS low, 2D AS high), NULL)"
        ends = f"(({low}) - {at}) / {by}", f"(({high}) - {at}) / {by}"
        return f"if({by} = 0, {whole}, struct(least({ends[0]}, {ends[1]}) AS low, greatest({ends[0]}, {ends[1]}) AS high))"

    across = between(f"-{r}", r, f"(({ex} * ({a}ay - {b}ay) - {ey} * ({a}ax - {b}ax)) / {wide})", f"(({ex} * {dy} - {ey} * {dx}) / {wide})")
    along = between("0D", wide, f"(({ex} * ({a}ax - {b}ax) + {ey} * ({a}ay - {b}ay)) / {wide})", f"(({ex} * {dx} + {ey} * {dy}) / {wide})")
    line = f"transform(array(struct({across} AS u, {along} AS v)), w -> struct(greatest(w.u.low, w.v.low) AS low, if(w.u IS NULL OR w.v IS NULL, NULL, least(w.u.high, w.v.high)) AS high))"

    def end(p: str) -> str:
        px, py = f"({a}ax - {b}{p}x)", f"({a}ay - {b}{p}y)"
        square, half = f"({dx} * {dx} + {dy} * {dy})", f"({dx} * {px} + {dy} * {py})"
        root = f"{half} * {half} - {square} * ({px} * {px} + {py} * {py} - {r} * {r})"
        return f"struct(if({root} < 0, NULL, (-{half} - sqrt(greatest(0D, {root}))) / {square}) AS low, if({root} < 0, NULL, (-{half} + sqrt(greatest(0D, {root}))) / {square}) AS high)"

    places = f"filter(concat({line}, array({end('a')}, {end('b')})), w -> w.high >= w.low)"
    return f"transform(array({places}), w -> if(size(w) = 0, NULL, struct(greatest(0D, array_min(w.low)) AS low, least(1D, array_max(w.high)) AS high)))[0]"


def covered_share_sql(stretches: str) -> str:
    """How much of a whole an array of (low, high) stretches covers, overlaps once."""
    start = "struct(0D AS sum, -1D AS upto)"
    step = "struct(acc.sum + greatest(0D, s.high - greatest(s.low, acc.upto)) AS sum, greatest(acc.upto, s.high) AS upto)"
    return f"aggregate(array_sort({stretches}), {start}, (acc, s) -> {step}, acc -> acc.sum)"


def as_drawn(df: DataFrame, geom: str = "geom", out: str | None = None) -> DataFrame:
    """The geometry read as drawn: unchanged when valid, else the even-odd repair."""
    return df.withColumn(out or geom, T.call("lf_as_drawn", F.col(geom)))


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    left_geom: str = "l_geom",
    right_geom: str = "r_geom",
    predicate: str = "intersects",
    distance: float | None = None,
    cell: float | None = None,
    widest: float | None = None,
) -> DataFrame:
    """Pairs meeting ``predicate`` (intersects, contains, covers, within) or, when
    ``distance`` is given, lying within that distance. Geometries are taken as
    they are; use :func:`as_drawn` first for drawn-as-is layers."""
    cell = cell or max(default_cell_size(right, right_geom), 2.0 * (distance or 0.0))
    pairs = grid_pairs(left, right, left_geom, right_geom, cell, distance or 0.0, widest=widest)
    if distance is not None:
        d = T.call("lf_distance", F.col(left_geom), F.col(right_geom))
        return pairs.withColumn("distance", d).where(F.col("distance") <= F.lit(float(distance)))
    return pairs.where(T.call("lf_relate", F.col(left_geom), F.col(right_geom), F.lit(predicate)))


def point_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_geom: str,
    right_geom: str,
    radius: Column | float,
    cell: float,
    widest: float | None = None,
) -> DataFrame:
    """Point pairs within ``radius`` (a number or a per-left-row column), with their
    planar ``distance``; computed natively, without JTS."""
    pairs = grid_pairs(left, right, left_geom, right_geom, cell, radius, widest=widest)
    lv = f"{left_geom}.parts"
    rv = f"{right_geom}.parts"
    lx = F.col(lv)[0]["rings"][0][0]
    rx = F.col(rv)[0]["rings"][0][0]
    dist = F.hypot(lx["x"] - rx["x"], lx["y"] - rx["y"])
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    return pairs.withColumn("distance", dist).where(F.col("distance") <= r)


def linking_pairs(points: DataFrame, distance: float) -> DataFrame:
    """Links (src, dst) that group points just as all pairs within ``distance`` would.

    ``points``: id, srid, x, y. Points at one spot, and those in a cell too small
    for a longer distance, are linked to the least of them. Only spots of
    neighbouring cells are compared, and one link is kept for each two cells. So
    crowded spots don't give all pairs.
    """
    side = distance / 2**0.5 * (1 - 1e-9)
    spots = cut_lineage(points.groupBy("srid", "x", "y").agg(F.min("id").alias("id")).withColumns({"i": F.floor(F.col("x") / side), "j": F.floor(F.col("y") / side)}))
    same_spot = points.withColumnRenamed("id", "src").join(spots.withColumnRenamed("id", "dst"), ["srid", "x", "y"])
    least = spots.groupBy("srid", "i", "j").agg(F.min("id").alias("dst"))
    same_cell = spots.withColumnRenamed("id", "src").join(least, ["srid", "i", "j"])
    ahead = [(di, dj) for di in range(3) for dj in range(-2, 3) if (di, dj) > (0, 0)]
    near = spots.select("srid", F.col("i").alias("_i"), F.col("j").alias("_j"), F.col("id").alias("src"), F.col("x").alias("_x"), F.col("y").alias("_y"), F.explode(
        F.array(*[F.struct((F.col("i") + di).alias("i"), (F.col("j") + dj).alias("j")) for di, dj in ahead])).alias("to")).select("*", "to.*").drop("to")
    close = near.join(spots.withColumnRenamed("id", "dst"), ["srid", "i", "j"]).where(F.hypot(F.col("x") - F.col("_x"), F.col("y") - F.col("_y")) <= distance)
    across = close.groupBy("srid", "i", "j", "_i", "_j").agg(F.min(F.struct("src", "dst")).alias("link")).select("link.*")
    links = across.unionByName(same_spot.select("src", "dst")).unionByName(same_cell.select("src", "dst"))
    return links.where(F.col("src") != F.col("dst"))


def with_ring_segments(polygons: DataFrame, polygon_geom: str, out: str = "_segs") -> DataFrame:
    """Adds the ring segments of each polygon once, before any join."""
    return polygons.withColumn(out, F.expr(G.ring_segments_sql(f"`{polygon_geom}`")))


def _locate(pairs: DataFrame, point_geom: str, segs: str = "_segs", out: str = "_loc") -> DataFrame:
    v = f"`{point_geom}`.parts[0].rings[0][0]"
    return pairs.withColumn(out, F.expr(G.point_location_sql(f"{v}.x", f"{v}.y", f"`{segs}`")))


def point_in_drawn_polygon(
    points: DataFrame,
    polygons: DataFrame,
    point_geom: str,
    polygon_geom: str,
    strict: bool = False,
    cell: float | None = None,
    widest: float | None = None,
) -> DataFrame:
    """Point-polygon pairs where the point is covered by the polygon read as drawn:
    on one of its rings, or enclosed by an odd number of its rings (all parts).

    With ``strict`` the point must be enclosed and on no ring (interior only).
    The test runs natively on the raw rings, so invalid polygons need no repair;
    the segments are built once per polygon.
    """
    cell = cell or default_cell_size(polygons, polygon_geom)
    pairs = grid_pairs(points, with_ring_segments(polygons, polygon_geom), point_geom, polygon_geom, cell, widest=widest)
    located = _locate(pairs, point_geom)
    keep = (F.col("_loc.odd") & ~F.col("_loc.boundary")) if strict else (F.col("_loc.odd") | F.col("_loc.boundary"))
    return located.where(keep).drop("_loc", "_segs")


def anti_join_keys(left: DataFrame, matched: DataFrame, key: str) -> DataFrame:
    """Left rows whose ``key`` is absent from ``matched``."""
    return left.join(matched.select(F.col(key).alias("_m_key")).distinct(), F.col(key) == F.col("_m_key"), "left_anti")


def nearest_within(
    points: DataFrame,
    targets: DataFrame,
    point_key: str,
    target_key: str,
    point_geom: str = "p_geom",
    target_geom: str = "t_geom",
    radius: float = 1000.0,
    stages: Sequence[float] | None = None,
    k: int = 1,
) -> DataFrame:
    """For each point row, the ``k`` closest targets not farther than ``radius``, with
    ``rank`` (from 1) and ``distance``; ties go to the lowest target key. A point with
    fewer in range gets those. ``point_key`` must identify point rows, ``target_key`` targets.

    The search runs over growing radii: a point with ``k`` targets within a
    stage's radius is final (any closer target would be a candidate of that
    stage), and only the others move on to the next, larger radius. Candidates
    are pruned by boxes and keys alone; only those that may be among the closest
    meet the targets' shapes. The targets are spread over the grid cells in reach,
    so that each point, of which there are usually more, takes one row.
    """
    radii = sorted(
        {float(r) for r in (stages or (radius / 64.0, radius / 16.0, radius / 4.0, radius)) if r <= radius} | {float(radius)}
    )
    targets = cut_lineage(targets)
    boxes = targets.where(nonempty(target_geom)).select(
        F.col(target_key).alias("_key"), F.struct(F.col(f"{target_geom}.srid"), F.col(f"{target_geom}.bbox"), F.array(F.lit(1)).alias("parts")).alias("_box")
    )
    cell_base, widest = default_cell_size(boxes, "_box"), widest_side(boxes, "_box")
    at = f"{point_geom}.parts[0].rings[0][0]"
    place = f"named_struct('srid', {point_geom}.srid, 'bbox', named_struct('xmin', {at}.x, 'ymin', {at}.y, 'xmax', {at}.x, 'ymax', {at}.y), 'parts', array(1))"
    pending = points.where(nonempty(point_geom)).select(point_key, F.expr(place).alias("_at"))
    vertex = "array(array(named_struct('x', _at.bbox.xmin, 'y', _at.bbox.ymin, 'z', NULL)))"
    point = F.expr(f"named_struct('type', 'POINT', 'srid', _at.srid, 'bbox', _at.bbox, 'parts', array(named_struct('dim', 0, 'rings', {vertex})))").cast(G.GEOM_TYPE)
    results = []
    for r in radii:
        cell = max(cell_base, 2.0 * r)
        reach = r * (1 + 1e-9) + 1e-6  # a little more for rounding
        pairs = _box_bounds(grid_pairs(boxes, pending, "_box", "_at", cell, reach, widest=widest + 2.0 * reach), "_at", "_box").drop("_box")
        # The exact distance to a target lies between the distance of the boxes and
        # the distance of their farthest corners, so a candidate whose box is farther
        # than the far bounds of k candidates is not among the k closest.
        bound = Window.partitionBy(point_key)
        far = F.min("_hi").over(bound) if k == 1 else F.nth_value("_hi", k).over(bound.orderBy("_hi").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        pairs = pairs.where(F.col("_lo") <= F.lit(r)).withColumn("_far", far).where(F.col("_far").isNull() | (F.col("_lo") <= F.col("_far")))
        pairs = pairs.select(point_key, "_at", "_key").join(targets, F.col("_key") == F.col(target_key))
        pairs = pairs.select(point_key, target_key, T.call("lf_distance", point, F.col(target_geom)).alias("distance"))
        closest = Window.partitionBy(point_key).orderBy("distance", target_key)
        found = pairs.where(F.col("distance") <= F.lit(r)).withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
        if r < radius:
            found = cut_lineage(found.withColumn("_n", F.count(F.lit(1)).over(bound)).where(F.col("_n") == k).drop("_n"))
            done = found.where(F.col("rank") == 1).select(F.col(point_key).alias("_fk"))
            pending = cut_lineage(pending.join(done, F.col(point_key) == F.col("_fk"), "left_anti"))
        results.append(found)
    out = results[0]
    for extra in results[1:]:
        out = out.unionByName(extra)
    return out


def _box_bounds(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Adds _lo (distance between the two boxes) and _hi (distance between their
    farthest corners): bounds on the distance between the geometries."""
    ax0, ay0, ax1, ay1 = (F.col(f"{a}.bbox.{k}") for k in ("xmin", "ymin", "xmax", "ymax"))
    bx0, by0, bx1, by1 = (F.col(f"{b}.bbox.{k}") for k in ("xmin", "ymin", "xmax", "ymax"))
    zero = F.lit(0.0)
    dx = F.greatest(bx0 - ax1, ax0 - bx1, zero)
    dy = F.greatest(by0 - ay1, ay0 - by1, zero)
    fx = F.greatest(F.abs(bx1 - ax0), F.abs(ax1 - bx0))
    fy = F.greatest(F.abs(by1 - ay0), F.abs(ay1 - by0))
    return pairs.withColumns({"_lo": F.hypot(dx, dy), "_hi": F.hypot(fx, fy)})


def lowest_match(pairs: DataFrame, key: str, match_key: str, value: str) -> DataFrame:
    """Per ``key``, the pair with the lowest ``match_key`` and its ``value``."""
    best = pairs.groupBy(key).agg(F.min(F.struct(F.col(match_key), F.col(value))).alias("_lm"))
    return best.select(key, F.col(f"_lm.{match_key}").alias(match_key), F.col(f"_lm.{value}").alias(value))
