"""Large polygons cut once by a grid, so that no candidate pair carries a whole one.

Every cell that a polygon meets becomes a row with the edges that pass through
it and whether the cell's inner point is enclosed. Cells without edges lie wholly
inside and need no exact test. In the others a point is located by the edges
between it and the inner point. Edges stay as drawn, never clipped, so borders
are exact; polygons are read by the even-odd rule, rings included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.operators.spatial_join import nonempty

INNER = 0.5137  # the inner point's place in its cell; odd, so that no edge runs through it
_EDGE = "struct<n:int,ax:double,ay:double,bx:double,by:double>"


def _turn(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    """Positive if p lies to the left of the line from a to b."""
    return f"(({bx} - {ax}) * ({py} - {ay}) - ({by} - {ay}) * ({px} - {ax}))"


def _enclosed_sql(px: str, py: str, cell: float, lv: str) -> str:
    """Whether an odd number of rings encloses a point that lies on no edge, in a row of cells joined to it."""
    qx, qy = (f"((_i{a} + {INNER}D) * {cell!r}D)" for a in "xy")
    line = [_turn(qx, qy, px, py, f"{lv}.{e}x", f"{lv}.{e}y") + " > 0" for e in "ab"]
    edge = [_turn(f"{lv}.ax", f"{lv}.ay", f"{lv}.bx", f"{lv}.by", x, y) + " > 0" for x, y in ((qx, qy), (px, py))]
    return f"(_inside != (size(filter(_edges, {lv} -> ({line[0]}) != ({line[1]}) AND ({edge[0]}) != ({edge[1]}))) % 2 = 1))"


def polygon_cells(polygons: DataFrame, key: str, geom: str, cell: float) -> DataFrame:
    """The cells that each polygon meets: ``key``, _srid, _ix, _iy, _edges, _inside."""
    size = repr(float(cell))
    edges = polygons.where(nonempty(geom)).select(key, F.col(f"{geom}.srid").alias("_srid"), F.posexplode(F.expr(G.ring_segments_sql(f"`{geom}`"))).alias("n", "s"))
    edges = edges.select(key, "_srid", F.struct("n", "s.*").cast(_EDGE).alias("e"))
    # edges by stretches no longer than a cell; a hair wider, so that a border on a cell's side is in both cells
    at = lambda a, k: f"(e.a{a} + (e.b{a} - e.a{a}) * ({k}) / _n)"
    cells = lambda a: F.expr(
        f"sequence(floor(least({at(a, '_k')}, {at(a, '_k + 1')}) / {size}D - 1e-6D), floor(greatest({at(a, '_k')}, {at(a, '_k + 1')}) / {size}D + 1e-6D))"
    )
    held = edges.withColumn("_n", F.expr(f"cast(greatest(1, ceil(greatest(abs(e.bx - e.ax), abs(e.by - e.ay)) / {size}D)) AS int)"))
    held = held.withColumn("_k", F.explode(F.expr("sequence(0, _n - 1)"))).withColumn("_ix", F.explode(cells("x"))).withColumn("_iy", F.explode(cells("y")))
    # where each row of inner points crosses the rings: between odd and even crossings it is inside
    rows = edges.withColumn("_iy", F.explode(F.expr(f"sequence(floor(least(e.ay, e.by) / {size}D), floor(greatest(e.ay, e.by) / {size}D))")))
    y = f"((_iy + {INNER}D) * {size}D)"
    rows = rows.where(F.expr(f"(e.ay > {y}) != (e.by > {y})")).withColumn("x", F.expr(f"e.ax + ({y} - e.ay) * (e.bx - e.ax) / (e.by - e.ay)"))
    runs = rows.groupBy(key, "_srid", "_iy").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    runs = runs.withColumn("i", F.explode(F.expr("sequence(0, size(xs) div 2 - 1)")))
    first, last = f"floor(xs[2 * i] / {size}D - {INNER}D) + 1", f"ceil(xs[2 * i + 1] / {size}D - {INNER}D) - 1"
    inner = runs.withColumn("_ix", F.explode(F.expr(f"if({first} <= {last}, sequence({first}, {last}), array())")))
    both = held.select(key, "_srid", "_ix", "_iy", "e", F.lit(False).alias("in")).unionByName(
        inner.select(key, "_srid", "_ix", "_iy", F.lit(None).cast(_EDGE).alias("e"), F.lit(True).alias("in"))
    )
    return both.groupBy(key, "_srid", "_ix", "_iy").agg(F.collect_set("e").alias("_edges"), F.max("in").alias("_inside"))


def points_in_cells(points: DataFrame, point_geom: str, cells: DataFrame, cell: float) -> DataFrame:
    """``points`` with the keys of the polygons that cover them, borders included; a row for each polygon."""
    v = f"`{point_geom}`.parts[0].rings[0][0]"
    at = points.where(nonempty(point_geom)).withColumns({"_px": F.expr(f"{v}.x"), "_py": F.expr(f"{v}.y"), "_psrid": F.col(f"{point_geom}.srid")})
    at = at.withColumns({"_pi": F.floor(F.col("_px") / cell), "_pj": F.floor(F.col("_py") / cell)})
    met = at.join(cells, (F.col("_pi") == F.col("_ix")) & (F.col("_pj") == F.col("_iy")) & (F.col("_psrid") == F.col("_srid")))
    border = f"exists(_edges, s_b -> {G._on_segment_sql('_px', '_py', 's_b')})"
    covered = met.where(F.expr(f"if(size(_edges) = 0, _inside, {border} OR {_enclosed_sql('_px', '_py', cell, 's_c')})"))
    return covered.drop("_px", "_py", "_pi", "_pj", "_psrid", "_srid", "_ix", "_iy", "_edges", "_inside")


def lengths_in_cells(lines: DataFrame, line_geom: str, cells: DataFrame, key: str, cell: float) -> DataFrame:
    """Per polygon ``key``, the planar ``length`` of all line parts inside it, each counted as drawn.

    Lines are split at the cells' sides and then where edges cross them; what
    runs along a border is inside.
    """
    size = repr(float(cell))
    rings = f"filter(flatten(transform(filter(`{line_geom}`.parts, p -> p.dim = 1), p -> p.rings)), r -> size(r) > 1)"
    sides = f"flatten(transform({rings}, r -> transform(sequence(0, size(r) - 2), i -> struct(r[i].x AS ax, r[i].y AS ay, r[i + 1].x AS bx, r[i + 1].y AS by))))"
    s = lines.where(nonempty(line_geom)).select(F.col(f"{line_geom}.srid").alias("_lsrid"), F.explode(F.expr(sides)).alias("s")).select("_lsrid", "s.*")
    s = s.where("ax != bx OR ay != by").withColumn("_len", F.expr("hypot(bx - ax, by - ay)"))
    cuts = lambda a: (
        f"if(floor(a{a} / {size}D) = floor(b{a} / {size}D), array(), transform(sequence(floor(least(a{a}, b{a}) / {size}D) + 1, "
        f"floor(greatest(a{a}, b{a}) / {size}D)), i -> (i * {size}D - a{a}) / (b{a} - a{a})))"
    )
    s = s.withColumn("_t", F.expr(f"array_sort(array_distinct(concat(array(0D, 1D), {cuts('x')}, {cuts('y')})))"))
    s = s.withColumn("_u", F.explode(F.expr("transform(sequence(1, size(_t) - 1), i -> struct(_t[i - 1] AS a, _t[i] AS b))"))).drop("_t")
    middle = lambda a: F.floor(F.expr(f"(a{a} + (b{a} - a{a}) * (_u.a + _u.b) / 2) / {size}D"))
    s = s.withColumns({"_pi": middle("x"), "_pj": middle("y")})
    met = s.join(cells, (F.col("_pi") == F.col("_ix")) & (F.col("_pj") == F.col("_iy")) & (F.col("_lsrid") == F.col("_srid")))
    across = "((bx - ax) * (e.by - e.ay) - (by - ay) * (e.bx - e.ax))"
    along = lambda p: f"((e.{p}x - ax) * (bx - ax) + (e.{p}y - ay) * (by - ay)) / (_len * _len)"
    meets = f"if({across} != 0, array(((e.ax - ax) * (e.by - e.ay) - (e.ay - ay) * (e.bx - e.ax)) / {across}), array({along('a')}, {along('b')}))"
    met = met.withColumn("_v", F.expr(f"array_sort(array_distinct(filter(concat(array(_u.a, _u.b), flatten(transform(_edges, e -> {meets}))), t -> t BETWEEN _u.a AND _u.b)))"))
    t = "((_v[i - 1] + _v[i]) / 2)"
    px, py = f"(ax + (bx - ax) * {t})", f"(ay + (by - ay) * {t})"
    on_line = " AND ".join(_turn("ax", "ay", "bx", "by", f"e.{p}x", f"e.{p}y") + " = 0" for p in "ab")
    border = f"exists(_edges, e -> {on_line} AND {t} BETWEEN least({along('a')}, {along('b')}) AND greatest({along('a')}, {along('b')}))"
    inside = f"if(size(_edges) = 0, _inside, {border} OR {_enclosed_sql(px, py, cell, 's_c')})"
    share = F.expr(f"if(size(_v) < 2, 0D, aggregate(sequence(1, size(_v) - 1), 0D, (sum, i) -> sum + if({inside}, _v[i] - _v[i - 1], 0D)))")
    return met.groupBy(key).agg(F.sum(share * F.col("_len")).alias("length"))
