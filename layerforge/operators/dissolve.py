"""Dissolving groups of any size without putting a whole group into one shape.

Polygons are merged inside grid cells only. What the cells hold of one polygon is
joined where both sides of a cell border are covered, and its area and holes are
added up over the cells. Lines are split where they meet, segment by segment, and
sewn as a graph. So a group with most of a layer spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerforge.functions import topology as T
from layerforge.operators import graph as GR
from layerforge.operators import merge as M
from layerforge.session import cut_lineage

OFFSET = 0.5137  # cells start at this odd share of a cell, so that no drawn corner or edge lies on a border


def _cell_range(low: str, high: str, cell: float):
    at = lambda c: F.floor(F.col(c) / cell - OFFSET)
    return F.sequence(at(low), at(high))


def _polygon_pieces(df: DataFrame, by: Sequence[str], geom: str, cell: float, drawn: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What each grid cell holds of the polygons of each group's union; which of these pieces join, and into what polygon (``label``)."""
    by = list(by)
    box = f"{geom}.bbox"
    rows = df.where(F.col(box).isNotNull()).select(F.struct(*by).alias("_group"), F.col(geom).alias("_shape"))
    rows = rows.withColumn("_cx", F.explode(_cell_range("_shape.bbox.xmin", "_shape.bbox.xmax", cell)))
    rows = rows.withColumn("_cy", F.explode(_cell_range("_shape.bbox.ymin", "_shape.bbox.ymax", cell)))
    # laid out by cell, so that the first merge meets most cells whole; large ones are split over tasks
    at = ["_group", "_cx", "_cy"]
    rows = rows.hint("rebalance", *at).sortWithinPartitions(*at)
    merged = M.tree_merge(rows, at, "_shape", "lf_union_all", 2.0**20 * cell)
    sides = [(F.col(c) + k + OFFSET) * cell for k in (0, 1) for c in ("_cx", "_cy")]
    found = merged.select("_group", "_cx", "_cy", F.explode(T.call("lf_cell_pieces", F.col("_shape"), *sides, F.lit(drawn))).alias("_piece"))
    pieces = cut_lineage(found.select(F.monotonically_increasing_id().alias("id"), "_group", "_cx", "_cy", "_piece.*"))

    # a border is named by the cell above it or to its right
    at = pieces.select("id", "_group", "_cx", "_cy", F.explode("sides").alias("s")).select("id", "_group", "_cx", "_cy", "s.*")
    at = at.withColumns({"upright": F.col("side") < 2, "before": F.col("side") % 2 == 1})
    at = at.withColumns(
        {
            "_cx": F.col("_cx") + (F.col("side") == 1).cast("int"),
            "_cy": F.col("_cy") + (F.col("side") == 3).cast("int"),
        }
    )
    border = ["_group", "upright", "_cx", "_cy"]
    one = at.where("before").select(*border, F.col("id").alias("src"), "low", "high", "at_low", "at_high")
    two = at.where("not before").select(*border, F.col("id").alias("dst"), *[F.col(c).alias(f"_{c}") for c in ("low", "high", "at_low", "at_high")])
    joins = one.join(two, border).where("least(high, _high) - greatest(low, _low) > 1e-6")
    joins = joins.select("src", "dst", "upright", "_cx", "_cy", F.expr("at_low AND _at_low").alias("at_low"), F.expr("at_high AND _at_high").alias("at_high"))
    joins = cut_lineage(joins)
    polygons = GR.connected_components(joins.select(F.explode(F.array("src", "dst")).alias("id")), joins)
    polygons = cut_lineage(polygons)
    return pieces.join(polygons, "id", "left").withColumn("label", F.coalesce("label", "id")), joins, polygons


def dissolve_polygons(df: DataFrame, by: Sequence[str], geom: str, cell: float) -> DataFrame:
    """The polygons of the union of each group: the columns ``by``, ``area`` and ``n_holes``.

    ``geom`` must hold valid polygons; empty and NULL ones add nothing. Polygons
    that meet only at single points stay separate. NULL keys form their own group.

    Holes come from a count that adds up over cells: a polygon's pieces, less
    their holes, less the borders where two pieces join, plus the grid corners
    that it covers, less the points where two of its pieces touch inside a cell,
    is one less its holes.
    """
    named, joins, polygons = _polygon_pieces(df, by, geom, cell, False)
    joined = joins.join(polygons, F.col("src") == F.col("id"))
    corner = lambda i, j: F.struct((F.col("_cx") + i).alias("x"), (F.col("_cy") + j).alias("y"))
    ends = F.array(
        F.when(F.col("at_low"), corner(0, 0)),
        F.when(F.col("at_high"), F.when(F.col("upright"), corner(0, 1)).otherwise(corner(1, 0))),
    )
    corners = joined.select("label", F.explode(F.array_compact(ends)).alias("c")).groupBy("label", "c").count().where("count = 4")
    touches = named.select("label", "_cx", "_cy", F.explode("touches").alias("p")).groupBy("label", "_cx", "_cy", "p").count()
    counted = (
        named.select("label", (1 - F.col("n_holes")).alias("n"))
        .unionByName(joined.select("label", F.lit(-1).alias("n")))
        .unionByName(corners.select("label", F.lit(1).alias("n")))
        .unionByName(touches.select("label", (1 - F.col("count")).alias("n")))
    )
    holes = counted.groupBy("label").agg((1 - F.sum("n")).cast("int").alias("n_holes"))
    areas = named.groupBy("label", "_group").agg(F.sum("area").alias("area"))
    return areas.join(holes, "label").select("_group.*", "area", "n_holes")


def dissolved_shapes(df: DataFrame, by: Sequence[str], geom: str, cell: float) -> DataFrame:
    """The shape of each group's union, cut by grid cells: the columns ``by``, ``polygon``, ``area`` and ``geom``.

    A row is what one cell holds of one polygon, so a polygon across several cells
    has several rows with its number. Polygons are those of :func:`dissolve_polygons`.
    """
    return _polygon_pieces(df, by, geom, cell, True)[0].select("_group.*", F.col("label").alias("polygon"), "area", "geom")


def _lines_as_segments(df: DataFrame, by: Sequence[str], geom: str) -> DataFrame:
    """The distinct segments of each group's line parts, from the lesser end to the greater."""
    rings = f"filter(flatten(transform(filter(`{geom}`.parts, p -> p.dim = 1), p -> p.rings)), r -> size(r) > 1)"
    ends = "array_sort(array(struct(r[i].x AS x, r[i].y AS y), struct(r[i + 1].x AS x, r[i + 1].y AS y)))"
    s = df.select(F.struct(*by).alias("_group"), F.explode(F.expr(f"flatten(transform({rings}, r -> transform(sequence(0, size(r) - 2), i -> {ends})))")).alias("e"))
    return s.select("_group", F.expr("e[0].x AS ax"), F.expr("e[0].y AS ay"), F.expr("e[1].x AS bx"), F.expr("e[1].y AS by")).where("ax != bx OR ay != by").distinct()


def node_lines(df: DataFrame, by: Sequence[str], geom: str, cell: float) -> DataFrame:
    """Each group's line parts cut where they meet, every stretch once: ``_group`` (a struct of ``by``), ax, ay, bx, by.

    Segments are compared within grid cells, where their boxes overlap.
    """
    size = repr(float(cell))
    s = cut_lineage(_lines_as_segments(df, by, geom).withColumn("id", F.monotonically_increasing_id()))
    # by stretches no longer than a cell, so that a long slanting segment takes few cells
    at = lambda a, k: f"(a{a} + (b{a} - a{a}) * ({k}) / _n)"
    cells = lambda a: F.expr(
        f"sequence(floor(least({at(a, '_k')}, {at(a, '_k + 1')}) / {size}D - 1e-6D), floor(greatest({at(a, '_k')}, {at(a, '_k + 1')}) / {size}D + 1e-6D))"
    )
    held = s.withColumn("_n", F.expr(f"cast(greatest(1, ceil(greatest(abs(bx - ax), abs(by - ay)) / {size}D)) AS int)"))
    held = held.withColumn("_k", F.explode(F.expr("sequence(0, _n - 1)"))).withColumn("_cx", F.explode(cells("x"))).withColumn("_cy", F.explode(cells("y")))
    held = held.drop("_n", "_k").distinct()
    other = held.select("_group", "_cx", "_cy", *[F.col(c).alias(f"_{c}") for c in ("id", "ax", "ay", "bx", "by")])
    meets = "id < _id AND ax <= _bx AND _ax <= bx AND least(ay, by) <= greatest(_ay, _by) AND least(_ay, _by) <= greatest(ay, by)"
    pairs = held.join(other, ["_group", "_cx", "_cy"]).where(meets)
    splits = pairs.select("id", "_id", F.explode(T.call("lf_splits", *[F.col(c) for c in ("ax", "ay", "bx", "by", "_ax", "_ay", "_bx", "_by")])).alias("p"))
    points = splits.select(F.when(F.col("p.first"), F.col("id")).otherwise(F.col("_id")).alias("_of"), F.struct("p.x", "p.y").alias("p"))
    points = points.groupBy("_of").agg(F.collect_set("p").alias("ps"))
    # points on a segment lie in the order of their distance from its first end
    cut = s.join(points, F.col("id") == F.col("_of"), "left").withColumn(
        "ps",
        F.expr(
            "array_sort(transform(concat(array(struct(ax AS x, ay AS y), struct(bx AS x, by AS y)), coalesce(ps, array())), "
            "p -> struct(hypot(p.x - ax, p.y - ay) AS far, p.x AS x, p.y AS y)))"
        ),
    )
    ends = "array_sort(array(struct(ps[i].x AS x, ps[i].y AS y), struct(ps[i + 1].x AS x, ps[i + 1].y AS y)))"
    cut = cut.select("_group", F.explode(F.expr(f"transform(sequence(0, size(ps) - 2), i -> {ends})")).alias("e"))
    return cut.select("_group", F.expr("e[0].x AS ax"), F.expr("e[0].y AS ay"), F.expr("e[1].x AS bx"), F.expr("e[1].y AS by")).distinct()


def dissolve_lines(df: DataFrame, by: Sequence[str], geom: str, cell: float) -> DataFrame:
    """The union of each group's lines, sewn: the columns ``by``, ``n_lines`` and ``length``.

    Shared stretches count once and lines are split where they meet; then pieces
    join where exactly two ends meet. Groups without a line have no row. NULL keys form their own group.
    """
    edges = node_lines(df, by, geom, cell).select(
        "_group",
        F.monotonically_increasing_id().alias("part_id"),
        *[F.col(c).alias(n) for c, n in (("ax", "sx"), ("ay", "sy"), ("bx", "ex"), ("by", "ey"))],
        F.expr("hypot(bx - ax, by - ay)").alias("length"),
    )
    edges = cut_lineage(edges)
    lines = GR.sew_components(edges, ["_group"])
    first = F.count_if(F.col("part_id") == F.col("line"))  # a line is named by its least part
    found = edges.join(lines, "part_id").groupBy("_group").agg(first.alias("n_lines"), F.sum("length").alias("length"))
    return found.select("_group.*", "n_lines", "length")
