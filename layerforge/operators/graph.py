"""Iterative graph jobs on DataFrames: connected components, line sewing, dependency depths.

Every round is a few joins and aggregations; the state is written to shared
storage after each round (:func:`layerforge.session.cut_lineage`) so plans
stay short and a lost executor only costs the current round. The driver only
counts changes to decide when to stop. Edges are shuffled to the objects they are
joined with (``merge``), as sending them whole to every task in each round would
take the driver's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerforge.session import cut_lineage


def _edge_mark(edges: DataFrame) -> tuple:
    """Count and checksum of an edge set; equal marks mean that a round changed nothing."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _hook(edges: DataFrame, of: DataFrame) -> DataFrame:
    """Each edge (u, v) of ``edges`` with ``m``, the smallest neighbour that ``of`` has for u (or u itself)."""
    least = of.groupBy(F.col("u").alias("_mu")).agg(F.min("v").alias("_mv"))
    least = least.select("_mu", F.when(F.col("_mv") < F.col("_mu"), F.col("_mv")).otherwise(F.col("_mu")).alias("m"))
    return edges.join(least, F.col("u") == F.col("_mu")).select("u", "v", "m")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (any
    orderable id type, direction ignored). Rounds alternate two steps that keep
    components as they are: every vertex links its larger neighbours to its
    smallest neighbour, then its smaller ones. Long chains fold up, so the
    number of rounds grows with the logarithm of the size, and the edge set
    never grows. The loop ends when a round changes nothing.
    """
    u_v = edges.where(F.col("src") != F.col("dst")).select(
        F.when(F.col("src") > F.col("dst"), F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(F.col("src") > F.col("dst"), F.col("dst")).otherwise(F.col("src")).alias("v"),
    )
    star = cut_lineage(u_v.distinct())
    mark = _edge_mark(star)
    while mark[0]:
        both = star.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e"))
        both = both.select("e.u", "e.v")
        large = _hook(both, both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = cut_lineage(large)
        hooked = _hook(large, large)
        small = hooked.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
        small = cut_lineage(small.select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct())
        star, before, mark = small, mark, _edge_mark(small)
        if mark == before:
            break
    root = star.select(F.col("u").alias("_id"), F.col("v").alias("_root"))
    return vertices.select("id").distinct().join(root, F.col("id") == F.col("_id"), "left").select(
        "id", F.coalesce("_root", "id").alias("label")
    )


def shortest_ways(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """The nearest start of every vertex that a way leads to: id, distance and start.

    ``starts`` has ``id``; ``edges`` has ``src``, ``dst`` and ``length`` (not
    negative) and counts in both directions. Each round carries only the distances
    that the last one improved over one more edge, so there are as many rounds as
    the longest of the shortest ways has edges. Equal distances go to the least start.
    """
    ways = edges.where(F.col("src") != F.col("dst"))
    ways = ways.select("src", "dst", "length").unionByName(ways.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "length"))
    ways = cut_lineage(ways.groupBy("src", "dst").agg(F.min("length").alias("length")))
    found = cut_lineage(starts.select("id").distinct().select("id", F.struct(F.lit(0.0).alias("distance"), F.col("id").alias("start")).alias("best"), F.lit(True).alias("new")))
    while found.where("new").limit(1).count():
        step = F.struct((F.col("best.distance") + F.col("length")).alias("distance"), F.col("best.start").alias("start"))
        reached = found.where("new").join(ways, F.col("id") == F.col("src")).groupBy("dst").agg(F.min(step).alias("other"))
        both = found.join(reached, F.col("id") == F.col("dst"), "full")
        better = F.col("best").isNull() | (F.col("other") < F.col("best"))
        found = cut_lineage(both.select(F.coalesce("id", "dst").alias("id"), F.when(better, F.col("other")).otherwise(F.col("best")).alias("best"), F.coalesce(better, F.lit(False)).alias("new")))
    return found.select("id", "best.distance", "best.start")


def sew_components(parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Sew line parts within each group at ends shared by exactly two part ends.

    ``parts`` has the group columns, ``part_id`` (unique), and start/end
    coordinates ``sx, sy, ex, ey``. Two parts join where one of their ends sits
    on a node touched by exactly two part ends (a part whose ends meet closes on
    itself). Returns part_id with ``line``: the id of the sewn line it belongs
    to. No noding: crossings and overlaps are left alone.
    """
    ends = parts.select(
        *group,
        "part_id",
        F.explode(F.array(F.struct(F.col("sx").alias("x"), F.col("sy").alias("y")), F.struct(F.col("ex").alias("x"), F.col("ey").alias("y")))).alias("_end"),
    ).select(*group, "part_id", "_end.x", "_end.y")
    nodes = ends.groupBy(*group, "x", "y").agg(
        F.count(F.lit(1)).alias("_deg"), F.min("part_id").alias("src"), F.max("part_id").alias("dst")
    )
    joins = cut_lineage(nodes.where((F.col("_deg") == 2) & (F.col("src") != F.col("dst"))).select("src", "dst"))
    joined = joins.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    comps = connected_components(joined, joins)
    alone = parts.select(F.col("part_id").alias("id")).join(joined, "id", "left_anti").withColumn("label", F.col("id"))
    return comps.unionByName(alone).select(F.col("id").alias("part_id"), F.col("label").alias("line"))


def line_parts(df: DataFrame, keys: Sequence[str], geom: str = "geom") -> DataFrame:
    """One row per non-empty line part: keys, part_id = struct(keys, part_no), ends and planar length."""
    exploded = df.where(F.col(geom).isNotNull()).select(*keys, F.posexplode(F.col(f"{geom}.parts")).alias("_pos", "_p"))
    lines = exploded.where((F.col("_p.dim") == 1) & (F.size(F.col("_p.rings")[0]) > 0))
    r = "_p.rings[0]"
    return lines.select(
        *keys,
        F.struct(*[F.col(k) for k in keys], F.col("_pos").alias("part_no")).alias("part_id"),
        F.expr(f"{r}[0].x").alias("sx"),
        F.expr(f"{r}[0].y").alias("sy"),
        F.expr(f"element_at({r}, -1).x").alias("ex"),
        F.expr(f"element_at({r}, -1).y").alias("ey"),
        F.expr(
            f"if(size({r}) < 2, 0D, aggregate(sequence(1, size({r}) - 1), 0D, (acc_q, i_q) -> acc_q + "
            f"hypot({r}[i_q].x - {r}[i_q - 1].x, {r}[i_q].y - {r}[i_q - 1].y)))"
        ).alias("length"),
    )


def check_acyclic(edges: DataFrame, refs: Sequence[str], deps: Sequence[str]) -> None:
    """Fail if the edges hold a cycle.

    Each round drops the edges of objects that no remaining edge leads to, so
    there are as many rounds as the longest path has edges. Edges that no round
    can drop lie on a cycle or behind one.
    """
    left, n = edges, edges.count()
    while n:
        led_to = left.select(*[F.col(d).alias(r) for r, d in zip(refs, deps)]).distinct()
        left = cut_lineage(left.join(led_to.hint("merge"), list(refs), "left_semi"))
        before, n = n, left.count()
        if n == before:
            raise RuntimeError(f"dependency cycle: {n} edges lie on a cycle or behind one")


def object_depths(edges: DataFrame, refs: Sequence[str], deps: Sequence[str]) -> DataFrame:
    """Each object that depends on another, with the edges of the longest path that ends at it as ``depth``.

    ``edges`` says that ``deps`` is defined on ``refs``; self-edges are ignored
    and repeated edges count once. Each round drops the edges of objects that no
    edge leads to any more; an object's depth is the round that dropped the last
    edge to it. There is one row for each object, however many lead to it. A
    cycle makes the job fail.
    """
    e = edges.select(*refs, *deps).distinct()
    itself = F.lit(True)
    for r, d in zip(refs, deps):
        itself = itself & F.col(r).eqNullSafe(F.col(d))
    left = cut_lineage(e.where(~itself))
    n, depth, found = left.count(), 0, left.select(*deps).limit(0).withColumn("depth", F.lit(0))
    while n:
        objects = left.select(*deps).distinct()
        left_now = cut_lineage(left.join(objects.toDF(*refs).hint("merge"), list(refs), "left_semi"))
        before, n, depth = n, left_now.count(), depth + 1
        if n == before:
            raise RuntimeError(f"dependency cycle: {n} edges lie on a cycle or behind one")
        free = objects.join(left_now.select(*deps).distinct().hint("merge"), list(deps), "left_anti")
        found, left = found.unionByName(free.withColumn("depth", F.lit(depth))), left_now
    return cut_lineage(found)


def dependency_depths(edges: DataFrame, ref: Sequence[str], dep: Sequence[str]) -> DataFrame:
    """Every object reachable from each root with the length of the longest path.

    ``edges`` says that ``dep`` depends on ``ref`` (each a tuple of columns).
    Self-edges are ignored, repeated edges count once. Roots appear as ``ref``
    but never as ``dep``. Level k holds the (root, object) pairs joined by a
    path of exactly k edges; the depth is the largest such k. A cycle makes the
    job fail before any level is built.
    """
    refs = [F.col(c).alias(f"ref_{i}") for i, c in enumerate(ref)]
    deps = [F.col(c).alias(f"dep_{i}") for i, c in enumerate(dep)]
    n = len(ref)
    e = edges.select(*refs, *deps).distinct()
    self_edge = F.lit(True)
    for i in range(n):
        self_edge = self_edge & (F.col(f"ref_{i}") == F.col(f"dep_{i}"))
    e = cut_lineage(e.where(~self_edge))
    ref_cols = [f"ref_{i}" for i in range(n)]
    dep_cols = [f"dep_{i}" for i in range(n)]
    check_acyclic(e, ref_cols, dep_cols)
    roots = (
        e.select(*[F.col(c).alias(f"o_{i}") for i, c in enumerate(ref_cols)])
        .subtract(e.select(*[F.col(c).alias(f"o_{i}") for i, c in enumerate(dep_cols)]))
    )
    level = roots.select(
        *[F.col(f"o_{i}").alias(f"root_{i}") for i in range(n)], *[F.col(f"o_{i}").alias(f"cur_{i}") for i in range(n)]
    )
    level = cut_lineage(level)
    found = None
    depth = 0
    while True:
        depth += 1
        cond = [F.col(f"cur_{i}") == F.col(f"ref_{i}") for i in range(n)]
        nxt = level.join(e.hint("merge"), cond, "inner").select(
            *[F.col(f"root_{i}") for i in range(n)], *[F.col(f"dep_{i}").alias(f"cur_{i}") for i in range(n)]
        ).distinct()
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        tagged = nxt.withColumn("depth", F.lit(depth))
        found = tagged if found is None else found.unionByName(tagged)
        level = nxt
    if found is None:
        empty = level.limit(0).withColumn("depth", F.lit(0))
        return empty
    result = found.groupBy(*[f"root_{i}" for i in range(n)], *[f"cur_{i}" for i in range(n)]).agg(F.max("depth").alias("depth"))
    return cut_lineage(result)
