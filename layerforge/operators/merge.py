"""Per-group merging of geometries (union, hull) as a bounded tree of aggregations.

A group can be arbitrarily large: one commune, one cable phase or one parcel may
hold a large share of a layer, and many copies of one shape may sit in one grid
cell. Merging a whole group with a single ``collect_list`` would put all of it
in one task. Instead the rows are merged in levels where every merge sees a
bounded number of inputs:

1. chunks of at most ``chunk`` consecutive rows of an input partition, per
   (group, grid cell of the box centre);
2. the chunks of one input partition, per (group, cell);
3. partitions, ``2**partition_bits`` at a time;
4. grid cells, ``4**cell_bits`` at a time (a quadtree over the cell indices),
   until each group lies in at most four blocks;
5. the last blocks of each group.

A small job over the keys of the first-level pieces skips levels that are not
needed: levels 2-4 when no group has more than ``fan_in`` pieces, levels 2-3
collapse into one merge per (group, cell) when no cell has more than
``fan_in`` pieces, and level 4 is skipped when no group covers more than
``fan_in`` cells.

``combine`` must be an associative array function of geometries such as
``lf_union_all`` or ``lf_hull_all``: merging partial results gives the same
shape as merging all inputs at once. The first level is written to shared
storage so the later levels, and their planning, start from the reduced pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerforge.functions import topology as T
from layerforge.session import cut_lineage


def _merge(df: DataFrame, keys: Sequence[str], combine: str, first: bool = False) -> DataFrame:
    """Rows with equal ``keys`` merged; after the ``first`` level, a piece without others stays as it is."""
    pieces = F.collect_list("_g")
    merged = T.call(combine, pieces)
    return df.groupBy(*keys).agg((merged if first else F.when(F.size(pieces) == 1, pieces[0]).otherwise(merged)).alias("_g"), F.sum("_n").alias("_n"))


def tree_merge(
    df: DataFrame,
    by: Sequence[str],
    geom: str,
    combine: str,
    cell: float,
    chunk: int = 16384,
    partition_bits: int = 6,
    cell_bits: int = 3,
    fan_in: int = 256,
    count_as: str | None = None,
) -> DataFrame:
    """One row per group of ``by``: the group's ``geom`` values merged with ``combine``,
    and with ``count_as`` the number of rows merged.

    Rows with a NULL or empty box are left out. NULL group keys form their own
    group, as in ``groupBy``.
    """
    by = list(by)
    b = f"{geom}.bbox"
    cx = (F.col(f"{b}.xmin") + F.col(f"{b}.xmax")) / 2
    cy = (F.col(f"{b}.ymin") + F.col(f"{b}.ymax")) / 2
    row_id = F.monotonically_increasing_id()
    rows = df.where(F.col(b).isNotNull()).select(
        *by,
        F.col(geom).alias("_g"),
        F.floor(cx / cell).alias("_i"),
        F.floor(cy / cell).alias("_j"),
        F.shiftright(row_id, 33).alias("_p"),
        F.floor((row_id % (1 << 33)) / chunk).alias("_c"),
        F.lit(1).cast("bigint").alias("_n"),
    )
    pieces = cut_lineage(_merge(rows, [*by, "_i", "_j", "_p", "_c"], combine, first=True))
    per_cell = pieces.groupBy(*by, "_i", "_j").agg(F.count(F.lit(1)).alias("n"), F.max("_p").alias("p"))
    per_group = per_cell.groupBy(*by).agg(
        F.max("n").alias("n"),
        F.sum("n").alias("pieces"),
        F.max("p").alias("p"),
        F.count(F.lit(1)).alias("cells"),
        F.greatest(F.max("_i") - F.min("_i"), F.max("_j") - F.min("_j")).alias("span"),
    )
    stats = per_group.agg(*[F.max(k).alias(k) for k in ("n", "pieces", "p", "cells", "span")]).first()
    pieces_per_cell, pieces_per_group, max_p, cells, span = (
        int(stats[k] or 0) for k in ("n", "pieces", "p", "cells", "span")
    )
    if pieces_per_group <= fan_in:
        level = pieces
    elif pieces_per_cell <= fan_in:
        level = _merge(pieces, [*by, "_i", "_j"], combine)
    else:
        level = _merge(pieces, [*by, "_i", "_j", "_p"], combine)
        while max_p > 0:
            max_p >>= partition_bits
            level = _merge(level.withColumn("_p", F.shiftright("_p", partition_bits)), [*by, "_i", "_j", "_p"], combine)
        level = level.drop("_p")
    if pieces_per_group > fan_in and cells > fan_in:
        while span > 0:
            span >>= cell_bits
            shifted = level.withColumns({"_i": F.shiftright("_i", cell_bits), "_j": F.shiftright("_j", cell_bits)})
            level = _merge(shifted, [*by, "_i", "_j"], combine)
    out = _merge(level, by, combine).withColumnRenamed("_g", geom)
    return out.withColumnRenamed("_n", count_as) if count_as else out.drop("_n")
