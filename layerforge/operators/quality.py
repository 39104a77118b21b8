"""Geometry audit and repair.

Validity and repair run in the executor JVM through JTS. A repair reads the
geometry as drawn: the covered area is the set of points enclosed by an odd
number of polygon rings over all parts, every vertex is kept in the noded
linework, and zero-area pieces such as spikes become lines. Valid geometries
are never touched, and ``when`` keeps the repair from running on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators.dedupe import ordered_row_number


def invalidity(geom: str = "geom") -> Column:
    """NULL for valid, NULL and empty geometries; else struct(reason, x, y)."""
    return T.call("lf_invalidity", F.col(geom))


def is_invalid(geom: str = "geom") -> Column:
    return F.col(geom).isNotNull() & invalidity(geom).isNotNull()


def make_valid(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Invalid geometries replaced by their as-drawn repair; valid ones unchanged."""
    return df.withColumn(geom, T.call("lf_as_drawn", F.col(geom)))


def audit_geometry(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Three labelled counts in one scan: invalid, null, and invalid whose repair is
    a collection (a subset of invalid)."""
    inv = invalidity(geom)
    flagged = df.select(F.col(geom)).withColumn("_inv", inv)
    counts = flagged.agg(
        F.count_if(F.col("_inv").isNotNull()).alias("invalid"),
        F.count_if(F.col(geom).isNull()).alias("null"),
        F.count_if(
            F.col("_inv").isNotNull()
            & (F.upper(T.call("lf_repair", F.col(geom)).getField("type")) == F.lit("GEOMETRYCOLLECTION"))
        ).alias("collection"),
    )
    return counts.unpivot([], ["invalid", "null", "collection"], "check", "n")


def invalid_reasons(df: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """Key, reason and location of every invalid geometry."""
    out = df.withColumn("_inv", invalidity(geom)).where(F.col("_inv").isNotNull())
    return out.select(key, F.col("_inv.reason").alias("reason"), F.col("_inv.x").alias("x"), F.col("_inv.y").alias("y"))


def flag_quarantine(df: DataFrame, geom: str = "geom", flag: str = "quarantined") -> DataFrame:
    """Adds ``flag``: true for a non-NULL invalid geometry. NULL geometries are kept."""
    return df.withColumn(flag, F.coalesce(is_invalid(geom), F.lit(False)))


def polygonal(geom: Column) -> Column:
    """Only the polygon parts, as a MULTIPOLYGON (empty when none)."""
    return T.call("lf_polygonal_part", geom)


def drop_redundant_vertices(geom: Column) -> Column:
    """Douglas-Peucker at tolerance 0 without validity fix-up: repeated and collinear
    vertices go."""
    return T.call("lf_simplify", geom, F.lit(0.0), F.lit(False))


def zero_buffer(geom: Column) -> Column:
    return T.call("lf_buffer", geom, F.lit(0.0), F.lit(8))


def _as_multi(col: Column) -> Column:
    t = F.upper(col.getField("type"))
    multi = (
        F.when(t == "POINT", F.lit("MULTIPOINT"))
        .when(t == "LINESTRING", F.lit("MULTILINESTRING"))
        .when(t == "POLYGON", F.lit("MULTIPOLYGON"))
        .otherwise(t)
    )
    return F.when(col.isNotNull(), col.withField("type", multi))


def repair_to_polygons(df: DataFrame, geom: str = "geom", where: Column | None = None, simplify: bool = True) -> DataFrame:
    """Repair (invalid rows only), keep polygon parts, optionally simplify at 0, as MULTIPOLYGON.

    ``where`` restricts the rows changed (for example invalid rows, or
    collections); other rows are left as they are.
    """
    g = F.col(geom)
    fixed = polygonal(T.call("lf_as_drawn", g))
    if simplify:
        fixed = _as_multi(polygonal(drop_redundant_vertices(fixed)))
    target = where if where is not None else F.lit(True)
    return df.withColumn(geom, F.when(g.isNotNull() & target, fixed).otherwise(g))


def repair_zero_buffer(df: DataFrame, geom: str = "geom", only_invalid_rows: bool = True) -> DataFrame:
    """Invalid polygons replaced by their zero-width buffer, as MULTIPOLYGON. Lossy."""
    g = F.col(geom)
    buffered = _as_multi(polygonal(zero_buffer(g)))
    target = is_invalid(geom) if only_invalid_rows else g.isNotNull()
    return df.withColumn(geom, F.when(target, buffered).otherwise(g))


def repair_explode(df: DataFrame, key: str, dim: int = 2, geom: str = "geom", keep: list[str] | None = None) -> DataFrame:
    """Repair, explode into single parts, keep parts of dimension ``dim`` and number
    them 1..n by key then area descending. Adds row_id, part (the part struct) and area."""
    cols = keep if keep is not None else [c for c in df.columns if c != geom]
    fixed = df.where(F.col(geom).isNotNull()).withColumn(geom, T.call("lf_as_drawn", F.col(geom)))
    parts = fixed.select(*cols, F.explode(F.col(f"{geom}.parts")).alias("part")).where(F.col("part.dim") == dim)
    parts = parts.withColumn("area", F.expr(G.part_area_sql("part")))
    return ordered_row_number(parts, [F.col(key).asc(), F.col("area").desc()], (), "row_id")


@dataclass
class RepairResult:
    """The repaired layer and the audits taken before the repair and before the last fix."""

    layer: DataFrame
    audit_before: DataFrame
    audit_after: DataFrame


def repair_layer(df: DataFrame, geom: str = "geom", stage=None) -> RepairResult:
    """The four-step repair procedure.

    1. audit; 2. repair invalid geometries, reduce collections (and any other
    non-polygonal result) to their polygon parts, delete NULL geometries,
    simplify at tolerance 0; 3. audit again; 4. replace what is still invalid
    by its zero-width buffer. Every remaining geometry is a MULTIPOLYGON.

    ``stage`` (a function DataFrame -> DataFrame, such as
    :func:`layerforge.session.cut_lineage`) materialises step 2 so that the
    repair runs once for both the second audit and the last fix.
    """
    before = audit_geometry(df, geom)
    g = F.col(geom)
    repaired = df.withColumn(geom, F.when(is_invalid(geom), T.call("lf_repair", g)).otherwise(g))
    t = F.upper(F.col(f"{geom}.type"))
    reduced = repaired.withColumn(
        geom, F.when(F.col(geom).isNotNull() & ~t.isin("POLYGON", "MULTIPOLYGON"), polygonal(F.col(geom))).otherwise(F.col(geom))
    )
    reduced = reduced.where(F.col(geom).isNotNull())
    simplified = reduced.withColumn(geom, _as_multi(drop_redundant_vertices(F.col(geom))))
    if stage is not None:
        simplified = stage(simplified)
    after = audit_geometry(simplified, geom)
    final = simplified.withColumn(
        geom, F.when(is_invalid(geom), _as_multi(polygonal(zero_buffer(F.col(geom))))).otherwise(F.col(geom))
    )
    return RepairResult(final, before, after)
