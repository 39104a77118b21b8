"""Geometry audit and repair jobs over the building and parcel layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators import quality as Q
from layerforge.session import cut_lineage, job_dir, read_table


def invalid_building_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Id, reason and location of every invalid building geometry."""
    return Q.invalid_reasons(read_table(spark, tables, "buildings"), "gid")


def quarantine_buildings(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Split buildings into a kept layer and a quarantine of invalid rows.

    One pass writes both tables as the two values of a ``quarantined``
    partition column, with every column of the input.
    """
    out = target or job_dir(spark, "quarantine_buildings", tables)
    flagged = Q.flag_quarantine(read_table(spark, tables, "buildings"))
    flagged.write.mode("overwrite").partitionBy("quarantined").parquet(out)
    written = spark.read.parquet(out)
    return written.select("gid", F.col("quarantined").cast("boolean").alias("quarantined"))


def repaired_building_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings repaired and exploded into single polygons, numbered by id then area."""
    b = read_table(spark, tables, "buildings").select("gid", "geom")
    return Q.repair_explode(b, "gid", 2, keep=["gid"]).select("row_id", "gid", "area")


def repair_buildings(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The four-step repair of the building layer.

    Writes the repaired layer and both audits under ``target``; step 2 is
    staged in shared storage so that the repair runs once.
    """
    out = target or job_dir(spark, "repair_buildings", tables)
    result = Q.repair_layer(read_table(spark, tables, "buildings"), stage=cut_lineage)
    result.audit_before.write.mode("overwrite").parquet(f"{out}/audit_before")
    result.audit_after.write.mode("overwrite").parquet(f"{out}/audit_after")
    result.layer.write.mode("overwrite").parquet(f"{out}/layer")
    layer = spark.read.parquet(f"{out}/layer")
    return layer.select(
        "gid",
        F.col("geom.type").alias("type"),
        F.coalesce(F.expr(G.area_sql("geom")), F.lit(0.0)).alias("area"),
        Q.invalidity("geom").isNull().alias("valid"),
    )


def parcel_interior_points(spark: SparkSession, tables: str) -> DataFrame:
    """A point lying on each parcel, inside a polygon where there is one."""
    p = read_table(spark, tables, "parcels")
    pt = T.call("lf_interior_point", T.call("lf_as_drawn", F.col("geom")))
    return p.select("parcel_id", pt.alias("_pt")).select("parcel_id", F.col("_pt.x").alias("x"), F.col("_pt.y").alias("y"))


def parcel_label_points(spark: SparkSession, tables: str) -> DataFrame:
    """Label point per parcel after repair: centroid for polygons of at most 5
    vertices, an interior point otherwise, the point itself for points."""
    p = read_table(spark, tables, "parcels").select("parcel_id", "geom")
    fixed = Q.make_valid(p)
    fixed = G.with_centroid(fixed, "geom", "_centroid")
    t = F.upper(F.col("geom.type"))
    nv = F.expr(G.n_vertices_sql("geom"))
    empty = F.col("geom").isNull() | (F.size("geom.parts") == 0)
    method = (
        F.when(empty, F.lit(None).cast("string"))
        .when(t == "POINT", F.lit("point"))
        .when(t.isin("POLYGON", "MULTIPOLYGON") & (nv <= 5), F.lit("centroid"))
        .otherwise(F.lit("interior"))
    )
    fixed = fixed.withColumn("method", method)
    fixed = fixed.withColumn("_interior", F.when(F.col("method") == "interior", T.call("lf_interior_point", F.col("geom"))))
    interior = F.col("_interior")
    first = F.col("geom.parts")[0]["rings"][0][0]
    x = (
        F.when(F.col("method") == "point", first["x"])
        .when(F.col("method") == "centroid", F.col("_centroid.x"))
        .when(F.col("method") == "interior", interior["x"])
    )
    y = (
        F.when(F.col("method") == "point", first["y"])
        .when(F.col("method") == "centroid", F.col("_centroid.y"))
        .when(F.col("method") == "interior", interior["y"])
    )
    return fixed.select("parcel_id", "method", x.alias("x"), y.alias("y"))


def building_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The three audit counts of the building layer: invalid, NULL, and invalid
    whose repair is a collection."""
    return Q.audit_geometry(read_table(spark, tables, "buildings"))


def buildings_made_valid(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings with invalid geometries replaced by their as-drawn repair."""
    b = read_table(spark, tables, "buildings").select("gid", "geom")
    before = b.withColumn("_was_valid", Q.invalidity("geom").isNull())
    fixed = Q.make_valid(before)
    return fixed.select(
        "gid",
        F.col("geom.type").alias("type"),
        F.col("_was_valid").alias("was_valid"),
        Q.invalidity("geom").isNull().alias("valid"),
        F.expr(G.area_sql("geom")).alias("area"),
    )


def parcels_repaired_to_polygons(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid parcels repaired, cut to their polygon parts, cleaned of redundant
    vertices and promoted to MULTIPOLYGON; valid parcels unchanged."""
    p = read_table(spark, tables, "parcels").select("parcel_id", "geom")
    fixed = Q.repair_to_polygons(p, where=Q.is_invalid("geom"))
    return fixed.select(
        "parcel_id",
        F.col("geom.type").alias("type"),
        F.size("geom.parts").alias("n_parts"),
        F.expr(G.area_sql("geom")).alias("area"),
    )


def buildings_zero_buffered(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid buildings replaced by their zero-width buffer (lossy on bow-ties)."""
    b = Q.repair_zero_buffer(read_table(spark, tables, "buildings").select("gid", "geom"))
    return b.select("gid", F.col("geom.type").alias("type"), F.expr(G.area_sql("geom")).alias("area"))


def trenches_without_redundant_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Trench lines simplified at tolerance 0: repeated and collinear vertices go,
    the drawn line stays."""
    t = read_table(spark, tables, "trenches").select("trench_id", "geom")
    s = t.select(
        "trench_id",
        G.n_vertices("geom").alias("n_before"),
        G.line_length("geom").alias("length_before"),
        Q.drop_redundant_vertices(F.col("geom")).alias("geom"),
    )
    return s.select(
        "trench_id", "n_before", G.n_vertices("geom").alias("n_after"), "length_before",
        G.line_length("geom").alias("length_after"),
    )
