"""Topology on the executors through JTS, the geometry library Spark ships with.

The Java sources beside this package (``layerforge/java``) wrap JTS as Spark
Java UDFs taking and returning the layer geometry struct. They are compiled
once per source version with ``javac`` into a jar, added to the running
session with ``ADD JAR`` (which also ships it to executors) and registered
with ``registerJavaFunction``. Set ``spark.layerforge.jts.jar`` to use a jar built
ahead of time instead.

Only topology goes through here: validity, repair, predicates, overlays,
buffers, simplification, sewing and enclosing shapes. Measures and boxes are
native expressions (:mod:`layerforge.functions.geometry`).
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from layerforge.functions.geometry import GEOM_TYPE
from layerforge.functions.javac import build_jar

_JAVA_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "java")
_LOCK = threading.Lock()

XY_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
INVALIDITY_TYPE = StructType(
    [StructField("reason", StringType()), StructField("x", DoubleType()), StructField("y", DoubleType())]
)
CIRCLE_TYPE = StructType(
    [StructField("cx", DoubleType()), StructField("cy", DoubleType()), StructField("radius", DoubleType())]
)
PIECE_TYPE = StructType([StructField("dim", IntegerType()), StructField("length", DoubleType())])
SEWN_TYPE = StructType([StructField("n_lines", LongType()), StructField("length", DoubleType())])
CELL_PIECE_TYPE = StructType(
    [
        StructField("area", DoubleType()),
        StructField("n_holes", IntegerType()),
        StructField(
            "sides",
            ArrayType(
                StructType(
                    [
                        StructField("side", IntegerType()),
                        StructField("low", DoubleType()),
                        StructField("high", DoubleType()),
                        StructField("at_low", BooleanType()),
                        StructField("at_high", BooleanType()),
                    ]
                )
            ),
        ),
        StructField("touches", ArrayType(XY_TYPE)),
        StructField("geom", GEOM_TYPE),
    ]
)
SPLIT_TYPE = StructType([StructField("first", BooleanType()), StructField("x", DoubleType()), StructField("y", DoubleType())])
TILE_FEATURES_TYPE = StructType(
    [StructField("z", IntegerType()), StructField("x", IntegerType()), StructField("y", IntegerType()), StructField("features", BinaryType())]
)

# name -> (class, return type)
_UDFS = {
    "lf_invalidity": ("Invalidity", INVALIDITY_TYPE),
    "lf_repair": ("Repair", GEOM_TYPE),
    "lf_as_drawn": ("AsDrawn", GEOM_TYPE),
    "lf_simplify": ("Simplify", GEOM_TYPE),
    "lf_buffer": ("Buffer", GEOM_TYPE),
    "lf_interior_point": ("InteriorPoint", XY_TYPE),
    "lf_oriented_envelope_area": ("OrientedEnvelopeArea", DoubleType()),
    "lf_hull": ("Hull", GEOM_TYPE),
    "lf_hull_all": ("HullAll", GEOM_TYPE),
    "lf_min_circle": ("MinCircle", CIRCLE_TYPE),
    "lf_relate": ("Relate", BooleanType()),
    "lf_distance": ("Distance", DoubleType()),
    "lf_overlay": ("Overlay", GEOM_TYPE),
    "lf_union_all": ("UnionAll", GEOM_TYPE),
    "lf_sew_lines": ("SewLines", SEWN_TYPE),
    "lf_sew_pieces": ("SewPieces", ArrayType(PIECE_TYPE)),
    "lf_cell_pieces": ("CellPieces", ArrayType(CELL_PIECE_TYPE)),
    "lf_splits": ("Splits", ArrayType(SPLIT_TYPE)),
    "lf_parse_wkt": ("ParseWkt", GEOM_TYPE),
    "lf_split_at_points": ("SplitAtPoints", ArrayType(DoubleType())),
    "lf_shrink": ("Shrink", GEOM_TYPE),
    "lf_polygonal_part": ("PolygonalPart", GEOM_TYPE),
    "lf_jts_area": ("JtsArea", DoubleType()),
    "lf_tile_features": ("TileFeatures", ArrayType(TILE_FEATURES_TYPE)),
    "lf_write_tile": ("WriteTile", LongType()),
}


def ensure_registered(spark: SparkSession | None = None) -> SparkSession:
    """Register the JTS UDFs on the session (idempotent)."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    with _LOCK:
        if spark.conf.get("layerforge.jts.registered", "false") == "true" and spark.catalog.functionExists(
            "lf_repair"
        ):
            return spark
        jar = spark.conf.get("spark.layerforge.jts.jar", None) or build_jar(spark, _JAVA_DIR, "layerforge-jts")
        spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, rtype) in _UDFS.items():
            spark.udf.registerJavaFunction(name, f"layerforge.jts.Udfs${cls}", rtype)
        spark.conf.set("layerforge.jts.registered", "true")
    return spark


def call(name: str, *args: Column) -> Column:
    """A registered JTS UDF as a Column (registers on first use)."""
    ensure_registered()
    return F.call_function(name, *args)


def sql(text: str) -> Column:
    """A SQL expression that may call the ``lf_*`` UDFs."""
    ensure_registered()
    return F.expr(text)
