"""Small geometry rows built by the tests, in the layer geometry struct."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

from layerforge.functions.geometry import GEOM_TYPE


def geom(type_name, parts, srid=2154):
    """``parts`` is a list of (dim, rings), each ring a list of (x, y) or (x, y, z)."""
    if parts is None:
        return None
    out = []
    xs, ys = [], []
    for dim, rings in parts:
        rr = []
        for ring in rings:
            vs = []
            for v in ring:
                x, y = float(v[0]), float(v[1])
                z = float(v[2]) if len(v) > 2 else None
                xs.append(x)
                ys.append(y)
                vs.append((x, y, z))
            rr.append(vs)
        out.append((dim, rr))
    bbox = (min(xs), min(ys), max(xs), max(ys)) if xs else None
    return (type_name, srid, bbox, out)


def point(x, y, srid=2154):
    return geom("POINT", [(0, [[(x, y)]])], srid)


def line(coords, srid=2154):
    return geom("LINESTRING", [(1, [coords])], srid)


def polygon(*rings, srid=2154):
    return geom("POLYGON", [(2, list(rings))], srid)


def multipolygon(*polys, srid=2154):
    return geom("MULTIPOLYGON", [(2, list(rings)) for rings in polys], srid)


SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
BOWTIE = [(0, 0), (10, 10), (10, 0), (0, 10), (0, 0)]
SPIKE = [(0, 0), (10, 0), (10, 10), (15, 15), (10, 10), (0, 10), (0, 0)]
HOLE = [(4, 4), (4, 6), (6, 6), (6, 4), (4, 4)]
ISLAND = [(20, 20), (21, 20), (21, 21), (20, 21), (20, 20)]


def layer(spark, rows, key="id", key_type=LongType(), extra=None):
    """A DataFrame of (key, [extra string columns...], geom)."""
    fields = [StructField(key, key_type)]
    for name in extra or []:
        fields.append(StructField(name, StringType()))
    fields.append(StructField("geom", GEOM_TYPE))
    return spark.createDataFrame(rows, StructType(fields))
