"""The tree merge against a single merge of each whole group, and the dissolve jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators import merge as M
from tests.geoms import polygon


def _squares(spark, seed, n=300):
    """Unit-ish squares in three groups: one hot group with most rows (many of
    them repeated in one spot), one spread group, and a NULL group key."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.random()
        if k < 0.6:
            grp, x, y = "hot", rnd.choice([0.0, rnd.uniform(0, 40)]), rnd.uniform(0, 3)
        elif k < 0.9:
            grp, x, y = "spread", rnd.uniform(-200, 200), rnd.uniform(-200, 200)
        else:
            grp, x, y = None, rnd.uniform(0, 10), rnd.uniform(0, 10)
        s = rnd.uniform(0.5, 2.0)
        rows.append((i, grp, polygon([(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)])))
    schema = StructType([StructField("id", LongType()), StructField("grp", StringType()), StructField("geom", G.GEOM_TYPE)])
    return spark.createDataFrame(rows, schema).repartition(5)


def _area(col):
    return T.call("lf_jts_area", F.col(col))


@pytest.mark.parametrize("seed,fan_in", [(1, 2), (2, 2), (3, 256)])
def test_tree_union_equals_single_union(spark, seed, fan_in):
    df = _squares(spark, seed)
    tree = M.tree_merge(
        df, ["grp"], "geom", "lf_union_all", cell=1.0, chunk=4, partition_bits=1, cell_bits=1, fan_in=fan_in, count_as="n"
    )
    got = {r["grp"]: (r["a"], r["n"]) for r in tree.select("grp", _area("geom").alias("a"), "n").collect()}
    whole = df.groupBy("grp").agg(T.call("lf_union_all", F.collect_list("geom")).alias("u"), F.count(F.lit(1)).alias("n"))
    expected = {r["grp"]: (r["a"], r["n"]) for r in whole.select("grp", _area("u").alias("a"), "n").collect()}
    assert got.keys() == expected.keys()
    for k, (a, n) in expected.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(a, rel=1e-9, abs=1e-9)


def test_tree_hull_equals_single_hull(spark):
    df = _squares(spark, 3)
    tree = M.tree_merge(df, ["grp"], "geom", "lf_hull_all", cell=2.0, chunk=3, partition_bits=2, cell_bits=2, fan_in=3)
    got = {r["grp"]: r["a"] for r in tree.select("grp", _area("geom").alias("a")).collect()}
    whole = df.groupBy("grp").agg(T.call("lf_hull_all", F.collect_list("geom")).alias("h"))
    expected = {r["grp"]: r["a"] for r in whole.select("grp", _area("h").alias("a")).collect()}
    assert got == pytest.approx(expected, rel=1e-9)


def test_tree_merge_skips_rows_without_box(spark):
    rows = [(1, "a", None), (2, "a", polygon([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)])), (3, "b", None)]
    schema = StructType([StructField("id", LongType()), StructField("grp", StringType()), StructField("geom", G.GEOM_TYPE)])
    df = spark.createDataFrame(rows, schema)
    out = M.tree_merge(df, ["grp"], "geom", "lf_union_all", cell=1.0, count_as="n").select("grp", "n", _area("geom").alias("a"))
    assert [tuple(r) for r in out.collect()] == [("a", 1, 1.0)]


def test_dissolved_parcels_keep_the_total_area(spark, sf0001):
    from layerforge.operators import quality as Q
    from layerforge.operators import spatial_join as SJ
    from layerforge.plans import generalise

    out = generalise.parcels_dissolved_by_commune(spark, sf0001)
    got = {r["insee_code"]: r["a"] for r in out.groupBy("insee_code").agg(F.sum("area").alias("a")).collect()}
    p = spark.read.parquet(f"{sf0001}/parcels.parquet").where(SJ.nonempty("geom"))
    drawn = p.select("insee_code", Q.polygonal(T.call("lf_as_drawn", F.col("geom"))).alias("geom"))
    whole = drawn.groupBy("insee_code").agg(T.call("lf_union_all", F.collect_list("geom")).alias("u"))
    expected = {r["insee_code"]: r["a"] for r in whole.select("insee_code", _area("u").alias("a")).collect() if r["a"] > 0}
    assert got.keys() == expected.keys()
    for k, a in expected.items():
        assert got[k] == pytest.approx(a, rel=1e-7)
