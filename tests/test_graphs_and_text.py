"""Graph jobs, numbering and text cleaning on small tables built by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layerforge.functions import topology as T
from layerforge.operators import attributes as A
from layerforge.operators import dedupe as D
from layerforge.operators import graph as GR
from layerforge.operators import keys as K
from tests.geoms import geom, layer


def test_connected_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(202)] + [(500,), (501,), (900,)], "id long")
    labels = {r["id"]: r["label"] for r in GR.connected_components(vertices, edges).collect()}
    assert all(labels[i] == 0 for i in range(201))
    assert labels[500] == labels[501] == 500 and labels[900] == 900 and labels[201] == 201


def test_sewing_an_x_without_and_with_noding(spark):
    x = geom("MULTILINESTRING", [(1, [[(0, 0), (10, 10)]]), (1, [[(0, 10), (10, 0)]])])
    df = layer(spark, [(1, x)], key="cable_id")
    parts = GR.line_parts(df, ["cable_id"])
    sewn = GR.sew_components(parts, ["cable_id"])
    assert sewn.select("line").distinct().count() == 2
    noded = df.select(T.call("lf_sew_lines", F.col("geom"), F.lit(True)).alias("s")).first()["s"]
    assert noded["n_lines"] == 4


def test_sewing_joins_only_at_two_ends(spark):
    y = geom(
        "MULTILINESTRING",
        [(1, [[(0, 0), (5, 0)]]), (1, [[(5, 0), (10, 0)]]), (1, [[(10, 0), (15, 0)]]), (1, [[(10, 0), (10, 5)]])],
    )
    ring = geom("MULTILINESTRING", [(1, [[(0, 0), (1, 0)]]), (1, [[(0, 0), (1, 0)]])])
    df = layer(spark, [(1, y), (2, ring)], key="cable_id")
    sewn = GR.sew_components(GR.line_parts(df, ["cable_id"]), ["cable_id"])
    per = {r["g"]: r["n"] for r in sewn.groupBy(F.col("part_id.cable_id").alias("g")).agg(F.countDistinct("line").alias("n")).collect()}
    assert per == {1: 3, 2: 1}


def test_dependency_depths_and_cycle(spark):
    edges = spark.createDataFrame(
        [("s", "b", "s", "a"), ("s", "c", "s", "a"), ("s", "c", "s", "b"), ("s", "c", "s", "c"), ("s", "b", "s", "a")],
        "dep_schema string, dep_name string, ref_schema string, ref_name string",
    )
    d = GR.dependency_depths(edges, ["ref_schema", "ref_name"], ["dep_schema", "dep_name"])
    got = {r["cur_1"]: r["depth"] for r in d.collect()}
    assert got == {"b": 1, "c": 2}
    cyc = spark.createDataFrame(
        [("s", "x", "s", "y"), ("s", "y", "s", "x"), ("s", "b", "s", "a")],
        "dep_schema string, dep_name string, ref_schema string, ref_name string",
    )
    with pytest.raises(RuntimeError):
        GR.dependency_depths(cyc, ["ref_schema", "ref_name"], ["dep_schema", "dep_name"])


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_numbers_do_not_depend_on_partitioning(spark, parts):
    rows = [(i % 7, (i * 37) % 101, f"r{i}") for i in range(300)] + [(None, 5, "n1"), (None, 5, "n2")]
    df = spark.createDataFrame(rows, "k int, v int, tag string").repartition(parts)
    out = D.ordered_row_number(df, [F.col("v").asc(), F.col("tag").asc()], ["k"], "rn").collect()
    expected = {}
    for k in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(group, 1):
            expected[r[2]] = i
    assert {r["tag"]: r["rn"] for r in out} == expected


def _rank_key(t):
    return (t[0], -1 if t[1] is None else t[1], t[2])


def test_rank_within_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 10), (1, 10), (1, None), (1, 5), (2, 3)], "cell int, pop int")
    got = sorted(((r["cell"], r["pop"], r["rank"]) for r in D.rank_within(df, ["cell"], "pop", "rank").collect()), key=_rank_key)
    assert got == sorted([(1, 10, 2), (1, 10, 2), (1, None, 1), (1, 5, 4), (2, 3, 1)], key=_rank_key)


def test_key_checks_with_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    dup = {r["k"]: r["n_key"] for r in K.duplicate_keys(df, "k").collect()}
    assert dup == {1: 2, None: 0}
    pk = {r["k"]: r["n_rows"] for r in K.check_primary_key(df, "k").collect()}
    assert pk == {1: 2, None: 2}


def test_not_in_semantics(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, k string")
    clean = spark.createDataFrame([("a",)], "k2 string")
    with_null = spark.createDataFrame([("a",), (None,)], "k2 string")
    empty = spark.createDataFrame([], "k2 string")
    assert [r["id"] for r in K.missing_keys(rows, clean, "k", "k2").collect()] == [2]
    assert K.missing_keys(rows, with_null, "k", "k2").count() == 0
    assert sorted(r["id"] for r in K.missing_keys(rows, empty, "k", "k2").collect()) == [1, 2, 3]


def test_orphans_keep_null_keys_once(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "zz"), (3, None)], "id int, k string")
    lookup = spark.createDataFrame([("a",), ("a",)], "k2 string")
    assert sorted(r["id"] for r in K.delete_orphans(rows, lookup, "k", "k2").collect()) == [1, 3]


def test_slugs(spark):
    df = spark.createDataFrame([("Cœur d'Été",), ("a - b",), ("Straße",), ("!!!",), (None,)], "s string")
    got = [r["slug"] for r in A.slugify_column(df, "s").collect()]
    assert got == ["c-ur-d-ete", "a---b", "strase", "", None]


def test_clean_int_and_numeric(spark):
    cases = ["2.5", "3.5", "2.7", "1e3", " 12 ", "0012", "1,5", "1d", "3e9", "NaN", "", "12 bis", "1e-400", "-0.5"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r["i"] for r in A.clean_int_columns(df, {"s": "i"}).collect()]
    assert got == [2, 4, 3, 1000, 12, 12, None, None, None, None, None, None, None, 0]
    num = [r["d"] for r in A.clean_numeric_columns(df, {"s": "d"}).collect()]
    assert float(num[0]) == 2.5 and num[6] is None and float(num[3]) == 1000.0


def test_character_classes_and_markers(spark):
    df = spark.createDataFrame([("12",), ("1b",), ("1é",), ("1",), (None,)], "s string")
    assert [r["c"] for r in A.classify_character(df, "s", 2, "c").collect()] == ["digit", "letter", "other", "other", "other"]
    comp = spark.createDataFrame([("3Ø45",), ("345",), (None,)], "c string")
    got = [(r["c"], r["extract"]) for r in A.extract_at_marker(comp, "c", "Ø", 0).collect()]
    assert got == [("345", ""), ("3Ø45", "3"), (None, None)]
    pehd = spark.createDataFrame([("PEHD:32",)], "c string")
    assert A.extract_at_marker(pehd, "c", "PEHD:", 6).first()["extract"] == "3"


def test_decimal_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(172.5,), (-0.5,), (None,)], "e double")
    got = [r["e"] for r in A.round_decimal(df, "e", 10, 0).collect()]
    assert [None if v is None else int(v) for v in got] == [173, -1, None]


def test_rule_recoding_and_lookup_updates(spark):
    ch = spark.createDataFrame([(1, "AXT7", "CH-1"), (2, "T01", "CH-2"), (3, "Q", "CH-3"), (4, None, "CH-4")], "id int, t string, c string")
    rules = [("A_T7", "CH-", "CHA-"), ("T0_", "CH-", "CHT-")]
    assert [r["n"] for r in A.replace_by_rule(ch, "t", "c", "n", rules).collect()] == ["CHA-1", "CHT-2", None, None]
    target = spark.createDataFrame([(1, "k1", "old"), (2, "k2", "old"), (3, None, "old")], "id int, k string, url string")
    src = spark.createDataFrame([("k1", 1, "a"), ("k1", 2, None), ("k9", 1, "x")], "key string, ts int, url string")
    out = {r["id"]: (r["url"], r["matched"]) for r in K.update_from_lookup(target, src, "k", "key", ["url"], ["ts"]).collect()}
    assert out == {1: (None, True), 2: ("old", False), 3: ("old", False)}


def test_dependency_rounds_send_no_edges_to_every_task(spark, monkeypatch):
    plans, write = [], GR.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(GR, "cut_lineage", noted)
    edges = spark.createDataFrame([(f"v{i}", f"v{i + 1}") for i in range(4)], "ref string, dep string")
    found = GR.dependency_depths(edges, ["ref"], ["dep"])
    assert sorted(tuple(r) for r in found.collect()) == [("v0", f"v{i}", i) for i in range(1, 5)]
    assert len(plans) > 8 and not any("Broadcast" in p for p in plans)


def test_common_values_are_cut_to_distinct_ones_before_they_meet(spark):
    a = spark.createDataFrame([("01",)] * 5 + [(None,), ("02",)], "code string")
    b = spark.createDataFrame([("01",)] * 3 + [(None,)] * 2 + [("03",)], "code string")
    found = K.common_values(a, b, ["code"])
    assert sorted(found.collect(), key=str) == [("01",), (None,)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") >= 2
