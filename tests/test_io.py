"""Sources, sinks and the change stream, checked by reading back what was written."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from layerforge.operators.keys import update_from_lookup
from layerforge.sources import delimited as D
from layerforge.sources import layers as L
from layerforge.sources import tables as TB


def _scratch():
    return tempfile.mkdtemp(prefix="layerforge-io-")


def test_csv_export_round_trip(spark):
    rows = [
        (1, "12", "Rue; des Prés", 'Le "Bourg"', None),
        (2, "", "  spaced  ", "multi\nline", "SRO-1 "),
        (3, None, "Allée", "Forêt\r", ""),
        (3, None, "Allée", "Forêt\r", ""),
    ]
    df = spark.createDataFrame(rows, "addr_id long, st_num string, street string, city string, sro_code string")
    out = os.path.join(_scratch(), "csv")
    D.export_csv(df, out, df.columns, ";", True)
    back = D.read_exported_csv(spark, out, df.schema, ";")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert "addr_id;st_num;street;city;sro_code" in text
    assert '"Rue; des Prés"' in text and '"Le ""Bourg"""' in text and ';"";' in text


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_reports_are_all_or_nothing_per_file(spark):
    # Made-up report files for the test.
    files = {
        "signalements_a.csv": [
            "nom,categorie,description,quartier,lat,lon\r",
            'Marais 1,Bruit,"Trou, ""grand""",,45.5,3.25\r',
            'Lac 2,Voirie,"",Centre,,\r',
        ],
        "signalements_b.csv": [
            "nom,categorie,description,quartier,lat,lon",
            "Val 3,Bruit,x,y,45,5;3.1",
        ],
        "signalements_c.csv": [
            "nom,categorie,description,quartier,lat,lon",
            "Val 4,Bruit,x,y,45.1,3.1",
            "nom,categorie,description,quartier,lat,lon",
        ],
    }
    loaded = L.load_reports(_lines(spark, files))
    rows = {(r["file_name"], r["line_no"]): r for r in loaded.rows.collect()}
    assert set(rows) == {("signalements_a.csv", 2), ("signalements_a.csv", 3)}
    first = rows[("signalements_a.csv", 2)]
    assert first["description"] == 'Trou, "grand"' and first["quartier"] is None
    assert (first["geom"]["parts"][0]["rings"][0][0]["x"], first["geom"]["srid"]) == (3.25, 4326)
    second = rows[("signalements_a.csv", 3)]
    assert second["description"] == "" and second["geom"] is None
    assert {r["file_name"] for r in loaded.rejects.collect()} == {"signalements_b.csv", "signalements_c.csv"}


def test_report_points_reject_lines_not_files(spark):
    # Made-up report files for the test.
    files = {
        "signalements_a.csv": [
            "nom,categorie,description,quartier,lat,lon",
            "Val 3,Bruit,x,y,45,5;3.1",
            "Val 4,Bruit,x,y,45.1,-3.1",
            "Val 5,Bruit,x,y,,2.0",
        ],
    }
    loaded = L.report_points(_lines(spark, files))
    rows = {r["line_no"]: r for r in loaded.rows.collect()}
    assert set(rows) == {3, 4}
    v = rows[3]["geom"]["parts"][0]["rings"][0][0]
    assert (v["x"], v["y"], rows[3]["geom"]["srid"], rows[3]["geom"]["type"]) == (-3.1, 45.1, 4326, "POINT")
    assert rows[4]["geom"] is None
    assert [(r["line_no"], r["reason"]) for r in loaded.rejects.collect()] == [(2, "coordinate")]


def test_layer_files_reject_bad_lines(spark):
    # Made-up layer files for the test.
    files = {
        "couche_x.csv": [
            "﻿fid;nom;nature;srid;wkt\r",
            "1;A;;2154;point (700000 6600000)\r",
            "2;B;eau;4326;POINT Z (3 46.5 12)\r",
            "3;C;eau;3857;POLYGON EMPTY\r",
            "4;D;eau;2154;POLYGON ((0 0, 1 0, 1\r",
            "5;E;eau;9999;POINT (1 2)\r",
            "x;F;eau;2154;POINT (1 2)\r",
            "fid;nom;nature;srid;wkt\r",
            "8;G;eau;2154\r",
        ]
    }
    loaded = L.ingest_layers(_lines(spark, files), 2154)
    rows = {r["line_no"]: r for r in loaded.rows.collect()}
    assert set(rows) == {2, 3, 4}
    assert rows[2]["nature"] == "" and rows[2]["geom"]["type"] == "MULTIPOINT"
    v = rows[3]["geom"]["parts"][0]["rings"][0][0]
    assert (v["x"], v["y"], v["z"]) == (pytest.approx(700000.0, abs=1e-6), pytest.approx(6600000.0, abs=1e-6), 12.0)
    assert rows[4]["geom"]["type"] == "MULTIPOLYGON" and rows[4]["geom"]["bbox"] is None
    reasons = {r["line_no"]: r["reason"] for r in loaded.rejects.collect()}
    assert reasons == {5: "wkt", 6: "srid", 7: "fid", 9: "field count"}


def test_split_by_value_replaces_only_written_values(spark):
    out = os.path.join(_scratch(), "split")
    first = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id int, code string")
    TB.split_by_value(first, "code", out)
    second = spark.createDataFrame([(4, "A"), (5, "a ")], "id int, code string")
    TB.split_by_value(second, "code", out)
    back = TB.read_split(spark, out, first.schema)
    assert sorted((r["code"], r["id"]) for r in back.collect()) == [("A", 4), ("B", 2), ("a ", 5)]


def test_split_by_value_keeps_empty_text(spark):
    out = os.path.join(_scratch(), "split")
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "x/=y")], "id int, code string")
    TB.split_by_value(rows, "code", out)
    assert sorted((r["code"], r["id"]) for r in TB.read_split(spark, out, rows.schema).collect()) == [("", 1), ("x/=y", 3)]


def test_materialize_replaces_the_columns_too(spark):
    root = _scratch()
    TB.materialize(spark.createDataFrame([(1, "x")], "id int, nature string"), "lf_test_columns", root)
    again = TB.materialize(spark.createDataFrame([(2.5,)], "size double"), "lf_test_columns", root)
    assert [tuple(r) for r in again.collect()] == [(2.5,)] and again.columns == ["size"]


def test_materialize_replaces_a_table_that_reads_itself(spark):
    root = _scratch()
    base = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id int, nature string")
    TB.materialize(base.where("nature IS NOT NULL"), "lf_test_materialized", root)
    again = TB.materialize(spark.table("lf_test_materialized").where("nature IS NOT NULL"), "lf_test_materialized", root)
    assert sorted(r["id"] for r in again.collect()) == [1, 3]


def test_clustered_layout_keeps_rows_and_skips_files(spark):
    from tests.geoms import layer, point

    rows = [(i, point((i % 50) * 100.0, (i // 50) * 100.0)) for i in range(2500)] + [(9999, None)]
    df = layer(spark, rows)
    out = os.path.join(_scratch(), "clustered")
    back = TB.write_clustered(df, out, num_files=16)
    assert back.count() == 2501
    window = back.where((F.col("geom.bbox.xmax") >= 0) & (F.col("geom.bbox.xmin") <= 150) & (F.col("geom.bbox.ymax") >= 0) & (F.col("geom.bbox.ymin") <= 150))
    assert window.count() == 4
    files_hit = window.select(F.input_file_name()).distinct().count()
    assert files_hit <= 2


def _changes(spark, rows):
    return spark.createDataFrame(rows, "seq long, op string, id_opp string, url string")
