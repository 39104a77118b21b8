"""Connected components on long chains and row numbering over many partitions."""

from __future__ import annotations

import os
import random
import subprocess
import sys

from pyspark.sql import functions as F

from layerforge.functions.javac import build_jar
from layerforge.functions.topology import _JAVA_DIR
from layerforge.operators.dedupe import ordered_row_number
from layerforge.operators.graph import connected_components


def test_shuffled_and_sorted_chains_are_one_component(spark):
    names = list(range(4000))
    random.Random(3).shuffle(names)
    chain = [(a, b) for a, b in zip(names, names[1:])]
    sorted_chain = [(10_000 + i, 10_001 + i) for i in range(3000)]
    # the smallest id at the far end of a descending run is the slow case of plain label passing
    zigzag = [(20_000 + (i if i % 2 else 5000 - i), 20_000 + (i + 1 if (i + 1) % 2 else 5000 - i - 1)) for i in range(2000)]
    edges = spark.createDataFrame(chain + sorted_chain + zigzag + [(50_000, 50_000)], "src long, dst long")
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    labels = {r["id"]: r["label"] for r in connected_components(ids, edges).collect()}
    assert {labels[n] for n in names} == {0}
    assert {labels[i] for i in range(10_000, 13_001)} == {10_000}
    assert len({labels[a] for a, _ in zigzag}) == 1
    assert labels[50_000] == 50_000


def test_numbers_are_gap_free_with_extra_columns(spark):
    rows = spark.range(1_000_000).select(
        F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"), "id"
    )
    out = ordered_row_number(rows, [F.col("k")], num_partitions=16)
    got = out.agg(F.count_distinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert tuple(got) == (1_000_000, 1, 1_000_000)


def test_java_helpers_compile_when_pyspark_is_imported_from_its_archive(spark, tmp_path):
    """The class path comes from the running JVM, not from where the Python module lies."""
    home = spark.sparkContext._jvm.java.lang.System.getenv("SPARK_HOME") or os.path.dirname(__import__("pyspark").__file__)
    lib = os.path.join(home, "python", "lib")
    archives = [os.path.join(lib, f) for f in os.listdir(lib) if f.endswith(".zip")] if os.path.isdir(lib) else []
    code = (
        "import pyspark; from pyspark.sql import SparkSession; from layerforge.functions.javac import build_jar\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"print('JAR', build_jar(s, {_JAVA_DIR!r}, 'check', {str(tmp_path)!r}), pyspark.__file__)\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_HOME": home, "PYTHONPATH": os.pathsep.join([*archives, root])}
    env.pop("PYSPARK_GATEWAY_PORT", None)
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "JAR " in done.stdout, done.stderr[-2000:]
    assert build_jar(spark, _JAVA_DIR, "check", str(tmp_path)).startswith(str(tmp_path))
