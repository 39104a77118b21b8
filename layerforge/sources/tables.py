"""Written tables: replace, append, split by value, spatially clustered layout, remote reads."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layerforge.operators.keys import map_to_target


def materialize(df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace ``name`` with the result of ``df``, which may read ``name`` itself.

    The result is written to a new version folder under ``root/name`` first
    (so the old version stays readable while the query runs). ``name`` is a view
    of the newest version and is switched in one step, whatever its columns:
    readers see the old table or the new one, never a mix or none.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{name}/version={uuid.uuid4().hex}"
    df.write.mode("error").parquet(location)
    quoted = ".".join(f"`{p}`" for p in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM parquet.`{location}`")
    return spark.table(name)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Replace a (temporary) view by the query."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_rows(source: DataFrame, target_path: str, column_map: Mapping[str, str], target_schema) -> DataFrame:
    """Append mapped source columns to the table at ``target_path`` in target column
    order, other target columns NULL, keeping duplicates.

    Returns the target read back, with ``from_append``: whether this call wrote the row.
    """
    spark = source.sparkSession

    def files() -> set[str]:
        return {f.rpartition("/")[2] for f in spark.read.schema(target_schema).parquet(target_path).inputFiles()}

    before = files()
    map_to_target(source, target_schema, column_map).write.mode("append").parquet(target_path)
    added = F.col("_metadata.file_name").isin(*sorted(files() - before))
    return spark.read.schema(target_schema).parquet(target_path).select("*", added.alias("from_append"))


def split_by_value(df: DataFrame, column: str, path: str) -> str:
    """One output table per distinct non-NULL value of ``column``, in one pass.

    Written as partition folders ``_table=:value`` with dynamic overwrite, so a
    value's earlier table is replaced and other values are left alone; the colon
    keeps empty text apart from NULL, which goes to no table. Rows are gathered
    by value first, so there are few files per value, and adaptive execution
    splits large values over tasks. Returns the run's name, which its rows carry.
    """
    run = uuid.uuid4().hex
    (
        df.where(F.col(column).isNotNull())
        .withColumn("_run", F.lit(run))
        .withColumn("_table", F.concat(F.lit(":"), F.col(column).cast("string")))
        .hint("rebalance", "_table")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_table")
        .parquet(path)
    )
    return run


def read_split(spark: SparkSession, path: str, schema: StructType, run: str | None = None) -> DataFrame:
    """Read back the tables written by :func:`split_by_value` with the input's schema, or only those that one run wrote."""
    rows = spark.read.schema(StructType([*schema.fields, StructField("_run", StringType())])).parquet(path)
    return (rows.where(F.col("_run") == run) if run else rows).select(*schema.names)


def _spread_bits_sql(v: str) -> str:
    """SQL interleaving the low 16 bits of ``v`` with zeros (for a Morton key)."""
    x = f"CAST({v} AS BIGINT)"
    x = f"(({x} | shiftleft({x}, 8)) & 16711935)"
    x = f"(({x} | shiftleft({x}, 4)) & 252645135)"
    x = f"(({x} | shiftleft({x}, 2)) & 858993459)"
    x = f"(({x} | shiftleft({x}, 1)) & 1431655765)"
    return x


ROWS_PER_FILE = 2_000_000  # of a clustered or sorted table, at most on average


def row_group_bytes(rows: int) -> int:
    """About a thousandth of a table of 100 bytes a row, but 1 to 128 MB: small tables have something to skip, large ones few groups."""
    return min(128 << 20, max(1 << 20, rows // 10))


def write_clustered(df: DataFrame, path: str, geom: str = "geom", num_files: int | None = None) -> DataFrame:
    """Rewrite a layer laid out by the Z-order (Morton) key of each box centre.

    The key quantises the centre on a 65536 x 65536 grid over the layer's extent
    (one small aggregation), the table is range-partitioned on it and sorted
    within files, and row groups carry min/max statistics for the nested
    box fields, so a box filter skips most files and row groups. Rows without a
    box sort first. Unless ``num_files`` is given, there are as many files as
    shuffle partitions, or more so that none holds many more than ROWS_PER_FILE
    rows. Returns the written table read back.
    """
    spark = df.sparkSession
    b = f"{geom}.bbox"
    ext = df.agg(
        F.min(f"{b}.xmin").alias("x0"), F.max(f"{b}.xmax").alias("x1"), F.min(f"{b}.ymin").alias("y0"), F.max(f"{b}.ymax").alias("y1"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    x0, x1, y0, y1 = (ext["x0"] or 0.0), (ext["x1"] or 1.0), (ext["y0"] or 0.0), (ext["y1"] or 1.0)
    w = max(x1 - x0, 1e-9)
    h = max(y1 - y0, 1e-9)
    cx = f"(({b}.xmin + {b}.xmax) / 2D)"
    cy = f"(({b}.ymin + {b}.ymax) / 2D)"
    qx = f"least(greatest(floor(({cx} - {x0!r}D) / {w!r}D * 65535D), 0), 65535)"
    qy = f"least(greatest(floor(({cy} - {y0!r}D) / {h!r}D * 65535D), 0), 65535)"
    key = F.expr(f"{_spread_bits_sql(qx)} | shiftleft({_spread_bits_sql(qy)}, 1)")
    n = num_files or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-ext["n"] // ROWS_PER_FILE))
    laid = df.withColumn("_zkey", key).repartitionByRange(n, F.col("_zkey").asc_nulls_first()).sortWithinPartitions("_zkey")
    laid.drop("_zkey").write.mode("overwrite").option("parquet.block.size", row_group_bytes(ext["n"])).parquet(path)
    return spark.read.parquet(path)


def write_sorted(df: DataFrame, path: str, column: str, num_files: int | None = None) -> DataFrame:
    """Rewrite a table in the order of ``column``, nulls last, and return it read back.

    The whole row takes part in the range borders, so a frequent value fills
    several files instead of one. Files, and row groups in them, overlap in the
    column at their end values only, and their statistics let a filter on one
    value skip the others.
    """
    spark = df.sparkSession
    rows = df.count()
    n = num_files or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_FILE))
    laid = df.withColumn("_spread", F.xxhash64(*df.columns, F.monotonically_increasing_id()))
    order = [F.col(column).asc_nulls_last(), F.col("_spread")]
    laid = laid.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_spread")
    laid.write.mode("overwrite").option("parquet.block.size", row_group_bytes(rows)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_remote(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A query on another database exposed as a DataFrame that later jobs can join.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries. The caller supplies credentials in
    ``properties``.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({query}) remote_query")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def write_layer(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a layer as Parquet (``mode`` overwrite or append)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
