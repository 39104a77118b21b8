"""Session helpers: reading layer tables, shared working folders and lineage cuts."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "layerforge", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Shared folder for written layers: ``spark.layerforge.output.dir`` or the warehouse."""
    configured = spark.conf.get("spark.layerforge.output.dir", None)
    return (configured or f"{warehouse_dir(spark)}/layerforge").rstrip("/")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The output folder of a job over one folder of tables, so that runs over different folders never mix."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_dir(spark)}/{job}/{tag}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, falling back to the warehouse."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    return f"{warehouse_dir(spark)}/_checkpoints"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage so iterative jobs keep short plans.

    Uses a reliable checkpoint when the session names a checkpoint folder, and
    otherwise writes a Parquet table under the warehouse and reads it back.
    Both survive the loss of an executor.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isDefined() or spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    path = f"{warehouse_dir(spark)}/_lineage/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
