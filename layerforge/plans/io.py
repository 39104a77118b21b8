"""Input, output and streaming jobs over the network tables.

Written outputs go under the session's output folder (``layerforge.output.dir``,
else ``<warehouse>/layerforge``), one sub-folder per job and input folder, so
runs over different table folders never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.operators import keys as K
from layerforge.sources import delimited as D
from layerforge.sources import layers as L
from layerforge.sources import tables as TB
from layerforge.session import job_dir, read_table
from layerforge.streaming import history as H
from layerforge.streaming import propagate as P

LAYER_TABLES = ["parcels", "buildings", "communes", "trenches", "cables", "chambers", "addresses"]


def geocoded_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Uploaded report files loaded all-or-nothing per file into a point layer.

    Writes the layer and the list of rejected files; returns the written layer.
    """
    out = job_dir(spark, "reports", tables)
    loaded = L.load_reports(read_table(spark, tables, "import_lines"))
    loaded.rejects.write.mode("overwrite").parquet(f"{out}/rejected_files")
    loaded.rows.write.mode("overwrite").parquet(f"{out}/layer")
    return spark.read.parquet(f"{out}/layer")


def report_points(spark: SparkSession, tables: str) -> DataFrame:
    """Uploaded report lines mapped as points from their longitude and latitude
    columns, line by line (a malformed line is skipped, its file is kept)."""
    loaded = L.report_points(read_table(spark, tables, "import_lines"))
    return loaded.rows.select(
        "file_name", "line_no", "lon", "lat", F.col("geom.type").alias("type"), F.col("geom.srid").alias("srid")
    )


def ingested_layers(spark: SparkSession, tables: str, mode: str = "overwrite") -> DataFrame:
    """Uploaded layer files loaded into one Lambert-93 multi-geometry layer.

    Writes (``mode`` overwrite or append) the layer and the rejected lines with
    their reasons; returns file, line, attributes, type and box of each feature.
    """
    out = job_dir(spark, "ingest_layers", tables)
    loaded = L.ingest_layers(read_table(spark, tables, "import_lines"), 2154)
    loaded.rejects.write.mode("overwrite").parquet(f"{out}/rejected_lines")
    TB.write_layer(loaded.rows, f"{out}/layer", mode)
    layer = spark.read.parquet(f"{out}/layer")
    return layer.select(
        "file_name",
        "line_no",
        "fid",
        "nom",
        "nature",
        F.col("geom.type").alias("type"),
        F.col("geom.bbox.xmin").alias("xmin"),
        F.col("geom.bbox.ymin").alias("ymin"),
        F.col("geom.bbox.xmax").alias("xmax"),
        F.col("geom.bbox.ymax").alias("ymax"),
    )


ADDRESS_EXPORT_COLUMNS = ["addr_id", "st_num", "street", "city", "sro_code"]


def address_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Chosen address columns exported as semicolon CSV with a header; returns the files read back."""
    out = job_dir(spark, "address_export", tables)
    a = read_table(spark, tables, "addresses").select(*ADDRESS_EXPORT_COLUMNS)
    D.export_csv(a, out, ADDRESS_EXPORT_COLUMNS, ";", True)
    return D.read_exported_csv(spark, out, a.schema, ";")


ADDRESS_CSV_SCHEMA = (
    "addr_id BIGINT, st_num STRING, street STRING, city STRING, postcode STRING, insee_code STRING, "
    "sro_code STRING, source STRING, updated_year INT, note STRING"
)


def addresses_loaded_from_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses exported as comma CSV with a header, then bulk-loaded by position
    into a wider schema: the fields land in the listed columns, ``note`` is NULL."""
    out = job_dir(spark, "address_load", tables)
    a = read_table(spark, tables, "addresses")
    cols = [c.split()[0] for c in ADDRESS_CSV_SCHEMA.split(", ") if not c.startswith("note ")]
    D.export_csv(a.select(*cols), out, cols, ",", True)
    return D.load_csv(spark, out, ADDRESS_CSV_SCHEMA, cols, header=True, sep=",")


def parcels_with_nature(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the table ``parcels_with_nature`` by the parcels whose nature is known."""
    root = job_dir(spark, "materialize", tables)
    parcels = read_table(spark, tables, "parcels")
    return TB.materialize(parcels.where(F.col("nature").isNotNull()), "parcels_with_nature", root)


def trenches_appended_to_cables(spark: SparkSession, tables: str) -> DataFrame:
    """Trenches appended to a copy of the cable layer (id and geometry mapped, the rest NULL).

    Returns the target after the append with a ``from_append`` check column.
    """
    out = job_dir(spark, "append_rows", tables)
    cables = read_table(spark, tables, "cables")
    cables.write.mode("overwrite").parquet(f"{out}/cables")
    trenches = read_table(spark, tables, "trenches")
    target = TB.append_rows(trenches, f"{out}/cables", {"trench_id": "cable_id", "geom": "geom"}, cables.schema)
    return target.select("cable_id", "cable_code", "geom", "from_append")


def addresses_by_serving_node(spark: SparkSession, tables: str) -> DataFrame:
    """One table of addresses per serving-node code, written in one pass; returns rows per table."""
    out = job_dir(spark, "split_by_node", tables)
    a = read_table(spark, tables, "addresses")
    run = TB.split_by_value(a, "sro_code", out)  # earlier runs may have left other tables
    return TB.read_split(spark, out, a.schema, run).groupBy("sro_code").agg(F.count(F.lit(1)).alias("n_rows"))


def addresses_clustered(spark: SparkSession, tables: str) -> DataFrame:
    """The address layer rewritten in Z-order of location; returns the written table."""
    out = job_dir(spark, "addresses_clustered", tables)
    a = read_table(spark, tables, "addresses")
    return TB.write_clustered(a, out).select(*a.columns)


def addresses_in_node_order(spark: SparkSession, tables: str) -> DataFrame:
    """The address layer rewritten in the order of serving nodes; returns the written table."""
    return TB.write_sorted(read_table(spark, tables, "addresses"), job_dir(spark, "addresses_sorted", tables), "sro_code")


def stacked_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Every map layer stacked into one feature table tagged with its table name."""
    out = job_dir(spark, "stacked_layers", tables)
    layers = {name: K.first_columns_with_geometry(read_table(spark, tables, name)) for name in LAYER_TABLES}
    stacked = K.union_with_source(layers)
    stacked.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    return written.select("source_file", "feature_id", F.col("geom.type").alias("type"), F.col("geom.srid").alias("srid"))


def _change_stream(spark: SparkSession, tables: str, max_files_per_trigger: int) -> DataFrame:
    schema = read_table(spark, tables, "opportunity_changes").schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables.rstrip('/')}/opportunity_changes*.parquet")


def opportunity_versions(spark: SparkSession, tables: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the opportunity change log into a history: which url each opportunity had between which changes."""
    root = job_dir(spark, "opportunity_history", tables)
    changes = _change_stream(spark, tables, max_files_per_trigger)
    H.keep_history(changes, root, "id_opp", "seq", "op", ["url", "changed_at"]).awaitTermination()
    found = H.current_history(spark, root)
    if found is None:  # no change at all
        found = H.version_chain(read_table(spark, tables, "opportunity_changes").limit(0), "id_opp", "seq", "op", ["url", "changed_at"])
    return found.select("id_opp", "version", "url", "changed_at", "from_seq", "to_seq")


def chamber_urls_from_change_stream(spark: SparkSession, tables: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the opportunity change log into chamber urls; returns the chambers with the latest committed urls.

    The stream reads the change files of the table folder; its checkpoint and
    versioned state live in the job folder, so a rerun resumes where the last
    one stopped.
    """
    root = job_dir(spark, "propagate_changes", tables)
    changes = _change_stream(spark, tables, max_files_per_trigger)
    chambers = read_table(spark, tables, "chambers").select("chamber_id", "id_coord", "url")
    query = P.propagate_changes(changes, chambers, root, "id_coord", "id_opp", "seq", "op", ["url"])
    query.awaitTermination()
    state = P.current_version(spark, root, "state")
    if state is None:
        return chambers
    # the chambers as they are now, not as they were when the last change came
    return K.update_from_lookup(chambers, state, "id_coord", "id_opp", ["url"], order=["seq"])
