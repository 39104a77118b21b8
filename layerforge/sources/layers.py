"""Loading uploaded layer and report files into geometry layers.

The uploads are a table of lines. Parsing, validation, reprojection and the
per-file accept/reject decision are Spark projections and one aggregation;
WKT is read by JTS on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T
from layerforge.operators.transforms import points_from_lonlat
from layerforge.sources.delimited import DECIMAL_TEXT, INTEGER_TEXT, parse_lines

REPORT_HEADER = "nom,categorie,description,quartier,lat,lon"
REPORT_FIELDS = ["nom", "categorie", "description", "quartier", "lat", "lon"]
LAYER_HEADER = "fid;nom;nature;srid;wkt"
LAYER_FIELDS = ["fid", "nom", "nature", "srid", "wkt"]
LAYER_SRIDS = (2154, 4326, 3857)


@dataclass
class Loaded:
    """Accepted rows and rejected files or lines (with a reason)."""

    rows: DataFrame
    rejects: DataFrame


def _bad_number(name: str):
    return (F.col(name) != "") & ~F.col(name).rlike(DECIMAL_TEXT)


def _checked_report_lines(lines: DataFrame, file_pattern: str) -> DataFrame:
    """Data lines of the report files with ``_reason``: NULL for a well-formed line,
    else why it is malformed."""
    src = lines.where(F.col("file_name").like(file_pattern)).dropDuplicates(["file_name", "line_no"])
    parsed = parse_lines(src, ",", REPORT_FIELDS, REPORT_HEADER, empty_is_null=True)
    data = parsed.where(F.col("line_no") > 1)
    reason = (
        F.when(F.col("_is_header"), F.lit("repeated header"))
        .when(F.col("_n_fields") != len(REPORT_FIELDS), F.lit("field count"))
        .when(_bad_number("lat") | _bad_number("lon"), F.lit("coordinate"))
    )
    return data.withColumn("_reason", reason)


def _report_rows(checked: DataFrame) -> DataFrame:
    rows = checked.select(
        "file_name",
        "line_no",
        "nom",
        "categorie",
        "description",
        "quartier",
        *[F.nullif(F.col(c), F.lit("")).cast("double").alias(c) for c in ("lat", "lon")],
    )
    return points_from_lonlat(rows, "lon", "lat", 4326)


def load_reports(lines: DataFrame, file_pattern: str = "signalements_%.csv") -> Loaded:
    """Report CSV files, all or nothing per file, as a point layer (x = lon, y = lat, SRID 4326).

    Line 1 is the header. A later line is malformed when it has not exactly six
    fields, repeats the header, or has a non-empty lat or lon that is not a
    decimal number; one malformed line rejects its whole file.
    An empty unquoted field is NULL, a quoted empty field an empty string, but
    an empty coordinate is NULL either way.
    """
    checked = _checked_report_lines(lines, file_pattern)
    bad_files = checked.where(F.col("_reason").isNotNull()).groupBy("file_name").agg(
        F.min("line_no").alias("line_no"), F.first("_reason").alias("reason")
    )
    good = checked.join(bad_files.select("file_name"), "file_name", "left_anti")
    return Loaded(_report_rows(good), bad_files)


def report_points(lines: DataFrame, file_pattern: str = "signalements_%.csv") -> Loaded:
    """Report lines as points, line by line: every well-formed line of every file
    becomes a row (NULL point when a coordinate is missing), and the malformed
    lines are rejected on their own with their reason."""
    checked = _checked_report_lines(lines, file_pattern)
    rejects = checked.where(F.col("_reason").isNotNull()).select("file_name", "line_no", F.col("_reason").alias("reason"))
    return Loaded(_report_rows(checked.where(F.col("_reason").isNull())), rejects)


def ingest_layers(lines: DataFrame, srid: int = 2154, file_pattern: str = "couche_%.csv") -> Loaded:
    """Layer files (fid;nom;nature;srid;wkt) as one multi-geometry layer in ``srid``.

    Line 1 and repeated headers are skipped. A line is rejected (with its
    reason) when it has not five fields, fid or srid is not an integer, the
    srid is not 2154, 4326 or 3857, or the WKT does not parse. Accepted
    features are reprojected and promoted to multi types; each keeps its file
    name and line number.
    """
    src = lines.where(F.col("file_name").like(file_pattern)).dropDuplicates(["file_name", "line_no"])
    parsed = parse_lines(src, ";", LAYER_FIELDS, LAYER_HEADER, empty_is_null=False)
    data = parsed.where((F.col("line_no") > 1) & ~F.col("_is_header"))
    srid_ok = F.col("srid").rlike(INTEGER_TEXT) & F.col("srid").try_cast("int").isin(*LAYER_SRIDS)
    data = data.withColumn(
        "_geom",
        F.when(
            (F.col("_n_fields") == len(LAYER_FIELDS)) & srid_ok,
            T.call("lf_parse_wkt", F.col("wkt"), F.col("srid").try_cast("int")),
        ),
    )
    reason = (
        F.when(F.col("_n_fields") != len(LAYER_FIELDS), F.lit("field count"))
        .when(~F.col("fid").rlike(INTEGER_TEXT) | F.col("fid").try_cast("bigint").isNull(), F.lit("fid"))
        .when(~srid_ok, F.lit("srid"))
        .when(F.col("_geom").isNull(), F.lit("wkt"))
    )
    checked = data.withColumn("_reason", reason)
    rejects = checked.where(F.col("_reason").isNotNull()).select("file_name", "line_no", F.col("_reason").alias("reason"))
    ok = checked.where(F.col("_reason").isNull()).select(
        "file_name",
        "line_no",
        F.col("fid").try_cast("bigint").alias("fid"),
        "nom",
        "nature",
        F.col("_geom").alias("geom"),
    )
    moved = G.reproject(ok, srid, "geom")
    multi = moved.withColumn("geom", F.col("geom").withField("type", F.expr(G.multi_type_sql("geom.type"))))
    return Loaded(multi, rejects)
