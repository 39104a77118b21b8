"""Delimited text: files read with a declared schema, uploaded lines parsed in Spark, CSV export.

Uploaded files arrive as a table of lines (file name, line number, text).
Fields are split with one regular expression that matches the separator only
outside double quotes, so parsing stays a Catalyst projection; files are then
accepted or rejected with one aggregation per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BOM = "\ufeff"  # byte-order mark

# A decimal number as typed in the report files: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# What the CSV parser reports for an unquoted empty field when reading back.
NULL_MARKER = "\u0000"


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: Sequence[str] | None = None,
    header: bool = True,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """CSV files read by position into ``columns`` of ``schema`` (all by default);
    other schema columns are NULL. A malformed row fails the load.

    An unquoted empty field is NULL, a quoted one an empty string; text is not
    trimmed. With ``multiline`` quoted fields may hold line breaks, at the cost
    of reading each file in one task; otherwise large files are split.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = list(columns) if columns else [f.name for f in st.fields]
    by_name = {f.name: f for f in st.fields}
    read_schema = StructType([by_name[n] for n in names])
    raw = (
        spark.read.schema(read_schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", multiline)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])


def export_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None, sep: str = ";", header: bool = True) -> None:
    """Write all or some columns as UTF-8 CSV.

    NULL is an empty unquoted field, an empty string is written as ``""``, and a
    value holding the separator, a quote or a line break is quoted with quotes
    doubled. Text is written unchanged (no trimming).
    """
    out = df.select(*(columns or df.columns))
    (
        out.write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read back a folder written by :func:`export_csv` with the same rules.

    An unquoted empty field is NULL and a quoted empty field an empty string:
    the parser reports the first as its null marker (a control character that
    text never holds) and the second as the empty value.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def clean_line(line: Column) -> Column:
    """The raw line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def split_fields(line: Column, sep: str) -> Column:
    """Fields of a delimited line, split on ``sep`` outside double quotes (still quoted)."""
    s = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    return F.split(line, f'{s}(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)


def unquote(field: Column, empty_is_null: bool = True) -> Column:
    """A field's value: quotes removed and doubled quotes undone; an empty unquoted
    field is NULL when ``empty_is_null``."""
    quoted = field.rlike('^".*"$')
    body = F.regexp_extract(field, '^"(.*)"$', 1)
    value = F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)
    if empty_is_null:
        return F.when(field == F.lit(""), F.lit(None).cast("string")).otherwise(value)
    return value


def parse_lines(lines: DataFrame, sep: str, names: Sequence[str], header: str, empty_is_null: bool = True) -> DataFrame:
    """Delimited lines split into named text fields.

    Adds ``_clean`` (the line without BOM and CR), ``_n_fields``, ``_is_header``
    and one column per name. A field with quotes only inside it is kept as it is.
    Line 1 of each file is the header and should be filtered out by the caller.
    """
    cleaned = lines.withColumn("_clean", clean_line(F.col("line")))
    parts = cleaned.withColumn("_fields", split_fields(F.col("_clean"), sep))
    cols = {name: unquote(F.get(F.col("_fields"), i), empty_is_null) for i, name in enumerate(names)}
    return parts.withColumns(
        {
            "_n_fields": F.size("_fields"),
            "_is_header": F.col("_clean") == F.lit(header),
            **cols,
        }
    ).drop("_fields")
