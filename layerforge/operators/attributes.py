"""Attribute cleaning: schema changes, defaults, decimals, recoding and text fixes.

All of these are narrow projections: no shuffle, and everything stays in
Catalyst expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number as PostgreSQL's float reader accepts it: optional surrounding
# white space, optional sign, digits with an optional point, optional exponent.
FLOAT_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Accent folding for URL slugs: each character on the right becomes the letter
# on the left. Only these 52 characters are folded; others (such as œ and ÿ)
# are separators.
SLUG_FOLD = {
    "a": "àáâãäåāăą",
    "c": "çćĉč",
    "e": "èéêëēĕėęěæ",
    "h": "ḩ",
    "i": "ìíîïĩīĭ",
    "n": "ñ",
    "o": "òóôõöøōŏő",
    "s": "ßş",
    "u": "ùúûüũūŭů",
    "y": "ý",
}


def evolve_schema(
    df: DataFrame,
    add: Mapping[str, str] | None = None,
    rename: Mapping[str, str] | None = None,
    cast: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add NULL columns of the given types, rename columns, convert types.

    Conversions use ANSI casts, so a value that cannot be converted fails the
    job rather than turning into NULL.
    """
    out = df
    for name, dtype in (cast or {}).items():
        out = out.withColumn(name, F.col(name).cast(dtype))
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if add:
        out = out.withColumns({name: F.lit(None).cast(dtype) for name, dtype in add.items()})
    return out


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and only NULL) by a constant per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def to_decimal(column: Column, precision: int = 10, scale: int = 2) -> Column:
    """Fixed-point value of a double: its 15-significant-digit decimal form rounded
    to ``scale`` with halves away from zero. Overflow fails the job."""
    return F.when(column.isNotNull(), F.format_string("%.14e", column).cast(f"decimal({precision},{scale})"))


def round_decimal(df: DataFrame, column: str, precision: int = 10, scale: int = 2) -> DataFrame:
    return df.withColumn(column, to_decimal(F.col(column), precision, scale))


def recode(source: Column, mapping: Mapping[str, str]) -> Column:
    """Listed values mapped exactly, every other value (and NULL) unchanged."""
    out = None
    for old, new in mapping.items():
        out = (F.when(source == F.lit(old), F.lit(new))) if out is None else out.when(source == F.lit(old), F.lit(new))
    return source if out is None else out.otherwise(source)


def recode_values(df: DataFrame, source: str, target: str, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumn(target, recode(F.col(source), mapping))


def replace_text(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Literal, case-sensitive replacement of every occurrence."""
    return df.withColumn(column, F.replace(F.col(column), F.lit(old), F.lit(new)))


def replace_by_rule(
    df: DataFrame, selector: str, source: str, target: str, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """The first rule whose LIKE pattern matches ``selector`` rewrites ``source``.

    Each rule is (pattern, old, new). No match, or a NULL selector, gives NULL.
    """
    out = None
    sel = F.col(selector)
    for pattern, old, new in rules:
        value = F.replace(F.col(source), F.lit(old), F.lit(new))
        out = F.when(sel.like(pattern), value) if out is None else out.when(sel.like(pattern), value)
    return df.withColumn(target, out if out is not None else F.lit(None).cast("string"))


def char_class(text: Column, position: int) -> Column:
    """'digit', 'letter' (ASCII only) or 'other' for the character at a 1-based position."""
    ch = F.substring(text, position, 1)
    return (
        F.when(ch.rlike("^[0-9]$"), F.lit("digit"))
        .when(ch.rlike("^[A-Za-z]$"), F.lit("letter"))
        .otherwise(F.lit("other"))
    )


def classify_character(df: DataFrame, column: str, position: int, out: str = "char_class") -> DataFrame:
    return df.withColumn(out, char_class(F.col(column), position))


def extract_suffix(df: DataFrame, column: str, n: int = 2) -> DataFrame:
    """Last ``n`` characters and the length in characters."""
    c = F.col(column)
    return df.withColumns({"suffix": F.expr(f"right(`{column}`, {int(n)})"), "code_length": F.char_length(c)})


def extract_at_marker(df: DataFrame, column: str, marker: str, start: int = 0) -> DataFrame:
    """Sorted distinct (value, extract) pairs.

    With p the 1-based position of the first marker (0 when absent), start 0
    gives the p - 1 characters before the marker and a positive start s gives
    p characters from position s. No marker gives ''; NULL gives NULL.
    """
    c = F.col(column)
    p = F.instr(c, marker)
    if start <= 0:
        piece = F.when(p > 0, F.expr(f"substring(`{column}`, 1, instr(`{column}`, '{_sql_quote(marker)}') - 1)"))
    else:
        piece = F.when(p > 0, F.expr(f"substring(`{column}`, {int(start)}, instr(`{column}`, '{_sql_quote(marker)}'))"))
    extract = F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(piece, F.lit("")))
    return (
        df.select(c.alias(column), extract.alias("extract"))
        .distinct()
        .orderBy(F.col(column).asc_nulls_last(), F.col("extract").asc_nulls_last())
    )


def _sql_quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def slug(text: Column) -> Column:
    """URL slug: lower case, the fold table, runs outside [a-z0-9-] to one space,
    trimmed, spaces to hyphens. NULL stays NULL."""
    src = "".join(SLUG_FOLD.values())
    dst = "".join(letter * len(chars) for letter, chars in SLUG_FOLD.items())
    folded = F.translate(F.lower(text), src, dst)
    spaced = F.regexp_replace(folded, r"[^a-z0-9-]+", " ")
    return F.replace(F.trim(spaced), F.lit(" "), F.lit("-"))


def slugify_column(df: DataFrame, column: str, out: str = "slug") -> DataFrame:
    return df.withColumn(out, slug(F.col(column)))


def _float_value(text: Column) -> Column:
    """The text read as a double, or NULL when it is not a finite, in-range number."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    as_double = trimmed.try_cast("double")
    mantissa = F.regexp_extract(trimmed, r"^[+-]?([0-9.]*)", 1)
    underflow = (as_double == 0) & mantissa.rlike("[1-9]")
    ok = text.rlike(FLOAT_TEXT) & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf"))) & ~underflow
    return F.when(ok, as_double)


def clean_int(text: Column) -> Column:
    """Integer from text through a double, halves to even; NULL if unreadable or out of int range."""
    rounded = F.rint(_float_value(text))
    return F.when((rounded >= -2147483648) & (rounded <= 2147483647), rounded.cast("int"))


def clean_numeric(text: Column, dtype: str = "decimal(38,15)") -> Column:
    """Decimal from text through a double written with 15 significant digits; NULL on failure."""
    value = _float_value(text)
    return F.when(value.isNotNull(), F.format_string("%.14e", value).try_cast(dtype))


def clean_int_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``columns`` maps each source text column to its integer output column."""
    return df.withColumns({out: clean_int(F.col(src)) for src, out in columns.items()})


def clean_numeric_columns(df: DataFrame, columns: Mapping[str, str], dtype: str = "decimal(38,15)") -> DataFrame:
    return df.withColumns({out: clean_numeric(F.col(src), dtype) for src, out in columns.items()})
