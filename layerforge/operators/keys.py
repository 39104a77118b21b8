"""Key checks, lookups, set operations and stacking.

Groupings use partial (map-side) aggregation, so a key holding a large share
of the rows is pre-aggregated before the shuffle. Lookups first cut the
source to one row per key, so joins never multiply target rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys seen more than once, with n_key = count of non-NULL key values.

    A repeated NULL key is listed with n_key 0.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.col(key)).alias("n_key"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that break a primary key: NULL or repeated, with their row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col(key).isNull() | (F.col("n_rows") > 1))
    )


def conditional_share(df: DataFrame, by: Sequence[str], condition: Column) -> DataFrame:
    """Rows per group and the percentage meeting ``condition`` (NULL counts as not met)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.lit(100.0) * F.count_if(F.coalesce(condition, F.lit(False))) / F.count(F.lit(1))).alias("share"),
    )


def collect_values(df: DataFrame, column: str, by: Sequence[str] = (), out: str = "values") -> DataFrame:
    """Every value of ``column`` per group in one array sorted ascending, NULLs last
    and kept, repeats kept; ``n`` is the group's row count.

    Repeats are counted per (group, value) with map-side partial aggregation
    first, so the shuffle carries distinct values with their counts.
    """
    v = F.col(column)
    counts = df.groupBy(*by, column).agg(F.count(F.lit(1)).alias("_c"))
    agg = counts.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.when(v.isNotNull(), F.struct(v.alias("v"), F.col("_c").alias("c"))))).alias("_vc"),
        F.sum(F.when(v.isNull(), F.col("_c")).otherwise(F.lit(0))).alias("_nulls"),
        F.sum("_c").alias("n"),
    )
    expanded = F.flatten(F.transform(F.col("_vc"), lambda s: F.array_repeat(s["v"], s["c"].cast("int"))))
    padded = F.concat(expanded, F.array_repeat(F.lit(None).cast(df.schema[column].dataType), F.col("_nulls").cast("int")))
    return agg.select(*by, padded.alias(out), F.col("n").cast("bigint").alias("n"))


def delete_orphans(df: DataFrame, lookup: DataFrame, on: str, lookup_key: str) -> DataFrame:
    """Rows whose key is NULL or found in the lookup; repeated lookup keys do not repeat rows."""
    keys = lookup.select(F.col(lookup_key).alias("_lk"))
    found = df.join(keys, F.col(on) == F.col("_lk"), "left_semi")
    return df.where(F.col(on).isNull()).unionByName(found)


def missing_keys(df: DataFrame, lookup: DataFrame, on: str, lookup_key: str) -> DataFrame:
    """Rows where ``on NOT IN (lookup_key values)`` is true.

    SQL semantics: a single NULL among the lookup values empties the result,
    and a NULL ``on`` is output only if the lookup has no rows at all. Both
    checks are scalar subqueries, so the lookup is never broadcast whole.
    """
    lookup_nulls = lookup.where(F.col(lookup_key).isNull()).select(F.count(F.lit(1))).scalar()
    lookup_rows = lookup.select(F.count(F.lit(1))).scalar()
    keys = lookup.select(F.col(lookup_key).alias("_lk"))
    return (
        df.join(keys, F.col(on) == F.col("_lk"), "left_anti")
        .where(lookup_nulls == 0)
        .where(F.col(on).isNotNull() | (lookup_rows == 0))
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], value: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest (order..., value...) tuple, NULL lowest."""
    best = F.max(F.struct(*[F.col(c) for c in (*order, *value)])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in value])


def update_from_lookup(
    target: DataFrame,
    source: DataFrame,
    on: str,
    source_key: str,
    columns: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``columns`` from the source row with the same key; ``matched`` flags
    rows that found one (a NULL source value still overwrites).

    The source is first cut to one row per key: the greatest by ``order`` then
    by the copied values. It is shuffled, never sent whole to every task.
    """
    src = latest_per_key(source, source_key, order, columns)
    src = src.select(F.col(source_key).alias("_sk"), *[F.col(c).alias(f"_src_{c}") for c in columns])
    joined = target.join(src.hint("merge"), F.col(on) == F.col("_sk"), "left")
    matched = F.col("_sk").isNotNull()
    out = joined.withColumns({c: F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c)) for c in columns})
    return out.withColumn("matched", matched).drop("_sk", *[f"_src_{c}" for c in columns])


def common_values(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct value tuples present in both tables; NULL matches NULL.

    Each table is cut to its distinct values first, so that repeated ones are
    neither sorted nor sent to other tasks.
    """
    return a.select(*columns).distinct().intersect(b.select(*columns).distinct())


def exclusive_values(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct value tuples of the first table absent from the second; NULL matches NULL."""
    return a.select(*columns).distinct().subtract(b.select(*columns).distinct())


def union_with_source(tables: Mapping[str, DataFrame], by_name: bool = False, tag: str = "source_file") -> DataFrame:
    """Stack tables keeping every row and add the table name (lower case) as ``tag``.

    Stacking is by position unless ``by_name``; it is one logical union, with no
    shuffle.
    """
    tagged = [df.withColumn(tag, F.lit(name.lower())) for name, df in tables.items()]
    if by_name:
        return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), tagged)
    return reduce(lambda x, y: x.union(y), tagged)


def first_columns_with_geometry(df: DataFrame, geom: str = "geom") -> DataFrame:
    """The first column (the feature id) and the geometry, by position."""
    return df.select(F.col(df.columns[0]).cast("bigint").alias("feature_id"), F.col(geom).alias("geom"))


def map_to_target(source: DataFrame, target_schema, column_map: Mapping[str, str]) -> DataFrame:
    """Source rows in target column order: mapped columns cast to the target types,
    every other target column NULL."""
    by_target = {t: s for s, t in column_map.items()}
    cols = []
    for field in target_schema.fields:
        if field.name in by_target:
            cols.append(F.col(by_target[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return source.select(*cols)
