"""Row numbering, ranking and deduplication that hold up under skewed keys.

A window partitioned by a key puts a whole group in one task. These jobs avoid
that where a group may be huge:

* numbering (``ordered_row_number``) range-partitions on (keys, order), so a
  hot key spreads over several tasks, numbers rows inside each task and adds
  the counts of the earlier tasks of the same key;
* "keep the first" and "flag the group" are aggregations with map-side
  partial aggregation, joined back on the key (adaptive execution splits a
  skewed join partition);
* ranks are computed on the table of distinct (key, value) counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerforge.session import cut_lineage


def ordered_row_number(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    out: str = "row_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n per key group (or over the whole table) in ``order``.

    Gap-free and exact; rows equal in every order column take their numbers in
    any order. No single-partition window: the range shuffle splits large
    groups, the per-task numbering is a window on (keys, task), and the offsets
    come from the small table of (keys, task) counts.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    # Written once: rows and counts must see the same borders, which Spark samples anew for every plan.
    ranged = cut_lineage(df.repartitionByRange(n, *key_cols, *order).withColumn("_task", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*key_cols, F.col("_task")).orderBy(*order))
    )
    counts = ranged.groupBy(*keys, "_task").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*key_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    cond = [F.col("_task") == F.col("_o_task")] + [
        F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys
    ]
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_task").alias("_o_task"), "_offset")
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_task", "_local", "_offset", "_o_task", *[f"_o_{k}" for k in keys]
    )


def assign_row_ids(df: DataFrame, order: Sequence[Column], name: str = "row_id") -> DataFrame:
    """Gap-free ids 1..n in a required order."""
    return ordered_row_number(df, order, (), name)


def duplicate_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank: str = "row_rank") -> DataFrame:
    """Every row after the first of its key (NULLs group together), with its rank."""
    numbered = ordered_row_number(df, order, keys, rank)
    return numbered.where(F.col(rank) > 1).withColumn(rank, F.col(rank).cast("int"))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_key: str) -> DataFrame:
    """The row with the lowest ``order_key`` per key (NULL keys group together).

    ``order_key`` must be unique. A min aggregation with partial aggregation,
    joined back on the winning id.
    """
    first = df.groupBy(*keys).agg(F.min(order_key).alias("_first"))
    return df.join(first.select("_first"), F.col(order_key) == F.col("_first"), "left_semi")


def drop_superseded(df: DataFrame, key: str, column: str, placeholder: str) -> DataFrame:
    """Drop placeholder rows whose non-NULL key also has a non-NULL, non-placeholder value."""
    real = (F.col(column).isNotNull() & (F.col(column) != F.lit(placeholder))).cast("int")
    flags = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(real).alias("_has_real"))
        .where(F.col("_has_real") == 1)
        .select(F.col(key).alias("_k"))
    )
    superseded = df.join(flags, F.col(key) == F.col("_k"), "left").withColumn(
        "_drop", F.col("_k").isNotNull() & F.coalesce(F.col(column) == F.lit(placeholder), F.lit(False))
    )
    return superseded.where(~F.col("_drop")).drop("_k", "_drop")


def rank_within(df: DataFrame, keys: Sequence[str], value: str, out: str = "rank", nulls_highest: bool = True) -> DataFrame:
    """rank = 1 + rows of the same key with a higher ``value`` (NULL highest); ties share.

    Ranks come from the table of distinct (key, value) counts, so a crowded key
    costs one row per distinct value rather than one per row.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    order = F.col(value).desc_nulls_first() if nulls_highest else F.col(value).desc_nulls_last()
    higher = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(out, (F.lit(1) + F.coalesce(F.sum("_cnt").over(higher), F.lit(0))).cast("int"))
    ranks = ranks.select(*[F.col(k).alias(f"_r_{k}") for k in (*keys, value)], out)
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in (*keys, value)]
    return df.join(ranks, cond, "inner").drop(*[f"_r_{k}" for k in (*keys, value)])


def line_signature_sql(g: str) -> str:
    """Direction-free signature of a geometry's vertex sequence: the smaller of the
    per-part vertex arrays and their full reversal (parts and vertices)."""
    seq = f"transform({g}.parts, p_sig -> flatten(p_sig.rings))"
    rev = f"reverse(transform({seq}, s_sig -> reverse(s_sig)))"
    return f"least({seq}, {rev})"


def duplicate_lines(df: DataFrame, key: str, geom: str = "geom") -> DataFrame:
    """Ids to delete among geometries with the same type and the same vertices in
    either direction; the lowest id of each group is kept (``keep_id``)."""
    g = f"`{geom}`"
    sig = df.where(F.col(geom).isNotNull()).select(
        key, F.col(f"{geom}.type").alias("_type"), F.expr(line_signature_sql(g)).alias("_sig")
    )
    keep = sig.groupBy("_type", "_sig").agg(F.min(key).alias("keep_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return sig.join(keep, ["_type", "_sig"], "inner").where(F.col(key) != F.col("keep_id")).select(key, "keep_id")
