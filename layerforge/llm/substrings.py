"""Removing byte strings that occur more than once in a corpus, with suffix arrays.

Every window of the given length has a key, the least hash of the short strings
in it; equal windows have equal keys. Only windows whose key occurs more than
once can be repeated, so the rest of the corpus is never sorted. The others are
dealt into shards by key. Each shard's suffix array is built by induced sorting,
in linear time, and the common prefixes of neighbours, computed in text order,
tell which windows start elsewhere too.

A short string that very many texts hold gives one key to different windows,
more than a shard takes. The windows of such keys are counted one by one
instead, by a hash of the whole window, so no task depends on a single key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.functions.javac import build_jar
from layerforge.llm.common import keep, read_table

SHARD_BYTES = 2_000_000
_RUNS = "array<struct<first:int,last:int>>"
_FUNCTIONS = {
    "lf_window_runs": ("WindowRuns", "array<struct<key:bigint,start:int,starts:int,places:int>>"),
    "lf_repeated_starts": ("RepeatedStarts", f"array<{_RUNS}>"),
    "lf_cut": ("Cut", "struct<kept:binary,spans:array<struct<start:int,stop:int>>>"),
}


def _register(spark: SparkSession) -> None:
    """Build and register the Java functions on the session, once."""
    if spark.conf.get("spark.layerforge.text.registered", None):
        return
    jar = spark.conf.get("spark.layerforge.text.jar", None) or build_jar(spark, os.path.join(os.path.dirname(__file__), "java"), "layerforge-text")
    spark.sql(f"ADD JAR '{jar}'")
    for name, (kind, returns) in _FUNCTIONS.items():
        spark.udf.registerJavaFunction(name, f"layerforge.text.Repeats${kind}", returns)
    spark.conf.set("spark.layerforge.text.registered", "true")


def _text_key(text: Column) -> tuple[Column, Column]:
    """128 bits that name a text by its content: equal texts have equal repeats."""
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)


def _distinct(pieces: DataFrame) -> DataFrame:
    """Each distinct piece once, with its key and whether it stands for several."""
    return pieces.groupBy("key", "piece").agg(((F.count(F.lit(1)) > 1) | F.max("copied")).alias("copied"))


def shards_of(pieces: DataFrame) -> DataFrame:
    """The distinct pieces in rows of about SHARD_BYTES, those of a key together."""
    size = pieces.agg(F.coalesce(F.sum(F.length("piece")), F.lit(0))).first()[0]
    shards = max(1, -(-size // SHARD_BYTES))
    return _distinct(pieces).groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).agg(F.collect_list(F.struct("piece", "copied")).alias("all"))


def repeats_by_sorting(pieces: DataFrame, length: int) -> DataFrame:
    """The runs of repeated windows in each distinct piece (named by p1 and p2), from a suffix array of each shard."""
    p1, p2 = _text_key(F.col("piece"))
    sorted_ = shards_of(pieces).select(F.explode(F.arrays_zip(F.col("all"), F.call_function("lf_repeated_starts", F.col("all.piece"), F.lit(length)).alias("runs"))).alias("x"))
    everywhere = F.array(F.struct(F.lit(0).alias("first"), (F.length("piece") - length).alias("last")))
    found = sorted_.select("x.all.piece", "x.all.copied", "x.runs").select(p1.alias("p1"), p2.alias("p2"), F.when(F.col("copied"), everywhere).otherwise(F.col("runs")).alias("runs"))
    return found.where(F.size("runs") > 0)


def repeats_by_counting(pieces: DataFrame, length: int) -> DataFrame:
    """The same as :func:`repeats_by_sorting`, from a count of equal windows, however many pieces share a key."""
    p1, p2 = _text_key(F.col("piece"))
    starts = _distinct(pieces).select("piece", "copied", p1.alias("p1"), p2.alias("p2"), F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("at"))
    w1, w2 = _text_key(F.expr(f"substring(piece, at + 1, {length})"))
    windows = starts.select("p1", "p2", "at", "copied", w1.alias("w1"), w2.alias("w2"))
    often = windows.groupBy("w1", "w2").agg(((F.count(F.lit(1)) > 1) | F.max("copied")).alias("often")).where("often")
    often = keep(often.select("w1", "w2"), "repeated-windows")
    run = F.struct(F.col("at").alias("first"), F.col("at").alias("last"))
    return windows.join(often, ["w1", "w2"]).groupBy("p1", "p2").agg(F.collect_list(run).alias("runs"))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Where repeated strings of ``length`` bytes start in each distinct text.

    ``docs``: doc_id and bytes. Returns k1 and k2 (the text's key) and ``runs``,
    the first and last start of each run. Texts without repeats have no row.
    """
    spark = docs.sparkSession
    k1, k2 = _text_key(F.col("bytes"))
    runs = docs.select("doc_id", k1.alias("k1"), k2.alias("k2"), F.inline(F.call_function("lf_window_runs", F.col("bytes"), F.lit(length))))
    runs = keep(runs, "window-runs")
    often = runs.groupBy("key").agg(F.sum("places").alias("n")).where("n > 1").select(F.col("key").alias("_key"))
    # one text stands for its copies; every copy has each run once
    texts = runs.join(often, F.col("key") == F.col("_key")).groupBy("k1", "k2").agg(
        F.collect_set(F.struct("key", "start", "starts")).alias("found"), F.min("doc_id").alias("_id"), F.count(F.lit(1)).alias("n")
    )
    texts = texts.select(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), "_id", "found", (F.col("n") > F.size("found")).alias("copied"))
    named = docs.select("doc_id", "bytes", k1.alias("k1"), k2.alias("k2"))
    same = (F.col("k1") == F.col("_k1")) & (F.col("k2") == F.col("_k2")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    pieces = named.join(texts, same).select("k1", "k2", "bytes", "copied", F.inline("found"))
    piece = F.expr(f"substring(bytes, start + 1, starts + {length - 1})")
    pieces = keep(pieces.select("k1", "k2", "copied", "key", "start", "starts", piece.alias("piece")), "window-pieces")
    crowded = pieces.groupBy("key").agg(F.sum(F.col("starts") + length - 1).alias("size")).where(F.col("size") > SHARD_BYTES)
    crowded = F.broadcast(keep(crowded.select("key"), "crowded-keys"))  # at most one for each SHARD_BYTES of text
    found = repeats_by_sorting(pieces.join(crowded, "key", "left_anti"), length).unionByName(repeats_by_counting(pieces.join(crowded, "key", "left_semi"), length))
    p1, p2 = _text_key(F.col("piece"))
    placed = pieces.select("k1", "k2", "start", p1.alias("_p1"), p2.alias("_p2")).join(found, (F.col("p1") == F.col("_p1")) & (F.col("p2") == F.col("_p2")))
    moved = F.transform("runs", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last")))
    return placed.select("k1", "k2", moved.alias("runs")).groupBy("k1", "k2").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (bytes) and ``spans`` (start, stop of what was cut) beside the other columns.

    Every byte that a string of ``length`` bytes covers goes if the string also
    starts anywhere else in the table, in the same text or another; all
    occurrences go. A null text counts as empty. Matches never cross texts.
    Repeated rows are copies of each other. With ``whole_characters``, a
    character that would be cut in part stays.
    """
    spark = docs.sparkSession
    _register(spark)
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    runs = keep(repeated_windows(docs.select(F.col(doc_id).alias("doc_id"), content.alias("bytes")), length), "repeats")
    k1, k2 = _text_key(content)
    others = docs.drop("kept", "spans")
    marked = others.withColumns({"_t1": k1, "_t2": k2}).join(runs, (F.col("_t1") == F.col("k1")) & (F.col("_t2") == F.col("k2")), "left")
    cut = marked.withColumn("_cut", F.call_function("lf_cut", content, F.col("runs"), F.lit(length), F.lit(whole_characters)))
    return cut.select(*others.columns, F.col("_cut.kept").alias("kept"), F.col("_cut.spans").alias("spans"))


def texts_without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``, whole characters only, and ``n_chars`` (if any) to match."""
    cut = remove_repeats(docs, length, whole_characters=True)
    out = cut.withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept").cast("string")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.length(F.coalesce("text", F.lit("")).cast("binary")).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
