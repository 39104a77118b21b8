"""Dealing documents into output shards of near equal size.

A row's key is the hash of its text, so equal texts lie side by side. Samples
drawn in proportion to size give splitters at their quantiles, which cut the
keys into many more ranges than there are shards. Ranges that turn out
overfull are cut again from samples of their own; a cut falls inside a group of
equal texts only if the group would fill a large part of a shard. The ranges' exact
sizes are then counted, and each range, largest first, goes to the lightest shard.
Everything is DataFrame operations; only the splitters and the ranges' sizes,
whose number depends on the number of shards alone, leave the executors.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerforge.llm.common import keep, read_table

RANGES = 64  # ranges of a shard
SAMPLES = 16  # samples of a range
WHOLE = 8  # a group of equal texts stays together up to one part in so many of a shard
_KEY = "struct<text_hash:bigint,id_hash:bigint,row:bigint>"
_LEAST = -(2**63)


def splitters(rows: DataFrame, size: int, ranges: int, whole: float) -> list[tuple[int, int, int]]:
    """At most ``ranges - 1`` keys that cut ``rows`` into ranges of about equal size.

    ``rows`` has ``key`` and ``size``, which sums to ``size``. A row gives as
    many samples as its size holds steps of ``size / (ranges * SAMPLES)``, the
    rest by chance, which a hash of the key decides. A group of equal texts of up
    to ``whole`` bytes or so is not cut: its splitter stands before it.
    """
    step = size / (ranges * SAMPLES)
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.select("key", F.floor(F.col("size") / step + chance).alias("n")).where("n > 0")
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)  # over the samples, whose number is bounded
    group = F.sum("n").over(Window.partitionBy("key.text_hash"))
    placed = drawn.withColumns({"place": F.coalesce(F.sum("n").over(before), F.lit(0)), "group": group})
    # a row begins a range if a multiple of SAMPLES falls on its samples
    first = placed.where(F.expr(f"(place + n - 1) div {SAMPLES} > (place - 1) div {SAMPLES}"))
    cuts = first.select("key.*", (F.col("group") * step > whole).alias("large")).collect()
    return sorted({(r["text_hash"], r["id_hash"], r["row"]) if r["large"] else (r["text_hash"], _LEAST, _LEAST) for r in cuts})


def range_of(key: Column, cuts: list[tuple[int, int, int]]) -> Column:
    """How many of the sorted ``cuts`` are at or below ``key``, by binary search."""
    text = json.dumps([dict(zip(("text_hash", "id_hash", "row"), c)) for c in cuts])
    known = F.from_json(F.lit(text), f"array<{_KEY}>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))] or [F.lit(1)])
    further = lambda low, step: F.when(F.get(known, low + step - 1) <= key, low + step).otherwise(low)
    return F.aggregate(steps, F.lit(0), further)


def deal_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's shard, with the shards' sizes near equal.

    Returns doc_id, size (UTF-8 bytes and one more; a null text has none),
    text_crc32, shard (from 0) and slot (the place in the shard, gapless from 0).
    Shards differ by a small part of a range, or by one document if that is more.
    Equal texts share a shard unless there are so many
    that they would upset it. Null and repeated ids and repeated rows are dealt
    like any other; an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(content).alias("text_hash"), F.xxhash64(doc_id).alias("id_hash"), F.monotonically_increasing_id().alias("row")).alias("key"),
    )
    rows = keep(rows, "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES
    whole = total / (shards * WHOLE)
    cuts = splitters(rows, total, ranges, whole)
    sizes = lambda: {r["range"]: r for r in rows.groupBy(range_of(F.col("key"), cuts).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    found = sizes()
    overfull = [r for r, x in found.items() if x["size"] * ranges > 2 * total and x["rows"] > 1]
    if overfull:
        inside = rows.where(range_of(F.col("key"), cuts).isin(overfull))
        held = sum(found[r]["size"] for r in overfull)
        cuts = sorted({*cuts, *splitters(inside, held, -(-2 * held * ranges // total), whole)})
        found = sizes()
    bases = [{"shard": 0, "base": 0}] * (len(cuts) + 1)  # of each range: its shard and the rows before it there
    lightest = [(0, 0, shard) for shard in range(shards)]
    for i, here in sorted(found.items(), key=lambda x: (-x[1]["size"], x[0])):
        size, count, shard = heapq.heappop(lightest)
        bases[i] = {"shard": shard, "base": count}
        heapq.heappush(lightest, (size + here["size"], count + here["rows"], shard))
    base = F.get(F.from_json(F.lit(json.dumps(bases)), "array<struct<shard:int,base:bigint>>"), F.col("range"))
    placed = rows.withColumn("range", range_of(F.col("key"), cuts))
    nth = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return placed.select("doc_id", "size", "text_crc32", base["shard"].alias("shard"), (base["base"] + nth).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal size.

    ``law`` names what the shards keep equal; ``grown_shard`` would be the shard
    among nine, which only a law by key alone can tell.
    """
    dealt = deal_shards(read_table(spark, tables_dir, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
