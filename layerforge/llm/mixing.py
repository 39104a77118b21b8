"""Mixing sources to target weights, in blocks of words.

The documents of a source lie end to end and are cut into blocks of a fixed
number of words. A source gives whole passes over its blocks and a last pass
over some of them, in an order that a pseudorandom permutation of the block
numbers sets, until it has given its target. A second permutation deals all
draws over the output slots, so the number of each source's blocks in an output
shard is a multinomial draw, given that the totals over all shards are the
targets. Joining draws and documents by block number gives the mix, which is
written in the order of the slots.
Everything is DataFrame operations, and equal input gives an equal mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerforge.llm.common import keep, read_table

BLOCK_WORDS = 256
SHARD_SLOTS = 4096  # blocks of an output shard
CHUNK = 4096  # documents put in order at once
WORD_BREAK = r"[\x20\x09-\x0D]+"
SPACED_WORD = r"(?:^[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"  # these, end to end, are the text


def words_of(text: str | Column) -> Column:
    """The words of a text, split at ASCII white space; none for a null."""
    return F.array_remove(F.split(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), WORD_BREAK), "")


def permuted(i: Column, n: Column, key: Column, rounds: int = 24) -> Column:
    """A pseudorandom permutation of 0 .. n-1 applied to ``i``.

    Each round pairs every number with another (their sum is fixed modulo n)
    and swaps the pair or not, by a hash of its larger member.
    """

    def step(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), n) - x, n)
        return F.when(F.xxhash64(key, turn, F.greatest(x, other)).bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), i.cast("long"), step)


def share_targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: their sizes' sum shared by weight.

    A target stops at ``most`` times the source's size; the excess is shared
    among the others by weight until none is above. So target = min(most * size,
    level * weight) for one level, which is the highest that any number of
    stopped sources leaves to the rest.
    """
    limit, total = F.col("source_size") * F.lit(float(most)), F.sum("source_size").over(Window.partitionBy())
    by_ratio = Window.orderBy((limit / F.col("weight")), "source")
    stopped = F.coalesce(F.sum(limit).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("_level", (total - stopped) / open_weight)
    return levels.withColumn("target", F.least(limit, F.max("_level").over(Window.partitionBy()) * F.col("weight"))).drop("_level")


def lay_out(docs: DataFrame) -> DataFrame:
    """Every document's place in its source's line of words.

    ``docs``: doc_id, source, text. Returns doc_id, source, size, text_key (a
    hash of the text), copy (numbers rows that are alike) and start. Documents
    go by chunks of bounded size, so a large source is spread over tasks.
    """
    rows = keep(docs.select("doc_id", "source", F.size(words_of("text")).cast("long").alias("size"), F.xxhash64("text").alias("text_key")), "sizes")
    alike = Window.partitionBy("doc_id", "text_key", "source").orderBy("size")
    chunks = rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks")).withColumnRenamed("source", "_source")
    rows = rows.withColumn("copy", F.row_number().over(alike)).join(chunks, F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_key"), F.col("chunks"))).drop("_source", "chunks")
    inside = Window.partitionBy("source", "chunk").orderBy("doc_id", "text_key", "copy").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("source", "chunk").agg(F.sum("size").alias("_size")).withColumn("_base", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    bases = bases.select(F.col("source").alias("_source"), F.col("chunk").alias("_chunk"), "_base")
    placed = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        bases, F.col("source").eqNullSafe(F.col("_source")) & (F.col("chunk") == F.col("_chunk"))
    )
    return keep(placed.select("doc_id", "source", "size", "text_key", "copy", (F.col("_inside") + F.col("_base")).alias("start")), "lines-of-words")


def source_sizes(lines: DataFrame) -> DataFrame:
    """Each source's words (``source_size``) and place in code point order, null last (``nth``, from 0)."""
    sizes = lines.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sizes.withColumn("nth", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)


def mix(lines: DataFrame, targets: DataFrame, seed: int = 1, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix: which words of which documents fill each output slot.

    ``lines`` as from :func:`lay_out`; ``targets``: source, source_size, target
    (words). Returns shard, slot, source, start (the document's place in its
    source), turn (which pass over the source), first (the piece's first word in
    the document) and n_words. A source gives its target, rounded, to the word.
    """
    plan = targets.where("source_size > 0 and target > 0").select(
        "source", "source_size", F.round("target").cast("long").alias("words"), F.ceil(F.col("source_size") / block).alias("blocks")
    )
    plan = plan.withColumn("turns", F.expr("words div source_size")).withColumn("rest", F.expr("words % source_size"))
    plan = plan.withColumn("draws", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / block))
    before = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.where("draws > 0").withColumns({"base": F.coalesce(F.sum("draws").over(before), F.lit(0)), "slots": F.sum("draws").over(Window.partitionBy())})
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0), F.expr("(draws - 1) div 4096")))).repartition("source", "run")
    draws = runs.withColumn("draw", F.explode(F.expr("sequence(run * 4096, least(draws, (run + 1) * 4096) - 1)")))
    rank, whole = F.col("draw") % F.col("blocks"), F.expr(f"source_size div {block}")
    key = F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull(), F.expr("draw div blocks"))
    slot = permuted(F.col("base") + F.col("draw"), F.col("slots"), F.lit(seed))
    drawn = draws.select(
        F.col("source").alias("_source"),
        # a last block that is short stays last in every pass
        F.when(rank < whole, permuted(rank, whole, key)).otherwise(rank).alias("_block"),
        F.expr("draw div blocks").alias("turn"),
        F.when(F.expr("draw div blocks") < F.col("turns"), F.lit(block)).otherwise(F.least(F.lit(block), F.col("rest") - rank * block)).alias("_most"),
        slot.alias("slot"),
    )
    pieces = lines.where("size > 0").select(
        "source", "start", "size", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")).alias("block")
    )
    joined = pieces.join(drawn, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    first = F.greatest(F.col("start"), F.col("block") * block)
    stop = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("_most"))
    taken = joined.select(
        F.expr(f"slot div {SHARD_SLOTS}").alias("shard"), "slot", "source", "start", "turn", (first - F.col("start")).alias("first"), (stop - first).alias("n_words")
    )
    return taken.where("n_words > 0")


def weighted_targets(lines: DataFrame, most: float = 3) -> DataFrame:
    """Targets for sources that weigh 1, 2 and 3 in turn, each at most ``most`` times the source's size."""
    return keep(share_targets(source_sizes(lines).withColumn("weight", F.col("nth") % 3 + 1), most), "targets")


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix as text: a row for each pass over a document, in the order of the slots.

    ``docs`` needs doc_id, source and text; other columns stay as they are, but
    ``n_chars`` follows the text. A whole pass is the text as it stands, at the
    slot of its first block. Of the last pass, a document may hold some blocks
    only: they stay in one row, with a blank line where others are left out. Each
    partition holds whole output shards. Documents without words are in no mix.
    """
    lines = lay_out(docs)
    passes = mix(lines, weighted_targets(lines), seed).groupBy("source", "start", "turn")
    passes = passes.agg(F.min_by(F.struct("shard", "slot"), "first").alias("at"), F.array_sort(F.collect_list(F.struct("first", "n_words"))).alias("stretches"))
    pieces = passes.groupBy("source", "start").agg(F.collect_list(F.struct("at.shard", "at.slot", "stretches")).alias("_passes"))
    pieces = pieces.withColumnsRenamed({"source": "_source", "start": "_start"})
    takes = lines.where("size > 0").join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start")))
    takes = takes.select(F.col("doc_id").alias("_id"), F.col("source").alias("_from"), F.col("text_key").alias("_key"), F.col("copy").alias("_nth"), "_start", "_passes")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    keyed = keyed.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id", "_text_key", "source").orderBy("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_from")) & (F.col("_text_key") == F.col("_key")) & (F.col("_copy") == F.col("_nth"))

    def cut(words: Column) -> Column:
        def stretch(p: Column, i: Column, of: Column) -> Column:
            gap = (i > 0) & (p["first"] > F.get(of, i - 1)["first"] + F.get(of, i - 1)["n_words"])
            return F.concat(F.when(gap, "\n\n").otherwise(""), F.array_join(F.slice(words, p["first"].cast("int") + 1, p["n_words"].cast("int")), ""))

        joined = lambda p: F.array_join(F.transform(p["stretches"], lambda x, i: stretch(x, i, p["stretches"])), "")
        return F.transform("_passes", lambda p: F.struct(p["shard"].alias("_shard"), p["slot"].alias("_slot"), joined(p).alias("_stretch")))

    # an array of one, so that a text is split once and not for each of its pieces
    stretches = F.flatten(F.transform(F.array(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))), cut))
    out = keyed.join(takes, same).select(*[c for c in docs.columns if c != "text"], "_start", F.inline(stretches)).withColumnRenamed("_stretch", "text")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.repartition("_shard").sortWithinPartitions("_slot", "_start").select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    lines = lay_out(read_table(spark, tables_dir, "documents"))
    targets = weighted_targets(lines)
    taken = mix(lines, targets).groupBy("source", "start").agg(F.sum("n_words").alias("taken"))
    taken = taken.withColumnsRenamed({"source": "_source", "start": "_start"})
    sources = targets.select(F.col("source").alias("_from"), "source_size", "target")
    found = lines.join(taken, F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0), "left")
    return found.join(sources, F.col("source").eqNullSafe(F.col("_from"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )
