"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane.

Every word shingle is hashed, and a fingerprint bit is the majority of the
hashes' bits. Fingerprints within a few bits of each other must agree on some
of their pieces, so they meet in a bucket of those pieces. A bucket's
fingerprints are stored as bit planes, 64 to a machine word; the distances of a
fingerprint to all 64 are counted at once with carry-save counters, and words
whose 64 distances all exceed the radius are dropped along the way. Large
buckets are dealt into blocks, every two of which are compared somewhere.
Linked fingerprints form groups (connected components).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from layerforge.llm.common import append_columns, keep, map_batches, pieces_of, read_table
from layerforge.operators.graph import connected_components

BITS = 64
BLOCK = 2048  # fingerprints of a bucket compared with as many others in one step
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints_of(texts: list[str | None], shingle: int) -> np.ndarray:
    """SimHash of every text: A-Z lower-cased, words split at ASCII white space,
    XXH64 (seed 42) of each shingle of ``shingle`` words; zero without words."""
    digest = xxhash.xxh64_digest
    hashes, sizes = [], np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(words) > shingle:
            found = [digest(b" ".join(x), 42) for x in zip(*(words[j:] for j in range(shingle)))]
        else:
            found = [digest(b" ".join(words), 42)] if words else []
        sizes[i] = len(found)
        hashes.append(b"".join(found))
    out = np.zeros(len(texts), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), dtype=np.uint8)).reshape(-1, BITS)
        ones = np.add.reduceat(bits, np.cumsum(sizes[full]) - sizes[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > sizes[full, None], axis=1).view(">u8").ravel()
    return out


def add_fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """``docs`` with ``simhash`` (the 64 bits as a long) in place of its text."""
    rest = [c for c in docs.columns if c not in (text, "simhash")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces_of(whole, text):
                found = fingerprints_of(batch.column(text).to_pylist(), shingle).view(np.int64)
                yield append_columns(batch.select(rest), ["simhash"], [pa.array(found)])

    fields = [StructField(f.name, f.dataType, True) for f in docs.select(*rest).schema]
    return map_batches(docs.select(*rest, text), run, StructType([*fields, StructField("simhash", LongType())]))


def forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most n - 1 links that join the same members as the links (a, b) do."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(label, before):
            moved = np.flatnonzero(label != np.arange(n))
            return moved, label[moved]


def links_within(prints: np.ndarray, starts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of each bucket at ``radius`` differing bits or fewer.

    ``starts``: the first row of every bucket. All buckets advance together,
    one bit plane after the other.
    """
    n = len(prints)
    sizes = np.diff(np.append(starts, n))
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    bucket = np.repeat(np.arange(len(starts)), sizes)
    slot = first_word[bucket] * 64 + np.arange(n) - starts[bucket]
    lanes = np.zeros(int(words.sum()) * 64, dtype=bool)

    def plane(values: np.ndarray) -> np.ndarray:
        lanes[slot] = values
        return np.packbits(lanes, bitorder="little").view("<u8")

    used = plane(np.ones(n, dtype=bool))
    member = np.zeros(len(lanes), dtype=np.int64)
    member[slot] = np.arange(n)
    planes = [plane((prints >> np.uint64(i)) & np.uint64(1) == 1) for i in range(BITS)]
    digits = int(radius + 1).bit_length()
    begin = (1 << digits) - (radius + 1)  # so that the counter overflows at radius + 1
    a, b = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    work = np.append(0, np.cumsum(words[bucket]))
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(work, work[row] + (1 << 18), side="right")) - 1)
        asks = np.repeat(np.arange(row, stop), words[bucket[row:stop]])
        at = first_word[bucket[asks]] + np.arange(len(asks)) - (work[asks] - work[row])
        over = ~used[at]
        count = [np.full(len(at), _ALL if begin >> i & 1 else 0, dtype=np.uint64) for i in range(digits)]
        for i in range(BITS):
            carry = planes[i][at] ^ (np.uint64(0) - (prints[asks] >> np.uint64(i) & np.uint64(1)))
            for j in range(digits):
                count[j], carry = count[j] ^ carry, count[j] & carry
            over |= carry
            if i % 8 == 7:
                alive = over != _ALL
                if alive.mean() < 0.8:
                    asks, at, over, count = asks[alive], at[alive], over[alive], [c[alive] for c in count]
        near = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
        item, lane = np.nonzero(near)
        other = member[at[item] * 64 + lane]
        later = other > asks[item]
        a, b = forest(n, np.concatenate([a, asks[item][later]]), np.concatenate([b, other[later]]))
        row = stop
    return a, b


def _compare(radius: int):
    """Links within every tile of rows sorted by tile; a tile may run over several batches."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        key = np.stack([rows[c].to_numpy() for c in ("pieces", "bucket", "low", "high")])
        starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
        ids = rows["id"].to_numpy()
        a, b = links_within(rows["simhash"].to_numpy().view(np.uint64), starts, radius)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
            if not rows.num_rows:
                continue
            last = np.ones(rows.num_rows, dtype=bool)
            for c in ("pieces", "bucket", "low", "high"):
                values = rows[c].to_numpy()
                last &= values == values[-1]
            cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
            if cut:
                yield links(rows.slice(0, cut).combine_chunks())
            held = rows.slice(cut)
        if held is not None and held.num_rows:
            yield links(held.combine_chunks())

    return run


def near_links(prints: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (src, dst) that join all fingerprints at ``radius`` bits or fewer.

    ``prints``: distinct ``simhash`` values with an ``id``. Fingerprints are cut
    into radius + 2 pieces; two that close agree on two pieces at least.
    """
    pieces = radius + 2
    edges = [BITS * i // pieces for i in range(pieces + 1)]
    masks = [sum(((1 << (edges[p + 1] - edges[p])) - 1) << edges[p] for p in pair) for pair in combinations(range(pieces), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("pieces"), F.col("simhash").bitwiseAND(F.lit(m).cast("long")).alias("bucket")) for i, m in enumerate(signed)])
    dealt = prints.select("id", "simhash", F.explode(keys).alias("k")).select("id", "simhash", "k.pieces", "k.bucket")
    sizes = dealt.groupBy("pieces", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = sizes.select("pieces", "bucket", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    tiles = (
        dealt.join(sizes, ["pieces", "bucket"])
        .select("*", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("id", "simhash", "pieces", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    tile = ["pieces", "bucket", "low", "high"]
    return map_batches(tiles.repartition(*tile).sortWithinPartitions(*tile), _compare(radius), "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, ``text_key`` (a hash of its text), ``simhash``, ``group`` (its group's smallest fingerprint) and ``component_id``, the smallest id there.

    Fingerprints are linked, not ids, so rows with a null or repeated id are
    grouped by their texts like any other; ``component_id`` is null if no member
    has an id. Null and empty texts share the fingerprint zero and are linked
    like any other. Repeated rows each stay.
    """
    prints = keep(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")), shingle), "simhash")
    distinct = keep(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = keep(near_links(distinct.select(F.col("simhash").alias("id"), "simhash"), radius), "simhash-links")
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    named = keep(distinct.join(groups, F.col("simhash") == F.col("id"), "left").select(F.col("simhash").alias("_print"), F.coalesce("label", "simhash").alias("group"), "first_id"), "simhash-groups")
    ids = named.groupBy(F.col("group").alias("_group")).agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, F.col("group") == F.col("_group")).select("_print", "group", "component_id")
    return prints.join(named, F.col("simhash") == F.col("_print")).select("doc_id", "text_key", "simhash", "group", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and others) without near duplicates: of each group, the document with the smallest id stays.

    A null id counts as the largest. Of several texts with that id, the one with
    the smallest hash stays; of repeated rows, one.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rows = near_duplicates(docs, shingle, radius).groupBy("group", "doc_id", "text_key").count()
    first = rows.groupBy("group").agg(F.min_by(F.struct("doc_id", "text_key", "count"), order).alias("first"))
    first = keep(first.select("first.*"), "first-of-groups")
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]) & (F.xxhash64(docs["text"]) == first["text_key"]), "left_semi")
    if first.where("count > 1").limit(1).count():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, two differing bits at most."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
