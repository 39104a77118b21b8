"""Compact document fingerprints whose likeness estimates the overlap of word shingles.

One-permutation MinHash: each shingle of five words is hashed once; the hash
names a bin and competes to be its least. An empty bin borrows from the first
filled one in a pseudorandom order of its own, the same for every document, so
two documents borrow alike. Only a few low bits of each bin are stored; the
share of equal bins is then corrected for chance agreement.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from layerforge.llm.common import append_columns, keep, map_batches, pieces_of, read_table

BINS, STORED_BITS, SHINGLE = 256, 4, 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """Row i: the order in which bin i looks for a filled bin."""
    return np.argsort(_spread(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def fingerprints_of(texts: list[str]) -> np.ndarray:
    """A row of packed low bits for every text. Fewer than five words make one shingle."""
    digest, hashes, sizes = xxhash.xxh64_digest, [], []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        sizes.append(max(len(words), SHINGLE))
        hashes += map(digest, words)
        hashes += [b"\0" * 8] * (SHINGLE - len(words))
    words = np.frombuffer(b"".join(hashes), dtype=">u8").astype(np.uint64)
    ends = np.cumsum(sizes)
    mixed = np.zeros(len(words) - SHINGLE + 1, dtype=np.uint64) if texts else np.zeros(0, dtype=np.uint64)
    for i in range(SHINGLE):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - SHINGLE + 1 + i]
    first = np.repeat(ends - sizes, np.array(sizes) - SHINGLE + 1) if texts else np.zeros(0, dtype=np.int64)
    count = np.array(sizes, dtype=np.int64) - SHINGLE + 1
    at = first + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
    mixed = _spread(mixed[at])
    least = np.full(len(texts) * BINS, _EMPTY)
    np.minimum.at(least, np.repeat(np.arange(len(texts)), count) * BINS + (mixed >> np.uint64(56)).astype(np.int64), mixed)
    least = least.reshape(-1, BINS)
    filled, lenders = least != _EMPTY, _lenders()
    row, bin_ = np.nonzero(~filled)
    out = least.copy()
    for turn in range(BINS):
        if not len(row):
            break
        lender = lenders[bin_, turn]
        found = filled[row, lender]
        out[row[found], bin_[found]] = least[row[found], lender[found]]
        row, bin_ = row[~found], bin_[~found]
    low = (out & np.uint64((1 << STORED_BITS) - 1)).astype(np.uint8)
    return low[:, 0::2] << 4 | low[:, 1::2]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of common shingles of fingerprints, row by row: 0 to 1."""
    differ = a ^ b
    equal = ((differ & 15) == 0).sum(1) + ((differ >> 4) == 0).sum(1)
    chance = 1 / (1 << STORED_BITS)
    return np.clip((equal / BINS - chance) / (1 - chance), 0, 1)


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` (128 bytes). Null counts as empty; equal texts have equal fingerprints."""
    docs = docs.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces_of(whole, text):
                found = fingerprints_of([t or "" for t in batch.column(text).to_pylist()])
                yield append_columns(batch, ["fingerprint"], [pa.array([x.tobytes() for x in found], pa.binary())])

    fields = [StructField(f.name, f.dataType, True) for f in docs.schema]
    return map_batches(docs, run, StructType([*fields, StructField("fingerprint", BinaryType())]))


_COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_ENDS = f"{_COMPARED}, part int, head string, tail string"


def _compare(ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    """COMPARED columns for texts and the text that follows each."""
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following)]
    own = fingerprints_of([*texts, following[-1]])  # each text but the last is followed by the next in the list
    changed = fingerprints_of(edited)
    return [
        pa.array(ids, pa.int64()),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
        pa.array([x.tobytes() for x in own[:-1]], pa.binary()),
        pa.array([x.tobytes() for x in changed], pa.binary()),
        pa.array(likeness(own[:-1], changed)),
        pa.array(likeness(own[:-1], own[1:])),
    ]


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How alike each document is to an edited version of itself, and to the next document.

    Documents go by ascending id (null first, repeated ids by text), the first
    follows the last. The edited version has its last quarter replaced by the
    beginning of the next document. Null texts count as empty; a table of one
    row is followed by itself.
    """
    names = [x.split()[0] for x in _ENDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None

        def row(head: str | None, tail: str | None, doc: int | None) -> pa.RecordBatch:
            values = [doc, *[None] * 6, part, head, tail]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for whole in batches:
            for batch in pieces_of(whole, "text"):
                ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
                if held is None:
                    yield row(texts[0], None, None)
                else:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                held = ids[-1], texts[-1]
                if len(ids) > 1:
                    columns = _compare(ids[:-1], texts[:-1], texts[1:])
                    none = [pa.nulls(len(ids) - 1, k) for k in (pa.int32(), pa.string(), pa.string())]
                    yield pa.RecordBatch.from_arrays([*columns, *none], names=names)
        if held is not None:
            yield row(None, held[1], held[0])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = keep(map_batches(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"), run, _ENDS), "compared")
    # the last document of each partition is followed by the first of the next
    heads, tails = found.where("head is not null").select("part", "head"), found.where("tail is not null").select("part", "doc_id", "tail")
    order = heads.select("part").withColumn("_next", F.lead("part").over(Window.orderBy("part"))).withColumn("_first", F.min("part").over(Window.partitionBy()))
    order = order.select(F.col("part").alias("_part"), F.coalesce("_next", "_first").alias("_next"))
    pairs = tails.join(order, F.col("part") == F.col("_part")).select("doc_id", "tail", "_next").join(heads, F.col("_next") == F.col("part"))

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(_compare([doc["doc_id"]], [doc["tail"]], [doc["head"]]), names=names[:7])

    rest = map_batches(pairs.select("doc_id", "tail", "head"), last, _COMPARED)
    return found.where("part is null").select(*names[:7]).unionByName(rest)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of its edited version, and how alike they are."""
    found = compare_with_edits(read_table(spark, tables_dir, "documents"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
