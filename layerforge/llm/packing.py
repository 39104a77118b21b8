"""Packing tokenized documents, in order, into sequences of bounded length.

The documents of an input partition form one stream of tokens. Dynamic
programming chooses where to cut it: every sequence pays for its padding, and a
cut pays a penalty unless it falls between documents, a small one after a
sentence and a larger one elsewhere. The best earlier cut within reach of each
place comes from a monotone queue, so the work is linear in the places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.llm.common import map_batches, pieces_of, read_table
from layerforge.llm.tokens import SLICE, Encoder, encoder, read_tokenizer

STRETCH = 8_000_000  # characters whose cuts are chosen together
SENTENCE, INSIDE = 4, 16  # what a cut costs after a sentence and within one, in tokens of padding
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def _sentence_ends(text: str) -> np.ndarray:
    """By id: whether the token holds the end of a sentence or line."""
    tokenizer = encoder(text).tokenizer
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return np.array([name.endswith((".", "!", "?", "Ċ", "\n")) for name in names])


def places(sentence_end: np.ndarray, document_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut and what each cut costs; never more than ``length`` apart."""
    n = len(sentence_end)
    cost = np.full(n + 1, INSIDE, dtype=np.int8)
    allowed = np.zeros(n + 1, dtype=bool)
    allowed[1:][sentence_end] = True
    cost[1:][sentence_end] = SENTENCE
    allowed[document_ends] = allowed[0] = allowed[n] = True
    cost[document_ends] = cost[0] = 0
    at = np.flatnonzero(allowed)
    step = max(1, length // 64)
    for gap in np.flatnonzero(np.diff(at) > 2 * step):
        allowed[at[gap] : at[gap + 1] : step] = True
    at = np.flatnonzero(allowed)
    return at, cost[at]


def best_cuts(at: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """The cheapest places (ends of sequences) that cut the stream from the first place to the last."""
    place, price = at.tolist(), cost.tolist()
    queue, key, head = [0], [place[0]], 0  # indices with rising keys: cost so far plus place
    came = [0] * len(place)
    for j in range(1, len(place)):
        here = place[j]
        while place[queue[head]] < here - length:
            head += 1
        came[j] = queue[head]
        k = key[head] + length + price[j]  # = cost so far + here, with padding length - (here - there)
        while len(queue) > head and key[-1] >= k:
            queue.pop()
            key.pop()
        queue.append(j)
        key.append(k)
    cuts, j = [], len(place) - 1
    while j:
        cuts.append(place[j])
        j = came[j]
    return cuts[::-1]


def tail_cuts(start: int, stop: int, length: int) -> list[int]:
    """The end of the stream as one padded sequence or, if cheaper, as several of a power of two, which need none."""
    left = stop - start
    powers = [1 << i for i in range(left.bit_length() - 1, -1, -1) if left >> i & 1]
    if length - left <= INSIDE * (len(powers) - 1):
        return [stop]
    return [start + int(x) for x in np.cumsum(powers)]


class _Stream:
    """Tokens that no finished sequence holds yet, and the documents that they belong to."""

    def __init__(self, length: int, ends: np.ndarray, first_sequence: int):
        self.length, self.is_end, self.sequence = length, ends, first_sequence
        self.ids = np.zeros(0, dtype="<u4")
        self.docs: list[tuple] = []  # doc_id, tokens of it before, tokens of it here, all its tokens

    def add(self, documents: list[int | None], ids: np.ndarray, at: np.ndarray) -> None:
        """Append documents, whose ids begin at ``at``."""
        self.ids = np.concatenate([self.ids, ids.astype("<u4")])
        self.docs += [(doc, 0, n, n) for doc, n in zip(documents, np.diff(at).tolist())]

    def pack(self, final: bool) -> Iterator[tuple]:
        """Pieces of finished sequences; the last two stay open unless ``final``."""
        if not len(self.ids):
            return
        ends = np.cumsum([d[2] for d in self.docs])
        cuts = best_cuts(*places(self.is_end[self.ids], ends, self.length), self.length)
        if final:
            start = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = tail_cuts(start, cuts[-1], self.length)
        else:
            cuts = cuts[:-2]
        begin = 0
        queue, k = self.docs, 0
        for cut in cuts:
            offset = 0
            while begin < cut:
                doc, before, here, total = queue[k]
                n = min(here, cut - begin)
                yield doc, before, n, self.ids[begin : begin + n].tobytes(), total, self.sequence, offset
                begin, offset = begin + n, offset + n
                if n == here:
                    k += 1
                else:
                    queue[k] = (doc, before + n, here - n, total)
            self.sequence += 1
        self.ids, self.docs = self.ids[begin:], queue[k:]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents, gapless in sequences of at most ``length`` tokens.

    A document is its ids and ``end_id`` (a null or empty text: ``end_id``
    alone). Returns PIECES: ``start`` counts the document's ids before the
    piece, ``ids`` holds little-endian 32-bit integers, ``offset`` is the place
    in the sequence. Sequences are padded to ``length`` by their reader, unless
    they hold a power of two. Each partition of ``docs`` is packed by itself, in
    its order; rows with a null or repeated id are packed like any other.
    """
    if length < 2 or length & (length - 1):
        raise ValueError("length must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder: Encoder = encoder(shared.value)
        stream = _Stream(length, _sentence_ends(shared.value), TaskContext.get().partitionId() << 36)

        def packed(final: bool) -> pa.RecordBatch:
            columns = list(zip(*stream.pack(final))) or [()] * 7
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in PIECES.split(", ")])

        for whole in batches:
            for stretch in pieces_of(whole, "text", STRETCH):
                for batch in pieces_of(stretch, "text", SLICE):
                    stream.add(batch.column("doc_id").to_pylist(), *coder.encode(batch.column("text"), end_id))
                yield packed(False)
        yield packed(True)

    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), run, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
