"""Token ids as flat binary files, for training jobs that map them into memory.

Documents are sorted by id over all partitions. Each partition writes three
files: the ids of all its documents end to end (unsigned, 16 bits if the
vocabulary allows, else 32), the 64-bit offset of every document and of the
end, and the documents' ids. A manifest lists the partitions in order; the
prefix sums of their token counts are the bases that turn a partition's offsets
into places in the whole corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerforge.llm.common import keep, map_batches, pieces_of, read_table, shared_path
from layerforge.llm.tokens import SLICE, encoder, read_tokenizer

MANIFEST = "part int, path string, width int, documents long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
_NO_ID = np.iinfo(np.int64).min  # stands for a null id in the files


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the files under ``folder`` (shared by all executors) and return the manifest with each part's ``base``.

    Documents lie in ascending order of id, null ids first, repeated ids by
    text. A null or empty text is ``end_id`` alone. A task that is run again
    writes new files; the manifest names only those of the run that counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        part = TaskContext.get().partitionId()
        store, path = _open(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}")
        documents, tokens, files = 0, 0, []
        for whole in batches:
            for batch in pieces_of(whole, "text", SLICE):
                if not files:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    files = [store.open_output_stream(f"{path}.{kind}") for kind in ("tokens", "offsets", "ids")]
                ids, at = coder.encode(batch.column("text"), end_id)
                files[0].write(ids.tobytes())
                files[1].write((tokens + at[:-1]).astype("<u8").tobytes())
                files[2].write(batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                documents, tokens = documents + batch.num_rows, tokens + len(ids)
        if files:
            files[1].write(np.array([tokens], dtype="<u8").tobytes())
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path_uri(folder, path), "width": coder.dtype.itemsize, "documents": documents, "tokens": tokens}],
                schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]),
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = keep(map_batches(ordered, run, MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def path_uri(folder: str, path: str) -> str:
    """A written file's full name, with the scheme that ``folder`` has."""
    return f"{folder}/{path.rpartition('/')[2]}"


def _load(uri: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped into memory where it is on a mounted disk."""
    store, path = _open(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Every document in the files: DOCUMENTS, with its place in the whole corpus and its ids as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, ids = (_load(f"{row['path']}.{kind}", t) for kind, t in (("tokens", f"<u{row['width']}"), ("offsets", "<u8"), ("ids", "<i8")))
                offsets = offsets.astype(np.int64)
                first = 0
                while first < len(ids):  # about four million tokens at a time, one document at least
                    stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + 4_000_000, side="right")) - 1)
                    span = offsets[first : stop + 1]
                    wide = tokens[span[0] : span[-1]].astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[first:stop], pa.int64(), mask=ids[first:stop] == _NO_ID),
                            pa.array(span[:-1] + row["base"]),
                            pa.array(np.diff(span)),
                            pa.array([wide[a:b].tobytes() for a, b in zip(span[:-1] - span[0], span[1:] - span[0])], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = stop

    files = max(1, manifest.count())  # one task a file: left to itself, Spark would read the few manifest rows in one task
    return map_batches(manifest.repartitionByRange(files, "part"), run, DOCUMENTS)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back, each with a checksum of its ids."""
    manifest = write_tokens(read_table(spark, tables_dir, "documents"), shared_path(spark, "tokens"), read_tokenizer(), end_id=2)
    return read_tokens(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
