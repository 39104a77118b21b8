"""Whitening embeddings with components from a shifted Cholesky QR factorisation.

The centred vectors are a tall matrix whose rows are spread over the cluster.
Each pass multiplies it by the inverse of the triangular factor so far, adds up
the Gram matrix of the result, and its Cholesky factor joins the composed one.
A small shift keeps the first factor regular; a few passes make the rows
orthogonal to double precision. The singular value decomposition of the small
factor then gives the components, without ever squaring the condition of the
data. Only matrices of the vectors' width reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.llm.common import keep, map_batches, read_table

PASSES = 6  # at most; two or three are enough unless the vectors are all but dependent
_SLICE = 1 << 22  # numbers of a slice worked on at once


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the sums ``sums``; column k of ``projection`` whitens, and has the share ``explained[k]`` of the variance."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in slices, each with its vectors as a matrix of integers."""
    rows = max(1, _SLICE // max(width, 1))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, width)


def gram(vectors: DataFrame, n: int, sums: np.ndarray, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The Gram matrix of the centred vectors after ``change``, which gives rows of ``size`` numbers."""
    width = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in _matrices(batches, width):
            rows = change((x * n - sums) / n)  # exact up to the division
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "values"])

    parts = map_batches(vectors.select("vector"), run, "i int, values array<double>")
    cells = parts.select("i", F.posexplode("values").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
    out = np.zeros((size, size))
    for i, j, value in cells.collect():
        out[i, j] = value
    return (out + out.T) / 2


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The first components of ``vectors`` (``vector``: arrays of long, all of one length).

    Directions without variance, up to rounding, are no components, so there may
    be fewer than asked for. None if there is no vector.
    """
    dims = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("x").alias("n")).collect()
    if not dims:
        return None
    n, width = dims[0]["n"], len(dims)
    sums = np.zeros(width, dtype=np.int64)
    for r in dims:
        sums[r["i"]] = r["s"]
    factor = None
    for turn in range(PASSES):
        if turn:
            solved = factor
            g = gram(vectors, n, sums, lambda a, r=solved: np.linalg.solve(r.T, a.T).T, width)
            if np.abs(g - np.eye(width)).max() < 1e-13 * width:
                break
        else:
            g = gram(vectors, n, sums, lambda a: a, width)
            if not g.any():
                return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        shift = 11 * (width + 1) * width * np.finfo(float).eps * np.trace(g)
        try:
            upper = np.linalg.cholesky(g + (0 if turn else shift) * np.eye(width)).T
        except np.linalg.LinAlgError:  # dependent columns: no pass makes them orthogonal
            upper = np.linalg.cholesky(g + shift * np.eye(width)).T
        factor = upper if factor is None else upper @ factor
    _, singular, rows = np.linalg.svd(factor)
    real = singular > 1e-7 * singular[0]
    k = min(components, int(real.sum()))
    projection = rows[:k].T * (np.sqrt(n) / singular[:k])
    explained = singular**2 / (singular[real] ** 2).sum()
    white = gram(vectors, n, sums, lambda a: a @ projection, k) / n
    return Whitening(n, sums, projection, explained[:k], float(np.abs(white - np.eye(k)).max(initial=0)))


def whiten(rows: DataFrame, model: Whitening, key: str) -> DataFrame:
    """``key``, deviation and ``whitened`` (one number a component) of every row's ``vector``.

    ``deviation`` is the sum over dimensions of (n * x - sum)^2, a measure of the
    distance from the mean in whole numbers; null where it outgrows 64 bits.
    """
    n, sums, projection = model.n, model.sums, model.projection

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, len(sums)):
            off = x * n - sums
            white = pa.array(list((off / n) @ projection), pa.list_(pa.float64()))
            large = (off.astype(float) ** 2).sum(axis=1) > 9.2e18
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array((off * off).sum(axis=1), pa.int64(), mask=large), white], names=["key", "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return map_batches(rows.select(F.col(key).alias("key"), "vector"), run, f"key {kind}, deviation long, whitened array<double>").withColumnRenamed("key", key)


def whole_vectors(rows: DataFrame, vector: str, scale: int, offset: int) -> DataFrame:
    """``rows`` with ``vector`` as whole numbers floor(scale * x) + offset.

    Rows with a null vector, a null or non-finite component or an empty vector
    are left out, and so are those whose length is not the most frequent one.
    """
    good = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good_rows = rows.where(good)
    common = good_rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    fixed = F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)
    return good_rows.where(F.size(vector) == (common["width"] if common else 0)).withColumn("vector", fixed)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, in steps of 1/64.

    Each distinct vector counts once when the components are fitted, so a vector
    that many rows repeat does not draw them to itself. Without vectors, or if
    all are equal, there are no components and so no rows.
    """
    rows = whole_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", 64, 1_000_000)
    model = fit_whitening(keep(rows.select("vector").distinct(), "distinct-vectors"), 16)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    out = whiten(rows, model, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return out.select(
        "vec_id", (F.col("i") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
