"""Exact nearest-vector search by inner product, as a grid of matrix products.

Candidates are dealt into shards and queries into tiles. Every (shard, tile)
cell multiplies its two blocks, keeps the best few candidates of each query by
partial selection, and the lists of all shards are merged per query as a tree.
A cell holds a bounded number of vectors whatever the size of the tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerforge.llm.common import keep, read_table, ship

BLOCK = 65_536  # vectors of a shard or tile at most, on average
FAN_IN = 64  # lists merged at once
_PRODUCT = 1 << 22  # scores held at once in a cell


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query ids, candidate ids and exact scores of the ``k`` best candidates per query.

    Equal scores go to the smaller id; candidates with the query's own id take no part.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    left, right = queries.astype(kind), vectors.astype(kind).T
    k, place = min(k, len(ids)), np.arange(len(ids), dtype=np.int64)
    found, own = [], -int(min(bound, 2**62)) - 1
    begin, end = np.searchsorted(ids, query_ids, "left"), np.searchsorted(ids, query_ids, "right")
    step = max(1, _PRODUCT // len(ids))
    for at in range(0, len(left), step):
        scores = (left[at : at + step] @ right).astype(np.int64)
        for i in np.flatnonzero(end[at : at + step] > begin[at : at + step]):
            scores[i, begin[at + i] : end[at + i]] = own
        if bound * len(ids) < 2**61:  # score and place in one number: a partial selection settles ties
            best = np.argpartition(scores * len(ids) - place, len(ids) - k, axis=1)[:, len(ids) - k :]
        else:
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found.append((np.repeat(query_ids[at : at + step], k), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
    q, c, s = (np.concatenate(x) for x in zip(*found))
    return q[s > own], c[s > own], s[s > own]


def _cell(k: int):
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, asks = cell["id"].to_numpy(), cell["asks"].to_numpy(zero_copy_only=False)
        flat = cell["vector"].combine_chunks().flatten().to_numpy()
        vectors = flat.reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        q, c, s = best_in_block(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)
        return pa.table({"query_id": q, "id": c, "score": s})

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, exactly.

    Both tables have ``id`` (long) and ``vector`` (array of long). Returns
    query_id, rank (from 1), id and score. Ties go to the smaller id. A
    candidate with the query's id is the query itself and takes no part. Rows
    with a null id or vector, or a null component, take no part; vectors are
    compared with those of their own length. A repeated query id counts once,
    with its smallest vector; repeated candidate rows each count.
    """
    spark = queries.sparkSession
    ship(spark)
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    candidates = candidates.select("id", "vector").where(whole)
    queries = queries.select("id", "vector").where(whole).groupBy("id").agg(F.min("vector").alias("vector"))
    n, m = candidates.count(), queries.count()
    cores = spark.sparkContext.defaultParallelism
    shards = max(1, -(-n // block), min(2 * cores, n // 2048))
    tiles = max(1, -(-m // block))
    spread = F.xxhash64("id")
    grid = candidates.select(
        "id", "vector", F.lit(False).alias("asks"), F.pmod(spread, F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile")
    ).unionByName(
        queries.select(
            "id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(spread, F.lit(tiles)).cast("int").alias("tile")
        )
    )
    lists = grid.withColumn("width", F.size("vector")).groupBy("width", "tile", "shard")
    # the shard of a candidate follows from its id, so the lists need not carry it
    found = lists.applyInArrow(_cell(k), "query_id long, id long, score long")
    found = found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    best = [F.desc("score"), F.asc("id")]
    while shards > FAN_IN:
        shards = -(-shards // FAN_IN)
        found = found.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        rank = F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*best))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth, in fixed-point components of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings").where(
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    fixed = keep(rows.select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")), "fixed-point")
    found = top_k(fixed.where("id % 50 = 0"), fixed, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
