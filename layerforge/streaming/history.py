"""A history of versions kept up to date from a change stream.

Changes of a key, in the order of their sequence numbers, make versions: an
insert or update closes the open version and opens one, a delete only closes.
A change may arrive late, between others that were already seen. So every batch
is added to a log, and the versions of the keys that it names are made anew from
their whole log. Batches with the ids 0, 1, 3, 7 and so on write the versions of
all keys; readers make those that changed since. So a batch costs as much as its
own rows, and the whole stream about as much as one pass over the log for each
doubling of it.

Each batch writes folders of its own and is committed by writing
``commits/batch_id=N`` last. A batch that is run again replaces what it left, and
one that was committed is skipped, so batch borders, restarts and replays do not
show in the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerforge.streaming.propagate import commit_batch, committed_batches, is_committed


def version_chain(changes: DataFrame, key: str, seq: str, op: str, columns: Sequence[str]) -> DataFrame:
    """The versions that changes make: key, version (from 1), ``columns``, from_seq and to_seq (null while open).

    Rows with a key's repeated sequence number count once.
    """
    order = Window.partitionBy(key).orderBy(seq)
    opens = F.col(op) != "D"
    chain = changes.dropDuplicates([key, seq]).withColumns({"to_seq": F.lead(seq).over(order), "version": F.count_if(opens).over(order).cast("int")})
    return chain.where(opens).select(key, "version", *columns, F.col(seq).alias("from_seq"), "to_seq")


class HistoryKeeper:
    """The ``foreachBatch`` function of the history stream."""

    def __init__(self, root: str, key: str, seq: str, op: str, columns: Sequence[str]):
        self.root, self.key, self.seq, self.op, self.columns = root.rstrip("/"), key, seq, op, list(columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, self.root, batch_id):
            return
        rows = batch.select(self.key, self.seq, self.op, *self.columns).where(F.col(self.key).isNotNull())
        rows.dropDuplicates([self.key, self.seq]).write.mode("overwrite").parquet(f"{self.root}/log/batch_id={batch_id}")
        if (batch_id + 1) & batch_id == 0:
            log = _log(spark, self.root, [*committed_batches(spark, self.root), batch_id])
            made = version_chain(log, self.key, self.seq, self.op, self.columns)
            made.write.mode("overwrite").parquet(f"{self.root}/versions/batch_id={batch_id}")
        names = [F.lit(n).alias(k) for k, n in (("key", self.key), ("seq", self.seq), ("op", self.op))]
        commit_batch(spark, self.root, batch_id, *names, F.array(*map(F.lit, self.columns)).alias("columns"))


def _log(spark: SparkSession, root: str, batches: Sequence[int]) -> DataFrame:
    return spark.read.parquet(f"{root}/log").where(F.col("batch_id").isin(*batches)).drop("batch_id")


def current_history(spark: SparkSession, root: str) -> DataFrame | None:
    """All versions as of the last committed batch; None before the first."""
    done = committed_batches(spark, root)
    if not done:
        return None
    names = spark.read.parquet(f"{root}/commits/batch_id={done[-1]}").first()
    key, chain = names["key"], lambda log: version_chain(log, names["key"], names["seq"], names["op"], names["columns"])
    full = max((b for b in done if (b + 1) & b == 0), default=None)
    if full is None:
        return chain(_log(spark, root, done))
    before = spark.read.parquet(f"{root}/versions/batch_id={full}")
    since = [b for b in done if b > full]
    if not since:
        return before
    changed = _log(spark, root, since).select(key).distinct().hint("merge")
    return before.join(changed, key, "left_anti").unionByName(chain(_log(spark, root, done).join(changed, key, "left_semi")))


def keep_history(changes: DataFrame, root: str, key: str, seq: str, op: str, columns: Sequence[str]) -> StreamingQuery:
    """Start the stream over what is available; it stops by itself, and a later start goes on from there."""
    keeper = HistoryKeeper(root, key, seq, op, columns)
    return changes.writeStream.foreachBatch(keeper).option("checkpointLocation", f"{root}/_stream_checkpoint").trigger(availableNow=True).start()
