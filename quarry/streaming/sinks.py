"""Streaming sinks with durable checkpoints, and readers for what they wrote.

Every sink here is restartable: source progress lives in the checkpoint folder, and
a batch that is replayed after a failure replaces its own earlier attempt instead of
adding to it. Change logs keep a folder ``epoch=<batch id>`` for each batch. Complete
snapshots replace each other in two slots, so that one whole snapshot can always be read
and a stream that runs for months stores no more than two.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"


def trigger_options(available_now: bool = True, processing_time: str | None = None) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    if processing_time:
        return {"processingTime": processing_time}
    return {"availableNow": True} if available_now else {"processingTime": "0 seconds"}


def _epoch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{EPOCH}={batch_id}")
    return write


class SnapshotWriter:
    """Writes complete tables one after another, of which the newest two stay.

    Batches take turns in two slots. A slot's marker is written after its table, so a
    reader never takes a table that is still being written. Each run of a stream has
    slots of its own and never touches what an earlier run left.
    """

    def __init__(self, folder: str):
        self.folder, self.run = folder.rstrip("/"), uuid.uuid4().hex

    def write(self, table: DataFrame, batch_id: int) -> None:
        slot = f"run={self.run}/slot={batch_id % 2}"
        table.write.mode("overwrite").parquet(f"{self.folder}/tables/{slot}")
        marker = table.sparkSession.createDataFrame([(batch_id, slot)], f"{EPOCH} long, place string")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/written/{slot}")


def start_snapshots(df: DataFrame, folder: str, checkpoint: str, *, name: str | None = None,
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    **trigger) -> StreamingQuery:
    """Run an aggregating stream in complete mode; each batch's whole table replaces the one before.

    ``latest_snapshot`` reads the newest. ``transform`` may reduce the table first
    (e.g. to a top-k).
    """
    snapshots = SnapshotWriter(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(transform(batch) if transform else batch, batch_id)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or trigger_options())).start()


def start_change_log(df: DataFrame, folder: str, checkpoint: str, *, name: str | None = None,
                     **trigger) -> StreamingQuery:
    """Run an aggregating stream in update mode: each batch writes only changed rows."""
    writer = (df.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_epoch_writer(folder)))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or trigger_options())).start()


def start_top_k(counts: DataFrame, folder: str, checkpoint: str, k: int = 10,
                key: str = "word", count: str = "n", *, name: str | None = None,
                **trigger) -> StreamingQuery:
    """Keep the top ``k`` of a running count table up to date, one snapshot per batch.

    The counts run in update mode, so a batch hands over only the keys whose
    count changed. Counts never decrease, so the new top k is the best k of
    the previous top k and the changed keys: no batch rescans the whole
    count table. Ties go to the smaller key. A replayed batch rebuilds its
    snapshot from the snapshot before it, so replays do not change results.
    """
    order, snapshots = [F.desc(count), F.asc(key)], SnapshotWriter(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.select(key, count)
        previous = _snapshot(batch.sparkSession, folder, before=batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous.select(key, count))
        best = candidates.groupBy(key).agg(F.max(count).alias(count)).orderBy(*order).limit(k)
        ranked = best.select(key, count, F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
        snapshots.write(ranked, batch_id)

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or trigger_options())).start()


def start_append(df: DataFrame, folder: str, checkpoint: str, *, name: str | None = None,
                 **trigger) -> StreamingQuery:
    """Append rows to a Parquet folder; the file sink's log makes each batch count once."""
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("path", folder).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or trigger_options())).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to finish; re-raise failures."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")


def _snapshot(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest finished snapshot, or the newest of a batch earlier than ``before`` (None if there is none)."""
    try:
        written = spark.read.parquet(f"{folder}/written")
    except AnalysisException:
        return None
    if before is not None:
        written = written.where(F.col(EPOCH) < before)
    newest = written.orderBy(F.desc(EPOCH), "place").first()  # two markers for each run
    return newest and spark.read.parquet(f"{folder}/tables/{newest.place}")


def latest_snapshot(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest complete snapshot written by ``start_snapshots`` or ``start_top_k``.

    Read it before the stream has written two more, which takes its slot. A stream that
    has not finished any batch has no snapshot yet: with ``schema`` that reads as an
    empty table, otherwise it is an error.
    """
    table = _snapshot(spark, folder)
    if table is not None:
        return table
    if schema is None:
        raise FileNotFoundError(f"no finished snapshot in {folder}")
    return spark.createDataFrame([], schema)


def latest_by_key(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Newest row per ``key`` from a change log written by ``start_change_log``."""
    table = spark.read.parquet(folder)
    value_cols = [c for c in table.columns if c not in (key, EPOCH)]
    newest = table.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.col(EPOCH)).alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
