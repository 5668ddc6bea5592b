"""Streaming sinks and the runner that starts, drains and stops a query.

Table sinks run per micro-batch through ``foreachBatch``: a batch that holds
no rows leaves the target untouched.  File sinks append with a checkpoint, so
each input row is written once across restarts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.sinks.tables import overwrite_partitions, replace_table, table_exists

log = logging.getLogger(__name__)


def trigger_options(interval: str | None = None, available_now: bool = False) -> dict:
    """``availableNow`` drains what is there and stops; otherwise a fixed processing-time interval."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval or "0 seconds"}


def start(writer: DataStreamWriter, name: str | None, checkpoint: str, trigger: dict,
          table: str | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w.toTable(table) if table else w.start()


def run_to_end(query: StreamingQuery) -> list[dict]:
    """Wait until the query has processed everything available, stop it and return its progress."""
    if query.isActive:
        query.processAllAvailable()
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return [dict(p) for p in query.recentProgress]


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries that end by themselves (``availableNow``); when one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class Deployment:
    """Where a stream job lands its rows (a table or a folder) and keeps its progress.

    A job called again with the same deployment goes on where it stopped; a
    checkpoint belongs to one target.  With ``keep_running`` the job returns
    its running query, which takes a micro-batch every ``interval`` (by
    default the job's own).  Otherwise it processes what has arrived, stops
    and returns all landed rows.
    """

    target: str
    checkpoint: str
    keep_running: bool = False
    interval: str | None = None


def land(writer: DataStreamWriter, to: Deployment, landed: Callable[[], DataFrame], interval: str = "10 seconds",
         name: str | None = None, table: str | None = None) -> DataFrame | StreamingQuery:
    """Run a stream as its deployment says: return the running query, or what ``landed`` reads in the end."""
    query = start(writer, name, to.checkpoint, trigger_options(to.interval or interval, not to.keep_running), table)
    if to.keep_running:
        return query
    finish([query])
    return landed()


def topic_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Connector options for publishing to one topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Publish a stream of (key, value) messages to a topic (needs the Kafka connector)."""
    writer = messages.select("key", "value").writeStream.format("kafka").options(**topic_sink_options(servers, topic))
    return start(writer, None, checkpoint, trigger)


def publish_rows(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of (key, value) messages to a topic (needs the Kafka connector)."""
    messages.select("key", "value").write.format("kafka").options(**topic_sink_options(servers, topic)).save()


def write_files(stream: DataFrame, path: str, checkpoint: str, trigger: dict, fmt: str = "parquet",
                name: str | None = None) -> StreamingQuery:
    """Append a stream to files without loss."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    return start(writer, name, checkpoint, trigger)


def for_each_nonempty_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap batch logic so that a micro-batch without rows leaves every target alone."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        fn(batch, batch_id)
    return handler


def write_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict,
                  name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    return start(writer, name, checkpoint, trigger)


def overwrite_partitions_batch(target: str, partition_by: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """Each non-empty micro-batch replaces the partitions it holds (the table is created on first use)."""
    def fn(batch: DataFrame, _batch_id: int) -> None:
        if not table_exists(batch.sparkSession, target):
            batch.limit(0).write.partitionBy(*partition_by).saveAsTable(target)
        overwrite_partitions(batch, target, partition_by)
    return for_each_nonempty_batch(fn)


def replace_table_batch(target: str) -> Callable[[DataFrame, int], None]:
    """Each non-empty micro-batch replaces the whole table."""
    return for_each_nonempty_batch(lambda batch, _id: replace_table(batch, target))


BATCH_ID = "batch_id"


def append_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    """Append a micro-batch's rows exactly once: the table is partitioned by batch id and a
    retried micro-batch overwrites its own partition instead of adding its rows again."""
    rows = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    if not table_exists(batch.sparkSession, target):
        rows.limit(0).write.partitionBy(BATCH_ID).saveAsTable(target)
    overwrite_partitions(rows, target, [BATCH_ID])


def print_batch(batch: DataFrame, batch_id: int, rows: int) -> None:
    """Print a micro-batch without truncating cells (``rows`` is bounded by the trigger's cap)."""
    log.info("micro-batch %s: %s rows", batch_id, rows)
    print(f"-------- micro-batch {batch_id}: {rows} rows --------")
    batch.show(n=max(rows, 1), truncate=False)
