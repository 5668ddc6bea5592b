"""Running intake monitors over the message envelope.

Hourly counts: a streaming aggregation keyed by (topic, hour window,
partition, offset) counts deliveries of each message; its state is bounded
by a watermark on message time.  In update mode each micro-batch emits the
current count of every message it touched; those rows are appended to a
count log keyed by batch id (a rerun of a batch overwrites its own slice).
The report reads the latest count per message and sums per topic and hour,
so a window's numbers settle once the watermark passes it.

Late messages: state per topic partition carries the greatest offset and
message time seen so far; within a micro-batch, the greatest time before each
offset is a bucketed prefix maximum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import as_utc, single_time, utc_literal
from ledgerloom.operators.enrich import bounded_broadcast
from ledgerloom.sources.tables import read_if_exists

COUNT_LOG_SCHEMA = ("topic string, window_start timestamp, `partition` int, `offset` bigint, deliveries bigint, "
                    "last_seen timestamp, batch_id bigint")
FINAL_SCHEMA = "topic string, window_start timestamp, deliveries bigint, messages bigint, batch_id bigint"
SEEN_SCHEMA = "max_seen timestamp, batch_id bigint"
_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(text: str) -> int:
    """Seconds of an interval written as '<n> <unit>' (seconds, minutes, hours or days)."""
    amount, unit = text.split()
    return int(float(amount) * _UNITS[unit.lower().rstrip("s")])


def message_window_counts(stream: DataFrame, lateness: str, window: str = "1 hour") -> DataFrame:
    """Deliveries per message and hour window of message time, with a lateness allowance.

    ``last_seen`` is the newest message time of the group, from which the
    micro-batch handler follows the watermark.
    """
    return (stream.withWatermark("timestamp", lateness)
            .groupBy("topic", F.window("timestamp", window).alias("w"), "partition", "offset")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.max("timestamp").alias("last_seen"))
            .select("topic", F.col("w.start").alias("window_start"), "partition", "offset", "deliveries",
                    "last_seen"))


def final_window_counts(stream: DataFrame, lateness: str, window: str = "1 hour") -> DataFrame:
    """Deliveries and distinct messages per topic and window, emitted once per window when it is final.

    Two chained aggregations in append mode: per message, then per window.
    A window is emitted when the watermark (greatest message time minus
    ``lateness``) passes its end; later rows for it are dropped.
    """
    per_message = (stream.withWatermark("timestamp", lateness)
                   .groupBy("topic", F.window("timestamp", window).alias("w"), "partition", "offset")
                   .agg(F.count(F.lit(1)).alias("deliveries")))
    return (per_message.groupBy("topic", "w")
            .agg(F.sum("deliveries").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("messages"))
            .select("topic", F.col("w.start").alias("window_start"), "deliveries", "messages"))


def _latest_before(spark: SparkSession, path: str, schema: str, batch_id: int):
    """The newest ``max_seen`` recorded by an earlier micro-batch, or None."""
    seen = read_if_exists(spark, path, schema)
    return single_time(seen.where(F.col("batch_id") < batch_id).agg(F.max("max_seen")))


def _window_totals(log: DataFrame) -> DataFrame:
    latest = (log.groupBy("topic", "window_start", "partition", "offset")
              .agg(F.max(F.struct("batch_id", "deliveries")).alias("__last")))
    return (latest.groupBy("topic", "window_start")
            .agg(F.sum("__last.deliveries").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).alias("messages")))


def write_count_log(path: str, lateness: str = "6 hours", window: str = "1 hour") -> Callable[[DataFrame, int], None]:
    """Micro-batch handler of the hourly monitor.

    Appends the batch's running counts to the count log (one slice per batch
    id, so a retried batch rewrites its own slice), follows the watermark
    (newest message time seen minus ``lateness``) and writes each window
    whose end the watermark passed in this batch to ``final`` exactly once.
    """
    late_s, window_s = interval_seconds(lateness), interval_seconds(window)

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closes = F.unix_timestamp("window_start") + F.lit(window_s)
        before = _latest_before(spark, f"{path}/seen", SEEN_SCHEMA, batch_id)
        if before is not None:
            # Spark may still aggregate rows behind the watermark; windows already closed stay closed.
            batch = batch.where(closes > F.unix_timestamp(utc_literal(before)) - F.lit(late_s))
        batch.write.mode("overwrite").parquet(f"{path}/log/batch_id={batch_id}")
        # Read back from the log, since another action on the batch would repeat the aggregation.
        written = spark.read.schema(COUNT_LOG_SCHEMA).parquet(f"{path}/log/batch_id={batch_id}")
        newest = single_time(written.agg(F.max("last_seen")))
        seen = max([t for t in (before, newest) if t is not None], default=None)
        (spark.createDataFrame([(as_utc(seen),)], "max_seen timestamp")
         .write.mode("overwrite").parquet(f"{path}/seen/batch_id={batch_id}"))
        if seen is None:
            return
        newly = closes <= F.unix_timestamp(utc_literal(seen)) - F.lit(late_s)
        if before is not None:
            newly = newly & (closes > F.unix_timestamp(utc_literal(before)) - F.lit(late_s))
        log = spark.read.schema(COUNT_LOG_SCHEMA).parquet(f"{path}/log").where(F.col("batch_id") <= batch_id)
        (_window_totals(log.where(newly))
         .write.mode("overwrite").parquet(f"{path}/final/batch_id={batch_id}"))
    return fn


def hourly_counts_report(spark: SparkSession, path: str) -> DataFrame:
    """Per topic and window: deliveries and distinct messages, from the latest count of each message."""
    return _window_totals(read_if_exists(spark, f"{path}/log", COUNT_LOG_SCHEMA))


def final_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The windows the monitor has closed, each written once, when the watermark passed its end."""
    return spark.read.schema(FINAL_SCHEMA).parquet(f"{path}/final").drop("batch_id")


# Late messages: per (topic, partition), the greatest message time among smaller offsets.

OFFSET_BUCKET = 4096
STATE_SCHEMA = "topic string, `partition` int, max_offset bigint, max_ts timestamp, batch_id bigint"
FLAG_SCHEMA = "topic string, `partition` int, `offset` bigint, timestamp timestamp, lag_seconds double, batch_id bigint"


def _read_state(spark: SparkSession, path: str, before_batch: int) -> DataFrame:
    """The partition state written by the latest earlier micro-batch (empty before the first)."""
    states = read_if_exists(spark, path, STATE_SCHEMA)
    latest = states.where(F.col("batch_id") < before_batch).agg(F.max("batch_id")).first()[0]
    if latest is None:
        return spark.createDataFrame([], STATE_SCHEMA).drop("batch_id")
    return states.where(F.col("batch_id") == latest).drop("batch_id")


def greatest_time_before(rows: DataFrame, carried: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """For each row, the greatest ``timestamp`` among rows of its (topic, partition) with a smaller offset.

    Offsets are grouped into buckets of ``bucket`` consecutive offsets: one
    window runs over per-bucket maxima (few rows per partition), another
    within each bucket (at most ``bucket`` rows), so no task holds a whole
    topic partition.  ``carried`` adds the maximum of earlier micro-batches.
    """
    keyed = rows.withColumn("__bucket", F.floor(F.col("offset") / bucket))
    per_bucket = keyed.groupBy("topic", "partition", "__bucket").agg(F.max("timestamp").alias("__bmax"))
    over_buckets = Window.partitionBy("topic", "partition").orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_bucket.select("topic", "partition", "__bucket", F.max("__bmax").over(over_buckets).alias("__pre"))
    in_bucket = Window.partitionBy("topic", "partition", "__bucket").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    out = (keyed.withColumn("__in", F.max("timestamp").over(in_bucket))
           .join(prefix, ["topic", "partition", "__bucket"], "left")
           .join(carried.select("topic", "partition", F.col("max_ts").alias("__carried")),
                 ["topic", "partition"], "left"))
    return out.withColumn("before", F.greatest("__in", "__pre", "__carried")).drop(
        "__bucket", "__in", "__pre", "__carried")


def late_flag_batches(path: str, lag_seconds: float = 3600.0,
                      bucket: int = OFFSET_BUCKET) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler: flag new messages more than ``lag_seconds`` behind earlier offsets.

    State per topic partition (greatest offset and time seen) is versioned by
    batch id, so a retried micro-batch reads the same state and rewrites the
    same output slice.  Offsets at or below the state's greatest offset are
    replays and are skipped.
    """
    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = bounded_broadcast(_read_state(spark, f"{path}/state", batch_id))
        msgs = batch.select("topic", "partition", "offset", "timestamp").dropDuplicates(
            ["topic", "partition", "offset"])
        fresh = (msgs.join(state.select("topic", "partition", "max_offset"), ["topic", "partition"], "left")
                 .where(F.col("max_offset").isNull() | (F.col("offset") > F.col("max_offset")))
                 .drop("max_offset")).persist()
        scored = greatest_time_before(fresh, state, bucket)
        lag = (F.unix_micros("before") - F.unix_micros("timestamp")) / 1e6
        (scored.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > lag_seconds)
         .select("topic", "partition", "offset", "timestamp", "lag_seconds")
         .write.mode("overwrite").parquet(f"{path}/flags/batch_id={batch_id}"))
        seen = fresh.groupBy("topic", "partition").agg(F.max("offset").alias("max_offset"),
                                                       F.max("timestamp").alias("max_ts"))
        (state.unionByName(seen).groupBy("topic", "partition")
         .agg(F.max("max_offset").alias("max_offset"), F.max("max_ts").alias("max_ts"))
         .write.mode("overwrite").parquet(f"{path}/state/batch_id={batch_id}"))
        fresh.unpersist()
    return fn


def late_flags(spark: SparkSession, path: str) -> DataFrame:
    return read_if_exists(spark, f"{path}/flags", FLAG_SCHEMA).drop("batch_id")
