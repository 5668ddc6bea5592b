"""Message-ingest jobs on Structured Streaming.

The jobs read the message envelope table ``app_messages`` of a folder as a
file-backed feed (the same columns a Kafka subscription yields), run the
stream until everything available is processed, stop it, and return what the
sink holds.  Jobs that take ``source`` run on any envelope stream instead,
such as a topic subscription.

By default every run lands its rows in a new place below the session's
checkpoint root.  With ``deployment`` a job keeps its own target and
checkpoint, resumes where it stopped and can keep running
(``streaming.sinks.Deployment``).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.jobs import sqltext as q
from ledgerloom.operators.enrich import bounded_broadcast
from ledgerloom.operators.records import decode_envelope, decode_json, parse_delimited, split_strict
from ledgerloom.plans.credit import APPLICATION_LOG
from ledgerloom.plans.fact import ChangeLog
from ledgerloom.schemas import APPLICATION_FIELDS, APPLICATION_SCHEMA, SHORT_APPLICATION_FIELDS
from ledgerloom.session import run_database, scratch_dir, use_utc
from ledgerloom.sinks.tables import drop_table, overwrite_partitions, replace_table, table_exists
from ledgerloom.sources.tables import path_exists, read_if_exists, read_landed_table, read_parquet_table
from ledgerloom.streaming.merge import BUCKET, ensure_snapshot, merge_latest
from ledgerloom.streaming.monitors import (
    hourly_counts_report, late_flag_batches, late_flags, message_window_counts, write_count_log,
)
from ledgerloom.streaming.sinks import (
    BATCH_ID, Deployment, append_batch, finish, for_each_nonempty_batch, land, print_batch, run_to_end, start,
    trigger_options, write_files,
)
from ledgerloom.streaming.sources import first_start, read_feed, select_topics, stage_feed, stage_shares

MESSAGES = "app_messages.parquet"
WIDE_TOPIC = "cca.apps.comma41"
SHORT_TOPIC = "cca.apps.comma22"
PIPE_TOPIC = "cca.apps.pipe"
JSON_TOPIC = "cca.apps.json"
# Micro-batch cap of the console ingest (messages per micro-batch).
MAX_MESSAGES_PER_BATCH = 1000
# Streams that share the stored messages of a capped ingest.
CAPPED_STREAMS = 8


def messages(spark: SparkSession, folder: str, source: DataFrame | None = None) -> DataFrame:
    """The message stream: ``source`` when given (for example a topic subscription from
    ``streaming.sources.read_topics``), else the envelope table of ``folder`` as a file feed."""
    use_utc(spark)
    if source is not None:
        return source
    return read_feed(spark, folder, MESSAGES)


def wide_fields(stream: DataFrame) -> DataFrame:
    """Long comma messages as the 41 application fields (lenient: missing fields NULL)."""
    values = select_topics(stream, [WIDE_TOPIC]).select(F.col("value").cast("string").alias("value"))
    return parse_delimited(values, APPLICATION_FIELDS, ",")


def new_deployment(spark: SparkSession, purpose: str, table: str | None = None) -> Deployment:
    """A bounded run of its own, into a new folder or into ``table`` of a new database."""
    base = scratch_dir(spark, purpose)
    return Deployment(f"`{run_database(spark, purpose)}`.{table}" if table else f"{base}/out", f"{base}/checkpoint")


def _land_files(spark: SparkSession, stream: DataFrame, purpose: str,
                deployment: Deployment | None) -> DataFrame | StreamingQuery:
    to = deployment or new_deployment(spark, purpose)
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", to.target)
    return land(writer, to, lambda: spark.read.schema(stream.schema).parquet(to.target))


def _land_capped(spark: SparkSession, folder: str, cap: int, purpose: str, source: DataFrame | None,
                 deployment: Deployment | None, writer: Callable[[DataFrame, str], DataStreamWriter],
                 name: str | None = None) -> DataFrame | StreamingQuery:
    """Land long comma messages in micro-batches of at most ``cap``; ``writer`` takes a stream and its target.

    A ``source`` caps its own micro-batches (``maxOffsetsPerTrigger``).  The
    stored messages are dealt to several streams that run side by side, since
    a small micro-batch takes about as long as a large one.
    """
    use_utc(spark)
    if source is not None:
        stream, to = wide_fields(source), deployment or new_deployment(spark, purpose)
        return land(writer(stream, to.target), to, lambda: _landed_fields(spark, [to], stream.schema), name=name)
    if deployment is not None:
        raise ValueError("a capped job can only resume on a source of its own")
    feed = scratch_dir(spark, f"{purpose}-feed")
    shares = stage_shares(_stored_messages(spark, folder), feed, cap, CAPPED_STREAMS)
    runs, queries = [], []
    for i, share in enumerate(shares):
        stream, to = wide_fields(read_feed(spark, feed, share, max_files_per_trigger=1)), new_deployment(spark, purpose)
        queries.append(start(writer(stream, to.target), name and f"{name}_{i}", to.checkpoint,
                             trigger_options(available_now=True)))
        runs.append(to)
    finish(queries)
    return _landed_fields(spark, runs, stream.schema)


def _stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    return select_topics(read_parquet_table(spark, folder, "app_messages"), [WIDE_TOPIC])


def _landed_fields(spark: SparkSession, runs: list[Deployment], schema: StructType) -> DataFrame:
    landed = [read_if_exists(spark, to.target, schema).select(*APPLICATION_FIELDS) for to in runs]
    return reduce(DataFrame.unionByName, landed)


def wide_stream_to_files(spark: SparkSession, folder: str, source: DataFrame | None = None,
                         deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Append every long comma message, as 41 fields, to Parquet files with a checkpoint.

    A running deployment takes a micro-batch every 10 seconds.
    """
    return _land_files(spark, wide_fields(messages(spark, folder, source)), "wide-files", deployment)


def stream_rate_limited_ingest(spark: SparkSession, folder: str, cap: int = MAX_MESSAGES_PER_BATCH,
                               source: DataFrame | None = None,
                               deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """As the lossless file ingest, with every micro-batch capped at ``cap`` messages.

    A ``source`` brings its own cap.
    """
    return _land_capped(spark, folder, cap, "rate-limited", source, deployment, lambda stream, target: (
        stream.writeStream.format("parquet").outputMode("append").option("path", target)))


def wide_stream_console(spark: SparkSession, folder: str, cap: int = MAX_MESSAGES_PER_BATCH,
                        source: DataFrame | None = None,
                        deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Print long comma messages as 41 columns per micro-batch, and return every printed row.

    Named queries run in append mode with at most ``cap`` messages per
    micro-batch (a ``source`` brings its own cap), one every 10 seconds when it
    keeps running; each batch is printed without truncating cells and also
    kept, keyed by batch id, so that the printed rows can be read back.
    """
    printing = Lock()

    def printed(stream: DataFrame, target: str) -> DataStreamWriter:
        def show(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            rows = batch.count()
            with printing:
                print_batch(batch, batch_id, rows)
            batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
            batch.unpersist()
        return stream.writeStream.foreachBatch(show)

    return _land_capped(spark, folder, cap, "console", source, deployment, printed,
                        f"wide_stream_console_{int(time.time())}")


def stream_checkpoint_restart(spark: SparkSession, folder: str, files_of: int = 500) -> DataFrame:
    """Stop the lossless file ingest after its first committed micro-batch, then resume it to the end.

    The first micro-batch holds one file of ``files_of`` messages; the resumed
    run takes all that is left, as the uninterrupted ingest does.
    """
    use_utc(spark)
    feed = stage_feed(_stored_messages(spark, folder), scratch_dir(spark, "restart-feed"), files_of)
    stream = wide_fields(read_feed(spark, feed, max_files_per_trigger=1))
    base = scratch_dir(spark, "restart")
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    # The first run commits one micro-batch and is stopped while it waits for its next trigger.
    first = write_files(stream, out, checkpoint, trigger_options("1 hour"))
    while first.isActive and first.lastProgress is None:
        first.awaitTermination(0.2)
    first.stop()
    finish([write_files(wide_fields(read_feed(spark, feed)), out, checkpoint, trigger_options(available_now=True))])
    return spark.read.schema(stream.schema).parquet(out)


def topic_pattern_ingest(spark: SparkSession, folder: str, pattern: str = r"cca\.apps\.comma[0-9]+",
                         source: DataFrame | None = None,
                         deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Messages of every topic whose whole name matches ``pattern``, with key and value as text."""
    stream = decode_envelope(select_topics(messages(spark, folder, source), pattern=pattern))
    return _land_files(spark, stream, "pattern", deployment)


def json_topic_to_columns(spark: SparkSession, folder: str, source: DataFrame | None = None,
                          deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """JSON application messages as the 41 fields plus the message timestamp."""
    stream = decode_json(select_topics(messages(spark, folder, source), [JSON_TOPIC]), APPLICATION_SCHEMA,
                         keep=["timestamp"])
    return _land_files(spark, stream, "json-columns", deployment)


def message_dedup_stream(spark: SparkSession, folder: str, lateness: str | None = None,
                         source: DataFrame | None = None,
                         deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Each (topic, partition, offset) once downstream, across micro-batches and restarts.

    Delivered offsets are remembered in the stream's state store, which is
    checkpointed with the query.  With ``lateness=None`` every delivered
    offset is kept, so the result does not depend on micro-batch boundaries;
    a large deployment should use the RocksDB state store provider.  Passing
    ``lateness`` (for example ``"24 hours"``) bounds the state by message time
    instead, at the price of dropping deliveries older than the watermark.
    """
    keys = ["topic", "partition", "offset"]
    stream = messages(spark, folder, source)
    if lateness is None:
        deduped = stream.dropDuplicates(keys)
    else:
        deduped = stream.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(keys)
    out = deduped.select("key", "value", "topic", "partition", "offset", "timestamp")
    return _land_files(spark, out, "dedup", deployment)


def status_enrich_stream(spark: SparkSession, folder: str, source: DataFrame | None = None,
                         deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Arriving long comma messages with the status description of their status code."""
    stream = select_topics(messages(spark, folder, source), [WIDE_TOPIC])
    parts = F.split(F.col("value").cast("string"), ",", -1)
    fields = stream.select("partition", "offset", F.get(parts, 0).alias("cca_app_num"),
                           F.get(parts, 2).alias("cca_status"))
    status = bounded_broadcast(read_parquet_table(spark, folder, "cca_status")
                               .select(F.col("cca_status").alias("__code"), "cca_status_desc"))
    out = (fields.join(status, F.col("cca_status") == F.col("__code"), "left")
           .select("partition", "offset", "cca_app_num", "cca_status", "cca_status_desc"))
    return _land_files(spark, out, "status", deployment)


def _quarantine_columns(rejected: DataFrame) -> DataFrame:
    return rejected.select("topic", "partition", "offset", "value", "fields")


def short_message_quarantine(spark: SparkSession, folder: str, source: DataFrame | None = None,
                             deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Delimited messages the strict 22-field parsers reject, appended to a quarantine table."""
    stream = messages(spark, folder, source)
    rejected = []
    for topic, sep in ((SHORT_TOPIC, ","), (PIPE_TOPIC, "|")):
        values = select_topics(stream, [topic]).withColumn("value", F.col("value").cast("string"))
        _, bad = split_strict(values, SHORT_APPLICATION_FIELDS, sep)
        rejected.append(_quarantine_columns(bad))
    bad = rejected[0].unionByName(rejected[1])
    to = deployment or new_deployment(spark, "short", "short_messages")
    handler = for_each_nonempty_batch(lambda b, batch_id: append_batch(b, to.target, batch_id))

    def landed() -> DataFrame:
        if not table_exists(spark, to.target):
            return spark.createDataFrame([], bad.schema)
        return read_landed_table(spark, to.target).drop(BATCH_ID)

    return land(bad.writeStream.foreachBatch(handler), to, landed)


def _strict_ingest(spark: SparkSession, stream: DataFrame, sep: str, interval: str, write,
                   to: Deployment) -> DataFrame | StreamingQuery:
    """Strictly parse messages; ``write`` lands good rows, NULL or short records go to ``<target>_quarantine``.

    A target that is there before the first start is dropped.
    """
    if not path_exists(spark, to.checkpoint):
        drop_table(spark, to.target)
    stream = stream.withColumn("value", F.col("value").cast("string"))
    trim = ["cca_bill_city"] if sep == "|" else []

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = split_strict(batch, SHORT_APPLICATION_FIELDS, sep, trim=trim)
        if not bad.isEmpty():
            append_batch(_quarantine_columns(bad), f"{to.target}_quarantine", batch_id)
        if not good.isEmpty():
            write(good, to.target)
        batch.unpersist()

    def landed() -> DataFrame:
        if not table_exists(spark, to.target):
            return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in SHORT_APPLICATION_FIELDS))
        return read_landed_table(spark, to.target).select(*SHORT_APPLICATION_FIELDS)

    return land(stream.writeStream.foreachBatch(for_each_nonempty_batch(handle)), to, landed, interval)


def comma_stream_replace_table(spark: SparkSession, folder: str, source: DataFrame | None = None,
                               deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """22-field comma messages; each non-empty micro-batch replaces the whole table.

    A running deployment takes a micro-batch every 60 seconds.
    """
    return _strict_ingest(spark, select_topics(messages(spark, folder, source), [SHORT_TOPIC]), ",", "60 seconds",
                          replace_table, deployment or new_deployment(spark, "comma", "applications"))


def pipe_stream_to_city_partitions(spark: SparkSession, folder: str, source: DataFrame | None = None,
                                   deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """22-field pipe messages in a table partitioned by billing city; a batch replaces its cities.

    A running deployment takes a micro-batch every 30 seconds.
    """
    def write(good: DataFrame, target: str) -> None:
        if not table_exists(good.sparkSession, target):
            good.limit(0).write.partitionBy("cca_bill_city").saveAsTable(target)
        overwrite_partitions(good, target, ["cca_bill_city"])

    return _strict_ingest(spark, select_topics(messages(spark, folder, source), [PIPE_TOPIC]), "|", "30 seconds",
                          write, deployment or new_deployment(spark, "pipe", "applications"))


SNAPSHOT_LOG = ChangeLog("application_messages", "cca_app_num", APPLICATION_LOG.order)


def application_snapshot_upsert_stream(spark: SparkSession, folder: str, buckets: int = 64,
                                       source: DataFrame | None = None,
                                       deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """A table of the latest version of each application, merged from comma and JSON messages."""
    stream = messages(spark, folder, source)
    comma = parse_delimited(select_topics(stream, [WIDE_TOPIC]).withColumn("value", F.col("value").cast("string")),
                            APPLICATION_FIELDS, ",")
    js = decode_json(select_topics(stream, [JSON_TOPIC]), APPLICATION_SCHEMA)
    versions = comma.unionByName(js).where(F.col("cca_app_num").isNotNull())
    to = deployment or new_deployment(spark, "snapshot", "application_snapshot")
    ensure_snapshot(spark, to.target, versions.schema)
    handler = for_each_nonempty_batch(lambda b, _id: merge_latest(b, to.target, SNAPSHOT_LOG, buckets))
    return land(versions.writeStream.foreachBatch(handler), to,
                lambda: read_landed_table(spark, to.target).drop(BUCKET).select(*APPLICATION_FIELDS))


def hourly_message_counts_stream(spark: SparkSession, folder: str, lateness: str = "6 hours",
                                 source: DataFrame | None = None,
                                 deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Deliveries and distinct messages per topic and hour of message time, as a running monitor.

    Running counts cover every window seen so far; each window whose end the
    watermark (newest message time minus ``lateness``) has passed is also
    written once to the ``final`` folder of the run's target
    (``streaming.monitors.final_hourly_counts``).
    """
    to = deployment or new_deployment(spark, "hourly")
    counts = message_window_counts(messages(spark, folder, source), lateness)
    writer = counts.writeStream.outputMode("update").foreachBatch(write_count_log(to.target, lateness))
    return land(writer, to, lambda: hourly_counts_report(spark, to.target))


def late_message_flags_stream(spark: SparkSession, folder: str, lag_seconds: float = 3600.0,
                              source: DataFrame | None = None,
                              deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Messages more than ``lag_seconds`` behind earlier offsets of the same topic partition."""
    to = deployment or new_deployment(spark, "late")
    writer = messages(spark, folder, source).writeStream.foreachBatch(late_flag_batches(to.target, lag_seconds))
    return land(writer, to, lambda: late_flags(spark, to.target))


def stream_start_latest(spark: SparkSession, feed: str, land_new: Callable[[], None] | None = None,
                        deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Ingest only messages landing in ``feed`` after the query first starts; the backlog is skipped.

    ``land_new`` is called once a bounded run has started and lands new messages.
    """
    use_utc(spark)
    to = deployment or new_deployment(spark, "latest")
    stream = decode_envelope(read_feed(spark, feed, since=first_start(spark, to.checkpoint)))
    q = start(stream.writeStream.format("parquet").option("path", to.target), None,
              to.checkpoint, trigger_options(to.interval or "1 second"))
    if to.keep_running:
        return q
    if land_new:
        q.processAllAvailable()
        land_new()
    run_to_end(q)
    return spark.read.schema(stream.schema).parquet(to.target)


# Reference SQL (DuckDB) of the drained results (the whole feed as one run).

def split_fields_sql(value: str, names, sep: str, trim=(), empty: str | None = None) -> str:
    """The fields of a split as SQL; trimmed ones that are empty become ``empty``."""
    parts = []
    for i, n in enumerate(names):
        c = f"string_split({value}, '{sep}')[{i + 1}]"
        if n in trim:
            c = f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
            c = f"nullif({c}, '')" if empty is None else c
        parts.append(f"{c} AS {n}")
    return ", ".join(parts)


def field_count_sql(value: str, sep_regex: str) -> str:
    stripped = f"regexp_replace({value}, '(?:{sep_regex})+$', '')"
    return (f"CASE WHEN {value} IS NULL THEN NULL WHEN {stripped} = '' THEN 0 "
            f"ELSE len(string_split({stripped}, '{sep_regex.replace(chr(92), '')}')) END")


def json_fields_sql(value: str) -> str:
    obj = (f"(CASE WHEN json_valid({value}) THEN CASE WHEN json_type(CAST({value} AS JSON)) = 'OBJECT' "
           f"THEN CAST({value} AS JSON) END END)")
    return ", ".join(f"json_extract_string({obj}, '$.\"{n}\"') AS {n}" for n in APPLICATION_FIELDS)


WIDE_FIELDS_SQL = (f"SELECT {split_fields_sql('decode(value)', APPLICATION_FIELDS, ',')} "
                   f"FROM app_messages WHERE topic = '{WIDE_TOPIC}'")

TOPIC_PATTERN_INGEST_SQL = ("SELECT decode(key) AS key, decode(value) AS value, topic, \"partition\", \"offset\", "
                            "timezone('UTC', timestamp) AS timestamp FROM app_messages "
                            "WHERE regexp_full_match(topic, 'cca\\.apps\\.comma[0-9]+')")

JSON_TOPIC_TO_COLUMNS_SQL = (f"SELECT {json_fields_sql('decode(value)')}, timezone('UTC', timestamp) AS timestamp "
                             f"FROM app_messages WHERE topic = '{JSON_TOPIC}'")

MESSAGE_DEDUP_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', timestamp) AS timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM app_messages) WHERE rn = 1
"""

STATUS_ENRICH_SQL = f"""
SELECT m."partition", m."offset", string_split(decode(m.value), ',')[1] AS cca_app_num,
       string_split(decode(m.value), ',')[3] AS cca_status, s.cca_status_desc
FROM app_messages m LEFT JOIN cca_status s ON string_split(decode(m.value), ',')[3] = s.cca_status
WHERE m.topic = '{WIDE_TOPIC}'
"""

SHORT_MESSAGE_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT topic, \"partition\", \"offset\", decode(value) AS value, "
    f"{field_count_sql('decode(value)', rx)}::INTEGER AS fields FROM app_messages WHERE topic = '{t}') "
    f"WHERE fields IS NULL OR fields < 22"
    for t, rx in ((SHORT_TOPIC, ","), (PIPE_TOPIC, "\\|")))

COMMA_STREAM_REPLACE_TABLE_SQL = (
    f"SELECT {split_fields_sql('v', SHORT_APPLICATION_FIELDS, ',')} FROM "
    f"(SELECT decode(value) AS v FROM app_messages WHERE topic = '{SHORT_TOPIC}') "
    f"WHERE {field_count_sql('v', ',')} >= 22")

PIPE_STREAM_TO_CITY_PARTITIONS_SQL = (
    f"SELECT {split_fields_sql('v', SHORT_APPLICATION_FIELDS, '|', trim=['cca_bill_city'])} FROM "
    f"(SELECT decode(value) AS v FROM app_messages WHERE topic = '{PIPE_TOPIC}') "
    f"WHERE {field_count_sql('v', '\\|')} >= 22")

HOURLY_MESSAGE_COUNTS_SQL = """
SELECT topic, date_trunc('hour', timezone('UTC', timestamp)) AS window_start, count(*) AS deliveries,
       count(DISTINCT ("partition", "offset")) AS messages
FROM app_messages GROUP BY 1, 2
"""

LATE_MESSAGE_FLAGS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM app_messages),
     p AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m)
SELECT topic, "partition", "offset", timezone('UTC', timestamp) AS timestamp,
       CAST(epoch(before) - epoch(timestamp) AS DOUBLE) AS lag_seconds
FROM p WHERE epoch(before) - epoch(timestamp) > 3600
"""


def _snapshot_sql() -> str:
    versions = (f"SELECT {split_fields_sql('decode(value)', APPLICATION_FIELDS, ',')} FROM app_messages "
                f"WHERE topic = '{WIDE_TOPIC}' UNION ALL "
                f"SELECT {json_fields_sql('decode(value)')} FROM app_messages WHERE topic = '{JSON_TOPIC}'")
    order = q.desc(q.business_time("row_updated"), q.commit_time("file_commit_timestamp"))
    return (f"WITH v AS (SELECT * FROM ({versions}) WHERE cca_app_num IS NOT NULL) "
            + q.latest("v", "cca_app_num", order, APPLICATION_FIELDS))


APPLICATION_SNAPSHOT_SQL = _snapshot_sql()
