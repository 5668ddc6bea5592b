"""Application messages of all topics, landed once each and carried on into the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions import trim_control
from ledgerloom.jobs import sqltext as q
from ledgerloom.jobs.snapshots import LATEST_DECISION_SQL
from ledgerloom.jobs.streams import (
    JSON_TOPIC, PIPE_TOPIC, SHORT_TOPIC, WIDE_TOPIC, field_count_sql, json_fields_sql, messages, new_deployment,
    split_fields_sql,
)
from ledgerloom.operators.incremental import affected_partitions, rows_in_partitions
from ledgerloom.operators.ranges import merge_ranges
from ledgerloom.operators.records import field_count, json_object
from ledgerloom.plans.credit import CREDIT_FACT, FACT_SOURCES
from ledgerloom.plans.fact import build_fact
from ledgerloom.plans.refresh import ensure_fact
from ledgerloom.schemas import APPLICATION_FIELDS, APPLICATION_SCHEMA, SHORT_APPLICATION_FIELDS
from ledgerloom.session import freeze, run_database, scratch_dir, use_utc
from ledgerloom.sinks.tables import append, ensure_table, overwrite_partitions, table_exists
from ledgerloom.sources.tables import read_landed_table, read_parquet_table, read_tables
from ledgerloom.streaming.delivered import new_messages, offset_ranges, ranges_before, save_ranges
from ledgerloom.streaming.sinks import BATCH_ID, Deployment, append_batch, land
from ledgerloom.streaming.sources import read_feed, select_topics, stage_feed

APPLICATION_TOPICS = [WIDE_TOPIC, SHORT_TOPIC, PIPE_TOPIC, JSON_TOPIC]
PLACE = ["topic", "partition", "offset", "timestamp"]


def application_records(envelopes: DataFrame) -> DataFrame:
    """Messages of the four application topics in one pass: their place, 41 fields, text value and ``fault``.

    Delimited values are split at every separator and a missing field is NULL;
    the short layouts fill 22 fields.  ``fault`` says why a record cannot be
    used: it has no value, is not one JSON object, or is a short layout with
    fewer than 22 fields once trailing empty ones are discarded.
    """
    topic, value = F.col("topic"), F.col("value")
    short, pipe, json = topic.isin(SHORT_TOPIC, PIPE_TOPIC), topic == PIPE_TOPIC, topic == JSON_TOPIC
    # Split and parsed once here; the projection below only picks fields.
    rows = envelopes.withColumn("value", value.cast("string")).withColumns({
        "parts": F.when(pipe, F.split(value, r"\|", -1)).when(~json, F.split(value, ",", -1)),
        "object": F.when(json, json_object(value, APPLICATION_SCHEMA)),
        "count": F.when(pipe, field_count(value, "|")).when(short, field_count(value, ","))})
    fields = []
    for i, name in enumerate(APPLICATION_FIELDS):
        part = F.get("parts", F.lit(i))
        if name == SHORT_APPLICATION_FIELDS[-1]:
            part = F.when(pipe, trim_control(part)).otherwise(part)
        elif i >= len(SHORT_APPLICATION_FIELDS):
            part = F.when(~short, part)
        fields.append(F.when(json, F.col(f"object.{name}")).otherwise(part).alias(name))
    fault = (F.when(value.isNull(), "no value").when(json & F.col("object").isNull(), "not a JSON object")
             .when(F.col("count") < len(SHORT_APPLICATION_FIELDS), "too few fields"))
    return rows.select(*PLACE, *fields, "value", fault.alias("fault"))


def application_intake_stream(spark: SparkSession, folder: str, cap: int | None = None,
                              source: DataFrame | None = None,
                              deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Land the application messages of all four topics in one table, each (topic, partition, offset) once.

    Replays, restarts and the order of arrival change nothing.  Records that
    cannot be used go to ``<target>_quarantine``, once each, with their value
    and what is wrong.  ``cap`` bounds the messages of a micro-batch of a
    folder's messages; a ``source`` brings its own cap
    (``read_topics(max_per_trigger=...)``).
    """
    use_utc(spark)
    if cap is not None:
        if source is not None or deployment is not None:
            raise ValueError("a source of one's own brings its own cap")
        stored = select_topics(read_parquet_table(spark, folder, "app_messages"), APPLICATION_TOPICS)
        source = read_feed(spark, stage_feed(stored, scratch_dir(spark, "intake-feed"), cap), max_files_per_trigger=1)
    stream = select_topics(messages(spark, folder, source), APPLICATION_TOPICS)
    to = deployment or new_deployment(spark, "intake", "application_messages")
    delivered = f"{to.checkpoint}-delivered"

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = ranges_before(batch, delivered, batch_id)
        records = application_records(new_messages(batch, before)).persist()
        append_batch(records.where(F.col("fault").isNull()).drop("value", "fault"), to.target, batch_id)
        append_batch(records.where(F.col("fault").isNotNull()).select(*PLACE, "value", "fault"),
                     f"{to.target}_quarantine", batch_id)
        # Written last: until then, a retry of this micro-batch sees its messages as new.
        ranges = merge_ranges(before.unionByName(offset_ranges(records)), ["topic", "partition"], "first", "last", apart=1)
        save_ranges(ranges, delivered, batch_id)
        records.unpersist()

    def landed() -> DataFrame:
        if not table_exists(spark, to.target):
            return spark.createDataFrame([], application_records(stream).drop("value", "fault").schema)
        return read_landed_table(spark, to.target).select(*PLACE, *APPLICATION_FIELDS)

    return land(stream.writeStream.foreachBatch(handle), to, landed)


def with_messages(log: DataFrame, landed: DataFrame) -> DataFrame:
    """The application change log together with landed messages that carry a whole version.

    Adds ``from_message`` and the messages' ``batch_id`` (NULL for stored rows).
    """
    versions = landed.where(F.col("topic").isin(WIDE_TOPIC, JSON_TOPIC) & F.col("cca_app_num").isNotNull())
    return (log.withColumn("from_message", F.lit(False)).unionByName(
        versions.select(*APPLICATION_FIELDS, F.lit(True).alias("from_message"), BATCH_ID), allowMissingColumns=True))


def messages_to_fact(spark: SparkSession, folder: str, source: DataFrame | None = None,
                     deployment: Deployment | None = None, fact: str | None = None) -> DataFrame:
    """Take arriving application messages into the change log and refresh every hour of ``fact`` that they touch.

    Messages land as in ``application_intake_stream``; from then on the landed
    table is part of the change log, so each version is in it once.  The hours
    of micro-batches that no earlier call carried on are rebuilt whole, and
    ``<fact>_batches`` then records those micro-batches: a stop in between
    repeats the same overwrite, and a call without new messages writes nothing.

    Returns the decided applications of all hours touched by messages, with
    the version that counts there and whether a message brought it.
    """
    use_utc(spark)
    to = deployment or new_deployment(spark, "message_fact", "application_messages")
    if to.keep_running:
        raise ValueError("the fact is refreshed after the messages that have arrived; call again for later ones")
    fact = fact or f"`{run_database(spark, 'message_fact')}`.fact"
    application_intake_stream(spark, folder, source=source, deployment=to)
    spec, tables = CREDIT_FACT, read_tables(spark, folder, FACT_SOURCES)
    column, done = spec.partition_column, f"{fact}_batches"
    ensure_fact(spark, spec, fact)
    ensure_table(spark, done, f"{BATCH_ID} bigint", [], "parquet")
    if not table_exists(spark, to.target):
        return _carried(spark, fact, with_messages(tables[spec.base.table], spark.createDataFrame(
            [], f"topic string, {', '.join(f'{c} string' for c in APPLICATION_FIELDS)}, {BATCH_ID} bigint")).limit(0))
    log = with_messages(tables[spec.base.table], read_landed_table(spark, to.target))

    def latest_in_hours_of(arrived: DataFrame) -> DataFrame:
        hours = affected_partitions(arrived, spec.partition_key(), column)
        return spec.base.latest(rows_in_partitions(log, spec.partition_key(), hours, column))

    last = spark.table(done).agg(F.max(BATCH_ID)).first()[0]
    sent = log.where("from_message")
    new = sent if last is None else sent.where(F.col(BATCH_ID) > last)
    newest = new.agg(F.max(BATCH_ID)).first()[0]
    if newest is not None:
        chosen = freeze(latest_in_hours_of(new))
        overwrite_partitions(build_fact(spec, tables, chosen), fact, [column])
        append(spark.createDataFrame([(newest,)], f"{BATCH_ID} bigint"), done)
        if last is None:
            return _carried(spark, fact, chosen)
    return _carried(spark, fact, latest_in_hours_of(sent))


def _carried(spark: SparkSession, fact: str, chosen: DataFrame) -> DataFrame:
    """The chosen versions that are in the fact, with their decision's status."""
    hour = CREDIT_FACT.partition_column
    # The table's default partition holds the empty hour key; a code listed twice repeats fact rows.
    stored = read_landed_table(spark, fact).select(
        "cca_app_num", F.coalesce(hour, F.lit("")).alias(hour), "ccd_status").distinct()
    return (chosen.withColumn(hour, CREDIT_FACT.partition_key()).join(stored, ["cca_app_num", hour])
            .select("cca_app_num", hour, "ing_primary_key", "cca_status", "from_message", "ccd_status"))


# Reference SQL (DuckDB).

_ONCE = 'SELECT DISTINCT ON (topic, "partition", "offset") *, decode(value) AS v FROM app_messages'
_PLACE_SQL = 'topic, "partition", "offset", timezone(\'UTC\', timestamp) AS timestamp'
_REST = ", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in APPLICATION_FIELDS[len(SHORT_APPLICATION_FIELDS):])
_IS_OBJECT = "CASE WHEN json_valid(v) THEN json_type(CAST(v AS JSON)) = 'OBJECT' ELSE FALSE END"

APPLICATION_INTAKE_SQL = f"""
WITH m AS ({_ONCE})
SELECT {_PLACE_SQL}, {split_fields_sql("v", APPLICATION_FIELDS, ",")} FROM m WHERE topic = '{WIDE_TOPIC}' AND v IS NOT NULL
UNION ALL
SELECT {_PLACE_SQL}, {split_fields_sql("v", SHORT_APPLICATION_FIELDS, ",")}, {_REST} FROM m
WHERE topic = '{SHORT_TOPIC}' AND {field_count_sql("v", ",")} >= 22
UNION ALL
SELECT {_PLACE_SQL}, {split_fields_sql("v", SHORT_APPLICATION_FIELDS, "|", ["cca_bill_city"], "")}, {_REST} FROM m
WHERE topic = '{PIPE_TOPIC}' AND {field_count_sql("v", chr(92) + "|")} >= 22
UNION ALL
SELECT {_PLACE_SQL}, {json_fields_sql("v")} FROM m WHERE topic = '{JSON_TOPIC}' AND {_IS_OBJECT}
"""

MESSAGES_TO_FACT_SQL = f"""
WITH sent AS (SELECT {q.columns(APPLICATION_FIELDS)}, TRUE AS from_message FROM ({APPLICATION_INTAKE_SQL})
              WHERE topic IN ('{WIDE_TOPIC}', '{JSON_TOPIC}') AND cca_app_num IS NOT NULL),
     versions AS (SELECT *, {q.hour_key("cca_timestamp")} AS app_ts_dt_hr FROM
                  (SELECT * FROM sent UNION ALL SELECT {q.columns(APPLICATION_FIELDS)}, FALSE FROM credit_application)),
     touched AS (SELECT * FROM versions WHERE app_ts_dt_hr IN (SELECT app_ts_dt_hr FROM versions WHERE from_message)),
     chosen AS ({q.latest("touched", "cca_app_num", q.APPLICATION_ORDER, [])})
SELECT cca_app_num, app_ts_dt_hr, ing_primary_key, cca_status, from_message, ccd_status
FROM chosen JOIN ({LATEST_DECISION_SQL}) ON cca_app_num = ccd_app_num
"""
