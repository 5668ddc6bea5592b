"""Stream jobs that keep their own target and checkpoint: each message lands once over stops and restarts."""

import contextlib
import io
import time

import pytest

from compare import assert_same_rows
from ledgerloom.jobs import streams as S
from ledgerloom.session import run_database, scratch_dir
from ledgerloom.sources.tables import read_parquet_table
from ledgerloom.streaming.sinks import Deployment, topic_sink_options
from ledgerloom.streaming.sources import read_feed, topic_source_options

FILE_JOBS = [
    (S.wide_stream_to_files, S.WIDE_FIELDS_SQL),
    (S.stream_rate_limited_ingest, S.WIDE_FIELDS_SQL),
    (S.wide_stream_console, S.WIDE_FIELDS_SQL),
    (S.message_dedup_stream, S.MESSAGE_DEDUP_SQL),
    (S.hourly_message_counts_stream, S.HOURLY_MESSAGE_COUNTS_SQL),
]
TABLE_JOBS = [
    (S.short_message_quarantine, S.SHORT_MESSAGE_QUARANTINE_SQL),
    (S.application_snapshot_upsert_stream, S.APPLICATION_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql,table", [(*j, False) for j in FILE_JOBS] + [(*j, True) for j in TABLE_JOBS],
                         ids=[j[0].__name__ for j in FILE_JOBS + TABLE_JOBS])
def test_second_call_adds_only_new_messages(spark, sf0001, job, sql, table):
    base = scratch_dir(spark, "deployed")
    target = f"`{run_database(spark, 'deployed')}`.landed" if table else f"{base}/out"
    msgs = read_parquet_table(spark, sf0001, "app_messages").orderBy("timestamp").coalesce(1).persist()
    half = msgs.count() // 2
    first = msgs.limit(half)
    to = Deployment(target, f"{base}/checkpoint")
    with contextlib.redirect_stdout(io.StringIO()):
        first.write.parquet(f"{base}/feed")
        before = job(spark, sf0001, source=read_feed(spark, f"{base}/feed"), deployment=to).count()
        msgs.offset(half).write.mode("append").parquet(f"{base}/feed")
        after = job(spark, sf0001, source=read_feed(spark, f"{base}/feed"), deployment=to)
    assert 0 < before < assert_same_rows(after, sf0001, sql)


def test_running_query_takes_messages_as_they_land(spark, sf0001):
    base = scratch_dir(spark, "running")
    msgs = read_parquet_table(spark, sf0001, "app_messages")
    msgs.limit(0).write.parquet(f"{base}/feed")
    query = S.wide_stream_to_files(spark, sf0001, source=read_feed(spark, f"{base}/feed"),
                                   deployment=Deployment(f"{base}/out", f"{base}/checkpoint", True, "1 second"))
    try:
        time.sleep(2)
        assert query.isActive
        msgs.write.mode("append").parquet(f"{base}/feed")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert assert_same_rows(spark.read.parquet(f"{base}/out"), sf0001, S.WIDE_FIELDS_SQL) > 0


def test_start_from_latest_resumes_with_what_landed_meanwhile(spark, sf0001):
    base = scratch_dir(spark, "latest")
    msgs = read_parquet_table(spark, sf0001, "app_messages").limit(30).persist()
    to = Deployment(f"{base}/out", f"{base}/checkpoint")
    add = lambda: msgs.write.mode("append").parquet(f"{base}/feed")
    add()
    time.sleep(0.1)
    assert S.stream_start_latest(spark, f"{base}/feed", add, to).count() == 30
    add()
    assert S.stream_start_latest(spark, f"{base}/feed", deployment=to).count() == 60


def test_connector_options():
    assert topic_source_options("host:9092", ["a", "b"], max_per_trigger=10) == {
        "kafka.bootstrap.servers": "host:9092", "startingOffsets": "earliest", "subscribe": "a,b",
        "maxOffsetsPerTrigger": "10"}
    assert topic_source_options("host:9092", pattern="a.*", start="latest") == {
        "kafka.bootstrap.servers": "host:9092", "startingOffsets": "latest", "subscribePattern": "a.*"}
    assert topic_sink_options("host:9092", "a") == {"kafka.bootstrap.servers": "host:9092", "topic": "a"}
