"""Streaming ingest jobs: drained results against reference SQL, on regular and odd tables."""

import contextlib
import datetime as dt
import io
import itertools
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from ledgerloom.jobs import streams as S
from ledgerloom.schemas import ENVELOPE_SCHEMA
from ledgerloom.streaming.sources import read_feed

CASES = [
    (S.wide_stream_to_files, S.WIDE_FIELDS_SQL),
    (S.stream_rate_limited_ingest, S.WIDE_FIELDS_SQL),
    (S.stream_checkpoint_restart, S.WIDE_FIELDS_SQL),
    (S.wide_stream_console, S.WIDE_FIELDS_SQL),
    (S.topic_pattern_ingest, S.TOPIC_PATTERN_INGEST_SQL),
    (S.json_topic_to_columns, S.JSON_TOPIC_TO_COLUMNS_SQL),
    (S.message_dedup_stream, S.MESSAGE_DEDUP_SQL),
    (S.status_enrich_stream, S.STATUS_ENRICH_SQL),
    (S.short_message_quarantine, S.SHORT_MESSAGE_QUARANTINE_SQL),
    (S.comma_stream_replace_table, S.COMMA_STREAM_REPLACE_TABLE_SQL),
    (S.pipe_stream_to_city_partitions, S.PIPE_STREAM_TO_CITY_PARTITIONS_SQL),
    (S.application_snapshot_upsert_stream, S.APPLICATION_SNAPSHOT_SQL),
    (S.hourly_message_counts_stream, S.HOURLY_MESSAGE_COUNTS_SQL),
    (S.late_message_flags_stream, S.LATE_MESSAGE_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    with contextlib.redirect_stdout(io.StringIO()):
        df = job(spark, folder)
    assert assert_same_rows(df, folder, sql) > 0


def test_rate_limit_splits_into_capped_batches(spark, sf001):
    df = S.stream_rate_limited_ingest(spark, sf001, cap=100)
    assert assert_same_rows(df, sf001, S.WIDE_FIELDS_SQL) > 100


def test_snapshot_does_not_depend_on_batch_boundaries(spark, sf001):
    from ledgerloom.plans.fact import ChangeLog
    from ledgerloom.streaming.merge import merge_latest
    from ledgerloom.session import run_database
    from ledgerloom.operators.records import parse_delimited
    from ledgerloom.schemas import APPLICATION_FIELDS

    msgs = spark.read.parquet(os.path.join(sf001, "app_messages.parquet")).where("topic = 'cca.apps.comma41'")
    rows = parse_delimited(msgs.withColumn("value", F.col("value").cast("string")), APPLICATION_FIELDS, ",",
                           keep=["offset"]).where("cca_app_num IS NOT NULL")
    log = ChangeLog("m", "cca_app_num", S.SNAPSHOT_LOG.order)
    table = f"`{run_database(spark, 'merge_test')}`.snap"
    for lo, hi in ((0, 40), (40, 80), (80, 10**9)):
        merge_latest(rows.where((F.col("offset") >= lo) & (F.col("offset") < hi)).drop("offset"), table, log, 8)
    merged = spark.table(table).drop("key_bucket")
    whole = log.latest(rows.drop("offset"))
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_late_flags_across_capped_batches_and_small_buckets(spark, sf001):
    from ledgerloom.session import scratch_dir
    from ledgerloom.sources.tables import read_parquet_table
    from ledgerloom.streaming import monitors as M
    from ledgerloom.streaming.sinks import run_to_end, trigger_options, write_batches
    from ledgerloom.streaming.sources import read_feed, stage_feed

    feed = stage_feed(read_parquet_table(spark, sf001, "app_messages"), scratch_dir(spark, "late-feed"), 150)
    base = scratch_dir(spark, "late-test")
    handler = M.late_flag_batches(base, bucket=7)
    run_to_end(write_batches(read_feed(spark, feed, max_files_per_trigger=1), handler, base + "/checkpoint",
                             trigger_options(available_now=True)))
    assert assert_same_rows(M.late_flags(spark, base), sf001, S.LATE_MESSAGE_FLAGS_SQL) > 0


def test_final_windows_are_emitted_once_within_exact_counts(spark, sf001):
    from ledgerloom.session import scratch_dir
    from ledgerloom.sources.tables import read_parquet_table
    from ledgerloom.streaming.monitors import final_window_counts
    from ledgerloom.streaming.sinks import run_to_end, trigger_options, write_files
    from ledgerloom.streaming.sources import read_feed, stage_feed

    msgs = read_parquet_table(spark, sf001, "app_messages")
    feed = stage_feed(msgs, scratch_dir(spark, "final-feed"), 300)
    base = scratch_dir(spark, "final-windows")
    stream = final_window_counts(read_feed(spark, feed, max_files_per_trigger=1), "6 hours")
    run_to_end(write_files(stream, base + "/out", base + "/checkpoint", trigger_options(available_now=True)))
    emitted = spark.read.schema(stream.schema).parquet(base + "/out")
    keys = emitted.select("topic", "window_start")
    assert keys.count() == keys.distinct().count() > 0
    from compare import duckdb_result
    want = duckdb_result(sf001, S.HOURLY_MESSAGE_COUNTS_SQL)
    exact = {(t, w.to_pydatetime()): (d, m) for t, w, d, m in want.itertuples(index=False, name=None)}
    # Rows arriving more than the allowance behind the watermark may be dropped, never added.
    for r in emitted.collect():
        d, m = exact[(r.topic, r.window_start)]
        assert 0 < r.messages <= m and r.messages <= r.deliveries <= d


def test_dedup_does_not_depend_on_batch_boundaries(spark, sf001):
    from ledgerloom.session import scratch_dir
    from ledgerloom.sources.tables import read_parquet_table
    from ledgerloom.streaming.sinks import run_to_end, trigger_options, write_files
    from ledgerloom.streaming.sources import read_feed, stage_feed

    msgs = read_parquet_table(spark, sf001, "app_messages")
    # Replays land in later files than the originals: the table is staged twice, in small files.
    feed = scratch_dir(spark, "dedup-feed")
    stage_feed(msgs, feed + "/a", 200)
    stage_feed(msgs, feed + "/b", 300)
    stream = (read_feed(spark, feed + "/*", max_files_per_trigger=2).dropDuplicates(["topic", "partition", "offset"])
              .select("key", "value", "topic", "partition", "offset", "timestamp"))
    base = scratch_dir(spark, "dedup-test")
    run_to_end(write_files(stream, base + "/out", base + "/checkpoint", trigger_options(available_now=True)))
    out = spark.read.schema(stream.schema).parquet(base + "/out")
    assert assert_same_rows(out, sf001, S.MESSAGE_DEDUP_SQL) > 0


def test_jobs_run_on_a_given_stream_in_many_micro_batches(spark, sf001):
    from ledgerloom.session import scratch_dir
    from ledgerloom.sources.tables import read_parquet_table
    from ledgerloom.streaming.sources import read_feed, stage_feed

    feed = stage_feed(read_parquet_table(spark, sf001, "app_messages"), scratch_dir(spark, "given-feed"), 250)
    for job, sql in ((S.short_message_quarantine, S.SHORT_MESSAGE_QUARANTINE_SQL),
                     (S.json_topic_to_columns, S.JSON_TOPIC_TO_COLUMNS_SQL),
                     (S.application_snapshot_upsert_stream, S.APPLICATION_SNAPSHOT_SQL)):
        source = read_feed(spark, feed, max_files_per_trigger=2)
        assert assert_same_rows(job(spark, sf001, source=source), sf001, sql) > 0


def test_hourly_monitor_closes_each_window_once(spark, sf001):
    from ledgerloom.session import scratch_dir
    from ledgerloom.sources.tables import read_parquet_table
    from ledgerloom.streaming.monitors import final_hourly_counts, hourly_counts_report, message_window_counts, \
        write_count_log
    from ledgerloom.streaming.sinks import run_to_end, trigger_options, write_batches
    from ledgerloom.streaming.sources import read_feed, stage_feed

    msgs = read_parquet_table(spark, sf001, "app_messages").orderBy("timestamp")
    feed = stage_feed(msgs, scratch_dir(spark, "hourly-feed"), 200)
    base = scratch_dir(spark, "hourly-test")
    counts = message_window_counts(read_feed(spark, feed, max_files_per_trigger=1), "6 hours")
    run_to_end(write_batches(counts, write_count_log(base, "6 hours"), base + "/checkpoint",
                             trigger_options(available_now=True), output_mode="update"))
    finals = [tuple(r) for r in final_hourly_counts(spark, base).collect()]
    keys = [(t, w) for t, w, _, _ in finals]
    assert finals and len(keys) == len(set(keys))
    report = {(r.topic, r.window_start): (r.deliveries, r.messages) for r in hourly_counts_report(spark, base).collect()}
    for t, w, d, m in finals:
        assert report[(t, w)] == (d, m)


def message_folder(spark, folder):
    """A table folder whose messages (made up for the test) are spread over several files; offset 2 comes late."""
    minutes = [0, 150, 20, 160, 170, 180]
    rows = [("cca.apps.comma41", 0, i, None, bytearray(b"k,new"), dt.datetime(2024, 3, 4, 10) + dt.timedelta(minutes=m))
            for i, m in enumerate(minutes)]
    for part in (rows[:3], rows[3:], rows[:1]):
        (spark.createDataFrame(part, ENVELOPE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{folder}/app_messages.parquet"))
    return str(folder)


def test_hourly_counts_of_a_table_in_several_files(spark, tmp_path):
    got = S.hourly_message_counts_stream(spark, message_folder(spark, tmp_path))
    counts = {(r.window_start.hour, r.deliveries, r.messages) for r in got.collect()}
    assert counts == {(10, 3, 2), (12, 3, 3), (13, 1, 1)}


def test_late_flags_of_a_table_in_several_files(spark, tmp_path):
    got = S.late_message_flags_stream(spark, message_folder(spark, tmp_path))
    assert [(r.offset, r.lag_seconds) for r in got.collect()] == [(2, 130 * 60.0)]


def test_monitors_of_a_feed_without_messages_are_empty(spark, tmp_path):
    feed = str(tmp_path)
    assert S.hourly_message_counts_stream(spark, feed, source=read_feed(spark, feed)).isEmpty()
    assert S.late_message_flags_stream(spark, feed, source=read_feed(spark, feed)).isEmpty()


def own_scratch(monkeypatch, tmp_path):
    """Let jobs keep their scratch folders in ``tmp_path``, numbered in order."""
    numbers = itertools.count()
    monkeypatch.setattr(S, "scratch_dir", lambda _spark, purpose: f"{tmp_path}/{next(numbers)}-{purpose}")


def micro_batches(tmp_path):
    """Committed micro-batches of every stream that ran."""
    return [len([f for f in commits.iterdir() if f.name.isdigit()]) for commits in tmp_path.glob("*/checkpoint/commits")]


def test_restarted_ingest_takes_the_rest_at_once(spark, sf001, tmp_path, monkeypatch):
    own_scratch(monkeypatch, tmp_path)
    df = S.stream_checkpoint_restart(spark, sf001, files_of=50)
    assert assert_same_rows(df, sf001, S.WIDE_FIELDS_SQL) > 500
    assert micro_batches(tmp_path) == [2]


def test_capped_ingest_is_shared_by_streams(spark, sf001, tmp_path, monkeypatch):
    own_scratch(monkeypatch, tmp_path)
    df = S.stream_rate_limited_ingest(spark, sf001, cap=20)
    assert assert_same_rows(df, sf001, S.WIDE_FIELDS_SQL) > 500
    batches = micro_batches(tmp_path)
    assert len(batches) == S.CAPPED_STREAMS and max(batches) < sum(batches) / 3
    # Each micro-batch wrote one file.
    assert max(r["count"] for r in df.groupBy(F.input_file_name()).count().collect()) <= 20


def test_console_streams_print_every_row_under_its_heading(spark, sf001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df = S.wide_stream_console(spark, sf001, cap=100)
    lines = out.getvalue().splitlines()
    headings = [i for i, line in enumerate(lines) if line.startswith("-------- micro-batch")]
    assert len([i for i in headings if "micro-batch 0:" in lines[i]]) > 1
    assert all(lines[i + 1].startswith("+--") for i in headings)
    assert sum(int(lines[i].split(": ")[1].split()[0]) for i in headings) == df.count()
