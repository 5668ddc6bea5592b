"""Message intake from all topics and its way into the fact: each message once, over replays, stops and reruns."""

import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from ledgerloom.jobs import intake as I
from ledgerloom.jobs.landed import csv_publish_keyed_json, json_relay
from ledgerloom.jobs.streams import JSON_TOPIC, PIPE_TOPIC, SHORT_TOPIC, WIDE_TOPIC, pipe_stream_to_city_partitions
from ledgerloom.operators.ranges import merge_ranges
from ledgerloom.session import run_database, scratch_dir
from ledgerloom.sources.tables import read_parquet_table
from ledgerloom.streaming.delivered import new_messages, offset_ranges
from ledgerloom.streaming.sinks import Deployment
from ledgerloom.streaming.sources import read_feed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(I.application_intake_stream, I.APPLICATION_INTAKE_SQL),
                                     (I.messages_to_fact, I.MESSAGES_TO_FACT_SQL)], ids=["intake", "fact"])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_two_calls_land_and_reject_each_message_once(spark, sf0001):
    base = scratch_dir(spark, "intake")
    to = Deployment(f"`{run_database(spark, 'intake')}`.messages", f"{base}/checkpoint")
    stored = read_parquet_table(spark, sf0001, "app_messages").persist()
    # Both deliveries hold some of the same messages, out of order.
    for part in ("pmod(offset, 3) <> 1", "pmod(offset, 3) <> 2"):
        stored.where(part).orderBy(F.rand(1)).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        source = read_feed(spark, f"{base}/feed", max_files_per_trigger=1)
        landed = I.application_intake_stream(spark, sf0001, source=source, deployment=to)
    assert assert_same_rows(landed, sf0001, I.APPLICATION_INTAKE_SQL) > 0
    places = ["topic", "partition", "offset"]
    rejected = spark.table(f"{to.target}_quarantine")
    applications = stored.where(F.col("topic").isin(I.APPLICATION_TOPICS)).select(*places).distinct().count()
    assert rejected.count() == rejected.select(*places).distinct().count() == applications - landed.count() > 0


def test_cap_does_not_change_what_lands(spark, sf0001):
    assert assert_same_rows(I.application_intake_stream(spark, sf0001, cap=40), sf0001, I.APPLICATION_INTAKE_SQL) > 0


def test_rerun_without_messages_changes_nothing(spark, sf0001):
    base, fact = scratch_dir(spark, "carry"), f"`{run_database(spark, 'carry')}`.fact"
    to = Deployment(f"{fact}_messages", f"{base}/checkpoint")
    read_parquet_table(spark, sf0001, "app_messages").write.parquet(f"{base}/feed")
    files = []
    for _ in range(2):
        rows = I.messages_to_fact(spark, sf0001, read_feed(spark, f"{base}/feed"), to, fact)
        assert assert_same_rows(rows, sf0001, I.MESSAGES_TO_FACT_SQL) > 0
        spark.catalog.refreshTable(fact)
        files.append(sorted(spark.table(fact).inputFiles()))
    assert files[0] == files[1]


def test_odd_records(spark):
    # Made-up values: what is and is not one JSON object, and short layouts around the 22nd field.
    cases = [(JSON_TOPIC, v, f) for v, f in [
        ("{}", None), ('{"cca_app_num": 7, "extra": [1]}', None), (' {"cca_app_num": null} ', None),
        *[(bad, "not a JSON object") for bad in ('{"a": 1', '{"a": 1} x', "[{}]", "5", "null", "", '"text"', "{},{}")]]]
    cases += [(SHORT_TOPIC, "a" + "," * 21, "too few fields"), (SHORT_TOPIC, "a" + "," * 21 + "b", None),
              (PIPE_TOPIC, "a" + "|" * 21 + " b\t", None), (PIPE_TOPIC, "", "too few fields"), (WIDE_TOPIC, "", None),
              (WIDE_TOPIC, None, "no value"), (JSON_TOPIC, None, "no value")]
    df = spark.createDataFrame([(t, 0, i, None, v.encode() if v is not None else None, None) for i, (t, v, _) in enumerate(cases)],
                               "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    rows = {r.offset: r for r in I.application_records(df).collect()}
    assert [rows[i].fault for i in range(len(cases))] == [f for _, _, f in cases]
    assert rows[1].cca_app_num == "7" and rows[13].cca_bill_city == "b"


def test_ranges_hold_exactly_the_delivered_offsets(spark):
    rng = random.Random(5)
    seen, ranges = set(), spark.createDataFrame([], "topic string, partition int, first long, last long")
    for _ in range(3):
        sent = [("t", rng.randrange(2), rng.randrange(60) + 999_970) for _ in range(40)]
        batch = spark.createDataFrame(sent, "topic string, partition int, offset long")
        assert {tuple(r) for r in new_messages(batch, ranges).collect()} == set(sent) - seen
        seen |= set(sent)
        merged = merge_ranges(ranges.unionByName(offset_ranges(batch)), ["topic", "partition"], "first", "last", apart=1)
        kept = [tuple(r) for r in merged.collect()]
        assert sorted((t, p, o) for t, p, a, b in kept for o in range(a, b + 1)) == sorted(seen)
        assert not any((t, p, b + 1) in seen for t, p, _, b in kept)
        ranges = spark.createDataFrame(kept, ranges.schema)


@pytest.mark.parametrize("job", [csv_publish_keyed_json, json_relay])
def test_files_are_published_once(spark, sf0001, job):
    base = scratch_dir(spark, "published")
    to = Deployment(f"{base}/out", f"{base}/checkpoint")
    assert job(spark, sf0001, to).count() == job(spark, sf0001, to).count() > 0


def test_a_table_from_before_the_first_start_is_dropped(spark, sf0001):
    target = f"`{run_database(spark, 'cities')}`.applications"
    spark.createDataFrame([("old",)], "note string").write.saveAsTable(target)
    to = Deployment(target, f"{scratch_dir(spark, 'cities')}/checkpoint")
    first = pipe_stream_to_city_partitions(spark, sf0001, deployment=to).count()
    assert 0 < first == pipe_stream_to_city_partitions(spark, sf0001, deployment=to).count()
