"""Validity intervals and states in force, against SQL and brute force, with and without sliced timelines."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from ledgerloom.jobs import history as h
from ledgerloom.operators.timeline import Timeline, in_force, validity

JOBS = [(h.application_history, h.APPLICATION_HISTORY_SQL), (h.decision_evidence, h.DECISION_EVIDENCE_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("hot_rows", [100, 10**9])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, job, sql, hot_rows, scale):
    folder = data_dir(scale)
    assert assert_same_rows(job(spark, folder, hot_rows=hot_rows), folder, sql) > 0


def _time(rng):
    return None if rng.random() < 0.1 else dt.datetime(2024, 3, 1) + dt.timedelta(minutes=30 * rng.randrange(40))


@pytest.mark.parametrize("hot_rows", [5, 10**9])
def test_state_in_force_equals_a_search_of_all_states(spark, hot_rows):
    rng = random.Random(1)
    # One key holds most rows, and many rows tie.
    keys = ["0"] * 12 + ["a", "b", "only events", None]
    events = [(i, rng.choice(keys), _time(rng)) for i in range(300)]
    states = [(rng.choice([k for k in keys if k != "only events"]), _time(rng), rng.choice([None, *"xyz"]))
              for _ in range(300)]
    df = spark.createDataFrame(events, "id long, key string, at timestamp").repartition(4)
    line = Timeline(spark.createDataFrame(states, "k string, t timestamp, v string"), "k", F.col("t"), (F.col("v"),),
                    {"v": F.col("v"), "since": F.col("t")})
    got = {r.id: (r.v, r.since) for r in in_force(df, "key", "at", [line], hot_rows).collect()}
    expected = {}
    for i, key, at in events:
        known = [(t, v is not None, v or "") for k, t, v in states
                 if key is not None and k == key and at is not None and t is not None and t <= at]
        best = max(known, default=None)
        expected[i] = (best[2] if best[1] else None, best[0]) if best else (None, None)
    assert got == expected


def test_at_most_one_version_holds_at_any_moment(spark):
    rng = random.Random(2)
    rows = [(str(i), rng.choice(["0"] * 5 + ["a"]), _time(rng), _time(rng)) for i in range(200)]
    df = spark.createDataFrame(rows + rows[:50], "pk string, key string, t timestamp, c timestamp")
    sliced, whole = (sorted(validity(df, "key", F.col("t"), F.col("c"), "pk", n).collect(), key=lambda r: int(r.pk))
                     for n in (20, 10**9))
    assert sliced == whole and len(whole) == 200
    assert sum(r.is_current for r in whole) == len({r.key for r in whole})
    for moment in (dt.datetime(2024, 3, 1) + dt.timedelta(minutes=10 * k) for k in range(130)):
        holding = [r.key for r in whole if r.valid_from is not None and r.valid_from <= moment
                   and (r.is_current or (r.valid_to is not None and moment < r.valid_to))]
        assert len(holding) == len(set(holding))


def test_empty_tables(spark):
    df = spark.createDataFrame([], "pk string, key string, t timestamp, c timestamp")
    assert validity(df, "key", F.col("t"), F.col("c"), "pk").count() == 0
    line = Timeline(df, "key", F.col("t"), (), {"found": F.col("pk")})
    assert in_force(df, "key", "t", [line]).count() == 0
