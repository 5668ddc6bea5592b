"""Changed decisions and score separation, against SQL and brute force."""

import json
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from ledgerloom.jobs import decisions as D
from ledgerloom.sources.tables import read_parquet_table

JOBS = [(D.decision_change_feed, D.DECISION_CHANGE_FEED_SQL), (D.score_model_separation, D.SCORE_MODEL_SEPARATION_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_every_change_is_published_once(spark, sf0001):
    sent = []
    changes = D.decision_change_feed(spark, sf0001, lambda messages: sent.extend(messages.collect()))
    rows = {r.ccd_app_num: r for r in changes.collect()}
    assert len(sent) == len(rows) > 0
    for message in sent:
        value = json.loads(message.value)
        assert value["new_status" if "new_status" in value else "change"] == (
            rows[message.key].new_status or rows[message.key].change)


def test_without_a_recorded_load_every_number_is_added(spark, sf0001, tmp_path):
    read_parquet_table(spark, sf0001, "load_ledger").limit(0).write.parquet(f"{tmp_path}/load_ledger.parquet")
    log = read_parquet_table(spark, sf0001, "credit_decision")
    log.write.parquet(f"{tmp_path}/credit_decision.parquet")
    changes = D.decision_change_feed(spark, str(tmp_path))
    assert changes.where("change = 'added' AND old_status IS NULL").count() == changes.count()
    assert changes.count() == log.select("ccd_app_num").distinct().count()


def test_separation_equals_counting_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["7", "07", "10", "9", "123", "99999999999999999999999", "0", "00"]),
             rng.random() < 0.4) for _ in range(300)] + [("one kind", "5", True)]
    df = spark.createDataFrame(rows, "model_name string, score string, approved boolean")
    got = {r.model_name: (r.approved, r.declined, r.separation) for r in D.score_separation(df.repartition(3)).collect()}
    assert len(got) == 4
    for model, (n_good, n_bad, share) in got.items():
        good = [int(s) for m, s, a in rows if m == model and a]
        bad = [int(s) for m, s, a in rows if m == model and not a]
        assert (n_good, n_bad) == (len(good), len(bad))
        won = sum((g > b) + (g == b) / 2 for g in good for b in bad)
        assert share == (pytest.approx(won / len(good) / len(bad)) if bad else None)
    doubled = D.score_separation(df.where(F.col("approved")).unionByName(df.where(~F.col("approved"))))
    assert {r.model_name: r.separation for r in doubled.collect()} == {m: v[2] for m, v in got.items()}
