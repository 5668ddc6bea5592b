"""Held-out accuracy on made-up texts in which a few made-up words mark toxic ones."""

import random

from pyspark.sql import functions as F

from ledgerloom.llm.toxicity import held_out, score, toxicity, train


def made_rows(n=1200):
    rng = random.Random(2)
    plain, marked = [f"w{i}" for i in range(400)], ["grumph", "blargh", "zonk"]
    rows = []
    for i in range(n):
        words, toxic = rng.choices(plain, k=rng.randint(3, 150)), rng.random() < 0.3
        for _ in range(rng.randint(1, 3) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(marked))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_rows()
    odd = [(9000, None), (9001, ""), (9002, "zonk " * 40000), (9003, "w1"), (9003, "w1"), (None, "w2 w3")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(*o, 0.5) for o in odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(9001, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity(docs.repartition(3), labels).collect()
    assert len(got) == len(docs.collect()) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    truth = {i: x for i, _, x in rows}
    tested = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(tested) > 200 and sum(r.predicted == truth[r.doc_id] for r in tested) / len(tested) > 0.95


def test_held_out_rows_and_empty_tables(spark):
    from zlib import crc32
    assert [r[0] for r in spark.range(500).select(held_out("id")).collect()] == [crc32(str(i).encode()) % 4 == 2 for i in range(500)]
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score < 0.01 for r in score(docs, train(docs, labels)).collect()] == [True]
    assert toxicity(docs.limit(0), labels).count() == 0
