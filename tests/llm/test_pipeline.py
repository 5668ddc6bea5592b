"""The whole pipeline over stored tables: each stage's decisions take effect on what the last one kept."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import contamination, outliers, simhash, toxicity


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels", "benchmark")}
    docs, ids = tables["documents"], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == tables["documents"].columns, name
        ids.append({r.doc_id for r in docs.collect()})
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    ids.append({r.doc_id for r in docs.collect()})
    assert all(b < a for a, b in zip(ids, ids[1:]))
    assert len(ids[-1]) > 300
    one = lambda df: {r[0] for r in df.collect()}
    assert one(toxicity.toxicity(tables["documents"], tables["labels"]).where("predicted = 1")) == ids[0] - ids[1]
    left = lambda i: tables["documents"].where(F.col("doc_id").isin(*ids[i]))
    assert one(outliers.judge(left(1)).where("kept")) == ids[2]
    assert one(simhash.near_duplicates(left(2)).select("component_id")) == ids[3]
    assert one(contamination.contamination(left(3), tables["benchmark"]).where("NOT contaminated")) == ids[4]
    tokens = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert {t.doc_id for t in tokens} == ids[4] and all(t.exact and t.n_tokens == len(t.ids) for t in tokens)


def test_tokens_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a bé"), (1, "a bé"), (1, "other"), (None, "c"), (2, None)], "doc_id long, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert sorted(str(t.doc_id) for t in tokens) == ["1", "1", "1", "2", "None"] and all(t.exact for t in tokens)


def test_missing_and_repeated_ids(spark):
    """Two texts under one id get their own verdicts, rows without an id are kept, and of repeated rows one stays."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = toxicity.toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    bad = scores.where("predicted = 1").select("doc_id")
    toxic = docs.join(scores.orderBy(F.desc("score")).limit(1), "doc_id").first()
    leaked = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 200").first().text
    # Ids outside of the training rows, so that no text is learned under another's label.
    clean = docs.join(bad, "doc_id", "left_anti").where(toxicity.held_out()).where("length(text) > 2000 AND lang = 'en'").orderBy("doc_id").limit(4).collect()
    one = lambda text, doc_id: spark.createDataFrame([{**clean[0].asDict(), "doc_id": doc_id, "text": text}], docs.schema)
    own = docs.where("doc_id >= 0").unionByName(one(toxic.text, clean[0].doc_id)).unionByName(one(clean[1].text, None))
    kept = corpus_pipeline.drop_toxic(spark, own, folder)
    assert kept.where(F.col("text") == toxic.text).isEmpty() and not kept.where("doc_id IS NULL").isEmpty()
    assert not kept.where((F.col("doc_id") == clean[0].doc_id) & (F.col("text") == clean[0].text)).isEmpty()
    few = one(clean[0].text, 7).unionByName(one(leaked, 7)).unionByName(one(clean[2].text, None))
    assert {(r.doc_id, r.text) for r in corpus_pipeline.drop_contaminated(spark, few, folder).collect()} == {
        (7, clean[0].text), (None, clean[2].text)}
    copies = few.unionByName(few).unionByName(one(clean[2].text, 3))
    assert sorted(((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, copies, folder).collect()), key=str) == sorted(
        [(7, clean[0].text), (7, leaked), (3, clean[2].text)], key=str)
