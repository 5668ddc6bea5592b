"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import lexical_search as L


def plain_terms(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower))


def plain_search(docs, queries, top=10):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item, text in queries:
        scored = []
        for doc_id, c in counts:
            spread = 25 + 75 * sum(c.values()) * n_docs // max(1, length)
            score = 0
            for term in plain_terms(text):
                df = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * spread))
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=str)


def made_rows(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(120)] + ["Été", "ete", "日本", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 300]))) for i in range(300)]
    docs += [(500 + i, docs[7][1]) for i in range(15)] + [(5, "w1 again"), (None, "w1 w50"), (None, None), (900, ""), (901, "?!")]
    docs.append((902, "w3 " * 30000))
    queries = [(i, text(rng.choice([1, 4, 20]))) for i in range(25)] + [(3, docs[7][1]), (None, "w2"), (90, None), (91, "unknown"), (92, "w3")]
    return docs, queries


@pytest.mark.parametrize("block_terms", [30, 10**6])
def test_equals_scoring_every_document(spark, block_terms):
    docs, queries = made_rows()
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, key int").repartition(5)
    asked = spark.createDataFrame([(*q, "") for q in queries], "item_id long, text string, doc_id string")
    got = sorted(map(tuple, L.search(df, asked, block_terms=block_terms).collect()), key=str)
    assert got == plain_search(docs, queries)


def test_few_documents_are_scored_exactly(spark):
    docs, _ = made_rows()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    index = L.signatures(df).collect()
    lengths = [n for row in index for n in row.lengths]
    block, = L.query_blocks(spark.createDataFrame([(1, "w90 w91 w92")], "item_id long, text string"),
                            sum(n > 0 for n in lengths), sum(lengths))
    L.weigh(df, block)
    frame = spark.createDataFrame(index, L.signatures(df).schema)
    may_have = {r.key for r in L.not_excluded(frame, block, L.np.ones(1, int)).collect()}
    have = {i for i, t in docs if {"w90", "w91", "w92"} & set(plain_terms(t))}
    assert have <= may_have and len(may_have) <= len(have) + 0.1 * len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert L.search(docs, queries).count() == 0
    assert L.search(queries.selectExpr("item_id AS doc_id", "text"), queries.limit(0)).count() == 0
