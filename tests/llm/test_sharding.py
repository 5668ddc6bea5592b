"""Even shards, few moves when their number changes, and whole results."""

import numpy as np
import pytest

from ledgerloom.llm.sharding import lookup_table, place, write_shards


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    table = lookup_table(names, 4099)
    sizes = np.bincount(table, minlength=20)
    assert sizes.max() - sizes.min() <= 1
    fewer = lookup_table(names[:-1], 4099)
    stayed = table != 19
    assert (table[stayed] == fewer[stayed]).mean() > 0.8
    assert set(lookup_table(["only"], 7)) == {0}


def test_slots_must_be_prime():
    for shards, slots in ((["a"], 8), (["a"] * 5, 3), ([], 7)):
        with pytest.raises(ValueError):
            lookup_table(shards, slots)


def test_every_document_is_stored_once(spark, tmp_path):
    rows = [(i, f"text {i}", i) for i in range(3000)] + [(None, None, 0), (1, None, 1), (1, None, 1), (2, "", 5), (3, "x" * 100000, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    shards = ["a", "b", "c"]
    stored = write_shards(docs, shards, f"{tmp_path}/s")
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.text) for r in stored.collect()), key=key) == sorted((r[:2] for r in rows), key=key)
    assert min(r["count"] for r in stored.groupBy("shard").count().collect()) > 800
    assert place(docs.limit(0), shards).count() == 0
