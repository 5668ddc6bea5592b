"""Benchmark contamination through a distributed positional inverted index.

The index is a table of document blocks; each row lists the block's terms and,
per term, the ascending word positions where it occurs.  A test window is
searched by taking the positions of its rarest term, shifting them to where
the window would start, and intersecting with the other terms' shifted lists
from rare to common.  Blocks are searched where they are read, so nothing is
shuffled but the matches.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import words as W
from ledgerloom.session import scratch_dir
from ledgerloom.sources.tables import read_parquet_table

WINDOW_WORDS = 10
#: Positions left free between documents, so that no match spans two of them.
GAP = 128
#: Test texts searched for in one pass over the index; more take more passes.
TEST_BYTES = 16 << 20
INDEX_BLOCK_BYTES = 1 << 20

INDEX_SCHEMA = ("block long, doc_ids array<long>, n_words array<int>, terms array<long>, first array<int>, "
                "positions array<int>")


def _one_row(values: dict[str, np.ndarray]) -> dict:
    return {k: pa.ListArray.from_arrays([0, len(v)], v) if isinstance(v, pa.Array | np.ndarray) else [v]
            for k, v in values.items()}


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional index of whole documents (doc_id, text) to ``path`` and return it.

    Words are runs of ASCII letters and digits and non-ASCII characters, ASCII
    letters lower-cased.  NULL texts are listed with no words.
    """

    def run(block: pa.RecordBatch) -> dict:
        words = W.split(block["text"], W.ALNUM)
        terms = words.hashes().view(np.int64)
        positions = (np.arange(len(terms)) + words.text_of * GAP).astype(np.int32)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        first = np.flatnonzero(np.diff(terms, prepend=terms[:1] - 1)) if len(terms) else np.zeros(0, np.int64)
        run.blocks = getattr(run, "blocks", 0) + 1
        return _one_row({"block": (TaskContext.get().partitionId() << 32) + run.blocks, "doc_ids": block["doc_id"],
                         "n_words": words.counts.astype(np.int32), "terms": terms[first],
                         "first": np.append(first, len(terms)).astype(np.int32), "positions": positions[order]})

    W.map_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, INDEX_SCHEMA,
                 size=INDEX_BLOCK_BYTES).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def test_windows(items: pa.Table, size: int) -> tuple[list, np.ndarray, np.ndarray]:
    """All windows of the test texts: item ids, each window's item, and its terms (0 beyond a short text's end)."""
    words = W.split(items["text"].combine_chunks(), W.ALNUM)
    terms = np.append(words.hashes().view(np.int64), np.zeros(size, np.int64))
    starts, owners, lengths = [], [], []
    for item, (a, b) in enumerate(zip(words.first, words.first[1:])):
        count = max(b - a - size + 1, min(b - a, 1))
        starts.append(np.arange(a, a + count))
        owners.append(np.full(count, item))
        lengths.append(np.full(count, min(b - a, size)))
    starts, owners, lengths = map(np.concatenate, (starts, owners, lengths))
    rows = terms[starts[:, None] + np.arange(size)]
    rows[np.arange(size) >= lengths[:, None]] = 0
    return items["item_id"].to_pylist(), owners, rows


def _search(block: dict, owners: np.ndarray, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, start position) of each match in one block, by intersecting shifted position lists."""
    terms, first, positions = (block[k].astype(np.int64) for k in ("terms", "first", "positions"))
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.searchsorted(terms, windows).clip(max=len(terms) - 1)
    found = terms[place] == windows
    size = np.where(found, first[place + 1] - first[place], 0)
    size[windows == 0] = np.iinfo(np.int64).max
    alive = np.flatnonzero((size > 0).all(axis=1))
    order = np.argsort(size[alive], axis=1, kind="stable")
    count = size[alive, order[:, 0]]
    rare = place[alive, order[:, 0]]
    window = np.repeat(np.arange(len(alive)), count)
    at = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[rare], count)
    start = positions[at] - order[window, 0]
    keys = np.repeat(np.arange(len(terms)), np.diff(first)) << 32 | positions
    for k in range(1, windows.shape[1]):
        offset = order[window, k]
        term = place[alive[window], offset]
        low = (term << 32) + np.maximum(start + offset - slop, 0)
        near = keys[np.searchsorted(keys, low).clip(max=len(keys) - 1)]
        keep = (windows[alive[window], offset] == 0) | ((near >= low) & (near <= (term << 32) + start + offset + slop))
        window, start = window[keep], start[keep]
    return alive[window], start


def matches(index: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """(block, doc, item_id, first, last): word spans of documents that test windows cover.

    A window is ``size`` consecutive words of an item (item_id, text), or all
    words of a shorter one.  With ``slop``, each word after the rarest may lie
    that many words off its place.  ``doc`` is the document's place in its
    block.  Overlapping windows of one item come as one span.
    """
    if not 0 <= slop < GAP - size:
        raise ValueError(f"slop must be from 0 to {GAP - size - 1}")
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, found = max(1, math.ceil(total / TEST_BYTES)), None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).where(F.length("text") > 0).toArrow()
        ids, owners, windows = test_windows(part, size) if part.num_rows else ([], np.zeros(0, int), np.zeros((0, size), int))

        def run(batch: pa.RecordBatch, ids=ids, owners=owners, windows=windows) -> dict:
            out = {"block": [], "doc": [], "item_id": [], "first": [], "last": []}
            for row in range(len(batch) if len(windows) else 0):
                block = {k: batch[k][row].values.to_numpy() for k in ("n_words", "terms", "first", "positions")}
                window, start = _search(block, owners, windows, slop)
                n_words = block["n_words"].astype(np.int64)
                begins = np.cumsum(n_words) - n_words + np.arange(len(n_words)) * GAP
                inside = np.searchsorted(begins, start, "right") - 1
                first = start - begins[inside]
                last = first + (windows[window] != 0).sum(axis=1) - 1
                rows = sorted(zip(inside.tolist(), owners[window].tolist(), first.tolist(), last.tolist()))
                spans: list[list[int]] = []
                for doc, item, a, b in rows:
                    a, b = max(a, 0), min(b, int(n_words[doc]) - 1)
                    if spans and spans[-1][:2] == [doc, item] and a <= spans[-1][3] + 1:
                        spans[-1][3] = max(spans[-1][3], b)
                    else:
                        spans.append([doc, item, a, b])
                for doc, item, a, b in spans:
                    for name, value in zip(out, (batch["block"][row].as_py(), doc, ids[item], a, b)):
                        out[name].append(value)
            return {k: pa.array(v, pa.string() if k == "item_id" else pa.int64()) for k, v in out.items()}

        part = index.mapInArrow(lambda batches, run=run: (pa.RecordBatch.from_pydict(run(b)) for b in batches),
                                "block long, doc long, item_id string, first long, last long")
        found = part if found is None else found.unionByName(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document (doc_id, text) repeats windows of test items (item_id, text).

    Returns (doc_id, n_words, n_hit, n_items, items, contaminated, spans):
    words, words inside any occurrence, distinct items with occurrences, their
    ids sorted as text, and the covered spans (first and last word).  NULL and
    empty texts have no words and match nothing; repeated document rows each
    give a row; an item without an id counts as a hit but not as an item.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    index = build_index(docs, f"{scratch_dir(spark, 'postings')}/index")
    found = matches(index, items, size).groupBy("block", "doc").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))
    covered = F.expr("aggregate(spans, named_struct('n', 0L, 'to', -1L), (s, x) -> named_struct("
                     "'n', s.n + greatest(0L, x.last - greatest(x.first - 1, s.to)), 'to', greatest(s.to, x.last)), s -> s.n)")
    rows = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "d"))
    return (rows.join(found, ["block", "doc"], "left")
            .select(F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").cast("long").alias("n_words"),
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("spans").isNotNull().alias("contaminated"), "spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every stored document by the stored benchmark, with a digest of the item ids."""
    found = contamination(read_parquet_table(spark, folder, "documents"), read_parquet_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.when(F.col("spans").isNull(), 0).otherwise(F.col("n_items"))
                        .cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
