"""Ranked lexical search with bit-sliced Bloom signatures.

A signature notes which terms a document has, and for each power of two
whether it has them that often, as bits of a Bloom filter.  Signatures of 64
documents are stored by bit place, one 64-bit slice each.  The slices of a
term, combined, show the documents that may have it: all that do, and a few that
do not.  Weighted sums of these slices give each document a score that it
cannot exceed.

The documents with the greatest such bounds are scored exactly first.  The
last of the best ones then rules out every document whose bound is lower; all
others are scored exactly too, so the ranking is that of a full search.
Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import words as W
from ledgerloom.operators.enrich import bounded_broadcast
from ledgerloom.session import freeze, scratch_dir
from ledgerloom.sources.tables import read_parquet_table

TOP = 10
#: How far a document's length counts, in hundredths.
LENGTH_SHARE = 75
SLICE_DOCS, BITS_PER_TERM, HASHES = 64, 12, 4
#: Bit places of a signature; fuller ones admit more documents to the exact score.
MAX_PLACES = 1 << 19
LEVELS = 24
#: Terms, with repeats, of the queries that are searched at once.
BLOCK_TERMS = 100_000
TEXT_BYTES = 1 << 22
#: Stands for a NULL doc_id when documents are looked up.
NO_ID = -(1 << 63)


def _term_hashes(texts: pa.Array) -> tuple[W.Words, np.ndarray]:
    words = W.split(texts, W.ALNUM)
    return words, words.hashes()


def _entries(terms: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    """What the filter holds for terms that occur 2**level times."""
    return W.mix(terms + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _places(entries: np.ndarray, size: int) -> np.ndarray:
    """The bit places of each entry, one row per hash function."""
    step = (entries >> np.uint64(32)) | np.uint64(1)
    return np.stack([((entries + np.uint64(i) * step) % np.uint64(size)).astype(np.int64) for i in range(HASHES)])


def signatures(docs: DataFrame) -> DataFrame:
    """The index: (keys, lengths, slices) of up to 64 documents (doc_id, text) each.

    ``lengths`` are the documents' terms with repeats; NULL and empty texts have none.
    """

    def run(block: pa.RecordBatch) -> dict:
        words, hashes = _term_hashes(block["text"])
        order = np.lexsort((hashes, words.text_of))
        term, doc = hashes[order], words.text_of[order]
        first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(term, prepend=~term[:1]) != 0))
        tf = np.diff(np.append(first, len(term)))
        levels = np.minimum(np.log2(np.maximum(tf, 1)).astype(int) + 1, LEVELS)
        level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
        entries = _entries(np.repeat(term[first], levels), level)
        ends = np.searchsorted(np.repeat(doc[first], levels), np.arange(len(block) + 1))
        rows, keys, lengths = np.argsort(np.diff(ends), kind="stable"), block["key"].to_numpy(), words.counts
        slices = []
        for at in range(0, len(rows), SLICE_DOCS):
            part = rows[at:at + SLICE_DOCS]
            bits = np.zeros(min(MAX_PLACES, BITS_PER_TERM * int(ends[part[-1] + 1] - ends[part[-1]]) + 1), np.uint64)
            for i, row in enumerate(part.tolist()):
                bits[_places(entries[ends[row]:ends[row + 1]], len(bits)).ravel()] |= np.uint64(1 << i)
            slices.append(bits.tobytes())
        at = np.minimum(np.arange(len(slices) + 1) * SLICE_DOCS, len(rows)).astype(np.int32)
        return {"keys": pa.ListArray.from_arrays(at, keys[rows]), "lengths": pa.ListArray.from_arrays(at, lengths[rows]),
                "slices": pa.array(slices, pa.binary())}

    return W.map_blocks(_keyed(docs), run, "keys array<long>, lengths array<long>, slices binary", size=TEXT_BYTES)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                       F.col("doc_id").cast("long"), F.col("text").cast("string"))


@dataclass
class Queries:
    """A block of queries: their terms, and what a term and a document's length count."""

    ids: list
    #: Different terms, sorted; each query's terms as places in them, from ``first`` on.
    terms: np.ndarray
    of_query: np.ndarray
    first: np.ndarray
    n_docs: int
    n_terms: int
    weights: np.ndarray | None = None

    def spread(self, lengths: np.ndarray) -> np.ndarray:
        """By how much a document's length, against the mean, slows the growth of its scores."""
        return 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.n_docs // max(self.n_terms, 1)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per query, the sum of its terms' values."""
        return np.add.reduceat(values[self.of_query], self.first, axis=0)

    def bounds(self, lengths: np.ndarray, slices: np.ndarray) -> np.ndarray:
        """Scores that the documents of one index row cannot exceed, one row per query."""
        spread, last = self.spread(lengths), 0
        total = np.zeros((len(self.ids), len(lengths)), np.int64)
        terms, found = np.arange(len(self.terms)), ~np.zeros(len(self.terms), np.uint64)
        for level in range(LEVELS):
            # A document has a term often only if it also has it less often.
            found = found & np.bitwise_and.reduce(slices[_places(_entries(self.terms[terms], level), len(slices))], axis=0)
            terms, found = terms[found > 0], found[found > 0]
            if not len(terms):
                break
            most = np.maximum(1, np.minimum(lengths, (2 << level) - 1 if level + 1 < LEVELS else 1 << 40))
            gain = saturation(most, spread)
            has = np.zeros((len(self.terms), len(lengths)), np.int64)
            has[terms] = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :len(lengths)]
            total += self.sums(has * self.weights[:, None]) * (gain - last)
            last = gain
        return total

    def scores(self, hashes: np.ndarray) -> np.ndarray:
        """The exact score of one document, given its terms, for every query."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        tf = np.bincount(at[self.terms[at] == hashes], minlength=len(self.terms))
        return self.sums(self.weights * saturation(tf, self.spread(np.int64(len(hashes)))))


def saturation(tf: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences of a term count, in millionths: ever less for each further one."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * spread)


def query_blocks(queries: DataFrame, n_docs: int, n_terms: int, block_terms: int = BLOCK_TERMS) -> Iterator[Queries]:
    """Queries (item_id, text) that have terms, a block at a time."""

    def run(block: pa.RecordBatch) -> dict:
        words, hashes = _term_hashes(block["text"])
        return {"item_id": block["item_id"],
                "terms": pa.ListArray.from_arrays(words.first.astype(np.int32), hashes.view(np.int64))}

    kind = queries.schema["item_id"].dataType.simpleString()
    found = W.map_blocks(queries.select("item_id", F.col("text").cast("string")), run, f"item_id {kind}, terms array<long>")

    def block(rows: list) -> Queries:
        hashes = np.array([t for r in rows for t in r.terms], np.int64).view(np.uint64)
        terms, of_query = np.unique(hashes, return_inverse=True)
        return Queries([r.item_id for r in rows], terms, of_query,
                       np.cumsum([0, *[len(r.terms) for r in rows[:-1]]]), n_docs, n_terms)

    rows, size = [], 0
    for row in found.where(F.size("terms") > 0).toLocalIterator():
        if rows and size + len(row.terms) > block_terms:
            yield block(rows)
            rows, size = [], 0
        rows.append(row)
        size += len(row.terms)
    if rows:
        yield block(rows)


def weigh(docs: DataFrame, queries: Queries) -> None:
    """Set the queries' term weights from the number of documents that have each term."""

    def run(block: pa.RecordBatch) -> dict:
        words, hashes = _term_hashes(block["text"])
        at = np.minimum(np.searchsorted(queries.terms, hashes), len(queries.terms) - 1)
        known = queries.terms[at] == hashes
        seen = np.unique(words.text_of[known] * len(queries.terms) + at[known]) % len(queries.terms)
        term, n = np.unique(seen, return_counts=True)
        return {"term": term, "n": n}

    counts = W.map_blocks(docs.select(F.col("text").cast("string")), run, "term long, n long", size=TEXT_BYTES)
    found = {r.term: r.n for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.n_docs + 2) / (2 * found.get(t, 0) + 1)))
                                for t in range(len(queries.terms))], np.int64)


def best_bounds(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, key): for each query, the ``top`` documents with the greatest bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries.ids), 0), np.int64)
        keys = best
        for row in _index_rows(batches):
            best = np.concatenate([best, queries.bounds(row[1], row[2])], axis=1)
            keys = np.concatenate([keys, np.broadcast_to(row[0], (len(keys), len(row[0])))], axis=1)
            if best.shape[1] > top:
                kept = np.argpartition(-best, top - 1, axis=1)[:, :top]
                best, keys = np.take_along_axis(best, kept, 1), np.take_along_axis(keys, kept, 1)
        query = np.repeat(np.arange(len(keys)), keys.shape[1])
        yield pa.RecordBatch.from_pydict({"query": query, "key": keys.ravel(), "bound": best.ravel()})

    found = index.mapInArrow(run, "query long, key long, bound long").where(F.col("bound") > 0)
    return _ranked(found, top, "bound", "key").select("query", "key").distinct()


def not_excluded(index: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """(query, key): the documents whose bound reaches the query's score in ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, lengths, slices in _index_rows(batches):
            query, at = np.nonzero(queries.bounds(lengths, slices) >= least[:, None])
            yield pa.RecordBatch.from_pydict({"query": query, "key": keys[at]})

    return index.mapInArrow(run, "query long, key long").distinct()


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for keys, lengths, slices in zip(batch["keys"], batch["lengths"], batch["slices"]):
            yield keys.values.to_numpy(), lengths.values.to_numpy(), np.frombuffer(slices.as_buffer(), np.uint64)


def exact_scores(docs: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """(query, doc_id, score) above 0 of the candidates (query, key), from the documents' whole texts."""
    wanted = candidates.groupBy("key").agg(F.collect_set("query").alias("queries"))

    def run(block: pa.RecordBatch) -> dict:
        words, hashes = _term_hashes(block["text"])
        query, row, score = [], [], []
        for i, asked in enumerate(block["queries"]):
            asked = asked.values.to_numpy()
            scores = queries.scores(hashes[words.first[i]:words.first[i + 1]])[asked]
            query.append(asked[scores > 0])
            score.append(scores[scores > 0])
            row.append(np.full(len(score[-1]), i))
        return {"query": np.concatenate(query), "doc_id": block["doc_id"].take(pa.array(np.concatenate(row))),
                "score": np.concatenate(score)}

    return W.map_blocks(_keyed(docs).join(bounded_broadcast(wanted), "key").select("doc_id", "text", "queries"), run,
                        "query long, doc_id long, score long")


def _ranked(scored: DataFrame, top: int, score: str, then: str) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col(score).desc(), F.col(then).asc_nulls_first())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents (doc_id, text) for each query (item_id, text).

    Only scores above 0 count; equal ones rank by doc_id, NULL first.  NULL and
    empty texts have no terms.  Repeated documents and queries each count, and
    other columns are ignored.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "search")
    signatures(docs).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    size = index.select(F.explode("lengths").alias("n")).where(F.col("n") > 0).agg(F.count(F.lit(1)), F.sum("n")).first()
    kind = queries.schema["item_id"].dataType.simpleString()
    schema, parts = f"item_id {kind}, rank int, doc_id long, score long", 0
    for block in query_blocks(queries, size[0], size[1] or 0, block_terms):
        weigh(docs, block)
        first = _ranked(exact_scores(docs, freeze(best_bounds(index, block, top)), block), top, "score", "doc_id")
        least = np.ones(len(block.ids), np.int64)
        for row in first.where(F.col("rank") == top).select("query", "score").collect():
            least[row.query] = row.score
        found = _ranked(exact_scores(docs, freeze(not_excluded(index, block, least)), block), top, "score", "doc_id")
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, item_id {kind}")
        (found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
         .write.parquet(f"{folder}/found/part={parts}"))
        parts += 1
    return spark.read.schema(schema).parquet(*[f"{folder}/found/part={i}" for i in range(parts)]) if parts else (
        spark.createDataFrame([], schema))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-matching stored documents of every benchmark item."""
    return search(read_parquet_table(spark, folder, "documents"), read_parquet_table(spark, folder, "benchmark"))
