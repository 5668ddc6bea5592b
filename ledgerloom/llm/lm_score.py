"""Stupid-backoff language-model scores of documents, computed relationally.

The corpus is its own model: each document is scored by the word pairs and
words of all other documents.  A pair that they have too scores its relative
frequency after its first word; any other backs off to the second word's
frequency, discounted.

The texts are split into words once.  The most frequent words are numbered, and
each text is kept as the numbers of its words, or the hashes of rarer ones; all
further steps read those.  Pairs of the commonest words are scored where they
are read, by a table that travels with the tasks.  All other pairs are shuffled
to be counted, one range of pair hashes at a time, so that the disk holds the
pairs of a single range.  As the common ones are gone by then, no pair and no
word gathers a large share of the rows in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import words as W
from ledgerloom.session import passing_folder, passing_shuffles, scratch_dir
from ledgerloom.sources.tables import read_parquet_table

BACKOFF = 0.4
#: Ranges of pair hashes that are counted one after the other.
RANGES = 5
#: Stands before the first word of every text.
START = 0x35297A4D3F84D5B5
#: This many of the most frequent words are numbered; their counts travel with the tasks.
FREQUENT = 100_000
#: The counts of all pairs of this many most frequent words travel with the tasks too.
COMMON = 1_000


class Vocabulary:
    """The most frequent words of a table (key, key_n), numbered from 0 by falling count.

    A word's name is its number; any other word's name is its hash.
    """

    def __init__(self, table: DataFrame, size: int):
        top = table.select("key", "key_n").orderBy(F.desc("key_n")).limit(size).toArrow()
        keys = top["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        # The last key is there for searches beyond all others, the last count for words without a number.
        self.keys, self.numbers = np.append(keys[order], ~np.uint64(0)), np.append(order.astype(np.uint64), ~np.uint64(0))
        self.n = np.append(top["key_n"].to_numpy(), 0)
        self.start = self.names(np.array([START], np.uint64))[0]

    def names(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.numbers[at], keys)

    def counts(self, names: np.ndarray) -> np.ndarray:
        """The count of each name, 0 if it has no number."""
        return self.n[np.minimum(names, np.uint64(len(self.n) - 1)).view(np.int64)]


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the keys with equal keys side by side, and the size of each such group."""
    order = np.argsort(keys)
    ends = np.flatnonzero(np.append(np.diff(keys[order]) != 0, np.ones(len(keys[:1]), bool)))
    return order, np.diff(ends, prepend=-1)


class Pairs:
    """The words of a block of ``named_texts``, each with the one before it."""

    def __init__(self, block: pa.RecordBatch, start: np.uint64):
        names = block["words"].cast(pa.large_binary())
        bounds = np.frombuffer(names.buffers()[1], np.int64)[names.offset:names.offset + len(names) + 1]
        self.word = np.frombuffer(names.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]].view(np.uint64)
        size, first = np.diff(bounds) // 8, (bounds[:-1] - bounds[0]) // 8
        self.text = np.repeat(np.arange(len(names)), size)
        self.before, self.first = np.roll(self.word, 1), np.zeros(len(self.word), bool)
        self.first[first[size > 0]] = True
        self.before[self.first] = start
        self.common = (self.word < COMMON) & (self.before < COMMON)

    def by_text(self, here: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """One place for each different pair of each text, of the places ``here`` with the pairs ``keys``; how
        often the text has the pair, its first word and its second."""
        text = W.mix(np.arange(1, self.text[-1] + 2 if len(self.text) else 1, dtype=np.uint64))[self.text]
        order, size = groups(self.word + text)
        own = np.empty(len(order), np.int64)
        own[order] = np.repeat(size, size)
        order, n = groups(keys + text[here])
        one = here[order[np.cumsum(n) - 1]]
        return one, n, np.where(self.first[one], 1, own[one - 1]), own[one]


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, key_n) of every word, and of the start that each text with words has."""

    def run(block: pa.RecordBatch) -> dict:
        words = W.split(block["text"], W.ALNUM)
        starts = np.full(np.count_nonzero(words.counts), START, np.uint64)
        key, n = np.unique(np.append(words.hashes(), starts), return_counts=True)
        return {"key": key.view(np.int64), "n": n}

    return (W.map_blocks(docs.select(F.col("text").cast("string")), run, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("key_n")))


def named_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc, words): the names of each text's words, 8 bytes each.

    Words are lower-cased runs of letters, digits and non-ASCII text.
    """

    def run(block: pa.RecordBatch) -> dict:
        words = W.split(block["text"], W.ALNUM)
        bounds, names = (words.first * 8).astype(np.int32), vocabulary.names(words.hashes())
        return {"doc": block["doc"], "words": pa.Array.from_buffers(
            pa.binary(), block.num_rows, [None, pa.py_buffer(bounds), pa.py_buffer(names)])}

    return W.map_blocks(docs.select("doc", F.col("text").cast("string")), run, "doc long, words binary")


def common_pair_counts(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often the texts have each pair of common words, at ``COMMON`` times the first word's number plus the second's."""

    def run(block: pa.RecordBatch) -> dict:
        pairs = Pairs(block, vocabulary.start)
        key, n = np.unique(pairs.before[pairs.common] * np.uint64(COMMON) + pairs.word[pairs.common], return_counts=True)
        return {"key": key.astype(np.int32), "n": n}

    found = (W.map_blocks(texts.select("words"), run, "key int, n long", "words")
             .groupBy("key").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COMMON * COMMON, np.int64)
    counts[found["key"].to_numpy()] = found["n"].to_numpy()
    return counts


def common_sums(texts: DataFrame, vocabulary: Vocabulary, counts: np.ndarray, backoff: float) -> DataFrame:
    """(doc, n_words, unseen, log_score) of each document's pairs of common words, which have these ``counts``."""

    def run(block: pa.RecordBatch) -> dict:
        pairs = Pairs(block, vocabulary.start)
        here = np.flatnonzero(pairs.common)
        keys = pairs.before[here] * np.uint64(COMMON) + pairs.word[here]
        one, n, before_n, word_n = pairs.by_text(here, keys)
        before, word = pairs.before[one], pairs.word[one]
        others = counts[(before * np.uint64(COMMON) + word).view(np.int64)] - n
        seen = others > 0
        context = np.log(np.maximum(np.where(seen, vocabulary.counts(before) - before_n, vocabulary.counts(word) - word_n), 1))
        score = n * np.where(seen, np.log(np.maximum(others, 1)) - context, np.log(backoff) + context)
        text, size = pairs.text[one], block.num_rows
        sums = {"n_words": (n, np.int64), "unseen": (np.where(seen, 0, n), np.int64), "log_score": (score, np.float64)}
        return {"doc": block["doc"]} | {name: np.bincount(text, x, size).astype(t) for name, (x, t) in sums.items()}

    return W.map_blocks(texts, run, "doc long, n_words long, unseen long, log_score double", "words")


def document_pairs(texts: DataFrame, number: int, ranges: int, vocabulary: Vocabulary) -> DataFrame:
    """(doc, pair, n, before, before_n, word, word_n): how often each document has each pair with a word that is not common.

    Of ``ranges`` ranges of pair hashes, only that of the given number is
    returned.  For a word of the ``vocabulary``, its column is 0 and its count
    says how often all other documents have it, at least 1.  For any other
    word, the count is the document's own, negated.
    """

    def run(block: pa.RecordBatch) -> dict:
        pairs = Pairs(block, vocabulary.start)
        keys = W.mix(W.mix(pairs.before) * np.uint64(3) + pairs.word)
        here = np.flatnonzero((keys % np.uint64(ranges) == number) & ~pairs.common)
        one, n, *own = pairs.by_text(here, keys[here])
        out = {"doc": block["doc"].to_numpy()[pairs.text[one]], "pair": keys[one].view(np.int64), "n": n}
        for name, names, own_n in (("before", pairs.before[one], own[0]), ("word", pairs.word[one], own[1])):
            total = vocabulary.counts(names)
            out[name] = np.where(total > 0, np.uint64(0), names).view(np.int64)
            out[f"{name}_n"] = np.where(total > 0, np.maximum(total - own_n, 1), -own_n)
        return out

    return W.map_blocks(texts, run, "doc long, pair long, n long, before long, before_n long, word long, word_n long", "words")


def pair_sums(pairs: DataFrame, backoff: float) -> DataFrame:
    """(doc, key, n_words, unseen, log_score, own, times) of the rows of ``document_pairs``.

    ``unseen`` counts the words that backed off.  Where ``key`` is not 0, the
    score still lacks the logarithm of that word's count in the other
    documents, ``times`` as often; ``own`` is its count in this one.
    """
    n, seen = F.col("n"), F.col("others") > 0
    # A pair seen elsewhere is divided by the count of its first word; any other takes the count of its second.
    rows = (pairs.withColumn("others", F.sum("n").over(Window.partitionBy("pair")) - n)
            .select("doc", "n", "others", F.when(seen, F.col("before")).otherwise(F.col("word")).alias("key"),
                    F.when(seen, F.col("before_n")).otherwise(F.col("word_n")).alias("count"))
            .repartition("doc"))
    times, known = F.when(seen, -n).otherwise(n), F.col("count") > 0
    score = n * F.log(F.when(seen, F.col("others").cast("double")).otherwise(F.lit(backoff)))
    return (rows.groupBy("doc", "key")
            .agg(F.sum("n").alias("n_words"), F.sum(F.when(seen, 0).otherwise(n)).alias("unseen"),
                 F.sum(score + F.when(known, times * F.log(F.col("count").cast("double"))).otherwise(0.0)).alias("log_score"),
                 F.max(-F.col("count")).alias("own"), F.sum(times).alias("times")))


def score(docs: DataFrame, backoff: float = BACKOFF, ranges: int = RANGES) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for documents (doc_id, text).

    A word that no other document has counts as if one had it once.  NULL and empty texts have no words, a score of 0 and a NULL mean.  Every
    row gives one row, and a repeated row counts as another document; other
    columns are ignored.  More ``ranges`` need less disk and more time; they
    don't change the scores.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "scores")
    sums = ["n_words", "unseen", "log_score"]
    with passing_shuffles(spark), passing_folder(spark, "words") as singles, passing_folder(spark, "names") as names:
        with passing_folder(spark, "texts") as texts:
            (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("doc"))
             .write.option("compression", "zstd").parquet(texts))
            stored = spark.read.parquet(texts)
            stored.select("doc_id", "doc").write.parquet(f"{folder}/ids")
            word_counts(stored).write.parquet(singles)
            words = spark.read.parquet(singles)
            vocabulary = Vocabulary(words, FREQUENT)
            named_texts(stored, vocabulary).write.option("compression", "zstd").parquet(names)
        named = spark.read.parquet(names)
        total = words.where(F.col("key") != START).agg(F.sum("key_n")).first()[0] or 1
        common_sums(named, vocabulary, common_pair_counts(named, vocabulary), backoff).write.parquet(f"{folder}/common")
        with passing_folder(spark, "ranges") as counted:
            for i in range(ranges):
                (pair_sums(document_pairs(named, i, ranges, vocabulary), backoff)
                 .write.parquet(f"{counted}/range={i}"))
            found = spark.read.parquet(counted)
            context = F.log(F.greatest(F.col("key_n") - F.col("own"), F.lit(1)).cast("double"))
            rare = (found.where(F.col("key") != 0).join(words, "key")
                    .withColumn("log_score", F.col("log_score") + F.col("times") * context))
            (found.where(F.col("key") == 0).select("doc", *sums).unionByName(rare.select("doc", *sums))
             .groupBy("doc").agg(*[F.sum(c).alias(c) for c in sums]).write.parquet(f"{folder}/others"))
    every = (spark.read.parquet(f"{folder}/common").unionByName(spark.read.parquet(f"{folder}/others"))
             .groupBy("doc").agg(*[F.sum(c).alias(c) for c in sums]).where(F.col("n_words") > 0)
             .withColumn("log_score", F.col("log_score") - F.col("unseen") * F.log(F.greatest(total - F.col("n_words"), F.lit(1)).cast("double"))))
    return (spark.read.parquet(f"{folder}/ids").join(every, "doc", "left")
            .select("doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
                    (F.col("log_score") / F.col("n_words")).alias("mean_log_score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every stored document under the whole collection."""
    return score(read_parquet_table(spark, folder, "documents"))
