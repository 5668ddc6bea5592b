"""Spelling variants: rare words grouped under the frequent word one letter away.

Words whose spelling differs in one letter have almost the same letters: the
squared distance of their letter counts is at most two.  NumPy finds such
pairs in blocks, as products of matrices of letter counts (Gram matrices), and
the few found are then compared letter by letter.

A block holds words of one length and the next that also share a part of their
letters: whatever one edit changes, either the first half of a word stays or
the rest does.  So each word goes into one block for either half, and where a
block has more than ``CROWDED`` words, into blocks that share more letters, half
of the open part at a time.  The place of the edit decides which block a pair
belongs to, so each is found once, and no block grows with the collection.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import map_blocks
from ledgerloom.operators.enrich import bounded_broadcast
from ledgerloom.operators.graph import resolve_links
from ledgerloom.session import freeze, scratch_dir

MIN_LENGTH = 7
MIN_COUNT = 2
#: A form is this many times as frequent as its variant.
TIMES_AS_FREQUENT = 10
#: Letters of words, once A-Z are lower-cased.
LETTERS = "[a-zÀ-ÿ]"
CROWDED = 4096
#: Rows and bytes that one Gram matrix is made of.
TILE_ROWS, TILE_BYTES = 512, 1 << 22


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of at least ``min_length`` letters in all texts, A-Z lower-cased, that occur ``min_count`` times."""
    runs = re.compile(f"{LETTERS}{{{min_length},}}").findall

    def run(block: pa.RecordBatch) -> dict:
        counts = Counter()
        for text in block["text"].to_pylist():
            counts.update(runs((text or b"").lower().decode()))
        return {"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())}

    counted = map_blocks(docs.select(F.col("text").cast("string").cast("binary").alias("text")), run,
                         "word string, n long", size=1 << 22)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _halves(rows: DataFrame) -> DataFrame:
    """Cut the open part of each row, letters ``start`` to ``end``, in two; the key names the letters outside of it."""
    middle = F.col("start") + F.ceil((F.col("end") - F.col("start")) / 2).cast("int")
    parts = F.explode(F.array(F.struct(F.col("start").alias("s"), middle.alias("e")),
                              F.struct(middle.alias("s"), F.col("end").alias("e"))))
    rows = rows.select("word", "n", "length", parts.alias("part")).select(
        "word", "n", "length", F.col("part.s").alias("start"), F.col("part.e").alias("end"))
    return rows.withColumn("key", F.xxhash64(
        "length", "start", "end", F.expr("left(word, start)"), F.expr("right(word, length - end)")))


def letter_blocks(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(word, n, length, start, end, key): each word in its blocks, which hold at most ``crowded`` words unless they
    share all letters but one."""
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1))
    rows = _halves(words.select("word", "n", lengths.alias("length")).where(F.col("length") > 0).select(
        "word", "n", "length", F.lit(0).alias("start"), F.col("length").alias("end")))
    settled = None
    while True:
        divisible = F.col("end") - F.col("start") > 1
        full = freeze(rows.where(divisible).groupBy("key").agg(F.count(F.lit(1)).alias("words"))
                      .where(F.col("words") > crowded).select("key"))
        if full.isEmpty():
            return rows if settled is None else settled.unionByName(rows)
        # There are at most as many crowded blocks as rows divided by their least size.
        full = bounded_broadcast(full)
        rest = rows.join(full, "key", "left_anti").select(*rows.columns)
        settled = rest if settled is None else settled.unionByName(rest)
        rows = _halves(rows.join(full, "key", "left_semi"))


def _one_edit(letters: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The place of the only edit between words ``i`` and ``j``, which are not shorter; -1 if there are more."""
    a, b = letters[i], letters[j]
    differs = a != b
    at = differs.argmax(axis=1)
    replaced = (sizes[i] == sizes[j]) & (differs.sum(axis=1) == 1)
    moved = a[:, :-1] != b[:, 1:]
    last = np.where(moved.any(axis=1), moved.shape[1] - 1 - moved[:, ::-1].argmax(axis=1), -1)
    return np.where(replaced | ((sizes[i] + 1 == sizes[j]) & (last < at)), at, -1)


def near_pairs(letters: np.ndarray, sizes: np.ndarray, keys: np.ndarray, length: np.ndarray, start: np.ndarray,
               end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with one key that differ by one edit within ``start`` to ``end``, each pair once."""
    rows, width = letters.shape
    used, code = np.unique(letters, return_inverse=True)
    counts = np.bincount(code.ravel() + np.repeat(np.arange(rows), width) * len(used), minlength=rows * len(used))
    # The filling after a word's end is no letter; products of very long words need all digits.
    counts = counts.reshape(rows, -1)[:, int(used[0] == 0):].astype(np.float32 if width < 4096 else np.float64)
    squares, found = (counts * counts).sum(axis=1), []
    for at in range(0, rows, TILE_ROWS):
        part = slice(at, at + TILE_ROWS)
        close = 2 * (counts[part] @ counts.T) >= squares[part, None] + squares - 2
        i, j = np.nonzero(close)
        i += at
        fits = (keys[i] == keys[j]) & ((sizes[i] < sizes[j]) | ((sizes[i] == sizes[j]) & (i < j))) & (sizes[i] == length[i])
        found.append((i[fits], j[fits]))
    i, j = (np.concatenate(x) for x in zip(*found))
    pairs = [(i[:0], j[:0])]
    step = max(1, TILE_BYTES // width)
    for at in range(0, len(i), step):
        a, b = i[at:at + step], j[at:at + step]
        edit = _one_edit(letters, sizes, a, b)
        place = np.minimum(edit, length[a] - 1)
        here = (edit >= 0) & (place >= start[a]) & (place < end[a])
        pairs.append((a[here], b[here]))
    return tuple(np.concatenate(x) for x in zip(*pairs))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole blocks of sorted rows, together about as many as one Gram matrix takes."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        key, size = rows["key"].to_numpy(), rows["length"].to_numpy()
        borders = np.flatnonzero(np.diff(key)) + 1
        at = 0
        while len(borders) and at < borders[-1]:
            fit = min(TILE_ROWS, max(1, TILE_BYTES // int(size[min(at + TILE_ROWS, len(size) - 1)] + 2)))
            to = int(borders[min(np.searchsorted(borders, at + fit), len(borders) - 1)])
            yield rows.slice(at, to - at)
            at = to
        held = rows.slice(at)
    if held is not None:
        yield held


def near_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(word, n_near, near, near_n) for words (word, n) with others one edit away.

    ``near`` is the most frequent of them, the first in code-point order among
    equals.  Words are distinct and of Latin-1 letters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            key = tile["key"].to_numpy()
            shared = np.flatnonzero((np.diff(key, prepend=~key[:1]) == 0) | (np.diff(key, append=~key[-1:]) == 0))
            if not len(shared):
                continue
            tile = tile.take(shared)
            words = np.array([w.encode("latin-1") for w in tile["word"].to_pylist()])
            letters = np.zeros((len(words), words.dtype.itemsize + 1), np.uint8)
            letters[:, :-1] = words.view(np.uint8).reshape(len(words), -1)
            n = tile["n"].to_numpy()
            i, j = near_pairs(letters, np.char.str_len(words), key[shared],
                              *(tile[c].to_numpy() for c in ("length", "start", "end")))
            if not len(i):
                continue
            one, other = np.concatenate([i, j]), np.concatenate([j, i])
            place = np.empty(len(words), np.int64)
            place[np.argsort(words, kind="stable")] = np.arange(len(words))
            order = np.lexsort((place[other], -n[other], one))
            one, other = one[order], other[order]
            first = np.flatnonzero(np.diff(one, prepend=-1))
            yield pa.RecordBatch.from_pydict({
                "word": tile["word"].take(one[first]).combine_chunks(), "n_near": np.diff(np.append(first, len(one))),
                "near": tile["word"].take(other[first]).combine_chunks(), "near_n": n[other[first]]})

    blocks = letter_blocks(words, crowded).repartition("key").sortWithinPartitions("length", "key")
    found = blocks.mapInArrow(run, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def spelling_groups(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    times: int = TIMES_AS_FREQUENT, crowded: int = CROWDED) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of documents (text).

    A word's ``form`` is the most frequent word one edit away, if that is
    ``times`` as frequent, else NULL; ``root`` is the last of the forms that
    follow from it, or the word itself.  NULL and empty texts have no words,
    repeated rows count as often as they come, other columns are ignored.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "spelling")
    word_counts(docs, min_length, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    form = F.when(F.col("near_n") >= times * F.col("n"), F.col("near"))
    (words.join(near_words(words, crowded), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"),
             F.when(form.isNotNull(), F.col("near_n")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    # Each form is more frequent than its variant, so these chains have no cycles.
    roots = resolve_links(forms.where(F.col("form").isNotNull()).select(F.col("word").alias("node"), F.col("form").alias("next")))
    return (forms.join(roots.select(F.col("node").alias("word"), "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
