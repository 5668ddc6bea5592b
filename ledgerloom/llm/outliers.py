"""Document quality: fixed base rules, then robust multivariate outliers per language and source.

Text statistics become rates whose spread hardly depends on a text's length.
For each (lang, source) a minimum-covariance-determinant estimate describes
its ordinary documents: starting from medians, concentration steps keep the
nearer three quarters and take their mean and covariance again.  Documents
whose Mahalanobis distance from it is improbably large are rejected.

A group with few documents is held against the estimate of its language, and
against that of all documents if its language has few too.

The estimates are grouped sums over all documents; only one small row per
group is ever joined back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import words as W
from ledgerloom.operators.enrich import join_counted
from ledgerloom.session import scratch_dir
from ledgerloom.sources.tables import read_parquet_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: Share of a group's documents that its estimate rests on.
CORE_SHARE = 0.75
#: Rejection probability for a document like the rest of its group.
REJECT = 1e-6
#: Documents passing the base rules that a group or language needs for an estimate of its own, whatever the table's size.
MIN_GROUP = 200
#: Least standard deviation of each rate: the sampling noise of a short text, and
#: for repetition what a single repeated line adds to one.
MIN_SPREAD = {"word_length": 0.06, "symbols": 0.06, "capitals": 0.06, "marks": 0.06, "dup_lines": 0.15, "repeats": 0.15}
STEPS = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of texts: which equal an earlier one of their text, and which equal any other."""
    keys = W.mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return later, any_


def count_block(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics COUNTS of each text."""
    words = W.split(texts, W.NON_SPACE)
    data, bounds, n = words.data, words.bounds, len(texts)
    inside = W.NON_SPACE[data]
    out = {"n_words": words.counts, "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), bounds),
           "n_symbols": _per_text(np.isin(np.arange(256), [*SYMBOLS.encode()])[data], bounds),
           "n_capitals": _per_text((data >= 0x41) & (data <= 0x5A), bounds),
           "n_marks": _per_text(inside & ~W.ALNUM[data], bounds)}
    lines = W.split(texts, np.arange(256) != 0x0A)
    filled = np.diff(np.searchsorted(words.start, np.stack([lines.start, lines.end], 1)), axis=1)[:, 0] > 0
    line_text = lines.text_of[filled]
    later, _ = _repeats(lines.hashes(lower=False)[filled], line_text)
    out["n_lines"] = np.bincount(line_text, minlength=n)
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=n)
    hashes, at = W.windows(words, words.hashes(lower=False), 3)
    _, repeated = _repeats(hashes, words.text_of[at])
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    out["n_repeat_words"] = np.bincount(words.text_of[covered], minlength=n)
    return out


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and the statistics COUNTS of whole texts; NULL texts count zero."""

    def run(block: pa.RecordBatch) -> dict:
        counts = count_block(block["text"])
        return {k: block[k] for k in ("doc_id", "lang", "source")} | {k: counts[k].astype(np.int64) for k in COUNTS}

    return W.map_blocks(
        docs.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("lang", "source", "text")]), run,
        "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def rates() -> dict[str, Column]:
    """The transformed statistics: roots of shares, so that counting noise is alike at every rate."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {"word_length": F.log(chars / words),
            "symbols": F.sqrt(F.col("n_symbols") / chars), "capitals": F.sqrt(F.col("n_capitals") / chars),
            "marks": F.sqrt(F.col("n_marks") / chars),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(20))),
            "repeats": F.sqrt(F.col("n_repeat_words") / words)}


def chi2_cdf(x: float, degrees: int) -> float:
    """Chi-square distribution function, by the series of the incomplete gamma function."""
    a, term, total = degrees / 2, 1.0, 1.0
    for k in range(1, 1000):
        term *= x / 2 / (a + k)
        total += term
    return min(1.0, total * math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1))) if x > 0 else 0.0


def chi2_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if chi2_cdf(mid, degrees) < share else (low, mid)
    return high


def _distance(columns: Sequence[str]) -> Column:
    """Squared Mahalanobis distance from the joined ``center`` under the joined whitening matrix."""
    n = len(columns)
    total = F.lit(0.0)
    for i in range(n):
        z = sum((F.col("whiten")[i * n + j] * (F.col(columns[j]) - F.col("center")[j]) for j in range(i + 1)), F.lit(0.0))
        total = total + z * z
    return total


def _whitening(moments: DataFrame, columns: Sequence[str], scale: float) -> DataFrame:
    """One row per cell: center and inverse Cholesky factor from a count, sums and sums of products.

    ``rows`` is about the size of the cell, of which the moments cover CORE_SHARE.
    """
    n = len(columns)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centers, whiten = [], []
            for count, sums, products in zip(frame["count"], frame["sums"], frame["products"]):
                center = np.array(sums) / count
                spread = scale * (np.array(products).reshape(n, n) / count - np.outer(center, center))
                spread += np.diag([MIN_SPREAD[c] ** 2 for c in columns])
                centers.append(center)
                whiten.append(np.linalg.inv(np.linalg.cholesky(spread)).ravel())
            yield pd.DataFrame({"cell": frame["cell"], "rows": (frame["count"] / CORE_SHARE).astype("int64"),
                                "center": centers, "whiten": whiten})

    return moments.mapInPandas(run, "cell string, rows long, center array<double>, whiten array<double>")


def _moments(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.groupBy("cell").agg(
        F.count(F.lit(1)).alias("count"),
        F.array(*[F.sum(c) for c in columns]).alias("sums"),
        F.array(*[F.sum(F.col(a) * F.col(b)) for a in columns for b in columns]).alias("products"))


def robust_estimates(rows: DataFrame, columns: Sequence[str], folder: str) -> DataFrame:
    """Minimum-covariance-determinant center and whitening matrix of each ``cell`` of ``rows``.

    Each step keeps the CORE_SHARE of a cell's rows that lie nearest to its
    last estimate.  ``folder`` takes the estimates between steps.
    """
    spark, n, total = rows.sparkSession, len(columns), rows.count()
    quartiles = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), *[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in columns])
    spreads = [F.greatest((F.col(c)[2] - F.col(c)[0]) / 1.349, F.lit(MIN_SPREAD[c])) for c in columns]
    estimate = quartiles.select(
        "cell", "rows", F.array(*[F.col(c)[1] for c in columns]).alias("center"),
        F.array(*[1 / spreads[i] if i == j else F.lit(0.0) for i in range(n) for j in range(n)]).alias("whiten"))
    cut = chi2_quantile(CORE_SHARE, n)
    scale = CORE_SHARE / chi2_cdf(cut, n + 2)
    for step in range(STEPS):
        estimate.write.parquet(f"{folder}/estimate-{step}")
        estimate = spark.read.parquet(f"{folder}/estimate-{step}")
        distance = _distance(columns).alias("distance")
        limits = (join_counted(rows, estimate, "cell", "rows", total).select("cell", distance)
                  .groupBy("cell").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")))
        estimate.join(limits, "cell").write.parquet(f"{folder}/limits-{step}")
        core = (join_counted(rows, spark.read.parquet(f"{folder}/limits-{step}"), "cell", "rows", total)
                .select("cell", *columns, "limit", distance).where(F.col("distance") <= F.col("limit")))
        estimate = _whitening(_moments(core, columns), columns, scale)
    estimate.write.parquet(f"{folder}/estimate")
    return spark.read.parquet(f"{folder}/estimate")


def estimate_cells(rows: DataFrame) -> DataFrame:
    """For each group ``own_cell`` of ``rows``: its size ``rows``, and the ``cell`` whose estimate judges it.

    That is the group itself, its language or all documents, whichever first
    has MIN_GROUP documents that pass the base rules.  ``cells`` lists the
    estimates that the group's documents contribute to.
    """
    groups = rows.groupBy("own_cell", "lang").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("base_failed")).alias("passed"))
    language, every = F.concat(F.lit("language "), F.to_json(F.struct("lang"))), F.lit("all")
    own, same = F.col("passed") >= MIN_GROUP, Window.partitionBy("lang")
    spoken = F.sum("passed").over(same) >= MIN_GROUP
    return groups.select("own_cell", "rows", F.when(own, F.col("own_cell")).when(spoken, language).otherwise(every).alias("cell"),
                         F.array_compact(F.array(F.when(own, F.col("own_cell")), F.when(spoken & F.min(own).over(same).eqNullSafe(False), language),
                                                 every)).alias("cells"))


def judge(docs: DataFrame, reject: float = REJECT) -> DataFrame:
    """Statistics and verdict of each document (doc_id, lang, source, text).

    ``base_failed``: fewer than MIN_WORDS words, or more than half of them in
    repeated three-word windows.  ``kept`` is false for those and for outliers
    of their (lang, source), or of their language or all documents where those are
    fewer than MIN_GROUP; ``distance`` is the squared Mahalanobis distance.
    NULL languages and sources form groups of their own; a NULL or empty text
    fails the base rules; repeated rows are judged alike; other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "outliers")
    text_counts(docs).write.parquet(f"{folder}/counts")
    columns = rates()
    rows = (spark.read.parquet(f"{folder}/counts")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
            .withColumn("own_cell", F.to_json(F.struct("lang", "source"))).withColumns(columns))
    rows.write.parquet(f"{folder}/rates")
    rows = spark.read.parquet(f"{folder}/rates")
    estimate_cells(rows).write.parquet(f"{folder}/groups")
    groups, total = spark.read.parquet(f"{folder}/groups"), rows.count()
    used = F.col("cells") if groups.where("cell = 'all'").limit(1).count() else F.array_remove("cells", "all")
    (join_counted(rows.where(~F.col("base_failed")), groups.select("own_cell", "rows", used.alias("cells")), "own_cell", "rows", total)
     .select(F.explode("cells").alias("cell"), *columns).write.parquet(f"{folder}/members"))
    estimates = robust_estimates(spark.read.parquet(f"{folder}/members"), list(columns), folder)
    limit = chi2_quantile(1 - reject, len(columns))
    judged_by = groups.join(estimates.drop("rows"), "cell", "left").select("own_cell", "rows", "center", "whiten")
    return (join_counted(rows, judged_by, "own_cell", "rows", total).withColumn("distance", _distance(list(columns)))
            .select("doc_id", *COUNTS[:5], "base_failed",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"), "distance"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every stored document."""
    return judge(read_parquet_table(spark, folder, "documents"))
