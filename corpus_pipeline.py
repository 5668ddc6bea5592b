"""Cleans a document collection for training: each stage's kept documents are the next one's input.

``STAGES`` lists (name, function); a function takes (spark, docs, folder) and
returns a DataFrame, where ``folder`` holds the stored tables.  All stages but
the last return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, contamination, outliers, simhash, toxicity
from ledgerloom.operators.enrich import bounded_broadcast
from ledgerloom.session import freeze, scratch_dir
from ledgerloom.sources.tables import read_parquet_table


ROW = "__row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of their own each, as ids may be missing or repeated.

    Rows of Parquet files are numbered by file and place; documents that come
    otherwise are written first, so that their numbers last.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
    except AnalysisException:
        folder = scratch_dir(spark, "numbered")
        docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
        return spark.read.parquet(folder)
    files = placed.select("__file").distinct().withColumn(
        "__number", F.row_number().over(Window.orderBy("__file")).cast("long"))
    return (placed.join(bounded_broadcast(freeze(files)), "__file")
            .select(*docs.columns, (F.shiftleft("__number", 40) + F.col("__place")).alias(ROW)))


def _by_row(rows: DataFrame) -> DataFrame:
    """What the operators need of numbered documents, the number being the id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered documents whose numbers are the ``doc_id`` in ``kept``, with their own columns."""
    return rows.join(kept.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the classifier, trained on the stored labels, finds toxic.

    Each row is judged by its own text: rows without an id are kept or removed
    like any other, and repeated rows alike.
    """
    labels = read_parquet_table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    rows = _numbered(spark, docs)
    return _only(rows, toxicity.score(_by_row(rows), model).where(F.col("score") < toxicity.THRESHOLD))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that fail the base rules or are outliers of their language and source; ids play no part."""
    rows = _numbered(spark, docs)
    return _only(rows, outliers.judge(rows.withColumn("doc_id", F.col(ROW))).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; a row without one only if all are.

    Repeated rows are copies of each other, so one of them stays.
    """
    rows = _numbered(spark, docs)
    groups = simhash.near_duplicates(_by_row(rows)).select(F.col("doc_id").alias(ROW), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)).alias("first")
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(smallest)
    return _only(rows, first.select(F.col(f"first.{ROW}").alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that repeat passages of the stored benchmark, each row judged by its own text."""
    rows = _numbered(spark, docs)
    found = contamination.contamination(_by_row(rows), read_parquet_table(spark, folder, "benchmark"))
    return _only(rows, found.where(~F.col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text: (doc_id, ids, n_tokens, exact)."""
    ranks = bpe.read_ranks()
    decoded = bpe.decode(bpe.encode(docs, ranks, digests=True), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          (F.sha2("bytes", 256) == F.col("text_sha256")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, each stage's result written and read again."""
    docs, scratch = read_parquet_table(spark, folder, "documents"), scratch_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/stage-{i}")
        docs = spark.read.parquet(f"{scratch}/stage-{i}")
    return docs
