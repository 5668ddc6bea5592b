"""SimHash near-duplicates found through deletion-variant signatures.

A text's fingerprint holds, per bit, the majority over its word shingles'
XXH64 hashes.  Two fingerprints within four bits of each other, cut into three
segments, agree in at least one segment up to one bit.  So every segment is
indexed once for each of its bit positions with that bit cleared: near
fingerprints then share such a variant, an equality join finds them, and the
join condition verifies the whole distance.

Equal fingerprints are one node, so copies never form pairs.  Where more than
``CROWDED`` different fingerprints share one segment, their mutual links come
from radius-two balls instead (two fingerprints are within four bits exactly
if their balls meet), which grows with the number of fingerprints and not with
its square.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.words import map_blocks
from ledgerloom.operators.enrich import join_counted
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import scratch_dir
from ledgerloom.sources.tables import read_parquet_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: First bit and width of each segment; three segments cannot all differ in two of four bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CROWDED = 1000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for NULL or a text without words.

    ASCII letters are lower-cased and words are runs of anything but ASCII
    white space.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    shingles = zip(starts, ends[min(shingle_words, len(words)) - 1:])
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed long of the same bits."""

    def run(block: pa.RecordBatch) -> dict:
        fps = np.fromiter((fingerprint(t, shingle_words) for t in block["text"].to_pylist()), np.uint64, len(block))
        return {"doc_id": block["doc_id"], "fp": fps.view(np.int64)}

    return map_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                      "doc_id long, fp long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _mask(segment: tuple[int, int]) -> int:
    first, width = segment
    return ((1 << width) - 1) << first


def _mark_crowded(nodes: DataFrame, crowded: int) -> DataFrame:
    """Add ``dense``: whether over ``crowded`` fingerprints share one of the node's segments."""
    parts = nodes.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_signed(_mask(s)))) for s in SEGMENTS])).alias("segment", "value"))
    full = parts.groupBy("segment", "value").count().where(F.col("count") > crowded).select("segment", "value")
    dense = parts.join(full, ["segment", "value"], "left_semi").select("fp").distinct()
    return nodes.join(dense.withColumn("dense", F.lit(True)), "fp", "left").withColumn(
        "dense", F.coalesce("dense", F.lit(False)))


def _variants(nodes: DataFrame) -> DataFrame:
    """One row per node and bit: the bit's segment with that bit cleared."""
    masks = [_signed(_mask(s) & ~(1 << bit)) for s in SEGMENTS for bit in range(s[0], s[0] + s[1])]
    return (nodes.select("fp", "dense", F.posexplode(F.array(*map(F.lit, masks))).alias("bit", "mask"))
            .select("fp", "dense", "bit", F.col("fp").bitwiseAND(F.col("mask")).alias("variant")))


def _first_shared(diff: Column, bit: Column) -> Column:
    """Whether the variant that clears ``bit`` is the first one that two fingerprints share."""
    found, later = F.lit(False), F.lit(True)
    for first, width in SEGMENTS:
        part = diff.bitwiseAND(F.lit(_signed(_mask((first, width)))))
        cleared = F.element_at(F.array(*[F.lit(_signed(1 << i)) for i in range(64)]), bit + 1)
        here = (bit >= first) & (bit < first + width)
        found = found | (later & here & F.when(part == 0, bit == first).otherwise(part == cleared))
        later = later & (F.bit_count(part) > 1)
    return found


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) for different fingerprints within ``max_bits`` bits, each pair once.

    ``nodes`` is (fp, dense).  Pairs of two dense fingerprints are left out;
    ``ball_links`` connects those.
    """
    a = _variants(nodes.where(~F.col("dense"))).select(
        F.col("bit").alias("a_bit"), F.col("variant").alias("a_variant"), F.col("fp").alias("src"))
    b = _variants(nodes).withColumnRenamed("fp", "dst")
    diff = F.col("src").bitwiseXOR(F.col("dst"))
    # Spark judges a side by its size before the variants multiply it, and might broadcast it.
    return (a.join(b.hint("merge"), (F.col("a_bit") == F.col("bit")) & (F.col("a_variant") == F.col("variant"))
                   & (F.col("dense") | (F.col("src") < F.col("dst")))
                   & (F.bit_count(diff) <= max_bits) & _first_shared(diff, F.col("bit")))
            .select("src", "dst"))


def ball_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` (2 or 4) bits would.

    Every fingerprint is listed under each value at most half that distance
    away; those under one value are linked to its smallest.  A value lists at
    most 2,081 fingerprints, however many there are.
    """
    flips = F.array(*[F.lit(x) for x in (0, *[_signed(1 << i) for i in range(64)])])
    balls = nodes.select("fp", F.posexplode(flips).alias("i", "flip")).select(
        "fp", "i", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    if max_bits == 4:
        balls = (balls.select("fp", "i", "value", F.posexplode(flips).alias("j", "flip"))
                 .where((F.col("j") < F.col("i")) | (F.col("i") + F.col("j") == 0))
                 .select("fp", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    lowest = F.min("fp").over(Window.partitionBy("value"))
    return (balls.select(F.col("fp").alias("src"), lowest.alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    crowded: int = CROWDED) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns (doc_id, fingerprint, component_id): 16 hex digits, and the
    smallest doc_id reachable over links.  NULL texts and texts without words
    have fingerprint zero, which links like any other.  Repeated rows come
    back as often as they came in; a NULL doc_id stays and never names a
    component unless all of its members are NULL.  Other columns are ignored.
    """
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 2 or 4")
    spark = docs.sparkSession
    folder = scratch_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/fingerprints")
    fps = spark.read.parquet(f"{folder}/fingerprints")
    nodes = fps.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    _mark_crowded(nodes, crowded).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    links = near_links(nodes, max_bits).unionByName(ball_links(nodes.where("dense"), max_bits))
    members = connected_components(links).withColumnRenamed("node", "fp")
    labelled = nodes.join(members, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members"))
    named = join_counted(labelled, lowest, "component", "members", nodes.count())
    return (join_counted(fps, named.select("fp", "component_id", "rows"), "fp", "rows", fps.count())
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over whole documents: (doc_id, fingerprint, component_id)."""
    return near_duplicates(read_parquet_table(spark, folder, "documents"))
