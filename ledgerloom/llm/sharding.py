"""Even, stable placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  Taking turns, each shard claims the next free slot it prefers until
none is left, so shards differ by one slot at most, and adding or removing a
shard moves few of the others' slots.  A document's hash names its slot; the
table is of fixed size and broadcast, so placement is one lookup.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import scratch_dir
from ledgerloom.sources.tables import read_parquet_table

SLOTS = 65_537  # a prime well above 100 times the usual number of shards
SHARDS = 64


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard number of each slot; ``slots`` must be prime and at least the number of shards."""
    if not 0 < len(shards) <= slots or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime number, at least as large as the number of shards")
    draw = [int.from_bytes(blake2b(s.encode(), digest_size=16).digest(), "big") for s in shards]
    place, step = [d % slots for d in draw], [d // slots % (slots - 1) + 1 for d in draw]
    table, free, turn = np.full(slots, -1, np.int32), slots, 0
    while free:
        while table[place[turn]] >= 0:
            place[turn] = (place[turn] + step[turn]) % slots
        table[place[turn]] = turn
        free, turn = free - 1, (turn + 1) % len(shards)
    return table


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to documents by the hash of doc_id and text.

    Equal rows share a shard; NULL ids and texts are hashed like other values.
    Existing columns of those two names are replaced.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots).tolist())],
                                  "slot int, shard string")
    slot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")
    return docs.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def write_shards(docs: DataFrame, shards: list[str], path: str, slots: int = SLOTS) -> DataFrame:
    """Write the documents to one folder per shard below ``path`` and return the stored table."""
    placed = place(docs, shards, slots)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard the stored documents and return where each one lies: (doc_id, slot, shard, text_bytes)."""
    shards = [f"shard-{i:03d}" for i in range(SHARDS)]
    stored = write_shards(read_parquet_table(spark, folder, "documents"), shards, f"{scratch_dir(spark, 'shards')}/documents")
    return stored.select("doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("text_bytes"))
