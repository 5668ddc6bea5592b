"""Micro-batch merges: keep a snapshot table of the latest version of each key.

The snapshot is partitioned into hash buckets of the key.  A micro-batch
rewrites only the buckets its keys fall in: their current rows and the
batch's versions are reduced to the latest per key, then those bucket
partitions are overwritten.  The merged rows are checkpointed first so that
the overwrite never reads the files it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans.fact import ChangeLog
from ledgerloom.sinks.tables import overwrite_partitions, table_exists

BUCKET = "key_bucket"


def key_bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def ensure_snapshot(spark: SparkSession, target: str, schema: T.StructType) -> None:
    """Create the empty snapshot table unless it exists."""
    if not table_exists(spark, target):
        empty = spark.createDataFrame([], schema).withColumn(BUCKET, F.lit(0))
        empty.write.partitionBy(BUCKET).saveAsTable(target)


def merge_latest(batch: DataFrame, target: str, log: ChangeLog, buckets: int = 64) -> None:
    """Insert new keys and replace a key's row only with a newer version."""
    spark = batch.sparkSession
    cols = batch.columns
    new = log.latest(batch).withColumn(BUCKET, key_bucket(log.key, buckets))
    ensure_snapshot(spark, target, batch.schema)
    touched = new.select(BUCKET).distinct()
    current = spark.table(target).join(F.broadcast(touched), BUCKET, "left_semi").select(*cols, BUCKET)
    merged = log.latest(current.unionByName(new.select(*cols, BUCKET))).checkpoint()
    overwrite_partitions(merged, target, [BUCKET])
