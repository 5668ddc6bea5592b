"""Messages once each, however often they are delivered.

What has arrived is remembered per topic partition as ranges of offsets, not
message by message: offsets are consecutive, so a partition needs one range,
and a few more while some of its messages are missing.  Each micro-batch reads
the ranges that the one before left and writes its own, to two places in turn;
a micro-batch that is retried therefore finds the same ranges again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.enrich import bounded_broadcast

RANGES_SCHEMA = "topic string, `partition` int, first bigint, last bigint"
PLACE = ["topic", "partition"]
#: Offsets are first joined into ranges within blocks of this size, so that a busy partition is not one task.
BLOCK = 1_000_000


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of messages as ranges, each within a block of offsets."""
    offsets = messages.select(*PLACE, "offset").distinct().withColumn("block", F.floor(F.col("offset") / BLOCK))
    # Consecutive offsets keep the same distance to their row number.
    run = F.col("offset") - F.row_number().over(Window.partitionBy(*PLACE, "block").orderBy("offset"))
    return (offsets.withColumn("run", run).groupBy(*PLACE, "block", "run")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select(*PLACE, "first", "last"))


def new_messages(batch: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages of a micro-batch whose offsets are in none of ``ranges``, each once."""
    known = bounded_broadcast(ranges.select(*[F.col(c).alias(f"known_{c}") for c in ranges.columns]))
    seen = ((F.col("topic") == F.col("known_topic")) & (F.col("partition") == F.col("known_partition"))
            & F.col("offset").between(F.col("known_first"), F.col("known_last")))
    return batch.join(known, seen, "left_anti").dropDuplicates([*PLACE, "offset"])


def ranges_before(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """What had been delivered before a micro-batch."""
    spark = batch.sparkSession
    if batch_id == 0:
        return spark.createDataFrame([], RANGES_SCHEMA)
    return spark.read.schema(RANGES_SCHEMA).parquet(f"{folder}/{(batch_id - 1) % 2}")


def save_ranges(ranges: DataFrame, folder: str, batch_id: int) -> None:
    ranges.write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")
