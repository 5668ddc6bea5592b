"""How many earlier rows of the same key fall into the time just before a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earlier_rows(rows: DataFrame, keys: Sequence[str], at: str, seconds: int) -> DataFrame:
    """(keys, at, earlier) for each distinct key and time: the key's rows before ``at`` by more than 0 and at most ``seconds``.

    ``at`` is a time in whole epoch seconds.  A row counts from the second
    after it until its span ends, so a running sum of these two changes gives
    every count.  Changes are first added up per key and second: a key with a
    large share of all rows is sorted as its distinct seconds, and no pair of
    rows is formed.
    """
    change = lambda t, by, asked: F.struct(t.alias(at), F.lit(by).alias("by"), F.lit(asked).alias("asked"))
    t = F.col(at)
    changes = (rows.select(*keys, F.explode(F.array(change(t, 0, True), change(t + 1, 1, False),
                                                    change(t + (seconds + 1), -1, False))).alias("c"))
               .groupBy(*keys, F.col(f"c.{at}").alias(at)).agg(F.sum("c.by").alias("by"), F.max("c.asked").alias("asked")))
    so_far = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("earlier", F.sum("by").over(so_far)).where("asked").select(*keys, at, "earlier")
