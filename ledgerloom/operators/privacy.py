"""Releasing rows about people only in groups that are large enough to hide each of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one row of counts is unfolded into at a time.
BLOCK = 10_000


def hide_in_groups(rows: DataFrame, within: str, places: Sequence[str], k: int) -> DataFrame:
    """The rows that share ``within`` and their places with at least ``k`` rows, as precise as that allows.

    ``places`` run from coarse to fine.  Groups of equal places, none of them
    empty, are released if they have ``k`` rows; the finest place of all other
    rows is then set to NULL and they are grouped anew.  What is left in the end
    is withheld.  Equal rows are counted first and unfolded last, so the steps
    between handle combinations of values, however many rows share them.
    """
    counts = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n")).withColumn("__depth", F.lit(None).cast("int"))
    for depth in range(len(places), -1, -1):
        named = F.col("__depth").isNull()
        for place in places[:depth]:
            named = named & F.coalesce(F.col(place) != "", F.lit(False))
        size = F.sum(F.when(named, F.col("__n"))).over(Window.partitionBy(within, *places[:depth]))
        counts = (counts.withColumn("__size", size)
                  .withColumn("__depth", F.when(named & (F.col("__size") >= k), depth).otherwise(F.col("__depth"))))
    level = {place: i for i, place in enumerate(places, 1)}
    shown = [F.when(F.col("__depth") >= level[c], F.col(c)).alias(c) if c in level else F.col(c) for c in rows.columns]
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(__n - 1) div {BLOCK}")))
    return (counts.where(F.col("__depth").isNotNull()).select(*shown, "__n", blocks.alias("__block"))
            .withColumn("__row", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(BLOCK), F.col("__n") - F.col("__block") * BLOCK))))
            .select(*rows.columns))
