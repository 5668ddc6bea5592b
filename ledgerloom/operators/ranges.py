"""Tables of ranges: joining overlapping ones, finding the gaps between them, and matching rows to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.enrich import bounded_broadcast


def merge_ranges(ranges: DataFrame, keys: Sequence[str], start: str, end: str, apart: int | None = None) -> DataFrame:
    """The same ground in as few ranges per key as possible.

    Ranges merge where one starts within or at the end of another; for whole
    numbers ``apart=1`` also merges neighbours such as 1-4 and 5-9.
    """
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col(start) > (reached if apart is None else reached + apart), F.lit(True)).cast("int")
    return (ranges.withColumn("__gap", gap).withColumn("__group", F.sum("__gap").over(order))
            .groupBy(*keys, "__group").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("__group"))


def time_gaps(covered: DataFrame, start: str, end: str, first: Column, last: Column) -> DataFrame:
    """(gap_start, gap_end] for the time between ``first`` and ``last`` that no range (start, end] covers."""
    spark = covered.sparkSession
    # A range before everything and one after it turn the outer gaps into inner ones.
    edges = spark.range(1).select(F.explode(F.array(F.struct(first.alias(start), first.alias(end)),
                                                    F.struct(last.alias(start), last.alias(end)))).alias("r")).select("r.*")
    whole = merge_ranges(covered.select(start, end).unionByName(edges), [], start, end)
    following = F.lead(start).over(Window.orderBy(start))
    return (whole.select(F.greatest(F.col(end), first).alias("gap_start"), F.least(following, last).alias("gap_end"))
            .where(F.col("gap_start") < F.col("gap_end")))


def match_time_range(rows: DataFrame, at: Column, ranges: DataFrame, start: str, end: str, how: str = "left") -> DataFrame:
    """Add the columns of the range (start, end] that holds each row's time ``at``.

    Ranges are spread over the hours they touch, so that rows meet them by
    equality; a table of few hours is broadcast after a count.  A row in several
    ranges comes back once for each.
    """
    hour = "__range_hour"
    hours = F.sequence(F.date_trunc("hour", start), F.date_trunc("hour", end), F.expr("INTERVAL 1 HOUR"))
    spread = bounded_broadcast(ranges.where(F.col(start) < F.col(end)).withColumn(hour, F.explode(hours)))
    inside = (F.date_trunc("hour", at) == F.col(hour)) & (at > F.col(start)) & (at <= F.col(end))
    return rows.join(spread, inside, how).drop(hour)
