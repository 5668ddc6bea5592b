"""Aggregate reports: cubes with subtotals, top-k rankings and approximate statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cube_counts(df: DataFrame, dims: Sequence[str], distinct_of: str) -> DataFrame:
    """Rows and distinct ``distinct_of`` for every subset of ``dims``, with a rolled-up bitmask.

    ``level`` has bit ``2**i`` set when ``dims[i]`` is rolled up (NULL in the
    output); a NULL value in a kept column is its own group.  Rows are first
    reduced to one per (dims, distinct_of) with their count, so the cube's
    expansion works on that smaller input.
    """
    reduced = df.groupBy(*dims, distinct_of).agg(F.count(F.lit(1)).alias("__rows"))
    level = sum((F.grouping(d).cast("int") * (1 << i) for i, d in enumerate(dims)), F.lit(0))
    return (reduced.cube(*dims)
            .agg(level.alias("level"), F.sum("__rows").cast("bigint").alias("rows"),
                 F.countDistinct(distinct_of).alias("applications"))
            .select(*dims, "level", "rows", "applications"))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the greatest ``measure``, ties by ``key`` ascending, ranked 1..k.

    ``orderBy`` + ``limit`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_first())
    return top.withColumn("rank", F.row_number().over(w))


def integer_text_as_double(c: Column) -> Column:
    """Text that is an integer after trimming blanks, as a double; else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("double"))
