"""Data-quality checks over change logs, lookups and the load ledger.

Each check aggregates before it joins (map-side partial aggregation), so a
key holding a large share of a log is reduced inside each task before any
shuffle.  Small sides (lookups) are broadcast only behind a row-count check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import integer_text_value, parse_time, utc_literal


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, source: str) -> DataFrame:
    """Child key values equal to no parent key: (source, app_num, rows)."""
    counts = child.groupBy(F.col(child_key).alias("app_num")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_key).alias("app_num")).distinct()
    return (counts.join(parents, "app_num", "left_anti")
            .select(F.lit(source).alias("source"), "app_num", "rows"))


def lookup_misses(source: DataFrame, code: str, dim: DataFrame, dim_key: str, lookup_name: str) -> DataFrame:
    """Non-NULL codes of ``source`` that ``dim`` does not list: (lookup, code, rows)."""
    counts = (source.where(F.col(code).isNotNull())
              .groupBy(F.col(code).alias("code")).agg(F.count(F.lit(1)).alias("rows")))
    listed = dim.select(F.col(dim_key).alias("code")).distinct()
    return counts.join(listed, "code", "left_anti").select(F.lit(lookup_name).alias("lookup"), "code", "rows")


def repeated_codes(dim: DataFrame, key: str, lookup_name: str) -> DataFrame:
    """Codes listed in two or more rows of a lookup: (lookup, code, listings)."""
    return (dim.groupBy(F.col(key).alias("code")).agg(F.count(F.lit(1)).alias("listings"))
            .where(F.col("listings") >= 2)
            .select(F.lit(lookup_name).alias("lookup"), "code", "listings"))


def duplicate_measure(df: DataFrame, source: str) -> DataFrame:
    """One row: all rows, rows after removing exact repeats (NULL equals NULL), and repeats."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def unparsable_values(df: DataFrame, checks: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """One row per row and checked column whose value is not NULL yet does not parse.

    ``checks`` maps column name to its time format.  The parse result of every
    column is computed in one projection; ``stack`` then turns the failing
    columns into rows: ``keep`` columns, ``column`` and ``raw``.
    """
    flags = [(parse_time(c, fmt).isNull() & F.col(c).isNotNull()).alias(f"__bad_{i}")
             for i, (c, fmt) in enumerate(checks.items())]
    wide = df.select(*keep, *[F.col(c) for c in checks], *flags)
    pieces = ", ".join(f"'{c}', `{c}`, `__bad_{i}`" for i, c in enumerate(checks))
    stacked = wide.selectExpr(*[f"`{k}`" for k in keep],
                              f"stack({len(checks)}, {pieces}) AS (`column`, raw, bad)")
    return stacked.where("bad").drop("bad")


def versions_in_hours(df: DataFrame, key: str, hour: Column) -> DataFrame:
    """Keys whose rows fall in two or more distinct hours (NULL hours ignored)."""
    return (df.select(F.col(key), hour.alias("__hour")).where(F.col("__hour").isNotNull())
            .groupBy(key).agg(F.countDistinct("__hour").alias("hours"), F.min("__hour").alias("first_hour"),
                              F.max("__hour").alias("last_hour"))
            .where(F.col("hours") >= 2))


def text_versus_number_top(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys whose greatest ``value`` differs when compared as text and as an integer."""
    num = integer_text_value(value)
    best = (df.where(F.col(value).isNotNull())
            .groupBy(key)
            .agg(F.max(value).alias("top_text"),
                 F.max(F.when(num.isNotNull(), F.struct(num.alias("n"), F.col(value).alias("t")))).alias("__top")))
    return (best.select(key, "top_text", F.col("__top.t").alias("top_number"))
            .where(F.col("top_number").isNotNull() & (F.col("top_text") != F.col("top_number"))))


def late_versions(df: DataFrame, updated: Column, commit: Column, limit_hours: float,
                  keep: Sequence[str]) -> DataFrame:
    """Rows committed more than ``limit_hours`` after their update, with the delay in hours."""
    out = df.select(*keep, updated.alias("row_updated"), commit.alias("commit_ts"))
    out = out.withColumn("delay_hours",
                         (F.unix_timestamp("commit_ts") - F.unix_timestamp("row_updated")) / F.lit(3600.0))
    return out.where(F.col("delay_hours") > F.lit(float(limit_hours)))


def after_time(df: DataFrame, key: str, commit: Column, now: dt.datetime | Column, source: str) -> DataFrame:
    """Rows whose parsed commit lies after ``now``: (source, app_num, commit_ts)."""
    now_col = now if isinstance(now, Column) else utc_literal(now)
    return (df.select(F.lit(source).alias("source"), F.col(key).alias("app_num"), commit.alias("commit_ts"))
            .where(F.col("commit_ts") > now_col))


def ledger_gaps(ledger: DataFrame) -> DataFrame:
    """Distinct ledger runs that continue no earlier run, or that repeat another run's range."""
    cols = ["file_commit_ts_min", "file_commit_ts_max", "create_ts"]
    runs = ledger.select(*cols).dropDuplicates(cols)
    uppers = ledger.select(F.col("file_commit_ts_max").alias("file_commit_ts_min")).distinct()
    first = runs.agg(F.min("file_commit_ts_min").alias("__first"))
    gaps = (runs.join(uppers, "file_commit_ts_min", "left_anti")
            .join(F.broadcast(first), F.col("file_commit_ts_min") == F.col("__first"), "left_anti")
            .select(*cols, F.lit("gap").alias("issue")))
    shared = (runs.groupBy("file_commit_ts_min", "file_commit_ts_max").agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).drop("__n"))
    repeated = (runs.join(shared, ["file_commit_ts_min", "file_commit_ts_max"], "left_semi")
                .select(*cols, F.lit("repeated_range").alias("issue")))
    return gaps.unionByName(repeated)
