"""Commit ranges, high-water marks, affected partitions and ledger bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import as_utc, parse_commit_time, single_time, utc_literal
from ledgerloom.operators.enrich import bounded_broadcast

# Affected partition keys above this count are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_KEYS = 500_000


def committed_between(df: DataFrame, commit: str, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Keep rows with ``lo < commit <= hi`` in whole seconds; unparsable commits drop out.

    Bounds are UTC.  ``lo=None`` means no lower bound (a full load).  Commit texts in
    ``yyyyMMddHHmmss`` sort like the times they denote, so the same range
    is also stated on the raw text: that predicate reaches the Parquet scan
    as a pushed filter, while the parsed comparison keeps the exact meaning.
    """
    ts = parse_commit_time(commit)
    cond = ts.isNotNull()
    if lo is not None:
        cond = cond & (F.unix_timestamp(ts) > F.unix_timestamp(utc_literal(lo)))
        cond = cond & (F.col(commit) > F.lit(as_utc(lo).astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M%S")))
    if hi is not None:
        cond = cond & (F.unix_timestamp(ts) <= F.unix_timestamp(utc_literal(hi)))
        cond = cond & (F.col(commit) <= F.lit(as_utc(hi).astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M%S")))
    return df.where(cond)


def high_water_mark(df: DataFrame, commit: str, alias: str = "file_commit_ts") -> DataFrame:
    """One row: the greatest parsed commit time, NULL when nothing parses."""
    return df.agg(F.max(parse_commit_time(commit)).alias(alias))


def affected_partitions(df: DataFrame, key_expr: Column, alias: str) -> DataFrame:
    """Distinct partition keys of the given rows (a NULL key is kept as one row)."""
    return df.select(key_expr.alias(alias)).distinct()


def rows_in_partitions(df: DataFrame, key_expr: Column, keys: DataFrame, alias: str) -> DataFrame:
    """Every row whose computed partition key is among ``keys`` (NULL keys never match).

    The affected keys are few (hours in a commit range), so they are broadcast
    after a count proves it; otherwise the semi join shuffles.
    """
    keys = bounded_broadcast(keys.where(F.col(alias).isNotNull()), MAX_BROADCAST_KEYS)
    out = df.withColumn(alias, key_expr)
    return out.join(keys, alias, "left_semi").select(*out.columns)


def ledger_bounds(ledger: DataFrame) -> DataFrame:
    """Upper bound of every distinct past load: candidate lower bounds of the next load."""
    return (ledger.dropDuplicates(["file_commit_ts_min", "file_commit_ts_max", "create_ts"])
            .select(F.col("file_commit_ts_max").alias("file_commit_ts")))


def last_load_bound(ledger: DataFrame) -> dt.datetime | None:
    """The greatest commit time (UTC) that a recorded load covers; None if none is recorded."""
    return single_time(ledger_bounds(ledger).agg(F.max("file_commit_ts")))


def next_load_bounds(ledger: DataFrame, log: DataFrame, commit: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Freeze the range of the next load: (latest ledger bound, newest commit).

    Both are single aggregates; only this one row reaches the driver, so that
    every later step of a run sees the same bounds, in UTC.
    """
    return last_load_bound(ledger), single_time(high_water_mark(log, commit))
