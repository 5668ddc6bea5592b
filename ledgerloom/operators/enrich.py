"""Joins of a base table to its child logs and code lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast; larger ones are shuffled.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be at most ``max_rows``.

    The count reads just the small side.  A side above the bound is returned
    unchanged, so the join falls back to a shuffle (or to adaptive execution).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach(base: DataFrame, child: DataFrame, on: Column | str | Sequence[str], required: bool) -> DataFrame:
    """Join the latest child version to the base by key: inner when required, else left."""
    return base.join(child, on, "inner" if required else "left")


def lookup(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, columns: Sequence[str],
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``columns`` of a code lookup matched on exact key equality (left join).

    A code listed twice in the lookup yields two rows, and a missing code
    yields NULL descriptions.  Codes are few, so a shuffle join on them would
    send every fact row of one code to one task; the lookup is therefore
    broadcast whenever a row count proves it small, independent of the
    session's broadcast thresholds.  Above the bound the join shuffles and
    adaptive execution splits skewed partitions.
    """
    alias = "__lookup_key"
    d = dim.select(F.col(dim_key).alias(alias), *columns)
    d = bounded_broadcast(d, max_broadcast_rows)
    return df.join(d, F.col(left_key) == F.col(alias), "left").drop(alias)


def join_counted(many: DataFrame, one: DataFrame, key: str, rows: str, total: int,
                 shares: int = 1000) -> DataFrame:
    """Inner join of a large side to one row per key, safe for keys that hold a large share of it.

    ``one`` is unique in ``key`` and its column ``rows`` says how many rows of
    ``many`` have that key, out of ``total``.  At most ``shares`` keys can hold
    more than one ``shares``-th of the rows each, so those keys are broadcast;
    only the others become shuffle keys.  The column ``rows`` is dropped.
    """
    heavy = F.col(rows) > total / shares
    hot = F.broadcast(one.where(heavy).drop(rows))
    cold = one.where(~heavy).drop(rows)
    return (many.join(hot, key)
            .unionByName(many.join(F.broadcast(one.where(heavy).select(key)), key, "left_anti").join(cold, key)))
