"""Latest version per key in a change log.

The operator is ``row_number`` over a window partitioned by the key, kept at
1.  Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle,
so each map task already reduces every key, including a placeholder key that
holds a large share of the log, to one row before anything is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_last()


def _asc(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_first()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence, tiebreak: Sequence = ()) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order_by``, each descending with NULLs last.

    ``order_by`` items are column names or expressions (for example parsed
    times).  Versions tying on every sort key are resolved by ``tiebreak``
    (ascending, NULLs first); without it any tied row may be returned.
    """
    rn = "__version_rank"
    w = Window.partitionBy(*keys).orderBy(*[_desc(c) for c in order_by], *[_asc(c) for c in tiebreak])
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def full_row_tiebreak(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Every column of ``df`` as a tiebreak, so that the chosen version is reproducible."""
    return [c for c in df.columns if c not in set(exclude)]
