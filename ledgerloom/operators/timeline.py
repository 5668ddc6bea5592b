"""States of keys over time: which one was in force at a moment, and until when each one held.

Both operators sort the rows of a key by time in one window.  A placeholder
key can hold a large share of a table, so the timeline of any key with more
than ``HOT_ROWS`` rows is cut into slices of an hour, and each slice is sorted
on its own.  What a slice must know of its neighbours, the last state before it
or the first one after it, is found from one summary row per slice and enters
the slice as an extra row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.enrich import bounded_broadcast
from ledgerloom.session import freeze

#: Keys with more rows than this are sorted slice by slice.
HOT_ROWS = 200_000
SLICE_SECONDS = 3600
_KEY, _SLICE, _AT, _EVENT, _EXTRA = "__key", "__slice", "__at", "__event", "__extra"


@dataclass(frozen=True)
class Timeline:
    """Dated states of keys: of those at one time, the greatest by ``then`` counts (NULL is the least)."""

    rows: DataFrame
    key: str
    at: Column
    then: tuple[Column, ...]
    #: Column name in the result to its value.
    values: dict[str, Column]


def _hot_keys(rows: DataFrame, key: str, hot_rows: int) -> DataFrame | None:
    """The keys to slice, or None if there are none."""
    counts = rows.groupBy(F.col(key).alias(_KEY)).agg(F.count(F.lit(1)).alias("__rows"))
    hot = freeze(counts.where(F.col("__rows") > hot_rows).select(_KEY))
    return None if hot.isEmpty() else bounded_broadcast(hot)


def _with_slices(rows: DataFrame, key: str, hot: DataFrame | None, at: Column, then: Column) -> DataFrame:
    """Add the slice of each row: 0, or for a hot key a number that rises with (at, then), NULLs first."""
    if hot is None:
        return rows.withColumn(_SLICE, F.lit(0).cast("long"))
    hours = [F.floor(F.unix_timestamp(t) / SLICE_SECONDS) for t in (at, then)]
    # Rows without a time lie before all others, in the order of their second time.
    number = F.coalesce(hours[0], hours[1] - F.lit(1 << 40), F.lit(-(1 << 41)))
    marked = rows.join(hot.withColumnRenamed(_KEY, "__hot"), F.col(key) == F.col("__hot"), "left")
    return marked.withColumn(_SLICE, F.when(F.col("__hot").isNotNull(), number).otherwise(0)).drop("__hot")


def in_force(events: DataFrame, key: str, at: str, timelines: Sequence[Timeline],
             hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add to each event the state of its key that was in force then, one per timeline.

    In force is the latest state not after the event's time ``at``; its values
    are NULL if there was none.  Events without a time or key keep NULLs and
    states without them are never in force.  Every event gives one row.
    """
    states = [f"__state_{i}" for i in range(len(timelines))]
    rows = events.select(F.col(key).alias(_KEY), F.col(at).alias(_AT), F.struct(*events.columns).alias(_EVENT))
    for state, line in zip(states, timelines):
        ranked = F.struct(line.at.alias("at"), *[c.alias(f"then_{i}") for i, c in enumerate(line.then)],
                          F.struct(*[c.alias(n) for n, c in line.values.items()]).alias("values"))
        rows = rows.unionByName(
            line.rows.select(F.col(line.key).alias(_KEY), line.at.alias(_AT), ranked.alias(state))
            .where(F.col(_AT).isNotNull() & F.col(_KEY).isNotNull()), allowMissingColumns=True)
    hot = _hot_keys(rows.where(F.col(_KEY).isNotNull()), _KEY, hot_rows)
    rows = _with_slices(rows, _KEY, hot, F.col(_AT), F.lit(None).cast("timestamp"))
    if hot is not None:
        last = (rows.join(hot, _KEY, "left_semi").groupBy(_KEY, _SLICE)
                .agg(*[F.max(s).alias(s) for s in states]))
        before = Window.partitionBy(_KEY).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        # Without a time of its own, the carried row stands first in its slice.
        rows = rows.unionByName(last.select(_KEY, _SLICE, *[F.max(s).over(before).alias(s) for s in states]),
                                allowMissingColumns=True)
    so_far = Window.partitionBy(_KEY, _SLICE).orderBy(F.col(_AT).asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    dated = F.col(_AT).isNotNull() & F.col(_KEY).isNotNull()
    found = rows.select(_EVENT, dated.alias("__dated"), *[F.max(s).over(so_far).alias(s) for s in states])
    return found.where(F.col(_EVENT).isNotNull()).select(
        f"{_EVENT}.*", *[F.when(F.col("__dated"), F.col(f"{s}.values.{n}")).alias(n)
                         for s, line in zip(states, timelines) for n in line.values])


def validity(versions: DataFrame, key: str, at: Column, then: Column, identity: str,
             hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every version with the interval in which it held: adds valid_from, valid_to and is_current.

    The versions of a key follow each other by ``at``, ``then`` and
    ``identity``, NULLs first; each ends where its successor begins.  Rows that
    share an identity are copies, of which one stays.
    """
    columns = versions.columns
    hot = _hot_keys(versions, key, hot_rows)
    rows = _with_slices(versions.withColumn(_AT, at).withColumn("__then", then).withColumn(_EXTRA, F.lit(0)),
                        key, hot, F.col(_AT), F.col("__then"))
    place = F.struct(F.col(_AT), F.col("__then"), F.col(identity))
    if hot is not None:
        first = (rows.join(hot.withColumnRenamed(_KEY, key), key, "left_semi").groupBy(key, _SLICE)
                 .agg(F.min(place).alias("first")))
        following = F.lead("first").over(Window.partitionBy(key).orderBy(_SLICE))
        extra = (first.select(key, _SLICE, following.alias("next")).where(F.col("next").isNotNull())
                 .select(key, _SLICE, "next.*", F.lit(1).alias(_EXTRA)))
        rows = rows.unionByName(extra, allowMissingColumns=True)
    order = Window.partitionBy(key, _SLICE).orderBy(
        _EXTRA, *[F.col(c).asc_nulls_first() for c in (_AT, "__then", identity)])
    rows = rows.withColumn("__next", F.lead(place).over(order))
    copy = F.coalesce(F.col(f"__next.{identity}") == F.col(identity), F.lit(False))
    return rows.where((F.col(_EXTRA) == 0) & ~copy).select(
        *columns, F.col(_AT).alias("valid_from"), F.col(f"__next.{_AT}").alias("valid_to"),
        F.col("__next").isNull().alias("is_current"))
