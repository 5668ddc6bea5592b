"""A declarative description of a wide fact built from change logs, and its build.

``FactSpec`` names the base change log, its child logs, the code lookups and
the output projection.  ``build_fact`` turns it into one Spark plan:

* each log is reduced to its latest version per key (``row_number`` = 1,
  planned with a map-side ``WindowGroupLimit``);
* the latest child versions join the base on the key (inner when required,
  left otherwise).  All of them are partitioned by the same key, so these
  joins reuse the window's shuffle;
* the code lookups are broadcast behind a row-count check;
* the projection converts text to the fact's typed columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import hour_key, parse_business_time, parse_commit_time
from ledgerloom.operators.enrich import DEFAULT_BROADCAST_ROWS, attach, lookup
from ledgerloom.operators.incremental import affected_partitions, committed_between, rows_in_partitions
from ledgerloom.operators.versions import latest_per_key


@dataclass(frozen=True)
class SortKey:
    """One descending sort key of a change log.

    ``columns`` are coalesced left to right *before* parsing, so an empty or
    malformed first value does not fall back.  ``parse`` is ``None`` to
    compare the stored value, ``"business"`` for ``MM/dd/yyyy HH:mm:ss`` or
    ``"commit"`` for ``yyyyMMddHHmmss``.
    """

    columns: tuple[str, ...]
    parse: str | None = None

    def expr(self) -> Column:
        c = F.coalesce(*[F.col(x) for x in self.columns]) if len(self.columns) > 1 else F.col(self.columns[0])
        if self.parse == "business":
            return parse_business_time(c)
        if self.parse == "commit":
            return parse_commit_time(c)
        return c


@dataclass(frozen=True)
class ChangeLog:
    """A change log: its table name, key column and version order."""

    table: str
    key: str
    order: tuple[SortKey, ...]
    # Of versions that tie on the whole order, the one with the greatest of these values wins.
    prefer: tuple[str, ...] = ()
    # Columns that make the remaining ties resolve reproducibly (copies share them).
    tiebreak: tuple[str, ...] = ()

    def latest(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """The latest version per key; with ``columns`` only those are returned, and no others are read than they need."""
        if columns is not None:
            needed = {self.key, *self.prefer, *self.tiebreak, *columns, *(c for k in self.order for c in k.columns)}
            df = df.select(*[c for c in df.columns if c in needed])
        tiebreak = self.tiebreak or tuple(df.columns)
        prefer = [c for c in self.prefer if c in df.columns]
        found = latest_per_key(df, [self.key], [*[k.expr() for k in self.order], *prefer], tiebreak)
        return found if columns is None else found.select(*columns)


@dataclass(frozen=True)
class Child:
    log: ChangeLog
    required: bool


@dataclass(frozen=True)
class Lookup:
    table: str
    left_key: str
    dim_key: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class FactSpec:
    base: ChangeLog
    commit: str
    partition_source: str
    partition_column: str
    children: tuple[Child, ...]
    lookups: tuple[Lookup, ...]
    # Output columns in order: (name, Spark type, expression over the joined row).
    projection: tuple[tuple[str, str, Callable[[], Column]], ...] = field(default_factory=tuple)
    fact_format: str = "orc"
    fact_options: tuple[tuple[str, str], ...] = (("compression", "snappy"),)

    def partition_key(self) -> Column:
        return hour_key(self.partition_source)

    def schema_ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t, _ in self.projection)


def latest_base(spec: FactSpec, base: DataFrame) -> DataFrame:
    """Full build: the latest base version per key among rows with a partition key.

    Rows whose key is NULL could never land in a partition, so they are removed
    before choosing versions.
    """
    rows = base.where(spec.partition_key().isNotNull())
    return spec.base.latest(rows).withColumn(spec.partition_column, spec.partition_key())


def changed_rows(spec: FactSpec, base: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Latest base versions of every partition touched by commits in ``(lo, hi]``.

    Every version, old or new, whose partition is affected is a candidate, and
    each key's latest candidate wins.  The output adds the partition column.
    """
    touched = affected_partitions(committed_between(base, spec.commit, lo, hi), spec.partition_key(),
                                  spec.partition_column)
    candidates = rows_in_partitions(base, spec.partition_key(), touched, spec.partition_column)
    return spec.base.latest(candidates)


def current_rows(spec: FactSpec, base: DataFrame, partitions: DataFrame, places: DataFrame) -> DataFrame:
    """The base versions that a full build puts into ``partitions``.

    ``places`` holds each key's partition in a full build.  A key counts only
    if that is one of ``partitions``; its latest version there is then its
    latest anywhere, so no other partition is read whole.
    """
    column = spec.partition_column
    here = rows_in_partitions(places, F.col(column), partitions, column).select(spec.base.key)
    rows = rows_in_partitions(base, spec.partition_key(), partitions, column)
    return spec.base.latest(rows).join(here, spec.base.key, "left_semi")


def current_places(spec: FactSpec, base: DataFrame) -> DataFrame:
    """The partition of every key in a full build: (key, partition column), read from few columns of the log."""
    rows = base.where(spec.partition_key().isNotNull())
    return spec.base.latest(rows, [spec.base.key, spec.partition_source]).select(
        spec.base.key, spec.partition_key().alias(spec.partition_column))


def build_fact(spec: FactSpec, tables: Mapping[str, DataFrame], base_rows: DataFrame | None = None) -> DataFrame:
    """Build the fact rows.

    ``base_rows`` are already-chosen, stored base versions with the partition column
    (an incremental run); by default every partition is built.  In an
    incremental run of few keys the child logs are first reduced to those,
    which is safe because their window key is the join key.  More keys than can
    be broadcast are left to the join: a shuffle to filter by them would bring
    all versions of a placeholder key into one task.
    """
    keys = None
    if base_rows is None:
        base_rows = latest_base(spec, tables[spec.base.table])
    elif base_rows.count() <= DEFAULT_BROADCAST_ROWS:
        keys = F.broadcast(base_rows.select(F.col(spec.base.key).alias("__base_key")).distinct())
    out = base_rows
    for i, child in enumerate(spec.children):
        rows = tables[child.log.table]
        if keys is not None:
            rows = rows.join(keys, F.col(child.log.key) == F.col("__base_key"), "left_semi")
        child_key = f"__child_key_{i}"
        latest = child.log.latest(rows).withColumnRenamed(child.log.key, child_key)
        # Audit columns shared with the base (row times, commit) are not part of the fact.
        latest = latest.drop(*[c for c in latest.columns if c in set(out.columns)])
        out = attach(out, latest, F.col(spec.base.key) == F.col(child_key), child.required).drop(child_key)
    for lk in spec.lookups:
        out = lookup(out, tables[lk.table], lk.left_key, lk.dim_key, lk.columns)
    return out.select(*[expr().cast(t).alias(name) for name, t, expr in spec.projection])


def conform(df: DataFrame, schema_ddl_columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select target columns by name in target order, converting each to its type (NULL if it cannot)."""
    return df.select(*[F.col(n).try_cast(t).alias(n) for n, t in schema_ddl_columns])
