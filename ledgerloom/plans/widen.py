"""Add columns of the base log to a fact that is already loaded.

The columns are added first and are NULL until their partitions are replaced,
so the fact stays complete while the new values are computed.  A property of
the table records each column that is filled; a run that stops before that is
finished by the next.  Partitions are replaced one after the other when the
write commits: should the driver be lost in that moment, refresh their hours.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_commit_time
from ledgerloom.operators.versions import latest_per_key
from ledgerloom.plans.fact import FactSpec
from ledgerloom.session import freeze
from ledgerloom.sinks.tables import overwrite_partitions

FILLED = "filled_column_"


def with_base_columns(spec: FactSpec, columns: Sequence[str]) -> FactSpec:
    """The fact with further text columns copied from its base log, for refreshes of a widened fact."""
    known = {name for name, _, _ in spec.projection}
    new = [(c, "string", lambda c=c: F.col(c)) for c in columns if c not in known]
    *others, partition = spec.projection
    return dataclasses.replace(spec, projection=(*others, *new, partition))


def widened_rows(spec: FactSpec, fact: DataFrame, base: DataFrame, columns: Sequence[str], commit: str) -> DataFrame:
    """The rows of ``fact`` with ``columns`` of the very base versions that they were built from.

    A row's version is the latest of its key, partition and commit time, which
    the fact holds in its column ``commit``.  Newer versions that the fact has
    not taken in yet don't count.  An empty partition key reads back as NULL.
    """
    hour, partition = spec.partition_key(), spec.partition_column
    order = [*[k.expr() for k in spec.base.order], *spec.base.prefer]
    held = latest_per_key(
        base.where(hour.isNotNull()).withColumns({"__hour": F.when(hour != "", hour), "__commit": parse_commit_time(spec.commit)}),
        [spec.base.key, "__hour", "__commit"], order, spec.base.tiebreak or tuple(base.columns))
    held = held.select(F.col(spec.base.key).alias("__key"), "__hour", "__commit", *columns)
    same = ((fact[spec.base.key] == F.col("__key")) & F.when(fact[partition] != "", fact[partition]).eqNullSafe(F.col("__hour"))
            & fact[commit].eqNullSafe(F.col("__commit")))
    return fact.join(held, same, "left").drop("__key", "__hour", "__commit")


def add_base_columns(spark: SparkSession, spec: FactSpec, base: DataFrame, fact: str, columns: Sequence[str],
                     commit: str) -> FactSpec:
    """Add ``columns`` to the table ``fact``, fill them for all its rows and return the spec for later refreshes.

    Rows, other columns and partitions stay as they are, and so do columns
    that the fact had before or that an earlier run has filled.  The widened
    rows are complete in the checkpoint folder before the first partition is
    replaced.  No refresh may run meanwhile.
    """
    missing = [c for c in columns if c not in spark.table(fact).columns]
    if missing:
        # Marked as begun along with their addition: a column without a mark was always there.
        marks = ", ".join(f"'{FILLED}{c}' = 'no'" for c in missing)
        spark.sql(f"ALTER TABLE {fact} SET TBLPROPERTIES ({marks})")
        spark.sql(f"ALTER TABLE {fact} ADD COLUMNS ({', '.join(f'`{c}` string' for c in missing)})")
    states = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {fact}").collect()}
    unfilled = [c for c in columns if states.get(f"{FILLED}{c}") == "no"]
    if unfilled:
        rows = freeze(widened_rows(spec, spark.table(fact).drop(*unfilled), base, unfilled, commit))
        overwrite_partitions(rows, fact, [spec.partition_column])
        marks = ", ".join(f"'{FILLED}{c}' = 'yes'" for c in unfilled)
        spark.sql(f"ALTER TABLE {fact} SET TBLPROPERTIES ({marks})")
    return with_base_columns(spec, columns)
