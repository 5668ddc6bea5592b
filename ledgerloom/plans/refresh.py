"""Incremental refresh of a partitioned fact, with a load ledger; safe to rerun.

A run:

1. freezes its bounds: ``lo`` is the newest upper bound in the ledger (no
   lower bound when the ledger is empty: a full load) and ``hi`` the newest
   parsed commit of the base log.  Nothing happens unless ``hi`` is after ``lo``;
2. builds the latest base versions of every hour touched by commits in
   ``(lo, hi]`` and the fact rows for them;
3. overwrites only those partitions of the fact (an affected hour that yields
   no rows keeps its old rows);
4. appends ``(lo, hi, now)`` to the ledger.

Steps 3 and 4 are separate commits, and only the ledger row ends a run.  A
rerun after a stop repeats the whole refresh, so that it also takes in what has
arrived meanwhile; overwriting the same partitions again changes nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import as_utc, parse_commit_time, single_time
from ledgerloom.operators.incremental import affected_partitions, committed_between, next_load_bounds
from ledgerloom.plans.fact import FactSpec, build_fact, changed_rows, current_places, current_rows
from ledgerloom.schemas import LEDGER_SCHEMA
from ledgerloom.session import freeze
from ledgerloom.sinks.tables import append, ensure_table, overwrite_partitions

@dataclass
class RefreshResult:
    lo: dt.datetime | None
    hi: dt.datetime | None
    ran: bool


def run_time(now: dt.datetime | None = None) -> dt.datetime:
    """The run time recorded in the ledger: ``now`` or the current UTC time, in whole seconds."""
    if now is None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=0)


def ensure_ledger(spark: SparkSession, ledger: str) -> None:
    ensure_table(spark, ledger, LEDGER_SCHEMA.toDDL(), [], "parquet")


def ensure_fact(spark: SparkSession, spec: FactSpec, fact: str) -> None:
    ensure_table(spark, fact, spec.schema_ddl(), [spec.partition_column], spec.fact_format, dict(spec.fact_options))


def refresh_rows(spec: FactSpec, tables: Mapping[str, DataFrame], lo, hi) -> DataFrame:
    """The fact rows a refresh of ``(lo, hi]`` writes.

    The chosen base versions feed both the fact join and the key filter of
    every child log, so they are checkpointed once rather than recomputed
    from the whole base log for each branch.
    """
    base = tables[spec.base.table]
    return build_fact(spec, tables, freeze(changed_rows(spec, base, lo, hi)))


def record_load(spark: SparkSession, ledger: str, lo, hi, now: dt.datetime) -> None:
    """Append one ledger row ``(lo, hi, now)``, all in UTC."""
    append(spark.createDataFrame([tuple(map(as_utc, (lo, hi, now)))], LEDGER_SCHEMA), ledger)


def refresh(spark: SparkSession, spec: FactSpec, tables: Mapping[str, DataFrame], fact: str, ledger: str,
            now: dt.datetime | None = None, after_fact_written: Callable[[], None] | None = None) -> RefreshResult:
    """Run one incremental refresh of ``fact`` and record it in ``ledger``."""
    now = run_time(now)
    ensure_ledger(spark, ledger)
    ensure_fact(spark, spec, fact)
    base = tables[spec.base.table]
    lo, hi = next_load_bounds(spark.table(ledger), base, spec.commit)
    if hi is None or (lo is not None and hi <= lo):
        return RefreshResult(lo, hi, False)
    overwrite_partitions(refresh_rows(spec, tables, lo, hi), fact, [spec.partition_column])
    if after_fact_written is not None:
        after_fact_written()
    # A full load records the earliest commit it covered.
    low = lo if lo is not None else single_time(base.agg(F.min(parse_commit_time(spec.commit))))
    record_load(spark, ledger, low, hi, now)
    return RefreshResult(lo, hi, True)


def keys_with_late_details(spec: FactSpec, tables: Mapping[str, DataFrame], lo: dt.datetime | None) -> DataFrame:
    """Distinct base keys that a child log has a row for that was committed after ``lo`` (any row if None)."""
    keys = None
    for child in spec.children:
        rows = tables[child.log.table]
        late = rows if lo is None else committed_between(rows, spec.commit, lo, None)
        late = late.select(F.col(child.log.key).alias(spec.base.key)).distinct()
        keys = late if keys is None else keys.unionByName(late)
    return keys.distinct()


def refresh_late_details(spark: SparkSession, spec: FactSpec, tables: Mapping[str, DataFrame], fact: str,
                         lo: dt.datetime | None) -> DataFrame:
    """Rebuild the hours whose keys have child rows committed after ``lo``; return those keys.

    The regular refresh follows the base log only, so a decision or score that
    arrives later stays out of the fact until its application changes.  Here
    the late child rows lead to their keys, the keys to the partitions that a
    full build puts them in, and those partitions are overwritten with what a
    full build holds there.  The ledger records base commits and stays as it is.
    """
    ensure_fact(spark, spec, fact)
    base = tables[spec.base.table]
    changed = freeze(keys_with_late_details(spec, tables, lo))
    places = freeze(current_places(spec, base))
    hours = freeze(affected_partitions(places.join(changed, spec.base.key, "left_semi"),
                                       F.col(spec.partition_column), spec.partition_column))
    rows = build_fact(spec, tables, freeze(current_rows(spec, base, hours, places)))
    overwrite_partitions(rows, fact, [spec.partition_column])
    return changed
