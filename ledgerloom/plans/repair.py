"""Loads that mend what the regular refresh leaves behind.

The regular refresh starts at the newest bound in the ledger and rebuilds the
hours that new versions lie in.  It therefore misses versions whose commits
fall into a gap of the ledger, and it leaves an application's old row behind
when the application moves to another hour.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_commit_time, utc_literal
from ledgerloom.operators.incremental import affected_partitions, rows_in_partitions
from ledgerloom.operators.ranges import match_time_range, time_gaps
from ledgerloom.plans.fact import FactSpec, build_fact, current_rows
from ledgerloom.plans.refresh import ensure_fact, ensure_ledger
from ledgerloom.session import freeze
from ledgerloom.sinks.tables import append, overwrite_partitions


def load_uncovered(spark: SparkSession, spec: FactSpec, tables: Mapping[str, DataFrame], fact: str, ledger: str,
                   now: dt.datetime) -> DataFrame:
    """Load the base versions committed up to ``now`` that no recorded load covers, and record their ranges.

    Rebuilds the partitions these versions lie in, then appends one ledger row
    for each gap that held any.  Returns the chosen base versions with a flag
    ``uncovered``; without uncovered versions nothing is written.
    """
    ensure_ledger(spark, ledger)
    ensure_fact(spark, spec, fact)
    base, column = tables[spec.base.table], spec.partition_column
    commit, until = parse_commit_time(spec.commit), utc_literal(now)
    first = base.where(commit <= until).agg(F.min(commit).alias("first")).first()["first"]
    gaps = time_gaps(spark.table(ledger), "file_commit_ts_min", "file_commit_ts_max",
                     F.lit(first).cast("timestamp") - F.expr("INTERVAL 1 SECOND"), until)
    marked = match_time_range(base, commit, freeze(gaps), "gap_start", "gap_end")
    missed = marked.where(F.col("gap_start").isNotNull())
    ranges = freeze(missed.groupBy("gap_start").agg(F.max(commit).alias("last")))
    rows = marked.withColumn("uncovered", F.col("gap_start").isNotNull()).drop("gap_start", "gap_end")
    hours = affected_partitions(missed, spec.partition_key(), column)
    chosen = freeze(spec.base.latest(rows_in_partitions(rows, spec.partition_key(), hours, column)))
    if not ranges.isEmpty():
        overwrite_partitions(build_fact(spec, tables, chosen), fact, [column])
        append(ranges.select(F.col("gap_start").alias("file_commit_ts_min"), F.col("last").alias("file_commit_ts_max"),
                             until.alias("create_ts")), ledger)
    return chosen


def key_places(spec: FactSpec, base: DataFrame, new: Column) -> DataFrame:
    """Each key's partition in a full build without its ``new`` versions (``before``) and with them (``after``).

    Only few columns of the log are read, once; ``renewed`` says whether the
    key has a new version.
    """
    version = F.struct(*[k.expr().alias(f"key_{i}") for i, k in enumerate(spec.base.order)],
                       *[F.col(c).alias(f"prefer_{c}") for c in spec.base.prefer],
                       spec.partition_key().alias("place"))
    placed = spec.partition_key().isNotNull()
    return (base.groupBy(spec.base.key)
            .agg(F.max(F.when(placed & ~new, version)).alias("before"), F.max(F.when(placed, version)).alias("after"),
                 F.max(new).alias("renewed"))
            .select(spec.base.key, F.col("before.place").alias("before"), F.col("after.place").alias("after"), "renewed"))


def refresh_moved(spark: SparkSession, spec: FactSpec, tables: Mapping[str, DataFrame], fact: str, new: Column) -> DataFrame:
    """Bring a fact built without the ``new`` base versions to what a full build with them holds.

    Rewrites the partitions that keys with new versions are in or were in, and
    removes those left without any.  Returns per such partition how many keys
    of the fact were and are placed there, arrived and departed.
    """
    column, key = spec.partition_column, spec.base.key
    places = key_places(spec, tables[spec.base.table], new)
    for child in spec.children:
        if child.required:
            known = tables[child.log.table].select(F.col(child.log.key).alias(key)).distinct()
            places = places.join(known, key, "left_semi")
    places = freeze(places)
    moves = places.select("renewed", F.explode(F.array(
        F.struct(F.col("before").alias(column), F.lit(1).alias("was"), F.col("after").eqNullSafe(F.col("before")).cast("int").alias("is")),
        F.struct(F.col("after").alias(column), F.lit(0).alias("was"), F.lit(1).alias("is")))).alias("m"), "before", "after")
    # A key that stays is one row, not two.
    moves = moves.where(F.col(f"m.{column}").isNotNull() & ((F.col("m.was") == 1) | ~F.col("after").eqNullSafe(F.col("before"))))
    report = freeze(moves.groupBy(F.col(f"m.{column}").alias(column)).agg(
        F.sum("m.was").alias("applications_before"), F.sum("m.is").alias("applications_after"),
        F.sum(F.expr("m.is * (1 - m.was)")).alias("arrived"), F.sum(F.expr("m.was * (1 - m.is)")).alias("departed"),
        F.max("renewed").alias("renewed")).where("renewed").drop("renewed"))
    rows = current_rows(spec, tables[spec.base.table], report.select(column),
                        places.select(key, F.col("after").alias(column)).where(F.col(column).isNotNull()))
    overwrite_partitions(build_fact(spec, tables, freeze(rows)), fact, [column])
    left = [r[0] for r in report.where("applications_after = 0").select(column).collect()]
    if left:
        # The empty key lies in the default partition, which is named NULL.
        names = ", ".join(f"PARTITION ({column} = " + ("'" + k.replace("\\", "\\\\").replace("'", "\\'") + "'" if k else "NULL") + ")"
                          for k in left)
        spark.sql(f"ALTER TABLE {fact} DROP IF EXISTS {names}")
    return report
