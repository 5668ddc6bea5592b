"""Load-range jobs: commit ranges, affected hours, refreshes, trial builds and the ledger.

Unless bounds are passed, a job uses the range of the next load: from the
newest upper bound recorded in ``load_ledger`` to the newest parsed commit of
``credit_application``.  Jobs that write do so into tables of a database
created for the run under the session's checkpoint folder; the input tables
are never changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import hour_key, parse_commit_time
from ledgerloom.jobs import sqltext as q
from ledgerloom.jobs.snapshots import FACT_FULL_BUILD_SQL, fact_sql
from ledgerloom.operators.enrich import bounded_broadcast
from ledgerloom.operators.versions import latest_per_key
from ledgerloom.operators.incremental import (
    affected_partitions, committed_between, high_water_mark, last_load_bound, ledger_bounds, next_load_bounds,
)
from ledgerloom.plans.credit import CREDIT_FACT, FACT_SOURCES
from ledgerloom.plans.fact import build_fact, changed_rows, current_places, current_rows
from ledgerloom.plans.refresh import ensure_fact, refresh, refresh_late_details, refresh_rows, run_time
from ledgerloom.session import freeze, run_database, scratch_dir, use_utc
from ledgerloom.sinks.tables import drop_table, overwrite_partitions
from ledgerloom.sources.tables import read_parquet_table, read_tables


class RefreshStopped(RuntimeError):
    """Raised on purpose to stop a refresh between its fact write and its ledger append."""


def _bounds(spark: SparkSession, folder: str, lo, hi):
    if lo is None and hi is None:
        return next_load_bounds(read_parquet_table(spark, folder, "load_ledger"),
                                read_parquet_table(spark, folder, "credit_application"), "file_commit_timestamp")
    return lo, hi


def versions_in_commit_range(spark: SparkSession, folder: str, lo: dt.datetime | None = None,
                             hi: dt.datetime | None = None) -> DataFrame:
    """Application versions with ``lo < commit <= hi``; repeated rows kept."""
    use_utc(spark)
    lo, hi = _bounds(spark, folder, lo, hi)
    return committed_between(read_parquet_table(spark, folder, "credit_application"), "file_commit_timestamp",
                             lo, hi)


def affected_hour_partitions(spark: SparkSession, folder: str, lo: dt.datetime | None = None,
                             hi: dt.datetime | None = None) -> DataFrame:
    """Distinct hour keys of the versions committed in the range (NULL appears once if present)."""
    use_utc(spark)
    lo, hi = _bounds(spark, folder, lo, hi)
    rows = committed_between(read_parquet_table(spark, folder, "credit_application"), "file_commit_timestamp",
                             lo, hi)
    return affected_partitions(rows, hour_key("cca_timestamp"), "app_ts_dt_hr")


def changed_partition_rows(spark: SparkSession, folder: str, lo: dt.datetime | None = None,
                           hi: dt.datetime | None = None) -> DataFrame:
    """The latest application version among all versions of every hour the range touches."""
    use_utc(spark)
    lo, hi = _bounds(spark, folder, lo, hi)
    return changed_rows(CREDIT_FACT, read_parquet_table(spark, folder, "credit_application"), lo, hi)


def commit_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the newest parsed application commit (far-future stamps count)."""
    use_utc(spark)
    return high_water_mark(read_parquet_table(spark, folder, "credit_application"), "file_commit_timestamp")


def ledger_lower_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The upper bound of every distinct past load."""
    use_utc(spark)
    return ledger_bounds(read_parquet_table(spark, folder, "load_ledger"))


def _run_tables(spark: SparkSession, folder: str, purpose: str) -> tuple[dict, str, str, str]:
    """Inputs, plus a fact and ledger in a new run database (ledger copied from the folder)."""
    tables = read_tables(spark, folder, FACT_SOURCES)
    db = run_database(spark, purpose)
    fact, ledger = f"`{db}`.fact", f"`{db}`.load_ledger"
    read_parquet_table(spark, folder, "load_ledger").write.saveAsTable(ledger)
    ensure_fact(spark, CREDIT_FACT, fact)
    return tables, fact, ledger


def fact_incremental_refresh(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Run the next incremental refresh into an empty fact and return the rows it wrote."""
    use_utc(spark)
    tables, fact, ledger = _run_tables(spark, folder, "refresh")
    refresh(spark, CREDIT_FACT, tables, fact, ledger, now)
    return spark.table(fact)


def late_detail_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the hours of applications whose decision, fraud detail or scorecard arrived since the last load.

    Returns the decided applications of the rebuilt hours with the values that
    such a row can change, and whether one did arrive for them.
    """
    use_utc(spark)
    tables, fact, ledger = _run_tables(spark, folder, "details")
    changed = refresh_late_details(spark, CREDIT_FACT, tables, fact, last_load_bound(spark.table(ledger)))
    # A code listed twice repeats fact rows; the default partition holds the empty hour key.
    rows = spark.table(fact).select(
        "cca_app_num", F.coalesce("app_ts_dt_hr", F.lit("")).alias("app_ts_dt_hr"),
        "ccd_status", "blended_score_app", "final_score").distinct()
    return (rows.join(changed.withColumn("changed", F.lit(True)), "cca_app_num", "left")
            .select("cca_app_num", "app_ts_dt_hr", F.coalesce("changed", F.lit(False)).alias("changed"),
                    "ccd_status", "blended_score_app", "final_score"))


def load_ledger_record(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Refresh, then return the ledger: past rows unchanged plus ``(lo, hi, now)`` when ``hi`` is after ``lo``."""
    use_utc(spark)
    tables, fact, ledger = _run_tables(spark, folder, "ledger")
    refresh(spark, CREDIT_FACT, tables, fact, ledger, now)
    return spark.table(ledger)


def refresh_rerun_after_stop(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Stop a refresh after its fact write, rerun it with the same run time, return the ledger.

    The rerun repeats the refresh, so the range is recorded once and the fact
    equals one clean run.
    """
    use_utc(spark)
    now = run_time(now)
    tables, fact, ledger = _run_tables(spark, folder, "rerun")

    def stop():
        raise RefreshStopped("stopped after the fact write")

    try:
        refresh(spark, CREDIT_FACT, tables, fact, ledger, now, after_fact_written=stop)
    except RefreshStopped:
        pass
    refresh(spark, CREDIT_FACT, tables, fact, ledger, now)
    return spark.table(ledger)


def fact_trial_build(spark: SparkSession, folder: str, lo: dt.datetime | None = None,
                     hi: dt.datetime | None = None) -> DataFrame:
    """Build a range into a throwaway fact table and report rows per hour partition.

    The trial table is dropped before and after the build; the real fact and
    ledger are not touched.  The per-partition counts are written next to the
    run's scratch files and returned from there.
    """
    use_utc(spark)
    lo, hi = _bounds(spark, folder, lo, hi)
    tables = read_tables(spark, folder, FACT_SOURCES)
    db = run_database(spark, "trial")
    trial = f"`{db}`.fact_trial"
    drop_table(spark, trial)
    ensure_fact(spark, CREDIT_FACT, trial)
    overwrite_partitions(refresh_rows(CREDIT_FACT, tables, lo, hi), trial, ["app_ts_dt_hr"])
    summary_path = scratch_dir(spark, "trial-summary")
    # Only the partition column is read back.  The table's default partition
    # holds the empty hour key (NULL keys are never built), so it reports as ''.
    (spark.table(trial).groupBy(F.coalesce(F.col("app_ts_dt_hr"), F.lit("")).alias("app_ts_dt_hr"))
     .agg(F.count(F.lit(1)).alias("rows"))
     .write.parquet(summary_path))
    drop_table(spark, trial)
    return spark.read.parquet(summary_path)


def incremental_vs_full_diff(spark: SparkSession, folder: str) -> DataFrame:
    """(application, hour) pairs on exactly one side of refresh-versus-full-build, in the refreshed hours.

    The full build is needed only where it lands in a refreshed hour.  Each
    key's hour there is found from few columns of the whole log, and only the
    refreshed hours are read whole.
    """
    use_utc(spark)
    lo, hi = _bounds(spark, folder, None, None)
    tables = read_tables(spark, folder, FACT_SOURCES)
    if hi is None or (lo is not None and hi <= lo):
        return spark.createDataFrame([], "cca_app_num string, app_ts_dt_hr string, side string")
    pairs = ["cca_app_num", "app_ts_dt_hr"]
    spec = CREDIT_FACT
    inc = refresh_rows(spec, tables, lo, hi).select(*pairs).distinct()
    apps = tables["credit_application"]
    touched = bounded_broadcast(
        affected_partitions(committed_between(apps, spec.commit, lo, hi), spec.partition_key(),
                            spec.partition_column).where(F.col(spec.partition_column).isNotNull()))
    full_base = current_rows(spec, apps, touched, current_places(spec, apps))
    full = build_fact(spec, tables, freeze(full_base)).select(*pairs).distinct()
    inc_only = inc.join(full, pairs, "left_anti").withColumn("side", F.lit("incremental_only"))
    full_only = full.join(inc, pairs, "left_anti").withColumn("side", F.lit("full_only"))
    return inc_only.unionByName(full_only)


def fact_partition_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour partition: the last recorded load whose commit range touched it, and how many
    application versions that load brought into it.

    Each distinct ledger run ``(lo, hi]`` is matched to the versions committed
    in it.  Runs are few, so they are expanded into the commit hours they span
    (clipped to the commits present) and broadcast behind a row-count bound;
    versions then join them on their commit hour, an equality, before the
    exact range test.  The latest run per partition is chosen by run time.
    """
    use_utc(spark)
    apps = read_parquet_table(spark, folder, "credit_application")
    ledger = read_parquet_table(spark, folder, "load_ledger").dropDuplicates(
        ["file_commit_ts_min", "file_commit_ts_max", "create_ts"])
    commit = parse_commit_time("file_commit_timestamp")
    span = apps.agg(F.min(commit).alias("first"), F.max(commit).alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], "app_ts_dt_hr string, file_commit_ts_min timestamp, "
                                         "file_commit_ts_max timestamp, create_ts timestamp, versions bigint")
    hour = F.date_trunc("hour", F.col("__commit"))
    start = F.date_trunc("hour", F.greatest("file_commit_ts_min", F.lit(span["first"]).cast("timestamp")))
    stop = F.date_trunc("hour", F.least("file_commit_ts_max", F.lit(span["last"]).cast("timestamp")))
    runs = bounded_broadcast(
        ledger.where(start <= stop)
        .withColumn("__hour", F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 HOUR")))))
    versions = (apps.select(hour_key("cca_timestamp").alias("app_ts_dt_hr"), commit.alias("__commit"))
                .where(F.col("__commit").isNotNull() & F.col("app_ts_dt_hr").isNotNull())
                .withColumn("__hour", hour))
    matched = (versions.join(runs, "__hour")
               .where((F.unix_timestamp("__commit") > F.unix_timestamp("file_commit_ts_min"))
                      & (F.unix_timestamp("__commit") <= F.unix_timestamp("file_commit_ts_max"))))
    per_run = (matched.groupBy("app_ts_dt_hr", "file_commit_ts_min", "file_commit_ts_max", "create_ts")
               .agg(F.count(F.lit(1)).alias("versions")))
    # The latest run per partition; repeated run times fall back to the greater range.
    return latest_per_key(per_run, ["app_ts_dt_hr"], ["create_ts", "file_commit_ts_max", "file_commit_ts_min"])


# Reference SQL (DuckDB).  Bounds are the next load's range, computed in SQL.

_LO = f"(SELECT max({q.utc('file_commit_ts_max')}) FROM load_ledger)"
_HI = f"(SELECT max({q.commit_time('file_commit_timestamp')}) FROM credit_application)"
_IN_RANGE = (f"{q.commit_time('file_commit_timestamp')} > {_LO} AND "
             f"{q.commit_time('file_commit_timestamp')} <= {_HI}")

VERSIONS_IN_COMMIT_RANGE_SQL = f"SELECT * FROM credit_application WHERE {_IN_RANGE}"

AFFECTED_HOUR_PARTITIONS_SQL = (f"SELECT DISTINCT {q.hour_key('cca_timestamp')} AS app_ts_dt_hr "
                                f"FROM credit_application WHERE {_IN_RANGE}")

CHANGED_PARTITION_ROWS_SQL = f"""
WITH hours AS ({AFFECTED_HOUR_PARTITIONS_SQL}),
     cand AS (SELECT a.*, {q.hour_key('a.cca_timestamp')} AS app_ts_dt_hr FROM credit_application a
              WHERE {q.hour_key('a.cca_timestamp')} IN (SELECT app_ts_dt_hr FROM hours WHERE app_ts_dt_hr IS NOT NULL))
{q.latest("cand", "cca_app_num", q.APPLICATION_ORDER, [])}
"""

COMMIT_HIGH_WATER_MARK_SQL = f"SELECT {_HI} AS file_commit_ts"

LEDGER_LOWER_BOUNDS_SQL = (f"SELECT {q.utc('file_commit_ts_max')} AS file_commit_ts FROM "
                           f"(SELECT DISTINCT * FROM load_ledger)")


# An empty hour key is stored in the table's default partition and reads back as NULL.
FACT_INCREMENTAL_REFRESH_SQL = (f"SELECT * REPLACE (nullif(app_ts_dt_hr, '') AS app_ts_dt_hr) "
                                f"FROM ({fact_sql(CHANGED_PARTITION_ROWS_SQL)})")

FACT_TRIAL_BUILD_SQL = (f"SELECT app_ts_dt_hr, count(*) AS rows FROM ({fact_sql(CHANGED_PARTITION_ROWS_SQL)}) "
                        "GROUP BY app_ts_dt_hr")

LATE_DETAIL_REFRESH_SQL = f"""
WITH changed AS ({" UNION ".join(
    f"SELECT {key} AS k FROM {table} WHERE {_LO} IS NULL OR {q.commit_time('file_commit_timestamp')} > {_LO}"
    for table, key in (("credit_decision", "ccd_app_num"), ("credit_app_fraud_dtl", "app_num"), ("scorecard", "app_num")))}),
     f AS ({FACT_FULL_BUILD_SQL})
SELECT DISTINCT cca_app_num, app_ts_dt_hr, cca_app_num IN (SELECT k FROM changed) AS changed,
       ccd_status, blended_score_app, final_score
FROM f WHERE app_ts_dt_hr IN (
  SELECT {q.hour_key('cca_timestamp')} FROM
    ({q.latest("credit_application", "cca_app_num", q.APPLICATION_ORDER, [], where=q.hour_key("cca_timestamp") + " IS NOT NULL")})
  WHERE cca_app_num IN (SELECT k FROM changed))
"""

INCREMENTAL_VS_FULL_DIFF_SQL = f"""
WITH inc AS (SELECT DISTINCT cca_app_num, app_ts_dt_hr FROM ({fact_sql(CHANGED_PARTITION_ROWS_SQL)})),
     hours AS ({AFFECTED_HOUR_PARTITIONS_SQL}),
     ful AS (SELECT DISTINCT cca_app_num, app_ts_dt_hr FROM ({FACT_FULL_BUILD_SQL})
             WHERE app_ts_dt_hr IN (SELECT app_ts_dt_hr FROM hours WHERE app_ts_dt_hr IS NOT NULL))
SELECT *, 'incremental_only' AS side FROM (SELECT * FROM inc EXCEPT SELECT * FROM ful)
UNION ALL
SELECT *, 'full_only' AS side FROM (SELECT * FROM ful EXCEPT SELECT * FROM inc)
"""

FACT_PARTITION_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT {q.utc('file_commit_ts_min')} AS file_commit_ts_min,
                           {q.utc('file_commit_ts_max')} AS file_commit_ts_max, {q.utc('create_ts')} AS create_ts
           FROM load_ledger),
     v AS (SELECT {q.hour_key('cca_timestamp')} AS app_ts_dt_hr, {q.commit_time('file_commit_timestamp')} AS c
           FROM credit_application),
     r AS (SELECT v.app_ts_dt_hr, l.file_commit_ts_min, l.file_commit_ts_max, l.create_ts, count(*) AS versions
           FROM v JOIN l ON v.c > l.file_commit_ts_min AND v.c <= l.file_commit_ts_max
           WHERE v.app_ts_dt_hr IS NOT NULL AND v.c IS NOT NULL GROUP BY ALL)
SELECT app_ts_dt_hr, file_commit_ts_min, file_commit_ts_max, create_ts, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY app_ts_dt_hr ORDER BY create_ts DESC NULLS LAST,
                               file_commit_ts_max DESC NULLS LAST, file_commit_ts_min DESC NULLS LAST) AS rn FROM r)
WHERE rn = 1
"""
