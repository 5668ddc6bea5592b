"""Jobs that mend or extend what past loads left, without a rebuild from the start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import hour_key, parse_commit_time, utc_literal
from ledgerloom.jobs import sqltext as q
from ledgerloom.operators.incremental import last_load_bound
from ledgerloom.plans.credit import CREDIT_FACT, FACT_SOURCES
from ledgerloom.plans.fact import build_fact
from ledgerloom.plans.refresh import ensure_fact, run_time
from ledgerloom.plans.repair import load_uncovered, refresh_moved
from ledgerloom.session import freeze, run_database, use_utc
from ledgerloom.sinks.tables import ensure_table, overwrite_partitions
from ledgerloom.sources.tables import read_landed_table, read_parquet_table, read_tables


def uncovered_commit_load(spark: SparkSession, folder: str, ledger_rows: DataFrame, now: dt.datetime | None = None,
                          database: str | None = None) -> DataFrame:
    """Load every application version that none of ``ledger_rows`` covers, and record the missing ranges.

    Returns the decided applications of the rebuilt hours, with the version
    that counts there and whether it was one of the uncovered.  The fact and
    the ledger are kept in ``database``, by default one for this run; a second
    run there with the same ``now`` writes nothing.
    """
    use_utc(spark)
    db = database or run_database(spark, "uncovered")
    fact, ledger = f"`{db}`.fact", f"`{db}`.load_ledger"
    if not spark.catalog.tableExists(ledger):
        ledger_rows.write.saveAsTable(ledger)
    tables = read_tables(spark, folder, FACT_SOURCES)
    chosen = load_uncovered(spark, CREDIT_FACT, tables, fact, ledger, run_time(now))
    stored = read_landed_table(spark, fact).select("cca_app_num", "ccd_status").distinct()
    return (chosen.join(stored, "cca_app_num")
            .select("cca_app_num", hour_key("cca_timestamp").alias("app_ts_dt_hr"), "ing_primary_key", "uncovered", "ccd_status"))


def _committed_after_last_load(spark: SparkSession, folder: str):
    """Whether a version was committed after the newest recorded load; each is, if none is recorded."""
    lo = last_load_bound(read_parquet_table(spark, folder, "load_ledger"))
    commit = parse_commit_time("file_commit_timestamp")
    return F.lit(True) if lo is None else F.coalesce(commit > utc_literal(lo), F.lit(False))


def moved_application_refresh(spark: SparkSession, folder: str, fact: str | None = None) -> DataFrame:
    """Refresh a fact so that it equals a full build, without stale rows of applications that moved to another hour.

    The fact is first built from the versions that past loads covered.  Returns
    per rewritten hour the applications before and after, arrived and departed.
    """
    use_utc(spark)
    tables, new = read_tables(spark, folder, FACT_SOURCES), _committed_after_last_load(spark, folder)
    fact = fact or f"`{run_database(spark, 'moved')}`.fact"
    ensure_fact(spark, CREDIT_FACT, fact)
    log = CREDIT_FACT.base.table
    loaded = build_fact(CREDIT_FACT, {**tables, log: tables[log].where(~new)})
    overwrite_partitions(loaded, fact, [CREDIT_FACT.partition_column])
    return refresh_moved(spark, CREDIT_FACT, tables, fact, new)


#: Sketches of 2**14 registers estimate within about 0.8 % of the exact count, standard error.
SKETCH_SIZE = 14
ROLLUP_COLUMNS = "cca_market string, applications binary, app_ts_dt_hr string"


def update_rollup(versions: DataFrame, table: str) -> None:
    """Take application versions into the stored summaries, one per market and hour.

    Only the hours of these versions are rewritten: a sketch of the new
    application numbers is merged into the stored one.  Versions taken in twice
    change nothing.
    """
    spark, keys = versions.sparkSession, ["cca_market", "app_ts_dt_hr"]
    ensure_table(spark, table, ROLLUP_COLUMNS, ["app_ts_dt_hr"], "parquet")
    new = freeze(versions.withColumn("app_ts_dt_hr", hour_key("cca_timestamp")).where(F.col("app_ts_dt_hr").isNotNull())
                 .groupBy(*keys).agg(F.hll_sketch_agg("cca_app_num", SKETCH_SIZE).alias("applications")))
    stored = stored_rollup(spark, table).join(new.select("app_ts_dt_hr").distinct(), "app_ts_dt_hr", "left_semi")
    merged = new.unionByName(stored).groupBy(*keys).agg(F.hll_union_agg("applications").alias("applications"))
    overwrite_partitions(freeze(merged), table, ["app_ts_dt_hr"])


def stored_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The summaries of ``table``; its default partition holds the empty hour key."""
    return read_landed_table(spark, table).withColumn("app_ts_dt_hr", F.coalesce("app_ts_dt_hr", F.lit("")))


def distinct_applications_rollup(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Estimated distinct applications per market and day, and per market over all days (app_day NULL).

    What past loads covered is summarised first, then everything since is taken
    in as a later load.  Days and totals come from the stored summaries alone.
    """
    use_utc(spark)
    table = table or f"`{run_database(spark, 'rollup')}`.applications_by_hour"
    log, new = read_parquet_table(spark, folder, "credit_application"), _committed_after_last_load(spark, folder)
    # Versions without a readable commit time belong to no load before.
    covered = ~new & parse_commit_time("file_commit_timestamp").isNotNull()
    for part in (log.where(covered), log.where(~covered)):
        update_rollup(part, table)
    hours = stored_rollup(spark, table).withColumn("app_day", F.substring("app_ts_dt_hr", 1, 8))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("applications")).cast("double").alias("applications")
    return hours.groupBy("cca_market", "app_day").agg(estimate).unionByName(
        hours.groupBy("cca_market").agg(estimate).select("cca_market", F.lit(None).cast("string").alias("app_day"), "applications"))


# Reference SQL (DuckDB).

_NEW = (f"coalesce({q.commit_time('file_commit_timestamp')} > (SELECT max({q.utc('file_commit_ts_max')}) FROM load_ledger), "
        "(SELECT count(*) = 0 FROM load_ledger))")
_PLACED = q.hour_key("cca_timestamp") + " IS NOT NULL AND cca_app_num IN (SELECT ccd_app_num FROM credit_decision)"

MOVED_APPLICATION_REFRESH_SQL = f"""
WITH b AS (SELECT cca_app_num AS k, {q.hour_key("cca_timestamp")} AS h FROM
           ({q.latest("credit_application", "cca_app_num", q.APPLICATION_ORDER, [], where=f"{_PLACED} AND NOT {_NEW}")})),
     a AS (SELECT cca_app_num AS k, {q.hour_key("cca_timestamp")} AS h FROM
           ({q.latest("credit_application", "cca_app_num", q.APPLICATION_ORDER, [], where=_PLACED)})),
     p AS (SELECT * FROM b UNION ALL SELECT * FROM a),
     hours AS (SELECT DISTINCT h FROM p WHERE k IN (SELECT cca_app_num FROM credit_application WHERE {_NEW}))
SELECT h AS app_ts_dt_hr, (SELECT count(*) FROM b WHERE b.h = hours.h) AS applications_before,
       (SELECT count(*) FROM a WHERE a.h = hours.h) AS applications_after,
       (SELECT count(*) FROM a WHERE a.h = hours.h AND (k, h) NOT IN (SELECT (k, h) FROM b)) AS arrived,
       (SELECT count(*) FROM b WHERE b.h = hours.h AND (k, h) NOT IN (SELECT (k, h) FROM a)) AS departed
FROM hours
"""

DISTINCT_APPLICATIONS_SQL = f"""
WITH v AS (SELECT cca_market, substr({q.hour_key("cca_timestamp")}, 1, 8) AS app_day, cca_app_num FROM credit_application
           WHERE cca_timestamp IS NOT NULL)
SELECT cca_market, app_day, count(DISTINCT cca_app_num) AS applications FROM v GROUP BY ALL
UNION ALL SELECT cca_market, NULL, count(DISTINCT cca_app_num) FROM v GROUP BY ALL
"""
