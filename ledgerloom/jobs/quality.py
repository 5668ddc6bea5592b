"""Data-quality jobs: keys, codes, repeats, unparsable times, late and future commits, ledger gaps."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import hour_key, parse_business_time, parse_commit_time
from ledgerloom.jobs import sqltext as q
from ledgerloom.operators.checks import (
    after_time, duplicate_measure, late_versions, ledger_gaps, lookup_misses, orphan_keys, repeated_codes,
    text_versus_number_top, unparsable_values, versions_in_hours,
)
from ledgerloom.plans.credit import APPLICATION_LOG
from ledgerloom.schemas import BUSINESS_TIME_FORMAT, COMMIT_TIME_FORMAT
from ledgerloom.session import run_database, use_utc
from ledgerloom.sinks.tables import save_new
from ledgerloom.sources.tables import read_parquet_table, read_tables

# Child change logs and their key column.
CHILD_LOGS = (("credit_decision", "ccd_app_num"), ("credit_app_fraud_dtl", "app_num"), ("scorecard", "app_num"))
CHANGE_LOGS = (("credit_application", "cca_app_num"),) + CHILD_LOGS


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def undecided_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with an hour key but no decision row, with the hour of their latest such version."""
    use_utc(spark)
    t = read_tables(spark, folder, ["credit_application", "credit_decision"])
    decided = t["credit_decision"].select(F.col("ccd_app_num").alias("cca_app_num")).distinct()
    apps = (t["credit_application"].where(hour_key("cca_timestamp").isNotNull())
            .join(decided, "cca_app_num", "left_anti"))
    return APPLICATION_LOG.latest(apps).select("cca_app_num", hour_key("cca_timestamp").alias("app_ts_dt_hr"))


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child-log keys that equal no application number exactly, with their row counts."""
    t = read_tables(spark, folder, ["credit_application"] + [n for n, _ in CHILD_LOGS])
    return _union(orphan_keys(t[name], key, t["credit_application"], "cca_app_num", name)
                  for name, key in CHILD_LOGS)


def lookup_code_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used by applications and decisions that their lookups do not list."""
    t = read_tables(spark, folder, ["credit_application", "credit_decision", "cca_status", "ccd_reason",
                                    "ccd_credit_class"])
    return _union([
        lookup_misses(t["credit_application"], "cca_status", t["cca_status"], "cca_status", "cca_status"),
        lookup_misses(t["credit_decision"], "ccd_reason", t["ccd_reason"], "ccd_reason", "ccd_reason"),
        lookup_misses(t["credit_decision"], "ccd_credit_class_s", t["ccd_credit_class"], "ccd_credit_class",
                      "ccd_credit_class"),
    ])


def duplicate_lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes listed more than once in a code lookup (each listing multiplies fact rows)."""
    names = {"cca_status": "cca_status", "ccd_reason": "ccd_reason", "ccd_credit_class": "ccd_credit_class"}
    t = read_tables(spark, folder, names)
    return _union(repeated_codes(t[n], k, n) for n, k in names.items())


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each change log."""
    t = read_tables(spark, folder, [n for n, _ in CHANGE_LOGS])
    return _union(duplicate_measure(t[n], n) for n, _ in CHANGE_LOGS)


TIME_CHECKS = {
    "cca_timestamp": BUSINESS_TIME_FORMAT,
    "row_created": BUSINESS_TIME_FORMAT,
    "row_updated": BUSINESS_TIME_FORMAT,
    "file_commit_timestamp": COMMIT_TIME_FORMAT,
}


def unparsable_time_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Application time texts that are present but do not parse, written to their own table."""
    use_utc(spark)
    apps = read_parquet_table(spark, folder, "credit_application")
    bad = unparsable_values(apps, TIME_CHECKS, ["ing_primary_key", "cca_app_num"])
    table = f"`{run_database(spark, 'quarantine')}`.unparsable_times"
    save_new(bad, table)
    return spark.table(table)


def keys_moving_between_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose versions fall in two or more hour partitions."""
    apps = read_parquet_table(spark, folder, "credit_application")
    return versions_in_hours(apps, "cca_app_num", hour_key("cca_timestamp"))


def sequence_text_vs_number(spark: SparkSession, folder: str) -> DataFrame:
    """Decision keys whose top sequence number differs as text and as a number."""
    return text_versus_number_top(read_parquet_table(spark, folder, "credit_decision"), "ccd_app_num",
                                  "ccd_seq_num")


def late_arriving_versions(spark: SparkSession, folder: str, limit_hours: float = 24.0) -> DataFrame:
    """Application versions committed more than ``limit_hours`` after their row update."""
    use_utc(spark)
    apps = read_parquet_table(spark, folder, "credit_application")
    return late_versions(apps, parse_business_time("row_updated"), parse_commit_time("file_commit_timestamp"),
                         limit_hours, ["ing_primary_key", "cca_app_num"])


def future_commit_stamps(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Change-log rows whose commit stamp lies after the run time (the current time by default)."""
    use_utc(spark)
    t = read_tables(spark, folder, [n for n, _ in CHANGE_LOGS])
    when = F.current_timestamp() if now is None else now
    return _union(after_time(t[n], k, parse_commit_time("file_commit_timestamp"), when, n) for n, k in CHANGE_LOGS)


def late_files(spark: SparkSession, folder: str, limit_hours: float = 24.0) -> DataFrame:
    """Per landed file: versions, commit range, and how many versions it delivered late.

    A version is late when its commit is more than ``limit_hours`` after its
    row update (both parsed strictly); files with late versions are the ones
    an incremental load bounded by commit time can skip past.
    """
    use_utc(spark)
    apps = read_parquet_table(spark, folder, "credit_application")
    commit = parse_commit_time("file_commit_timestamp")
    delay = (F.unix_timestamp(commit) - F.unix_timestamp(parse_business_time("row_updated"))) / F.lit(3600.0)
    return (apps.groupBy("ing_file_name")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(commit).alias("first_commit"), F.max(commit).alias("last_commit"),
                 F.count(F.when(delay > F.lit(float(limit_hours)), True)).alias("late_versions"),
                 F.max(delay).alias("max_delay_hours")))


def ledger_chain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger runs that continue no earlier run, and runs that repeat another run's range."""
    use_utc(spark)
    return ledger_gaps(read_parquet_table(spark, folder, "load_ledger"))


# Reference SQL (DuckDB).

UNDECIDED_APPLICATIONS_SQL = f"""
WITH v AS (SELECT * FROM credit_application a
           WHERE {q.hour_key('a.cca_timestamp')} IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM credit_decision d WHERE d.ccd_app_num = a.cca_app_num))
SELECT cca_app_num, {q.hour_key('cca_timestamp')} AS app_ts_dt_hr
FROM ({q.latest('v', 'cca_app_num', q.APPLICATION_ORDER, [])})
"""

ORPHAN_CHILD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS source, {k} AS app_num, count(*) AS rows FROM {n} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM credit_application a WHERE a.cca_app_num = c.{k}) GROUP BY {k}"
    for n, k in CHILD_LOGS)

LOOKUP_CODE_MISSES_SQL = " UNION ALL ".join(
    f"SELECT '{lk}' AS lookup, {c} AS code, count(*) AS rows FROM {src} s WHERE {c} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {lk} d WHERE d.{dk} = s.{c}) GROUP BY {c}"
    for src, c, lk, dk in [("credit_application", "cca_status", "cca_status", "cca_status"),
                           ("credit_decision", "ccd_reason", "ccd_reason", "ccd_reason"),
                           ("credit_decision", "ccd_credit_class_s", "ccd_credit_class", "ccd_credit_class")])

DUPLICATE_LOOKUP_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS lookup, {n} AS code, count(*) AS listings FROM {n} GROUP BY {n} HAVING count(*) >= 2"
    for n in ["cca_status", "ccd_reason", "ccd_credit_class"])

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS source, (SELECT count(*) FROM {n}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeated"
    for n, _ in CHANGE_LOGS)

UNPARSABLE_TIME_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT ing_primary_key, cca_app_num, '{c}' AS \"column\", {c} AS raw FROM credit_application "
    f"WHERE {c} IS NOT NULL AND {(q.commit_time(c) if c == 'file_commit_timestamp' else q.business_time(c))} IS NULL"
    for c in TIME_CHECKS)

KEYS_MOVING_BETWEEN_HOURS_SQL = f"""
SELECT cca_app_num, count(DISTINCT h) AS hours, min(h) AS first_hour, max(h) AS last_hour
FROM (SELECT cca_app_num, {q.hour_key('cca_timestamp')} AS h FROM credit_application) WHERE h IS NOT NULL
GROUP BY cca_app_num HAVING count(DISTINCT h) >= 2
"""

SEQUENCE_TEXT_VS_NUMBER_SQL = """
WITH s AS (SELECT ccd_app_num, ccd_seq_num,
                  CASE WHEN regexp_full_match(trim(ccd_seq_num), '[+-]?[0-9]+')
                       THEN CAST(trim(ccd_seq_num) AS DECIMAL(38,0)) END AS n
           FROM credit_decision WHERE ccd_seq_num IS NOT NULL),
     t AS (SELECT ccd_app_num, max(ccd_seq_num) AS top_text,
                  (max(struct_pack(n := n, t := ccd_seq_num)) FILTER (WHERE n IS NOT NULL)).t AS top_number
           FROM s GROUP BY ccd_app_num)
SELECT * FROM t WHERE top_number IS NOT NULL AND top_text <> top_number
"""

LATE_ARRIVING_VERSIONS_SQL = f"""
SELECT * FROM (
  SELECT ing_primary_key, cca_app_num, {q.business_time('row_updated')} AS row_updated,
         {q.commit_time('file_commit_timestamp')} AS commit_ts,
         (epoch({q.commit_time('file_commit_timestamp')}) - epoch({q.business_time('row_updated')})) / 3600.0
             AS delay_hours
  FROM credit_application) WHERE delay_hours > 24
"""

FUTURE_COMMIT_STAMPS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{n}' AS source, {k} AS app_num, {q.commit_time('file_commit_timestamp')} AS commit_ts "
    f"FROM {n}) WHERE commit_ts > now()::TIMESTAMP"
    for n, k in CHANGE_LOGS)

LEDGER_CHAIN_GAPS_SQL = f"""
WITH l AS (SELECT DISTINCT {q.utc('file_commit_ts_min')} AS file_commit_ts_min,
                           {q.utc('file_commit_ts_max')} AS file_commit_ts_max,
                           {q.utc('create_ts')} AS create_ts FROM load_ledger)
SELECT *, 'gap' AS issue FROM l
WHERE file_commit_ts_min NOT IN (SELECT file_commit_ts_max FROM l)
  AND file_commit_ts_min <> (SELECT min(file_commit_ts_min) FROM l)
UNION ALL
SELECT l.*, 'repeated_range' AS issue FROM l
WHERE (SELECT count(*) FROM l l2 WHERE l2.file_commit_ts_min = l.file_commit_ts_min
                                   AND l2.file_commit_ts_max = l.file_commit_ts_max) > 1
"""

LATE_FILES_SQL = f"""
SELECT ing_file_name, count(*) AS versions, min(c) AS first_commit, max(c) AS last_commit,
       count(*) FILTER (WHERE d > 24) AS late_versions, max(d) AS max_delay_hours
FROM (SELECT ing_file_name, {q.commit_time('file_commit_timestamp')} AS c,
             (epoch({q.commit_time('file_commit_timestamp')}) - epoch({q.business_time('row_updated')})) / 3600.0 AS d
      FROM credit_application)
GROUP BY ing_file_name
"""
