"""Current-state snapshots of the change logs and the full fact build.

Each job takes a session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import hour_key, normalize_time, number_or, parse_business_time, parse_commit_time, prefix
from ledgerloom.jobs import sqltext as q
from ledgerloom.operators.enrich import lookup
from ledgerloom.plans.credit import (
    APPLICATION_LOG, CREDIT_FACT, DECISION_LOG, FACT_PROJECTION, FACT_SOURCES, FRAUD_LOG, SCORECARD_LOG,
)
from ledgerloom.plans.fact import build_fact
from ledgerloom.schemas import APPLICATION_FIELDS, DECISION_FIELDS, FRAUD_FIELDS, SCORECARD_FIELDS
from ledgerloom.session import use_utc
from ledgerloom.sources.tables import read_parquet_table, read_tables
from ledgerloom.sinks.tables import preview


def latest_application(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every application: greatest row updated, then commit."""
    use_utc(spark)
    return APPLICATION_LOG.latest(read_parquet_table(spark, folder, "credit_application"))


def latest_decision(spark: SparkSession, folder: str) -> DataFrame:
    """The current decision of every application (sequence number compared as text first)."""
    use_utc(spark)
    return DECISION_LOG.latest(read_parquet_table(spark, folder, "credit_decision"))


def latest_fraud_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The current fraud detail of every application, ordered by row creation first."""
    use_utc(spark)
    return FRAUD_LOG.latest(read_parquet_table(spark, folder, "credit_app_fraud_dtl"))


def latest_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The current scorecard: business update time, falling back to row updated only when NULL."""
    use_utc(spark)
    return SCORECARD_LOG.latest(read_parquet_table(spark, folder, "scorecard"))


def fact_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """All 86 fact columns for every partition, built from the four logs and three lookups."""
    use_utc(spark)
    return build_fact(CREDIT_FACT, read_tables(spark, folder, FACT_SOURCES))


def current_decision_per_application(spark: SparkSession, folder: str) -> DataFrame:
    """The current decision on each application, with its status description.

    The latest application among versions that have an hour key joins its
    latest decision (inner) and the status lookup (left; repeated codes repeat
    rows).
    """
    use_utc(spark)
    t = read_tables(spark, folder, ["credit_application", "credit_decision", "cca_status"])
    apps = t["credit_application"].where(hour_key("cca_timestamp").isNotNull())
    apps = APPLICATION_LOG.latest(apps, ["cca_app_num", "cca_status", "cca_timestamp"])
    dec = DECISION_LOG.latest(t["credit_decision"],
                              ["ccd_app_num", "ccd_seq_num", "ccd_status", "ccd_reason", "ccd_timestamp"])
    out = apps.join(dec, F.col("cca_app_num") == F.col("ccd_app_num"), "inner")
    out = lookup(out, t["cca_status"], "cca_status", "cca_status", ["cca_status_desc"])
    return out.select(
        "cca_app_num", "cca_status", "cca_status_desc",
        hour_key("cca_timestamp").alias("app_ts_dt_hr"),
        parse_business_time("cca_timestamp").alias("cca_timestamp"),
        "ccd_seq_num", "ccd_status", "ccd_reason",
        parse_business_time("ccd_timestamp").alias("ccd_timestamp"),
    )


def application_value_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Every application version's text values in the fact's typed forms."""
    use_utc(spark)
    apps = read_parquet_table(spark, folder, "credit_application")
    return apps.select(
        "ing_primary_key", "cca_app_num",
        parse_business_time("cca_timestamp").alias("cca_ts"),
        normalize_time("cca_timestamp").alias("cca_ts_text"),
        hour_key("cca_timestamp").alias("app_ts_dt_hr"),
        parse_commit_time("file_commit_timestamp").alias("commit_ts"),
        number_or("cca_num_of_phones").alias("phones"),
        prefix("cca_zip", 5).alias("zip5"),
    )


def landed_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty application rows first by ingest key, a repeatable quick look."""
    apps = read_parquet_table(spark, folder, "credit_application")
    return preview(apps, 20, ["ing_primary_key"])


# Reference SQL over the same tables (DuckDB), used by the tests.

LATEST_APPLICATION_SQL = q.latest("credit_application", "cca_app_num", q.APPLICATION_ORDER, [])
LATEST_DECISION_SQL = q.latest("credit_decision", "ccd_app_num", q.DECISION_ORDER, DECISION_FIELDS)
LATEST_FRAUD_DETAIL_SQL = q.latest("credit_app_fraud_dtl", "app_num", q.FRAUD_ORDER, FRAUD_FIELDS)
LATEST_SCORECARD_SQL = q.latest("scorecard", "app_num", q.SCORECARD_ORDER, SCORECARD_FIELDS)

CURRENT_DECISION_SQL = f"""
WITH a AS ({q.latest("credit_application", "cca_app_num", q.APPLICATION_ORDER, [],
                     where=q.hour_key("cca_timestamp") + " IS NOT NULL")}),
     d AS ({q.latest("credit_decision", "ccd_app_num", q.DECISION_ORDER, ["ccd_reason"])})
SELECT a.cca_app_num, a.cca_status, s.cca_status_desc, {q.hour_key("a.cca_timestamp")} AS app_ts_dt_hr,
       {q.business_time("a.cca_timestamp")} AS cca_timestamp, d.ccd_seq_num, d.ccd_status, d.ccd_reason,
       {q.business_time("d.ccd_timestamp")} AS ccd_timestamp
FROM a JOIN d ON a.cca_app_num = d.ccd_app_num
LEFT JOIN cca_status s ON a.cca_status = s.cca_status
"""

APPLICATION_VALUE_CONVERSIONS_SQL = f"""
SELECT ing_primary_key, cca_app_num,
       {q.business_time("cca_timestamp")} AS cca_ts,
       strftime({q.business_time("cca_timestamp")}, '%Y-%m-%d %H:%M:%S') AS cca_ts_text,
       {q.hour_key("cca_timestamp")} AS app_ts_dt_hr,
       {q.commit_time("file_commit_timestamp")} AS commit_ts,
       coalesce(CASE WHEN regexp_full_match(trim(cca_num_of_phones),
                     '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(cca_num_of_phones) AS DOUBLE) END, 0.0) AS phones,
       substr(cca_zip, 1, 5) AS zip5
FROM credit_application
"""

LANDED_TABLE_PREVIEW_SQL = "SELECT * FROM credit_application ORDER BY ing_primary_key LIMIT 20"


def _fact_select_sql() -> str:
    """The fact projection over a joined row, as SQL."""
    derived = {
        "cca_timestamp": q.business_time("a.cca_timestamp"),
        "cca_num_of_phones": ("coalesce(CASE WHEN regexp_full_match(trim(a.cca_num_of_phones), "
                              "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                              "THEN try_cast(trim(a.cca_num_of_phones) AS DOUBLE) END, 0.0)"),
        "ccd_timestamp": q.business_time("d.ccd_timestamp"),
        "textapplicationdate": q.business_time("a.cca_timestamp"),
        "zip5": "substr(a.cca_zip, 1, 5)",
        "create_timestamp": q.business_time("f.create_timestamp"),
        "csc_timestamp": f"strftime({q.business_time('s.csc_timestamp')}, '%Y-%m-%d %H:%M:%S')",
        "update_timestamp": f"strftime({q.business_time('s.update_timestamp')}, '%Y-%m-%d %H:%M:%S')",
        "cca_file_commit_ts": q.commit_time("a.file_commit_timestamp"),
        "app_ts_dt_hr": q.hour_key("a.cca_timestamp"),
    }
    sources = {**{c: "a" for c in APPLICATION_FIELDS}, **{c: "d" for c in DECISION_FIELDS},
               **{c: "f" for c in FRAUD_FIELDS}, **{c: "s" for c in SCORECARD_FIELDS},
               "cca_status_desc": "st", "ccd_reason_desc": "r"}
    parts = []
    for name, _t, _e in FACT_PROJECTION:
        if name in derived:
            parts.append(f"{derived[name]} AS {name}")
        else:
            parts.append(f"{sources.get(name, 'c')}.{name} AS {name}")
    return ",\n       ".join(parts)


def fact_sql(base_sql: str) -> str:
    """The fact over the application versions chosen by ``base_sql``, as SQL."""
    return f"""
WITH a AS ({base_sql}),
     d AS ({LATEST_DECISION_SQL}),
     f AS ({LATEST_FRAUD_DETAIL_SQL}),
     s AS ({LATEST_SCORECARD_SQL})
SELECT {_fact_select_sql()}
FROM a JOIN d ON a.cca_app_num = d.ccd_app_num
LEFT JOIN f ON a.cca_app_num = f.app_num
LEFT JOIN s ON a.cca_app_num = s.app_num
LEFT JOIN cca_status st ON a.cca_status = st.cca_status
LEFT JOIN ccd_reason r ON d.ccd_reason = r.ccd_reason
LEFT JOIN ccd_credit_class c ON d.ccd_credit_class_s = c.ccd_credit_class
"""


FACT_FULL_BUILD_SQL = fact_sql(q.latest("credit_application", "cca_app_num", q.APPLICATION_ORDER, [],
                                        where=q.hour_key("cca_timestamp") + " IS NOT NULL"))
