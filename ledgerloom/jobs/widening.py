"""Columns added to the loaded fact, which needs no rebuild for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import sqltext as q
from ledgerloom.plans.credit import CREDIT_FACT, FACT_SOURCES
from ledgerloom.plans.fact import build_fact
from ledgerloom.plans.refresh import ensure_fact
from ledgerloom.plans.widen import add_base_columns
from ledgerloom.session import run_database, use_utc
from ledgerloom.sinks.tables import overwrite_partitions
from ledgerloom.sources.tables import read_tables

BILLING_PLACE = ("cca_bill_city", "cca_bill_state", "cca_bill_zip")


def fact_new_columns(spark: SparkSession, folder: str, columns: Sequence[str] = BILLING_PLACE,
                     database: str | None = None) -> DataFrame:
    """Add application columns to the fact in ``database`` and fill them for all its rows.

    Returns each application of the fact once, with its hour and the new
    columns.  Without a ``database``, a fact is first built in a new one.
    """
    use_utc(spark)
    tables = read_tables(spark, folder, FACT_SOURCES)
    fact = f"`{database or run_database(spark, 'widening')}`.fact"
    if database is None:
        ensure_fact(spark, CREDIT_FACT, fact)
        overwrite_partitions(build_fact(CREDIT_FACT, tables), fact, [CREDIT_FACT.partition_column])
    add_base_columns(spark, CREDIT_FACT, tables[CREDIT_FACT.base.table], fact, columns, "cca_file_commit_ts")
    # An application has several rows if a lookup lists its code twice.
    return (spark.table(fact).select("cca_app_num", F.coalesce("app_ts_dt_hr", F.lit("")).alias("app_ts_dt_hr"), *columns)
            .distinct())


FACT_NEW_COLUMNS_SQL = f"""
SELECT cca_app_num, {q.hour_key('cca_timestamp')} AS app_ts_dt_hr, {q.columns(BILLING_PLACE)}
FROM ({q.latest('credit_application', 'cca_app_num', q.APPLICATION_ORDER, [], 'cca_timestamp IS NOT NULL')})
WHERE cca_app_num IN (SELECT ccd_app_num FROM credit_decision)
"""
