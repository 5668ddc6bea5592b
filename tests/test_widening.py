"""Columns added to a loaded fact: nothing else changes, stops do no harm, and refreshes go on filling them."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from ledgerloom.jobs.widening import BILLING_PLACE, FACT_NEW_COLUMNS_SQL, fact_new_columns
from ledgerloom.plans import widen
from ledgerloom.plans.credit import CREDIT_FACT, FACT_SOURCES
from ledgerloom.plans.fact import build_fact
from ledgerloom.plans.refresh import ensure_fact, refresh
from ledgerloom.session import run_database
from ledgerloom.sinks.tables import overwrite_partitions
from ledgerloom.sources.tables import read_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert assert_same_rows(fact_new_columns(spark, folder), folder, FACT_NEW_COLUMNS_SQL) > 0


def test_stopped_run_leaves_the_fact_and_a_rerun_finishes(spark, sf0001, monkeypatch):
    tables, database = read_tables(spark, sf0001, FACT_SOURCES), run_database(spark, "widening")
    fact = f"`{database}`.fact"
    ensure_fact(spark, CREDIT_FACT, fact)
    overwrite_partitions(build_fact(CREDIT_FACT, tables), fact, ["app_ts_dt_hr"])
    before = spark.table(fact).toPandas().astype(str)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(widen, "overwrite_partitions", stop)
        fact_new_columns(spark, sf0001, database=database)
    order = list(before.columns)

    def unchanged():
        after = spark.table(fact).select(*order).toPandas().astype(str)
        return after.sort_values(order, ignore_index=True).equals(before.sort_values(order, ignore_index=True))

    assert unchanged() and spark.table(fact).where(F.coalesce(*BILLING_PLACE).isNotNull()).isEmpty()
    for _ in range(2):
        assert assert_same_rows(fact_new_columns(spark, sf0001, database=database), sf0001, FACT_NEW_COLUMNS_SQL) > 0
        assert unchanged()


def test_later_refreshes_fill_the_new_columns(spark, sf0001):
    tables, database = read_tables(spark, sf0001, FACT_SOURCES), run_database(spark, "widening")
    fact = f"`{database}`.fact"
    ensure_fact(spark, CREDIT_FACT, fact)
    base = tables["credit_application"]
    spec = widen.add_base_columns(spark, CREDIT_FACT, base, fact, BILLING_PLACE, "cca_file_commit_ts")
    assert refresh(spark, spec, tables, fact, f"`{database}`.ledger").ran
    assert spark.table(fact).where(F.col("cca_bill_city") != "").count() > 0
