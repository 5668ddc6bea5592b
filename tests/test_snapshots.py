"""Snapshots and the full fact build against their reference SQL."""

import pytest

from compare import assert_same_rows
from ledgerloom.jobs import snapshots as s

CASES = [
    (s.latest_application, s.LATEST_APPLICATION_SQL),
    (s.latest_decision, s.LATEST_DECISION_SQL),
    (s.latest_fraud_detail, s.LATEST_FRAUD_DETAIL_SQL),
    (s.latest_scorecard, s.LATEST_SCORECARD_SQL),
    (s.current_decision_per_application, s.CURRENT_DECISION_SQL),
    (s.application_value_conversions, s.APPLICATION_VALUE_CONVERSIONS_SQL),
    (s.landed_table_preview, s.LANDED_TABLE_PREVIEW_SQL),
    (s.fact_full_build, s.FACT_FULL_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0


def test_fact_has_86_typed_columns(spark, sf0001):
    df = s.fact_full_build(spark, sf0001)
    types = dict(df.dtypes)
    assert len(df.columns) == 86
    assert types["cca_num_of_phones"] == "double" and types["num_lines_apprvd"] == "bigint"
    assert sum(1 for t in types.values() if t == "timestamp") == 5
    assert df.columns[-1] == "app_ts_dt_hr"


def test_fact_plan_is_native_and_broadcasts_lookups(spark, sf0001):
    plan = s.fact_full_build(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_latest_plan_limits_each_key_before_the_shuffle(spark, sf0001):
    df = s.latest_decision(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
