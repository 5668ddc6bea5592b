"""Physical plans: pruned scans, pushed filters, native expressions and map-side version limits."""

import contextlib
import io

import pytest

from ledgerloom.jobs import loads, quality, reports, snapshots


def executed_plan(df, adaptive=False):
    """The formatted physical plan, with scan metadata (pushed filters, read schema) untruncated."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", str(adaptive).lower())
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return out.getvalue()


def test_fact_scan_reads_only_needed_application_columns(spark, sf0001):
    plan = executed_plan(snapshots.fact_full_build(spark, sf0001))
    blocks = [b for b in plan.split("\n\n") if "credit_application.parquet" in b and "ReadSchema" in b]
    assert blocks
    for block in blocks:
        schema = block.split("ReadSchema: ")[1].splitlines()[0]
        assert "cca_name" not in schema and "cca_phone:" not in schema and "ing_file_name" not in schema


def test_commit_range_reaches_the_scan(spark, sf0001):
    plan = executed_plan(loads.changed_partition_rows(spark, sf0001))
    assert "GreaterThan(file_commit_timestamp" in plan and "LessThanOrEqual(file_commit_timestamp" in plan


def test_fact_limits_versions_before_the_shuffle(spark, sf0001):
    plan = executed_plan(snapshots.fact_full_build(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 8


@pytest.mark.parametrize("job", [snapshots.fact_full_build, loads.changed_partition_rows, quality.orphan_child_rows,
                                 quality.unparsable_time_quarantine, reports.decision_cube,
                                 reports.top_agents_by_volume])
def test_no_python_in_batch_plans(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001), adaptive=True)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
