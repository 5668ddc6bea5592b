"""Refreshes that mend past loads leave what a full build holds; stored summaries estimate within their bound."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duckdb_result
from ledgerloom.jobs import repairs as R
from ledgerloom.jobs.snapshots import fact_full_build
from ledgerloom.operators.ranges import match_time_range, time_gaps
from ledgerloom.session import run_database
from ledgerloom.sources.tables import read_parquet_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_moved_applications_leave_no_stale_rows(spark, scale):
    folder, fact = data_dir(scale), f"`{run_database(spark, 'moved')}`.fact"
    report = R.moved_application_refresh(spark, folder, fact)
    assert assert_same_rows(report, folder, R.MOVED_APPLICATION_REFRESH_SQL) > 0
    assert not report.where("departed > 0").isEmpty()
    assert report.where("applications_after <> applications_before + arrived - departed").isEmpty()
    full = fact_full_build(spark, folder).selectExpr("* EXCEPT (app_ts_dt_hr)", "nullif(app_ts_dt_hr, '') AS app_ts_dt_hr")
    spark.catalog.refreshTable(fact)
    stored = spark.table(fact).select(*full.columns)
    assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rollup_estimates_are_within_five_percent(spark, scale):
    folder, table = data_dir(scale), f"`{run_database(spark, 'rollup')}`.hours"
    exact = {(r.cca_market, r.app_day): r.applications
             for r in duckdb_result(folder, R.DISTINCT_APPLICATIONS_SQL).astype(object).where(lambda d: d.notna(), None).itertuples()}
    for _ in range(2):
        # Taking everything in again changes nothing.
        got = {(r.cca_market, r.app_day): r.applications for r in R.distinct_applications_rollup(spark, folder, table).collect()}
        assert got.keys() == exact.keys() and len(got) > 0
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_later_load_renews_only_its_hours(spark, sf0001):
    table = f"`{run_database(spark, 'rollup')}`.hours"
    log = read_parquet_table(spark, sf0001, "credit_application").where("cca_timestamp LIKE '03/__/2024 __:%'")
    files = []
    for part in (log, log.where("cca_timestamp LIKE '03/05/2024 1%'")):
        R.update_rollup(part, table)
        spark.catalog.refreshTable(table)
        files.append(set(spark.table(table).inputFiles()))
    changed = {f.split("app_ts_dt_hr=")[1][:10] for f in files[0] ^ files[1]}
    assert changed and all(h.startswith("202403051") for h in changed)


def test_gaps_between_overlapping_ranges(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 3, 1, hour, minute)
    covered = spark.createDataFrame([(at(2), at(5)), (at(4), at(6)), (at(3), at(4)), (at(6), at(7)), (at(9), at(10))],
                                    "lo timestamp, hi timestamp")
    gaps = time_gaps(covered, "lo", "hi", F.lit(at(1)), F.lit(at(12)))
    expected = [(at(1), at(2)), (at(7), at(9)), (at(10), at(12))]
    assert sorted(map(tuple, gaps.collect())) == expected
    assert [tuple(r) for r in time_gaps(covered.limit(0), "lo", "hi", F.lit(at(1)), F.lit(at(12))).collect()] == [(at(1), at(12))]
    times = [at(h, m) for h in range(13) for m in (0, 1, 59)]
    rows = match_time_range(spark.createDataFrame([(t,) for t in times] + [(None,)], "t timestamp"), F.col("t"), gaps,
                            "gap_start", "gap_end").collect()
    assert len(rows) == len(times) + 1
    for r in rows:
        assert (r.gap_start, r.gap_end) == next((g for g in expected if r.t and g[0] < r.t <= g[1]), (None, None))
