"""Commit ranges, affected hours, refresh, ledger and trial builds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from ledgerloom.jobs import loads as L
from ledgerloom.plans import fact
from ledgerloom.plans.credit import CREDIT_FACT, FACT_SOURCES
from ledgerloom.plans.fact import Child, ChangeLog, FactSpec, SortKey
from ledgerloom.plans.refresh import refresh, refresh_late_details
from ledgerloom.session import freeze, run_database
from ledgerloom.sources.tables import read_tables

CASES = [
    (L.versions_in_commit_range, L.VERSIONS_IN_COMMIT_RANGE_SQL),
    (L.affected_hour_partitions, L.AFFECTED_HOUR_PARTITIONS_SQL),
    (L.changed_partition_rows, L.CHANGED_PARTITION_ROWS_SQL),
    (L.commit_high_water_mark, L.COMMIT_HIGH_WATER_MARK_SQL),
    (L.ledger_lower_bounds, L.LEDGER_LOWER_BOUNDS_SQL),
    (L.fact_incremental_refresh, L.FACT_INCREMENTAL_REFRESH_SQL),
    (L.fact_trial_build, L.FACT_TRIAL_BUILD_SQL),
    (L.incremental_vs_full_diff, L.INCREMENTAL_VS_FULL_DIFF_SQL),
    (L.fact_partition_history, L.FACT_PARTITION_HISTORY_SQL),
    (L.late_detail_refresh, L.LATE_DETAIL_REFRESH_SQL),
]

NOW = dt.datetime(2024, 3, 20, 12, 0, 0)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0


def _ledger_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ledger_record_appends_one_row(spark, sf001):
    before = duckdb_result(sf001, "SELECT count(*) AS n FROM load_ledger")["n"][0]
    hi = duckdb_result(sf001, L.COMMIT_HIGH_WATER_MARK_SQL)["file_commit_ts"][0].to_pydatetime()
    rows = _ledger_rows(L.load_ledger_record(spark, sf001, NOW))
    assert len(rows) == before + 1
    assert [r for r in rows if r[2] == NOW][0][1] == hi


def test_rerun_after_stop_records_the_range_once(spark, sf001):
    clean = _ledger_rows(L.load_ledger_record(spark, sf001, NOW))
    rerun = _ledger_rows(L.refresh_rerun_after_stop(spark, sf001, NOW))
    assert rerun == clean


def test_trial_counts_equal_refresh_rows(spark, sf001):
    trial = {r["app_ts_dt_hr"]: r["rows"] for r in L.fact_trial_build(spark, sf001).collect()}
    refreshed = L.fact_incremental_refresh(spark, sf001, NOW)
    counts = {r["app_ts_dt_hr"] if r["app_ts_dt_hr"] is not None else "": r["count"]
              for r in refreshed.groupBy("app_ts_dt_hr").count().collect()}
    assert trial == counts and sum(trial.values()) > 0


def test_diff_sides(spark, sf001):
    diff = L.incremental_vs_full_diff(spark, sf001)
    sides = {r["side"] for r in diff.collect()}
    assert sides and sides <= {"incremental_only", "full_only"}


def test_empty_ledger_means_full_load_then_nothing_new(spark, sf0001):

    tables = read_tables(spark, sf0001, FACT_SOURCES)
    db = run_database(spark, "fresh")
    fact, ledger = f"`{db}`.fact", f"`{db}`.ledger"
    first = refresh(spark, CREDIT_FACT, tables, fact, ledger, NOW)
    assert first.ran and first.lo is None
    rows = spark.table(fact).count()
    from ledgerloom.jobs.snapshots import fact_full_build
    assert rows == fact_full_build(spark, sf0001).count()
    second = refresh(spark, CREDIT_FACT, tables, fact, ledger, NOW + dt.timedelta(hours=1))
    assert not second.ran
    assert spark.table(ledger).count() == 1 and spark.table(fact).count() == rows


def test_partition_overwrite_keeps_untouched_partitions(spark):
    from ledgerloom.sinks.tables import ensure_table, overwrite_partitions

    target = f"`{run_database(spark, 'keep')}`.t"
    ensure_table(spark, target, "k string, v string, hour string", ["hour"], "orc", {"compression": "snappy"})
    overwrite_partitions(spark.createDataFrame([("a", "old", "h1"), ("b", "old", "h2")], "k string, v string, hour string"),
                         target, ["hour"])
    overwrite_partitions(spark.createDataFrame([("c", "new", "h2")], "k string, v string, hour string"), target, ["hour"])
    assert sorted(tuple(r) for r in spark.table(target).collect()) == [("a", "old", "h1"), ("c", "new", "h2")]


def test_rerun_takes_in_versions_that_arrived_after_the_stop(spark, sf0001):
    tables = read_tables(spark, sf0001, FACT_SOURCES)
    log = CREDIT_FACT.base.table
    early = {**tables, log: tables[log].where("crc32(ing_primary_key) % 3 <> 0")}

    def stop():
        raise RuntimeError("stopped for the test")

    facts = {}
    for name, first in (("stopped", early), ("clean", None)):
        db = run_database(spark, f"late_{name}")
        fact, ledger = f"`{db}`.fact", f"`{db}`.ledger"
        if first is not None:
            with pytest.raises(RuntimeError):
                refresh(spark, CREDIT_FACT, first, fact, ledger, NOW, after_fact_written=stop)
        assert refresh(spark, CREDIT_FACT, tables, fact, ledger, NOW).ran
        assert spark.table(ledger).count() == 1
        facts[name] = sorted(map(str, spark.table(fact).select("app_ts_dt_hr", "cca_app_num").collect()))
    assert facts["stopped"] == facts["clean"]


def test_hours_with_late_details_equal_a_full_build(spark, sf0001):
    from ledgerloom.jobs.snapshots import fact_full_build

    tables = read_tables(spark, sf0001, FACT_SOURCES)
    fact = f"`{run_database(spark, 'details')}`.fact"
    lo = dt.datetime(2024, 3, 15)
    # The fact starts without the details that were committed later; untouched hours keep those rows.
    late = "coalesce(try_to_timestamp(file_commit_timestamp, 'yyyyMMddHHmmss') > '2024-03-15', false)"
    early = {t: df.where(f"NOT {late}") if t in ("credit_decision", "scorecard") else df for t, df in tables.items()}
    assert refresh(spark, CREDIT_FACT, early, fact, fact + "_ledger", NOW).ran
    refresh_late_details(spark, CREDIT_FACT, tables, fact, lo)
    full = fact_full_build(spark, sf0001)
    # The table's default partition holds the empty hour key.
    full = full.selectExpr("* EXCEPT (app_ts_dt_hr)", "nullif(app_ts_dt_hr, '') AS app_ts_dt_hr")
    stored = spark.table(fact).select(*full.columns)
    assert stored.count() == full.count() > 0
    assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()


def test_frequent_keys_are_reduced_to_one_version_before_rows_are_filtered_by_key(spark, sf0001, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return freeze(df)

    monkeypatch.setattr(L, "freeze", noted)
    L.incremental_vs_full_diff(spark, sf0001)
    below = [part for plan in plans for part in plan.split("Join LeftSemi, (cca_app_num")[1:]]
    assert below and all("Window [" in part for part in below)


def test_many_refreshed_keys_leave_the_child_logs_to_the_join(spark, monkeypatch):
    spec = FactSpec(base=ChangeLog("apps", "app", (SortKey(("version",)),)), commit="version", partition_source="hour",
                    partition_column="hour", lookups=(),
                    children=(Child(ChangeLog("notes", "note_app", (SortKey(("note_version",)),)), True),),
                    projection=(("app", "string", lambda: F.col("app")), ("text", "string", lambda: F.col("text"))))
    apps = spark.createDataFrame([("0", 1, "h"), ("1", 1, "h"), ("2", 1, "h")], "app string, version int, hour string")
    notes = [("0", i, f"n{i}") for i in range(50)] + [("1", 1, "one"), ("3", 1, "elsewhere")]
    tables = {"notes": spark.createDataFrame(notes, "note_app string, note_version int, text string")}
    few = fact.build_fact(spec, tables, apps)
    monkeypatch.setattr(fact, "DEFAULT_BROADCAST_ROWS", 2)
    many = fact.build_fact(spec, tables, apps)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect())) == [("0", "n49"), ("1", "one")]
    assert "LeftSemi" not in many._jdf.queryExecution().optimizedPlan().toString()
