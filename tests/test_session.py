"""Scratch folders come from the session's checkpoint folder; frozen frames have short lineage."""

from pathlib import Path

import pytest

from ledgerloom.session import checkpoint_root, freeze, passing_folder, passing_shuffles, scratch_dir


def test_scratch_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_freeze_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    frozen = freeze(df)
    assert sorted(tuple(r) for r in frozen.collect()) == sorted(tuple(r) for r in df.collect())
    plan = frozen._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_passing_folder_goes_with_its_block_and_nothing_else_does(spark):
    kept = scratch_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    with pytest.raises(ValueError), passing_folder(spark, "step") as folder:
        spark.range(3).write.parquet(folder)
        assert Path(folder).exists()
        raise ValueError
    assert not Path(folder).exists()
    assert spark.read.parquet(kept).count() == 3


def test_queries_whose_shuffles_were_removed_can_run_again(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with passing_shuffles(spark):
        assert spark.conf.get(setting) == "true"
        counts = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
        first = sorted(counts.collect())
        assert sorted(counts.collect()) == first
    assert spark.conf.get(setting) == before
    assert sorted(counts.collect()) == first
