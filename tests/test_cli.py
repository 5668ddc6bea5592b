"""The command-line runner writes a job's result."""

import pytest

from ledgerloom.__main__ import find_job, main


def test_runner_writes_the_job_result(spark, sf0001, tmp_path):
    out = tmp_path / "latest_decision"
    assert main(["latest_decision", sf0001, str(out), "--master", "local[2]"]) == 0
    written = spark.read.parquet(str(out))
    assert written.count() == find_job("latest_decision")(spark, sf0001).count() > 0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
