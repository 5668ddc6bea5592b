"""Velocity, settled figures and the anonymous extract, against SQL and brute force."""

import random
from collections import Counter

import pytest

from compare import assert_same_rows, data_dir
from ledgerloom.jobs import insights as I
from ledgerloom.operators.privacy import BLOCK, hide_in_groups
from ledgerloom.operators.recent import earlier_rows

JOBS = [(I.application_velocity, I.APPLICATION_VELOCITY_SQL), (I.decision_figures_by_load, I.DECISION_FIGURES_BY_LOAD_SQL),
        (I.anonymous_decision_extract, I.ANONYMOUS_DECISION_EXTRACT_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_earlier_rows_equal_a_search_of_all_rows(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 9 + ["a", "b"]), rng.randrange(200)) for _ in range(400)]
    got = earlier_rows(spark.createDataFrame(rows, "k string, at long").repartition(3), ["k"], "at", 20).collect()
    assert {(r.k, r.at): r.earlier for r in got} == {
        (k, at): sum(k == other and 0 < at - t <= 20 for other, t in rows) for k, at in set(rows)}
    assert len(got) == len(set(rows))


def test_every_released_group_is_large_enough(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), rng.choice(["N", "N", "S", "", None]), rng.choice(["x", "y", "z", "", None]), rng.choice("AD"))
            for _ in range(120)] + [(9, "N", "x", "A")] * (2 * BLOCK + 1) + [(8, "N", "x", "A")] * 4
    schema = "day int, state string, city string, status string"
    out = [tuple(r) for r in hide_in_groups(spark.createDataFrame(rows, schema), "day", ["state", "city"], 5).collect()]
    assert min(Counter(r[:3] for r in out).values()) >= 5
    assert Counter(out)[9, "N", "x", "A"] == 2 * BLOCK + 1 and not [r for r in out if r[0] == 8]
    whole = Counter((d, s, c) for d, s, c, _ in rows if s and c)
    assert all(Counter(r[:3] for r in out)[g] == n for g, n in whole.items() if n >= 5)
    assert hide_in_groups(spark.createDataFrame([], schema), "day", ["state", "city"], 5).count() == 0
