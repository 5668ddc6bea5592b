"""Quality checks and reports against their reference SQL, plus error bounds of the estimates."""

import math

import pytest

from compare import assert_same_rows, duckdb_result
from ledgerloom.jobs import quality as Q
from ledgerloom.jobs import reports as R

CASES = [
    (Q.undecided_applications, Q.UNDECIDED_APPLICATIONS_SQL),
    (Q.orphan_child_rows, Q.ORPHAN_CHILD_ROWS_SQL),
    (Q.lookup_code_misses, Q.LOOKUP_CODE_MISSES_SQL),
    (Q.duplicate_lookup_codes, Q.DUPLICATE_LOOKUP_CODES_SQL),
    (Q.exact_duplicate_rows, Q.EXACT_DUPLICATE_ROWS_SQL),
    (Q.unparsable_time_quarantine, Q.UNPARSABLE_TIME_QUARANTINE_SQL),
    (Q.keys_moving_between_hours, Q.KEYS_MOVING_BETWEEN_HOURS_SQL),
    (Q.sequence_text_vs_number, Q.SEQUENCE_TEXT_VS_NUMBER_SQL),
    (Q.late_arriving_versions, Q.LATE_ARRIVING_VERSIONS_SQL),
    (Q.future_commit_stamps, Q.FUTURE_COMMIT_STAMPS_SQL),
    (Q.ledger_chain_gaps, Q.LEDGER_CHAIN_GAPS_SQL),
    (Q.late_files, Q.LATE_FILES_SQL),
    (R.status_transition_counts, R.STATUS_TRANSITION_COUNTS_SQL),
    (R.decision_status_mix, R.DECISION_STATUS_MIX_SQL),
    (R.decision_cube, R.DECISION_CUBE_SQL),
    (R.hourly_decision_volume, R.HOURLY_DECISION_VOLUME_SQL),
    (R.decision_latency_by_market, R.DECISION_LATENCY_BY_MARKET_SQL),
    (R.top_agents_by_volume, R.TOP_AGENTS_BY_VOLUME_SQL),
    (R.most_revised_applications, R.MOST_REVISED_APPLICATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) >= 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimate_within_bounds(spark, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["cca_market"]: r["applications"] for r in R.distinct_applications_approx(spark, folder).collect()}
    exact = duckdb_result(folder, "SELECT cca_market, count(DISTINCT cca_app_num) AS n FROM credit_application "
                                  "GROUP BY cca_market")
    assert len(got) == len(exact)
    for market, n in zip(exact["cca_market"], exact["n"]):
        key = None if market is None or (isinstance(market, float) and math.isnan(market)) else market
        est = got[key]
        assert abs(est - n) <= max(0.05 * n, 5 if n < 100 else 0), (market, est, n)


def test_quantiles_are_scores_near_the_exact_rank(spark, sf001):
    got = {r["model_name"]: r for r in R.final_score_quantiles_approx(spark, sf001).collect()}
    scores = duckdb_result(sf001, f"""
        SELECT model_name, CAST(trim(final_score) AS DOUBLE) AS s FROM ({R.LATEST_SCORECARD_SQL})
        WHERE regexp_full_match(trim(final_score), '[+-]?[0-9]+')""")
    for model, grp in scores.groupby("model_name"):
        values = sorted(grp["s"])
        n = len(values)
        for col, qv in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[model][col]
            exact_rank = math.ceil(qv * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (model, col, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (model, col)
