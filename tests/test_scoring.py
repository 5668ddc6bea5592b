"""Approval model quality on held-out numbers, pending-decision scoring and anomaly scores."""

import os

import pytest

from compare import duckdb_result
from ledgerloom.jobs import scoring as Sc
from ledgerloom.jobs.snapshots import LATEST_DECISION_SQL, LATEST_SCORECARD_SQL


def auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(lbl for _, lbl in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_model_is_accurate_on_held_out_numbers(spark, sf01):
    rows = Sc.decision_outcome_model(spark, sf01).collect()
    assert all(r.app_num.endswith("7") for r in rows)
    assert all(0.0 <= r.p_approve <= 1.0 for r in rows)
    want = duckdb_result(sf01, f"SELECT count(*) AS n FROM ({LATEST_DECISION_SQL}) WHERE ccd_status IN ('APPR', 'DECL') "
                               "AND ends_with(ccd_app_num, '7')")["n"][0]
    assert len(rows) == want
    assert auc([r.label for r in rows], [r.p_approve for r in rows]) >= 0.75


def test_pending_scores_rise_with_final_score(spark, sf01):
    scored = {r.app_num: r.p_approve for r in Sc.decision_model_scoring(spark, sf01).collect()}
    pending = duckdb_result(sf01, f"SELECT ccd_app_num FROM ({LATEST_DECISION_SQL}) WHERE ccd_status = 'PEND'")
    assert set(scored) == set(pending["ccd_app_num"])
    cards = duckdb_result(sf01, f"SELECT app_num, try_cast(trim(final_score) AS DOUBLE) AS s FROM ({LATEST_SCORECARD_SQL})")
    pts = [(s, scored[a]) for a, s in zip(cards.app_num, cards.s) if a in scored and s == s]
    pts.sort()
    half = len(pts) // 2
    low = sum(p for _, p in pts[:half]) / half
    high = sum(p for _, p in pts[half:]) / (len(pts) - half)
    assert high > low


def test_anomaly_scores_cover_current_fraud_details(spark, sf001):
    df = Sc.fraud_anomaly_scores(spark, sf001)
    n = duckdb_result(sf001, "SELECT count(DISTINCT app_num) AS n FROM credit_app_fraud_dtl")["n"][0]
    rows = df.select("app_num", "anomaly_score").collect()
    assert len(rows) == n and len({r.app_num for r in rows}) == n
    assert all(r.anomaly_score >= 0 for r in rows)
    scores = [r.anomaly_score for r in rows]
    assert scores == sorted(scores, reverse=True)
