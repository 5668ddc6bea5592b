"""Learned scores: the approval model, scoring of pending decisions, fraud-detail anomaly scores."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.models.anomaly import anomaly_scores, signals
from ledgerloom.models.approval import (
    feature_frame, is_test_number, labelled_numbers, probability_of_approval, train,
)
from ledgerloom.plans.credit import APPLICATION_LOG, FRAUD_LOG
from ledgerloom.session import checkpoint_root, use_utc
from ledgerloom.sources.tables import path_exists, read_tables

MODEL_INPUTS = ["credit_application", "credit_decision", "credit_app_fraud_dtl", "scorecard"]


def model_path(spark: SparkSession, folder: str) -> str:
    """Where the approval model trained on ``folder`` is kept (under the shared checkpoint folder)."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ledgerloom/models/approval-{tag}"


def decision_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the approval model; return its test-set predictions (numbers ending in '7')."""
    use_utc(spark)
    tables = read_tables(spark, folder, MODEL_INPUTS)
    result = train(tables, model_path(spark, folder))
    print(f"approval model: test-set area under ROC = {result.test_auc:.4f}")
    labelled = labelled_numbers(tables["credit_decision"]).where(F.col("label").isNotNull())
    test = feature_frame(labelled.where(is_test_number()).select("app_num", "label"), tables)
    return probability_of_approval(result.model, test).select("app_num", "label", "p_approve")


def _load_or_train(spark: SparkSession, folder: str, tables: dict) -> PipelineModel:
    path = model_path(spark, folder)
    return PipelineModel.load(path) if path_exists(spark, path) else train(tables, path).model


def decision_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every number whose current decision is 'PEND' with the saved approval model."""
    use_utc(spark)
    tables = read_tables(spark, folder, MODEL_INPUTS)
    model = _load_or_train(spark, folder, tables)
    pending = labelled_numbers(tables["credit_decision"]).where(F.col("ccd_status") == "PEND").select("app_num")
    return probability_of_approval(model, feature_frame(pending, tables)).select("app_num", "p_approve")


def fraud_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unsupervised review priority for applications from their current fraud detail."""
    use_utc(spark)
    tables = read_tables(spark, folder, ["credit_app_fraud_dtl", "credit_application"])
    details = FRAUD_LOG.latest(tables["credit_app_fraud_dtl"])
    apps = APPLICATION_LOG.latest(tables["credit_application"])
    sig = signals(details, apps)
    # A distributed sort (range partitioned) puts the most unusual applications first.
    return anomaly_scores(sig).join(sig, "app_num").orderBy(F.col("anomaly_score").desc(), F.col("app_num"))
