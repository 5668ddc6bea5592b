"""Approval model: predicts approve versus decline from application, scorecard and fraud-detail attributes.

Features are the current application (latest among versions with an hour
key), current scorecard and current fraud detail of each number; decision
columns never enter.  Numeric text becomes numbers with a missing flag;
categorical text is one-hot encoded with room for unseen values.  A logistic
regression from Spark ML is fitted on the labelled numbers outside the test
set, saved as a pipeline and reloaded for scoring.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import hour_key, number_or
from ledgerloom.plans.credit import APPLICATION_LOG, DECISION_LOG, FRAUD_LOG, SCORECARD_LOG

log = logging.getLogger(__name__)

# Numeric text columns used as features, by source.
NUMERIC = {
    "scorecard": ["final_score", "nitp_score", "s_credit_class", "s_deposit", "i_credit_class", "i_deposit"],
    "fraud": ["blended_score_app", "m2m_lines_requested", "m2m_lines_eligible"],
    "application": ["cca_num_of_phones"],
}
# Categorical text columns used as features, by source.
CATEGORICAL = {
    "scorecard": ["model_name", "credit_bureau", "vzt_step_down_flag"],
    "fraud": ["source_system", "upgrade_indicator", "wave_pre_qual", "prequal_app", "m2m_indicator"],
    "application": ["cca_type", "cca_order_type", "cca_region_ind", "cca_language_ind"],
}


@dataclass
class TrainResult:
    model: PipelineModel
    test_auc: float


def current_attributes(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current application, scorecard and fraud-detail attributes, each one row per number."""
    apps = tables["credit_application"].where(hour_key("cca_timestamp").isNotNull())
    apps = APPLICATION_LOG.latest(apps).select(F.col("cca_app_num").alias("app_num"),
                                               *NUMERIC["application"], *CATEGORICAL["application"])
    cards = SCORECARD_LOG.latest(tables["scorecard"]).select("app_num", *NUMERIC["scorecard"],
                                                             *CATEGORICAL["scorecard"])
    fraud = FRAUD_LOG.latest(tables["credit_app_fraud_dtl"]).select("app_num", *NUMERIC["fraud"],
                                                                    *CATEGORICAL["fraud"])
    return apps, cards, fraud


def labelled_numbers(decisions: DataFrame) -> DataFrame:
    """Current decision per number: label 1 for exactly 'APPR', 0 for exactly 'DECL', others NULL."""
    current = DECISION_LOG.latest(decisions, ["ccd_app_num", "ccd_status"])
    label = F.when(F.col("ccd_status") == "APPR", 1).when(F.col("ccd_status") == "DECL", 0)
    return current.select(F.col("ccd_app_num").alias("app_num"), "ccd_status", label.cast("int").alias("label"))


def feature_frame(numbers: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Attach features to ``numbers`` (a frame with ``app_num``); absent sources give missing values."""
    apps, cards, fraud = current_attributes(tables)
    out = numbers.join(apps, "app_num", "left").join(cards, "app_num", "left").join(fraud, "app_num", "left")
    cols = []
    for name in [c for group in NUMERIC.values() for c in group]:
        raw = F.trim(F.col(name))
        present = raw.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$")
        cols.append(F.when(present, number_or(name)).otherwise(F.lit(0.0)).alias(f"num_{name}"))
        cols.append(F.when(present, 0.0).otherwise(1.0).alias(f"missing_{name}"))
    for name in [c for group in CATEGORICAL.values() for c in group]:
        cols.append(F.coalesce(F.nullif(F.trim(F.col(name)), F.lit("")), F.lit("<none>")).alias(f"cat_{name}"))
    return out.select(*numbers.columns, *cols)


def build_pipeline() -> Pipeline:
    cats = [c for group in CATEGORICAL.values() for c in group]
    nums = [c for group in NUMERIC.values() for c in group]
    index = StringIndexer(inputCols=[f"cat_{c}" for c in cats], outputCols=[f"idx_{c}" for c in cats],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"idx_{c}" for c in cats], outputCols=[f"oh_{c}" for c in cats],
                           handleInvalid="keep")
    numeric = VectorAssembler(inputCols=[f"num_{c}" for c in nums] + [f"missing_{c}" for c in nums],
                              outputCol="numeric")
    scale = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["numeric_scaled"] + [f"oh_{c}" for c in cats], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
    return Pipeline(stages=[index, onehot, numeric, scale, features, lr])


def is_test_number(column: str = "app_num") -> Column:
    """Held-out numbers: those ending in '7'."""
    return F.col(column).endswith("7")


def train(tables: dict[str, DataFrame], model_path: str) -> TrainResult:
    """Fit on labelled numbers outside the test set, save the pipeline, report test AUC."""
    labelled = labelled_numbers(tables["credit_decision"]).where(F.col("label").isNotNull())
    data = feature_frame(labelled.select("app_num", "label"), tables).persist()
    train_rows = data.where(~is_test_number("app_num"))
    model = build_pipeline().fit(train_rows)
    model.write().overwrite().save(model_path)
    scored = model.transform(data.where(is_test_number("app_num")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    data.unpersist()
    log.info("approval model saved to %s; test-set area under ROC = %.4f", model_path, auc)
    return TrainResult(PipelineModel.load(model_path), auc)


def probability_of_approval(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("p_approve", vector_to_array(F.col("probability"))[1])
