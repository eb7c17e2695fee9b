"""The fraud classifier, measured on held-out later transactions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tollgate.plans import fraud_model
from tollgate.plans.fraud import transaction_features
from tollgate.sources.files import read_table


def test_classifier_quality_on_later_steps(spark, small_dir):
    features = transaction_features(read_table(spark, small_dir, "transactions_raw"))
    model = fraud_model.train(features)
    scored = fraud_model.score(model, features)
    assert scored.count() == features.where(F.col("step") > 600).count()
    assert scored.agg(F.min("fraud_score"), F.max("fraud_score")).first()[0] >= 0.0
    metrics = fraud_model.evaluation(scored)
    assert metrics["area_under_roc"] >= 0.85
    assert metrics["recall_at_half"] >= 0.5


def test_training_rows_exclude_scored_steps(spark, small_dir):
    features = transaction_features(read_table(spark, small_dir, "transactions_raw"))
    used = fraud_model.training_rows(features)
    assert used.agg(F.max("step")).first()[0] <= 600
    totals = [r[0] for r in used.groupBy("label").agg(F.sum("weight")).select("sum(weight)").collect()]
    assert len(totals) == 2 and abs(totals[0] - totals[1]) < 1e-6 * totals[0]
    assert "isFraud" not in fraud_model.NUMERIC_FEATURES and "isFlaggedFraud" not in fraud_model.NUMERIC_FEATURES


def test_training_rows_are_dealt_out_to_partitions_of_bounded_size(spark):
    raw = spark.range(0, 4000, 1, 1).selectExpr(
        "id % 700 AS step", "'TRANSFER' AS type", "CAST(id AS double) AS amount", "concat('C', id) AS nameOrig", "0D AS oldbalanceOrg",
        "0D AS newbalanceOrig", "concat('M', id) AS nameDest", "0D AS oldbalanceDest", "0D AS newbalanceDest", "id % 50 = 0 AS isFraud",
        "0 AS isFlaggedFraud")
    used = fraud_model.training_rows(transaction_features(raw), partition_rows=100)
    sizes = [r["count"] for r in used.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == raw.where("step <= 600").count()
    assert max(sizes) <= 100
