"""A fraud classifier trained on earlier labelled transactions and applied to later ones.

Transactions up to a cut-off step train a gradient-boosted tree model; every later transaction
gets a fraud probability. Features are the transaction's own fields (type, amount, the four
balances, the two rule flags) and the balance errors that the rules hint at; the fraud label and
the source system's own flag are never features. Fraud is rare, so training rows are weighted to
balance the two classes. Training and scoring are Spark ML stages, distributed like any other
DataFrame job; the labels of scored rows are used only to report evaluation metrics."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators.joins import Lookup
from tollgate.plans.fraud import transaction_features
from tollgate.session import prepare_session
from tollgate.sources.files import read_table
from tollgate.tables.locations import stored

NUMERIC_FEATURES = [
    "amount_filled", "old_balance_origin", "new_balance_origin", "old_balance_dest", "new_balance_dest",
    "is_large_transaction", "balance_mismatch", "origin_error", "dest_error", "drains_origin",
]

TRAIN_UNTIL_STEP = 600

# Boosting keeps the training rows in memory, at about 400 bytes each, and every pass reads a partition in one task.
PARTITION_ROWS = 250_000


def model_features(features: DataFrame) -> DataFrame:
    """Transaction features plus derived balance errors, NULL amounts read as 0."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    return features.withColumns({
        "amount_filled": amount,
        "origin_error": F.col("old_balance_origin") - amount - F.col("new_balance_origin"),
        "dest_error": F.col("old_balance_dest") + amount - F.col("new_balance_dest"),
        "drains_origin": ((F.col("new_balance_origin") == 0) & (F.col("old_balance_origin") > 0)).cast("double"),
        "type_filled": F.coalesce(F.col("type"), F.lit("<none>")),
        "label": F.col("isFraud").cast("double"),
    })


def class_weights(train: DataFrame) -> DataFrame:
    """Weight each class inversely to its frequency so both classes carry equal total weight."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    weights = counts.withColumn("weight", total / (F.lit(2.0) * F.col("n"))).select("label", "weight")
    return train.join(Lookup(stored(weights, "class-weights")).frame, ["label"], "left")


def pipeline(seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="type_filled", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=["type_vector", *NUMERIC_FEATURES], outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=40, maxDepth=5,
                      seed=seed),
    ])


def training_rows(features: DataFrame, until_step: int = TRAIN_UNTIL_STEP, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """The labelled transactions up to ``until_step``, with features and class weights. When there are more than
    ``partition_rows``, they are dealt out evenly to partitions of at most about that many, so that more data
    means more tasks instead of larger ones."""
    labelled = model_features(features).where((F.col("step") <= until_step) & F.col("isFraud").isNotNull())
    partitions = math.ceil(labelled.count() / partition_rows)
    rows = class_weights(labelled)
    return rows.repartition(max(partitions, rows.sparkSession.sparkContext.defaultParallelism)) if partitions > 1 else rows


def train(features: DataFrame, until_step: int = TRAIN_UNTIL_STEP) -> PipelineModel:
    return pipeline().fit(training_rows(features, until_step))


def score(model: PipelineModel, features: DataFrame, after_step: int = TRAIN_UNTIL_STEP) -> DataFrame:
    """Fraud probability of every transaction after ``after_step`` (repeats kept)."""
    later = model_features(features).where(F.col("step") > after_step)
    scored = model.transform(later)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "step", "type", "amount", F.col("customer_id").alias("nameOrig"), F.col("recipient_id").alias("nameDest"),
        prob.alias("fraud_score"), (prob >= 0.5).alias("is_fraud_predicted"), "label",
    )


def evaluation(scored: DataFrame) -> dict[str, float]:
    """Area under the ROC curve of the score against the label, and recall at 0.5."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    counts = scored.agg(
        F.count_if((F.col("label") == 1) & F.col("is_fraud_predicted")).alias("tp"),
        F.count_if(F.col("label") == 1).alias("p"),
    ).first()
    recall = counts["tp"] / counts["p"] if counts["p"] else float("nan")
    return {"area_under_roc": auc, "recall_at_half": recall}


def fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on transactions up to step 600, score every later one, publish the evaluation as
    the view ``fraud_classifier_metrics`` and return the scored rows."""
    prepare_session(spark)
    features = transaction_features(read_table(spark, tables_dir, "transactions_raw"))
    model = train(features)
    scored = stored(score(model, features), "fraud-scores")  # read by each metric and by the caller
    metrics = evaluation(scored)
    spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], "metric string, value double") \
        .createOrReplaceTempView("fraud_classifier_metrics")
    return scored.drop("label")
