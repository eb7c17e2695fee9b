"""Streaming fraud scoring and the live headline figures.

Scoring is row-local, so the stream applies the batch rules unchanged and appends to the fact
table through Spark's file sink, whose commit log makes every row land exactly once across
restarts. The headline figures keep one row of running totals and the set of fraudulent senders, so
their state does not grow with the number of micro-batches. The totals after the last two batches
are kept: a replayed batch starts again from those of the batch before it, and its senders are
already in the set, so nothing is counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.numeric import rounded_ratio, unrounded_percent
from tollgate.operators.aggregates import conditional_count
from tollgate.plans.fraud import score_transactions
from tollgate.session import prepare_session
from tollgate.sources.schemas import TRANSACTIONS_RAW
from tollgate.streaming.runner import run_available
from tollgate.tables.locations import staged
from tollgate.tables.writers import table_exists


def transaction_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRANSACTIONS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def score_transaction_stream(spark: SparkSession, source_dir: str, fact_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every newly arrived transaction and append it to the fact table; returns the
    fact table."""
    prepare_session(spark)
    scored = score_transactions(transaction_stream(spark, source_dir, max_files_per_trigger))
    run_available(scored.writeStream.format("parquet").outputMode("append").option("path", fact_path), checkpoint)
    return spark.read.parquet(fact_path) if table_exists(spark, fact_path) else spark.createDataFrame([], scored.schema)


TOTALS = "total_transactions long, fraud_cases long, fraud_amount_sum decimal(38,2), fraud_amount_n long, high_risk_transactions long, batch_id long"


def _batch_totals(facts: DataFrame, batch_id: int) -> DataFrame:
    fraud_amount = F.when(F.col("is_fraud"), F.col("amount").cast("decimal(38,2)"))
    return facts.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        conditional_count(F.col("is_fraud")).alias("fraud_cases"),
        F.sum(fraud_amount).cast("decimal(38,2)").alias("fraud_amount_sum"),
        F.count(fraud_amount).alias("fraud_amount_n"),
        conditional_count(F.col("risk_level") == F.lit("HIGH_RISK")).alias("high_risk_transactions"),
    ).withColumn("batch_id", F.lit(batch_id).cast("long"))


def _add_totals(spark: SparkSession, state_dir: str, facts: DataFrame, batch_id: int) -> DataFrame:
    """Add a micro-batch to the totals of the one before it. Even and odd batches have a folder each."""
    totals = _batch_totals(facts, batch_id)
    before = f"{state_dir}/totals_{(batch_id + 1) % 2}"
    if table_exists(spark, before):
        totals = totals.unionByName(spark.read.schema(TOTALS).parquet(before))
    sums = [F.sum(c).alias(c) for c in totals.columns if c not in ("batch_id", "fraud_amount_sum")]
    now = f"{state_dir}/totals_{batch_id % 2}"
    (totals.agg(*sums, F.sum("fraud_amount_sum").cast("decimal(38,2)").alias("fraud_amount_sum"), F.max("batch_id").alias("batch_id"))
     .write.mode("overwrite").parquet(now))
    return spark.read.schema(TOTALS).parquet(now)


def _add_senders(spark: SparkSession, state_dir: str, facts: DataFrame) -> int:
    """Add the fraudulent senders that the set lacks; returns how many it holds."""
    path = f"{state_dir}/fraud_customers"
    senders = facts.where(F.col("is_fraud") & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    if table_exists(spark, path):
        senders = senders.join(spark.read.schema("customer_id string").parquet(path), "customer_id", "left_anti")
    with staged(senders, "new-fraud-senders") as new:
        if not new.isEmpty():
            new.hint("rebalance").write.mode("append").parquet(path)
    return spark.read.schema("customer_id string").parquet(path).count() if table_exists(spark, path) else 0


def _headline(totals: DataFrame, fraudulent_customers: int) -> DataFrame:
    """The headline row: transactions, fraud cases and rate, total and mean fraud amount (cents),
    high-risk count and share, distinct fraudulent senders."""
    return totals.select(
        "total_transactions", "fraud_cases",
        unrounded_percent(F.col("fraud_cases"), F.col("total_transactions")).alias("fraud_rate_pct"),
        F.col("fraud_amount_sum").cast("double").alias("total_fraud_amount"),
        rounded_ratio(F.col("fraud_amount_sum"), F.col("fraud_amount_n"), 2, 2).alias("avg_fraud_amount"),
        "high_risk_transactions",
        unrounded_percent(F.col("high_risk_transactions"), F.col("total_transactions")).alias("high_risk_pct"),
        F.lit(fraudulent_customers).cast("long").alias("fraudulent_customers"),
    )


def fraud_kpis_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the fraud headline up to date as transactions arrive; returns the headline row
    after the run (also written to ``state_dir/headline`` after every micro-batch)."""
    prepare_session(spark)

    def update(batch: DataFrame, batch_id: int) -> None:
        facts = score_transactions(batch)
        customers = _add_senders(spark, state_dir, facts)
        _headline(_add_totals(spark, state_dir, facts, batch_id), customers).write.mode("overwrite").parquet(f"{state_dir}/headline")

    stream = transaction_stream(spark, source_dir, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(update), checkpoint)
    if not table_exists(spark, f"{state_dir}/headline"):
        # nothing has arrived yet: the headline of no transactions
        from tollgate.plans.fraud import fraud_kpis

        return fraud_kpis(score_transactions(spark.createDataFrame([], TRANSACTIONS_RAW)))
    return spark.read.parquet(f"{state_dir}/headline")
