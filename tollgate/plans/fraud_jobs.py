"""Fraud mart jobs: each takes a Spark session and the folder holding the raw tables and
returns the job's result as a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.aggregates import describe_numeric, null_profile, value_counts
from tollgate.operators.quality import quality_report
from tollgate.plans import fraud
from tollgate.session import prepare_session
from tollgate.sources.files import csv_scan_inferred, read_table
from tollgate.tables.locations import fresh_location
from tollgate.tables.writers import materialize, parquet_overwrite, truncate_load

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "transactions_raw")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.score_transactions(_raw(spark, tables_dir))


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed raw transactions with missing balances set to 0 and the two 0/1 flags."""
    return fraud.transaction_features(_raw(spark, tables_dir))


def staged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions in cents with boolean flags."""
    return fraud.staged_transactions(fraud.transaction_features(_raw(spark, tables_dir)))


def transaction_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched fact rows, written as the transaction fact table and read back."""
    return materialize(_facts(spark, tables_dir), "fct_transactions", "table", fresh_location(spark, "fct_transactions"))


def fraud_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type and risk level summary, stored as a mart table."""
    return materialize(fraud.fraud_by_type(_facts(spark, tables_dir)), "fct_fraud_by_type", "table",
                       fresh_location(spark, "fct_fraud_by_type")).orderBy(F.col("fraud_count").desc())


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per risk level summary, stored as a mart table."""
    return materialize(fraud.risk_summary(_facts(spark, tables_dir)), "fct_risk_summary", "table",
                       fresh_location(spark, "fct_risk_summary")).orderBy(F.col("transaction_count").desc())


def customer_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender risk profile, stored as the customer dimension."""
    return materialize(fraud.customer_risk(_facts(spark, tables_dir)), "dim_customers", "table",
                       fresh_location(spark, "dim_customers"))


def fraud_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.fraud_kpis(_facts(spark, tables_dir))


def fraud_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.fraud_rate_by_type(_facts(spark, tables_dir))


def top_fraud_transactions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return fraud.top_fraud_transactions(_facts(spark, tables_dir), k)


def fraud_amount_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.fraud_amount_by_step(_facts(spark, tables_dir))


def transaction_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.transaction_size_distribution(_facts(spark, tables_dir))


def customer_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.customer_label_distribution(fraud.customer_risk(_facts(spark, tables_dir)))


def top_fraud_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return fraud.top_fraud_customers(_facts(spark, tables_dir), k)


def transaction_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of raw transactions by (type, fraud label)."""
    return value_counts(_raw(spark, tables_dir), ["type", "isFraud"])


def amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of raw amounts."""
    return describe_numeric(_raw(spark, tables_dir), "amount")


def transaction_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every raw column, in one row."""
    return null_profile(_raw(spark, tables_dir))


def flag_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.flag_rule_backtest(_raw(spark, tables_dir))


def approx_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders and recipients per transaction type (HyperLogLog++)."""
    raw = _raw(spark, tables_dir)
    return raw.groupBy("type").agg(
        F.approx_count_distinct("nameOrig", 0.01).alias("approx_senders"),
        F.approx_count_distinct("nameDest", 0.01).alias("approx_recipients"),
    )


def staged_transaction_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four declared tests of staged transactions, one row per test."""
    staged = fraud.staged_transactions(fraud.transaction_features(_raw(spark, tables_dir)))
    report = quality_report({"stg_transactions": staged}, fraud.staged_transaction_checks_list())
    return report.select("test", "column_name", "failures", "status")


def ingest_transactions_csv(spark: SparkSession, csv_path: str, output_path: str, n_files: int | None = None) -> DataFrame:
    """Read the raw transaction CSV by header with inferred types, derive the features and
    replace ``output_path`` with ``n_files`` Parquet files (one per task if not given); returns the
    written folder."""
    prepare_session(spark)
    features = fraud.transaction_features(csv_scan_inferred(spark, csv_path))
    parquet_overwrite(features, output_path, n_files=n_files)
    return spark.read.parquet(output_path)


def run_fraud_batch(spark: SparkSession, ingested_path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fraud batch over an ingested Parquet folder: replace the raw table with all its
    files, publish staging and facts, write the three marts, then run the declared tests.

    Returns the stored fact table and a dict with the load count, marts and test report. Tests
    run after the marts are written; a failing test does not undo them."""
    prepare_session(spark)
    raw_path = fresh_location(spark, "raw_transactions")
    loaded = truncate_load(spark, ingested_path, raw_path)
    log.info("reloaded raw transactions: %d rows", loaded.first()["row_count"])
    raw = spark.read.parquet(raw_path)
    staged = materialize(fraud.staged_transactions(raw), "stg_transactions")
    facts = materialize(fraud.transaction_facts(staged), "fct_transactions", "table", fresh_location(spark, "fct_transactions"))
    marts = {
        "fct_fraud_by_type": fraud.fraud_by_type(facts),
        "fct_risk_summary": fraud.risk_summary(facts),
        "dim_customers": fraud.customer_risk(facts),
    }
    stored = {name: materialize(df, name, "table", fresh_location(spark, name)) for name, df in marts.items()}
    report = quality_report({"stg_transactions": staged}, fraud.staged_transaction_checks_list())
    stored["loaded_rows"] = loaded
    stored["test_report"] = materialize(report, "fraud_test_report", "table", fresh_location(spark, "fraud_test_report"))
    for r in stored["test_report"].collect():
        log.info("test %s(%s): %s, %d failures", r["test"], r["column_name"], r["status"], r["failures"])
    return facts, stored


def transaction_balance_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance mismatches per type: exact, in whole cents, and floating-point noise only."""
    return fraud.balance_noise(fraud.transaction_features(_raw(spark, tables_dir)))


def fraud_account_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rings of accounts linked by fraudulent transactions, for investigators."""
    return fraud.fraud_account_networks(_facts(spark, tables_dir))
