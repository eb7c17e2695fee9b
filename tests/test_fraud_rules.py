"""Fraud rules on hand-built transactions (the names and amounts are made up for the test)."""

from __future__ import annotations

from tollgate.plans import fraud

RAW = ("step bigint, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
       "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud bigint, isFlaggedFraud bigint")


def raw_row(step=1, type_="TRANSFER", amount=100.0, orig="C1", old=100.0, new=0.0, dest="M1", fraud_=0, flag=0):
    return (step, type_, amount, orig, old, new, dest, 0.0, 0.0, fraud_, flag)


def test_large_and_mismatch_flags(spark):
    rows = [
        raw_row(amount=200000.0, old=200000.0, new=0.0),
        raw_row(amount=200000.01, old=200000.01, new=0.0),
        raw_row(amount=0.1, old=0.3, new=0.2),
        raw_row(amount=None, old=5.0, new=1.0),
        raw_row(amount=10.0, old=None, new=None),
    ]
    f = fraud.transaction_features(spark.createDataFrame(rows, RAW)).collect()
    assert [(r.is_large_transaction, r.balance_mismatch) for r in f] == [(0, 0), (1, 0), (0, 1), (0, 0), (0, 1)]
    assert f[4].old_balance_origin == 0.0 and f[3].amount is None


def test_risk_levels_and_sizes(spark):
    rows = [
        raw_row(amount=300000.0, old=300000.0, new=0.0),           # large, balanced, not fraud
        raw_row(amount=300000.0, old=1.0, new=0.0),                # large and mismatch
        raw_row(amount=9999.99, old=1.0, new=0.0),                 # mismatch only
        raw_row(amount=10000.0, old=10000.0, new=0.0, fraud_=1),   # fraud wins
        raw_row(amount=100000.0, old=100000.0, new=0.0),
        raw_row(amount=500000.0, old=500000.0, new=0.0),
        raw_row(amount=None, old=0.0, new=0.0),
    ]
    facts = fraud.score_transactions(spark.createDataFrame(rows, RAW)).collect()
    assert [r.risk_level for r in facts] == [
        "LOW_RISK", "HIGH_RISK", "MEDIUM_RISK", "CONFIRMED_FRAUD", "LOW_RISK", "LOW_RISK", "LOW_RISK"]
    assert [r.transaction_size for r in facts] == [
        "LARGE", "LARGE", "SMALL", "MEDIUM", "LARGE", "VERY_LARGE", "VERY_LARGE"]


def test_customer_labels(spark):
    rows = ([raw_row(orig="C2", old=5.0, new=0.0)] * 2 + [raw_row(orig="C3", old=5.0, new=0.0)] * 3
            + [raw_row(orig="C4", old=100.0, new=0.0, fraud_=1)] + [raw_row(orig=None)])
    facts = fraud.score_transactions(spark.createDataFrame(rows, RAW))
    labels = {r.customer_id: r.customer_risk_label for r in fraud.customer_risk(facts).collect()}
    assert labels == {"C2": "CLEAN", "C3": "SUSPICIOUS", "C4": "FRAUDSTER", None: "CLEAN"}


def test_mart_laws(spark, small_dir):
    from tollgate.sources.files import read_table

    facts = fraud.score_transactions(read_table(spark, small_dir, "transactions_raw"))
    n = facts.count()
    summary = fraud.risk_summary(facts).collect()
    assert sum(r.transaction_count for r in summary) == n
    assert abs(sum(r.percentage for r in summary) - 100) < 0.05
    sizes = fraud.transaction_size_distribution(facts).collect()
    assert sum(r.transaction_count for r in sizes) == n
    by_type = fraud.fraud_by_type(facts).collect()
    assert all(r.fraud_rate_pct in (0.0, 100.0) for r in by_type)
    assert [r.fraud_count for r in by_type] == sorted((r.fraud_count for r in by_type), reverse=True)


def test_top_fraud_transactions_ranks(spark, small_dir):
    from tollgate.sources.files import read_table

    facts = fraud.score_transactions(read_table(spark, small_dir, "transactions_raw"))
    top = fraud.top_fraud_transactions(facts, 5).collect()
    amounts = sorted((r.amount for r in facts.where("is_fraud and amount is not null").collect()), reverse=True)[:5]
    assert [r.amount for r in top] == amounts and [r.rank for r in top] == [1, 2, 3, 4, 5]
