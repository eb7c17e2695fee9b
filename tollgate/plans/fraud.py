"""The payment fraud mart.

Raw mobile-money transactions are renamed, their missing balances set to zero and two flags
added (features); money is rounded to cents and flags become booleans (staging); every row gets
a risk level, the origin balance change and a size bucket (facts). The marts and dashboard
datasets aggregate the facts. Features → staging → facts is one narrow plan with no shuffle;
each mart is one aggregate reduced map-side before its shuffle.

Money aggregates are exact: amounts are summed as decimals and means and percentages are
rounded half away from zero with integer arithmetic (see :mod:`tollgate.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.casts import flag_to_boolean
from tollgate.functions.labels import first_match_label
from tollgate.functions.numeric import decimal_of, exact_mean, exact_sum, percent, round_half_up, unrounded_percent
from tollgate.operators.aggregates import conditional_count, share_of_total
from tollgate.operators.graph import connected_components
from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import stored

# A transaction above this amount is large (200,000 exactly is not).
LARGE_TRANSACTION_AMOUNT = 200_000

# Upper bounds (exclusive) of the size buckets, smallest first; larger or unknown is VERY_LARGE.
SIZE_BUCKETS = [(10_000, "SMALL"), (100_000, "MEDIUM"), (500_000, "LARGE")]

TRANSACTION_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

FEATURE_COLUMNS = [
    "step", "type", "amount", "customer_id", "old_balance_origin", "new_balance_origin", "recipient_id",
    "old_balance_dest", "new_balance_dest", "isFraud", "isFlaggedFraud", "is_large_transaction", "balance_mismatch",
]

STAGED_COLUMNS = [
    "time_step", "transaction_type", "amount", "customer_id", "recipient_id", "old_balance_origin",
    "new_balance_origin", "old_balance_dest", "new_balance_dest", "is_fraud", "is_flagged_fraud",
    "is_large_transaction", "has_balance_mismatch",
]

FACT_COLUMNS = [*STAGED_COLUMNS, "risk_level", "origin_balance_change", "transaction_size"]

BALANCES = ["old_balance_origin", "new_balance_origin", "old_balance_dest", "new_balance_dest"]


def transaction_features(raw: DataFrame, mismatch_tolerance: float = 0.0) -> DataFrame:
    """Rename the raw columns (bound by name), set missing balances to 0 and add two 0/1 flags.

    ``is_large_transaction``: amount above 200,000. ``balance_mismatch``: the old origin
    balance minus the amount differs from the new origin balance, compared in double arithmetic
    on the filled values (so 0.3 − 0.1 against 0.2 is a mismatch). A NULL amount sets neither.
    ``mismatch_tolerance`` > 0 ignores differences up to that size."""
    amount = F.col("amount").cast("double")
    df = raw.select(
        F.col("step").cast("bigint").alias("step"),
        F.col("type").cast("string").alias("type"),
        amount.alias("amount"),
        F.col("nameOrig").alias("customer_id"),
        F.coalesce(F.col("oldbalanceOrg").cast("double"), F.lit(0.0)).alias("old_balance_origin"),
        F.coalesce(F.col("newbalanceOrig").cast("double"), F.lit(0.0)).alias("new_balance_origin"),
        F.col("nameDest").alias("recipient_id"),
        F.coalesce(F.col("oldbalanceDest").cast("double"), F.lit(0.0)).alias("old_balance_dest"),
        F.coalesce(F.col("newbalanceDest").cast("double"), F.lit(0.0)).alias("new_balance_dest"),
        F.col("isFraud").cast("bigint").alias("isFraud"),
        F.col("isFlaggedFraud").cast("bigint").alias("isFlaggedFraud"),
    )
    diff = F.col("old_balance_origin") - F.col("amount") - F.col("new_balance_origin")
    mismatch = (diff != F.lit(0.0)) if mismatch_tolerance <= 0 else (F.abs(diff) > F.lit(mismatch_tolerance))
    return df.withColumns({
        "is_large_transaction": F.when(F.col("amount") > F.lit(LARGE_TRANSACTION_AMOUNT), 1).otherwise(0).cast("int"),
        "balance_mismatch": F.when(mismatch, 1).otherwise(0).cast("int"),
    }).select(*FEATURE_COLUMNS)


def staged_transactions(features: DataFrame) -> DataFrame:
    """Rename for the warehouse, round money to cents (half away from zero) and make the four
    0/1 flags booleans."""
    return features.select(
        F.col("step").alias("time_step"),
        F.col("type").alias("transaction_type"),
        round_half_up(F.col("amount"), 2).alias("amount"),
        F.col("customer_id"),
        F.col("recipient_id"),
        *[round_half_up(F.col(b), 2).alias(b) for b in BALANCES],
        flag_to_boolean(F.col("isFraud")).alias("is_fraud"),
        flag_to_boolean(F.col("isFlaggedFraud")).alias("is_flagged_fraud"),
        flag_to_boolean(F.col("is_large_transaction")).alias("is_large_transaction"),
        flag_to_boolean(F.col("balance_mismatch")).alias("has_balance_mismatch"),
    )


def risk_level():
    """First match: fraud, mismatch with a large amount, mismatch alone, else low."""
    return first_match_label(
        [
            (F.col("is_fraud"), "CONFIRMED_FRAUD"),
            (F.col("has_balance_mismatch") & F.col("is_large_transaction"), "HIGH_RISK"),
            (F.col("has_balance_mismatch"), "MEDIUM_RISK"),
        ],
        "LOW_RISK",
    )


def transaction_size():
    """Size bucket of the staged amount; a NULL amount is VERY_LARGE."""
    return first_match_label([(F.col("amount") < F.lit(bound), label) for bound, label in SIZE_BUCKETS], "VERY_LARGE")


def transaction_facts(staged: DataFrame) -> DataFrame:
    """Staged transactions with risk level, origin balance change (cents) and size bucket."""
    return staged.withColumns({
        "risk_level": risk_level(),
        "origin_balance_change": round_half_up(F.col("old_balance_origin") - F.col("new_balance_origin"), 2),
        "transaction_size": transaction_size(),
    }).select(*FACT_COLUMNS)


def score_transactions(raw: DataFrame) -> DataFrame:
    """Raw transactions straight to fact rows; row-local, so it also scores a stream."""
    return transaction_facts(staged_transactions(transaction_features(raw)))


def fraud_by_type(facts: DataFrame) -> DataFrame:
    """Per type and risk level: count, frauds, mean and total amount (cents) and fraud rate
    (4 places), most frauds first. The risk level already encodes fraud, so the rate is 0 or
    100."""
    grouped = facts.groupBy("transaction_type", "risk_level").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        conditional_count(F.col("is_fraud")).alias("fraud_count"),
        exact_mean(F.col("amount")).alias("avg_amount"),
        exact_sum(F.col("amount")).alias("total_amount"),
    )
    return grouped.withColumn(
        "fraud_rate_pct", percent(F.col("fraud_count"), F.col("total_transactions"), 4)
    ).orderBy(F.col("fraud_count").desc())


def risk_summary(facts: DataFrame) -> DataFrame:
    """Per risk level: count, share of all rows (2 places), total amount and confirmed frauds,
    largest first."""
    grouped = facts.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum(F.col("amount")).alias("total_amount"),
        conditional_count(F.col("is_fraud")).alias("confirmed_fraud_count"),
    )
    return share_of_total(grouped, "transaction_count", "percentage", 2).select(
        "risk_level", "transaction_count", "percentage", "total_amount", "confirmed_fraud_count"
    ).orderBy(F.col("transaction_count").desc())


def customer_risk(facts: DataFrame) -> DataFrame:
    """Per sender (NULL senders form one group): counts, amounts sent (cents) and mismatches,
    labelled FRAUDSTER (any fraud), SUSPICIOUS (more than 2 mismatches) or CLEAN."""
    grouped = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        conditional_count(F.col("is_fraud")).alias("fraud_count"),
        exact_sum(F.col("amount")).alias("total_amount_sent"),
        round_half_up(F.max("amount"), 2).alias("max_transaction"),
        exact_mean(F.col("amount")).alias("avg_transaction"),
        conditional_count(F.col("has_balance_mismatch")).alias("mismatch_count"),
    )
    label = first_match_label(
        [(F.col("fraud_count") > 0, "FRAUDSTER"), (F.col("mismatch_count") > 2, "SUSPICIOUS")], "CLEAN"
    )
    return grouped.withColumn("customer_risk_label", label)


def fraud_kpis(facts: DataFrame) -> DataFrame:
    """One headline row: transactions, fraud cases and rate, total and mean fraud amount,
    high-risk count and share, distinct fraudulent senders."""
    fraud_amount = F.when(F.col("is_fraud"), F.col("amount"))
    row = facts.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        conditional_count(F.col("is_fraud")).alias("fraud_cases"),
        exact_sum(fraud_amount).alias("total_fraud_amount"),
        exact_mean(fraud_amount).alias("avg_fraud_amount"),
        conditional_count(F.col("risk_level") == F.lit("HIGH_RISK")).alias("high_risk_transactions"),
        F.count_distinct(F.when(F.col("is_fraud"), F.col("customer_id"))).alias("fraudulent_customers"),
    )
    return row.select(
        "total_transactions", "fraud_cases",
        unrounded_percent(F.col("fraud_cases"), F.col("total_transactions")).alias("fraud_rate_pct"),
        "total_fraud_amount", "avg_fraud_amount", "high_risk_transactions",
        unrounded_percent(F.col("high_risk_transactions"), F.col("total_transactions")).alias("high_risk_pct"),
        "fraudulent_customers",
    )


def fraud_rate_by_type(facts: DataFrame) -> DataFrame:
    """Per transaction type alone: count, frauds, fraud rate (4 places) and fraud amount
    (cents, 0 when the type has none)."""
    grouped = facts.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        conditional_count(F.col("is_fraud")).alias("fraud_count"),
        exact_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
    )
    return grouped.select(
        "transaction_type", "total_transactions", "fraud_count",
        percent(F.col("fraud_count"), F.col("total_transactions"), 4).alias("fraud_rate_pct"),
        F.coalesce(F.col("fraud_amount"), F.lit(0.0)).alias("fraud_amount"),
    )


def top_fraud_transactions(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest fraudulent transactions, ranked 1 (largest) to k. Each task keeps its own
    top k before they are merged, so only k rows per task move."""
    top = facts.where(F.col("is_fraud") & F.col("amount").isNotNull()).orderBy(F.col("amount").desc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("amount").desc())).cast("int"))
    return ranked.select("rank", "time_step", "transaction_type", "amount", "customer_id", "recipient_id")


def fraud_amount_by_step(facts: DataFrame) -> DataFrame:
    """Fraud cases and fraud amount (cents) per hourly step that has fraud."""
    return facts.where(F.col("is_fraud")).groupBy("time_step").agg(
        F.count(F.lit(1)).alias("fraud_count"), exact_sum(F.col("amount")).alias("fraud_amount")
    )


def transaction_size_distribution(facts: DataFrame) -> DataFrame:
    """Count, share (2 places) and frauds per size bucket."""
    grouped = facts.groupBy("transaction_size").agg(
        F.count(F.lit(1)).alias("transaction_count"), conditional_count(F.col("is_fraud")).alias("fraud_count")
    )
    return share_of_total(grouped, "transaction_count", "share_pct", 2).select(
        "transaction_size", "transaction_count", "share_pct", "fraud_count"
    )


def customer_label_distribution(customers: DataFrame) -> DataFrame:
    """Number and share (2 places) of senders per customer risk label."""
    grouped = customers.groupBy("customer_risk_label").agg(F.count(F.lit(1)).alias("customers"))
    return share_of_total(grouped, "customers", "share_pct", 2)


def top_fraud_customers(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k senders with the largest fraudulent amount (cents), with their fraud counts."""
    per_customer = facts.where(F.col("is_fraud") & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(exact_sum(F.col("amount")), F.lit(0.0)).alias("fraud_amount"),
        F.count(F.lit(1)).alias("fraud_count"),
    )
    return per_customer.orderBy(F.col("fraud_amount").desc(), F.col("customer_id")).limit(k)


def flag_rule_backtest(raw: DataFrame) -> DataFrame:
    """The source system's own fraud flag against the fraud label: hits, false alarms and
    misses with precision and recall, per type as stored and over all rows (type 'ALL').

    One rollup pass computes both levels; ``grouping`` tells the all-rows row apart from a
    NULL type."""
    flagged, fraud = F.col("isFlaggedFraud") == 1, F.col("isFraud") == 1
    not_flagged, clean = F.col("isFlaggedFraud") == 0, F.col("isFraud") == 0
    agg = raw.rollup("type").agg(
        conditional_count(flagged & fraud).alias("flagged_fraud"),
        conditional_count(flagged & clean).alias("flagged_clean"),
        conditional_count(not_flagged & fraud).alias("missed_fraud"),
        F.grouping("type").alias("__all"),
    )
    ff, fc, mf = F.col("flagged_fraud"), F.col("flagged_clean"), F.col("missed_fraud")
    return agg.select(
        F.when(F.col("__all") == 1, F.lit("ALL")).otherwise(F.col("type")).alias("type"),
        "flagged_fraud", "flagged_clean", "missed_fraud",
        F.when(ff + fc > 0, ff.cast("double") / (ff + fc)).alias("precision"),
        F.when(ff + mf > 0, ff.cast("double") / (ff + mf)).alias("recall"),
    )


def staged_transaction_checks_list():
    """The four declared tests of staged transactions."""
    from tollgate.operators.quality import Check

    return [
        Check("stg_transactions", "not_null", ["customer_id"]),
        Check("stg_transactions", "not_null", ["amount"]),
        Check("stg_transactions", "not_null", ["transaction_type"]),
        Check("stg_transactions", "accepted_values", ["transaction_type"], TRANSACTION_TYPES),
    ]


def balance_noise(features: DataFrame) -> DataFrame:
    """Per transaction type: origin balance mismatches found by the exact double comparison,
    those that remain when the three amounts are compared in whole cents, and those that are
    floating-point noise only."""
    def cents(c: str):
        return F.round(F.col(c) * F.lit(100)).cast("bigint")

    in_cents = (cents("old_balance_origin") - F.coalesce(cents("amount"), F.lit(0))) != cents("new_balance_origin")
    real = F.col("amount").isNotNull() & in_cents
    exact = F.col("balance_mismatch") == 1
    return features.groupBy("type").agg(
        F.count(F.lit(1)).alias("transactions"),
        conditional_count(exact).alias("exact_mismatches"),
        conditional_count(real).alias("cent_mismatches"),
        conditional_count(exact & ~real).alias("noise_only_mismatches"),
    )


def fraud_account_networks(facts: DataFrame) -> DataFrame:
    """Accounts joined by fraudulent transactions, directly or through others: one row per account
    with its network's smallest account, size, frauds received and their exact amount.

    Frauds are first reduced to one row per recipient, and the networks are stored apart from the
    accounts, so that an account or a network with very many frauds stays cheap. A NULL sender is no
    account."""
    frauds = stored(facts.where(F.col("is_fraud")).select("customer_id", "recipient_id", "amount"), "fraud-links")
    received = frauds.groupBy(F.col("recipient_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("frauds"), F.sum(decimal_of(F.col("amount"))).alias("total"))
    accounts = frauds.select(F.explode(F.array("customer_id", "recipient_id")).alias("account_id")).dropna().distinct()
    linked = connected_components(frauds.select("customer_id", "recipient_id").distinct(), "customer_id", "recipient_id")
    members = stored(accounts.join(linked.withColumnRenamed("node", "account_id"), "account_id", "left")
                     .select("account_id", F.coalesce("component", "account_id").alias("network_id")), "fraud-network-members")
    networks = stored(members.join(received, "account_id", "left").groupBy("network_id").agg(
        F.count(F.lit(1)).alias("network_accounts"), F.coalesce(F.sum("frauds"), F.lit(0)).alias("network_frauds"),
        F.sum("total").cast("double").alias("network_amount")), "fraud-networks")
    return members.join(sized_broadcast(networks), "network_id").select(
        "account_id", "network_id", "network_accounts", "network_frauds", "network_amount")
