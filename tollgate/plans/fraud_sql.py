"""DuckDB SQL stating what the fraud mart queries return, over ``transactions_raw``.

DuckDB rounds a double on its binary value (1.005 → 1.0); the mart rounds half away from zero
on the shortest decimal form (1.005 → 1.01). The SQL therefore rounds through the double's
shortest text. Exact means and percentages use integer division, the same formula as the Spark
side: floor((2·|sum|·10^d + n) / (2·n)) units of 10^-d."""


def _round2(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)"


def _exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,2))) AS DOUBLE)"


def _exact_mean(x: str) -> str:
    s = f"sum(CAST({x} AS DECIMAL(38,2)))"
    n = f"count({x})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * CAST((2 * CAST(abs({s}) * 100 AS HUGEINT) + {n}) "
            f"// (2 * {n}) AS DOUBLE) / 100 END")


def _percent(part: str, whole: str, digits: int) -> str:
    return f"CAST((2 * CAST({part} AS HUGEINT) * {100 * 10 ** digits} + {whole}) // (2 * {whole}) AS DOUBLE) / {10 ** digits}"


TRANSACTION_FEATURES = """
SELECT step, type, amount, nameOrig AS customer_id,
       coalesce(oldbalanceOrg, 0) AS old_balance_origin, coalesce(newbalanceOrig, 0) AS new_balance_origin,
       nameDest AS recipient_id, coalesce(oldbalanceDest, 0) AS old_balance_dest,
       coalesce(newbalanceDest, 0) AS new_balance_dest, isFraud, isFlaggedFraud,
       CAST(CASE WHEN amount > 200000 THEN 1 ELSE 0 END AS INTEGER) AS is_large_transaction,
       CAST(CASE WHEN coalesce(oldbalanceOrg, 0) - amount <> coalesce(newbalanceOrig, 0) THEN 1 ELSE 0 END AS INTEGER)
         AS balance_mismatch
FROM transactions_raw
"""

STAGED_TRANSACTIONS = f"""
SELECT step AS time_step, type AS transaction_type, {_round2('amount')} AS amount, customer_id, recipient_id,
       {_round2('old_balance_origin')} AS old_balance_origin, {_round2('new_balance_origin')} AS new_balance_origin,
       {_round2('old_balance_dest')} AS old_balance_dest, {_round2('new_balance_dest')} AS new_balance_dest,
       isFraud <> 0 AS is_fraud, isFlaggedFraud <> 0 AS is_flagged_fraud,
       is_large_transaction <> 0 AS is_large_transaction, balance_mismatch <> 0 AS has_balance_mismatch
FROM ({TRANSACTION_FEATURES}) f
"""

TRANSACTION_FACTS = f"""
SELECT *,
       CASE WHEN is_fraud THEN 'CONFIRMED_FRAUD'
            WHEN has_balance_mismatch AND is_large_transaction THEN 'HIGH_RISK'
            WHEN has_balance_mismatch THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END AS risk_level,
       {_round2('old_balance_origin - new_balance_origin')} AS origin_balance_change,
       CASE WHEN amount < 10000 THEN 'SMALL' WHEN amount < 100000 THEN 'MEDIUM'
            WHEN amount < 500000 THEN 'LARGE' ELSE 'VERY_LARGE' END AS transaction_size
FROM ({STAGED_TRANSACTIONS}) s
"""

FRAUD_BY_TYPE = f"""
SELECT transaction_type, risk_level, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud) AS fraud_count,
       {_exact_mean('amount')} AS avg_amount, {_exact_sum('amount')} AS total_amount,
       {_percent('count(*) FILTER (WHERE is_fraud)', 'count(*)', 4)} AS fraud_rate_pct
FROM ({TRANSACTION_FACTS}) f GROUP BY 1, 2
"""

RISK_SUMMARY = f"""
SELECT risk_level, transaction_count, {_percent('transaction_count', 'total', 2)} AS percentage, total_amount,
       confirmed_fraud_count
FROM (
  SELECT risk_level, count(*) AS transaction_count, {_exact_sum('amount')} AS total_amount,
         count(*) FILTER (WHERE is_fraud) AS confirmed_fraud_count, sum(count(*)) OVER () AS total
  FROM ({TRANSACTION_FACTS}) f GROUP BY 1
) g
"""

CUSTOMER_RISK = f"""
SELECT customer_id, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       {_exact_sum('amount')} AS total_amount_sent, max(amount) AS max_transaction,
       {_exact_mean('amount')} AS avg_transaction,
       count(*) FILTER (WHERE has_balance_mismatch) AS mismatch_count,
       CASE WHEN count(*) FILTER (WHERE is_fraud) > 0 THEN 'FRAUDSTER'
            WHEN count(*) FILTER (WHERE has_balance_mismatch) > 2 THEN 'SUSPICIOUS' ELSE 'CLEAN' END AS customer_risk_label
FROM ({TRANSACTION_FACTS}) f GROUP BY 1
"""

FRAUD_KPIS = f"""
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_cases,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) * 100 / count(*) AS fraud_rate_pct,
       {_exact_sum('CASE WHEN is_fraud THEN amount END')} AS total_fraud_amount,
       {_exact_mean('CASE WHEN is_fraud THEN amount END')} AS avg_fraud_amount,
       count(*) FILTER (WHERE risk_level = 'HIGH_RISK') AS high_risk_transactions,
       CAST(count(*) FILTER (WHERE risk_level = 'HIGH_RISK') AS DOUBLE) * 100 / count(*) AS high_risk_pct,
       count(DISTINCT CASE WHEN is_fraud THEN customer_id END) AS fraudulent_customers
FROM ({TRANSACTION_FACTS}) f
"""

FRAUD_RATE_BY_TYPE = f"""
SELECT transaction_type, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       {_percent('count(*) FILTER (WHERE is_fraud)', 'count(*)', 4)} AS fraud_rate_pct,
       coalesce({_exact_sum('CASE WHEN is_fraud THEN amount END')}, 0) AS fraud_amount
FROM ({TRANSACTION_FACTS}) f GROUP BY 1
"""

FRAUD_AMOUNT_BY_STEP = f"""
SELECT time_step, count(*) AS fraud_count, {_exact_sum('amount')} AS fraud_amount
FROM ({TRANSACTION_FACTS}) f WHERE is_fraud GROUP BY 1
"""

TRANSACTION_SIZE_DISTRIBUTION = f"""
SELECT transaction_size, transaction_count, {_percent('transaction_count', 'total', 2)} AS share_pct, fraud_count
FROM (
  SELECT transaction_size, count(*) AS transaction_count, count(*) FILTER (WHERE is_fraud) AS fraud_count,
         sum(count(*)) OVER () AS total
  FROM ({TRANSACTION_FACTS}) f GROUP BY 1
) g
"""

CUSTOMER_LABEL_DISTRIBUTION = f"""
SELECT customer_risk_label, customers, {_percent('customers', 'total', 2)} AS share_pct
FROM (SELECT customer_risk_label, count(*) AS customers, sum(count(*)) OVER () AS total
      FROM ({CUSTOMER_RISK}) c GROUP BY 1) g
"""

TRANSACTION_VALUE_COUNTS = "SELECT type, isFraud, count(*) AS count FROM transactions_raw GROUP BY 1, 2"

AMOUNT_SUMMARY = """
SELECT count(amount) AS count, CAST(sum(CAST(amount AS DECIMAL(38,9))) AS DOUBLE) / count(amount) AS mean,
       stddev_samp(amount) AS stddev, min(amount) AS min, max(amount) AS max
FROM transactions_raw
"""

TRANSACTION_NULL_PROFILE = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in [
        "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest",
        "newbalanceDest", "isFraud", "isFlaggedFraud"]
) + " FROM transactions_raw"

FLAG_RULE_BACKTEST = """
WITH g AS (
  SELECT type, count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS flagged_fraud,
         count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 0) AS flagged_clean,
         count(*) FILTER (WHERE isFlaggedFraud = 0 AND isFraud = 1) AS missed_fraud
  FROM transactions_raw GROUP BY 1
  UNION ALL
  SELECT 'ALL', count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1),
         count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 0),
         count(*) FILTER (WHERE isFlaggedFraud = 0 AND isFraud = 1)
  FROM transactions_raw
)
SELECT type, flagged_fraud, flagged_clean, missed_fraud,
       CASE WHEN flagged_fraud + flagged_clean > 0 THEN CAST(flagged_fraud AS DOUBLE) / (flagged_fraud + flagged_clean) END AS precision,
       CASE WHEN flagged_fraud + missed_fraud > 0 THEN CAST(flagged_fraud AS DOUBLE) / (flagged_fraud + missed_fraud) END AS recall
FROM g
"""

STAGED_TRANSACTION_CHECKS = f"""
WITH s AS ({STAGED_TRANSACTIONS}),
r AS (
  SELECT 'not_null' AS test, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM s
  UNION ALL SELECT 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM s
  UNION ALL SELECT 'accepted_values', 'transaction_type', count(DISTINCT transaction_type) FILTER (
      WHERE transaction_type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')) FROM s
)
SELECT test, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""

TRANSACTION_BALANCE_NOISE = f"""
WITH f AS ({TRANSACTION_FEATURES}),
c AS (SELECT *, amount IS NOT NULL AND (CAST(round(old_balance_origin * 100) AS BIGINT) - CAST(round(amount * 100) AS BIGINT))
                <> CAST(round(new_balance_origin * 100) AS BIGINT) AS real_mismatch FROM f)
SELECT type, count(*) AS transactions, count(*) FILTER (WHERE balance_mismatch = 1) AS exact_mismatches,
       count(*) FILTER (WHERE real_mismatch) AS cent_mismatches,
       count(*) FILTER (WHERE balance_mismatch = 1 AND NOT real_mismatch) AS noise_only_mismatches
FROM c GROUP BY 1
"""

FRAUD_ACCOUNT_NETWORKS = f"""
WITH RECURSIVE f AS MATERIALIZED (
  SELECT customer_id AS s, recipient_id AS r, amount FROM ({TRANSACTION_FACTS}) t WHERE is_fraud
), links AS MATERIALIZED (
  SELECT s AS a, r AS b FROM f WHERE s IS NOT NULL UNION SELECT r, s FROM f WHERE s IS NOT NULL UNION SELECT r, r FROM f
  UNION SELECT s, s FROM f WHERE s IS NOT NULL
), reach AS (
  SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), members AS (SELECT a AS account_id, min(b) AS network_id FROM reach GROUP BY 1),
frauds AS (
  SELECT network_id, count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total
  FROM f JOIN members ON f.r = members.account_id GROUP BY 1
)
SELECT account_id, m.network_id, count(*) OVER (PARTITION BY m.network_id) AS network_accounts, n AS network_frauds, total AS network_amount
FROM members m JOIN frauds USING (network_id)
"""

SENDER_RECENT_ACTIVITY = """
WITH hourly AS (
  SELECT nameOrig, step, count(*) AS n, sum(CAST(amount AS DECIMAL(38,6))) AS amount, list(DISTINCT nameDest) AS recipients
  FROM transactions_raw WHERE nameOrig IS NOT NULL GROUP BY ALL
), activity AS (
  SELECT a.nameOrig, a.step, CAST(sum(b.n) FILTER (WHERE b.step > a.step - 24) AS BIGINT) AS sent_24h,
         CAST(round(sum(b.amount) FILTER (WHERE b.step > a.step - 24), 2) AS DOUBLE) AS amount_24h,
         len(list_distinct(flatten(list(b.recipients) FILTER (WHERE b.step > a.step - 24)))) AS recipients_24h,
         a.step - max(b.step) FILTER (WHERE b.step < a.step) AS hours_since_previous
  FROM hourly a JOIN hourly b ON a.nameOrig = b.nameOrig AND b.step <= a.step GROUP BY a.nameOrig, a.step
), first_payments AS (
  SELECT nameOrig, nameDest, min(step) AS first_step FROM transactions_raw WHERE nameOrig IS NOT NULL GROUP BY ALL
)
SELECT t.step, type, amount, t.nameOrig, t.nameDest, isFraud, sent_24h, amount_24h, recipients_24h, hours_since_previous,
       t.step = first_step AS new_recipient
FROM transactions_raw t LEFT JOIN activity a ON t.nameOrig = a.nameOrig AND t.step = a.step
LEFT JOIN first_payments f ON t.nameOrig = f.nameOrig AND t.nameDest = f.nameDest
"""

CUSTOMER_RISK_HISTORY = f"""
WITH running AS (
  SELECT customer_id, time_step, count(*) OVER w AS total_transactions, count(*) FILTER (WHERE is_fraud) OVER w AS fraud_count,
         count(*) FILTER (WHERE has_balance_mismatch) OVER w AS mismatch_count
  FROM ({TRANSACTION_FACTS}) f
  WINDOW w AS (PARTITION BY customer_id ORDER BY time_step RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), periods AS (
  SELECT customer_id, CASE WHEN fraud_count > 0 THEN 'FRAUDSTER' WHEN mismatch_count > 2 THEN 'SUSPICIOUS' ELSE 'CLEAN' END AS customer_risk_label,
         min(time_step) AS valid_from, max(total_transactions) AS total_transactions, max(fraud_count) AS fraud_count, max(mismatch_count) AS mismatch_count
  FROM running GROUP BY 1, 2
)
SELECT customer_id, customer_risk_label, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       total_transactions, fraud_count, mismatch_count
FROM periods
"""

_TRAITS = ["transaction_type", "transaction_size", "has_balance_mismatch", "account_emptied", "hour_of_day"]

FRAUD_PATTERNS = f"""
WITH counted AS (
  SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({t}) = 0 THEN '{t}' END" for t in _TRAITS)}) AS traits, {', '.join(_TRAITS)},
         count(*) AS transactions, count(*) FILTER (WHERE is_fraud) AS frauds
  FROM (SELECT *, coalesce(old_balance_origin > 0 AND new_balance_origin = 0, FALSE) AS account_emptied,
               CAST(time_step % 24 AS INTEGER) AS hour_of_day FROM ({TRANSACTION_FACTS}) t) f
  GROUP BY CUBE ({', '.join(_TRAITS)})
), whole AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f FROM ({TRANSACTION_FACTS}) t)
SELECT traits, {', '.join(_TRAITS)}, transactions, frauds, frauds * 100.0::DOUBLE / transactions AS fraud_rate_pct,
       CASE WHEN f > 0 THEN frauds * 100.0::DOUBLE / f END AS fraud_share_pct,
       CASE WHEN f > 0 THEN (frauds * 100.0::DOUBLE / transactions) / (f * 100.0::DOUBLE / n) END AS lift
FROM counted, whole WHERE n > 0
"""
