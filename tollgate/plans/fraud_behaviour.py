"""How senders behave over time: activity in the last day, the history of their risk labels, and which
traits fraud has in common.

A few senders are very active. Their transactions are therefore reduced to one row per hour before they
are put in order, so that no window holds more rows of a sender than the simulation has hours."""

from __future__ import annotations

from itertools import compress, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.labels import first_match_label
from tollgate.functions.numeric import decimal_of, unrounded_percent
from tollgate.operators.aggregates import conditional_count
from tollgate.plans.fraud import score_transactions
from tollgate.session import prepare_session
from tollgate.sources.files import read_table
from tollgate.tables.locations import fresh_location, single_writer
from tollgate.tables.snapshots import latest_snapshot, write_snapshot

TRAITS = ["transaction_type", "transaction_size", "has_balance_mismatch", "account_emptied", "hour_of_day"]
HISTORY_COLUMNS = ["customer_id", "customer_risk_label", "valid_from", "valid_to", "total_transactions", "fraud_count", "mismatch_count"]


def fraud_patterns_from(facts: DataFrame) -> DataFrame:
    """Transactions, frauds, fraud rate, share of all frauds and lift for every combination of values of
    every subset of ``TRAITS``. The facts are counted once, by all traits together; the subsets add up
    these few counts."""
    traits = facts.select(
        "transaction_type", "transaction_size", "has_balance_mismatch", "is_fraud",
        F.coalesce((F.col("old_balance_origin") > 0) & (F.col("new_balance_origin") == 0), F.lit(False)).alias("account_emptied"),
        (F.col("time_step") % 24).cast("int").alias("hour_of_day"))
    cells = traits.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"), conditional_count(F.col("is_fraud")).alias("f"))
    names = {sum(1 << (len(TRAITS) - 1 - i) for i, used in enumerate(chosen) if not used): ",".join(compress(TRAITS, chosen))
             for chosen in product([False, True], repeat=len(TRAITS))}
    label = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    counted = cells.cube(*TRAITS).agg(F.sum("n").alias("transactions"), F.sum("f").alias("frauds"), F.grouping_id().cast("int").alias("left_out"))
    everything = Window.partitionBy()  # as many rows as there are combinations of values
    whole = F.col("left_out") == (1 << len(TRAITS)) - 1
    all_rows, all_frauds = (F.max(F.when(whole, F.col(c))).over(everything) for c in ("transactions", "frauds"))
    rate = unrounded_percent(F.col("frauds"), F.col("transactions"))
    return counted.select(label[F.col("left_out")].alias("traits"), *TRAITS, "transactions", "frauds", rate.alias("fraud_rate_pct"),
                          unrounded_percent(F.col("frauds"), all_frauds).alias("fraud_share_pct"),
                          F.when(all_frauds > 0, rate / unrounded_percent(all_frauds, all_rows)).alias("lift"))


def sender_recent_activity_from(raw: DataFrame, hours: int = 24) -> DataFrame:
    """Every transaction with what its sender did in the ``hours`` up to and including its own: number of
    transactions, amount and different recipients, the hours since the one before, and whether the
    recipient is new to the sender. All five are NULL without a sender.

    A recipient counts from the hour of a payment until ``hours`` later, or until the next payment to them,
    so different recipients are found by adding up arrivals and departures."""
    known = raw.where(F.col("nameOrig").isNotNull())
    hourly = known.groupBy("nameOrig", "nameDest", "step").agg(F.count(F.lit(1)).alias("n"), F.sum(decimal_of(F.col("amount"), 6)).alias("amount"))
    to_recipient = Window.partitionBy("nameOrig", "nameDest").orderBy("step")
    visits = hourly.withColumns({"new_recipient": F.row_number().over(to_recipient) == 1,
                                 "until": F.least(F.col("step") + hours, F.lead("step").over(to_recipient))})
    arrivals = F.array(F.struct("step", "n", "amount", F.lit(1).alias("recipients")),
                       F.struct(F.col("until").alias("step"), F.lit(0).cast("long").alias("n"), F.lit(None).cast(hourly.schema["amount"].dataType).alias("amount"),
                                F.lit(-1).alias("recipients")))
    steps = visits.select("nameOrig", F.explode(arrivals).alias("a")).select("nameOrig", "a.*").groupBy("nameOrig", "step").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.sum("recipients").alias("recipients"))
    in_order = Window.partitionBy("nameOrig").orderBy("step")
    recent = in_order.rangeBetween(1 - hours, 0)
    before = F.last(F.when(F.col("n") > 0, F.col("step")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    activity = steps.select("nameOrig", "step", "n", F.sum("n").over(recent).alias("sent_24h"), F.round(F.sum("amount").over(recent), 2).cast("double").alias("amount_24h"),
                            F.sum("recipients").over(in_order).alias("recipients_24h"), (F.col("step") - before).alias("hours_since_previous")).where("n > 0").drop("n")
    found = visits.select("nameOrig", "nameDest", "step", "new_recipient").join(activity, ["nameOrig", "step"])
    return raw.select("step", "type", "amount", "nameOrig", "nameDest", "isFraud").join(found, ["nameOrig", "nameDest", "step"], "left").select(
        "step", "type", "amount", "nameOrig", "nameDest", "isFraud", "sent_24h", "amount_24h", "recipients_24h", "hours_since_previous", "new_recipient")


def _label_periods(hourly: DataFrame) -> DataFrame:
    """Periods of unchanged label from counts per customer and step. A label only ever gets worse."""
    so_far = Window.partitionBy("customer_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["total_transactions", "fraud_count", "mismatch_count"]
    running = hourly.select("customer_id", "step", *[F.sum(c).over(so_far).alias(c) for c in counts])
    label = first_match_label([(F.col("fraud_count") > 0, "FRAUDSTER"), (F.col("mismatch_count") > 2, "SUSPICIOUS")], "CLEAN")
    periods = running.withColumn("customer_risk_label", label).groupBy("customer_id", "customer_risk_label").agg(
        F.min("step").alias("valid_from"), *[F.max(c).alias(c) for c in counts])
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.withColumn("valid_to", following).select(*HISTORY_COLUMNS)


def extend_risk_history(spark: SparkSession, path: str, facts: DataFrame) -> DataFrame:
    """Take the steps that the history at ``path`` lacks into it; returns the history.

    The table is kept as snapshots named by the last step they include. Steps up to it are not read
    again, so running a load twice changes nothing; steps have to arrive in order."""
    with single_writer(spark, path):
        done, history = latest_snapshot(spark, path)
        flags = {"total_transactions": F.lit(True), "fraud_count": F.col("is_fraud"), "mismatch_count": F.col("has_balance_mismatch")}
        new = facts if done is None else facts.where(F.col("time_step") > done)
        last = new.agg(F.max("time_step")).first()[0]
        if last is None and history is not None:
            return history
        hourly = new.groupBy("customer_id", F.col("time_step").alias("step")).agg(*[conditional_count(c).alias(n) for n, c in flags.items()])
        if history is not None:
            # What a period added to the counts, put at its start, leads to the same periods again.
            earlier = Window.partitionBy("customer_id").orderBy("valid_from")
            hourly = hourly.unionByName(history.select("customer_id", F.col("valid_from").alias("step"),
                                                       *[(F.col(n) - F.coalesce(F.lag(n).over(earlier), F.lit(0))).alias(n) for n in flags]))
        return write_snapshot(_label_periods(hourly), path, last or 0)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "transactions_raw")


def fraud_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which combinations of traits distinguish fraudulent transactions."""
    return fraud_patterns_from(score_transactions(_raw(spark, tables_dir)))


def sender_recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 24 hours of the sender of every transaction."""
    return sender_recent_activity_from(_raw(spark, tables_dir))


def customer_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every sender's risk label, stored as a table."""
    return extend_risk_history(spark, fresh_location(spark, "customer_risk_history"), score_transactions(_raw(spark, tables_dir)))
