"""Figures for any range of days from one stored summary per day.

A summary holds counts, the exact fraud amount and two sketches: one estimates how many different senders
there were, the other which amount has a given rank. Sketches can be merged, so a range of days is
answered from its days' summaries, however many transactions these had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.numeric import decimal_of
from tollgate.session import prepare_session
from tollgate.sources.files import read_table
from tollgate.tables.locations import fresh_location

DAYS = 31
# Sketch sizes: 2^14 registers give senders within 1% (one standard deviation), 2000 items ranks within 0.2%.
SENDER_REGISTERS_LOG2, AMOUNT_ITEMS = 14, 2000


def store_daily_summaries(raw: DataFrame, path: str) -> DataFrame:
    """Write the summary of every day that ``raw`` has transactions of, replacing these days only."""
    day = F.floor((F.col("step") - 1) / 24).cast("int") + 1
    fraud = F.col("isFraud") == 1
    (raw.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(fraud).alias("fraud_cases"),
        F.sum(F.when(fraud, decimal_of(F.col("amount"), 6))).alias("fraud_amount"), F.count("amount").alias("amounts"),
        F.hll_sketch_agg("nameOrig", SENDER_REGISTERS_LOG2).alias("senders"),
        F.kll_sketch_agg_double("amount", AMOUNT_ITEMS).alias("amount_ranks"))
     .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return raw.sparkSession.read.parquet(path)


def figures_of_all_ranges(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """One row for each pair of a first and a last day up to ``days``. Every summary is handed to the first
    days it may belong to, where the ranges grow day by day."""
    calendar = summaries.sparkSession.range(1, days + 1).select(F.col("id").cast("int").alias("last_day"))
    daily = calendar.join(summaries.withColumnRenamed("day", "last_day"), "last_day", "left")
    grown = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = daily.withColumn("first_day", F.explode(F.sequence(F.lit(1), "last_day"))).select(
        "first_day", "last_day", *[F.coalesce(F.sum(c).over(grown), F.lit(0)).alias(c) for c in ("transactions", "fraud_cases", "amounts")],
        F.round(F.sum("fraud_amount").over(grown), 2).cast("double").alias("fraud_amount"),
        F.hll_union_agg("senders").over(grown).alias("senders"), F.kll_merge_agg_double("amount_ranks").over(grown).alias("amount_ranks"))

    def amount_at(rank: float, name: str):
        return F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("amount_ranks", F.lit(rank))).alias(name)

    return merged.select("first_day", "last_day", "transactions", "fraud_cases", "fraud_amount",
                         F.when(F.col("transactions") > 0, F.hll_sketch_estimate("senders")).otherwise(0).alias("senders"),
                         amount_at(0.5, "median_amount"), amount_at(0.99, "p99_amount"))


def fraud_figures_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summaries and answer all ranges of days from them."""
    prepare_session(spark)
    return figures_of_all_ranges(store_daily_summaries(read_table(spark, tables_dir, "transactions_raw"), fresh_location(spark, "daily_fraud_summaries")))
