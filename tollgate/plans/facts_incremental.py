"""Incremental builds of the trip fact table.

A run computes trip facts from the raw files, keeps only trips picked up strictly after the
table's latest pickup, and merges them on ``trip_id`` (a matching row is replaced, others are
inserted). The table is partitioned by pickup month, which ``trip_id`` determines, so a run
rewrites only the months its trips fall in. An empty table takes every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.temporal import month_start
from tollgate.operators.filters import filter_after_high_water
from tollgate.plans.loads import rows_up_to_month
from tollgate.plans.trips import FACT_COLUMNS, TripWarehouse
from tollgate.session import prepare_session
from tollgate.sources.files import read_table
from tollgate.tables.locations import fresh_location, stored
from tollgate.tables.merge import incremental_upsert
from tollgate.tables.writers import read_stored, table_exists

PARTITION = "pickup_month"


def facts_from_months(spark: SparkSession, tables_dir: str, last_month: int | None, carry: Sequence[str] = ()) -> DataFrame:
    """Trip facts computed from the yellow and green rows whose file month is at most
    ``last_month`` (all rows when None)."""
    green = read_table(spark, tables_dir, "green_trips")
    yellow = read_table(spark, tables_dir, "yellow_trips")
    if last_month is not None:
        green = rows_up_to_month(green, last_month)
        yellow = rows_up_to_month(yellow, last_month)
    return TripWarehouse(spark, tables_dir, carry=carry, green=green, yellow=yellow).facts()


def merge_increment(spark: SparkSession, target_path: str, increment: DataFrame, columns: Sequence[str]) -> None:
    """Apply the high-water rule and merge on ``trip_id`` into the table at ``target_path``. The merge
    reads its rows several times, so they are computed and stored once."""
    batch = increment
    if table_exists(spark, target_path):
        batch = filter_after_high_water(increment, "pickup_datetime", read_stored(spark, target_path, merge_schema=True))
    batch = batch.withColumn(PARTITION, month_start(F.col("pickup_datetime")))
    incremental_upsert(spark, target_path, stored(batch, "fact-increment"), "trip_id", PARTITION, [*columns])


def stored_facts(spark: SparkSession, target_path: str, facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The stored table, read with the columns and types of ``facts``; a column that no stored row
    has yet is NULL."""
    return spark.read.schema(facts.select(*columns).schema).parquet(target_path).select(*columns)


def trip_facts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact table from the January–March files, then run one increment from all files."""
    prepare_session(spark)
    target = fresh_location(spark, "fct_trips_incremental")
    merge_increment(spark, target, facts_from_months(spark, tables_dir, 3), FACT_COLUMNS)
    facts = facts_from_months(spark, tables_dir, None)
    merge_increment(spark, target, facts, FACT_COLUMNS)
    return stored_facts(spark, target, facts, FACT_COLUMNS)


def trip_facts_monthly_replay(spark: SparkSession, tables_dir: str, passes: int = 6) -> DataFrame:
    """Replay monthly increments in order from an empty table; ``loaded_in_pass`` records the
    pass that inserted or last replaced each row. Late trips picked up before the table's
    latest pickup are lost, which a full rebuild would keep."""
    prepare_session(spark)
    target = fresh_location(spark, "fct_trips_replay")
    columns = [*FACT_COLUMNS, "loaded_in_pass"]
    for m in range(1, passes + 1):
        increment = facts_from_months(spark, tables_dir, m).withColumn("loaded_in_pass", F.lit(m).cast("int"))
        merge_increment(spark, target, increment, columns)
    return stored_facts(spark, target, increment, columns)


def trip_facts_new_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge an increment carrying ``congestion_surcharge``, which the table lacks: the column is
    appended, rows not replaced read NULL, and the 27 existing columns keep their types."""
    prepare_session(spark)
    target = fresh_location(spark, "fct_trips_new_columns")
    merge_increment(spark, target, facts_from_months(spark, tables_dir, 3), FACT_COLUMNS)
    carry = ["congestion_surcharge"]
    facts = facts_from_months(spark, tables_dir, None, carry)
    merge_increment(spark, target, facts, [*FACT_COLUMNS, *carry])
    return stored_facts(spark, target, facts, [*FACT_COLUMNS, *carry])


def trip_facts_replay_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips a full rebuild keeps but the six-pass monthly replay never loaded, per service and
    pickup month: the late arrivals the strict high-water rule drops."""
    replayed = trip_facts_monthly_replay(spark, tables_dir).select("trip_id")
    full = facts_from_months(spark, tables_dir, None)
    lost = full.join(replayed, ["trip_id"], "left_anti")
    return lost.groupBy("service_type", month_start(F.col("pickup_datetime")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("lost_trips")
    )
