"""Loads that meet failed runs, missing columns and empty increments."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tollgate.operators.joins import sized_broadcast
from tollgate.plans.facts_incremental import merge_increment, stored_facts
from tollgate.plans.loads import MergedTripTable, lookup_tables_load
from tollgate.sources.files import read_table
from tollgate.tables.locations import fresh_location


def month(spark, name):
    return read_table(spark, data_dir("sf0.001"), "yellow_trips").where(F.col("filename") == name)


def test_retry_after_a_failed_first_load_and_a_month_without_a_column(spark):
    table = MergedTripTable(spark, fresh_location(spark, "retry"))
    table.create_if_absent()
    assert table.table().isEmpty()
    first, second = month(spark, "yellow_tripdata_2024-01.csv"), month(spark, "yellow_tripdata_2024-02.csv")
    table.load_file(first)
    table.load_file(second.drop("congestion_surcharge"))
    by_file = {r[0]: r[1:] for r in table.table().groupBy("filename").agg(F.count("congestion_surcharge"), F.count("extra")).collect()}
    assert by_file["yellow_tripdata_2024-01.csv"][0] > 0
    assert by_file["yellow_tripdata_2024-02.csv"][0] == 0 and by_file["yellow_tripdata_2024-02.csv"][1] > 0


def test_empty_increment_still_adds_its_column(spark):
    target = fresh_location(spark, "empty-increment")
    facts = spark.sql("SELECT 'a' AS trip_id, TIMESTAMP_NTZ '2024-05-01 10:00:00' AS pickup_datetime")
    merge_increment(spark, target, facts, facts.columns)
    late = spark.sql("SELECT 'b' AS trip_id, TIMESTAMP_NTZ '2024-04-01 10:00:00' AS pickup_datetime, 2.5D AS surcharge")
    merge_increment(spark, target, late, late.columns)
    assert [tuple(r)[::2] for r in stored_facts(spark, target, late, late.columns).collect()] == [("a", None)]


def test_failing_lookup_is_raised_after_the_other_has_loaded(spark, tmp_path):
    read_table(spark, data_dir("sf0.001"), "payment_types").write.parquet(str(tmp_path / "payment_types.parquet"))
    spark.catalog.dropTempView("payment_type_lookup")
    with pytest.raises(Exception, match="taxi_zones"):
        lookup_tables_load(spark, str(tmp_path))
    assert spark.table("payment_type_lookup").count() == 6


def test_wide_lookup_is_not_broadcast(spark):
    wide = spark.range(200).select("id", F.repeat(F.lit("x"), 1_000_000).alias("text"))
    assert sized_broadcast(wide) is wide
    assert sized_broadcast(wide.select("id")) is not wide
