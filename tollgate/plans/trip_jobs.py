"""Trip warehouse jobs: each takes a Spark session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.temporal import month_start
from tollgate.operators.quality import Check, enforce_contract, quality_report
from tollgate.plans.trips import (
    FACT_CONTRACT,
    SERVICE_TYPES,
    TripWarehouse,
    monthly_zone_revenue,
    trip_facts,
    vendor_dimension,
    zone_pair_revenue,
)
from tollgate.session import prepare_session
from tollgate.tables.locations import fresh_location
from tollgate.tables.writers import materialize, materialize_counted

log = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, tables_dir: str) -> TripWarehouse:
    prepare_session(spark)
    return TripWarehouse(spark, tables_dir)


def staged_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed green trips; unreadable codes become NULL, rows without a vendor are dropped."""
    return _warehouse(spark, tables_dir).staged_green()


def staged_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly typed yellow trips; an unreadable id or code fails the job."""
    return _warehouse(spark, tables_dir).staged_yellow()


def staged_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed for-hire dispatches; rows without a dispatching base are dropped."""
    return _warehouse(spark, tables_dir).staged_for_hire()


def trips_unioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged green and yellow trips in one schema, tagged with their service."""
    return _warehouse(spark, tables_dir).unioned()


def trips_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed, described and deduplicated trips."""
    return _warehouse(spark, tables_dir).cleaned()


def zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup as a dimension keyed by location id."""
    return _warehouse(spark, tables_dir).zones()


def build_trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trip fact table, refuse it when its columns break the declared contract, write
    it and return the stored table."""
    facts = enforce_contract(_warehouse(spark, tables_dir).facts(), FACT_CONTRACT)
    return materialize(facts, "trip_facts", "table", fresh_location(spark, "trip_facts"))


def vendor_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vendors of the trip facts with their company names."""
    return vendor_dimension(_warehouse(spark, tables_dir).facts())


def monthly_zone_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone name and service."""
    return monthly_zone_revenue(_warehouse(spark, tables_dir).facts())


def payment_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and total charged per service and payment description, after cleaning."""
    cleaned = _warehouse(spark, tables_dir).cleaned()
    return cleaned.groupBy("service_type", "payment_type", "payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(38,9)").alias("total_amount")
    )


def fhv_trips_per_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly for-hire trip counts per dispatching base (exact text), with how many name a
    pickup zone."""
    staged = _warehouse(spark, tables_dir).staged_for_hire()
    return staged.groupBy("dispatching_base_num", month_start(F.col("pickup_datetime")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.col("pickup_location_id")).alias("trips_with_pickup_zone")
    )


def unmatched_trip_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids used by trip facts, at pickup or drop-off, that have no zone row, with the
    number of trips using each.

    Trips are first reduced to (role, id, count) — a few hundred rows — and only those are
    anti-joined with the zone lookup."""
    wh = _warehouse(spark, tables_dir)
    facts = wh.facts()
    used = facts.select(
        F.explode(F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
        )).alias("u")
    ).select("u.role", "u.location_id").where(F.col("location_id").isNotNull())
    counts = used.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    zones = wh.zones().select("location_id")
    return counts.join(zones, ["location_id"], "left_anti").select("role", "location_id", "trips")


# Columns of the written tables that must never be NULL.
REQUIRED = {
    **{t: ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"] for t in ("trips_cleaned", "trip_facts")},
    "zone_dimension": ["location_id"], "vendor_dimension": ["vendor_id"],
    "monthly_zone_revenue": ["pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips"],
}


def trip_warehouse_checks(tables: dict[str, DataFrame]) -> list[Check]:
    """The declared data tests of the trip warehouse tables (29 tests)."""
    checks: list[Check] = []
    for t in ("trips_cleaned", "trip_facts"):
        checks.append(Check(t, "unique", ["trip_id"]))
        for c in REQUIRED[t]:
            checks.append(Check(t, "not_null", [c]))
        checks.append(Check(t, "accepted_values", ["service_type"], SERVICE_TYPES))
    for c in ("pickup_location_id", "dropoff_location_id"):
        checks.append(Check("trip_facts", "relationships", [c], parent=tables["zone_dimension"], parent_key="location_id"))
    for t, k in (("zone_dimension", "location_id"), ("vendor_dimension", "vendor_id"), ("payment_types", "payment_type")):
        checks.append(Check(t, "unique", [k]))
        checks.append(Check(t, "not_null", [k]))
    for c in REQUIRED["monthly_zone_revenue"]:
        checks.append(Check("monthly_zone_revenue", "not_null", [c]))
    checks.append(Check("monthly_zone_revenue", "accepted_values", ["service_type"], SERVICE_TYPES))
    checks.append(Check("monthly_zone_revenue", "unique_combination", ["pickup_zone", "revenue_month", "service_type"]))
    return checks


def build_trip_warehouse(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], dict[str, dict[str, int]]]:
    """Build and publish every warehouse table; returns the stored tables by model name, and how many NULLs
    their required columns have.

    Staging and the union are published as views; cleaned trips, both dimensions, the facts
    (under their column contract) and the revenue report are written as tables, each computed
    from the stored table before it."""
    wh = _warehouse(spark, tables_dir)
    materialize(wh.staged_green(), "staged_green_trips")
    materialize(wh.staged_yellow(), "staged_yellow_trips")
    materialize(wh.unioned(), "trips_unioned")
    tables, nulls = {}, {}

    def write(name: str, model: DataFrame) -> DataFrame:
        tables[name], nulls[name] = materialize_counted(model, name, fresh_location(spark, name), REQUIRED[name])
        return tables[name]

    cleaned, zones = write("trips_cleaned", wh.cleaned()), write("zone_dimension", wh.zones())
    facts = write("trip_facts", enforce_contract(trip_facts(cleaned, zones), FACT_CONTRACT))
    write("vendor_dimension", vendor_dimension(facts))
    write("monthly_zone_revenue", monthly_zone_revenue(facts))
    return tables | {"payment_types": wh.raw("payment_types")}, nulls


def trip_warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole warehouse, then its declared data tests, and return the monthly zone
    revenue table. The test report is published as the view ``trip_quality_report``; failing
    tests do not remove published tables."""
    tables, nulls = build_trip_warehouse(spark, tables_dir)
    report = quality_report(tables, trip_warehouse_checks(tables), nulls)
    stored = materialize(report, "trip_quality_report", "table", fresh_location(spark, "trip_quality_report"))
    for r in stored.collect():
        log.info("test %s %s(%s): %s, %d failures", r["table_name"], r["test"], r["column_name"], r["status"],
                 r["failures"])
    return tables["monthly_zone_revenue"]


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse and evaluate its 29 declared data tests: one row per test with its
    failure count and status."""
    tables, nulls = build_trip_warehouse(spark, tables_dir)
    return quality_report(tables, trip_warehouse_checks(tables), nulls)


def zone_pair_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup and drop-off zone pair, month and service."""
    return zone_pair_revenue(_warehouse(spark, tables_dir).facts())
