"""Every query with a SQL twin returns the same rows as the twin run by DuckDB over the same
tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from tollgate.plans import (
    adhoc,
    adhoc_sql,
    facts_incremental,
    fraud_behaviour,
    fraud_jobs,
    fraud_sql,
    load_sql,
    loads,
    location_bitmaps,
    product_sql,
    products,
    trip_jobs,
    trip_report_sql,
    trip_reports,
    trip_sql,
    trip_traffic,
)

CASES = [
    (trip_jobs.staged_green_trips, trip_sql.STAGED_GREEN_TRIPS),
    (trip_jobs.staged_yellow_trips, trip_sql.STAGED_YELLOW_TRIPS),
    (trip_jobs.staged_fhv_trips, trip_sql.STAGED_FHV_TRIPS),
    (trip_jobs.trips_unioned, trip_sql.TRIPS_UNIONED),
    (trip_jobs.trips_cleaned, trip_sql.TRIPS_CLEANED),
    (trip_jobs.zone_dimension, trip_sql.ZONE_DIMENSION),
    (trip_jobs.build_trip_facts, trip_sql.TRIP_FACTS),
    (trip_jobs.vendor_dimension_job, trip_sql.VENDOR_DIMENSION),
    (trip_jobs.monthly_zone_revenue_job, trip_sql.MONTHLY_ZONE_REVENUE),
    (trip_jobs.trip_warehouse_build, trip_sql.MONTHLY_ZONE_REVENUE),
    (trip_jobs.payment_type_breakdown, trip_sql.PAYMENT_TYPE_BREAKDOWN),
    (trip_jobs.fhv_trips_per_base, trip_sql.FHV_TRIPS_PER_BASE),
    (trip_jobs.unmatched_trip_zones, trip_sql.UNMATCHED_TRIP_ZONES),
    (adhoc.short_trip_count, adhoc_sql.SHORT_TRIP_COUNT),
    (adhoc.longest_trip_day, adhoc_sql.LONGEST_TRIP_DAY),
    (adhoc.top_pickup_zone, adhoc_sql.TOP_PICKUP_ZONE),
    (adhoc.largest_tip_dropoff, adhoc_sql.LARGEST_TIP_DROPOFF),
    (adhoc.zero_fare_count, adhoc_sql.ZERO_FARE_COUNT),
    (adhoc.vendors_in_range, adhoc_sql.VENDORS_IN_RANGE),
    (adhoc.distinct_pickup_locations, adhoc_sql.DISTINCT_PICKUP_LOCATIONS),
    (adhoc.distinct_location_pairs, adhoc_sql.DISTINCT_LOCATION_PAIRS),
    (adhoc.rows_per_period, adhoc_sql.ROWS_PER_PERIOD),
    (adhoc.out_of_period_trip_rows, adhoc_sql.OUT_OF_PERIOD_TRIP_ROWS),
    (adhoc.trip_source_freshness, adhoc_sql.TRIP_SOURCE_FRESHNESS),
    (adhoc.trip_row_fingerprints, adhoc_sql.TRIP_ROW_FINGERPRINTS),
    (adhoc.trip_row_fingerprints_binary, adhoc_sql.TRIP_ROW_FINGERPRINTS_BINARY),
    (adhoc.cross_file_duplicate_trips, adhoc_sql.CROSS_FILE_DUPLICATE_TRIPS),
    (fraud_jobs.transaction_features, fraud_sql.TRANSACTION_FEATURES),
    (fraud_jobs.staged_transactions, fraud_sql.STAGED_TRANSACTIONS),
    (fraud_jobs.transaction_facts, fraud_sql.TRANSACTION_FACTS),
    (fraud_jobs.fraud_by_type, fraud_sql.FRAUD_BY_TYPE),
    (fraud_jobs.risk_summary, fraud_sql.RISK_SUMMARY),
    (fraud_jobs.customer_risk, fraud_sql.CUSTOMER_RISK),
    (fraud_jobs.fraud_kpis, fraud_sql.FRAUD_KPIS),
    (fraud_jobs.fraud_rate_by_type, fraud_sql.FRAUD_RATE_BY_TYPE),
    (fraud_jobs.fraud_amount_by_step, fraud_sql.FRAUD_AMOUNT_BY_STEP),
    (fraud_jobs.transaction_size_distribution, fraud_sql.TRANSACTION_SIZE_DISTRIBUTION),
    (fraud_jobs.customer_label_distribution, fraud_sql.CUSTOMER_LABEL_DISTRIBUTION),
    (fraud_jobs.transaction_value_counts, fraud_sql.TRANSACTION_VALUE_COUNTS),
    (fraud_jobs.amount_summary, fraud_sql.AMOUNT_SUMMARY),
    (fraud_jobs.transaction_null_profile, fraud_sql.TRANSACTION_NULL_PROFILE),
    (fraud_jobs.flag_rule_backtest, fraud_sql.FLAG_RULE_BACKTEST),
    (fraud_jobs.staged_transaction_checks, fraud_sql.STAGED_TRANSACTION_CHECKS),
    (products.products_projected, product_sql.PRODUCTS_PROJECTED),
    (products.average_price_by_brand, product_sql.AVERAGE_PRICE_BY_BRAND),
    (products.product_feed_report, product_sql.AVERAGE_PRICE_BY_BRAND),
    (products.invalid_feed_bodies, product_sql.INVALID_FEED_BODIES),
    (products.product_price_history, product_sql.PRODUCT_PRICE_HISTORY),
    (fraud_jobs.fraud_account_networks, fraud_sql.FRAUD_ACCOUNT_NETWORKS),
    (trip_reports.vendor_monthly_activity, trip_report_sql.VENDOR_MONTHLY_ACTIVITY),
    (trip_reports.zone_service_share, trip_report_sql.ZONE_SERVICE_SHARE),
    (trip_reports.trip_build_reconciliation, trip_report_sql.TRIP_BUILD_RECONCILIATION),
    (trip_traffic.peak_trips_on_road, trip_report_sql.PEAK_TRIPS_ON_ROAD),
    (location_bitmaps.distinct_pickups_any_period, adhoc_sql.DISTINCT_PICKUPS_ANY_PERIOD),
    (fraud_behaviour.sender_recent_activity, fraud_sql.SENDER_RECENT_ACTIVITY),
    (fraud_behaviour.customer_risk_history, fraud_sql.CUSTOMER_RISK_HISTORY),
    (fraud_behaviour.fraud_patterns, fraud_sql.FRAUD_PATTERNS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql_twin(spark, duck, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), duck, sql)


LOAD_CASES = [
    (loads.yellow_monthly_merge_load, load_sql.YELLOW_MONTHLY_MERGE_LOAD),
    (loads.trip_monthly_backfill, load_sql.YELLOW_MONTHLY_MERGE_LOAD),
    (loads.scheduled_month_load, load_sql.SCHEDULED_MONTH_LOAD),
    (loads.green_monthly_merge_load, load_sql.GREEN_MONTHLY_MERGE_LOAD),
    (loads.raw_trip_table_reload, load_sql.RAW_TRIP_TABLE_RELOAD),
    (loads.fhv_yearly_append, load_sql.FHV_YEARLY_APPEND),
    (loads.lookup_tables_load, load_sql.LOOKUP_TABLES_LOAD),
    (loads.yellow_warehouse_tables, load_sql.YELLOW_WAREHOUSE_TABLES),
    (facts_incremental.trip_facts_incremental, trip_sql.TRIP_FACTS_INCREMENTAL),
    (facts_incremental.trip_facts_new_columns, trip_sql.TRIP_FACTS_NEW_COLUMNS),
    (facts_incremental.trip_facts_monthly_replay, trip_sql.TRIP_FACTS_MONTHLY_REPLAY),
    (trip_jobs.trip_quality_report, trip_sql.TRIP_QUALITY_REPORT),
    (facts_incremental.trip_facts_replay_losses, trip_sql.TRIP_FACTS_REPLAY_LOSSES),
    (adhoc.fhv_base_spelling_variants, adhoc_sql.FHV_BASE_SPELLING_VARIANTS),
    (fraud_jobs.transaction_balance_noise, fraud_sql.TRANSACTION_BALANCE_NOISE),
    (trip_jobs.zone_pair_revenue_job, trip_sql.ZONE_PAIR_REVENUE),
    (adhoc.late_trip_arrivals, adhoc_sql.LATE_TRIP_ARRIVALS),
]


@pytest.mark.parametrize("job,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
def test_load_matches_sql_twin(spark, duck, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), duck, sql)
