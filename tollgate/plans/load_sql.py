"""DuckDB SQL stating what the monthly loads and table copies return.

An insert-only merge of monthly files in month order keeps a row exactly when its file is the
earliest file holding its fingerprint (all copies in that file land): a fingerprint is in the
table before a file precisely when an earlier file held it."""

from tollgate.plans.adhoc_sql import _HEX_PARTS

YELLOW_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
                  "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
                  "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge")

GREEN_COLUMNS = ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
                 "DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                 "ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge")


def _first_file_rows(fingerprint: str, table: str, columns: str, where: str = "TRUE") -> str:
    return f"""
WITH f AS (SELECT {fingerprint} AS unique_row_id, * FROM {table} WHERE {where}),
w AS (SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM f)
SELECT unique_row_id, filename, {columns} FROM w WHERE filename = first_file
"""


YELLOW_MONTHLY_MERGE_LOAD = _first_file_rows(f"md5(concat_ws('', {_HEX_PARTS}))", "yellow_trips", YELLOW_COLUMNS)

SCHEDULED_MONTH_LOAD = _first_file_rows(f"md5(concat_ws('', {_HEX_PARTS}))", "yellow_trips", YELLOW_COLUMNS,
                                        "filename <= 'yellow_tripdata_2024-04.csv'")

GREEN_MONTHLY_MERGE_LOAD = _first_file_rows(
    "unhex(md5(concat_ws('', VendorID, strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), "
    "strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), PULocationID, DOLocationID)))",
    "green_trips", GREEN_COLUMNS)

RAW_TRIP_TABLE_RELOAD = """
SELECT 'Yellow' AS service_type, count(*) AS row_count FROM yellow_trips
UNION ALL SELECT 'Green', count(*) FROM green_trips
"""

FHV_YEARLY_APPEND = """
SELECT filename, dispatching_base_num, pickup_datetime, dropOff_datetime, CAST(PUlocationID AS DOUBLE) AS PUlocationID,
       CAST(DOlocationID AS DOUBLE) AS DOlocationID, CAST(SR_Flag AS DOUBLE) AS SR_Flag, Affiliated_base_number
FROM fhv_trips
"""

LOOKUP_TABLES_LOAD = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

YELLOW_WAREHOUSE_TABLES = "SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips"

DELIVERED_TRIPS = f"""
SELECT filename, {', '.join(f"nullif({c}, '') AS {c}" if c in ("VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID") else c
                            for c in YELLOW_COLUMNS.split(", "))}
FROM yellow_trips
"""
