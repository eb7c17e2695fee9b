"""DuckDB SQL stating what the ad-hoc trip questions and profiling queries return."""

SHORT_TRIP_COUNT = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-02-01 00:00:00'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance FROM green_trips
WHERE trip_distance < 100 ORDER BY trip_distance DESC, lpep_pickup_datetime ASC LIMIT 1
"""

TOP_PICKUP_ZONE = """
SELECT z.Zone AS pickup_zone, CAST(sum(CAST(g.fare_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_amount
FROM green_trips g LEFT JOIN taxi_zones z ON TRY_CAST(g.PULocationID AS BIGINT) = z.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-01-18' AND g.lpep_pickup_datetime < TIMESTAMP '2024-01-19'
GROUP BY 1 ORDER BY total_amount DESC, pickup_zone ASC NULLS LAST LIMIT 1
"""

LARGEST_TIP_DROPOFF = """
SELECT dz.Zone AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_trips g
JOIN taxi_zones pz ON TRY_CAST(g.PULocationID AS BIGINT) = pz.LocationID
JOIN taxi_zones dz ON TRY_CAST(g.DOLocationID AS BIGINT) = dz.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND g.lpep_pickup_datetime < TIMESTAMP '2024-02-01'
  AND pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 74)
GROUP BY 1 ORDER BY max_tip DESC, dropoff_zone ASC NULLS LAST LIMIT 1
"""

ZERO_FARE_COUNT = "SELECT count(*) AS trips FROM yellow_trips WHERE fare_amount = 0"

VENDORS_IN_RANGE = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00'
"""

DISTINCT_PICKUP_LOCATIONS = "SELECT count(DISTINCT PULocationID) AS locations FROM yellow_trips"

DISTINCT_LOCATION_PAIRS = "SELECT DISTINCT PULocationID, DOLocationID FROM yellow_trips"

ROWS_PER_PERIOD = """
WITH f AS (SELECT filename FROM yellow_trips UNION ALL SELECT filename FROM green_trips
           UNION ALL SELECT filename FROM fhv_trips)
SELECT regexp_extract(filename, '^([A-Za-z]+)_tripdata_', 1) AS service,
       CAST(regexp_extract(filename, '_(\\d{4})-(\\d{2})', 1) AS INTEGER) AS file_year,
       CAST(regexp_extract(filename, '_(\\d{4})-(\\d{2})', 2) AS INTEGER) AS file_month,
       count(*) AS row_count
FROM f GROUP BY 1, 2, 3
"""

OUT_OF_PERIOD_TRIP_ROWS = """
WITH t AS (
  SELECT 'yellow' AS service, filename, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'green', filename, lpep_pickup_datetime FROM green_trips
), m AS (
  SELECT *, make_timestamp(CAST(regexp_extract(filename, '_(\\d{4})-(\\d{2})', 1) AS BIGINT),
                           CAST(regexp_extract(filename, '_(\\d{4})-(\\d{2})', 2) AS BIGINT), 1, 0, 0, 0) AS first
  FROM t
)
SELECT service, filename, count(*) AS total_rows, count(*) FILTER (WHERE pickup < first) AS before_period,
       count(*) FILTER (WHERE pickup >= first + INTERVAL 1 MONTH) AS after_period
FROM m GROUP BY 1, 2
"""

TRIP_SOURCE_FRESHNESS = """
WITH s AS (
  SELECT 'green_tripdata' AS source, max(lpep_pickup_datetime) AS max_loaded_at FROM green_trips
  UNION ALL SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_trips
), a AS (
  SELECT source, max_loaded_at,
         CAST(date_diff('microsecond', max_loaded_at, TIMESTAMP '2024-07-01 00:00:00') AS DOUBLE) / 3600000000 AS age_hours
  FROM s
)
SELECT source, max_loaded_at, age_hours,
       CASE WHEN max_loaded_at IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

_HEX_PARTS = ("VendorID, strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), "
              "strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), PULocationID, DOLocationID, "
              "CAST(CAST(fare_amount AS DECIMAL(18,2)) AS VARCHAR), CAST(CAST(trip_distance AS DECIMAL(18,2)) AS VARCHAR)")

TRIP_ROW_FINGERPRINTS = f"""
SELECT md5(concat_ws('', {_HEX_PARTS})) AS unique_row_id, filename, VendorID, tpep_pickup_datetime,
       tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance
FROM yellow_trips
"""

TRIP_ROW_FINGERPRINTS_BINARY = """
SELECT unhex(md5(concat_ws('', VendorID, strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
             strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), PULocationID, DOLocationID))) AS unique_row_id,
       filename, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID
FROM green_trips
"""

CROSS_FILE_DUPLICATE_TRIPS = f"""
WITH f AS (SELECT md5(concat_ws('', {_HEX_PARTS})) AS unique_row_id, filename FROM yellow_trips),
c AS (SELECT unique_row_id, filename, count(*) AS copies FROM f GROUP BY 1, 2),
w AS (SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_filename FROM c)
SELECT unique_row_id, first_filename, filename, copies FROM w WHERE filename > first_filename
"""

FHV_BASE_SPELLING_VARIANTS = """
WITH s AS (SELECT dispatching_base_num, count(*) AS trips FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1),
k AS (SELECT upper(trim(dispatching_base_num)) AS base_key, dispatching_base_num, trips FROM s)
SELECT base_key, dispatching_base_num, trips FROM k
WHERE base_key IN (SELECT base_key FROM k GROUP BY 1 HAVING count(*) > 1)
"""

LATE_TRIP_ARRIVALS = """
WITH t AS (
  SELECT 'yellow' AS service, filename, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL SELECT 'green', filename, lpep_pickup_datetime FROM green_trips
), m AS (
  SELECT *, make_date(CAST(regexp_extract(filename, '_(\\d{4})-(\\d{2})', 1) AS INTEGER),
                      CAST(regexp_extract(filename, '_(\\d{4})-(\\d{2})', 2) AS INTEGER), 1) AS file_month,
         CAST(date_trunc('month', pickup) AS DATE) AS pickup_month
  FROM t
)
SELECT service, filename, pickup_month, count(*) AS rows FROM m WHERE pickup_month <> file_month GROUP BY 1, 2, 3
"""

DISTINCT_PICKUPS_ANY_PERIOD = """
WITH months AS (SELECT DISTINCT filename FROM yellow_trips)
SELECT a.filename AS first_file, b.filename AS last_file,
       (SELECT count(DISTINCT PULocationID) FROM yellow_trips y WHERE y.filename BETWEEN a.filename AND b.filename) AS locations
FROM months a JOIN months b ON a.filename <= b.filename
"""
