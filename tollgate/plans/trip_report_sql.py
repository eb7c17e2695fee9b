"""DuckDB SQL stating what the trip warehouse reports return, over the raw tables registered as
views under their names."""

from tollgate.plans.trip_sql import STAGED_FHV_TRIPS, TRIP_FACTS

_MONTH = "CAST(date_trunc('month', {}) AS DATE)"
_FACT_MONTH = _MONTH.format("pickup_datetime")

VENDOR_MONTHLY_ACTIVITY = f"""
SELECT vendor_id, {_FACT_MONTH} AS activity_month, service_type, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue, avg(trip_duration_minutes) AS avg_duration_minutes
FROM ({TRIP_FACTS}) f GROUP BY ALL
"""

ZONE_SERVICE_SHARE = f"""
WITH counts AS (
  SELECT pickup_location_id, {_FACT_MONTH} AS pickup_month, service_type, count(*) AS trips
  FROM (SELECT pickup_location_id, pickup_datetime, service_type FROM ({TRIP_FACTS}) f
        UNION ALL SELECT pickup_location_id, pickup_datetime, 'For-hire' FROM ({STAGED_FHV_TRIPS}) h) u
  GROUP BY ALL
)
SELECT pickup_location_id, pickup_month, service_type, z.Borough AS borough, z.Zone AS zone, trips,
       trips * 100.0::DOUBLE / sum(trips) OVER (PARTITION BY pickup_location_id, pickup_month) AS share_percent
FROM counts LEFT JOIN taxi_zones z ON z.LocationID = pickup_location_id
"""

TRIP_BUILD_RECONCILIATION = f"""
WITH raw AS (
  SELECT 'Green' AS service_type, lpep_pickup_datetime AS picked_up, VendorID, total_amount FROM green_trips
  UNION ALL SELECT 'Yellow', tpep_pickup_datetime, VendorID, total_amount FROM yellow_trips
), r AS (
  SELECT service_type, {_MONTH.format('picked_up')} AS pickup_month, count(*) AS raw_rows, count(*) - count(VendorID) AS no_vendor_rows,
         CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS raw_amount
  FROM raw GROUP BY ALL
), f AS (
  SELECT service_type, {_FACT_MONTH} AS pickup_month, count(*) AS fact_trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS fact_amount
  FROM ({TRIP_FACTS}) t GROUP BY ALL
)
SELECT r.service_type, r.pickup_month, raw_rows, no_vendor_rows, raw_rows - no_vendor_rows - coalesce(fact_trips, 0) AS repeat_rows,
       coalesce(fact_trips, 0) AS fact_trips, raw_amount, coalesce(fact_amount, 0) AS fact_amount
FROM r LEFT JOIN f ON r.service_type = f.service_type AND r.pickup_month IS NOT DISTINCT FROM f.pickup_month
"""

PEAK_TRIPS_ON_ROAD = f"""
WITH days AS (
  SELECT s AS service_type, CAST(d AS DATE) AS service_date, d AS since, d + INTERVAL 1 DAY AS until
  FROM (VALUES ('Green'), ('Yellow')) v(s), range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) r(d)
), trips AS (
  SELECT service_type, service_date, greatest(pickup_datetime, since) AS a, least(dropoff_datetime, until) AS b
  FROM ({TRIP_FACTS}) f JOIN days USING (service_type)
  WHERE pickup_datetime < dropoff_datetime AND pickup_datetime < until AND dropoff_datetime > since
), changes AS (
  SELECT service_type, service_date, moment, sum(change) AS change
  FROM (SELECT service_type, service_date, a AS moment, 1 AS change FROM trips UNION ALL SELECT service_type, service_date, b, -1 FROM trips) c GROUP BY ALL
), running AS (
  SELECT *, sum(change) OVER (PARTITION BY service_type, service_date ORDER BY moment) AS n FROM changes
), peaks AS (
  SELECT service_type, service_date, max(n) AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_at FROM running GROUP BY ALL
), means AS (
  SELECT service_type, service_date, sum(epoch_us(b) - epoch_us(a)) AS micros FROM trips GROUP BY ALL
)
SELECT service_type, service_date, CAST(coalesce(peak, 0) AS BIGINT) AS peak_trips, peak_at, coalesce(CAST(micros AS DOUBLE), 0) / 86400000000 AS mean_trips
FROM days LEFT JOIN peaks USING (service_type, service_date) LEFT JOIN means USING (service_type, service_date)
"""
