"""DuckDB SQL stating what the trip warehouse queries return, over the raw tables registered as
views under their names. Used to test the Spark jobs; each constant is named for what it
computes.

Rules shared with the Spark side: whole-number text is matched by a regular expression (DuckDB
would also accept '1.0'); the deduplication keeps the earliest drop-off and breaks ties on the
remaining columns, NULL first; the surrogate key prints a NULL part as ``__null__``."""

MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
         "total_amount"]


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim(CAST({c} AS VARCHAR)), '^[+-]?[0-9]+$') THEN CAST(trim(CAST({c} AS VARCHAR)) AS BIGINT) END"


def _dec(c: str) -> str:
    return f"CAST({c} AS DECIMAL(38,9))"


def _file_filter(last_month: int | None) -> str:
    """Rows of the files whose month (from the file name) is at most ``last_month`` of 2024."""
    if last_month is None:
        return "TRUE"
    ym = ("CAST(regexp_extract(filename, '_(\\d{4})-(\\d{2})', 1) AS INTEGER) * 100 + "
          "CAST(regexp_extract(filename, '_(\\d{4})-(\\d{2})', 2) AS INTEGER)")
    return f"{ym} <= {202400 + last_month}"


def _carried(carry) -> str:
    return "".join(f", {_dec(c)} AS {c}" for c in carry)


def staged_green_sql(last_month: int | None = None, carry=()) -> str:
    return f"""
SELECT CAST(VendorID AS BIGINT) AS vendor_id, {_whole('RatecodeID')} AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id, CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, {_dec('trip_distance')} AS trip_distance, {_whole('trip_type')} AS trip_type,
       {', '.join(f'{_dec(m)} AS {m}' for m in MONEY)}, {_whole('payment_type')} AS payment_type{_carried(carry)}
FROM green_trips WHERE VendorID IS NOT NULL AND {_file_filter(last_month)}
"""


def staged_yellow_sql(last_month: int | None = None, carry=()) -> str:
    return f"""
SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(RatecodeID AS BIGINT) AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id, CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, {_dec('trip_distance')} AS trip_distance,
       {', '.join(f'{_dec(m)} AS {m}' for m in MONEY if m != 'ehail_fee')}, payment_type{_carried(carry)}
FROM yellow_trips WHERE VendorID IS NOT NULL AND {_file_filter(last_month)}
"""


STAGED_GREEN_TRIPS = staged_green_sql()
STAGED_YELLOW_TRIPS = staged_yellow_sql()

STAGED_FHV_TRIPS = """
SELECT dispatching_base_num, CAST(round(PUlocationID) AS BIGINT) AS pickup_location_id,
       CAST(round(DOlocationID) AS BIGINT) AS dropoff_location_id,
       CAST(strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_datetime,
       CAST(strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dropoff_datetime,
       CASE WHEN SR_Flag IS NULL THEN NULL ELSE printf('%.1f', SR_Flag) END AS sr_flag,
       Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

_UNION_COLS = ("vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime, "
               "store_and_fwd_flag, passenger_count, trip_distance")

def trips_unioned_sql(last_month: int | None = None, carry=()) -> str:
    extra = "".join(f", {c}" for c in carry)
    return f"""
SELECT {_UNION_COLS}, trip_type, {', '.join(MONEY)}, payment_type, 'Green' AS service_type{extra}
FROM ({staged_green_sql(last_month, carry)}) g
UNION ALL
SELECT {_UNION_COLS}, CAST(1 AS BIGINT) AS trip_type,
       {', '.join(m if m != 'ehail_fee' else 'CAST(0 AS DECIMAL(38,9)) AS ehail_fee' for m in MONEY)},
       payment_type, 'Yellow' AS service_type{extra}
FROM ({staged_yellow_sql(last_month, carry)}) y
"""


TRIPS_UNIONED = trips_unioned_sql()

_TIE_COLUMNS = ["dropoff_datetime", "rate_code_id", "dropoff_location_id", "store_and_fwd_flag", "passenger_count",
                "trip_distance", "trip_type", *MONEY, "payment_type"]

_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]


def trips_cleaned_sql(last_month: int | None = None, carry=()) -> str:
    tie_order = ", ".join(f"{c} ASC NULLS FIRST" for c in [*_TIE_COLUMNS, *carry])
    extra = "".join(f", d.{c}" for c in carry)
    return f"""
SELECT md5(concat_ws('-', {', '.join(f"coalesce(CAST(d.{k} AS VARCHAR), '__null__')" for k in _KEY)})) AS trip_id,
       d.vendor_id, d.service_type, d.rate_code_id, d.pickup_location_id, d.dropoff_location_id, d.pickup_datetime,
       d.dropoff_datetime, d.store_and_fwd_flag, d.passenger_count, d.trip_distance, d.trip_type,
       {', '.join('d.' + m for m in MONEY)}, coalesce(d.payment_type, 0) AS payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description{extra}
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(_KEY)} ORDER BY {tie_order}) AS rn
    FROM ({trips_unioned_sql(last_month, carry)}) u
  ) WHERE rn = 1
) d LEFT JOIN payment_types p ON coalesce(d.payment_type, 0) = p.payment_type
"""


TRIPS_CLEANED = trips_cleaned_sql()

ZONE_DIMENSION = """
SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
"""

def trip_facts_sql(last_month: int | None = None, carry=()) -> str:
    extra = "".join(f", c.{c}" for c in carry)
    return f"""
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, c.dropoff_location_id,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, c.pickup_datetime, c.dropoff_datetime,
       c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type,
       date_diff('minute', date_trunc('minute', c.pickup_datetime), date_trunc('minute', c.dropoff_datetime)) AS trip_duration_minutes,
       {', '.join('c.' + m for m in MONEY)}, c.payment_type, c.payment_type_description{extra}
FROM ({trips_cleaned_sql(last_month, carry)}) c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.LocationID
"""


TRIP_FACTS = trip_facts_sql()

VENDOR_DIMENSION = f"""
SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                   WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({TRIP_FACTS}) f) v
"""

_REVENUE_NAMES = ["fare", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
                  "total_amount"]

MONTHLY_ZONE_REVENUE = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       {', '.join(f'CAST(sum({m}) AS DECIMAL(38,9)) AS revenue_monthly_{n}' for m, n in zip(MONEY, _REVENUE_NAMES))},
       count(trip_id) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM ({TRIP_FACTS}) f
GROUP BY 1, 2, 3
"""

PAYMENT_TYPE_BREAKDOWN = f"""
SELECT service_type, payment_type, payment_type_description, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_amount
FROM ({TRIPS_CLEANED}) c GROUP BY 1, 2, 3
"""

FHV_TRIPS_PER_BASE = f"""
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips, count(pickup_location_id) AS trips_with_pickup_zone
FROM ({STAGED_FHV_TRIPS}) s GROUP BY 1, 2
"""

UNMATCHED_TRIP_ZONES = f"""
WITH f AS ({TRIP_FACTS}),
used AS (
  SELECT 'pickup' AS role, pickup_location_id AS location_id FROM f
  UNION ALL SELECT 'dropoff', dropoff_location_id FROM f
)
SELECT role, location_id, count(*) AS trips FROM used
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 1, 2
"""


def _incremental(target: str, increment: str) -> str:
    """The target after merging the increment's trips picked up strictly after the target's
    latest pickup (all of them when the target is empty), matching trip_ids replaced."""
    return f"""
WITH t AS ({target}), a AS ({increment}),
b AS (SELECT * FROM a WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM t)
                        OR (SELECT max(pickup_datetime) FROM t) IS NULL)
SELECT * FROM t WHERE trip_id NOT IN (SELECT trip_id FROM b)
UNION ALL BY NAME
SELECT * FROM b
"""


TRIP_FACTS_INCREMENTAL = _incremental(trip_facts_sql(3), TRIP_FACTS)

TRIP_FACTS_NEW_COLUMNS = _incremental(trip_facts_sql(3), trip_facts_sql(None, ["congestion_surcharge"]))


def _replay(passes: int) -> str:
    table = f"SELECT *, CAST(1 AS INTEGER) AS loaded_in_pass FROM ({trip_facts_sql(1)}) p1"
    for m in range(2, passes + 1):
        increment = f"SELECT *, CAST({m} AS INTEGER) AS loaded_in_pass FROM ({trip_facts_sql(m)}) p{m}"
        table = _incremental(table, increment)
    return table


TRIP_FACTS_MONTHLY_REPLAY = _replay(6)


def _check(table: str, test: str, column: str, failures_sql: str) -> str:
    return f"SELECT '{table}' AS table_name, '{test}' AS test, '{column}' AS column_name, ({failures_sql}) AS failures"


def _quality_rows() -> list[str]:
    rows = []
    for t in ("trips_cleaned", "trip_facts"):
        rows.append(_check(t, "unique", "trip_id",
                           f"SELECT count(*) FROM (SELECT trip_id FROM {t} WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"))
        for c in ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"):
            rows.append(_check(t, "not_null", c, f"SELECT count(*) FROM {t} WHERE {c} IS NULL"))
        rows.append(_check(t, "accepted_values", "service_type",
                           f"SELECT count(DISTINCT service_type) FROM {t} WHERE service_type NOT IN ('Green', 'Yellow')"))
    for c in ("pickup_location_id", "dropoff_location_id"):
        rows.append(_check("trip_facts", "relationships", c,
                           f"SELECT count(*) FROM trip_facts WHERE {c} IS NOT NULL AND {c} NOT IN "
                           f"(SELECT location_id FROM zone_dimension WHERE location_id IS NOT NULL)"))
    for t, k in (("zone_dimension", "location_id"), ("vendor_dimension", "vendor_id"), ("payment_types", "payment_type")):
        rows.append(_check(t, "unique", k,
                           f"SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"))
        rows.append(_check(t, "not_null", k, f"SELECT count(*) FROM {t} WHERE {k} IS NULL"))
    for c in ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips"):
        rows.append(_check("monthly_zone_revenue", "not_null", c, f"SELECT count(*) FROM monthly_zone_revenue WHERE {c} IS NULL"))
    rows.append(_check("monthly_zone_revenue", "accepted_values", "service_type",
                       "SELECT count(DISTINCT service_type) FROM monthly_zone_revenue WHERE service_type NOT IN ('Green', 'Yellow')"))
    rows.append(_check("monthly_zone_revenue", "unique_combination", "pickup_zone,revenue_month,service_type",
                       "SELECT count(*) FROM (SELECT 1 FROM monthly_zone_revenue GROUP BY pickup_zone, revenue_month, "
                       "service_type HAVING count(*) > 1)"))
    return rows


TRIP_QUALITY_REPORT = f"""
WITH trips_cleaned AS ({TRIPS_CLEANED}), trip_facts AS ({TRIP_FACTS}), zone_dimension AS ({ZONE_DIMENSION}),
vendor_dimension AS ({VENDOR_DIMENSION}), monthly_zone_revenue AS ({MONTHLY_ZONE_REVENUE}),
checks AS ({' UNION ALL '.join(_quality_rows())})
SELECT table_name, test, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
"""

TRIP_FACTS_REPLAY_LOSSES = f"""
WITH r AS ({TRIP_FACTS_MONTHLY_REPLAY}), f AS ({TRIP_FACTS})
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS lost_trips
FROM f WHERE trip_id NOT IN (SELECT trip_id FROM r) GROUP BY 1, 2
"""

ZONE_PAIR_REVENUE = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       count(trip_id) AS trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_amount
FROM ({TRIP_FACTS}) f GROUP BY 1, 2, 3, 4
"""
