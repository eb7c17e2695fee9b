"""Declared schemas of the raw inputs, for streams and typed CSV reads (no inference)."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(), "binary": BinaryType(),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` using the flat types of these
    tables (``decimal(p,s)`` included). Needs no Spark session, so schemas can be module
    constants."""
    fields = []
    for name, type_name in re.findall(r"(\w+)\s+(decimal\(\d+,\s*\d+\)|\w+)", spec):
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", type_name)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

YELLOW_RAW = columns(
    "filename string, VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID string, store_and_fwd_flag string, "
    "PULocationID string, DOLocationID string, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double"
)

GREEN_RAW = columns(
    "filename string, VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, total_amount double, "
    "payment_type bigint, trip_type string, congestion_surcharge double"
)

FHV_RAW = columns(
    "filename string, dispatching_base_num string, pickup_datetime string, dropOff_datetime string, "
    "PUlocationID double, DOlocationID double, SR_Flag double, Affiliated_base_number string"
)

TRANSACTIONS_RAW = columns(
    "step bigint, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
    "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud bigint, isFlaggedFraud bigint"
)

# The yellow monthly file as the pandas loader declares it, by column name: ids and codes as
# nullable whole numbers, the two timestamps parsed, the flag as text, distance and money as
# double.
YELLOW_FILE_TYPES = {
    "VendorID": "bigint", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint", "trip_distance": "double", "RatecodeID": "bigint", "store_and_fwd_flag": "string",
    "PULocationID": "bigint", "DOLocationID": "bigint", "payment_type": "bigint", "fare_amount": "double",
    "extra": "double", "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double",
    "improvement_surcharge": "double", "total_amount": "double", "congestion_surcharge": "double",
}


def _without_filename(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != "filename"])


# Column layout of each service's monthly CSV file, by position (the file name is not a column).
MONTHLY_CSV_SCHEMAS = {
    "yellow": _without_filename(YELLOW_RAW),
    "green": _without_filename(GREEN_RAW),
    "fhv": _without_filename(FHV_RAW),
}

TAXI_ZONES = columns("LocationID bigint, Borough string, Zone string, service_zone string")

PAYMENT_TYPES = columns("payment_type bigint, description string")

PRODUCT_FEEDS = columns("fetch_id bigint, fetched_at timestamp_ntz, source_url string, body string")

# Declared schemas of the raw tables, by table name. Reading with a declared schema skips
# schema inference and fails fast when a file's column types drift.
RAW_TABLE_SCHEMAS = {
    "yellow_trips": YELLOW_RAW,
    "green_trips": GREEN_RAW,
    "fhv_trips": FHV_RAW,
    "taxi_zones": TAXI_ZONES,
    "payment_types": PAYMENT_TYPES,
    "transactions_raw": TRANSACTIONS_RAW,
    "product_feeds": PRODUCT_FEEDS,
}
