"""The trip warehouse.

Raw green and yellow trip records are staged (renamed and typed), stacked into one schema,
given a surrogate key and a payment description and deduplicated, then joined to the zone
lookup at both ends to form the fact table, which feeds the vendor dimension and the monthly
revenue report. For-hire records are staged on their own.

The whole chain is one lazy plan: staging and the union are narrow, the deduplication is the
first shuffle (an aggregate with map-side reduction), the lookups are size-checked broadcast
joins, and the revenue report is the second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.casts import (
    MONEY_TYPE,
    double_as_text,
    exact_decimal,
    float_id_to_whole,
    text_to_timestamp,
    whole_number_or_null,
    whole_number_strict,
)
from tollgate.functions.fingerprints import surrogate_key
from tollgate.functions.labels import code_to_label
from tollgate.functions.temporal import duration_minutes, month_start
from tollgate.operators.dedup import dedupe_keep_first
from tollgate.operators.filters import filter_time_window
from tollgate.operators.joins import Lookup, left_join_dimension, lookup_with_default
from tollgate.operators.unions import union_aligned
from tollgate.sources.files import read_table
from tollgate.sources.schemas import columns

# Money columns of a trip, in report order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
]

# Names of the vendors the trip records use; other codes have no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

SERVICE_TYPES = ["Green", "Yellow"]

DEDUP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

UNIONED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type", *MONEY_COLUMNS, "payment_type", "service_type",
]

CLEANED_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    *MONEY_COLUMNS, "payment_type", "payment_type_description",
]

FACT_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "pickup_borough", "pickup_zone",
    "dropoff_location_id", "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type", "trip_duration_minutes", *MONEY_COLUMNS,
    "payment_type", "payment_type_description",
]

# The declared column contract of the trip fact table.
FACT_CONTRACT = columns(
    "trip_id string, vendor_id bigint, service_type string, rate_code_id bigint, pickup_location_id bigint, "
    "pickup_borough string, pickup_zone string, dropoff_location_id bigint, dropoff_borough string, "
    "dropoff_zone string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "passenger_count bigint, trip_distance decimal(38,9), trip_type bigint, trip_duration_minutes bigint, "
    "fare_amount decimal(38,9), extra decimal(38,9), mta_tax decimal(38,9), tip_amount decimal(38,9), "
    "tolls_amount decimal(38,9), ehail_fee decimal(38,9), improvement_surcharge decimal(38,9), "
    "total_amount decimal(38,9), payment_type bigint, payment_type_description string"
)

REVENUE_COLUMNS = [
    "pickup_zone", "revenue_month", "service_type",
    *[f"revenue_monthly_{m.replace('_amount', '') if m == 'fare_amount' else m}" for m in MONEY_COLUMNS],
    "total_monthly_trips", "avg_monthly_passenger_count", "avg_monthly_trip_distance",
]


def _money(c: str, as_decimal: bool):
    """A money or distance column: the decimal of its shortest form, or the raw double when the
    conversion is deferred until after deduplication."""
    return (exact_decimal(F.col(c)) if as_decimal else F.col(c).cast("double")).alias(c)


def _carried(raw: DataFrame, carry: Sequence[str], as_decimal: bool = True) -> list:
    """Extra raw money columns carried through staging (e.g. a surcharge that a later increment
    adds to the fact table)."""
    return [_money(c, as_decimal) for c in carry]


def stage_green(raw: DataFrame, window: tuple | None = None, carry: Sequence[str] = (),
                money_as_decimal: bool = True) -> DataFrame:
    """Typed green trips. Vendor and zone ids must be whole numbers; a rate code, trip type or
    payment type that is not one becomes NULL. Rows without a vendor are dropped, as are the
    file name and congestion surcharge (unless carried). ``money_as_decimal=False`` keeps
    distance and money as doubles for a later :func:`money_to_decimal`."""
    df = raw.where(F.col("VendorID").isNotNull())
    df = df.select(
        whole_number_strict(F.col("VendorID"), "VendorID").alias("vendor_id"),
        whole_number_or_null(F.col("RatecodeID")).alias("rate_code_id"),
        whole_number_strict(F.col("PULocationID"), "PULocationID").alias("pickup_location_id"),
        whole_number_strict(F.col("DOLocationID"), "DOLocationID").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        _money("trip_distance", money_as_decimal),
        whole_number_or_null(F.col("trip_type")).alias("trip_type"),
        *[_money(m, money_as_decimal) for m in MONEY_COLUMNS],
        whole_number_or_null(F.col("payment_type")).alias("payment_type"),
        *_carried(raw, carry, money_as_decimal),
    )
    return filter_time_window(df, "pickup_datetime", *window) if window else df


def stage_yellow(raw: DataFrame, window: tuple | None = None, carry: Sequence[str] = (),
                 money_as_decimal: bool = True) -> DataFrame:
    """Typed yellow trips with strict casts: any id or code that is not a whole number stops the
    job. There is no trip type or e-hail fee."""
    df = raw.where(F.col("VendorID").isNotNull())
    df = df.select(
        whole_number_strict(F.col("VendorID"), "VendorID").alias("vendor_id"),
        whole_number_strict(F.col("RatecodeID"), "RatecodeID").alias("rate_code_id"),
        whole_number_strict(F.col("PULocationID"), "PULocationID").alias("pickup_location_id"),
        whole_number_strict(F.col("DOLocationID"), "DOLocationID").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        _money("trip_distance", money_as_decimal),
        *[_money(m, money_as_decimal) for m in MONEY_COLUMNS if m != "ehail_fee"],
        F.col("payment_type").cast("bigint").alias("payment_type"),
        *_carried(raw, carry, money_as_decimal),
    )
    return filter_time_window(df, "pickup_datetime", *window) if window else df


def stage_for_hire(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """Typed for-hire dispatches: rows without a dispatching base are dropped, float zone ids
    become whole numbers, timestamp text is parsed and the shared-ride flag prints as text."""
    df = raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        float_id_to_whole(F.col("PUlocationID")).alias("pickup_location_id"),
        float_id_to_whole(F.col("DOlocationID")).alias("dropoff_location_id"),
        text_to_timestamp(F.col("pickup_datetime")).alias("pickup_datetime"),
        text_to_timestamp(F.col("dropOff_datetime")).alias("dropoff_datetime"),
        double_as_text(F.col("SR_Flag")).alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )
    return filter_time_window(df, "pickup_datetime", *window) if window else df


def trips_unioned(green: DataFrame, yellow: DataFrame, carry: Sequence[str] = (), money_type: str = MONEY_TYPE) -> DataFrame:
    """Bag union of staged green and yellow trips tagged with their service; yellow trips get
    trip type 1 and an e-hail fee of 0."""
    types = {"trip_type": "bigint", "ehail_fee": money_type, "service_type": "string"}
    return union_aligned(
        [(green, {"service_type": "Green"}), (yellow, {"service_type": "Yellow", "trip_type": 1, "ehail_fee": 0})],
        [*UNIONED_COLUMNS, *carry],
        types,
    )


def money_to_decimal(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Distance and money columns as decimals of their shortest form (no-op when they already
    are)."""
    return df.withColumns({c: exact_decimal(F.col(c)) for c in ["trip_distance", *MONEY_COLUMNS, *carry]})


def trips_cleaned(unioned: DataFrame, payment_types: DataFrame | Lookup, carry: Sequence[str] = ()) -> DataFrame:
    """One trip per vendor, pickup time, pickup zone and service (the earliest drop-off wins),
    with a surrogate ``trip_id`` and the payment description (NULL payment type becomes 0;
    unmatched codes are 'Unknown').

    ``unioned`` may carry distance and money as doubles: the conversion to decimals is
    monotonic, so deduplicating first picks the same rows, converts only the survivors and
    shuffles 8-byte doubles instead of wide decimals."""
    deduped = money_to_decimal(dedupe_keep_first(unioned, DEDUP_KEY, "dropoff_datetime"), carry)
    keyed = deduped.withColumn("trip_id", surrogate_key([F.col(k) for k in DEDUP_KEY]))
    described = lookup_with_default(keyed, payment_types, "payment_type", "payment_type", "description",
                                    "payment_type_description")
    return described.select(*CLEANED_COLUMNS, *carry)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup keyed by ``location_id``; shared zone names stay on separate rows."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def trip_facts(cleaned: DataFrame, zone_dim: DataFrame | Lookup, carry: Sequence[str] = ()) -> DataFrame:
    """Cleaned trips with borough and zone at both ends (NULL when the id has no zone) and the
    duration in whole minutes crossed. The zone lookup's size is checked once for both roles."""
    zone_dim = zone_dim if isinstance(zone_dim, Lookup) else Lookup(zone_dim)
    with_zones = left_join_dimension(cleaned, zone_dim, "pickup_location_id", "location_id",
                                     {"borough": "pickup_borough", "zone": "pickup_zone"})
    with_zones = left_join_dimension(with_zones, zone_dim, "dropoff_location_id", "location_id",
                                     {"borough": "dropoff_borough", "zone": "dropoff_zone"})
    facts = with_zones.withColumn(
        "trip_duration_minutes", duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    )
    return facts.select(*FACT_COLUMNS, *carry)


def vendor_dimension(facts: DataFrame) -> DataFrame:
    """Distinct vendors present in the facts, with their company names (NULL when unnamed)."""
    vendors = facts.select("vendor_id").distinct()
    return vendors.select("vendor_id", code_to_label(F.col("vendor_id"), VENDOR_NAMES).alias("vendor_name"))


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per pickup zone name ('Unknown Zone' when NULL), month and service: exact sums
    of the eight money columns, trip count and unrounded means of passengers and distance.

    The mean distance is the exact decimal sum turned into a double and divided by the count,
    which does not depend on the order rows are added in."""
    zone = F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone")
    sums = [F.sum(F.col(m)).cast(MONEY_TYPE).alias(name) for m, name in zip(MONEY_COLUMNS, REVENUE_COLUMNS[3:11])]
    return facts.groupBy(zone, month_start(F.col("pickup_datetime")).alias("revenue_month"), F.col("service_type")).agg(
        *sums,
        F.count(F.col("trip_id")).alias("total_monthly_trips"),
        F.avg(F.col("passenger_count")).cast("double").alias("avg_monthly_passenger_count"),
        (F.sum(F.col("trip_distance")).cast("double") / F.count(F.col("trip_distance"))).alias("avg_monthly_trip_distance"),
    )


class TripWarehouse:
    """The trip warehouse models over one folder of raw tables, built lazily.

    ``window`` is an optional (start, end) pickup range applied in staging, for development
    runs; ``carry`` names raw money columns carried through to the facts."""

    def __init__(self, spark: SparkSession, tables_dir: str, window: tuple | None = None,
                 carry: Sequence[str] = (), green: DataFrame | None = None, yellow: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.window = window
        self.carry = list(carry)
        self._green_raw = green
        self._yellow_raw = yellow

    def raw(self, name: str) -> DataFrame:
        if name == "green_trips" and self._green_raw is not None:
            return self._green_raw
        if name == "yellow_trips" and self._yellow_raw is not None:
            return self._yellow_raw
        return read_table(self.spark, self.tables_dir, name)

    def staged_green(self) -> DataFrame:
        return stage_green(self.raw("green_trips"), self.window, self.carry)

    def staged_yellow(self) -> DataFrame:
        return stage_yellow(self.raw("yellow_trips"), self.window, self.carry)

    def staged_for_hire(self) -> DataFrame:
        return stage_for_hire(self.raw("fhv_trips"), self.window)

    def unioned(self) -> DataFrame:
        return trips_unioned(self.staged_green(), self.staged_yellow(), self.carry)

    def unioned_with_double_money(self) -> DataFrame:
        """The union with distance and money still doubles, for deduplication."""
        green = stage_green(self.raw("green_trips"), self.window, self.carry, money_as_decimal=False)
        yellow = stage_yellow(self.raw("yellow_trips"), self.window, self.carry, money_as_decimal=False)
        return trips_unioned(green, yellow, self.carry, money_type="double")

    def cleaned(self) -> DataFrame:
        return trips_cleaned(self.unioned_with_double_money(), self.raw("payment_types"), self.carry)

    def zones(self) -> DataFrame:
        return zone_dimension(self.raw("taxi_zones"))

    def facts(self) -> DataFrame:
        return trip_facts(self.cleaned(), self.zones(), self.carry)


def zone_pair_revenue(facts: DataFrame) -> DataFrame:
    """Trips and total charged per pickup and drop-off zone name ('Unknown Zone' when NULL),
    month and service: the route view of the revenue report."""
    unknown = F.lit("Unknown Zone")
    return facts.groupBy(
        F.coalesce(F.col("pickup_zone"), unknown).alias("pickup_zone"),
        F.coalesce(F.col("dropoff_zone"), unknown).alias("dropoff_zone"),
        month_start(F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    ).agg(F.count(F.col("trip_id")).alias("trips"), F.sum(F.col("total_amount")).cast(MONEY_TYPE).alias("total_amount"))
