"""Ad-hoc questions over the raw trip tables, and trip-file profiling.

Dates, limits and zone names are parameters with the defaults the questions were asked with.
Date bounds mean midnight at the start of the day. Every top-1 answer breaks ties explicitly, so
the answer does not depend on how rows are partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.fingerprints import fingerprint_bytes, fingerprint_hex, printed
from tollgate.functions.temporal import month_label_from_filename, service_from_filename
from tollgate.operators.aggregates import approx_quantiles
from tollgate.operators.filters import filter_between, filter_time_window
from tollgate.operators.joins import Lookup, inner_join_dimension, left_join_dimension
from tollgate.operators.ordering import top_k
from tollgate.operators.quality import check_freshness
from tollgate.session import prepare_session
from tollgate.sources.files import read_table

# The seven fields of the hexadecimal yellow-trip fingerprint, in concatenation order.
HEX_FINGERPRINT_FIELDS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount",
    "trip_distance",
]

# The five fields of the binary green-trip fingerprint, in concatenation order.
BINARY_FINGERPRINT_FIELDS = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def _tables(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def hex_fingerprint(df: DataFrame, fields=HEX_FINGERPRINT_FIELDS) -> DataFrame:
    """Add ``unique_row_id``: hex MD5 of the printed fields, no separator, NULL as empty."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumn("unique_row_id", fingerprint_hex([printed(F.col(c), types[c]) for c in fields]))


def binary_fingerprint(df: DataFrame, fields=BINARY_FINGERPRINT_FIELDS) -> DataFrame:
    """Add ``unique_row_id``: the 16-byte MD5 of the printed fields, no separator, NULL as empty."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumn("unique_row_id", fingerprint_bytes([printed(F.col(c), types[c]) for c in fields]))


def short_trip_count(spark: SparkSession, tables_dir: str, lo="2024-01-01", hi="2024-02-01", miles: float = 1.0) -> DataFrame:
    """Green trips of at most ``miles`` picked up in the closed range [lo, hi]."""
    green = _tables(spark, tables_dir, "green_trips")
    rows = filter_between(green, "lpep_pickup_datetime", lo, hi).where(F.col("trip_distance") <= F.lit(miles))
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_day(spark: SparkSession, tables_dir: str, cap: float = 100.0) -> DataFrame:
    """Pickup day of the longest green trip shorter than ``cap`` miles (earliest pickup on ties)."""
    green = _tables(spark, tables_dir, "green_trips").where(F.col("trip_distance") < F.lit(cap))
    best = top_k(green, [F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc()], 1)
    return best.select(F.to_date("lpep_pickup_datetime").alias("pickup_day"), "trip_distance")


def top_pickup_zone(spark: SparkSession, tables_dir: str, day="2024-01-18") -> DataFrame:
    """Pickup zone name with the highest fare sum among green trips picked up on ``day``;
    unmatched trips form a NULL zone group. Ties go to the smaller name, NULL last."""
    green = _tables(spark, tables_dir, "green_trips")
    start = dt.date.fromisoformat(day) if isinstance(day, str) else day
    on_day = filter_time_window(green, "lpep_pickup_datetime", start, start + dt.timedelta(days=1))
    keyed = on_day.withColumn("__pu", F.col("PULocationID").try_cast("bigint"))
    zones = _tables(spark, tables_dir, "taxi_zones")
    joined = left_join_dimension(keyed, zones, "__pu", "LocationID", {"Zone": "pickup_zone"})
    sums = joined.groupBy("pickup_zone").agg(
        F.sum(F.col("fare_amount").cast("decimal(38,9)")).cast("double").alias("total_amount")
    )
    return top_k(sums, [F.col("total_amount").desc(), F.col("pickup_zone").asc_nulls_last()], 1)


def largest_tip_dropoff(spark: SparkSession, tables_dir: str, pickup_zone: str | None = None, pickup_zone_id: int = 74,
                        start="2024-01-01", end="2024-02-01") -> DataFrame:
    """Drop-off zone that received the largest single tip from green trips starting in
    ``pickup_zone`` (by default the name of zone ``pickup_zone_id``) in [start, end). Trips with
    an unknown zone at either end are dropped; ties go to the smaller zone name."""
    green = _tables(spark, tables_dir, "green_trips")
    zones = _tables(spark, tables_dir, "taxi_zones")
    zone_lookup = Lookup(zones)
    trips = filter_time_window(green, "lpep_pickup_datetime", start, end).withColumns({
        "__pu": F.col("PULocationID").try_cast("bigint"), "__do": F.col("DOLocationID").try_cast("bigint"),
    })
    trips = inner_join_dimension(trips, zone_lookup, "__pu", "LocationID", {"Zone": "__pickup_zone"})
    trips = inner_join_dimension(trips, zone_lookup, "__do", "LocationID", {"Zone": "dropoff_zone"})
    wanted = F.lit(pickup_zone) if pickup_zone is not None else zones.where(
        F.col("LocationID") == F.lit(pickup_zone_id)).select("Zone").scalar()
    per_zone = trips.where(F.col("__pickup_zone") == wanted).groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return top_k(per_zone, [F.col("max_tip").desc(), F.col("dropoff_zone").asc_nulls_last()], 1)


def zero_fare_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips whose fare is exactly zero (negative zero included)."""
    yellow = _tables(spark, tables_dir, "yellow_trips")
    return yellow.where(F.col("fare_amount") == F.lit(0.0)).agg(F.count(F.lit(1)).alias("trips"))


def vendors_in_range(spark: SparkSession, tables_dir: str, lo="2024-03-01", hi="2024-03-15") -> DataFrame:
    """Distinct vendors of yellow trips dropped off in the closed range [lo, hi]."""
    yellow = _tables(spark, tables_dir, "yellow_trips")
    return filter_between(yellow, "tpep_dropoff_datetime", lo, hi).select("VendorID").distinct()


def vendors_in_range_laid_out(spark: SparkSession, laid_out_path: str, lo="2024-03-01", hi="2024-03-15") -> DataFrame:
    """The same question against the copy partitioned by drop-off date: the redundant date
    predicate lets Spark prune partition folders, the timestamp predicate keeps the answer
    exact."""
    df = spark.read.parquet(laid_out_path)
    lo_d = dt.date.fromisoformat(lo) if isinstance(lo, str) else lo
    hi_d = dt.date.fromisoformat(hi) if isinstance(hi, str) else hi
    pruned = df.where(F.col("dropoff_date").between(F.lit(lo_d), F.lit(hi_d)))
    return filter_between(pruned, "tpep_dropoff_datetime", lo, hi).select("VendorID").distinct()


def distinct_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct non-NULL pickup location ids of yellow trips (exact)."""
    yellow = _tables(spark, tables_dir, "yellow_trips")
    return yellow.agg(F.count_distinct("PULocationID").alias("locations"))


def distinct_location_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (pickup, drop-off) location id pairs of yellow trips; NULL is a value."""
    return _tables(spark, tables_dir, "yellow_trips").select("PULocationID", "DOLocationID").distinct()


def approx_distinct_pickup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pickup locations per yellow monthly file (HyperLogLog++, 1% relative
    standard deviation), over every row of the file."""
    yellow = _tables(spark, tables_dir, "yellow_trips")
    return yellow.groupBy("filename").agg(F.approx_count_distinct("PULocationID", 0.01).alias("approx_locations"))


def _both_services(spark: SparkSession, tables_dir: str, yellow_cols: list[str], green_cols: list[str],
                   names: list[str]) -> DataFrame:
    y = _tables(spark, tables_dir, "yellow_trips").select(F.lit("yellow").alias("service"),
                                                          *[F.col(a).alias(b) for a, b in zip(yellow_cols, names)])
    g = _tables(spark, tables_dir, "green_trips").select(F.lit("green").alias("service"),
                                                         *[F.col(a).alias(b) for a, b in zip(green_cols, names)])
    return y.unionByName(g)


def approx_trip_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip distance per service; each value is
    a data value whose rank is within 0.01% of the exact rank."""
    both = _both_services(spark, tables_dir, ["trip_distance"], ["trip_distance"], ["trip_distance"])
    return approx_quantiles(both, ["service"], "trip_distance", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def rows_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per service and source-file month (from the file name, not the pickup time)."""
    files = None
    for t in ("yellow_trips", "green_trips", "fhv_trips"):
        f = _tables(spark, tables_dir, t).select("filename")
        files = f if files is None else files.unionByName(f)
    year, month = month_label_from_filename(F.col("filename"))
    return files.groupBy(
        service_from_filename(F.col("filename")).alias("service"), year.alias("file_year"), month.alias("file_month")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def out_of_period_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and monthly file: rows, rows picked up before the file's month and rows
    picked up at or after the start of the next month."""
    both = _both_services(spark, tables_dir, ["filename", "tpep_pickup_datetime"], ["filename", "lpep_pickup_datetime"],
                          ["filename", "pickup"])
    year, month = month_label_from_filename(F.col("filename"))
    first = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    following = F.timestamp_add("MONTH", F.lit(1), first)
    flagged = both.withColumns({"__first": first, "__next": following})
    return flagged.groupBy("service", "filename").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("pickup") < F.col("__first")).cast("bigint").alias("before_period"),
        F.count_if(F.col("pickup") >= F.col("__next")).cast("bigint").alias("after_period"),
    )


def trip_source_freshness(spark: SparkSession, tables_dir: str, as_of="2024-07-01 00:00:00") -> DataFrame:
    """Age of the newest pickup in each raw trip source at ``as_of``: warn after 24 hours,
    error after 48. The for-hire source has no usable time column and is not checked."""
    g = check_freshness(_tables(spark, tables_dir, "green_trips"), "lpep_pickup_datetime", as_of, source="green_tripdata")
    y = check_freshness(_tables(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime", as_of, source="yellow_tripdata")
    return g.unionByName(y)


def trip_row_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw yellow row with its hexadecimal merge fingerprint."""
    yellow = _tables(spark, tables_dir, "yellow_trips")
    return hex_fingerprint(yellow).select("unique_row_id", "filename", *HEX_FINGERPRINT_FIELDS)


def trip_row_fingerprints_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw green row with its 16-byte fingerprint of five fields."""
    green = _tables(spark, tables_dir, "green_trips")
    return binary_fingerprint(green).select("unique_row_id", "filename", *BINARY_FINGERPRINT_FIELDS)


def cross_file_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips re-sent in a later monthly file: per fingerprint and later file, the first
    file holding it and the number of copies in the later file.

    Rows are counted per fingerprint and file before the shuffle, so the window that finds the first
    file sees at most one row per file, however often a trip is repeated."""
    yellow = hex_fingerprint(_tables(spark, tables_dir, "yellow_trips"))
    copies = yellow.groupBy("unique_row_id", "filename").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min("filename").over(Window.partitionBy("unique_row_id"))
    return (copies.select("unique_row_id", first.alias("first_filename"), "filename", "copies")
            .where(F.col("filename") > F.col("first_filename")))


def fhv_base_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatching base codes written in more than one way (case or surrounding spaces), each
    spelling with its trip count. ``base_key`` is the code upper-cased and trimmed.

    Trips are counted per spelling first (reduced map-side), so the window that finds keys
    with several spellings runs over one row per spelling."""
    fhv = _tables(spark, tables_dir, "fhv_trips").where(F.col("dispatching_base_num").isNotNull())
    per_spelling = fhv.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))
    keyed = per_spelling.withColumn("base_key", F.upper(F.trim(F.col("dispatching_base_num"))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("base_key"))
    return keyed.withColumn("__n", spellings).where(F.col("__n") > 1).select("base_key", "dispatching_base_num", "trips")


def late_trip_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and monthly file, the rows whose pickup falls in another month, counted by that
    pickup month: how far back (or forward) late and mis-clocked rows reach, to size the
    late-data window of incremental loads."""
    both = _both_services(spark, tables_dir, ["filename", "tpep_pickup_datetime"], ["filename", "lpep_pickup_datetime"],
                          ["filename", "pickup"])
    year, month = month_label_from_filename(F.col("filename"))
    file_month = F.make_date(year, month, F.lit(1))
    pickup_month = F.trunc(F.to_date(F.col("pickup")), "month")
    return both.where(pickup_month != file_month).groupBy("service", "filename", pickup_month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("rows")
    )
