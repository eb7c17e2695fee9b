"""Streaming trip deduplication and monthly zone revenue.

Green and yellow monthly files land in two folders. Both streams are staged and stacked as in
the batch warehouse (distance and money kept as doubles until a row wins, which keeps the state
small), then reduced per (vendor, pickup time, pickup zone, service) by a
streaming aggregate that keeps the row with the earliest drop-off; Spark holds that per-key
state in the checkpoint, so a better row arriving in a later file still wins. Every micro-batch
upserts the changed keys into the deduplicated trip table, partitioned by pickup month. The revenue
report is not computed anew: each micro-batch stores what its trips add and what the trips they replace
take back. A micro-batch that is replayed after a failure gives the same tables.

Late rows are never dropped, so the per-key state is not bounded by a watermark: it grows with the
number of distinct trips. It is kept in RocksDB, on the executors' disks instead of in their heaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.casts import MONEY_TYPE
from tollgate.functions.fingerprints import surrogate_key
from tollgate.functions.temporal import month_start
from tollgate.operators.joins import Lookup, left_join_dimension, lookup_with_default
from tollgate.plans.trips import (
    CLEANED_COLUMNS,
    DEDUP_KEY,
    MONEY_COLUMNS,
    REVENUE_COLUMNS,
    money_to_decimal,
    monthly_zone_revenue,
    stage_green,
    stage_yellow,
    trip_facts,
    trips_cleaned,
    trips_unioned,
    zone_dimension,
)
from tollgate.session import prepare_session
from tollgate.sources.schemas import GREEN_RAW, YELLOW_RAW
from tollgate.streaming.runner import keep_state_in_rocksdb, run_available
from tollgate.tables.locations import file_system, staged
from tollgate.tables.merge import incremental_upsert
from tollgate.tables.writers import read_stored, table_exists

PARTITION = "pickup_month"


def unioned_trip_stream(spark: SparkSession, green_dir: str, yellow_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    def read(schema, path):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    green = stage_green(read(GREEN_RAW, green_dir), money_as_decimal=False)
    yellow = stage_yellow(read(YELLOW_RAW, yellow_dir), money_as_decimal=False)
    return trips_unioned(green, yellow, money_type="double")


def best_trip_per_key(unioned: DataFrame) -> DataFrame:
    """Streaming aggregate: per dedup key, the row with the earliest drop-off (ties broken by
    the other columns)."""
    rest = [c for c in unioned.columns if c not in DEDUP_KEY and c != "dropoff_datetime"]
    packed = F.struct(F.col("dropoff_datetime"), *[F.col(c) for c in rest])
    best = unioned.groupBy(*DEDUP_KEY).agg(F.min(packed).alias("__best"))
    return best.select(*DEDUP_KEY, *[F.col(f"__best.{c}").alias(c) for c in ["dropoff_datetime", *rest]])


def _cleaned(changed: DataFrame, payment_types: Lookup) -> DataFrame:
    keyed = money_to_decimal(changed).withColumn("trip_id", surrogate_key([F.col(k) for k in DEDUP_KEY]))
    described = lookup_with_default(keyed, payment_types, "payment_type", "payment_type", "description",
                                    "payment_type_description")
    return described.select(*CLEANED_COLUMNS).withColumn(PARTITION, month_start(F.col("pickup_datetime")))


def _committed(spark: SparkSession, changes_path: str) -> set[int]:
    folder, fs = file_system(spark, changes_path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    batches = {int(n.removeprefix("batch-")) for n in names if n.startswith("batch-")}
    return {b for b in batches if fs.exists(file_system(spark, f"{changes_path}/batch-{b}/_SUCCESS")[0])}


def covering_batches(committed: set[int], last: int) -> list[int]:
    """The stored changes that together cover the micro-batches 0 to ``last``, each once.

    A batch is stored together with as many before it as the lowest set bit of its number (from 1) says, less
    one. No more than the logarithm of their number has to be read, and none is ever rewritten."""
    found = []
    while last >= 0:
        found += [last] if last in committed else []
        last -= (last + 1) & -(last + 1) if last in committed else 1
    return found


def _changes(trips: DataFrame, sign: int) -> DataFrame:
    """What trips add to the revenue figures (``sign`` 1), or take from them (-1)."""
    parts = [*MONEY_COLUMNS, "trip_distance", "passenger_count"]
    counts = {"trips": F.lit(1), "distances": F.col("trip_distance").isNotNull().cast("int"), "passengers": F.col("passenger_count").isNotNull().cast("int")}
    return trips.select("pickup_location_id", month_start(F.col("pickup_datetime")).alias("revenue_month"), "service_type",
                        *[(-F.col(c) if sign < 0 else F.col(c)).cast(MONEY_TYPE).alias(c) for c in parts],
                        *[(c * sign).cast("long").alias(n) for n, c in counts.items()])


def _added_up(changes: DataFrame, keys: list) -> DataFrame:
    names = [c for c in changes.columns if c not in ("pickup_location_id", "pickup_zone", "revenue_month", "service_type")]
    return changes.groupBy(*keys).agg(*[F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in names])


def _store_revenue_changes(spark: SparkSession, trips_path: str, revenue_path: str, batch: DataFrame, batch_id: int) -> None:
    """Store how a micro-batch changes the revenue: its trips come in, and those they replace go out.

    This happens before the trips are replaced. If the batch is replayed after that, the replaced trips are
    gone from the table, but the changes are already stored and stay as they are."""
    committed = _committed(spark, revenue_path)
    if batch_id in committed:
        return
    changes = _changes(batch, 1)
    if table_exists(spark, trips_path):
        months = [r[0] for r in batch.select(PARTITION).distinct().collect()]
        replaced = read_stored(spark, trips_path).where(F.col(PARTITION).isin(months)).join(batch.select("trip_id"), "trip_id", "left_semi")
        changes = changes.unionByName(_changes(replaced, -1))
    first = batch_id - ((batch_id + 1) & -(batch_id + 1)) + 1
    for earlier in [b for b in covering_batches(committed, batch_id - 1) if b >= first]:
        changes = changes.unionByName(spark.read.schema(changes.schema).parquet(f"{revenue_path}/batch-{earlier}"))
    _added_up(changes, ["pickup_location_id", "revenue_month", "service_type"]).write.mode("overwrite").parquet(f"{revenue_path}/batch-{batch_id}")


def dedup_trip_stream(spark: SparkSession, green_dir: str, yellow_dir: str, payment_types: DataFrame, trips_path: str,
                      checkpoint: str, revenue_path: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicate trips from the files that arrived since the last run, then stop. With
    ``revenue_path`` the monthly zone revenue is maintained as well. Returns the deduplicated trip table."""
    prepare_session(spark)
    keep_state_in_rocksdb(spark)
    payment_lookup = Lookup(payment_types)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        # Store the micro-batch once: the merge reads it several times, and a stored copy does
        # not re-run the stateful aggregate.
        with staged(_cleaned(changed, payment_lookup), "dedup-batch") as cleaned:
            if revenue_path is not None:
                _store_revenue_changes(spark, trips_path, revenue_path, cleaned, batch_id)
            incremental_upsert(spark, trips_path, cleaned, "trip_id", PARTITION)

    best = best_trip_per_key(unioned_trip_stream(spark, green_dir, yellow_dir, max_files_per_trigger))
    run_available(best.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    if not table_exists(spark, trips_path):
        return _empty_facts(spark).select(*CLEANED_COLUMNS)
    return read_stored(spark, trips_path).select(*CLEANED_COLUMNS)


def _empty_facts(spark: SparkSession) -> DataFrame:
    """Trip facts of no trips, with the facts' columns and types (nothing has arrived yet)."""
    green = stage_green(spark.createDataFrame([], GREEN_RAW))
    yellow = stage_yellow(spark.createDataFrame([], YELLOW_RAW))
    payment_types = spark.createDataFrame([], "payment_type bigint, description string")
    zones = spark.createDataFrame([], "LocationID bigint, Borough string, Zone string, service_zone string")
    cleaned = trips_cleaned(trips_unioned(green, yellow), payment_types)
    return trip_facts(cleaned, zone_dimension(zones))


def stored_revenue(spark: SparkSession, revenue_path: str, zones: DataFrame) -> DataFrame:
    """The monthly zone revenue, added up from the stored changes; empty before any trip arrived."""
    committed = _committed(spark, revenue_path)
    if not committed:
        return monthly_zone_revenue(_empty_facts(spark)).select(*REVENUE_COLUMNS)
    stored = [f"{revenue_path}/batch-{b}" for b in covering_batches(committed, max(committed))]
    named = left_join_dimension(spark.read.parquet(*stored), zone_dimension(zones), "pickup_location_id", "location_id", {"zone": "pickup_zone"})
    named = named.withColumn("pickup_zone", F.coalesce("pickup_zone", F.lit("Unknown Zone")))
    sums = _added_up(named.drop("pickup_location_id"), ["pickup_zone", "revenue_month", "service_type"]).where("trips > 0")
    figures = [*[F.col(c) for c in MONEY_COLUMNS], F.col("trips"),
               F.when(F.col("passengers") > 0, F.col("passenger_count").cast("double") / F.col("passengers")),
               F.when(F.col("distances") > 0, F.col("trip_distance").cast("double") / F.col("distances"))]
    return sums.select(*REVENUE_COLUMNS[:3], *[f.alias(n) for f, n in zip(figures, REVENUE_COLUMNS[3:])])
