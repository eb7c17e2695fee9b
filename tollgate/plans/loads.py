"""Monthly file loads into merged trip tables, backfills and table reloads.

A monthly file is the set of raw rows with one file name. Merged tables are insert-only: each
row gets a fingerprint of its trip fields and is inserted only when the table lacks that
fingerprint, so re-running a month adds nothing while copies inside one file all land.
Merged tables are partitioned by the pickup day or month; since the fingerprint covers the
pickup time, a duplicate can only sit in a partition the batch itself touches, and only those
partitions are read for the anti-join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.fingerprints import rows_digest
from tollgate.functions.temporal import calendar_date, date_bound, month_start
from tollgate.plans.adhoc import binary_fingerprint, hex_fingerprint
from tollgate.session import prepare_session
from tollgate.sources.files import (
    csv_external_table,
    csv_scan_by_name,
    month_range,
    monthly_file_scan,
    monthly_files,
    parquet_external_table,
    parquet_scan,
    read_table,
    table_path,
)
from tollgate.sources.schemas import MONTHLY_CSV_SCHEMAS, YELLOW_FILE_TYPES, columns
from tollgate.tables.buckets import BucketedTable
from tollgate.tables.compaction import compact_partitions
from tollgate.tables.curves import LEAST_FILES, ROWS_PER_FILE, bytes_in_reach, curve_clustered_write, file_count
from tollgate.tables.locations import fresh_location, scratch_folder, single_writer, staged
from tollgate.tables.merge import earliest_file_rows, merge_insert_only, partition_filter, replace_keys
from tollgate.tables.writers import (
    aligned,
    create_table_as,
    create_table_if_absent,
    jdbc_batch_write,
    partitioned_clustered_write,
    read_stored,
    table_exists,
    truncate_load,
)

YELLOW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
]
GREEN_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID",
    "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

YELLOW_MERGED = columns(
    "unique_row_id string, filename string, VendorID string, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, RatecodeID string, "
    "store_and_fwd_flag string, PULocationID string, DOLocationID string, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, pickup_month date"
)
GREEN_MERGED = columns(
    "unique_row_id binary, filename string, VendorID string, lpep_pickup_datetime timestamp_ntz, "
    "lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, RatecodeID string, PULocationID string, "
    "DOLocationID string, passenger_count bigint, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type bigint, trip_type string, congestion_surcharge double, pickup_date date"
)

# Tells apart the files in which the rows of a month arrived: the digest of such a file's rows. Stored with
# streamed rows only, which carry the path of their file until they are merged.
LANDED_PART = "landed_part"

# Monthly files that are read side by side, and the rows in each file of their staged copies.
FILES_READ_AT_ONCE, STAGED_ROWS_PER_FILE = 12, 250_000


def file_month() -> Column:
    """Orders the monthly files of one service, which differ only in their "yyyy-MM" suffix."""
    return F.substring_index(F.col("filename"), "_", -1)


class MergedTripTable:
    """An insert-only merged trip table for one service.

    ``yellow`` tables are keyed by the hexadecimal fingerprint of seven fields and partitioned
    by pickup month; ``green`` tables by the 16-byte fingerprint of five fields and partitioned
    by pickup day."""

    def __init__(self, spark: SparkSession, path: str, service: str = "yellow"):
        self.spark, self.path, self.service = spark, path, service
        if service == "yellow":
            self.schema, self.columns, self.partition = YELLOW_MERGED, YELLOW_COLUMNS, "pickup_month"
        elif service == "green":
            self.schema, self.columns, self.partition = GREEN_MERGED, GREEN_COLUMNS, "pickup_date"
        else:
            raise ValueError(f"no merged table layout for service {service!r}")

    def create_if_absent(self) -> bool:
        return create_table_if_absent(self.spark, self.path, self.schema, [self.partition])

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add the fingerprint, the file name and the partition column; keep ``landed_part`` if present."""
        if self.service == "yellow":
            out = hex_fingerprint(rows).withColumn(self.partition, month_start(F.col("tpep_pickup_datetime")))
        else:
            out = binary_fingerprint(rows).withColumn(self.partition, calendar_date(F.col("lpep_pickup_datetime")))
        part = [LANDED_PART] if LANDED_PART in rows.columns else []
        return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields], *part)

    def load_file(self, rows: DataFrame) -> None:
        """Merge one monthly file: stage it with the table's columns and types (columns it lacks are
        NULL), stamp, insert new fingerprints. The staged copy goes when the file is merged."""
        self.load_files([rows])

    def load_files(self, files: Sequence[DataFrame]) -> None:
        """Merge monthly files one after another, each as :func:`load_file` does.

        A compressed file is read by a single task, so up to ``FILES_READ_AT_ONCE`` files are staged side by
        side, in small files that many tasks can merge. A file that cannot be read stops the load there; the
        files before it are merged."""
        types = {f.name: f.dataType.simpleString() for f in self.schema.fields if f.name in self.columns}

        def stage(rows: DataFrame, path: str) -> DataFrame:
            batch = aligned(rows, ["filename", *self.columns], types)
            batch.write.option("maxRecordsPerFile", STAGED_ROWS_PER_FILE).parquet(path)
            return self.spark.read.schema(batch.schema).parquet(path)

        with single_writer(self.spark, self.path):
            for start in range(0, len(files), FILES_READ_AT_ONCE):
                group = files[start:start + FILES_READ_AT_ONCE]
                with scratch_folder(self.spark, "staged-files") as folder, ThreadPoolExecutor(len(group)) as readers:
                    copies = [readers.submit(stage, rows, f"{folder}/{i}") for i, rows in enumerate(group)]
                    for copy in copies:
                        self.insert_new(self.stamp(copy.result()))

    def insert_new(self, stamped: DataFrame, parts: tuple[str, str] | None = None, touched: DataFrame | None = None) -> None:
        """Add the stamped rows whose fingerprint the table lacks. ``touched`` may hold rows of the same partitions
        that are quicker to read."""
        self.create_if_absent()
        merge_insert_only(self.spark, self.path, stamped, "unique_row_id", self.partition, parts, touched)

    def load_files_at_once(self, rows: DataFrame) -> None:
        """Merge rows from several files in one job: each fingerprint keeps only the rows of the
        earliest file (by file month) holding it, then new fingerprints are inserted. When rows carry
        ``landed_part``, a monthly file may arrive in several parts over time, and all its copies land; a
        part that arrives again adds nothing, whatever its name and the order of its rows.

        The stamped rows are stored once in the run's work folder: the earliest-file rule reads
        them twice (per-key minimum and the join back), and reading stored rows is cheaper than
        fingerprinting every row twice; it also cuts the lineage before the shuffles."""
        parts = ("filename", LANDED_PART) if LANDED_PART in rows.columns else None
        with single_writer(self.spark, self.path), staged(self.stamp(rows), "stamped-batch", STAGED_ROWS_PER_FILE) as stamped:
            told_apart = self._by_content(stamped) if parts else stamped
            with earliest_file_rows(told_apart, "unique_row_id", file_month()) as earliest:
                self.insert_new(earliest, parts, touched=stamped)

    def _by_content(self, stamped: DataFrame) -> DataFrame:
        """Name the parts by what they hold instead of by their path, and keep one of equal parts."""
        parts = stamped.groupBy("filename", F.col(LANDED_PART).alias("path")).agg(rows_digest(self.columns).alias(LANDED_PART))
        first = parts.groupBy("filename", LANDED_PART).agg(F.min("path").alias("path")).select("path", LANDED_PART).collect()
        named = F.broadcast(self.spark.createDataFrame(first, f"path string, {LANDED_PART} string"))  # one row per file
        return stamped.withColumnRenamed(LANDED_PART, "path").join(named, "path").select(*stamped.columns)

    def reload_file(self, filename: str, files: DataFrame) -> None:
        """Replace one monthly file that was published again. ``files`` holds the raw rows of every
        file as they are now, the new one among them.

        Trips are decided anew where the old or the new file holds their fingerprint: each goes to the
        earliest file that has it now, so a trip that only the old file kept out of a later month
        comes back. All other rows, and the partitions without such trips, stay as they are."""
        raw = files.select("filename", *self.columns)
        with single_writer(self.spark, self.path):
            target = self.spark.read.schema(self.schema).parquet(self.path)
            reissued = self.stamp(raw.where(F.col("filename") == filename))
            touched = target.where(F.col("filename") == filename).unionByName(reissued).select("unique_row_id", self.partition).distinct()
            with staged(touched, "reissued-trips") as keys:
                # Only rows of the partitions concerned are fingerprinted.
                touched_partitions = partition_filter(keys, self.partition)
                near = self.stamp(raw).where(F.lit(False) if touched_partitions is None else touched_partitions)
                current = near.join(keys.select("unique_row_id"), "unique_row_id", "left_semi")
                with staged(current, "reissued-rows") as rows, earliest_file_rows(rows, "unique_row_id", file_month()) as decided:
                    replace_keys(self.spark, self.path, target, keys, decided, "unique_row_id", self.partition)

    def table(self) -> DataFrame:
        """The merged rows; none before the first load."""
        stored = (self.spark.read.schema(self.schema).parquet(self.path) if table_exists(self.spark, self.path)
                  else self.spark.createDataFrame([], self.schema))
        return stored.select(*[f.name for f in self.schema.fields if f.name != self.partition])


class BucketedTripTable(MergedTripTable):
    """A merged trip table bucketed by fingerprint, for tables that have grown far beyond a month's file:
    a merge shuffles the file and not the table. Files must arrive whole, and a month that was
    published again cannot be replaced."""

    def __init__(self, spark: SparkSession, path: str, service: str = "yellow", buckets: int = 64):
        super().__init__(spark, path, service)
        self.store = BucketedTable(spark, path, self.schema, "unique_row_id", self.partition, buckets)

    def create_if_absent(self) -> bool:
        return not table_exists(self.spark, self.path)  # the first insert makes the partitions

    def insert_new(self, stamped: DataFrame, parts: tuple[str, str] | None = None, touched: DataFrame | None = None) -> None:
        if parts:
            raise ValueError("a bucketed table takes whole files only")
        self.store.insert_new(stamped)

    def reload_file(self, filename: str, files: DataFrame) -> None:
        raise NotImplementedError("a bucketed table cannot replace a month")


def monthly_filenames(raw: DataFrame) -> list[str]:
    """Distinct file names of a raw table in month order (a few names per year of data)."""
    names = [r[0] for r in raw.select("filename").distinct().collect()]
    return sorted(names, key=lambda n: (n.rsplit("_", 1)[-1], n))


def file_rows(raw: DataFrame, filename: str) -> DataFrame:
    return raw.where(F.col("filename") == F.lit(filename))


def yellow_monthly_merge_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every yellow monthly file, one at a time in month order, into a merged table."""
    prepare_session(spark)
    raw = read_table(spark, tables_dir, "yellow_trips")
    table = MergedTripTable(spark, fresh_location(spark, "yellow_merged"), "yellow")
    for name in monthly_filenames(raw):
        table.load_file(file_rows(raw, name))
    return table.table()


def yellow_bucketed_merge_load(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """As :func:`yellow_monthly_merge_load`, into a table bucketed by fingerprint, so that no merge
    shuffles what earlier months have stored."""
    prepare_session(spark)
    raw = read_table(spark, tables_dir, "yellow_trips")
    table = BucketedTripTable(spark, fresh_location(spark, "yellow_bucketed"), "yellow", buckets)
    for name in monthly_filenames(raw):
        table.load_file(file_rows(raw, name))
    return table.table()


def load_green_months(spark: SparkSession, tables_dir: str) -> MergedTripTable:
    """Load every green monthly file, each exposed in place as the view ``green_tripdata_ext``, into
    a day-partitioned merged table keyed by a binary fingerprint."""
    prepare_session(spark)
    raw = read_table(spark, tables_dir, "green_trips")
    table = MergedTripTable(spark, fresh_location(spark, "green_merged"), "green")
    for name in monthly_filenames(raw):
        file_rows(raw, name).createOrReplaceTempView("green_tripdata_ext")
        table.load_file(spark.table("green_tripdata_ext"))
    return table


def green_monthly_merge_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged green trips after loading all months one by one."""
    return load_green_months(spark, tables_dir).table()


def trip_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the small files that loading the green months one by one leaves in the days' partitions, and
    report files and bytes of every day before and after."""
    table = load_green_months(spark, tables_dir)
    return compact_partitions(spark, table.path, table.schema, table.partition).withColumnRenamed("rows", "trips").select(
        table.partition, "trips", "files_before", "files_after", "bytes_before", "bytes_after")


def merge_yellow_csv_files(spark: SparkSession, folder: str, months: Sequence[tuple[int, int]], target_path: str) -> DataFrame:
    """Merge monthly yellow CSV files (``yellow_tripdata_<yyyy>-<MM>.csv``, gzip allowed) in the given
    order into the table at ``target_path``. A value that does not fit its declared type fails the load."""
    prepare_session(spark)
    table = MergedTripTable(spark, target_path, "yellow")
    table.load_files([monthly_file_scan(spark, folder, "yellow", [month]) for month in months])
    return table.table()


def merge_green_csv_files(spark: SparkSession, folder: str, months: Sequence[tuple[int, int]], target_path: str) -> DataFrame:
    """As :func:`merge_yellow_csv_files` for green files, which are queried in place as the external
    table ``green_tripdata_ext``; columns that a file has beyond the declared ones are ignored."""
    prepare_session(spark)
    table = MergedTripTable(spark, target_path, "green")
    files = []
    for path in monthly_files(folder, "green", months):
        rows = csv_external_table(spark, "green_tripdata_ext", path, MONTHLY_CSV_SCHEMAS["green"])
        files.append(rows.withColumn("filename", F.lit(path.rsplit("/", 1)[-1])))
    table.load_files(files)
    return table.table()


def scheduled_month_load(spark: SparkSession, tables_dir: str, trigger_date="2024-04-01",
                         target_path: str | None = None) -> DataFrame:
    """Load the yellow file of the month named by ``trigger_date`` into the merged table.

    The month label is the trigger date formatted ``yyyy-MM``. Without ``target_path`` the
    target is first built from the files of the earlier months, as the schedule would have
    left it. Triggering the same date twice changes nothing."""
    prepare_session(spark)
    trigger = dt.date.fromisoformat(trigger_date) if isinstance(trigger_date, str) else trigger_date
    label = trigger.strftime("%Y-%m")
    wanted = f"yellow_tripdata_{label}.csv"
    raw = read_table(spark, tables_dir, "yellow_trips")
    table = MergedTripTable(spark, target_path or fresh_location(spark, "yellow_merged"), "yellow")
    if target_path is None:
        for name in monthly_filenames(raw):
            if name < wanted:
                table.load_file(file_rows(raw, name))
    table.load_file(file_rows(raw, wanted))
    return table.table()


def backfill(spark: SparkSession, raw: DataFrame, service: str, first: tuple[int, int], last: tuple[int, int],
             target_path: str) -> DataFrame:
    """Load the months ``first``..``last`` (inclusive) of one service into a merged table in a
    single re-runnable job."""
    names = [f"{service}_tripdata_{y:04d}-{m:02d}.csv" for (y, m) in month_range(first, last)]
    table = MergedTripTable(spark, target_path, service)
    table.load_files_at_once(raw.where(F.col("filename").isin(names)))
    return table.table()


def trip_monthly_backfill(spark: SparkSession, tables_dir: str, service: str = "yellow",
                          first: tuple[int, int] = (2024, 1), last: tuple[int, int] = (2024, 6)) -> DataFrame:
    """Backfill January–June 2024 of the yellow service into an empty merged table."""
    prepare_session(spark)
    raw = read_table(spark, tables_dir, f"{service}_trips")
    return backfill(spark, raw, service, first, last, fresh_location(spark, f"{service}_backfill"))


def raw_trip_table_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw yellow and green tables with all their monthly files and report each
    reloaded table's row count."""
    prepare_session(spark)
    out = None
    for service, name in (("Yellow", "yellow_trips"), ("Green", "green_trips")):
        counts = truncate_load(spark, table_path(tables_dir, name), fresh_location(spark, f"raw_{name}"))
        counts = counts.select(F.lit(service).alias("service_type"), "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


# For-hire columns whose type drifts between monthly files and is pinned before appending.
FHV_PINNED_DOUBLE = ["PUlocationID", "DOlocationID", "SR_Flag"]

FHV_COLUMNS = ["filename", "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID",
               "DOlocationID", "SR_Flag", "Affiliated_base_number"]


def append_load(spark: SparkSession, files: Sequence[tuple[str, DataFrame]], target_path: str,
                pinned: dict[str, str]) -> DataFrame:
    """Append each file's rows to the raw table, casting the ``pinned`` columns first. A file
    that fails is reported and does not stop the others; nothing is deduplicated, so loading a
    file twice appends it twice. Returns one status row per file."""
    status = []
    for name, rows in files:
        try:
            cast = rows.withColumns({c: F.col(c).cast(t) for c, t in pinned.items()})
            cast.write.mode("append").parquet(target_path)
            status.append((name, "loaded", None))
        except Exception as exc:  # a broken file is reported, the remaining files still load
            status.append((name, "failed", str(exc)[:500]))
    return spark.createDataFrame(status, "filename string, status string, error string")


def fhv_yearly_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every monthly for-hire file to one raw table with zone ids and the shared-ride
    flag pinned to double; returns the table after the load (status as view
    ``fhv_load_status``)."""
    prepare_session(spark)
    raw = read_table(spark, tables_dir, "fhv_trips").select(*FHV_COLUMNS)
    target = fresh_location(spark, "fhv_raw")
    files = [(n, file_rows(raw, n)) for n in monthly_filenames(raw)]
    append_load(spark, files, target, {c: "double" for c in FHV_PINNED_DOUBLE}).createOrReplaceTempView("fhv_load_status")
    if not table_exists(spark, target):
        return spark.createDataFrame([], raw.schema)
    return read_stored(spark, target).select(*FHV_COLUMNS)


def lookup_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the zone and payment-type lookup tables. A failing lookup does not stop the other; its
    error is raised once both were tried. Returns the zone table (the payment-type table is the view ``payment_type_lookup``)."""
    prepare_session(spark)
    outputs: dict[str, DataFrame] = {}
    failed: Exception | None = None
    for name, view in (("taxi_zones", "zone_lookup"), ("payment_types", "payment_type_lookup")):
        try:
            stored = create_table_as(read_table(spark, tables_dir, name), fresh_location(spark, name))
            stored.createOrReplaceTempView(view)
            outputs[name] = stored
        except Exception as exc:  # one lookup failing leaves the other to load
            failed = exc
    if failed:
        raise failed
    return outputs["taxi_zones"]


def lay_out_yellow_trips(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Expose the yellow files as an external table, copy it into a native table, and write a
    copy partitioned by drop-off date with rows ordered by vendor inside every partition.
    Returns both copies."""
    prepare_session(spark)
    external = parquet_external_table(spark, "yellow_tripdata_external", table_path(tables_dir, "yellow_trips"))
    native = create_table_as(external, fresh_location(spark, "yellow_tripdata_native"))
    native.createOrReplaceTempView("yellow_tripdata_native")
    laid_out_path = fresh_location(spark, "yellow_tripdata_partitioned")
    with_day = native.withColumn("dropoff_date", calendar_date(F.col("tpep_dropoff_datetime")))
    partitioned_clustered_write(with_day, laid_out_path, "dropoff_date", ["VendorID", "tpep_dropoff_datetime"])
    laid_out = spark.read.parquet(laid_out_path)
    laid_out.createOrReplaceTempView("yellow_tripdata_partitioned")
    return native, laid_out.select(*native.columns, "dropoff_date")


def yellow_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the yellow warehouse tables and return the partitioned one."""
    return lay_out_yellow_trips(spark, tables_dir)[1]


def partition_scan_savings(spark: SparkSession, tables_dir: str, lo: str = "2024-03-01", hi: str = "2024-03-15") -> DataFrame:
    """What the question for the vendors in a range of drop-off times has to read from the plain and
    from the partitioned yellow table: vendors found, rows in reach and bytes.

    The bytes are the sizes of the files in reach, which Spark reports with every row. Within a
    file, a scan may read less: only the columns and row groups it needs."""
    native, laid_out = lay_out_yellow_trips(spark, tables_dir)
    days = F.col("dropoff_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    in_range = F.col("tpep_dropoff_datetime").between(date_bound(lo), date_bound(hi))

    def measured(layout: str, reach: DataFrame) -> DataFrame:
        vendor = F.when(in_range, F.struct("VendorID"))  # a struct counts a NULL vendor as a value
        per_file = reach.groupBy("_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"), F.count(F.lit(1)).alias("n"),
                                                            F.collect_set(vendor).alias("vendors"))
        found = per_file.agg(F.size(F.array_distinct(F.flatten(F.collect_set("vendors")))).cast("bigint").alias("vendors"),
                             F.coalesce(F.sum("n"), F.lit(0)).alias("rows_in_reach"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes_read"))
        return found.select(F.lit(layout).alias("layout"), "vendors", "rows_in_reach", "bytes_read")

    return measured("native", native).unionByName(measured("partitioned", laid_out.where(days)))


def clustering_scan_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What filters on one vendor, one pickup zone or one drop-off zone read of the yellow trips, on average
    over all values, when files are ordered by these columns one after another and when they follow a
    space-filling curve over all three. Both layouts have the same number of files."""
    prepare_session(spark)
    trips = read_table(spark, tables_dir, "yellow_trips")
    filtered, then_by = ["VendorID", "PULocationID", "DOLocationID"], "tpep_pickup_datetime"
    in_turn, curve = fresh_location(spark, "yellow_in_turn"), fresh_location(spark, "yellow_curve")
    n = file_count(trips, ROWS_PER_FILE, LEAST_FILES)
    (trips.repartitionByRange(n, *filtered, then_by).sortWithinPartitions(*filtered, then_by)
     .write.parquet(in_turn))
    curve_clustered_write(trips, curve, filtered, then_by)
    reports = [bytes_in_reach(spark.read.parquet(path), column).select(F.lit(layout).alias("layout"), F.lit(column).alias("filter_column"), "*")
               for layout, path in (("columns in turn", in_turn), ("curve", curve)) for column in filtered]
    return reduce(DataFrame.unionByName, reports)


def rows_up_to_month(raw: DataFrame, month: int, year: int = 2024) -> DataFrame:
    """Rows of the monthly files up to a month, chosen by file name so that the scan skips the rest."""
    last = f"{year}-{month:02d}"
    return raw.where(F.col("filename").isin([n for n in monthly_filenames(raw) if n.rsplit("_", 1)[-1][:7] <= last]))


def green_parquet_db_load(spark: SparkSession, parquet_path: str, zones: DataFrame, url: str,
                          trip_table: str = "green_taxi_data", zone_table: str = "zones",
                          batch_size: int = 100_000, properties: dict[str, str] | None = None) -> None:
    """Read a green monthly Parquet file, make its two time columns timestamps, and recreate the
    database trip table and zone table from them, filled in batches. Needs a reachable
    relational database at ``url``."""
    trips = parquet_scan(spark, parquet_path, ["lpep_pickup_datetime", "lpep_dropoff_datetime"])
    jdbc_batch_write(trips, url, trip_table, batch_size, properties)
    jdbc_batch_write(zones, url, zone_table, batch_size, properties)


def yellow_file_db_load(spark: SparkSession, csv_path: str, url: str, table: str = "yellow_taxi_data",
                        batch_size: int = 100_000, properties: dict[str, str] | None = None) -> DataFrame:
    """Read one yellow monthly CSV with column types declared by name and recreate the database
    table from them, appending in batches of ``batch_size`` rows. Returns the typed rows."""
    rows = csv_scan_by_name(spark, csv_path, YELLOW_FILE_TYPES)
    jdbc_batch_write(rows, url, table, batch_size, properties)
    return rows
