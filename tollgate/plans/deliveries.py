"""Taking trip files into the raw table as they are delivered.

Deliveries are untidy: columns come in any order and case, a month comes in several files, and a file
comes again under another name. What tells a file is therefore neither its name nor its layout but the
rows it holds: its digest adds up the hashes of all rows, so that order does not matter and repeats do.
The table keeps every delivered file in a partition named by month and digest. A file that comes again has
its partition already, and a load that was stopped midway leaves no partition or a whole one, so running
it again completes it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tollgate.functions.fingerprints import rows_digest
from tollgate.session import prepare_session
from tollgate.sources.files import csv_scan_by_header
from tollgate.sources.schemas import MONTHLY_CSV_SCHEMAS
from tollgate.tables.locations import file_system, single_writer, staged
from tollgate.tables.merge import gathered
from tollgate.tables.writers import table_exists

OUTCOMES = "file string, filename string, rows bigint, outcome string"
LANDED, REPEATED, REFUSED = "landed", "delivered before", "refused"


class RawTripTable:
    """The raw trips of one service, one partition per delivered file. ``filename`` is the name that the
    month's file has in the warehouse, whatever the delivered files were called."""

    def __init__(self, spark: SparkSession, path: str, service: str = "yellow"):
        self.spark, self.path, self.service = spark, path, service
        self.columns = MONTHLY_CSV_SCHEMAS[service]

    def rows(self) -> DataFrame:
        """All trips taken in so far."""
        schema = StructType([*self.columns.fields, StructField("filename", StringType()), StructField("delivery", StringType())])
        stored = (self.spark.read.schema(schema).parquet(self.path) if table_exists(self.spark, self.path)
                  else self.spark.createDataFrame([], schema))
        return stored.select("filename", *self.columns.names)

    def _holds(self, filename: str, delivery: str) -> bool:
        folder, fs = file_system(self.spark, f"{self.path}/filename={filename}/delivery={delivery}")
        return fs.exists(folder)

    def take_in(self, paths: Sequence[str]) -> DataFrame:
        """Land the delivered CSV files at ``paths`` and return one row per file: ``file``, ``filename``,
        ``rows`` and ``outcome``.

        A file is refused whole when its name has no month (``yyyy-MM``), when it lacks a declared column or
        names one twice, or when a line or value does not fit. One that holds exactly the rows of a file of the
        same month that the table has, each as often, adds nothing; all other rows land, repeats included.
        Columns that the table does not know are ignored; empty text becomes NULL."""
        prepare_session(self.spark)
        month = F.regexp_extract("source_file", r".*(\d{4}-(?:0[1-9]|1[0-2]))[^/]*$", 1)
        scanned, unreadable = csv_scan_by_header(self.spark, paths, self.columns)
        named = scanned.withColumn("filename", F.when(month != "", F.concat(F.lit(f"{self.service}_tripdata_"), month, F.lit(".csv"))))
        with single_writer(self.spark, self.path), staged(named, "delivered-rows") as rows:
            files = (rows.groupBy("source_file", "filename").agg(rows_digest(self.columns.names).alias("delivery"), F.count(F.lit(1)).alias("rows"),
                                                                 F.count_if("unfit").alias("unfit")).orderBy("source_file").collect())
            outcomes, landing = [(path, None, None, f"{REFUSED}: {reason}") for path, reason in unreadable.items()], {}
            for f in files:
                key = (f["filename"], f["delivery"])
                if f["filename"] is None:
                    outcome = f"{REFUSED}: no month in its name"
                elif f["unfit"]:
                    outcome = f"{REFUSED}: {f['unfit']} rows do not fit"
                elif key in landing.values() or self._holds(*key):
                    outcome = REPEATED
                else:
                    outcome, landing[f["source_file"]] = LANDED, key
                outcomes.append((f["source_file"], f["filename"], f["rows"], outcome))
            if landing:
                accepted = F.broadcast(self.spark.createDataFrame([(path, d) for path, (_, d) in landing.items()], "source_file string, delivery string"))
                new = rows.join(accepted, "source_file").select(*self.columns.names, "filename", "delivery")
                (gathered(new, "delivery").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("filename", "delivery").parquet(self.path))
        return self.spark.createDataFrame(outcomes, OUTCOMES)
