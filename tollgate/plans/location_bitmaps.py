"""Exact numbers of different pickup locations for any range of months, from one stored bitmap per month.

A bitmap has a bit for every location number. Bitmaps of several months are joined with "or", so trips
are read once, when their month is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.casts import whole_number_strict
from tollgate.session import prepare_session
from tollgate.sources.files import read_table
from tollgate.tables.locations import fresh_location


def store_monthly_bitmaps(trips: DataFrame, path: str, location: str = "PULocationID") -> DataFrame:
    """Write the bitmaps of every monthly file in ``trips``, replacing those of these files only. A location that is
    not a whole number fails the load; NULL is no location."""
    number = whole_number_strict(F.col(location), location)
    (trips.select("filename", number.alias("location")).where("location IS NOT NULL")
     .groupBy("filename", F.bitmap_bucket_number("location").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("location")).alias("bits"))
     .repartition("filename").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("filename").parquet(path))
    return trips.sparkSession.read.schema("bucket long, bits binary, filename string").parquet(path)


def locations_of_all_ranges(bitmaps: DataFrame) -> DataFrame:
    """``first_file``, ``last_file`` and ``locations`` for every range of the stored months."""
    months = sorted(r[0] for r in bitmaps.select("filename").distinct().collect())  # twelve a year
    calendar = F.array(*[F.lit(m) for m in months]).cast("array<string>")
    every = bitmaps.select("bucket").distinct().withColumn("last_file", F.explode(calendar))
    monthly = every.join(bitmaps.withColumnRenamed("filename", "last_file"), ["bucket", "last_file"], "left")
    grown = Window.partitionBy("bucket", "first_file").orderBy("last_file").rowsBetween(Window.unboundedPreceding, 0)
    ranges = monthly.withColumn("first_file", F.explode(F.filter(calendar, lambda m: m <= F.col("last_file"))))
    return (ranges.withColumn("bits", F.bitmap_or_agg("bits").over(grown)).groupBy("first_file", "last_file")
            .agg(F.sum(F.bitmap_count("bits")).alias("locations")))


def distinct_pickups_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly bitmaps of the yellow trips and count the locations of all ranges of months."""
    prepare_session(spark)
    bitmaps = store_monthly_bitmaps(read_table(spark, tables_dir, "yellow_trips"), fresh_location(spark, "pickup_bitmaps"))
    return locations_of_all_ranges(bitmaps)
