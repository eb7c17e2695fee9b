"""How many taxis are on the road at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.temporal import calendar_date
from tollgate.plans.trip_jobs import build_trip_facts
from tollgate.plans.trips import SERVICE_TYPES


def trips_on_road(facts: DataFrame, first: dt.date, last: dt.date, services: list[str] = SERVICE_TYPES) -> DataFrame:
    """For every service and day from ``first`` to ``last``: the most trips under way at one moment, the first
    such moment, and the mean over the day. A trip is under way from its pickup until before its drop-off.

    Trips are cut at midnight and reduced to their comings and goings per moment, so the running count of a
    day has at most one row for every second (or whatever the clocks resolve)."""
    start, end = F.lit(first).cast("timestamp_ntz"), F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
    under_way = facts.select("service_type", F.greatest("pickup_datetime", start).alias("since"), F.least("dropoff_datetime", end).alias("until")).where(
        (F.col("pickup_datetime") < F.col("dropoff_datetime")) & (F.col("since") < F.col("until")))
    last_moment = F.col("until") - F.expr("INTERVAL 1 MICROSECOND")
    by_day = under_way.withColumn("service_date", F.explode(F.sequence(calendar_date(F.col("since")), calendar_date(last_moment))))
    midnight = F.col("service_date").cast("timestamp_ntz")
    day = F.struct(F.greatest("since", midnight).alias("since"), F.least("until", midnight + F.expr("INTERVAL 1 DAY")).alias("until"))
    cut = by_day.select("service_type", "service_date", day.alias("t")).select("service_type", "service_date", "t.*")
    changes = (cut.select("service_type", "service_date", F.explode(F.array(F.struct(F.col("since").alias("moment"), F.lit(1).alias("change")),
                                                                          F.struct(F.col("until").alias("moment"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("service_type", "service_date", "c.moment").agg(F.sum("c.change").alias("change")))
    micros = F.unix_micros(F.col("moment").cast("timestamp"))
    running = F.sum("change").over(Window.partitionBy("service_type", "service_date").orderBy("moment"))
    # What a day's trips last together is the sum of their ends less that of their starts.
    peaks = changes.withColumn("trips", running).groupBy("service_type", "service_date").agg(
        F.max(F.struct("trips", (-micros).alias("earliest"))).alias("peak"), F.sum(-F.col("change") * micros.cast("decimal(38,0)")).alias("under_way"))
    calendar = facts.sparkSession.createDataFrame([(s, first + dt.timedelta(days=i)) for s in services for i in range((last - first).days + 1)],
                                                  "service_type string, service_date date")
    return calendar.join(peaks, ["service_type", "service_date"], "left").select(
        "service_type", "service_date", F.coalesce("peak.trips", F.lit(0)).alias("peak_trips"),
        F.timestamp_micros(-F.col("peak.earliest")).cast("timestamp_ntz").alias("peak_at"),
        (F.coalesce(F.col("under_way").cast("double"), F.lit(0.0)) / 86_400_000_000).alias("mean_trips"))


def peak_trips_on_road(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Peak and mean number of trips under way per service and day, from the trip facts."""
    return trips_on_road(build_trip_facts(spark, tables_dir), first, last)
