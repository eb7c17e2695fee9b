"""Reports over the finished trip warehouse: vendor activity, how services share the zones, where
raw rows went, and the pickups to expect next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.casts import MONEY_TYPE, exact_decimal
from tollgate.functions.numeric import unrounded_percent
from tollgate.functions.temporal import calendar_date, month_start
from tollgate.operators.joins import left_join_dimension, sized_broadcast
from tollgate.plans.trips import TripWarehouse
from tollgate.session import prepare_session


def _warehouse(spark: SparkSession, tables_dir: str) -> TripWarehouse:
    prepare_session(spark)
    return TripWarehouse(spark, tables_dir)


def vendor_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per vendor, month and service, from the trip facts."""
    minutes = F.col("trip_duration_minutes")
    return _warehouse(spark, tables_dir).facts().groupBy(
        "vendor_id", month_start(F.col("pickup_datetime")).alias("activity_month"), "service_type"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(MONEY_TYPE).alias("revenue"),
        F.avg(minutes).alias("avg_duration_minutes"),
    )


def zone_service_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How yellow, green and for-hire trips share the pickups of each zone and month. Trips are
    counted before the shares and zone names are added, so those touch one row per group."""
    wh = _warehouse(spark, tables_dir)
    place = ["pickup_location_id", month_start(F.col("pickup_datetime")).alias("pickup_month")]
    taxis = wh.facts().select(*place, "service_type")
    for_hire = wh.staged_for_hire().select(*place, F.lit("For-hire").alias("service_type"))
    counts = taxis.unionByName(for_hire).groupBy("pickup_location_id", "pickup_month", "service_type").agg(
        F.count(F.lit(1)).alias("trips"))
    everyone = F.sum("trips").over(Window.partitionBy("pickup_location_id", "pickup_month"))
    shares = counts.withColumn("share_percent", unrounded_percent(F.col("trips"), everyone))
    named = left_join_dimension(shares, wh.zones(), "pickup_location_id", "location_id", {"borough": "borough", "zone": "zone"})
    return named.select("pickup_location_id", "pickup_month", "service_type", "borough", "zone", "trips", "share_percent")


def trip_build_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every raw trip row, per service and pickup month: a fact, dropped for want of
    a vendor, or dropped as a repeat. Raw rows and facts are counted side by side in one aggregate."""
    wh = _warehouse(spark, tables_dir)
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    no_money = F.lit(0).cast(MONEY_TYPE)

    def raw(table: str, service: str, pickup: str) -> DataFrame:
        return wh.raw(table).select(
            F.lit(service).alias("service_type"), month_start(F.col(pickup)).alias("pickup_month"), one.alias("raw"),
            F.col("VendorID").isNull().cast("bigint").alias("no_vendor"), zero.alias("fact"),
            exact_decimal(F.col("total_amount")).alias("raw_money"), no_money.alias("fact_money"))

    facts = wh.facts().select(
        "service_type", month_start(F.col("pickup_datetime")).alias("pickup_month"), zero.alias("raw"), zero.alias("no_vendor"),
        one.alias("fact"), no_money.alias("raw_money"), F.col("total_amount").alias("fact_money"))
    rows = (raw("green_trips", "Green", "lpep_pickup_datetime")
            .unionByName(raw("yellow_trips", "Yellow", "tpep_pickup_datetime")).unionByName(facts))
    return rows.groupBy("service_type", "pickup_month").agg(
        F.sum("raw").alias("raw_rows"),
        F.sum("no_vendor").alias("no_vendor_rows"),
        (F.sum("raw") - F.sum("no_vendor") - F.sum("fact")).alias("repeat_rows"),
        F.sum("fact").alias("fact_trips"),
        F.sum("raw_money").cast(MONEY_TYPE).alias("raw_amount"),
        F.sum("fact_money").cast(MONEY_TYPE).alias("fact_amount"),
    )


def forecast_zone_demand(trips: DataFrame, zones: DataFrame, first_day: dt.date, forecast_from: dt.date,
                         last_day: dt.date) -> DataFrame:
    """Expected pickups per zone and day from ``forecast_from`` to ``last_day``, next to the actual ones.

    A zone's forecast is its mean per day since ``first_day`` times what that day of the week has had
    over all zones, relative to an average day. Only trips before ``forecast_from`` count for it. A
    zone without past trips has a forecast of 0.

    ``trips`` has ``location_id`` and ``pickup_date``, one row per trip; ``zones`` one ``location_id`` each."""
    n_days = (forecast_from - first_day).days
    daily = trips.where(F.col("pickup_date").between(first_day, last_day)).groupBy("location_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"))
    daily = daily.join(sized_broadcast(zones), "location_id", "left_semi")
    past = daily.where(F.col("pickup_date") < F.lit(forecast_from))
    zone_mean = past.groupBy("location_id").agg((F.sum("trips") / n_days).alias("per_day"))

    days = F.explode(F.sequence(F.lit(first_day), F.lit(forecast_from - dt.timedelta(days=1))))
    calendar = trips.sparkSession.range(1).select(days.alias("day")).groupBy(F.dayofweek("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"))
    by_weekday = past.groupBy(F.dayofweek("pickup_date").alias("weekday")).agg(F.sum("trips").alias("trips"))
    weekdays = calendar.join(by_weekday, "weekday", "left").select("weekday", "n", F.coalesce("trips", F.lit(0)).alias("trips"))
    every_day = Window.partitionBy(F.lit(0))  # seven rows
    weekdays = weekdays.select("weekday", (F.try_divide(F.col("trips") / F.col("n"),
                                                        F.sum("trips").over(every_day) / n_days)).alias("factor"))

    wanted = zones.select("location_id", F.explode(F.sequence(F.lit(forecast_from), F.lit(last_day))).alias("pickup_date"))
    return (wanted.join(daily, ["location_id", "pickup_date"], "left").join(zone_mean, "location_id", "left")
            .join(F.broadcast(weekdays), F.dayofweek("pickup_date") == F.col("weekday"), "left")
            .select("location_id", "pickup_date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"),
                    F.coalesce(F.col("per_day") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("forecast_trips")))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the pickups of every zone for each day of June 2024 from the trips of January to May."""
    wh = _warehouse(spark, tables_dir)
    trips = wh.cleaned().select(F.col("pickup_location_id").alias("location_id"), calendar_date(F.col("pickup_datetime")).alias("pickup_date"))
    return forecast_zone_demand(trips, wh.zones().select("location_id"), dt.date(2024, 1, 1), dt.date(2024, 6, 1), dt.date(2024, 6, 30))
