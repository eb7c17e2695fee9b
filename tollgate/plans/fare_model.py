"""What a metered trip should cost, learned from earlier trips.

A meter adds up a start fee, a price per mile and one per minute. These three are fitted to the fares of
earlier trips with Huber's loss, which doesn't follow single wrong charges. Refunds and trips that no meter
would record (no time, hundreds of miles) are left out of the fit, and expected fares are still given for
them."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.temporal import date_bound
from tollgate.plans.trip_jobs import staged_yellow_trips
from tollgate.tables.locations import stored

log = logging.getLogger(__name__)

MOST_MILES, MOST_MINUTES = 100, 300
LEAST_TRIPS = 10
SCORED = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "fare_amount"]


def _metered(trips: DataFrame) -> DataFrame:
    seconds = (F.unix_micros(F.col("dropoff_datetime").cast("timestamp")) - F.unix_micros(F.col("pickup_datetime").cast("timestamp"))) / 1e6
    at_least_0 = {"miles": F.col("trip_distance").cast("double"), "minutes": seconds / 60}
    return trips.withColumns({"fare": F.col("fare_amount").cast("double"),
                              **{n: F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)) for n, c in at_least_0.items()}})


def learn_tariff(earlier: DataFrame) -> Column:
    """The expected fare of a trip, as a column over ``miles`` and ``minutes``. With too few trips to learn from it is
    their median fare, or 0 without any."""
    usable = (F.col("fare") > 0) & (F.col("minutes") > 0) & (F.col("minutes") < MOST_MINUTES) & (F.col("miles") < MOST_MILES)
    sample = stored(_metered(earlier).where(usable).select("fare", "miles", "minutes"), "metered-trips")
    if sample.count() < LEAST_TRIPS:
        return F.lit(sample.agg(F.percentile_approx("fare", 0.5)).first()[0] or 0.0)
    vectors = VectorAssembler(inputCols=["miles", "minutes"], outputCol="features").transform(sample)
    fit = LinearRegression(labelCol="fare", loss="huber", epsilon=1.05, maxIter=100).fit(vectors)
    per_mile, per_minute = map(float, fit.coefficients)
    log.info("learned tariff: %.2f to start, %.2f a mile, %.2f a minute", fit.intercept, per_mile, per_minute)
    return F.lit(float(fit.intercept)) + per_mile * F.col("miles") + per_minute * F.col("minutes")


def with_expected_fares(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Add ``expected_fare`` and ``departure`` (fare less expected fare) to ``later``. Only the distance and the times of a
    trip count, and only fares of ``earlier`` trips."""
    expected = learn_tariff(earlier)
    return _metered(later).withColumn("expected_fare", expected).select(*later.columns, "expected_fare", (F.col("fare") - F.col("expected_fare")).alias("departure"))


def fare_model_quality(earlier: DataFrame, scored: DataFrame) -> float | None:
    """Median departure from the expected fares, as a share of that from the median fare of all earlier trips."""
    usual = earlier.agg(F.percentile_approx(F.col("fare_amount").cast("double"), 0.5, 10_000)).first()[0] or 0.0
    own, plain = scored.agg(F.percentile_approx(F.abs("departure"), 0.5, 10_000),
                            F.percentile_approx(F.abs(F.col("fare_amount").cast("double") - usual), 0.5, 10_000)).first()
    return own / plain if plain else None


def trip_fare_check(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Expected fares of the yellow trips picked up from ``since`` on, learned from those before. The quality of the
    expectation is logged and published as the view ``fare_model_quality``."""
    trips = staged_yellow_trips(spark, tables_dir)
    earlier, later = trips.where(F.col("pickup_datetime") < date_bound(since)), trips.where(F.col("pickup_datetime") >= date_bound(since))
    scored = with_expected_fares(earlier, later).select(*SCORED, "expected_fare", "departure")
    quality = fare_model_quality(earlier, scored)
    log.info("median departure from the expected fare: %s of that from the median fare", quality)
    spark.createDataFrame([(quality,)], "departure_share double").createOrReplaceTempView("fare_model_quality")
    return scored
