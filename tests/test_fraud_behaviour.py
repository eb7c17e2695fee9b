"""Histories and summaries taken in over several runs, and a tariff learned from made-up fares."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tollgate.plans.fare_model import fare_model_quality, with_expected_fares
from tollgate.plans.fraud import customer_risk, score_transactions
from tollgate.plans.fraud_behaviour import extend_risk_history
from tollgate.plans.fraud_summaries import figures_of_all_ranges, store_daily_summaries
from tollgate.sources.files import read_table
from tollgate.tables.locations import fresh_location


def test_risk_history_over_several_runs(spark):
    facts = score_transactions(read_table(spark, data_dir("odd"), "transactions_raw"))
    once = extend_risk_history(spark, fresh_location(spark, "history"), facts)
    path = fresh_location(spark, "history")
    for last in (90, 90, 300, 743):
        in_runs = extend_risk_history(spark, path, facts.where(F.col("time_step") <= last))
    assert Counter(map(tuple, in_runs.collect())) == Counter(map(tuple, once.collect()))
    columns = ["customer_id", "customer_risk_label", "total_transactions", "fraud_count", "mismatch_count"]
    assert Counter(once.where("valid_to IS NULL").select(columns).collect()) == Counter(customer_risk(facts).select(columns).collect())
    assert extend_risk_history(spark, fresh_location(spark, "history"), facts.limit(0)).count() == 0


def test_ranges_of_days_are_within_their_bounds(spark):
    raw = read_table(spark, data_dir("odd"), "transactions_raw").where("step <= 240 OR step > 480")
    path = fresh_location(spark, "summaries")
    store_daily_summaries(raw.where("step <= 48"), path)
    found = {(r["first_day"], r["last_day"]): r for r in figures_of_all_ranges(store_daily_summaries(raw.where("step > 24"), path)).collect()}
    rows = raw.select(((F.col("step") - 1) / 24 + 1).cast("int"), "amount", "nameOrig", "isFraud").collect()
    assert len(found) == 496 and found[12, 15]["transactions"] == 0 and found[12, 15]["median_amount"] is None
    for (first, last), r in list(found.items())[::7]:
        held = [x for x in rows if first <= x[0] <= last]
        senders = len({x[2] for x in held if x[2] is not None})
        amounts = sorted(x[1] for x in held if x[1] is not None)
        assert r["transactions"] == len(held) and r["fraud_cases"] == sum(x[3] for x in held)
        assert abs(r["senders"] - senders) <= max(1, 0.05 * senders)
        for share, amount in ((0.5, r["median_amount"]), (0.99, r["p99_amount"])) if amounts else ():
            assert abs(amounts.index(amount) + 1 - share * len(amounts)) <= max(1, 0.01 * len(amounts)) + amounts.count(amount)


TRIPS = "trip_distance double, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, fare_amount double"


def made_up_trips(n, seed):
    rng, start = random.Random(seed), dt.datetime(2024, 1, 1)
    for i in range(n):
        miles, minutes = rng.uniform(0.3, 20), rng.uniform(2, 60)
        fare = 4 + 2 * miles + 0.5 * minutes + rng.gauss(0, 0.3)
        yield miles, start, start + dt.timedelta(minutes=minutes), 500.0 if i % 20 == 0 else -fare if i % 21 == 0 else fare


def test_tariff_is_found_despite_wrong_charges(spark):
    earlier = spark.createDataFrame(list(made_up_trips(2000, 1)), TRIPS)
    start = dt.datetime(2024, 6, 1)
    ten_minutes = start + dt.timedelta(minutes=10)
    later = spark.createDataFrame([(5.0, start, ten_minutes, 19.0), (5.0, start, ten_minutes, 90.0), (0.0, ten_minutes, start, 0.0), (2000.0, start, start, 3.0)], TRIPS)
    scored = with_expected_fares(earlier, later).collect()
    assert scored[0]["expected_fare"] == scored[1]["expected_fare"] == pytest.approx(19.0, abs=0.3)
    assert scored[1]["departure"] == pytest.approx(71.0, abs=0.3) and scored[2]["expected_fare"] == pytest.approx(4.0, abs=0.3)
    assert fare_model_quality(earlier, with_expected_fares(earlier, spark.createDataFrame(list(made_up_trips(500, 2)), TRIPS))) < 0.1
    assert {r["expected_fare"] for r in with_expected_fares(earlier.limit(0), later).collect()} == {0.0}
