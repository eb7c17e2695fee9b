"""Invariants across models: the report adds up to the facts, and the monthly replay never
invents a trip the full rebuild lacks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tollgate.plans.facts_incremental import trip_facts_monthly_replay
from tollgate.plans.trips import MONEY_COLUMNS, REVENUE_COLUMNS, TripWarehouse, monthly_zone_revenue


def test_revenue_sums_equal_fact_sums(spark, small_dir):
    facts = TripWarehouse(spark, small_dir).facts()
    revenue = monthly_zone_revenue(facts)
    fact_sums = facts.agg(*[F.sum(m).alias(m) for m in MONEY_COLUMNS], F.count("trip_id").alias("n")).first()
    rev_sums = revenue.agg(*[F.sum(c).alias(c) for c in REVENUE_COLUMNS[3:11]],
                           F.sum("total_monthly_trips").alias("n")).first()
    assert [fact_sums[m] for m in MONEY_COLUMNS] == [rev_sums[c] for c in REVENUE_COLUMNS[3:11]]
    assert fact_sums["n"] == rev_sums["n"]


def test_replay_keys_are_full_rebuild_keys(spark, small_dir):
    full = TripWarehouse(spark, small_dir).facts().select("trip_id")
    replay = trip_facts_monthly_replay(spark, small_dir)
    assert replay.join(full, ["trip_id"], "left_anti").count() == 0
    assert replay.select("trip_id").distinct().count() == replay.count()
    assert {r[0] for r in replay.select("loaded_in_pass").distinct().collect()} <= set(range(1, 7))
