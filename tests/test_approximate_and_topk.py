"""Approximate answers against exact brute force, and top-k answers whose ties leave the chosen
rows open: compared on what the question fixes."""

from __future__ import annotations

import bisect

from tollgate.plans import adhoc, fraud_jobs


def test_approx_distinct_pickup_locations_within_five_percent(spark, duck, small_dir):
    exact = dict(duck.sql("SELECT filename, count(DISTINCT PULocationID) FROM yellow_trips GROUP BY 1").fetchall())
    got = {r.filename: r.approx_locations for r in adhoc.approx_distinct_pickup_locations(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_approx_distinct_senders_within_five_percent(spark, duck, small_dir):
    exact = {r[0]: (r[1], r[2]) for r in duck.sql(
        "SELECT type, count(DISTINCT nameOrig), count(DISTINCT nameDest) FROM transactions_raw GROUP BY 1").fetchall()}
    got = {r.type: (r.approx_senders, r.approx_recipients)
           for r in fraud_jobs.approx_distinct_senders(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for t, (s, d) in exact.items():
        assert abs(got[t][0] - s) <= 0.05 * s and abs(got[t][1] - d) <= 0.05 * d


def test_distance_quantiles_rank_within_one_percent(spark, duck, small_dir):
    got = {r.service: r for r in adhoc.approx_trip_distance_quantiles(spark, small_dir).collect()}
    for service, table in (("yellow", "yellow_trips"), ("green", "green_trips")):
        values = sorted(v for (v,) in duck.sql(f"SELECT trip_distance FROM {table} WHERE trip_distance IS NOT NULL").fetchall())
        n = len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[service][name]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, f"{v} is not a data value"
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_fraud_customers_amounts(spark, duck, small_dir):
    exact = [r[0] for r in duck.sql(
        "SELECT CAST(sum(CAST(round(amount, 2) AS DECIMAL(38,2))) AS DOUBLE) AS a FROM transactions_raw "
        "WHERE isFraud = 1 AND nameOrig IS NOT NULL GROUP BY nameOrig ORDER BY a DESC NULLS LAST LIMIT 10").fetchall()]
    got = [r.fraud_amount for r in fraud_jobs.top_fraud_customers(spark, small_dir).orderBy("fraud_amount").collect()]
    assert sorted(got, reverse=True) == [e if e is not None else 0.0 for e in exact]
