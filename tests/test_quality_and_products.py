"""Data-quality checks on planted faults, freshness thresholds, deduplication ties and the
product feed parser. The JSON bodies below are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tollgate.operators.dedup import dedupe_keep_first
from tollgate.operators.quality import (
    Check,
    ContractViolation,
    check_accepted_values,
    check_freshness,
    check_relationship,
    check_unique,
    enforce_contract,
    quality_report,
)
from tollgate.plans.products import average_price_by_brand_from, invalid_feed_bodies_from, products_projected_from
from tollgate.sources.schemas import columns


def test_checks_find_planted_faults_and_ignore_nulls(spark):
    df = spark.createDataFrame([(1, "Green"), (1, "Yellow"), (None, "Blue"), (None, None), (2, "Blue")],
                               "k bigint, s string")
    parent = spark.createDataFrame([(1,)], "k bigint")
    assert check_unique(df, "k").count() == 1
    assert check_accepted_values(df, "s", ["Green", "Yellow"]).count() == 1
    assert check_relationship(df, "k", parent, "k").count() == 1
    report = {(r.test, r.column_name): (r.failures, r.status) for r in quality_report(
        {"t": df}, [Check("t", "not_null", ["k"]), Check("t", "unique", ["k"]),
                    Check("t", "accepted_values", ["s"], ["Green", "Yellow"]),
                    Check("t", "relationships", ["k"], parent=parent, parent_key="k"),
                    Check("t", "unique_combination", ["k", "s"])]).collect()}
    assert report == {("not_null", "k"): (2, "fail"), ("unique", "k"): (1, "fail"),
                      ("accepted_values", "s"): (1, "fail"), ("relationships", "k"): (1, "fail"),
                      ("unique_combination", "k,s"): (0, "pass")}


def test_contract_refuses_wrong_types(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    assert enforce_contract(df, columns("a bigint")) is df
    try:
        enforce_contract(df, columns("a string"))
        raise AssertionError("expected a contract violation")
    except ContractViolation:
        pass


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2024, 7, 1)
    out = []
    for hours in (23, 25, 49):
        df = spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)], "t timestamp_ntz")
        out.append(check_freshness(df, "t", as_of).first().status)
    assert out == ["pass", "warn", "error"]
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert check_freshness(empty, "t", as_of).first().status == "error"


def test_dedup_keeps_earliest_and_null_first(spark):
    t = dt.datetime(2024, 1, 1, 10)
    df = spark.createDataFrame([("k", t.replace(minute=5), 1), ("k", t.replace(minute=9), 2), ("j", t, 3),
                                ("j", t, 3), (None, t, 4), (None, t.replace(minute=1), 5)],
                               "key string, drop timestamp_ntz, v bigint")
    got = {r.key: r.v for r in dedupe_keep_first(df, ["key"], "drop").collect()}
    assert got == {"k": 1, "j": 3, None: 4}
    with_null = spark.createDataFrame([("k", t, 1), ("k", None, 2)], "key string, drop timestamp_ntz, v bigint")
    assert dedupe_keep_first(with_null, ["key"], "drop").first().v == 2


BODIES = [
    (1, '{"products": [{"brand": "A", "price": 10.5}, {"price": null}, {"brand": null, "price": "12.99"}], "total": 3}'),
    (2, '[{"brand": "A", "price": 24.0}, {"brand": " A", "price": "call for price"}]'),
    (3, '{"products": [{"brand": "B", "price": 1.005}'),
    (4, '{"items": []}'),
    (5, '{"products": []}'),
    (6, '"just text"'),
]


def feeds(spark):
    rows = [(i, dt.datetime(2024, 1, 1), f"https://example.test/p{i}", b) for i, b in BODIES]
    return spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp_ntz, source_url string, body string")


def test_projection_defaults_and_nulls(spark):
    got = sorted(tuple(r) for r in products_projected_from(feeds(spark)).collect())
    assert got == [(1, 0, "A", "10.5"), (1, 1, "N/A", None), (1, 2, None, "12.99"),
                   (2, 0, "A", "24.0"), (2, 1, " A", "call for price")]


def test_invalid_bodies_and_prices(spark):
    bad = {r.fetch_id: r.reason for r in invalid_feed_bodies_from(feeds(spark)).collect()}
    assert bad == {3: "invalid_json", 4: "no_products", 6: "no_products"}
    avg = {r.brand: r.avg_price for r in average_price_by_brand_from(products_projected_from(feeds(spark))).collect()}
    assert avg == {"A": 17.25, "N/A": None, None: 12.99, " A": None}


def test_repeated_keys_and_what_follows_a_value(spark):
    bodies = ['{"products": [{"brand": "A", "price": 1}], "page": 1, "page": 2}', '{"products": []} and more', "1, 2",
              "{'products': []}", '{"products": "[1]"}', ""]
    df = spark.createDataFrame([(i, "u", b) for i, b in enumerate(bodies)], "fetch_id bigint, source_url string, body string")
    assert {r.fetch_id: r.reason for r in invalid_feed_bodies_from(df).collect()} == {
        1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "no_products", 5: "invalid_json"}
    assert [tuple(r) for r in products_projected_from(df).collect()] == [(0, 0, "A", "1")]
    long = spark.range(1).select(F.lit(7).alias("fetch_id"), F.lit("u").alias("source_url"), F.concat(
        F.lit('[{"brand": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}]')).alias("body"))
    assert invalid_feed_bodies_from(long).isEmpty()
