"""Plan shape: filters and column pruning reach the Parquet scan, lookups are broadcast,
partitioned layouts are pruned, and no job runs Python per row."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tollgate.plans import adhoc, fraud_jobs, loads, products, trip_jobs
from tollgate.plans.trips import TripWarehouse


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_range_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan_text(adhoc.vendors_in_range(spark, small_dir))
    assert "PushedFilters: [IsNotNull(tpep_dropoff_datetime), GreaterThanOrEqual(tpep_dropoff_datetime" in text
    assert "ReadSchema: struct<VendorID:string,tpep_dropoff_datetime:timestamp_ntz>" in text


def test_single_column_question_reads_one_column(spark, small_dir):
    text = plan_text(adhoc.distinct_pickup_locations(spark, small_dir))
    assert "ReadSchema: struct<PULocationID:string>" in text


def test_zone_lookups_are_broadcast(spark, small_dir):
    text = plan_text(TripWarehouse(spark, small_dir).facts())
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, flags=re.M)) == 3
    assert "SortMergeJoin" not in text


def test_laid_out_copy_prunes_partitions(spark, small_dir):
    laid_out = loads.yellow_warehouse_tables(spark, small_dir)
    path = laid_out.inputFiles()[0].rsplit("/dropoff_date=", 1)[0]
    text = plan_text(adhoc.vendors_in_range_laid_out(spark, path))
    assert "PartitionFilters: [isnotnull(dropoff_date" in text
    plain = {r[0] for r in adhoc.vendors_in_range(spark, small_dir).collect()}
    assert {r[0] for r in adhoc.vendors_in_range_laid_out(spark, path).collect()} == plain


JOBS = [
    trip_jobs.monthly_zone_revenue_job, trip_jobs.trips_cleaned, trip_jobs.staged_yellow_trips,
    fraud_jobs.fraud_by_type, fraud_jobs.customer_risk, fraud_jobs.fraud_kpis, adhoc.cross_file_duplicate_trips,
    adhoc.trip_row_fingerprints, products.products_projected, products.average_price_by_brand,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_warehouse_chain_is_compiled(spark, small_dir):
    df = trip_jobs.monthly_zone_revenue_job(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"\[codegen id : \d+\]", text)) >= 5


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    from tollgate.operators.dedup import dedupe_keep_first

    # one key holds most rows
    rows = [("hot", i, i % 7) for i in range(3000)] + [(f"k{i}", i, 0) for i in range(100)]
    df = spark.createDataFrame(rows, "key string, t bigint, v bigint")
    deduped = dedupe_keep_first(df, ["key"], "t")
    text = plan_text(deduped)
    tree = text.split("\n\n")[0].splitlines()
    exchange = next(i for i, line in enumerate(tree) if "Exchange" in line)
    assert any("Aggregate" in line for line in tree[exchange + 1:]), "no aggregate below the shuffle"
    assert "partial_min" in text
    got = {r.key: r.t for r in deduped.collect()}
    assert got["hot"] == 0 and len(got) == 101
