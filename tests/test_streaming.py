"""Streams survive stops and replays: a run stopped after its first micro-batch and restarted,
or a micro-batch processed twice, leaves the same tables as one clean run. The landing files
are written by the test from the sf0.001 tables."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tollgate.plans.fraud import score_transactions
from tollgate.plans.loads import MergedTripTable, file_rows, monthly_filenames
from tollgate.plans.trips import TripWarehouse, monthly_zone_revenue
from tollgate.sources.files import read_table
from tollgate.sources.schemas import YELLOW_RAW
from tollgate.streaming import trips as trips_module
from tollgate.streaming.transactions import fraud_kpis_stream, score_transaction_stream
from tollgate.streaming.trip_files import ingest_new_files, landing_stream
from tollgate.streaming.trips import covering_batches, dedup_trip_stream, stored_revenue
from tollgate.tables.locations import fresh_location


@pytest.fixture(scope="module")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def land_all_months(raw, landing):
    for name in monthly_filenames(raw):
        raw.where(F.col("filename") == name).coalesce(1).write.mode("append").partitionBy("filename").parquet(landing)


def test_file_ingest_resumes_after_a_stop(spark, tiny_dir):
    raw = read_table(spark, tiny_dir, "yellow_trips")
    landing, target, checkpoint = (fresh_location(spark, n) for n in ("landing", "target", "ckpt"))
    land_all_months(raw, landing)
    table = MergedTripTable(spark, target, "yellow")

    def merge_batch(batch, _batch_id):
        table.load_files_at_once(batch)

    query = (landing_stream(spark, landing, YELLOW_RAW, max_files_per_trigger=1).writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start())
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    first_run = table.table().count()
    resumed = ingest_new_files(spark, landing, target, checkpoint, "yellow")

    expected = MergedTripTable(spark, fresh_location(spark, "expected"), "yellow")
    for name in monthly_filenames(raw):
        expected.load_file(file_rows(raw, name))
    assert 0 < first_run <= resumed.count()
    assert_same_rows(rows_of(resumed), rows_of(expected.table()))


def test_replayed_batch_inserts_nothing_twice(spark, tiny_dir):
    raw = read_table(spark, tiny_dir, "yellow_trips")
    table = MergedTripTable(spark, fresh_location(spark, "target"), "yellow")
    batch = raw.where(F.col("filename") <= "yellow_tripdata_2024-02.csv")
    table.load_files_at_once(batch)
    once = rows_of(table.table())
    table.load_files_at_once(batch)
    assert_same_rows(rows_of(table.table()), once)


def test_transaction_streams_across_runs(spark, tiny_dir):
    raw = read_table(spark, tiny_dir, "transactions_raw")
    landing, facts, state, ck1, ck2 = (fresh_location(spark, n) for n in ("landing", "facts", "state", "ck1", "ck2"))
    for lo, hi in ((0, 300), (300, 600), (600, 10_000)):
        raw.where((F.col("step") >= lo) & (F.col("step") < hi)).coalesce(1).write.parquet(f"{landing}/part_{lo}")
        scored = score_transaction_stream(spark, f"{landing}/*", facts, ck1)
        headline = fraud_kpis_stream(spark, f"{landing}/*", state, ck2, max_files_per_trigger=1)
    assert_same_rows(rows_of(scored), rows_of(score_transactions(raw)))
    from tollgate.plans.fraud import fraud_kpis

    assert_same_rows(rows_of(headline), rows_of(fraud_kpis(score_transactions(raw))))
    # a run with nothing new changes nothing
    again = fraud_kpis_stream(spark, f"{landing}/*", state, ck2)
    assert_same_rows(rows_of(again), rows_of(headline))
    # However many batches ran, the state is two rows of totals, the senders and the headline.
    assert sorted(os.listdir(state)) == ["fraud_customers", "headline", "totals_0", "totals_1"]


def test_streams_over_an_empty_landing_folder(spark):
    empty = fresh_location(spark, "empty")
    os.makedirs(empty.replace("file:", ""), exist_ok=True)
    headline = fraud_kpis_stream(spark, empty, fresh_location(spark, "state"), fresh_location(spark, "ck"))
    assert [tuple(r) for r in headline.collect()] == [(0, 0, None, None, None, 0, None, 0)]
    payment_types = spark.createDataFrame([(1, "Credit card")], "payment_type bigint, description string")
    trips = dedup_trip_stream(spark, empty, empty, payment_types, fresh_location(spark, "t"), fresh_location(spark, "ck"))
    assert trips.count() == 0 and trips.columns[0] == "trip_id"
    zones = spark.createDataFrame([], "LocationID bigint, Borough string, Zone string, service_zone string")
    assert stored_revenue(spark, fresh_location(spark, "r"), zones).count() == 0


def test_empty_landing_folder_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    table = ingest_new_files(spark, str(tmp_path / "landing"), str(tmp_path / "target"), str(tmp_path / "ckpt"))
    assert table.count() == 0 and "unique_row_id" in table.columns


def test_month_in_two_parts_keeps_all_copies(spark, tiny_dir):
    """The second part repeats trips of the first. A part that is delivered again adds nothing, whatever its
    name and order, and neither does a new checkpoint that reads all parts again."""
    month = read_table(spark, tiny_dir, "yellow_trips").where(F.col("filename") == "yellow_tripdata_2024-01.csv")
    first = month.limit(3)
    second = first.unionByName(month.exceptAll(first).limit(1))
    landing, target, checkpoint, later = (fresh_location(spark, n) for n in ("landing", "target", "ckpt", "ckpt"))

    def land(rows):
        rows.coalesce(1).write.mode("append").partitionBy("filename").parquet(landing)

    for part, expected in ((first, 3), (second, 7), (second.orderBy(F.desc("total_amount")), 7), (first, 7)):
        land(part)
        assert ingest_new_files(spark, landing, target, checkpoint).count() == expected
    assert ingest_new_files(spark, landing, target, later).count() == 7
    land(first.withColumn("filename", F.lit("yellow_tripdata_2024-02.csv")))
    assert ingest_new_files(spark, landing, target, checkpoint).count() == 7


def test_changes_of_all_batches_are_covered_once():
    for missing in (set(), {0}, {5}, {3, 7}):
        committed = set(range(40)) - missing
        for last in range(40):
            chosen = covering_batches(committed, last)
            batches = [b for c in chosen for b in range(c - ((c + 1) & -(c + 1)) + 1, c + 1)]
            assert sorted(batches) == sorted(set(batches)) and set(range(last + 1)) - missing <= set(batches)
            assert missing or len(chosen) <= 6


def test_revenue_takes_back_replaced_trips(spark, tiny_dir):
    """Files arrive one by one, later ones with better rows for trips already counted; one micro-batch is replayed."""
    tables = {t: read_table(spark, tiny_dir, t) for t in ("green_trips", "yellow_trips", "payment_types", "taxi_zones")}
    early = tables["yellow_trips"].withColumns({"tpep_dropoff_datetime": F.expr("tpep_dropoff_datetime - interval 1 minute"), "fare_amount": F.lit(1.0)})
    files = [tables["yellow_trips"], early.sample(0.3, seed=1)]
    green, yellow, trips, revenue, checkpoint = (fresh_location(spark, n) for n in ("green", "yellow", "trips", "revenue", "ckpt"))
    tables["green_trips"].drop("filename").write.parquet(f"{green}/all")
    for i, rows in enumerate(files):
        rows.coalesce(1).write.parquet(f"{yellow}/{i}")
        dedup_trip_stream(spark, f"{green}/*", f"{yellow}/*", tables["payment_types"], trips, checkpoint, revenue)
    assert any("RocksDB" in open(os.path.join(root, f), errors="ignore").read() for root, _, names in os.walk(checkpoint.replace("file:", ""))
               for f in names if "offsets" in root)
    both = TripWarehouse(spark, tiny_dir, yellow=spark.read.schema(YELLOW_RAW).parquet(f"{yellow}/*"))
    expected = rows_of(monthly_zone_revenue(both.facts()))
    assert_same_rows(rows_of(stored_revenue(spark, revenue, tables["taxi_zones"])), expected)
    last = max(int(n.removeprefix("batch-")) for n in os.listdir(revenue.replace("file:", "")) if n.startswith("batch-"))
    replayed = spark.read.parquet(trips).limit(50)
    trips_module._store_revenue_changes(spark, trips, revenue, replayed, last)
    assert_same_rows(rows_of(stored_revenue(spark, revenue, tables["taxi_zones"])), expected)
