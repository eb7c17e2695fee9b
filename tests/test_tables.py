"""Merges, backfills and incremental builds: the laws they promise."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tollgate.operators.filters import filter_after_high_water
from tollgate.plans.loads import MergedTripTable, backfill, file_rows, monthly_filenames
from tollgate.sources.files import read_table
from tollgate.tables.locations import staged, work_root
from tollgate.tables.merge import earliest_file_rows, incremental_upsert, merge_insert_only
from tollgate.tables.writers import partitioned_clustered_write, table_exists


def scratch() -> str:
    return f"{tempfile.gettempdir()}/tollgate-test-{uuid.uuid4().hex}"


def yellow(spark, base):
    return read_table(spark, base, "yellow_trips")


def test_merge_twice_adds_nothing_and_keeps_copies(spark, small_dir):
    raw = yellow(spark, small_dir)
    first = monthly_filenames(raw)[0]
    rows = file_rows(raw, first)
    doubled = rows.unionByName(rows.limit(1))
    table = MergedTripTable(spark, scratch(), "yellow")
    table.load_file(doubled)
    n1 = table.table().count()
    assert n1 == doubled.count()
    table.load_file(doubled)
    assert table.table().count() == n1


def test_resent_trip_kept_from_first_file_only(spark, small_dir):
    raw = yellow(spark, small_dir)
    jan, feb = monthly_filenames(raw)[:2]
    trip = file_rows(raw, jan).limit(1)
    resent = trip.withColumn("filename", F.lit(feb))
    table = MergedTripTable(spark, scratch(), "yellow")
    table.load_file(trip)
    table.load_file(resent)
    assert [r.filename for r in table.table().collect()] == [jan]
    at_once = MergedTripTable(spark, scratch(), "yellow")
    at_once.load_files_at_once(resent.unionByName(trip))
    assert [r.filename for r in at_once.table().collect()] == [jan]


def test_backfill_laws(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = yellow(spark, base)
    full = backfill(spark, raw, "yellow", (2024, 1), (2024, 6), scratch())
    halves_path = scratch()
    backfill(spark, raw, "yellow", (2024, 1), (2024, 3), halves_path)
    halves = backfill(spark, raw, "yellow", (2024, 4), (2024, 6), halves_path)
    assert_same_rows(rows_of(halves), rows_of(full))
    twice_path = scratch()
    backfill(spark, raw, "yellow", (2024, 1), (2024, 6), twice_path)
    twice = backfill(spark, raw, "yellow", (2024, 1), (2024, 6), twice_path)
    assert_same_rows(rows_of(twice), rows_of(full))
    sequential = MergedTripTable(spark, scratch(), "yellow")
    for name in monthly_filenames(raw):
        sequential.load_file(file_rows(raw, name))
    assert_same_rows(rows_of(sequential.table()), rows_of(full))


def test_high_water_is_strict_and_empty_target_takes_all(spark):
    t = [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11), dt.datetime(2024, 1, 1, 12)]
    batch = spark.createDataFrame([(x,) for x in t], "p timestamp_ntz")
    target = spark.createDataFrame([(t[1],)], "p timestamp_ntz")
    assert [r.p for r in filter_after_high_water(batch, "p", target).collect()] == [t[2]]
    empty = spark.createDataFrame([], "p timestamp_ntz")
    assert filter_after_high_water(batch, "p", empty).count() == 3


def test_upsert_replaces_and_adds_columns(spark):
    path = scratch()
    old = spark.createDataFrame([("a", 1, "m1"), ("b", 2, "m1"), ("c", 3, "m2")], "k string, v bigint, part string")
    incremental_upsert(spark, path, old, "k", "part")
    batch = spark.createDataFrame([("a", 10, "m1", 1.5), ("d", 4, "m1", 2.5)],
                                  "k string, v bigint, part string, extra double")
    incremental_upsert(spark, path, batch, "k", "part")
    got = {r.k: (r.v, r.extra) for r in spark.read.option("mergeSchema", True).parquet(path).collect()}
    assert got == {"a": (10, 1.5), "b": (2, None), "c": (3, None), "d": (4, 2.5)}


def test_insert_only_never_updates(spark):
    path = scratch()
    spark.createDataFrame([("a", 1)], "k string, v bigint").write.parquet(path)
    merge_insert_only(spark, path, spark.createDataFrame([("a", 2), ("b", 3), ("b", 3)], "k string, v bigint"), "k")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 1), ("b", 3), ("b", 3)]


def test_partitions_get_few_files_and_no_copies_stay(spark, tmp_path):
    rows = spark.range(0, 20_000, 1, 16).select(F.col("id").cast("string").alias("k"), (F.col("id") % 10).alias("day"),
                                                (F.col("id") % 7).alias("vendor"))
    merged, laid_out, upserted = (str(tmp_path / n) for n in ("merged", "laid_out", "upserted"))
    work = Path(work_root(spark)) / "tollgate" / "upsert-staging"
    merge_insert_only(spark, merged, rows, "k", "day")
    partitioned_clustered_write(rows, laid_out, "day", ["vendor", "k"])
    for _ in range(2):
        incremental_upsert(spark, upserted, rows, "k", "day")
    for path in (merged, laid_out, upserted):
        stored_rows = spark.read.parquet(path)
        assert stored_rows.count() == 20_000
        assert len(stored_rows.inputFiles()) <= 20
    assert not list(work.glob("*"))


def test_partition_column_that_starts_with_underscores(spark, tmp_path):
    path = str(tmp_path / "months")
    assert not table_exists(spark, path)
    spark.range(3).select("id", F.lit("a").alias("__month")).write.partitionBy("__month").parquet(path)
    assert table_exists(spark, path)


def test_earliest_files_are_found_without_shuffling_rows(spark):
    batch = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 2, "x"), ("b", 2, "x")], "key string, file int, trip string")
    with earliest_file_rows(batch, "key", F.col("file")) as rows:
        assert sorted(map(tuple, rows.collect())) == [("a", 1, "x"), ("a", 1, "y"), ("b", 2, "x"), ("b", 2, "x")]
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()


def test_rows_staged_by_one_task_can_be_read_by_many(spark):
    with staged(spark.range(0, 1000, 1, 1), "rows", rows_per_file=100) as rows:
        assert len(rows.inputFiles()) == 10
        assert sorted(r[0] for r in rows.collect()) == list(range(1000))
