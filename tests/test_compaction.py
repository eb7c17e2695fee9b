"""Merging small files of a day-partitioned table, on rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tollgate.sources.schemas import columns
from tollgate.tables import compaction
from tollgate.tables.compaction import compact_partitions
from tollgate.tables.locations import fresh_location
from tollgate.tables.writers import create_table_if_absent

SCHEMA = columns("trip bigint, note string, day date")


@pytest.fixture
def path(spark):
    """Four days and a part for NULL; all but the first day have several files."""
    path = fresh_location(spark, "small-files")
    for load in range(3):
        days = F.expr(f"CASE WHEN id % 5 = 4 THEN NULL ELSE date_add(DATE'2024-01-01', CAST(id % 5 AS INT)) END")
        rows = spark.range(40).select(F.col("id").alias("trip"), F.lit(f"load {load}").alias("note"), days.alias("day"))
        rows.where(f"{load} = 0 OR day IS NULL OR day > DATE'2024-01-01'").coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    return path


def table(spark, path):
    return spark.read.schema(SCHEMA).parquet(path)


def test_one_file_per_day_and_the_same_rows(spark, path):
    before = rows_of(table(spark, path))
    report = {r["day"]: r for r in compact_partitions(spark, path, SCHEMA, "day").collect()}
    assert sorted(r["files_before"] for r in report.values()) == [1, 3, 3, 3, 3] and {r["files_after"] for r in report.values()} == {1}
    assert sum(r["rows"] for r in report.values()) == len(before)
    assert_same_rows(rows_of(table(spark, path)), before)
    files = sorted(f for _, _, names in os.walk(path) for f in names)
    assert {r["files_before"] for r in compact_partitions(spark, path, SCHEMA, "day").collect()} == {1}
    assert sorted(f for _, _, names in os.walk(path) for f in names) == files


def test_large_partitions_keep_several_files(spark, path):
    before = rows_of(table(spark, path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would share a task
    report = compact_partitions(spark, path, SCHEMA, "day", file_bytes=1500).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["files_after"] for r in report) == 2 and all(r["files_after"] <= r["files_before"] for r in report)
    assert_same_rows(rows_of(table(spark, path)), before)


def test_next_run_restores_what_a_stopped_run_left_out(spark, path, tmp_path):
    """A run noted down its copy and was stopped after it had taken one day out: the same state, made by hand."""
    before = rows_of(table(spark, path))
    copy = f"{tmp_path}/copy"
    table(spark, path).coalesce(1).write.partitionBy("day").parquet(copy)
    os.rename(f"{path}/day=2024-01-02", f"{tmp_path}/taken-out")
    os.makedirs(f"{path}.compactions")
    with open(f"{path}.compactions/stopped", "w") as note:
        note.write(copy)
    for _ in range(2):
        compact_partitions(spark, path, SCHEMA, "day")
        assert_same_rows(rows_of(table(spark, path)), before)


def test_changed_rows_stop_the_rewrite(spark, path, monkeypatch):
    before = rows_of(table(spark, path))
    calls = iter(range(2))
    monkeypatch.setattr(compaction, "rows_digest", lambda _: F.max(F.lit(next(calls))))
    with pytest.raises(compaction.RowsChanged):
        compact_partitions(spark, path, SCHEMA, "day")
    assert_same_rows(rows_of(table(spark, path)), before)


def test_a_new_partitioned_table_can_be_read(spark):
    path = fresh_location(spark, "new")
    assert create_table_if_absent(spark, path, SCHEMA, ["day"]) and not create_table_if_absent(spark, path, SCHEMA, ["day"])
    assert spark.read.parquet(path).count() == table(spark, path).count() == 0
