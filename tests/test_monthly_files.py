"""Monthly files that are published again, locks that a killed run leaves, and demand forecasts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from tollgate.plans import loads, trip_reports
from tollgate.plans.loads import MergedTripTable, merge_yellow_csv_files, partition_scan_savings
from tollgate.sources.files import read_table
from tollgate.sources.schemas import MONTHLY_CSV_SCHEMAS
from tollgate.tables.locations import TargetBusy, fresh_location, single_writer

MARCH = "yellow_tripdata_2024-03.csv"


def merged(spark, files):
    table = MergedTripTable(spark, fresh_location(spark, "yellow_merged"), "yellow")
    table.load_files_at_once(files)
    return table


def counted(df):
    return sorted(map(str, rows_of(df)))


def test_reloading_a_file_equals_having_had_it_from_the_start(spark):
    raw = read_table(spark, data_dir("odd"), "yellow_trips")
    # Without vendor 1, the only trip of some months goes, and trips sent again in April come back.
    new = raw.where((F.col("filename") != MARCH) | ~F.col("VendorID").eqNullSafe("1"))
    table = merged(spark, raw)
    before = counted(table.table())
    table.reload_file(MARCH, raw)
    assert counted(table.table()) == before
    wanted = counted(merged(spark, new).table())
    for _ in range(2):
        table.reload_file(MARCH, new)
        assert counted(table.table()) == wanted


def test_a_lock_keeps_others_out_until_it_is_stale(spark):
    target = fresh_location(spark, "locked")
    with single_writer(spark, target):
        with pytest.raises(TargetBusy):
            with single_writer(spark, target):
                pass
        with single_writer(spark, target, stale_hours=0):
            pass
    with single_writer(spark, target):
        pass


def test_loads_leave_nothing_beside_the_table(spark):
    table = merged(spark, read_table(spark, data_dir("sf0.001"), "yellow_trips"))
    table.load_file(read_table(spark, data_dir("sf0.001"), "yellow_trips").where(F.col("filename") == MARCH))
    folder = os.path.dirname(table.path)
    assert [n for n in os.listdir(folder) if n.startswith(os.path.basename(table.path))] == [os.path.basename(table.path)]


def test_partitioned_layout_reads_less(spark):
    native, partitioned = partition_scan_savings(spark, data_dir("sf0.1")).orderBy("layout").collect()
    assert native["vendors"] == partitioned["vendors"]
    assert partitioned["rows_in_reach"] < native["rows_in_reach"] / 5
    assert partitioned["bytes_read"] < native["bytes_read"] / 2


def test_forecast_follows_zone_and_weekday_and_ignores_the_future(spark):
    start, today, end = dt.date(2024, 1, 1), dt.date(2024, 1, 29), dt.date(2024, 2, 4)
    days = [start + dt.timedelta(days=i) for i in range(35)]
    # Zone 1 has two trips on working days and none at weekends; zone 2 has trips only after today.
    trips = [(1, d) for d in days for _ in range(2) if d.weekday() < 5] + [(2, today)] * 9 + [(77, start)]
    frame = spark.createDataFrame(trips, "location_id long, pickup_date date")
    zones = spark.createDataFrame([(1,), (2,), (3,)], "location_id long")
    rows = {(r["location_id"], r["pickup_date"]): r for r in trip_reports.forecast_zone_demand(frame, zones, start, today, end).collect()}
    assert len(rows) == 3 * 7
    assert rows[1, today]["forecast_trips"] == pytest.approx(2.0)
    assert rows[1, end]["forecast_trips"] == 0.0
    assert (rows[2, today]["actual_trips"], rows[2, today]["forecast_trips"]) == (9, 0.0)
    assert rows[3, today]["actual_trips"] == 0
    none = trip_reports.forecast_zone_demand(frame.limit(0), zones, start, today, end)
    assert none.agg(F.sum("forecast_trips")).first()[0] == 0.0


def test_months_before_a_broken_file_are_merged(spark, tmp_path):
    header = ",".join(MONTHLY_CSV_SCHEMAS["yellow"].names)
    trip = "1,2024-0{0}-05 10:00:00,2024-0{0}-05 10:09:00,1,2.5,1,N,7,8,1,9.0,0,0.5,0,0,1,10.5,0"  # made up for the test
    for month in (1, 2, 3):
        line = trip.format(month).replace("2.5", "far") if month == 2 else trip.format(month)
        (tmp_path / f"yellow_tripdata_2024-0{month}.csv").write_text(f"{header}\n{line}\n")
    target = str(tmp_path / "merged")
    with pytest.raises(Exception, match="MALFORMED|CAST|parse"):
        merge_yellow_csv_files(spark, str(tmp_path), [(2024, m) for m in (1, 2, 3)], target)
    assert [r["filename"] for r in MergedTripTable(spark, target).table().collect()] == ["yellow_tripdata_2024-01.csv"]


def test_a_file_read_by_one_task_is_merged_by_many(spark, monkeypatch):
    monkeypatch.setattr(loads, "STAGED_ROWS_PER_FILE", 100)
    table, files = MergedTripTable(spark, fresh_location(spark, "yellow_merged")), []
    monkeypatch.setattr(table, "insert_new", lambda stamped: files.append(len(stamped.inputFiles())))
    table.load_file(read_table(spark, data_dir("sf0.001"), "yellow_trips").limit(1000).coalesce(1))
    assert files == [10]
