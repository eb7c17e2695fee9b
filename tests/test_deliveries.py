"""Trip files as they are delivered, on small files made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tollgate.functions.fingerprints import rows_digest
from tollgate.plans.deliveries import RawTripTable
from tollgate.sources.schemas import MONTHLY_CSV_SCHEMAS
from tollgate.tables.locations import fresh_location

NAMES = MONTHLY_CSV_SCHEMAS["green"].names


def trip(i, **given):
    values = {"VendorID": "2", "lpep_pickup_datetime": f"2024-01-0{i % 9 + 1} 10:00:00", "lpep_dropoff_datetime": "2024-01-09 11:00:00", "fare_amount": f"{i}.5"}
    return values | given


def deliver(folder, name, rows, order=None, upper=False):
    order = order or NAMES
    lines = [",".join(c.upper() if upper else c for c in order), *[",".join(str(r.get(c, "")) for c in order) for r in rows]]
    (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder / name)


@pytest.fixture
def table(spark):
    return RawTripTable(spark, fresh_location(spark, "green_raw"), "green")


def outcomes(report):
    return {r["file"].rsplit("/", 1)[-1]: r["outcome"] for r in report.collect()}


def test_any_column_order_and_repeated_deliveries(spark, table, tmp_path):
    rows = [trip(i) for i in range(6)] + [trip(1), trip(1)]
    first = deliver(tmp_path, "g-2024-01.csv", rows)
    turned = deliver(tmp_path, "again-2024-01.csv", rows[::-1], NAMES[::-1], upper=True)
    fewer = deliver(tmp_path, "fewer-2024-01.csv", rows[:-1])
    other_month = deliver(tmp_path, "g-2024-02.csv", rows)
    assert outcomes(table.take_in([first, turned])) == {"again-2024-01.csv": "landed", "g-2024-01.csv": "delivered before"}
    assert outcomes(table.take_in([first, fewer])) == {"g-2024-01.csv": "delivered before", "fewer-2024-01.csv": "landed"}
    table.take_in([other_month])
    counted = {r["filename"]: r["count"] for r in table.rows().groupBy("filename").count().collect()}
    assert counted == {"green_tripdata_2024-01.csv": 15, "green_tripdata_2024-02.csv": 8}
    assert {r["fare_amount"] for r in table.rows().collect()} == {i + 0.5 for i in range(6)}


def test_misfits_are_refused_whole(spark, table, tmp_path):
    files = {
        "ok-2024-03.csv": deliver(tmp_path, "ok-2024-03.csv", [trip(1)]),
        "text-2024-03.csv": deliver(tmp_path, "text-2024-03.csv", [trip(2), trip(3, fare_amount="much")]),
        "short-2024-03.csv": deliver(tmp_path, "short-2024-03.csv", [trip(2)], NAMES[1:]),
        "twice-2024-03.csv": deliver(tmp_path, "twice-2024-03.csv", [trip(2)], [*NAMES, "vendorid"]),
        "nameless.csv": deliver(tmp_path, "nameless.csv", [trip(4)]),
        "more-2024-03.csv": deliver(tmp_path, "more-2024-03.csv", [trip(5, tip="1")], ["tip", *NAMES]),
    }
    (tmp_path / "empty-2024-03.csv").write_text("")
    (tmp_path / "cut-2024-03.csv").write_text(",".join(NAMES) + "\n1,2024\n")
    found = outcomes(table.take_in([*files.values(), str(tmp_path / "empty-2024-03.csv"), str(tmp_path / "cut-2024-03.csv")]))
    assert {n for n, o in found.items() if o == "landed"} == {"ok-2024-03.csv", "more-2024-03.csv"}
    assert all(o.startswith("refused") for n, o in found.items() if n[:2] not in ("ok", "mo")) and len(found) == 8
    assert table.rows().count() == 2
    assert table.take_in([]).count() == 0


def test_digest_ignores_order_but_not_repeats_or_places(spark):
    rows = [(i % 7, None if i % 3 else "a", 0.5 * i) for i in range(50)]

    def digest(some):
        return spark.createDataFrame(some, "a int, b string, c double").repartition(3).agg(rows_digest(["a", "b", "c"])).first()[0]

    shuffled = random.Random(1).sample(rows, len(rows))
    assert digest(rows) == digest(shuffled) != digest([*rows, rows[0]])
    moved = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string")
    assert moved.groupBy(F.monotonically_increasing_id()).agg(rows_digest(["a", "b"]).alias("d")).select("d").distinct().count() == 2
