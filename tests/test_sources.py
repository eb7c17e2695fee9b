"""Sources and sinks by round trip: tables written as files are read back unchanged."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tollgate.operators.aggregates import grouped_measures, label_distribution
from tollgate.operators.projections import fill_nulls, rename_columns, stamp_lineage
from tollgate.plans.products import parsed_products, select_with_default
from tollgate.sources.files import (
    csv_external_table,
    csv_scan_inferred,
    csv_scan_typed,
    json_records_scan,
    lookup_load,
    monthly_file_scan,
    read_table,
)
from tollgate.sources.schemas import GREEN_RAW, MONTHLY_CSV_SCHEMAS, columns
from tollgate.tables.writers import json_write, parquet_overwrite


def scratch() -> str:
    path = os.path.join(tempfile.gettempdir(), f"tollgate-test-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


@pytest.fixture(scope="module")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def write_monthly_csvs(spark, raw, service, root):
    """Each file name's rows as one CSV file named after it (input made for the test)."""
    staging = os.path.join(root, "_parts")
    raw.write.partitionBy("filename").option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(staging)
    for d in os.listdir(staging):
        if d.startswith("filename="):
            part = [f for f in os.listdir(os.path.join(staging, d)) if f.endswith(".csv")]
            name = d.split("=", 1)[1]
            with open(os.path.join(root, name), "w") as out:
                header_done = False
                for f in sorted(part):
                    with open(os.path.join(staging, d, f)) as src:
                        lines = src.readlines()
                    out.writelines(lines if not header_done else lines[1:])
                    header_done = True


def test_monthly_file_scan_round_trip(spark, tiny_dir):
    raw = read_table(spark, tiny_dir, "green_trips")
    root = scratch()
    write_monthly_csvs(spark, raw, "green", root)
    got = monthly_file_scan(spark, root, "green", [(2024, m) for m in range(1, 7)])
    assert_same_rows(rows_of(got.select(*[f.name for f in GREEN_RAW.fields])), rows_of(raw))


def test_csv_external_table_is_strict_and_ignores_surplus(spark):
    root = scratch()
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("id,amount\n1,2.5,surplus\n2,\n")
    df = csv_external_table(spark, "ext_ok", root, columns("id bigint, amount double"))
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.5), (2, None)]
    bad = scratch()
    with open(os.path.join(bad, "b.csv"), "w") as f:
        f.write("id,amount\nx,1.0\n")
    with pytest.raises(Exception, match="cannot convert id"):
        csv_external_table(spark, "ext_bad", bad, columns("id bigint, amount double")).collect()


def test_lookup_load_continues_after_a_failure(spark, tiny_dir):
    root = scratch()
    read_table(spark, tiny_dir, "taxi_zones").coalesce(1).write.option("header", True).csv(os.path.join(root, "zones"))
    outcome = lookup_load(spark, {"zones": os.path.join(root, "zones"), "colours": os.path.join(root, "missing")},
                          os.path.join(root, "tables"))
    assert outcome["zones"] == "loaded: 265" and outcome["colours"].startswith("failed")
    inferred = csv_scan_inferred(spark, os.path.join(root, "zones"))
    assert dict(inferred.dtypes)["LocationID"] == "int"


def test_json_round_trip_keeps_nulls(spark, tiny_dir):
    root = scratch()
    feeds = read_table(spark, tiny_dir, "product_feeds")
    for i, row in enumerate(feeds.select("body").collect()):
        with open(os.path.join(root, f"page{i}.json"), "w") as f:
            f.write(row.body)
    scanned = json_records_scan(spark, root).withColumn("fetch_id", F.lit(1).cast("bigint"))
    projected = select_with_default(scanned.withColumnRenamed("record", "product"), ["brand", "price"])
    direct = select_with_default(parsed_products(feeds.withColumn("fetch_id", F.lit(1).cast("bigint"))), ["brand", "price"])
    def bag(rows):
        return sorted(tuple("" if v is None else v for v in r[2:]) for r in rows)

    assert bag(rows_of(projected)) == bag(rows_of(direct))
    out = os.path.join(root, "out")
    json_write(direct, out)
    back = spark.read.schema("fetch_id bigint, position int, brand string, price string").json(out)
    assert_same_rows(rows_of(back), rows_of(direct))
    assert any('"brand":null' in line for f in os.listdir(out) if f.endswith(".json")
               for line in open(os.path.join(out, f)))


def test_parquet_overwrite_file_count(spark, tiny_dir):
    out = os.path.join(scratch(), "t")
    raw = read_table(spark, tiny_dir, "transactions_raw")
    parquet_overwrite(raw, out, n_files=4)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 4
    assert_same_rows(rows_of(spark.read.parquet(out)), rows_of(raw))


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 5.0, None)], "a bigint, b double, c string")
    assert [tuple(r) for r in rename_columns(df, {"b": "bee", "a": "ay"}).collect()] == [(None, 1), (5.0, 2)]
    assert [r.b for r in fill_nulls(df, {"b": 0.0}).collect()] == [0.0, 5.0]
    assert stamp_lineage(df, {"source": "s1"}).columns[-1] == "source"
    dist = {r.c: (r["count"], r.share_pct) for r in label_distribution(df, "c").collect()}
    assert dist == {"x": (1, 50.0), None: (1, 50.0)}
    measures = grouped_measures(df, ["c"], {"total": F.sum("a"), "top": F.max("b")}).collect()
    assert sorted((r.c or "", r.total, r.top) for r in measures) == [("", 2, 5.0), ("x", 1, None)]


def test_monthly_schemas_cover_the_raw_columns():
    assert [f.name for f in MONTHLY_CSV_SCHEMAS["green"].fields] == [f.name for f in GREEN_RAW.fields][1:]


def test_typed_csv_fails_on_unreadable_values(spark):
    from tollgate.sources.files import csv_scan_typed

    root = scratch()
    with open(os.path.join(root, "ok.csv"), "w") as f:
        f.write("id,t\n1,2024-01-02 03:04:05\n,\n")
    ok = csv_scan_typed(spark, root, columns("id bigint, t timestamp_ntz"))
    assert sorted((r.id or 0, str(r.t)) for r in ok.collect()) == [(0, "None"), (1, "2024-01-02 03:04:05")]
    bad = scratch()
    with open(os.path.join(bad, "bad.csv"), "w") as f:
        f.write("id,t\nnot-a-number,2024-01-02 03:04:05\n")
    with pytest.raises(Exception):
        csv_scan_typed(spark, bad, columns("id bigint, t timestamp_ntz")).collect()


def test_json_records_keep_numbers_as_written(spark, tmp_path):
    """Made-up pages: the records of a list, of a list under a chosen key, and pages that have none."""
    pages = {"a": '[{"id": 7, "price": 136.60, "size": {"w": 1.50}},\n {"id": "x", "price": 1e2, "note": null}, 5, null]',
             "b": '{"items": [{"price": 0.10, "n": "a\\nb"}], "products": [{"price": 2.0}]}', "c": '{"items": {"price": 1}}',
             "d": '[{"price": 1}', "e": '[1], "end": [2]', "f": ""}
    for name, text in pages.items():
        (tmp_path / f"{name}.json").write_text(text)

    def read(field):
        rows = json_records_scan(spark, str(tmp_path), field).collect()
        return sorted((r["source_file"][-6], r["position"], r["record"]) for r in rows)

    listed = [("a", 0, {"id": "7", "price": "136.60", "size": '{"w": 1.50}'}), ("a", 1, {"id": "x", "price": "1e2", "note": None}), ("a", 2, None), ("a", 3, None)]
    assert read("items") == [*listed, ("b", 0, {"price": "0.10", "n": "a\nb"})]
    assert read("products") == [*listed, ("b", 0, {"price": "2.0"})]
    assert read(None) == listed


def test_a_header_in_another_order_stops_a_typed_scan(spark, tmp_path):
    schema = columns("pickup string, dropoff string")
    (tmp_path / "swapped.csv").write_text("dropoff,pickup\n1,2\n")
    with pytest.raises(Exception, match="header"):
        csv_scan_typed(spark, str(tmp_path / "swapped.csv"), schema).collect()
