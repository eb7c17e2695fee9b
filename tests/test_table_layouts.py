"""Tables bucketed by merge key and tables ordered along a space-filling curve."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, assert_same_rows, rows_of
from tollgate.plans import load_sql, loads
from tollgate.session import prepare_session
from tollgate.sources.schemas import columns
from tollgate.tables.buckets import BucketedTable
from tollgate.tables.curves import BITS, along_curve, bytes_in_reach, curve_clustered_write, interleaved

SCHEMA = columns("k string, v bigint, day string")


def test_months_merged_by_bucket_equal_the_plain_merge(spark, small_dir, duck):
    assert_matches_sql(loads.yellow_bucketed_merge_load(spark, small_dir), duck, load_sql.YELLOW_MONTHLY_MERGE_LOAD)


def test_bucketed_insert(spark, tmp_path):
    path = str(tmp_path / "it's bucketed")
    first = [("a", 1, "d1"), ("b", 1, "d1"), ("b", 2, "d1"), (None, 3, None)]
    BucketedTable(spark, path, SCHEMA, "k", "day", 4).insert_new(spark.createDataFrame(first, SCHEMA))
    again = BucketedTable(spark, path, SCHEMA, "k", "day", 7)
    assert again.buckets == 4
    again.insert_new(spark.createDataFrame([("a", 9, "d1"), ("c", 9, "d1"), ("c", 9, "d1"), ("d", 9, "d2")], SCHEMA))
    again.insert_new(spark.createDataFrame([], SCHEMA))
    assert_same_rows(rows_of(again.rows()), [*first, ("c", 9, "d1"), ("c", 9, "d1"), ("d", 9, "d2")])
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_plain_folder_is_not_taken_for_a_bucketed_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="not bucketed"):
        BucketedTable(spark, str(tmp_path / "plain"), SCHEMA, "k", "day")


@pytest.mark.parametrize("buckets", [4, 16])  # fewer and more than the session's shuffle partitions
def test_merge_does_not_shuffle_the_table(spark, tmp_path, buckets):
    prepare_session(spark)
    table = BucketedTable(spark, str(tmp_path / "t"), SCHEMA, "k", "day", buckets)
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"), F.lit("d").alias("day"))
    table.insert_new(rows)
    with table.in_catalog() as name:
        plan = table.held_keys(rows, name)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "Bucketed: true" in line)
    # From the scan up to its join: each parent is the nearest line above that is less indented.
    indent, above = len(plan[scan]) - len(plan[scan].lstrip(" :+-")), []
    for line in reversed(plan[:scan]):
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth < indent:
            indent = depth
            above.append(line)
            if "Join" in line:
                break
    assert "LeftSemi" in above[-1]
    assert not any("Exchange" in line for line in above)


def test_interleaved_bits(spark):
    a, b = 0b101100111000, 0b010101010101
    want = int("".join(itertools.chain(*zip(f"{a:0{BITS}b}", f"{b:0{BITS}b}"))), 2)
    got = spark.range(1).select(interleaved([F.lit(a).cast("long"), F.lit(b).cast("long")]).alias("z")).first().z
    assert got == want


def test_curve_layout_serves_filters_on_every_column(spark, tmp_path):
    """Two made-up columns, one with NULLs and a value that a third of the rows have."""
    rows = spark.range(40_000).select(F.when(F.col("id") % 3 == 0, 5).otherwise(F.pmod(F.hash("id"), F.lit(50))).alias("a"),
                                      F.when(F.col("id") % 97 > 0, F.pmod(F.xxhash64("id"), F.lit(60))).alias("b"), "id")
    curve, in_turn = str(tmp_path / "curve"), str(tmp_path / "in_turn")
    curve_clustered_write(rows, curve, ["a", "b"], "id", least_files=32)
    rows.repartitionByRange(32, "a", "b", "id").write.parquet(in_turn)
    stored = spark.read.parquet(curve)
    assert stored.columns == rows.columns
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 40_000
    reach = {(name, c): bytes_in_reach(spark.read.parquet(path), c).first() for name, path in (("curve", curve), ("turn", in_turn)) for c in "ab"}
    assert all(r.bytes_in_reach < 0.5 * r.bytes_total for (name, _), r in reach.items() if name == "curve")
    assert reach["curve", "b"].bytes_in_reach < 0.6 * reach["turn", "b"].bytes_in_reach
    # The same by hand: for each value, the files whose range of b holds it.
    files = [tuple(r) for r in stored.groupBy("_metadata.file_path").agg(F.max("_metadata.file_size"), F.min("b"), F.max("b")).collect()]
    by_hand = sum(size for v in range(60) for _, size, low, high in files if low is not None and low <= v <= high) / 60
    assert reach["curve", "b"].bytes_in_reach == pytest.approx(by_hand, abs=1)


def test_curve_over_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "a int, b string, id int")
    assert along_curve(none, ["a", "b"]).count() == 0
    curve_clustered_write(none, str(tmp_path / "none"), ["a", "b"], "id")
    found = bytes_in_reach(spark.read.parquet(str(tmp_path / "none")), "a").first()
    assert (found.n_values, found.bytes_in_reach) == (0, 0)
