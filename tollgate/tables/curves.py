"""Table layouts along a space-filling curve.

Rows sorted by one column after another are close together only in the first: a filter on the second
column finds its value in nearly every file. Along a Z-order curve, which takes one bit of every
column in turn, a file covers a small range of each, so the minimum and maximum that Parquet keeps let
filters on any of the columns skip files and row groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import stored

# Steps that the values of one column are spread over, as a power of two.
BITS = 12
# A table gets files of this many rows, and so many files at least that filters have something to skip.
ROWS_PER_FILE = 5_000_000
LEAST_FILES = 64


def value_places(rows: DataFrame, column: str) -> DataFrame:
    """``value`` and ``place`` of every distinct value of a column, NULL first: the share of rows before
    the middle of the value, in steps of 2^-12. Frequent values take up more of the curve, so that
    files come out alike in every column."""
    counts = stored(rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")), "curve-values")
    total = counts.agg(F.sum("n")).first()[0] or 1
    up_to = F.sum("n").over(Window.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("value", ((up_to - F.col("n") / 2) / total * (1 << BITS)).cast("long").alias("place"))


def interleaved(places: Sequence[Column]) -> Column:
    """One number from several of ``BITS`` bits, taking the highest bit of each, then the next."""
    if len(places) * BITS > 63:
        raise ValueError(f"at most {63 // BITS} columns fit on a curve")
    bits = [F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(places) + len(places) - 1 - i)
            for i, place in enumerate(places) for bit in range(BITS)]
    return reduce(Column.bitwiseOR, bits)


def along_curve(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``__curve``, a row's position on the curve over ``columns``. These should have few distinct
    values, such as codes, zones or days: the places of all values are looked up in a join."""
    for i, column in enumerate(columns):
        places = value_places(rows, column).select(F.col("value").alias(f"__value{i}"), F.col("place").alias(f"__place{i}"))
        rows = rows.join(sized_broadcast(places), F.col(column).eqNullSafe(F.col(f"__value{i}"))).drop(f"__value{i}")
    places = [f"__place{i}" for i in range(len(columns))]
    return rows.withColumn("__curve", interleaved([F.col(p) for p in places])).drop(*places)


def file_count(rows: DataFrame, rows_per_file: int, least: int) -> int:
    return max(least, -(-rows.count() // rows_per_file))


def curve_clustered_write(rows: DataFrame, path: str, columns: Sequence[str], then_by: str, rows_per_file: int = ROWS_PER_FILE,
                          least_files: int = LEAST_FILES) -> None:
    """Write a table whose files and row groups follow the curve over ``columns``. ``then_by`` orders
    rows that agree in all of them and should have many values, so that a frequent combination is
    spread over several files."""
    n = file_count(rows, rows_per_file, least_files)
    (along_curve(rows, columns).repartitionByRange(n, "__curve", then_by).sortWithinPartitions("__curve", then_by)
     .drop("__curve").write.mode("overwrite").parquet(path))


def bytes_in_reach(table: DataFrame, column: str) -> DataFrame:
    """What a filter on one value of ``column`` has to read of a stored table, on average over all values:
    one row with ``n_values``, ``bytes_total`` and ``bytes_in_reach``.

    A file is in reach of the values from its minimum to its maximum. Their number comes from the
    ranks of the two ends, so values and files are never paired. NULLs are left out."""
    ranks = stored(table.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
                   .select("value", F.row_number().over(Window.orderBy("value")).alias("rank")), "curve-ranks")
    files = table.groupBy("_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"), F.min(column).alias("low"),
                                                     F.max(column).alias("high"))
    for end in ("low", "high"):
        of_end = ranks.select(F.col("value").alias(end), F.col("rank").alias(f"{end}_rank"))
        files = files.join(sized_broadcast(of_end), end, "left")
    spanned = F.coalesce(F.col("high_rank") - F.col("low_rank") + 1, F.lit(0))
    found = files.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes_total"), F.coalesce(F.sum(F.col("size") * spanned), F.lit(0)).alias("reached"))
    n = ranks.count()
    return found.select(F.lit(n).cast("long").alias("n_values"), "bytes_total",
                        F.round(F.col("reached") / F.lit(max(n, 1))).cast("long").alias("bytes_in_reach"))
