"""Column functions on small hand-built rows, including awkward values."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollgate.functions.casts import exact_decimal, flag_to_boolean, float_id_to_whole, whole_number_or_null, whole_number_strict
from tollgate.functions.fingerprints import fingerprint_bytes, fingerprint_hex, printed, surrogate_key
from tollgate.functions.labels import code_to_label, first_match_label
from tollgate.functions.numeric import exact_mean, exact_sum, percent, round_half_up
from tollgate.functions.temporal import duration_minutes, month_start, period_label


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-01 10:00:59"), ts("2024-01-01 10:01:01")),
         (ts("2024-01-01 10:00:01"), ts("2024-01-01 10:00:59")),
         (ts("2024-01-01 10:05:00"), ts("2024-01-01 10:00:00")),
         (ts("2024-01-01 23:59:30"), ts("2024-01-03 00:00:10"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(duration_minutes(F.col("a"), F.col("b"))).collect()]
    assert got == [1, 0, -5, 24 * 60 + 1]


def test_whole_numbers(spark):
    df = spark.createDataFrame([("12",), (" 7",), ("1.0",), ("NA",), (" ",), ("unknown",), (None,)], "v string")
    assert [r[0] for r in df.select(whole_number_or_null(F.col("v"))).collect()] == [12, 7, None, None, None, None, None]


def test_strict_whole_number_fails_on_text(spark):
    good = spark.createDataFrame([("5",), (None,)], "v string")
    assert [r[0] for r in good.select(whole_number_strict(F.col("v"), "v")).collect()] == [5, None]
    bad = spark.createDataFrame([("bad",)], "v string")
    with pytest.raises(Exception, match="cannot convert v"):
        bad.select(whole_number_strict(F.col("v"), "v")).collect()


def test_float_ids_and_flags(spark):
    df = spark.createDataFrame([(47.0, 0), (2.9999999, 1), (None, 2)], "x double, f bigint")
    rows = df.select(float_id_to_whole(F.col("x")), flag_to_boolean(F.col("f"))).collect()
    assert [tuple(r) for r in rows] == [(47, False), (3, True), (None, True)]


def test_exact_decimal_keeps_shortest_form(spark):
    df = spark.createDataFrame([(0.1,), (-5.5,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(exact_decimal(F.col("x"))).collect()]
    assert got == [Decimal("0.100000000"), Decimal("-5.500000000"), Decimal("2.675000000"), None]


def test_hex_fingerprint_printing_rules(spark):
    df = spark.createDataFrame(
        [("2", ts("2024-01-02 03:04:05"), -0.0, -5.5, None)], "v string, t timestamp_ntz, a double, b double, n string"
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [printed(F.col(c), types[c]) for c in ["v", "t", "a", "b", "n"]]
    got = df.select(fingerprint_hex(parts).alias("h"), fingerprint_bytes(parts).alias("b")).first()
    text = "2" + "2024-01-02 03:04:05" + "0.00" + "-5.50" + ""
    assert got["h"] == hashlib.md5(text.encode()).hexdigest()
    assert bytes(got["b"]) == hashlib.md5(text.encode()).digest()


def test_fingerprint_without_separator_collides_on_shifted_ids(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3")], "a string, b string")
    ids = [r[0] for r in df.select(fingerprint_hex([F.col("a"), F.col("b")])).collect()]
    assert ids[0] == ids[1]
    keys = [r[0] for r in df.select(surrogate_key([F.col("a"), F.col("b")])).collect()]
    assert keys[0] != keys[1]


def test_surrogate_key_tells_null_from_empty(spark):
    df = spark.createDataFrame([(None,), ("",)], "a string")
    keys = [r[0] for r in df.select(surrogate_key([F.col("a")])).collect()]
    assert keys[0] != keys[1] and all(len(k) == 32 for k in keys)


def test_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v bigint")
    names = {1: "one", 2: "two", 4: "four"}
    got = df.select(code_to_label(F.col("v"), names), first_match_label([(F.col("v") > 3, "big")], "small")).collect()
    assert [tuple(r) for r in got] == [("one", "small"), ("two", "small"), ("four", "big"), (None, "big"), (None, "small")]


def test_month_and_period(spark):
    df = spark.createDataFrame([(ts("2024-04-17 12:00:00"),)], "t timestamp_ntz")
    r = df.select(month_start(F.col("t")), period_label(F.col("t")), period_label(F.col("t"), "yyyy_MM")).first()
    assert tuple(r) == (dt.date(2024, 4, 1), "2024-04", "2024_04")


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()] == [1.01, -1.01, 2.68, 0.13]


def test_exact_mean_and_sum(spark):
    # means that sit exactly on a half cent, and one that double arithmetic would misround
    df = spark.createDataFrame([("a", 0.01), ("a", 0.02), ("b", -0.01), ("b", -0.02), ("c", 0.1), ("c", 0.2),
                                ("d", None)], "g string, x double")
    got = {r[0]: (r[1], r[2]) for r in df.groupBy("g").agg(exact_mean(F.col("x")), exact_sum(F.col("x"))).collect()}
    assert got == {"a": (0.02, 0.03), "b": (-0.02, -0.03), "c": (0.15, 0.3), "d": (None, None)}


def test_percent_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 2_000_000)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"), 4)).collect()]
    assert got == [12.5, 33.3333, 66.6667, 0.0, 0.0001]


def test_ratio_keeps_all_input_decimals(spark):
    from tollgate.functions.numeric import rounded_ratio

    df = spark.createDataFrame([("0.124999999",), ("0.125000000",), ("-0.124999999",)], "x string")
    got = [r[0] for r in df.select(rounded_ratio(F.col("x").cast("decimal(38,9)"), F.lit(1), 2, 9)).collect()]
    assert got == [0.12, 0.13, -0.12]
