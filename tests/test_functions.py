"""Column normalizers on hand-made cells, including junk and edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlane.functions import (
    clean_cell,
    clock_seconds,
    file_name_key,
    name_key,
    sector_seconds,
    signed_fixed,
    title_case,
    weather_timestamp,
    whole_numeral,
    point_decimal,
    fixed,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_forms(spark):
    got = one_column(spark, ["1:02:03.5", "1:39.5", "75:00", "99,5", "-3", "-1:59.999", "1:39,25"], clock_seconds)
    assert got == pytest.approx([3723.5, 99.5, 4500.0, 99.5, -3.0, -0.001, 99.25])


def test_clock_junk_is_null(spark):
    got = one_column(spark, [None, "", "0", "0.0", "0:00.000", "DNF", "1:2:3:4", "7F", "NaN", "1::2"], clock_seconds)
    assert got == [None] * 10


def test_whole_numerals(spark):
    got = one_column(spark, ["007", "7.0", "7F", "NC", "NaN", "7.5", "X", None, "+3"], whole_numeral)
    assert got == [7, 7, None, None, None, None, None, None, 3]


def test_sector_keeps_zero_and_first_comma(spark):
    got = one_column(spark, ["29,5", "0", "35.2", "1,2,3", "n/a"], sector_seconds)
    assert got[:3] == pytest.approx([29.5, 0.0, 35.2])
    assert got[3:] == [None, None]


def test_point_decimal_rejects_comma(spark):
    assert one_column(spark, ["24.5", "24,5", "n/a", " 3 "], point_decimal) == [24.5, None, None, None]


def test_clean_cell(spark):
    got = one_column(spark, ['  "Ada" ', '""', "\tx ", None], clean_cell)
    assert got == ["Ada", None, "x", None]
    got = one_column(spark, ["7\u00a0", "\u3000b", 'a "b" c', " ", "é ", '" x"', "~\t"], clean_cell)
    assert got == ["7", "b", "a b c", None, "é", "x", "~"]


def test_title_case(spark):
    got = one_column(spark, ["JEAN-LUC mcKAY", "o'neil", "ada VAN DER stone", "émile ÖRN"], title_case)
    assert got == ["Jean-Luc Mckay", "O'neil", "Ada Van Der Stone", "Émile Örn"]


def test_name_keys(spark):
    assert one_column(spark, ["Al McKay", " Ada  Stone "], name_key) == ["almckay", "adastone"]
    got = one_column(spark, ["ADA_KELRIDGE.JPG", "Ada Kelridge.png", "ada_kelridge", "a.b.c.jpg"], file_name_key)
    assert got == ["adakelridge", "adakelridge", "adakelridge", "a.b.c"]


def test_weather_timestamps(spark):
    got = one_column(
        spark,
        ["4/27/2025 6:05:09 PM", "04/27/2025 18:06:09", "2025-04-27T18:07:09Z", "4/7/2025 12:00:00 AM", "2025-04-27 18:05:09", "junk"],
        weather_timestamp,
    )
    assert got[:4] == [
        dt.datetime(2025, 4, 27, 18, 5, 9),
        dt.datetime(2025, 4, 27, 18, 6, 9),
        dt.datetime(2025, 4, 27, 18, 7, 9),
        dt.datetime(2025, 4, 7, 0, 0, 0),
    ]
    assert got[4:] == [None, None]


def test_labels(spark):
    df = spark.createDataFrame([(0.75,), (-0.5,), (0.0,), (-0.001,), (None,), (2.5,)], "v double")
    got = [r[0] for r in df.select(signed_fixed("v", 2, "s")).collect()]
    assert got == ["+0.75s", "-0.50s", "+0.00s", "+0.00s", None, "+2.50s"]
    halves = [r[0] for r in df.select(fixed("v", 0)).collect()]
    assert halves[-1] == "2"  # half to even
