"""Hand-computed cases for the column functions."""

import datetime as dt

from pyspark.sql import functions as F

from dongflow.functions import (
    format_share,
    hour_to_band,
    iso_date,
    lenient_double,
    lenient_long,
    positive_ratio,
    quarter_from_code,
    quarter_from_date,
    safe_divide,
    strict_compact_date,
    strip_ws,
)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strict_compact_date(spark):
    df = one_col(spark, ["20250101", "20251301", "20250230", "2025-01-01", None, "2025010"])
    got = [r[0] for r in df.select(strict_compact_date("s")).collect()]
    assert got == [dt.date(2025, 1, 1), None, None, None, None, None]


def test_iso_date(spark):
    df = one_col(spark, ["2025-01-07", "2025/01/07", "2025-02-30", None])
    got = [r[0] for r in df.select(iso_date("s")).collect()]
    assert got == [dt.date(2025, 1, 7), None, None, None]


def test_quarters(spark):
    d = spark.createDataFrame([(dt.date(2025, 3, 31),), (dt.date(2025, 4, 1),), (None,)], "d date")
    assert [r[0] for r in d.select(quarter_from_date("d")).collect()] == ["2025Q1", "2025Q2", None]
    c = one_col(spark, ["20254", "2025", "20244"])
    assert [r[0] for r in c.select(quarter_from_code("s")).collect()] == ["2025Q4", "2025Q", "2024Q4"]


def test_hour_to_band(spark):
    df = one_col(spark, ["05", "06", "10", "11", "23", "24", "00_06", "24_after", "7", None])
    got = [r[0] for r in df.select(hour_to_band("s")).collect()]
    assert got == ["00_06", "06_11", "06_11", "11_14", "21_24", None, None, None, "06_11", None]


def test_lenient_numbers(spark):
    values = ["12.7", "1,234", "1.2345E+07", " 12 ", "-3", ".5", "*", "", None, "99999999999999999999"]
    df = one_col(spark, values)
    longs = [r[0] for r in df.select(lenient_long("s")).collect()]
    assert longs == [12, None, None, 12, -3, 0, None, None, None, None]
    doubles = [r[0] for r in df.select(lenient_double("s")).collect()]
    assert doubles[:7] == [12.7, None, 12345000.0, 12.0, -3.0, 0.5, None]


def test_divisions(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, None), (10.0, -2.0)], "a double, b double")
    rows = df.select(
        safe_divide(F.col("a"), F.col("b")), positive_ratio(F.col("a"), F.col("b"))
    ).collect()
    assert [r[0] for r in rows] == [None, None, -5.0]
    assert [r[1] for r in rows] == [None, None, None]


def test_format_share_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([("a", 0.0625), ("b", 0.1225), ("c", None)], "n string, r double")
    got = [r[0] for r in df.select(format_share(F.col("n"), F.col("r"))).collect()]
    assert got == ["a 6.2%", "b 12.2%", "c nan%"]


def test_strip_ws_removes_tabs_and_wide_spaces(spark):
    # Made-up padded names for the test.
    df = one_col(spark, ["\t역 ", "　역 ", "역"])
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["역", "역", "역"]


def test_lenient_numbers_accept_only_finite_decimals(spark):
    from dongflow.functions import lenient_double, lenient_long

    doubles = {
        "12.5": 12.5, " -3 ": -3.0, ".5": 0.5, "7.": 7.0, "1.5E+3": 1500.0,
        "NaN": None, "Infinity": None, "-inf": None, "12d": None, "12f": None, "0x1p3": None, "1e400": None, "*": None, "": None,
    }
    longs = {
        "12": 12, "12.99999999999": 12, "0.99999999999": 0, "-0.5": 0, "-7.9": -7, ".5": 0, "9223372036854775807.9": 9223372036854775807,
        "9223372036854775808": None, "1E3": None, "1,234": None, "-": None, "": None,
    }
    for cases, parse in ((doubles, lenient_double), (longs, lenient_long)):
        rows = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse("s").alias("v")).collect()
        assert {r.s: r.v for r in rows} == cases


def test_empty_guard_survives_a_not_null_filter(spark):
    import pytest

    from dongflow.operators import fail_if_empty

    empty = spark.createDataFrame([], "a string, b int")
    with pytest.raises(Exception, match="nothing mapped"):
        fail_if_empty(empty, "nothing mapped").where("a IS NOT NULL").select("a").distinct().collect()
    some = spark.createDataFrame([("x", 1), (None, 2)], "a string, b int")
    assert fail_if_empty(some, "nothing mapped").where("a IS NOT NULL").collect() == [("x", 1)]


def test_quarters_with_special_characters_are_read_back(spark):
    import tempfile

    from dongflow.plans.incremental import QuarterTable

    table = QuarterTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "quarter_code string, n bigint")
    table.load(spark.createDataFrame([("2025/", 1), ("2025 Q1", 2), ("20251", 3), ("20251", 4)], "quarter_code string, n bigint"))
    table.load(spark.createDataFrame([("20251", 5)], "quarter_code string, n bigint"))
    assert sorted(map(tuple, table.read().collect())) == [("2025 Q1", 2), ("2025/", 1), ("20251", 5)]
