"""Column functions on hand-built cells, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest

from minutebook import functions as fn


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")


def run(spark, values, expr, typ="string"):
    df = one_col(spark, values, typ)
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_decimal_comma(spark):
    values = ["1", "0,5", "0.5", " 2,25 ", ",5", "1,234", "1e3", "-2", "0",
              "1,234.5", "1 234,5", "abc", "inf", "nan", "1.5d", "1_000", "", None, "\t3\n"]
    got = run(spark, values, fn.parse_decimal_comma("v"))
    assert got == [1.0, 0.5, 0.5, 2.25, 0.5, 1.234, 1000.0, -2.0, 0.0,
                   None, None, None, None, None, None, None, None, None, 3.0]


def test_plain_decimal_has_no_comma_rule(spark):
    got = run(spark, ["750", "10.5", "7,5", " 30 ", "30 хв", "-1e-2", "+4", "1e999"],
              fn.parse_decimal("v"))
    assert got == [750.0, 10.5, None, 30.0, None, -0.01, 4.0, None]


def test_work_timestamp(spark):
    values = ["2025-01-02 03:04:05", "2025-01-02T03:04:05.999", "2025-01-02 23:59:59.900",
              "31.02.2025 10:00", "n/a", "сьогодні", "", None, "2025-02-30 10:00:00",
              "2025-13-01 10:00:00", "2025-01-01 24:00:00", "2025-01-01 10:00:60",
              " 2025-01-02 03:04:05"]
    got = run(spark, values, fn.parse_work_timestamp("v"))
    assert got == [dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2025, 1, 2, 3, 4, 5),
                   dt.datetime(2025, 1, 2, 23, 59, 59)] + [None] * 10


def test_timestamp_text(spark):
    got = run(spark, ["2025-01-02T03:04:05.5"],
              fn.timestamp_text(fn.parse_work_timestamp("v")))
    assert got == ["2025-01-02 03:04:05"]


def test_form_dates(spark):
    values = ["2025-3-1", "2025-03-01", "2025-02-30", "01.03.2025", "2025/03/01", "", None,
              "2024-2-29"]
    got = run(spark, values, fn.parse_iso_date("v"))
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 3, 1), None, None, None, None, None,
                   dt.date(2024, 2, 29)]
    ends = run(spark, ["2025-3-1"], fn.day_end(fn.parse_iso_date("v")))
    assert ends == [dt.datetime(2025, 3, 1, 23, 59, 59)]


def test_period_names(spark):
    names = ["Report-03-2025.xls", "Report-03-2025 (1).xls", "Report-13-2025.xls",
             "works_list.xls", "report-03-2025.xls", "Report-03-2025.xlsx"]
    assert run(spark, names, fn.period_of_file_name("v")) == \
        ["03-2025", "03-2025", None, None, None, None]
    got = run(spark, [dt.datetime(2025, 1, 31, 23, 0)], fn.period_file_name("v"),
              typ="timestamp_ntz")
    assert got == ["Report-01-2025.xls"]


@pytest.mark.parametrize("value,expected", [
    (0.3125, 0.313), (-0.3125, -0.313), (2.0005, 2.001), (1.2344, 1.234), (0.0, 0.0)])
def test_round_half_away(spark, value, expected):
    assert run(spark, [value], fn.round_half_away("v"), typ="double") == [expected]


def test_month_key(spark):
    got = run(spark, [dt.datetime(2025, 3, 9, 1, 2, 3)], fn.month_key("v"), typ="timestamp_ntz")
    assert got == ["2025-03"]
