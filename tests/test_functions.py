"""Column helpers on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstar import functions as sf


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_week_number_is_sunday_start_with_first_january_in_week_one(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3), dt.date(2024, 12, 31),
            dt.date(2028, 12, 31), dt.date(2024, 2, 29)]
    got = one(spark, sf.week_number("d"), "d date", [(d,) for d in days])
    assert got == [1, 1, 2, 53, 54, 9]


def test_date_key_names_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    row = df.select(sf.date_key("d"), sf.day_name("d"), sf.month_name("d"), sf.year_month("d"),
                    sf.date_from_key(sf.date_key("d")), sf.key_year_month(sf.date_key("d"))).first()
    assert tuple(row) == (20240229, "Thursday", "February", "2024-02", dt.date(2024, 2, 29), "2024-02")


def test_money_mean_rounds_once_half_away_from_zero(spark):
    rows = [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("0.00"), 3), (Decimal("10.00"), 3),
            (Decimal("1.00"), 0), (None, 2)]
    got = one(spark, sf.money_mean("s", "n"), "s decimal(18,2), n bigint", rows)
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.00"), Decimal("3.33"), None, None]


def test_ratio_round_percent_growth(spark):
    rows = [(Decimal("110.00"), Decimal("100.00")), (Decimal("90.00"), Decimal("100.00")),
            (Decimal("100.01"), Decimal("300.00")), (Decimal("5.00"), Decimal("0.00"))]
    expr = sf.ratio_round((F.col("c") - F.col("p")) * 100, F.col("p"), 2)
    got = one(spark, expr, "c decimal(18,2), p decimal(18,2)", rows)
    # (100.01 - 300) / 300 * 100 = -66.6633... -> -66.66
    assert got == [Decimal("10.00"), Decimal("-10.00"), Decimal("-66.66"), None]


def test_strict_parsers(spark):
    rows = [(" 2024-10-15 00:00:00\t",), ("2024/10/02 06:32",), ("2024-02-30 00:00:00",), ("",), (None,),
            ("2024-1-05 00:00:00",)]
    got = one(spark, sf.parse_timestamp("x"), "x string", rows)
    assert got == [dt.datetime(2024, 10, 15), None, None, None, None, None]
    money = one(spark, sf.parse_money("x"), "x string",
                [("2.345",), ("-2.345",), ("68.25615915935857",), ("abc",), (" 3 ",), ("",)])
    assert money == [Decimal("2.35"), Decimal("-2.35"), Decimal("68.26"), None, Decimal("3.00"), None]
    ints = one(spark, sf.parse_int("x"), "x string", [("-2",), ("three",), (" 7 ",), ("",)])
    assert ints == [-2, None, 7, None]


def test_blank_and_keys(spark):
    got = one(spark, sf.blank_to_null("x"), "x string", [(" \t a b \n",), ("   ",), (None,)])
    assert got == ["a b", None, None]
    assert one(spark, sf.normalize_key("x"), "x string", [(" Ann@Example.COM ",)]) == ["ann@example.com"]


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("1234567.8"),), (Decimal("-0.5"),), (None,)], "x decimal(18,2)")
    rows = df.select(sf.format_money("x"), sf.plain_money("x")).collect()
    assert [tuple(r) for r in rows] == [("1,234,567.80", "1234567.80"), ("-0.50", "-0.50"), (None, None)]


def test_file_drop_date(spark):
    got = one(spark, sf.file_drop_date("f"), "f string",
              [("orders_2024-10-01.csv",), ("customers/2024-10-06/customers_full.csv",), ("notes.csv",)])
    assert got == [dt.date(2024, 10, 1), dt.date(2024, 10, 6), None]
