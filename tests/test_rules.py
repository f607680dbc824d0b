"""Cleaning and rounding rules on small hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import half_away_ratio, round_cents_half_even, to_money
from tillroll.functions.parse import parse_day_first, parse_decimal, parse_int
from tillroll.functions.text import is_missing, normalize_name, standardize_label, strip_space
from tillroll.operators.cleaning import dedup_raw, profit_margin


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_title_case_and_trim(spark):
    cases = {
        " second class ": "Second Class",
        "3d printers": "3D Printers",
        "children's books": "Children'S Books",
        "TWO-DAY": "Two-Day",
        " home office\t": "Home Office",
        "\x1cwest\x1f": "West",
        " NA ": "Na",
        "NA": None,
        "": None,
        None: None,
        "élan vital": "Élan Vital",
        "x1y": "X1Y",
    }
    df = one_column(spark, list(cases)).select("v", standardize_label("v").alias("t"))
    got = {r.v: r.t for r in df.collect()}
    assert got == cases
    again = df.select(standardize_label("t").alias("u"), "t").collect()
    assert all(r.u == r.t for r in again)


def test_title_case_agrees_with_python(spark):
    words = ["a-b c", "mc'donald's", "o'neil", "ÀÉÎ õü", "2nd floor", "tab\tsep", "x.y.z", "__a__b"]
    got = one_column(spark, words).select("v", standardize_label("v").alias("t")).collect()
    assert all(r.t == r.v.strip().title() for r in got)


def test_missing_tokens_are_exact(spark):
    values = ["NA", "na", " NA", "N/A", "#N/A N/A", "NULL", "Null", "nan", "-nan", "", None, "0"]
    got = one_column(spark, values).select("v", is_missing("v").alias("m")).collect()
    assert {r.v: r.m for r in got} == {
        "NA": True, "na": False, " NA": False, "N/A": True, "#N/A N/A": True, "NULL": True,
        "Null": False, "nan": True, "-nan": True, "": True, None: True, "0": False,
    }


def test_day_first_dates(spark):
    cases = {
        "8/11/2024": dt.date(2024, 11, 8),
        "08/11/2024": dt.date(2024, 11, 8),
        "3/4/2024": dt.date(2024, 4, 3),
        "29/2/2024": dt.date(2024, 2, 29),
        "11/22/2024": None,
        "31/4/2024": None,
        "29/2/2023": None,
        "2024-01-02": None,
        "8/11/24": None,
        " 8/11/2024": None,
        "8/11/2024 ": None,
        "1/1/0000": None,
        None: None,
    }
    got = one_column(spark, list(cases)).select("v", parse_day_first("v").alias("d")).collect()
    assert {r.v: r.d for r in got} == cases


def test_numbers(spark):
    decimals = {"1.5": 1.5, "-2": -2.0, "+3.25": 3.25, "1e2": 100.0, "3.0": 3.0, "1,204.50": None,
                "$19.99": None, "12,5": None, "20%": None, "(12.50)": None, "two": None, " 1": None,
                "NaN": None, "Infinity": None, "1.0d": None}
    got = one_column(spark, list(decimals)).select("v", parse_decimal("v").alias("x")).collect()
    assert {r.v: r.x for r in got} == decimals
    ints = {"7": 7, "-3": -3, "+4": 4, "3.0": None, "1e2": None, "two": None, "2147483648": None}
    got = one_column(spark, list(ints)).select("v", parse_int("v").alias("x")).collect()
    assert {r.v: r.x for r in got} == ints


def test_binary_half_even_cents(spark):
    cases = {1.015: Decimal("1.01"), 0.125: Decimal("0.12"), 0.135: Decimal("0.14"),
             26.504: Decimal("26.50"), -20.4292: Decimal("-20.43"), 123.3: Decimal("123.30")}
    df = one_column(spark, list(cases), "double").select("v", to_money(round_cents_half_even("v")).alias("r"))
    assert {r.v: r.r for r in df.collect()} == cases


def test_cents_agree_with_numpy(spark):
    rng = np.random.default_rng(7)
    values = [float(x) for x in np.round(rng.uniform(-5000, 5000, 2000), 3)] + [2.675, 0.005, -0.005, 1e-9]
    df = one_column(spark, values, "double").select("v", round_cents_half_even("v").alias("r"))
    assert all(r.r == float(np.round(r.v, 2)) for r in df.collect())


def test_profit_margin_rules(spark):
    rows = [(0.0, None), (0.004, 5.0), (None, 5.0), (100.0, None), (1.01, 0.12), (300.0, -30.0), (-0.0, 1.0)]
    df = spark.createDataFrame(rows, "s double, p double")
    s = round_cents_half_even("s")
    p = round_cents_half_even("p")
    got = [r.m for r in df.select(to_money(profit_margin(s, p)).alias("m")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), None, None, Decimal("11.88"), Decimal("-10.00"), Decimal("0.00")]


@pytest.mark.parametrize(
    "n, d, mult, expected",
    [
        (1, 8, 100, Decimal("12.50")),
        (1, 3, 100, Decimal("33.33")),
        (2, 3, 100, Decimal("66.67")),
        (-1, 8, 100, Decimal("-12.50")),
        (-1, -8, 100, Decimal("12.50")),
        (5, 2000, 1, Decimal("0.00")),
        (1, 200, 1, Decimal("0.01")),
        (-1, 200, 1, Decimal("-0.01")),
        (9052752, 24697182, 100, Decimal("36.65")),
        (7, 0, 100, None),
        (None, 5, 100, None),
    ],
)
def test_exact_half_away_ratio(spark, n, d, mult, expected):
    row = (None if n is None else Decimal(n), None if d is None else Decimal(d))
    df = spark.createDataFrame([row], "n decimal(38,0), d decimal(38,0)")
    assert df.select(half_away_ratio(F.col("n"), F.col("d"), mult).alias("r")).first().r == expected


def test_header_names(spark):
    cases = {"Sub-Category": "sub_category", " Order ID": "order_id", "Sub Category": "sub_category",
             "Row ID": "row_id", "A  B": "a__b", "profit": "profit", "\tPostal Code ": "postal_code"}
    got = one_column(spark, list(cases)).select("v", normalize_name("v").alias("n")).collect()
    assert {r.v: r.n for r in got} == cases


def test_strip_keeps_inner_space(spark):
    got = one_column(spark, [" a b　"]).select(strip_space("v").alias("s")).first().s
    assert got == "a b"


def test_numbers_and_dates_end_with_the_text(spark):
    from tillroll.functions.parse import parse_day_first, parse_decimal, parse_int

    row = spark.createDataFrame([("12\n", "8/11/2024\n")], "n string, d string")
    assert row.select(parse_int("n"), parse_decimal("n"), parse_day_first("d")).first() == (None, None, None)


def test_sums_are_rounded_once(spark):
    from tillroll.operators.reports import _margin, _out, _sum

    small = spark.range(100).select(F.lit(0.004).alias("sales"), F.lit(0.00003).alias("profit"))
    assert str(small.agg(_out(_sum("sales"))).first()[0]) == "0.40"
    # A ratio is taken of the sums as they are: 0.003 of 0.4, not 0.00 of 0.40.
    assert str(small.agg(_margin(_sum("profit"), _sum("sales"))).first()[0]) == "0.75"
    assert spark.range(2).select(F.lit(1e16).alias("sales")).agg(_sum("sales")).first()[0] == 2 * 10**16


def test_missing_keys_are_one_pair(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [("a.csv", 1, noon, "N/A", "P1", "1"), ("a.csv", 2, noon, None, "P1", "2"), ("a.csv", 3, noon, "O1", "P1", "3")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, order_id string, product_id string, sales string")
    kept = dedup_raw(lines)
    assert kept.columns == lines.columns
    assert sorted((r.line_no, r.order_id) for r in kept.collect()) == [(1, None), (3, "O1")]
