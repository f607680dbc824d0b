"""Typed loading, appending and repairing a stored star, on a few made-up rows."""

import dataclasses
import datetime as dt
import tempfile
import uuid
from decimal import Decimal

import pytest

from tests.stars import day, line, star
from tillroll.operators import cleaning, history
from tillroll.schema import FIELDS


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tillroll-warehouse-test-")


def _broken(load, table: str, key: str) -> dict:
    return {r[key]: r["broken"] for r in load.quarantine[table].collect()}


def _faulty(spark):
    return star(
        spark,
        [
            line(1, sales=1.005), line(2, sales=None), line(3, quantity=200), line(4, customer=2), line(5, customer=9),
            line(6, product=2), line(7, date=2), line(8, location=3), line(9, customer=4), line(9, order_id="O9"),
            line(10, sales=float("nan")), line(11, product=None),
        ],
        dates=[day(1, 2024), day(2, None), day(3, 2024)],
        customers=[(1, "C1", "Ann", "Consumer"), (2, "C1", "Ann", "Consumer"), (3, "C" * 21, "Bo", "Consumer"),
                   (4, "C5", "Di", "Consumer"), (4, "C4", "Cy", "Consumer"), (5, None, "Ed", "Consumer")],
        products=[(1, "P1", "Pen", "Office", "Pens"), (2, "P2", None, "Office", "Pens"), (3, "P1", "Pen", "Office", "Pens")],
        locations=[(1, "US", "Troy", "NY", None, "East"), (3, "US", "Troy", "NY", "12180", None)],
    )


def _delivered(spark, *lines: dict):
    """Cleaned lines of one delivery; fields not given have one common value."""
    usual = dict(order_id="O1", order_date="1/1/2024", ship_date="3/1/2024", ship_mode="standard", customer_id="C1",
                 customer_name="Ann", segment="consumer", country="US", city="Troy", state="NY", postal_code="12180",
                 region="east", product_id="P1", category="office", sub_category="pens", product_name="Pen", sales="5",
                 quantity="1", discount="0", profit="1")
    rows = [("a.csv", i + 1, *({**usual, **values}[f] for f in FIELDS)) for i, values in enumerate(lines)]
    schema = "file_name string, line_no int, " + ", ".join(f"{f} string" for f in FIELDS)
    extract = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2024-02-01 00:00:00' AS received_at")
    return cleaning.clean_sales(extract)


def test_lines_over_time(spark):
    """Made-up lines: dates in four formats, a late delivery, and a product that is renamed."""
    def lines(*rows):
        schema = "file_name string, line_no int, received_at timestamp, " + ", ".join(f"{f} string" for f in FIELDS)
        return spark.createDataFrame([("a.csv", i, dt.datetime(2024, 11, d), *(v.get(f) for f in FIELDS)) for i, (d, v) in enumerate(rows)], schema)

    dates = [("8/11/2024", "9/11/2024"), ("11/8/2024", "11/9/2024"), ("2024-11-08", None), ("8/11/24", "9/11/24"), ("3/4/2024", "5/4/2024"), ("12/10/2024", "x"), (None, "NA"), ("9/12/2024", None)]
    got = history.mixed_date_repair(lines(*((20, {"order_date": o, "ship_date": s}) for o, s in dates))).orderBy("line_no").collect()
    assert [(r.date_format, r.order_date and (r.order_date.month, r.order_date.day)) for r in got] == [
        ("day first", (11, 8)), ("month first", (11, 8)), ("year first", (11, 8)), ("short year", (11, 8)), ("day first", (4, 3)),
        (None, (10, 12)), (None, None), ("month first", (9, 12)),
    ]
    sold = lines(*((d, {"order_id": str(i), "order_date": "1/10/2024", "sales": s}) for i, (d, s) in enumerate([(2, "30"), (5, None), (9, "10"), (9, "60")])))
    got = history.month_completeness(sold).orderBy("received_on").collect()
    assert [(r.lines, r.revenue, r.revenue_so_far, r.complete_pct) for r in got] == [
        (1, Decimal(30), Decimal(30), Decimal(30)), (1, None, Decimal(30), Decimal(30)), (2, Decimal(70), Decimal(100), Decimal(100))]
    named = [(1, "Pen"), (2, " Pen\u00a0"), (3, None), (4, "Pen  Blue"), (4, "NA"), (5, "Pen")]
    got = history.product_history(lines(*((d, {"product_id": "P1", "product_name": n, "category": "office"}) for d, n in named))).orderBy("version").collect()
    assert [(r.version, r.product_name, r.category, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (1, "Pen", "Office", 1, 4), (2, "Pen Blue", "Office", 4, 5), (3, "Pen", "Office", 5, None)]
