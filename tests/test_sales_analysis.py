"""Baskets, retention, discounts and corrections on a few made-up rows with known results."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.stars import day, line, star
from tillroll.operators import corrections, sales_analysis
from tillroll.schema import FIELDS, REQUIRED_HEADERS

PRODUCTS = [(i, f"P{i}", f"Item {i}", "Office", "Pens") for i in range(1, 6)] + [(9, "P1", "Item 1", "Office", "Pens")]


@pytest.mark.parametrize("block", [2, 512])
def test_pairs_count_an_order_once(spark, block):
    orders = {"A": [1, 9, 2, 2, 3, 4, 5], "B": [1, 2], "C": [9], None: [1, 2], "D": [2, None, 77]}
    fact = [line(i, order_id=o, product=p) for i, (o, p) in enumerate((o, p) for o, ps in orders.items() for p in ps)]
    rows = sales_analysis.products_bought_together(star(spark, fact, products=PRODUCTS), block).collect()
    assert len(rows) == 10 and all(r.product_a < r.product_b for r in rows)  # five products of one order
    both = next(r for r in rows if (r.product_a, r.product_b) == ("P1", "P2"))
    assert (both.orders_together, both.orders_a, both.orders_b) == (2, 3, 3)
    assert both.lift == pytest.approx(2 * 4 / 9)


def test_retention_follows_customers_from_their_first_month(spark):
    customers = [(1, "C1", "Ann", "Consumer"), (2, "C2", "Bo", "Consumer"), (3, "C1", "Ann", "Consumer"), (4, "C4", "Cy", "Consumer")]
    dates = [day(1, 2023, 12, 31), day(2, 2024, 1, 1), day(3, 2024, 2, 9), day(4, None)]
    fact = [
        line(1, date=1, customer=1, sales=10.0), line(2, date=1, customer=2, sales=5.0), line(3, date=3, customer=3, sales=None),
        line(4, date=3, customer=3, sales=2.5), line(5, date=2, customer=4, sales=1.0), line(6, date=4, customer=4), line(7, date=None),
    ]
    got = {(r.cohort_month, r.months_since): tuple(r)[2:] for r in sales_analysis.customer_retention(
        star(spark, fact, dates=dates, customers=customers)).collect()}
    assert got == {
        (dt.date(2023, 12, 1), 0): (2, 2, Decimal("100.00"), Decimal("15.00")),
        (dt.date(2023, 12, 1), 2): (2, 1, Decimal("50.00"), Decimal("2.50")),
        (dt.date(2024, 1, 1), 0): (1, 1, Decimal("100.00"), Decimal("1.00")),
    }


def test_margin_by_discount_uses_unrounded_sums(spark):
    fact = [line(1, discount=0.2, sales=0.004, profit=0.002), line(2, discount=0.2, sales=0.004, profit=-0.006),
            line(3, discount=0.0, sales=None, profit=1.0)]
    got = {r.discount: (r.lines, r.revenue, r.profit, r.margin_pct) for r in sales_analysis.discount_profitability(star(spark, fact)).collect()}
    assert got == {Decimal("0.20"): (2, Decimal("0.01"), Decimal("0.00"), Decimal("-50.00")), Decimal("0.00"): (1, None, Decimal("1.00"), None)}


def _extract(spark, rows):
    """Delivered lines of order O1 and its products; other fields are empty."""
    values = [(f"{d}.csv", n, dt.datetime(2024, 1, d), *({"order_id": "O1", "order_date": "5/1/2024", **v}.get(f) for f in FIELDS)) for d, n, v in rows]
    return spark.createDataFrame(values, "file_name string, line_no int, received_at timestamp, " + ", ".join(f"{f} string" for f in FIELDS))


def test_corrections_compare_first_and_last_version(spark):
    extract = _extract(spark, [
        (1, 1, {"product_id": "P1", "sales": "10", "profit": "1"}), (2, 1, {"product_id": "P1", "sales": "12", "profit": "1", "order_date": "5/2/2024"}),
        (1, 2, {"product_id": "P2", "sales": "7"}), (2, 2, {"product_id": "P2", "sales": "9"}), (3, 2, {"product_id": "P2", "sales": "7.00"}),
        (1, 3, {"product_id": "P3", "order_date": "?"}), (1, 4, {"product_id": "NA", "sales": "100"}),
    ])
    got = {(r.order_year, r.order_month): tuple(r)[2:] for r in corrections.correction_impact(extract).collect()}
    assert got == {
        (2024, 1): (2, 1, Decimal("17.00"), Decimal("19.00"), Decimal("1.00"), Decimal("1.00")),
        (None, None): (1, 0, None, None, None, None),
    }


def test_scorecard_blames_the_delivery_that_repeats(spark):
    extract = _extract(spark, [(1, 1, {"product_id": "P1", "sales": "x"}), (2, 1, {"product_id": "P1"}), (2, 2, {"product_id": "P2", "quantity": "1.5"}), (9, 1, {})])
    log = [(f"{d}.csv", dt.datetime(2024, 1, d), s, h) for d, s, h in ((1, "web", list(REQUIRED_HEADERS)), (2, "shop", ["x"]), (3, "shop", []))]
    deliveries = spark.createDataFrame(log, "file_name string, received_at timestamp, source_system string, header array<string>")
    got = {r.source_system: tuple(r)[1:] for r in corrections.source_quality_scorecard(deliveries, extract).collect()}
    month = dt.date(2024, 1, 1)
    assert got == {"web": (month, 1, 1, 1, 0, 1), "shop": (month, 2, 2, 2, 1, 1)}
