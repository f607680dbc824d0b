"""The star and two reports from a seven-line extract whose results were derived by hand.

The lines are made up for the test: a dropped duplicate, a month-first date,
padded and mixed-case labels, missing postal codes, a zero sale and a
half-cent value.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.operators import cleaning, reports
from tillroll.operators.star import build_star
from tillroll.schema import FIELDS

T0 = dt.datetime(2024, 1, 5, 8, 0, 0)

LINES = [
    ("O-1", "8/11/2016", "11/11/2016", " second class ", "C-2", "René Roy", "consumer", "US", "Salem", "Oregon", "97301", "west", "P-2", "FURNITURE", "chairs", 'Chair, 18" seat', "100.00", "2", "0.2", "25.00"),
    ("O-1", "8/11/2016", "11/11/2016", "Second Class", "C-2", "René Roy", "Consumer", "US", "Salem", "Oregon", "97301", "West", "P-1", "Technology", "phones", "Phone", "300.00", "1", "0", "-30.00"),
    ("O-1", "8/11/2016", "11/11/2016", "Second Class", "C-9", "Dropped", "Consumer", "US", "Salem", "Oregon", "97301", "West", "P-2", "Furniture", "Chairs", "Chair", "999.00", "9", "0", "99.00"),
    ("O-2", "03/01/2015", "02/01/2015", "same-day", "C-1", "Ann Lee", "home office", "US", "Burlington", "Vermont", "", "east", "P-1", "Technology", "Phones", "Phone v2", "200.00", "1", "0", "50.00"),
    ("O-3", "11/22/2016", "25/11/2016", "First Class", "C-1", "Ann Li", "Corporate", "US", "Burlington", "Vermont", "NA", "East", "P-3", "office supplies", "Binders", "Binder", "0", "1", "0.8", "-5.00"),
    ("O-4", "29/02/2020", "03/03/2020", "Standard Class", "C-3", "Bo Wu", "Corporate", "US", "Newark", "New Jersey", "07102", "East", "P-4", "Office Supplies", "Binders", "Binder", "1.015", "1", "0", "0.125"),
    ("O-5", "31/12/2020", "02/01/2021", "Standard Class", "C-3", "Bo Wu", "Corporate", "US", "Newark", "New Jersey", "07102", "East", "P-2", "Furniture", "Chairs", "Chair", "98.99", "1", "0", "9.88"),
]


@pytest.fixture(scope="module")
def extract(spark):
    schema = "file_name string, line_no int, received_at timestamp, " + ", ".join(f"{f} string" for f in FIELDS)
    rows = [("lines.csv", i + 1, T0, *line) for i, line in enumerate(LINES)]
    # Shuffle the physical order: results must depend only on the source order columns.
    return spark.createDataFrame(list(reversed(rows)), schema).repartition(3)


@pytest.fixture(scope="module")
def built(extract):
    return build_star(cleaning.clean_sales(extract))


def test_dimensions(built):
    star, _ = built
    assert [tuple(r) for r in star.dim_customer.orderBy("customer_key").collect()] == [
        (1, "C-2", "René Roy", "Consumer"), (2, "C-1", "Ann Lee", "Home Office"), (3, "C-3", "Bo Wu", "Corporate"),
    ]
    assert [tuple(r) for r in star.dim_product.orderBy("product_key").collect()] == [
        (1, "P-2", 'Chair, 18" seat', "Furniture", "Chairs"), (2, "P-1", "Phone", "Technology", "Phones"),
        (3, "P-3", "Binder", "Office Supplies", "Binders"), (4, "P-4", "Binder", "Office Supplies", "Binders"),
    ]
    assert [tuple(r) for r in star.dim_location.orderBy("location_key").collect()] == [
        (1, "US", "Salem", "Oregon", "97301", "West"), (2, "US", "Burlington", "Vermont", None, "East"),
        (3, "US", "Newark", "New Jersey", "07102", "East"),
    ]
    assert [tuple(r)[:2] for r in star.dim_date.orderBy("date_key").collect()] == [
        (1, dt.date(2015, 1, 3)), (2, dt.date(2016, 11, 8)), (3, dt.date(2020, 2, 29)),
        (4, dt.date(2020, 12, 31)), (5, None),
    ]


def test_reports(built):
    star, _ = built
    assert tuple(reports.kpi_totals(star).first()) == (D("700.00"), D("50.00"), 5, D("116.67"), D("7.14"))
    assert [tuple(r) for r in reports.revenue_by_category(star).collect()] == [
        ("Technology", D("500.00"), D("20.00"), D("4.00"), 2),
        ("Furniture", D("198.99"), D("34.88"), D("17.53"), 2),
        ("Office Supplies", D("1.01"), D("-4.88"), D("-483.17"), 2),
    ]
    assert [tuple(r) for r in reports.loss_making_sub_categories(star).collect()] == [
        ("Binders", "Office Supplies", D("1.01"), D("-4.88"), D("-483.17")),
    ]


def test_three_part_lookup_fans_out(spark, extract):
    from pyspark.sql import functions as F

    # A second region for the Newark address: the lookup matches two location rows.
    changed = extract.withColumn(
        "region", F.when(F.col("line_no") == 7, F.lit("South")).otherwise(F.col("region"))
    )
    star, _ = build_star(cleaning.clean_sales(changed))
    assert star.dim_location.count() == 4
    assert star.fact_orders.count() == 8
    assert reports.kpi_totals(star).first().total_revenue == D("800.00")
