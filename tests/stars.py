"""A small star for tests; every row in it is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillroll.operators.star import Star

DATE = "date_key long, order_date date, order_year int, order_month int, order_month_name string, order_quarter int"
CUSTOMER = "customer_key long, customer_id string, customer_name string, segment string"
PRODUCT = "product_key long, product_id string, product_name string, category string, sub_category string"
LOCATION = "location_key long, country string, city string, state string, postal_code string, region string"
FACT = (
    "fact_id long, order_id string, date_key long, customer_key long, product_key long, location_key long, "
    "ship_mode string, sales double, quantity int, discount double, profit double, profit_margin double, days_to_ship int"
)


def day(key: int, year: int | None, month: int = 1, of_month: int = 1) -> tuple:
    date = dt.date(year, month, of_month) if year else None
    return (key, date, year, month if year else None, date and date.strftime("%B"), date and (month + 2) // 3)


def line(
    fact_id: int, order_id: str | None = "O1", date: int | None = 1, customer: int | None = 1, product: int | None = 1,
    location: int | None = 1, sales: float | None = 10.0, quantity: int | None = 1, discount: float = 0.0,
    profit: float = 1.0, mode: str = "Standard", margin: float | None = 10.0, days: int | None = 2,
) -> tuple:
    return (fact_id, order_id, date, customer, product, location, mode, sales, quantity, discount, profit, margin, days)


def star(spark: SparkSession, fact, dates=None, customers=None, products=None, locations=None) -> Star:
    return Star(
        spark.createDataFrame(dates or [day(1, 2024)], DATE),
        spark.createDataFrame(customers or [(1, "C1", "Ann", "Consumer")], CUSTOMER),
        spark.createDataFrame(products or [(1, "P1", "Pen", "Office", "Pens")], PRODUCT),
        spark.createDataFrame(locations or [(1, "US", "Troy", "NY", "12180", "East")], LOCATION),
        spark.createDataFrame(fact, FACT),
    )
