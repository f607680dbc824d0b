"""Delivery checks at their thresholds, on deliveries built by the test (made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import validation
from tillroll.schema import FIELDS

HEADER = ["Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment",
          "Country", "City", "State", "Postal Code", "Region", "Product ID", "Category", "Sub-Category",
          "Product Name", "Sales", "Quantity", "Discount", "Profit"]
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def deliveries(spark, items):
    rows = [(name, T0, "web-shop", header, 1000) for name, header in items]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, source_system string, header array<string>, byte_size bigint")


def lines(spark, name, n, missing_postal=0):
    df = spark.range(n).select(
        F.lit(name).alias("file_name"), (F.col("id") + 1).cast("int").alias("line_no"),
        F.lit(T0).cast("timestamp").alias("received_at"),
        *[F.lit("x").alias(f) for f in FIELDS if f != "postal_code"],
        F.when(F.col("id") < missing_postal, F.lit("NA")).otherwise(F.lit("12345")).alias("postal_code"),
    )
    return df.select("file_name", "line_no", "received_at", *FIELDS)


def gate(spark, items, extract):
    out = validation.validation_gate(deliveries(spark, items), extract).collect()
    return {r.file_name: (r.passed, r.failed_check, r.warned_columns) for r in out}


def test_null_warning_is_strictly_above_twenty_percent(spark):
    extract = lines(spark, "at", 1000, missing_postal=200).unionByName(lines(spark, "above", 1000, missing_postal=201))
    items = [("at", HEADER), ("above", HEADER)]
    assert gate(spark, items, extract) == {"at": (True, None, 0), "above": (True, None, 1)}
    profile = validation.null_profile(deliveries(spark, items), extract)
    pct = {(r.file_name, r.column_name): (r.null_pct, r.warn) for r in profile.collect()}
    assert pct[("at", "postal_code")] == (20.0, False)
    assert pct[("above", "postal_code")] == (20.1, True)


def test_empty_delivery_profile(spark):
    empty = lines(spark, "none", 0)
    profile = validation.null_profile(deliveries(spark, [("none", HEADER[:3])]), empty).collect()
    assert sorted((r.column_name, r.null_pct, r.warn) for r in profile) == [
        ("order_date", None, False), ("order_id", None, False), ("ship_date", None, False),
    ]
    shape = validation.shape_preview(deliveries(spark, [("none", HEADER[:3])]), empty).first()
    assert (shape.rows, shape.n_columns, shape.first_lines) == (0, 3, [])


def test_collisions(spark):
    header = ["Sub-Category", "Sub Category", "Row ID", "A  B"]
    out = validation.normalize_columns(deliveries(spark, [("c", header)])).orderBy("position").collect()
    assert [(r.position, r.clean_name, r.collides) for r in out] == [
        (1, "sub_category", True), (2, "sub_category", True), (3, "row_id", False), (4, "a__b", False),
    ]


def test_excluded_deliveries(spark):
    short = [h for h in HEADER if h not in ("Country", "Postal Code")]
    extract = lines(spark, "short", 1000).unionByName(lines(spark, "full", 1000)).unionByName(lines(spark, "tiny", 5))
    items = [("short", short), ("full", HEADER), ("tiny", short)]
    out = validation.excluded_deliveries(deliveries(spark, items), extract).collect()
    assert [(r.file_name, r.missing_fields, r.missing_count) for r in out] == [
        ("short", ["country", "postal_code"], 2),
    ]
