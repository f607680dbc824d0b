"""Delivered lines over time: dates in mixed formats, months filling up, and products changing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents, half_away_ratio, round_cents_half_even, to_money
from tillroll.functions.parse import (
    parse_day_first, parse_decimal, parse_month_first, parse_short_year, parse_year_first,
)
from tillroll.functions.text import null_if_missing, standardize_label, strip_space
from tillroll.operators.cleaning import dedup_raw
from tillroll.schema import LINEAGE, MONEY_SQL
from tillroll.sinks.raw_zone import received_day

#: How feeds write dates, in the order in which formats are preferred.
DATE_FORMATS = {
    "day first": parse_day_first, "month first": parse_month_first,
    "year first": parse_year_first, "short year": parse_short_year,
}


def with_repaired_dates(lines: DataFrame) -> DataFrame:
    """Raw lines with ``_d``: order and ship date, read in the one format that suits both, and its name.

    A format suits a line if it reads each date that is there and the order is not later than its
    delivery. Of several, the one that puts the dates closest together is taken, since goods ship soon after
    they are ordered; then the first. Without any the dates are read day first and the name is null.
    Each date is parsed once in each format.
    """
    order, ship = F.col("_order"), F.col("_ship")
    texts = lines.withColumns({"_order": null_if_missing("order_date"), "_ship": null_if_missing("ship_date")})
    parsed = {f"{text}_{i}": parse(F.col(text)) for i, parse in enumerate(DATE_FORMATS.values()) for text in ("_order", "_ship")}
    readings = []
    for place, name in enumerate(DATE_FORMATS):
        ordered, shipped = F.col(f"_order_{place}"), F.col(f"_ship_{place}")
        suits = (order.isNull() | (ordered <= received_day())) & (ship.isNull() | shipped.isNotNull())
        apart = F.coalesce(F.abs(F.datediff(shipped, ordered)), F.lit(0))
        reading = F.struct(
            apart.alias("apart"), F.lit(place).alias("place"), ordered.alias("order_date"), shipped.alias("ship_date"),
            F.lit(name).alias("date_format"),
        )
        readings.append(F.when(F.coalesce(suits, F.lit(False)) & (order.isNotNull() | ship.isNotNull()), reading))
    plain = F.struct(
        F.lit(0).alias("apart"), F.lit(0).alias("place"), F.col("_order_0").alias("order_date"),
        F.col("_ship_0").alias("ship_date"), F.lit(None).cast("string").alias("date_format"),
    )
    repaired = texts.withColumns(parsed).withColumn("_d", F.coalesce(F.array_min(F.array(*readings)), plain))
    return repaired.drop("_order", "_ship", *parsed)


def mixed_date_repair(extract: DataFrame) -> DataFrame:
    """The dates of every line as :func:`with_repaired_dates` reads them."""
    return with_repaired_dates(extract).select(*LINEAGE, "_d.order_date", "_d.ship_date", "_d.date_format")


def month_completeness(extract: DataFrame) -> DataFrame:
    """How much of each order month's revenue had arrived by each day that brought some of it.

    Lines are deduplicated and their dates repaired. The running sums go over one row per month and day.
    """
    sales = to_money(round_cents_half_even(parse_decimal("sales")))
    lines = with_repaired_dates(dedup_raw(extract)).select(
        F.trunc("_d.order_date", "month").alias("order_month"), received_day().alias("received_on"), sales.alias("_sales")
    )
    # Lines without a month are one group each day, dropped once counted: a filter on the lines would repair every date twice.
    days = lines.groupBy("order_month", "received_on").agg(F.count("order_month").alias("lines"), F.sum("_sales").alias("_sales"))
    days = days.filter("lines > 0")
    month = Window.partitionBy("order_month")
    so_far = F.sum("_sales").over(month.orderBy("received_on").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumns({"_so_far": so_far, "_all": F.sum("_sales").over(month)}).select(
        "order_month", "received_on", "lines", F.col("_sales").cast(MONEY_SQL).alias("revenue"),
        F.col("_so_far").cast(MONEY_SQL).alias("revenue_so_far"),
        half_away_ratio(cents(F.col("_so_far")), cents(F.col("_all")), 100).alias("complete_pct"),
    )


def _one_space(c: Column) -> Column:
    """Each run of white space, of any kind, as one space."""
    return F.regexp_replace(strip_space(c), r"(?U)[\s\x1c-\x1f]+", " ")


def product_history(extract: DataFrame) -> DataFrame:
    """Every version of a product's name and categories, with the time from and up to which it held.

    A delivery time's last value that is present counts, for each attribute by itself; a missing one changes
    nothing. Lines are first reduced to one row per product and delivery time, so a product on very many
    lines is a short history.
    """
    values = {
        "product_name": _one_space(null_if_missing("product_name")),
        "category": _one_space(standardize_label("category")), "sub_category": _one_space(standardize_label("sub_category")),
    }
    lines = extract.select(*LINEAGE, null_if_missing("product_id").alias("product_id"), *(c.alias(n) for n, c in values.items()))
    times = lines.filter(F.col("product_id").isNotNull()).groupBy("product_id", "received_at").agg(*(
        F.max(F.when(F.col(n).isNotNull(), F.struct("file_name", "line_no", n)))[n].alias(n) for n in values
    ))
    history = Window.partitionBy("product_id").orderBy("received_at")
    states = times.select("product_id", "received_at", *(F.last(n, ignorenulls=True).over(history).alias(n) for n in values))
    state = F.struct(*values)
    changed = states.withColumn("_before", F.lag(state).over(history)).filter(~state.eqNullSafe(F.col("_before")))
    return changed.select(
        "product_id", F.row_number().over(history).alias("version"), *values, F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(history).alias("valid_to"),
    )
