"""Monthly revenue of each sub-category and region a year ahead, and what last year's forecast would have been.

Single series of this kind are mostly noise, so each is forecast as its share of all revenue, spread over
the year as all revenue is. The fact is read once, for sums per series and month; the rest works on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import star_view
from tillroll.operators.star import Star
from tillroll.schema import MONEY_SQL

#: Years of history that shares and seasons are averaged over, fewer where there are fewer.
YEARS = 4
#: How much of the past yearly growth is expected to go on, as a power of it.
GROWTH_KEPT = 0.5
SERIES = ("sub_category", "region")


def monthly_revenue(star: Star) -> DataFrame:
    """Exact sales per sub-category, region and calendar month (its first day)."""
    dated = star.dim_date.filter(F.col("order_date").isNotNull())
    lines = star_view(Star(dated, None, star.dim_product, star.dim_location, star.fact_orders), ["dim_date", "dim_product", "dim_location"])
    return lines.groupBy(*SERIES, F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum(F.col("sales").cast("decimal(28,6)")), F.lit(0)).alias("revenue")
    )


def sales_forecast(star: Star, years: int = YEARS, growth_kept: float = GROWTH_KEPT) -> DataFrame:
    """Revenue and forecast of every series for the last twelve months on record and the twelve after them.

    The forecast of the last twelve months uses only earlier ones. ``revenue`` is 0 in a month
    without sales and null in the future. Without sales in the year before it, a forecast is 0.
    """
    sums = monthly_revenue(star)
    last, span = sums.agg(F.max("month")).scalar(), sums.agg(F.months_between(F.max("month"), F.min("month"))).scalar()
    # ``ahead`` is 0 for the forecast of the last twelve months and 1 for that of the next.
    both = F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    history = sums.select(
        *SERIES, F.col("revenue").cast("double").alias("revenue"), both, F.months_between(last, "month").cast("int").alias("age"),
    )
    # Year 1 is the last before the forecast. A year that the record covers in part counts only if it is the first.
    full = F.greatest(F.lit(1), F.least(F.lit(years), F.floor((span + 1) / 12).cast("int") - 1 + F.col("ahead")))
    history = history.select(
        *SERIES, "revenue", "ahead", (F.floor(F.col("age") / 12).cast("int") + F.col("ahead")).alias("year"),
        (11 - F.col("age") % 12).alias("place"), full.alias("years"),
    ).filter(F.col("year").between(1, F.col("years")))

    totals = history.groupBy("ahead", "year", "years").agg(F.sum("revenue").alias("total")).filter("total > 0")
    part = (F.col("revenue") / F.col("total")).alias("part")
    parts = history.join(F.broadcast(totals.select("ahead", "year", "total")), ["ahead", "year"]).select(*SERIES, "ahead", "year", "place", part)
    counted = totals.groupBy("ahead").agg(
        F.count(F.lit(1)).alias("counted"), F.max(F.when(F.col("year") == 1, F.col("total"))).alias("latest"),
        F.max_by("total", "year").alias("oldest"), F.max("year").alias("reach"),
    )
    growth = F.pow(F.col("latest") / F.col("oldest"), growth_kept / F.greatest(F.col("reach") - 1, F.lit(1)))
    levels = counted.select("ahead", (F.col("latest") * growth / F.col("counted") / F.col("counted")).alias("level"))
    shares = parts.groupBy("ahead", *SERIES).agg(F.sum("part").alias("share"))
    seasons = parts.groupBy("ahead", "place").agg(F.sum("part").alias("season"))

    months = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("place")
    grid = sums.select(*SERIES).distinct().select(*SERIES, both).select("*", months)
    month = F.add_months(last, F.col("ahead") * 12 + F.col("place") - 11).alias("month")
    found = (
        grid.select(*SERIES, "ahead", "place", month).join(sums, [*SERIES, "month"], "left")
        .join(shares, ["ahead", *SERIES], "left").join(F.broadcast(seasons), ["ahead", "place"], "left")
        .join(F.broadcast(levels), "ahead", "left")
    )
    revenue = F.when(F.col("ahead") == 0, F.coalesce("revenue", F.lit(0)).cast(MONEY_SQL))
    forecast = F.coalesce(F.col("share") * F.col("season") * F.col("level"), F.lit(0.0))
    return found.select(*SERIES, "month", revenue.alias("revenue"), forecast.alias("forecast"))
