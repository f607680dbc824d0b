"""Dashboard reports over a star.

Every report is an inner join of the fact to the dimensions it groups by (and
to those a dashboard filter restricts), followed by one aggregation. Money is
summed exactly as ``decimal``; ratios are rounded half away from zero with the
exact integer helper, so the result does not depend on partitioning. Only the
dimensions a report uses are joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import half_away_ratio, millionths
from tillroll.operators.star import Star
from tillroll.schema import MONEY_SQL

DIM_OF = {
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_location": "location_key",
}


@dataclass(frozen=True)
class DashboardFilter:
    """Dashboard filters. Bounds are inclusive, filters are ANDed, ``None`` means all."""

    start: dt.date | None = None
    end: dt.date | None = None
    categories: Sequence[str] | None = None
    regions: Sequence[str] | None = None
    segments: Sequence[str] | None = None

    def dims(self) -> set[str]:
        used = set()
        if self.start is not None or self.end is not None:
            used.add("dim_date")
        if self.categories is not None:
            used.add("dim_product")
        if self.regions is not None:
            used.add("dim_location")
        if self.segments is not None:
            used.add("dim_customer")
        return used

    def restrict(self, name: str, dim: DataFrame) -> DataFrame:
        if name == "dim_date":
            if self.start is not None:
                dim = dim.filter(F.col("order_date") >= F.lit(self.start))
            if self.end is not None:
                dim = dim.filter(F.col("order_date") <= F.lit(self.end))
        elif name == "dim_product" and self.categories is not None:
            dim = dim.filter(F.col("category").isin(*self.categories))
        elif name == "dim_location" and self.regions is not None:
            dim = dim.filter(F.col("region").isin(*self.regions))
        elif name == "dim_customer" and self.segments is not None:
            dim = dim.filter(F.col("segment").isin(*self.segments))
        return dim


NO_FILTER = DashboardFilter()


def star_view(star: Star, dims: Iterable[str], flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """The fact inner-joined once to each needed dimension, filters applied to the dimensions.

    A fact row appears once per combination of matching dimension rows; null or
    unmatched keys drop out.
    """
    tables = star.tables()
    view = star.fact_orders
    for name in sorted(set(dims) | flt.dims()):
        key = DIM_OF[name]
        dim = flt.restrict(name, tables[name])
        attrs = [c for c in dim.columns if c != key]
        view = view.join(dim.select(key, *attrs), key, "inner")
    return view


# Measures -------------------------------------------------------------------

def _sum(c: str) -> Column:
    """The exact sum of the stored values; ratios, ranks and signs are taken before it is rounded."""
    return F.sum(F.col(c).cast("decimal(28,6)"))


def _out(c: Column) -> Column:
    """A sum rounded half away from zero to cents."""
    return c.cast(MONEY_SQL)


def _margin(profit: Column, sales: Column) -> Column:
    return half_away_ratio(millionths(profit), millionths(sales), 100)


def _summed(view: DataFrame, by: Sequence[str], distinct_orders: bool = True) -> DataFrame:
    aggs = [_sum("sales").alias("_s"), _sum("profit").alias("_p")]
    if distinct_orders:
        aggs.append(F.count_distinct("order_id").alias("_o"))
    return view.groupBy(*by).agg(*aggs)


# Reports over the whole fact -------------------------------------------------

def kpi_totals(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """One row: total revenue and profit, distinct orders, mean line value and margin."""
    view = star_view(star, (), flt)
    agg = view.agg(
        _sum("sales").alias("_s"),
        _sum("profit").alias("_p"),
        F.count_distinct("order_id").alias("_o"),
        F.count("sales").alias("_n"),
    )
    return agg.select(
        _out(F.col("_s")).alias("total_revenue"),
        _out(F.col("_p")).alias("total_profit"),
        F.col("_o").cast("bigint").alias("total_orders"),
        half_away_ratio(millionths(F.col("_s")), F.col("_n") * 1_000_000, 1).alias("avg_order_value"),
        _margin(F.col("_p"), F.col("_s")).alias("overall_margin_pct"),
    )


def monthly_trend(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Revenue, profit and distinct orders per calendar month, oldest first."""
    by = ["order_year", "order_month", "order_month_name"]
    agg = _summed(star_view(star, ["dim_date"], flt), by)
    return agg.select(
        *by,
        _out(F.col("_s")).alias("monthly_revenue"),
        _out(F.col("_p")).alias("monthly_profit"),
        F.col("_o").cast("bigint").alias("monthly_orders"),
    ).orderBy(F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first())


def _by_revenue(agg: DataFrame, key: str) -> DataFrame:
    return agg.orderBy(F.col("_s").desc_nulls_last(), F.col(key).asc_nulls_first())


def revenue_by_category(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Revenue, profit, margin and distinct orders per category, highest revenue first."""
    agg = _summed(star_view(star, ["dim_product"], flt), ["category"])
    return _by_revenue(agg, "category").select(
        "category",
        _out(F.col("_s")).alias("revenue"),
        _out(F.col("_p")).alias("profit"),
        _margin(F.col("_p"), F.col("_s")).alias("margin_pct"),
        F.col("_o").cast("bigint").alias("orders"),
    )


def revenue_by_region(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Revenue, profit, margin and distinct orders per region, highest revenue first."""
    agg = _summed(star_view(star, ["dim_location"], flt), ["region"])
    return _by_revenue(agg, "region").select(
        "region",
        _out(F.col("_s")).alias("revenue"),
        _out(F.col("_p")).alias("profit"),
        _margin(F.col("_p"), F.col("_s")).alias("margin_pct"),
        F.col("_o").cast("bigint").alias("orders"),
    )


def segment_breakdown(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Revenue, distinct orders and margin per customer segment, highest revenue first."""
    agg = _summed(star_view(star, ["dim_customer"], flt), ["segment"])
    return _by_revenue(agg, "segment").select(
        "segment",
        _out(F.col("_s")).alias("revenue"),
        F.col("_o").cast("bigint").alias("orders"),
        _margin(F.col("_p"), F.col("_s")).alias("margin_pct"),
    )


def _top(agg: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    order = [F.col(measure).desc_nulls_last(), *(F.col(c).asc_nulls_first() for c in keys)]
    return agg.orderBy(*order).limit(k)


def top_sub_categories(star: Star, k: int = 10, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """The ``k`` (sub_category, category) pairs with the highest revenue."""
    keys = ["sub_category", "category"]
    agg = _summed(star_view(star, ["dim_product"], flt), keys, distinct_orders=False)
    return _top(agg, "_s", keys, k).select(
        *keys, _out(F.col("_s")).alias("revenue"), _out(F.col("_p")).alias("profit")
    )


def top_products(star: Star, k: int = 10, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """The ``k`` most profitable (product_name, category) groups, with their revenue."""
    keys = ["product_name", "category"]
    agg = _summed(star_view(star, ["dim_product"], flt), keys, distinct_orders=False)
    return _top(agg, "_p", keys, k).select(
        *keys, _out(F.col("_p")).alias("total_profit"), _out(F.col("_s")).alias("total_revenue")
    )


def yoy_growth(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Annual revenue and percentage change on the previous year present.

    The lag runs over the aggregated years (one row per year), so the
    unpartitioned window sees only a handful of rows.
    """
    agg = star_view(star, ["dim_date"], flt).groupBy("order_year").agg(_sum("sales").alias("_s"))
    order = F.col("order_year").asc_nulls_first()
    prev = F.lag("_s").over(Window.orderBy(order))
    return agg.select(
        "order_year",
        _out(F.col("_s")).alias("annual_revenue"),
        half_away_ratio(millionths(F.col("_s") - prev), millionths(prev), 100).alias("yoy_growth_pct"),
    ).orderBy(order)


def category_share(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Each category's percentage of the revenue of all joined rows.

    The total is a window over the aggregated categories, one row each.
    """
    agg = star_view(star, ["dim_product"], flt).groupBy("category").agg(_sum("sales").alias("_s"))
    total = F.sum("_s").over(Window.partitionBy())
    return agg.select(
        "category",
        _out(F.col("_s")).alias("revenue"),
        half_away_ratio(millionths(F.col("_s")), millionths(total), 100).alias("share_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


def region_by_year(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Regions ranked by revenue within each order year; ties share a rank."""
    agg = star_view(star, ["dim_date", "dim_location"], flt).groupBy("order_year", "region").agg(
        _sum("sales").alias("_s")
    )
    w = Window.partitionBy("order_year").orderBy(F.col("_s").desc_nulls_last())
    return agg.select(
        "order_year",
        "region",
        _out(F.col("_s")).alias("revenue"),
        F.rank().over(w).cast("int").alias("revenue_rank"),
    ).orderBy(F.col("order_year").asc_nulls_first(), "revenue_rank", F.col("region").asc_nulls_first())


def quarterly_seasonality(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Revenue by order quarter and category, all years together."""
    agg = star_view(star, ["dim_date", "dim_product"], flt).groupBy("order_quarter", "category").agg(
        _sum("sales").alias("_s")
    )
    return agg.select(
        "order_quarter", "category", _out(F.col("_s")).alias("revenue")
    ).orderBy(F.col("order_quarter").asc_nulls_first(), F.col("category").asc_nulls_first())


def loss_making_sub_categories(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Sub-categories whose total profit is negative."""
    keys = ["sub_category", "category"]
    agg = _summed(star_view(star, ["dim_product"], flt), keys, distinct_orders=False)
    return agg.filter(F.col("_p") < 0).select(
        *keys,
        _out(F.col("_s")).alias("revenue"),
        _out(F.col("_p")).alias("profit"),
        _margin(F.col("_p"), F.col("_s")).alias("margin_pct"),
    ).orderBy(F.col("profit").asc(), *keys)


def approx_distinct_orders_by_month(
    star: Star, rsd: float = 0.01, flt: DashboardFilter = NO_FILTER
) -> DataFrame:
    """Estimated distinct orders per month (HyperLogLog++), with exact revenue.

    With ``rsd=0.01`` the standard error is 1%, well inside a 5% tolerance.
    """
    agg = star_view(star, ["dim_date"], flt).groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("order_id", rsd).alias("_o"), _sum("sales").alias("_s")
    )
    return agg.select(
        "order_year",
        "order_month",
        F.col("_o").cast("bigint").alias("approx_orders"),
        _out(F.col("_s")).alias("revenue"),
    ).orderBy(F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first())


def star_flat_view(star: Star) -> DataFrame:
    """Every fact row joined to its four dimensions, for ad hoc analysis."""
    view = star_view(star, ["dim_date", "dim_customer", "dim_product", "dim_location"])
    return view.select(
        "fact_id", "order_id", "date_key", "customer_key", "product_key", "location_key",
        "ship_mode", "sales", "quantity", "discount", "profit", "profit_margin", "days_to_ship",
        "order_date", "order_year", "order_month", "order_month_name", "order_quarter",
        "customer_id", "customer_name", "segment", "product_id", "product_name", "category",
        "sub_category", "country", "city", "state", "postal_code", "region",
    )


# The eight reports the dashboard refreshes, by name.
DASHBOARD_REPORTS = {
    "kpi_totals": kpi_totals,
    "monthly_trend": monthly_trend,
    "revenue_by_category": revenue_by_category,
    "top_sub_categories": top_sub_categories,
    "revenue_by_region": revenue_by_region,
    "segment_breakdown": segment_breakdown,
    "yoy_growth": yoy_growth,
    "top_products": top_products,
}


def ship_mode_performance(star: Star, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """Lines, distinct orders, revenue and days-to-ship statistics per ship mode.

    ``negative_days_lines`` counts lines shipped before they were ordered, a
    data-quality signal; the mean covers lines with a known number of days.
    """
    view = star_view(star, (), flt)
    days = F.col("days_to_ship")
    agg = view.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct("order_id").alias("_o"),
        _sum("sales").alias("_s"),
        F.sum(days).alias("_d"),
        F.count(days).alias("_n"),
        F.min(days).alias("_min"),
        F.max(days).alias("_max"),
        F.count_if(days < 0).alias("_neg"),
    )
    return agg.select(
        "ship_mode",
        F.col("_lines").cast("bigint").alias("lines"),
        F.col("_o").cast("bigint").alias("orders"),
        _out(F.col("_s")).alias("revenue"),
        half_away_ratio(F.col("_d"), F.col("_n"), 1).alias("avg_days_to_ship"),
        F.col("_min").cast("int").alias("min_days_to_ship"),
        F.col("_max").cast("int").alias("max_days_to_ship"),
        F.col("_neg").cast("bigint").alias("negative_days_lines"),
    ).orderBy(F.col("lines").desc(), F.col("ship_mode").asc_nulls_first())


def customer_concentration(star: Star, k: int = 10, flt: DashboardFilter = NO_FILTER) -> DataFrame:
    """The ``k`` customers (by id) with the most revenue, their share and the running share.

    Shares are of the revenue of all fact rows joined to a customer. The
    totals and the running sum are windows over at most ``k`` rows.
    """
    view = star_view(star, ["dim_customer"], flt)
    per_customer = view.groupBy("customer_id").agg(_sum("sales").alias("_s"))
    total = per_customer.agg(F.sum("_s").alias("_t"))
    order = [F.col("_s").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    top = per_customer.orderBy(*order).limit(k)
    ranked = top.unionByName(
        total.select(F.lit(None).cast("string").alias("customer_id"), F.col("_t").alias("_s")).withColumn("_total_row", F.lit(True)),
        allowMissingColumns=True,
    )
    whole = Window.partitionBy()
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_total = ranked.select(
        "customer_id", "_s", F.coalesce(F.col("_total_row"), F.lit(False)).alias("_is_total"),
        F.max(F.when(F.col("_total_row"), F.col("_s"))).over(whole).alias("_t"),
    ).filter(~F.col("_is_total"))
    return with_total.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("revenue_rank"),
        "customer_id",
        _out(F.col("_s")).alias("revenue"),
        half_away_ratio(millionths(F.col("_s")), millionths(F.col("_t")), 100).alias("share_pct"),
        half_away_ratio(millionths(F.sum("_s").over(running)), millionths(F.col("_t")), 100).alias("cumulative_share_pct"),
    ).orderBy("revenue_rank")
