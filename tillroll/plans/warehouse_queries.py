"""Dashboard reports and integrity audits over a stored warehouse.

The warehouse is the five ``wh_`` tables of a folder. The filtered views bind
the dashboard filters they were defined with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audits, forecasting, reports, sales_analysis
from tillroll.operators.reports import DashboardFilter
from tillroll.sources.tables import read_warehouse, warehouse_names

# Saved dashboard views: the filter settings each one is defined with.
KPI_VIEW_FILTER = DashboardFilter(
    start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31),
    categories=("Electronics", "Furniture"), regions=("North", "West"),
)
TREND_VIEW_FILTER = DashboardFilter(
    start=dt.date(2023, 7, 1), end=dt.date(2025, 6, 30), segments=("Corporate", "Public Sector"),
)
REGION_VIEW_FILTER = DashboardFilter(
    start=dt.date(2022, 1, 1), end=dt.date(2022, 12, 31), categories=("Stationery",),
)


def _wh(spark: SparkSession, base_dir: str):
    return read_warehouse(spark, base_dir)


def kpi_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_totals(_wh(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_trend(_wh(spark, base_dir))


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_category(_wh(spark, base_dir))


def top_sub_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_sub_categories(_wh(spark, base_dir))


def revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_region(_wh(spark, base_dir))


def segment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_breakdown(_wh(spark, base_dir))


def yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.yoy_growth(_wh(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_products(_wh(spark, base_dir))


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_share(_wh(spark, base_dir))


def region_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.region_by_year(_wh(spark, base_dir))


def quarterly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quarterly_seasonality(_wh(spark, base_dir))


def loss_making_sub_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.loss_making_sub_categories(_wh(spark, base_dir))


def approx_distinct_orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_orders_by_month(_wh(spark, base_dir))


def star_flat_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.star_flat_view(_wh(spark, base_dir))


def filtered_kpi_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_totals(_wh(spark, base_dir), KPI_VIEW_FILTER)


def filtered_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_trend(_wh(spark, base_dir), TREND_VIEW_FILTER)


def filtered_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_region(_wh(spark, base_dir), REGION_VIEW_FILTER)


def _audit(spark: SparkSession, base_dir: str, check) -> DataFrame:
    return check(_wh(spark, base_dir).tables(), warehouse_names())


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, audits.check_not_null)


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, audits.check_primary_key)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, audits.check_unique)


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, audits.check_foreign_key)


def check_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, audits.check_domain)


def ship_mode_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.ship_mode_performance(_wh(spark, base_dir))


def customer_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_concentration(_wh(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_analysis.products_bought_together(_wh(spark, base_dir))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_analysis.customer_retention(_wh(spark, base_dir))


def discount_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_analysis.discount_profitability(_wh(spark, base_dir))


def sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per sub-category and region with its forecast, last year's and next year's."""
    return forecasting.sales_forecast(_wh(spark, base_dir))
