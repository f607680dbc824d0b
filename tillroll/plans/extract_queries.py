"""Queries over the delivered extract: typed reading, cleaning rules, the built star.

Each function takes a session and the folder holding ``order_extract.parquet``
and returns a DataFrame over the whole extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, corrections, diagnostics, history, reports
from tillroll.operators.star import (
    ADDRESS,
    Star,
    build_dim_customer,
    build_dim_date,
    build_dim_location,
    build_dim_product,
    build_star,
)
from tillroll.schema import LABELS, LINEAGE, MONEY
from tillroll.session import run_dir
from tillroll.sinks.staging import stage
from tillroll.sources.tables import read_extract


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.prepare_lines(read_extract(spark, base_dir))


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_sales(read_extract(spark, base_dir))


def _staged_lines(spark: SparkSession, base_dir: str, columns: Sequence[str] = cleaning.CLEAN_COLUMNS) -> DataFrame:
    """Cleaned, deduplicated lines, staged once in a run folder with the ``columns`` that are needed.

    The dimensions and the fact each read the staged table, so the extract is
    deduplicated and cleaned once however many tables are built from it. Fields that no column
    needs are neither read nor shuffled.
    """
    lines = cleaning.clean_lines(read_extract(spark, base_dir)).select(*columns)
    return stage(lines, f"{run_dir(spark, 'star')}/clean_lines")


def built_star(spark: SparkSession, base_dir: str) -> Star:
    """The star built from the whole extract."""
    return build_star(_staged_lines(spark, base_dir))[0]


def extract_typed_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with null tokens as null and the numeric fields typed."""
    return cleaning.typed_read(read_extract(spark, base_dir))


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and ship dates of every line, read day first."""
    return _lines(spark, base_dir).select(*LINEAGE, "order_date", "ship_date")


def days_to_ship(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from order to shipment of every line."""
    return _lines(spark, base_dir).select(*LINEAGE, "days_to_ship")


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month, month name and quarter of every line's order date."""
    return _lines(spark, base_dir).select(
        *LINEAGE, "order_year", "order_month", "order_month_name", "order_quarter"
    )


def standardize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five label columns of every line, trimmed and title-cased."""
    return _lines(spark, base_dir).select(*LINEAGE, *LABELS)


def round_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, discount and profit of every line rounded to cents (binary, half to even)."""
    return _lines(spark, base_dir).select(*LINEAGE, *MONEY)


def profit_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit as a percentage of sales for every line."""
    return _lines(spark, base_dir).select(*LINEAGE, "profit_margin")


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned lines, first line per order and product."""
    return _clean(spark, base_dir)


def dedup_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lineage and keys of the first line per order and product."""
    return cleaning.dedup_keys(read_extract(spark, base_dir))


def dropped_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped by deduplication with the line kept in their place."""
    return diagnostics.dropped_duplicate_lines(read_extract(spark, base_dir))


def unparseable_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present dates and numbers that fail to parse, for review."""
    return diagnostics.unparseable_values(read_extract(spark, base_dir))


def parse_failure_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and unparseable counts per parsed field."""
    return diagnostics.parse_failure_counts(read_extract(spark, base_dir))


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dim_customer(_clean(spark, base_dir))


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dim_product(_clean(spark, base_dir))


def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dim_location(_clean(spark, base_dir))


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_dim_date(_clean(spark, base_dir))


def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return built_star(spark, base_dir).fact_orders


def load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, duplicates removed, dimension sizes, fact rows and parse failures."""
    return diagnostics.load_counts(read_extract(spark, base_dir), _staged_lines(spark, base_dir, diagnostics.COUNTED))


def location_lookup_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses that match several location rows and so multiply fact rows."""
    clean = _staged_lines(spark, base_dir, ADDRESS)
    return diagnostics.location_lookup_conflicts(clean, clean.select(*ADDRESS).distinct())


def extract_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by category straight from the extract, through the built star."""
    return reports.revenue_by_category(built_star(spark, base_dir))


def extract_kpi_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures straight from the extract, through the built fact."""
    return reports.kpi_totals(built_star(spark, base_dir))


def correction_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue and profit by the first and by the last version of each order line."""
    return corrections.correction_impact(read_extract(spark, base_dir))


def mixed_date_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates of every line, whichever of the known formats its feed uses."""
    return history.mixed_date_repair(read_extract(spark, base_dir))


def month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's revenue grows with the deliveries that arrive later."""
    return history.month_completeness(read_extract(spark, base_dir))


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of each product's name and categories."""
    return history.product_history(read_extract(spark, base_dir))
