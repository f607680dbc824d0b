"""Physical plans: no Python in batch queries, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from tillroll.operators.diagnostics import COUNTED
from tillroll.operators.star import ADDRESS
from tillroll.plans import extract_queries as E
from tillroll.plans import warehouse_queries as W

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("query", [
    W.kpi_totals, W.monthly_trend, W.revenue_by_category, W.top_products, W.yoy_growth,
    W.region_by_year, W.category_share, W.filtered_kpi_totals, W.star_flat_view, W.check_foreign_key,
    W.check_domain, E.clean_sales,
    E.dropped_duplicate_lines, E.fact_orders, E.load_counts, E.unparseable_values,
])
def test_no_python_and_no_cartesian(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert not any(word in plan for word in FORBIDDEN), plan


def test_columns_are_pruned_at_the_scan(spark, sf001):
    text = formatted(W.kpi_totals(spark, sf001))
    assert "ReadSchema: struct<order_id:string,sales:double,profit:double>" in text, text


def test_dashboard_filters_reach_the_dimension_scans(spark, sf001):
    text = formatted(W.filtered_kpi_totals(spark, sf001))
    assert "In(category, [Electronics,Furniture])" in text
    assert "In(region, [North,West])" in text
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in text


def test_dedup_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(E.clean_sales(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_whole_lines_are_sorted_only_behind_the_shuffle(spark, sf0001):
    _, dealt, below = plan_of(E.clean_sales(spark, sf0001)).partition("REPARTITION_BY_COL")
    assert dealt and "Sort" not in below.partition("FileScan")[0]


def test_each_date_is_parsed_once_in_each_format(spark, sf0001):
    plan = E.month_completeness(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 8, plan


@pytest.mark.parametrize("query, columns", [(E.location_lookup_conflicts, ADDRESS), (E.load_counts, COUNTED)])
def test_only_needed_columns_are_staged(spark, sf0001, query, columns):
    staged = [f for f in query(spark, sf0001).inputFiles() if "clean_lines" in f]
    assert set(spark.read.parquet(staged[0]).columns) == set(columns)
