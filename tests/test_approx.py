"""The approximate distinct-order trend stays within its stated error of the exact count."""

from __future__ import annotations

from tests.compare import duck, sql_rows
from tillroll.plans import warehouse_queries as W
from tillroll.plans.warehouse_sql import APPROX_DISTINCT_ORDERS_BY_MONTH_EXACT_SQL


def test_within_five_percent_plus_one(spark, sf001):
    _, exact = sql_rows(duck(sf001), APPROX_DISTINCT_ORDERS_BY_MONTH_EXACT_SQL)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = {(r.order_year, r.order_month): (r.approx_orders, r.revenue)
           for r in W.approx_distinct_orders_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (approx, revenue) in got.items():
        n, rev = exact[k]
        assert abs(approx - n) <= 0.05 * n + 1, (k, approx, n)
        assert revenue == rev
