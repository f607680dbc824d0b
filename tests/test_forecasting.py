"""Revenue forecasts: exact on regular sales, better than last year's figures on the given ones."""

import datetime as dt

import pytest

from tests.compare import assert_same, duck
from tests.stars import day, line, star
from tillroll.operators import forecasting
from tillroll.plans import warehouse_queries
from tillroll.plans.warehouse_sql import FORECAST_REVENUE_SQL

PRODUCTS = [(1, "P1", "Pen", "Office", "Pens"), (2, "P2", "Desk", "Office", "Desks")]
#: Sales of each calendar month, equal in all years.
SEASON = [float(10 * m) for m in range(1, 13)]


def _regular(spark, months, extra=()):
    """Pens sell by season and desks three times as much, from January 2020 on."""
    dates = [day(i, 2020 + i // 12, i % 12 + 1, 15) for i in range(months)]
    fact = [line(2 * i + p, date=i, product=p, sales=SEASON[i % 12] * (1, 3)[p - 1]) for i in range(months) for p in (1, 2)]
    return star(spark, fact + list(extra), dates=[*dates, day(99, None)], products=PRODUCTS)


@pytest.mark.parametrize("months", [24, 40, 80])
def test_regular_sales_are_forecast_exactly(spark, months):
    ignored = [line(900, date=99, sales=1e6), line(901, date=None, sales=1e6), line(902, date=3, product=7, sales=1e6), line(903, date=3, sales=None)]
    rows = forecasting.sales_forecast(_regular(spark, months, ignored)).collect()
    assert len(rows) == 2 * 24
    last = max(r.month for r in rows if r.revenue is not None)
    assert last == dt.date(2020 + (months - 1) // 12, (months - 1) % 12 + 1, 1)
    for r in rows:
        assert r.forecast == pytest.approx(SEASON[r.month.month - 1] * (3 if r.sub_category == "Desks" else 1))
        assert (r.revenue is None) if r.month > last else float(r.revenue) == pytest.approx(r.forecast)


def test_short_and_empty_records(spark):
    rows = forecasting.sales_forecast(_regular(spark, 3)).collect()
    past = [r for r in rows if r.revenue is not None]
    assert len(rows) == 48 and len(past) == 24 and {r.forecast for r in past} == {0.0}
    assert sum(r.forecast for r in rows) == pytest.approx(4 * 60)
    assert forecasting.sales_forecast(_regular(spark, 0)).collect() == []


def test_past_forecast_ignores_the_year_it_is_for(spark):
    plain, changed = (
        {(r.sub_category, r.month): r.forecast for r in forecasting.sales_forecast(_regular(spark, 36, extra)).collect() if r.revenue is not None}
        for extra in ((), [line(900, date=30, sales=1e6)])
    )
    assert plain == pytest.approx(changed)


def test_beats_last_years_figures(spark, sf001):
    found = warehouse_queries.sales_forecast(spark, sf001)
    con = duck(sf001)
    assert_same(found.drop("forecast"), con, FORECAST_REVENUE_SQL)
    before = {tuple(r)[:3]: float(r.revenue) for r in forecasting.monthly_revenue(warehouse_queries._wh(spark, sf001)).collect()}
    past = [r for r in found.collect() if r.revenue is not None]
    error = sum(abs(r.forecast - float(r.revenue)) for r in past)
    repeated = sum(abs(before.get((r.sub_category, r.region, r.month.replace(year=r.month.year - 1)), 0) - float(r.revenue)) for r in past)
    assert error < 0.9 * repeated
