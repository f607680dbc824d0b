"""Reference SQL (DuckDB) for the reports and audits over the stored warehouse."""

from __future__ import annotations

from tillroll.plans.sql_parts import margin, mean, out, ratio, cents
from tillroll.schema import DECIMAL_BOUND, FOREIGN_KEYS, INT_RANGE, MAX_LENGTH, NULLABLE, STAR_TABLES, UNIQUE_KEYS

_F = "(SELECT *, CAST(sales AS DECIMAL(18,2)) AS s, CAST(profit AS DECIMAL(18,2)) AS p FROM wh_fact_orders)"

KPI_TOTALS_SQL = f"""
SELECT {out("sum(s)")} AS total_revenue, {out("sum(p)")} AS total_profit,
  count(DISTINCT order_id) AS total_orders, {mean("sum(s)", "count(s)")} AS avg_order_value,
  {margin("sum(p)", "sum(s)")} AS overall_margin_pct
FROM {_F}"""

MONTHLY_TREND_SQL = f"""
SELECT order_year, order_month, order_month_name, {out("sum(s)")} AS monthly_revenue,
  {out("sum(p)")} AS monthly_profit, count(DISTINCT order_id) AS monthly_orders
FROM {_F} f JOIN wh_dim_date USING (date_key)
GROUP BY ALL ORDER BY order_year NULLS FIRST, order_month NULLS FIRST"""


def _by(dim: str, key: str, group: str) -> str:
    return f"""
SELECT {group}, {out("sum(s)")} AS revenue, {out("sum(p)")} AS profit,
  {margin("sum(p)", "sum(s)")} AS margin_pct, count(DISTINCT order_id) AS orders
FROM {_F} f JOIN {dim} USING ({key}) GROUP BY {group} ORDER BY sum(s) DESC NULLS LAST"""


REVENUE_BY_CATEGORY_SQL = _by("wh_dim_product", "product_key", "category")
REVENUE_BY_REGION_SQL = _by("wh_dim_location", "location_key", "region")

SEGMENT_BREAKDOWN_SQL = f"""
SELECT segment, {out("sum(s)")} AS revenue, count(DISTINCT order_id) AS orders,
  {margin("sum(p)", "sum(s)")} AS margin_pct
FROM {_F} f JOIN wh_dim_customer USING (customer_key) GROUP BY segment ORDER BY sum(s) DESC NULLS LAST"""

TOP_SUB_CATEGORIES_SQL = f"""
SELECT sub_category, category, {out("sum(s)")} AS revenue, {out("sum(p)")} AS profit
FROM {_F} f JOIN wh_dim_product USING (product_key) GROUP BY sub_category, category
ORDER BY sum(s) DESC NULLS LAST, sub_category NULLS FIRST, category NULLS FIRST LIMIT 10"""

TOP_PRODUCTS_SQL = f"""
SELECT product_name, category, {out("sum(p)")} AS total_profit, {out("sum(s)")} AS total_revenue
FROM {_F} f JOIN wh_dim_product USING (product_key) GROUP BY product_name, category
ORDER BY sum(p) DESC NULLS LAST, product_name NULLS FIRST, category NULLS FIRST LIMIT 10"""

YOY_GROWTH_SQL = f"""
WITH y AS (SELECT order_year, sum(s) AS cur FROM {_F} f JOIN wh_dim_date USING (date_key) GROUP BY order_year),
l AS (SELECT order_year, cur, lag(cur) OVER (ORDER BY order_year ASC NULLS FIRST) AS prev FROM y)
SELECT order_year, {out("cur")} AS annual_revenue, {ratio(cents("cur - prev"), cents("prev"), 100)} AS yoy_growth_pct
FROM l ORDER BY order_year NULLS FIRST"""

CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT category, sum(s) AS rev FROM {_F} f JOIN wh_dim_product USING (product_key) GROUP BY category)
SELECT category, {out("rev")} AS revenue, {ratio(cents("rev"), cents("(SELECT sum(rev) FROM c)"), 100)} AS share_pct
FROM c ORDER BY rev DESC NULLS LAST"""

REGION_BY_YEAR_SQL = f"""
WITH r AS (SELECT order_year, region, sum(s) AS rev FROM {_F} f JOIN wh_dim_date USING (date_key)
  JOIN wh_dim_location USING (location_key) GROUP BY order_year, region)
SELECT order_year, region, {out("rev")} AS revenue,
  CAST(rank() OVER (PARTITION BY order_year ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM r ORDER BY order_year NULLS FIRST, revenue_rank"""

QUARTERLY_SEASONALITY_SQL = f"""
SELECT order_quarter, category, {out("sum(s)")} AS revenue
FROM {_F} f JOIN wh_dim_date USING (date_key) JOIN wh_dim_product USING (product_key)
GROUP BY order_quarter, category ORDER BY order_quarter NULLS FIRST, category NULLS FIRST"""

LOSS_MAKING_SUB_CATEGORIES_SQL = f"""
SELECT sub_category, category, {out("sum(s)")} AS revenue, {out("sum(p)")} AS profit,
  {margin("sum(p)", "sum(s)")} AS margin_pct
FROM {_F} f JOIN wh_dim_product USING (product_key) GROUP BY sub_category, category HAVING sum(p) < 0"""

APPROX_DISTINCT_ORDERS_BY_MONTH_EXACT_SQL = f"""
SELECT order_year, order_month, count(DISTINCT order_id) AS approx_orders, {out("sum(s)")} AS revenue
FROM {_F} f JOIN wh_dim_date USING (date_key) GROUP BY order_year, order_month"""

FILTERED_KPI_TOTALS_SQL = f"""
SELECT {out("sum(s)")} AS total_revenue, {out("sum(p)")} AS total_profit,
  count(DISTINCT order_id) AS total_orders, {mean("sum(s)", "count(s)")} AS avg_order_value,
  {margin("sum(p)", "sum(s)")} AS overall_margin_pct
FROM {_F} f
JOIN (SELECT * FROM wh_dim_date WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') USING (date_key)
JOIN (SELECT * FROM wh_dim_product WHERE category IN ('Electronics', 'Furniture')) USING (product_key)
JOIN (SELECT * FROM wh_dim_location WHERE region IN ('North', 'West')) USING (location_key)"""

FILTERED_MONTHLY_TREND_SQL = f"""
SELECT order_year, order_month, order_month_name, {out("sum(s)")} AS monthly_revenue,
  {out("sum(p)")} AS monthly_profit, count(DISTINCT order_id) AS monthly_orders
FROM {_F} f
JOIN (SELECT * FROM wh_dim_date WHERE order_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30') USING (date_key)
JOIN (SELECT * FROM wh_dim_customer WHERE segment IN ('Corporate', 'Public Sector')) USING (customer_key)
GROUP BY ALL ORDER BY order_year, order_month"""

FILTERED_REVENUE_BY_REGION_SQL = f"""
SELECT region, {out("sum(s)")} AS revenue, {out("sum(p)")} AS profit,
  {margin("sum(p)", "sum(s)")} AS margin_pct, count(DISTINCT order_id) AS orders
FROM {_F} f
JOIN (SELECT * FROM wh_dim_date WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31') USING (date_key)
JOIN (SELECT * FROM wh_dim_product WHERE category IN ('Stationery')) USING (product_key)
JOIN wh_dim_location USING (location_key)
GROUP BY region ORDER BY sum(s) DESC NULLS LAST"""

STAR_FLAT_VIEW_SQL = """
SELECT f.fact_id, f.order_id, f.date_key, f.customer_key, f.product_key, f.location_key, f.ship_mode,
  f.sales, f.quantity, f.discount, f.profit, f.profit_margin, f.days_to_ship,
  d.order_date, d.order_year, d.order_month, d.order_month_name, d.order_quarter,
  c.customer_id, c.customer_name, c.segment, p.product_id, p.product_name, p.category, p.sub_category,
  l.country, l.city, l.state, l.postal_code, l.region
FROM wh_fact_orders f JOIN wh_dim_date d USING (date_key) JOIN wh_dim_customer c USING (customer_key)
JOIN wh_dim_product p USING (product_key) JOIN wh_dim_location l USING (location_key)"""


def _null_test(table: str, col: str, floating: bool) -> str:
    doubles = {"sales", "discount", "profit", "profit_margin"}
    if floating and table.endswith("fact_orders") and col in doubles:
        return f"({col} IS NULL OR isnan({col}))"
    return f"{col} IS NULL"


def audit_sql(prefix: str, fact_has_id: bool = True, floating: bool = True) -> dict[str, str]:
    """The five audit queries over tables named ``prefix + name`` (or given ``tables`` SQL)."""
    src = {n: prefix + n for n in STAR_TABLES}

    def cols(n):
        return [c for c in STAR_TABLES[n] if fact_has_id or c != "fact_id"]

    not_null = " UNION ALL ".join(
        f"SELECT '{prefix}{n}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {_null_test(n, c, floating)}) AS violations FROM {src[n]}"
        for n in STAR_TABLES for c in cols(n) if c not in NULLABLE
    )
    primary = " UNION ALL ".join(
        f"SELECT '{prefix}{n}' AS table_name, 'primary_key' AS check_name, '{k}' AS column_name, coalesce(sum(CASE WHEN {k} IS NULL THEN n "
        f"WHEN n > 1 THEN n ELSE 0 END), 0) AS violations FROM (SELECT {k}, count(*) AS n FROM {src[n]} GROUP BY {k})"
        for n in STAR_TABLES for k in [STAR_TABLES[n][0]] if k in cols(n)
    )
    unique = " UNION ALL ".join(
        f"SELECT '{prefix}{n}' AS table_name, 'unique' AS check_name, '{c}' AS column_name, coalesce(sum(CASE WHEN {c} IS NOT NULL AND n > 1 THEN n "
        f"ELSE 0 END), 0) AS violations FROM (SELECT {c}, count(*) AS n FROM {src[n]} GROUP BY {c})"
        for n, c in UNIQUE_KEYS.items()
    )
    foreign = " UNION ALL ".join(
        f"SELECT '{prefix}fact_orders' AS table_name, 'foreign_key' AS check_name, '{fk}' AS column_name, count(*) AS violations FROM {src['fact_orders']} f "
        f"WHERE {fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {src[d]} d WHERE d.{STAR_TABLES[d][0]} = f.{fk})"
        for fk, d in FOREIGN_KEYS.items()
    )
    domain_parts = []
    for n in STAR_TABLES:
        for c, m in MAX_LENGTH.get(n, {}).items():
            domain_parts.append(
                f"SELECT '{prefix}{n}' AS table_name, 'domain' AS check_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {m}) AS violations FROM {src[n]}"
            )
        for c, (lo, hi) in INT_RANGE.get(n, {}).items():
            domain_parts.append(
                f"SELECT '{prefix}{n}' AS table_name, 'domain' AS check_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS violations FROM {src[n]}"
            )
        for c, b in DECIMAL_BOUND.get(n, {}).items():
            domain_parts.append(
                f"SELECT '{prefix}{n}' AS table_name, 'domain' AS check_name, '{c}' AS column_name, count(*) FILTER (WHERE "
                f"abs(round(CAST({c} AS DECIMAL(38,6)), 2)) >= {b}) AS violations FROM {src[n]}"
            )
    domain = " UNION ALL ".join(domain_parts)
    return {
        "check_not_null": not_null,
        "check_primary_key": primary,
        "check_unique": unique,
        "check_foreign_key": foreign,
        "check_domain": domain,
    }


_AUDITS = audit_sql("wh_")
CHECK_NOT_NULL_SQL = _AUDITS["check_not_null"]
CHECK_PRIMARY_KEY_SQL = _AUDITS["check_primary_key"]
CHECK_UNIQUE_SQL = _AUDITS["check_unique"]
CHECK_FOREIGN_KEY_SQL = _AUDITS["check_foreign_key"]
CHECK_DOMAIN_SQL = _AUDITS["check_domain"]
WAREHOUSE_AUDIT_JOB_SQL = " UNION ALL ".join(_AUDITS.values())

SHIP_MODE_PERFORMANCE_SQL = f"""
SELECT ship_mode, count(*) AS lines, count(DISTINCT order_id) AS orders, {out("sum(s)")} AS revenue,
  {ratio("sum(days_to_ship)", "count(days_to_ship)", 1)} AS avg_days_to_ship,
  min(days_to_ship) AS min_days_to_ship, max(days_to_ship) AS max_days_to_ship,
  count(*) FILTER (WHERE days_to_ship < 0) AS negative_days_lines
FROM {_F} GROUP BY ship_mode ORDER BY lines DESC, ship_mode NULLS FIRST"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH c AS (SELECT customer_id, sum(s) AS rev FROM {_F} f JOIN wh_dim_customer USING (customer_key) GROUP BY customer_id),
t AS (SELECT sum(rev) AS total FROM c),
top AS (SELECT customer_id, rev FROM c ORDER BY rev DESC NULLS LAST, customer_id NULLS FIRST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id NULLS FIRST) AS INTEGER) AS revenue_rank,
  customer_id, {out("rev")} AS revenue,
  {ratio(cents("rev"), cents("(SELECT total FROM t)"), 100)} AS share_pct,
  {ratio(cents("sum(rev) OVER (ORDER BY rev DESC NULLS LAST, customer_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"), cents("(SELECT total FROM t)"), 100)} AS cumulative_share_pct
FROM top ORDER BY revenue_rank"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
  WHERE order_id IS NOT NULL),
o AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
  any_value(oa.n) AS orders_a, any_value(ob.n) AS orders_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM i) / (any_value(oa.n) * any_value(ob.n)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
  JOIN o oa ON oa.product_id = a.product_id JOIN o ob ON ob.product_id = b.product_id
GROUP BY ALL"""

CUSTOMER_RETENTION_SQL = f"""
WITH m AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS mon, sum(s) AS rev
  FROM {_F} f JOIN wh_dim_date USING (date_key) JOIN wh_dim_customer USING (customer_key)
  WHERE order_date IS NOT NULL GROUP BY ALL),
c AS (SELECT *, min(mon) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
g AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, mon) AS INTEGER) AS months_since,
  count(*) AS active_customers, sum(rev) AS rev FROM c GROUP BY ALL),
t AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM c GROUP BY ALL)
SELECT cohort_month, months_since, cohort_customers, active_customers,
  {ratio("active_customers", "cohort_customers", 100)} AS retention_pct, {out("rev")} AS revenue
FROM g JOIN t USING (cohort_month)"""

DISCOUNT_PROFITABILITY_SQL = f"""
SELECT category, sub_category, CAST(round(CAST(discount AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS discount,
  count(*) AS lines, {out("sum(s)")} AS revenue, {out("sum(p)")} AS profit, {margin("sum(p)", "sum(s)")} AS margin_pct
FROM {_F} f JOIN wh_dim_product USING (product_key) GROUP BY ALL"""

_SAME_LINE = ", ".join(c for c in STAR_TABLES["fact_orders"] if c not in ("fact_id", "location_key"))

FAN_OUT_REPAIR_SQL = f"""
WITH l AS (SELECT f.*, d.location_key AS known, min(f.location_key) OVER (
    PARTITION BY {", ".join("f." + c for c in _SAME_LINE.split(", "))}, city, state, postal_code, d.location_key IS NULL) AS first
  FROM wh_fact_orders f LEFT JOIN wh_dim_location d ON f.location_key = d.location_key)
SELECT {", ".join(STAR_TABLES["fact_orders"])} FROM l WHERE known IS NULL OR location_key = first"""


def _keeps(table: str) -> str:
    """Rows of a warehouse table without a missing value or one outside its declared bounds."""
    name = table.removeprefix("wh_")
    tests = [f"{c} IS NOT NULL" for c in STAR_TABLES[name] if c not in NULLABLE]
    if name == "fact_orders":
        tests += [f"NOT isnan({c})" for c in ("sales", "discount", "profit", "profit_margin")]
    tests += [f"coalesce(length({c}) <= {n}, true)" for c, n in MAX_LENGTH.get(name, {}).items()]
    tests += [f"{c} BETWEEN {lo} AND {hi}" for c, (lo, hi) in INT_RANGE.get(name, {}).items()]
    tests += [f"abs(round(CAST({c} AS DECIMAL(28,6)), 2)) < {n}" for c, n in DECIMAL_BOUND.get(name, {}).items()]
    return f"SELECT * FROM {table} WHERE {' AND '.join(tests)}"


TYPED_WAREHOUSE_LOAD_SQL = f"""
WITH f AS ({_keeps("wh_fact_orders")}), l AS ({_keeps("wh_dim_location")}),
d AS (SELECT * FROM ({_keeps("wh_dim_date")}) QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY date_key) = 1),
p AS (SELECT * FROM ({_keeps("wh_dim_product")}) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_key) = 1),
k AS (SELECT * FROM ({_keeps("wh_dim_customer")}) QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY customer_id) = 1),
c AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_key) = 1)
SELECT fact_id, order_id, date_key, customer_key, product_key, location_key, ship_mode,
  CAST(sales AS DECIMAL(10,2)) AS sales, CAST(quantity AS TINYINT) AS quantity, CAST(discount AS DECIMAL(4,2)) AS discount,
  CAST(profit AS DECIMAL(10,2)) AS profit, CAST(profit_margin AS DECIMAL(6,2)) AS profit_margin,
  CAST(days_to_ship AS TINYINT) AS days_to_ship
FROM f SEMI JOIN d USING (date_key) SEMI JOIN c USING (customer_key) SEMI JOIN p USING (product_key)
  SEMI JOIN l USING (location_key)"""

#: What a forecast is held against: its past year has revenue, its next year none yet.
FORECAST_REVENUE_SQL = """
WITH lines AS (SELECT sub_category, region, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sales AS DECIMAL(28,6)) AS sales
  FROM wh_fact_orders JOIN wh_dim_date USING (date_key) JOIN wh_dim_product USING (product_key) JOIN wh_dim_location USING (location_key)
  WHERE order_date IS NOT NULL),
months AS (SELECT CAST(m + to_months(CAST(k AS INTEGER)) AS DATE) AS month, k > 0 AS ahead FROM (SELECT max(month) AS m FROM lines), range(-11, 13) r(k)),
series AS (SELECT DISTINCT sub_category, region FROM lines),
sums AS (SELECT sub_category, region, month, sum(sales) AS sales FROM lines GROUP BY ALL)
SELECT sub_category, region, month, CASE WHEN NOT ahead THEN CAST(coalesce(sales, 0) AS DECIMAL(18,2)) END AS revenue
FROM series CROSS JOIN months LEFT JOIN sums USING (sub_category, region, month)"""
