"""Reference SQL (DuckDB) for the queries over the delivered extract."""

from __future__ import annotations

from tillroll.plans.sql_parts import (
    SPACE, cents, ratio, strip,
    DELIVERIES, cents_half_even, day_first, decimal, integer, label, margin, mean, missing, money, out, value,
)
from tillroll.plans.delivery_sql import TRANSFORM_INPUT_SQL, VALIDATION_GATE_SQL
from tillroll.plans.warehouse_sql import audit_sql
from tillroll.schema import FIELDS

_TEXT = ("order_id", "customer_id", "customer_name", "country", "city", "state",
         "postal_code", "product_id", "product_name")
_LABELS = ("segment", "region", "category", "sub_category", "ship_mode")


def _lines(source: str = "order_extract") -> str:
    """Every line with all cleaning rules applied, before deduplication."""
    text = ",\n  ".join(f"{value(c)} AS {c}" for c in _TEXT)
    labels = ",\n  ".join(f"{label(c)} AS {c}" for c in _LABELS)
    bad_number = " OR ".join(
        f"(NOT {missing(c)} AND {integer(c) if c == 'quantity' else decimal(c)} IS NULL)"
        for c in ("sales", "quantity", "discount", "profit")
    )
    return f"""
SELECT *,
  CAST(ship_date - order_date AS INTEGER) AS days_to_ship,
  CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month,
  strftime(order_date, '%B') AS order_month_name,
  CAST(quarter(order_date) AS INTEGER) AS order_quarter,
  {money("CASE WHEN _s = 0 THEN 0 WHEN _s IS NOT NULL AND _p IS NOT NULL THEN " + cents_half_even("_p / _s * 100") + " END")} AS profit_margin
FROM (
 SELECT file_name, line_no, received_at,
  {text},
  {labels},
  {day_first(value("order_date"))} AS order_date,
  {day_first(value("ship_date"))} AS ship_date,
  {cents_half_even(decimal("sales"))} AS _s,
  {cents_half_even(decimal("profit"))} AS _p,
  {money(cents_half_even(decimal("sales")))} AS sales,
  {money(cents_half_even(decimal("discount")))} AS discount,
  {money(cents_half_even(decimal("profit")))} AS profit,
  {integer("quantity")} AS quantity,
  (NOT {missing("order_date")} AND {day_first(value("order_date"))} IS NULL) AS bad_order_date,
  (NOT {missing("ship_date")} AND {day_first(value("ship_date"))} IS NULL) AS bad_ship_date,
  ({bad_number}) AS bad_number
 FROM {source}
)"""


_CLEAN_COLS = (
    "file_name, line_no, received_at, order_id, order_date, ship_date, ship_mode, customer_id, "
    "customer_name, segment, country, city, state, postal_code, region, product_id, category, "
    "sub_category, product_name, sales, quantity, discount, profit, days_to_ship, order_year, "
    "order_month, order_month_name, order_quarter, profit_margin"
)


def star_ctes(source: str = "order_extract") -> str:
    """CTEs lines, clean, the four dimensions and fact over ``source``."""
    return f"""
lines AS ({_lines(source)}),
clean AS (SELECT * FROM lines QUALIFY row_number() OVER
  (PARTITION BY order_id, product_id ORDER BY received_at, file_name, line_no) = 1),
dim_customer AS (SELECT row_number() OVER (ORDER BY received_at, file_name, line_no) AS customer_key,
  customer_id, customer_name, segment FROM (SELECT * FROM clean QUALIFY row_number() OVER
  (PARTITION BY customer_id ORDER BY received_at, file_name, line_no) = 1)),
dim_product AS (SELECT row_number() OVER (ORDER BY received_at, file_name, line_no) AS product_key,
  product_id, product_name, category, sub_category FROM (SELECT * FROM clean QUALIFY row_number() OVER
  (PARTITION BY product_id ORDER BY received_at, file_name, line_no) = 1)),
dim_location AS (SELECT row_number() OVER (ORDER BY received_at, file_name, line_no) AS location_key,
  country, city, state, postal_code, region FROM (SELECT * FROM clean QUALIFY row_number() OVER
  (PARTITION BY country, city, state, postal_code, region ORDER BY received_at, file_name, line_no) = 1)),
dim_date AS (SELECT row_number() OVER (ORDER BY order_date ASC NULLS LAST) AS date_key, order_date,
  CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
  strftime(order_date, '%B') AS order_month_name, CAST(quarter(order_date) AS INTEGER) AS order_quarter
  FROM (SELECT DISTINCT order_date FROM clean)),
fact_orders AS (SELECT c.order_id, d.date_key, cu.customer_key, p.product_key, l.location_key,
  c.ship_mode, c.sales, c.quantity, c.discount, c.profit, c.profit_margin, c.days_to_ship
  FROM clean c
  LEFT JOIN dim_customer cu ON c.customer_id IS NOT DISTINCT FROM cu.customer_id
  LEFT JOIN dim_product p ON c.product_id IS NOT DISTINCT FROM p.product_id
  LEFT JOIN dim_location l ON c.city IS NOT DISTINCT FROM l.city AND c.state IS NOT DISTINCT FROM l.state
    AND c.postal_code IS NOT DISTINCT FROM l.postal_code
  LEFT JOIN dim_date d ON c.order_date IS NOT DISTINCT FROM d.order_date)"""


_STAR = star_ctes()
_LINEAGE = "file_name, line_no, received_at"

EXTRACT_TYPED_READ_SQL = f"""
SELECT {_LINEAGE},
  {", ".join(f"{value(c)} AS {c}" if c not in ("sales", "quantity", "discount", "profit") else (f"{integer(c)} AS {c}" if c == "quantity" else f"{decimal(c)} AS {c}") for c in FIELDS)},
  CAST({" + ".join(f"CAST(NOT {missing(c)} AND {integer(c) if c == 'quantity' else decimal(c)} IS NULL AS INTEGER)" for c in ("sales", "quantity", "discount", "profit"))} AS INTEGER) AS bad_fields
FROM order_extract"""

PARSE_DATES_SQL = f"WITH lines AS ({_lines()}) SELECT {_LINEAGE}, order_date, ship_date FROM lines"
DAYS_TO_SHIP_SQL = f"WITH lines AS ({_lines()}) SELECT {_LINEAGE}, days_to_ship FROM lines"
DATE_PARTS_SQL = (
    f"WITH lines AS ({_lines()}) SELECT {_LINEAGE}, order_year, order_month, order_month_name, "
    "order_quarter FROM lines"
)
STANDARDIZE_LABELS_SQL = (
    f"WITH lines AS ({_lines()}) SELECT {_LINEAGE}, segment, region, category, sub_category, "
    "ship_mode FROM lines"
)
ROUND_MONEY_SQL = f"WITH lines AS ({_lines()}) SELECT {_LINEAGE}, sales, discount, profit FROM lines"
PROFIT_MARGIN_SQL = f"WITH lines AS ({_lines()}) SELECT {_LINEAGE}, profit_margin FROM lines"
CLEAN_SALES_SQL = f"WITH {_STAR} SELECT {_CLEAN_COLS} FROM clean"

DEDUP_ORDER_LINES_SQL = f"""
SELECT {_LINEAGE}, order_id, product_id FROM (
  SELECT {_LINEAGE}, {value("order_id")} AS order_id, {value("product_id")} AS product_id FROM order_extract)
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at, file_name, line_no) = 1"""

DROPPED_DUPLICATE_LINES_SQL = f"""
WITH k AS (SELECT {_LINEAGE}, {value("order_id")} AS order_id, {value("product_id")} AS product_id
  FROM order_extract),
r AS (SELECT *, first_value(file_name) OVER w AS kept_file_name, first_value(line_no) OVER w AS kept_line_no,
  first_value(received_at) OVER w AS kept_received_at, row_number() OVER w AS pos FROM k
  WINDOW w AS (PARTITION BY order_id, product_id ORDER BY received_at, file_name, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT {_LINEAGE}, order_id, product_id, kept_file_name, kept_line_no, kept_received_at FROM r WHERE pos > 1"""

_PARSED = {
    "order_date": day_first(value("order_date")),
    "ship_date": day_first(value("ship_date")),
    "sales": decimal("sales"),
    "quantity": integer("quantity"),
    "discount": decimal("discount"),
    "profit": decimal("profit"),
}

UNPARSEABLE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT {_LINEAGE}, '{c}' AS column_name, {c} AS raw_value FROM order_extract "
    f"WHERE NOT {missing(c)} AND {p} IS NULL"
    for c, p in _PARSED.items()
)

PARSE_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing(c)}) AS missing, "
    f"count(*) FILTER (WHERE NOT {missing(c)} AND {p} IS NULL) AS unparseable FROM order_extract"
    for c, p in _PARSED.items()
)

DIM_CUSTOMER_SQL = f"WITH {_STAR} SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = f"WITH {_STAR} SELECT * FROM dim_product"
DIM_LOCATION_SQL = f"WITH {_STAR} SELECT * FROM dim_location"
DIM_DATE_SQL = f"WITH {_STAR} SELECT * FROM dim_date"
FACT_ORDERS_SQL = f"WITH {_STAR} SELECT * FROM fact_orders"

LOAD_COUNTS_SQL = f"""
WITH {_STAR}
SELECT 'raw_rows' AS measure, count(*) AS value FROM order_extract
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM order_extract) - (SELECT count(*) FROM clean)
UNION ALL SELECT 'clean_rows', count(*) FROM clean
UNION ALL SELECT 'customers', count(*) FROM dim_customer
UNION ALL SELECT 'products', count(*) FROM dim_product
UNION ALL SELECT 'locations', count(*) FROM dim_location
UNION ALL SELECT 'dates', count(*) FROM dim_date
UNION ALL SELECT 'fact_rows', count(*) FROM fact_orders
UNION ALL SELECT 'bad_order_dates', count(*) FILTER (WHERE bad_order_date) FROM clean
UNION ALL SELECT 'bad_ship_dates', count(*) FILTER (WHERE bad_ship_date) FROM clean
UNION ALL SELECT 'bad_numbers', count(*) FILTER (WHERE bad_number) FROM clean"""

LOCATION_LOOKUP_CONFLICTS_SQL = f"""
WITH {_STAR},
multi AS (SELECT city, state, postal_code, count(*) AS location_rows FROM dim_location
  GROUP BY ALL HAVING count(*) > 1),
per_address AS (SELECT city, state, postal_code, count(*) AS clean_lines FROM clean GROUP BY ALL)
SELECT m.city, m.state, m.postal_code, m.location_rows, coalesce(l.clean_lines, 0) AS clean_lines,
  coalesce(l.clean_lines, 0) * (m.location_rows - 1) AS extra_fact_rows
FROM multi m LEFT JOIN per_address l ON m.city IS NOT DISTINCT FROM l.city AND m.state IS NOT DISTINCT FROM l.state
  AND m.postal_code IS NOT DISTINCT FROM l.postal_code"""

EXTRACT_REVENUE_BY_CATEGORY_SQL = f"""
WITH {_STAR}
SELECT category, {out("sum(sales)")} AS revenue, {out("sum(profit)")} AS profit,
  {margin("sum(profit)", "sum(sales)")} AS margin_pct, count(DISTINCT order_id) AS orders
FROM fact_orders JOIN dim_product USING (product_key) GROUP BY category ORDER BY sum(sales) DESC NULLS LAST"""

EXTRACT_KPI_TOTALS_SQL = f"""
WITH {_STAR}
SELECT {out("sum(sales)")} AS total_revenue, {out("sum(profit)")} AS total_profit,
  count(DISTINCT order_id) AS total_orders, {mean("sum(sales)", "count(sales)")} AS avg_order_value,
  {margin("sum(profit)", "sum(sales)")} AS overall_margin_pct
FROM fact_orders"""

STREAMING_DEDUP_ORDER_LINES_SQL = DEDUP_ORDER_LINES_SQL

STREAMING_KPI_TOTALS_SQL = f"""
WITH {_STAR}
SELECT {out("sum(sales)")} AS total_revenue, {out("sum(profit)")} AS total_profit,
  count(DISTINCT order_id) AS total_orders, {mean("sum(sales)", "count(sales)")} AS avg_order_value,
  {margin("sum(profit)", "sum(sales)")} AS overall_margin_pct
FROM clean"""

JDBC_LOAD_SQL = FACT_ORDERS_SQL

WAREHOUSE_LOAD_SQL = f"""
WITH {_STAR}
SELECT 'dim_date' AS table_name, count(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders"""

TRANSFORM_JOB_SQL = f"WITH {star_ctes(TRANSFORM_INPUT_SQL)} SELECT * FROM fact_orders"

BUILT_STAR_AUDIT_SQL = f"WITH {_STAR} " + " UNION ALL ".join(
    audit_sql("", fact_has_id=False, floating=False).values()
)

CORRECTION_IMPACT_SQL = f"""
WITH lines AS ({_lines()}),
v AS (SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY order_id, product_id) AS n
  FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id, product_id ORDER BY received_at, file_name, line_no)),
b AS (SELECT a.order_year, a.order_month, a.sales AS s1, a.profit AS p1, z.sales AS s2, z.profit AS p2,
    (a.sales, a.quantity, a.discount, a.profit) IS DISTINCT FROM (z.sales, z.quantity, z.discount, z.profit) AS changed
  FROM v a JOIN v z ON a.order_id = z.order_id AND a.product_id = z.product_id AND a.pos = 1 AND z.pos = z.n)
SELECT order_year, order_month, count(*) AS pairs, count(*) FILTER (WHERE changed) AS changed_pairs,
  {out("sum(s1)")} AS first_revenue, {out("sum(s2)")} AS last_revenue,
  {out("sum(p1)")} AS first_profit, {out("sum(p2)")} AS last_profit
FROM b GROUP BY ALL"""

_TRACKED = "customer_id, order_date, ship_date, ship_mode, sales, quantity, discount, profit"
_FIRST_SENT = f"""(SELECT * FROM order_extract
  QUALIFY received_at = min(received_at) OVER (PARTITION BY file_name, line_no, {", ".join(FIELDS)}))"""

ORDER_CHANGE_FEED_SQL = f"""
WITH lines AS ({_lines(_FIRST_SENT)}),
v AS (SELECT *, row_number() OVER w = 1 OR ({_TRACKED}) IS DISTINCT FROM lag(row({_TRACKED})) OVER w AS changed
  FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id, product_id ORDER BY received_at, file_name, line_no))
SELECT order_id, product_id,
  CAST(row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at, file_name, line_no) AS INTEGER) AS version,
  file_name, line_no, received_at, {_TRACKED}
FROM v WHERE changed"""

SOURCE_QUALITY_SCORECARD_SQL = f"""
WITH gate AS ({VALIDATION_GATE_SQL}), dropped AS ({DROPPED_DUPLICATE_LINES_SQL}), bad AS ({UNPARSEABLE_VALUES_SQL}),
n AS (SELECT file_name, received_at, count(*) AS n FROM order_extract GROUP BY ALL),
nd AS (SELECT file_name, received_at, count(*) AS n FROM dropped GROUP BY ALL),
nb AS (SELECT file_name, received_at, count(*) AS n FROM bad GROUP BY ALL)
SELECT source_system, CAST(date_trunc('month', received_at) AS DATE) AS received_month, count(*) AS deliveries,
  count(*) FILTER (WHERE NOT passed) AS failed_deliveries, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS lines,
  CAST(coalesce(sum(nd.n), 0) AS BIGINT) AS dropped_lines, CAST(coalesce(sum(nb.n), 0) AS BIGINT) AS unparseable_values
FROM {DELIVERIES} d JOIN gate USING (file_name, received_at) LEFT JOIN n USING (file_name, received_at)
  LEFT JOIN nd USING (file_name, received_at) LEFT JOIN nb USING (file_name, received_at)
GROUP BY ALL"""

_DIMENSIONS = {  # natural key, attributes taken over, order of new rows
    "customer": (("customer_id",), ("customer_name", "segment"), "received_at, file_name, line_no"),
    "product": (("product_id",), ("product_name", "category", "sub_category"), "received_at, file_name, line_no"),
    "location": (("country", "city", "state", "postal_code", "region"), (), "received_at, file_name, line_no"),
    "date": (("order_date",), (), "order_date ASC NULLS LAST"),
}


def _grown(name: str) -> str:
    """A stored dimension with a row for each value of ``clean`` that it lacks."""
    on, attributes, order = _DIMENSIONS[name]
    columns = ", ".join(on + attributes)
    same = " AND ".join(f"w.{c} IS NOT DISTINCT FROM c.{c}" for c in on)
    return f"""
SELECT {name}_key, {columns} FROM wh_dim_{name} UNION ALL
SELECT (SELECT max({name}_key) FROM wh_dim_{name}) + row_number() OVER (ORDER BY {order}), {columns} FROM (
  SELECT * FROM clean c WHERE NOT EXISTS (SELECT 1 FROM wh_dim_{name} w WHERE {same})
  QUALIFY row_number() OVER (PARTITION BY {", ".join(on)} ORDER BY received_at, file_name, line_no) = 1)"""


WAREHOUSE_UPSERT_SQL = f"""
WITH lines AS ({_lines()}),
clean AS (SELECT * FROM lines QUALIFY row_number() OVER
  (PARTITION BY order_id, product_id ORDER BY received_at, file_name, line_no) = 1),
{", ".join(f"all_{name} AS ({_grown(name)})" for name in _DIMENSIONS)},
{", ".join(f"one_{name} AS (SELECT {on[0]}, min({name}_key) AS {name}_key FROM all_{name} GROUP BY ALL)" for name, (on, _, _) in _DIMENSIONS.items() if name != "location")},
held AS (SELECT DISTINCT order_id, product_id, true AS stored FROM wh_fact_orders JOIN wh_dim_product USING (product_key))
SELECT (SELECT max(fact_id) FROM wh_fact_orders) + row_number() OVER
    (ORDER BY received_at, file_name, line_no, location_key) AS fact_id,
  c.order_id, date_key, customer_key, product_key, location_key, ship_mode, sales, quantity, discount, profit,
  profit_margin, days_to_ship
FROM clean c
  LEFT JOIN held h ON h.order_id IS NOT DISTINCT FROM c.order_id AND h.product_id IS NOT DISTINCT FROM c.product_id
  JOIN one_customer k ON k.customer_id IS NOT DISTINCT FROM c.customer_id
  JOIN one_product p ON p.product_id IS NOT DISTINCT FROM c.product_id
  JOIN one_date d ON d.order_date IS NOT DISTINCT FROM c.order_date
  JOIN all_location l ON l.city IS NOT DISTINCT FROM c.city AND l.state IS NOT DISTINCT FROM c.state
    AND l.postal_code IS NOT DISTINCT FROM c.postal_code
WHERE stored IS NULL"""


def _readings(c: str) -> str:
    """The date in column ``c`` in each known format, as d1 to d4."""
    short = f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN regexp_replace({c}, '([0-9]{{2}})$', '20\\1') END"
    return f"""[{day_first(c)}, {day_first(c).replace("%d/%m", "%m/%d")},
  CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {c} NOT LIKE '0000%' THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END,
  {day_first(short)}]"""


MIXED_DATE_REPAIR_SQL = f"""
WITH r AS (SELECT {_LINEAGE}, {value("order_date")} AS o, {value("ship_date")} AS s FROM order_extract),
p AS (SELECT *, {_readings("o")} AS os, {_readings("s")} AS ss FROM r),
f AS (SELECT {_LINEAGE}, i, os[i] AS od, ss[i] AS sd FROM p, range(1, 5) t(i)
  WHERE (o IS NOT NULL OR s IS NOT NULL) AND (o IS NULL OR os[i] <= CAST(received_at AS DATE)) AND (s IS NULL OR ss[i] IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY {_LINEAGE} ORDER BY coalesce(abs(sd - od), 0), i) = 1)
SELECT {_LINEAGE}, CASE WHEN i IS NULL THEN os[1] ELSE od END AS order_date, CASE WHEN i IS NULL THEN ss[1] ELSE sd END AS ship_date,
  ['day first', 'month first', 'year first', 'short year'][i] AS date_format
FROM p LEFT JOIN f USING (file_name, line_no, received_at)"""

MONTH_COMPLETENESS_SQL = f"""
WITH {_STAR}, dates AS ({MIXED_DATE_REPAIR_SQL}),
d AS (SELECT CAST(date_trunc('month', dates.order_date) AS DATE) AS order_month, CAST(received_at AS DATE) AS received_on,
    count(*) AS lines, sum(sales) AS s
  FROM clean JOIN dates USING (file_name, line_no, received_at) WHERE dates.order_date IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(s) OVER (PARTITION BY order_month ORDER BY received_on) AS f, sum(s) OVER (PARTITION BY order_month) AS t FROM d)
SELECT order_month, received_on, lines, {out("s")} AS revenue, {out("f")} AS revenue_so_far, {ratio(cents("f"), cents("t"), 100)} AS complete_pct
FROM w"""


def _spaced(x: str) -> str:
    return f"regexp_replace({strip(x)}, '{SPACE}+', ' ', 'g')"


PRODUCT_HISTORY_SQL = f"""
WITH l AS (SELECT {_LINEAGE}, {value("product_id")} AS product_id, {_spaced(value("product_name"))} AS product_name,
  {_spaced(label("category"))} AS category, {_spaced(label("sub_category"))} AS sub_category FROM order_extract),
s AS (SELECT product_id, received_at,
    {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in ("product_name", "category", "sub_category"))},
    row_number() OVER (PARTITION BY product_id, received_at ORDER BY file_name DESC, line_no DESC) AS back
  FROM l WHERE product_id IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY received_at, file_name, line_no ROWS UNBOUNDED PRECEDING)),
c AS (SELECT *, row(product_name, category, sub_category) AS v, lag(row(product_name, category, sub_category)) OVER w AS b,
    row_number() OVER w AS n FROM s WHERE back = 1 WINDOW w AS (PARTITION BY product_id ORDER BY received_at))
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, product_name, category, sub_category, received_at AS valid_from,
  lead(received_at) OVER w AS valid_to
FROM c WHERE n = 1 OR v IS DISTINCT FROM b WINDOW w AS (PARTITION BY product_id ORDER BY received_at)"""
