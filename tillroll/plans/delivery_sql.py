"""Reference SQL (DuckDB) for the per-delivery checks and the landing jobs."""

from __future__ import annotations

from tillroll.plans.sql_parts import DELIVERIES, missing, normalize, ratio
from tillroll.schema import FIELDS, REQUIRED_HEADERS

_REQ = "[" + ", ".join(f"'{n}'" for n in REQUIRED_HEADERS) + "]"
_FIELDS = "[" + ", ".join(f"'{n}'" for n in FIELDS) + "]"

_COUNTS = "(SELECT file_name, received_at, count(*) AS n FROM order_extract GROUP BY ALL)"

NORMALIZE_COLUMNS_SQL = f"""
WITH h AS (SELECT file_name, received_at, CAST(generate_subscripts(header, 1) AS INTEGER) AS position,
  unnest(header) AS raw_name FROM {DELIVERIES})
SELECT file_name, received_at, position, raw_name, {normalize("raw_name")} AS clean_name,
  count(*) OVER (PARTITION BY file_name, received_at, {normalize("raw_name")}) > 1 AS collides FROM h"""

REQUIRED_COLUMNS_SQL = f"""
SELECT file_name, received_at, r AS required_name, coalesce(list_contains(header, r), false) AS present
FROM {DELIVERIES}, unnest({_REQ}) AS t(r)"""

TRANSFORM_REQUIRED_COLUMNS_SQL = f"""
SELECT file_name, received_at, r AS column_name,
  coalesce(list_contains(list_transform(header, lambda h: {normalize("h")}), r), false) AS present
FROM {DELIVERIES}, unnest({_FIELDS}) AS t(r)"""

MIN_ROW_COUNT_SQL = f"""
SELECT d.file_name, d.received_at, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) >= 1000 AS passed
FROM {DELIVERIES} d LEFT JOIN {_COUNTS} c USING (file_name, received_at)"""

_MISS = ", ".join(f"count(*) FILTER (WHERE {missing(f)}) AS m_{f}" for f in FIELDS)
_PICK = "CASE column_name " + " ".join(f"WHEN '{f}' THEN m_{f}" for f in FIELDS) + " END"

NULL_PROFILE_SQL = f"""
WITH fields AS (SELECT DISTINCT file_name, received_at, column_name FROM (
    SELECT file_name, received_at, {normalize("unnest(header)")} AS column_name FROM {DELIVERIES})
  WHERE column_name IN (SELECT unnest({_FIELDS}))),
stats AS (SELECT file_name, received_at, count(*) AS n, {_MISS} FROM order_extract GROUP BY ALL),
j AS (SELECT f.*, s.n, {_PICK} AS m FROM fields f LEFT JOIN stats s USING (file_name, received_at))
SELECT file_name, received_at, column_name,
  CASE WHEN n > 0 THEN CAST({ratio("m", "n", 100)} AS DOUBLE) END AS null_pct,
  coalesce(m * 100 > n * 20, false) AS warn FROM j"""

VALIDATION_GATE_SQL = f"""
WITH np AS ({NULL_PROFILE_SQL}),
w AS (SELECT file_name, received_at, CAST(count(*) FILTER (WHERE warn) AS INTEGER) AS warned FROM np GROUP BY ALL),
g AS (SELECT d.file_name, d.received_at, coalesce(list_has_all(d.header, {_REQ}), false) AS cols_ok,
  coalesce(c.n, 0) >= 1000 AS rows_ok, coalesce(w.warned, 0) AS warned_columns
  FROM {DELIVERIES} d LEFT JOIN {_COUNTS} c USING (file_name, received_at)
  LEFT JOIN w USING (file_name, received_at))
SELECT file_name, received_at, cols_ok AND rows_ok AS passed,
  CASE WHEN NOT cols_ok THEN 'required_columns' WHEN NOT rows_ok THEN 'min_row_count' END AS failed_check,
  warned_columns FROM g"""

SHAPE_PREVIEW_SQL = f"""
WITH firsts AS (SELECT file_name, received_at, list_sort(list(line_no)) AS first_lines FROM (
    SELECT file_name, received_at, line_no FROM order_extract
    QUALIFY row_number() OVER (PARTITION BY file_name, received_at ORDER BY line_no) <= 3) GROUP BY ALL)
SELECT d.file_name, d.received_at, coalesce(c.n, 0) AS rows, CAST(len(d.header) AS INTEGER) AS n_columns,
  coalesce(f.first_lines, CAST([] AS INTEGER[])) AS first_lines
FROM {DELIVERIES} d LEFT JOIN {_COUNTS} c USING (file_name, received_at)
LEFT JOIN firsts f USING (file_name, received_at)"""

_PASSING = f"(SELECT file_name, received_at FROM ({VALIDATION_GATE_SQL}) WHERE passed)"

LANDING_MANIFEST_SQL = f"""
SELECT d.file_name, d.received_at, c.n AS rows, d.byte_size,
  CAST(floor((d.byte_size * 10 + 512) / 1024) / 10 AS DOUBLE) AS size_kb
FROM {DELIVERIES} d JOIN {_PASSING} p USING (file_name, received_at)
JOIN {_COUNTS} c USING (file_name, received_at)"""

INGEST_JOB_SQL = f"""
SELECT g.file_name, g.received_at, g.passed, g.failed_check,
  CASE WHEN g.passed THEN coalesce(c.n, 0) ELSE 0 END AS landed_rows, g.warned_columns
FROM ({VALIDATION_GATE_SQL}) g LEFT JOIN {_COUNTS} c USING (file_name, received_at)"""

# Lines of passing deliveries whose header carries all twenty fields.
TRANSFORM_INPUT_SQL = f"""(SELECT o.* FROM order_extract o JOIN {_PASSING} p USING (file_name, received_at)
  JOIN (SELECT file_name, received_at FROM {DELIVERIES}
        WHERE list_has_all(list_transform(header, lambda h: {normalize("h")}), {_FIELDS})) a
  USING (file_name, received_at))"""

EXCLUDED_DELIVERIES_SQL = f"""
WITH n AS (SELECT file_name, received_at, list_transform(header, lambda h: {normalize("h")}) AS names
  FROM {DELIVERIES}),
m AS (SELECT file_name, received_at, list_filter({_FIELDS}, lambda f: NOT list_contains(names, f)) AS missing_fields FROM n)
SELECT file_name, received_at, missing_fields, CAST(len(missing_fields) AS INTEGER) AS missing_count
FROM m JOIN {_PASSING} p USING (file_name, received_at) WHERE len(missing_fields) > 0"""
