"""Per-delivery validation of delivered extracts.

A delivery is one ``(file_name, received_at)`` row of the delivery log; its
lines are the extract rows with both values equal. Line counts and missing
counts come from one grouped aggregation over the extract (partial aggregation
combines a large delivery map-side), and every check is then a small join on
one row per delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import half_away_ratio
from tillroll.functions.text import is_missing, normalize_name
from tillroll.schema import DELIVERY, FIELDS, REQUIRED_HEADERS

MIN_ROWS = 1000
NULL_WARN_PCT = 20


def _names_array(names) -> F.Column:
    return F.array(*(F.lit(n) for n in names))


def delivery_line_stats(extract: DataFrame, *more: Column) -> DataFrame:
    """Per delivery: its line count, for each field how many lines lack it, and ``more`` aggregates."""
    return extract.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.count_if(is_missing(f)).alias(f"_miss_{f}") for f in FIELDS),
        *more,
    )


def _with_rows(deliveries: DataFrame, stats: DataFrame) -> DataFrame:
    joined = deliveries.join(stats, list(DELIVERY), "left")
    return joined.withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))


def required_columns(deliveries: DataFrame, required=REQUIRED_HEADERS) -> DataFrame:
    """One row per delivery and required header name: is it in the header exactly?"""
    exploded = deliveries.select(
        *DELIVERY, "header", F.explode(_names_array(required)).alias("required_name")
    )
    return exploded.select(
        *DELIVERY,
        "required_name",
        F.coalesce(F.array_contains("header", F.col("required_name")), F.lit(False)).alias("present"),
    )


def min_row_count(deliveries: DataFrame, extract: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Line count of each delivery and whether it reaches ``min_rows``."""
    counts = extract.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows"))
    rows = _with_rows(deliveries.select(*DELIVERY), counts)
    return rows.select(*DELIVERY, "rows", (F.col("rows") >= min_rows).alias("passed"))


def header_fields(deliveries: DataFrame) -> DataFrame:
    """(delivery, field) for each of the twenty fields some header name normalizes to."""
    names = deliveries.select(*DELIVERY, F.explode("header").alias("raw_name"))
    fields = names.select(*DELIVERY, normalize_name(F.col("raw_name")).alias("column_name"))
    return fields.filter(F.col("column_name").isin(*FIELDS)).distinct()


def null_profile(
    deliveries: DataFrame, extract: DataFrame, warn_pct: int = NULL_WARN_PCT,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Missing-value percentage per delivery and carried field; warns above ``warn_pct``."""
    stats = delivery_line_stats(extract) if stats is None else stats
    missing = F.stack(
        F.lit(len(FIELDS)),
        *(x for f in FIELDS for x in (F.lit(f), F.col(f"_miss_{f}"))),
    ).alias("column_name", "missing")
    long = stats.select(*DELIVERY, "rows", missing)
    carried = header_fields(deliveries)
    joined = carried.join(long, [*DELIVERY, "column_name"], "left")
    pct = half_away_ratio(F.col("missing"), F.col("rows"), 100).cast("double")
    return joined.select(
        *DELIVERY,
        "column_name",
        F.when(F.col("rows") > 0, pct).alias("null_pct"),
        F.coalesce(F.col("missing") * 100 > F.col("rows") * warn_pct, F.lit(False)).alias("warn"),
    )


def validation_gate(
    deliveries: DataFrame, extract: DataFrame, min_rows: int = MIN_ROWS,
    required=REQUIRED_HEADERS, warn_pct: int = NULL_WARN_PCT, stats: DataFrame | None = None,
) -> DataFrame:
    """Whether each delivery may land, the first failed check, and its warning count.

    Checks run in order: the required header names, then the minimum line
    count. Missing-value warnings (as in ``null_profile``) are counted but
    never block. One aggregation of the extract feeds all three.
    """
    stats = delivery_line_stats(extract) if stats is None else stats
    names = deliveries.select(
        *DELIVERY, "header", F.transform("header", lambda h: normalize_name(h)).alias("_names")
    )
    base = names.join(stats, list(DELIVERY), "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    )
    warned = sum(
        (
            F.array_contains(F.col("_names"), f)
            & (F.col(f"_miss_{f}") * 100 > F.col("rows") * warn_pct)
        ).cast("int")
        for f in FIELDS
    )
    has_all = F.forall(_names_array(required), lambda n: F.array_contains(F.col("header"), n))
    checked = base.select(
        *DELIVERY,
        F.coalesce(has_all, F.lit(False)).alias("_cols_ok"),
        (F.col("rows") >= min_rows).alias("_rows_ok"),
        F.coalesce(warned, F.lit(0)).cast("int").alias("warned_columns"),
    )
    return checked.select(
        *DELIVERY,
        (F.col("_cols_ok") & F.col("_rows_ok")).alias("passed"),
        F.when(~F.col("_cols_ok"), F.lit("required_columns"))
        .when(~F.col("_rows_ok"), F.lit("min_row_count"))
        .alias("failed_check"),
        "warned_columns",
    )


def shape_preview(deliveries: DataFrame, extract: DataFrame, n: int = 3) -> DataFrame:
    """Line count, header width and the first ``n`` line numbers of each delivery.

    The first lines come from a per-delivery ``row_number`` limit, which Spark
    applies before the shuffle, so no delivery is ever collected whole.
    """
    w = Window.partitionBy(*DELIVERY).orderBy("line_no")
    first = (
        extract.select(*DELIVERY, "line_no")
        .withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") <= n)
        .groupBy(*DELIVERY)
        .agg(F.array_sort(F.collect_list("line_no")).alias("first_lines"))
    )
    counts = extract.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows"))
    base = _with_rows(deliveries.select(*DELIVERY, "header"), counts)
    return base.join(first, list(DELIVERY), "left").select(
        *DELIVERY,
        "rows",
        F.size("header").cast("int").alias("n_columns"),
        F.coalesce(F.col("first_lines"), F.array().cast("array<int>")).alias("first_lines"),
    )


def normalize_columns(deliveries: DataFrame) -> DataFrame:
    """Each header name normalized to snake case, flagged when it collides in its delivery."""
    names = deliveries.select(*DELIVERY, F.posexplode("header").alias("_pos", "raw_name"))
    clean = names.select(
        *DELIVERY,
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name(F.col("raw_name")).alias("clean_name"),
    )
    w = Window.partitionBy(*DELIVERY, "clean_name")
    return clean.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def transform_required_columns(deliveries: DataFrame, fields=FIELDS) -> DataFrame:
    """One row per delivery and transform field: does some header normalize to it?"""
    normalized = deliveries.select(
        *DELIVERY, F.transform("header", lambda h: normalize_name(h)).alias("_names")
    )
    exploded = normalized.select(*DELIVERY, "_names", F.explode(_names_array(fields)).alias("column_name"))
    return exploded.select(
        *DELIVERY,
        "column_name",
        F.coalesce(F.array_contains("_names", F.col("column_name")), F.lit(False)).alias("present"),
    )


def deliveries_with_all_fields(deliveries: DataFrame, fields=FIELDS) -> DataFrame:
    """Per delivery: whether its header carries every transform field, and which are missing."""
    normalized = deliveries.select(
        *DELIVERY, F.transform("header", lambda h: normalize_name(h)).alias("_names")
    )
    missing = F.filter(_names_array(fields), lambda f: ~F.array_contains(F.col("_names"), f))
    return normalized.select(
        *DELIVERY,
        (F.size(missing) == 0).alias("complete"),
        missing.alias("missing_fields"),
    )


def excluded_deliveries(deliveries: DataFrame, extract: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Deliveries that pass validation and land, but lack a field the transform needs.

    The transform leaves such a delivery out whole; ``missing_fields`` lists
    the fields (in field order) that no header name normalizes to.
    """
    gate = validation_gate(deliveries, extract, min_rows).filter("passed").select(*DELIVERY)
    fields = deliveries_with_all_fields(deliveries).filter(~F.col("complete"))
    return fields.join(gate, list(DELIVERY), "left_semi").select(
        *DELIVERY, "missing_fields", F.size("missing_fields").cast("int").alias("missing_count")
    )
