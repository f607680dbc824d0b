"""Diagnostics of a load: parse failures, dropped duplicates, run counts, lookup conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parse import parse_day_first, parse_decimal, parse_int
from tillroll.functions.text import is_missing, null_if_missing
from tillroll.operators.cleaning import DEDUP_KEYS, clean_lines
from tillroll.operators.star import ADDRESS, LOCATION_LOOKUP
from tillroll.schema import LINEAGE, PARSED, SOURCE_ORDER

#: What :func:`load_counts` needs of the cleaned lines.
COUNTED = ("customer_id", "product_id", "order_date", *ADDRESS, "bad_order_date", "bad_ship_date", "bad_number")


def _parsers():
    return {
        "order_date": lambda c: parse_day_first(null_if_missing(c)),
        "ship_date": lambda c: parse_day_first(null_if_missing(c)),
        "sales": parse_decimal,
        "quantity": parse_int,
        "discount": parse_decimal,
        "profit": parse_decimal,
    }


def unparseable_count() -> Column:
    """How many dates and numbers of a raw line are present but fail to parse."""
    parsers = _parsers()
    return sum(((~is_missing(c)) & parsers[c](F.col(c)).isNull()).cast("int") for c in PARSED)


def unparseable_values(extract: DataFrame) -> DataFrame:
    """Every present date or number that fails to parse, with its line and column."""
    parsers = _parsers()
    entries = F.explode(F.array(*(
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("raw_value"),
            ((~is_missing(c)) & parsers[c](F.col(c)).isNull()).alias("bad"),
        )
        for c in PARSED
    ))).alias("_e")
    return (
        extract.select(*LINEAGE, entries)
        .filter(F.col("_e.bad"))
        .select(*LINEAGE, "_e.column_name", "_e.raw_value")
    )


def parse_failure_counts(extract: DataFrame) -> DataFrame:
    """Missing and present-but-unparseable counts for each parsed field."""
    parsers = _parsers()
    aggs = []
    for c in PARSED:
        aggs.append(F.count_if(is_missing(c)).alias(f"_m_{c}"))
        aggs.append(F.count_if((~is_missing(c)) & parsers[c](F.col(c)).isNull()).alias(f"_u_{c}"))
    agg = extract.agg(*aggs)
    rows = F.stack(
        F.lit(len(PARSED)),
        *(x for c in PARSED for x in (F.lit(c), F.col(f"_m_{c}"), F.col(f"_u_{c}"))),
    ).alias("column_name", "missing", "unparseable")
    return agg.select(rows).select(
        "column_name", F.col("missing").cast("bigint"), F.col("unparseable").cast("bigint")
    )


def dropped_duplicate_lines(extract: DataFrame) -> DataFrame:
    """Lines deduplication drops, each with the lineage of the line kept instead.

    The kept line per key comes from a grouped minimum (partial aggregation
    handles a key that holds many lines); it is joined back on the key with
    null-safe equality, so a heavy key is split by adaptive skew handling
    rather than sorted in one task.
    """
    keyed = extract.select(*LINEAGE, *(null_if_missing(k).alias(k) for k in DEDUP_KEYS))
    first = keyed.groupBy(*DEDUP_KEYS).agg(
        F.min(F.struct(*SOURCE_ORDER)).alias("_kept")
    ).select(
        *(F.col(k).alias(f"_k_{k}") for k in DEDUP_KEYS),
        F.col("_kept.file_name").alias("kept_file_name"),
        F.col("_kept.line_no").alias("kept_line_no"),
        F.col("_kept.received_at").alias("kept_received_at"),
    )
    cond = reduce(
        lambda a, b: a & b, (keyed[k].eqNullSafe(first[f"_k_{k}"]) for k in DEDUP_KEYS)
    )
    joined = keyed.join(first, cond, "inner")
    is_kept = (
        (F.col("file_name") == F.col("kept_file_name"))
        & (F.col("line_no") == F.col("kept_line_no"))
        & (F.col("received_at") == F.col("kept_received_at"))
    )
    return joined.filter(~is_kept).select(
        *LINEAGE, *DEDUP_KEYS, "kept_file_name", "kept_line_no", "kept_received_at"
    )


def _long(df: DataFrame) -> DataFrame:
    """A one-row aggregate as (measure, value) rows."""
    pairs = [x for c in df.columns for x in (F.lit(c), F.col(c).cast("bigint"))]
    return df.select(F.stack(F.lit(len(df.columns)), *pairs).alias("measure", "value"))


def load_counts(extract: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """The counts a transform run reports, one row per measure.

    ``clean`` are the deduplicated, cleaned lines of ``extract`` with their parse flags. Dimensions
    are counted by their distinct values and the fact by the lines and location rows of each address,
    so no key is numbered and nothing is joined.
    """
    clean = clean_lines(extract) if clean is None else clean
    raw = extract.agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if("bad_order_date").alias("bad_order_dates"),
        F.count_if("bad_ship_date").alias("bad_ship_dates"),
        F.count_if("bad_number").alias("bad_numbers"),
    )
    addresses = clean.groupBy(*ADDRESS).agg(F.count(F.lit(1)).alias("_lines"))
    lookups = addresses.groupBy(*LOCATION_LOOKUP).agg(F.sum("_lines").alias("_lines"), F.count(F.lit(1)).alias("_rows"))

    def values(column: str, name: str) -> DataFrame:
        return clean.select(column).distinct().agg(F.count(F.lit(1)).alias(name))

    places = lookups.agg(F.sum("_rows").alias("locations"), F.sum(F.col("_lines") * F.col("_rows")).alias("fact_rows"))
    parts = [
        _long(raw), _long(kept), _long(values("customer_id", "customers")), _long(values("product_id", "products")),
        _long(values("order_date", "dates")), _long(places.na.fill(0)),
    ]
    counts = reduce(DataFrame.unionByName, parts)
    removed = counts.agg(
        (
            F.sum(F.when(F.col("measure") == "raw_rows", F.col("value")))
            - F.sum(F.when(F.col("measure") == "clean_rows", F.col("value")))
        ).alias("duplicates_removed")
    )
    return counts.unionByName(_long(removed))


def location_lookup_conflicts(clean: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Addresses (city, state, postal code) matching several location rows.

    Both sides are pre-aggregated to one row per address before they are joined.
    """
    keys = list(LOCATION_LOOKUP)
    rows = dim_location.groupBy(*keys).agg(F.count(F.lit(1)).alias("location_rows")).filter(
        F.col("location_rows") > 1
    )
    lines = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("clean_lines"))
    renamed = lines.select(*(F.col(k).alias(f"_l_{k}") for k in keys), "clean_lines")
    cond = reduce(lambda a, b: a & b, (rows[k].eqNullSafe(renamed[f"_l_{k}"]) for k in keys))
    joined = rows.join(renamed, cond, "left")
    clean_lines = F.coalesce(F.col("clean_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        *keys,
        F.col("location_rows").cast("bigint"),
        clean_lines.alias("clean_lines"),
        (clean_lines * (F.col("location_rows") - 1)).cast("bigint").alias("extra_fact_rows"),
    )
