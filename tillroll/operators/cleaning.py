"""Typed reading and cleaning of delivered order lines.

All rules are column expressions over the raw text, so two projections produce
every derived column and Catalyst prunes what a caller does not select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_cents_half_even, to_money
from tillroll.functions.parse import parse_day_first, parse_decimal, parse_int
from tillroll.functions.text import is_missing, null_if_missing, standardize_label
from tillroll.operators.keys import keep_first
from tillroll.schema import DATES, FIELDS, LABELS, LINEAGE, MONEY, MONEY_SQL, NUMERIC, SOURCE_ORDER

TEXT_FIELDS = tuple(f for f in FIELDS if f not in NUMERIC)
DEDUP_KEYS = ("order_id", "product_id")

CLEAN_COLUMNS = LINEAGE + (
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id",
    "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit",
    "days_to_ship", "order_year", "order_month", "order_month_name", "order_quarter",
    "profit_margin",
)


def typed_read(extract: DataFrame) -> DataFrame:
    """Every line with missing values as null and the four numeric fields typed.

    ``bad_fields`` counts numeric fields that were present but did not parse.
    """
    numbers = {c: parse_decimal(c) for c in MONEY}
    numbers["quantity"] = parse_int("quantity")
    bad = sum(
        ((~is_missing(c)) & numbers[c].isNull()).cast("int") for c in NUMERIC
    )
    cols = [F.col(c) for c in LINEAGE]
    for f in FIELDS:
        cols.append(numbers[f].alias(f) if f in numbers else null_if_missing(f).alias(f))
    return extract.select(*cols, bad.cast("int").alias("bad_fields"))


def profit_margin(sales: Column, profit: Column) -> Column:
    """Profit as a percentage of sales, from cent-rounded doubles; 0 when sales is 0."""
    ratio = round_cents_half_even(profit / sales * 100)
    return F.when(sales == 0, F.lit(0.0)).when(sales.isNotNull() & profit.isNotNull(), ratio)


def date_parts(d: Column) -> dict[str, Column]:
    """Calendar year, month, full English month name and quarter of a date."""
    return {
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_month_name": F.date_format(d, "MMMM"),
        "order_quarter": F.quarter(d),
    }


def clean_labels(extract: DataFrame) -> DataFrame:
    """Raw lines with the label columns trimmed and title-cased."""
    return extract.withColumns({c: standardize_label(c) for c in LABELS})


def prepare_lines(extract: DataFrame) -> DataFrame:
    """One row per delivered line with every cleaning rule applied, before deduplication."""
    return _read_fields(clean_labels(extract))


def _read_fields(lines: DataFrame) -> DataFrame:
    """Every cleaning rule but those of the labels, which are clean already.

    Besides the cleaned columns it carries three flags used by the run counts:
    ``bad_order_date``, ``bad_ship_date`` (present but not a day-first date) and
    ``bad_number`` (some numeric field present but unparseable).

    Each field is read once, and the derived columns are computed from the values read.
    """
    bad_number = F.lit(False)
    for c in NUMERIC:
        parsed = parse_int(c) if c == "quantity" else parse_decimal(c)
        bad_number = bad_number | ((~is_missing(c)) & parsed.isNull())
    dates = {c: parse_day_first(null_if_missing(c)) for c in DATES}
    read: dict[str, Column] = {c: F.col(c) for c in LINEAGE}
    read |= {c: null_if_missing(c) for c in TEXT_FIELDS if c not in LABELS and c not in DATES}
    read |= dates | {c: round_cents_half_even(parse_decimal(c)) for c in MONEY}
    read["quantity"] = parse_int("quantity")
    read |= {f"bad_{c}": (~is_missing(c)) & dates[c].isNull() for c in DATES}
    read["bad_number"] = bad_number
    read |= {c: F.col(c) for c in LABELS}

    cols: dict[str, Column] = {c: F.col(c) for c in (*LINEAGE, *FIELDS)}
    cols |= {c: to_money(c) for c in MONEY}
    cols["days_to_ship"] = F.datediff("ship_date", "order_date")
    cols |= date_parts(F.col("order_date"))
    cols["profit_margin"] = to_money(profit_margin(F.col("sales"), F.col("profit"))).cast(MONEY_SQL)
    cols |= {c: F.col(c) for c in ("bad_order_date", "bad_ship_date", "bad_number")}
    values = lines.select(*(c.alias(name) for name, c in read.items()))
    return values.select(*(c.alias(name) for name, c in cols.items()))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line per (order_id, product_id) in source order; drop the rest.

    ``lines`` already carry the key values with missing tokens mapped to null.
    """
    return keep_first(lines, DEDUP_KEYS, SOURCE_ORDER)


def _with_keys(extract: DataFrame) -> DataFrame:
    return extract.withColumns({k: null_if_missing(k) for k in DEDUP_KEYS})


def dedup_raw(extract: DataFrame) -> DataFrame:
    """Raw lines, first per (order_id, product_id); missing tokens in these two become null."""
    return dedup_lines(_with_keys(extract))


def dedup_whole(extract: DataFrame) -> DataFrame:
    """As :func:`dedup_raw`, for lines with most of their fields.

    Few lines repeat an earlier one, so whole lines are dealt by key first and sorted once, in the
    small partitions behind the shuffle. Sorted in front of it, a large file would spill to disk. Lines
    without an order or product id may be many to one key; they are cut down before they are shuffled.
    """
    keyed = _with_keys(extract)
    known = F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    return dedup_lines(keyed.filter(known).repartition(*DEDUP_KEYS)).unionByName(dedup_lines(keyed.filter(~known)))


def clean_lines(extract: DataFrame) -> DataFrame:
    """Deduplicated lines with every cleaning rule applied, and the parse flags.

    The labels are cleaned in front of the shuffle and all other fields behind it: the code that Spark
    generates for all rules at once is too large for the JVM to compile.
    """
    return _read_fields(dedup_whole(clean_labels(extract)))


def clean_sales(extract: DataFrame) -> DataFrame:
    """The cleaned, deduplicated order lines that feed the star schema."""
    return clean_lines(extract).select(*CLEAN_COLUMNS)


def dedup_keys(extract: DataFrame) -> DataFrame:
    """Lineage and key values of the line kept per (order_id, product_id)."""
    keyed = extract.select(
        *LINEAGE, *(null_if_missing(k).alias(k) for k in DEDUP_KEYS)
    )
    return dedup_lines(keyed)
