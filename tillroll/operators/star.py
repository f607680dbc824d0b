"""Star schema: four dimensions with dense keys and the order-line fact.

Dimensions are built from the cleaned lines. Customers and products keep the
attributes of their first line; locations are distinct five-part addresses;
dates are the order dates that occur. Keys number each dimension 1..N in
first-seen order (dates in date order, the null date last).

The fact looks each line up in the dimensions with null-safe equality. The
address lookup uses city, state and postal code only, so an address seen with
two regions matches two location rows and the line appears once per match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import date_parts
from tillroll.operators.keys import dense_key, keep_first
from tillroll.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT_MEASURES,
    SOURCE_ORDER,
)

LOCATION_LOOKUP = ("city", "state", "postal_code")
ADDRESS = ("country", "city", "state", "postal_code", "region")


@dataclass(frozen=True)
class Star:
    """The five warehouse tables, addressed by their logical names."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    fact_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_location": self.dim_location,
            "fact_orders": self.fact_orders,
        }


def _first_seen(clean: DataFrame, keys: Sequence[str], attrs: Sequence[str], key: str) -> DataFrame:
    firsts = keep_first(clean.select(*SOURCE_ORDER, *keys, *attrs), keys, SOURCE_ORDER)
    return dense_key(firsts, SOURCE_ORDER, key)


def build_dim_customer(clean: DataFrame) -> DataFrame:
    """One row per customer id (null included) with its first name and segment."""
    return _first_seen(clean, ["customer_id"], ["customer_name", "segment"], "customer_key").select(
        *DIM_CUSTOMER
    )


def build_dim_product(clean: DataFrame) -> DataFrame:
    """One row per product id (null included) with its first name and categories."""
    return _first_seen(
        clean, ["product_id"], ["product_name", "category", "sub_category"], "product_key"
    ).select(*DIM_PRODUCT)


def build_dim_location(clean: DataFrame) -> DataFrame:
    """One row per distinct five-part address, keyed in first-seen order."""
    return _first_seen(clean, list(ADDRESS), [], "location_key").select(*DIM_LOCATION)


def build_dim_date(clean: DataFrame) -> DataFrame:
    """One row per order date that occurs, keyed by date with the null date last."""
    dates = clean.select("order_date").distinct()
    keyed = dense_key(dates, [F.col("order_date").asc_nulls_last()], "date_key")
    parts = date_parts(F.col("order_date"))
    return keyed.select(
        "date_key", "order_date", *(c.alias(name) for name, c in parts.items())
    ).select(*DIM_DATE)


def _lookup(left: DataFrame, dim: DataFrame, on: Sequence[str], key: str) -> DataFrame:
    """Left join adding ``key`` where every ``on`` column matches, null matching null."""
    renamed = dim.select(key, *(F.col(c).alias(f"_d_{c}") for c in on))
    cond = None
    for c in on:
        eq = left[c].eqNullSafe(renamed[f"_d_{c}"])
        cond = eq if cond is None else cond & eq
    joined = left.join(renamed, cond, "left")
    return joined.drop(*(f"_d_{c}" for c in on))


def build_fact_lines(
    clean: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_location: DataFrame,
    dim_date: DataFrame,
    location_keys: Sequence[str] = LOCATION_LOOKUP,
) -> DataFrame:
    """The fact with the source order of each line kept alongside (for load ordering)."""
    base = clean.select(
        *SOURCE_ORDER, "order_id", "order_date", "customer_id", "product_id",
        *dict.fromkeys(location_keys), "ship_mode", "sales", "quantity", "discount", "profit",
        "profit_margin", "days_to_ship",
    )
    f = _lookup(base, dim_customer, ["customer_id"], "customer_key")
    f = _lookup(f, dim_product, ["product_id"], "product_key")
    f = _lookup(f, dim_location, list(location_keys), "location_key")
    f = _lookup(f, dim_date, ["order_date"], "date_key")
    return f.select(*SOURCE_ORDER, *FACT_MEASURES)


def build_star(clean: DataFrame, location_keys: Sequence[str] = LOCATION_LOOKUP) -> tuple[Star, DataFrame]:
    """All four dimensions and the fact from cleaned lines.

    Returns the star (fact without lineage) and the fact with its source order,
    which the warehouse load uses to number ``fact_id``.
    """
    dim_customer = build_dim_customer(clean)
    dim_product = build_dim_product(clean)
    dim_location = build_dim_location(clean)
    dim_date = build_dim_date(clean)
    lines = build_fact_lines(clean, dim_customer, dim_product, dim_location, dim_date, location_keys)
    star = Star(dim_date, dim_customer, dim_product, dim_location, lines.select(*FACT_MEASURES))
    return star, lines
