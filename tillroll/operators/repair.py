"""Repair of fact rows that an ambiguous address lookup stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.star import LOCATION_LOOKUP, Star


def lookup_copies(star: Star) -> DataFrame:
    """Fact rows at an address with several location rows, with the location that their line keeps.

    Rows are copies when they are equal but for ``fact_id`` and ``location_key`` and their locations
    share city, state and postal code (null equals null). ``kept_location_key`` is the smallest
    location of each set of copies. Only rows at such addresses are grouped, a small share of the
    fact; the rest is neither moved nor returned.
    """
    address = list(LOCATION_LOOKUP)
    shared = star.dim_location.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*address)))
    shared = shared.filter(F.col("_rows") > 1).select("location_key", *(F.col(c).alias(f"_{c}") for c in address))
    fact = star.fact_orders
    content = [c for c in fact.columns if c not in ("fact_id", "location_key")]
    copies = Window.partitionBy(*content, *(f"_{c}" for c in address))
    return (
        fact.join(shared, "location_key")
        .withColumn("kept_location_key", F.min("location_key").over(copies))
        .select(*fact.columns, "kept_location_key")
    )


def without_lookup_copies(fact: DataFrame, copies: DataFrame) -> DataFrame:
    """The fact with one location per line; ``copies`` come from :func:`lookup_copies`.

    Equal lines stored at the location that stays all remain, as do rows without a known location.
    Repairing a repaired fact removes nothing.
    """
    elsewhere = fact.join(copies.select("location_key").distinct(), "location_key", "left_anti").select(*fact.columns)
    return elsewhere.unionByName(copies.filter(F.col("location_key") == F.col("kept_location_key")).select(*fact.columns))
