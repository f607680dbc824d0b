"""What later deliveries of order lines change, and which sources deliver clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning, validation
from tillroll.operators.diagnostics import unparseable_count
from tillroll.schema import DELIVERY, MONEY_SQL, SOURCE_ORDER
from tillroll.sinks.raw_zone import received_day

CORRECTED = ("sales", "quantity", "discount", "profit")


def correction_impact(extract: DataFrame) -> DataFrame:
    """Revenue and profit per month by the first and by the last delivered version of each order line.

    A line is an order id and product id, both present. Both versions come out of one aggregation
    that combines lines before the shuffle, so a line delivered very often is no large group. Months are
    those of the first version's order date.
    """
    lines = cleaning.prepare_lines(extract).filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    version = F.struct(*SOURCE_ORDER, "order_year", "order_month", *CORRECTED)
    versions = lines.select(*cleaning.DEDUP_KEYS, version.alias("_version")).groupBy(*cleaning.DEDUP_KEYS).agg(
        F.min("_version").alias("_first"), F.max("_version").alias("_last")
    )
    changed = F.lit(False)
    for c in CORRECTED:
        changed = changed | ~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))
    sums = [
        F.sum(f"_{which}.{measure}").cast(MONEY_SQL).alias(f"{which}_{name}")
        for measure, name in (("sales", "revenue"), ("profit", "profit")) for which in ("first", "last")
    ]
    return versions.groupBy(
        F.col("_first.order_year").alias("order_year"), F.col("_first.order_month").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("pairs"), F.count_if(changed).alias("changed_pairs"), *sums)


def source_quality_scorecard(deliveries: DataFrame, extract: DataFrame) -> DataFrame:
    """Rejected deliveries, repeated lines and unreadable values per source system and month received.

    A repeat counts against the delivery that repeats the line: of the lines of a delivery, those
    that deduplication of the whole extract does not keep. The extract is read once for counts and once
    for the kept lines; everything else works on one row per delivery.
    """
    counted = validation.delivery_line_stats(extract, F.sum(unparseable_count()).alias("_unparseable"))
    gate = validation.validation_gate(deliveries, extract, stats=counted).select(*DELIVERY, "passed")
    kept = cleaning.dedup_keys(extract).groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("_kept"))
    found = (
        deliveries.select(*DELIVERY, "source_system").join(gate, list(DELIVERY))
        .join(counted.select(*DELIVERY, "rows", "_unparseable"), list(DELIVERY), "left")
        .join(kept, list(DELIVERY), "left").na.fill(0, ["rows", "_unparseable", "_kept"])
    )
    return found.groupBy("source_system", F.trunc(received_day(), "month").alias("received_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~F.col("passed")).alias("failed_deliveries"),
        F.sum("rows").cast("bigint").alias("lines"),
        F.sum(F.col("rows") - F.col("_kept")).cast("bigint").alias("dropped_lines"),
        F.sum("_unparseable").cast("bigint").alias("unparseable_values"),
    )
