"""Ordered deduplication and dense surrogate keys that scale past one task.

``keep_first`` keeps the first row per key in a given total order. Spark plans
``row_number() == 1`` as a ``WindowGroupLimit`` on both sides of the shuffle, so
a hot key is cut down to one row per map task before it is shuffled.

``dense_key`` numbers rows 1..N without gaps in a given total order without a
global single-partition window: rows are range-partitioned on the order and
sorted within each partition; each row takes its partition id and position in
the same stage; that result is written once as Parquet under the session's
checkpoint folder, so the per-partition sizes and the numbering read the very
same rows; and a per-partition offset (one row per partition, so bounded by
the partition count) is broadcast back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _orders(order: OrderSpec) -> list[Column]:
    return [F.col(o).asc() if isinstance(o, str) else o for o in order]


def keep_first(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """One row per distinct ``keys`` (null equals null): the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") == 1).drop("_pos")


def dense_key(
    df: DataFrame, order: OrderSpec, key: str, partitions: int | None = None
) -> DataFrame:
    """Add ``key`` numbering the rows 1..N in ``order``, as the first column.

    ``order`` must be a total order over the rows (ties would be numbered in an
    arbitrary but gap-free way). The range partitioning is sampled at run
    time, so the numbered rows are written once (under the session's
    checkpoint folder) before sizes are taken from them.
    """
    from tillroll.session import checkpoint_dir
    from tillroll.sinks.staging import stage

    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/dense-keys/{uuid.uuid4().hex}"
    return offset_keys(stage(in_ranges(df, order, partitions), folder), key).select(key, *df.columns)


def in_ranges(df: DataFrame, order: OrderSpec, partitions: int | None = None) -> DataFrame:
    """The rows dealt to ranges of ``order`` and sorted, each with its partition and position.

    Without an explicit count adaptive execution may merge adjacent ranges of a small input; merged
    ranges stay in order, so the numbering is unaffected.
    """
    orders = _orders(order)
    ranged = df.repartitionByRange(partitions, *orders) if partitions else df.repartitionByRange(*orders)
    return ranged.sortWithinPartitions(*orders).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
    )


def offset_keys(numbered: DataFrame, key: str) -> DataFrame:
    """Number the rows of :func:`in_ranges` 1..N; ``numbered`` must be stored, not computed anew per use."""
    sizes = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return numbered.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    )
