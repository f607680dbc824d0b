"""Parquet tables in a folder: the extract, the delivery log and a warehouse.

A folder holds one ``<name>.parquet`` per table. Readers only declare the scan;
Spark pushes column selection and filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.star import Star
from tillroll.schema import DELIVERY


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_extract(spark: SparkSession, base_dir: str, name: str = "order_extract") -> DataFrame:
    """Delivered order lines: lineage columns and the twenty raw text fields."""
    return read_table(spark, base_dir, name)


def read_deliveries(spark: SparkSession, base_dir: str, name: str = "extract_files") -> DataFrame:
    """One row per delivery (file name and receipt time), copies of a delivery removed."""
    return read_table(spark, base_dir, name).dropDuplicates(list(DELIVERY))


WAREHOUSE_NAMES = ("dim_date", "dim_customer", "dim_product", "dim_location", "fact_orders")


def read_warehouse(spark: SparkSession, base_dir: str, prefix: str = "wh_") -> Star:
    """The five warehouse tables stored as ``<prefix><name>.parquet``."""
    t = {n: read_table(spark, base_dir, prefix + n) for n in WAREHOUSE_NAMES}
    return Star(t["dim_date"], t["dim_customer"], t["dim_product"], t["dim_location"], t["fact_orders"])


def warehouse_names(prefix: str = "wh_") -> dict[str, str]:
    """Logical table name to stored table name."""
    return {n: prefix + n for n in WAREHOUSE_NAMES}


def with_delivery_size(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(*DELIVERY, F.col("byte_size"))
