"""Catalog entries for the warehouse: typed table DDL and views over the published version."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tillroll.sinks.warehouse import current_version, version_path
from tillroll.sources.tables import WAREHOUSE_NAMES

_MONEY = T.DecimalType(18, 2)

# Stored types of the five tables: keys as BIGINT, money as DECIMAL(18,2), labels as text.
TABLE_SCHEMAS = {
    "dim_date": T.StructType([
        T.StructField("date_key", T.LongType(), False), T.StructField("order_date", T.DateType()),
        T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType()),
        T.StructField("order_month_name", T.StringType()), T.StructField("order_quarter", T.IntegerType()),
    ]),
    "dim_customer": T.StructType([
        T.StructField("customer_key", T.LongType(), False), T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()), T.StructField("segment", T.StringType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_key", T.LongType(), False), T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()), T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]),
    "dim_location": T.StructType([
        T.StructField("location_key", T.LongType(), False), T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()), T.StructField("region", T.StringType()),
    ]),
    "fact_orders": T.StructType([
        T.StructField("fact_id", T.LongType(), False), T.StructField("order_id", T.StringType()),
        T.StructField("date_key", T.LongType()), T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()), T.StructField("location_key", T.LongType()),
        T.StructField("ship_mode", T.StringType()), T.StructField("sales", _MONEY),
        T.StructField("quantity", T.IntegerType()), T.StructField("discount", _MONEY),
        T.StructField("profit", _MONEY), T.StructField("profit_margin", _MONEY),
        T.StructField("days_to_ship", T.IntegerType()),
    ]),
}


def warehouse_ddl(database: str, location: str | None = None) -> list[str]:
    """Statements creating the database and the five typed tables if they are absent."""
    statements = [f"CREATE DATABASE IF NOT EXISTS {database}"]
    for name in WAREHOUSE_NAMES:
        cols = ", ".join(
            f"{f.name} {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
            for f in TABLE_SCHEMAS[name].fields
        )
        where = f" LOCATION '{location.rstrip('/')}/{name}'" if location else ""
        statements.append(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet{where}")
    return statements


def create_warehouse(spark: SparkSession, database: str, location: str | None = None) -> None:
    for statement in warehouse_ddl(database, location):
        spark.sql(statement)


def register_published(spark: SparkSession, root: str, database: str) -> str:
    """Point ``database.<table>`` views at the current published version; returns it."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    base = version_path(root, version)
    for name in WAREHOUSE_NAMES:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{base}/{name}`")
    return version
