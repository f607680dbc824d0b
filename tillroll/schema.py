"""Field names, declared warehouse limits and output types shared by the package."""

from __future__ import annotations

from pyspark.sql import types as T

# Lineage of a delivered line: which file, which position, which delivery time.
LINEAGE = ("file_name", "line_no", "received_at")

# Source order of delivered lines: earlier deliveries first, then file, then position.
SOURCE_ORDER = ("received_at", "file_name", "line_no")

# A delivery is one file received at one time; a re-sent file is a new delivery.
DELIVERY = ("file_name", "received_at")

# The twenty business fields of an order line, in file order.
FIELDS = (
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id",
    "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit",
)

# The twelve header names a delivery must carry, spelt exactly as delivered.
REQUIRED_HEADERS = (
    "Order ID", "Order Date", "Ship Date", "Customer Name",
    "Segment", "Region", "Category", "Sub-Category",
    "Sales", "Quantity", "Discount", "Profit",
)

# Label columns that are trimmed and title-cased during cleaning.
LABELS = ("segment", "region", "category", "sub_category", "ship_mode")

MONEY = ("sales", "discount", "profit")
DATES = ("order_date", "ship_date")
NUMERIC = ("sales", "quantity", "discount", "profit")
PARSED = ("order_date", "ship_date", "sales", "quantity", "discount", "profit")

MONEY_TYPE = T.DecimalType(18, 2)
MONEY_SQL = "decimal(18,2)"

# Warehouse tables: name -> columns, key column first.
DIM_DATE = ("date_key", "order_date", "order_year", "order_month", "order_month_name", "order_quarter")
DIM_CUSTOMER = ("customer_key", "customer_id", "customer_name", "segment")
DIM_PRODUCT = ("product_key", "product_id", "product_name", "category", "sub_category")
DIM_LOCATION = ("location_key", "country", "city", "state", "postal_code", "region")
FACT_MEASURES = (
    "order_id", "date_key", "customer_key", "product_key", "location_key", "ship_mode",
    "sales", "quantity", "discount", "profit", "profit_margin", "days_to_ship",
)
FACT_ORDERS = ("fact_id",) + FACT_MEASURES

# Declared limits of the warehouse tables, audited by the domain check.
# Maximum lengths in characters.
MAX_LENGTH = {
    "dim_date": {"order_month_name": 10},
    "dim_customer": {"customer_id": 20, "customer_name": 100, "segment": 30},
    "dim_product": {"product_id": 20, "product_name": 200, "category": 50, "sub_category": 50},
    "dim_location": {"country": 50, "city": 100, "state": 100, "postal_code": 20, "region": 30},
    "fact_orders": {"order_id": 30, "ship_mode": 30},
}
# Integer ranges: SMALLINT for the year, TINYINT for the small counts.
INT_RANGE = {
    "dim_date": {"order_year": (-32768, 32767), "order_month": (-128, 127), "order_quarter": (-128, 127)},
    "fact_orders": {"quantity": (-128, 127), "days_to_ship": (-128, 127)},
}
# Decimal sizes: the absolute value, rounded to cents, must stay below these bounds
# (DECIMAL(10,2) for sales and profit, DECIMAL(4,2) for discount, DECIMAL(6,2) for margin).
DECIMAL_BOUND = {
    "fact_orders": {"sales": 100000000, "profit": 100000000, "discount": 100, "profit_margin": 10000},
}
# Declared types of the columns whose stored type is wider; keys are 64-bit, text stays text.
DECLARED_TYPES = {
    "order_year": "smallint", "order_month": "tinyint", "order_quarter": "tinyint",
    "sales": "decimal(10,2)", "quantity": "tinyint", "discount": "decimal(4,2)",
    "profit": "decimal(10,2)", "profit_margin": "decimal(6,2)", "days_to_ship": "tinyint",
}
# Every warehouse column is declared NOT NULL except the postal code.
NULLABLE = {"postal_code"}

STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "fact_orders": FACT_ORDERS,
}

# Natural keys declared unique in their dimension.
UNIQUE_KEYS = {"dim_date": "order_date", "dim_customer": "customer_id", "dim_product": "product_id"}

# Fact foreign keys and the dimension each one points to.
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "customer_key": "dim_customer",
    "product_key": "dim_product",
    "location_key": "dim_location",
}
