"""Schemas of the sales table and of the feeds around it.

The source database declares ``sales`` as::

    id           SERIAL PRIMARY KEY
    product_name VARCHAR(100)   NOT NULL
    category     VARCHAR(50)    NOT NULL
    quantity     INTEGER        NOT NULL
    price        DECIMAL(10, 2) NOT NULL
    sale_date    DATE           NOT NULL
    region       VARCHAR(50)    NOT NULL

Copies of the table enforce none of it, so every Spark field is nullable and
the declared limits live in :data:`SALES_CONTRACT` for the audits.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES_COLUMNS = ["id", "product_name", "category", "quantity", "price", "sale_date", "region"]
VALUE_COLUMNS = ["product_name", "category", "quantity", "price", "sale_date", "region"]
TEXT_COLUMNS = ["product_name", "category", "region"]

PRICE_TYPE = T.DecimalType(10, 2)
REVENUE_TYPE = T.DecimalType(21, 2)
REVENUE_SUM_TYPE = T.DecimalType(31, 2)

SALES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("sale_date", T.DateType()),
    T.StructField("region", T.StringType()),
])

# Declared column kinds: the Spark type a value must parse to, or a maximum
# number of characters for VARCHAR columns.
SALES_CONTRACT = {
    "id": ("bigint", None),
    "product_name": ("varchar", 100),
    "category": ("varchar", 50),
    "quantity": ("int", None),
    "price": ("decimal(10,2)", None),
    "sale_date": ("date", None),
    "region": ("varchar", 50),
}

# A CSV snapshot read as text: every field a string, plus the snapshot day.
SNAPSHOT_TEXT_SCHEMA = T.StructType(
    [T.StructField("run_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

INSERTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("region", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

RECORDS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

LAKE_OBJECTS_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("etag", T.StringType()),
    T.StructField("storage_class", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_catalog", T.StringType()),
    T.StructField("table_schema", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("table_type", T.StringType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("run_date", T.DateType()),
])
