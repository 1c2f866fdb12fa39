"""Readers for the tables of a folder of Parquet files (``{folder}/{name}.parquet``).

Each reader applies an explicit schema, so nothing is inferred and Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake import schema as S

SALES = "shop_sales"
SNAPSHOTS = "sales_snapshots"
INSERTS = "sales_inserts"
RECORDS = "sales_records"
LAKE_OBJECTS = "lake_objects"
CATALOG = "catalog_tables"

_SCHEMAS = {
    SALES: S.SALES_SCHEMA,
    SNAPSHOTS: S.SNAPSHOT_TEXT_SCHEMA,
    INSERTS: S.INSERTS_SCHEMA,
    RECORDS: S.RECORDS_SCHEMA,
    LAKE_OBJECTS: S.LAKE_OBJECTS_SCHEMA,
    CATALOG: S.CATALOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder, with its known schema when there is one."""
    reader = spark.read
    known = _SCHEMAS.get(name)
    if known is not None:
        reader = reader.schema(known)
    return reader.parquet(table_path(folder, name))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES)


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOTS)


def inserts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INSERTS)


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def lake_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LAKE_OBJECTS)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)
