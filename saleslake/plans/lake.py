"""Lake and catalog jobs over a folder of tables (``lake_objects``, ``catalog_tables``,
``sales_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.sources import catalog as C
from saleslake.sources import lake as L
from saleslake.sources import tables


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.snapshot_listing(tables.lake_objects(spark, tables_dir))


def snapshot_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _listing(spark, tables_dir)


def snapshot_select(spark: SparkSession, tables_dir: str, table: str = "sales",
                    fmt: str = "csv") -> DataFrame:
    return L.snapshot_select(_listing(spark, tables_dir), table, fmt)


def latest_snapshot(spark: SparkSession, tables_dir: str, table: str = "sales",
                    fmt: str = "csv") -> DataFrame:
    """Rows of the newest sales CSV snapshot only, with the day it was taken.

    The date is chosen from the object listing (so an empty newest snapshot still
    wins) and applied as a literal filter, which Parquet scans push down.
    """
    day = L.latest_snapshot_date(_listing(spark, tables_dir), table, fmt)
    rows = tables.snapshots(spark, tables_dir).where(F.col("run_date") == F.lit(day))
    return rows.select(F.col("run_date").alias("snapshot_date"),
                       "id", "product_name", "category", "quantity", "price", "sale_date", "region")


def incomplete_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.incomplete_snapshots(_listing(spark, tables_dir))


def lake_inventory_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lake_inventory_by_date(tables.lake_objects(spark, tables_dir))


def marts_source_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = tables.lake_objects(spark, tables_dir)
    return L.marts_source_lag(objects, L.snapshot_listing(objects))


def source_table_list(spark: SparkSession, tables_dir: str, schema: str = "public") -> DataFrame:
    return C.source_table_list(tables.catalog(spark, tables_dir), schema)
