"""Jobs over the dated text snapshots of the sales table (``sales_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import snapshots as SN
from saleslake.sources import tables


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SN.snapshot_row_counts(tables.snapshots(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SN.snapshot_changes(tables.snapshots(spark, tables_dir))


def late_rows_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SN.late_rows_by_snapshot(tables.snapshots(spark, tables_dir))


def price_changes_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SN.price_changes_between_snapshots(tables.snapshots(spark, tables_dir))


def snapshot_totals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SN.snapshot_totals_history(tables.snapshots(spark, tables_dir))


def category_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each category's revenue moved between two snapshots: new, vanished and changed sales."""
    return SN.category_revenue_bridge(tables.snapshots(spark, tables_dir))
