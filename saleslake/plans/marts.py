"""Mart jobs over the sales table of a folder of tables (``shop_sales.parquet``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
caller decides whether to collect, write or explain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.functions.revenue import with_revenue
from saleslake.operators import marts as M
from saleslake.operators.cube import large_groups
from saleslake.schema import SALES_COLUMNS
from saleslake.sources import tables


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.sales(spark, tables_dir)


def sales_with_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales row with its exact ``revenue = quantity * price``."""
    return with_revenue(_sales(spark, tables_dir)).select(*SALES_COLUMNS, "revenue")


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sales_by_category(_sales(spark, tables_dir))


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sales_by_region(_sales(spark, tables_dir))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.product_totals(_sales(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return M.top_products(_sales(spark, tables_dir), n)


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_trend(_sales(spark, tables_dir))


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sales_totals(_sales(spark, tables_dir))


def mart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mart_counts(_sales(spark, tables_dir))


def category_region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.category_region_revenue(_sales(spark, tables_dir))


def category_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.category_daily_trend(_sales(spark, tables_dir))


def region_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.region_daily_trend(_sales(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monthly_trend(_sales(spark, tables_dir))


def returns_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.returns_by_category(_sales(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.category_revenue_share(_sales(spark, tables_dir))


def sales_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sales_grouping_sets(_sales(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return M.top_products_per_group(_sales(spark, tables_dir), "category", n)


def top_products_per_region(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return M.top_products_per_group(_sales(spark, tables_dir), "region", n)


def distinct_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.distinct_products_by_region(_sales(spark, tables_dir))


def sales_cube_large_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every combination of category, region, product and month with at least 1% of all sales rows."""
    return large_groups(_sales(spark, tables_dir))
