"""Time-series, approximate, sampled and learned analyses of the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import models, sketches, timeseries
from saleslake.sources import tables


def daily_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.daily_running_revenue(tables.sales(spark, tables_dir))


def revenue_7day_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.revenue_7day_average(tables.sales(spark, tables_dir))


def monthly_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_year_over_year(tables.sales(spark, tables_dir))


def revenue_pareto_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.revenue_pareto_products(tables.sales(spark, tables_dir))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.daily_revenue_forecast(tables.sales(spark, tables_dir))


def approx_distinct_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_products_by_region(tables.sales(spark, tables_dir))


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles_by_category(tables.sales(spark, tables_dir))


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_heavy_products(tables.sales(spark, tables_dir))


def sampled_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.sampled_revenue_by_category(tables.sales(spark, tables_dir))


def product_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_segments_kmeans(tables.sales(spark, tables_dir))


def category_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.category_from_name(tables.sales(spark, tables_dir))


def price_anomaly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_anomaly_rows(tables.sales(spark, tables_dir))
