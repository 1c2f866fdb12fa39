"""Restoring the sales table from its lake copy, and one history of all sales tables.

A restore writes one load, partitioned by ``status``: ``restored`` rows, and ``rejected`` ones with
every reason.  ``next_id`` beside it holds the number from which new ids may be given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.parsing import length_violation
from saleslake.functions.revenue import sum_quantity
from saleslake.operators.ordered import with_repeats
from saleslake.schema import SALES_COLUMNS, SALES_SCHEMA, TEXT_COLUMNS
from saleslake.session import fresh_dir
from saleslake.sources import csv as csv_io
from saleslake.sources import tables


def checked_rows(sales: DataFrame) -> DataFrame:
    """Every distinct sales row with the reasons why the declared table can't hold it.

    Reasons are ``null:COLUMN``, ``type:COLUMN`` (text over its declared length) and ``key:id``, where
    different rows share an id; none of these is preferred to the others.  Only rows whose id occurs
    again are compared with others.
    """
    rows = with_repeats(sales.select(*SALES_COLUMNS), "id")
    shared = F.count(F.lit(1)).over(Window.partitionBy("id")) > 1
    compared = rows.where("repeats").select(*SALES_COLUMNS).distinct().withColumn("shared", shared)
    distinct = rows.where("not repeats").withColumnRenamed("repeats", "shared").unionByName(compared)
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in SALES_COLUMNS]
    reasons += [F.when(length_violation(c), F.lit(f"type:{c}")) for c in TEXT_COLUMNS]
    reasons.append(F.when(F.col("id").isNotNull() & F.col("shared"), F.lit("key:id")))
    return distinct.withColumn("reasons", F.array_sort(F.array_compact(F.array(*reasons)))).drop("shared")


def restore_sales(spark: SparkSession, sales: DataFrame, root: str) -> DataFrame:
    """Replaces the restored table under ``root`` and returns it."""
    status = F.when(F.size("reasons") == 0, "restored").otherwise("rejected")
    checked_rows(sales).withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{root}/sales")
    (sales.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("next_id"))
     .write.mode("overwrite").json(f"{root}/next_id"))
    stored = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SALES_SCHEMA)}, status string")
    return stored.parquet(f"{root}/sales").where("status = 'restored'").select(*SALES_COLUMNS)


def sales_table_restore(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The sales rows that fit the declared table, one per id."""
    return restore_sales(spark, tables.sales(spark, tables_dir), root or fresh_dir(spark, "restored-sales"))


#: How each sales table of the source database names the columns of the history.
HISTORY = {
    "shop_sales": ("id", "sale_date", "quantity", "price"),
    "sales_2023": ("id", "sale_date", "quantity", "price"),
    "sales_archive": ("sale_no", "sold_on", "units", "unit_price"),
    "web_sales": ("order_id", "ordered_at", "quantity", "price"),
}


def sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the four sales tables with their source, own id, day, units, unit price and exact revenue.

    Web orders are reduced by their discount, taken to two decimals.
    """
    parts = []
    for source, (own_id, day, units, price) in HISTORY.items():
        rows = tables.read_table(spark, tables_dir, source)
        discount = F.coalesce(F.bround("discount", 2).cast("decimal(5,2)"), F.lit(0)) if source == "web_sales" else F.lit(0)
        full = (F.col(units).cast("decimal(10,0)") * F.col(price)).cast("decimal(22,2)")
        parts.append(rows.select(
            F.lit(source).alias("source"), F.col(own_id).cast("bigint").alias("source_id"), F.to_date(day).alias("sale_date"),
            F.col(units).cast("int").alias("quantity"), F.col(price).cast("decimal(10,2)").alias("price"),
            (full * (1 - discount).cast("decimal(6,2)")).cast("decimal(30,4)").alias("revenue")))
    return reduce(DataFrame.unionByName, parts)


def sales_history_all_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stores one history of all sales tables and publishes its monthly trend per table as CSV."""
    out = root or fresh_dir(spark, "sales-history")
    history = sales_history(spark, tables_dir)
    history.write.mode("overwrite").parquet(f"{out}/history")
    total = F.bround(F.coalesce(F.sum("revenue"), F.lit(0)), 2).cast("decimal(31,2)")
    trend = (spark.read.schema(history.schema).parquet(f"{out}/history")
             .groupBy("source", F.trunc("sale_date", "month").alias("sale_month"))
             .agg(F.count(F.lit(1)).alias("n_rows"), sum_quantity().alias("total_quantity"), total.alias("total_revenue")))
    csv_io.write_csv(trend.coalesce(1), f"{out}/monthly_trend.csv", compression="none")  # a row for each table and month
    return csv_io.read_csv(spark, f"{out}/monthly_trend.csv", trend.schema)
