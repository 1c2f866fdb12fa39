"""Audit jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import dependencies as D
from saleslake.operators import inserts as I
from saleslake.operators import quality as Q
from saleslake.sources import tables
from saleslake.sources.catalog import EXPORTED_AS, FolderSource, source_table_list


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def not_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.not_null_audit(tables.sales(spark, tables_dir))


def primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.primary_key_audit(tables.sales(spark, tables_dir))


def type_contract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.type_contract_audit(tables.snapshots(spark, tables_dir))


def rejected_sales_rows(spark: SparkSession, tables_dir: str,
                        run_date: str | dt.date = "2025-01-10") -> DataFrame:
    """Quarantine report of one snapshot day: every row breaking the contract, with reasons."""
    rows = tables.snapshots(spark, tables_dir).where(F.col("run_date") == F.lit(_as_date(run_date)))
    return Q.rejected_rows(rows)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.exact_duplicate_rows(tables.sales(spark, tables_dir))


def product_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.product_category_conflicts(tables.sales(spark, tables_dir))


def text_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.text_variant_groups(tables.sales(spark, tables_dir))


def product_name_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.product_name_canonical(tables.sales(spark, tables_dir))


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.replayed_batches(tables.inserts(spark, tables_dir))


def insert_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.insert_lateness_profile(tables.inserts(spark, tables_dir))


def serial_id_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert rows numbered 1..n in load order ``(loaded_at, batch_id, line_no)``."""
    rows = tables.inserts(spark, tables_dir)
    numbered = I.serial_ids(rows, I.LOAD_ORDER, start=1, id_col="row_id")
    return numbered.select("row_id", *rows.columns)


def insert_delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery files that are missing, short or overlong, and rows that nobody announced."""
    return I.delivery_reconciliation(tables.read_table(spark, tables_dir, "insert_files"),
                                     tables.inserts(spark, tables_dir))


def database_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of every column of every table of the source database."""
    source = FolderSource(spark, tables_dir, files=EXPORTED_AS)
    names = sorted(r.table_name for r in source_table_list(source.catalog()).collect())
    none = spark.createDataFrame([], "table_name string, column_name string, n_rows bigint, n_nulls bigint, "
                                     "n_distinct bigint, min_value string, max_value string")
    return reduce(DataFrame.unionByName, [
        Q.column_profile(source.read(name)).select(F.lit(name).alias("table_name"), "*")
        for name in names if source.has(name)], none)


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sales columns determine others, and how many rows break each such rule."""
    return D.column_dependencies(tables.sales(spark, tables_dir))


def source_candidate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies the rows of each table of the source database."""
    source = FolderSource(spark, tables_dir, files=EXPORTED_AS)
    names = sorted(r.table_name for r in source_table_list(source.catalog()).collect())
    found = [(name, *key) for name in names if source.has(name) for key in D.key_report(source.read(name))]
    return spark.createDataFrame(found, "table_name string, key_columns string, n_columns int, n_null_rows bigint")
