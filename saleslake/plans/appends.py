"""Appending insert batches to the typed sales table.

The target is a catalog table created with the sales schema if it does not
exist (seeded with the current sales rows).  Rows are appended with
``INSERT INTO ... BY NAME``: columns match by name, not position, and values are
coerced to the table's types under the ANSI store-assignment rules.

New ids continue after the table's greatest id, numbered in load order by the
distributed ordered scan (no single-partition window).

:func:`append_exactly_once` keeps a ledger of loaded lines ``(batch_id,
line_no)`` beside the table.  Each run appends only lines absent from the
ledger: it first writes the new rows, ids included, as one complete ledger
entry, then appends that entry to the table.  The next run appends whatever ledger
rows the table lacks, so a run that stopped anywhere in between is finished, and
replays and restarts append nothing twice and never renumber.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators.inserts import LOAD_ORDER, first_delivery, serial_ids, typed_insert_values
from saleslake.operators.ordered import materialise
from saleslake.schema import SALES_COLUMNS, SALES_SCHEMA
from saleslake.session import fresh_dir
from saleslake.sources import fs, tables


def _sql_type(dtype) -> str:
    return dtype.simpleString()


def create_sales_table(spark: SparkSession, name: str, location: str, seed: DataFrame | None = None) -> None:
    """Creates the typed sales table unless it exists; a new table is seeded with ``seed``.

    The seed is written first, to a folder of its own under ``location``, and the table is
    created over it: a table that exists is seeded, wherever an earlier run stopped.
    """
    if spark.catalog.tableExists(name):
        return
    folder = f"{location}/{uuid.uuid4().hex}"
    if seed is not None:
        seed.select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields]).write.parquet(folder)
    columns = ", ".join(f"{f.name} {_sql_type(f.dataType)}" for f in SALES_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{folder}'")


def append_by_name(spark: SparkSession, name: str, rows: DataFrame) -> None:
    view = f"append_{uuid.uuid4().hex[:12]}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _max_id(spark: SparkSession, name: str) -> int:
    return spark.table(name).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def as_sales_rows(inserts: DataFrame) -> DataFrame:
    """Insert rows converted to sales values (no id yet), keeping the load-order keys."""
    typed = typed_insert_values(inserts)
    return typed.select(*LOAD_ORDER, *[F.col(f"t_{c}").alias(c) for c in SALES_COLUMNS if c != "id"])


def append_inserts(spark: SparkSession, name: str, inserts: DataFrame) -> DataFrame:
    """Appends every insert row (replays and repeats included) with ids after the table's
    greatest id; returns the appended rows."""
    start = _max_id(spark, name) + 1
    rows = as_sales_rows(inserts)
    numbered = serial_ids(rows, LOAD_ORDER, start=start, id_col="id")
    staged_dir = fresh_dir(spark, "appended")
    numbered.select(*SALES_COLUMNS).write.parquet(staged_dir)
    appended = spark.read.parquet(staged_dir)
    append_by_name(spark, name, appended)
    return appended


def sales_inserts_append(spark: SparkSession, tables_dir: str, table: str | None = None,
                         location: str | None = None) -> DataFrame:
    """Creates the sales table if missing (seeded with the sales rows) and appends the
    delivered insert batches; returns the appended rows."""
    name = table or f"sales_{uuid.uuid4().hex[:10]}"
    create_sales_table(spark, name, location or fresh_dir(spark, "sales-table"),
                       tables.sales(spark, tables_dir))
    return append_inserts(spark, name, tables.inserts(spark, tables_dir))


LEDGER_COLUMNS = ["batch_id", "line_no", "loaded_at"] + SALES_COLUMNS


def append_exactly_once(spark: SparkSession, name: str, inserts: DataFrame, state_dir: str) -> DataFrame:
    """Appends each insert line once; returns every line appended so far by this ledger."""
    ledger_root = f"{state_dir}/ledger"
    runs = [r for r in fs.child_folders(spark, ledger_root) if fs.is_complete(spark, f"{ledger_root}/{r}")]
    if runs:
        # Rows of the ledger that the table lacks are those of a run that stopped.
        ledger = spark.read.parquet(*[f"{ledger_root}/{r}" for r in runs]).select(*SALES_COLUMNS)
        lacking = materialise(ledger.join(spark.table(name).select("id"), "id", "left_anti"), "lacking-rows")
        if not lacking.isEmpty():
            append_by_name(spark, name, lacking)

    first, conflicts = first_delivery(inserts)
    if runs:
        loaded = spark.read.parquet(*[f"{ledger_root}/{r}" for r in runs]).select("batch_id", "line_no")
        first = first.join(loaded, ["batch_id", "line_no"], "left_anti")
        conflicts = conflicts.join(loaded, ["batch_id", "line_no"], "left_anti")
    run = f"run={len(runs):06d}"
    conflicts.write.mode("overwrite").parquet(f"{state_dir}/conflicts/{run}")

    start = _max_id(spark, name) + 1
    rows = as_sales_rows(first)
    numbered = serial_ids(rows, LOAD_ORDER, start=start, id_col="id")
    numbered.select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{ledger_root}/{run}")
    append_by_name(spark, name, spark.read.parquet(f"{ledger_root}/{run}").select(*SALES_COLUMNS))
    return spark.read.parquet(*[f"{ledger_root}/{r}" for r in runs + [run]]).select(*LEDGER_COLUMNS)


def sales_inserts_exactly_once(spark: SparkSession, tables_dir: str, table: str | None = None,
                               location: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Creates the sales table if missing and appends each insert line exactly once."""
    name = table or f"sales_{uuid.uuid4().hex[:10]}"
    create_sales_table(spark, name, location or fresh_dir(spark, "sales-table"),
                       tables.sales(spark, tables_dir))
    return append_exactly_once(spark, name, tables.inserts(spark, tables_dir),
                               state_dir or fresh_dir(spark, "insert-ledger"))
