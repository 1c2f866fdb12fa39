"""End-to-end jobs: table snapshots, the daily marts run, reruns and the run report.

Under an output root (any Hadoop-compatible URI), ``raw/{csv|parquet}/{table}/run_date={D}/``
holds dated table snapshots and ``processed/{D}/`` the published marts of one run date (see
:mod:`saleslake.plans.publishing`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import marts as M
from saleslake.operators.ordered import materialise
from saleslake.operators.report import report_lines, write_report
from saleslake.plans import publishing
from saleslake.plans.appends import sales_inserts_exactly_once
from saleslake.plans.loads import OUTCOMES, QUARANTINE, TYPED, type_records, type_snapshot_rows
from saleslake.schema import CSV_TEXT_SCHEMA, SALES_COLUMNS
from saleslake.session import fresh_dir, open_writers
from saleslake.sources import csv as csv_io
from saleslake.sources import lake, tables
from saleslake.sources.catalog import EXPORTED_AS, FolderSource, source_table_list


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


# --------------------------------------------------------------------------- snapshots

def snapshot_table(df: DataFrame, root: str, table: str, run_date: dt.date) -> int:
    """Copies one table to dated Parquet and CSV snapshots from a single read.

    The Parquet copy is written first, counting rows as they pass; the CSV copy is
    then derived from the Parquet just written, so the source is read once.  Each
    copy replaces that day's copy and gets its ``_SUCCESS`` marker only when
    completely written.
    """
    spark = df.sparkSession
    day = run_date.isoformat()
    parquet_dir = f"{root}/raw/parquet/{table}/run_date={day}"
    csv_dir = f"{root}/raw/csv/{table}/run_date={day}"
    counted, obs = _counted(df)
    counted.write.mode("overwrite").parquet(parquet_dir)
    n_rows = int(obs.get["n"])
    csv_io.write_csv(spark.read.schema(df.schema).parquet(parquet_dir), csv_dir)
    return n_rows


def sales_table_snapshot(spark: SparkSession, tables_dir: str, run_date: str | dt.date = "2025-01-10",
                         root: str | None = None, table: str = "sales") -> DataFrame:
    """Snapshots the source ``sales`` table (``shop_sales`` in the folder) for one day."""
    day = _as_date(run_date)
    out = root or fresh_dir(spark, "lake")
    source = FolderSource(spark, tables_dir, files={"sales": tables.SALES})
    n_rows = snapshot_table(source.read(table), out, table, day)
    return spark.createDataFrame([(table, day, n_rows)],
                                 "table_name string, run_date date, n_rows bigint")


def snapshot_database(source, root: str, run_date: dt.date, schema: str = "public") -> DataFrame:
    """Snapshots every base table the source lists for ``schema``.

    Only table names and row counts reach the driver.  An exported database has no
    file for a table without rows; such a table is reported as ``empty``.
    """
    spark = source.spark
    names = sorted(r.table_name for r in source_table_list(source.catalog(), schema).collect())
    manifest = []
    for name in names:
        if hasattr(source, "has") and not source.has(name):
            manifest.append((name, run_date, 0, "empty"))
            continue
        manifest.append((name, run_date, snapshot_table(source.read(name), root, name, run_date), "copied"))
    return spark.createDataFrame(
        manifest, "table_name string, run_date date, n_rows bigint, status string")


def manifest_totals(manifest: DataFrame) -> DataFrame:
    """Tables copied and rows copied by one database snapshot, from its manifest."""
    return manifest.agg(F.count(F.lit(1)).alias("n_tables"),
                      F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("total_rows"))


def database_snapshot(spark: SparkSession, tables_dir: str, run_date: str | dt.date = "2025-01-10",
                      root: str | None = None, schema: str = "public") -> DataFrame:
    """Snapshots the base tables of the exported database in ``tables_dir``."""
    source = FolderSource(spark, tables_dir, files=EXPORTED_AS)
    return snapshot_database(source, root or fresh_dir(spark, "lake"), _as_date(run_date), schema)


# --------------------------------------------------------------------------- marts run

def csv_snapshot_reader(spark: SparkSession, root: str, table: str = "sales") -> Callable[[dt.date], DataFrame]:
    """Reads ``raw/csv/{table}/run_date=D`` of a lake as text rows."""
    def read(day: dt.date) -> DataFrame:
        return csv_io.read_csv(spark, f"{root}/raw/csv/{table}/run_date={day.isoformat()}", CSV_TEXT_SCHEMA)
    return read


def table_snapshot_reader(snapshots: DataFrame) -> Callable[[dt.date], DataFrame]:
    """Reads one day of a table of text snapshots (``run_date`` plus text columns)."""
    def read(day: dt.date) -> DataFrame:
        return snapshots.where(F.col("run_date") == F.lit(day)).select(*SALES_COLUMNS)
    return read


def run_sales_marts(spark: SparkSession, objects: DataFrame,
                    read_snapshot: Callable[[dt.date], DataFrame], out_root: str,
                    run_date: dt.date) -> DataFrame:
    """The daily marts job for one run date; returns its manifest.

    Picks the newest ``sales`` CSV snapshot not after ``run_date`` from the
    listing, then publishes the marts of that snapshot (:func:`publish_marts`).
    """
    snap_day = lake.latest_snapshot_date(lake.snapshot_listing(objects), "sales", "csv",
                                         not_after=run_date)
    if snap_day is None:
        raise lake.LakeError(f"no sales csv snapshot on or before {run_date.isoformat()}")
    return publish_marts(spark, read_snapshot, out_root, run_date, snap_day)


def publish_marts(spark: SparkSession, read_snapshot: Callable[[dt.date], DataFrame], out_root: str,
                  run_date: dt.date, snap_day: dt.date) -> DataFrame:
    """Types the ``snap_day`` snapshot (rejected rows go to the set's quarantine with reasons)
    and publishes its marts and report for ``run_date``."""
    outcome = type_snapshot_rows(read_snapshot(snap_day), snap_day)
    return publishing.publish_load(publishing.new_set(spark, out_root, run_date), outcome, snap_day)


def published_marts(spark: SparkSession, out_root: str, run_date: dt.date) -> DataFrame:
    """The rows of a date's published marts: ``name``, ``key`` and the marts' measures."""
    return publishing.read_marts(spark, publishing.published_sets(spark, out_root, run_date)[0])


def sales_marts_run(spark: SparkSession, tables_dir: str, run_date: str | dt.date = "2025-01-10",
                    out_root: str | None = None) -> DataFrame:
    """The daily marts job over the lake listing and text snapshots of ``tables_dir``."""
    out = out_root or fresh_dir(spark, "marts")
    return run_sales_marts(spark, tables.lake_objects(spark, tables_dir),
                           table_snapshot_reader(tables.snapshots(spark, tables_dir)),
                           out, _as_date(run_date))


def daily_marts_refresh(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Runs the marts job for every snapshot day in order, reruns the newest day (as a
    restart would), and returns the publication history kept in the output folder."""
    out = out_root or fresh_dir(spark, "marts")
    snapshots = tables.snapshots(spark, tables_dir)
    days = [r.run_date for r in snapshots.select("run_date").distinct().orderBy("run_date").collect()]
    objects = tables.lake_objects(spark, tables_dir)
    reader = table_snapshot_reader(snapshots)
    for day in days + days[-1:]:
        run_sales_marts(spark, objects, reader, out, day)
    return publishing.read_manifests(spark, out).select("run_date", "name", "n_rows")


def transfer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tables and rows a snapshot of the source database copies."""
    return manifest_totals(database_snapshot(spark, tables_dir))


def sales_marts_run_quarantine(spark: SparkSession, tables_dir: str, run_date: str | dt.date = "2025-01-10",
                               out_root: str | None = None) -> DataFrame:
    """The snapshot rows that a marts run rejected, as stored, with the columns that did not parse."""
    day, out = _as_date(run_date), out_root or fresh_dir(spark, "marts")
    sales_marts_run(spark, tables_dir, day, out)
    schema = type_snapshot_rows(spark.createDataFrame([], CSV_TEXT_SCHEMA), day).schema
    stored = spark.read.schema(schema).parquet(f"{publishing.published_sets(spark, out, day)[0].folder}/load")
    return stored.where(F.col("load_status") == QUARANTINE).select(
        F.lit(day).alias("run_date"), "snapshot_date", *[F.col(f"text_{c}").alias(c) for c in SALES_COLUMNS],
        F.array_sort("failed_columns").alias("reasons"))


def database_to_marts_run(spark: SparkSession, tables_dir: str, run_date: str | dt.date = "2025-01-10",
                          root: str | None = None) -> DataFrame:
    """Copies the source database into a lake, publishes the marts of the newest sales copy
    found there, and returns their rows."""
    day, lake_root = _as_date(run_date), root or fresh_dir(spark, "lake")
    database_snapshot(spark, tables_dir, day, lake_root)
    run_sales_marts(spark, lake.list_objects(spark, lake_root), csv_snapshot_reader(spark, lake_root),
                    lake_root, day)
    return published_marts(spark, lake_root, day)


def snapshot_marts_backfill(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                            parallel_dates: int = 8) -> DataFrame:
    """Publishes the marts of every snapshot date, as after an outage, and returns their rows.

    All snapshots are typed and grouped in one pass; the dates are then written side by side.
    """
    out = out_root or fresh_dir(spark, "marts")
    typed = type_snapshot_rows(tables.snapshots(spark, tables_dir), F.col("run_date"))
    typed = materialise(typed, "typed-snapshots")
    accepted = typed.where(F.col("load_status") == TYPED)
    groups = materialise(M.mart_groups(accepted, by=("snapshot_date",)), "mart-groups")
    days = [r.snapshot_date for r in typed.select("snapshot_date").distinct().collect()]

    def publish(day: dt.date) -> None:
        target, own = publishing.new_set(spark, out, day), F.col("snapshot_date") == F.lit(day)
        n_quarantine = publishing.write_load_outcome(target, typed.where(own))
        counts = dict(publishing.write_marts(target, groups.where(own)))
        publishing.publish(spark, target, day, counts | {"quarantine": n_quarantine})

    # Set here too, since all threads share the session's settings.
    with open_writers(spark, len(OUTCOMES)), ThreadPoolExecutor(max_workers=parallel_dates) as pool:
        list(pool.map(publish, days))
    rows = [publishing.read_marts(spark, one).select(F.lit(one.run_date).alias("run_date"), "*")
            for one in publishing.published_sets(spark, out)]
    return reduce(DataFrame.unionByName, rows, spark.createDataFrame([], "run_date date, " + publishing.MART_ROWS))


def feeds_to_marts_run(spark: SparkSession, tables_dir: str, run_date: str | dt.date = "2025-01-10",
                       out_root: str | None = None) -> DataFrame:
    """Combines the sales table, the delivered insert batches and the JSON exports into one
    stored table, publishes its marts and returns their rows.

    Lines that are no sales go to the quarantine, each once however often its file was delivered.
    """
    day, out = _as_date(run_date), out_root or fresh_dir(spark, "marts")
    records = type_records(tables.records(spark, tables_dir).dropDuplicates(["line_id"]))
    feeds = [feed.select(*SALES_COLUMNS, F.lit(TYPED).alias("load_status"))
             for feed in (tables.sales(spark, tables_dir), sales_inserts_exactly_once(spark, tables_dir))]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [records, *feeds])
    publishing.publish_load(publishing.new_set(spark, out, day), combined, None)
    return published_marts(spark, out, day)


def run_report(spark: SparkSession, tables_dir: str, run_date: str | dt.date = "2025-01-10",
               root: str = "s3://etl-data", out_root: str | None = None) -> DataFrame:
    """The run report over the sales table, stored as ``processed/{D}/report.txt``."""
    day = _as_date(run_date)
    out = out_root or fresh_dir(spark, "report")
    lines = report_lines(M.sales_totals(tables.sales(spark, tables_dir)), day, f"{root.rstrip('/')}/processed/{day.isoformat()}")
    write_report(lines, f"{out}/processed/{day.isoformat()}/report.txt")
    return lines
