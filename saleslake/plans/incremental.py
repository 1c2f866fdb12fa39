"""Marts kept current by applying only what changed between daily snapshots.

Two neighbouring snapshots are compared as multisets of text rows.  Only the rows that one of
them has more often than the other are typed, and their values, counted once for each copy
too many or too few, are added to or taken from the stored sums of their groups.

Under ``{root}``, ``marts/v={D}/part=state`` holds the sums of every group on date ``D`` and
``part=changes`` the mart rows that changed on the dates merged with it.  ``marts_log/v={D}``
completes a version.  A run that stopped before is repeated, and snapshots that a complete
version covers are skipped.  A late snapshot is merged in its place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions.parsing import parse_sales_text
from saleslake.functions.revenue import revenue
from saleslake.functions.text import iso_date
from saleslake.plans.versions import VERSION, last_valid, snapshot_days, write_log
from saleslake.schema import SALES_COLUMNS
from saleslake.session import fresh_dir
from saleslake.sources import tables

#: The marts by their key column, and the measures that each one shows.
MARTS = {
    "category": ("sales_by_category", ("total_quantity", "total_revenue", "avg_price", "orders")),
    "region": ("sales_by_region", ("total_quantity", "total_revenue", "orders")),
    "product_name": ("product_totals", ("total_quantity", "total_revenue")),
    "sale_date": ("daily_trend", ("total_revenue", "orders")),
}
MEASURES = {"total_quantity": "bigint", "total_revenue": "decimal(31,2)", "avg_price": "decimal(12,2)", "orders": "bigint"}
SUMS = {"total_quantity": "bigint", "total_revenue": "decimal(31,2)", "prices": "decimal(20,2)", "n_prices": "bigint",
        "orders": "bigint", "n_rows": "bigint"}
STORED = ("run_date date, name string, key string, " + ", ".join(f"{n} {k}" for n, k in SUMS.items())
          + ", change string, avg_price decimal(12,2), part string")


def changed_rows(snapshots: DataFrame, dates: list[dt.date], first: bool) -> DataFrame:
    """Text rows that a date holds more (``copies`` > 0) or less often than the date before it.

    Without an earlier state (``first``), all rows of the first date are new.
    """
    sides = [(day, day, 1) for day in dates[0 if first else 1:]]
    sides += [(before, day, -1) for before, day in zip(dates, dates[1:])]
    compared = snapshots.sparkSession.createDataFrame(sides, "run_date date, compared date, copies int")
    return (snapshots.join(F.broadcast(compared), "run_date")  # two rows for each date
            .groupBy(F.col("compared").alias("run_date"), *SALES_COLUMNS)
            .agg(F.sum("copies").alias("copies")).where("copies != 0"))


def group_changes(changed: DataFrame) -> DataFrame:
    """What changed rows add to the sums of each mart's groups, per date."""
    typed = parse_sales_text(changed).where(F.size("failed_columns") == 0).select(
        "run_date", F.col("copies").cast("decimal(10,0)").alias("copies"),
        *[F.col(f"t_{name}").alias(name) for name in SALES_COLUMNS])
    copies, keys = F.col("copies"), list(MARTS)
    grouped = typed.groupingSets([["run_date", key] for key in keys], "run_date", *keys).agg(
        F.sum(copies * F.col("quantity")).alias("total_quantity"), F.sum(copies * revenue()).alias("total_revenue"),
        F.sum(copies * F.col("price")).alias("prices"), F.sum(F.when(F.col("price").isNotNull(), copies)).alias("n_prices"),
        F.sum(F.when(F.col("id").isNotNull(), copies)).alias("orders"), F.sum(copies).alias("n_rows"),
        *[F.grouping(key).alias(f"_no_{key}") for key in keys])
    name = F.coalesce(*[F.when(F.col(f"_no_{key}") == 0, F.lit(MARTS[key][0])) for key in keys])
    key = F.coalesce("category", "region", "product_name", iso_date("sale_date"))
    return grouped.select("run_date", name.alias("name"), key.alias("key"), *[
        F.coalesce(F.col(n), F.lit(0)).cast(kind).alias(n) for n, kind in SUMS.items()]).where("key IS NOT NULL")


def _shown(measure: str, value: Column) -> Column:
    """The value in the marts that have this measure, else null."""
    return F.when(F.col("name").isin([name for name, measures in MARTS.values() if measure in measures]), value)


def apply_changes(changes: DataFrame) -> DataFrame:
    """The stored sums of every group after each date, and how its mart row differs from the date before.

    ``changes`` holds the sums of an earlier state, if there is one, as those of its date.  A
    group has one row for each date on which it changed.
    """
    in_order = Window.partitionBy("name", "key").orderBy("run_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = changes.select("run_date", "name", "key", *[F.sum(n).over(so_far).cast(kind).alias(n) for n, kind in SUMS.items()],
                          F.lead("run_date").over(in_order).isNull().alias("newest"))
    mean = F.bround(F.try_divide("prices", "n_prices"), 2).cast("decimal(12,2)")
    row = F.when(F.col("n_rows") > 0, F.struct(*[
        _shown(m, mean if m == "avg_price" else F.col(m)).alias(m) for m in MEASURES]))
    rows = sums.withColumn("row", row).withColumn("before", F.lag("row").over(in_order))
    change = (F.when(F.col("row").isNull(), "removed").when(F.col("before").isNull(), "added").otherwise("changed"))
    return rows.withColumn("change", F.when(~F.col("row").eqNullSafe(F.col("before")), change))


def refresh_marts(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Applies every snapshot not merged yet; returns all changes of mart rows under ``root``."""
    days, marts_root, log_root = snapshot_days(snapshots), f"{root}/marts", f"{root}/marts_log"
    chain, log = last_valid(spark, log_root, days)
    pending = [day for day in days if not chain or day > chain[-1]]

    def stored(versions: list[dt.date], part: str) -> DataFrame:
        paths = [f"{marts_root}/{VERSION}{day.isoformat()}" for day in versions]
        return spark.read.schema(STORED).option("basePath", marts_root).parquet(*paths).where(F.col("part") == part)

    if pending:
        changes = group_changes(changed_rows(snapshots, chain[-1:] + pending, first=not chain))
        if chain:
            state = stored(chain[-1:], "state").select(F.lit(chain[-1]).alias("run_date"), "name", "key", *SUMS)
            changes = changes.unionByName(state)
        merged = apply_changes(changes)
        parts = F.array(F.when(F.col("newest") & (F.col("n_rows") > 0), "state"),
                        F.when(F.col("change").isNotNull() & (F.col("run_date") >= F.lit(pending[0])), "changes"))
        published = [F.when(F.col("part") == "state", F.col(n)).otherwise(F.col(f"row.{n}") if n in MEASURES else None)
                     .alias(n) for n in SUMS]
        (merged.withColumn("part", F.explode(F.array_compact(parts)))
         .select("run_date", "name", "key", *published, "change", "row.avg_price", "part")
         .write.mode("overwrite").partitionBy("part").parquet(f"{marts_root}/{VERSION}{pending[-1].isoformat()}"))
        chain = chain + pending[-1:]
        write_log(spark, log_root, chain, [tuple(r)[:5] for r in log] + [(day, None, None, None, None) for day in pending])
    every = stored(chain, "changes") if chain else spark.createDataFrame([], STORED)
    return every.select("run_date", "name", "key", "change", *MEASURES)


def marts_incremental_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The mart rows that each daily snapshot added, changed or removed."""
    return refresh_marts(spark, tables.snapshots(spark, tables_dir), root or fresh_dir(spark, "incremental-marts"))
