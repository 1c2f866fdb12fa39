"""Keyed tables maintained from daily snapshots: the current table and its history.

Both jobs merge all pending snapshots in one pass: the rows that each snapshot
holds are put in ``run_date`` order per id, after the state the last merge left,
and a window over each id's few rows tells where it was inserted, changed or
deleted.

What a merge leaves is stored as version ``v={newest run_date}``; its log, written
last, lists the snapshots it covers.  The next merge starts from the newest version
that covers exactly the snapshots up to its date.  A snapshot that arrives late is
therefore merged in its place, by going back to the version before it, and merging
the same snapshots again changes nothing.

* ``current/v=D``: the rows held by snapshot ``D``, with ``first_seen`` (start of the
  id's current unbroken run of held snapshots) and ``last_changed`` (when its current
  values were inserted or last updated).  ``merge_log/v=D`` counts the actions per
  snapshot; conflicting ids go to ``conflicts/v={run_date}``.
* ``versions/v=D/part=open|closed``: validity intervals ``[valid_from, valid_to]`` per
  version of an id.  Versions still open at ``D`` are rewritten with the next merge
  (their size is that of the current table), closed ones are written once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.operators.snapshots import held_rows
from saleslake.plans.versions import VERSION, last_valid, snapshot_days, write_log
from saleslake.schema import SALES_COLUMNS, VALUE_COLUMNS
from saleslake.session import fresh_dir
from saleslake.sources import fs, tables


def _stage_held(spark: SparkSession, snapshots: DataFrame, pending: list[dt.date],
                stage: str) -> tuple[DataFrame, DataFrame]:
    """Types and decides every pending snapshot once, into the staging folder ``stage``."""
    held, conflicts = held_rows(snapshots.where(F.col("run_date") >= F.lit(pending[0])))
    decided = held.withColumn("reason", F.lit(None).cast("string")).unionByName(conflicts, allowMissingColumns=True)
    decided.write.parquet(stage)
    staged = spark.read.schema(decided.schema).parquet(stage)
    return staged.where(F.col("reason").isNull()).drop("reason"), staged.where(F.col("reason").isNotNull())


def _in_order(rows: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per id in the order of ``dates``: ``step`` (from 1), whether the row continues that of the
    step before (``continues``) with equal values (``same``), and the same for the next row."""
    per_id = Window.partitionBy("id").orderBy("step")
    step, values = F.col("step"), F.struct(*VALUE_COLUMNS)

    def follows(neighbour, by: int) -> tuple[Column, Column]:
        beside = F.coalesce(neighbour("step").over(per_id) == step + by, F.lit(False))
        return beside, beside & neighbour(values).over(per_id).eqNullSafe(values)

    (continues, same), (stays, stays_same) = follows(F.lag, -1), follows(F.lead, 1)
    ordered = rows.withColumn("step", F.array_position(F.array(*map(F.lit, dates)), F.col("run_date")))
    return ordered.select("*", continues.alias("continues"), same.alias("same"), stays.alias("stays"),
                          stays_same.alias("stays_same"))


def _since(started: Column, carried: str) -> Column:
    """The date carried over, or else that of the last row at which ``started`` holds."""
    so_far = Window.partitionBy("id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.coalesce(F.col(carried), F.when(started, F.col("run_date"))), ignorenulls=True).over(so_far)


def merge_current(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Merges every not-yet-merged snapshot into the current table under ``root``."""
    days, log_root = snapshot_days(snapshots), f"{root}/merge_log"
    chain, log = last_valid(spark, log_root, days)
    pending = [d for d in days if not chain or d > chain[-1]]
    schema = held_rows(snapshots)[0].schema.add("first_seen", "date").add("last_changed", "date")

    def stored(day: dt.date) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/current/{VERSION}{day.isoformat()}")

    if pending:
        stage = f"{root}/_staged/{uuid.uuid4().hex}"
        held, conflicts = _stage_held(spark, snapshots, pending, stage)
        # One folder per snapshot; dynamic overwrite leaves those of other snapshots alone.
        (conflicts.select("run_date", "id", "reason", F.col("run_date").cast("string").alias("v"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("v").parquet(f"{root}/conflicts"))
        conflicting = {r.run_date: r.n for r in
                       conflicts.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}

        dates = chain[-1:] + pending
        rows = held.unionByName(stored(chain[-1]), allowMissingColumns=True) if chain else held.select(
            "*", F.lit(None).cast("date").alias("first_seen"), F.lit(None).cast("date").alias("last_changed"))
        merged = _in_order(rows, dates).select(
            "*", _since(~F.col("continues"), "first_seen").alias("seen"),
            _since(~F.col("same"), "last_changed").alias("changed"))
        # Action counts are observed while the rows are written.
        counts, steps = Observation(f"merge-{uuid.uuid4().hex[:8]}"), range(len(dates) - len(pending) + 1, len(dates) + 1)
        at = F.col("step")
        (merged.observe(counts, *[count.alias(f"{name}_{i}") for i in steps for name, count in (
            ("inserted", F.count_if((at == i) & ~F.col("continues"))),
            ("updated", F.count_if((at == i) & F.col("continues") & ~F.col("same"))),
            ("deleted", F.count_if((at == i - 1) & ~F.col("stays"))))])
         .where(at == len(dates))
         .select("run_date", "id", *VALUE_COLUMNS, F.col("seen").alias("first_seen"), F.col("changed").alias("last_changed"))
         .write.mode("overwrite").parquet(f"{root}/current/{VERSION}{pending[-1].isoformat()}"))
        found = counts.get
        chain = chain + pending[-1:]
        write_log(spark, log_root, chain, [tuple(r)[:5] for r in log] + [
            (dates[i - 1], *[found[f"{name}_{i}"] for name in ("inserted", "updated", "deleted")],
             conflicting.get(dates[i - 1], 0)) for i in steps])
        fs.remove_staging(spark, stage)
    return stored(chain[-1]) if chain else spark.createDataFrame([], schema)


def merge_history(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Adds the versions of every not-yet-merged snapshot, closing those of changed or vanished ids."""
    days, log_root, versions_root = snapshot_days(snapshots), f"{root}/history_log", f"{root}/versions"
    chain, log = last_valid(spark, log_root, days)
    pending = [d for d in days if not chain or d > chain[-1]]
    schema = (held_rows(snapshots)[0].drop("run_date").schema
              .add("valid_from", "date").add("valid_to", "date").add("part", "string"))

    def stored(versions: list[dt.date], part: str) -> DataFrame:
        return (spark.read.schema(schema).option("basePath", versions_root)
                .parquet(*[f"{versions_root}/{VERSION}{d.isoformat()}" for d in versions])
                .where(F.col("part") == part).drop("part", "v"))

    if pending:
        stage = f"{root}/_staged/{uuid.uuid4().hex}"
        held, _ = _stage_held(spark, snapshots, pending, stage)
        dates = chain[-1:] + pending
        rows = held.withColumn("valid_from", F.lit(None).cast("date"))
        if chain:
            rows = rows.unionByName(stored(chain[-1:], "open").withColumnRenamed("valid_to", "run_date"))
        versions = _in_order(rows, dates).withColumn("since", _since(~F.col("same"), "valid_from"))
        (versions.where(~F.col("stays_same"))
         .select("id", *VALUE_COLUMNS, F.col("since").alias("valid_from"), F.col("run_date").alias("valid_to"),
                 F.when(F.col("step") == len(dates), "open").otherwise("closed").alias("part"))
         .write.mode("overwrite").partitionBy("part").parquet(f"{versions_root}/{VERSION}{pending[-1].isoformat()}"))
        chain = chain + pending[-1:]
        write_log(spark, log_root, chain, [tuple(r)[:5] for r in log] + [(d, None, None, None, None) for d in pending])
        fs.remove_staging(spark, stage)
    if not chain:
        every = spark.createDataFrame([], schema).drop("part")
    else:
        every = stored(chain, "closed").unionByName(stored(chain[-1:], "open"))
    newest = F.lit(chain[-1] if chain else None).cast("date")
    return every.select(*SALES_COLUMNS, "valid_from", "valid_to", (F.col("valid_to") == newest).alias("is_current"))


def sales_current_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current sales table after merging every snapshot of ``sales_snapshots``."""
    out = root or fresh_dir(spark, "sales-current")
    current = merge_current(spark, tables.snapshots(spark, tables_dir), out)
    return current.select(*SALES_COLUMNS, "first_seen", "last_changed")


def sales_version_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version of every sale as a validity interval over snapshot dates."""
    out = root or fresh_dir(spark, "sales-history")
    return merge_history(spark, tables.snapshots(spark, tables_dir), out)
