"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads files as they land (oldest first, ``files_per_batch`` per
micro-batch), keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into an output folder keyed by the micro-batch id.  After a stop
Spark replays an unfinished batch with the same id and the same files, and the
batch write replaces that batch's folder, so every row lands once whatever the
stops and restarts.

* :func:`insert_category_totals` and :func:`insert_daily_trend` keep running
  aggregates in the state store, one row per category or per sale day, in
  ``complete`` mode; each batch publishes the whole (small, key-bounded) result.
* :func:`watermarked_daily_trend` bounds its state with a watermark on the sale
  day: a day is emitted once, in ``append`` mode, when the watermark passes it,
  and rows for days already behind the watermark are dropped.
* :func:`trend_corrections` tells, once a load day is over, which published sale days it
  changed and by how much.
* :func:`records_ingest` types JSON Lines exports exactly as the batch import does
  and appends typed rows and the quarantine per batch.
* :func:`snapshot_trigger_marts` watches object-store listings for new
  ``raw/{D}/sales.csv`` keys and runs the daily marts job for ``D`` once per key.

``available_now=True`` processes whatever has landed and stops (a scheduled
job); ``False`` keeps the query running with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.revenue import sum_quantity, sum_revenue
from saleslake.plans.loads import RECORD_COLUMNS, TYPED, type_records
from saleslake.plans.pipeline import publish_marts
from saleslake.plans.publishing import read_manifests
from saleslake.schema import INSERTS_SCHEMA, LAKE_OBJECTS_SCHEMA, PRICE_TYPE, RECORDS_SCHEMA
from saleslake.sources import fs, lake

BATCH = "batch"
SALES_SNAPSHOT_KEY = r"^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/sales\.csv\z"


def _source(spark: SparkSession, landing: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _replace_result(out: str):
    """Publishes a complete-mode result: batch ``N`` is stored whole under ``batch=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")
    return write


def _append_result(out: str, partition: str | None = None):
    """Appends a batch's rows under ``{out}/batch={id}``; a replayed batch replaces its folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(f"{out}/{BATCH}={batch_id}")
    return write


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_complete_result(spark: SparkSession, out: str) -> DataFrame:
    """The newest published result of a complete-mode job."""
    stored = spark.read.parquet(out)
    newest = stored.agg(F.max(BATCH)).first()[0]
    return stored.where(F.col(BATCH) == newest).drop(BATCH)


def appended_result(spark: SparkSession, out: str) -> DataFrame:
    """Every row an append-mode job has published, over all batches."""
    return spark.read.parquet(out).drop(BATCH)


# --------------------------------------------------------------------------- insert stream

def insert_revenue() -> Column:
    """``quantity * price`` of an insert line, exact: BIGINT units times the price as
    DECIMAL(10,2) fits DECIMAL(31,2).  A price outside DECIMAL(10,2) gives null."""
    return F.col("quantity").cast("decimal(20,0)") * F.col("price").try_cast(PRICE_TYPE)


def sale_day(col: str = "sale_date") -> Column:
    """The sale day of a ``YYYY-MM-DD`` text; null when it is anything else."""
    return F.when(F.col(col).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(F.col(col), "yyyy-MM-dd"))


def insert_category_totals(spark: SparkSession, landing: str, checkpoint: str, out: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Per-category units, revenue and rows over every insert line delivered so far.

    Replayed deliveries count again, as they were delivered.  The state holds one
    row per category, so ``complete`` mode republishes a result bounded by the
    number of categories.
    """
    rows = _source(spark, landing, INSERTS_SCHEMA, files_per_batch)
    totals = (rows.where(F.col("category").isNotNull())
              .select("category", "quantity", insert_revenue().alias("revenue"))
              .groupBy("category")
              .agg(sum_quantity().alias("total_quantity"), sum_revenue().alias("total_revenue"),
                   F.count(F.lit(1)).alias("n_rows")))
    return _start(totals, _replace_result(out), checkpoint, "complete", available_now,
                  "insert_category_totals")


def insert_daily_trend(spark: SparkSession, landing: str, checkpoint: str, out: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Revenue and rows per sale day; no row is dropped for arriving late.

    Without a watermark the state keeps every sale day ever seen -- bounded by the
    calendar, a few thousand rows -- which is what lets a years-late row still
    update its day.
    """
    rows = _source(spark, landing, INSERTS_SCHEMA, files_per_batch)
    trend = (rows.select(sale_day().alias("sale_date"), insert_revenue().alias("revenue"))
             .where(F.col("sale_date").isNotNull())
             .groupBy("sale_date")
             .agg(sum_revenue().alias("total_revenue"), F.count(F.lit(1)).alias("n_rows")))
    return _start(trend, _replace_result(out), checkpoint, "complete", available_now,
                  "insert_daily_trend")


def watermarked_daily_trend(spark: SparkSession, landing: str, checkpoint: str, out: str,
                            lateness: str = "7 days", files_per_batch: int = 1,
                            available_now: bool = True) -> StreamingQuery:
    """Revenue and rows per sale day with bounded state.

    The watermark trails the greatest sale day seen by ``lateness``.  A day is
    emitted once, when the watermark passes its end, and its state is dropped;
    rows that arrive for a day already behind the watermark are dropped too.
    Days still inside the allowance when the stream stops stay in the state
    until later batches move the watermark past them.
    """
    rows = (_source(spark, landing, INSERTS_SCHEMA, files_per_batch)
            .select(F.timestamp_seconds(F.unix_date(sale_day()) * F.lit(86_400).cast("bigint")).alias("day_ts"),
                    insert_revenue().alias("revenue"))
            .where(F.col("day_ts").isNotNull())
            .withWatermark("day_ts", lateness))
    # Days are put at midnight UTC, where windows are cut, whatever the session's zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86_400).cast("int"))
    trend = (rows.groupBy(F.window("day_ts", "1 day"))
             .agg(sum_revenue().alias("total_revenue"), F.count(F.lit(1)).alias("n_rows"))
             .select(day.alias("sale_date"), "total_revenue", "n_rows"))
    return _start(trend, _append_result(out), checkpoint, "append", available_now,
                  "watermarked_daily_trend")


def corrected_totals(totals: DataFrame, corrections: DataFrame) -> DataFrame:
    """The totals of each sale day after a batch of corrections, as one partition.

    There is a row for each sale day, which is cheap to send to one task.  That task must not also do the
    work before it (``coalesce``), since it would hold the buffers of all partitions at once.
    """
    newest = (corrections.groupBy("sale_date")
              .agg(F.max(F.struct("load_day", "revenue_after", "rows_after")).alias("last"))
              .select("sale_date", "last.revenue_after", "last.rows_after"))
    return totals.join(newest, "sale_date", "left_anti").unionByName(newest).repartition(1)


def trend_corrections(spark: SparkSession, landing: str, checkpoint: str, out: str, files_per_batch: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """How each load day changes the revenue and rows published per sale day.

    A load day closes when a row of a later one arrives: its date is the event time, and the watermark
    follows without delay.  Closed days leave the state once, in ``append`` mode.  The sink adds
    them to the totals of their sale days, which are stored with each batch; a replayed batch
    starts from the totals before it and replaces its own folders.  Rows without a real sale day
    close load days but count nowhere else.
    """
    load_day = F.timestamp_seconds(F.unix_date(F.to_date("loaded_at")) * F.lit(86_400).cast("bigint"))
    landed = (_source(spark, landing, INSERTS_SCHEMA, files_per_batch)
              .select(load_day.alias("load_day"), sale_day().alias("sale_date"), insert_revenue().alias("revenue"))
              .withWatermark("load_day", "0 seconds"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86_400).cast("int"))
    closed = (landed.groupBy(F.window("load_day", "1 day"), "sale_date")
              .agg(sum_revenue().alias("revenue"), F.count(F.lit(1)).alias("n"))
              .select(day.alias("load_day"), "sale_date", "revenue", "n"))
    totals_dir, kept = f"{out}/totals", "sale_date date, revenue_after decimal(31,2), rows_after bigint"

    def correct(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        earlier = [int(name.partition("=")[2]) for name in fs.child_folders(own, totals_dir)
                   if fs.is_complete(own, f"{totals_dir}/{name}")]
        earlier = max((number for number in earlier if number < batch_id), default=None)
        totals = own.createDataFrame([], kept) if earlier is None else own.read.schema(kept).parquet(
            f"{totals_dir}/{BATCH}={earlier}")
        so_far = Window.partitionBy("sale_date").orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = totals.select("sale_date", F.col("revenue_after").alias("base"), F.col("rows_after").alias("base_rows"))
        counted = (batch.where(F.col("sale_date").isNotNull()).join(before, "sale_date", "left")
                   .withColumn("revenue_after", (F.coalesce("base", F.lit(0)) + F.sum("revenue").over(so_far)).cast("decimal(31,2)"))
                   .withColumn("rows_after", F.coalesce("base_rows", F.lit(0)) + F.sum("n").over(so_far)))
        had_rows = F.col("rows_after") > F.col("n")
        corrections = counted.select(
            "load_day", "sale_date",
            F.when(had_rows, F.col("revenue_after") - F.col("revenue")).cast("decimal(31,2)").alias("revenue_before"),
            F.when(had_rows, F.col("rows_after") - F.col("n")).alias("rows_before"), "revenue_after", "rows_after")
        path = f"{out}/corrections/{BATCH}={batch_id}"
        corrections.write.mode("overwrite").parquet(path)
        (corrected_totals(totals, own.read.schema(corrections.schema).parquet(path))
         .write.mode("overwrite").parquet(f"{totals_dir}/{BATCH}={batch_id}"))

    return _start(closed, correct, checkpoint, "append", available_now, "trend_corrections")


# --------------------------------------------------------------------------- records stream

def records_ingest(spark: SparkSession, landing: str, checkpoint: str, out: str,
                   files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Types JSON Lines records as they land, exactly as the batch import does.

    Each batch stores its typed rows and its quarantined lines (with reasons)
    under ``{out}/batch={id}/load_status={typed|quarantine}``.
    """
    lines = _source(spark, landing, RECORDS_SCHEMA, files_per_batch)
    write = _append_result(out, "load_status")

    def typed(batch: DataFrame, batch_id: int) -> None:
        write(type_records(batch), batch_id)

    return _start(lines, typed, checkpoint, "append", available_now, "records_ingest")


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """The typed rows :func:`records_ingest` has stored so far."""
    return spark.read.parquet(out).where(F.col("load_status") == TYPED).select(*RECORD_COLUMNS)


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined lines :func:`records_ingest` has stored so far."""
    return (spark.read.parquet(out).where(F.col("load_status") != TYPED)
            .select("line_id", "source_file", "line", "reasons"))


# --------------------------------------------------------------------------- snapshot trigger

def snapshot_trigger_marts(spark: SparkSession, landing: str, checkpoint: str, out_root: str,
                           read_snapshot: Callable[[dt.date], DataFrame], files_per_batch: int = 1,
                           available_now: bool = True, parallel_dates: int = 8) -> StreamingQuery:
    """Runs the daily marts job for ``D`` whenever a new ``raw/{D}/sales.csv`` key lands.

    Listing rows arrive as Parquet files of object metadata.  Keys are
    de-duplicated in the state store (one entry per snapshot object, one per
    day), so a key seen again triggers nothing.  The keys of a batch are stored
    under ``{out_root}/_trigger_keys`` and form the listing each run chooses its
    snapshot from: the newest one not after ``D``.  Only dates reach the driver
    -- the batch's new dates and the snapshot days seen so far, both bounded by
    the calendar.  Dates publish concurrently, up to ``parallel_dates`` at a time, each
    into its own folder; a replayed batch runs its dates again and each run replaces
    its own folder.
    """
    keys = _source(spark, landing, LAKE_OBJECTS_SCHEMA, files_per_batch)
    triggers = (keys.where(F.col("object_key").rlike(SALES_SNAPSHOT_KEY))
                .dropDuplicates(["object_key"]))
    seen_dir = f"{out_root}/_trigger_keys"

    def key_days(objects: DataFrame) -> list[dt.date]:
        listing = lake.snapshot_listing(objects).where(
            (F.col("table_name") == "sales") & (F.col("format") == "csv"))
        return [r.run_date for r in listing.select("run_date").distinct().orderBy("run_date").collect()]

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch_dir = f"{seen_dir}/{BATCH}={batch_id}"
        batch.write.mode("overwrite").parquet(batch_dir)
        new_days = key_days(spark.read.schema(LAKE_OBJECTS_SCHEMA).parquet(batch_dir))
        if not new_days:
            return
        snapshot_days = key_days(spark.read.schema(LAKE_OBJECTS_SCHEMA).parquet(seen_dir))
        runs = [(day, max(s for s in snapshot_days if s <= day)) for day in new_days]
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_dates, len(runs)))) as pool:
            list(pool.map(lambda run: publish_marts(spark, read_snapshot, out_root, *run), runs))

    return _start(triggers, publish, checkpoint, "append", available_now, "snapshot_trigger_marts")


def published_marts(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per published ``(run_date, name)`` with its row count, from the manifests."""
    return read_manifests(spark, out_root).select("run_date", "name", "n_rows")
