"""The object-store lake: listing snapshots, choosing one, and inventorying dates.

Snapshots are the keys ``raw/{YYYY-MM-DD}/{table}.csv`` and ``.parquet``.  Spark writes a
snapshot as a folder, ``raw/{csv|parquet}/{table}/run_date={YYYY-MM-DD}/part-*``; the
listing of such a lake (:func:`list_objects`) names each complete one, that is, each with a
``_SUCCESS`` marker, by the key above.

Other keys:

* ``processed/{YYYY-MM-DD}/{name}.csv`` and ``report.txt`` -- published marts;
* anything else (``tmp/`` upload leftovers, ``raw/readme.txt``, ``sales.csv.bak``)
  is not a snapshot.

A listing is a DataFrame of keys, so a bucket of millions of keys is filtered and
grouped on executors.  :func:`list_objects` builds one from any Hadoop-compatible
folder; the functions below accept any frame with an ``object_key`` column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators.ordered import ordered_scan
from saleslake.sources import fs

SNAPSHOT_KEY = r"^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.(csv|parquet)\z"
FOLDER_SNAPSHOT_MARKER = r"^raw/(csv|parquet)/([^/]+)/run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/_SUCCESS\z"
DATED_KEY = r"^(raw|processed)/([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)\z"


class LakeError(FileNotFoundError):
    """The lake holds no snapshot that a job needs."""


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Object keys (relative to ``root``), sizes and times of every file under ``root``.

    Data files come from the ``binaryFile`` source with only metadata columns
    selected, so contents are never read.  That source hides ``_SUCCESS`` markers,
    so the markers of snapshot folders -- one per snapshot -- are added from a
    file-system glob, each as the key of its snapshot.  A missing root holds nothing.
    """
    if not fs.exists(spark, root):
        return spark.createDataFrame([], "object_key string, size_bytes bigint, last_modified timestamp_ntz")
    prefix = fs.qualified(spark, root).rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length", "modificationTime"))
    markers = fs.glob_files(spark, root.rstrip("/") + "/raw/*/*/run_date=*/_SUCCESS")
    marker_df = spark.createDataFrame(markers, "path string, length bigint, millis bigint").select(
        "path", "length", F.timestamp_millis("millis").alias("modificationTime"))
    key = F.substring(F.col("path"), len(prefix) + 1, 1 << 20)
    listed = files.select(key.alias("object_key"), "length", "modificationTime").unionByName(
        marker_df.select(F.regexp_replace(key, FOLDER_SNAPSHOT_MARKER, r"raw/$3/$2.$1").alias("object_key"),
                         "length", "modificationTime"))
    return listed.select("object_key", F.col("length").alias("size_bytes"),
                         F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))


def snapshot_listing(objects: DataFrame) -> DataFrame:
    """Distinct ``(table_name, format, run_date)`` of the snapshot keys; names keep their case."""
    key = F.col("object_key")
    return (objects.where(key.rlike(SNAPSHOT_KEY))
            .select(F.regexp_extract(key, SNAPSHOT_KEY, 2).alias("table_name"),
                    F.regexp_extract(key, SNAPSHOT_KEY, 3).alias("format"),
                    F.regexp_extract(key, SNAPSHOT_KEY, 1).try_cast("date").alias("run_date"))
            .where(F.col("run_date").isNotNull()).distinct())


def snapshot_select(listing: DataFrame, table: str = "sales", fmt: str = "csv") -> DataFrame:
    """The snapshots of one table in one format.

    Raises :class:`LakeError` when the listing holds no snapshot at all, or none
    of ``table`` in ``fmt`` -- two cheap probes on the (small) listing.
    """
    if listing.isEmpty():
        raise LakeError("the lake holds no table snapshots under raw/; run a transfer first")
    chosen = listing.where((F.col("table_name") == table) & (F.col("format") == fmt))
    if chosen.isEmpty():
        raise LakeError(f"the lake holds no {fmt} snapshot of table {table!r}")
    return chosen


def latest_snapshot_date(listing: DataFrame, table: str = "sales", fmt: str = "csv",
                         not_after: dt.date | None = None) -> dt.date | None:
    """The newest snapshot date of a table, optionally not after a given day."""
    chosen = snapshot_select(listing, table, fmt)
    if not_after is not None:
        chosen = chosen.where(F.col("run_date") <= F.lit(not_after))
    return chosen.agg(F.max("run_date")).first()[0]


def incomplete_snapshots(listing: DataFrame) -> DataFrame:
    """Snapshot days where a table exists in only one of the two formats."""
    return (listing.groupBy("table_name", "run_date")
            .agg(F.max(F.col("format") == "csv").alias("has_csv"),
                 F.max(F.col("format") == "parquet").alias("has_parquet"))
            .where(F.col("has_csv") != F.col("has_parquet")))


def lake_inventory_by_date(objects: DataFrame) -> DataFrame:
    """Per area (raw, processed) and date folder: objects, bytes, tables and newest upload."""
    key = F.col("object_key")
    dated = (objects.where(key.rlike(DATED_KEY))
             .select(F.regexp_extract(key, DATED_KEY, 1).alias("area"),
                     F.regexp_extract(key, DATED_KEY, 2).try_cast("date").alias("run_date"),
                     F.regexp_extract(key, DATED_KEY, 3).alias("name"),
                     key, "size_bytes", "last_modified")
             .where(F.col("run_date").isNotNull()))
    table = F.when(F.col("area") == "processed", F.col("name")) \
        .when(key.rlike(SNAPSHOT_KEY), F.regexp_extract(key, SNAPSHOT_KEY, 2))
    return (dated.groupBy("area", "run_date")
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes"),
                 F.count_distinct(table).alias("n_tables"),
                 F.max("last_modified").alias("last_modified")))


def marts_source_lag(objects: DataFrame, listing: DataFrame, table: str = "sales",
                     fmt: str = "csv") -> DataFrame:
    """For each published marts date: the newest snapshot at or before it, and the lag.

    An as-of lookup done as one ordered scan over the union of both date sets: a
    running maximum of snapshot dates, read at each marts date.
    """
    key = F.col("object_key")
    marts = (objects.where(key.rlike(DATED_KEY))
             .select(F.regexp_extract(key, DATED_KEY, 1).alias("area"),
                     F.regexp_extract(key, DATED_KEY, 2).try_cast("date").alias("d"))
             .where((F.col("area") == "processed") & F.col("d").isNotNull())
             .select("d").distinct())
    snaps = snapshot_select(listing, table, fmt).select(F.col("run_date").alias("d")).distinct()
    # Snapshots sort before marts of the same day, so a same-day snapshot counts.
    events = (snaps.select("d", F.lit(0).alias("kind"), F.col("d").alias("snap"))
              .unionByName(marts.select("d", F.lit(1).alias("kind"),
                                        F.lit(None).cast("date").alias("snap"))))
    scanned = ordered_scan(events, [F.col("d").asc(), F.col("kind").asc()], position=None,
                           running={"latest": ("max", "snap")}, label="asof-snapshots")
    return (scanned.where(F.col("kind") == 1)
            .select(F.col("d").alias("run_date"), F.col("latest").alias("snapshot_date"),
                    F.datediff("d", "latest").cast("int").alias("lag_days")))
