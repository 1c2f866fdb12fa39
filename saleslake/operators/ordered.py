"""Order-dependent operators without a single-partition window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into one
task.  The operators here keep the work distributed:

:func:`ordered_scan`
    Global 1-based positions and running sums/maxima in a total order.  Rows are
    range-partitioned on the order (so each partition is a contiguous slice),
    numbered inside their partition, and materialised in the shared checkpoint
    folder so the slices cannot change under a retry.  Only one summary row per
    slice -- bounded by the partition count -- is combined in order and broadcast
    back as offsets.

:func:`trailing_window_sum`
    A sum over the current and previous ``k - 1`` steps of an integer axis (days),
    by sending each value to the ``k`` steps it contributes to and aggregating --
    an equi-join-free range join with ``k`` times the (already aggregated) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.session import fresh_dir, shuffle_partitions
from saleslake.sources import fs

_BUCKET = "_slice"
_LOCAL = "_slice_pos"

#: Working copies that this process has written and not removed yet.
_copies: list[str] = []


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write to the shared checkpoint folder and read back: a stable, lineage-free copy.

    The copy stays until :func:`remove_working_copies`, since results may still read it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    _copies.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_working_copies(spark: SparkSession) -> None:
    """Deletes the copies that :func:`materialise` made in this process.

    Call it once results are written: frames that were built on the copies can't be read afterwards.
    """
    while _copies:
        fs.remove_staging(spark, _copies.pop())


SLICE_BYTES = 128 << 20

#: Size of the files up to which a stored table is sent whole to every executor.
BROADCAST_BYTES = 32 << 20


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, as the planner knows it; 0 for other inputs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 60)


def is_small(stored: DataFrame) -> bool:
    """Whether a table that :func:`materialise` stored can be sent whole to every executor."""
    return input_bytes(stored) <= BROADCAST_BYTES


def with_repeats(df: DataFrame, *keys: str) -> DataFrame:
    """Adds ``repeats``, which is false only where no other row equals the row in ``keys`` (nulls equal).

    Only hashes of the keys are shuffled, so rows that nothing repeats can stay where they are read.
    Rows with equal hashes may still differ and have to be compared.  Where more keys repeat than
    can be sent to every executor, all rows are marked.
    """
    key = F.xxhash64(*keys)
    repeated = materialise(df.groupBy(key.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                           .select("_hash", F.lit(True).alias("repeats")), "repeated-keys")
    if not is_small(repeated):
        return df.withColumn("repeats", F.lit(True))
    return (df.withColumn("_hash", key).join(F.broadcast(repeated), "_hash", "left")
            .select(*df.columns, F.coalesce("repeats", F.lit(False)).alias("repeats")))


def ordered_scan(df: DataFrame, order: list[Column], position: str | None = "position",
                 running: dict[str, tuple[str, str]] | None = None,
                 slices: int | None = None, label: str = "ordered-scan") -> DataFrame:
    """Adds a global position and running aggregates in the total order ``order``.

    ``running`` maps an output column to ``(function, input column)`` with
    function ``"sum"`` or ``"max"``; values include the current row.  ``order``
    must be total (break ties on enough columns) for the result to be repeatable.
    """
    running = running or {}
    n = slices or max(shuffle_partitions(df.sparkSession), input_bytes(df) // SLICE_BYTES)
    sliced = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_BUCKET, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    sliced = materialise(sliced, label)

    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    for out, (fn, col) in running.items():
        summary_aggs.append((F.sum(col) if fn == "sum" else F.max(col)).alias(f"_{out}"))
    summary = sliced.groupBy(_BUCKET).agg(*summary_aggs)
    # One row per slice: this window sees at most ``n`` rows.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        _BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *[(F.sum(f"_{out}") if fn == "sum" else F.max(f"_{out}")).over(before).alias(f"_{out}_before")
          for out, (fn, _col) in running.items()])

    out = sliced.join(F.broadcast(offsets), _BUCKET)
    if position:
        out = out.withColumn(position, F.col("_n_before") + F.col(_LOCAL) + 1)
    if running:
        within = Window.partitionBy(_BUCKET).orderBy(_LOCAL).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        for name, (fn, col) in running.items():
            if fn == "sum":
                inside = F.sum(col).over(within)
                value = F.coalesce(F.col(f"_{name}_before"), F.lit(0)) + inside
            else:
                inside = F.max(col).over(within)
                value = F.greatest(F.col(f"_{name}_before"), inside)
            out = out.withColumn(name, value)
    return out.drop(_BUCKET, _LOCAL, "_n_before", *[f"_{o}_before" for o in running])


def trailing_window_sum(daily: DataFrame, day: str, value: str, k: int, out: str) -> DataFrame:
    """For each day that receives a contribution: the sum of ``value`` over that day
    and the ``k - 1`` days before it."""
    spread = daily.select(
        F.explode(F.sequence(F.col(day), F.date_add(F.col(day), k - 1))).alias(day),
        F.col(value))
    return spread.groupBy(day).agg(F.sum(value).alias(out))


def calendar(bounds: DataFrame, start: str, end: str, day: str = "day") -> DataFrame:
    """Every calendar day between the ``start`` and ``end`` dates of a one-row frame."""
    return bounds.where(F.col(start).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.col(end))).alias(day))
