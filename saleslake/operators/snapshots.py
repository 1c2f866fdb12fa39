"""Comparisons across dated snapshots of the sales table (rows as text plus ``run_date``).

Consecutive snapshots are paired through a small table of snapshot dates (one
row per day, bounded by the calendar) that maps each date to the previous one.
Row comparisons are equi-joins on ``(date, id, values)``, so an id reused by many
rows spreads over many join keys instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.parsing import parse_sales_text
from saleslake.functions.revenue import revenue, sum_revenue
from saleslake.operators.ordered import input_bytes
from saleslake.schema import SALES_COLUMNS, VALUE_COLUMNS

#: Snapshot files, in bytes, whose rows one task compares.
BYTES_PER_TASK = 2 << 20


def snapshot_dates(rows: DataFrame, date: str = "run_date") -> DataFrame:
    """Each distinct snapshot date with the previous one (``previous_date``)."""
    dates = rows.select(date).distinct()
    # One row per snapshot day, so this single ordered window sees only a few rows.
    return dates.select(F.col(date).alias("run_date"),
                        F.lag(date).over(Window.orderBy(date)).alias("previous_date"))


def _pairs(rows: DataFrame) -> DataFrame:
    return F.broadcast(snapshot_dates(rows).where(F.col("previous_date").isNotNull()))


def snapshot_row_counts(rows: DataFrame) -> DataFrame:
    """Per snapshot: rows, and distinct non-null id texts (aggregated in two levels)."""
    per_id = rows.groupBy("run_date", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("run_date").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                          F.count("id").alias("distinct_ids"))


def _roles(rows: DataFrame) -> DataFrame:
    """Each snapshot date's part in the comparisons: ``now`` against the previous date,
    ``before`` against the next one.  One or two rows per snapshot date."""
    pairs = snapshot_dates(rows).where(F.col("previous_date").isNotNull())
    role = F.explode(F.array(
        F.struct(F.col("run_date").alias("run_date"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(F.col("previous_date").alias("run_date"), F.lit(0).alias("now"), F.lit(1).alias("before"))))
    return F.broadcast(
        pairs.select(F.col("run_date").alias("pair_date"), "previous_date", role.alias("r"))
        .select("r.run_date", "pair_date", "previous_date", "r.now", "r.before"))


def snapshot_changes(rows: DataFrame) -> DataFrame:
    """Ids added, removed or changed (as multisets of rows) between consecutive snapshots.

    Each row is tagged with the comparisons it takes part in (as the newer or the
    older side), then counted per comparison and full row on both sides at once; no
    join of row sets is needed.  The count is keyed by every column, so an id with
    many rows spreads over many tasks, and the per-id verdict is a partially
    aggregated ``max``.
    """
    tagged = rows.join(_roles(rows), "run_date")
    counted = (tagged.groupBy("pair_date", "previous_date", *SALES_COLUMNS)
               .agg(F.sum("now").alias("n_now"), F.sum("before").alias("n_before")))
    per_id = (counted.groupBy("pair_date", "previous_date", "id")
              .agg(F.max(F.col("n_now") > 0).alias("on_now"),
                   F.max(F.col("n_before") > 0).alias("on_before"),
                   F.max(F.col("n_now") != F.col("n_before")).alias("differs")))
    change = (F.when(F.col("on_now") & ~F.col("on_before"), "added")
               .when(~F.col("on_now") & F.col("on_before"), "removed")
               .when(F.col("differs"), "changed"))
    return (per_id.select(F.col("pair_date").alias("run_date"), "previous_date", "id",
                          change.alias("change"))
            .where(F.col("change").isNotNull()))


def late_rows_by_snapshot(rows: DataFrame) -> DataFrame:
    """Per snapshot: ids new since the previous one, and how many are dated before it.

    Each date's ids are tagged with the comparisons they take part in, so one aggregation
    shows which ids only the newer side of a pair holds.
    """
    day = F.when(F.substring("sale_date", 1, 10).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                 F.substring("sale_date", 1, 10).try_cast("date"))
    per_id = rows.groupBy("run_date", "id").agg(F.min(day).alias("earliest"))
    sides = (per_id.join(_roles(rows), "run_date").groupBy("pair_date", "previous_date", "id")
             .agg(F.max("before").alias("before"), F.max("earliest").alias("earliest")))
    new = F.col("id").isNotNull() & (F.col("before") == 0)
    return (sides.groupBy("pair_date", "previous_date")
            .agg(F.count_if(new).alias("n_new"), F.count_if(new & (F.col("earliest") < F.col("previous_date"))).alias("n_late"))
            .withColumnRenamed("pair_date", "run_date"))


def price_changes_between_snapshots(rows: DataFrame) -> DataFrame:
    """For ids held by exactly one row on two consecutive dates: changed quantity or price text."""
    single = (rows.where(F.col("id").isNotNull())
              .groupBy("run_date", "id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.first("quantity").alias("quantity"), F.first("price").alias("price"))
              .where(F.col("n") == 1).drop("n"))
    pairs = _pairs(rows)
    now = single.join(pairs, "run_date")
    before = single.select(F.col("run_date").alias("previous_date"), "id",
                           F.col("quantity").alias("old_quantity"), F.col("price").alias("old_price"))
    joined = now.join(before, ["previous_date", "id"])
    changed = ~F.col("old_quantity").eqNullSafe(F.col("quantity")) | \
        ~F.col("old_price").eqNullSafe(F.col("price"))
    return joined.where(changed).select(
        "run_date", "previous_date", "id", "old_quantity", F.col("quantity").alias("new_quantity"),
        "old_price", F.col("price").alias("new_price"))


def category_revenue_bridge(rows: DataFrame) -> DataFrame:
    """Per pair of consecutive snapshots and category: revenue on both dates, and what new,
    vanished and changed ids contribute to the difference.

    Rows are first dealt by category and id over as many tasks as their files call for.  Each row is
    then tagged with the comparisons its date takes part in, so both sides of a pair meet in one
    aggregation, whose memory does not grow with the table.
    """
    parsed = parse_sales_text(rows).where((F.size("failed_columns") == 0) & F.col("t_category").isNotNull())
    dealt = (parsed.select("run_date", F.col("t_category").alias("category"), F.col("t_id").alias("id"),
                           F.coalesce(revenue("t_quantity", "t_price"), F.lit(0)).alias("revenue"))
             .repartition(1 + input_bytes(rows) // BYTES_PER_TASK, "category", "id"))
    sides = (dealt.join(_roles(rows), "run_date")
             .groupBy("pair_date", "previous_date", "category", "id")
             .agg(F.sum(F.when(F.col("now") == 1, F.col("revenue"))).alias("after"),
                  F.sum(F.when(F.col("before") == 1, F.col("revenue"))).alias("earlier")))
    after, earlier = F.col("after"), F.col("earlier")
    return (sides.groupBy("pair_date", "previous_date", "category")
            .agg(sum_revenue("earlier").alias("revenue_before"), sum_revenue("after").alias("revenue_after"),
                 sum_revenue(F.when(earlier.isNull(), after)).alias("from_new"),
                 sum_revenue(F.when(after.isNull(), earlier)).alias("from_gone"),
                 sum_revenue(after - earlier).alias("from_changed"))
            .withColumnRenamed("pair_date", "run_date"))


def snapshot_totals_history(rows: DataFrame) -> DataFrame:
    """Per snapshot: rows, rows that fail to type, and exact revenue of the typed rows."""
    parsed = parse_sales_text(rows)
    ok = F.size("failed_columns") == 0
    rev = F.when(ok, revenue("t_quantity", "t_price"))
    return (parsed.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(~ok).alias("n_rejected"),
                 sum_revenue(rev).alias("total_revenue")))


def held_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per snapshot, the ids it holds with their typed values, and its conflicting ids.

    An id is held when every one of its rows on that date types cleanly and they
    give exactly one distinct typed row (exact repeats collapse, nulls equal).
    One aggregation per ``(run_date, id)`` decides it: the least and greatest
    typed row agree exactly when there is one distinct row.
    """
    parsed = parse_sales_text(rows).where(F.col("t_id").isNotNull())
    values = F.struct(*[F.col(f"t_{c}").alias(c) for c in VALUE_COLUMNS])
    per_id = (parsed.groupBy("run_date", F.col("t_id").alias("id"))
              .agg(F.count_if(F.size("failed_columns") > 0).alias("bad"),
                   F.min(values).alias("lo"), F.max(values).alias("hi")))
    is_held = (F.col("bad") == 0) & F.col("lo").eqNullSafe(F.col("hi"))
    held = per_id.where(is_held).select("run_date", "id", "lo.*")
    conflicts = per_id.where(~is_held).select(
        "run_date", "id",
        F.when(F.col("bad") > 0, "unparseable").otherwise("ambiguous").alias("reason"))
    return held, conflicts
