"""Insert-batch feeds: typing, replay detection, lateness and load-order numbering.

An insert line is identified by ``(batch_id, line_no)``.  Deliveries can repeat a
batch later (same lines, later ``loaded_at``) or twice in one delivery (exact
repeat rows), so the feed is not a set of sales until it is de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.ordered import materialise, ordered_scan
from saleslake.schema import PRICE_TYPE

INSERT_VALUES = ["region", "sale_date", "price", "quantity", "category", "product_name"]
LOAD_ORDER = ["loaded_at", "batch_id", "line_no"]


def typed_insert_values(df: DataFrame) -> DataFrame:
    """Converts insert columns to sales types: quantity INT, price DECIMAL(10,2),
    sale_date DATE from ``YYYY-MM-DD``; text unchanged, nulls kept."""
    return df.select(
        "*",
        F.col("product_name").alias("t_product_name"),
        F.col("category").alias("t_category"),
        F.col("quantity").cast("int").alias("t_quantity"),
        F.col("price").cast(PRICE_TYPE).alias("t_price"),
        F.to_date(F.col("sale_date"), "yyyy-MM-dd").alias("t_sale_date"),
        F.col("region").alias("t_region"))


def replayed_batches(inserts: DataFrame) -> DataFrame:
    """Batches in which some line (line_no and values, nulls equal) occurs more than once."""
    lines = (inserts.groupBy("batch_id", "line_no", *INSERT_VALUES)
             .agg(F.count(F.lit(1)).alias("k"),
                  F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")))
    return (lines.groupBy("batch_id")
            .agg(F.sum("k").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.max("k").alias("deliveries"),
                 F.min("lo").alias("first_loaded_at"),
                 F.max("hi").alias("last_loaded_at"))
            .where(F.col("deliveries") > 1))


def insert_lateness_profile(inserts: DataFrame) -> DataFrame:
    """Per load day: rows, the greatest and mean lateness in days, and rows later than a week."""
    parsed = inserts.select(
        F.to_date("loaded_at").alias("load_date"),
        F.when(F.col("sale_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
               F.try_to_date("sale_date", "yyyy-MM-dd")).alias("d"))
    late = F.datediff("load_date", "d")
    return (parsed.where(F.col("d").isNotNull())
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.max(late).cast("int").alias("max_lateness"),
                 F.count_if(late > 7).alias("rows_over_7_days"),
                 F.avg(late.cast("double")).alias("mean_lateness")))


def serial_ids(df: DataFrame, order: list[str], start: int = 1, id_col: str = "row_id",
               tie_break: list[str] | None = None) -> DataFrame:
    """Numbers rows ``start, start + 1, ...`` without gaps in ``order``.

    Rows equal in ``order`` are further ordered by ``tie_break`` (default: every
    other column), so only rows equal in every column can swap numbers.
    """
    rest = tie_break if tie_break is not None else [c for c in df.columns if c not in order]
    numbered = ordered_scan(df, [F.col(c).asc_nulls_first() for c in order + rest],
                            position="_pos", label="serial-ids")
    return numbered.withColumn(id_col, F.col("_pos") + F.lit(start - 1)).drop("_pos")


def first_delivery(inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each line's earliest copy, and every copy of the lines whose earliest copies disagree.

    One aggregation per line: the least ``(loaded_at, values)`` and the greatest
    ``(-loaded_at, values)`` share the earliest time; their values differ exactly
    when two earliest copies differ (nulls equal).  It is stored, since both results read it.
    """
    values = F.struct(*[F.col(c) for c in INSERT_VALUES])
    # Counted from the clock fields: loaded_at has no zone, and must not get the session's.
    t = F.col("loaded_at")
    seconds = F.unix_date(t.cast("date")).cast("bigint") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    micros = seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    per_line = (inserts.groupBy("batch_id", "line_no")
                .agg(F.min(F.struct(F.col("loaded_at").alias("t"), values.alias("v"))).alias("lo"),
                     F.max(F.struct((-micros).alias("t"), values.alias("v"))).alias("hi")))
    per_line = materialise(per_line, "first-deliveries")
    clean = per_line.where(F.col("lo.v").eqNullSafe(F.col("hi.v")))
    conflicts = per_line.where(~F.col("lo.v").eqNullSafe(F.col("hi.v")))
    first = clean.select("batch_id", "line_no", F.col("lo.t").alias("loaded_at"), "lo.v.*")
    return first, inserts.join(conflicts.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_semi")


def delivery_reconciliation(files: DataFrame, inserts: DataFrame) -> DataFrame:
    """Announced delivery files against the insert rows that landed.

    A row belongs to the newest file of its batch that had landed by then.  Each file is
    valid until the next one of its batch, so the match is a join on the batch with a range
    of times; of files that landed at once, only the last by name has a range.
    """
    newer = Window.partitionBy("batch_id").orderBy("landed_at", "file_name")
    valid = files.select("batch_id", "file_name", "landed_at", F.lead("landed_at").over(newer).alias("until"))
    lines = inserts.groupBy("batch_id", "line_no", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    belongs = ((lines.batch_id == valid.batch_id) & (lines.loaded_at >= valid.landed_at)
               & (valid.until.isNull() | (lines.loaded_at < valid.until)))
    matched = lines.join(valid, belongs, "left").select(lines.batch_id, "line_no", "n", "file_name")
    landed = (matched.groupBy("batch_id", "file_name", "line_no").agg(F.sum("n").alias("n"))
              .groupBy("batch_id", "file_name").agg(F.count(F.lit(1)).alias("n_loaded"), F.sum("n").alias("n")))
    announced = files.join(landed, ["batch_id", "file_name"], "left")  # names may repeat between batches
    unannounced = landed.where(F.col("file_name").isNull())
    every = announced.unionByName(unannounced, allowMissingColumns=True)
    loaded = F.coalesce("n_loaded", F.lit(0))
    status = (F.when(F.col("file_name").isNull(), "unannounced").when(loaded == 0, "missing")
              .when(loaded < F.col("n_lines"), "short").when(loaded > F.col("n_lines"), "over").otherwise("complete"))
    return every.select("file_name", "batch_id", "landed_at", "n_lines", loaded.alias("n_loaded"),
                        (F.coalesce("n", F.lit(0)) - loaded).alias("n_repeated"), status.alias("status"))
