"""Revenue over time: running totals, moving averages, year-over-year, Pareto and forecasts.

Series are first aggregated to one row per day (or month, or product), so the
data these operators order is bounded by the calendar or the catalogue, never by
the sales rows.  Ordering still avoids single-partition windows: running sums
use :func:`saleslake.operators.ordered.ordered_scan`, and the 7-day average
spreads each day to the days it contributes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.revenue import revenue, sum_revenue
from saleslake.operators.marts import daily_revenue, product_totals
from saleslake.operators.ordered import calendar, materialise, ordered_scan, trailing_window_sum


def daily_running_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per sale day with its running total from the first sale day."""
    # The day totals are written once, so the range sample and the scan read that
    # small copy instead of aggregating the sales rows again.
    days = materialise(daily_revenue(sales), "running-days")
    scanned = ordered_scan(days, [F.col("sale_date").asc()], position=None,
                           running={"running": ("sum", "day_revenue")}, label="running-revenue")
    return scanned.select("sale_date", "day_revenue",
                          F.col("running").cast("decimal(38,2)").alias("running_revenue"))


def revenue_7day_average(sales: DataFrame, days: int = 7) -> DataFrame:
    """Every calendar day from the first to the last sale day, with its revenue (0.00
    without sales) and the mean over it and the previous ``days - 1`` days."""
    daily = materialise(daily_revenue(sales), "daily-revenue")
    bounds = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    cal = calendar(bounds, "lo", "hi", "sale_date")
    window = trailing_window_sum(daily, "sale_date", "day_revenue", days, "window_sum")
    return (cal.join(daily, "sale_date", "left").join(window, "sale_date", "left")
            .select("sale_date",
                    F.coalesce("day_revenue", F.lit(0).cast("decimal(31,2)")).alias("day_revenue"),
                    (F.coalesce("window_sum", F.lit(0)).cast("double") / days).alias("avg_7d")))


def monthly_year_over_year(sales: DataFrame) -> DataFrame:
    """Monthly revenue per category beside the same month one year earlier, with growth.

    A window over the category's months, ordered by month number, reaches back exactly
    twelve of them.
    """
    month_index = F.year("sale_date") * 12 + F.month("sale_date") - 1
    monthly = (sales.where(F.col("category").isNotNull() & F.col("sale_date").isNotNull())
               .groupBy("category", month_index.alias("m"))
               .agg(sum_revenue(revenue()).alias("revenue")))
    year_before = Window.partitionBy("category").orderBy("m").rangeBetween(-12, -12)
    month_text = F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1)
    return (monthly.withColumn("prior_revenue", F.first("revenue").over(year_before))
            .select("category", month_text.alias("month"), "revenue", "prior_revenue",
                    F.when(F.col("prior_revenue") != 0,
                           (F.col("revenue") - F.col("prior_revenue")).cast("double")
                           / F.col("prior_revenue").cast("double")).alias("growth")))


def revenue_pareto_products(sales: DataFrame, share: float = 0.8) -> DataFrame:
    """The top product names (by revenue, ties by name) that first reach ``share`` of
    positive product revenue, with rank and cumulative share."""
    # Product totals are written once; the grand total, the range sample and the
    # scan all read that copy, so the sales rows are aggregated a single time.
    positive = materialise(product_totals(sales).where(F.col("total_revenue") > 0),
                           "pareto-products")
    total = positive.select(F.sum("total_revenue")).scalar()
    scanned = ordered_scan(positive, [F.col("total_revenue").desc(), F.col("product_name").asc()],
                           position="rank", running={"cumulative_revenue": ("sum", "total_revenue")},
                           label="pareto")
    shared = scanned.select(
        F.col("rank").cast("int").alias("rank"), "product_name", "total_revenue",
        F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        (F.col("cumulative_revenue").cast("double") / total.cast("double")).alias("cumulative_share"))
    # Keep rows up to the first whose cumulative share reaches the target: those whose
    # share *before* adding their own revenue is still below it.
    before = (F.col("cumulative_revenue") - F.col("total_revenue")).cast("double") / total.cast("double")
    return shared.where(before < share)


def daily_revenue_forecast(sales: DataFrame, horizon: int = 14, half_life: int = 56) -> DataFrame:
    """Revenue forecast per category for the ``horizon`` days after the last sale day.

    A future day's forecast is the category's mean revenue on that weekday over all days
    since the category's first sale, days without sales included; a day counts half as much
    as one ``half_life`` days later.  ``mean_daily_revenue`` is the same mean over all
    weekdays.  Every category with a dated sale gets a forecast.
    """
    daily = materialise(
        sales.where(F.col("category").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("category", "sale_date").agg(sum_revenue(revenue()).alias("rev")), "category-days")
    last = daily.agg(F.max("sale_date")).first()[0]
    last_day = F.lit(last).cast("date")
    days = daily.groupBy("category").agg(F.min("sale_date").alias("first")).select(
        "category", F.explode(F.sequence(F.col("first"), last_day)).alias("sale_date"))
    weighted = days.join(daily, ["category", "sale_date"], "left").select(
        "category", F.dayofweek("sale_date").alias("dow"), F.coalesce("rev", F.lit(0)).cast("double").alias("rev"),
        F.pow(F.lit(0.5), F.datediff(last_day, "sale_date") / half_life).alias("weight"))
    sums = weighted.groupBy("category", "dow").agg(F.sum(F.col("rev") * F.col("weight")).alias("rev"),
                                                   F.sum("weight").alias("weight"))
    level = sums.groupBy("category").agg((F.sum("rev") / F.sum("weight")).alias("level"))
    future = (level.select("category", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("days_ahead"))
              .withColumn("forecast_date", F.date_add(last_day, F.col("days_ahead")))
              .withColumn("dow", F.dayofweek("forecast_date")))
    # A weekday that a new category has not lived through yet is forecast at its mean.
    return future.join(sums, ["category", "dow"], "left").select(
        "category", "forecast_date", "days_ahead",
        F.round(F.coalesce(F.col("rev") / F.col("weight"), F.col("level")), 2).alias("forecast_revenue"),
        F.round("level", 2).alias("mean_daily_revenue"))
