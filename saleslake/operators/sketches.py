"""Approximate and sampled summaries with stated error bounds.

* distinct products per region: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation -- mergeable sketches, so the hot region costs a
  fixed-size sketch per task;
* price quantiles per category: Greenwald-Khanna summaries
  (``percentile_approx``) with accuracy 10,000, i.e. a rank error of at most
  0.01% of the group's rows, and every returned value occurs in the group;
* heavy product names: a partially aggregated count per name (exact, so within
  any tolerance) filtered against a threshold computed once as a scalar;
* sampled revenue: a Bernoulli sample scaled by the inverse sampling fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.revenue import revenue
from saleslake.schema import PRICE_TYPE

QUANTILE_ACCURACY = 10_000


def approx_distinct_products_by_region(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (sales.where(F.col("region").isNotNull())
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("product_name", rsd).alias("approx_products")))


def approx_price_quantiles_by_category(sales: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (sales.where(F.col("category").isNotNull() & F.col("price").isNotNull())
            .groupBy("category")
            .agg(F.count("price").alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].cast(PRICE_TYPE).alias("p50"),
                    F.col("q")[1].cast(PRICE_TYPE).alias("p90")))


def approx_heavy_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names held by at least ``min_share`` of the rows with a name, with their counts."""
    counts = (sales.where(F.col("product_name").isNotNull())
              .groupBy("product_name").agg(F.count(F.lit(1)).alias("approx_rows")))
    total = counts.select(F.sum("approx_rows")).scalar()
    return (counts.where(F.col("approx_rows") >= F.lit(min_share) * total)
            .select("product_name", "approx_rows",
                    (F.col("approx_rows").cast("double") / total.cast("double")).alias("share")))


def sampled_revenue_by_category(sales: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Revenue per category estimated from a ``fraction`` sample of the rows.

    ``estimated_revenue`` is the sampled sum divided by ``fraction`` (the
    Horvitz-Thompson estimator for Bernoulli sampling); ``standard_error`` is its
    estimated standard error, ``sqrt((1 - f) / f^2 * sum(revenue^2))``.
    """
    sampled = sales.where(F.col("category").isNotNull()).sample(False, fraction, seed)
    rev = revenue().cast("double")
    return (sampled.groupBy("category")
            .agg(F.count(F.lit(1)).alias("sampled_rows"),
                 (F.coalesce(F.sum(rev), F.lit(0.0)) / fraction).alias("estimated_revenue"),
                 F.sqrt(F.coalesce(F.sum(rev * rev), F.lit(0.0)) * (1 - fraction)
                        / (fraction * fraction)).alias("standard_error"),
                 (F.count(F.lit(1)) / fraction).alias("estimated_rows"))
            .select("category", "sampled_rows", F.col("estimated_rows").cast("bigint"),
                    F.round("estimated_revenue", 2).alias("estimated_revenue"),
                    F.round("standard_error", 2).alias("standard_error"),
                    F.lit(fraction).alias("fraction")))
