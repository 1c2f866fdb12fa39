"""Sales marts: grouped revenue summaries over typed sales rows.

Common rules for every mart:

* group keys compare as exact strings (case, blanks and Unicode form all count);
* rows whose key is null are left out of that mart only -- they still count in
  :func:`sales_totals` -- so null keys are filtered per mart, never on the input;
* sums are exact decimals, 0 / 0.00 when no value is present; ``orders`` counts
  rows with a non-null ``id`` (rows, not distinct ids); repeated rows count each time.

Every grouping is a plain ``groupBy``: Spark aggregates partially on the map side,
so a key that holds a large share of the rows (one product name holds about a
tenth of all sales) becomes one partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.revenue import revenue, sum_quantity, sum_revenue
from saleslake.functions.text import iso_date
from saleslake.operators.ordered import materialise
from saleslake.operators.topk import top_n, top_n_per_group


def _rev(df: DataFrame) -> DataFrame:
    return df if "revenue" in df.columns else df.withColumn("revenue", revenue())


def _orders():
    return F.count("id").alias("orders")


def _mean_price():
    """``sum(price) / count(price)`` rounded half to even once, from the exact quotient;
    Spark's decimal ``avg`` would round to six places first."""
    return F.bround(F.try_divide(F.sum("price"), F.count("price")), 2).cast("decimal(12,2)")


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Per category: units, revenue, unweighted mean unit price and row count."""
    return (_rev(sales).where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(sum_quantity().alias("total_quantity"),
                 sum_revenue().alias("total_revenue"),
                 _mean_price().alias("avg_price"),
                 _orders())
            .orderBy("category"))


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Per region: units, revenue and row count."""
    return (_rev(sales).where(F.col("region").isNotNull())
            .groupBy("region")
            .agg(sum_quantity().alias("total_quantity"),
                 sum_revenue().alias("total_revenue"),
                 _orders())
            .orderBy("region"))


def product_totals(sales: DataFrame) -> DataFrame:
    """Per product name (across categories): revenue and units."""
    return (_rev(sales).where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(sum_revenue().alias("total_revenue"),
                 sum_quantity().alias("total_quantity")))


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest revenue; ties by name ascending.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top ``n``
    and only those reach the final task.
    """
    return top_n(product_totals(sales), n, [F.desc("total_revenue"), F.asc("product_name")])


def daily_trend(sales: DataFrame) -> DataFrame:
    """Per calendar day of sale (``YYYY-MM-DD`` text): revenue and row count, by date."""
    return (_rev(sales).where(F.col("sale_date").isNotNull())
            .groupBy("sale_date")
            .agg(sum_revenue().alias("total_revenue"), _orders())
            .orderBy("sale_date")
            .select(iso_date("sale_date").alias("date"), "total_revenue", "orders"))


def sales_totals(sales: DataFrame) -> DataFrame:
    """One row: revenue over all rows (null keys included) and the row count."""
    return _rev(sales).agg(sum_revenue().alias("total_revenue"),
                           F.count(F.lit(1)).alias("total_rows"))


def mart_counts(sales: DataFrame, top_n_rows: int = 10) -> DataFrame:
    """One row: rows of the category, region and top-product marts, in one pass."""
    return sales.agg(
        F.count_distinct("category").alias("categories"),
        F.count_distinct("region").alias("regions"),
        F.least(F.count_distinct("product_name"), F.lit(top_n_rows).cast("bigint"))
         .alias("top_products"))


def category_region_revenue(sales: DataFrame) -> DataFrame:
    """Per (category, region): units, revenue and row count."""
    return (_rev(sales).where(F.col("category").isNotNull() & F.col("region").isNotNull())
            .groupBy("category", "region")
            .agg(sum_quantity().alias("total_quantity"),
                 sum_revenue().alias("total_revenue"), _orders()))


def _key_day_trend(sales: DataFrame, key: str) -> DataFrame:
    return (_rev(sales).where(F.col(key).isNotNull() & F.col("sale_date").isNotNull())
            .groupBy(key, "sale_date")
            .agg(sum_revenue().alias("total_revenue"), _orders())
            .select(key, iso_date("sale_date").alias("date"), "total_revenue", "orders"))


def category_daily_trend(sales: DataFrame) -> DataFrame:
    """Per (category, day of sale): revenue and row count."""
    return _key_day_trend(sales, "category")


def region_daily_trend(sales: DataFrame) -> DataFrame:
    """Per (region, day of sale): revenue and row count."""
    return _key_day_trend(sales, "region")


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Per calendar month of sale (``YYYY-MM``): revenue, rows and days with sales.

    Aggregates to days first, so the distinct-day count is a plain count of the
    daily rows rather than a second distinct aggregation over all rows.
    """
    daily = (_rev(sales).where(F.col("sale_date").isNotNull())
             .groupBy("sale_date")
             .agg(F.sum("revenue").alias("rev"), F.count("id").alias("n")))
    return (daily.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
            .agg(sum_revenue("rev").alias("total_revenue"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orders"),
                 F.count(F.lit(1)).alias("days_with_sales")))


def returns_by_category(sales: DataFrame) -> DataFrame:
    """Per category: returned units and refunded value (negative quantities) beside gross sales."""
    q = F.col("quantity")
    neg = q < 0
    pos = q > 0
    return (_rev(sales).where(F.col("category").isNotNull())
            .groupBy("category")
            .agg((-sum_quantity(F.when(neg, q))).alias("returned_units"),
                 (-sum_revenue(F.when(neg, F.col("revenue")))).cast("decimal(31,2)").alias("refunded"),
                 F.count_if(F.coalesce(neg, F.lit(False))).alias("return_rows"),
                 sum_revenue(F.when(pos, F.col("revenue"))).alias("gross_revenue")))


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Each category's share of total revenue (all rows) and of the row count.

    One aggregation by category, the null category included, feeds both the
    per-category rows and the grand totals.  The totals are a window over that
    aggregate -- one row per distinct category, bounded by the catalogue, never
    by the rows -- so the rows are scanned and shuffled once.
    """
    everything = Window.partitionBy()
    by_cat = (_rev(sales).groupBy("category")
              .agg(sum_revenue().alias("total_revenue"), F.count(F.lit(1)).alias("n"))
              .withColumn("all_revenue", F.sum("total_revenue").over(everything))
              .withColumn("all_rows", F.sum("n").over(everything)))
    return by_cat.where(F.col("category").isNotNull()).select(
        "category", "total_revenue",
        F.when(F.col("all_revenue") != 0,
               F.col("total_revenue").cast("double") / F.col("all_revenue").cast("double"))
         .alias("revenue_share"),
        (F.col("n").cast("double") / F.col("all_rows").cast("double")).alias("row_share"))


_KEYS = ["category", "region", "product_name", "sale_date"]


def mart_groups(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The groups of all four marts from one pass over the rows, null keys included.

    ``grouped_by`` names a row's key column; the others are null.  ``GROUPING SETS`` expands
    each row once per set before the partial aggregation.  ``by`` names columns that keep the
    marts of several runs apart.
    """
    grouped = (_rev(sales).groupingSets([[*by, key] for key in _KEYS], *by, *_KEYS)
               .agg(sum_quantity().alias("total_quantity"), sum_revenue().alias("total_revenue"),
                    _mean_price().alias("avg_price"), _orders(), F.count(F.lit(1)).alias("n_rows"),
                    *[F.grouping(key).alias(f"_no_{key}") for key in _KEYS]))
    name = F.coalesce(*[F.when(F.col(f"_no_{key}") == 0, F.lit(key)) for key in _KEYS])
    return grouped.withColumn("grouped_by", name).drop(*[f"_no_{key}" for key in _KEYS])


def marts_of(groups: DataFrame) -> dict[str, DataFrame]:
    """The four published marts, from stored :func:`mart_groups`."""
    def of(key: str) -> DataFrame:
        return groups.where((F.col("grouped_by") == key) & F.col(key).isNotNull())

    by_category = of("category").select("category", "total_quantity", "total_revenue", "avg_price", "orders")
    by_region = of("region").select("region", "total_quantity", "total_revenue", "orders")
    products = of("product_name").select("product_name", "total_revenue", "total_quantity")
    by_day = of("sale_date").orderBy("sale_date")
    return {
        "sales_by_category": by_category.orderBy("category"),
        "sales_by_region": by_region.orderBy("region"),
        "top_products": top_n(products, 10, [F.desc("total_revenue"), F.asc("product_name")]),
        "daily_trend": by_day.select(iso_date("sale_date").alias("date"), "total_revenue", "orders"),
    }


def totals_of(groups: DataFrame) -> DataFrame:
    """:func:`sales_totals` and the units, from stored :func:`mart_groups`."""
    return groups.where(F.col("grouped_by") == "category").agg(
        sum_quantity("total_quantity").alias("total_quantity"), sum_revenue("total_revenue").alias("total_revenue"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("total_rows"))


def sales_grouping_sets(sales: DataFrame) -> DataFrame:
    """All four mart groupings and the grand total in one pass over the rows.

    The groups are written once, so that the labelled rows and the total read that small copy.
    """
    groups = materialise(mart_groups(sales), "grouping-sets")
    names = {"category": "category", "region": "region", "product_name": "product", "sale_date": "day"}
    name = F.coalesce(*[F.when(F.col("grouped_by") == key, F.lit(label)) for key, label in names.items()])
    key = F.coalesce("category", "region", "product_name", iso_date("sale_date"))
    labelled = groups.select(name.alias("grouping"), key.alias("key"), "total_quantity", "total_revenue", "n_rows")
    total = totals_of(groups).select(F.lit("total").alias("grouping"), F.lit(None).cast("string").alias("key"),
                                     "total_quantity", "total_revenue", F.col("total_rows").alias("n_rows"))
    return labelled.where(F.col("key").isNotNull()).unionByName(total)


def top_products_per_group(sales: DataFrame, group: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue product names within each value of ``group``."""
    totals = (_rev(sales).where(F.col(group).isNotNull() & F.col("product_name").isNotNull())
              .groupBy(group, "product_name")
              .agg(sum_revenue().alias("total_revenue"), sum_quantity().alias("total_quantity")))
    ranked = top_n_per_group(totals, [group], n,
                             [F.desc("total_revenue"), F.asc("product_name")])
    return ranked.select(group, "rank", "product_name", "total_revenue", "total_quantity")


def distinct_products_by_region(sales: DataFrame) -> DataFrame:
    """Per region: distinct product names, those sold in no other region, and rows.

    Pre-aggregates to (region, product) pairs, then counts regions per product
    with a window over those pairs: the rows are scanned once and no join is
    needed.  A product's window partition holds one row per region, so even a
    product with most of the rows stays a small group.
    """
    pairs = (sales.where(F.col("region").isNotNull() & F.col("product_name").isNotNull())
             .groupBy("region", "product_name").agg(F.count(F.lit(1)).alias("n")))
    spread = pairs.withColumn("n_regions", F.count(F.lit(1)).over(Window.partitionBy("product_name")))
    return (spread
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("n_products"),
                 F.count_if(F.col("n_regions") == 1).alias("n_exclusive"),
                 F.sum("n").cast("bigint").alias("n_rows")))


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Per non-null sale day: exact revenue (``sale_date``, ``day_revenue``)."""
    return (_rev(sales).where(F.col("sale_date").isNotNull())
            .groupBy("sale_date").agg(sum_revenue().alias("day_revenue")))

