"""Large groups of a sales cube, found without building the cube."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions.revenue import revenue, sum_quantity, sum_revenue
from saleslake.operators.ordered import materialise

DIMENSIONS = ("category", "region", "product_name", "sale_month")


def large_groups(sales: DataFrame, one_in: int = 100) -> DataFrame:
    """Groups over any of the dimensions that hold at least one in ``one_in`` of all rows.

    A group can only be large if all groups with one dimension less are.  So the dimensions are
    added one at a time, and of each larger grouping only the rows whose values were large in
    every smaller one are counted.  No more than ``one_in`` groups of a grouping can be large,
    which bounds what is kept between the steps and sent to every task.
    """
    rows = sales.select("category", "region", "product_name", F.trunc("sale_date", "month").alias("sale_month"),
                        "quantity", revenue().alias("revenue"))
    measures = [F.count(F.lit(1)).alias("n_rows"), sum_quantity().alias("total_quantity"), sum_revenue().alias("total_revenue")]
    total = rows.agg(*measures).where("n_rows > 0")
    n_rows = total.select("n_rows").first()
    found = {(): total}
    for size in range(1, len(DIMENSIONS) + 1 if n_rows else 0):
        for chosen in combinations(DIMENSIONS, size):
            kept = rows.dropna(subset=list(chosen))
            for smaller in combinations(chosen, size - 1) if size > 1 else ():
                kept = kept.join(F.broadcast(found[smaller].select(*smaller)), list(smaller), "left_semi")
            groups = kept.groupBy(*chosen).agg(*measures).where(F.col("n_rows") * one_in >= n_rows[0])
            found[chosen] = materialise(groups, "large-groups")
    every = [groups.select(*[(F.col(d) if d in chosen else F.lit(None)).cast("date" if d == "sale_month" else "string").alias(d)
                             for d in DIMENSIONS], "n_rows", "total_quantity", "total_revenue")
             for chosen, groups in found.items()]
    return reduce(DataFrame.unionByName, every)
