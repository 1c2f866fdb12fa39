"""Exact per-row revenue.

Revenue is ``quantity * price`` with no rounding, discount or tax.  An INTEGER
times a DECIMAL(10,2) fits DECIMAL(21,2) exactly, so even 2147483647 units at
99999999.99 cannot overflow, and sums of it are DECIMAL(31,2) -- independent of
the order in which partitions are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.schema import REVENUE_SUM_TYPE, REVENUE_TYPE


def revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """``quantity * price`` as DECIMAL(21,2); null when either side is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(10,0)") * p.cast("decimal(10,2)")).cast(REVENUE_TYPE)


def with_revenue(df: DataFrame, quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Adds the ``revenue`` column to sales rows."""
    return df.withColumn("revenue", revenue(quantity, price))


def sum_revenue(col: str | Column = "revenue") -> Column:
    """Sum of revenue as DECIMAL(31,2); 0.00 when no row has one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast(REVENUE_SUM_TYPE)).cast(REVENUE_SUM_TYPE)


def sum_quantity(col: str | Column = "quantity") -> Column:
    """Sum of quantities as BIGINT; 0 when none is present."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c.cast("bigint")), F.lit(0).cast("bigint"))
