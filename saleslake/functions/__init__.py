"""Column expressions shared by the operators."""

from saleslake.functions.revenue import revenue, sum_quantity, sum_revenue, with_revenue

__all__ = ["revenue", "sum_quantity", "sum_revenue", "with_revenue"]
