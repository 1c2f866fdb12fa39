"""Work on large tables stays spread: rows are shuffled only where they have to be."""

import pytest

from saleslake.operators import inserts, models, ordered, snapshots
from saleslake.plans import restore
from saleslake.schema import SALES_SCHEMA
from saleslake.sources import tables
from saleslake.streaming import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sales(spark, *rows):
    """Sales made up for the test: id, product, category and price."""
    return spark.createDataFrame([(i, name, category, 1, price, None, None) for i, name, category, price in rows],
                                 "id bigint, product_name string, category string, quantity int, price string, "
                                 "sale_date date, region string").selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in SALES_SCHEMA])


@pytest.mark.parametrize("limit", [0, ordered.BROADCAST_BYTES])
def test_rows_with_an_id_of_their_own_are_not_compared(spark, monkeypatch, limit):
    monkeypatch.setattr(ordered, "BROADCAST_BYTES", limit)
    rows = sales(spark, (1, "a", "c", "1.00"), (2, "a", "c", "1.00"), (2, "b", "c", "1.00"), (3, "a", "c", "1.00"),
                 (3, "a", "c", "1.00"))
    checked = restore.checked_rows(rows)
    assert ("Union" in plan(checked)) == (limit > 0)
    assert sorted((r.id, r.product_name, "key:id" in r.reasons) for r in checked.collect()) == [
        (1, "a", False), (2, "a", True), (2, "b", True), (3, "a", False)]


def test_prices_are_judged_where_the_rows_are(spark):
    rows = sales(spark, *[(i, "a", "c", "10.00") for i in range(5)], (9, "a", "c", "1000.00"), (10, None, None, "0.00"))
    flagged = models.price_anomaly_rows(rows)
    assert "hashpartitioning" not in plan(flagged)
    assert sorted((r.id, *r.reasons) for r in flagged.collect()) == [(9, "off_scale"), (10, "zero_price")]


def test_compared_snapshot_rows_are_dealt_by_size(spark, sf001):
    rows = tables.snapshots(spark, sf001)
    assert "REPARTITION_BY_NUM" in plan(snapshots.category_revenue_bridge(rows))


def test_stored_totals_are_not_computed_in_one_task(spark):
    totals = spark.createDataFrame([], "sale_date date, revenue_after decimal(31,2), rows_after bigint")
    corrections = spark.createDataFrame([], "load_day date, sale_date date, revenue_after decimal(31,2), rows_after bigint")
    written = jobs.corrected_totals(totals, corrections)
    assert "Coalesce" not in plan(written) and written.rdd.getNumPartitions() == 1


def test_insert_lines_are_compared_once(spark, sf001):
    for result in inserts.first_delivery(tables.inserts(spark, sf001)):
        assert "Aggregate" not in plan(result)
