"""Jobs that run several steps in a row: their stored results equal those of the single steps."""

import datetime as dt

import pytest

from saleslake.operators import marts as M
from saleslake.plans import marts, pipeline, quality, snapshots
from saleslake.plans.appends import sales_inserts_exactly_once
from saleslake.session import fresh_dir
from saleslake.sources import lake, tables
from tests.helpers import duck, rows_equal

DAY = dt.date(2025, 1, 10)
MEASURES = ["total_quantity", "total_revenue", "avg_price", "orders"]


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def mart_rows(sales):
    """The rows of the four marts, each computed on its own."""
    rows = []
    for name in ("sales_by_category", "sales_by_region", "top_products", "daily_trend"):
        for row in getattr(M, name)(sales).collect():
            values = row.asDict()
            rows.append((name, row[0], *[values.get(m) for m in MEASURES]))
    return rows


def test_database_to_marts(spark, folder):
    root = fresh_dir(spark, "test-chain")
    wanted = mart_rows(tables.sales(spark, folder))
    for _ in range(2):
        rows_equal(pipeline.database_to_marts_run(spark, folder, DAY, root).collect(), wanted)
    listing = lake.snapshot_listing(lake.list_objects(spark, root))
    listed = {(r.table_name, r.format) for r in listing.collect()}
    assert {t for t, _ in listed} == {"sales", "Sales_Archive", "web_sales", "sales_2023", "regions_ref"}
    assert len(listed) == 10


def test_stale_files_do_not_survive_a_rerun(spark, sf001):
    out = fresh_dir(spark, "test-stale")
    stale = [f"{out}/processed/{DAY}/set={i}/old_mart.csv" for i in (0, 1)]
    for path in stale:
        spark.range(3).write.csv(path)
    for _ in range(2):
        pipeline.sales_marts_run(spark, sf001, DAY, out)
    assert not any(pipeline.lake.fs.exists(spark, path) for path in stale)


def test_lake_errors(spark):
    schema = "object_key string"
    with pytest.raises(lake.LakeError, match="no table snapshots"):
        lake.snapshot_select(lake.snapshot_listing(spark.createDataFrame(
            [("raw/csv/sales/run_date=2025-02-01/_SUCCESS",), ("tmp/x",)], schema)))
    with pytest.raises(lake.LakeError, match="no csv snapshot of table 'sales'"):
        lake.snapshot_select(lake.snapshot_listing(spark.createDataFrame([("raw/2025-02-01/sales.parquet",)], schema)))


def test_column_profile(spark, folder):
    con = duck(folder)
    got = {(r.table_name, r.column_name): tuple(r)[2:5] for r in quality.database_column_profile(spark, folder).collect()}
    files = {"sales": "shop_sales", "Sales_Archive": "sales_archive"}
    assert {t for t, _ in got} == {"sales", "Sales_Archive", "web_sales", "sales_2023", "regions_ref"}
    for (table, column), counts in got.items():
        assert counts == con.execute(f'SELECT COUNT(*), COUNT(*) - COUNT("{column}"), COUNT(DISTINCT "{column}") '
                                     f"FROM {files.get(table, table)}").fetchone()
