"""End-to-end jobs: table snapshots, the daily marts run, reruns and the run report."""

import datetime as dt
import os
import re
from collections import Counter

from saleslake.operators import marts as M
from saleslake.plans import pipeline
from saleslake.plans.reference_sql import reference_sql
from saleslake.schema import  SALES_SCHEMA
from saleslake.session import fresh_dir
from tests.helpers import duck

DAY = dt.date(2025, 1, 10)


def _files(root):
    """Number of data files per folder under ``root`` (markers and CRCs left out).

    Part-file names change with every write, and each run of a date takes the other of its
    two sets, so a rerun that leaves no stale or doubled files keeps these counts."""
    base = root.removeprefix("file:")
    found = Counter()
    for folder, _, names in os.walk(base):
        inside = re.sub(r"set=[01]", "set", os.path.relpath(folder, base))
        for n in names:
            if not n.startswith((".", "_")) and not inside.endswith("/set"):  # a set's own file is its note
                found[re.sub(r"_manifest-[0-9]+", "_manifest", inside)] += 1
    return found


def test_database_snapshot_copies_each_base_table(spark, sf001):
    root = fresh_dir(spark, "test-db")
    manifest = pipeline.database_snapshot(spark, sf001, DAY, root=root).collect()
    listed = {r[0] for r in duck(sf001).execute(reference_sql("source_table_list")).fetchall()}
    assert {r.table_name for r in manifest} == listed
    copied = [r for r in manifest if r.status == "copied"]
    assert any(r.table_name == "sales" for r in copied)
    for r in copied:
        assert spark.read.parquet(f"{root}/raw/parquet/{r.table_name}/run_date={DAY}").count() == r.n_rows
    totals = pipeline.manifest_totals(spark.createDataFrame(manifest)).first()
    assert {r.table_name for r in manifest} - {r.table_name for r in copied} == {"empty_staging"}
    assert totals.n_tables == len(manifest)
    assert totals.total_rows == sum(r.n_rows for r in copied)


def test_run_report_lines(spark, sf001):
    lines = [r.line for r in pipeline.run_report(spark, sf001, DAY, out_root=fresh_dir(spark, "rep"))
             .orderBy("line_no").collect()]
    n, revenue = duck(sf001).execute(
        "SELECT COUNT(*), COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * price), 0) FROM shop_sales").fetchone()
    assert len(lines) == 11
    assert lines[1] == "=" * 40
    assert lines[3].endswith(str(n))
    assert lines[4].endswith(f"{revenue:,.2f} руб.")
    assert lines[5] == ""
    assert lines[7:] == [f"  s3://etl-data/processed/{DAY}/{m}.csv"
                         for m in ("sales_by_category", "sales_by_region", "top_products", "daily_trend")]
