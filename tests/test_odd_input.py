"""Empty tables, values that almost fit, and names that repeat between batches."""

import datetime as dt

import pytest

from saleslake.functions.parsing import parse_day
from saleslake.operators.inserts import delivery_reconciliation
from saleslake.plans import analytics, pipeline, quality
from saleslake.schema import INSERTS_SCHEMA
from saleslake.session import fresh_dir
from saleslake.sources import tables
from saleslake.sources.lake import LakeError
from tests.helpers import TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, sf001):
    """The tables without rows."""
    folder = fresh_dir(spark, "empty-tables")
    for name in TABLES:
        tables.read_table(spark, sf001, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_jobs_over_empty_tables(spark, empty_dir):
    for job in (pipeline.snapshot_marts_backfill, quality.database_column_profile, pipeline.daily_marts_refresh,
                analytics.category_from_name, quality.source_candidate_keys):
        assert job(spark, empty_dir).count() == 0
    with pytest.raises(LakeError, match="no table snapshots"):
        pipeline.database_to_marts_run(spark, empty_dir)
    with pytest.raises(ValueError, match="distinct products"):
        analytics.product_segments_kmeans(spark, empty_dir)


def test_a_day_ends_with_its_last_digit(spark):
    texts = ["2024-03-05", " 2024-03-05\n", "2024-03-05\u2028", "2024-03-05\u0085", "2024-03-05 10:00\u2029"]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day("t").alias("d")).collect()
    assert [r.d for r in days] == [dt.date(2024, 3, 5)] * 2 + [None] * 3


def test_batches_may_share_a_file_name(spark):
    at = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame([("f", 1, at, 1), ("f", 2, at, 2)],
                                  "file_name string, batch_id bigint, landed_at timestamp_ntz, n_lines int")
    lines = [(batch, line, at, None, None, None, None, None, None) for batch, line in ((1, 1), (2, 1), (3, 1))]
    found = delivery_reconciliation(files, spark.createDataFrame(lines, INSERTS_SCHEMA)).collect()
    assert sorted((r.batch_id, r.file_name, r.status) for r in found) == [
        (1, "f", "complete"), (2, "f", "short"), (3, None, "unannounced")]
