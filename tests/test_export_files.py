"""The files that tables are exported to."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from saleslake.sources import jsonl


def rows_by_file(stored):
    return [row.n for row in stored.groupBy(F.input_file_name()).agg(F.count(F.lit(1)).alias("n")).collect()]


def test_json_records_are_compressed_in_files_of_bounded_size(spark, tmp_path):
    df = spark.range(jsonl.ROWS_PER_FILE + 10).coalesce(1)
    stored = jsonl.read_json_records(spark, jsonl.write_json_records(df, f"{tmp_path}/rows"), df.schema)
    assert sorted(rows_by_file(stored)) == [10, jsonl.ROWS_PER_FILE]
    assert all(file.name.endswith(".json.gz") for file in (tmp_path / "rows").glob("part-*"))
