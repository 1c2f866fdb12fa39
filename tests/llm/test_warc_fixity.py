from pyspark.sql import functions as F

from saleslake.llm.warc_fixity import audit_replica, warc_records
from saleslake.operators.ordered import materialise
from tests.llm.corpora import sentence


def _records(spark, n=600):
    rows = [(i, None if i == 3 else f"http://a/{i}", None if i == 4 else sentence(i, 1 + i % 500), "x") for i in range(n)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, file string").repartition(3)
    return materialise(warc_records(pages), "warc-test")


def test_records_follow_each_other(spark):
    ends = {}
    for row in sorted(_records(spark).collect()):
        assert row.offset == ends.get(row.file, 0)
        head, _, body = bytes(row.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and f"Content-Length: {len(body) - 4}".encode() in head
        ends[row.file] = row.offset + len(row.record)
    assert len(ends) == 3


def test_audit_finds_every_planted_fault(spark):
    """The faults are planted for the test: lost, altered, emptied, doubled and added records."""
    records = _records(spark)
    fate = F.pmod(F.xxhash64("file", "offset"), F.lit(60))
    replica = records.where(fate != 0).select("file", "offset", F.when(fate == 1, F.reverse(F.col("record").cast("string"))
              .cast("binary")).when(fate != 2, F.col("record")).alias("record"))
    added = records.limit(1).select((F.col("file") + 9).alias("file"), "offset", "record")
    wanted = {(r.file, r.offset): "missing" if r.fate == 0 else "damaged"
              for r in records.select("file", "offset", fate.alias("fate")).where("fate < 4").collect()}
    wanted |= {(r.file, r.offset): "unexpected" for r in added.collect()}
    found = audit_replica(records, replica.union(replica.where(fate == 3)).union(added))
    assert {(r.file, r.offset): r.status for r in found.collect()} == wanted


def test_equal_and_empty_replicas(spark):
    records = _records(spark, 50)
    assert audit_replica(records, records.repartition(2)).count() == 0
    assert audit_replica(records.limit(0), records.limit(0)).count() == 0
    assert audit_replica(records, records.limit(0)).where("status = 'missing'").count() == 50
