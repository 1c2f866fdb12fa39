"""WARC files read back, and damage that is planted in copies for the tests."""

import gzip

from saleslake.llm.warc_files import damaged_blocks, difference, read_warc, records_in, write_warc
from saleslake.session import fresh_dir

BLOCKS = {"urn:a": b"", "urn:b": b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "urn:c": bytes(range(256)) * 40,
          "urn:d": "Ё\r\n\r\n".encode(), "urn:e": b"equal", "urn:f": b"equal"}


def _frame(spark, blocks):
    return spark.createDataFrame([(name, bytearray(block)) for name, block in blocks.items()], "record_id string, block binary")


def _copy(spark, blocks):
    return read_warc(spark, write_warc(_frame(spark, blocks), fresh_dir(spark, "warc"), records_per_file=2))


def test_records_are_read_back(spark):
    assert {r.record_id: bytes(r.block) for r in _copy(spark, BLOCKS).collect()} == BLOCKS
    nothing = spark.createDataFrame([("urn:n", None)], "record_id string, block binary")
    assert bytes(read_warc(spark, write_warc(nothing, fresh_dir(spark, "warc"))).first().block) == b""


def test_reading_goes_on_after_a_damaged_head(spark):
    files = spark.read.format("binaryFile").load(write_warc(_frame(spark, {f"urn:{i}": b"text" for i in range(4)}).coalesce(1),
                                                            fresh_dir(spark, "warc")))
    content = gzip.decompress(files.first().content)
    assert [name for name, _ in records_in(content)] == ["urn:0", "urn:1", "urn:2", "urn:3"]
    for broken in (content.replace(b"<urn:1>", b"#urn:1>"), content.replace(b"text", b"tex", 2).replace(b"tex", b"text", 1)):
        assert [name for name, _ in records_in(broken)] == ["urn:0", "urn:2", "urn:3"]
    assert [name for name, _ in records_in(content[:-6])] == ["urn:0", "urn:1", "urn:2"]
    assert list(records_in(b"")) == list(records_in(b"no record")) == []


def test_difference_against_single_bytes():
    for left in (b"", b"a", b"abcabc", b"abxabc"):
        for right in (b"", b"b", b"abcabc", b"abxabd", b"abcabcd"):
            if left != right:
                unlike = [i for i in range(max(len(left), len(right))) if left[i:i + 1] != right[i:i + 1]]
                assert difference(left, right) == (unlike[0], len([i for i in unlike if i < len(left)]))


def test_damage_of_every_kind(spark):
    damaged = dict(BLOCKS) | {"urn:b": b"\r\n", "urn:c": BLOCKS["urn:c"][:-2] + b"xy", "urn:e": b"equal!", "urn:new": b"new"}
    del damaged["urn:d"]
    original = _copy(spark, BLOCKS)
    found = sorted(tuple(row) for row in damaged_blocks(original, _copy(spark, damaged)).collect())
    assert found == [("urn:b", "truncated", 2, len(BLOCKS["urn:b"]) - 2), ("urn:c", "altered", 10238, 2),
                     ("urn:d", "missing", 0, 6), ("urn:e", "extended", 5, 0), ("urn:new", "unexpected", 0, 0)]
    assert damaged_blocks(original, original).count() == 0
    empty = _frame(spark, BLOCKS).limit(0)
    assert damaged_blocks(empty, empty).count() == 0
