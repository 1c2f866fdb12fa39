"""Fixity audit of WARC replicas with Merkle trees over offset ranges.

Every record is hashed.  The records of one offset range of a file, in order, give the
hash of a leaf; sixteen neighbouring ranges give the next node, up to one root per file.
Two replicas are compared from the roots down, and only below nodes that differ, so equal
files cost one comparison and a damaged record is found in a few.  Ranges are fixed by
offset, not by record number: a lost record changes its own range only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.words import utf8
from saleslake.operators.ordered import materialise

LEAF_BITS, STEP_BITS = 16, 4
_HEAD = ("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: {}\r\nContent-Type: text/html\r\n"
         "Content-Length: {}\r\n\r\n")


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        files, urls, bodies = (column.to_pylist() for column in batch.columns)
        records = [_HEAD.format((url or b"").decode(), len(body or b"")).encode() + (body or b"") + b"\r\n\r\n"
                   for url, body in zip(urls, bodies)]
        offsets = []
        for record in records:
            offsets.append(offset)
            offset += len(record)
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.int32()), pa.array(offsets, pa.int64()),
                                          pa.array(records, pa.binary())], ["file", "offset", "record"])


def warc_records(pages: DataFrame, url: str = "url", body: str = "html") -> DataFrame:
    """Pages as WARC records (``file``, ``offset``, ``record``), one file for each partition.

    Null URLs and bodies are written empty.
    """
    return pages.select(F.spark_partition_id().alias("file"), utf8(url), utf8(body)).mapInArrow(
        _lay_out, "file int, offset bigint, record binary")


def _ordered_hash(*values: str) -> Column:
    """Hash of a group's rows in the order of their values."""
    lines = F.transform(F.array_sort(F.collect_list(F.struct(*values))),
                        lambda row: F.concat_ws(":", *[row[value].cast("string") for value in values]))
    return F.sha2(F.array_join(lines, "\n"), 256)


def merkle_levels(records: DataFrame, height: int) -> list[DataFrame]:
    """Record hashes, then the nodes (``file``, ``node``, ``hash``) of each level up to the root of every file."""
    leaves = materialise(records.select(
        "file", "offset", F.length("record").cast("bigint").alias("length"), F.sha2("record", 256).alias("hash")),
        "record-hashes")
    levels = [leaves]
    for level in range(height):
        below, bits = ("offset", LEAF_BITS) if level == 0 else ("node", STEP_BITS)
        nodes = levels[-1].groupBy("file", F.shiftright(below, bits).alias("node"))
        levels.append(materialise(nodes.agg(_ordered_hash(below, "hash").alias("hash")), "merkle-nodes"))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with a hash that only one side has, and both sides' hashes."""
    both = left.groupBy(*keys).agg(F.array_sort(F.collect_list("hash")).alias("expected")).join(
        right.groupBy(*keys).agg(F.array_sort(F.collect_list("hash")).alias("found")), keys, "full")
    return both.where(~F.col("expected").eqNullSafe(F.col("found")))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs: ``file``, ``offset``, ``status`` and the hashes on both sides.

    ``status`` is damaged, missing (from the replica) or unexpected.  Both sides have
    (``file``, ``offset``, ``record``); a null record counts as one without a hash.  Equal
    replicas and empty tables give no rows.
    """
    most = max(side.agg(F.max("offset")).first()[0] or 0 for side in (original, replica))
    height = 1 + max(0, -(-(most.bit_length() - LEAF_BITS) // STEP_BITS))
    left, right = merkle_levels(original, height), merkle_levels(replica, height)
    differing = _differing(left[-1], right[-1], ["file", "node"])
    for level in range(height - 1, -1, -1):
        key, bits = ("offset", LEAF_BITS) if level == 0 else ("node", STEP_BITS)
        suspects = materialise(differing.select("file", F.col("node").alias("parent")), "suspects")
        below = [side[level].withColumn("parent", F.shiftright(key, bits)).join(suspects, ["file", "parent"], "left_semi")
                 for side in (left, right)]
        differing = _differing(*below, ["file", key])
    status = (F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
              .otherwise("damaged"))
    return differing.select("file", "offset", status.alias("status"), F.array_join("expected", ",").alias("expected"),
                            F.array_join("found", ",").alias("found"))
