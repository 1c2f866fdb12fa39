"""WARC files: writing records, reading them back, and comparing two copies byte by byte.

Both copies are first compared by the hash of each record.  Only the blocks of records that
differ are then shuffled and compared, so an intact copy costs one pass over its files.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.llm.words import each
from saleslake.operators.ordered import materialise

_END = b"\r\n\r\n"
_ID = re.compile(rb"^WARC-Record-ID: *<([^\r>]*)>", re.I | re.M)
_LENGTH = re.compile(rb"^Content-Length: *(\d+)\r?$", re.I | re.M)


def write_warc(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 2000) -> str:
    """Writes ``record_id`` (a URI) and ``block`` (bytes; null is written empty) as gzipped WARC 1.1 files.

    A file is read as a whole later, so ``records_per_file`` bounds its size.
    """
    block = F.coalesce("block", F.lit(b""))
    head = F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: {date}\r\nWARC-Record-ID: <"), "record_id",
                    F.lit(">\r\nWARC-Target-URI: "), "record_id", F.lit("\r\nContent-Length: "),
                    F.length(block).cast("string"), F.lit("\r\n\r\n"))
    # The text writer copies bytes as they are; the line end is the one that closes a record.
    (records.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", _END.decode()).option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))
    return path


def records_in(content: bytes) -> Iterator[tuple[str, bytes]]:
    """Record ids and blocks of one file, gzipped or not.

    A record whose head is unreadable is left out, and reading goes on at the next head.
    """
    content = gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
    at = 0
    while 0 <= at < len(content):
        start = content.find(_END, at)
        head = content[at:start] if start >= 0 and content.startswith(b"WARC/", at) else b""
        name, length = _ID.search(head), _LENGTH.search(head)
        end = start + len(_END) + int(length[1]) if length else 0
        if name and length and content.startswith(_END, end):
            yield name[1].decode("utf-8", "replace"), content[start + len(_END):end]
            at = end + len(_END)
        else:
            following = content.find(_END + b"WARC/", at)
            at = following + len(_END) if following >= 0 else -1


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in each(batch.column(0)):
            names, blocks = zip(*found) if (found := list(records_in(content))) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(blocks, pa.binary())],
                                             ["record_id", "block"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records (``record_id``, ``block``) of all WARC files in a folder."""
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(_parse, "record_id string, block binary"))


def difference(original: bytes, replica: bytes) -> tuple[int, int]:
    """Offset of the first byte that differs or that one side lacks, and how many bytes of the original are damaged."""
    shared = min(len(original), len(replica))
    unlike = np.flatnonzero(np.frombuffer(original, np.uint8, shared) != np.frombuffer(replica, np.uint8, shared))
    return int(unlike[0]) if len(unlike) else shared, len(unlike) + len(original) - shared


@F.arrow_udf(StructType().add("first_offset", "long").add("n_damaged", "long"))
def _difference(original: pa.Array, replica: pa.Array) -> pa.Array:
    found = [difference(left or b"", right or b"") for left, right in zip(each(original), each(replica))]
    return pa.array([{"first_offset": first, "n_damaged": n} for first, n in found],
                    pa.struct([("first_offset", pa.int64()), ("n_damaged", pa.int64())]))


def damaged_blocks(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs: ``record_id``, ``damage``, ``first_offset``, ``n_damaged``.

    ``damage`` is missing, unexpected (only the replica has the record), truncated, extended or
    altered (of equal length).  Record ids are unique within a copy, as the format demands.
    Equal or empty copies give no rows.
    """
    hashes = [side.select("record_id", F.sha2("block", 256).alias(name))
              for side, name in ((original, "expected"), (replica, "found"))]
    suspects = materialise(hashes[0].join(hashes[1], "record_id", "full")
                           .where(~F.col("expected").eqNullSafe(F.col("found"))).select("record_id"), "damaged-records")
    before, after = (side.join(suspects, "record_id", "left_semi").withColumnRenamed("block", name)
                     for side, name in ((original, "before"), (replica, "after")))
    grown = F.length("after") - F.length("before")
    damage = (F.when(F.col("after").isNull(), "missing").when(F.col("before").isNull(), "unexpected")
              .when(grown < 0, "truncated").when(grown > 0, "extended").otherwise("altered"))
    return (before.join(after, "record_id", "full")
            .select("record_id", damage.alias("damage"), _difference("before", "after").alias("d"))
            .select("record_id", "damage", "d.first_offset", "d.n_damaged"))
