"""Document fingerprints from content-defined chunks.

A gear hash rolls over a text's bytes, and a chunk ends where the hash has enough leading
zero bits.  Chunk sizes are normalised: up to the target size an end needs more zero bits
than beyond it.  Since an end depends on the bytes just before it only, an insertion moves
ends nearby and leaves all other chunks as they were.  A fingerprint is the set of a text's
chunk digests with the chunks' lengths; the share of its length that another fingerprint
also has tells how much of the text is contained there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.words import each, utf8
from saleslake.operators.ordered import input_bytes
from saleslake.session import shuffle_partitions

SMALLEST, TARGET, LARGEST = 16, 64, 255
STRICT_BITS, LOOSE_BITS = 8, 4
DIGEST_BYTES = 5

#: A fixed pseudo-random number for each byte value.
GEAR = np.array([int.from_bytes(hashlib.blake2b(bytes([value]), digest_size=4).digest()) for value in range(256)],
                np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte, over the 32 bytes up to it: each byte before weighs twice as much."""
    hashes = GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        hashes[reach:] = hashes[reach:] + (hashes[:-reach] << np.uint32(reach))
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    n = len(data)
    if n <= SMALLEST:
        return [n] if n else []
    hashes, position = gear_hashes(np.frombuffer(data, np.uint8)), np.arange(1, n + 1)

    def next_end(bits: int) -> np.ndarray:
        ends = np.where(hashes >> np.uint32(32 - bits) == 0, position, n)
        return np.concatenate([np.minimum.accumulate(ends[::-1])[::-1], np.full(TARGET, n)])

    strict, loose = next_end(STRICT_BITS), next_end(LOOSE_BITS)
    ends, start = [], 0
    while start < n:
        end = strict[min(start + SMALLEST - 1, n)]
        if end > start + TARGET:
            end = min(loose[min(start + TARGET, n)], start + LARGEST)
        start = int(min(end, n))
        ends.append(start)
    return ends


def chunk_set(text: str) -> frozenset[bytes]:
    """Distinct chunks of a text, each as its digest and, in the last byte, its length."""
    data, start, chunks = text.encode(), 0, []
    for end in chunk_ends(data):
        chunks.append(xxhash.xxh64_digest(data[start:end])[:DIGEST_BYTES] + bytes([end - start]))
        start = end
    return frozenset(chunks)


def containment(chunks: frozenset[bytes], other: frozenset[bytes]) -> float:
    """The share of the chunks' length that ``other`` has too; two empty sets are alike."""
    size = sum(chunk[-1] for chunk in chunks)
    return sum(chunk[-1] for chunk in chunks & other) / size if size else float(not other)


def as_text(chunks: frozenset[bytes]) -> str:
    return b"".join(sorted(chunks)).hex()


def with_next(docs: DataFrame, doc_id: str, text: str, slice_bytes: int = 16 << 20) -> DataFrame:
    """(``last``, ``doc_id``, ``text``) in partitions of ascending ids that overlap by one row.

    Each partition ends with a row marked ``last``, the one that follows its own rows; the first
    row of all follows the last.  Rows that share an id are in the order of their texts' hashes.
    Only ids and hashes are sorted to find where partitions begin.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-(1 << 63))).alias("order"),
                       F.col(doc_id).cast("bigint").alias("doc_id"), utf8(text).alias("text")).withColumn(
                           "code", F.xxhash64("text"))
    wanted = max(shuffle_partitions(spark), input_bytes(docs) // slice_bytes)
    slices = (rows.select("order", "code").repartitionByRange(wanted, "order", "code")
              .groupBy(F.spark_partition_id()).agg(F.min(F.struct("order", "code")).alias("start")))
    starts = np.array(sorted(tuple(r.start) for r in slices.collect()), [("order", np.int64), ("code", np.int64)])
    shared = spark.sparkContext.broadcast(starts)

    @F.arrow_udf("struct<part: int, starts: boolean>")
    def place_of(order: pa.Array, code: pa.Array) -> pa.Array:
        own = np.empty(len(order), shared.value.dtype)
        own["order"], own["code"] = order.to_numpy(), code.to_numpy()
        part = np.searchsorted(shared.value, own, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(part.astype(np.int32)), pa.array(shared.value[part] == own)],
                                          ["part", "starts"])

    parts = max(1, len(starts))
    own = F.struct(F.col("at.part").alias("part"), F.lit(False).alias("last"))
    before = F.struct(F.pmod(F.col("at.part") - 1, F.lit(parts)).alias("part"), F.lit(True).alias("last"))
    places = F.when(F.col("at.starts"), F.array(own, before)).otherwise(F.array(own))
    placed = rows.withColumn("at", place_of("order", "code")).select("*", F.explode(places).alias("place"))
    return (placed.select("place.*", "order", "code", "doc_id", "text").repartitionById(parts, F.col("part"))
            .sortWithinPartitions("last", "order", "code").select("last", "doc_id", "text"))


def edited(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``other``, or all of it."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held, over = None, False
    for batch in batches:
        rows = []
        for last, doc_id, text in zip(*map(each, batch.columns)):
            if over:
                break
            text = (text or b"").decode()
            chunks = chunk_set(text)
            if held:
                held_id, held_text, held_chunks = held
                changed = edited(held_text, text)
                changed_chunks = chunk_set(changed)
                rows.append((held_id, len(held_text), hashlib.sha256(changed.encode()).hexdigest(),
                             as_text(held_chunks), as_text(changed_chunks),
                             containment(held_chunks, changed_chunks), containment(held_chunks, chunks)))
            held, over = (doc_id, text, chunks), last
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) if i else pa.array(column, pa.int64())
                                              for i, column in enumerate(zip(*rows))], names)


def fingerprint_neighbours(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, and how much of the text the edited and next texts contain.

    The next document is that with the next higher id, after the last the first.  Null texts
    count as empty; null ids come first; rows that share an id are all kept, in a fixed order.
    """
    return with_next(docs, doc_id, text).mapInArrow(
        _compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")
