"""Token ids in compact files: Simple-8b words in ascending document order.

``write_token_files`` encodes texts and packs their ids into 64-bit words: four selector
bits say how many ids a word holds, the other sixty hold them at equal width.  Packing
starts anew at every block of ``BLOCK`` ids, and the position of each block's first word
is kept, so blocks can be packed together, unpacked on their own, and found by id number.
An id that needs more than sixty bits is written whole behind the packed words, and a
word with selector 0 points to it.

The words are stored in Parquet, a row per record of some documents, so that any store
Spark can write to will do and a failed task leaves nothing behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.words import bounded, utf8
from saleslake.session import shuffle_partitions

#: Ids in one word, by selector from 1; each takes 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BLOCK = 1024
RECORD_ROWS = 1000
PART_BYTES = 1 << 20  # of texts encoded at once
LEARNT_RUNS = 2000  # runs given to the tokenizer at once, which holds many times their size
RECORD = ("shard int, first bigint, doc_ids array<bigint>, lengths array<bigint>, "
          "block_words array<bigint>, words binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of ``ids`` and the position of each block's first word, then the number of words."""
    ids, n = ids.astype(np.uint64), len(ids)
    selector, narrow = np.zeros(n, np.int8), np.arange(n)
    widths = list(reversed(list(enumerate(COUNTS, start=1))))  # from the widest ids to the narrowest
    common = [(number, count) for number, count in widths if n and int(ids.max()) >> (60 // count) == 0]
    if common:  # widths that hold all ids; near the end of a block, fewer ids are left for a word
        ends = np.append(np.arange(BLOCK, n, BLOCK), n)
        selector[:] = common[-1][0]
        for left in range(1, common[-1][1]):
            number = next(number for number, count in reversed(common) if count <= left)
            selector[ends[(ends - 1) % BLOCK + 1 >= left] - left] = number
    for number, count in widths[len(common):]:
        narrow = narrow[ids[narrow] >> np.uint64(60 // count) == 0]
        first = narrow[:len(narrow) - count + 1] if len(narrow) >= count else narrow[:0]
        fits = first[(narrow[count - 1:] - first == count - 1) & (first % BLOCK <= BLOCK - count)] if len(first) else first
        selector[fits] = number
    escaped = np.flatnonzero(selector == 0)
    step = np.array([1, *COUNTS])[selector]

    visited, cursor = [], np.arange(0, n, BLOCK)
    while len(cursor):  # all blocks advance by a word at once
        visited.append(cursor)
        cursor = cursor + step[cursor]
        cursor = cursor[(cursor < n) & (cursor % BLOCK != 0)]
    at = np.sort(np.concatenate(visited)) if visited else np.zeros(0, np.int64)

    words = selector[at].astype(np.uint64) << np.uint64(60)
    words[selector[at] == 0] = np.arange(len(escaped))
    for number, count in enumerate(COUNTS, start=1):
        chosen = np.flatnonzero(selector[at] == number)
        for place in range(count if len(chosen) else 0):
            words[chosen] |= ids[at[chosen] + place] << np.uint64(place * (60 // count))
    starts = np.append(np.searchsorted(at, np.arange(0, n, BLOCK)), len(at))
    return np.concatenate([words, ids[escaped]]), starts


def unpack(words: np.ndarray, block_words: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to ``last`` (not included; default: all)."""
    last = len(block_words) - 1 if last is None else last
    body, escaped = words[block_words[first]:block_words[last]], words[block_words[-1]:]
    selector = (body >> np.uint64(60)).astype(np.int64)
    counts = np.array([1, *COUNTS])[selector]
    starts = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.uint64)
    ids[starts[selector == 0]] = escaped[body[selector == 0].astype(np.int64)]
    for number, count in enumerate(COUNTS, start=1):
        chosen, width = np.flatnonzero(selector == number), 60 // count
        for place in range(count if len(chosen) else 0):
            ids[starts[chosen] + place] = (body[chosen] >> np.uint64(place * width)) & np.uint64((1 << width) - 1)
    return ids


#: A full stop or comma at the end of a word is always a token of its own.
_STOPPED = "[a-zß-öø-ɏ][.,]$"


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for, and keeps those added last in ``new``."""

    def __init__(self, first: str):
        super().__init__({first: 0})
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


class TextEncoder:
    """Encodes texts with a tokenizer given as JSON, each followed by ``end_id``.

    A tokenizer that ignores case and white space treats each run between white space on its
    own.  The runs of a batch are numbered by Arrow, so that only distinct ones are looked up, and
    the ids of runs seen before are remembered; ``most`` bounds the memory, as a full store is
    emptied.  Other tokenizers get the whole texts.
    """

    def __init__(self, tokenizer: str, end_id: int, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer, self.end_id, self.most = Tokenizer.from_str(tokenizer), end_id, most
        self.by_run = self._ids("Ab \n cd.") == self._ids("ab") + self._ids("cd") + self._ids(".")
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.ends = _Numbers(""), np.zeros(0, np.uint32), np.zeros(2, np.int32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, runs: list[str]) -> None:
        """Encodes new runs joined to texts and deals the ids out by where each run ends."""
        ids, ends = [self.ids], [self.ends]
        for first in range(0, len(runs), LEARNT_RUNS):
            part = runs[first:first + LEARNT_RUNS]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.fromiter((start for start, _ in encoded.offsets), np.int64)
            ends.append(ends[-1][-1] + np.searchsorted(starts, np.cumsum([len(run) + 1 for run in part])).astype(np.int32))
            ids.append(np.array(encoded.ids, np.uint32))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has; null has the end id alone."""
        parts = [self._encode(part) for part in bounded(texts, PART_BYTES)]
        return (np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in parts)]),
                np.concatenate([np.zeros(0, np.int64), *(lengths for _, lengths in parts)]))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.string()).fill_null("")
        if not self.by_run:
            parts = [[*self._ids(text), self.end_id] for text in texts.to_pylist()]
            return np.array(list(chain.from_iterable(parts)), np.uint32), np.array([len(part) for part in parts])
        lowered, special = pc.ascii_lower(texts), pc.match_substring(texts, "<|")
        if pc.any(special).as_py():  # special tokens are written in one case only
            lowered = pc.if_else(special, texts, lowered)
        runs = pc.ascii_split_whitespace(lowered)
        coded = runs.flatten().dictionary_encode()
        stopped = pc.match_substring_regex(coded.dictionary, _STOPPED)
        words = pc.if_else(stopped, pc.utf8_slice_codeunits(coded.dictionary, 0, -1), coded.dictionary)
        if len(self.numbers) > self.most:
            self._forget()
        number = np.fromiter(map(self.numbers.__getitem__, words.to_numpy(zero_copy_only=False)), np.int64, len(words))
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []

        run, stopped = coded.indices.to_numpy(), stopped.to_numpy(zero_copy_only=False)
        sizes = np.diff(self.ends)[number][run]
        ends = np.cumsum(sizes, dtype=np.int32)
        ids = self.ids[np.repeat(self.ends[number][run] - ends + sizes, sizes) + np.arange(sizes.sum(), dtype=np.int32)]
        stops = np.flatnonzero(stopped[run])
        marks = np.where(pc.ends_with(coded.dictionary, ".").to_numpy(zero_copy_only=False), *map(self._ids, ".,"))[run[stops]]
        edges = runs.offsets.to_numpy()
        held = np.concatenate([[0], ends])[edges]  # ids of words before each text
        ids = np.insert(ids, np.concatenate([ends[stops], held[1:]]),
                        np.concatenate([marks, np.full(len(texts), self.end_id)]).astype(np.uint32))
        return ids, np.diff(held) + np.diff(np.searchsorted(stops, edges)) + 1


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, end_id: int) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that the runs it knows serve the next task too."""
    return TextEncoder(tokenizer, end_id)


def _records(tokenizer, end_id: int):
    def record(shard: int, first: int, doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        words, starts = pack(ids)
        values = [[shard], [first], [doc_ids], [lengths], [starts], [words.astype("<u8").tobytes()]]
        kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)],
                                          ["shard", "first", "doc_ids", "lengths", "block_words", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = _encoder(tokenizer.value, end_id), 0
        for batch in batches:
            for start in range(0, batch.num_rows, RECORD_ROWS):
                shards, doc_ids, texts = batch.slice(start, RECORD_ROWS).columns
                ids, lengths = encoder.encode(texts)
                yield record(shards[0].as_py(), first, doc_ids.to_pylist(), ids, lengths)
                first += len(ids)
                pa.default_memory_pool().release_unused()  # workers stay, and later jobs need the memory
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, doc_id: str = "doc_id",
                      text: str = "text", shard_rows: int = 20_000) -> None:
    """Writes the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order under ``path``.

    Null and empty texts give the end id alone; null ids come first; repeated rows and ids
    are all written.  ``tokenizer_file`` is read here and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    shards = max(shuffle_partitions(spark), -(-docs.count() // shard_rows))
    ordered = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), utf8(text).alias("text"))
               .repartitionByRange(shards, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
               .select(F.spark_partition_id().alias("shard"), "doc_id", "text"))
    ordered.mapInArrow(_records(tokenizer, end_id), RECORD).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            row = row.as_py()
            ids = unpack(np.frombuffer(row["words"], "<u8"), np.array(row["block_words"])).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(row["lengths"]),
                 pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids``) of every document written under ``path``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    records = spark.read.schema(RECORD).parquet(path)
    held = records.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    offsets = held.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = records.join(F.broadcast(offsets), "shard").withColumn("first", F.col("first") + F.col("offset"))
    return placed.select("first", "doc_ids", "lengths", "block_words", "words").mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
