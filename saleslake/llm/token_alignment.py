"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Tokens that overlap are *linked*, and places
where tokens of both sequences end *cut* the text into groups.  Links and cuts are found by
merging the two lists of token ends.  All documents of a batch are merged in lockstep: one
state vector holds a pointer into either sequence for each document, every step advances all
pointers at once and emits a link each and the cuts reached, and finished documents leave the
vector.  A long document enters as several stretches between places known to be cuts, so
that it doesn't keep the vector busy on its own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.words import bounded, each, utf8
from saleslake.operators.ordered import materialise

#: How byte-level vocabularies split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STRETCH = 256
FEW_PAIRS = 2_000_000

ALIGNED = ("id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "pairs array<bigint>, times array<bigint>")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then U+0100 on."""
    plain = [byte for byte in range(256) if 33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173]
    others = sorted(set(range(256)) - set(plain))
    return {chr(byte): byte for byte in plain} | {chr(256 + place): byte for place, byte in enumerate(others)}


class ByteLevelTokens:
    """A byte-level BPE vocabulary in JSON form.  Special tokens are never made."""

    def __init__(self, model: bytes):
        import tiktoken
        model, alphabet = json.loads(model), byte_alphabet()
        special = {token["content"] for token in model["added_tokens"] if token["special"]}
        ids = {bytes(map(alphabet.__getitem__, entry)): number for entry, number in model["model"]["vocab"].items()
               if entry not in special}
        self.coding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.pieces = {number: entry for entry, number in ids.items()}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coding.encode_ordinary(f" {text}") for text in texts]


class PieceTokens:
    """A SentencePiece model, which puts a space before the text itself."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = {number: bytes([int(self.model.id_to_piece(number)[3:-1], 16)]) if self.model.is_byte(number)
                       else self.model.id_to_piece(number).replace("▁", " ").encode()
                       for number in range(self.model.get_piece_size())}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray,
             b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links (``a``, ``b``) and closed groups (their last ``a`` and ``b``), as positions in ascending lists of token ends.

    A document begins at each of ``a_starts`` and ``b_starts``; both lists end with each document
    at the same byte.
    """
    checked = np.arange(STRETCH - 1, len(a_ends), STRETCH)
    met = np.minimum(np.searchsorted(b_ends, a_ends[checked]), len(b_ends) - 1)
    known = b_ends[met] == a_ends[checked]  # both sequences end a token here
    a, b = (np.unique(np.concatenate([starts, found[known] + 1]))
            for starts, found in ((a_starts, checked), (b_starts, met)))
    a, b = a[a < len(a_ends)], b[b < len(b_ends)]
    last = np.append(a, len(a_ends))[1:]
    links, cuts = [], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b))
        level = a_end == b_end
        cuts.append((a[level], b[level]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    joined = [np.concatenate(parts) for found in (links, cuts) for parts in (zip(*found) if found else ([a], [b]))]
    return joined[0], joined[1], np.sort(joined[2]), np.sort(joined[3])


class Aligner:
    """Aligns batches of texts between two tokenizers."""

    def __init__(self, first, second):
        self.sides = first, second
        self.lengths = [self._by_id(side, np.array([len(p) for p in side.pieces.values()])) for side in self.sides]
        most = max(max(side.pieces) for side in self.sides)
        self.digits = np.array([str(number).encode() for number in range(most + 1)])
        self.digits = self.digits.view(np.uint8).reshape(most + 1, -1)  # zero bytes behind each number

    @staticmethod
    def _by_id(side, values: np.ndarray) -> np.ndarray:
        out = np.zeros(max(side.pieces) + 1, np.int64)
        out[list(side.pieces)] = values
        return out

    def _tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side, the ids of all texts in a row and how many each has; texts that either side alters have none."""
        coded = [side.encode(texts) for side in self.sides]
        kept = [bool(text) and all(b"".join(map(side.pieces.__getitem__, ids[i])) == f" {text}".encode()
                                   for side, ids in zip(self.sides, coded)) for i, text in enumerate(texts)]
        coded = [[own if keep else [] for own, keep in zip(ids, kept)] for ids in coded]
        return [(np.array([number for own in ids for number in own], np.int64), np.array([len(own) for own in ids]))
                for ids in coded]

    def _groups(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
                sizes: np.ndarray) -> list[str]:
        """The text form of each document's groups."""
        before_a = np.concatenate([[0], a_cuts + 1])[np.searchsorted(b_cuts, np.arange(len(b))) + 1]
        before_b = np.concatenate([[0], b_cuts + 1])[np.searchsorted(a_cuts, np.arange(len(a)))]
        written = np.empty((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        for ids, cuts, before, mark in ((a, a_cuts, before_b, b"|"), (b, b_cuts, before_a, b";")):
            marks = np.full(len(ids), ord(","), np.uint8)
            marks[cuts] = ord(mark)
            place = np.arange(len(ids)) + before
            written[place, :-1], written[place, -1] = self.digits[ids], marks
        shown = written != 0
        ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[np.concatenate([[0], np.cumsum(sizes)])]
        text = written[shown].tobytes()
        return [text[start:max(start, end - 1)].decode() for start, end in pairwise(ends)]  # no mark at the end

    def align(self, texts: list[str]) -> dict[str, list]:
        """Columns of counts, groups, and distinct linked id pairs (``a << 32 | b``) with their times, a row per text."""
        (a, a_sizes), (b, b_sizes) = self._tokens(texts)
        a_ends, b_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b)))
        a_last, b_last = np.cumsum(a_sizes), np.cumsum(b_sizes)
        link_a, link_b, a_cuts, b_cuts = lockstep(a_ends, b_ends, a_last - a_sizes, b_last - b_sizes)

        row = np.repeat(np.arange(len(texts)), a_sizes)
        width = [int(max(side.pieces)).bit_length() for side in self.sides]
        keys, times = np.unique((row[link_a] << sum(width)) | (a[link_a] << width[1]) | b[link_b], return_counts=True)
        pairs = ((keys >> width[1] & ((1 << width[0]) - 1)) << 32) | keys & ((1 << width[1]) - 1)
        edges = np.searchsorted(keys >> sum(width), np.arange(len(texts) + 1))
        return {"n_a": a_sizes, "n_b": b_sizes, "n_groups": np.bincount(row[a_cuts], minlength=len(texts)),
                "n_links": np.bincount(row[link_a], minlength=len(texts)),
                "groups": self._groups(a, b, a_cuts, b_cuts, a_sizes + b_sizes),
                "pairs": pa.ListArray.from_arrays(edges.astype(np.int32), pairs),
                "times": pa.ListArray.from_arrays(edges.astype(np.int32), times)}


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of every row: ``id``, counts of tokens, groups and links, ``groups``, ``pairs`` and ``times``.

    Side a is the byte-level vocabulary in ``byte_file``, which gets a space before the text, as the
    SentencePiece model in ``piece_file`` (side b) puts one there.  ``groups`` lists ids as
    ``a1,a2|b1;a3|b2``; ``pairs`` holds the distinct linked ids (``a << 32 | b``) and ``times`` their
    links.  Null and empty texts, and texts whose characters a tokenizer alters, have no tokens.
    Repeated rows and ids are all aligned.  The files are read here and sent to the tasks.
    """
    models = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            models.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevelTokens(shared.value[0]), PieceTokens(shared.value[1]))
        for batch in batches:
            done = 0
            for texts in bounded(batch.column(1)):
                found = aligner.align([(value or b"").decode() for value in each(texts)])
                ids = batch.column(0).slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["id", *found])
                done += len(texts)
    return docs.select(F.col(doc_id).cast("bigint"), utf8(text)).mapInArrow(align, ALIGNED)


def token_pair_scores(aligned: DataFrame) -> DataFrame:
    """Rows of ``align_tokens`` with how common their links are.

    A pair's count is the number of links that hold it in all rows.  ``n_best`` counts a row's links
    to pairs with the highest count of their b id, and ``count_sum`` adds up the counts of its links.
    """
    own = [name for name in aligned.columns if name not in ("pairs", "times")]
    held = materialise(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = held.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = materialise(links.groupBy("pair").agg(F.sum("times").alias("n")), "pair-counts")
    b_id = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("most"))
    ranked = counts.withColumn("b", b_id).join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    few = counts.count() <= FEW_PAIRS
    scores = links.join(F.broadcast(ranked) if few else ranked, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return held.join(scores, "row", "left").select(
        *own, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))
