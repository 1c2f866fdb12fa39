"""Near-duplicate documents by the overlap of their word shingles.

Two documents are linked if their sets of shingles share at least ``likeness`` percent of
their union; linked documents form groups.

1. *Sketch.*  Fast similarity sketching gives every set a fixed number of coordinates.  A
   round throws each shingle into a hashed bin, and a bin keeps its smallest value of the
   first round that reached it.  After as many rounds as there are bins, round ``t + i``
   throws all shingles into bin ``i``, so every bin is filled in the end.  Two sets agree in a
   coordinate with a probability equal to their likeness, closely concentrated over all.
2. *Banding.*  Sets that agree in all coordinates of a band may be alike.  Sets connected by
   bands form clusters; all others are done.  A pair at the limit misses all bands in about
   5 of a million cases.
3. *Verification.*  The texts of each cluster meet in a task, which compares their full
   sets.  A search that only looks at sets not reached yet returns a spanning tree of each
   group, never all pairs.

Equal sets are one set from the start.  Large clusters are cut into blocks.  A few pivots
are compared with every block first, which joins most of a large family of near copies.
Then all sets outside the cluster's largest group meet every block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.near_duplicates import component_labels
from saleslake.llm.url_filter import blocked_bloom, possibly_listed
from saleslake.llm.words import each, spaced_words, utf8
from saleslake.operators.ordered import materialise

BAND_ROWS, BANDS = 6, 40
COORDINATES = BAND_ROWS * BANDS
ODD = 0x9E3779B97F4A7C15
EMPTY = np.uint64(2**64 - 1)

SKETCH = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>"
_SKETCH_ARROW = pa.struct([("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit codes over the whole word."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def shingle_set(text: bytes | None, shingle: int = 4) -> np.ndarray:
    """Sorted 64-bit codes of a text's distinct shingles; a shorter text is one shingle, no words give none."""
    words = spaced_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(codes))
    runs = np.full(len(codes) - size + 1, size, np.uint64)
    for place in range(size):
        runs = runs * np.uint64(ODD) + codes[place:place + len(runs)]
    return np.unique(mixed(runs))


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates for each of the sets, which must not be empty."""
    filled = np.full(len(sets) * size, EMPTY)
    codes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    for turn in range(2 * size):
        thrown = mixed(codes + np.uint64((turn + 1) * ODD % 2**64))
        if turn < size:
            bins = ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            bins = turn - size
        # the round comes first, so that a bin keeps what the first round brought
        np.minimum.at(filled, owner * size + bins, np.uint64(turn << 55) | (mixed(thrown) >> np.uint64(9)))
        unfinished = (filled.reshape(-1, size) == EMPTY).any(axis=1)[owner]
        if not unfinished.any():
            break
        codes, owner = codes[unfinished], owner[unfinished]
    return filled.reshape(-1, size)


def band_codes(coordinates: np.ndarray) -> np.ndarray:
    """A code for each band of each sketch, which also tells the band."""
    bands = coordinates.reshape(len(coordinates), -1, BAND_ROWS)
    codes = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for place in range(BAND_ROWS):
        codes = mixed(codes * np.uint64(ODD) + bands[:, :, place])
    return codes.view(np.int64)


def set_sketch(text: str, shingle: int) -> Column:
    """For a text column: the size of its shingle set, a digest of the set, and its bands (none if empty)."""
    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(value, shingle) for value in each(texts)]
        some = [own for own in sets if len(own)]
        bands = iter(band_codes(sketches(some)) if some else ())
        return pa.array([{"n_shingles": len(own), "digest": xxhash.xxh3_128_digest(own.tobytes()),
                          "bands": next(bands) if len(own) else []} for own in sets], _SKETCH_ARROW)
    return sketch(utf8(text))


def similar_links(sets: list[np.ndarray], pivot: np.ndarray, likeness: int) -> Iterator[tuple[int, int]]:
    """Links that connect what all links between a pivot and any other set connect.

    Breadth first: each set reached is compared only with those not reached yet, and a set
    that is no pivot only with pivots.
    """
    sizes = np.array([len(own) for own in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts, marked = np.cumsum(sizes) - sizes, np.zeros(len(distinct), np.int64)

    def compare(one: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are like ``one``."""
        others = others[(100 * sizes[others] >= likeness * sizes[one]) & (100 * sizes[one] >= likeness * sizes[others])]
        if not len(others):
            return others
        ends = np.cumsum(sizes[others])
        place = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
        own = codes[starts[one]:starts[one] + sizes[one]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes[place]], ends - sizes[others])
        marked[own] = 0
        return others[100 * shared >= likeness * (sizes[one] + sizes[others] - shared)]

    unreached = np.ones(len(sets), bool)
    for first in np.flatnonzero(pivot):
        reached = [first] if unreached[first] else []
        unreached[first] = False
        while reached:
            one = reached.pop()
            near = compare(one, np.flatnonzero(unreached if pivot[one] else unreached & pivot))
            unreached[near] = False
            reached.extend(near)
            yield from ((one, other) for other in near)


def _verify(members: DataFrame, shingle: int, likeness: int) -> DataFrame:
    """Links (``a``, ``b``) between nodes of the same ``cluster`` and ``part``, at least one of them a pivot."""
    def link(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        sets = [shingle_set(value, shingle) for value in each(group["text"])]
        links = np.array(list(similar_links(sets, group["pivot"].to_numpy(), likeness)), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})
    return (members.select("cluster", "part", "node", "pivot", "text").groupBy("cluster", "part")
            .applyInArrow(link, "a bigint, b bigint").where(F.col("a") != F.col("b")))


def _clusters(sets: DataFrame) -> DataFrame:
    """(``node``, ``cluster``) of every set that shares a band with another."""
    members = sets.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    links = members.join(shared, "band").where("node > first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return component_labels(links.distinct()).withColumnRenamed("label", "cluster")


def _texts(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the ``text`` of each row's document.  Other texts are passed over where they are read."""
    key = F.xxhash64("id", "text_code")
    bloom = possibly_listed(docs.sparkSession, blocked_bloom(wanted.select(key)))
    rows = docs.select(F.col(doc_id).alias("id"), utf8(text).alias("text")).withColumn("text_code", F.xxhash64("text"))
    found = (rows.where(F.get(bloom(F.array(key)), F.lit(0))).groupBy("id", "text_code")  # repeated rows come once
             .agg(F.first("text").alias("text")))
    return wanted.join(found, wanted["id"].eqNullSafe(found["id"]) & (wanted["text_code"] == found["text_code"])).select(
        wanted["*"], found["text"])


def _set_links(sets: DataFrame, docs: DataFrame, doc_id: str, text: str, shingle: int, likeness: int,
               block: int, pivots: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all like sets, by ``node``."""
    clustered = materialise(sets.drop("bands", "digest").join(_clusters(sets), "node"), "set-clusters")
    blocks = clustered.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / block, F.sum("n_bytes") / (block << 13))).alias("blocks"),
        F.count("*").alias("n"))
    placed = (_texts(docs, doc_id, text, clustered).join(blocks, "cluster")
              .withColumn("part", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("pivot", (F.col("blocks") == 1)
                          | (F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("n") / pivots)) == 0)))
    placed = materialise(placed, "clustered-texts")

    def in_blocks(chosen: DataFrame) -> DataFrame:
        """The chosen sets as pivots in every block of their cluster that is not their own."""
        others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda part: part != F.col("part"))
        return chosen.where("blocks > 1").withColumn("part", F.explode(others)).withColumn("pivot", F.lit(True))

    links = materialise(_verify(placed.unionByName(in_blocks(placed.where("pivot"))), shingle, likeness), "set-links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = materialise(
        large.select("node", "cluster").join(component_labels(links), "node", "left")
        .select("node", "cluster", F.coalesce("label", "node").alias("label")), "set-groups")
    largest = groups.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", "count").alias("largest"))
    rest = groups.join(largest, "cluster").where("label != largest").select("node", F.lit(True).alias("rest"))
    large = (large.drop("pivot").join(rest, "node", "left").withColumn("pivot", F.coalesce("rest", F.lit(False)))
             .drop("rest"))
    return links.union(_verify(large.unionByName(in_blocks(large.where("pivot"))), shingle, likeness))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, likeness: int = 80,
                   block: int = 1_000, pivots: int = 200) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) of every row.

    ``component_id`` is the smallest id that links lead to from the row, and ``kept`` marks the
    row that has it.  Null texts and texts without words have no shingles, are linked with nothing
    and kept.  Rows with equal sets are linked; repeated rows and ids all come back, and a null id
    names a group only if it has no other.  ``block`` is the number of sets that meet in a task
    (at 8 KB of text each), ``pivots`` about how many of a larger cluster meet all its blocks first.
    """
    marked = materialise(docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(utf8(text)).alias("text_code"),
        F.coalesce(F.octet_length(utf8(text)), F.lit(0)).alias("n_bytes"), set_sketch(text, shingle).alias("sketch"))
        .select("id", "text_code", "n_bytes", "sketch.*"), "shingle-sketches")
    sets = (marked.where("n_shingles > 0").groupBy("digest")
            .agg(F.min("id").alias("first_id"), F.min(F.struct("n_bytes", "text_code", "id", "bands")).alias("one"))
            .select(F.monotonically_increasing_id().alias("node"), "digest", "first_id", "one.*"))
    sets = materialise(sets, "shingle-sets")
    labels = component_labels(_set_links(sets, docs, doc_id, text, shingle, likeness, block, pivots))
    grouped = materialise(sets.select("node", "digest", "first_id").join(labels, "node", "left")
                          .withColumn("label", F.coalesce("label", "node")), "set-groups")
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "label").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (marked.select("id", "n_shingles", "digest").join(found, "digest", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
