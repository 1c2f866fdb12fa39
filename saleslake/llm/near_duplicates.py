"""Near-duplicate documents by SimHash: a binary-trie self-join under a Hamming budget.

Every document gets a 64-bit fingerprint, the majority of each bit over the hashes of
its word shingles.  Fingerprints that differ in at most ``max_bits`` bits are linked, and
linked documents form groups.

The distinct fingerprints form a binary trie.  Two nodes at the same depth are compared
by walking down both together; each step into different children costs one bit, and a
pair of nodes is left as soon as its bits exceed the budget.  The upper part of the trie,
whose size is bounded, decides which subtries have to meet; Spark brings each such pair
of subtries together, and one task walks it.  Subtries that hold many fingerprints are
split further down, so a large family of near copies is spread as well.  A task returns
one link for each fingerprint it can attach to another, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.url_filter import blocked_bloom, possibly_listed
from saleslake.llm.words import each, packed, spaced_words, utf8
from saleslake.operators.ordered import materialise

BITS = 64
STEP = 4  # bits by which an overfull subtrie is split


def simhash(words: list[bytes], shingle: int, seed: int = 42) -> int:
    """Majority of each bit over the XXH64 hashes of the shingles, repeats included; no words: 0."""
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), seed) for run in zip(*runs)), np.uint64)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str, shingle: int) -> Column:
    """The SimHash of a text column as a long that carries the 64 bits."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(spaced_words(value), shingle) for value in each(texts)], pa.int64())
    return fingerprints(utf8(text))


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _middles(values: np.ndarray, low: np.ndarray, bit: int) -> np.ndarray:
    """Where ``bit`` turns to one in the nodes of the trie that begin at ``low``.

    ``values`` are sorted and distinct: a node is a range of positions that share their leading bits.
    """
    return np.searchsorted(values, (values[low] >> np.uint64(bit) | np.uint64(1)) << np.uint64(bit))


def close_pairs(left: np.ndarray, right: np.ndarray, budget: int,
                most: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all values in ``left`` and ``right`` (sorted, distinct) within ``budget`` bits.

    With ``right is left`` each pair comes once and no value is paired with itself.  ``most``
    bounds the node pairs held at a time: larger sets are walked part by part, depth first.
    """
    same = right is left
    stack = [(BITS - 1, np.array([[0], [len(left)], [0], [len(right)], [budget]]))] if len(left) and len(right) else []
    while stack:
        bit, pairs = stack.pop()
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        if single.any():
            a, b = pairs[0, single], pairs[2, single]
            near = np.bitwise_count(left[a] ^ right[b]) <= budget
            if same:
                near &= a != b
            yield a[near], b[near]
            pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > most:
            stack += [(bit, part) for part in np.array_split(pairs, -(-pairs.shape[1] // most), axis=1)]
            continue
        a_low, a_high, b_low, b_high, spare = pairs
        a_mid, b_mid = _middles(left, a_low, bit), _middles(right, b_low, bit)
        children = []
        for a_from, a_to, b_from, b_to, cost in ((a_low, a_mid, b_low, b_mid, 0), (a_mid, a_high, b_mid, b_high, 0),
                                                 (a_low, a_mid, b_mid, b_high, 1), (a_mid, a_high, b_low, b_mid, 1)):
            alive = (a_from < a_to) & (b_from < b_to) & (spare >= cost)
            if same and a_from is a_mid and cost:
                alive &= a_low != b_low  # below one node, the two children meet once
            children.append(np.stack([a_from, a_to, b_from, b_to, spare - cost])[:, alive])
        stack.append((bit - 1, np.concatenate(children, axis=1)))


def _attach(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (smallest known member of each one's group) after also linking ``a`` and ``b``."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _walk_subtries(max_bits: int):
    def walk(subtries: pa.Table) -> pa.Table:
        values, side = _unsigned(subtries["fingerprint"].combine_chunks()), subtries["side"].to_numpy()
        first, second = np.sort(values[side == 0]), np.sort(values[side == 1])
        every = np.concatenate([first, second])
        labels, shift = np.arange(len(every)), len(first) if len(second) else 0
        for a, b in close_pairs(first, second if shift else first, max_bits):
            labels = _attach(labels, a, b + shift)
        linked = np.flatnonzero(labels != np.arange(len(every)))
        return pa.table({"a": every[linked].view(np.int64), "b": every[labels[linked]].view(np.int64)})
    return walk


def _upper_trie(values: DataFrame, most: int) -> list[tuple[int, int]]:
    """Nodes (prefix, depth) that cut the trie of ``values`` so that each holds at most ``most`` of them."""
    nodes, full, depth = [], None, 0
    while full is None or full:
        depth += STEP
        prefix = F.shiftrightunsigned("fingerprint", BITS - depth)
        inside = values if full is None else values.where(
            F.shiftrightunsigned("fingerprint", BITS - depth + STEP).isin(full))
        held = {r.prefix: r.n for r in inside.groupBy(prefix.alias("prefix")).agg(F.count("*").alias("n")).collect()}
        parents = [0] if full is None else full
        for node in (parent << STEP | low for parent in parents for low in range(1 << STEP)):
            if held.get(node, 0) <= most or depth == BITS:
                nodes.append((node, depth))
        full = [node for node, n in held.items() if n > most and depth < BITS]
    return sorted(nodes, key=lambda node: node[0] << (BITS - node[1]))


def _meeting_nodes(nodes: list[tuple[int, int]], max_bits: int) -> list[tuple[int, int]]:
    """Pairs of upper nodes (by position in ``nodes``) whose shared leading bits differ in at most ``max_bits``."""
    starts = np.array([prefix << (BITS - depth) for prefix, depth in nodes], np.uint64)
    depths = np.array([depth for _, depth in nodes])
    out = []
    for i in range(len(nodes)):
        shared = (BITS - np.minimum(depths[i:], depths[i])).astype(np.uint64)
        near = np.bitwise_count((starts[i:] ^ starts[i]) >> shared) <= max_bits
        out += [(i, i + int(j)) for j in np.flatnonzero(near)]
    return out


def fingerprint_links(values: DataFrame, max_bits: int, subtrie: int = 32_768, upper_nodes: int = 16_384) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    ``subtrie`` is the number of fingerprints a subtrie may hold; it grows once the upper trie
    would need more than about ``upper_nodes`` nodes, which keeps what the driver holds bounded.
    """
    spark = values.sparkSession
    nodes = _upper_trie(values, max(subtrie, (1 << STEP) * values.count() // upper_nodes))
    pairs = _meeting_nodes(nodes, max_bits)
    ends = np.array([(node, number, side) for number, pair in enumerate(pairs)
                     for side, node in enumerate(dict.fromkeys(pair))])
    ends = ends[np.argsort(ends[:, 0], kind="stable")]
    plan = spark.sparkContext.broadcast((
        np.array([prefix << (BITS - depth) for prefix, depth in nodes], np.uint64),
        np.searchsorted(ends[:, 0], np.arange(len(nodes) + 1)), ends[:, 1], ends[:, 2]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, offsets, numbers, sides = plan.value
        for batch in batches:
            prints = _unsigned(batch.column(0))
            node = np.searchsorted(starts, prints, side="right") - 1
            times = offsets[node + 1] - offsets[node]
            at = np.repeat(offsets[node] - np.cumsum(times) + times, times) + np.arange(times.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[at]), pa.array(sides[at].astype(np.int32)),
                 pa.array(np.repeat(prints.view(np.int64), times))], ["pair", "side", "fingerprint"])

    dealt = values.select("fingerprint").mapInArrow(deal, "pair bigint, side int, fingerprint bigint")
    return dealt.groupBy("pair").applyInArrow(_walk_subtries(max_bits), "a bigint, b bigint").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(``node``, ``label``): every node of ``links`` with the smallest node reachable from it.

    Each step takes over the smallest label among the neighbours and then that label's own
    label, so distances halve; every step is written, so a lost executor repeats one step only.
    """
    edges = materialise(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = materialise(labels.withColumn("moved", F.lit(True)), "labels")
    while labels.where("moved").limit(1).count():
        near = (edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        stepped = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                   F.least("label", "near").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("label").alias("onward"))
        label = F.least("via", F.coalesce("onward", "via"))
        labels = materialise(stepped.join(onward, "via", "left").select(
            "node", label.alias("label"), (label != F.col("old")).alias("moved")), "labels")
    return labels.select("node", "label")


def _fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """(``fingerprint``, ``first_id``, ``label``, ``component_id``) of each distinct fingerprint.

    ``label`` is the group's own key: groups of unlike texts share a ``component_id`` where ids repeat.
    """
    values = materialise(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprints")
    labels = component_labels(fingerprint_links(values, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = values.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    rooted = materialise(rooted, "fingerprint-groups")
    smallest = rooted.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "label").select("fingerprint", "first_id", "label", "component_id")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every row.

    ``component_id`` is the smallest id of the row's group.  Null and empty texts share
    fingerprint 0, which links like any other.  Repeated rows and ids are kept; null ids
    never name a group, unless it has no other.
    """
    marked = materialise(docs.select(F.col(doc_id).alias("id"), fingerprint(text, shingle).alias("fingerprint")),
                         "marked")
    groups = _fingerprint_groups(marked, max_bits)
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id.

    Unlike texts that share an id are groups of their own, and each keeps a row.  Of unlike
    rows with the same id and fingerprint, the smallest stays.  Only rows that share their
    place with others or may be dropped are shuffled; a Bloom filter lets all others pass.
    """
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    marked = materialise(docs.select(packed(docs).alias("row"), F.col(doc_id).alias("id"), key.alias("key"),
                                     fingerprint(text, shingle).alias("fingerprint")), "marked")
    groups = _fingerprint_groups(marked.select("id", "fingerprint"), max_bits)
    kept = (groups.where(F.col("first_id").eqNullSafe(F.col("component_id")))
            .groupBy("label", F.coalesce(F.col("component_id").cast("string"), F.lit("")).alias("key"))
            .agg(F.min("fingerprint").alias("fingerprint")).select("fingerprint", "key", F.lit(True).alias("kept")))
    places = materialise(marked.groupBy("fingerprint", "key").agg(F.count(F.lit(1)).alias("n"))
                         .join(kept, ["fingerprint", "key"], "left").where("n > 1 OR kept IS NULL"), "crowded-places")
    code = F.xxhash64("fingerprint", "key")
    crowded = F.get(possibly_listed(docs.sparkSession, blocked_bloom(places.select(code)))(F.array(code)), F.lit(0))
    rows = marked.withColumn("crowded", crowded)
    listed = places.select("fingerprint", "key", F.coalesce("kept", F.lit(False)).alias("kept"))
    rest = (rows.where("crowded").join(listed, ["fingerprint", "key"], "left").where("coalesce(kept, true)")
            .groupBy("fingerprint", "key").agg(F.min("row").alias("row")))
    return rows.where("NOT crowded").select("row.*").union(rest.select("row.*"))
