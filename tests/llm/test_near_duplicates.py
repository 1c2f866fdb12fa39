import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from saleslake.llm.near_duplicates import (
    close_pairs, component_labels, drop_near_duplicates, fingerprint_links, near_duplicate_groups)
from tests.llm.corpora import documents, odd_texts, rows_by_id, sentence


def plain_simhash(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [words[i:i + shingle] for i in range(len(words) - shingle + 1)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, budget=2):
    """Smallest reachable id of each id, by comparing all fingerprints."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= budget and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def cluster(seed, n, flips):
    """Fingerprints around one centre, and some anywhere."""
    draw, centre = random.Random(seed), random.Random(seed).getrandbits(64)
    near = {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, flips))) for _ in range(n)}
    return np.array(sorted(near | {draw.getrandbits(64) for _ in range(n)}), np.uint64)


def test_trie_join_finds_exactly_the_close_pairs():
    for seed, most in ((1, 100_000), (2, 7)):
        a, b = cluster(seed, 150, 4), cluster(seed, 90, 3)
        for left, right in ((a, a), (a, b)):
            found = [(int(i), int(j)) for x, y in close_pairs(left, right, 2, most) for i, j in zip(x, y)]
            pairs = itertools.combinations(range(len(a)), 2) if left is right else itertools.product(
                range(len(a)), range(len(b)))
            wanted = {(i, j) for i, j in pairs if (int(left[i]) ^ int(right[j])).bit_count() <= 2}
            assert len(found) == len(wanted)
            assert {tuple(sorted(p)) for p in found} == wanted if left is right else set(found) == wanted


def test_links_connect_what_comparison_connects(spark):
    prints = np.concatenate([cluster(5, 120, 4), cluster(6, 40, 2)])
    values = spark.createDataFrame([(int(v),) for v in prints.view(np.int64)], "fingerprint bigint").distinct()
    wanted = plain_groups({int(v): int(v) for v in prints})
    sizes = sorted(n for n in np.unique(list(wanted.values()), return_counts=True)[1] if n > 1)
    for subtrie in (32_768, 10):  # a small limit splits subtries at several depths
        labels = component_labels(fingerprint_links(values, 2, subtrie=subtrie)).collect()
        assert sorted(np.unique([r.label for r in labels], return_counts=True)[1]) == sizes
        for row in labels:
            assert wanted[row.node % 2**64] == wanted[row.label % 2**64]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100)], "a bigint, b bigint")
    assert {(r.node, r.label) for r in component_labels(links).collect()} == (
        {(i, 0) for i in range(41)} | {(90, 90), (100, 90)})


def _texts():
    long = sentence(30, 900)
    return odd_texts() + [long, long.replace("w1 ", "w2 ", 1), long + " tail", long.upper(), sentence(31, 900)]


def test_groups_of_odd_documents(spark):
    texts = _texts()
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    wanted = plain_groups(prints)
    rows = rows_by_id(near_duplicate_groups(documents(spark, texts)))
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {
        i: (f"{prints[i]:016x}", wanted[i]) for i in prints}


def test_one_document_of_each_group_stays(spark):
    texts = _texts()
    docs = documents(spark, texts)
    wanted = set(plain_groups({i: plain_simhash(t) for i, t in enumerate(texts)}).values())
    kept = drop_near_duplicates(docs.union(docs))
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(wanted)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_null_ids(spark):
    docs = documents(spark, ["x y z"] * 3 + ["p q r"], ids=[None, 5, None, None])
    found = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {(None, 5), (5, 5), (None, None)}
    assert sorted(r.text for r in drop_near_duplicates(docs).collect()) == ["p q r", "x y z"]


def test_unlike_texts_with_one_id_all_stay(spark):
    texts = [sentence(40, 60), sentence(41, 60), sentence(41, 60), sentence(42, 60)]
    kept = drop_near_duplicates(documents(spark, texts, ids=[5, 5, 5, 6]))
    assert sorted(r.text for r in kept.collect()) == sorted(set(texts))


def test_given_tables(spark, sf001):
    from saleslake.llm.queries import duplicate_groups
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    prints = {i: plain_simhash(t) for i, t in docs.items()}
    wanted = plain_groups(prints)
    for row in duplicate_groups(spark, sf001).collect():
        assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", wanted[row.doc_id])


def test_of_unlike_rows_with_one_id_and_fingerprint_the_smallest_stays(spark):
    docs = documents(spark, ["b a", "B  a", "b a ", "c d e f"], ids=[5, 5, 5, 6])
    for order in (docs, docs.orderBy("text"), docs.orderBy(F.desc("text"))):
        assert sorted(r.text for r in drop_near_duplicates(order.coalesce(1)).collect()) == ["B  a", "c d e f"]
