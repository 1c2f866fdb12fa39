import itertools
import random

import numpy as np

from saleslake.llm.minhash_duplicates import COORDINATES, similar_groups, similar_links, sketches
from tests.llm.corpora import documents, odd_texts, rows_by_id, sentence


def plain_set(text, shingle=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def plain_groups(sets, likeness=80):
    """Smallest linked id of each id, by comparing all sets."""
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= likeness * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def family(seed, n, words=90, edits=6):
    """Made-up copies of one text, each with some words replaced."""
    draw, base = random.Random(seed), sentence(seed, words).split()
    copies = []
    for _ in range(n):
        own = list(base)
        for place in draw.sample(range(words), draw.randint(0, edits)):
            own[place] = f"x{draw.randrange(1000)}"
        copies.append(" ".join(own))
    return copies


def check(spark, texts, **options):
    sets = {i: plain_set(t) for i, t in enumerate(texts)}
    wanted = plain_groups(sets)
    rows = rows_by_id(similar_groups(documents(spark, texts), **options))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), wanted[i], wanted[i] == i) for i in sets}
    return wanted


def test_agreement_of_sketches_estimates_likeness():
    draw = np.random.default_rng(3)
    for size, likeness in ((1000, 0.8), (40, 0.5), (3, 0.2)):
        estimates = []
        for _ in range(60):
            own = draw.integers(0, 2**63, 2 * size, np.uint64)
            shared = round(2 * size * likeness / (1 + likeness))  # of two sets with as many codes
            a, b = own[:size], np.concatenate([own[:shared], own[size:2 * size - shared]])
            first, second = sketches([a, b])
            estimates.append((first == second).mean())
            exact = shared / (2 * size - shared)
        assert (sketches([own[:1], own]) < 2**64 - 1).all() and first.shape == (COORDINATES,)
        assert abs(np.mean(estimates) - exact) < 0.02


def test_links_connect_what_comparison_connects():
    texts = family(1, 40) + family(2, 30, words=30) + [sentence(i, 50) for i in range(10)]
    sets = [plain_set(t) for t in texts]
    codes = {s: i for i, s in enumerate(set().union(*sets))}
    arrays = [np.array(sorted(codes[s] for s in own), np.uint64) for own in sets]
    for pivots in (range(len(texts)), (0, 5, 50)):
        pivot = np.isin(np.arange(len(texts)), pivots)
        found = list(similar_links(arrays, pivot, 80))
        group = list(range(len(texts)))
        wanted = list(group)
        pairs = [(a, b) for a, b in itertools.combinations(group, 2) if (pivot[a] or pivot[b])
                 and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
        for links, labels in ((found, group), (pairs, wanted)):
            for a, b in links:
                low, high = sorted((labels[a], labels[b]))
                labels[:] = [low if g == high else g for g in labels]
        assert group == wanted
        assert len(found) == len(texts) - len(set(wanted))


def test_groups_of_odd_documents(spark):
    long = sentence(30, 900)
    check(spark, odd_texts() + [long, long.replace("w1 ", "w2 ", 1), long + " tail", long.upper(), sentence(31, 900)])


def test_large_clusters_are_met_in_blocks(spark):
    texts = family(7, 120, edits=3) + family(8, 20, edits=3) + [sentence(i, 60) for i in range(5)]
    wanted = check(spark, texts, block=15, pivots=4)
    assert 5 < len(set(wanted.values())) < 100


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = documents(spark, ["x y z"] * 3 + ["p q r", None], ids=[None, 5, 5, None, None])
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in similar_groups(docs).collect()), key=str)
    assert found == sorted([(None, 5, False), (5, 5, True), (5, 5, True), (None, None, True), (None, None, True)], key=str)
    assert similar_groups(docs.limit(0)).count() == 0


def test_given_tables(spark, sf001):
    from saleslake.llm.queries import overlap_groups
    sets = {r.doc_id: plain_set(r.text, 4) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    wanted = plain_groups(sets)
    for row in overlap_groups(spark, sf001).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), wanted[row.doc_id])
