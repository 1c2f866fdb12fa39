import hashlib

import numpy as np
from pyspark.sql import functions as F

from saleslake.llm.fingerprints import (
    GEAR, LARGEST, LOOSE_BITS, SMALLEST, STRICT_BITS, TARGET, chunk_ends, chunk_set, containment, edited, fingerprint_neighbours, gear_hashes)
from tests.llm.corpora import documents, odd_texts, rows_by_id, sentence


def test_gear_hash_against_its_rule():
    data = sentence(1, 30).encode()
    rolled, wanted = 0, []
    for value in data:
        rolled = (2 * rolled + int(GEAR[value])) % 2**32
        wanted.append(rolled)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == wanted


def test_chunks_cover_the_text_within_their_sizes():
    for text in (b"", b"x", b"y" * 5000, sentence(2, 5000).encode()):
        ends = chunk_ends(text)
        sizes = np.diff([0, *ends])
        assert sum(sizes) == len(text)
        assert all(SMALLEST <= size <= LARGEST for size in sizes[:-1])


def plain_ends(data):
    """Chunk ends by going on byte by byte."""
    hashes, ends, start = gear_hashes(np.frombuffer(data, np.uint8)).tolist(), [], 0
    while start < len(data):
        end = min(start + SMALLEST, len(data))
        while end < len(data) and end - start < LARGEST:
            bits = STRICT_BITS if end - start <= TARGET else LOOSE_BITS
            if hashes[end - 1] >> (32 - bits) == 0:
                break
            end += 1
        ends.append(end)
        start = end
    return ends


def test_chunks_end_where_the_rule_says():
    for seed in range(300):
        data = (sentence(seed, seed, 5 + seed) + "=" * (seed % 7 * 60)).encode()
        assert chunk_ends(data) == plain_ends(data)


def test_insertion_changes_few_chunks():
    text = sentence(3, 3000)
    assert containment(chunk_set(text), chunk_set(text[:5000] + "new words" + text[5000:])) > 0.97
    assert containment(chunk_set(text), chunk_set(sentence(4, 3000))) < 0.05
    assert containment(chunk_set(text), chunk_set(text + sentence(5, 9000))) > 0.97


def test_odd_documents_in_order(spark):
    texts = odd_texts()
    rows = rows_by_id(fingerprint_neighbours(documents(spark, texts).repartition(4)))
    assert set(rows) == set(range(len(texts)))
    for i, row in rows.items():
        own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256(edited(own, following).encode()).hexdigest()
        assert row.near_next == containment(chunk_set(own), chunk_set(following))
        assert (row.near_edited == 1) == (edited(own, following) == own) or len(own) > SMALLEST
    assert len({rows[i].fingerprint for i in (6, 7)}) == 1


def test_repeated_and_null_ids_and_few_rows(spark):
    docs = documents(spark, ["a", "b", "c", "d"], ids=[None, 3, 3, 3])
    assert sorted(r.n_chars for r in fingerprint_neighbours(docs).collect()) == [1, 1, 1, 1]
    same = documents(spark, [f"text {i}" for i in range(60)], ids=[1] * 60)  # in the order of their hashes, over all slices
    found = {r.edited_sha256 for r in fingerprint_neighbours(same).collect()}
    codes = [r.text for r in same.orderBy(F.xxhash64(F.col("text").cast("binary"))).collect()]
    assert found == {hashlib.sha256(edited(a, b).encode()).hexdigest() for a, b in zip(codes, codes[1:] + codes[:1])}
    assert fingerprint_neighbours(docs.limit(1)).first().near_next == 1
    assert fingerprint_neighbours(docs.limit(0)).count() == 0


def test_given_tables(spark, sf001):
    from saleslake.llm.queries import document_fingerprints
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    rows = rows_by_id(document_fingerprints(spark, sf001))
    assert len(rows) == len(docs)
    for doc, following in zip(docs, docs[1:] + docs[:1]):
        changed = edited(doc.text or "", following.text or "")
        assert rows[doc.doc_id].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
