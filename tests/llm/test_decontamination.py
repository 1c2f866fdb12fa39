import hashlib
import random
import re

from saleslake.llm.decontamination import (
    ItemAutomaton, find_benchmark_passages, is_contaminated, merged, n_hit, remove_benchmark_passages)
from tests.llm.corpora import documents, odd_texts, rows_by_id, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_comparison(text, items, window):
    """Hit words and matching items, by looking for every window at every word."""
    words, hit, found = plain_words(text), set(), set()
    for item, content in items:
        own = plain_words(content)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), found


def test_automaton_matches_comparison_on_random_words():
    draw = random.Random(3)
    for _ in range(300):
        def text(most):
            return " ".join(draw.choice("abc") for _ in range(draw.randint(0, most)))
        items, window, doc = [(str(i), text(9)) for i in range(3)], draw.randint(1, 5), text(25)
        automaton = ItemAutomaton([(i, [w.encode() for w in t.split()]) for i, t in items], window)
        spans, found = automaton.match([w.encode() for w in doc.split()])
        assert (len(doc.split()), sum(b - a + 1 for a, b in spans), found) == by_comparison(doc, items, window)
        assert spans == merged(spans)


def _corpus(spark):
    items = [("7", sentence(11, 60)), ("8", "Short item!"), ("9", None), ("10", "..."), ("7", sentence(12, 20)),
             ("11", sentence(11, 60))]
    texts = odd_texts() + [sentence(20, 100) + " " + sentence(11, 60) + ". end", sentence(11, 12),
                           sentence(21, 500) + " SHORT, item " + sentence(22, 10), sentence(12, 20)]
    return items, texts, documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")


def test_each_document_against_comparison(spark):
    items, texts, docs, benchmark = _corpus(spark)
    for block_words in (200_000, 40):  # one automaton, and several with overlapping pieces
        found = find_benchmark_passages(docs, benchmark, block_words=block_words).select(
            "row.doc_id", "found.n_words", n_hit().alias("n_hit"), "found.items", is_contaminated().alias("bad"))
        for doc_id, row in rows_by_id(found).items():
            n_words, hit, matching = by_comparison(texts[doc_id], items, 13)
            assert (row.n_words, row.n_hit, row["items"]) == (n_words, hit, sorted(matching))
            assert row.bad == (hit > 0 and 20 * hit >= n_words)


def test_removal_keeps_columns_and_cuts_short_passages(spark):
    _, texts, docs, benchmark = _corpus(spark)
    kept = remove_benchmark_passages(docs, benchmark)
    assert kept.schema == docs.schema
    rows = rows_by_id(kept)
    assert set(rows) == set(range(len(texts))) - {11, 14}
    assert rows[13].text == sentence(21, 500) + "  " + sentence(22, 10)
    assert rows[13].n_chars == len(rows[13].text)
    assert all(rows[i].text == texts[i] for i in rows if i != 13)


def test_empty_tables(spark):
    _, texts, docs, benchmark = _corpus(spark)
    assert remove_benchmark_passages(docs, benchmark.limit(0)).count() == len(texts)
    assert remove_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_given_tables(spark, sf001):
    from saleslake.llm.queries import benchmark_contamination
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    for row in benchmark_contamination(spark, sf001).collect():
        n_words, hit, found = by_comparison(docs[row.doc_id], items, 13)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (n_words, hit, len(found), digest)
