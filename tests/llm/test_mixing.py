from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from saleslake.llm.mixing import mix, mix_sizes, uniform_draw
from tests.llm.corpora import documents, odd_texts, sentence


def plain_targets(sizes):
    """Targets by cutting and sharing again until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    cut, total = {}, sum(sizes.values())
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in cut)
        share = (total - sum(cut.values())) / open_weight if open_weight else 0
        above = {s: 3 * sizes[s] for s, w in weights.items() if s not in cut and share * w >= 3 * sizes[s]}
        if not above:
            return {s: cut.get(s, share * w) for s, w in weights.items()}
        cut |= above


def check(texts, sources, rows):
    size = [len((t or "").encode().split()) for t in texts]
    totals = Counter()
    for s, n in zip(sources, size):
        totals[s] += n
    targets, taken, largest = plain_targets(totals), Counter(), defaultdict(int)
    for row in rows:
        source = sources[row.doc_id]
        assert (row.size, row.source_size) == (size[row.doc_id], totals[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken <= 3 * row.size and (row.taken == 0 or row.taken % row.size == 0)
        taken[source] += row.taken
        largest[source] = max(largest[source], row.size)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6


def corpus():
    """One source holds most rows, one has nothing but empty texts, one is null."""
    sources = (["hot"] * 400 + ["Zebra", "ä", "a", "b", None] * 12 + ["empty"] * 3)
    texts = [sentence(i, 20 + i * 7 % 300) for i in range(len(sources) - 3)] + [None, "", " "]
    return texts, sources


def test_targets_and_taken_words(spark):
    texts, sources = corpus()
    docs = documents(spark, texts, sources)
    rows = mix_sizes(docs).collect()
    assert len(rows) == len(texts)
    check(texts, sources, rows)
    assert sorted(mix_sizes(docs.repartition(5)).collect()) == sorted(rows)


def test_mix_repeats_rows_as_planned(spark):
    texts, sources = corpus()
    docs = documents(spark, texts, sources)
    mixed = mix(docs)
    assert mixed.schema == docs.schema
    times = Counter(r.doc_id for r in mixed.collect())
    assert {r.doc_id: r.taken for r in mix_sizes(docs).collect() if r.size} == {
        i: times[i] * len(t.split()) for i, t in enumerate(texts) if t and t.strip()}


def test_fuller_documents_are_preferred(spark):
    texts = [sentence(i, 20 if i % 2 else 600) for i in range(600)]
    sources = ["a" if i < 300 else "b" for i in range(600)]
    rows = [r for r in mix_sizes(documents(spark, texts, sources)).collect() if r.doc_id < 300]
    shares = [sum(r.taken > 0 for r in rows if r.size == size) / 150 for size in (20, 600)]
    assert 0.05 < shares[0] < shares[1] < 0.95


def test_odd_documents_and_empty_table(spark):
    texts = odd_texts()
    docs = documents(spark, texts, ids=[None] * len(texts))
    assert mix_sizes(docs.union(docs)).count() == 2 * len(texts)
    assert mix_sizes(docs.limit(0)).count() == mix(docs.limit(0)).count() == 0


def test_given_tables(spark, sf001):
    from saleslake.llm.queries import source_mix
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert sorted(docs) == list(range(len(docs)))
    check([docs[i].text for i in range(len(docs))], [docs[i].source for i in range(len(docs))],
          source_mix(spark, sf001).collect())


def plain_selection(rows):
    """Words taken of each (id, source, size, draw), one source after another in order of the Pareto ranks."""
    totals, taken = Counter(), {}
    for _, source, size, _ in rows:
        totals[source] += size
    for source, target in plain_targets(totals).items():
        own = [(i, size, draw) for i, s, size, draw in rows if s == source]
        total, room, ranked = totals[source], target, []
        mean = sum(n * n / (n + 256) for _, n, _ in own) / total
        for i, size, draw in own:
            lean = 0.5 * (size / (size + 256) - mean) * min(target / total, 3 - target / total)
            expected = max(0, min(3, target / total + lean))
            copies, chance = int(expected), expected - int(expected)
            taken[i] = copies * size
            room -= copies * size
            if chance:
                ranked.append((draw / (1 - draw) * (1 - chance) / chance, i, size))
        before = 0
        for _, i, size in sorted(ranked):
            if before + size / 2 > room:
                break
            taken[i] += size
            before += size
    return taken


def test_selection_takes_the_first_ranks(spark):
    texts = [sentence(i, 5 + i * 13 % 400) for i in range(150)]
    docs = documents(spark, texts, ["a", "b", "b"] * 50)
    rows = [(r.doc_id, r.source, len(r.text.split()), r.draw)
            for r in docs.select("doc_id", "source", "text", uniform_draw("doc_id", "text").alias("draw")).collect()]
    assert {r.doc_id: r.taken for r in mix_sizes(docs).collect()} == plain_selection(rows)


def test_repeated_rows_come_as_near_the_target_as_others(spark):
    texts, sources = [sentence(1, 50)] * 200 + [sentence(i, 50) for i in range(2, 102)], ["a"] * 200 + ["b"] * 100
    docs = documents(spark, texts, sources, ids=[7] * 200 + list(range(8, 108)))
    rows = mix_sizes(docs).collect()
    target = {r.source_size: r.target for r in rows}[10_000]
    assert abs(sum(r.taken for r in rows if r.source_size == 10_000) - target) <= 25
    assert len(rows) == 300 and {r.size for r in rows} == {50}
    assert sorted(mix_sizes(docs.repartition(3)).collect()) == sorted(rows)
    mixed = mix(docs).groupBy("source").agg(F.count("*").alias("n")).collect()
    assert {r.source: 50 * r.n for r in mixed} == {
        s: sum(r.taken for r in rows if r.source_size == n) for s, n in (("a", 10_000), ("b", 5_000))}
