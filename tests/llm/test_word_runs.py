import random

import numpy as np
from pyspark.sql import functions as F

from saleslake.llm.word_runs import CommonPrefixes, collapsed, find_runs, runs_of, strongest_run
from tests.llm.corpora import documents, odd_texts, rows_by_id, sentence


def plain_runs(words):
    """Every maximal stretch of each period, keeping the smallest period of a stretch."""
    found, codes = {}, np.unique(words, return_inverse=True)[1] if words else []
    for period in range(1, len(words) // 3 + 1):
        same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        for start, end in edges[np.diff(edges)[:, 0] >= max(24, 3 * period) - period].tolist():
            found.setdefault((start, end - start + period), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(seed):
    """Made-up words with planted repeats, some within others."""
    draw = random.Random(seed)
    words = []
    while len(words) < draw.randint(1, 400):
        unit = [b"w%d" % draw.randrange(draw.choice([2, 5, 50])) for _ in range(draw.choice([1, 2, 3, 7, 20, 40]))]
        words += (unit * draw.randint(1, 9))[:draw.randint(1, 200)]
    return words * draw.choice([1, 1, 1, 4])


def test_common_prefixes():
    draw = np.random.default_rng(2)
    for n, kinds in ((1, 1), (14, 1), (300, 1), (300, 2), (500, 30)):
        codes = np.append(draw.integers(0, kinds, n), 99)
        a, b = draw.integers(0, n + 1, (2, 400))
        a, b = a[a != b], b[a != b]
        wanted = [next(k for k in range(n + 1) if codes[i + k] != codes[j + k]) for i, j in zip(a, b)]
        assert CommonPrefixes(codes).common(a, b).tolist() == wanted


def test_runs_equal_those_of_every_period():
    texts = [made_up(seed) for seed in range(300)] + [[], [b"x"], [b"x"] * 23, [b"x"] * 24, [b"x", b"y"] * 500]
    found = runs_of(texts)
    assert found == [plain_runs(words) for words in texts]
    assert sum(map(len, found)) > 200
    assert [runs_of([words])[0] for words in texts[:40]] == found[:40]
    assert runs_of([]) == []
    same = [[b"x"] * 30, [b"x"] * 5, [b"y", b"x"] * 9, [b"x"] * 700, [b"x"] * 2]  # equal words beyond the end of a text
    assert runs_of(same) == [plain_runs(words) for words in same]


def test_columns_of_odd_texts(spark):
    texts = odd_texts() + ["a b c\t" * 20 + "d", "Spam spam " * 30, sentence(1, 10) + " z" * 40 + " y z" * 20]
    docs = documents(spark, texts)
    rows = rows_by_id(docs.select("doc_id", find_runs("text").alias("runs_found"))
                      .select("doc_id", "runs_found.*", strongest_run(F.col("runs_found.runs")).alias("most")))
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert rows[i].n_words == len(words)
        assert [tuple(run) for run in rows[i].runs] == runs
        assert rows[i].collapsed == collapsed(words, runs).decode()
        strongest = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert (rows[i].most and tuple(rows[i].most)) == strongest
    assert docs.limit(0).select(find_runs("text")).count() == 0


def test_one_round_is_left():
    assert collapsed([b"a", b"b"] * 20 + [b"c"], [(0, 40, 2)]) == b"a b c"
