"""Small corpora for the tests.  All texts in here are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, `a.b` int"


def documents(spark, texts, sources=None, ids=None):
    """Documents with two extra columns whose names clash with working columns or need quoting."""
    sources = sources or ["web"] * len(texts)
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en", s, None if t is None else len(t), "kept", 7) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, DOCUMENTS)


def sentence(seed: int, n: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def odd_texts():
    """Null, empty, blank, repeated, one-word, accented and very long texts."""
    return [None, "", " \n\t", "One", "one", "ÉTÉ été 漢字, x", sentence(1, 40), sentence(1, 40), None,
            sentence(2, 30_000), "a" * 5000]


def rows_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
