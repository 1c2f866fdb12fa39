"""Fuzzy search for short licence notices.

A notice with at most k edits, cut into k + 1 pieces, leaves one piece untouched.  All
pieces of all notices are looked up in one pass over a document's words; around every hit
the ``regex`` library matches the whole notice within its number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.words import each, letter_words, utf8

FOUND = ("struct<n_words: bigint, notices: array<struct<phrase: string, label: string, word: bigint, "
         "edits: int, likeness: double>>>")
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(pa.struct(
    [("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64()), ("edits", pa.int32()),
     ("likeness", pa.float64())])))])


@dataclass(frozen=True)
class Notice:
    """Words that tell a licence, lower-cased and single-spaced, and how many edits they bear."""

    phrase: str
    label: str
    edits: int = 1


#: Names that mark a licence wherever they stand unaltered.
LICENCE_NAMES = (
    Notice("mit license", "mit"),
    Notice("apache license", "apache"),
    Notice("general public license", "gpl", 2),
)
NOTICES = LICENCE_NAMES + (
    Notice("permission is hereby granted free of charge", "mit", 3),
    Notice("licensed under the apache license version 2 0", "apache", 3),
    Notice("redistribution and use in source and binary forms", "bsd", 3),
    Notice("lesser general public license", "lgpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("licensed under cc by", "cc", 1),
    Notice("creative commons attribution", "cc", 2),
    Notice("all rights reserved", "proprietary", 1),
)


class NoticeSearch:
    """Finds notices in a list of words."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.seeds = ahocorasick.Automaton()
        seeds: dict[str, list] = {}
        for notice in notices:
            spaced = f" {notice.phrase} "
            match = regex.compile(f"(?b) (?:{regex.escape(notice.phrase)}){{e<={notice.edits}}} ")
            cuts = [len(spaced) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(spaced[start:end], []).append((notice, match, start, len(spaced)))
        for seed, owners in seeds.items():
            self.seeds.add_word(seed, (len(seed), owners))
        self.seeds.make_automaton()

    def find(self, words: list[bytes]) -> list[dict]:
        text = f" {b' '.join(words).decode()} "
        found = {}
        for end, (length, owners) in self.seeds.iter(text):
            for notice, match, start, size in owners:
                begin = end + 1 - length - start
                hit = match.search(text, max(0, begin - notice.edits), begin + size + notice.edits)
                if hit:
                    edits = sum(hit.fuzzy_counts)
                    place = notice.phrase, hit.start()
                    if place not in found or edits < found[place][1]:
                        found[place] = notice, edits
        if not found:
            return []
        blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))
        return [{"phrase": phrase, "label": notice.label, "word": int(np.searchsorted(blanks, start)), "edits": edits,
                 "likeness": 1 - edits / len(phrase)} for (phrase, start), (notice, edits) in sorted(found.items())]


def find_notices(text: str, notices: tuple[Notice, ...] = NOTICES) -> Column:
    """For a text column: its number of words and each notice's phrase, label, first word (from 0) and edits.

    Null and empty texts have no words and no notices.
    """
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        notice_search = NoticeSearch(notices)
        for texts in batches:
            words = map(letter_words, each(texts))
            yield pa.array([{"n_words": len(own), "notices": notice_search.find(own)} for own in words], _FOUND_ARROW)
    return search(utf8(text))


def _labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")


def licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: unaltered licence names (``n_base``, first and last word, labels), all labels and a score.

    ``score`` is the likeness of the best notice found, 0 without one.  Repeated rows are judged alike.
    """
    names = [notice.phrase for notice in LICENCE_NAMES]
    found = docs.select(F.col(doc_id).alias("doc_id"), find_notices(text).alias("found"))
    base = F.filter("found.notices", lambda n: n["phrase"].isin(names) & (n["edits"] == 0))
    starts = F.transform("base", lambda n: n["word"])
    return found.withColumn("base", base).select(
        "doc_id", "found.n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("base")).alias("base_labels"), _labels(F.col("found.notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found.notices", lambda n: n["likeness"])), F.lit(0.0)).alias("score"),
        F.col("found.notices").alias("notices"))
