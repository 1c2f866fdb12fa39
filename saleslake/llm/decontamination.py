"""Removal of benchmark passages from a corpus.

The words of all benchmark items go into a generalised suffix automaton.  Each
document is then streamed through it word by word; the automaton's state tells the
longest run of words, ending at the current one, that some item contains.  Where the
run is at least as long as a *window* (``window`` consecutive item words, or a whole
shorter item), the words under that window are hit.

The automaton is small and fixed by the benchmark, not by the corpus.  Benchmarks
beyond ``block_words`` words are cut into blocks with an automaton each.  The documents
are read once for each block, and only the hits are kept from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.words import LETTER_WORD, each, letter_words, packed, utf8
from saleslake.operators.ordered import materialise

FOUND = ("struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>, "
         "rest: string>")
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())), ("rest", pa.string())])


class ItemAutomaton:
    """Generalised suffix automaton of word sequences that knows the windows of each item."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.windows = self._windows(items, window)

    def _state(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._exact(last, word, known)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, word, self.next[state][word])
        return new

    def _exact(self, state: int, word: bytes, target: int) -> int:
        """The state whose longest text is that of ``state`` plus ``word``, cloned off ``target`` if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _windows(self, items, window: int) -> dict[int, tuple[tuple[int, frozenset], ...]]:
        """For each state, the windows that end there: their lengths and the items they occur in."""
        own: dict[int, dict[int, set]] = {}
        for item, words in items:
            size, state = min(window, len(words)), 0
            for position, word in enumerate(words, start=1):
                state = self.next[state][word]
                if position >= size:
                    holder = state
                    while self.length[self.link[holder]] >= size:
                        holder = self.link[holder]
                    own.setdefault(holder, {}).setdefault(size, set()).add(item)
        ending: dict[int, tuple] = {}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            inherited = ending.get(self.link[state], ())
            if state in own:
                inherited += tuple((size, frozenset(ids)) for size, ids in own[state].items())
            if inherited:
                ending[state] = inherited
        return ending

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of hit words (first and last word, merged) and the items whose windows occur."""
        edges, link, length, windows = self.next, self.link, self.length, self.windows
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = run = 0
        for position, word in enumerate(words):
            following = edges[state].get(word)
            while following is None and state:
                state = link[state]
                run = length[state]
                following = edges[state].get(word)
            if following is None:
                continue
            state, run = following, run + 1
            if state in windows:
                fitting = [(size, ids) for size, ids in windows[state] if size <= run]
                if fitting:
                    spans.append((position + 1 - max(size for size, _ in fitting), position))
                    items.update(*(ids for _, ids in fitting))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ``spans`` cover, as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _pieces(items: DataFrame, item_id: str, text: str, window: int, piece_words: int) -> DataFrame:
    """Item words in pieces of a bounded size; neighbours share enough words to keep every window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = [], []
            for item, content in zip(*map(each, batch.columns)):
                words = letter_words(content)
                for start in range(0, max(len(words) - window + 1, min(len(words), 1)), piece_words):
                    ids.append(item)
                    pieces.append(b" ".join(words[start:start + piece_words + window - 1]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(pieces, pa.binary())],
                                             ["item", "words"])
    return items.select(F.col(item_id).cast("string"), utf8(text)).mapInArrow(cut, "item string, words binary")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = 13,
                            block_words: int = 200_000) -> DataFrame:
    """Each row of ``docs`` as ``row`` with ``found``: its words, hit spans and matching items.

    Spans count words from 0 and don't overlap; ``rest`` is the text without them, null where
    there are none.  Null and empty texts have no words and no
    hits; an item without words matches nothing; items without an id hit words but can't be
    listed; repeated rows and ids are each judged alike.  An empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    pieces = materialise(_pieces(items, item_id, item_text, window, block_words // 20).distinct(), "benchmark-words")
    size = pieces.select(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(1, -(-size // (6 * block_words)))
    block = F.pmod(F.xxhash64("words", "item"), F.lit(blocks))
    rows = docs.select(packed(docs).alias("row"), utf8(text).alias("content"))

    def matcher(number: int):
        return _matcher(spark.sparkContext.broadcast(ItemAutomaton(
            [(r.item, r.words.split(b" ")) for r in pieces.where(block == number).collect()], window)))

    if blocks == 1:
        return rows.select("row", matcher(0)("content").alias("found"))
    code = F.struct(F.xxhash64("content"), F.xxhash64("content", F.lit(1))).alias("code")
    hits = [materialise(rows.select(code, matcher(number)("content").alias("found")).where(F.size("found.spans") > 0)
                        .select("code", "found.spans", "found.items").dropDuplicates(["code"]), "benchmark-hits")
            for number in range(blocks)]  # one automaton at a time in a worker's memory
    known = reduce(DataFrame.union, hits).groupBy("code").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return rows.withColumn("code", code).join(known, "code", "left").select(
        "row", _merge("content", "spans", "items").alias("found"))


def _record(text: bytes | None, words: list[bytes], spans: list[tuple[int, int]], items: set) -> dict:
    return {"n_words": len(words), "spans": [{"first": a, "last": b} for a, b in spans],
            "items": sorted(item for item in items if item is not None),
            "rest": without_spans(text, spans) if spans else None}


def _matcher(automaton):
    @F.arrow_udf(FOUND)
    def match(texts: pa.Array) -> pa.Array:
        found = ((text, letter_words(text)) for text in each(texts))
        return pa.array([_record(text, words, *automaton.value.match(words)) for text, words in found], _FOUND_ARROW)
    return match.asNondeterministic()  # else a filter on the result would match all texts again


def _merge(text: str, spans: str, items: str) -> Column:
    """What several automata found in a text, as one record."""
    @F.arrow_udf(FOUND)
    def merge(texts: pa.Array, spans: pa.Array, items: pa.Array) -> pa.Array:
        return pa.array([
            _record(text, letter_words(text), merged([(s["first"], s["last"]) for s in found or ()]), set(own or ()))
            for text, found, own in zip(*map(each, (texts, spans, items)))], _FOUND_ARROW)
    return merge.asNondeterministic()(text, spans, items)


def n_hit(found: str = "found") -> Column:
    """Number of words under the spans."""
    return F.aggregate(F.col(f"{found}.spans"), F.lit(0).cast("bigint"),
                       lambda total, span: total + span["last"] - span["first"] + 1)


def is_contaminated(found: str = "found", one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` is hit."""
    return (n_hit(found) > 0) & (n_hit(found) * one_in >= F.col(f"{found}.n_words"))


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words under ``spans`` and what stands between those words."""
    words = [word.span() for word in LETTER_WORD.finditer(text.lower())]
    edges = [0, *(edge for first, last in spans for edge in (words[first][0], words[last][1])), len(text)]
    return b"".join(text[a:b] for a, b in list(pairwise(edges))[::2]).decode()


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", length: str = "n_chars",
                              one_in: int = 20, **options) -> DataFrame:
    """``docs`` without contaminated documents, and without the hit spans of the others.

    Keeps the columns of ``docs``; ``length`` is set anew where a span was cut out.
    """
    found = find_benchmark_passages(docs, items, text, **options).where(~is_contaminated(one_in=one_in))
    rest = F.col("found.rest")
    changed = {text: F.coalesce(rest, F.col(f"row.{text}")),
               length: F.coalesce(F.length(rest), F.col(f"row.{length}")) if length in docs.columns else None}
    return found.select(*[(F.col(f"row.`{f.name}`") if changed.get(f.name) is None else changed[f.name])
                          .cast(f.dataType).alias(f.name) for f in docs.schema])
