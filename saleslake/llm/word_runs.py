"""Stretches in which the same words repeat over and over, and texts with each cut to one round.

A *run* is a stretch of words with a smallest period, at least three periods long, that goes
on as far as the period does.  For every period, a grid of places is enough to meet all
runs of that period, and the grids of all periods together are only n log n places.  Where a
word equals that one period on, the longest common extension of both places to either side
gives the whole run.

Extensions come from suffixes sorted at a difference cover only: of any two places, both
reach a sampled suffix after the same few words.  Those words are compared directly, and the
smallest common prefix between the two sampled suffixes in sorted order, which a sparse
table knows, is the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.llm.words import bounded, each, utf8

#: Every difference between two residues of 13 also lies between two of these.
COVER, STEP = np.array([0, 1, 3, 9]), 13
SHORTEST, ROUNDS = 24, 3

RUN = "struct<start: bigint, length: bigint, period: bigint>"
FOUND = f"struct<n_words: bigint, runs: array<{RUN}>, collapsed: string>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])


def _meeting() -> np.ndarray:
    """How many words two places have to go, by their residues, until both are in the cover."""
    inside = np.isin(np.arange(2 * STEP) % STEP, COVER)
    return np.array([[next(d for d in range(STEP) if inside[a + d] and inside[b + d]) for b in range(STEP)]
                     for a in range(STEP)])


class CommonPrefixes:
    """Longest common prefixes of the suffixes of ``codes``, whose last element must occur only once."""

    meeting = _meeting()
    slot = np.searchsorted(COVER, np.arange(STEP))  # of a covered residue

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        places = (np.arange(0, len(codes), STEP)[:, None] + COVER).ravel()
        places = places[:np.searchsorted(places, len(codes))]
        padded = np.concatenate([np.unique(codes, return_inverse=True)[1] + 1, np.zeros(STEP, np.int64)])
        order = np.lexsort([padded[places + ahead] for ahead in reversed(range(STEP))])
        changed = np.zeros(len(places), bool)
        for ahead in range(STEP):
            column = padded[places[order] + ahead]
            changed[1:] |= column[1:] != column[:-1]
        ranks, reach = [self._ranks(order, changed)], STEP
        while ranks[-1].max() < len(places) - 1:  # each turn sorts by twice as many words
            further = np.full(len(places), -1)
            going = places + reach < len(codes)
            further[going] = ranks[-1][self._index(places[going] + reach)]
            keys = ranks[-1] * (len(places) + 1) + further + 1
            order = np.argsort(keys, kind="stable")
            changed[1:] = keys[order][1:] != keys[order][:-1]
            ranks.append(self._ranks(order, changed))
            reach *= 2
        self.rank = ranks[-1]
        self.table = [self._neighbours(places[order], ranks)]
        while 2 << len(self.table) - 1 <= len(places):
            low, width = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(low[:-width], low[width:]))

    def _index(self, places: np.ndarray) -> np.ndarray:
        return places // STEP * len(COVER) + self.slot[places % STEP]

    @staticmethod
    def _ranks(order: np.ndarray, changed: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(changed)
        return ranks

    def _neighbours(self, places: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """The common prefix of each sorted suffix with the one before it; the first has none."""
        a, b, common = places[:-1].copy(), places[1:].copy(), np.zeros(len(places), np.int64)
        for level in reversed(range(len(ranks))):
            same = ranks[level][self._index(a)] == ranks[level][self._index(b)]
            for moved in (a, b, common[1:]):
                moved[same] += STEP << level
        common[1:] += self._compare(a, b, np.full(len(a), STEP))
        return common

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are the same, up to ``most``."""
        same, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(going):
            going = going[self.codes[a[going] + same[going]] == self.codes[b[going] + same[going]]]
            same[going] += 1
            going = going[same[going] < most[going]]
        return same

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The longest common prefix of the suffixes at ``a`` and at ``b``, which must differ."""
        ahead = self.meeting[a % STEP, b % STEP]
        same = self._compare(a, b, ahead)
        met = np.flatnonzero(same == ahead)
        ranks = [self.rank[self._index(side[met] + ahead[met])] for side in (a, b)]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1
        level = np.frexp(high - low)[1] - 1
        for number in np.unique(level):
            row, own = self.table[number], level == number
            same[met[own]] += np.minimum(row[low[own]], row[high[own] - (1 << number)])
        return same


def _grid(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that meet every run of texts with at most ``longest`` words, with few others."""
    places, periods = [], []
    for period in range(1, longest // ROUNDS + 1):
        step = max(SHORTEST, ROUNDS * period) - period
        found = np.flatnonzero(codes[:len(codes) - period:step] == codes[period::step]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, periods = np.concatenate(places), np.concatenate(periods)
    around = [True, True]  # in a run, at least half a step to one side repeats as well
    for side, way in enumerate((1, -1)):
        for distance in range(1, 5):
            one = np.clip(places + way * distance, 0, len(codes) - 1)
            other = np.clip(one + periods, 0, len(codes) - 1)
            around[side] &= codes[one] == codes[other]
    kept = around[0] | around[1]
    return places[kept], periods[kept]


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each list of words, in order."""
    starts = np.cumsum([1, *(len(words) + 1 for words in texts)])
    codes = np.fromiter((xxhash.xxh64_intdigest(word) for words in texts for word in (b"", *words)), np.uint64,
                        starts[-1] - 1)
    codes = np.append(codes, np.uint64(0))
    codes[starts - 1] = np.arange(len(starts))  # a mark of its own around each text, so that no run crosses it
    places, periods = _grid(codes, max(map(len, texts), default=0))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.searchsorted(starts, places, side="right") - 1
    inside = (owner >= 0) & (places + periods < starts[np.minimum(owner + 1, len(texts))] - 1)  # both in one text
    places, periods, owner = places[inside], periods[inside], owner[inside]
    if not len(places):
        return out

    held = np.unique(owner)  # only these texts need their suffixes sorted
    spans = [codes[starts[text] - 1:starts[text + 1] - 1] for text in held]
    shift = np.cumsum([0, *map(len, spans)])[:-1] - (starts[held] - 1)
    own = np.concatenate([*spans, codes[-1:]])
    shift = shift[np.searchsorted(held, owner)]
    places = places + shift
    last = len(own) - 1
    onward = CommonPrefixes(own).common(places, places + periods)
    back = CommonPrefixes(own[::-1]).common(last - places + 1, last - places - periods + 1)
    length = back + periods + onward
    long = length >= np.maximum(SHORTEST, ROUNDS * periods)
    found = np.unique(np.stack([owner, places - back - shift - starts[owner], length, periods])[:, long], axis=1)
    for text, start, size, period in found.T.tolist():
        if not out[text] or out[text][-1][:2] != (start, size):  # the smallest period of a stretch comes first
            out[text].append((start, size, period))
    return out


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those that a run holds after its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words[place] for place in np.flatnonzero(kept))


def find_runs(text: str) -> Column:
    """For a text column: its number of words, its runs in order of start and period, and the text without repeats.

    Words are what stands between ASCII white space, and only equal words repeat each other.  A run has
    at least 24 words.  Null and empty texts have no words.
    """
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for part in bounded(texts):
                words = [(value or b"").split() for value in each(part)]
                parts.append(pa.array([
                    {"n_words": len(own), "collapsed": collapsed(own, runs).decode(),
                     "runs": [{"start": s, "length": n, "period": p} for s, n, p in runs]}
                    for own, runs in zip(words, runs_of(words))], _FOUND_ARROW))
            yield pa.concat_arrays(parts) if parts else pa.array([], _FOUND_ARROW)
    return search(utf8(text))


def strongest_run(runs: Column) -> Column:
    """Of an array of runs, the one with the most rounds; of equals the first, then that with the smallest period."""
    def before(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(more != 0, F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])) \
            .otherwise(F.signum(a["period"] - b["period"])).cast("int")
    return F.get(F.array_sort(runs, before), F.lit(0))
