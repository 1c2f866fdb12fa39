"""Toxicity scores from a sparse linear model over word n-grams and skip-grams.

Features are hashed words, pairs of neighbours, and pairs with one word between them,
each counted once per document.  Logistic regression is fitted with FTRL-proximal: every
coordinate has its own learning rate, and the L1 term keeps most weights at zero, so the
model is a short list of (feature, weight) that is cheap to send to all tasks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.quality import training_rows
from saleslake.llm.words import each, letter_words, utf8

HASH_BITS = 20


def features(text: bytes | None) -> np.ndarray:
    """Hashed features of a text, with repeats."""
    words = letter_words(text)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    kinds = [codes, codes[:-1] * np.uint64(0x9E3779B1) + codes[1:] + np.uint64(1),
             codes[:-2] * np.uint64(0x85EBCA6B) + codes[2:] + np.uint64(2)]
    mixed = np.concatenate(kinds) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32)


@dataclass
class SparseModel:
    """The features with a weight, in order, their weights, and the intercept."""

    indices: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.slot = np.zeros(1 << HASH_BITS, np.int32)  # 0: no weight
        self.slot[self.indices] = np.arange(1, len(self.indices) + 1)

    def __reduce__(self):
        return SparseModel, (self.indices, self.weights, self.bias)

    def score(self, text: bytes | None) -> float:
        slots = self.slot[features(text)]
        known = np.unique(slots[slots > 0]) - 1
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[known].sum(), -30, 30))))


def fit_ftrl(texts: list[bytes | None], labels: list[int], passes: int = 3, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 2.0, l2: float = 1.0, seed: int = 7) -> SparseModel:
    """Logistic regression by FTRL-proximal.  Without training rows, every score is 0.5."""
    size = 1 << HASH_BITS  # the last coordinate is the intercept, which is not penalised
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.append(np.full(size, l1), 0.0)
    rows = [np.append(np.unique(features(text)), size) for text in texts]

    def weights(at):
        gap = np.maximum(np.abs(z[at]) - penalty[at], 0) * np.sign(z[at])
        return -gap / ((beta + np.sqrt(n[at])) / alpha + l2)

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope ** 2
    fitted = weights(np.arange(size + 1))
    used = np.flatnonzero(fitted[:-1])
    return SparseModel(used, fitted[used], float(fitted[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 15_000) -> SparseModel:
    """A model of ``labels.toxic``, fitted on a sample of at most ``most`` documents."""
    return fit_ftrl(*training_rows(docs, labels, "toxic", most))


def toxicity_score(docs: DataFrame, model: SparseModel, text: str = "text") -> Column:
    """Probability that a text is toxic; null and empty texts get the model's intercept alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(value) for value in each(texts)], pa.float64())
    return scores(utf8(text))
