"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` bytes, and only the document carries a
label.  Each passage is encoded from its hashed byte trigrams; a gated attention layer
learns from the document labels which passages matter; the attention-weighted mean of
the encodings is scored.  A document of any length is read whole: the weighted mean is
summed up passage group by passage group, so memory does not grow with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.words import each, held_out, utf8

PASSAGE = 512
FEATURES = 1024
GROUP = 512  # passages encoded at once


def passages(text: bytes | None) -> Iterator[np.ndarray]:
    """Feature rows of the text's passages, in groups.

    A row holds root trigram frequencies of unit length, then how full the passage is and
    which share of its trigrams are new in it (low where words or lines repeat).
    """
    codes = np.frombuffer((text or b"").lower() + b"\n\n\n", np.uint8).astype(np.uint32)
    for start in range(0, len(codes) - 2, GROUP * PASSAGE):
        part = codes[start:start + GROUP * PASSAGE + 2]
        trigram = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        feature = (trigram * np.uint32(2654435761)) >> np.uint32(22)
        passage = np.arange(len(feature)) // PASSAGE
        counts = np.bincount(passage * FEATURES + feature, minlength=(passage[-1] + 1) * FEATURES)
        rows = np.sqrt(counts.reshape(-1, FEATURES), dtype=np.float32)
        size = np.bincount(passage).astype(np.float32)
        yield np.column_stack([rows / np.sqrt(size)[:, None], size / PASSAGE, np.count_nonzero(rows, axis=1) / size])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionClassifier:
    """Passage encoder, gated attention and output layer."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    @classmethod
    def fresh(cls, hidden: int, attended: int, seed: int) -> AttentionClassifier:
        draw = np.random.default_rng(seed).standard_normal
        return cls(*(draw(shape, np.float32) * np.float32(scale) for shape, scale in (
            ((FEATURES + 2, hidden), 1.0), ((hidden, attended), 0.3), ((hidden, attended), 0.3),
            ((attended,), 0.3), ((hidden + 1,), 0.3))))

    def _weigh(self, rows: np.ndarray):
        encoded = np.tanh(rows @ self.encoder)
        content, gate = np.tanh(encoded @ self.content), _sigmoid(encoded @ self.gate)
        return encoded, content, gate, np.exp(np.clip((content * gate) @ self.attention, -30, 30))

    def score(self, text: bytes | None) -> float:
        total, weighted = 0.0, 0.0
        for rows in passages(text):
            encoded, _, _, weight = self._weigh(rows)
            total, weighted = total + weight.sum(), weighted + weight @ encoded
        return float(_sigmoid(weighted / total @ self.output[:-1] + self.output[-1]))

    def gradients(self, rows: np.ndarray, bag: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss over bags; ``bag`` numbers the bag of each row, in order."""
        first = np.searchsorted(bag, np.arange(len(target)))
        encoded, content, gate, weight = self._weigh(rows)
        share = (weight / np.add.reduceat(weight, first)[bag])[:, None]
        pooled = np.add.reduceat(share * encoded, first)
        error = (_sigmoid(pooled @ self.output[:-1] + self.output[-1]) - target) / len(target)
        d_pooled = np.outer(error, self.output[:-1])[bag]
        d_logit = share[:, 0] * ((encoded - pooled[bag]) * d_pooled).sum(axis=1)
        d_content = np.outer(d_logit, self.attention) * gate * (1 - content ** 2)
        d_gate = np.outer(d_logit, self.attention) * content * gate * (1 - gate)
        d_encoded = share * d_pooled + d_content @ self.content.T + d_gate @ self.gate.T
        return [rows.T @ (d_encoded * (1 - encoded ** 2)), encoded.T @ d_content, encoded.T @ d_gate,
                (content * gate).T @ d_logit, np.append(pooled.T @ error, error.sum())]


def fit_attention(texts: list[bytes | None], labels: list[int], hidden: int = 16, attended: int = 8,
                  epochs: int = 25, batch: int = 64, rate: float = 0.01, decay: float = 1e-4,
                  seed: int = 7) -> AttentionClassifier:
    """Fits the classifier with Adam.  Without both labels present, it scores their common value or 0.5."""
    model = AttentionClassifier.fresh(hidden, attended, seed)
    if len(set(labels)) < 2:
        model.output[:] = 0
        model.output[-1] = 0 if not labels else 5 if labels[0] else -5
        return model
    bags, targets = [np.concatenate(list(passages(text))) for text in texts], np.array(labels, np.float32)
    weights = [model.encoder, model.content, model.gate, model.attention, model.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    random, step = np.random.default_rng(seed), 0
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            step += 1
            bag = np.repeat(np.arange(len(chosen)), [len(bags[i]) for i in chosen])
            slopes = model.gradients(np.concatenate([bags[i] for i in chosen]), bag, targets[chosen])
            for w, m, s, slope in zip(weights, mean, square, slopes):
                m += 0.1 * (slope + decay * w - m)
                s += 0.01 * ((slope + decay * w) ** 2 - s)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, longest: int = 100_000, most_bytes: int = 200_000_000,
                  doc_id: str = "doc_id", text: str = "text") -> tuple[list[bytes | None], list[int]]:
    """Texts and labels of at most ``most`` labelled documents outside the held-out ones.

    The sample is the same for the same rows.  ``longest`` (bytes) leaves overlong texts out
    of the training sample, and of long samples only as many rows are used as ``most_bytes``
    holds, so that what the driver holds is bounded; all documents are scored alike.  Unlabelled rows and null ids are no training rows.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & ~held_out(doc_id)).select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    known = known.join(docs.select(F.col(doc_id).alias("id")), "id", "left_semi")
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    order = [F.xxhash64("id"), F.col("id"), F.col("label"), F.col("text")]
    held = F.sum(F.coalesce(F.length("text"), F.lit(0))).over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))  # at most ``most`` rows
    rows = (docs.select(F.col(doc_id).alias("id"), utf8(text).alias("text"))
            .join(F.broadcast(chosen), "id")  # at most ``most`` ids
            .where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
            .orderBy(*order).limit(most).withColumn("held", held).where(F.col("held") <= most_bytes).collect())
    return [None if r.text is None else bytes(r.text) for r in rows], [r.label for r in rows]


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> AttentionClassifier:
    """A classifier of ``labels.quality``, fitted on a sample of at most ``most`` documents."""
    return fit_attention(*training_rows(docs, labels, "quality", most))


def quality_score(docs: DataFrame, model: AttentionClassifier, text: str = "text") -> Column:
    """Probability that a text is of good quality; null and empty texts get that of an empty passage."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(value) for value in each(texts)], pa.float64())
    return scores(utf8(text))
