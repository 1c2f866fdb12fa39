import math
import random

import numpy as np
import pytest

from saleslake.llm.quality import (
    PASSAGE, AttentionClassifier, fit_attention, fit_quality, passages, quality_score, training_rows)
from saleslake.llm.toxicity import HASH_BITS, features, fit_ftrl, fit_toxicity, toxicity_score
from saleslake.llm.words import held_out
from tests.llm.corpora import documents, odd_texts, sentence


def labelled(n, seed=1):
    """Invented texts; bad ones hold a stretch of symbols somewhere, rude ones an invented rude word."""
    draw, texts, good, rude = random.Random(seed), [], [], []
    for i in range(n):
        words = sentence(seed * 10_000 + i, draw.randint(30, 300)).split()
        good.append(int(draw.random() < 0.6))
        rude.append(int(draw.random() < 0.3))
        at = draw.randrange(len(words))
        if not good[-1]:
            words[at:at] = ["%%", "##|", "|"] * 15
        if rude[-1]:
            words[at:at] = ["snarfwit"]
        texts.append(" ".join(words).encode())
    return texts, good, rude


def accuracy(scores, labels):
    return np.mean((np.array(scores) >= 0.5) == np.array(labels))


def test_held_out_accuracy():
    (texts, good, rude), (others, other_good, other_rude) = labelled(400), labelled(200, 2)
    quality, toxicity = fit_attention(texts, good), fit_ftrl(texts, rude)
    assert accuracy([quality.score(t) for t in others], other_good) > 0.95
    assert accuracy([toxicity.score(t) for t in others], other_rude) > 0.95
    assert len(toxicity.indices) < 2000


def test_gradients_against_differences():
    random_state = np.random.default_rng(1)
    rows = random_state.random((7, 1026)).astype(np.float64)
    bag, target = np.array([0, 0, 0, 1, 2, 2, 2]), np.array([1.0, 0.0, 1.0])
    model = AttentionClassifier.fresh(4, 3, 1)
    names = ["encoder", "content", "gate", "attention", "output"]
    for name in names:
        setattr(model, name, getattr(model, name).astype(np.float64) * 0.3)

    def loss():
        total = 0
        for b in range(3):
            encoded, _, _, weight = model._weigh(rows[bag == b])
            p = 1 / (1 + np.exp(-(weight @ encoded / weight.sum() @ model.output[:-1] + model.output[-1])))
            total -= np.log(p if target[b] else 1 - p) / 3
        return total

    for name, slope in zip(names, model.gradients(rows, bag, target)):
        values = getattr(model, name).reshape(-1)
        for at in random_state.integers(0, len(values), 5):
            kept, step = values[at], 1e-5
            values[at] = kept + step
            high = loss()
            values[at] = kept - step
            slope_found = (high - loss()) / (2 * step)
            values[at] = kept
            assert slope_found == pytest.approx(slope.reshape(-1)[at], abs=1e-6)


def test_odd_documents_and_labels(spark):
    texts, good, rude = labelled(80)
    docs = documents(spark, odd_texts() + [t.decode() for t in texts])
    n = len(odd_texts())
    labels = spark.createDataFrame(
        [(i + n, g, r) for i, (g, r) in enumerate(zip(good, rude))] + [(0, 1, None), (None, 1, 1), (999, 0, 1), (20, 1, 1)],
        "doc_id bigint, quality int, toxic int")
    held = {r.doc_id for r in docs.where(held_out("doc_id")).select("doc_id").collect()}
    assert 0 < len(held) < docs.count() / 2
    sampled, marks = training_rows(docs, labels, "quality", 30)
    assert len(sampled) == len(marks) == 30
    assert not {docs.collect()[i].text for i in held if i >= n} & {(t or b"").decode() for t in sampled}
    scores = [quality_score(docs, fit_quality(docs, labels)), toxicity_score(docs, fit_toxicity(docs, labels))]
    for row in docs.select(*scores).collect():
        assert all(0 <= score <= 1 for score in row)


def test_without_labels(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    scored = docs.select(quality_score(docs, fit_quality(docs, none)), toxicity_score(docs, fit_toxicity(docs, none)))
    assert {value for row in scored.collect() for value in row} == {0.5}
    assert docs.limit(0).select(quality_score(docs, fit_quality(docs.limit(0), none))).count() == 0


def test_score_is_the_weighted_mean_of_all_passages():
    model = AttentionClassifier.fresh(4, 3, 5)
    for size in (0, 1, PASSAGE, 600 * PASSAGE + 3):  # the last one is encoded in two parts
        text = (sentence(size, 1 + size // 3) + " " * size)[:size].encode()
        rows = np.concatenate(list(passages(text))).astype(np.float64)
        weights, encoded = [], []
        for row in rows:
            encoded.append(np.tanh(row @ model.encoder))
            gate = 1 / (1 + np.exp(-(encoded[-1] @ model.gate)))
            weights.append(math.exp(np.tanh(encoded[-1] @ model.content) * gate @ model.attention))
        mean = sum(w * e for w, e in zip(weights, encoded)) / sum(weights)
        assert model.score(text) == pytest.approx(1 / (1 + math.exp(-(mean @ model.output[:-1] + model.output[-1]))), abs=1e-4)


def test_ftrl_updates_against_one_coordinate_at_a_time():
    texts, _, rude = labelled(40)
    model, order = fit_ftrl(texts, rude, passes=2, l1=0.5), np.random.default_rng(7)
    bias, z, n = 1 << HASH_BITS, {}, {}

    def weight(i):
        gap = z.get(i, 0.0), 0.0 if i == bias else 0.5
        return 0.0 if abs(gap[0]) <= gap[1] else -(gap[0] - math.copysign(gap[1], gap[0])) / (2 + math.sqrt(n[i]))

    for _ in range(2):
        for row in order.permutation(len(texts)):
            own = [*set(features(texts[row]).tolist()), bias]
            w = {i: weight(i) for i in own}
            slope = 1 / (1 + math.exp(-sum(w.values()))) - rude[row]
            for i in own:
                rate = math.sqrt(n.get(i, 0.0) + slope ** 2) - math.sqrt(n.get(i, 0.0))
                z[i], n[i] = z.get(i, 0.0) + slope - rate * w[i], n.get(i, 0.0) + slope ** 2
    wanted = {i: weight(i) for i in z if i != bias and weight(i)}
    assert dict(zip(model.indices.tolist(), model.weights)) == pytest.approx(wanted)
    assert model.bias == pytest.approx(weight(bias))


def test_training_rows_are_bounded_in_bytes(spark):
    texts, good, rude = labelled(80)
    docs = documents(spark, [t.decode() for t in texts])
    labels = spark.createDataFrame(list(zip(range(80), good, rude)), "doc_id bigint, quality int, toxic int")
    every, _ = training_rows(docs, labels, "quality", 50)
    some, marks = training_rows(docs, labels, "quality", 50, most_bytes=sum(map(len, every)) // 2)
    assert 0 < len(some) == len(marks) < 50 and some == every[:len(some)]
