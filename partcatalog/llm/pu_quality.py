"""Text quality learned from trusted examples and unlabelled web text.

Positive-unlabelled learning: the loss on negatives is estimated from
unlabelled text minus the share that is expected to be positive, and kept from
turning negative (the non-negative risk), so no negative examples are needed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partcatalog.llm.texts import hash_below, map_texts, shingles, words

# Texts of each kind that the model is fitted on, picked by a hash of the doc_id.
SAMPLE = 5_000
ROUNDS = 300
HIDDEN = 16
MARKS = "#*$%&|<>!?.,;:\"'()[]{}=_/\\@~^+-"


def features(text: bytes) -> np.ndarray:
    """Rates that describe how a text is written: lengths, marks, case, digits,
    line ends and repetition.  A text without words gives zeros."""
    hashes, starts, ends = words(text)
    n = len(hashes)
    out = np.zeros(FEATURES)
    if not n:
        return out
    string = text.decode()
    windows = shingles(hashes, 3)
    lines = [line.rstrip() for line in string.split("\n") if line and not line.isspace()]
    data = np.frombuffer(text, np.uint8)
    upper = int(np.count_nonzero((data >= 65) & (data <= 90)))
    lower = int(np.count_nonzero((data >= 97) & (data <= 122)))
    digits = int(np.count_nonzero((data >= 48) & (data <= 57)))
    out[: len(MARKS)] = [string.count(m) / n for m in MARKS]
    out[len(MARKS) :] = [
        np.log1p(n) / 10,
        float((ends - starts).mean()) / 10,
        upper / (upper + lower + 1),
        digits / n,
        len(np.unique(hashes)) / n,
        len(np.unique(windows)) / max(1, len(windows)),
        float((hashes[1:] == hashes[:-1]).mean()) if n > 1 else 0.0,
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((".", "!", "?")) for line in lines) / len(lines),
        min(1.0, n / len(lines) / 100),
    ]
    return np.minimum(out, 3.0)


FEATURES = len(MARKS) + 10


class Model:
    """A small network: one hidden layer over standardised features."""

    def __init__(self, center: np.ndarray, scale: np.ndarray, weights: list[np.ndarray]) -> None:
        self.center, self.scale, self.weights = center, scale, weights

    def layers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner, shift, outer, bias = self.weights
        x = np.clip((rows - self.center) / self.scale, -5, 5)
        hidden = np.tanh(x @ inner + shift)
        return x, hidden, hidden @ outer + bias[0]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.layers(rows)[2], -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = ROUNDS) -> Model:
    """Minimise the non-negative positive-unlabelled risk of the sigmoid loss.

    ``prior`` is the share of positives among unlabelled texts.  Where the
    estimated loss on negatives falls below zero, the step goes against it.
    """
    both = np.concatenate((positive, unlabelled))
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.3, (both.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    model = Model(both.mean(axis=0), both.std(axis=0) + 1e-3, weights)
    first = [np.zeros_like(w) for w in weights]
    second = [np.zeros_like(w) for w in weights]
    n = len(positive)
    for step in range(1, rounds + 1):
        x, hidden, out = model.layers(both)
        as_negative = 1 / (1 + np.exp(-np.clip(out, -30, 30)))  # loss of calling a text negative
        slope = as_negative * (1 - as_negative)
        negative_risk = as_negative[n:].mean() - prior * as_negative[:n].mean()
        gradient = np.zeros(len(both))
        if negative_risk >= 0:
            gradient[:n] = -2 * prior * slope[:n] / n
            gradient[n:] = slope[n:] / (len(both) - n)
        else:
            gradient[:n] = prior * slope[:n] / n
            gradient[n:] = -slope[n:] / (len(both) - n)
        back = gradient[:, None] * model.weights[2] * (1 - hidden**2)
        steps = [x.T @ back, back.sum(axis=0), hidden.T @ gradient, np.array([gradient.sum()])]
        for k, g in enumerate(steps):
            g = g + 1e-5 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            rate = 0.02 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return model


def _sample_features(docs: DataFrame, chosen: DataFrame) -> np.ndarray:
    """Features of at most ``SAMPLE`` of the ``chosen`` documents."""
    near = chosen.where(hash_below(SAMPLE, max(1, chosen.count())))
    ids = near.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    # At most SAMPLE ids, so this side stays small.
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")

    def measure() -> Callable[[bytes], tuple]:
        return lambda text: (features(text).tolist(),)

    rows = map_texts(texts, measure, {"features": "array<double>"}).orderBy("doc_id").collect()
    return np.array([row.features for row in rows]).reshape(-1, FEATURES)


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Model:
    """Fit the model on rows of ``docs`` for which ``learn_from`` holds.

    Trusted positives are documents labelled 1 in ``labels`` (doc_id, quality);
    all documents serve as unlabelled text; the class prior is the share of 1
    among the labels used.  Without labels, every text scores one half.
    """
    usable = docs.where(learn_from)
    known = labels.where(learn_from & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        flat = [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
        return Model(np.zeros(FEATURES), np.ones(FEATURES), flat)
    positive = _sample_features(usable, known.where("quality = 1"))
    return fit(positive, _sample_features(usable, usable), float(prior))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every whole text: higher means better.  Null and
    empty texts are scored as texts without words."""

    def measure() -> Callable[[bytes], tuple]:
        return lambda text: (float(model.score(features(text)[None])[0]),)

    return map_texts(docs, measure, {"score": "double"})
