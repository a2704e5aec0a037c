"""Scoring text quality with a support vector machine on naive Bayes features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import fold, labelled_sample, score_texts
from marketlake.sources.files import read_source

SAMPLE_ROWS = 6000  # labelled texts that train the model, at most about so many
FEATURE_BITS = 18
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5


def ngrams(text: str) -> np.ndarray:
    """Which hashed n-grams of four bytes a whole text holds, in ascending order."""
    data = np.frombuffer(text.encode().ljust(4), np.uint8).astype(np.uint32)
    codes = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return np.unique(codes * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS))


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Linear weights per n-gram, with the slope and offset that turn a margin into a probability."""
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(len(found))) + self.bias

    def score(self, text: str) -> float:
        return float(sigmoid(self.slope * self.margin(ngrams(text)) + self.offset))


def train(texts: list[str], labels: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 0) -> Model:
    """Fit the model: n-gram indicators scaled by class log-count ratios, then a hinge-loss machine.

    The machine is solved by dual coordinate descent. A fifth of the texts only fit the step from
    margin to probability. With one class, or no texts, every score is near that class's share.
    """
    labels = np.asarray(labels, float)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(1 << FEATURE_BITS), offset=float(np.log(share / (1 - share))))
    found, sign = [ngrams(t) for t in texts], 2 * labels - 1
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(found))
    fit, rest = (order[len(order) // 5:], order[:len(order) // 5]) if len(order) >= 50 else (order, order)

    counts = np.ones((2, 1 << FEATURE_BITS))
    for i in fit:
        counts[int(labels[i]), found[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    rows = {i: ratio[found[i]] / np.sqrt(len(found[i])) for i in fit}
    square = {i: float(rows[i] @ rows[i]) + 1 for i in fit}
    share = {1.0: np.mean(sign[fit] > 0), -1.0: np.mean(sign[fit] < 0)}
    limit = {s: cost / (2 * max(p, 1e-9)) for s, p in share.items()}  # both classes weigh the same
    weights, bias, alpha = np.zeros(1 << FEATURE_BITS), 0.0, dict.fromkeys(fit, 0.0)
    for _ in range(passes):
        for i in rng.permutation(fit):
            y, x = sign[i], rows[i]
            gradient = y * (float(weights[found[i]] @ x) + bias) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), limit[y])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                alpha[i] = new
                weights[found[i]] += step * x
                bias += step
    model = Model(weights * ratio, bias)

    margins, a, b = np.array([model.margin(found[i]) for i in rest]), 1.0, 0.0
    for _ in range(50):  # Newton steps, held back a little so that separable classes stay finite
        p = sigmoid(a * margins + b)
        w, error = p * (1 - p), p - labels[rest]
        hessian = np.array([[w @ margins ** 2, w @ margins], [w @ margins, w.sum()]]) + 0.05 * np.eye(2)
        step = np.linalg.solve(hessian, [error @ margins + 0.05 * a, error.sum() + 0.05 * b])
        a, b = a - float(np.clip(step[0], -1, 1)), b - float(np.clip(step[1], -1, 1))
    model.slope, model.offset = a, b
    return model


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                  held_out_fold: int = 0, folds: int = HELD_OUT_FOLDS) -> DataFrame:
    """``docs`` with ``score``: how likely a text is of good quality (label 1), from the text alone.

    The model learns from labelled documents outside the held-out fold. Each row is scored by itself.
    """
    sample = labelled_sample(docs, labels, "quality", fold(folds) != held_out_fold, sample_rows)
    return score_texts(docs, train(sample["text"].tolist(), sample["label"].to_numpy()).score)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs, labels = read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels")
    return score_quality(docs.select("doc_id", "text"), labels).select(
        "doc_id", (fold(HELD_OUT_FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
