"""Scoring toxicity from many weak voters: words and word beginnings that abuse tends to use."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import fold, labelled_sample, score_texts
from marketlake.llm.quality import sigmoid
from marketlake.sources.files import read_source

SAMPLE_ROWS = 8000  # labelled texts that train the model, at most about so many
MAX_VOTERS = 200
THRESHOLD = 0.7
HELD_OUT_FOLD, FOLDS = 1, 3

# Common English insults; further voters are found in labelled texts of any language.
INSULTS = ("bastard clown coward cretin creep degenerate dimwit disgusting dumb dumbass fool freak garbage idiot idiotic "
           "imbecile jerk liar loser lowlife maggot moron moronic pathetic pig scum scumbag shameful sleazy slob stupid "
           "trash ugly useless vermin vile weakling weirdo worthless wretch").split()
_WORD = re.compile(r"[^\W\d_]+")
START = 4  # letters of a word beginning


def signs(text: str) -> set[str]:
    """A text's words in lower case, and the beginnings of its longer words, marked by a star."""
    words = set(_WORD.findall(text.lower()))
    return words | {f"{w[:START]}*" for w in words if len(w) > START}


def find_voters(texts: list[str], labels: np.ndarray, most: int = MAX_VOTERS) -> list[str]:
    """The built-in insults, and signs that toxic texts hold beyond chance and clean texts hardly ever."""
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        if label:
            toxic.update(signs(text))
    toxic = {sign: n for sign, n in toxic.items() if n > 2}
    for text, label in zip(texts, labels):
        if not label:
            clean.update(signs(text) & toxic.keys())
    share, strength = max(np.mean(labels), 1e-9) if len(labels) else 1.0, {}
    for sign, n in toxic.items():
        expected = share * (n + clean[sign])
        if n > 9 * clean[sign] and 2 * n * np.log(n / expected) > 17:
            strength[sign] = n * np.log(n / expected)
    best = sorted(strength, key=lambda s: (-strength[s], s))[:most]
    return list(dict.fromkeys([*INSULTS, *best]))


def posterior(votes: np.ndarray, known: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Probability that each text is toxic, from a generative model of the voters.

    A voter speaks up or abstains, and one more votes "clean" where all others abstain. Their rates in
    toxic and in clean texts, hence their accuracies, are estimated by expectation-maximisation. The
    ``known`` label speaks as well, as a voter that is right nine times in ten. Voters that speak up together beyond what the label explains are
    strongly correlated, and share their weight.
    """
    prior = np.clip(known, 0.1, 0.9)
    label = np.clip(known, 0.01, 0.99)
    votes = np.hstack([votes, votes.sum(1, keepdims=True) == 0])
    for _ in range(rounds):
        on = (label @ votes + 0.5) / (label.sum() + 1)
        off = ((1 - label) @ votes + 0.05) / ((1 - label).sum() + 1)
        rest = votes - np.outer(label, on) - np.outer(1 - label, off)
        spread = rest.std(0) + 1e-3
        together = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        weight = 1 / np.maximum(np.where(together > 0.6, together, 0).sum(0), 1)
        label = sigmoid(votes @ (weight * np.log(on / off)) + np.log(prior / (1 - prior)))
    return label


@dataclass
class Model:
    """Weights of the voters; a text's score follows from those that speak up."""
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        return float(sigmoid(self.bias + sum(map(self.weights.__getitem__, signs(text) & self.weights.keys()))))


def train(texts: list[str], labels: np.ndarray, ridge: float = 0.003) -> Model:
    """Find voters, label the texts with the generative model, and fit a linear classifier to that.

    Repeated texts count once. Without toxic examples the built-in insults still vote.
    """
    seen = dict(zip(texts, labels))
    texts, labels = list(seen), list(seen.values())
    labels = np.asarray(labels, float)
    if not labels.sum():
        return Model(dict.fromkeys(INSULTS, 2.5), -4.0)
    place = {voter: n for n, voter in enumerate(find_voters(texts, labels))}
    voters, votes = list(place), np.zeros((len(texts), len(place)))
    for row, text in zip(votes, texts):
        row[[place[sign] for sign in signs(text) & place.keys()]] = 1
    target = posterior(votes, labels)
    columns, weights = np.hstack([votes, np.ones((len(votes), 1))]), np.zeros(len(voters) + 1)
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-3
    for _ in range(15):
        p = sigmoid(columns @ weights)
        hessian = (columns * (p * (1 - p))[:, None]).T @ columns + np.diag(penalty)
        step = np.linalg.solve(hessian, columns.T @ (p - target) + penalty * weights)
        weights -= step * min(1, 3 / max(np.abs(step).max(), 1e-9))
    return Model(dict(zip(voters, weights[:-1].tolist())), float(weights[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   held_out_fold: int = HELD_OUT_FOLD, folds: int = FOLDS) -> DataFrame:
    """``docs`` with ``score``: how likely a text is toxic (label 1), from the whole text alone.

    The model learns from labelled documents outside the held-out fold. Each row is scored by itself.
    """
    sample = labelled_sample(docs, labels, "toxic", fold(folds) != held_out_fold, sample_rows)
    return score_texts(docs, train(sample["text"].tolist(), sample["label"].to_numpy()).score)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs, labels = read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels")
    return score_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", (fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score under the threshold, all columns kept."""
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), labels)
    return scored.where(F.col("score") < threshold).select("row.*")
