"""Toxic texts by non-negative positive-unlabelled learning.

The classifier learns from confirmed toxic texts and from unlabelled ones,
among which toxic texts hide.  The share of those (the class prior) corrects
the risk: the unlabelled texts' loss as negatives, less the part that the
hidden positives cause.  Where that difference falls below zero the model has
begun to fit single texts, and the step is taken back (Kiryo et al., 2017).

A text's features are the beginnings of its distinct words: inflected and
compounded forms of an insult share theirs.  The ones that set confirmed texts
apart most are kept, and each counts by its density in the text, so a long
text is not toxic for its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import Memo, filter_rows, map_rows

SIGNS = ".,;:!?'\"()[]{}<>|#*$%&-_/\\+=~`@^"
SLOTS = 1 << 22


def word_slots(word: str) -> list[int]:
    """Hash slots of a lower-case word and of its beginnings of 3 to 8 letters."""
    word = word.strip(SIGNS)
    beginnings = [word[:n] for n in range(3, min(len(word), 9))]
    return [zlib.crc32(b.encode()) % SLOTS for b in [word + ">", *beginnings]] if word else []


def distinct_words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def density(counts: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """Feature values: how many of a text's distinct words have the feature, per 200 words, damped."""
    return np.log1p(200 * counts / (words + 50))


@dataclass
class ToxicityModel:
    """Chosen slots with their weights; ``bias`` is the score's logit for a text without any."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """Scores texts with a model, remembering the features of words."""

    def __init__(self, model: ToxicityModel):
        at = {slot: i for i, slot in enumerate(model.slots.tolist())}
        self.model = model
        self.found = Memo(lambda word: [at[s] for s in word_slots(word) if s in at])

    def __call__(self, text: str | None) -> float:
        """Probability that the whole text is toxic."""
        words = distinct_words(text)
        hits = [i for word in words for i in self.found[word]]
        z = self.model.bias
        if hits:
            slots, counts = np.unique(hits, return_counts=True)
            z += float(density(counts, len(words)) @ self.model.weights[slots])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def negative_risk(loss: np.ndarray, positive: np.ndarray, prior: float) -> float:
    """Mean ``loss`` as negatives of the negatives among unlabelled texts, times their share: all unlabelled less the hidden positives."""
    return loss[~positive].mean() - prior * loss[positive].mean()


def fit_non_negative(values: np.ndarray, positive: np.ndarray, prior: float, steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights (the bias last) that minimise the non-negative risk, with logistic loss and Adam steps.

    ``positive`` marks the confirmed texts' rows; all others count as unlabelled.
    """
    rows = np.c_[values, np.ones(len(values), np.float32)].astype(np.float32, copy=False)
    weights = np.zeros(rows.shape[1], np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    n_known, n_rest = positive.sum(), (~positive).sum()
    for step in range(1, steps + 1):
        z = rows @ weights
        p, loss = sigmoid(z), np.logaddexp(0, z)
        slope = np.where(positive, -prior * p / n_known, p / n_rest)
        if negative_risk(loss, positive, prior) >= 0:
            slope = slope + np.where(positive, prior * (p - 1) / n_known, 0)
        else:
            slope = -slope
        gradient = rows.T @ slope.astype(np.float32) + decay * weights
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def calibrate(z: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities (Platt's method), classes weighed by the prior."""
    n = toxic.sum(), (~toxic).sum()
    if not n[1]:
        return 1.0, 0.0
    target = np.where(toxic, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    weight = np.where(toxic, prior / n[0], (1 - prior) / n[1])
    design = np.c_[z, np.ones(len(z))]
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(design @ found)
        curve = design.T @ (design * (weight * p * (1 - p) + 1e-9)[:, None]) + 1e-6 * np.eye(2)
        found -= np.clip(np.linalg.solve(curve, design.T @ (weight * (p - target))), -1, 1)
    return float(max(found[0], 1e-3)), float(found[1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_positive: int = 2000, max_unlabelled: int = 6000, features: int = 1000
) -> ToxicityModel:
    """Learn from at most ``max_positive`` confirmed and ``max_unlabelled`` unlabelled texts.

    ``labels`` has doc_id and toxic (1 or 0) and may cover any part of
    ``docs``.  Its share of toxic rows is the class prior.  The unlabelled
    texts are a sample of all of ``docs``, whatever their label, so that the
    prior fits them; a confirmed text may be in both samples.  Known labels of
    the sample only serve to calibrate the scores.  Texts are picked by a hash
    of their ids, and the bounds keep the driver's memory fixed.  Without a
    confirmed text, or where all texts are confirmed, the model has no
    features and scores all texts 0.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = docs.select("doc_id").distinct().join(marked, "doc_id", "left")
    share = known.agg(F.avg("toxic")).first()[0]
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    confirmed = known.where("toxic = 1").orderBy(*by_hash).limit(max_positive).withColumn("sample", F.lit(True))
    picked = confirmed.union(known.orderBy(*by_hash).limit(max_unlabelled).withColumn("sample", F.lit(False)))
    slots = Memo(word_slots)

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        for toxic, sample, text in source:
            words = distinct_words(text)
            yield toxic, sample, len(words), [s for word in words for s in slots[word]]

    texts = map_rows(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), ["toxic", "sample", "text"], rows,
        "toxic int, confirmed boolean, words long, slots array<int>", 100,
    ).toArrow()
    first = {}  # texts that are copies count once
    for i, found in enumerate(texts["slots"]):
        slots_of = np.unique(np.asarray(found.values, np.int32))
        first.setdefault((texts["confirmed"][i].as_py(), zlib.crc32(slots_of.tobytes()), len(slots_of)), i)
    texts = texts.take(pa.array(sorted(first.values()), pa.int64())) if first else texts
    toxic = np.array([-1 if t is None else t for t in texts["toxic"].to_pylist()], int)
    positive = np.array(texts["confirmed"].to_pylist(), bool)
    if not positive.any() or (toxic == 1).all():
        return ToxicityModel(np.array([], int), np.array([]), -30.0)
    held = [np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)]
    for found, confirmed in zip(texts["slots"], positive):
        held[int(confirmed)][np.unique(np.asarray(found.values, np.int32))] += 1
    frequent = np.flatnonzero(held[1] >= min(3, positive.sum()))
    usual = (held[0][frequent] + 1) / ((~positive).sum() + 1)
    contrast = (held[1][frequent] / positive.sum() - usual) / np.sqrt(usual)
    best = np.argsort(-contrast, kind="stable")[:features]
    chosen = np.sort(frequent[best[contrast[best] > 0]])
    values = np.zeros((len(texts), len(chosen)), np.float32)
    for row, words, found in zip(values, texts["words"].to_pylist(), texts["slots"]):
        unique, counts = np.unique(np.asarray(found.values, np.int32), return_counts=True)
        _, at, among = np.intersect1d(chosen, unique, assume_unique=True, return_indices=True)
        row[at] = density(counts[among], words)
    del texts, held
    weights = fit_non_negative(values, positive, share)
    z = values @ weights[:-1] + weights[-1]
    slope, shift = calibrate(z[toxic >= 0], toxic[toxic >= 0] == 1, share)
    return ToxicityModel(chosen, slope * weights[:-1], float(slope * weights[-1] + shift))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole document.

    Returns doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).
    Null and empty texts get the score of a text without any known feature;
    repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(source: Iterable[tuple]) -> Iterator[tuple]:
        scorer = shared.value.scorer()
        for doc_id, text in source:
            score = scorer(text)
            yield doc_id, score, int(score >= threshold)

    return map_rows(docs, ["doc_id", "text"], rows, "doc_id long, score double, predicted int")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns; nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []  # one for each task, kept for all its batches

    def keep(source: Iterable[tuple]) -> Iterator[bool]:
        if not scorers:
            scorers.append(shared.value.scorer())
        return (scorers[0](text) < threshold for (text,) in source)

    return filter_rows(docs, ["text"], keep)
