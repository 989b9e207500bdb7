"""Toxicity scores learned from confirmed toxic texts and unlabelled ones (non-negative PU learning).

Nobody needs to confirm clean texts. Unlabelled texts hold an unknown few toxic ones, so the risk of
calling them toxic is corrected by the share of toxic texts, and is kept from turning negative,
which would mean that the classifier learns the examples by heart.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import fit, keep_share, map_texts, worker_state

WORDS = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
SLOTS = 1 << 20
LEAST_TOXIC = 3  # confirmed texts that a feature must be in


class Model(NamedTuple):
    """A linear classifier: weights by hashed feature, an intercept."""

    weights: dict[int, float]
    intercept: float


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its first letters, which inflected forms share."""
    found = [zlib.crc32(word.encode()) % SLOTS]
    for k in PREFIXES:
        if len(word) > k:
            found.append(zlib.crc32(f"{word[:k]}-{k}".encode()) % SLOTS)
    return found


def distinct_words(text: str) -> set[str]:
    return set(WORDS.findall(text.lower()))


def text_features(text: str, known: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text, and how many distinct words have each, over the root of their number."""
    words = distinct_words(text)
    if len(known) > 100_000:
        known.clear()
    for w in words.difference(known):
        known[w] = features(w)
    own, n = np.unique(np.array([f for w in words for f in known[w]], np.int64), return_counts=True)
    return own, n / np.sqrt(max(1, len(words)))


def feature_rows(texts: list[str], confirmed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) for all texts, of features that enough confirmed texts have to be learned from."""
    known: dict[str, list[int]] = {}
    seen = np.zeros(SLOTS, np.int64)
    for k in np.nonzero(confirmed)[0]:
        seen[text_features(texts[k], known)[0]] += 1
    # Numbers of 32 bits: these arrays are what training needs most memory for.
    rows, slots, values = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
    for k, text in enumerate(texts):
        own, value = text_features(text, known)
        usable = seen[own] >= LEAST_TOXIC
        rows.append(np.full(int(usable.sum()), k, np.int32))
        slots.append(own[usable].astype(np.int32))
        values.append(value[usable].astype(np.float32))
    return np.concatenate(rows), np.concatenate(slots), np.concatenate(values)


def train_classifier(texts: list[str], confirmed: np.ndarray, prior: float, threshold: float = 0.7) -> Model:
    """A classifier whose score passes `threshold` where confirmed and other texts part best.

    `confirmed` marks the toxic examples; the other texts are unlabelled, a share `prior` of them toxic.
    A quarter of the texts is first held out to find that margin, then all are used.
    """
    if not confirmed.any() or confirmed.all() or prior <= 0:
        return Model({}, -4.0)
    rows, slots, values = feature_rows(texts, confirmed)
    # Chosen by text: a copy of a held-out text in training would mislead the margin.
    held = np.array([zlib.crc32(t.encode()) % 4 == 3 for t in texts])
    cut = 0.0
    if confirmed[held].any() and confirmed[~held].any() and not confirmed[held].all():
        first = minimize_risk(rows, slots, values, confirmed, ~held, prior)
        weight = np.zeros(SLOTS)
        weight[[*first.weights]] = [*first.weights.values()]
        weighs = (weight != 0)[slots]
        margins = np.bincount(rows[weighs], values[weighs] * weight[slots[weighs]], len(texts)) + first.intercept
        cut = best_cut(margins[held & confirmed], margins[held & ~confirmed])
    model = minimize_risk(rows, slots, values, confirmed, np.ones(len(texts), bool), prior)
    return Model(model.weights, model.intercept - cut + float(np.log(threshold / (1 - threshold))))


def best_cut(toxic: np.ndarray, other: np.ndarray) -> float:
    """The margin with the largest recall ** 2 / share called toxic, which needs no confirmed clean texts."""
    margins = np.unique(np.r_[toxic, other])
    cuts = (margins[1:] + margins[:-1]) / 2 if len(margins) > 1 else margins
    recall = 1 - np.searchsorted(np.sort(toxic), cuts) / len(toxic)
    called = 1 - np.searchsorted(np.sort(other), cuts) / len(other)
    return float(cuts[np.argmax(recall**2 / (called + 1 / len(other)))])


def minimize_risk(
    rows: np.ndarray, slots: np.ndarray, values: np.ndarray, confirmed: np.ndarray, used: np.ndarray, prior: float,
    steps: int = 300, decay: float = 1e-4,
) -> Model:
    """Fit a logistic classifier on the `used` texts by the non-negative PU risk, with Adam."""
    toxic, other = used & confirmed, used & ~confirmed
    n_toxic, n_other = int(toxic.sum()), int(other.sum())
    in_toxic = np.bincount(slots[toxic[rows]], minlength=SLOTS)
    in_other = np.bincount(slots[other[rows]], minlength=SLOTS)
    # How much commoner a feature is in confirmed texts tells how far it can be trusted.
    lift = np.log((in_toxic + 0.5) / (n_toxic + 1)) - np.log((in_other + 0.5) / (n_other + 1))
    chosen = np.nonzero((in_toxic >= LEAST_TOXIC) & (lift > np.log(2)))[0]
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    known = (place >= 0)[slots] & used[rows]
    rows, at = rows[known], place[slots[known]]
    values = values[known] * lift[chosen][at]
    weight, intercept = np.zeros(len(chosen)), float(np.log(prior / (1 - prior))) if prior < 1 else 0.0
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    as_clean = np.where(toxic, -prior / n_toxic, np.where(other, 1 / n_other, 0))
    as_toxic = np.where(toxic, prior / n_toxic, 0)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * weight[at], len(used)) + intercept
        likely = 1 / (1 + np.exp(-margin))
        if (as_clean * np.logaddexp(0, margin)).sum() >= 0:
            push = as_clean * likely + as_toxic * (likely - 1)
        else:  # the corrected risk of clean texts can't be negative: step back
            push = -as_clean * likely
        slope = np.r_[np.bincount(at, values * push[rows], len(chosen)) + decay * weight, push.sum()]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weight, intercept = weight - move[:-1], intercept - float(move[-1])
    return Model(dict(zip(chosen.tolist(), (weight * lift[chosen]).tolist(), strict=True)), intercept)


class ToxicityScorer:
    """Scores whole texts; keeps the weights of words it has met, up to `cache_entries`."""

    def __init__(self, model: Model, cache_entries: int = 300_000):
        self.model, self.cache, self.cache_entries = model, {}, cache_entries

    def weigh(self, word: str) -> float:
        self.cache[word] = total = sum(self.model.weights.get(f, 0.0) for f in features(word))
        return total

    def score(self, text: str | None) -> float:
        """The probability, from 0 to 1, that the text is toxic."""
        if len(self.cache) > self.cache_entries:
            self.cache.clear()
        words = distinct_words(text or "")
        for new in words.difference(self.cache):
            self.weigh(new)
        total = sum(map(self.cache.__getitem__, words)) / np.sqrt(max(1, len(words)))
        return float(1 / (1 + np.exp(-np.clip(total + self.model.intercept, -50, 50))))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, threshold: float,
    most_toxic: int, most_other: int,
) -> bytes:
    """A classifier from about `most_toxic` confirmed and `most_other` unlabelled texts of `docs`, packed."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_toxic"))
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("t")).where("t is not null")
    rows = texts.select(id_col).join(known, id_col, "left").agg(
        F.count(F.lit(1)).alias("all"), F.count("_toxic").alias("known"), F.coalesce(F.sum("_toxic"), F.lit(0)).alias("toxic"),
    ).first()
    prior = rows["toxic"] / max(1, rows["known"])
    toxic = texts.join(known.where("_toxic = 1").where(keep_share(F.col(id_col), most_toxic / max(1, rows["toxic"]), 1)), id_col)
    other = texts.where(keep_share(F.col(id_col), most_other / max(1, rows["all"]), 2))

    def train(table: pa.Table) -> bytes:
        confirmed = np.array(table.column(1).to_pylist(), bool)
        return json.dumps(train_classifier(table.column(0).to_pylist(), confirmed, prior, threshold)).encode()

    return fit(toxic.select("t", F.lit(True).alias("confirmed")).unionAll(other.select("t", F.lit(False).alias("confirmed"))), train)


def score_toxicity(
    docs: DataFrame,
    training: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    threshold: float = 0.7,
    most_toxic: int = 3000,
    most_other: int = 9000,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per row of `docs`: its id or the columns to `keep`, its toxicity `score` and `predicted`, 1 from `threshold` on.

    The classifier learns from at most about `most_toxic` texts of `training` that `labels` marks 1 and
    `most_other` texts taken as unlabelled; the share of toxic texts comes from all labels of
    `training`. Null and empty texts get the score of a text without words. Without any toxic example
    every score is low. Equal texts get equal scores.
    """
    packed = fit_toxicity(training, labels, id_col, text_col, label_col, threshold, most_toxic, most_other)
    key = "toxicity", zlib.crc32(packed)

    def scorer() -> ToxicityScorer:
        weights, intercept = json.loads(packed)
        return ToxicityScorer(Model({int(k): v for k, v in weights.items()}, intercept))

    def measure(texts: list[str | None]) -> list[pa.Array]:
        scores = [*map(worker_state(key, scorer).score, texts)]
        return [pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())]

    return map_texts(docs, keep or [id_col], text_col, "score double, predicted int", measure)
