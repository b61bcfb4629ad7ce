"""Grading how toxic a document is, by ordinal regression on sparse text features.

One weight per feature is shared by all grades; ordered thresholds on the
weighted sum part the grades from each other (a cumulative-link model).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.quality import with_labels
from scorewright.llm.storage import stored
from scorewright.llm.shingles import BASE, BYTE_VALUES, INVERSE, _mixed, _powers

# Toxic documents that the model is fitted on, at most about, and how many others for each.
TRAINING_DOCUMENTS = 2_000
OTHERS = 6

# Texts of each kind among them that the features are chosen from.
FEATURE_DOCUMENTS = 2_000
FEATURES = 1_000
GRADES = 3  # besides 0, not toxic
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)

_LETTERS = BYTE_VALUES.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of a text's words and word beginnings, how often each occurs, and the number of words."""
    codes = np.frombuffer((text or "").lower().encode(), np.uint8)
    values = _LETTERS[codes]
    edge = np.diff(np.concatenate(([False], values != 0, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), 0
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values * _powers(BASE, len(values)), dtype=np.uint64)))
    back = _powers(INVERSE, len(values))[starts]
    found = [(sums[ends] - sums[starts]) * back + np.uint64(1)]
    for n in PREFIX_BYTES:
        long = ends - starts > n
        found.append((sums[starts[long] + n] - sums[starts[long]]) * back[long])
    features, counts = np.unique(_mixed(np.concatenate(found)), return_counts=True)
    return features, counts, len(starts)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of known features (sorted by hash) and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The expected grade of each text and the probability that it is toxic at all."""
        sums = np.zeros(len(texts))
        if len(self.features):
            for i, text in enumerate(texts):
                place, value = _known(text, self.features)
                sums[i] = self.weights[place] @ value
        above = 1 / (1 + np.exp(self.thresholds[None, :] - sums[:, None]))
        return above.sum(axis=1), above[:, 0]


def _known(text: str | None, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's features among ``features``, and their values, which grow slowly with their counts."""
    own, counts, _ = text_features(text)
    place = np.minimum(np.searchsorted(features, own), len(features) - 1)
    hit = features[place] == own
    return place[hit], np.log2(1 + counts[hit])


def fit_ordinal(rows: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 800, penalty: float = 2e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the cumulative-link model with the highest penalized likelihood."""
    weights, gaps = np.zeros(rows.shape[1]), np.zeros(n_grades)  # thresholds: a first one, then gaps as logarithms
    moments = [np.zeros(len(weights) + n_grades) for _ in range(2)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:]))))
        bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
        sums = (rows @ weights.astype(rows.dtype)).astype(np.float64)
        low, high = (1 / (1 + np.exp(np.clip(sums - bounds[grades + k], -40, 40))) for k in (0, 1))
        low, high = np.where(grades == 0, 0, low), np.where(grades == n_grades, 1, high)
        chance = np.maximum(high - low, 1e-9)
        by_high, by_low = high * (1 - high) / chance, low * (1 - low) / chance
        to_weights = (by_low - by_high).astype(rows.dtype) @ rows / len(rows) - penalty * weights
        to_threshold = np.array([by_high[grades == k].sum() - by_low[grades == k + 1].sum() for k in range(n_grades)]) / len(rows)
        to_gaps = np.cumsum(to_threshold[::-1])[::-1] * np.concatenate(([1.0], np.exp(gaps[1:])))
        slope = np.concatenate((to_weights, to_gaps))
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, gaps = weights + move[: len(weights)], gaps + move[len(weights):]
    return weights, np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:]))))


def _telling_features(found: list[tuple[np.ndarray, np.ndarray, int]], toxic: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The features whose rate per word differs most surely between toxic and other texts, and which of them are toxic."""
    words = np.array([w for *_, w in found], np.float64)
    ids, at = np.unique(np.concatenate([f for f, *_ in found]), return_inverse=True)
    counts = np.concatenate([c for _, c, _ in found])
    own = np.repeat(toxic, [len(f) for f, *_ in found])
    texts = np.bincount(at)
    hits = [np.bincount(at, np.sqrt(counts) * (own == k), len(ids)) for k in (False, True)]
    rates = [(h + 0.5) / (words[toxic == k].sum() + 1) for h, k in zip(hits, (False, True))]
    surety = (np.log(rates[1]) - np.log(rates[0])) / np.sqrt(1 / (hits[0] + 0.5) + 1 / (hits[1] + 0.5))
    surety[texts < 4] = 0
    best = np.sort(np.argsort(-np.abs(surety), kind="stable")[:n])
    return ids[best], surety[best] > 4


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> OrdinalModel:
    """A model of severity from texts labelled ``toxic`` (0 or 1), fitted on about ``documents`` toxic ones at most
    and ``OTHERS`` times as many others, both taken evenly by a hash of their doc_id.

    Labels only tell toxic documents from others, so toxic ones are graded 1 to
    ``GRADES`` by how many words typical of them they hold, in groups of equal
    size.  Without labels of both kinds nothing counts as toxic.
    """
    # Chosen by their ids alone, so that no other text leaves its place.
    labelled = with_labels(docs.withColumn("text", F.col("doc_id").cast("long")), labels, "toxic").where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return OrdinalModel(np.empty(0, np.uint64), np.empty(0), np.arange(20.0, 20.0 + GRADES))
    every = [max(1, round(sizes[0] / (OTHERS * documents))), max(1, round(sizes[1] / documents))]
    taken = F.pmod(F.xxhash64(F.lit(8), "text"), F.when(F.col("toxic") == 1, every[1]).otherwise(every[0])) == 0
    chosen = stored(labelled.where(taken).select(F.col("text").alias("chosen_id"), "toxic").distinct(), "toxicity")
    texts = docs.join(F.broadcast(chosen), F.col("doc_id").cast("long") == F.col("chosen_id")).select("toxic", "text")
    rows = [(r["toxic"], r["text"] or "") for r in texts.orderBy(F.xxhash64("text"), "toxic").toLocalIterator()]
    toxic = np.array([label == 1 for label, _ in rows])
    chosen = np.concatenate([np.flatnonzero(toxic == k)[:FEATURE_DOCUMENTS] for k in (True, False)])
    features, typical = _telling_features([text_features(rows[i][1]) for i in chosen], toxic[chosen], FEATURES)
    matrix = np.zeros((len(rows), len(features)), np.float32)
    for i, (_, text) in enumerate(rows):
        place, value = _known(text, features)
        matrix[i, place] = value
    amount = matrix[:, typical].sum(axis=1)
    grades = np.zeros(len(rows), np.int64)
    grades[toxic] = 1 + np.searchsorted(np.quantile(amount[toxic], np.arange(1, GRADES) / GRADES), amount[toxic])
    weights, thresholds = fit_ordinal(matrix, grades, GRADES)
    return OrdinalModel(features, weights, thresholds)


def toxicity(text: Column, model: OrdinalModel) -> Column:
    """A struct of ``severity`` (expected grade) and ``chance`` (that the text is toxic at all) for a text column."""

    @F.arrow_udf("severity double, chance double")
    def grade(texts: pa.Array) -> pa.Array:
        severity, chance = model.severity(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(severity), pa.array(chance)], names=["severity", "chance"])

    return grade(text)


def grade_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade every document by a model fitted on labelled ones.

    Returns one row per input row: ``doc_id``, ``severity`` (the expected
    grade: 0 not toxic, up to 3), ``chance`` (that it is toxic at all) and
    ``toxic`` (1 where that is 0.5 or more).  Null and empty texts are graded
    as texts without any word.
    """
    model = fit_toxicity_model(docs, labels)
    graded = docs.select(F.col("doc_id").cast("long"), toxicity(F.col("text"), model).alias("grade"))
    return graded.select("doc_id", "grade.severity", "grade.chance", (F.col("grade.chance") >= 0.5).cast("int").alias("toxic"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that are more likely toxic than not; all columns stay."""
    return docs.where(toxicity(F.col("text"), fit_toxicity_model(docs, labels))["chance"] < 0.5)
