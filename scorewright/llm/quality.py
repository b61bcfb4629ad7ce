"""Scoring the quality of documents from statistics of their whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.boosted_trees import TreeModel, fit_trees
from scorewright.llm.shingles import shingle_set, word_hashes

# Labelled documents that the model is fitted on, at most about.
TRAINING_DOCUMENTS = 12_000

_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",", b"!?", b"|", b"#$%&*+=<>@^_~{}[]\\/"), 1):
    _KINDS[list(_bytes)] = _kind
N_KINDS = 10


def text_statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a text; all 0 for a null or blank one.

    Sizes on a logarithmic scale, the shares of kinds of bytes, and how often
    words, neighbouring words, word sequences and lines repeat.
    """
    words = word_hashes(text)
    if not len(words):
        return np.zeros(N_KINDS + 9, np.float32)
    codes = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(_KINDS[codes], minlength=N_KINDS) / len(codes)
    _, counts = np.unique(words, return_counts=True)
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return np.array([
        *kinds, np.log1p(len(codes)), len(codes) / n, len(counts) / n, len(counts) / np.sqrt(n), counts.max() / n,
        (words[1:] == words[:-1]).mean() if n > 1 else 0, len(shingle_set(text)) / max(1, n - 4),
        len(set(lines)) / len(lines), n / len(lines)], np.float32)


def fit_quality_model(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> TreeModel:
    """A model of ``quality`` (0 or 1) from ``text``, fitted on at most about ``documents`` of the labelled rows.

    Rows are taken evenly by a hash of their text; rows without a label don't count.
    """
    labelled = labelled.where("quality is not null")
    every = max(1, -(-labelled.count() // documents))
    spread = labelled.where(F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(every)) == 0)

    def measure(batches):
        for batch in batches:
            statistics = [text_statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"quality": batch.column("quality"), "statistics": pa.array(statistics, pa.list_(pa.float32()))})

    rows = spread.select(F.col("quality").cast("int"), "text").mapInArrow(measure, "quality int, statistics array<float>").toArrow()
    labels = rows.column("quality").to_numpy().astype(np.float64)
    statistics = np.array(rows.column("statistics").to_pylist(), np.float32).reshape(len(labels), N_KINDS + 9)
    order = np.lexsort([*statistics.T, labels])  # the same model however the rows arrive
    return fit_trees(statistics[order], labels[order])


def quality_score(text: Column, model: TreeModel) -> Column:
    """The model's score of a text column: 0 to 1, higher for better documents."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(np.array([text_statistics(t) for t in texts.to_pylist()]).reshape(len(texts), -1)), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: CRC-32 of its id as text leaves 1 when divided by 3. False without an id."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text`` and ``label`` of the labelled documents that may be used for fitting."""
    known = labels.select(F.col("doc_id").cast("long").alias("labelled_id"), F.col(label).cast("int").alias(label)).where(f"{label} is not null")
    usable = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long").alias("its_id"), "text")
    return usable.join(known.distinct(), F.col("its_id") == F.col("labelled_id")).select("text", label)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model fitted on the labelled ones that aren't held out.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1)
    and ``predicted`` (1 where the score is 0.5 or more).  Null and empty texts
    get a score like others; without any label every score is 0.5.
    """
    model = fit_quality_model(with_labels(docs, labels, "quality"))
    scored = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score below 0.5; all columns stay."""
    return docs.where(quality_score(F.col("text"), fit_quality_model(with_labels(docs, labels, "quality"))) >= 0.5)
