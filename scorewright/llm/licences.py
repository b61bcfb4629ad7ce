"""Finding licence notices in documents.

A paragraph is classified by a logistic regression on its word n-grams into
licence families or "unknown", which was trained on ordinary paragraphs of the
corpus.  A prediction counts only when the paragraph also shares enough word
n-grams with a template of the family.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.shingles import BASE, _mixed, word_hashes

# Common notices of each licence family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["Released under the BSD License.", "This code is licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights. This work is dedicated to the public domain."],
    "proprietary": ["All rights reserved.", "Copyright 2020 Example Company. All rights reserved.",
                    "No part of this publication may be reproduced or transmitted without the prior written permission of the publisher."],
}
FAMILIES = [*TEMPLATES, "unknown"]

TRAINING_DOCUMENTS = 500
CONFIRMED_SHARE = 0.5  # of the template's or paragraph's n-grams, whichever has fewer


def ngrams(paragraph: str) -> np.ndarray:
    """Distinct hashes of single words, pairs and triples, without punctuation."""
    words = word_hashes("".join(c if c.isalnum() or c.isspace() or c == "." else " " for c in paragraph).replace(". ", " ").rstrip(". "))
    found = [words]
    for n in (2, 3):
        if len(words) >= n:
            found.append(_mixed(sum(words[i : len(words) - n + 1 + i] * BASE ** np.uint64(i + 1) for i in range(n)) + np.uint64(n)))
    return np.unique(np.concatenate(found))


@dataclass(frozen=True)
class LicenceModel:
    """Weights per known n-gram (sorted by hash) and family; n-grams that no template has share one weight."""

    known: np.ndarray
    weights: np.ndarray  # known n-grams, then the share of unknown ones, then a constant; by family
    temperature: float

    def chances(self, paragraphs: list[np.ndarray]) -> np.ndarray:
        rows = _matrix(paragraphs, self.known)
        return _softmax(rows @ self.weights / self.temperature)


def _softmax(sums: np.ndarray) -> np.ndarray:
    powers = np.exp(sums - sums.max(axis=1, keepdims=True, initial=-np.inf))
    return powers / powers.sum(axis=1, keepdims=True)


def _matrix(paragraphs: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(paragraphs), len(known) + 2))
    for i, grams in enumerate(paragraphs):
        _, place, _ = np.intersect1d(known, grams, assume_unique=True, return_indices=True)
        rows[i, place] = 1
        rows[i, -2] = 1 - len(place) / max(1, len(grams))
    rows[:, -1] = 1
    return rows


TEMPLATE_NGRAMS = {family: [ngrams(t) for t in templates] for family, templates in TEMPLATES.items()}
TEMPLATE_WORDS = {w.lower().strip(".,;:()\"'") for templates in TEMPLATES.values() for t in templates for w in t.replace("-", " ").split()}

PLAIN_WORDS = {"a", "all", "and", "any", "are", "as", "at", "be", "by", "can", "form", "has", "in", "is", "it", "may", "no", "not", "of", "or", "part", "that", "the",
               "this", "to", "under", "with", "without", "you"}


def _closest(grams: np.ndarray, family: str) -> float:
    """The largest share of common n-grams with a template of the family."""
    return max(len(np.intersect1d(grams, t, assume_unique=True)) / max(1, min(len(grams), len(t))) for t in TEMPLATE_NGRAMS[family])


def fit_licence_model(ordinary: list[str], seed: int = 1) -> LicenceModel:
    """A model from the templates, with words left out and strange ones around them, against ``ordinary`` paragraphs.

    The temperature that calibrates the chances is chosen on a fifth of the
    examples that the weights are not fitted on.
    """
    draw = np.random.default_rng(seed)
    strange = [w for p in ordinary for w in p.split()][:5000] or ["word"]
    examples, labels = [], []
    for label, family in enumerate(TEMPLATES):
        for template in TEMPLATES[family]:
            words = template.split()
            for copy in range(30):
                kept = [w for w in words if copy == 0 or len(words) < 6 or draw.random() > 0.1]
                around = list(draw.choice(strange, copy % 4))
                examples.append(ngrams(" ".join([*around, *kept] if copy % 2 else [*kept, *around])))
                labels.append(label)
    known = np.unique(np.concatenate([t for templates in TEMPLATE_NGRAMS.values() for t in templates]))
    others = [g for g in map(ngrams, ordinary) if len(g) and max(_closest(g, f) for f in TEMPLATES) < CONFIRMED_SHARE]
    # Ordinary paragraphs that happen to hold a few words of the templates.
    single = [w for templates in TEMPLATES.values() for t in templates for w in t.split()]
    others += [ngrams(" ".join([*draw.choice(strange, 12), *draw.choice(single, 2)])) for _ in range(300)]
    rows = _matrix(examples + others, known)
    labels = np.array(labels + [len(FAMILIES) - 1] * len(others))
    held = draw.random(len(labels)) < 0.2
    truth = np.eye(len(FAMILIES))[labels]
    weigh = (1 / np.bincount(labels, minlength=len(FAMILIES)).clip(1))[labels][:, None] * len(labels) / len(FAMILIES)
    weights, speed = np.zeros((rows.shape[1], len(FAMILIES))), 0.0
    for _ in range(300):
        slope = rows[~held].T @ ((truth[~held] - _softmax(rows[~held] @ weights)) * weigh[~held]) / (~held).sum() - 1e-4 * weights
        speed = 0.9 * speed + slope
        weights = weights + 0.5 * speed
    losses = {t: -np.log(_softmax(rows[held] @ weights / t)[np.arange(held.sum()), labels[held]] + 1e-12).mean() for t in (0.5, 0.7, 1.0, 1.5, 2.0, 3.0)}
    return LicenceModel(known, weights, min(losses, key=losses.get))


def licences_in(text: str | None, model: LicenceModel) -> list[tuple[str, float]]:
    """The licence families that a text's paragraphs announce, with the highest chance of each."""
    paragraphs = {p for p in (text or "").split("\n") if _may_be_notice(p)}
    # A paragraph is also read in its sentences, as a notice may stand among prose.
    sentences = {x.rstrip(".") + "." for p in paragraphs if ". " in p for x in p.split(". ") if _may_be_notice(x)}
    likely = [ngrams(p) for p in paragraphs | sentences]
    found: dict[str, float] = {}
    if likely:
        for grams, chances in zip(likely, model.chances(likely)):
            family = FAMILIES[int(chances.argmax())]
            if family != "unknown" and _closest(grams, family) >= CONFIRMED_SHARE:
                found[family] = max(found.get(family, 0.0), float(chances.max()))
    return sorted(found.items())


def _may_be_notice(paragraph: str) -> bool:
    """Whether a text has two words of the templates, one of them more than a plain word; else it is no notice."""
    words = {w.strip(".,;:()\"'") for w in paragraph.lower().replace("-", " ").split()} & TEMPLATE_WORDS
    return len(words) >= 2 and not words <= PLAIN_WORDS


def find_licences(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The licence families announced in every document.

    Ordinary paragraphs come from about ``documents`` documents.  Returns one
    row per input row: ``doc_id``, ``licences`` (families in alphabetical order,
    empty where there are none, as for null and empty texts), ``chances`` (of
    each) and ``licence`` (the likeliest, or "unknown").
    """
    every = max(1, docs.count() // documents)
    sample = docs.where(F.pmod(F.xxhash64(F.lit(6), "doc_id", "text"), F.lit(every)) == 0)
    # By hash, so that paragraphs of every script, first letter and place in a document are among them.
    paragraphs = sample.select(F.explode(F.split("text", "\n")).alias("paragraph")).where("trim(paragraph) <> ''").distinct()
    chosen = paragraphs.orderBy(F.xxhash64("paragraph"), "paragraph").limit(4 * documents)
    model = fit_licence_model([r["paragraph"] for r in chosen.collect()])

    @F.arrow_udf("array<struct<family:string,chance:double>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"family": f, "chance": c} for f, c in licences_in(t, model)] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("family", pa.string()), ("chance", pa.float64())])))

    scanned = docs.select(F.col("doc_id").cast("long"), scan("text").alias("found"))
    likeliest: Column = F.array_max(F.transform("found", lambda x: F.struct(x["chance"], x["family"])))["family"]
    return scanned.select("doc_id", F.col("found.family").alias("licences"), F.col("found.chance").alias("chances"),
                          F.coalesce(likeliest, F.lit("unknown")).alias("licence"))
