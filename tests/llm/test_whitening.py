"""Whitened embeddings against a plain eigendecomposition; all vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scorewright.llm.whitening import leading_components, whitened

ROWS = "vec_id long, embedding array<double>, x string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in vectors], ROWS).repartition(3)


def brute_force(vectors):
    """Distinct whole vectors, eigenvalues and components (falling) by ``eigh`` of the covariance."""
    fit = np.unique([[math.floor(256 * c) for c in v] for v in vectors], axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    return fit, values[::-1], directions.T[::-1]


@pytest.fixture(scope="module")
def spread():
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 6)) * [9, 5, 3, 2, 1, 0.5] @ np.linalg.qr(draw.normal(size=(6, 6)))[0]
    vectors[50:200] = vectors[50]
    return vectors


def test_components_equal_an_eigendecomposition(spark, spread):
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, spread[0].tolist())]
    found = leading_components(table(spark, [*enumerate(spread.tolist()), *odd])).toPandas()
    fit, values, directions = brute_force(spread)
    assert len(found) == 4 * 401 and (found["n"] == len(fit)).all()
    sums = fit.sum(axis=0).tolist()
    for component, rows in found.dropna(subset="vec_id").groupby("component"):
        rows = rows.sort_values("vec_id")
        x = np.floor(256 * spread)
        expected = (x - fit.mean(axis=0)) @ directions[component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected @ rows["whitened"])
        assert np.allclose(rows["whitened"], sign * expected, atol=1e-9)
        assert np.allclose(rows["explained"], values[component - 1] / values.sum(), rtol=1e-12)
        exact = [sum((len(fit) * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]
        assert rows["deviation"].tolist() == exact
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-10


def test_dimensions_that_repeat_others_or_hardly_differ(spark, spread):
    vectors = np.column_stack([spread, spread[:, 0], np.zeros(len(spread)), 1e6 + spread[:, 1] / 500])
    rows, found = whitened(table(spark, list(enumerate(vectors.tolist()))))
    fit, values, _ = brute_force(vectors)
    kept = values > 1e-9
    assert np.allclose(found.eigenvalues, values[kept], rtol=1e-6) and found.identity_error < 1e-4
    assert {len(r["whitened"]) for r in rows.collect()} == {kept.sum()}


def test_equal_short_huge_and_missing_vectors(spark):
    rows, found = whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert [(r["whitened"], r["deviation"]) for r in rows.collect()] == [([], 0)] * 2 and not len(found.components)
    assert leading_components(table(spark, [(1, None), (2, [None])])).count() == 0
    assert leading_components(table(spark, [(1, []), (2, [])])).count() == 0
    short = leading_components(table(spark, [(1, [1.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (1, [1.0])]))
    assert sorted((r["vec_id"], r["component"], r["n"]) for r in short.collect()) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2)]
    huge = whitened(table(spark, [(1, [1e300]), (2, [-1e300]), (3, [0.5])]))[0]
    assert {r["vec_id"]: r["deviation"] is None for r in huge.collect()} == {1: True, 2: True, 3: False}
